"""Finding benchmark passages in training text with a generalised suffix automaton.

The automaton is built over the words of the benchmark items. A document's words stream through
it while it tracks how many of the last words occur together in some item; from `window` words on,
they are a benchmark passage. Only stretches whose neighbouring words are also neighbours in the
benchmark can hold one, so a fast filter leaves the automaton a small part of the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.textbytes import Words, gram_hashes, text_slices

WINDOW = 13
#: Item words in one automaton (some hundred megabytes of memory); more items make more automata.
BLOCK_WORDS = 200_000
#: Item words held by every executor, at eight bytes each.
MOST_WORDS = 20_000_000

MARKS = "n_words long, n_hit long, item_ids array<string>"


class Item(NamedTuple):
    item_id: str
    words: np.ndarray


class Automaton:
    """All substrings of the items' word sequences, with the items that hold each window."""

    def __init__(self, items: list[Item], window: int):
        self.window, self.next, self.link, self.length = window, [{}], [-1], [0]
        for item in items:
            state = 0
            for word in item.words.tolist():
                state = self._extend(state, word)
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}  # by state and number of words: whole items shorter than a window
        for item in items:
            state = 0
            for i, word in enumerate(item.words.tolist()):
                state = self._window_state(self.next[state][word])
                if i + 1 >= window:
                    self.items.setdefault(state, set()).add(item.item_id)
            if 0 < len(item.words) < window:
                self.short.setdefault(state, {}).setdefault(len(item.words), set()).add(item.item_id)
        pairs = np.concatenate([np.zeros(0, np.uint64), *(gram_hashes(item.words, 2) for item in items)])
        singles = np.concatenate([np.zeros(0, np.uint64), *(item.words for item in items)])
        self.mask = np.uint64((1 << max(16, (64 * len(singles)).bit_length())) - 1)
        self.pairs, self.singles = np.zeros(int(self.mask) + 1, bool), np.zeros(int(self.mask) + 1, bool)
        self.pairs[pairs & self.mask] = self.singles[singles & self.mask] = True
        self.shortest = min([min(len(item.words), window) for item in items if len(item.words)], default=0)

    def _extend(self, last: int, word: int) -> int:
        """Adds `word` after the state `last`; returns the state of the longer sequence."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, word, known)
        return new

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """A state of its own for the shorter sequences of `known`."""
        shorter = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = shorter
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def _window_state(self, state: int) -> int:
        """The state of the last `window` words of a sequence, if it has so many."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def stretches(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the stretches of words that may hold a passage."""
        if not self.shortest or not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        breaks = np.ones(len(words) + 1, bool)
        breaks[1:-1] = ~self.pairs[gram_hashes(words, 2) & self.mask]
        breaks[first] = True
        edges = np.flatnonzero(breaks)
        lengths = np.diff(edges)
        # Longer stretches may start with a word that only seems to stand before a passage.
        held = (lengths >= self.shortest) & ((lengths > 1) | self.singles[words[edges[:-1]] & self.mask])
        return edges[:-1][held], edges[1:][held]

    def passages(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, word after the last, items) of each passage, as its last word is read."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            matched += 1
            longest = matched
            state = self._window_state(self.next[state][word])
            matched = min(matched, self.length[state])
            if longest >= self.window:
                yield i + 1 - self.window, i + 1, self.items[state]
            if self.short:
                at = state
                while at > 0:
                    for length, ids in self.short.get(at, {}).items():
                        if length <= matched:
                            yield i + 1 - length, i + 1, ids
                    at = self.link[at]


def _blocks(benchmark: DataFrame) -> list[list[Item]]:
    """The items' words as hashes, in blocks of about BLOCK_WORDS; equal rows once."""
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    blocks, in_block, total = [[]], 0, 0
    for item_id, text in rows.distinct().toLocalIterator():
        words = Words(pa.array([text])).hashes
        total += len(words)
        if total > MOST_WORDS:
            raise ValueError(f"the benchmark has over {MOST_WORDS} words; search for parts of it in turns")
        if in_block + len(words) > BLOCK_WORDS and blocks[-1]:
            blocks.append([])
            in_block = 0
        blocks[-1].append(Item(item_id, words))
        in_block += len(words)
    return blocks


#: Automata of the benchmark that this worker searched last, by block; several blocks take turns.
_built: dict[tuple[str, int], Automaton] = {}


class _Search:
    """Marks benchmark passages in the texts of Arrow batches, on the executors."""

    def __init__(self, benchmark: DataFrame, window: int):
        self.blocks = benchmark.sparkSession.sparkContext.broadcast(_blocks(benchmark))
        self.window, self.name = window, uuid.uuid4().hex

    def automaton(self, block: int) -> Automaton:
        if (self.name, block) not in _built:
            _built.clear()
            _built[self.name, block] = Automaton(self.blocks.value[block], self.window)
        return _built[self.name, block]

    def __call__(self, texts: pa.Array) -> tuple[Words, np.ndarray, list[set[str]]]:
        """The texts' words, which of them are hit, and for each text the items found."""
        words = Words(texts)
        hit, items = np.zeros(len(words.hashes), bool), [set() for _ in range(len(texts))]
        for block in range(len(self.blocks.value)):
            automaton = self.automaton(block)
            starts, ends = automaton.stretches(words.hashes, words.first)
            owners = np.searchsorted(words.first, starts, side="right") - 1
            for start, end, owner in zip(starts.tolist(), ends.tolist(), owners.tolist(), strict=True):
                for a, b, found in automaton.passages(words.hashes[start:end].tolist()):
                    hit[start + a : start + b] = True
                    items[owner] |= found
        return words, hit, items


def _hits(words: Words, hit: np.ndarray) -> np.ndarray:
    """The number of hit words in each text."""
    return np.diff(np.append(0, np.cumsum(hit))[words.first])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, n_words, n_hit (words inside benchmark passages) and item_ids (sorted) of each document.

    A passage is `window` neighbouring words of an item, or a whole shorter item. Words are runs of
    ASCII letters and digits and of characters beyond ASCII, compared without the case of A-Z by
    64-bit hashes. Null texts have no words, items without id or words are ignored, repeated rows
    stay, and other columns are left out. The benchmark (item_id, text) goes to every executor and
    may have MOST_WORDS words.
    """
    search = _Search(benchmark, window)

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, hit, items = search(batch.column("text"))
            found = pa.array([sorted(ids) for ids in items], pa.list_(pa.string()))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(_hits(words, hit)), found],
                names=["doc_id", "n_words", "n_hit", "item_ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(marked, f"doc_id long, {MARKS}")


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, coverage: float = 0.05, longest: int | None = None
) -> DataFrame:
    """`docs` without contaminated documents, in one pass without a shuffle.

    A document goes when at least the share `coverage` of its words lies in benchmark passages. In
    the others, hit spans of more than `longest` words are cut out of the text; None leaves them.
    Columns and remaining rows stay as they are; see find_passages for what a passage is.
    """
    search = _Search(benchmark, window)

    def cut(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
        raw, kept, at = text.encode(), [], 0
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            kept.append(raw[at:start])
            at = end
        return b"".join([*kept, raw[at:]]).decode()

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, hit, _ = search(batch.column("text"))
            hits = _hits(words, hit)
            if longest is not None and hits.any():
                texts = batch.column("text").to_pylist()
                for i in np.flatnonzero(hits):
                    own = slice(words.first[i], words.first[i + 1])
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[own], [False]])))
                    spans = edges.reshape(-1, 2)[np.diff(edges)[::2] > longest]
                    starts, lengths = words.starts[own] - words.offsets[i], words.lengths[own]
                    texts[i] = cut(texts[i], starts[spans[:, 0]], (starts + lengths)[spans[:, 1] - 1])
                at = batch.schema.get_field_index("text")
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch.filter(pa.array((hits == 0) | (hits < coverage * words.counts)))

    return docs.mapInArrow(cleaned, docs.schema)
