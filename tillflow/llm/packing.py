"""Packing tokenized documents into fixed-length training sequences (vector bin packing).

A sequence has three limits at once: tokens, segments (pieces of documents) and tokens that bear
loss. Whole sequences are cut off long documents first. What is left of each document is an item
with three sizes; a sequence takes, again and again, the item whose sizes have the largest dot
product with the room left in it. When no whole item fits, an item is cut to fill the gap, so
sequences have no padding unless the segment or loss limit is reached first. The last tokens of
a partition go to sequences whose lengths are powers of two.

Partitions pack on their own: nothing is shuffled, and a task holds a bounded pool of items.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.pretokens import PieceTable, white_space_starts
from tillflow.llm.textbytes import flat_bytes, ranges, text_slices

SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "loss_tokens long, ids binary"
)
#: How a byte-level BPE splits text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Items waiting in a task; packing goes on when there are so many, and stops at half of them.
POOL = 2048


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


def byte_level_vocabulary(tokenizer_file: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and special strings with theirs, from a byte-level BPE file in JSON.

    Such files write each byte as one printable character: bytes that print stand for themselves,
    the others for the characters from U+0100 on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        described = json.load(file)
    if described["model"]["type"] != "BPE" or (described["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{tokenizer_file} isn't a byte-level BPE vocabulary")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    vocabulary = {token: i for token, i in described["model"]["vocab"].items() if token not in special}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}, special


class _Encoded(PieceTable):
    """The token ids of each distinct piece, in a row."""

    def __init__(self, tokenizer_file: str):
        ranks, self.special = byte_level_vocabulary(tokenizer_file)
        self.encoding = tiktoken.Encoding(
            "byte_level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=self.special
        )
        super().__init__()

    def forget(self) -> None:
        super().forget()
        self.ids, self.lengths, self.at = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, pieces: list[str]) -> None:
        def encode(piece: str) -> list[int]:
            if any(text in piece for text in self.special):
                return self.encoding.encode(piece, allowed_special="all")
            return self.encoding.encode_ordinary(piece)

        found = [encode(piece) for piece in pieces]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.at = np.append(self.at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())))
        self.lengths = np.append(self.lengths, lengths)


@cache
def _encoded(tokenizer_file: str) -> _Encoded:
    return _Encoded(tokenizer_file)


def encode_texts(texts: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in a row, and where each text starts in them (one more than texts)."""
    raw, offsets = flat_bytes(texts)
    starts = white_space_starts(raw, offsets)
    known = _encoded(tokenizer_file)
    which = known.number(raw, starts)
    lengths = known.lengths[which]
    before = np.append(0, np.cumsum(lengths))
    return known.ids[ranges(known.at[which], lengths)], before[np.searchsorted(starts, offsets)]


class _Packer:
    """Places pieces of documents; `rows` gathers them in the order of SCHEMA."""

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id = limits, first_id
        self.rows: list[tuple] = []
        self.items: list[tuple] = []  # (doc_id, ids, start, doc_tokens, tokens without loss at the document's start)

    def place(self, item: tuple, length: int, offset: int) -> tuple | None:
        """Puts the item's first `length` ids at `offset` of the open sequence; returns what is left of it."""
        doc_id, ids, start, doc_tokens, masked = item
        loss = length - min(length, max(0, masked - start))
        self.rows.append((doc_id, start, length, doc_tokens, self.next_id, offset, loss, ids[:length].tobytes()))
        return (doc_id, ids[length:], start + length, doc_tokens, masked) if length < len(ids) else None

    def add(self, doc_id: int, ids: np.ndarray, masked: int) -> None:
        rest: tuple | None = (doc_id, ids, 0, len(ids), masked)
        while rest and len(rest[1]) >= self.limits.tokens:
            rest = self.place(rest, self.fitting(rest, self.limits.tokens, self.limits.loss_tokens), 0)
            self.next_id += 1
        if rest:
            self.items.append(rest)

    @staticmethod
    def fitting(item: tuple, tokens: int, loss: int) -> int:
        """How many of the item's first ids fit into so much room."""
        return min(len(item[1]), tokens, max(0, item[4] - item[2]) + loss)

    def pack(self, keep: int) -> None:
        """Fills sequences until at most `keep` items wait."""
        if len(self.items) <= keep:
            return
        limits = self.limits
        items = self.items
        tokens = np.array([len(item[1]) for item in items], dtype=np.float64)
        loss = np.array([len(i[1]) - min(len(i[1]), max(0, i[4] - i[2])) for i in items], dtype=np.float64)
        waiting, total = len(items), int(tokens.sum())
        while waiting > keep:
            room = limits.tokens if total >= limits.tokens else 1 << (total.bit_length() - 1)
            offset, segments, loss_room = 0, limits.segments, limits.loss_tokens
            while room and segments and waiting:
                fits = (tokens <= room) & (loss <= loss_room) & (tokens > 0)
                gain = tokens * (room / limits.tokens**2) + loss * (loss_room / limits.loss_tokens**2)
                best = int(np.argmax(np.where(fits, gain + segments / limits.segments**2, -1.0)))
                if not fits[best]:
                    best = int(np.argmax(tokens))
                length = self.fitting(items[best], room, loss_room)
                if not length:
                    break
                rest = self.place(items[best], length, offset)
                total -= length
                room, offset, segments, loss_room = room - length, offset + length, segments - 1, loss_room - self.rows[-1][6]
                tokens[best] -= length
                loss[best] -= self.rows[-1][6]
                if rest:
                    items[best] = rest
                else:
                    waiting -= 1
            self.next_id += 1
        self.items = [item for item, left in zip(items, tokens, strict=True) if left]

    def taken(self) -> pa.RecordBatch:
        """The rows placed so far."""
        columns = list(zip(*self.rows, strict=True)) or [()] * 8
        self.rows = []
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "loss_tokens", "ids"]
        kinds = [pa.int64()] * 7 + [pa.binary()]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, limits: Limits = Limits(), end_id: int = 0, prompt: str | None = None
) -> DataFrame:
    """One row per placed piece of a document, with its token ids (`ids`: little-endian unsigned 32-bit).

    A document's ids are those of its text and then `end_id`, so a null or empty text has one id.
    `start` counts the document's ids before the piece, `offset` the sequence's. With `prompt`, the
    tokens of that column come first and bear no loss. Each id lies in exactly one piece; repeated
    rows are packed as often as they occur; other columns are ignored. The tokenizer file must lie
    at the same path on every node.
    """

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits, TaskContext.get().partitionId() << 33)
        for batch in text_slices(batches):
            ids, at = encode_texts(batch.column("text"), tokenizer_file)
            asked, asked_at = encode_texts(batch.column("prompt"), tokenizer_file) if prompt else (ids[:0], at * 0)
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                before = asked[asked_at[i] : asked_at[i + 1]]
                packer.add(doc_id, np.concatenate([before, ids[at[i] : at[i + 1]], [end_id]]).astype("<u4"), len(before))
                if len(packer.items) >= POOL:
                    packer.pack(POOL // 2)
            yield packer.taken()
        packer.pack(0)
        yield packer.taken()

    columns = [F.col("doc_id").cast("long"), "text", *([F.col(prompt).alias("prompt")] if prompt else [])]
    return docs.select(*columns).mapInArrow(packed, SCHEMA)
