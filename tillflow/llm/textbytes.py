"""Texts of an Arrow batch as flat byte arrays, and the words in them as 64-bit hashes.

Operators that must look at every word of every text run inside Spark's Arrow batches. These
helpers keep that work in whole-array numpy steps, a few megabytes of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Letters and digits of ASCII, and every byte of a character beyond ASCII.
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True

_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """The rows of `batches`, about `size` or SLICE_BYTES of text at a time; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // (size or SLICE_BYTES)
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, stop in zip(starts[:-1], starts[1:], strict=True):
            yield batch.slice(start, stop - start)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _K2
    return values ^ (values >> np.uint64(29))


def run_hashes(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, read eight bytes at a time."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(raw) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    out = lengths.astype(np.uint64) * _K1
    left, at, live = lengths.astype(np.int64), starts.astype(np.int64), np.arange(len(starts))
    while len(live):
        keep = np.uint64(64) - np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        out[live] = mixed((out[live] ^ ((eights[at] << keep) >> keep)) * _K1)
        more = left > 8
        left, at, live = left[more] - 8, at[more] + 8, live[more]
    return out


class Words:
    """Words of some texts: runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.

    `hashes`, `starts` and `lengths` have one entry per word, in order; text i has the words
    `first[i]` up to `first[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        raw, offsets = flat_bytes(texts)
        inside = _IS_WORD[raw]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(raw)]
        opens[edges] = inside[edges]
        closes = np.zeros(len(raw) + 1, dtype=bool)
        closes[1:] = inside
        closes[1:-1] &= ~inside[1:]
        inner = edges[edges > 0]
        closes[inner] = inside[inner - 1]
        self.starts = np.flatnonzero(opens)
        self.lengths = np.flatnonzero(closes) - self.starts
        self.hashes = run_hashes(_LOWER[raw], self.starts, self.lengths)
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.offsets = offsets


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each n neighbouring words, from their hashes."""
    count = max(0, len(words) - n + 1)
    out = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        out = (out ^ words[k : k + count]) * _K1
        out ^= out >> np.uint64(32)
    return mixed(out)


def grams_within(first: np.ndarray, n: int) -> np.ndarray:
    """Positions of the n-grams, among all neighbouring words, that do not cross from one text into the next."""
    total = int(first[-1])
    ok = np.ones(max(0, total - n + 1), dtype=bool)
    for k in range(1, n):
        crossing = first[1:-1] - k
        ok[crossing[(crossing >= 0) & (crossing < len(ok))]] = False
    return np.flatnonzero(ok)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (lengths[0] values), then the same for the next one."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
