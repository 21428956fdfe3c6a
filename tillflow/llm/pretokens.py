"""Splitting texts into pieces that a tokenizer treats independently, each distinct piece once.

A piece starts at white space that follows other text, so no token of the supported vocabularies
reaches over its edge. Natural text repeats its words, so running a tokenizer over the distinct
pieces of a few megabytes costs a small part of running it over the text.
"""

from __future__ import annotations

import numpy as np

from tillflow.llm.textbytes import run_hashes

MOST_PIECES = 2_000_000

_WHITE = np.zeros(256, dtype=bool)
_WHITE[9:14] = _WHITE[32] = True


def white_space_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text starts, or white space follows something else.

    White space beyond ASCII begins with the bytes C2, E1, E2 or E3; after such a character no
    piece starts, which makes a piece longer but never wrong.
    """
    opens = _WHITE[raw]
    opens[1:] &= ~_WHITE[raw[:-1]]
    opens[2:] &= raw[:-2] != 0xC2
    opens[3:] &= (raw[:-3] < 0xE1) | (raw[:-3] > 0xE3)
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(opens)


class PieceTable:
    """Numbers distinct pieces, known by a 64-bit hash, and has `learn` called once with each new one.

    A hash table in arrays, so looking up all pieces of a few megabytes takes a few array steps.
    With more than MOST_PIECES it forgets them all and starts again, which bounds its memory.
    """

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.count = 0
        self._size(1 << 16)

    def learn(self, pieces: list[str]) -> None:
        raise NotImplementedError

    def _size(self, slots: int) -> None:
        self.keys, self.numbers = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        out, live, mask = np.full(len(hashes), -1, np.int32), np.arange(len(hashes)), len(self.keys) - 1
        at = (hashes & np.uint64(mask)).astype(np.int64)
        while len(live):
            keys = self.keys[at]
            same = keys == hashes[live]
            out[live[same]] = self.numbers[at[same]]
            on = ~same & (keys != 0)
            live, at = live[on], (at[on] + 1) & mask
        return out

    def _put(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        mask = len(self.keys) - 1
        at = (hashes & np.uint64(mask)).astype(np.int64)
        while len(hashes):
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[free]
            placed = free & (self.keys[at] == hashes)
            self.numbers[at[placed]] = numbers[placed]
            hashes, numbers, at = hashes[~placed], numbers[~placed], (at[~placed] + 1) & mask

    def number(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of each piece; a piece ends where the next one starts."""
        ends = np.append(starts[1:], len(raw))
        hashes = np.maximum(run_hashes(raw, starts, ends - starts), np.uint64(1))
        if self.count > MOST_PIECES:
            self.forget()
        found = self._find(hashes)
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            new, first = np.unique(hashes[unknown], return_index=True)
            text = raw.tobytes()
            which = unknown[first]
            self.learn([text[a:b].decode() for a, b in zip(starts[which].tolist(), ends[which].tolist(), strict=True)])
            numbers = np.arange(self.count, self.count + len(new), dtype=np.int32)
            self.count += len(new)
            if 2 * self.count > len(self.keys):
                keys, old = self.keys, self.numbers
                self._size(1 << (4 * self.count).bit_length())
                self._put(keys[keys > 0], old[keys > 0])
            self._put(new, numbers)
            found[unknown] = self._find(hashes[unknown])
        return found
