"""Phrases whose words belong together, from counts of every phrase of one to four words.

Each word opens one window: itself and the three words after it, padded where its piece of text ends.
Only these longest windows are counted. A ROLLUP over their four columns then sums them into the
counts of all shorter phrases, since a phrase occurs wherever a window starts with it.

Most windows of a large corpus are unique. A phrase is never more frequent than the words, pairs and
triples in it, so windows also end before a rare one. Bitmaps of fixed size know the frequent ones;
a rare one that they take for frequent costs a longer window, never a wrong count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.textbytes import flat_bytes, mixed, run_hashes, text_slices

LONGEST = 4
#: Bytes of text whose windows are counted together before they are shuffled.
SLICE = 2 << 20
#: Size of a bitmap of frequent words, pairs or triples: 8 MB.
BITS = 1 << 26

_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: What each byte is: 0 part of a word, 1 a blank between words, 2 the end of a piece. A-Z are lower-cased.
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Pieces:
    """The words of a slice of texts: hash (which tells languages apart), piece, language and bytes of each."""

    def __init__(self, batch: pa.RecordBatch):
        raw, offsets = flat_bytes(batch.column("text"))
        self.raw, kind = _LOWER[raw], _KIND[raw]
        inside = kind == 0
        edge = np.zeros(len(raw) + 1, bool)
        edge[offsets] = True
        opens = inside & (np.append(True, ~inside[:-1])[: len(raw)] | edge[:-1])
        closes = inside & (np.append(~inside[1:], True)[: len(raw)] | edge[1:])
        starts = np.flatnonzero(opens)
        self.lengths = np.flatnonzero(closes) + 1 - starts
        self.inside = inside
        text = np.searchsorted(offsets, starts, side="right") - 1
        self.piece = np.cumsum(kind == 2)[starts] + text
        langs = batch.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[text]
        lang_raw, lang_at = flat_bytes(self.langs)
        own = run_hashes(lang_raw, lang_at[:-1], np.diff(lang_at))
        self.hashes = mixed(run_hashes(self.raw, starts, self.lengths) ^ (own[self.lang] * _STEP))

    def grams(self, bitmaps: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1 and on: a hash of the n words from each word on, and whether they may be a frequent phrase.

        One n more than there are bitmaps, at most LONGEST.
        """
        keys, frequent = self.hashes, np.ones(len(self.hashes), bool)
        for n in range(1, LONGEST + 1):
            if n <= len(bitmaps):
                bits = keys % np.uint64(BITS)
                frequent &= (bitmaps[n - 1][bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
            yield keys, frequent
            if n > len(bitmaps):
                return
            keys = mixed(keys[:-1] * _STEP + self.hashes[n:])
            frequent = frequent[:-1] & frequent[1:] & (self.piece[:-n] == self.piece[n:])

    def strings(self) -> pa.Array:
        ends = np.append(0, np.cumsum(self.lengths))
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(self.raw[self.inside])]
        return pa.Array.from_buffers(pa.large_utf8(), len(self.lengths), buffers)


def _next_bitmap(docs: DataFrame, least: int, bitmaps: list[np.ndarray]) -> np.ndarray:
    """A bitmap with a bit for every phrase that has `least` occurrences and one word more than those of the last bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE):
            *_, (keys, frequent) = _Pieces(batch).grams(shared.value)
            phrases, counts = np.unique(keys[frequent], return_counts=True)
            yield pa.record_batch([pa.array(phrases.view(np.int64)), pa.array(counts)], names=["phrase", "n"])

    counted = docs.mapInArrow(of, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.col("phrase").bitwiseAND(F.lit(BITS - 1)) + 1
    blocks = counted.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((BITS // 32768, 4096), np.uint8)
    for block, bits in blocks.collect():  # 8 MB at most
        bitmap[block - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _windows(docs: DataFrame, bitmaps: list[np.ndarray]) -> DataFrame:
    """lang, w1 to w4 (null where padded) and n: the windows of each slice of text, counted."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE):
            words = _Pieces(batch)
            total = len(words.hashes)
            if not total:
                continue
            length, key = np.ones(total, np.int64), words.hashes.copy()
            for n, (keys, frequent) in enumerate(words.grams(shared.value), 1):
                if n > 1:
                    at = np.flatnonzero(frequent)
                    length[at], key[at] = n, keys[at]
            _, first, counts = np.unique(key, return_index=True, return_counts=True)
            strings = words.strings()
            columns = [words.langs.take(pa.array(words.lang[first]))]
            for k in range(LONGEST):
                columns.append(strings.take(pa.array(np.minimum(first + k, total - 1), mask=length[first] <= k)).cast(pa.string()))
            yield pa.record_batch([*columns, pa.array(counts)], names=["lang", *_WORDS, "n"])

    return docs.mapInArrow(of, f"lang string, {', '.join(f'{w} string' for w in _WORDS)}, n long")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, words (one to four) and f, the occurrences of every phrase that has `least` of them.

    A row with no words holds the number of all words of its language, however few.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bitmaps: list[np.ndarray] = []
    while len(bitmaps) < LONGEST - 1:
        bitmaps.append(_next_bitmap(docs, least, bitmaps))
    windows = written(_windows(docs, bitmaps).groupBy("lang", *_WORDS).agg(F.sum("n").alias("n")), "windows")
    rolled = windows.rollup("lang", *_WORDS).agg(F.grouping_id().alias("rolled"), F.sum("n").alias("f"))
    # Rolling up k columns sets the lowest k bits; shorter windows have a null that was not rolled up.
    kept = LONGEST - F.bit_count("rolled")
    words = F.array_compact(F.array(*_WORDS))
    counted = rolled.where(kept >= 0).where((kept == 0) | ((F.size(words) == kept) & (F.col("f") >= least)))
    return counted.select("lang", words.alias("words"), "f")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the `best` phrases of two to four words in each language.

    `docs` has lang (null counts as `und`) and text. Pieces of text end at `.,;:!?` and line ends, and
    blanks and tabs separate words; A-Z are lower-cased. `a` counts the phrase's occurrences, at
    least `least`, and `n` all words of the language. A phrase is cut in two where the parts hold
    together worst: the parts occur `l` and `r` times, and the score is 2,000,000 a / (l + r), rounded
    down. Phrases that mostly (80 %) occur inside one longer phrase are left out.

    Equal scores are ordered by `a`, then by the phrase's bytes. Repeated rows count as often as they
    occur; null and empty texts and an empty table have no phrases. Texts are read whole; a long one
    takes memory in proportion to its length. Other columns are ignored.
    """
    counts = written(phrase_counts(docs, least), "phrases")
    text = lambda words: F.array_join(words, " ")
    known = counts.where(F.size("words") > 0).select("lang", text("words").alias("part"), "f")
    phrases = counts.where(F.size("words") > 1).select("lang", "words", text("words").alias("phrase"), F.col("f").alias("a"))

    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    for side, words in {"l": F.slice("words", 1, F.col("k")), "r": F.slice("words", F.col("k") + 1, size)}.items():
        cuts = cuts.withColumn("part", text(words)).join(known.withColumnRenamed("f", side), ["lang", "part"]).drop("part")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(
        F.sequence(F.lit(1), size - m + 1), lambda i: text(F.slice("words", i, m))
    ))))
    around = phrases.where(size > 2).select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(
        "longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * 80"
    )
    ranked = alone.select("lang", "phrase", "a", "cut.*").withColumn(
        "rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    )
    words_in_all = counts.where(size == 0).select("lang", F.col("f").alias("n"))
    return ranked.where(F.col("rank") <= best).join(words_in_all, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
