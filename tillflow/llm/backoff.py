"""Stupid-backoff language-model scores from n-gram counts over the whole corpus.

The probability of a word after its predecessors is the count of the whole n-gram divided by that
of the predecessors. An n-gram seen too rarely backs off to the next shorter one at a fixed cost.

Documents are dealt to chunks. A chunk sends each of its distinct n-grams once to the count tables,
one set for each n, which are partitioned by n-gram hash; the counts come back in the same order, are
joined to every n-gram of the chunk's documents, and are summed per document. So a frequent word costs
one entry per chunk, not one per occurrence, and no partition can run hot.

Words and pairs are counted first. A longer n-gram can only be frequent if the shorter ones at both of
its ends are, so the others, most of a corpus, are never sent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.textbytes import Words, gram_hashes, grams_within

#: Bytes of text in a chunk, and n-grams of all chunks in a partition of the count tables.
CHUNK_BYTES, TABLE_ENTRIES = 8 << 20, 1_000_000

ANSWERS = "n int, part int, chunk int, totals binary, words long"
SCORES = "doc_id long, n_words long, log_score double, mean_log_score double"


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _sendable(words: Words, n: int, shorter: np.ndarray | None, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the last words of the n-grams that may be frequent, and their hashes.

    `shorter` has the count of the n-gram one word shorter that ends at each word, where n is over 2.
    """
    at = grams_within(words.first, n)
    if n > 2:
        often = shorter >= min_count
        at = at[often[at + n - 1] & often[at + n - 2]]
    return at + n - 1, gram_hashes(words.hashes, n)[at]


def _counts(words: Words, answer: pa.Table, n_max: int, min_count: int) -> Iterator[np.ndarray]:
    """For n = 1 up to `n_max`, the count of the n-gram that ends at each word; 0 where there is none or it was not sent."""
    count, answer = None, answer.sort_by([("n", "ascending"), ("part", "ascending")])
    for n in range(1, n_max + 1):
        last, hashes = _sendable(words, n, count, min_count)
        count = np.zeros(len(words.hashes))
        if len(last):
            planes = answer.filter(pc.equal(answer["n"], n))["totals"].to_pylist()
            _, which = np.unique(hashes, return_inverse=True)
            count[last] = np.concatenate([_values(part, np.uint64) for part in planes])[which]
        yield count


def backoff_scores(docs: DataFrame, order: int = 2, min_count: int = 2, backoff: float = 0.4) -> DataFrame:
    """doc_id, n_words, log_score (natural logarithm, summed over words) and mean_log_score of every text.

    Counts are taken over all rows of `docs`. `order` is the length of the longest n-grams, 1 to 4;
    n-grams of two words and more count from `min_count` occurrences on. Words are those of `Words`.
    Texts without words score 0 and have no mean. Repeated rows count and are scored as often as
    they occur; other columns are ignored.
    """
    if not 1 <= order <= 4:
        raise ValueError("order must be from 1 to 4")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, tables = math.ceil((size + 1) / CHUNK_BYTES), math.ceil((size + 1) / 6 / TABLE_ENTRIES)
    # Texts count too, so that rows that share or lack an id are spread.
    placed = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 50)), chunks).cast("int"))

    def requests(group: pa.Table, words: Words, n: int, shorter: np.ndarray | None) -> pa.Table:
        grams, counts = np.unique(_sendable(words, n, shorter, min_count)[1], return_counts=True)
        table = ((grams >> np.uint64(32)) * np.uint64(tables)) >> np.uint64(32)
        edges = np.searchsorted(table, np.arange(tables + 1))
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)) if b > a]
        return pa.table(
            {
                "n": pa.array([n] * len(parts), pa.int32()),
                "part": pa.array([i for i, _, _ in parts], pa.int32()),
                "chunk": pa.array([group["chunk"][0].as_py()] * len(parts), pa.int32()),
                "grams": pa.array([_planes(grams[a:b]) for _, a, b in parts], pa.binary()),
                "counts": pa.array([_planes(counts[a:b].astype(np.uint32)) for _, a, b in parts], pa.binary()),
            }
        )

    def short_grams(group: pa.Table) -> pa.Table:
        words = Words(group["text"].combine_chunks())
        return pa.concat_tables([requests(group, words, n, None) for n in range(1, min(order, 2) + 1)])

    def longer_grams(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def asked(group: pa.Table, answer: pa.Table) -> pa.Table:
            words = Words(group["text"].combine_chunks())
            *_, shorter = _counts(words, answer, n - 1, min_count)
            return requests(group, words, n, shorter)

        return asked

    def counted(group: pa.Table) -> pa.Table:
        grams = [_values(planes, np.uint64) for planes in group["grams"].to_pylist()]
        counts = np.concatenate([_values(planes, np.uint32) for planes in group["counts"].to_pylist()])
        distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, counts, len(distinct)).astype(np.uint64)
        answers = np.split(totals[which], np.cumsum([len(part) for part in grams])[:-1])
        planes = pa.array([_planes(answer) for answer in answers], pa.binary())
        words = pa.array([int(totals.sum())] * len(grams), pa.int64())
        return pa.table({"n": group["n"], "part": group["part"], "chunk": group["chunk"], "totals": planes, "words": words})

    def answered(asked: DataFrame) -> DataFrame:
        return written(asked.groupBy("n", "part").applyInArrow(counted, ANSWERS), "ngram-counts")

    sent = "n int, part int, chunk int, grams binary, counts binary"
    answers = answered(placed.groupBy("chunk").applyInArrow(short_grams, sent))
    for n in range(3, order + 1):
        known = placed.groupBy("chunk").cogroup(answers.groupBy("chunk"))
        answers = answers.unionByName(answered(known.applyInArrow(longer_grams(n), sent)))
    corpus = answers.where("n = 1").groupBy("part").agg(F.max("words").alias("words")).agg(F.sum("words")).first()[0] or 0

    def scored(group: pa.Table, answer: pa.Table) -> pa.Table:
        words = Words(group["text"].combine_chunks())
        score = before = np.zeros(len(words.hashes))
        for n, count in enumerate(_counts(words, answer, order, min_count), 1):
            if n == 1:
                score = np.log(count / corpus) if len(count) else score
            else:
                last = grams_within(words.first, n) + n - 1
                often = last[count[last] >= min_count]
                longer = np.log(count[often] / before[often - 1])
                score[last] += math.log(backoff)
                score[often] = longer
            before = count
        sums = np.diff(np.append(0, np.cumsum(score))[words.first])
        sums[words.counts == 0] = 0
        mean = pa.array(sums / np.maximum(words.counts, 1), mask=words.counts == 0)
        return pa.table({"doc_id": group["doc_id"], "n_words": words.counts, "log_score": sums, "mean_log_score": mean})

    return placed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(scored, SCORES)
