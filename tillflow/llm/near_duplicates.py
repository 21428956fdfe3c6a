"""Classes of near-duplicate documents by ProbMinHash over weighted word shingles.

A document is the multiset of its runs of five words. Each shingle sends arrivals of a Poisson
process whose rate is its count; every arrival picks a slot, and a slot keeps the shingle that came
first. Two documents agree in a slot with a probability equal to their probability Jaccard
similarity, which for texts without repeated shingles is the usual Jaccard similarity.

Documents that agree in all slots of some band meet in a bucket. There the sketches propose the
links of a maximum spanning forest, so a bucket gives fewer links than it has members. Proposed
links are verified on the full texts, and linked documents form a part. Where a rejected link leaves
its ends apart, the parts around it are compared text by text, all but the largest with every other
one, so that no link between two parts is missed. Copies with the same words are put together before
any of this.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import components
from tillflow.llm.storage import written
from tillflow.llm.textbytes import Words, gram_hashes, grams_within, mixed, ranges, text_slices

SHINGLE = 5
#: 24 bands of 6 slots: texts of similarity 0.8 meet in a bucket with a probability of 0.999.
BANDS, ROWS = 24, 6
SLOTS = BANDS * ROWS
#: Four standard errors of a sketch's estimate; links that far below the limit are still verified.
MARGIN = 0.13
#: Members of a bucket whose sketches are compared in one task.
BLOCK = 1 << 14
#: Larger buckets are dealt again, by two further slots, this many times; each deal keeps two texts of similarity 0.8 together with a probability of 0.64.
DEALS = 8
#: Members that all blocks of a bucket share if even that leaves too many.
PIVOTS = 32
#: Words of the texts that one task compares with each other.
BLOCK_WORDS = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle; a shorter text is one shingle of all its words."""
    at = grams_within(words.first, SHINGLE)
    hashes = gram_hashes(words.hashes, SHINGLE)[at]
    owner = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        owner = np.append(owner, short)
        hashes = np.append(hashes, _whole(words)[short])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    opens = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(hashes) != 0))[: len(owner)])
    return owner[opens], hashes[opens], np.diff(np.append(opens, len(owner)))


def _whole(words: Words) -> np.ndarray:
    """A hash of each text's words and their order."""
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    sums = np.append(np.uint64(0), np.cumsum(mixed(words.hashes + place.astype(np.uint64) * _STEP)))
    return mixed(sums[words.first[1:]] - sums[words.first[:-1]])


def sketch(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """For each text and slot 32 bits of the shingle that arrived first; texts without shingles have zeros.

    A shingle stops sending once its next arrival would come after all slots of its text are taken.
    """
    slots = np.full(texts * SLOTS, np.iinfo(np.uint64).max)
    live, time, sent = np.arange(len(owner)), np.zeros(len(owner)), 0
    while len(live):
        width = max(1, min(256, 32768 // len(live)))
        random = mixed((hashes[live, None] + np.arange(sent + 1, sent + width + 1, dtype=np.uint64) * _STEP) * _STEP)
        wait = -np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)) / counts[live, None]
        times = time[:, None] + np.cumsum(wait, axis=1)
        slot = owner[live, None] * SLOTS + (mixed(random) % np.uint64(SLOTS)).astype(np.int64)
        arrival = times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(slots, slot.ravel(), (arrival | (hashes[live, None] >> np.uint64(32))).ravel())
        last = (slots.reshape(texts, SLOTS).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        on = ~(times[:, -1] > last[owner[live]])  # untaken slots read as not-a-number
        live, time, sent = live[on], times[on, -1], sent + width
    return (slots.reshape(texts, SLOTS) & np.uint64(0xFFFFFFFF)) * np.isin(np.arange(texts), owner)[:, None]


def _sketches(docs: DataFrame) -> DataFrame:
    """doc_id, copy (hash of its words), n_words, bands (bucket keys) and sketch (a byte per slot); no rows without words."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 20):
            words = Words(batch.column("text"))
            slots = sketch(*shingles(words), batch.num_rows)
            bands = np.arange(BANDS, dtype=np.uint64) * _STEP + np.zeros((batch.num_rows, 1), np.uint64)
            for row in range(ROWS):
                bands = mixed((bands ^ slots[:, row::ROWS]) * _STEP)
            sketched = mixed(slots * _STEP).astype(np.uint8)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
            columns = [batch.column("doc_id"), pa.array(_whole(words).view(np.int64)), pa.array(words.counts), lists]
            columns.append(pa.array([row.tobytes() for row in sketched], pa.binary()))
            found = pa.record_batch(columns, names=["doc_id", "copy", "n_words", "bands", "sketch"])
            yield found.filter(pa.array(words.counts > 0))

    return docs.mapInArrow(of, "doc_id long, copy long, n_words long, bands array<long>, sketch binary")


def _forest(sketches: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links of a maximum spanning forest of a bucket's members, by estimated similarity.

    Members that surely resemble the first one are linked to it at once. Then each part but the
    largest links to its most similar outsider, until none has one of similarity `least`.
    """
    agree = lambda i: np.count_nonzero(sketches == sketches[i], axis=1) / sketches.shape[1]
    part = np.arange(len(sketches))
    sure = np.flatnonzero(agree(0) >= 1 - (1 - least) / 3)
    yield from ((i, 0) for i in sure.tolist() if i)
    part[sure] = -1
    near = {i: agree(i) for i in np.flatnonzero(part >= 0).tolist()}
    while near:
        best: dict[int, tuple[float, int, int]] = {}
        for i, similar in near.items():
            outside = np.where(part != part[i], similar, -1.0)
            j = int(np.argmax(outside))
            if outside[j] >= least:
                best[part[i]] = max(best.get(part[i], (0.0, 0, 0)), (outside[j], -i, j))
        if not best:
            return
        for _, i, j in best.values():
            if part[-i] != part[j]:
                yield -i, j
                old, new = max(part[-i], part[j]), min(part[-i], part[j])
                part[part == old] = new
        near = {i: similar for i, similar in near.items() if part[i] >= 0}


def _propose(least: float):
    """Links within each bucket of a partition sorted by bucket."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                held.append(batch)
            if not held:
                continue
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            bucket = table.column("bucket").to_numpy()
            edges = np.append(np.flatnonzero(np.append(True, np.diff(bucket) != 0)), len(bucket))
            if batch is not None:
                held, edges = [table.slice(int(edges[-2]))], edges[:-1]
            ids = table.column("doc_id").to_numpy()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SLOTS)
            sizes, starts = np.diff(edges), edges[:-1]
            pairs = starts[sizes == 2]
            alike = pairs[np.count_nonzero(sketches[pairs] == sketches[pairs + 1], axis=1) >= least * SLOTS]
            links = {(a, b) if a < b else (b, a) for a, b in zip(ids[alike].tolist(), ids[alike + 1].tolist(), strict=True)}
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                own = ids[start : start + size]
                found = _forest(sketches[start : start + size], least)
                links.update(tuple(sorted((int(own[i]), int(own[j])))) for i, j in found)
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return of


def _candidates(sketches: DataFrame, least: float, block: int) -> DataFrame:
    """Links (a, b) between documents with different words that the sketches find similar."""
    firsts = sketches.groupBy("copy", "n_words").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    members = sketches.join(firsts, "doc_id").select("doc_id", F.explode("bands").alias("bucket"))
    sized = lambda rows: rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(sized(members), "buckets")
    small = members.join(shared.where(F.col("n") <= block), "bucket").select("doc_id", "bucket")

    deals = F.explode(F.array(*[F.struct(F.lit(k).alias("deal"), F.substring("sketch", 1 + k * (SLOTS // DEALS), 2).alias("slots")) for k in range(DEALS)]))
    large = members.join(shared.where(F.col("n") > block), "bucket").join(sketches.select("doc_id", "sketch"), "doc_id")
    dealt = large.select("doc_id", "bucket", deals.alias("to")).select("doc_id", F.xxhash64("bucket", "to.deal", "to.slots").alias("bucket"))
    blocks, chance = F.ceil(F.col("n") / block).cast("int"), F.xxhash64("doc_id", "bucket")
    own = F.when(F.pmod(chance, F.col("n")) < PIVOTS, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64(chance), blocks).cast("int")))
    dealt = dealt.join(sized(dealt), "bucket").select("doc_id", "bucket", F.explode(own).alias("block"))
    placed = small.union(dealt.select("doc_id", F.xxhash64("bucket", "block").alias("bucket")))
    with_sketch = placed.join(sketches.select("doc_id", "sketch"), "doc_id").select("bucket", "doc_id", "sketch")
    return with_sketch.repartition("bucket").sortWithinPartitions("bucket", "doc_id").mapInArrow(_propose(least), "a long, b long").distinct()


def probability_jaccard(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> float:
    """The similarity of two weighted sets, each given as sorted distinct keys and their weights.

    The sum, over common keys i, of 1 / sum over all keys j of max(x[j] / x[i], y[j] / y[i]).
    """
    keys = np.union1d(x[0], y[0])
    a, b = np.zeros(len(keys)), np.zeros(len(keys))
    a[np.searchsorted(keys, x[0])], b[np.searchsorted(keys, y[0])] = x[1], y[1]
    common = (a > 0) & (b > 0)
    with np.errstate(divide="ignore"):
        ratio = a / b
    order = np.argsort(ratio)
    upto = np.searchsorted(ratio[order], ratio[common], side="right")
    a_after, b_before = a.sum() - np.append(0, np.cumsum(a[order])), np.append(0, np.cumsum(b[order]))
    return float((1 / (a_after[upto] / a[common] + b_before[upto] / b[common])).sum())


def _verified(links: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The links whose texts have at least this similarity."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sides = []
            for column in ("text", "other"):
                owner, hashes, counts = shingles(Words(batch.column(column)))
                at = np.searchsorted(owner, np.arange(batch.num_rows + 1))
                sides.append([(hashes[i:j], counts[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)])
            alike = [probability_jaccard(x, y) >= similarity for x, y in zip(*sides, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    first = docs.select(F.col("doc_id").alias("a"), "text")
    second = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))
    return links.join(first, "a").join(second, "b").select("a", "b", "text", "other").mapInArrow(of, "a long, b long")


def _between_parts(similarity: float):
    """Links that join different parts among some texts: of the marked ones with all others."""

    def of(group: pa.Table) -> pa.Table:
        n, ids = group.num_rows, group["doc_id"].to_pylist()
        owner, hashes, counts = shingles(Words(group["text"].combine_chunks()))
        edges = np.searchsorted(owner, np.arange(n + 1))
        share = counts / np.bincount(owner, counts, n)[owner]
        once = np.bincount(owner, counts > 1, n) == 0
        distinct = np.diff(edges)
        order = np.argsort(hashes, kind="stable")
        listed, found_in, listed_share = hashes[order], owner[order], share[order]
        own = lambda i: (hashes[edges[i] : edges[i + 1]], counts[edges[i] : edges[i + 1]])
        part = np.unique(group["part"].to_numpy(), return_inverse=True)[1]
        links = []
        for i in np.flatnonzero(group["marked"].to_numpy(zero_copy_only=False)).tolist():
            at = slice(edges[i], edges[i + 1])
            start = np.searchsorted(listed, hashes[at])
            many = np.searchsorted(listed, hashes[at], side="right") - start
            entry = ranges(start, many)
            # Both are upper limits of the similarity; the second is exact for texts without repeated shingles.
            most = np.bincount(found_in[entry], np.minimum(np.repeat(share[at], many), listed_share[entry]), n)
            common = np.bincount(found_in[entry], minlength=n)
            most = np.where(once & once[i], common / (distinct + distinct[i] - common), most)
            for j in np.flatnonzero((most >= similarity - 1e-9) & (part != part[i])).tolist():
                if part[j] != part[i] and probability_jaccard(own(i), own(j)) >= similarity:
                    links.append((ids[i], ids[j]))
                    part[part == part[j]] = part[i]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return of


def _missed(apart: DataFrame, proposed: DataFrame, roots: DataFrame, sketches: DataFrame, docs: DataFrame, similarity: float, block_words: int) -> DataFrame:
    """Further links between the parts of groups that proposed links hold together but verified ones do not.

    The texts of a group are dealt to tasks in blocks: each block of all members meets each block of
    those outside the largest part.
    """
    groups = components(proposed)
    members = groups.select(F.col("a").alias("doc_id"), F.col("root").alias("group"))
    members = members.union(groups.select("root", "root").distinct())
    open_groups = apart.select(F.col("a").alias("doc_id")).join(members, "doc_id").select("group").distinct()
    members = (
        members.join(open_groups, "group", "left_semi")
        .join(roots.withColumnRenamed("a", "doc_id"), "doc_id", "left")
        .join(sketches.select("doc_id", "n_words").distinct(), "doc_id")
        .select("group", "doc_id", F.coalesce("root", "doc_id").alias("part"), "n_words")
    )
    members = written(members, "split-groups")
    parts = members.groupBy("group", "part").agg(F.sum("n_words").alias("n"))
    sizes = parts.groupBy("group").agg(F.sum("n").alias("n"), F.max(F.struct("n", "part")).alias("largest"))
    blocks = lambda words: F.greatest(F.lit(1), F.ceil(words / block_words)).cast("int")
    sized = members.join(sizes.select("group", blocks(F.col("n")).alias("rows"), blocks(F.col("n") - F.col("largest.n")).alias("columns"), F.col("largest.part").alias("largest")), "group")
    row, column = F.pmod(F.xxhash64("doc_id"), "rows").cast("int"), F.pmod(F.xxhash64("doc_id", F.lit(1)), "columns").cast("int")
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    every = sized.select("group", "doc_id", "part", row.alias("row"), upto("columns").alias("column"), F.lit(False).alias("marked"))
    outside = sized.where("part != largest").select("group", "doc_id", "part", upto("rows").alias("row"), column.alias("column"), F.lit(True).alias("marked"))
    placed = written(every.union(outside), "compared-texts")
    return placed.join(docs, "doc_id").groupBy("group", "row", "column").applyInArrow(_between_parts(similarity), "a long, b long")


def _roots(sketches: DataFrame, docs: DataFrame, similarity: float, block: int, block_words: int) -> DataFrame:
    """(a, root) for the linked documents, as `components` gives it."""
    proposed = written(_candidates(sketches, similarity - MARGIN, block), "proposed-links")
    verified = written(_verified(proposed, docs, similarity), "verified-links")
    roots = components(verified)
    of = [roots.select(F.col("a").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab"]
    apart = (
        proposed.join(verified, ["a", "b"], "left_anti")
        .join(of[0], "a", "left")
        .join(of[1], "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    )
    apart = written(apart.select("a", "b"), "rejected-links")
    if apart.isEmpty():
        return roots
    missed = written(_missed(apart, proposed, roots, sketches, docs, similarity, block_words), "missed-links")
    return roots if missed.isEmpty() else components(roots.select("a", F.col("root").alias("b")).union(missed))


def duplicate_classes(docs: DataFrame, similarity: float = 0.8, block: int = BLOCK, block_words: int = BLOCK_WORDS) -> DataFrame:
    """doc_id and class_id (the smallest doc_id of its class) for each document.

    Documents are in one class if a chain of links joins them, each between texts of at least this
    similarity. Words are compared as in `Words`. A document without words (null, empty, only
    punctuation) is a class of its own. Rows repeated as a whole appear once; rows without doc_id
    are left out; other columns are ignored. Texts are compared whole, however long.

    `block` members of a bucket and `block_words` words of texts are compared in one task.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sketches = written(_sketches(docs), "sketches")
    roots = _roots(sketches, docs, similarity, block, block_words)
    firsts = sketches.groupBy("copy", "n_words").agg(F.min("doc_id").alias("first"))
    first_of = sketches.select("doc_id", "copy", "n_words").join(firsts, ["copy", "n_words"]).select("doc_id", "first")
    classes = first_of.join(roots.withColumnRenamed("a", "first"), "first", "left").select(
        "doc_id", F.coalesce("root", "first").alias("class_id")
    )
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")).distinct()
