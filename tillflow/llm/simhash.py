"""Groups of texts whose SimHash fingerprints differ in a few bits, found by joining a binary trie with itself.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of all word shingles of
a text. The distinct fingerprints form a binary trie. Pairs of its nodes are walked down together:
the bits in which their paths differ are added up, and a pair beyond the allowed number is dropped
with everything below it. The top of the trie is a table of node pairs, which Spark takes down a few
levels at a time until the fingerprints under a pair fit one task; the rest of the walk happens there.

Equal fingerprints are one leaf, so a large group of copies costs no more than a single text. A
fingerprint has a fixed number of neighbours within a distance, so pairs grow with the number of
fingerprints, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import components
from tillflow.llm.storage import written
from tillflow.llm.textbytes import text_slices
from tillflow.operators.skew import hot_keys, join_splitting_hot_keys

SHINGLE = 3
SEED = 42
#: Bits that node pairs move down between two looks at their sizes, and fingerprints that one task joins.
STEP, LEAF = 4, 1 << 15
#: Pairs of nodes with at most this many pairs of fingerprints are compared without further descent.
DIRECT = 16
#: Pairs of fingerprints compared at once.
BLOCK = 1 << 22


def _shingle_hashes(text: bytes) -> list[int]:
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(SHINGLE, len(words))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[i:j], SEED) for i, j in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text the 64 bits set in over half of its hashes, which stand one text after the other."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, (np.cumsum(counts) - counts)[some], axis=0, dtype=np.int64)
        out[some] = np.packbits(2 * ones > counts[some, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (a long with the 64 bits) of every row; texts without words have zero."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 20):
            found = [_shingle_hashes(text or b"") for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            counts = np.array([len(hashes) for hashes in found], np.int64)
            hashes = np.fromiter((h for own in found for h in own), np.uint64, counts.sum())
            bits = majority_bits(hashes, counts).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits)], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, fingerprint long")


def _node(depth: Column | int) -> Column:
    """The trie node above a fingerprint: its first `depth` bits, at least one."""
    return F.call_function("shiftrightunsigned", F.col("fingerprint"), F.lit(64) - depth)


def _node_pairs(keys: DataFrame, distance: int, leaf: int) -> DataFrame:
    """(depth, a, b), a <= b: pairs of nodes within the distance that together hold at most `leaf` fingerprints.

    Every pair of fingerprints within the distance is below exactly one of them.
    """
    spark = keys.sparkSession
    steps = [(i, j) for i in range(1 << STEP) for j in range(1 << STEP) if (i ^ j).bit_count() <= distance]
    children = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps])
    down = lambda side, child: F.shiftleft(F.col(side), STEP) + F.col(child)
    pairs, ready = spark.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")), None
    for depth in range(STEP, 65, STEP):
        inside = keys
        if depth > STEP:
            open_nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            inside = keys.withColumn("node", _node(depth - STEP)).join(open_nodes, "node", "left_semi")
        sizes = written(inside.groupBy(_node(depth).alias("node")).agg(F.count("*").alias("n")), "trie-nodes")
        size_of = [sizes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab"]
        met = (
            pairs.select("a", "b", F.explode(children).alias("child"))
            .select("a", "b", "child.*")
            .select(down("a", "i").alias("a"), down("b", "j").alias("b"))
            .where((F.col("a") <= F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .join(size_of[0], "a")
            .join(size_of[1], "b")
        )
        total = F.when(F.col("a") == F.col("b"), F.col("n_a")).otherwise(F.col("n_a") + F.col("n_b"))
        met = written(met.select(F.lit(depth).alias("depth"), "a", "b", (total <= leaf).alias("fits")), "node-pairs")
        fitting = met.where("fits").select("depth", "a", "b")
        ready = ready.union(fitting) if ready else fitting
        pairs = met.where("not fits").select("a", "b")
        if pairs.isEmpty():
            break
    return ready


def _direct(x: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Positions (i, j), i < j, of all close fingerprints below some node pairs."""
    many = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
    block = np.cumsum(many) // BLOCK
    for own in np.split(np.arange(len(many)), np.flatnonzero(np.diff(block)) + 1):
        count = many[own]
        pair = np.repeat(own, count)
        k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        width = (nodes[3] - nodes[2])[pair]
        i, j = nodes[0][pair] + k // width, nodes[2][pair] + k % width
        near = (i < j) & (np.bitwise_count(x[i] ^ x[j]) <= distance)
        yield np.array([i[near], j[near]])


def close_pairs(x: np.ndarray, second: int, depth: int, distance: int) -> np.ndarray:
    """Positions (i, j), i < j, of the fingerprints in `x` (sorted, distinct) that differ in at most `distance` bits.

    `x` holds what is below two nodes at `depth`, the second from position `second` on, and only
    pairs between the two count; with `second` 0 it is one node, joined with itself. A pair of nodes
    is a column of `nodes`: the positions where each of the two begins and ends, and the bits in which they differ.
    """
    differ = int(np.bitwise_count((x[0] ^ x[-1]) >> np.uint64(64 - depth))) if depth else 0
    nodes = np.array([[0], [second or len(x)], [second], [len(x)], [differ]])
    found = [np.zeros((2, 0), np.int64)]
    for bit in range(63 - depth, -2, -1):
        small = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= DIRECT
        found += _direct(x, nodes[:, small], distance)
        nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            break
        ones = np.append(0, np.cumsum((x >> np.uint64(bit)) & np.uint64(1)).astype(np.int64))
        a, b = (end - (ones[end] - ones[start]) for start, end in (nodes[:2], nodes[2:4]))
        one_node = nodes[0] == nodes[2]
        down = [
            [nodes[0], a, nodes[2], b, nodes[4]],
            [a, nodes[1], b, nodes[3], nodes[4]],
            [nodes[0], a, b, nodes[3], nodes[4] + 1],
            [a, np.where(one_node, a, nodes[1]), nodes[2], b, nodes[4] + 1],
        ]
        nodes = np.concatenate([np.array(child) for child in down], axis=1)
        nodes = nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= distance)]
    return np.concatenate(found, axis=1)


def _smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest one that links (a, b) lead to."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _links(keys: DataFrame, distance: int, leaf: int) -> DataFrame:
    """Links (a, b) that join the same fingerprints into components as all pairs within the distance do."""

    def walk(key: tuple, group: pa.Table) -> pa.Table:
        depth, a, b = (value.as_py() for value in key)
        x = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        second = 0 if a == b else int(np.searchsorted(x, np.uint64((b % (1 << depth)) << (64 - depth))))
        root = _smallest_reachable(len(x), *close_pairs(x, second, depth, distance))
        moved = np.flatnonzero(root != np.arange(len(x)))
        return pa.table({"a": x[moved].view(np.int64), "b": x[root[moved]].view(np.int64)})

    pairs = _node_pairs(keys, distance, leaf)
    depths = [row.depth for row in pairs.select("depth").distinct().collect()]  # at most 64 / STEP
    if not depths:
        return keys.sparkSession.createDataFrame([], "a long, b long")
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("a", "b"))).alias("node"))
    placed = keys.select("fingerprint", F.explode(F.array(*map(F.lit, depths))).alias("depth")).withColumn("node", _node(F.col("depth")))
    return placed.join(sides, ["depth", "node"]).groupBy("depth", "a", "b").applyInArrow(walk, "a long, b long")


def similar_texts(docs: DataFrame, distance: int = 2, leaf: int = LEAF) -> DataFrame:
    """doc_id, fingerprint (long) and component_id (smallest doc_id reachable over links) of every row.

    Texts are linked if their fingerprints differ in at most `distance` bits. Words are separated by
    ASCII white space, A-Z are lower-cased, and a text of fewer than three words is one shingle.
    Null, empty and blank texts have the fingerprint zero and are linked like any other. Texts are
    hashed whole, however long. Repeated rows appear as often as they occur. Rows without a doc_id
    take part but name no component: one that has no doc_id at all has a null component_id. Other
    columns are ignored. An empty table gives an empty result.
    """
    prints = written(fingerprints(docs), "fingerprints")
    keys = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(_links(keys.select("fingerprint"), distance, leaf)).withColumnRenamed("a", "fingerprint")
    rooted = written(
        keys.join(roots, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")),
        "rooted-fingerprints",
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = written(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint-classes")
    hot = hot_keys(prints, "fingerprint", prints.count())
    return join_splitting_hot_keys(prints, classes, "fingerprint", written(hot, "hot-fingerprints")).select(
        "doc_id", "fingerprint", "component_id"
    )
