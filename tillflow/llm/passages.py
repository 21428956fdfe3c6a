"""Exact removal of long repeated passages from a corpus, with a distributed sparse suffix array.

A string of `length` bytes repeats if it also starts earlier: in a document with a smaller id, or
further up in the same one. Sorting every suffix of the corpus would need many times its size, so
suffixes are compared in two steps:

1. Each string of `length` bytes has one anchor, its short substring with the smallest hash. Strings
   that follow each other mostly share it and form a run; equal strings have equal anchors. Runs are
   range-partitioned by sampled splitters on (anchor, text) and sorted. A run that equals its
   predecessor in the order repeats as a whole, and a run whose anchor is found nowhere else is new.
2. What is left are the edges of repeated passages. Their single suffixes are range-partitioned by
   their leading bytes and sorted in the same way, and neighbours are compared.

A group of equal rows may be cut by a splitter. Then the next bucket's first rows are compared with
the last row of the bucket before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.textbytes import flat_bytes, mixed, ranges, run_hashes, text_slices

#: Strings must be at least this long.
SHORTEST = 32

#: Strings that travel in one Arrow batch, and runs to compare for each part of the strings that meet across buckets.
STRINGS_AT_ONCE, RUNS_PER_PART = 50_000, 10_000

#: Bytes of runs that are copied out of texts at a time. Runs overlap, so together they can be several times their text.
RUN_BYTES = 1 << 20

_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95
_HIGH = np.uint64(0xFFFFFFFF00000000)


def anchor_bytes(length: int) -> int:
    """Bytes of an anchor: the largest power of two up to half of `length`.

    Short anchors are common phrases, which ever more unrelated texts share as a corpus grows.
    """
    return 1 << (length.bit_length() - 2)


def _anchor_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` bytes from each position on, doubling the length at each step."""
    out, width = _BYTE[raw], 1
    while width < size:
        out = out[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + out[width:]
        width *= 2
    return mixed(out)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def anchored_runs(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and anchor hash of each run of strings of `length` bytes, text by text."""
    strings = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = ranges(offsets[:-1], strings)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    size = anchor_bytes(length)
    hashes = _anchor_hashes(raw, size)
    # The leftmost smallest hash: its upper half decides, then the position in the lower half.
    places = _smallest((hashes & _HIGH) | np.arange(len(hashes), dtype=np.uint64), length - size + 1)
    anchors = (places[starts] & ~_HIGH).astype(np.int64)
    opens = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)))
    return starts[opens], np.diff(np.append(opens, len(starts))), hashes[anchors[opens]]


PLACES, PLACE_TYPES = ("doc_id", "start", "strings"), "doc_id long, start int, strings int"
PACKED, PACKED_TYPES = ("part", "ids", "starts", "texts"), "part int, ids binary, starts binary, texts binary"
RUNS = "anchor long, body long, doc_id long, start int, strings int"


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of all texts, with hashes of their anchor and of the text they span."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 18):
            raw, offsets = flat_bytes(batch.column("text"))
            starts, strings, anchors = anchored_runs(raw, offsets, length)
            owner = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.record_batch(
                [
                    pa.array(anchors.view(np.int64)),
                    pa.array(run_hashes(raw, starts, strings + length - 1).view(np.int64)),
                    batch.column("doc_id").take(pa.array(owner)),
                    pa.array((starts - offsets[owner]).astype(np.int32)),
                    pa.array(strings.astype(np.int32)),
                ],
                names=["anchor", "body", "doc_id", "start", "strings"],
            )

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(of, RUNS)


def _compare_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From a sorted bucket: runs that equal an earlier one, and runs to compare string by string.

    The latter are the first runs of each text whose anchor has several texts, or lies at an edge
    of the bucket, where the neighbour may have more. One row is held back from batch to batch.
    """
    held: pa.RecordBatch | None = None  # the last first run, and whether it is already given out
    given, edge = False, None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        anchor, body, doc_id, start = (batch.column(i).to_numpy() for i in range(4))
        edge = anchor[0] if edge is None else edge
        other = np.append(True, np.diff(anchor) != 0) | np.append(True, np.diff(body) != 0)
        copy = ~other & np.append(False, (np.diff(doc_id) != 0) | (np.diff(start) != 0))
        first = np.flatnonzero(other)
        alike = np.diff(anchor[first]) == 0
        shown = np.append(alike, False) | np.append(False, alike) | (anchor[first] == edge)
        now_given = bool(shown[-1]) or (len(first) == 1 and given)
        if given:
            shown[0] = False
        out = np.concatenate([np.flatnonzero(copy), first[shown]])
        yield batch.take(pa.array(out)).append_column("repeats", pa.array(np.arange(len(out)) < copy.sum()))
        held, given = batch.slice(int(first[-1]), 1), now_given
    if held is not None and not given:
        yield held.append_column("repeats", pa.array([False]))


def copied_runs(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The bytes of each run raw[start:start + length], about RUN_BYTES at a time: which runs, where each ends (from 0), their bytes."""
    group = np.cumsum(lengths) // RUN_BYTES
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(starts)]
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        some = slice(first, last)
        yield some, np.append(0, np.cumsum(lengths[some])), raw[ranges(starts[some], lengths[some])]


def _with_text(edges: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The runs in `edges` with the bytes they span."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            raw, offsets = flat_bytes(batch.column("text"))
            runs = batch.column("runs")
            owner = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
            anchor, start, strings = runs.flatten().flatten()
            ids = batch.column("doc_id").take(pa.array(owner))
            lengths = strings.to_numpy().astype(np.int64) + length - 1
            for some, ends, spans in copied_runs(raw, offsets[owner] + start.to_numpy(), lengths):
                buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(spans)]
                body = pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)
                yield pa.record_batch([anchor[some], ids[some], start[some], body], names=["anchor", "doc_id", "start", "body"])

    by_doc = edges.groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "start", "strings")).alias("runs"))
    return docs.select("doc_id", "text").join(by_doc, "doc_id").mapInArrow(of, "anchor long, doc_id long, start int, body binary")


def equal_suffixes(raw: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the strings raw[at:at + length] equal another one, and a number for each such group.

    A multikey sort with characters of eight bytes: each step sorts, by the next character, only the
    strings that are still tied. Equal strings keep their order.
    """
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(raw) + 1,), dtype=">u8", buffer=padded, strides=(1,))
    tied, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for step in [*range(0, length - 8, 8), max(0, length - 8)]:
        character = eights[at[tied] + step].astype(np.uint64)
        order = np.lexsort((character, group))
        tied, character, group = tied[order], character[order], group[order]
        group = np.cumsum(np.append(False, (np.diff(character) != 0) | (np.diff(group) != 0))[: len(tied)])
        many = np.bincount(group)[group] > 1 if len(tied) else np.zeros(0, bool)
        tied, group = tied[many], group[many]
    return tied, group


def _compare_strings(length: int, parts: int):
    """From a sorted bucket: strings that equal an earlier one; for anchors at its edges also the others.

    The others travel packed, one row for each of `parts` ranges of string hashes.
    """

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_id, start = batch.column("doc_id").to_numpy(), batch.column("start").to_numpy()
            batch = batch.filter(pa.array(np.append(True, (np.diff(doc_id) != 0) | (np.diff(start) != 0))))  # repeated rows
            anchor, doc_id, start = (batch.column(i).to_numpy() for i in range(3))
            raw, offsets = flat_bytes(batch.column("body"))
            strings = np.diff(offsets) - length + 1
            at, run = ranges(offsets[:-1], strings), np.repeat(np.arange(len(anchor)), strings)
            place = start[run] + (at - offsets[run])
            tied, group = equal_suffixes(raw, at, length)
            repeats = np.zeros(len(at), bool)
            repeats[tied[np.append(False, np.diff(group) == 0)[: len(tied)]]] = True
            at_edge = (anchor == anchor[0]) | (anchor == anchor[-1])
            again = np.flatnonzero(repeats)
            opens = np.append(True, (np.diff(again) != 1) | (np.diff(run[again]) != 0))[: len(again)]
            first = again[opens]
            counts = np.diff(np.append(np.flatnonzero(opens), len(again)))
            yield _found(doc_id[run[first]], place[first], counts)
            alone = np.flatnonzero(~repeats & at_edge[run])
            part = run_hashes(raw, at[alone], np.full(len(alone), length)) % np.uint64(parts)
            alone, part = alone[np.argsort(part, kind="stable")], np.sort(part)
            edges = np.append(np.flatnonzero(np.append(True, np.diff(part) != 0)[: len(part)]), len(part))
            # A few parts at a time: a common anchor can make a hundred times the size of its runs.
            stops = np.flatnonzero(np.diff(edges[1:] // STRINGS_AT_ONCE)) + 1
            for first, last in zip([0, *stops], [*stops, len(edges) - 1], strict=True):
                groups = [alone[i:j] for i, j in zip(edges[first:last], edges[first + 1 : last + 1], strict=True)]
                texts = [raw[ranges(at[group], np.full(len(group), length))].tobytes() for group in groups]
                ids, starts = ([values[group].tobytes() for group in groups] for values in (doc_id[run], place.astype(np.int64)))
                packed = [pa.array(part[edges[first:last]].astype(np.int32)), *(pa.array(column, pa.binary()) for column in (ids, starts, texts))]
                nothing = [pa.nulls(len(groups), kind) for kind in (pa.int64(), pa.int32(), pa.int32())]
                yield pa.record_batch([*nothing, *packed], names=[*PLACES, *PACKED])

    return of


def _found(doc_id: np.ndarray, start: np.ndarray, strings: np.ndarray) -> pa.RecordBatch:
    places = [pa.array(doc_id), pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int32))]
    return pa.record_batch([*places, pa.nulls(len(doc_id), pa.int32()), *[pa.nulls(len(doc_id), pa.binary())] * 3], names=[*PLACES, *PACKED])


def _compare_across(length: int):
    """From the packed strings of one part, those that equal an earlier one."""

    def of(group: pa.Table) -> pa.Table:
        doc_id, start = (np.frombuffer(b"".join(group[name].to_pylist()), np.int64) for name in ("ids", "starts"))
        raw = np.frombuffer(b"".join(group["texts"].to_pylist()), np.uint8)
        order = np.lexsort((start, doc_id))
        doc_id, start = doc_id[order], start[order]
        tied, same = equal_suffixes(raw, order * length, length)
        moved = (np.diff(doc_id[tied]) != 0) | (np.diff(start[tied]) != 0)  # else a repeated row
        repeats = tied[np.append(False, (np.diff(same) == 0) & moved)[: len(tied)]]
        return pa.table({"doc_id": doc_id[repeats], "start": start[repeats].astype(np.int32), "strings": np.ones(len(repeats), np.int32)})

    return of


def repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, start, strings: from byte `start` on, so many neighbouring strings of `length` bytes each start earlier too."""
    keys = ["anchor", "body", "doc_id", "start"]
    runs = _runs(docs, length).repartitionByRange(*keys).sortWithinPartitions(*keys)
    compared = written(runs.mapInArrow(_compare_runs, f"{RUNS}, repeats boolean"), "repeated-runs")
    keys.remove("body")
    open_runs = compared.where("not repeats")
    edges = _with_text(open_runs, docs, length).repartitionByRange(*keys).sortWithinPartitions(*keys)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), open_runs.count() // RUNS_PER_PART)
    strings = written(edges.mapInArrow(_compare_strings(length, parts), f"{PLACE_TYPES}, {PACKED_TYPES}"), "repeated-strings")
    across = strings.where("part is not null").groupBy("part").applyInArrow(_compare_across(length), PLACE_TYPES)
    found = compared.where("repeats").select(*PLACES).union(strings.where("part is null").select(*PLACES))
    return found.union(across)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """`docs` with n_bytes, n_removed, n_spans and `kept`: the text's bytes outside repeated strings.

    Texts count as UTF-8 bytes, null as empty. A byte goes if a string of `length` bytes around it
    also starts earlier in the corpus, so the first copy of a passage stays; a cut may split a
    character. doc_id must identify a document: rows repeated as a whole count once, and each gets
    the same result. A row without doc_id is kept whole and compared with nothing. Input columns
    named like a result are replaced.
    """
    if length < SHORTEST:
        raise ValueError(f"length must be at least {SHORTEST}")
    results = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*results, "spans")
    names = docs.columns
    spans = repeated_strings(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "strings")).alias("spans"))

    def cut(text: bytes, starts: np.ndarray, strings: np.ndarray) -> tuple[int, int, bytes]:
        edges = np.zeros(len(text) + 1, np.int32)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + strings + length - 1, -1)
        gone = np.cumsum(edges, out=edges)[:-1] > 0
        return int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]), np.frombuffer(text, np.uint8)[~gone].tobytes()

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = batch.column("spans")
            at = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)))
            start, strings = (column.to_numpy() for column in spans.flatten().flatten())
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            rows = [
                cut(text.as_py(), start[a:b], strings[a:b]) if b > a else (0, 0, text.as_py())
                for text, a, b in zip(texts, at[:-1].tolist(), at[1:].tolist(), strict=True)
            ]
            removed, count, kept = zip(*rows, strict=True)
            found = [pc.binary_length(texts).cast(pa.int64()), pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.record_batch([*[batch.column(name) for name in names], *found], names=[*names, *results])

    schema = docs.schema
    for name, kind in zip(results, ("long", "long", "long", "binary"), strict=True):
        schema = schema.add(name, kind)
    return docs.join(spans, "doc_id", "left").select(*names, "spans").mapInArrow(of, schema)
