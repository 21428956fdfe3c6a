import random

import numpy as np
import pyarrow as pa
import pytest

from tillflow.llm.passages import RUN_BYTES, _compare_strings, anchored_runs, copied_runs, remove_repeats


def by_hand(docs, length):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.add(raw[i : i + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    return out


@pytest.mark.parametrize(("length", "partitions"), [(100, 3), (40, 11)])
def test_equals_brute_force(spark, length, partitions):
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choice("abcdefé ñ,") for _ in range(n))
    shared = [noise(rng.randint(length - 5, 4 * length)) for _ in range(6)]
    texts = [None, "", "x" * 3000, noise(length), "ab" * 700, "x" * 500] + [shared[0] * 3]
    for _ in range(120):
        parts = [noise(rng.randint(0, 150)) + rng.choice(shared)[rng.randint(0, 9) :] for _ in range(rng.randint(0, 4))]
        texts.append("".join([*parts, noise(rng.randint(0, 90))]))
    texts += texts[20:50]
    docs = [(7 * i % 1009, text) for i, text in enumerate(texts)]
    want = by_hand(docs, length)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        frame = spark.createDataFrame(docs + docs[30:33], "doc_id long, text string").repartition(partitions)
        rows = remove_repeats(frame, length).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(rows) == len(docs) + 3
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == want


def test_odd_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "a" * 300, 1), (1, "b" * 50, None)], "doc_id long, text string, anchor int")
    rows = sorted((r.anchor or 0, r.n_removed, bytes(r.kept)) for r in remove_repeats(docs).collect())
    assert rows == [(0, 0, b"b" * 50), (1, 0, b"a" * 300)]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_a_common_phrase_does_not_tie_unrelated_texts_together():
    rng = random.Random(1)
    noise = lambda: bytes(rng.randrange(97, 123) for _ in range(150))
    phrase = b"of the United States "
    texts = [noise() + phrase + noise() for _ in range(500)]
    offsets = np.cumsum([0, *map(len, texts)])
    _, _, anchors = anchored_runs(np.frombuffer(b"".join(texts), np.uint8), offsets, 100)
    assert len(set(anchors.tolist())) == len(anchors)


def test_strings_of_a_common_anchor_leave_in_small_batches():
    rng = random.Random(2)
    bodies = [bytes(rng.randrange(256) for _ in range(180)) for _ in range(2000)]
    n = len(bodies)
    columns = [pa.array([7] * n), pa.array(range(n)), pa.array([0] * n, pa.int32()), pa.array(bodies, pa.binary())]
    batches = list(_compare_strings(100, 40)([pa.record_batch(columns, names=["anchor", "doc_id", "start", "body"])]))
    texts = [sum(map(len, batch.column("texts").drop_null().to_pylist())) for batch in batches]
    assert sum(texts) == n * 81 * 100
    assert max(texts) < 6_000_000


def test_runs_leave_their_text_a_few_at_a_time():
    raw = np.random.default_rng(3).integers(97, 123, 1 << 20).astype(np.uint8)
    starts, strings, _ = anchored_runs(raw, np.array([0, len(raw)]), 100)
    lengths = strings + 99
    pieces = list(copied_runs(raw, starts, lengths))
    assert len(pieces) > 2
    assert max(len(spans) for _, _, spans in pieces) <= RUN_BYTES + lengths.max()
    copied = [spans[a:b].tobytes() for _, ends, spans in pieces for a, b in zip(ends[:-1], ends[1:], strict=True)]
    assert copied == [raw[a : a + n].tobytes() for a, n in zip(starts, lengths, strict=True)]
