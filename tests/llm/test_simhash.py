import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tillflow.llm import simhash
from tillflow.llm.simhash import close_pairs, similar_texts


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, distance):
    root = {i: i for i in prints}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= distance]
    for _ in prints:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


@pytest.mark.parametrize("leaf", [30, 1 << 15])
def test_components_equal_brute_force(spark, leaf):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "One", "two Words", "Été  ÉTÉ x\x0bY z", "\x85a b\xa0c d e"]
    for _ in range(14):
        base = [rng.choice("abcdefghij") + rng.choice("klmnop") for _ in range(rng.choice([3, 60, 400]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts.append("very long " * 30_000)
    docs = [(i * 37 % 1009, text, 1) for i, text in enumerate(texts)]
    prints = {i: fingerprint(text) for i, text, _ in docs}
    roots = smallest_reachable(prints, 2)
    frame = spark.createDataFrame(docs + docs[3:6], "doc_id long, text string, fingerprint int")
    found = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in similar_texts(frame, leaf=leaf).collect()]
    want = [(i, prints[i], roots[i]) for i, _, _ in docs + docs[3:6]]
    assert sorted(found) == sorted(want)


def test_trie_finds_all_close_pairs(monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(simhash, "BLOCK", 100)
    for distance in (0, 1, 2, 3):
        centres = rng.integers(0, 1 << 63, 12, np.uint64)
        x = np.unique([c ^ np.uint64(1 << int(i)) ^ np.uint64(1 << int(j)) for c in centres for i, j in rng.integers(0, 64, (20, 2))])
        pairs = {(i, j) for i, j in combinations(range(len(x)), 2) if (int(x[i]) ^ int(x[j])).bit_count() <= distance}
        assert set(zip(*close_pairs(x, 0, 0, distance).tolist(), strict=True)) == pairs
        half = int(np.searchsorted(x, np.uint64(1 << 63)))
        if 0 < half < len(x):
            across = {(i, j) for i, j in pairs if i < half <= j}
            assert set(zip(*close_pairs(x, half, 1, distance).tolist(), strict=True)) == across


def test_rows_without_id_and_empty_table(spark):
    frame = spark.createDataFrame([(None, "a b c"), (4, "A b c"), (None, "x y z w")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in similar_texts(frame).collect()} == {(None, 4), (4, 4), (None, None)}
    assert similar_texts(frame.limit(0)).collect() == []
