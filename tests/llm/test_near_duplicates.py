import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tillflow.llm.components import components
from tillflow.llm.near_duplicates import SLOTS, duplicate_classes, probability_jaccard, shingles, sketch
from tillflow.llm.textbytes import Words


def roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def weighted(text):
    _, hashes, counts = shingles(Words(pa.array([text])))
    return hashes, counts


def direct(x, y):
    x, y = dict(zip(*map(np.ndarray.tolist, x), strict=True)), dict(zip(*map(np.ndarray.tolist, y), strict=True))
    keys = x.keys() | y.keys()
    return sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in keys) for i in x.keys() & y.keys())


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    links += [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3)]
    found = {r.a: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = roots({n for link in real for n in link}, real)
    assert found == {n: r for n, r in want.items() if n != r}


def test_similarity_and_its_estimate():
    rng = random.Random(2)
    for _ in range(20):
        words = [rng.choice("abcdefgh") for _ in range(400)]
        other = [rng.choice("abcdefgh") if rng.random() < 0.03 else w for w in words]
        texts = [" ".join(words), " ".join(other)]
        exact = probability_jaccard(*map(weighted, texts))
        assert abs(exact - direct(*map(weighted, texts))) < 1e-9
        slots = sketch(*shingles(Words(pa.array(texts))), 2)
        assert abs(np.count_nonzero(slots[0] == slots[1]) / SLOTS - exact) < 0.2


@pytest.mark.parametrize("sizes", [{}, {"block": 8, "block_words": 2000}])  # the second splits buckets and groups here too
def test_classes_equal_brute_force(spark, sizes):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijk") for _ in range(4))
    texts = [None, "", "?!", "?!", "one two", "One, two!", "two one"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 120, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 3, 20])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(", ".join(copy))
    docs = [(3 * i % 2003, text) for i, text in enumerate(texts)]
    exact = {i: weighted(text) for i, text in docs if Words(pa.array([text])).counts[0]}
    links = [(a, b) for a, b in combinations(exact, 2) if np.isin(exact[a][0], exact[b][0]).any() and probability_jaccard(exact[a], exact[b]) >= 0.8]
    frame = spark.createDataFrame(docs + docs[5:9], "doc_id long, text string")
    assert sorted(map(tuple, duplicate_classes(frame, **sizes).collect())) == sorted(roots([i for i, _ in docs], links).items())


def test_groups_around_the_limit_stay_whole(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijk") for _ in range(6))
    docs, want = [], []
    for group in range(12):
        base, first = [word() for _ in range(200)], len(docs)
        for _ in range(80 if group == 0 else 30):
            copy = list(base)
            for place in rng.sample(range(200), rng.choice([2, 3, 4])):
                copy[place] = word()
            docs.append((len(docs), " ".join(copy)))
        exact = {i: weighted(text) for i, text in docs[first:]}
        links = [(a, b) for a, b in combinations(exact, 2) if probability_jaccard(exact[a], exact[b]) >= 0.8]
        want += roots(exact, links).items()
    found = duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_empty_table(spark):
    assert duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
