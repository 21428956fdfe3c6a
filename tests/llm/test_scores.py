import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillflow.llm import backoff
from tillflow.llm.backoff import backoff_scores
from tillflow.llm.queries import language_model_scores
from tillflow.llm.textbytes import Words
from tillflow.llm.toxicity import score_toxicity, train


def by_hand(texts, order, min_count, cost):
    counts, words = Counter(), 0
    for text in texts:
        w = (text or "").lower().split()
        words += len(w)
        counts.update(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))

    def score(gram):
        if len(gram) == 1:
            return math.log(counts[gram] / words)
        if counts[gram] >= min_count:
            return math.log(counts[gram] / counts[gram[:-1]])
        return math.log(cost) + score(gram[1:])

    split = [(text or "").lower().split() for text in texts]
    return [sum(score(tuple(w[max(0, i + 1 - order) : i + 1])) for i in range(len(w))) for w in split]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "CHUNK_BYTES", 1500)
    monkeypatch.setattr(backoff, "TABLE_ENTRIES", 700)
    rng = random.Random(order)
    texts = [" ".join(rng.choice(["a", "B", "c", "dé"]) + rng.choice(["", "", "x"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", texts[3], "word " * 900]
    rows = backoff_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), order, 3, 0.4).collect()
    found = {r.doc_id: r.log_score for r in rows}
    assert len(rows) == len(texts)
    assert np.allclose([found[i] for i in range(len(texts))], by_hand(texts, order, 3, 0.4))
    assert all((r.mean_log_score is None) == (r.n_words == 0) for r in rows)


def test_corpus_model_looks_two_words_back(spark, scratch):
    texts = ["a b c"] * 3 + ["d b e"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.log_score for r in language_model_scores(spark, scratch).collect()}
    assert np.allclose([found[i] for i in range(len(texts))], by_hand(texts, 3, 2, 0.4))


def test_triples_around_rare_pairs_are_not_sent():
    words = Words(pa.array(["a b c d", "b c d"]))
    pairs = np.array([0, 1, 2, 2, 0, 2, 2])  # how often the pair that ends at each word occurs
    last, hashes = backoff._sendable(words, 3, pairs, 2)
    assert last.tolist() == [3, 6] and hashes[0] == hashes[1]
    assert backoff._sendable(words, 3, pairs, 1)[0].tolist() == [2, 3, 6]


def test_empty_corpus(spark):
    assert backoff_scores(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    row = backoff_scores(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert tuple(row) == (1, 0, 0.0, None)


def test_classifier_finds_held_out_texts(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
        toxic = int(i % 4 == 0)
        if toxic:  # made-up words that stand for insults
            words[rng.randrange(60)] = f"zorgle{rng.choice('abc')}"
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = train(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(scores) == 602 and scores[900].score == scores[901].score < 0.5
    assert sum(scores[i].predicted == toxic for i, _, toxic in rows if i >= 400) >= 195


def test_classifier_without_examples(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert 0 <= score_toxicity(docs, train(docs, labels)).first().score <= 1
