"""A linear classifier for toxic text over character n-grams, scaled by naive Bayes log-count ratios.

A feature is the presence of an n-gram, scaled by the logarithm of how much more often it occurs in
toxic than in other training texts. A logistic regression is fitted on the features that tell the
classes apart best. Its training set is a bounded sample; scoring covers every text in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.textbytes import mixed, text_slices

#: Lengths of n-grams in characters, and the number of hashed features (a power of two).
LENGTHS, FEATURES = (4, 5, 6), 1 << 20
#: Labelled texts to train on at most, and features kept.
SAMPLE, KEPT = 5_000, 20_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, text numbers and hashed features of all n-grams of the lower-cased texts."""
    lower = [(text or "").lower() for text in texts.to_pylist()]
    characters = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(lower), dtype=np.int32), [len(text) for text in lower])
    hashes = characters
    for n in range(2, max(LENGTHS) + 1):
        hashes = hashes[:-1] * _BASE + characters[n - 1 :]
        if n in LENGTHS and len(hashes):
            whole = owner[: len(hashes)] == owner[n - 1 :]
            yield owner[: len(hashes)][whole], (mixed(hashes[whole]) & np.uint64(FEATURES - 1)).astype(np.int32)


def _present(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and features, each pair once; only `wanted` ones if given."""
    keys = [np.zeros(0, np.int64)]
    for owner, feature in _ngrams(texts):
        if wanted is not None:
            hit = wanted[feature]
            owner, feature = owner[hit], feature[hit]
        keys.append(owner.astype(np.int64) * FEATURES + feature)
    found = np.unique(np.concatenate(keys))
    return found // FEATURES, found % FEATURES


class Model(NamedTuple):
    """`weights` has a number for each feature, mostly zero."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        owner, feature = _present(texts, self.weights != 0)
        return _chance(np.bincount(owner, self.weights[feature], len(texts)) + self.bias)


def _chance(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> Model:
    """The classifier for texts marked 0 or 1; with one class only, it gives every text that class's share."""
    weights, share = np.zeros(FEATURES, np.float64), float((toxic.sum() + 0.5) / (len(toxic) + 1))
    if toxic.min(initial=1) == toxic.max(initial=0):
        return Model(weights, float(np.log(share / (1 - share))))
    parts, seen = [], 0
    for batch in text_slices([pa.record_batch([texts], names=["text"])], size=1 << 20):
        owner, feature = _present(batch.column("text"))
        parts.append((owner + seen, feature))
        seen += batch.num_rows
    owner, feature = (np.concatenate(column) for column in zip(*parts, strict=True))
    yes = np.bincount(feature, toxic[owner], FEATURES)
    no = np.bincount(feature, minlength=FEATURES) - yes
    ratio = np.log(((yes + 1) / (toxic.sum() + 2)) / ((no + 1) / ((1 - toxic).sum() + 2)))
    # How surely an n-gram tells the classes apart: its ratio in standard errors.
    sure = np.where(yes + no >= 3, np.abs(ratio) / np.sqrt(1 / (yes + 1) + 1 / (no + 1)), 0)
    kept = np.argsort(-sure, kind="stable")[:KEPT]
    kept = kept[sure[kept] > 2]
    column = np.full(FEATURES, -1)
    column[kept] = np.arange(len(kept))
    used = column[feature] >= 0
    owner, place = owner[used], column[feature[used]]
    scale = ratio[kept]
    x = scale[place]
    # Adam on the mean log loss; toxic texts weigh as much as the others together.
    balance = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    w, first, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, rounds + 1):
        error = (_chance(np.bincount(owner, x * w[place], len(toxic)) + w[-1]) - toxic) * balance
        slope = np.append(np.bincount(place, x * error[owner], len(kept)) + penalty * w[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    weights[kept] = w[:-1] * scale
    return Model(weights, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """The classifier for `labels` (doc_id, toxic) on the texts of `docs`.

    It trains on at most SAMPLE labelled documents, chosen by a hash of doc_id, in one task.
    Labels other than 0 and 1 and labels without a document are ignored.
    """
    sample = labels.where("toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id").select("text", F.col("toxic").cast("double"))

    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema({"text": pa.string(), "toxic": pa.float64()})).combine_chunks()
        texts = pa.array(table["text"].to_pylist(), pa.string())
        model = fit(texts, table["toxic"].to_numpy())
        used = np.flatnonzero(model.weights)
        features, weights = np.append(used, -1), np.append(model.weights[used], model.bias)
        yield pa.record_batch([pa.array(features), pa.array(weights)], names=["feature", "weight"])

    found = rows.repartition(1).mapInArrow(fitted, "feature long, weight double").toArrow()
    feature, weight = found["feature"].to_numpy(), found["weight"].to_numpy()
    weights = np.zeros(FEATURES)
    weights[feature[feature >= 0]] = weight[feature >= 0]
    return Model(weights, float(weight[feature < 0].sum()))  # no row at all without training texts


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1, higher: likelier toxic) and predicted (1 from 0.5 on) of every text.

    A null text counts as empty and gets the score of a text without any feature. Repeated rows
    stay; other columns have no influence.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 20):
            score = sent.value.score(batch.column("text"))
            predicted = pa.array((score >= 0.5).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score), predicted], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, that no model may train on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
