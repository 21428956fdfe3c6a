"""The operators with production settings, applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.backoff import backoff_scores
from tillflow.llm.collocations import collocations
from tillflow.llm.contamination import find_passages
from tillflow.llm.near_duplicates import duplicate_classes
from tillflow.llm.packing import pack_documents
from tillflow.llm.passages import remove_repeats
from tillflow.llm.quality import judge_quality
from tillflow.llm.simhash import similar_texts
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.toxicity import held_out, score_toxicity, train
from tillflow.llm.urls import Rule, judge_urls
from tillflow.llm.whitening import whiten
from tillflow.sources.tables import read_table

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is to a trigram model of the whole corpus."""
    return backoff_scores(read_table(spark, folder, "documents"), order=3)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The shape of each document's text, and whether the quality rules keep it."""
    return judge_quality(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which; contaminated from a twentieth of its words on."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return duplicate_classes(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(list(URL_RULES)))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of each document in bytes and tokens, marking those over 4096 tokens."""
    counted = count_tokens(read_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a fifth of them is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = score_toxicity(docs, train(docs, labels.where(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes that start earlier, with a digest of the rest."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The 64-bit fingerprint of each document, and the group whose fingerprints differ in two bits or fewer."""
    found = similar_texts(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates on the sixteen strongest principal components, with unit variance."""
    whitened = whiten(read_table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))
