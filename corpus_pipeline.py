"""Turns a folder of raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder) and returns the documents it keeps, with all their
columns. Its result is written before the next one starts, so no stage repeats the work of another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.contamination import remove_passages
from tillflow.llm.near_duplicates import duplicate_classes
from tillflow.llm.packing import pack_documents
from tillflow.llm.passages import remove_repeats
from tillflow.llm.quality import judge_quality
from tillflow.llm.storage import written
from tillflow.sources.tables import read_table

#: Words of a benchmark passage that may stay in a document which is otherwise clean: two windows of 13.
LONGEST_PASSAGE = 26


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that meet the quality rules."""
    return judge_quality(docs).where("kept").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near-duplicates the document with the smallest id, once.

    A row without doc_id gets a temporary one below all others, made from its text. Of rows that
    share an id the first in column order stays.
    """
    own_id = F.coalesce(F.col("doc_id"), F.xxhash64("text").bitwiseOR(F.lit(-(1 << 62))))
    rows = docs.select(own_id.alias("id"), F.struct("*").alias("row"))
    classes = duplicate_classes(rows.select(F.col("id").alias("doc_id"), "row.text"))
    kept = rows.join(classes.where("doc_id != class_id").select(F.col("doc_id").alias("id")), "id", "left_anti")
    repeated = written(rows.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    first = kept.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("row").alias("row"))
    return kept.join(repeated, "id", "left_anti").union(first).select("row.*")


def _whole_characters(raw: Column) -> Column:
    """UTF-8 bytes as text, without what a cut has left of a character. Each byte stands for a Latin-1 character here."""
    broken = r"([\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]"
    return F.encode(F.regexp_replace(F.decode(raw, "ISO-8859-1"), broken, "$1"), "ISO-8859-1").cast("string")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 100 bytes and more that stand earlier in the corpus; empty ones go."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(_whole_characters(F.col("kept")))
    return _measured(cut.withColumn("text", text)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items, without passages of over LONGEST_PASSAGE words."""
    return _measured(remove_passages(docs, read_table(spark, folder, "benchmark"), longest=LONGEST_PASSAGE))


def _measured(docs: DataFrame) -> DataFrame:
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, placed in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
