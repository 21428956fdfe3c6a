"""How many tokens a SentencePiece vocabulary makes of each text, without keeping the tokens.

Each text is split into pre-tokens (a word with the spaces before it). The distinct pre-tokens of all
texts form a table, and the model runs once for each of its rows. The table is then joined to how
often each document has each pre-token, and the products are summed per document.

The join has two parts. Pre-tokens that make up at least a millionth of all text are at most a
million, so every executor can hold their counts and sum them while it reads the texts. The others,
few per document and never hot, are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.textbytes import flat_bytes, run_hashes, text_slices

#: Most pre-tokens whose counts every executor holds, at 16 bytes each.
MOST_COMMON = 1_000_000


@cache
def _model(model_file: str) -> sentencepiece.SentencePieceProcessor:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any("\n" in piece or "▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError(f"{model_file} has tokens that reach over white space; they can't be counted by word")
    return model


def _tokens(model: sentencepiece.SentencePieceProcessor, pretokens: list[str]) -> list[int]:
    # The model puts a space before what it encodes: it stands for the word's own first space,
    # is one token too many before a line break, and is not added to an empty string.
    ids = model.encode([text.removeprefix(" ") for text in pretokens], num_threads=1)
    return [1 if text == " " else len(found) - (text[0] == "\n") for text, found in zip(pretokens, ids, strict=True)]


def _starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A pre-token starts at a line break, or at a space after anything else but a space or U+2581."""
    opens = raw == 32
    opens[1:] &= raw[:-1] != 32
    opens[2:] &= (raw[1:-1] != 0x81) | (raw[:-2] != 0x96)
    opens |= raw == 10
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(opens)


def _pretokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each pre-token starts, its hash, and the number of its text."""
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    raw, offsets = flat_bytes(spaced)
    starts = _starts(raw, offsets)
    hashes = run_hashes(raw, starts, np.diff(np.append(starts, len(raw)))).view(np.int64)
    return raw, starts, hashes, np.searchsorted(offsets, starts, side="right") - 1


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        raw, starts, hashes, _ = _pretokens(pc.fill_null(batch.column("text"), ""))
        _, first, times = np.unique(hashes, return_index=True, return_counts=True)
        text, ends = raw.tobytes(), np.append(starts[1:], len(raw))
        pretokens = [text[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        yield pa.record_batch([pa.array(pretokens, pa.string()), pa.array(times)], names=["pretoken", "times"])


def count_tokens(docs: DataFrame, model_file: str, most_common: int = MOST_COMMON) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every text, without begin or end tokens.

    A null text counts as empty and has no tokens. Repeated rows stay repeated; columns other
    than doc_id and text are left out. The model file must lie at the same path on every node.
    `most_common` decides only how pre-tokens are joined, never the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = flat_bytes(batch.column("pretoken"))
            hashes = run_hashes(raw, offsets[:-1], np.diff(offsets)).view(np.int64)
            tokens = pa.array(_tokens(_model(model_file), batch.column("pretoken").to_pylist()), pa.int64())
            yield pa.record_batch([pa.array(hashes), batch.column("times"), tokens], names=["hash", "times", "tokens"])

    distinct = docs.select("text").mapInArrow(_distinct, "pretoken string, times long")
    distinct = distinct.groupBy("pretoken").agg(F.sum("times").alias("times"))
    table = written(distinct.mapInArrow(counted, "hash long, times long, tokens long"), "pretoken-counts")

    total = table.agg(F.sum("times")).first()[0] or 0
    common = table.where(F.col("times") * most_common >= total).select("hash", "tokens").toArrow().sort_by("hash")
    held = docs.sparkSession.sparkContext.broadcast([common[name].to_numpy() for name in ("hash", "tokens")])

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokens = held.value
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            _, _, hashes, owner = _pretokens(texts)
            at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            is_common = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            sums = np.bincount(owner[is_common], tokens[at[is_common]], len(texts)).astype(np.int64)
            # The others: how often each text has each of them.
            hashes, owner = hashes[~is_common], owner[~is_common]
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            times = np.diff(np.append(first, len(hashes)))
            others = pa.StructArray.from_arrays([pa.array(hashes[first]), pa.array(times)], names=["hash", "times"])
            edges = np.searchsorted(owner[first], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array(sums),
                    pa.ListArray.from_arrays(pa.array(edges), others),
                ],
                names=["doc_id", "n_bytes", "tokens", "others"],
            )

    schema = "doc_id long, n_bytes long, tokens long, others array<struct<hash: long, times: long>>"
    # Rows are numbered before they are written, so that repeated documents stay apart.
    parts = written(docs.mapInArrow(summed, schema).withColumn("row", F.monotonically_increasing_id()), "pretoken-frequencies")
    others = parts.select("row", F.inline("others")).join(table.select("hash", F.col("tokens").alias("each")), "hash")
    others = others.select("row", (F.col("times") * F.col("each")).alias("tokens"))
    # Only one row of each document has its id and size, so the many others stay narrow.
    sums = parts.drop("others").unionByName(others, allowMissingColumns=True).groupBy("row")
    return sums.agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("tokens").alias("n_tokens")).drop("row")
