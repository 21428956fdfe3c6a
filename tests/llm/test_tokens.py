import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillflow.llm import pretokens
from tillflow.llm.packing import Limits, pack_documents
from tillflow.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
BPE, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    # Made-up texts of characters on which splitting can go wrong.
    odd = ["".join(rng.choice(" \n\t\rabS1é　 ▁.'s") for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    words = [" ".join(rng.choice(["the", "and", "Übung", "x1"]) for _ in range(rng.randint(1, 3000))) for _ in range(60)]
    special = ["x<|endoftext|> y <|endoftext|>", "<s>x</s>", "\x00a", "it's  we'll\n\n x \n", "a" * 5000, None, "", " "]
    return list(enumerate(odd + words + special))


@pytest.mark.parametrize("most_common", [1_000_000, 20, 0])
def test_counts_equal_the_library(spark, texts, most_common):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = [*texts, (7, "a row  twice"), (7, "a row  twice"), (None, "no id")]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), PIECES, most_common)
    want = Counter((i, len((text or "").encode()), len(model.encode(text or ""))) for i, text in rows)
    assert Counter(tuple(row) for row in found.collect()) == want


def test_forgotten_pieces_are_learned_again(spark, texts, monkeypatch):
    from pyarrow import array

    from tillflow.llm.packing import encode_texts

    strings = array([text for _, text in texts])
    whole, at = encode_texts(strings, BPE)
    monkeypatch.setattr(pretokens, "MOST_PIECES", 10)
    again, at_again = encode_texts(strings, BPE)
    assert (whole == again).all() and (at == at_again).all()


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 40)])
def test_each_token_is_packed_once(spark, texts, limits):
    tokenizer = Tokenizer.from_file(BPE)
    docs = spark.createDataFrame([(i, t, "ask me") for i, t in texts], "doc_id long, text string, question string").repartition(3)
    rows = pack_documents(docs, BPE, limits, prompt="question").collect()
    asked = tokenizer.encode("ask me", add_special_tokens=False).ids
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in texts:
        ids = asked + tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert all(r.doc_tokens == len(ids) and r.length * 4 == len(r.ids) for r in own)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.loss_tokens for r in own) == len(ids) - len(asked)
    full = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        used = sum(r.length for r in own)
        assert used <= limits.tokens and len(own) <= limits.segments
        assert sum(r.loss_tokens for r in own) <= limits.loss_tokens
        full += used == limits.tokens
    if limits == Limits():
        assert full > 0.6 * len(sequences)


def test_digest_reads_little_endian_ids(spark):
    from pyspark.sql import functions as F

    row = pack_documents(spark.createDataFrame([(1, "hi")], "doc_id long, text string"), BPE).withColumn("crc", F.crc32("ids")).first()
    assert row.crc == zlib.crc32(np.frombuffer(row.ids, "<u4").astype("<u4").tobytes())


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(nothing, PIECES).collect() == [] == pack_documents(nothing, BPE).collect()
