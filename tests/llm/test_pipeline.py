import random

import corpus_pipeline as pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def folder(spark, scratch):
    items = [("1", " ".join(f"item{i}" for i in range(40)))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def frame(spark, texts):
    return spark.createDataFrame([(i, text, "en", None, len(text or "")) for i, text in texts], SCHEMA)


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklm") for _ in range(6)) for _ in range(words))


def kept(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r.n_chars == len(r.text or "") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_one_of_each_class_stays(spark, folder):
    a, b, c = prose(1), prose(2), prose(3)
    docs = frame(spark, [(4, a), (2, a + " end"), (3, b), (3, b), (None, c), (None, c), (None, None), (9, "")])
    assert kept(pipeline.keep_one_of_each_class, spark, docs, folder) == sorted([(2, a + " end"), (3, b), (None, c), (None, None), (9, "")], key=str)


def test_cut_passages_leave_other_characters_alone(spark, folder):
    shared, mark = prose(7, 30), "\N{REPLACEMENT CHARACTER}"
    # The last byte of the letter before the passage is the same too, so the cut starts inside that letter.
    docs = frame(spark, [(1, f"a{mark}é{shared}"), (2, f"x{mark}ĩ{shared} z"), (3, shared), (4, None)])
    assert kept(pipeline.cut_repeated_passages, spark, docs, folder) == [(1, f"a{mark}é{shared}"), (2, f"x{mark} z"), (4, None)]


def test_contaminated_documents_go_and_long_passages_are_cut(spark, folder):
    passage = " ".join(f"item{i}" for i in range(30))
    docs = frame(spark, [(1, passage), (2, f"{prose(5, 700)} {passage}"), (3, f"{prose(6, 700)} {' '.join(passage.split()[:14])}"), (4, None)])
    found = kept(pipeline.drop_contaminated, spark, docs, folder)
    assert [i for i, _ in found] == [2, 3, 4]
    assert "item" not in found[0][1] and "item13" in found[1][1]


def test_whole_run(spark, folder):
    sentence = "The {} of {} and {} was {}.\n"
    texts = [(i, "".join(sentence.format(*prose(100 * i + k, 4).split()) for k in range(15))) for i in range(20)]
    frame(spark, [*texts, (50, texts[3][1]), (51, "junk")]).write.parquet(f"{folder}/documents.parquet")
    pieces = pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == set(range(20))
    assert all(p.offset + p.length <= 1024 for p in pieces)
