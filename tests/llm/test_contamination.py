import random
import re

from pyspark.sql import functions as F

from tillflow.llm.contamination import find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, window):
    passages = {}
    for item_id, text in items:
        if item_id is None:
            continue
        w = words(text)
        for i in range(max(1, len(w) - window + 1)) if w else ():
            passages.setdefault(tuple(w[i : i + window]), set()).add(str(item_id))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(w) - n + 1):
                ids = passages.get(tuple(w[i : i + n]))
                if ids:
                    hit |= set(range(i, i + n))
                    found |= ids
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return sorted(out)


def test_passages_equal_brute_force(spark):
    rng = random.Random(3)
    alphabet = ["a", "B", "é", "d4"]
    text = lambda n: "".join(rng.choice(alphabet) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 12))) for i in range(25)] + [(3, "a b"), (None, "b b"), (40, None), (41, "")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(150)] + [(900, None), (901, ""), (902, "a " * 3000)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window in (1, 4, 6):
        found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, window)
        assert sorted(map(tuple, found.collect())) == by_hand(docs, items, window)


def test_passages_after_unknown_words(spark):
    items = [(i, " ".join(f"q{i}x{k}" for k in range(20))) for i in range(200)]
    docs = [(i, f"before{i} {' '.join(items[i % 200][1].split()[3:16])} after{i}") for i in range(4000)]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(i, 15, 13, [str(i % 200)]) for i in range(4000)]


def test_removal_keeps_clean_rows_and_cuts_long_passages(spark):
    item = " ".join(f"q{i}" for i in range(20))
    clean = " ".join(f"w{i}" for i in range(600))
    rows = [(1, clean, "x"), (2, item, "x"), (3, f"{clean} -{item}- {clean}", None), (3, None, "again"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    left = {(r.doc_id, r.text, r.n_hit) for r in remove_passages(docs, benchmark).collect()}
    assert left == set(rows) - {rows[1]}
    cut = remove_passages(docs, benchmark, longest=13).where(F.col("doc_id") == 3).where("text is not null").first()
    assert cut.text == f"{clean} -- {clean}"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, nothing).collect()] == [(1, 2, 0, [])]
    assert find_passages(docs.limit(0), nothing).collect() == []
