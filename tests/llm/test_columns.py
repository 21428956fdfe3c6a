"""Operators made of built-in column expressions."""

import random
import re
from collections import Counter

from tillflow.llm.quality import judge_quality
from tillflow.llm.quotes import link_quotes
from tillflow.llm.urls import Rule, judge_urls

WHITE = " \t\n\v\f\r"


def shape(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(spark):
    rng = random.Random(6)
    piece = lambda: rng.choice(["a", "b", "é#", "the", "|", "x<y", "\u00a0"]) + rng.choice([" ", "  ", "\n", "\t", "\r\n", "\v"])
    texts = [None, "", " \n ", "a", "a a", "a a a a", "word " * 20000]
    texts += ["".join(piece() for _ in range(rng.choice([5, 40, 300]))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in judge_quality(docs).collect():
        want = shape(texts[row.doc_id])
        assert tuple(row[name] for name in names) == want, texts[row.doc_id]
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert row.kept is False or not row.base_failed
    assert judge_quality(docs.limit(0)).collect() == []


def test_verdicts_on_made_up_texts(spark):
    rng = random.Random(7)
    plain = " ".join(rng.choice(["the", "of"]) + " " + "".join(rng.choice("abcdefg") for _ in range(6)) for _ in range(60))
    texts = [plain, plain.replace(" ", "### "), plain.replace(" ", "!! "), re.sub("the |of ", "", plain + " " + plain[::-1])]
    rows = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert [r.kept for r in sorted(rows)] == [True, False, False, False]


def test_longest_fitting_rule_wins(spark):
    rules = [
        Rule("block", "net", "/"),
        Rule("allow", "a.net", "/en/"),
        Rule("block", "a.net", "/en/x"),
        Rule("allow", "a.net", "/en/x"),
        Rule("block", "net", "/"),
        Rule("allow", "b.c.net", ""),
    ]
    urls = {
        "http://A.Net/en/1?q=/": ("a.net", "/en/1", "a.net/en/", "allow"),
        "x://www.a.net/en/xy/z": ("www.a.net", "/en/xy/z", "a.net/en/x", "block"),
        "https://ba.net/en/": ("ba.net", "/en/", "net/", "block"),
        "https://a.net": ("a.net", "", None, "allow"),
        "https://b.c.net#/": ("b.c.net", "", "b.c.net", "allow"),
        "https://É.org/net/": ("É.org", "/net/", None, "allow"),
        "a.net/en/": ("", "", None, "allow"),
        "s:///p\nq://a.net/": ("", "/p\nq://a.net/", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(urls), (0, next(iter(urls)))], "page_id long, url string")
    rows = [tuple(r) for r in judge_urls(pages, spark.createDataFrame(rules)).collect()]
    assert sorted(rows, key=str) == sorted([(i, *want) for i, want in enumerate(urls.values())] + [(0, *urls["http://A.Net/en/1?q=/"])], key=str)
    nothing = spark.createDataFrame([], "verdict string, host string, path string")
    assert {r.verdict for r in judge_urls(pages, nothing, "block").collect()} == {"block"}


def test_conversations_from_quotes(spark):
    # An invented mail thread.
    first, second = "Shall we meet on Monday?\nOr is Tuesday better for you?", "Monday is fine."
    messages = [
        ("a", 1, first, "x"),
        ("b", 2, "> Shall we meet on Monday?\n> Or is Tuesday better for you?\n\n" + second, "x"),
        ("c", 3, f">> {first.splitlines()[0]}\n>> {first.splitlines()[1]}\n> {second}\nSee you then.", "x"),
        ("d", 4, "> Or is Tuesday BETTER for you?\r\nTuesday, please", "x"),
        ("e", 5, "> Nobody wrote this line here\nhello", "x"),
        ("f", 6, "> Monday is fine.\nIn another list", "y"),
        ("g", 7, None, None),
        ("g", 7, None, None),
        ("h", 8, "", None),
    ]
    frame = spark.createDataFrame(messages, "message_id string, sent int, text string, list string")
    rows = [tuple(r) for r in link_quotes(frame, scope="list").collect()]
    assert rows == [
        ("a", "a", None, 1, first),
        ("a", "b", "a", 2, second),
        ("a", "c", "b", 3, "See you then."),
        ("a", "d", "a", 4, "Tuesday, please"),
        ("e", "e", None, 5, "hello"),
        ("f", "f", None, 6, "In another list"),
        ("g", "g", None, 7, ""),
        ("h", "h", None, 8, ""),
    ]
    assert link_quotes(frame.limit(0)).collect() == []


def test_long_chains_and_ids_used_twice(spark):
    # Invented messages: each quotes the one before it, and the ids run against the time of sending.
    chain = [(f"m{99 - i:02}", i, f"> this is message {i - 1}\nthis is message {i}") for i in range(40)]
    twice = [("x", 1, "the first of two"), ("y", 2, "> the first of two\nan answer to it"), ("x", 3, "> an answer to it\nthe last word here")]
    undated = [("u", None, "an undated line of text"), ("v", 1, "an undated line of text"), ("w", 2, "> an undated line of text")]
    rows = link_quotes(spark.createDataFrame(chain + twice + undated, "message_id string, sent int, text string")).collect()
    assert [(r.message_id, r.parent_id) for r in rows if r.conversation_id == "m99"] == [
        (f"m{99 - i:02}", f"m{100 - i}" if i else None) for i in range(40)
    ]
    assert [(r.conversation_id, r.message_id, r.parent_id) for r in rows[40:]] == [
        ("u", "u", None), ("v", "v", None), ("v", "w", "v"), ("x", "x", None), ("x", "y", "x"), ("x", "x", "y"),
    ]
