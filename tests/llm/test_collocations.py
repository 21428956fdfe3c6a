import random
import re
from collections import Counter

from tillflow.llm.collocations import collocations


def expected(docs, least, best):
    f, n = Counter(), Counter()
    for _, lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    found = {key: a for key, a in f.items() if len(key) > 2 and a >= least}
    inside = Counter()
    for (lang, *words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, *words[i : i + k]] = max(inside[lang, *words[i : i + k]], a)
    rows = []
    for (lang, *words), a in found.items():
        if 100 * inside[lang, *words] >= 80 * a:
            continue
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out = []
    for lang in n:
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(r for r in rows if r[0] == lang)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(7)
    words = ["the", "The", "of", "new", "york", "city", "é", "Éa", "x\x00y", "(a)", "\xa0", "zz"]
    docs = [(0, "en", None), (1, "en", ""), (2, None, "of new"), (3, "en", " ,.\n"), (4, "fr", "once only")]
    for i in range(60):
        parts = []
        for _ in range(rng.choice([1, 30, 300])):
            parts += rng.choice([["New", "York", "city"], ["new york"], ["in", "the", "end", "of"], [rng.choice(words)]])
            parts.append(rng.choice(["", "", "", ",", ".", "\t", "\r\n", "?"]))
        docs.append((i + 5, rng.choice(["en", "fr", None, "und"]), " ".join(parts)))
    docs.append(docs[-1])
    frame = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, lang string, text string, n int").repartition(3)
    for least, best in ((30, 2000), (2, 50)):
        assert sorted(map(tuple, collocations(frame, least, best).collect())) == expected(docs, least, best)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
