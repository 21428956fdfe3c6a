"""Randomly shaped landing areas: Spark's reading equals the plain-Python reading.

The file contents are made up for the test: shuffled and duplicated header
names, quotes, byte-order marks, CRLF endings, blank lines and short or long
data lines.
"""

import random
from collections import Counter
from datetime import datetime, timezone

import pytest

import golden
from test_brute_force import REQUIRED, accepted_rows, expected_scan_and_fold
from tillflow.operators import files as fo
from tillflow.operators import rows as ro
from tillflow.plans.ingest import ingest

WHEN = datetime(2024, 1, 1, tzinfo=timezone.utc)
EXTRA = ["payment_mode", "coupon", "note"]
VALUES = ["1", "", " 42", "x,y", 'say "hi"', "é", "[1, 2]", "2023-01-05", "12.50"]


def _quote(value, rng):
    if "," in value or '"' in value or rng.random() < 0.2:
        return '"' + value.replace('"', '""') + '"'
    return value


def _random_file(rng):
    names = list(REQUIRED)
    if rng.random() < 0.2:
        names.remove(rng.choice(REQUIRED))
    if rng.random() < 0.15:
        names.append(rng.choice(names))
    names += rng.sample(EXTRA, rng.randint(0, 2))
    rng.shuffle(names)
    if rng.random() < 0.1:
        names[0] = names[0].upper()
    header = ",".join(_quote(n, rng) if rng.random() < 0.3 else n for n in names)
    lines = [header]
    for _ in range(rng.randint(0, 6)):
        width = len(names) + rng.choice([-2, -1, 0, 0, 0, 1])
        lines.append(",".join(_quote(rng.choice(VALUES), rng) for _ in range(max(width, 1))))
        if rng.random() < 0.15:
            lines.append("")
    if rng.random() < 0.3:
        lines.insert(0, "")
    eol = "\r\n" if rng.random() < 0.3 else "\n"
    text = eol.join(lines) + eol
    if rng.random() < 0.2:
        text = "﻿" + text
    return text


@pytest.mark.parametrize("seed", [7, 11, 23])
def test_random_landing_area(spark, seed):
    rng = random.Random(seed)
    objects = {f"{golden.PREFIX}/r{seed}/f{i}.csv": (_random_file(rng), WHEN) for i in range(25)}
    area = golden.landing(spark, objects)
    files, lines = golden.landing_rows(objects)
    texts = {}
    for file_id, _, line in lines:
        texts.setdefault(file_id, []).append(line)
    rows = [dict(file_id=f[0], file_location=f[1], file_name=f[2]) for f in files]
    want_scan, want_fold = expected_scan_and_fold(accepted_rows(rows, texts))
    accepted = {loc for loc, _, _ in accepted_rows(rows, texts)}
    verdicts = fo.file_verdicts(fo.profile_files(area))
    assert {r.file_location for r in verdicts.collect() if r.verdict == "accepted"} == accepted
    ing = ingest(spark, area)
    got_scan = Counter((r.file_location, tuple(sorted(r.fields.items(), key=repr))) for r in ro.csv_scan(ing.rows).collect())
    assert got_scan == want_scan
    got_fold = Counter(
        (r.file_location, *(r[c] for c in REQUIRED), None if r.extras is None else tuple(sorted(r.extras.items())))
        for r in ing.folded_map().collect()
    )
    assert got_fold == want_fold
