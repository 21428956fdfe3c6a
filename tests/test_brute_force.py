"""Queries without SQL against a plain-Python reading of the same tables."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from test_csvtext import walk_split
from tillflow.plans import retail, retail_runs

REQUIRED = ["customer_id", "store_id", "product_name", "sales_date", "sales_person_id", "price", "quantity", "total_cost"]


def _objects(folder):
    files = pq.read_table(os.path.join(folder, "landing_files.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(folder, "landing_lines.parquet")).to_pylist()
    by_file = {}
    for row in lines:
        by_file.setdefault(row["file_id"], []).append((row["line_no"], row["line"]))
    return files, {k: [line for _, line in sorted(v)] for k, v in by_file.items()}


def _accepted_rows(folder):
    return accepted_rows(*_objects(folder))


def accepted_rows(files, texts):
    """(location, header, data lines) for every accepted file, straight from the rules."""
    out = []
    for f in files:
        lines = texts.get(f["file_id"], [])
        if not lines or f["file_name"].startswith(("_", ".")) or not f["file_name"].endswith(".csv"):
            continue
        cleaned = [line[:-1] if line.endswith("\r") else line for line in lines]
        if cleaned[0].startswith("﻿"):
            cleaned[0] = cleaned[0][1:]
        idx = next((i for i, line in enumerate(cleaned) if line != ""), None)
        header = walk_split(cleaned[idx]) if idx is not None else []
        if any(header.count(c) != 1 for c in REQUIRED):
            continue
        data = [line for line in cleaned[idx + 1:] if line != ""]
        out.append((f["file_location"], header, data))
    return out


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def expected_scan_and_fold(accepted):
    want_scan, want_fold = Counter(), Counter()
    for location, header, data in accepted:
        for line in data:
            values = [v if v != "" else None for v in walk_split(line)]
            values += [None] * (len(header) - len(values))
            fields = {}
            for name, value in zip(header, values):
                fields.setdefault(name, value)
            want_scan[(location, tuple(sorted(fields.items(), key=repr)))] += 1
            extras = [n for n in header if n not in REQUIRED]
            extra_map = None
            if extras:
                extra_map = tuple(sorted((n, v) for n, v in zip(header, values) if n in extras and v is not None))
            want_fold[(location, *(fields[c] for c in REQUIRED), extra_map)] += 1
    return want_scan, want_fold


def test_csv_scan_and_fold_map(spark, folder):
    want_scan, want_fold = expected_scan_and_fold(_accepted_rows(folder))
    got_scan = Counter(
        (r.file_location, tuple(sorted(r.fields.items(), key=repr))) for r in retail.csv_scan(spark, folder).collect()
    )
    assert got_scan == want_scan
    got_fold = Counter(
        (r.file_location, *(r[c] for c in REQUIRED), None if r.extras is None else tuple(sorted(r.extras.items())))
        for r in retail.fold_extra_columns_map(spark, folder).collect()
    )
    assert got_fold == want_fold


def test_ledger_open_and_close(spark, folder):
    ledger = pq.read_table(os.path.join(folder, "file_ledger.parquet")).to_pylist()
    latest = {}
    for row in ledger:
        rank = (row["created_date"], row["status"] == "I")
        if row["file_location"] not in latest or rank > latest[row["file_location"]][0]:
            latest[row["file_location"]] = (rank, row["status"])
    expected = {loc for loc, _, _ in _accepted_rows(folder) if latest.get(loc, (None, "A"))[1] != "I"}
    opened = retail_runs.ledger_open(spark, folder).collect()
    assert {r.file_location for r in opened} == expected
    assert len({r.id for r in opened}) == len(opened) and min(r.id for r in opened) > max(r["id"] for r in ledger)
    assert {(r.status, r.updated_date) for r in opened} == {("A", None)}
    closed = retail_runs.ledger_close(spark, folder).collect()
    assert {r.file_location for r in closed} == expected and {r.status for r in closed} == {"I"}
    assert all(r.updated_date > r.created_date for r in closed)
