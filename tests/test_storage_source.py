"""Reading real files gives the same verdicts and rows as the line-table source."""

import os

import golden
from tillflow.operators import files as fo
from tillflow.plans.ingest import ingest
from tillflow.sources.landing import from_storage


def test_files_on_disk_match_line_tables(spark, scratch):
    root = os.path.join(scratch, "landing")
    objects = dict(golden.OBJECTS)
    # A byte-order mark and a missing final newline, made up for the test.
    objects[f"{golden.PREFIX}/manual/bom.csv"] = ("﻿" + golden.HEADER_ONLY_CSV + "1,121,tea,2023-03-03,1,5,1,5", golden.OBJECTS[f"{golden.PREFIX}/manual/notes.txt"][1])
    for location, (text, _) in objects.items():
        path = os.path.join(root, location.split("incoming/", 1)[1])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    area = from_storage(spark, root)
    sizes = {r.file_name: r.length for r in fo.file_manifest(fo.profile_files(area)).collect()}
    on_disk = {
        name: os.path.getsize(os.path.join(d, name))
        for d, _, names in os.walk(root) for name in names if not name.startswith((".", "_"))
    }
    assert sizes == {k: v for k, v in on_disk.items() if v > 0}
    verdicts = {r.file_name: r.verdict for r in fo.file_verdicts(fo.profile_files(area)).collect()}
    expected = {r.file_name: r.verdict for r in fo.file_verdicts(fo.profile_files(golden.landing(spark))).collect()}
    expected["bom.csv"] = "accepted"
    assert verdicts == expected
    rows = sorted(tuple(r)[1:] for r in ingest(spark, area).sales().collect())
    want = sorted(tuple(r)[1:] for r in ingest(spark, golden.landing(spark, objects)).sales().collect())
    assert rows == want and len(rows) == 12
    assert "Join" not in area.lines._jdf.queryExecution().executedPlan().toString()
