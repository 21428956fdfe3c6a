"""The golden landing area: verdicts, folding, typing, enrichment and marts."""

from decimal import Decimal

from pyspark.sql import functions as F

import golden
from tillflow.operators import enrich as eo
from tillflow.operators import files as fo
from tillflow.operators import marts as mo
from tillflow.operators import rows as ro
from tillflow.plans.ingest import ingest

P = golden.PREFIX


def test_verdicts(spark):
    verdicts = fo.file_verdicts(fo.profile_files(golden.landing(spark)))
    got = {r.file_location.rsplit("/", 1)[-1]: (r.verdict, r.missing_columns) for r in verdicts.collect()}
    assert got == {
        "base.csv": ("accepted", []),
        "extra.csv": ("accepted", []),
        "header_only.csv": ("accepted", []),
        "missing.csv": ("missing_columns", ["store_id"]),
        "notes.txt": ("not_csv", None),
    }
    quarantined = {r.file_name: r.reason for r in fo.quarantine_rows(verdicts).collect()}
    assert quarantined == {"missing.csv": "missing_columns", "notes.txt": "not_csv"}


def test_fold_and_conform(spark):
    ing = ingest(spark, golden.landing(spark))
    folded = ing.folded()
    extras = sorted(
        (r.additional_columns for r in folded.where(F.col("file_location").endswith("extra.csv")).collect()),
        key=repr,
    )
    assert extras == sorted(["UPI,007", "", "cash", "010"], key=repr)
    assert folded.where(F.col("file_location").endswith("base.csv")).where("additional_columns is null").count() == 7
    assert ing.sales().count() == 11
    maps = {
        tuple(sorted((r.extras or {}).items()))
        for r in ro.fold_extra_columns_map(ing.rows).where(F.col("file_location").endswith("extra.csv")).collect()
    }
    assert maps == {(("coupon", "007"), ("payment_mode", "UPI")), (), (("payment_mode", "cash"),), (("coupon", "010"),)}


def _enriched(spark):
    d = golden.dimensions(spark)
    ing = ingest(spark, golden.landing(spark))
    return eo.enrich_sales(ing.conformed(), d.shoppers, d.shops, d.sales_team)


def test_enrichment_and_orphans(spark):
    d = golden.dimensions(spark)
    enriched = _enriched(spark)
    assert enriched.count() == 8
    assert enriched.agg(F.sum("total_cost")).first()[0] == Decimal("794.50")
    ing = ingest(spark, golden.landing(spark))
    orphans = eo.orphan_sales(ing.sales(), d.shoppers, d.shops, d.sales_team)
    assert sorted(tuple(r.unmatched) for r in orphans.collect()) == [("customer",), ("sales_person",), ("store",)]


def test_customer_monthly(spark):
    monthly = mo.customer_monthly_sales(mo.customer_detail_mart(_enriched(spark)))
    got = {(r.customer_id, r.full_name, r.sales_date_month): r.total_sales for r in monthly.collect()}
    assert got == {
        (1, "Ada North", "2023-03"): Decimal("200.00"),
        (1, "Ada North", "2023-04"): Decimal("64.50"),
        (2, None, "2023-03"): Decimal("200.00"),
        (2, None, "2023-04"): Decimal("330.00"),
    }


def test_incentive_ties_and_rounding(spark):
    team = mo.sales_team_monthly_sales(mo.sales_team_detail_mart(_enriched(spark)))
    got = {
        (r.store_id, r.sales_person_id, r.sales_month): (r.total_sales, r.incentive)
        for r in mo.sales_team_incentive(team, Decimal("0.05"), 1).collect()
    }
    assert got == {
        (121, 1, "2023-03"): (Decimal("200.00"), Decimal("10.00")),
        (121, 2, "2023-03"): (Decimal("200.00"), Decimal("10.00")),
        (121, 1, "2023-04"): (Decimal("20.00"), Decimal("0.00")),
        (121, 2, "2023-04"): (Decimal("40.00"), Decimal("2.00")),
        (122, 4, "2023-04"): (Decimal("334.50"), Decimal("16.73")),
    }


def test_month_total_and_reconciliation(spark):
    enriched = _enriched(spark)
    totals = mo.customer_month_total(mo.customer_detail_mart(enriched))
    assert totals.count() == 8
    per_group = {(r.customer_id, r.sales_date_month): r.month_total for r in totals.collect()}
    assert per_group[(1, "2023-03")] == Decimal("200.00")
    recon = mo.mart_reconciliation(enriched).collect()
    assert {(r.source_rows, r.total) for r in recon} == {(8, Decimal("794.50"))}


def test_header_edge_cases(spark):
    objects = {
        f"{P}/bom_line.csv": ("﻿\n\n" + golden.HEADER_ONLY_CSV + "1,121,a,2023-01-01,1,1,1,1\n", golden.OBJECTS[f"{P}/manual/notes.txt"][1]),
        f"{P}/bom_inline.csv": ("﻿" + golden.HEADER_ONLY_CSV.replace("\n", "\r\n") + "\r\n", golden.OBJECTS[f"{P}/manual/notes.txt"][1]),
        f"{P}/dup.csv": (golden.HEADER_ONLY_CSV.strip() + ",store_id\n", golden.OBJECTS[f"{P}/manual/notes.txt"][1]),
        f"{P}/upper.csv": (golden.HEADER_ONLY_CSV.replace("customer_id", "Customer_ID"), golden.OBJECTS[f"{P}/manual/notes.txt"][1]),
        f"{P}/blank.csv": ("\n\n", golden.OBJECTS[f"{P}/manual/notes.txt"][1]),
        f"{P}/_SUCCESS": ("x\n", golden.OBJECTS[f"{P}/manual/notes.txt"][1]),
    }
    area = golden.landing(spark, objects)
    got = {r.file_name: (r.verdict, r.duplicate_columns) for r in fo.file_verdicts(fo.profile_files(area)).collect()}
    assert got["bom_line.csv"][0] == "accepted"
    assert got["bom_inline.csv"][0] == "accepted"
    assert got["dup.csv"] == ("duplicate_columns", ["store_id"])
    assert got["upper.csv"][0] == "missing_columns"
    assert got["blank.csv"][0] == "missing_columns"
    assert "_SUCCESS" not in got
    assert ingest(spark, area).sales().count() == 1
