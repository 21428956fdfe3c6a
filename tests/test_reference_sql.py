"""Every report equals its DuckDB reference SQL, on the smallest tables and the odd ones."""

import os

import pytest

from oracle import compare, duckdb_over
from tillflow.plans import retail, retail_runs
from tillflow.plans.retail_sql import REFERENCE_SQL

FOLDERS = ["sf0.001", "odd"]


def _report(name):
    return getattr(retail_runs, name, None) or getattr(retail, name)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, folder, name):
    con = duckdb_over(folder)
    extra, missing = compare(_report(name)(spark, folder), con, REFERENCE_SQL[name])
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


def test_strict_conform_fails_on_unparseable_values(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    with pytest.raises(Exception, match="unparseable"):
        retail.conform_schema_strict(spark, folder).collect()
