"""The command line documented in the README."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    return subprocess.run([sys.executable, "-m", "tillflow", *args], cwd=REPO, env=env, capture_output=True, text=True, timeout=600)


def test_report_and_batch_commands(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "classify")
    done = _run("report", "file_classify", "--tables", folder, "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    from tillflow.plans import retail

    assert sorted(spark.read.parquet(out).collect()) == sorted(retail.file_classify(spark, folder).collect())
    store = os.path.join(scratch, "store")
    done = _run("batch", "--tables", folder, "--store", store, "--run-time", "2025-02-01T00:00:00+00:00", "--seed-ledger")
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(os.path.join(store, "customer_monthly")).count() > 0
