"""The command-line runner lists and runs reports; jobs write only into new folders
under the session's checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from mercato import __main__ as cli
from mercato.__main__ import reports
from mercato.plans import invoices
from mercato.sources.storage import fresh_folder, work_root
from mercato.sources.tables import read_table


def test_reports_cover_every_plan_module():
    names = reports()
    assert {"kpi_summary", "rfm_segmentation_run", "star_schema_load", "invoice_feed_stream_staging",
            "merchant_fee_stream", "approx_top_stock_codes"} <= set(names)


def test_list_runs_without_a_session():
    out = subprocess.run([sys.executable, "-m", "mercato", "--list"], capture_output=True, text=True, check=True,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert "kpi_summary" in out.stdout.split()


def test_streaming_jobs_go_on_in_the_same_folder(spark, sf_small, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    for _ in range(2):
        cli.main(["merchant_fee_stream", sf_small, "--state", f"{tmp_path}/fees", "--rows", "1"])
    batches = [b for b in os.listdir(tmp_path / "fees" / "merchant_daily_fees_log") if b.startswith("_batch_id=") and not b.endswith("=-1")]
    assert batches == ["_batch_id=0"]  # the second run found nothing new
    with pytest.raises(SystemExit):
        cli.main(["kpi_summary", sf_small, "--state", f"{tmp_path}/none"])


def test_jobs_write_under_the_work_root(spark, sf_small):
    root = work_root(spark)
    first, second = fresh_folder(spark, "probe"), fresh_folder(spark, "probe")
    assert first != second and first.startswith(root) and second.startswith(root)
    scored = invoices.rfm_segmentation_run(spark, sf_small)
    written = scored.inputFiles()
    assert written and all(root.replace("file:", "") in f.replace("file:", "") for f in written)


def test_concurrent_writes_raise_on_failure(spark):
    import tempfile

    import pytest
    from pyspark.sql import functions as F

    from mercato.sources.storage import write_tables
    folder = tempfile.mkdtemp(prefix="mercato-write-test-")
    good = spark.range(5)
    bad = spark.range(5).select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
    with pytest.raises(Exception):
        write_tables(spark, folder, {"good": good, "bad": bad})
    written = write_tables(spark, folder + "/again", {"a": good, "b": good.withColumn("y", F.col("id") * 2)})
    assert written["a"].count() == 5 and written["b"].agg(F.sum("y")).first()[0] == 20


def test_renamed_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([("Ann", "East")], "manager string, region string").write.parquet(f"{tmp_path}/region_managers.parquet")
    with pytest.raises(ValueError, match="person"):
        read_table(spark, str(tmp_path), "region_managers")
