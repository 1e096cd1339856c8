"""Streaming jobs: the final tables equal the batch reports, and a stop and restart in
the middle of the feed neither loses nor repeats anything."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mercato.functions import sql_text as sq
from mercato.plans import merchants as merchant_plans
from mercato.sources.tables import SCHEMAS
from mercato.streaming import card_bursts, invoice_feed, merchant_feed, return_flags
from tests.helpers import assert_same, duck_connection


def _split_feed(src_dir: str, table: str, parts: int, order_col: str | None) -> list[str]:
    """Cut one source table into ``parts`` arrival files, written under a new folder,
    one file per arrival: in ``order_col`` order, or in stored row order when None."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if order_col:
        data = data.sort_by(order_col)
    size = -(-data.num_rows // parts)
    folder = tempfile.mkdtemp(prefix="mercato-feed-")
    files = []
    arrived = time.time() - parts * 60
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        # Arrival times a minute apart: the file source takes files oldest first.
        os.utime(path, (arrived + 60 * i, arrived + 60 * i))
        files.append(path)
    return files


def _redelivery_feed(src_dir: str, parts: int) -> list[str]:
    """Card-feed arrival files in posting order, with every repeated copy of a txn_id
    moved after the first delivery of all rows (a late redelivery)."""
    table = pq.read_table(os.path.join(src_dir, "merchant_txns.parquet"))
    keys = table.select(["posted_ts", "txn_id"]).to_pandas().sort_values(["posted_ts", "txn_id"], kind="stable")
    repeat = keys.duplicated("txn_id", keep="first")
    order = list(keys.index[~repeat]) + list(keys.index[repeat])
    ordered = table.take(pa.array(order))
    folder = tempfile.mkdtemp(prefix="mercato-feed-")
    size = -(-ordered.num_rows // parts)
    arrived = time.time() - parts * 60
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"merchant_txns-{i:03d}.parquet")
        pq.write_table(ordered.slice(i * size, size), path)
        os.utime(path, (arrived + 60 * i, arrived + 60 * i))
        files.append(path)
    return files


def _stage(files: list[str], upto: int) -> str:
    """A feed folder holding the first ``upto`` arrival files (links, not copies)."""
    folder = os.path.dirname(files[0]) + f"-arrived-{upto}"
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)
    return folder


def _grow(files: list[str], folder: str, upto: int) -> None:
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_invoice_staging_resumes_exactly(spark, request, which):
    src = request.getfixturevalue(which)
    files = _split_feed(src, "invoice_lines", 4, "line_id")
    feed = _stage(files, 2)
    out = tempfile.mkdtemp(prefix="mercato-stream-out-")
    invoice_feed.stage_invoice_feed(spark, feed, out, files_per_trigger=1)
    _grow(files, feed, 4)
    purchases, cancels = invoice_feed.stage_invoice_feed(spark, feed, out, files_per_trigger=1)
    con = duck_connection(src)
    assert_same(purchases, con, invoice_feed.INVOICE_FEED_STREAM_STAGING_SQL)
    assert_same(cancels, con, f"SELECT * FROM invoice_lines WHERE {sq.CANCELLATION}")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_monthly_revenue_resumes_exactly(spark, request, which):
    src = request.getfixturevalue(which)
    files = _split_feed(src, "invoice_lines", 3, "line_id")
    feed = _stage(files, 1)
    out = tempfile.mkdtemp(prefix="mercato-stream-out-")
    invoice_feed.maintain_monthly_revenue(spark, feed, out)
    _grow(files, feed, 3)
    result = invoice_feed.maintain_monthly_revenue(spark, feed, out, files_per_trigger=1)
    assert_same(result, duck_connection(src), invoice_feed.INVOICE_REVENUE_STREAM_SQL)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_merchant_streams_count_each_transaction_once(spark, request, which):
    src = request.getfixturevalue(which)
    files = _split_feed(src, "merchant_txns", 3, "posted_ts")
    feed = _stage(files, 2)
    out = tempfile.mkdtemp(prefix="mercato-stream-out-")
    merchant_feed.maintain_merchant_daily_fees(spark, feed, out, files_per_trigger=1)
    merchant_feed.write_distinct_transactions(spark, feed, out, files_per_trigger=1)
    _grow(files, feed, 3)
    daily = merchant_feed.maintain_merchant_daily_fees(spark, feed, out, files_per_trigger=1)
    txns = merchant_feed.write_distinct_transactions(spark, feed, out, files_per_trigger=1)
    con = duck_connection(src)
    assert_same(daily, con, merchant_feed.MERCHANT_FEE_STREAM_SQL)
    assert_same(txns, con, merchant_feed.MERCHANT_TXN_DEDUP_STREAM_SQL)


def test_late_notice_flips_stored_lines(spark, sf_small):
    lines = _split_feed(sf_small, "order_lines", 2, "row_id")
    notices = _split_feed(sf_small, "order_returns", 2, "order_id")
    feed = _stage(lines, 1)
    _grow(notices, feed, 0)
    out = tempfile.mkdtemp(prefix="mercato-stream-out-")
    first = return_flags.maintain_return_flags(spark, feed, out)
    assert first.where("status = 'RETURNED'").count() == 0
    _grow(lines, feed, 2)
    _grow(notices, feed, 2)
    final = return_flags.maintain_return_flags(spark, feed, out)
    assert_same(final, duck_connection(sf_small), return_flags.RETURN_FLAG_STREAM_SQL)


def test_whole_table_entry_points(spark, sf_small):
    con = duck_connection(sf_small)
    assert_same(merchant_feed.merchant_fee_stream(spark, sf_small), con, merchant_feed.MERCHANT_FEE_STREAM_SQL)
    assert_same(merchant_plans.top_merchants(spark, sf_small), con, merchant_plans.TOP_MERCHANTS_SQL)


def test_replay_completes_a_half_written_batch(spark):
    from mercato.streaming.feeds import UpsertLog, latest_rows
    path = tempfile.mkdtemp(prefix="mercato-upsert-") + "/log"
    sink = UpsertLog(path)
    first = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    sink(first.where("k = 'a'"), 0)  # a crash left one row of three
    sink(first, 0)
    sink(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    assert sorted(tuple(r) for r in latest_rows(spark, path, ["k"]).collect()) == [("a", 5), ("b", 2), ("c", 3)]


JOBS = [(invoice_feed.maintain_monthly_revenue, "invoice_lines"), (invoice_feed.stage_invoice_feed, "invoice_lines"),
        (merchant_feed.maintain_merchant_daily_fees, "merchant_txns")]


@pytest.mark.parametrize("job, table", JOBS)
def test_jobs_start_on_an_empty_feed(spark, sf_small, job, table):
    feed = tempfile.mkdtemp(prefix="mercato-feed-")
    pq.write_table(pq.read_table(os.path.join(sf_small, f"{table}.parquet")).slice(0, 0), f"{feed}/{table}.parquet")
    found = job(spark, feed, tempfile.mkdtemp(prefix="mercato-stream-out-"))
    assert all(t.count() == 0 for t in (found if isinstance(found, tuple) else (found,)))


@pytest.mark.parametrize("job, table", JOBS)
def test_jobs_start_continuously_in_a_new_folder(spark, sf_small, job, table):
    out = tempfile.mkdtemp(prefix="mercato-stream-out-")
    job(spark, sf_small, out, interval="1 second")
    running = [q for q in spark.streams.active if q.name and os.path.basename(out).replace("-", "_") in q.name]
    assert running
    for q in running:
        q.processAllAvailable()
        q.stop()
    found = job(spark, sf_small, out)
    assert all(t.count() > 0 for t in (found if isinstance(found, tuple) else (found,)))


def test_continuous_trigger_keeps_running_and_resumes(spark, sf_small):
    """Started with an interval, the staging queries run in the background; once they
    are stopped, a run to completion over the same folder adds nothing twice."""
    files = _split_feed(sf_small, "merchant_txns", 2, "posted_ts")
    feed = _stage(files, 2)
    out = tempfile.mkdtemp(prefix="mercato-stream-out-")
    merchant_feed.write_distinct_transactions(spark, feed, out, interval="1 second")
    running = [q for q in spark.streams.active if q.name and os.path.basename(out).replace("-", "_") in q.name]
    assert running
    for q in running:
        q.processAllAvailable()
        q.stop()
    txns = merchant_feed.write_distinct_transactions(spark, feed, out)
    assert_same(txns, duck_connection(sf_small), merchant_feed.MERCHANT_TXN_DEDUP_STREAM_SQL)


def test_compacted_log_reads_the_same(spark):
    from mercato.streaming.feeds import UpsertLog, compact_log, latest_rows
    base = tempfile.mkdtemp(prefix="mercato-upsert-")
    sink = UpsertLog(base + "/log")
    sink(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int"), 0)
    sink(spark.createDataFrame([("a", 4)], "k string, v int"), 1)
    first = compact_log(spark, base + "/log", ["k"], base + "/snap-1")
    sink(spark.createDataFrame([("b", 7), ("c", 8)], "k string, v int"), 2)
    second = compact_log(spark, base + "/log", ["k"], base + "/snap-2", previous=first)
    sink(spark.createDataFrame([(None, 9)], "k string, v int"), 3)
    def rows(snapshot=None):
        return sorted(map(str, (tuple(r) for r in latest_rows(spark, base + "/log", ["k"], snapshot).collect())))

    assert rows() == rows(first) == rows(second) == sorted(map(str, [("a", 4), ("b", 7), ("c", 8), (None, 9)]))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_bounded_redelivery_state_still_counts_once(spark, request, which):
    """Arrivals in posting order with redeliveries later, and a one-hour redelivery
    window: copies older than the window are dropped as late, newer ones by state; the
    result equals the exact one."""
    src = request.getfixturevalue(which)
    files = _redelivery_feed(src, 6)
    feed = _stage(files, 6)
    out = tempfile.mkdtemp(prefix="mercato-stream-out-")
    daily = merchant_feed.maintain_merchant_daily_fees(spark, feed, out, files_per_trigger=1,
                                                       redelivery_window="1 hour")
    txns = merchant_feed.write_distinct_transactions(spark, feed, out, files_per_trigger=1,
                                                     redelivery_window="1 hour")
    con = duck_connection(src)
    assert_same(daily, con, merchant_feed.MERCHANT_FEE_STREAM_SQL)
    assert_same(txns, con, merchant_feed.MERCHANT_TXN_DEDUP_STREAM_SQL)


def test_bursts_do_not_depend_on_arrival(spark):
    """Made-up charges at two merchants over three days, some across midnight and some a full
    ten minutes apart, delivered in any order, one in five twice, with a stop in between."""
    rng = random.Random(11)
    start = dt.datetime(2023, 5, 1, 22)
    rows = []
    for i in range(500):
        at = start + dt.timedelta(minutes=rng.choice([10, 5, 1]) * rng.randrange(300))
        merchant = rng.choice(["M1", "M1", "M2", None])
        rows.append({"txn_id": i, "merchant_id": merchant, "txn_ts": at, "posted_ts": at, "txn_category": None, "card_type": "debit",
                     "amount": Decimal(rng.randrange(-3, 20)), "interchange_fee": None})
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    src = tempfile.mkdtemp(prefix="mercato-feed-src-")
    spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMAS["merchant_txns"]).coalesce(1).write.parquet(f"{src}/rows")
    pq.write_table(pq.read_table(f"{src}/rows"), f"{src}/merchant_txns.parquet")
    files = _split_feed(src, "merchant_txns", 5, None)
    feed, out = _stage(files, 2), tempfile.mkdtemp(prefix="mercato-stream-out-")
    card_bursts.maintain_card_bursts(spark, feed, out, files_per_trigger=1)
    _grow(files, feed, 5)
    found = card_bursts.maintain_card_bursts(spark, feed, out, files_per_trigger=1)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW merchant_txns AS SELECT * FROM read_parquet('{src}/merchant_txns.parquet')")
    assert_same(found, con, card_bursts.CARD_BURST_STREAM_SQL)
    assert found.where("to_date(first_ts) < to_date(last_ts)").count() > 0
    assert_same(card_bursts.maintain_card_bursts(spark, feed, out), con, card_bursts.CARD_BURST_STREAM_SQL)
