"""Streaming jobs over tables split into several files: equal to the batch jobs, and safe to restart."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from innkeep.operators.requests import clean_requests
from innkeep.operators.revenue import revenue_by_room_month
from innkeep.sources.tables import load_table
from innkeep.streaming import jobs as streams


def _split(src, dst_dir, parts, extra=None):
    """Write the rows of ``src`` into ``parts`` files in order; ``extra`` rows go into one more, last file."""
    table = pq.read_table(src)
    os.makedirs(dst_dir)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"part-{i:03d}.parquet"))
    if extra is not None:
        pq.write_table(table.take(extra), os.path.join(dst_dir, f"part-{parts:03d}.parquet"))


@pytest.fixture(scope="module")
def split_base(data_dir, tmp_path_factory):
    src = os.path.join(data_dir, "sf0.001")
    base = str(tmp_path_factory.mktemp("split"))
    # Early messages delivered again at the very end, and early stays repeated at the end.
    _split(os.path.join(src, "booking_requests.parquet"), os.path.join(base, "booking_requests.parquet"), 4, extra=list(range(0, 50)))
    _split(os.path.join(src, "reservations.parquet"), os.path.join(base, "reservations.parquet"), 3, extra=list(range(0, 40)))
    shutil.copy(os.path.join(src, "rooms.parquet"), os.path.join(base, "rooms.parquet"))
    return base


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_clean_requests_stream_equals_batch_and_restarts(spark, split_base, tmp_path):
    target = str(tmp_path / "clean")
    want = _rows(clean_requests(load_table(spark, split_base, "booking_requests")))
    got = _rows(streams.stream_clean_requests(spark, split_base, target, max_files_per_trigger=1))
    assert got == want
    assert len({r[0] for r in got}) == len(got)
    again = _rows(streams.stream_clean_requests(spark, split_base, target, max_files_per_trigger=1))
    assert again == want


def test_request_counts_stream_counts_each_request_once(spark, split_base, tmp_path):
    from pyspark.sql import functions as F

    target = str(tmp_path / "counts")
    raw = load_table(spark, split_base, "booking_requests")
    want = _rows(
        raw.groupBy("pref_room", F.date_trunc("hour", "received_at").alias("hour")).agg(
            F.countDistinct("request_id").alias("n_requests")
        )
    )
    assert _rows(streams.stream_request_counts(spark, split_base, target, max_files_per_trigger=1)) == want
    assert _rows(streams.stream_request_counts(spark, split_base, target, max_files_per_trigger=1)) == want


def test_revenue_stream_ignores_late_repeats(spark, split_base, tmp_path):
    target = str(tmp_path / "revenue")
    rooms = load_table(spark, split_base, "rooms")
    want = _rows(revenue_by_room_month(load_table(spark, split_base, "reservations"), rooms))
    assert _rows(streams.stream_revenue(spark, split_base, target, max_files_per_trigger=1)) == want
    assert _rows(streams.stream_revenue(spark, split_base, target, max_files_per_trigger=1)) == want


def test_booking_batch_appends_once(spark, data_dir, tmp_path):
    from innkeep.plans import jobs

    base = os.path.join(data_dir, "sf0.001")
    table = str(tmp_path / "stored")
    load_table(spark, base, "reservations").write.parquet(table)
    before = spark.read.parquet(table).count()
    first = jobs.book_and_append_job(spark, base, table=table, batch="b1")
    accepted = first.where("status = 'accepted'").count()
    assert accepted > 0
    assert spark.read.parquet(table).count() == before + accepted
    again = jobs.book_and_append_job(spark, base, table=table, batch="b1")
    assert _rows(again) == _rows(first)
    assert spark.read.parquet(table).count() == before + accepted
    codes = sorted(r.code for r in first.where("status = 'accepted'").collect())
    top = load_table(spark, base, "reservations").agg({"code": "max"}).first()[0]
    assert codes == list(range(top + 1, top + 1 + accepted))


def test_watermark_counts_close_hours_once(spark, tmp_path):
    import datetime as dt

    from innkeep.sources.tables import BOOKING_REQUESTS_SCHEMA

    # Made-up requests: three micro-batches, the last one holding a message far behind the watermark.
    def row(rid, hour, room):
        return (rid, dt.datetime(2025, 1, 1, hour, 5), "A", "B", room, "King", "2025-02-01", "2025-02-03", "0", "2")

    batches = [
        [row(1, 1, "AOB"), row(2, 1, "AOB"), row(3, 2, "CAS")],
        [row(4, 9, "AOB"), row(2, 1, "AOB")],  # a redelivery of request 2
        [row(5, 1, "AOB"), row(6, 20, "CAS")],  # request 5 arrives far too late
    ]
    base = tmp_path / "src"
    folder = base / "booking_requests.parquet"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, BOOKING_REQUESTS_SCHEMA).coalesce(1).write.parquet(str(folder / f"b{i}"))
    # One file per micro-batch, in order.
    files = sorted(p for p in folder.rglob("*.parquet"))
    flat = tmp_path / "flat" / "booking_requests.parquet"
    flat.mkdir(parents=True)
    for i, f in enumerate(files):
        target = flat / f"part-{i:03d}.parquet"
        target.write_bytes(f.read_bytes())
        # The file source takes files oldest first; give each its own modification time.
        os.utime(target, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    out = streams.stream_request_counts_watermark(spark, str(tmp_path / "flat"), str(tmp_path / "wm"), lateness="3 hours", max_files_per_trigger=1)
    got = sorted((r.pref_room, r.hour.hour, r.n_requests) for r in out.collect())
    # Each closed hour is written once; on-time requests count, a redelivery counts once.
    # Spark guarantees to count data within the lateness bound; a message later than
    # the bound may or may not be counted, so hour 1 of AOB holds 2 or 3 requests.
    assert len({(room, h) for room, h, _ in got}) == len(got)
    assert ("CAS", 2, 1) in got
    assert ("AOB", 1, 2) in got or ("AOB", 1, 3) in got
    assert all(h != 20 for _, h, _ in got)  # the newest hour is still open


def test_snapshots_keep_the_latest_values(spark, tmp_path):
    from innkeep.streaming.common import current_values, write_batch

    out = str(tmp_path)
    latest = {}
    for batch in range(7):
        rows = [(k, 10 * batch + k) for k in range(batch % 3 + 1)]
        latest.update(rows)
        write_batch(spark.createDataFrame(rows, "k int, v int"), f"{out}/updates", batch)
        got = current_values(spark, out, ["k"], merge_after=3)
        assert {r.k: r.v for r in got.select("k", "v").collect()} == latest
    assert sorted(os.listdir(f"{out}/snapshots"))[-2:] == ["batch_id=2", "batch_id=5"]


def test_booking_leaves_no_intermediate_tables(spark, data_dir, tmp_path):
    from innkeep.plans import jobs
    from innkeep.session import checkpoint_root

    base = os.path.join(data_dir, "sf0.001")
    table = str(tmp_path / "stored")
    load_table(spark, base, "reservations").write.parquet(table)
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.exists(root) else set()
    assert jobs.book_and_append_job(spark, base, table=table, batch="b1").count() > 0
    assert set(os.listdir(root)) == before
