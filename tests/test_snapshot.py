import os

from pingroute import schemas
from pingroute.operators import acceptance, snapshot

SNAP = "device_id string, latitude double, longitude double, ts_ms long, last_seq long"


def test_merge_and_changes(spark):
    pings = spark.createDataFrame(
        [(1, "a", 1.0, 1.0, 10), (5, "a", 2.0, 2.0, 50), (6, "a", 3.0, 3.0, 60), (2, "b", 1.0, 1.0, 10),
         (3, "c", 0.0, 0.0, None), (4, "n", 7.0, 7.0, 70)], schemas.PING)
    saved = spark.createDataFrame([("a", 2.0, 2.0, 50, 5), ("b", 9.0, 9.0, 99, 1), ("q", 4.0, 4.0, 40, 1)], SNAP)
    verdicts = snapshot.resume(pings, saved)
    merged = {r.device_id: tuple(r)[1:] for r in snapshot.merge(saved, verdicts, pings).collect()}
    assert merged == {"a": (3.0, 3.0, 60, 6), "b": (9.0, 9.0, 99, 2), "q": (4.0, 4.0, 40, 1),
                      "n": (7.0, 7.0, 70, 4)}
    changes = {r.device_id: (r.change, r.old_ts_ms, r.new_ts_ms)
               for r in snapshot.changes(saved, snapshot.merge(saved, verdicts, pings)).collect()}
    assert changes == {"a": ("update", 50, 60), "n": ("insert", None, 70)}
    assert acceptance.accepted(verdicts).count() == 2


def test_saved_snapshot_is_replaced_atomically(spark, scratch):
    root = os.path.join(scratch, "snapshot")
    first = spark.createDataFrame([("a", 1.0, 1.0, 1, 1)], SNAP)
    second = spark.createDataFrame([("a", 2.0, 2.0, 2, 2), ("b", 3.0, 3.0, 3, 3)], SNAP)
    snapshot.save_snapshot(spark, first, root)
    assert snapshot.read_snapshot(spark, root).count() == 1
    snapshot.save_snapshot(spark, second, root)
    assert snapshot.read_snapshot(spark, root).count() == 2


def test_written_tables_round_trip(spark, scratch):
    from pingroute.plans import archive, channels, restart
    from tests.conftest import data_dir
    from tests.helpers import spark_rows
    base = data_dir("sf0.001")
    feed_path, quarantine_path, deduped_path = (os.path.join(scratch, n) for n in ("feed", "quarantine", "deduped"))
    channels.write_relay_feed(spark, base, feed_path)
    assert spark_rows(spark.read.parquet(feed_path)) == spark_rows(channels.relay_feed(spark, base))
    channels.write_subscription_quarantine(spark, base, quarantine_path)
    assert spark_rows(spark.read.parquet(quarantine_path)) == spark_rows(channels.subscription_quarantine(spark, base))
    archive.write_deduped_archive(spark, base, deduped_path)
    assert spark_rows(spark.read.parquet(deduped_path)) == spark_rows(archive.dedupe_readings(spark, base))
    from pingroute.operators import archive as archive_ops
    again = archive_ops.dedupe_readings(spark.read.parquet(deduped_path))
    assert spark_rows(again) == spark_rows(spark.read.parquet(deduped_path))
    root = os.path.join(scratch, "positions")
    restart.save_merged_snapshot(spark, base, root)
    assert spark_rows(snapshot.read_snapshot(spark, root)) == spark_rows(restart.merge_position_snapshot(spark, base))
