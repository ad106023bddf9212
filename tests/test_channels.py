import datetime

import pytest

from pingroute import schemas
from pingroute.operators import acceptance, channels, ordered
from pingroute.plans import channels as plans
from pingroute.plans import tracking
from tests.conftest import data_dir
from tests.helpers import rows, same_rows, spark_rows
from tests.test_acceptance import GOLDEN

SUBS = "sub_event_id long, seq long, device_id string, action string, viewer_id string, event_ts timestamp"


def _updates(spark):
    pings = spark.createDataFrame([r[:5] for r in GOLDEN], schemas.PING)
    return acceptance.accepted(acceptance.classify_pings(pings))


def _subs(spark, events):
    rows = [(i, seq, dev, action, None, None) for i, (seq, dev, action) in enumerate(events)]
    return spark.createDataFrame(rows, SUBS)


def test_no_channels_means_nothing_delivered(spark):
    empty = spark.createDataFrame([], "device_id string, open_seq long, close_seq long")
    assert channels.gate_by_channel(_updates(spark), empty).count() == 0


def test_reopen_reuses_the_channel(spark):
    chans = channels.channel_intervals(_subs(spark, [(3, "a", "open"), (8, "a", "open")]))
    assert spark_rows(chans) == [("a", 3, None)]
    got = channels.gate_by_channel(_updates(spark), chans).select("seq").collect()
    assert sorted(r.seq for r in got) == [7, 11]


def test_close_ends_delivery(spark):
    chans = channels.channel_intervals(_subs(spark, [(3, "a", "open"), (9, "a", "close")]))
    assert spark_rows(chans) == [("a", 3, 9)]
    got = channels.gate_by_channel(_updates(spark), chans).select("seq").collect()
    assert [r.seq for r in got] == [7]
    undelivered = channels.undelivered(_updates(spark), chans).select("seq").collect()
    assert sorted(r.seq for r in undelivered) == [1, 2, 8, 11, 12, 14, 15, 16, 18, 19]


def test_channel_rules_ignore_noise_and_copies(spark):
    events = [(1, "x", "close"), (2, "x", "OPEN"), (3, "x", "open"), (3, "x", "open"), (4, "x", None),
              (5, "x", "close "), (6, "x", "close"), (7, "x", "close"), (8, "x", "open"), (2, "X", "open")]
    subs = _subs(spark, events)
    copies = subs.unionByName(subs)
    got = spark_rows(channels.channel_intervals(copies))
    assert got == [("X", 2, None), ("x", 3, 6), ("x", 8, None)]
    reasons = spark_rows(channels.quarantine(copies).select("action", "reason"))
    assert reasons == rows([(None, "null_action"), ("OPEN", "unknown_action"), ("close ", "unknown_action")])


def test_open_on_the_same_seq_as_a_ping_comes_after_it(spark):
    chans = spark.createDataFrame([("a", 7, None)], "device_id string, open_seq long, close_seq long")
    got = channels.gate_by_channel(_updates(spark), chans).select("seq").collect()
    assert [r.seq for r in got] == [11]
    at_open = channels.position_at_open(_updates(spark), chans).collect()
    assert [(r.open_seq, r.seq) for r in at_open] == [(7, 7)]


def test_feed_frames(spark):
    chans = spark.createDataFrame([("a", 10, None)], "device_id string, open_seq long, close_seq long")
    feed = channels.device_feed(channels.gate_by_channel(_updates(spark), chans), ["a"]).collect()
    assert [r.frame for r in feed] == ['data:{"deviceId":"a","latitude":10.0,"longitude":20.0,"timestamp":600}\n\n']


def test_channel_reopened_at_the_seq_it_closed_delivers(spark):
    updates = spark.createDataFrame([("d", 6), ("d", 9)], "device_id string, seq bigint")
    reopened = spark.createDataFrame([("d", 5, 5), ("d", 5, None)], "device_id string, open_seq bigint, close_seq bigint")
    delivered = channels.with_channel(updates, reopened).where("delivered")
    assert sorted(r.seq for r in delivered.collect()) == [6, 9]


@pytest.mark.parametrize("job", [plans.gate_by_channel, plans.position_at_open])
def test_looking_for_busy_devices_does_not_run_the_acceptance_rule(spark, monkeypatch, job):
    checked, find = [], ordered.busy_keys
    monkeypatch.setattr(ordered, "busy_keys", lambda df, *args: checked.append(df) or find(df, *args))
    job(spark, data_dir("sf0.001"))
    plans_checked = [df._jdf.queryExecution().optimizedPlan().toString() for df in checked]
    assert plans_checked and not any("MapInArrow" in plan for plan in plans_checked)


def test_disclosures_of_busy_devices_equal_those_of_others(spark):
    updates = spark.createDataFrame([("d", s) for s in range(0, 60, 2)], "device_id string, seq long")
    events = spark.createDataFrame([(s, "d", s, "close" if s % 3 else "open", "v") for s in range(1, 60, 5)],
                                   "sub_event_id long, device_id string, seq long, action string, viewer_id string")
    busy = ordered.busy_keys(updates, ["device_id"], ["seq"], 7)
    expected = channels.disclosures(updates, events, busy=None).collect()
    assert sorted(channels.disclosures(updates, events, busy=busy).collect()) == sorted(expected)
    assert any(r.positions for r in expected)


@pytest.fixture()
def made_up_tables(spark, scratch):
    """Pings of a busy and a quiet device, and viewers of the busy one; all made up for the tests."""
    clock = datetime.datetime(2026, 3, 2)
    pings = [(i, "quiet" if i % 9 == 0 else "busy", i % 7 + 0.5, i % 11 + 0.5, 1000 * i - 5000 * (i % 5 == 0), clock)
             for i in range(1, 200)]
    events = [(i, 20 * i, "busy", "close" if i % 2 else "open", "viewer", clock) for i in range(1, 9)]
    spark.createDataFrame(pings, schemas.DEVICE_PINGS).write.parquet(f"{scratch}/device_pings.parquet")
    spark.createDataFrame(events, SUBS).write.parquet(f"{scratch}/subscriptions.parquet")
    return scratch


@pytest.mark.parametrize("job", [plans.undelivered_updates, tracking.track_distance_per_device])
def test_busy_devices_are_looked_for_once_among_the_pings(spark, monkeypatch, made_up_tables, job):
    expected, checked, find = spark_rows(job(spark, made_up_tables)), [], ordered.busy_keys

    def split(df, keys, order, *_):
        checked.append(df)
        return find(df, keys, order, 100, 60)

    monkeypatch.setattr(ordered, "busy_keys", split)
    assert same_rows(job(spark, made_up_tables).collect(), expected)
    assert len([df for df in checked if any("device_pings" in f for f in df.inputFiles())]) == 1
