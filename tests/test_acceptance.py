import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pingroute import schemas
from pingroute.operators import acceptance
from tests.helpers import rows, spark_rows

NAN = float("nan")

# Hand-worked arrivals of five made-up devices and the verdict each must get.
GOLDEN = [
    (1, "a", 10.0, 20.0, 100, "first"),
    (2, "a", 11.0, 21.0, 200, "moved"),
    (3, "a", 12.0, 22.0, 200, "stale"),
    (4, "a", 12.0, 22.0, 150, "stale"),
    (5, "a", 11.0, 23.0, 300, "unmoved"),
    (6, "a", 13.0, 21.0, 400, "unmoved"),
    (7, "a", 13.0, 23.0, 250, "moved"),
    (8, "b", 13.0, 23.0, 50, "first"),
    (9, "a", 13.0, 23.0, 250, "stale"),
    (10, "a", 13.0, 23.0, 500, "unmoved"),
    (11, "a", 10.0, 20.0, 600, "moved"),
    (12, "b", 95.0, 200.0, 9000, "moved"),
    (13, "b", 14.0, 24.0, 60, "stale"),
    (14, "c", 0.0, 0.0, 1, "first"),
    (15, "c", -0.0, -0.0, 2, "moved"),
    (16, "d", NAN, 1.0, 1, "first"),
    (17, "d", NAN, 2.0, 2, "unmoved"),
    (18, "e", None, None, 1, "first"),
    (19, "e", 1.0, 1.0, 2, "moved"),
    (20, "e", None, 2.0, 2, "stale"),
    (21, "e", None, 2.0, 3, "invalid"),
    (22, "e", 1.0, None, 4, "unmoved"),
    (23, "e", 2.0, None, 5, "invalid"),
    (24, "e", 2.0, 2.0, None, "invalid"),
]


def _pings(spark, rows):
    return spark.createDataFrame([r[:5] for r in rows], schemas.PING)


def test_golden_verdicts(spark):
    got = {r.seq: r.verdict for r in acceptance.classify_pings(_pings(spark, GOLDEN)).collect()}
    assert got == {r[0]: r[5] for r in GOLDEN}


def test_details_name_the_deciding_field(spark):
    got = {r.seq: (r.detail, r.accepted_seq, r.accepted_ts_ms)
           for r in acceptance.classify_pings(_pings(spark, GOLDEN)).collect()}
    assert got[21] == ("null_latitude", 19, 2)
    assert got[23] == ("null_longitude", 19, 2)
    assert got[24] == ("null_ts", 19, 2)
    assert got[1] == (None, None, None)
    assert got[5] == ("latitude", 2, 200)
    assert got[6] == ("longitude", 2, 200)
    assert got[13] == (None, 12, 9000)


def test_copies_are_judged_once_and_order_in_storage_does_not_matter(spark):
    doubled = list(reversed(GOLDEN)) + GOLDEN[:10]
    got = spark_rows(acceptance.classify_pings(_pings(spark, doubled)).select("seq", "verdict"))
    assert got == rows((r[0], r[5]) for r in GOLDEN)


def test_either_axis_accepts_moves_along_one_axis(spark):
    rows = [(1, "n", 1.0, 5.0, 10), (2, "n", 2.0, 5.0, 20), (3, "n", 2.0, 5.0, 30), (4, "n", None, 6.0, 40)]
    got = {r.seq: r.verdict for r in acceptance.classify_pings(_pings(spark, rows), moved="either").collect()}
    assert got == {1: "first", 2: "moved", 3: "unmoved", 4: "invalid"}


def test_resume_from_saved_state_skips_applied_pings(spark):
    rows = [(1, "a", 1.0, 1.0, 10), (5, "a", 2.0, 2.0, 50), (6, "a", 3.0, 3.0, 40), (7, "a", 4.0, 4.0, 60),
            (2, "z", 1.0, 1.0, 10)]
    saved = spark.createDataFrame([("a", 2.0, 2.0, 45, 5)],
                                  "device_id string, latitude double, longitude double, ts_ms long, last_seq long")
    got = {r.seq: r.verdict for r in acceptance.classify_pings(_pings(spark, rows), start=saved).collect()}
    assert got == {6: "stale", 7: "moved", 2: "first"}


def brute_force(rows, either=False):
    """The rule written as a plain loop over each device's arrivals."""
    def same(x, y):
        if y is None:
            return False
        if math.isnan(x) and math.isnan(y):
            return True
        return x == y and math.copysign(1, x) == math.copysign(1, y)

    out, state = {}, {}
    seen = set()
    for seq, dev, lat, lon, ts in sorted(rows, key=lambda r: (r[1], r[0])):
        if seq in seen:
            continue
        seen.add(seq)
        s = state.get(dev)
        if ts is None:
            v = "invalid"
        elif s is None:
            v = "first"
        elif ts <= s[2]:
            v = "stale"
        elif either:
            if lat is None or lon is None:
                v = "invalid"
            elif same(lat, s[0]) and same(lon, s[1]):
                v = "unmoved"
            else:
                v = "moved"
        elif lat is None:
            v = "invalid"
        elif same(lat, s[0]):
            v = "unmoved"
        elif lon is None:
            v = "invalid"
        elif same(lon, s[1]):
            v = "unmoved"
        else:
            v = "moved"
        if v in ("first", "moved"):
            state[dev] = (lat, lon, ts)
        out[seq] = v
    return out


coords = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.0, 2.0, NAN, 91.5]))
ping_rows = st.lists(st.tuples(st.integers(0, 60), st.sampled_from(["a", "b", "B"]), coords, coords,
                               st.one_of(st.none(), st.integers(0, 8))), max_size=40,
                     unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ping_rows, st.booleans())
def test_fold_matches_brute_force(spark, rows, either):
    df = _pings(spark, rows) if rows else spark.createDataFrame([], schemas.PING)
    got = {r.seq: r.verdict for r in acceptance.classify_pings(df, moved="either" if either else "both").collect()}
    assert got == brute_force(rows, either)


def test_accepted_clocks_rise_and_rule_is_idempotent(spark):
    rows = [(i, "d%d" % (i % 3), float(i % 7), float(i % 5), (i * 37) % 50) for i in range(300)]
    updates = acceptance.accepted(acceptance.classify_pings(_pings(spark, rows)))
    by_device = {}
    for r in sorted(updates.collect(), key=lambda r: r.seq):
        by_device.setdefault(r.device_id, []).append(r.ts_ms)
    assert all(a < b for ts in by_device.values() for a, b in zip(ts, ts[1:]))
    again = acceptance.accepted(acceptance.classify_pings(updates))
    assert spark_rows(again) == spark_rows(updates)


def test_devices_span_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = [(i, "d%d" % (i % 2), float(i % 7), float(i % 5), (i * 37) % 50) for i in range(200)]
        got = {r.seq: r.verdict for r in acceptance.classify_pings(_pings(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_force(rows)


def test_first_pings_skip_missing_clocks(spark):
    rows = [(1, "a", 1.0, 1.0, None), (2, "a", None, 5.0, 7), (3, "a", 2.0, 2.0, 9), (4, "b", 1.0, 1.0, None)]
    got = spark_rows(acceptance.first_pings(_pings(spark, rows)))
    assert got == [(2, "a", None, 5.0, 7)]


@pytest.mark.parametrize("moved", ["both", "either"])
def test_unknown_mode_rejected_only_for_bad_names(spark, moved):
    acceptance.classify_pings(spark.createDataFrame([], schemas.PING), moved=moved)
    with pytest.raises(ValueError):
        acceptance.classify_pings(spark.createDataFrame([], schemas.PING), moved="north")


def test_last_positions_take_latest_accepted(spark):
    got = acceptance.last_positions(acceptance.classify_pings(_pings(spark, GOLDEN))).collect()
    assert sorted(r.seq for r in got) == [11, 12, 15, 16, 19]


def _busy_rows(n=1500):
    """Made-up arrivals of two busy devices: parked stretches, repeats, a far-future clock, nulls."""
    import random
    rng = random.Random(11)
    rows = []
    for i in range(n):
        dev = "hot" if i % 3 else "warm"
        if i % 97 == 0:
            ts = 10_000_000
        elif i % 41 == 0:
            ts = None
        else:
            ts = i * 10 - rng.randint(0, 40)
        lat = None if i % 53 == 0 else float(rng.randint(0, 3))
        lon = float(rng.choice([0, 1, 2, -0.0, NAN]))
        rows.append((i, dev, lat, lon, ts))
    return rows


@pytest.mark.parametrize("moved", ["both", "either"])
def test_segmented_fold_equals_whole_device_fold(spark, moved):
    rows = _busy_rows()
    expected = brute_force(rows, either=moved == "either")
    got = acceptance.classify_pings(_pings(spark, rows), moved=moved, rows_per_segment=60).collect()
    assert {r.seq: r.verdict for r in got} == expected
    whole = acceptance.classify_pings(_pings(spark, rows), moved=moved, rows_per_segment=None)
    assert spark_rows(acceptance.classify_pings(_pings(spark, rows), moved=moved, rows_per_segment=60)) == \
        spark_rows(whole)


def test_segmented_fold_with_saved_state(spark):
    rows = _busy_rows(900)
    saved = spark.createDataFrame([("hot", 1.0, 1.0, 500, 40)],
                                  "device_id string, latitude double, longitude double, ts_ms long, last_seq long")
    whole = acceptance.classify_pings(_pings(spark, rows), start=saved, rows_per_segment=None)
    split = acceptance.classify_pings(_pings(spark, rows), start=saved, rows_per_segment=50)
    assert spark_rows(split) == spark_rows(whole)


def test_segmented_fold_follows_a_given_arrival_order(spark):
    rows = _busy_rows(900)
    # Arrival order reverses seq inside runs of seven, so seq only identifies rows.
    arrived = {r[0]: (r[0] // 7) * 7 + (6 - r[0] % 7) for r in rows}
    df = spark.createDataFrame([r + (arrived[r[0]],) for r in rows],
                               "seq long, device_id string, latitude double, longitude double, ts_ms long, "
                               "arrived long")
    expected_by_arrival = brute_force([(arrived[r[0]],) + r[1:] for r in rows])
    expected = {seq: expected_by_arrival[a] for seq, a in arrived.items()}
    for size in (None, 40):
        got = acceptance.classify_pings(df, order=["arrived"], rows_per_segment=size).collect()
        assert {r.seq: r.verdict for r in got} == expected


def test_segmented_fold_follows_a_cascade_of_late_clocks(spark):
    # Made-up clocks: a spike in the middle of every 50 rows outruns the start of the next
    # 50, so each segment's entry depends on all segments before it.
    rows = []
    for i in range(600):
        ts = i + 60 if i % 50 == 25 else i
        rows.append((i, "cascade", float(i % 7), float(i % 11), ts))
    expected = brute_force(rows)
    got = acceptance.classify_pings(_pings(spark, rows), rows_per_segment=50).collect()
    assert {r.seq: r.verdict for r in got} == expected
    assert len(got) == len(rows)


def test_fold_needs_no_saved_state_columns_and_goes_on_across_batches():
    import pyarrow as pa
    rows = [(s, d, lat, lon, ts) for s, d, lat, lon, ts, _ in sorted(GOLDEN, key=lambda r: (r[1], r[0]))]
    names = ["seq", "device_id", "latitude", "longitude", "ts_ms"]
    types = [pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.int64()]
    batches = [pa.record_batch([pa.array([v], t) for v, t in zip(r, types)], names) for r in rows for _ in range(2)]
    judged = pa.Table.from_batches(acceptance._fold_batches(False)(iter(batches)))
    assert dict(zip(judged["seq"].to_pylist(), judged["verdict"].to_pylist())) == {r[0]: r[5] for r in GOLDEN}
    assert judged.num_rows == len(GOLDEN)
