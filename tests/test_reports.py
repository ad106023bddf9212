"""Reports without a SQL statement, checked against direct Python computations."""

import collections
import datetime
import math

import pyarrow.parquet as pq
import pytest

from pingroute.plans import archive, messages, receipts
from tests import json_rules
from tests.conftest import data_dir

KNOWN = set(json_rules.FIELDS)


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def _messages(folder):
    return pq.read_table(f"{folder}/ping_messages.parquet").to_pylist()


def _utc(ts):
    return ts.astimezone(datetime.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_decode_error_summary(spark, odd):
    expected = collections.Counter()
    for m in _messages(odd):
        hour = _utc(m["broker_ts"]).replace(minute=0, second=0, microsecond=0)
        expected[(m["topic"], hour, json_rules.decode(m["value"])[4] or "ok")] += 1
    got = {(r.topic, _utc(r.hour), r.outcome): r.messages for r in messages.decode_error_summary(spark, odd).collect()}
    assert got == dict(expected)


def test_unknown_field_names(spark, odd):
    expected = collections.Counter()
    for m in _messages(odd):
        text = None if m["value"] is None else m["value"].decode("utf-8", "replace")
        obj = json_rules.parse_object(text)
        for key in set(obj or {}) - KNOWN:
            expected[(m["topic"], key)] += 1
    got = {(r.topic, r.field_name): r.messages for r in messages.unknown_field_names(spark, odd).collect()}
    assert got == dict(expected)


def test_partition_spread_and_key_mismatch(spark, odd):
    partitions, counts, mismatches = collections.defaultdict(set), collections.Counter(), {}
    for m in _messages(odd):
        if m["topic"] != messages.DEFAULT_TOPIC:
            continue
        device, _, _, _, reason = json_rules.decode(m["value"])
        if reason is not None:
            continue
        if device is not None:
            partitions[device].add(m["kafka_partition"])
            counts[device] += 1
        if m["msg_key"] is not None:
            key_text = m["msg_key"].decode("utf-8", "replace")
            if key_text != device:
                mismatches[m["msg_id"]] = (key_text, device)
    spread = {d: (len(p), counts[d]) for d, p in partitions.items() if len(p) >= 2}
    got = {r.device_id: (r.partitions, r.messages) for r in messages.device_partition_spread(spark, odd).collect()}
    assert got == spread
    got = {r.msg_id: (r.key_text, r.device_id) for r in messages.message_key_mismatch(spark, odd).collect()}
    assert got == mismatches


def _rank_ok(values, q, got):
    """``got`` occurs in ``values`` at a rank within 1% of the count from the exact rank ceil(q * n)."""
    values = sorted(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    if not ranks:
        return False
    target, slack = math.ceil(q * len(values)), 0.01 * len(values)
    return ranks[0] - slack <= target <= ranks[-1] + slack


def test_latency_quantiles_within_one_percent_of_rank(spark, odd):
    latencies = collections.defaultdict(list)
    seen = set()
    for r in pq.read_table(f"{odd}/delivery_receipts.parquet").to_pylist():
        if r["receipt_id"] in seen:
            continue
        seen.add(r["receipt_id"])
        if r["latency_ms"] is not None and "://" in r["endpoint"]:
            host = r["endpoint"].split("://", 1)[1].split("/", 1)[0]
            latencies[host].append(r["latency_ms"])
    rows = receipts.delivery_latency_quantiles(spark, odd).collect()
    assert {r.relay_host for r in rows} == set(latencies)
    for r in rows:
        assert r.receipts == len(latencies[r.relay_host])
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(latencies[r.relay_host], q, value), (r.relay_host, q, value)


def test_lag_quantiles_and_hourly_devices(spark, odd):
    pings = {p["seq"]: p for p in pq.read_table(f"{odd}/device_pings.parquet").to_pylist()}
    lags = collections.defaultdict(list)
    devices, arrivals = collections.defaultdict(set), collections.Counter()
    for p in pings.values():
        received = _utc(p["received_at"])
        hour = received.replace(minute=0, second=0, microsecond=0)
        devices[hour].add(p["device_id"])
        arrivals[hour] += 1
        if p["ts_ms"] is not None:
            micros = (received - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1)
            lags[p["device_id"]].append(micros // 1000 - p["ts_ms"])
    for r in archive.report_lag_quantiles(spark, odd).collect():
        assert r.pings == len(lags[r.device_id])
        assert _rank_ok(lags[r.device_id], 0.5, r.p50) and _rank_ok(lags[r.device_id], 0.99, r.p99)
    rows = archive.hourly_active_devices_approx(spark, odd).collect()
    assert {_utc(r.hour) for r in rows} == set(arrivals)
    for r in rows:
        exact = len(devices[_utc(r.hour)])
        assert r.pings == arrivals[_utc(r.hour)]
        assert abs(r.approx_devices - exact) <= 0.05 * exact
