"""The whole batch job against an independent path: plain-Python decoding plus a brute-force fold."""

import json
import math
import urllib.parse

import pyarrow.parquet as pq
import pytest

from pingroute.plans import job
from pingroute.plans.messages import DEFAULT_TOPIC
from tests import json_rules
from tests.conftest import data_dir
from tests.test_acceptance import brute_force

BASE_URL = "http://relay.invalid/feed/"


def expected_updates(folder: str) -> dict:
    messages = [m for m in pq.read_table(f"{folder}/ping_messages.parquet").to_pylist()
                if m["topic"] == DEFAULT_TOPIC]
    messages.sort(key=lambda m: (m["broker_ts"], m["kafka_partition"], m["kafka_offset"]))
    arrivals, ids = [], {}
    for position, m in enumerate(messages):
        device, lat, lon, ts, reason = json_rules.decode(m["value"])
        if reason is None and device is not None:
            arrivals.append((position, device, lat, lon, ts))
            ids[position] = m["msg_id"]
    verdicts = brute_force(arrivals)
    by_position = {a[0]: a for a in arrivals}
    return {ids[p]: by_position[p] for p, v in verdicts.items() if v in ("first", "moved")}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))
    return a == b


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_location_job_matches_independent_path(spark, name):
    folder = data_dir(name)
    expected = expected_updates(folder)
    got = {r.msg_id: r for r in job.location_job(spark, folder, base_url=BASE_URL).collect()}
    assert got.keys() == expected.keys()
    for msg_id, (_, device, lat, lon, ts) in expected.items():
        row = got[msg_id]
        assert row.device_id == device
        assert row.endpoint == BASE_URL + urllib.parse.quote(device, safe="-._~")
        payload = json.loads(row.payload)
        assert list(payload) == ["deviceId", "latitude", "longitude", "timestamp"]
        assert payload["deviceId"] == device and payload["timestamp"] == ts
        for key, value in (("latitude", lat), ("longitude", lon)):
            parsed = payload[key]
            parsed = float("nan") if parsed == "NaN" else (None if parsed is None else float(parsed))
            assert _same(parsed, value), (msg_id, key, parsed, value)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_viewer_frames_match_a_walk_over_each_device(spark, name):
    folder = data_dir(name)
    times = {m["msg_id"]: m["broker_ts"] for m in pq.read_table(f"{folder}/ping_messages.parquet").to_pylist()}
    events = {e["sub_event_id"]: e for e in pq.read_table(f"{folder}/subscriptions.parquet").to_pylist()}
    channels, open_since = {}, {}
    for e in sorted(events.values(), key=lambda e: (e["event_ts"], e["seq"], e["sub_event_id"])):
        device = e["device_id"]
        if e["action"] == "open":
            open_since.setdefault(device, e["event_ts"])
        elif e["action"] == "close" and device in open_since:
            channels.setdefault(device, []).append((open_since.pop(device), e["event_ts"]))
    for device, since in open_since.items():
        channels.setdefault(device, []).append((since, None))
    expected = {}
    for r in job.location_job(spark, folder).collect():
        at = times[r.msg_id]
        if any(a < at and (z is None or at <= z) for a, z in channels.get(r.device_id, [])):
            expected[r.msg_id] = (r.device_id, f"data:{r.payload}\n\n")
    got = job.topic_to_viewer_job(spark, folder).collect()
    assert len(got) == len(expected)
    assert {r.msg_id: (r.device_id, r.frame) for r in got} == expected
