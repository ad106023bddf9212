"""Playback, meetings, places and fleet size against direct computations."""

import datetime
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pingroute.operators import blocked, fleet_size, ordered, places
from tests.conftest import data_dir

TRACK = "seq long, device_id string, latitude double, longitude double, ts_ms long, day date"
DAY = datetime.date(2026, 3, 2)


def _metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    part = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 12_742_000 * math.asin(min(1, math.sqrt(part)))


def _meetings(rows):
    contacts = defaultdict(list)
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] != b[1] and abs(a[4] - b[4]) <= 60_000 and _metres(a[2:4], b[2:4]) <= 100:
                contacts[tuple(sorted((a[1], b[1])))].append((max(a[4], b[4]), _metres(a[2:4], b[2:4])))
    for pair, met in contacts.items():
        met.sort()
        group = [met[0]]
        for contact in [*met[1:], (math.inf, 0)]:
            if contact[0] - group[-1][0] > 600_000:
                yield (*pair, group[0][0], group[-1][0], min(m for _, m in group))
                group = []
            group.append(contact)


def test_periods_count_each_device_once(spark, scratch):
    pings = spark.read.parquet(f"{data_dir('odd')}/device_pings.parquet")
    for portion in (pings.where("seq % 2 = 0"), pings, pings.where("seq % 5 = 1")):
        fleet_size.add_hours(portion, f"{scratch}/hours")
    devices = defaultdict(set)
    for r in pings.select("device_id", "received_at").collect():
        day = r.received_at.replace(hour=0, minute=0, second=0, microsecond=0)
        for key in (("hour", r.received_at.replace(minute=0, second=0, microsecond=0)), ("day", day),
                    ("week", day - datetime.timedelta(days=day.weekday()))):
            devices[key].add(r.device_id)
    found = {(r.level, r.period_start): r.approx_devices for r in fleet_size.active_devices(spark, f"{scratch}/hours").collect()}
    assert found.keys() == devices.keys()
    assert all(abs(found[k] - len(d)) <= 0.05 * len(d) for k, d in devices.items())


def test_split_devices_are_freed_alike_and_looked_for_once(spark, monkeypatch):
    start, day = datetime.datetime(2026, 3, 2), 86_400_000
    clock = int(start.replace(tzinfo=datetime.timezone.utc).timestamp()) * 1000
    rows = [(i, f"d{i % 2}", float(i), float(-i), clock + i * 1000 + (9 * day if i == 20 else 0), start) for i in range(60)]
    pings = spark.createDataFrame(rows, "seq long, device_id string, latitude double, longitude double, ts_ms long, received_at timestamp")
    looked, busy_keys = [], ordered.busy_keys

    def split(df, keys, order, *rest, **named):
        looked.append(keys)
        return busy_keys(df, keys, order, 5, 5)

    monkeypatch.setattr(ordered, "busy_keys", split)
    found = blocked.free_blocked_devices(pings).collect()
    assert [(r.device_id, r.blocked_seq, r.missed, r.free_seq, r.last_seq) for r in found] == [("d0", 20, 19, 58, 58)]
    assert len(looked) == 1
