import math

import pyarrow.parquet as pq
import pytest
from pingroute.plans import messages
from tests import json_rules
from tests.conftest import data_dir

# Made-up message bodies covering each decoding rule, with the expected outcome.
CASES = [
    (b'{"deviceId":"d_01","latitude":19.9934,"longitude":73.7861,"timestamp":1704067200000}',
     ("d_01", 19.9934, 73.7861, 1704067200000, None)),
    (b'{"deviceId":"a","latitude":4', (None, None, None, None, "malformed")),
    (b'[1,2]', (None, None, None, None, "malformed")),
    (b'5', (None, None, None, None, "malformed")),
    (b'null', (None, None, None, None, "malformed")),
    (b'', (None, None, None, None, "malformed")),
    (None, (None, None, None, None, "malformed")),
    (b"{'deviceId':'a'}", (None, None, None, None, "malformed")),
    (b'{"latitude":NaN}', (None, None, None, None, "malformed")),
    (b'{"deviceId":"a","speed":3}', (None, None, None, None, "unknown_field")),
    (b'{"DeviceId":"a"}', (None, None, None, None, "unknown_field")),
    (b'{"latitude":"north"}', (None, None, None, None, "bad_value")),
    (b'{"deviceId":{"id":"a"}}', (None, None, None, None, "bad_value")),
    (b'{"deviceId":["a"]}', (None, None, None, None, "bad_value")),
    (b'{"latitude":"1.5","timestamp":"3"}', (None, 1.5, None, 3, None)),
    (b'{"timestamp":3.9}', (None, None, None, 3, None)),
    (b'{"timestamp":-3.9}', (None, None, None, -3, None)),
    (b'{"timestamp":99999999999999999999}', (None, None, None, None, "bad_value")),
    (b'{"latitude":"NaN"}', (None, float("nan"), None, None, None)),
    (b'{"latitude":""}', (None, None, None, None, None)),
    (b'{"latitude":null}', (None, None, None, None, None)),
    (b'{}', (None, None, None, None, None)),
    (b'{"deviceId":7}', ("7", None, None, None, None)),
    (b'{"deviceId":7.0}', ("7.0", None, None, None, None)),
    (b'{"deviceId": 1.50, "latitude":-0.0,"longitude":0.0}', ("1.50", -0.0, 0.0, None, None)),
    (b'{"deviceId":1e3,"latitude":-0} {"deviceId":1000}', ("1e3", 0.0, None, None, None)),
    (b'{"deviceId":"a","latitude":1.0,"latitude":2.0}', ("a", 2.0, None, None, None)),
    (b'{"deviceId":"a"}  trailing', ("a", None, None, None, None)),
    (b' {"deviceId":"a"}', ("a", None, None, None, None)),
    (b'{"deviceId":"a}b","latitude":-0.0,"longitude":-0.0e1}', ("a}b", -0.0, -0.0, None, None)),
    (b'{"deviceId":"\\"latitude\\":-0.0,","latitude":0.0}', ('"latitude":-0.0,', 0.0, None, None, None)),
    (b'{"latitu\\u0064e":-0.0,"longitude":0.0}', (None, -0.0, 0.0, None, None)),
    (b'{"latitude":1.5,"latitude":-0.0} {"latitude":0.0}', (None, -0.0, None, None, None)),
    (b'{"deviceId":"\xff\xfea"}', ("��a", None, None, None, None)),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isnan(a) and math.isnan(b) or a == b and math.copysign(1, a) == math.copysign(1, b)
    return a == b


def test_rule_statement_agrees_on_cases():
    for value, expected in CASES:
        assert all(_same(a, b) for a, b in zip(json_rules.decode(value), expected)), value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoder_matches_rule_statement_on_tables(spark, folder):
    base = data_dir(folder)
    got = {r.msg_id: tuple(r)[1:] for r in messages.decode_pings(spark, base).collect()}
    table = pq.read_table(f"{base}/ping_messages.parquet").to_pylist()
    expected = {r["msg_id"]: json_rules.decode(r["value"]) for r in table
                if r["topic"] == messages.DEFAULT_TOPIC}
    assert got.keys() == expected.keys()
    bad = [k for k in expected if not all(_same(a, b) for a, b in zip(got[k], expected[k]))]
    assert not bad, [(k, got[k], expected[k]) for k in bad[:5]]
