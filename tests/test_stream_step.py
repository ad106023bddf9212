import numpy as np
import pandas as pd

from pingroute.streaming import tracking


class _State:
    """Stands in for Spark's state of one made-up device."""

    exists, value = False, None

    def update(self, value):
        self.value = value


def test_rows_of_a_busy_device_are_handed_back_in_portions():
    n = 2 * tracking._STEP_ROWS + 5
    seq = np.arange(n)[::-1]
    rows = pd.DataFrame({"seq": seq, "latitude": seq % 80 + 0.5, "longitude": seq % 170 + 0.5, "ts_ms": seq * 1000,
                         "no_latitude": False, "no_longitude": False, "no_ts_ms": False})
    state = _State()
    portions = list(tracking._step(False, True, 0)(("hub",), iter([rows[:1000], rows[1000:]]), state))
    assert [len(p) for p in portions] == [tracking._STEP_ROWS, tracking._STEP_ROWS, 5]
    found = pd.concat(portions)
    assert found["seq"].tolist() == list(range(n))
    assert found["verdict"].tolist() == ["first"] + ["moved"] * (n - 1)
    assert state.value[0] == state.value[6] == n - 1


def test_rows_with_missing_values_are_handed_back_as_plain_numbers():
    rows = pd.DataFrame({"seq": [1, 2, 3, 4], "latitude": [1.5, 0.0, np.nan, 3.5], "longitude": [1.5, 2.5, 3.5, 4.5],
                         "ts_ms": [10, 20, 30, 0], "no_latitude": [False, True, False, False], "no_longitude": False,
                         "no_ts_ms": [False, False, False, True]})
    found = pd.concat(tracking._step(False, True, 0)(("made-up",), iter([rows]), _State()))
    assert found["verdict"].tolist() == ["first", "invalid", "moved", "invalid"]
    assert found["detail"].tolist() == [None, "null_latitude", None, "null_ts"]
    numbers = ["seq", "latitude", "longitude", "ts_ms", "accepted_seq", "accepted_ts_ms", "missing"]
    assert all(isinstance(found[c].dtype, np.dtype) and found[c].dtype != object for c in numbers)
    no_lat, no_ts, nan_lat = tracking._NULLS["latitude"], tracking._NULLS["ts_ms"], tracking._NANS["latitude"]
    first = tracking._NULLS["accepted_seq"] | tracking._NULLS["accepted_ts_ms"]
    assert found["missing"].tolist() == [first, no_lat, nan_lat, no_ts]
    assert found["accepted_seq"].tolist()[1:] == [1, 1, 3]
