from pingroute.operators import tracks


def test_speed_between_clocks_at_both_ends_of_the_range(spark):
    # Made-up clocks: the lowest and the highest that a bigint holds.
    updates = spark.createDataFrame(
        [(1, "d", 0.0, 0.0, -2**63), (2, "d", 1.0, 1.0, 2**63 - 2), (3, "d", 50.0, 50.0, 2**63 - 1)],
        "seq long, device_id string, latitude double, longitude double, ts_ms long")
    assert [(r.from_seq, r.to_seq) for r in tracks.speed_jumps(updates).collect()] == [(2, 3)]
