"""Reports over the typed ping archive (``device_pings``).

Rows with equal ``seq`` are copies of one arrival; every report counts them
once. Aggregations are partially aggregated before their shuffle, so a device
that sends a large share of all pings costs only small partial rows; reports
that need an order within a device use :mod:`pingroute.operators.ordered`,
which splits busy devices into blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingroute import schemas
from pingroute.functions.doubles import exact_key, same_double
from pingroute.functions.geo import usable_fix
from pingroute.functions.time import epoch_ms, utc_day, utc_hour
from pingroute.operators import ordered

DAY_MS = 86_400_000
THIRTY_DAYS_MS = 2_592_000_000


def arrivals(pings: DataFrame) -> DataFrame:
    """One row per distinct ``seq``.

    Rows with equal ``seq`` are identical copies, so filters may be applied
    before this step (where they reach the Parquet scan) without changing
    the result.
    """
    return pings.dropDuplicates(["seq"])


def arrival_rank(pings: DataFrame, rows_per_block: int = ordered.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``seq, device_id, device_rank``: position of each arrival within its device."""
    rows = arrivals(pings.select("seq", "device_id"))
    ranked = ordered.rank_within(rows, ["device_id"], ["seq"], "device_rank", rows_per_block,
                                 ordered.busy_keys(pings, ["device_id"], ["seq"], rows_per_block))
    return ranked.select("seq", "device_id", "device_rank")


def activity_daily(pings: DataFrame) -> DataFrame:
    """Per device and UTC day: arrivals, first and last ``received_at``."""
    rows = arrivals(pings.select("seq", "device_id", "received_at"))
    return rows.groupBy("device_id", utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("pings"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def hourly_active_devices(pings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact arrivals and an approximate distinct device count (HyperLogLog++)."""
    rows = arrivals(pings.select("seq", "device_id", "received_at"))
    return rows.groupBy(utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("pings"), F.approx_count_distinct("device_id", rsd).alias("approx_devices"))


def busiest_devices(pings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most arrivals, ties by device id (UTF-8 byte order), with their share."""
    counts = arrivals(pings.select("seq", "device_id")).groupBy("device_id").agg(F.count(F.lit(1)).alias("pings"))
    total = counts.agg(F.sum("pings")).scalar()
    top = counts.orderBy(F.col("pings").desc(), F.col("device_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("pings").desc(), F.col("device_id").asc()))
        .cast("int").alias("rank"),
        "device_id", "pings", (F.col("pings") / total).alias("share"))


def lag_quantiles(pings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device: arrivals with a clock, and approximate p50 / p99 of ingest time minus device clock (ms)."""
    rows = arrivals(pings.select("seq", "device_id", "ts_ms", "received_at").where(F.col("ts_ms").isNotNull()))
    lag = epoch_ms(F.col("received_at")) - F.col("ts_ms")
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("pings"), q.alias("q"))
            .select("device_id", "pings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def late_pings(pings: DataFrame, min_behind_ms: int = 60_000,
               rows_per_block: int = ordered.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Arrivals behind the newest earlier reading of their device by at least ``min_behind_ms``."""
    rows = arrivals(pings.select("seq", "device_id", "ts_ms").where(F.col("ts_ms").isNotNull()))
    rows = ordered.prefix_within(rows, ["device_id"], ["seq"], F.col("ts_ms"), "_newest", "max", False,
                                 rows_per_block, ordered.busy_keys(pings, ["device_id"], ["seq"], rows_per_block))
    return (rows.withColumn("behind_ms", F.col("_newest") - F.col("ts_ms"))
            .where(F.col("behind_ms") >= F.lit(min_behind_ms))
            .select("seq", "device_id", "ts_ms", "behind_ms"))


def clock_anomalies(pings: DataFrame) -> DataFrame:
    """Arrivals whose clock is over a day ahead of ingest or over thirty days behind it."""
    rows = arrivals(pings.select("seq", "device_id", "ts_ms", "received_at").where(F.col("ts_ms").isNotNull()))
    r = epoch_ms(F.col("received_at"))
    kind = (F.when(F.col("ts_ms") > r + F.lit(DAY_MS), F.lit("future"))
            .when(F.col("ts_ms") < r - F.lit(THIRTY_DAYS_MS), F.lit("past")))
    return rows.withColumn("kind", kind).where(F.col("kind").isNotNull())


def _reading_key(df: DataFrame) -> list:
    """Columns under which two pings are the same reading (exact doubles, null matches null)."""
    return [F.col("device_id"), F.col("ts_ms"),
            exact_key(F.col("latitude")).alias("_lat"), exact_key(F.col("longitude")).alias("_lon")]


def dedupe_readings(pings: DataFrame) -> DataFrame:
    """One row per distinct reading: its first arrival (smallest seq)."""
    cols = [F.col(c) for c in schemas.DEVICE_PINGS.fieldNames()]
    return (pings.groupBy(*_reading_key(pings))
            .agg(F.min_by(F.struct(*cols), F.col("seq")).alias("p")).select("p.*"))


def retry_copies(pings: DataFrame) -> DataFrame:
    """Arrivals repeating an earlier reading, with the seq that first carried it."""
    rows = arrivals(pings.select("seq", *_reading_key(pings)))
    keys = ["device_id", "ts_ms", "_lat", "_lon"]
    firsts = (rows.groupBy(*keys).agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select(*[F.col(k).alias("f" + k) for k in keys], "first_seq"))
    cond = [F.col(k).eqNullSafe(F.col("f" + k)) for k in keys]
    return (rows.join(firsts, cond).where(F.col("seq") > F.col("first_seq"))
            .select("seq", "device_id", "first_seq"))


def sessions(pings: DataFrame, gap_minutes: int = 30, rows_per_block: int = ordered.DEFAULT_ROWS_PER_BLOCK,
             ) -> DataFrame:
    """Per device, runs of arrivals whose ingest times are at most ``gap_minutes`` apart."""
    rows = arrivals(pings.select("seq", "device_id", "received_at"))
    order = ["received_at", "seq"]
    busy = ordered.busy_keys(pings, ["device_id"], order, rows_per_block)
    rows = ordered.previous_within(rows, ["device_id"], order, ["received_at"], "prev_", rows_per_block, busy)
    gap = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("prev_received_at"))
    starts = F.when(~F.col("prev_exists") | (gap > F.lit(gap_minutes * 60_000_000)), 1).otherwise(0)
    rows = ordered.prefix_within(rows, ["device_id"], order, starts, "session_no", "sum", True, rows_per_block,
                                 busy)
    return rows.groupBy("device_id", "session_no").agg(
        F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
        F.count(F.lit(1)).alias("pings")).drop("session_no")


def dwell_periods(pings: DataFrame, min_ms: int = 300_000, min_pings: int = 3,
                  rows_per_block: int = ordered.DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Stops: runs of consecutive arrivals at exactly the same position lasting at least ``min_ms``.

    An arrival without a clock or with a null or NaN coordinate ends the
    current run and belongs to none.
    """
    rows = arrivals(pings.select("seq", "device_id", "latitude", "longitude", "ts_ms"))
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = F.col("ts_ms").isNotNull() & lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    rows = rows.withColumn("_valid", valid)
    busy = ordered.busy_keys(pings, ["device_id"], ["seq"], rows_per_block)
    rows = ordered.previous_within(rows, ["device_id"], ["seq"], ["latitude", "longitude", "_valid"], "prev_",
                                   rows_per_block, busy)
    same = (F.col("_valid") & F.coalesce(F.col("prev__valid"), F.lit(False))
            & same_double(lat, F.col("prev_latitude")) & same_double(lon, F.col("prev_longitude")))
    rows = rows.withColumn("_start", F.when(F.col("_valid") & ~same, 1).otherwise(0))
    rows = ordered.prefix_within(rows, ["device_id"], ["seq"], F.col("_start"), "_run", "sum", True, rows_per_block,
                                 busy)
    runs = rows.where(F.col("_valid")).groupBy("device_id", "_run").agg(
        F.min("seq").alias("start_seq"), F.max("seq").alias("end_seq"), F.count(F.lit(1)).alias("pings"),
        F.min("ts_ms").alias("start_ts_ms"), F.max("ts_ms").alias("end_ts_ms"))
    return (runs.where((F.col("pings") >= min_pings) & (F.col("end_ts_ms") - F.col("start_ts_ms") >= min_ms))
            .drop("_run"))


def coordinate_quality(pings: DataFrame) -> DataFrame:
    """Per device: arrivals with null, NaN, zero or out-of-range coordinates, or no clock."""
    rows = arrivals(pings.select("seq", "device_id", "latitude", "longitude", "ts_ms"))
    lat, lon = F.col("latitude"), F.col("longitude")
    present = lat.isNotNull() & lon.isNotNull()
    nan = present & (F.isnan(lat) | F.isnan(lon))
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if(~present).alias("null_coord"),
        F.count_if(nan).alias("nan_coord"),
        F.count_if(present & (lat == 0.0) & (lon == 0.0)).alias("zero_fix"),
        F.count_if(present & ~nan & ((F.abs(lat) > 90.0) | (F.abs(lon) > 180.0))).alias("out_of_range"),
        F.count_if(F.col("ts_ms").isNull()).alias("null_ts"))


def grid_heatmap(pings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Per UTC hour and grid cell: arrivals with a usable fix and distinct devices."""
    rows = arrivals(pings.select("seq", "device_id", "latitude", "longitude", "received_at")
                    .where(usable_fix(F.col("latitude"), F.col("longitude"))))
    cell_lat = F.floor(F.col("latitude") * F.lit(float(cells_per_degree))).cast("int")
    cell_lon = F.floor(F.col("longitude") * F.lit(float(cells_per_degree))).cast("int")
    return rows.groupBy(utc_hour(F.col("received_at")).alias("hour"), cell_lat.alias("cell_lat"),
                        cell_lon.alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("device_id").alias("devices"))


def id_variants(pings: DataFrame) -> DataFrame:
    """Normalised ids (trimmed, lower-cased) written in two or more distinct ways."""
    trimmed = F.regexp_replace(F.col("device_id"), r"(?U)^\s+|\s+$", "")
    rows = pings.select("seq", "device_id", F.lower(trimmed).alias("norm_id"))
    return (rows.groupBy("norm_id")
            .agg(F.count_distinct("device_id").alias("variants"), F.count_distinct("seq").alias("pings"))
            .where(F.col("variants") >= 2))
