"""Device telemetry analytics over the status log and the device details.

The log holds replayed rows, readings that arrive late, dirty status text and sentinel
temperatures, and one device may send a large share of all readings. Jobs deduplicate
where the question is about distinct readings, decide order by event time only, and use
partial aggregation or slice-partitioned windows so a hot device never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stowage import schemas
from stowage.functions.columns import distinct_estimate, norm_label, parse_decimal, utc_day_of_millis, valid_latitude, valid_longitude
from stowage.operators.sequence import HOUR_MS, with_previous
from stowage.sinks.merge import keyed_dimension, keyed_rows, merge_into
from stowage.sinks.warehouse import Warehouse
from stowage.sources.scan import SourceTables

LOG_COLUMNS = ("serialNumber", "status", "state", "internalTemp", "signalStrength", "timeStamp")
# Temperature value the sensors report on a fault.
TEMP_FAULT = -999
SESSION_GAP_MS = 30 * 60 * 1000
CRITICAL = "critical"


def distinct_readings(log: DataFrame, slice_ms: int | None = None) -> DataFrame:
    """One row per distinct reading over all six columns (nulls equal to nulls).

    The rows are dealt out before copies are looked for, since a task that reads the log has
    far more different rows than it can keep. With ``slice_ms``, each reading also gets the
    number of its time slice of that length as ``_slice``, and a device's readings of a slice
    come to one task, so grouping them needs no further exchange.
    """
    rows, together = log.select(*LOG_COLUMNS), LOG_COLUMNS
    if slice_ms:
        rows, together = rows.withColumn("_slice", F.floor(F.col("timeStamp") / slice_ms)), ("serialNumber", "_slice")
    return rows.repartition(*together).dropDuplicates()


def valid_temp() -> F.Column:
    return F.col("internalTemp").isNotNull() & (F.col("internalTemp") != TEMP_FAULT)


def latest_status(log: DataFrame) -> DataFrame:
    """Each device's reading with the greatest event time, whatever the arrival order."""
    latest = log.groupBy("serialNumber").agg(
        F.max_by(F.struct(*LOG_COLUMNS[1:]), F.col("timeStamp")).alias("_r")
    )
    return latest.select("serialNumber", *[F.col(f"_r.{c}").alias(c) for c in LOG_COLUMNS[1:]])


def daily_health(log: DataFrame) -> DataFrame:
    temp = F.when(valid_temp(), F.col("internalTemp"))
    return (
        distinct_readings(log)
        .groupBy("serialNumber", utc_day_of_millis("timeStamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(norm_label("status") == CRITICAL, 1)).alias("critical"),
            F.avg(temp).alias("avg_temp"),
            F.max(temp).alias("max_temp"),
            F.min("signalStrength").alias("min_signal"),
        )
    )


def state_transitions(log: DataFrame) -> DataFrame:
    """Every switch of a device's state, in event-time order (ties ordered by state)."""
    rows = distinct_readings(log).filter(F.col("state").isNotNull())
    prev = with_previous(
        rows, ["serialNumber"], ["timeStamp", "state"], ["state"], F.floor(F.col("timeStamp") / HOUR_MS)
    )
    return prev.filter(F.col("_has_prev") & (F.col("prev_state") != F.col("state"))).select(
        "serialNumber", "timeStamp", F.col("prev_state").alias("from_state"), F.col("state").alias("to_state")
    )


def activity_sessions(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of readings separated by silences longer than ``gap_ms``.

    Time is cut into slices ``gap_ms`` long. Two readings in one slice are less than
    ``gap_ms`` apart, so only a slice's earliest reading can open a session, and it does
    exactly when the device's previous non-empty slice ended more than ``gap_ms`` earlier
    (or there is none). Readings are therefore reduced to one summary per device and
    slice by a partial aggregation; the ordered work runs over those summaries, whose
    number per device is bounded by its time span, however many readings it sends.
    """
    slices = distinct_readings(log, gap_ms).groupBy("serialNumber", "_slice").agg(
        F.min("timeStamp").alias("_first"), F.max("timeStamp").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    per_device = Window.partitionBy("serialNumber").orderBy("_slice")
    gap_before = F.col("_first") - F.lag("_last").over(per_device)
    flagged = slices.withColumn("_opens", F.coalesce(gap_before > gap_ms, F.lit(True)))
    started = flagged.withColumn(
        "session_start",
        F.max(F.when(F.col("_opens"), F.col("_first"))).over(
            per_device.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return started.groupBy("serialNumber", "session_start").agg(
        F.max("_last").alias("session_end"), F.sum("_n").alias("readings")
    )


def temp_anomalies(log: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from the device mean."""
    rows = distinct_readings(log).filter(valid_temp()).select("serialNumber", "timeStamp", "internalTemp")
    stats = rows.groupBy("serialNumber").agg(
        F.avg("internalTemp").alias("device_mean"), F.stddev_pop("internalTemp").alias("device_std")
    ).filter(F.col("device_std") > 0)
    joined = rows.join(stats, "serialNumber")
    dev = F.col("internalTemp") - F.col("device_mean")
    return joined.filter(F.abs(dev) > threshold * F.col("device_std")).select(
        "serialNumber", "timeStamp", "internalTemp", "device_mean", "device_std",
        (dev / F.col("device_std")).alias("z"),
    )


def temp_quantiles(log: DataFrame, details: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device model: exact reading count and approximate 50th, 95th and 99th percentiles.

    ``percentile_approx`` keeps a bounded summary per group and task, so its memory does
    not grow with the readings of a model; the rank error is at most n / accuracy.
    """
    rows = distinct_readings(log).filter(valid_temp()).select("serialNumber", "internalTemp")
    joined = rows.join(details.select("serialNumber", "deviceModel"), "serialNumber")
    q = F.percentile_approx("internalTemp", [0.5, 0.95, 0.99], accuracy)
    return joined.groupBy("deviceModel").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "deviceModel", "readings",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p95"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def distinct_devices_per_day(log: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct reporting devices per UTC day, from mergeable HLL sketches."""
    return log.groupBy(utc_day_of_millis("timeStamp").alias("day")).agg(
        distinct_estimate("serialNumber", lg_config_k).alias("approx_devices")
    )


def _level(grouped_a: F.Column, grouped_b: F.Column, names: tuple[str, str, str]) -> F.Column:
    return F.when(grouped_a == 1, names[2]).when(grouped_b == 1, names[1]).otherwise(names[0])


def model_health_rollup(log: DataFrame, details: DataFrame) -> DataFrame:
    """Readings per (model, status), per model, and in total; ``level`` tells the rows apart."""
    rows = distinct_readings(log).select("serialNumber", norm_label("status").alias("status"))
    joined = rows.join(details.select("serialNumber", "deviceModel"), "serialNumber")
    rolled = joined.rollup("deviceModel", "status").agg(
        F.count(F.lit(1)).alias("readings"),
        F.grouping("deviceModel").alias("_gm"),
        F.grouping("status").alias("_gs"),
    )
    return rolled.select(
        _level(F.col("_gm"), F.col("_gs"), ("model_status", "model", "total")).alias("level"),
        "deviceModel", "status", "readings",
    )


def orphan_readings(log: DataFrame, details: DataFrame) -> DataFrame:
    """Devices that send readings but have no details row, with their reading span."""
    per_device = log.groupBy("serialNumber").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timeStamp").alias("first_ts"), F.max("timeStamp").alias("last_ts")
    )
    return per_device.join(details.select("serialNumber"), "serialNumber", "left_anti")


def top_critical(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most critical readings (ties by serial number)."""
    counts = (
        distinct_readings(log)
        .filter(norm_label("status") == CRITICAL)
        .groupBy("serialNumber")
        .agg(F.count(F.lit(1)).alias("critical"))
    )
    top = counts.orderBy(F.desc("critical"), F.asc("serialNumber")).limit(k)
    # At most k rows remain, so ranking them in one partition is free.
    rank = F.row_number().over(Window.orderBy(F.desc("critical"), F.asc("serialNumber")))
    return top.select(rank.cast("int").alias("rank"), "serialNumber", "critical")


def geo_grid_counts(log: DataFrame, details: DataFrame) -> DataFrame:
    """Placed devices and their readings per one-degree latitude/longitude cell."""
    lat = parse_decimal("latitude", allow_space=True)
    lon = parse_decimal("longitude", allow_space=True)
    placed = details.select("serialNumber", lat.alias("_lat"), lon.alias("_lon")).filter(
        valid_latitude(F.col("_lat")) & valid_longitude(F.col("_lon"))
    )
    counts = log.groupBy("serialNumber").agg(F.count(F.lit(1)).alias("_n"))
    joined = placed.join(counts, "serialNumber", "left")
    return joined.groupBy(
        F.floor("_lat").cast("int").alias("lat_cell"), F.floor("_lon").cast("int").alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("devices"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("readings"))


# --- jobs over an export folder -------------------------------------------------------------------

def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).read("device_status_log")


def _details(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).read("device_details")


def device_status_log_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_readings(_log(spark, source_dir))


def device_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_status(_log(spark, source_dir))


def device_daily_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_health(_log(spark, source_dir))


def device_state_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_transitions(_log(spark, source_dir))


def device_activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity_sessions(_log(spark, source_dir))


def device_temp_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return temp_anomalies(_log(spark, source_dir))


def device_temp_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return temp_quantiles(_log(spark, source_dir), _details(spark, source_dir))


def device_distinct_per_day_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_devices_per_day(_log(spark, source_dir))


def device_model_health_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_health_rollup(_log(spark, source_dir), _details(spark, source_dir))


def device_orphan_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_readings(_log(spark, source_dir), _details(spark, source_dir))


def device_top_critical(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_critical(_log(spark, source_dir))


def device_geo_grid_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo_grid_counts(_log(spark, source_dir), _details(spark, source_dir))


# DuckDB statements stating what the device jobs return, over tables named as the sources.
_DISTINCT_LOG = "SELECT DISTINCT serialNumber, status, state, internalTemp, signalStrength, timeStamp FROM device_status_log"
_DAY = "(DATE '1970-01-01' + CAST(floor(timeStamp / 86400000) AS INTEGER))"
_STATUS = r"lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))"

DEVICE_STATUS_LOG_DEDUP_SQL = _DISTINCT_LOG

DEVICE_DAILY_HEALTH_SQL = f"""
SELECT serialNumber, {_DAY} AS day, count(*) AS readings,
       count(*) FILTER (WHERE {_STATUS} = 'critical') AS critical,
       avg(internalTemp) FILTER (WHERE internalTemp <> -999) AS avg_temp,
       max(internalTemp) FILTER (WHERE internalTemp <> -999) AS max_temp,
       min(signalStrength) AS min_signal
FROM ({_DISTINCT_LOG}) GROUP BY 1, 2
"""

DEVICE_STATE_TRANSITIONS_SQL = f"""
SELECT serialNumber, timeStamp, from_state, to_state FROM (
  SELECT serialNumber, timeStamp, state AS to_state,
         lag(state) OVER (PARTITION BY serialNumber ORDER BY timeStamp, state) AS from_state,
         row_number() OVER (PARTITION BY serialNumber ORDER BY timeStamp, state) AS rn
  FROM ({_DISTINCT_LOG}) WHERE state IS NOT NULL)
WHERE rn > 1 AND from_state <> to_state
"""

DEVICE_ACTIVITY_SESSIONS_SQL = f"""
WITH r AS (SELECT serialNumber, timeStamp,
                  lag(timeStamp) OVER (PARTITION BY serialNumber ORDER BY timeStamp) AS prev
           FROM ({_DISTINCT_LOG})),
     s AS (SELECT serialNumber, timeStamp,
                  sum(CASE WHEN prev IS NULL OR timeStamp - prev > 1800000 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY serialNumber ORDER BY timeStamp ROWS UNBOUNDED PRECEDING) AS sid
           FROM r)
SELECT serialNumber, min(timeStamp) AS session_start, max(timeStamp) AS session_end, count(*) AS readings
FROM s GROUP BY serialNumber, sid
"""

DEVICE_TEMP_ANOMALIES_SQL = f"""
WITH r AS (SELECT serialNumber, timeStamp, internalTemp FROM ({_DISTINCT_LOG})
           WHERE internalTemp IS NOT NULL AND internalTemp <> -999),
     s AS (SELECT serialNumber, avg(internalTemp) AS m, stddev_pop(internalTemp) AS sd FROM r GROUP BY 1)
SELECT r.serialNumber, r.timeStamp, r.internalTemp, s.m AS device_mean, s.sd AS device_std,
       (r.internalTemp - s.m) / s.sd AS z
FROM r JOIN s USING (serialNumber) WHERE s.sd > 0 AND abs(r.internalTemp - s.m) > 3 * s.sd
"""

DEVICE_MODEL_HEALTH_ROLLUP_SQL = f"""
WITH j AS (SELECT d.deviceModel, {_STATUS} AS status FROM ({_DISTINCT_LOG}) l
           JOIN device_details d ON l.serialNumber = d.serialNumber)
SELECT CASE WHEN grouping(deviceModel) = 1 THEN 'total' WHEN grouping(status) = 1 THEN 'model'
            ELSE 'model_status' END AS level, deviceModel, status, count(*) AS readings
FROM j GROUP BY ROLLUP (deviceModel, status)
"""

DEVICE_ORPHAN_READINGS_SQL = """
SELECT serialNumber, count(*) AS readings, min(timeStamp) AS first_ts, max(timeStamp) AS last_ts
FROM device_status_log l
WHERE NOT EXISTS (SELECT 1 FROM device_details d WHERE d.serialNumber = l.serialNumber)
GROUP BY 1
"""

DEVICE_TOP_CRITICAL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY critical DESC, serialNumber) AS INTEGER) AS rank, serialNumber, critical
FROM (SELECT serialNumber, count(*) AS critical FROM ({_DISTINCT_LOG}) WHERE {_STATUS} = 'critical' GROUP BY 1)
QUALIFY rank <= 10
"""

DEVICE_LATEST_STATUS_TIMES_SQL = """
SELECT serialNumber, max(timeStamp) AS timeStamp FROM device_status_log GROUP BY 1
"""

DEVICE_GEO_GRID_COUNTS_SQL = r"""
WITH p AS (
  SELECT serialNumber,
         CASE WHEN regexp_full_match(trim(latitude, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(latitude, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(longitude, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(longitude, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS lon
  FROM device_details),
  placed AS (SELECT * FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
  n AS (SELECT serialNumber, count(*) AS c FROM device_status_log GROUP BY 1)
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell, count(*) AS devices,
       CAST(coalesce(sum(n.c), 0) AS BIGINT) AS readings
FROM placed LEFT JOIN n USING (serialNumber) GROUP BY 1, 2
"""


def device_details_merge(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    """Merge device details into a dimension keyed by serialNumber, ``runs`` times.

    Existing serial numbers are updated in every column, new ones inserted, none deleted;
    merging the same input again changes nothing.
    """
    warehouse = Warehouse.fresh(spark, "device_details_merge")
    name = keyed_dimension(warehouse, "device_details_dim", schemas.DEVICE_DETAILS)
    for _ in range(runs):
        merge_into(warehouse, name, _details(spark, source_dir), ["serialNumber"])
    return keyed_rows(warehouse, name)


DEVICE_DETAILS_MERGE_SQL = """
SELECT serialNumber, deviceModel, latitude, longitude, ipAddress, port FROM device_details
"""
