"""Streaming jobs over the device status log.

Each job reads the log as a stream of arriving files with the declared schema and runs
until the files present are processed (``availableNow``); pointed at the same output and
checkpoint folders again, it resumes where it stopped. Event time is ``timeStamp``
(epoch milliseconds, UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.columns import norm_label, utc_day_of_timestamp
from stowage.plans.device import CRITICAL, LOG_COLUMNS
from stowage.plans.loads import DEFAULT_CLUSTER, DEVICE_STATUS_TARGET, device_status_projection
from stowage.session import new_run_dir
from stowage.sinks.warehouse import Warehouse
from stowage.streaming.common import (
    KeyedUpdates,
    PublishedBatches,
    run_to_completion,
    start_batches,
    start_file_append,
    start_keyed_updates,
    table_stream,
)

WINDOW = "15 minutes"
# Lateness after which the closing window counts finalize a window and drop later readings.
CLOSING_LATENESS = "1 hour"


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", F.timestamp_millis("timeStamp"))


def _watermarked(df: DataFrame, lateness: str | None) -> DataFrame:
    return df.withWatermark("event_time", lateness) if lateness else df


def status_window_counts(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Readings per 15-minute event-time window and normalized status.

    Without ``lateness`` no reading is ever dropped, however late; the state holds one
    count per window and status, so it grows with the time covered, not with the number
    of readings. With ``lateness`` a window is finalized once the watermark passes it.
    """
    return (
        _watermarked(_event_time(stream), lateness)
        .groupBy(F.window("event_time", WINDOW).alias("w"), norm_label("status").alias("status"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "status", "readings")
    )


def first_critical_per_day(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Per device and UTC day, the first critical reading (ties: greatest temperature, nulls last).

    Without ``lateness`` a late earlier reading always replaces the day's alert; with it,
    a device-day's state is dropped once the watermark passes the day.
    """
    critical = _event_time(stream).filter(norm_label("status") == CRITICAL)
    first = _watermarked(critical, lateness).groupBy(
        "serialNumber", F.window("event_time", "1 day").alias("d")
    ).agg(
        F.min(
            F.struct(
                F.col("timeStamp").alias("ts"),
                F.col("internalTemp").isNull().alias("no_temp"),
                (-F.col("internalTemp")).alias("neg_temp"),
            )
        ).alias("_first")
    )
    return first.select(
        "serialNumber",
        utc_day_of_timestamp(F.col("d.start")).alias("day"),
        F.col("_first.ts").alias("first_critical_ts"),
        (-F.col("_first.neg_temp")).cast("int").alias("internalTemp"),
    )


def device_status_stream_load(
    spark: SparkSession,
    source_dir: str,
    cluster: str = DEFAULT_CLUSTER,
    warehouse: Warehouse | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Append the status log to ``telecom_device_status_log_<cluster>`` as files arrive.

    Each source row lands exactly once, however often the job stops and restarts with the
    same checkpoint, and batch loads may append to the same table.
    """
    warehouse = warehouse or Warehouse.fresh(spark, "device_status_stream_load")
    name = warehouse.create(DEVICE_STATUS_TARGET, cluster)
    checkpoint = checkpoint or f"{warehouse.location}/_checkpoints/{name}"
    rows = device_status_projection(table_stream(spark, source_dir, "device_status_log"))
    sink = PublishedBatches(f"{checkpoint}-staged", warehouse, name)
    run_to_completion(start_batches(rows, sink.write_batch, checkpoint))
    spark.catalog.refreshTable(f"{warehouse.database}.{name}")
    return warehouse.table(name)


def device_status_stream_dedup(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Pass each distinct reading downstream once, however far apart its copies arrive."""
    out = output_dir or new_run_dir(spark, "device_status_stream_dedup")
    rows = table_stream(spark, source_dir, "device_status_log").select(*LOG_COLUMNS).dropDuplicates()
    run_to_completion(start_file_append(rows, f"{out}/readings", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/readings")


def device_status_window_stream(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, lateness: str | None = None
) -> DataFrame:
    """Live 15-minute status counts, updated as readings (late ones included) arrive."""
    out = output_dir or new_run_dir(spark, "device_status_window_stream")
    sink = KeyedUpdates(f"{out}/counts", ["window_start", "status"])
    stream = table_stream(spark, source_dir, "device_status_log")
    counts = status_window_counts(stream, lateness).drop("window_end")
    run_to_completion(start_keyed_updates(counts, sink, f"{out}/_checkpoint"))
    return sink.current(spark, ["window_start", "status", "readings"])


def device_watermarked_window_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, lateness: str = CLOSING_LATENESS
) -> DataFrame:
    """15-minute status counts emitted once, when the watermark closes each window.

    Readings arriving after their window closed are dropped; the output is append-only.
    """
    out = output_dir or new_run_dir(spark, "device_watermarked_window_counts")
    counts = status_window_counts(table_stream(spark, source_dir, "device_status_log"), lateness)
    run_to_completion(start_file_append(counts, f"{out}/counts", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/counts")


def device_critical_alert_stream(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, lateness: str | None = None
) -> DataFrame:
    """One alert per device and day at its first critical reading; a late earlier reading replaces it."""
    out = output_dir or new_run_dir(spark, "device_critical_alert_stream")
    sink = KeyedUpdates(f"{out}/alerts", ["serialNumber", "day"])
    alerts = first_critical_per_day(table_stream(spark, source_dir, "device_status_log"), lateness)
    run_to_completion(start_keyed_updates(alerts, sink, f"{out}/_checkpoint"))
    return sink.current(spark, ["serialNumber", "day", "first_critical_ts", "internalTemp"])


# DuckDB statements stating what the streaming device jobs return once all input is processed.
_STATUS = r"lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))"

DEVICE_STATUS_STREAM_LOAD_SQL = """
SELECT serialNumber, status, state, internalTemp, signalStrength, timeStamp AS eventTimeStamp FROM device_status_log
"""

DEVICE_STATUS_STREAM_DEDUP_SQL = """
SELECT DISTINCT serialNumber, status, state, internalTemp, signalStrength, timeStamp FROM device_status_log
"""

DEVICE_STATUS_WINDOW_STREAM_SQL = f"""
SELECT to_timestamp(floor(timeStamp / 900000) * 900) AS window_start, {_STATUS} AS status, count(*) AS readings
FROM device_status_log GROUP BY 1, 2
"""

DEVICE_CRITICAL_ALERT_STREAM_SQL = f"""
SELECT serialNumber, DATE '1970-01-01' + CAST(floor(timeStamp / 86400000) AS INTEGER) AS day,
       min(timeStamp) AS first_critical_ts,
       arg_min([internalTemp], (timeStamp, CASE WHEN internalTemp IS NULL THEN 1 ELSE 0 END, -internalTemp))[1] AS internalTemp
FROM device_status_log WHERE {_STATUS} = 'critical' GROUP BY 1, 2
"""
