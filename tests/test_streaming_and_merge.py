"""Streaming jobs across stops and restarts, and keyed merges, against their batch results."""

import os
import re

import pytest
from pyspark.sql import functions as F

import oracle
from stowage.plans import card, device, loads
from stowage.sinks import merge
from stowage.sinks.merge import merged
from stowage.sinks.warehouse import Warehouse
from stowage.streaming import card as card_stream
from stowage.streaming import device as device_stream
from stowage.streaming.common import PublishedBatches


def _split_into_files(spark, source, name, root, parts):
    """Stage ``source`` as ``parts`` files in arrival (storage) order; publish them one by one."""
    rows = source.collect()
    folder = f"{root}/{name}.parquet"
    paths = []
    for p in range(parts):
        lo, hi = len(rows) * p // parts, len(rows) * (p + 1) // parts
        staged = f"{root}/_staged_{p}"
        spark.createDataFrame(rows[lo:hi], source.schema).coalesce(1).write.parquet(staged)
        paths.append(staged)
    return folder, paths


def _publish(staged, folder, p):
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.link(os.path.join(staged, f), os.path.join(folder, f"part-{p:04d}.parquet"))


def _same(a, b):
    return oracle.diff(oracle.rows_of_spark(a), oracle.rows_of_spark(b)) == ""


def test_device_streams_survive_restarts(spark, sf, tmp_dir):
    log = spark.read.parquet(f"{sf('odd')}/device_status_log.parquet")
    folder, staged = _split_into_files(spark, log, "device_status_log", tmp_dir, 3)
    outs = {k: f"{tmp_dir}/{k}" for k in ("dedup", "window", "alert")}
    wh = Warehouse(spark, "w_stream_restarts", f"{tmp_dir}/wh")
    for p, part in enumerate(staged):
        _publish(part, folder, p)
        loaded = device_stream.device_status_stream_load(spark, tmp_dir, warehouse=wh)
        dedup = device_stream.device_status_stream_dedup(spark, tmp_dir, outs["dedup"])
        window = device_stream.device_status_window_stream(spark, tmp_dir, outs["window"])
        alerts = device_stream.device_critical_alert_stream(spark, tmp_dir, outs["alert"])
    assert loaded.count() == log.count()
    assert _same(loaded, log.withColumnRenamed("timeStamp", "eventTimeStamp"))
    assert _same(dedup, log.dropDuplicates())
    batch_window = log.groupBy(
        F.timestamp_millis(F.floor(F.col("timeStamp") / 900000) * 900000).alias("window_start"),
        F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")).alias("status"),
    ).agg(F.count(F.lit(1)).alias("readings"))
    assert _same(window, batch_window)
    critical = log.filter(F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")) == "critical")
    want = critical.groupBy(
        "serialNumber", F.date_from_unix_date(F.floor(F.col("timeStamp") / 86400000).cast("int")).alias("day")
    ).agg(F.min("timeStamp").alias("first_critical_ts"))
    assert _same(alerts.drop("internalTemp"), want)


def test_closing_windows_drop_readings_after_the_allowance(spark, tmp_dir):
    hour = 3_600_000
    t0 = 1772323200000
    # Made-up readings: the second file holds one reading two hours late and one on time.
    first = [("SN1", "normal", "on", 20, -50, t0), ("SN1", "normal", "on", 20, -50, t0 + 3 * hour)]
    second = [("SN1", "normal", "on", 20, -50, t0 + 60_000), ("SN1", "normal", "on", 20, -50, t0 + 3 * hour + 60_000)]
    folder = f"{tmp_dir}/device_status_log.parquet"
    schema = "serialNumber string, status string, state string, internalTemp int, signalStrength int, timeStamp bigint"
    out = f"{tmp_dir}/out"
    for p, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_dir}/_s{p}")
        _publish(f"{tmp_dir}/_s{p}", folder, p)
        got = device_stream.device_watermarked_window_counts(spark, tmp_dir, out)
    counts = {r.window_start.isoformat(): r.readings for r in got.collect()}
    # The window of t0 closed before the late reading arrived, so it keeps its single reading.
    assert sorted(counts.values()) == [1]


def test_card_streams_survive_restarts(spark, sf, tmp_dir):
    rows = spark.read.parquet(f"{sf('odd')}/card_transaction_history.parquet")
    folder, staged = _split_into_files(spark, rows, "card_transaction_history", tmp_dir, 2)
    for p, part in enumerate(staged):
        _publish(part, folder, p)
        quarantine = card_stream.card_transaction_stream_validate(spark, tmp_dir, f"{tmp_dir}/validate")
        spend = card_stream.card_account_spend_stream(spark, tmp_dir, f"{tmp_dir}/spend")
    assert _same(quarantine, card.quarantine_rows(rows))
    assert _same(spend, card.account_daily_spend(rows))
    clean = spark.read.parquet(f"{tmp_dir}/validate/clean").drop("batch")
    assert clean.count() + card.with_checks(rows).filter(F.size("_reasons") > 0).count() == rows.count()


def test_merge_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([("k1", "old"), ("k2", "keep"), (None, "null key")], "k string, v string")
    updates = spark.createDataFrame([("k1", "new"), ("k3", "b"), ("k3", "a"), ("k1", "new")], "k string, v string")
    once = merged(target, updates, ["k"])
    nulls = spark.createDataFrame([(None, "again")], "k string, v string")
    assert merged(merged(once, nulls, ["k"]), nulls, ["k"]).filter("k IS NULL").collect() == [(None, "again")]
    got = sorted(map(tuple, once.collect()), key=str)
    assert got == sorted([("k1", "new"), ("k2", "keep"), (None, "null key"), ("k3", "b")], key=str)
    twice = merged(once, updates, ["k"])
    assert sorted(map(tuple, twice.collect()), key=str) == got


def test_merge_notices_values_that_only_move(spark, tmp_dir):
    warehouse = Warehouse(spark, "merge_moved", f"{tmp_dir}/wh")
    schema = "k string, a string, b string, n double, list array<string>"
    rows = [("k1", None, "x", 0.0, ["y"]), (None, "x", "x", None, [None, "y"]), ("", "x", "", 1.0, None)]
    name = merge.keyed_dimension(warehouse, "dim", spark.createDataFrame([], schema).schema, buckets=4)
    merge.merge_into(warehouse, name, spark.createDataFrame(rows + rows, schema), ["k"])
    same = [("k1", None, "x", -0.0, ["y"]), *rows[1:]]
    assert merge.merge_into(warehouse, name, spark.createDataFrame(same, schema), ["k"]) == 0
    moved = [("k1", "x", None, 0.0, ["y"]), (None, "x", "x", None, ["y", None]), ("", "", "x", 1.0, None)]
    merge.merge_into(warehouse, name, spark.createDataFrame(moved, schema), ["k"])
    assert sorted(map(str, merge.keyed_rows(warehouse, name).collect())) == sorted(map(str, spark.createDataFrame(moved, schema).collect()))


def test_merge_exchanges_whole_rows_only_to_gather_them(spark):
    target = spark.createDataFrame([(1, "k1", "old")], "_key_bucket int, k string, long_text string")
    updates = spark.createDataFrame([(1, "k1", "new"), (2, "k2", "new")], target.schema)
    changed = merge.changed_buckets(updates, target)
    assert sorted(r[0] for r in changed.collect()) == [1, 2]
    exchanged = re.findall(r"Exchange hashpartitioning\((.*)\)", changed._jdf.queryExecution().executedPlan().toString())
    assert exchanged and not any("long_text" in keys for keys in exchanged)
    ready = merged(target, updates, ["k"], unique=True)
    assert sorted(map(tuple, ready.collect())) == [(1, "k1", "new"), (2, "k2", "new")]
    assert "Aggregate" not in ready._jdf.queryExecution().executedPlan().toString()


def test_card_upsert_is_idempotent(spark, sf):
    out = card.card_transaction_upsert(spark, sf("odd"), runs=2)
    rows = spark.read.parquet(f"{sf('odd')}/card_transaction_history.parquet")
    assert out.count() == rows.select("transactionid").distinct().count()
    single = rows.groupBy("transactionid").agg(F.count_distinct(F.struct(*rows.columns)).alias("v")).filter("v = 1")
    kept = out.join(single.select("transactionid"), "transactionid")
    assert kept.select(*rows.columns).subtract(rows).count() == 0
    assert device.device_details_merge(spark, sf("odd")).count() == rows.sparkSession.read.parquet(
        f"{sf('odd')}/device_details.parquet").count()


def test_stateful_streams_keep_state_on_disk(spark, sf, tmp_dir):
    device_stream.device_status_stream_dedup(spark, sf("sf0.001"), f"{tmp_dir}/dedup").count()
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert provider.endswith("RocksDBStateStoreProvider")


def test_merge_rewrites_only_buckets_with_changed_rows(spark, tmp_dir):
    from stowage.sinks.merge import keyed_dimension, keyed_rows, merge_into

    warehouse = Warehouse(spark, "merge_buckets", f"{tmp_dir}/wh")
    schema = "k string, v int, note string"
    name = keyed_dimension(warehouse, "dim", spark.createDataFrame([], schema).schema, buckets=8)
    rows = [(f"k{i}", i, None if i % 3 else "x") for i in range(200)]
    assert merge_into(warehouse, name, spark.createDataFrame(rows, schema), ["k"]) == 8

    def snapshots():
        return sorted(f.split("-")[0] for f in os.listdir(f"{warehouse.location}/_snapshots/{name}"))

    assert merge_into(warehouse, name, spark.createDataFrame(rows, schema), ["k"]) == 0
    assert snapshots() == ["000001"]
    # One changed row and one new key: at most two buckets are rewritten.
    update = spark.createDataFrame([("k5", -5, "changed"), ("new", 1, None)], schema)
    assert 1 <= merge_into(warehouse, name, update, ["k"]) <= 2
    assert snapshots() == ["000001", "000002"]
    root = f"{warehouse.location}/_snapshots/{name}"
    last = next(f for f in os.listdir(root) if f.startswith("000002"))
    written = [f for f in os.listdir(f"{root}/{last}") if f.startswith("_key_bucket=")]
    assert 1 <= len(written) <= 2
    got = {r.k: (r.v, r.note) for r in keyed_rows(warehouse, name).collect()}
    want = {k: (v, n) for k, v, n in rows}
    want.update({"k5": (-5, "changed"), "new": (1, None)})
    assert got == want


def test_streams_and_loads_share_a_bucketed_table(spark, sf, tmp_dir):
    log = spark.read.parquet(f"{sf('sf0.001')}/device_status_log.parquet")
    wh = Warehouse(spark, "w_stream_buckets", f"{tmp_dir}/wh")
    name = wh.create(loads.DEVICE_STATUS_TARGET.with_buckets("serialNumber"), "c1")
    projected = loads.device_status_projection(log)
    wh.append(projected, name)
    folder, staged = _split_into_files(spark, log, "device_status_log", tmp_dir, 2)
    for k, part in enumerate(staged):
        _publish(part, folder, k)
        device_stream.device_status_stream_load(spark, tmp_dir, warehouse=wh)
        wh.append(projected.limit(10), name)
    stored = wh.table(name)
    assert stored.count() == 2 * log.count() + 20
    # Grouping and joining by the bucket column read the buckets as the file names state them.
    counts = stored.groupBy("serialNumber").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert counts.agg(F.sum("count")).first()[0] == stored.count()
    assert counts.count() == log.select("serialNumber").distinct().count()


def test_streams_refuse_a_partitioned_table(spark, tmp_dir):
    wh = Warehouse(spark, "w_stream_partitions", f"{tmp_dir}/wh")
    with pytest.raises(ValueError, match="partitioned"):
        PublishedBatches(f"{tmp_dir}/staged", wh, wh.create(loads.CARD_TARGET, "c1"))
