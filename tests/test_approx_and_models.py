"""Jobs whose output is approximate or learned, checked against exact answers or held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from stowage.plans import card, device, retail
from stowage.sources.scan import SourceTables


def _close(approx, exact):
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.1 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates(spark, sf, scale):
    src = SourceTables(spark, sf(scale))
    log = src.read("device_status_log")
    exact = {r.day: r.n for r in log.groupBy(F.date_from_unix_date(F.floor(F.col("timeStamp") / 86400000).cast("int")).alias("day"))
             .agg(F.count_distinct("serialNumber").alias("n")).collect()}
    got = {r.day: r.approx_devices for r in device.device_distinct_per_day_approx(spark, sf(scale)).collect()}
    assert got.keys() == exact.keys() and all(_close(got[k], exact[k]) for k in exact)

    c = src.read("card_transaction_history")
    exact = {r.merchantid: r.n for r in c.groupBy("merchantid").agg(F.count_distinct("accountnumber").alias("n")).collect()}
    got = {r.merchantid: r.approx_accounts for r in card.card_merchant_reach_approx(spark, sf(scale)).collect()}
    assert got.keys() == exact.keys() and all(_close(got[k], exact[k]) for k in exact)

    h = src.read("retail_transaction_history")
    exact = {r.locationId: r.n for r in h.groupBy("locationId").agg(F.count_distinct("accountNumber").alias("n")).collect()}
    got = {r.locationId: r.approx_customers for r in retail.retail_store_distinct_customers_approx(spark, sf(scale)).collect()}
    assert got.keys() == exact.keys() and all(_close(got[k], exact[k]) for k in exact)


def test_distinct_estimate_of_a_large_group(spark):
    df = spark.range(0, 400_000).select(F.lit("d").alias("serialNumber"), (F.col("id") * 7919).cast("string").alias("v"))
    est = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", 12))).first()[0]
    assert _close(est, 400_000)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_within_rank_tolerance(spark, sf, scale):
    src = SourceTables(spark, sf(scale))
    rows = card.distinct_rows(src.read("card_transaction_history")).filter(F.col("amount").isNotNull())
    groups = {}
    for r in rows.select(F.lower(F.regexp_replace("merchanttype", r"^\s+|\s+$", "")).alias("m"), "amount").collect():
        groups.setdefault(r.m, []).append(r.amount)
    for r in card.card_amount_quantiles_approx(spark, sf(scale)).collect():
        values = groups[r.merchanttype]
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got)

    readings = device.distinct_readings(src.read("device_status_log")).filter(device.valid_temp())
    joined = readings.join(src.read("device_details").select("serialNumber", "deviceModel"), "serialNumber")
    groups = {}
    for r in joined.select("deviceModel", "internalTemp").collect():
        groups.setdefault(r.deviceModel, []).append(r.internalTemp)
    for r in device.device_temp_quantiles_approx(spark, sf(scale)).collect():
        values = groups[r.deviceModel]
        assert r.readings == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, q, got)


def test_latest_status_has_the_greatest_time(spark, sf):
    src = SourceTables(spark, sf("odd"))
    log = src.read("device_status_log")
    latest = device.latest_status(log)
    want = {r.serialNumber: r.t for r in log.groupBy("serialNumber").agg(F.max("timeStamp").alias("t")).collect()}
    got = latest.collect()
    assert {r.serialNumber: r.timeStamp for r in got} == want
    rows = set(map(tuple, log.collect()))
    assert all(tuple(r) in rows for r in got)
