"""Cases that once went wrong; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from stowage.functions.columns import parse_decimal, parse_utc_timestamp
from stowage.operators.graph import components_of_edges
from stowage.plans import loads, retail
from stowage.sinks import merge
from stowage.sinks.warehouse import Warehouse
from stowage.sources.scan import SourceTables
from stowage.streaming import device as device_stream
from stowage.streaming.common import KeyedUpdates


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components_of_edges(chain).collect()} == {0}


def test_accounts_that_share_an_address(spark):
    rows = [("A1", "ip1"), ("A2", "ip1"), ("A2", "ip2"), ("A3", "ip2"), ("B1", "ip3"), ("B1", "ip4"), (None, "ip3"), ("C1", None)]
    groups = retail.shared_ip_account_groups(spark.createDataFrame(rows, "accountNumber string, ipAddress string"))
    assert sorted(map(tuple, groups.collect())) == [(a, "A1", 3) for a in ("A1", "A2", "A3")]


def test_only_the_listed_timestamp_and_number_forms(spark):
    texts = ["2026-03-01T10:00:00.000+01", "2026-03-01T10:00:00.000Z", "2026-03-01 10:00:00", "12.5\n", "12.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_utc_timestamp("t").isNotNull(), parse_decimal("t")).collect()
    assert [tuple(r) for r in got] == [(False, None), (True, None), (True, None), (False, None), (False, 12.5)]


def test_batch_and_stream_loads_share_a_table(spark, sf, tmp_dir):
    wh = Warehouse(spark, "w_shared_loads", f"{tmp_dir}/wh")
    sources = SourceTables(spark, sf("sf0.001"))
    n = sources.read("device_status_log").count()
    loads.run_application(spark, "DeviceManager", "c1", sources, wh)
    device_stream.device_status_stream_load(spark, sf("sf0.001"), warehouse=wh)
    device_stream.device_status_stream_load(spark, sf("sf0.001"), warehouse=wh)
    loads.run_application(spark, "DeviceManager", "c1", sources, wh)
    assert wh.table("telecom_device_status_log_c1").count() == 3 * n


def test_a_merge_works_after_a_failed_one(spark, tmp_dir, monkeypatch):
    wh = Warehouse(spark, "w_failed_merge", f"{tmp_dir}/wh")
    rows = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    name = merge.keyed_dimension(wh, "dim", rows.schema, buckets=4)
    with monkeypatch.context() as broken:
        broken.setattr(spark.catalog.__class__, "refreshTable", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge.merge_into(wh, name, rows, ["k"])
    spark.catalog.refreshTable(f"{wh.database}.{name}")
    for v in (3, 4):
        merge.merge_into(wh, name, rows.withColumn("v", F.lit(v)), ["k"])
    assert sorted(map(str, merge.keyed_rows(wh, name).collect())) == ["Row(k='a', v=4)", "Row(k=None, v=4)"]


def test_account_copy_keeps_undeclared_columns(spark, sf, tmp_dir):
    accounts = spark.read.parquet(f"{sf('sf0.001')}/customer_account.parquet").withColumn("branch", F.lit("b"))
    accounts.write.parquet(f"{tmp_dir}/customer_account.parquet")
    wh = Warehouse(spark, "w_account_copy", f"{tmp_dir}/wh")
    name = loads.copy_customer_accounts(spark, "c1", SourceTables(spark, tmp_dir), wh)
    assert wh.table(name).filter("branch = 'b'").count() == accounts.count()


def test_keyed_updates_fold_old_batches(spark, tmp_dir):
    sink = KeyedUpdates(f"{tmp_dir}/sink", ["k"], fold_every=3)
    schema = spark.createDataFrame([], "k int, v int").schema
    sink.schema = schema
    assert sink.current(spark, ["k", "v"]).count() == 0
    want = {}
    for batch in range(8):
        rows = [(batch % 4, batch), (9, batch)]
        want |= dict(rows)
        sink.write_batch(spark.createDataFrame(rows, schema), batch)
        assert len(sink.folders(spark)) <= 4
        assert dict(map(tuple, sink.current(spark, ["k", "v"]).collect())) == want


def test_partition_read_scans_only_the_chosen_folders(spark, sf):
    plan = loads.warehouse_partition_read(spark, sf("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "accountType" in filters and "shipToState" in filters
