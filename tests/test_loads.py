import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from helpers import header, product, write_tables
from stowage.plans import loads
from stowage.sinks.warehouse import Warehouse
from stowage.sources.scan import SourceTables, conform


def _retail_sources(spark, tmp_dir, headers, items, products=None):
    write_tables(spark, tmp_dir, {
        "retail_transaction_history": headers,
        "retail_transaction_items": items,
        "retail_product": products or [product("P1")],
    })
    return SourceTables(spark, tmp_dir)


def test_join_drops_null_and_unmatched_keys(spark, tmp_dir):
    src = _retail_sources(
        spark, tmp_dir,
        headers=[header(None), header("T1")],
        items=[(None, "P1"), ("T9", "P2"), ("T1", "P3")],
    )
    out = loads.retail_item_join(src.read("retail_transaction_history"), src.read("retail_transaction_items"))
    assert [(r.transactionId, r.item) for r in out.collect()] == [("T1", "P3")]


def test_repeated_headers_and_items_multiply(spark, tmp_dir):
    src = _retail_sources(
        spark, tmp_dir,
        headers=[header("T1"), header("T1")],
        items=[("T1", "P1"), ("T1", "P1"), ("T1", "P2")],
    )
    out = loads.retail_item_join(src.read("retail_transaction_history"), src.read("retail_transaction_items"))
    assert out.count() == 6
    assert "ipAddress" not in out.columns


def test_source_columns_resolve_ignoring_case_and_extras_drop(spark, tmp_dir):
    schema = StructType([StructField(n, StringType()) for n in ("TRANSACTIONID", "productid", "extra")])
    df = spark.createDataFrame([("T1", "P1", "x")], schema)
    from stowage.schemas import RETAIL_TRANSACTION_ITEMS

    out = conform(df, RETAIL_TRANSACTION_ITEMS)
    assert out.columns == ["transactionId", "productId"]
    assert out.collect()[0].asDict() == {"transactionId": "T1", "productId": "P1"}


def test_missing_declared_column_is_an_error(spark):
    from stowage.schemas import RETAIL_TRANSACTION_ITEMS

    df = spark.createDataFrame([("T1",)], "transactionId string")
    with pytest.raises(ValueError, match="productId"):
        conform(df, RETAIL_TRANSACTION_ITEMS)


def test_partition_values_null_empty_and_escaped(spark, tmp_dir):
    src = _retail_sources(
        spark, tmp_dir,
        headers=[header("T1", ship=None), header("T2", ship=""), header("T3", ship="a/b=c", acct_type="")],
        items=[("T1", "P1"), ("T2", "P1"), ("T3", "P1")],
    )
    wh = Warehouse(spark, "w_partition_values", os.path.join(tmp_dir, "wh"))
    loads.run_application(spark, "Retail", "c1", src, wh)
    rows = {r.transactionId: (r.accountType, r.shipToState) for r in wh.table("retail_transaction_history_c1").collect()}
    assert rows == {"T1": ("CHECKING", None), "T2": ("CHECKING", None), "T3": (None, "a/b=c")}


def test_running_a_load_twice_doubles_rows(spark, tmp_dir):
    src = _retail_sources(spark, tmp_dir, headers=[header("T1")], items=[("T1", "P1"), ("T1", "P2")])
    wh = Warehouse(spark, "w_twice", os.path.join(tmp_dir, "wh"))
    first = loads.run_application(spark, "Retail", "c1", src, wh).collect()
    loads.run_application(spark, "Retail", "c1", src, wh)
    assert {r.target: r.rows_written for r in first} == {"retail_transaction_history_c1": 2, "retail_products_c1": 1}
    assert wh.table("retail_transaction_history_c1").count() == 4
    assert wh.table("retail_products_c1").count() == 2


def test_empty_source_gives_empty_target_with_schema(spark, tmp_dir):
    write_tables(spark, tmp_dir, {"card_transaction_history": []})
    wh = Warehouse(spark, "w_empty", os.path.join(tmp_dir, "wh"))
    report = loads.run_application(spark, "CreditFraud", "c1", SourceTables(spark, tmp_dir), wh).collect()
    assert report[0].rows_written == 0
    t = wh.table("transaction_history_c1")
    assert t.count() == 0
    assert t.columns[-1] == "accounttype" and len(t.columns) == 14


@pytest.mark.parametrize("application,cluster", [("Retail", "east-1"), ("retail", "c1"), ("Unknown", "c1")])
def test_bad_application_or_cluster_writes_nothing(spark, tmp_dir, application, cluster):
    wh = Warehouse(spark, "w_refused", os.path.join(tmp_dir, "wh"))
    # The source folder is empty: a refused call must fail before trying to read it.
    with pytest.raises(ValueError):
        loads.run_application(spark, application, cluster, SourceTables(spark, os.path.join(tmp_dir, "none")), wh)
    assert spark.catalog.listTables("w_refused") == []


def test_device_load_renames_timestamp_and_keeps_repeats(spark, tmp_dir):
    # Made-up readings, including an exact repeat and dirty values that must pass unchanged.
    reading = ("SN1", " CRITICAL", None, -999, None, 1772323227275)
    write_tables(spark, tmp_dir, {
        "device_status_log": [reading, reading],
        "device_details": [("SN1", None, "N/A", "", "0.0.0.0", "default")],
    })
    wh = Warehouse(spark, "w_device", os.path.join(tmp_dir, "wh"))
    loads.run_application(spark, "DeviceManager", "c1", SourceTables(spark, tmp_dir), wh)
    log = wh.table("telecom_device_status_log_c1")
    assert log.columns[-1] == "eventTimeStamp"
    assert [tuple(r) for r in log.collect()] == [reading, reading]


def test_bucketed_tables_group_rows_by_bucket_key(spark, tmp_dir):
    rows = [header(f"T{i}", account=f"A{i % 7}") for i in range(60)]
    src = _retail_sources(spark, tmp_dir, headers=rows, items=[(f"T{i}", "P1") for i in range(60)])
    wh = Warehouse(spark, "w_buckets", os.path.join(tmp_dir, "wh"))
    loads.run_application(spark, "Retail", "c1", src, wh, bucketed=True)
    layout = wh.layout("retail_transaction_history_c1")
    assert layout == {"partition_cols": ["accountType", "shipToState"], "bucket_col": "accountNumber", "num_buckets": 30}
    files = wh.table("retail_transaction_history_c1").select(
        "accountNumber", F.regexp_extract(F.input_file_name(), r"_(\d{5})(\.c\d+)?\.", 1).alias("bucket")
    ).distinct()
    per_account = files.groupBy("accountNumber").agg(F.count_distinct("bucket").alias("n")).collect()
    assert all(r.n == 1 for r in per_account)
    expected = files.select("accountNumber", F.pmod(F.hash("accountNumber"), F.lit(30)).alias("b"), "bucket")
    assert all(int(r.bucket) == r.b for r in expected.collect())
    # Creating the tables again keeps them and their rows.
    wh.create(loads.RETAIL_HISTORY_TARGET.with_buckets("accountNumber"), "c1")
    assert wh.table("retail_transaction_history_c1").count() == 60


def test_orc_export_refuses_existing_folder(spark, tmp_dir, sf):
    target = os.path.join(tmp_dir, "export")
    out = loads.retail_history_orc_export(spark, sf("sf0.001"), target)
    n = out.count()
    assert any(name.startswith("accountType=") for name in os.listdir(target))
    with pytest.raises(Exception):
        loads.retail_history_orc_export(spark, sf("sf0.001"), target)
    assert spark.read.orc(target).count() == n


def test_customer_copy_keeps_every_column_and_doubles_on_rerun(spark, tmp_dir, sf):
    wh = Warehouse(spark, "w_customer", os.path.join(tmp_dir, "wh"))
    src = SourceTables(spark, sf("odd"))
    loads.copy_customer_accounts(spark, "c1", src, wh)
    loads.copy_customer_accounts(spark, "c1", src, wh)
    source = src.read("customer_account")
    assert wh.table("customer_account_c1").count() == 2 * source.count()
    assert wh.table("customer_account_c1").schema == source.schema
