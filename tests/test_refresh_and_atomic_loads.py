"""Incremental refreshes and loads that appear at once, on small tables and across broken runs."""

import random

import pytest
from pyspark.sql import functions as F

import oracle
from helpers import header, product, write_tables
from stowage.plans import loads, refresh
from stowage.sinks.atomic import AtomicLoad
from stowage.sinks.warehouse import TableSpec, Warehouse
from stowage.sources.scan import SourceTables

SPEC = TableSpec("events", loads.DEVICE_DETAILS_TARGET.schema, ("port",))
NAME = "events_c1"


def event(k, port):
    return (f"S{k}" if k else None, "m", None, "", "ip", port)


def rows(df):
    return sorted(map(repr, oracle.rows_of_spark(df)))


@pytest.fixture()
def warehouse(spark):
    wh = Warehouse.fresh(spark, "refresh")
    wh.create(SPEC, "c1")
    return wh


def test_a_refresh_gives_the_due_rows_with_the_changes_counted(spark, warehouse):
    chance = random.Random(6)

    def some(n):
        made = [event(chance.randint(0, 12), chance.choice(["a b", "", None, "%"])) for _ in range(n)]
        return spark.createDataFrame(made, SPEC.schema)

    for _ in range(3):
        warehouse.append(some(25).repartition(2), NAME)
    due = some(60)
    as_stored = due.withColumn("port", F.when(F.col("port") != "", F.col("port")))
    held, wanted = (oracle.Counter(oracle.rows_of_spark(df)) for df in (warehouse.table(NAME), as_stored))
    report = refresh.refresh_table(warehouse, SPEC, NAME, due)
    assert report == (75, (wanted - held).total(), (held - wanted).total(), 60)
    assert rows(warehouse.table(NAME)) == rows(as_stored)
    assert refresh.refresh_table(warehouse, SPEC, NAME, due) == (60, 0, 0, 60)
    assert refresh.refresh_table(warehouse, SPEC, NAME, due.limit(0))[1:] == (0, 60, 0)


def test_files_without_changes_stay_and_a_broken_refresh_is_completed(spark, warehouse, monkeypatch):
    for port in "abc":
        warehouse.append(spark.createDataFrame([event(k, port) for k in range(1, 9)], SPEC.schema), NAME)
    due = warehouse.table(NAME).filter("serialNumber <> 'S3' or port = 'a'").unionByName(
        spark.createDataFrame([event(99, "b")], SPEC.schema)
    )
    due = spark.createDataFrame(due.collect(), SPEC.schema)

    def modified():
        table = warehouse.table(NAME).select("port", "_metadata.file_path", "_metadata.file_modification_time")
        return {r[1]: r[2] for r in table.distinct().collect() if r[0] == "a"}

    before = modified()
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_table(warehouse, SPEC, NAME, due)
    assert refresh.refresh_table(warehouse, SPEC, NAME, due) == (22, 1, 0, 23)
    assert rows(warehouse.table(NAME)) == rows(due)
    assert modified() == before


def test_a_value_that_moves_to_a_column_without_one_is_a_change(spark, warehouse):
    first, second = ("S1", "m", None, "", "ip", "a"), ("S1", None, "m", "", "ip", "a")
    warehouse.append(spark.createDataFrame([first], SPEC.schema), NAME)
    assert refresh.refresh_table(warehouse, SPEC, NAME, spark.createDataFrame([second], SPEC.schema)) == (1, 1, 1, 1)
    assert [tuple(row) for row in warehouse.table(NAME).collect()] == [second]


def test_whole_rows_are_exchanged_once_to_compare_them(spark):
    due = spark.range(9).withColumn("text", F.col("id").cast("string"))
    stored = due.filter("id <> 3").unionByName(due.filter("id = 4")).withColumn(refresh.NUMBER, F.lit(0))
    changes = refresh.row_changes(due, stored)
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(row["id"], row[refresh.CHANGE]) for row in changes.collect() if row[refresh.CHANGE]} == {(3, 1), (4, -1)}


def test_rows_of_an_atomic_load_stay_where_they_are_without_partitions(spark, warehouse):
    load = AtomicLoad(warehouse, "readings")
    name = load.create(TableSpec("readings", SPEC.schema), "c1") + "_loads"
    rows = spark.createDataFrame([event(1, "a")], SPEC.schema).withColumn("_load", F.lit(load.load))
    assert "Exchange" not in load.arranged(rows, name)._jdf.queryExecution().executedPlan().toString()


def test_digests_find_the_changed_groups_only(spark):
    left = spark.range(5000).withColumn("v", F.lit("x"))
    changed = left.withColumn("v", F.when(F.col("id") == 7, "y").otherwise(F.col("v")))
    assert refresh.changed_groups(left, left) == []
    assert 1 <= len(refresh.changed_groups(left, changed)) <= 2
    assert len(refresh.changed_groups(left, left.unionByName(left.filter("id = 3")))) == 1


def test_rows_of_a_load_appear_in_all_targets_at_once(spark, tmp_dir):
    write_tables(spark, tmp_dir, {
        "retail_transaction_history": [header("T1"), header("T2", ship=None)],
        "retail_transaction_items": [("T1", "P1"), ("T2", "P1")],
        "retail_product": [product("P1")],
    })
    sources, warehouse = SourceTables(spark, tmp_dir), Warehouse.fresh(spark, "atomic")
    names = ["retail_transaction_history_c1", "retail_products_c1"]

    def found():
        return [warehouse.table(name).count() for name in names]

    pending = AtomicLoad(warehouse, "Retail_c1")
    loads.run_application(spark, "Retail", "c1", sources, pending)
    assert found() == [0, 0]
    pending.commit()
    assert found() == [2, 1]
    broken = AtomicLoad(warehouse, "Retail_c1")
    loads.run_application(spark, "Retail", "c1", sources, broken)
    report = loads.run_application_atomically(spark, "Retail", "c1", sources, warehouse)
    assert [r["rows_written"] for r in report.collect()] == [2, 1]
    assert found() == [4, 2]
    assert warehouse.table(names[0]).columns == loads.RETAIL_HISTORY_TARGET.schema.fieldNames()
    # Another application's commits don't show these loads.
    AtomicLoad(warehouse, "CreditFraud_c1").commit()
    assert found() == [4, 2]
