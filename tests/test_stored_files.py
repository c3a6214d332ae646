"""Erasing accounts and merging files: whole results, broken runs, and what is left in the files."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import oracle
from stowage.plans import loads, privacy
from stowage.sinks import compaction, files
from stowage.sinks.atomic import AtomicLoad
from stowage.sinks.warehouse import TableSpec, Warehouse

COLUMNS = loads.RETAIL_HISTORY_TARGET.schema.fieldNames()


def line(k, account, kind, state):
    return (f"T{k}", "S1", f"P{k}", account, 1.0, "USD", "true", None, kind, state)


# Made-up sales: partition values with blanks, quotes and percent signs, null and empty ones.
LINES = [
    line(1, "A1", "CREDIT", "CA"), line(1, "A1", "CREDIT", "CA"), line(2, "A2", "CREDIT", "CA"), line(3, None, "CREDIT", "CA"),
    line(4, "A1", "it's 5% off", "n y"), line(5, "A10", "it's 5% off", "n y"), line(6, "A1", None, ""), line(7, "a1", None, None),
    line(8, "A3", "SAVINGS", "TX"),
]


def rows(df):
    return sorted(map(repr, oracle.rows_of_spark(df.select(*COLUMNS))))


@pytest.fixture()
def warehouse(spark):
    wh = Warehouse.fresh(spark, "stored_files")
    wh.create(loads.CUSTOMER_ACCOUNT_TARGET, "c1")
    wh.create(loads.CARD_TARGET, "c1")
    name = wh.create(loads.RETAIL_HISTORY_TARGET, "c1")
    for _ in range(3):
        wh.append(spark.createDataFrame(LINES, loads.RETAIL_HISTORY_TARGET.schema).repartition(2), name)
    return wh


NAME = "retail_transaction_history_c1"


def erased(report):
    return {r["target"]: (r["rows_before"], r["rows_erased"], r["rows_after"]) for r in report.collect()}[NAME]


def test_erasure_leaves_other_rows_and_no_stored_copy(warehouse):
    compaction.compact(warehouse, NAME)
    kept = rows(warehouse.table(NAME).filter(~F.col("accountNumber").eqNullSafe("A1")))
    assert erased(privacy.erase_accounts(warehouse, "c1", ["A1", "unknown"])) == (27, 12, 15)
    assert rows(warehouse.table(NAME)) == kept
    # The files from before the compaction are still there, but without the account.
    stored = files.all_stored_rows(warehouse, NAME)
    assert stored.count() == 2 * len(kept)
    assert stored.filter("accountNumber = 'A1'").count() == 0
    assert erased(privacy.erase_accounts(warehouse, "c1", ["A1"])) == (15, 0, 15)


@pytest.mark.parametrize("moved", [0, 1, 3])
def test_an_erasure_that_breaks_off_is_completed(warehouse, monkeypatch, moved):
    kept = rows(warehouse.table(NAME).filter(~F.col("accountNumber").eqNullSafe("A1")))
    move, calls = files._move_over, []

    def break_off(*args):
        if len(calls) == moved:
            raise OSError("made up for the test")
        calls.append(args)
        move(*args)

    monkeypatch.setattr(files, "_move_over", break_off)
    with pytest.raises(OSError, match="made up"):
        privacy.erase_accounts(warehouse, "c1", ["A1"])
    monkeypatch.setattr(files, "_move_over", move)
    assert erased(privacy.erase_accounts(warehouse, "c1", ["A1"]))[2] == len(kept)
    assert rows(warehouse.table(NAME)) == kept


def test_only_files_with_the_account_are_rewritten(warehouse):
    def modified():
        stored = files.all_stored_rows(warehouse, NAME)
        return dict(map(tuple, stored.select(files.FILE, "_metadata.file_modification_time").distinct().collect()))

    stored = files.all_stored_rows(warehouse, NAME)
    hit = {r[0] for r in stored.filter("accountNumber = 'A2'").select(files.FILE).distinct().collect()}
    before = modified()
    privacy.erase_accounts(warehouse, "c1", ["A2"])
    after = modified()
    assert {file for file in after if before[file] != after[file]} == hit & set(after)
    assert set(before) - set(after) <= hit and hit < set(before)


def test_accounts_are_erased_from_atomic_loads_and_named_tables(spark, warehouse):
    load = AtomicLoad(warehouse, "cards_c2")
    load.create(loads.CUSTOMER_ACCOUNT_TARGET, "c2")
    load.create(loads.CARD_TARGET, "c2")
    history = load.create(loads.RETAIL_HISTORY_TARGET, "c2")
    load.append(spark.createDataFrame(LINES, loads.RETAIL_HISTORY_TARGET.schema), history)
    load.commit()
    report = privacy.erase_accounts(warehouse, "c2", ["A1"], {NAME: "accountNumber"})
    erased = {r["target"]: r["rows_erased"] for r in report.collect()}
    assert (erased[history], erased[NAME]) == (4, 12)
    assert warehouse.table(history).count() == len(LINES) - 4


def partitions(report):
    return {(r["accountType"], r["shipToState"]): (r["row_count"], r["files_after"]) for r in report.collect()}


def test_compaction_keeps_rows_and_leaves_one_file_for_each_partition(warehouse):
    before = rows(warehouse.table(NAME))
    report = compaction.compact(warehouse, NAME)
    assert report.filter("files_before < 3").count() == 0
    assert partitions(report) == {
        ("CREDIT", "CA"): (12, 1), ("it's 5% off", "n y"): (6, 1), (None, None): (6, 1), ("SAVINGS", "TX"): (3, 1)
    }
    assert rows(warehouse.table(NAME)) == before
    again = compaction.compact(warehouse, NAME)
    assert again.filter("files_before <> 1 or files_after <> 1").count() == 0
    # Later loads add to the merged partitions.
    warehouse.append(warehouse.spark.createDataFrame(LINES, loads.RETAIL_HISTORY_TARGET.schema), NAME)
    assert warehouse.table(NAME).count() == len(before) + len(LINES)


def test_large_partitions_get_several_files(warehouse):
    size = {(r["accountType"], r["shipToState"]): r["bytes"] for r in compaction.partition_files(warehouse, NAME).collect()}
    report = compaction.compact(warehouse, NAME, file_bytes=size["CREDIT", "CA"] // 2 + 1)
    assert partitions(report)["CREDIT", "CA"] == (12, 2)


def test_partitions_are_merged_into_one_file_without_exchanging_rows(warehouse):
    kind = ["accountType", "shipToState"]
    group = [Row(accountType=a, shipToState=s, n_files=1) for a, s in (("it's 5% off", "n y"), (None, None))]
    merged = compaction.group_rows(warehouse.table(NAME), kind, group)
    assert {tuple(row) for row in merged.groupBy(*kind).count().collect()} == {("it's 5% off", "n y", 6), (None, None, 6)}
    plan = merged._jdf.queryExecution().executedPlan()
    assert "Exchange" not in plan.toString()
    merged.collect()
    # Only the files of these partitions are read.
    assert plan.collectLeaves().head().metrics().get("numPartitions").get().value() == 2


def test_many_groups_are_merged_by_several_jobs(warehouse, monkeypatch):
    before = rows(warehouse.table(NAME))
    monkeypatch.setattr(compaction, "GROUPS_PER_JOB", 2)
    report = compaction.compact(warehouse, NAME, file_bytes=6000)
    assert report.filter("files_after >= files_before").count() == 0
    assert rows(warehouse.table(NAME)) == before


def test_a_compaction_that_breaks_off_loses_and_repeats_no_row(warehouse, monkeypatch):
    before, made = rows(warehouse.table(NAME)), []

    def break_off(value):
        made.append(value)
        if len(made) > 4:
            raise OSError("made up for the test")
        return f"'{value}'"

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_text", break_off)
        with pytest.raises(OSError, match="made up"):
            compaction.compact(warehouse, NAME)
    warehouse.spark.catalog.refreshTable(warehouse.qualified(NAME))
    assert rows(warehouse.table(NAME)) == before
    assert set(partitions(compaction.compact(warehouse, NAME)).values()) == {(12, 1), (6, 1), (3, 1)}
    assert rows(warehouse.table(NAME)) == before


def test_unpartitioned_tables_are_refused(warehouse):
    with pytest.raises(ValueError, match="partitioned"):
        compaction.compact(warehouse, "customer_account_c1")


@pytest.mark.parametrize("merged", [False, True])
def test_a_lookup_skips_blocks_without_the_account(spark, merged):
    wh = Warehouse.fresh(spark, "lookup")
    name = wh.create(loads.RETAIL_HISTORY_TARGET, "c1")
    # Accounts in mixed order: each block of rows spans nearly all of them.
    sales = spark.range(100_000, numPartitions=1).select(
        F.lit("T").alias("transactionId"), F.lit("S").alias("locationId"), F.lit("P").alias("item"),
        F.sha2(F.col("id").cast("string"), 256).alias("accountNumber"), F.lit(1.0).alias("amount"), F.lit("USD").alias("currency"),
        F.lit("true").alias("isCardPresent"), F.lit("t").alias("transactionTimeStamp"), F.lit("A").alias("accountType"), F.lit("CA").alias("shipToState"),
    )
    account = sales.filter("accountNumber > '8'").first()["accountNumber"]
    wh.append(sales, name)
    if merged:
        wh.append(sales.limit(5), name)
        compaction.compact(wh, name)
    found = loads.read_account_sales(wh, "c1", account)
    assert 1 <= len(found.collect()) <= 2
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().get("numOutputRows").get().value() <= 30_000


def test_small_partitions_are_merged_by_several_tasks(spark):
    warehouse = Warehouse.fresh(spark, "small_partitions")
    name = warehouse.create(TableSpec("small", loads.DEVICE_DETAILS_TARGET.schema, ("port",)), "c1")
    rows = spark.createDataFrame([("S1", "m", "1", "2", "ip", port) for port in ("a", "b", None)], warehouse.table(name).schema)
    for _ in range(2):
        warehouse.append(rows, name)
    assert {tuple(row)[1:] for row in compaction.compact(warehouse, name, 32 << 10).collect()} == {(2, 2, 1)}
    files = [row[0] for row in warehouse.table(name).select("_metadata.file_name").distinct().collect()]
    assert len({file.split("-")[1] for file in files}) == 3
