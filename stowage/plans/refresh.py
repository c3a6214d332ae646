"""Bringing loaded warehouse tables up to date with their sources, writing only what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stowage.functions.columns import empty_to_null
from stowage.plans.quality import expected_rows
from stowage.session import write_and_reread
from stowage.sinks.files import FILE, complete_replacements, replace_files
from stowage.sinks.warehouse import TableSpec, Warehouse, align_columns
from stowage.sources.scan import SourceTables

#: Groups that rows are put into by a hash of their contents, to compare a few numbers for each.
GROUPS = 4096
#: The column that says what must happen to a row.
CHANGE = "_change"
#: The column that stands for a row's file while rows are compared; paths would double their size.
NUMBER = "_number"


def _group(columns: list[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(GROUPS))


def changed_groups(due: DataFrame, stored: DataFrame) -> list[int]:
    """The groups whose rows differ between two tables with the same columns.

    A group's digest is its number of rows and the sums of both halves of a second hash of
    each row. Only these numbers are exchanged, not the rows.
    """
    def digests(rows: DataFrame) -> DataFrame:
        # Hashes pass over nulls, so where they stand is hashed too.
        other = F.xxhash64(F.lit("digest"), *rows.columns, *(F.col(c).isNull() for c in rows.columns))
        halves = other.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(other, 32)
        return rows.groupBy(_group(rows.columns).alias("group")).agg(F.struct(F.count(F.lit(1)), *map(F.sum, halves)).alias("digest"))

    both = digests(due).unionByName(digests(stored)).groupBy("group")
    # Equal sides give each group two equal digests.
    same = (F.count(F.lit(1)) == 2) & (F.count_distinct("digest") == 1)
    return [row["group"] for row in both.agg(same.alias("same")).filter(~F.col("same")).collect()]


def row_changes(due: DataFrame, stored: DataFrame) -> DataFrame:
    """What must happen to each row to make ``stored``, whose rows have their file's ``NUMBER``, equal ``due``.

    Returns the stored rows and those to add, which have no ``NUMBER``, with their ``CHANGE``:
    -1 to drop, 0 to keep, 1 to add. Copies of a row are dropped from its first files on. All
    rows are exchanged and sorted once; their hash comes first in the order, so whole rows
    are compared only where it is equal.
    """
    rows = due.withColumn(NUMBER, F.lit(None).cast("int")).unionByName(stored).withColumn("_row", F.xxhash64(*due.columns))
    # Copies stand together, those that are due first.
    alike = Window.partitionBy("_row", *due.columns).orderBy(F.asc_nulls_first(NUMBER))
    all_alike = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = {"_place": F.row_number().over(alike), "_all": F.count(F.lit(1)).over(all_alike), "_held": F.count(NUMBER).over(all_alike)}
    missing = F.col("_place") <= F.col("_all") - 2 * F.col("_held")
    surplus = F.col("_place") <= F.col("_held")
    change = F.when(F.col(NUMBER).isNull(), F.when(missing, 1)).otherwise(F.when(surplus, -1).otherwise(0))
    return rows.withColumns(places).select(*due.columns, NUMBER, change.alias(CHANGE)).filter(F.col(CHANGE).isNotNull())


def refresh_table(warehouse: Warehouse, spec: TableSpec, name: str, due: DataFrame) -> tuple[int, int, int, int]:
    """Make table ``name`` hold exactly ``due``; return its rows before, added, removed and after.

    Rows are compared whole, nulls equal to nulls. Missing ones are appended, and only files
    that hold surplus ones are rewritten. A run that breaks off can be repeated.
    """
    complete_replacements(warehouse, name)
    stored_as = {c: empty_to_null(c) for c in spec.partition_cols}
    due = align_columns(due, spec.schema).withColumns(stored_as)
    stored = warehouse.table(name)
    counts = stored.groupBy(F.col("_metadata.file_path").alias(FILE)).count().collect()
    before = sum(row["count"] for row in counts)
    groups = changed_groups(due, stored)
    if not groups:
        return before, 0, 0, before
    changed = warehouse.spark.createDataFrame([(group,) for group in groups], "_group long")

    def in_changed_groups(rows: DataFrame, how: str = "left_semi") -> DataFrame:
        # A join, since Spark spends very long on what a filter over all columns implies.
        return rows.withColumn("_group", _group(due.columns)).join(changed, "_group", how).drop("_group")

    numbers = warehouse.spark.createDataFrame([(k, row[FILE]) for k, row in enumerate(counts)], f"{NUMBER} int, {FILE} string")
    located = stored.withColumn(FILE, F.col("_metadata.file_path")).join(F.broadcast(numbers), FILE).drop(FILE)
    changes = write_and_reread(row_changes(in_changed_groups(due), in_changed_groups(located)), "row_changes")
    surplus = changes.filter(F.col(CHANGE) == -1).groupBy(NUMBER).agg(F.count(F.lit(1)).alias("n")).collect()
    left = changes.filter(F.col(CHANGE) == 0).drop(CHANGE)
    if len(groups) < GROUPS:
        left = left.unionByName(in_changed_groups(located, "left_anti"))
    files = [counts[row[NUMBER]][FILE] for row in surplus]
    touched = F.broadcast(numbers.filter(F.col(FILE).isin(files)))
    kept_columns = [c for c in due.columns if c not in spec.partition_cols]
    replace_files(warehouse, name, files, left.join(touched, NUMBER).select(*kept_columns, FILE))
    added = warehouse.append(changes.filter(F.col(CHANGE) == 1).select(*due.columns), name)
    return before, added, sum(row["n"] for row in surplus), warehouse.table(name).count()


def refresh_targets(sources: SourceTables, warehouse: Warehouse, cluster: str) -> DataFrame:
    """Make each target of the applications hold what one load of ``sources`` gives; see ``refresh_table``."""
    report = []
    for spec, due in expected_rows(sources):
        name = warehouse.create(spec, cluster)
        report.append((name, *refresh_table(warehouse, spec, name, due)))
    return warehouse.spark.createDataFrame(
        report, "target string, rows_before long, rows_added long, rows_removed long, rows_after long"
    )
