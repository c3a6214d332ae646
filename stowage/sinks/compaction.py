"""Merging the small files that repeated loads leave in partitioned tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stowage.session import write_and_reread
from stowage.sinks.files import complete_replacements, matching_files
from stowage.sinks.warehouse import Warehouse

FILE_BYTES = 128 << 20
#: Small partitions share a task up to this part of a file's size, so that many of them are written at once.
SMALL_SHARE = 32
#: Groups of partitions that one job rewrites; each is a branch of its plan.
GROUPS_PER_JOB = 100


def _partition(columns: list[str]) -> Column:
    """One text for each combination of partition values, nulls included."""
    return F.to_json(F.struct(*columns))


def _holds(columns: list[str], partition: Row) -> Column:
    """Whether a row lies in the partition with these values; Spark then lists and reads only its files."""
    return reduce(and_, [F.col(c).isNull() if partition[c] is None else F.col(c) == F.lit(partition[c]) for c in columns])


def group_rows(table: DataFrame, columns: list[str], group: list[Row]) -> DataFrame:
    """The rows of a large partition, or of several small ones, in as many tasks as each gets files (``n_files``).

    What becomes one file is read by one task. Only rows that fill several files are exchanged,
    so that these are of about the same size.
    """
    rows = table.filter(reduce(or_, [_holds(columns, partition) for partition in group]))
    n_files = group[0]["n_files"]
    return rows.coalesce(1) if n_files == 1 else rows.repartition(n_files, *rows.columns)


@contextmanager
def _branches_keep_their_tasks(spark: SparkSession) -> Iterator[None]:
    """Without this, Spark puts the single tasks of a union's branches into one."""
    setting = "spark.sql.unionOutputPartitioning"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def partition_files(warehouse: Warehouse, name: str) -> DataFrame:
    """Rows, files and bytes of each partition of table ``name``; reads no data columns."""
    columns = warehouse.layout(name)["partition_cols"]
    file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")]
    files = warehouse.table(name).select(*columns, *file).groupBy(*columns, "file", "size").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(*columns).agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
    )


def compact(warehouse: Warehouse, name: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of each partition of table ``name`` into as few as ``file_bytes`` allows.

    Reports the partition columns, ``row_count``, ``files_before`` and ``files_after``. Only
    partitions with more files than they need are rewritten, so a second run changes nothing.
    Their rows are written to a new folder, and then each partition is pointed at its part of
    it. So a run that breaks off leaves every partition with its old or its new files. The
    old files stay where they are, for readers that still use them. Don't load into the table
    while this runs.
    """
    layout, spark = warehouse.layout(name), warehouse.spark
    columns = layout["partition_cols"]
    if not columns or layout["bucket_col"]:
        raise ValueError(f"{name} must be partitioned and not bucketed")
    complete_replacements(warehouse, name)
    before = write_and_reread(partition_files(warehouse, name), "partition_files")
    wanted = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    crowded = before.filter(F.col("files") > wanted).select(*columns, wanted.alias("n_files"), "bytes").collect()
    if crowded:
        # A group is a large partition, or small ones up to a part of a file's size.
        groups, room = [], 0
        for partition in crowded:
            if partition["n_files"] > 1:
                groups.insert(0, [partition])
            elif partition["bytes"] > room:
                groups.append([partition])
                room = file_bytes // SMALL_SHARE - partition["bytes"]
            else:
                groups[-1].append(partition)
                room -= partition["bytes"]
        table = warehouse.table(name)
        location = f"{warehouse.snapshots(name)}/{uuid.uuid4().hex}"
        # A table of the same kind takes the rows, so the files get the table's options.
        staged = warehouse.qualified(f"{name}_merged")
        spark.sql(f"DROP TABLE IF EXISTS {staged}")
        spark.sql(f"CREATE TABLE {staged} LIKE {warehouse.qualified(name)} LOCATION '{location}'")
        with _branches_keep_their_tasks(spark):
            for start in range(0, len(groups), GROUPS_PER_JOB):
                merged = [group_rows(table, columns, group) for group in groups[start : start + GROUPS_PER_JOB]]
                reduce(DataFrame.unionAll, merged).write.insertInto(staged)
        spark.sql(f"DROP TABLE {staged}")
        for folder in matching_files(spark, location + "/*=*" * len(columns)):
            values = [part.split("=", 1) for part in folder.split("/")[-len(columns) :]]
            spec = ", ".join(f"`{column}` = {_text(unquote(value))}" for column, value in values)
            spark.sql(f"ALTER TABLE {warehouse.qualified(name)} PARTITION ({spec}) SET LOCATION {_text(folder)}")
        spark.catalog.refreshTable(warehouse.qualified(name))
    found = partition_files(warehouse, name).select(
        *columns, _partition(columns).alias("_partition"), "row_count", F.col("files").alias("files_after")
    )
    known = before.select(_partition(columns).alias("_partition"), F.col("files").alias("files_before"))
    return found.join(known, "_partition").select(*columns, "row_count", "files_before", "files_after")


def _text(value: str) -> str:
    """``value`` as a SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
