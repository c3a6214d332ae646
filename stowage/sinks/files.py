"""Stored files of warehouse tables: finding them, and replacing some safely.

Plain ORC and Parquet tables can't change a row in place, but a file can be exchanged for one
with other rows. All new files are first written beside the table, with a list of the files
they stand for. Each is then moved over its old one, so a reader finds either file whole. A
run that breaks off while it writes changes nothing; one that breaks off while it moves is
completed by the next one, which finds the list and what is left to move.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowage.sinks.warehouse import Warehouse

#: The column that says which file a row is stored in.
FILE = "_file"
_NUMBER = "_number"


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order, on whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def _move_over(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to where another one is, which it replaces; ``target`` is a URI as Spark names files."""
    files = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(files.Options.Rename, 1)
    options[0] = files.Options.Rename.OVERWRITE
    path = files.Path(spark._jvm.java.net.URI(target))
    files.FileContext.getFileContext(path.toUri(), spark._jsc.hadoopConfiguration()).rename(files.Path(source), path, options)


def all_stored_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """The rows of every data file kept for table ``name``, with their ``FILE``.

    Besides the files that the table shows now, these are the ones that merges and
    compactions have left behind. Partition columns are in the folders' names, not here.
    """
    partitions = set(warehouse.layout(name)["partition_cols"])
    schema = StructType([f for f in warehouse.table(name).schema if f.name not in partitions])
    spark = warehouse.spark
    folders = [f for root in (warehouse.table_location(name), warehouse.snapshots(name)) for f in matching_files(spark, root)]
    if not folders:
        return spark.createDataFrame([], schema).withColumn(FILE, F.lit(""))
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true").format(warehouse.format_of(name))
    return reader.load(folders).withColumn(FILE, F.col("_metadata.file_path"))


def replace_files(warehouse: Warehouse, name: str, files: Sequence[str], rows: DataFrame) -> None:
    """Let each of ``files`` of table ``name`` hold only those of ``rows`` that name it in ``FILE``.

    One task writes one file, so no task gets more than a file's rows.
    """
    if not files:
        return
    spark, fmt = warehouse.spark, warehouse.format_of(name)
    staged = f"{warehouse.location}/_replacements/{name}/{uuid.uuid4().hex}"
    targets = spark.createDataFrame([*enumerate(files)], f"{_NUMBER} int, {FILE} string")
    numbered = rows.join(targets, FILE).drop(FILE).repartitionById(len(files), F.col(_NUMBER))
    numbered.write.partitionBy(_NUMBER).format(fmt).save(f"{staged}/files")
    filled = {path.rsplit("=", 1)[1] for path in matching_files(spark, f"{staged}/files/{_NUMBER}=*")}
    nothing = spark.createDataFrame([], rows.drop(FILE).schema)
    for number in range(len(files)):
        if str(number) not in filled:
            nothing.write.format(fmt).save(f"{staged}/files/{_NUMBER}={number}")
    targets.coalesce(1).write.json(f"{staged}/targets")
    complete_replacements(warehouse, name)


def complete_replacements(warehouse: Warehouse, name: str) -> None:
    """Move the files into table ``name`` that a run has written whole but not moved yet."""
    spark = warehouse.spark
    for done in matching_files(spark, f"{warehouse.location}/_replacements/{name}/*/targets/_SUCCESS"):
        staged = done.rsplit("/", 2)[0]
        left = matching_files(spark, f"{staged}/files/{_NUMBER}=*/part-*")
        if left:
            targets = {row[_NUMBER]: row[FILE] for row in spark.read.json(f"{staged}/targets").collect()}
            for path in left:
                _move_over(spark, path, targets[int(path.rsplit("/", 2)[1].split("=")[1])])
    spark.catalog.refreshTable(warehouse.qualified(name))
