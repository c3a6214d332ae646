"""Warehouse tables: creation from a spec, checked appends, exports and keyed merges.

Targets are catalog tables stored as ORC under one database per warehouse. Appends are
positional (as ``INSERT INTO``), so every append first checks the DataFrame's column
names against the target and orders them the target's way. Writes are rebalanced on the
partition columns (and the bucket id for bucketed tables): rows of one partition land in
few files, and adaptive execution splits a partition value that holds a large share of
the rows instead of sending it to one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowage.session import check_name, new_run_dir


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: base name, data schema, partition columns and optional buckets.

    ``schema`` lists every column in table order, partition columns last. ``properties`` are
    options of the file format that every write to the table follows.
    """

    base: str
    schema: StructType
    partition_cols: tuple[str, ...] = ()
    bucket_col: str | None = None
    num_buckets: int = 30
    fmt: str = "orc"
    properties: dict = field(default_factory=dict)

    def name(self, cluster: str | None) -> str:
        """``<base>_<cluster>``; the cluster must be a plain identifier."""
        if cluster is None:
            return check_name(self.base, "table name")
        return f"{check_name(self.base, 'table name')}_{check_name(cluster, 'cluster name')}"

    def without_buckets(self) -> "TableSpec":
        return replace(self, bucket_col=None)

    def with_buckets(self, column: str, n: int = 30) -> "TableSpec":
        return replace(self, bucket_col=column, num_buckets=n)

    def ddl_columns(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


class Warehouse:
    """One warehouse database with its tables stored under ``location``."""

    #: Partition columns that have a single value in each append, so they don't tell rows apart.
    constant_cols: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = check_name(database, "database name")
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """An empty warehouse in a new folder under the session's scratch root."""
        location = new_run_dir(spark, label)
        database = location.rsplit("/", 1)[1].replace("-", "_")
        return cls(spark, database, location)

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{check_name(table, 'table name')}`"

    def table_location(self, table: str) -> str:
        return f"{self.location}/{table}"

    def snapshots(self, table: str) -> str:
        """The folder of the files that merges and compactions write for a table."""
        return f"{self.location}/_snapshots/{table}"

    def format_of(self, name: str) -> str:
        """The file format of table ``name``, as the catalog records it."""
        detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return detail.filter(F.col("col_name") == "Provider").first()["data_type"]

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.database)

    def create(self, spec: TableSpec, cluster: str | None) -> str:
        """``CREATE TABLE IF NOT EXISTS`` for the spec; an existing table is left as it is."""
        name = spec.name(cluster)
        clauses = [f"USING {spec.fmt}"]
        if spec.properties:
            clauses.append("OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in spec.properties.items()) + ")")
        if spec.partition_cols:
            clauses.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partition_cols) + ")")
        if spec.bucket_col:
            clauses.append(f"CLUSTERED BY (`{spec.bucket_col}`) INTO {int(spec.num_buckets)} BUCKETS")
        clauses.append(f"LOCATION '{self.table_location(name)}'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({spec.ddl_columns()}) " + " ".join(clauses)
        )
        return name

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def append(self, df: DataFrame, name: str) -> int:
        """Append ``df`` to table ``name`` and return the number of rows written.

        Column names must equal the target's, ignoring case and order; the rows are then
        inserted in the target's order and types. Duplicates are kept: appending twice
        writes every row twice.
        """
        observation = Observation(f"append_{name}")
        counted = self.arranged(df, name).observe(observation, F.count(F.lit(1)).alias("rows"))
        counted.write.insertInto(self.qualified(name))
        return int(observation.get["rows"])

    def arranged(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` in the columns, types and distribution in which it is written to table ``name``."""
        info = self._layout(name)
        ordered = align_columns(df, self.table(name).schema)
        partition_cols = [c for c in info["partition_cols"] if c not in self.constant_cols]
        if partition_cols or info["bucket_col"]:
            return rebalance_for_write(ordered, partition_cols, info["bucket_col"], info["num_buckets"])
        return ordered

    def _layout(self, name: str) -> dict:
        columns = self.spark.catalog.listColumns(f"{self.database}.{name}")
        partition_cols = [c.name for c in columns if c.isPartition]
        bucket_cols = [c.name for c in columns if c.isBucket]
        num_buckets = 0
        if bucket_cols:
            detail = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
            row = detail.filter(F.col("col_name") == "Num Buckets").first()
            num_buckets = int(row["data_type"]) if row else 0
        return {
            "partition_cols": partition_cols,
            "bucket_col": bucket_cols[0] if bucket_cols else None,
            "num_buckets": num_buckets,
        }

    def layout(self, name: str) -> dict:
        """Partition columns, bucket column and bucket count as the catalog records them."""
        return self._layout(name)


def align_columns(df: DataFrame, target: StructType) -> DataFrame:
    """Order and cast ``df``'s columns as ``target``; names must match ignoring case."""
    by_lower = {c.lower(): c for c in df.columns}
    wanted = [f.name.lower() for f in target.fields]
    if sorted(by_lower) != sorted(wanted) or len(by_lower) != len(df.columns):
        raise ValueError(
            f"columns {df.columns} do not match target columns {[f.name for f in target.fields]}"
        )
    return df.select(
        *[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in target.fields]
    )


def rebalance_for_write(
    df: DataFrame, partition_cols: list[str] | tuple[str, ...], bucket_col: str | None, num_buckets: int
) -> DataFrame:
    """Group rows by output partition (and bucket) before a write, splitting hot groups.

    The rebalance hint asks adaptive execution for hash partitioning on these columns
    with skewed partitions split, so each task writes few files and no task receives a
    whole hot partition value.
    """
    keys = list(partition_cols)
    if bucket_col:
        # Spark's bucket id for data source tables is pmod(murmur3 hash, n).
        df = df.withColumn("_bucket", F.pmod(F.hash(F.col(bucket_col)), F.lit(num_buckets)))
        keys.append("_bucket")
    out = df.hint("rebalance", *keys)
    return out.drop("_bucket") if bucket_col else out


def orc_export(df: DataFrame, path: str, partition_cols: list[str] | tuple[str, ...] = ()) -> None:
    """Write ``df`` as ORC files under ``path``, one folder level per partition column.

    The write fails, leaving the folder untouched, when ``path`` already exists.
    """
    out = rebalance_for_write(df, partition_cols, None, 0) if partition_cols else df
    writer = out.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.orc(path)
