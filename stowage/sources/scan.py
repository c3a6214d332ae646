"""Reading whole operational tables through Spark's connectors with a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowage import schemas


def conform(df: DataFrame, declared: StructType) -> DataFrame:
    """Project ``df`` onto the declared columns, in declared order and types.

    Names are matched regardless of letter case; extra columns are dropped; a declared
    column missing from ``df`` raises ``ValueError``. The projection is lazy, so only the
    declared columns reach the scan's read schema.
    """
    by_lower: dict[str, str] = {}
    for name in df.columns:
        key = name.lower()
        if key in by_lower:
            raise ValueError(f"source has two columns named {name!r} ignoring case")
        by_lower[key] = name
    exprs = []
    missing = []
    for field in declared.fields:
        actual = by_lower.get(field.name.lower())
        if actual is None:
            missing.append(field.name)
            continue
        col = F.col(f"`{actual}`")
        if df.schema[actual].dataType != field.dataType:
            col = col.cast(field.dataType)
        exprs.append(col.alias(field.name))
    if missing:
        raise ValueError(f"source lacks declared columns: {', '.join(missing)}")
    return df.select(*exprs)


def source_scan(
    spark: SparkSession,
    declared: StructType,
    fmt: str = "parquet",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole external table and conform it to its declared schema.

    ``fmt`` and ``options`` are passed to ``spark.read`` unchanged, so the same call reads
    Parquet or ORC folders, a JDBC table (``dbtable`` may be a double-quoted,
    case-sensitive name; ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``
    split the read) or any other connector on the class path.
    """
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**dict(options))
    df = reader.load(path) if path is not None else reader.load()
    return conform(df, declared)


class SourceTables:
    """The operational tables of one export folder, one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        return source_scan(self.spark, schemas.SOURCES[name], self.fmt, self.path(name))

    def read_as_stored(self, name: str) -> DataFrame:
        """The table with every column it has, declared or not."""
        return self.spark.read.format(self.fmt).load(self.path(name))


def card_transactions_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The card transaction source read whole with its fourteen declared columns."""
    return SourceTables(spark, source_dir).read("card_transaction_history")
