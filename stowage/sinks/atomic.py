"""Loads whose rows appear in all their tables at once."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stowage.session import check_name
from stowage.sinks.warehouse import TableSpec, Warehouse

LOAD = "_load"


class AtomicLoad(Warehouse):
    """A warehouse in which what one load appends shows only once the load is committed.

    Each target is a view over a table with one partition for each load. It shows the loads
    listed in a table that all targets of ``group`` share, and a commit adds one line to that
    list: one small file, which appears at once. So readers find all rows of a load in every
    target or none in any. What a broken load has written stays hidden, and the load can
    simply be run again. Sessions that have read a target before see later loads after
    ``REFRESH TABLE``, as with any table that others write.
    """

    constant_cols = (LOAD,)

    def __init__(self, warehouse: Warehouse, group: str):
        super().__init__(warehouse.spark, warehouse.database, warehouse.location)
        self.load = uuid.uuid4().hex
        schema = StructType([StructField("load", StringType())])
        self.commits = super().create(TableSpec(f"committed_{check_name(group, 'group')}", schema), None)

    def create(self, spec: TableSpec, cluster: str | None) -> str:
        """The view ``<base>_<cluster>`` and the table behind it, if absent."""
        name = spec.name(cluster)
        data = [f for f in spec.schema if f.name not in spec.partition_cols]
        partitions = [f for f in spec.schema if f.name in spec.partition_cols]
        schema = StructType([*data, StructField(LOAD, StringType()), *partitions])
        loads = replace(spec, base=f"{name}_loads", schema=schema, partition_cols=(LOAD, *spec.partition_cols))
        stored = self.qualified(super().create(loads, None))
        columns = ", ".join(f"`{f.name}`" for f in spec.schema)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS SELECT {columns} FROM {stored} "
            f"WHERE {LOAD} IN (SELECT load FROM {self.qualified(self.commits)})"
        )
        return name

    def append(self, df: DataFrame, name: str) -> int:
        """Write ``df`` for the target ``name``; it shows after ``commit``."""
        return super().append(df.withColumn(LOAD, F.lit(self.load)), f"{name}_loads")

    def commit(self) -> None:
        """Show everything that this load has written."""
        listed = self.spark.createDataFrame([(self.load,)], "load string").coalesce(1)
        listed.write.insertInto(self.qualified(self.commits))
