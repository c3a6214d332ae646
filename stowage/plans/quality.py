"""Checks around a load: profile the sources before it, verify the warehouse after it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stowage.functions.columns import distinct_estimate, empty_to_null, row_digests
from stowage.plans import loads
from stowage.sinks.warehouse import TableSpec, Warehouse, align_columns
from stowage.sources.scan import SourceTables

# The tables that the loads read.
OPERATIONAL_TABLES = (
    "device_status_log", "device_details", "customer_account", "card_transaction_history",
    "retail_transaction_history", "retail_transaction_items", "retail_product",
)
# Values that the search for the heaviest one keeps count of, per column.
TRACKED_VALUES = 10_000


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, nulls, blanks, distinct values and the heaviest value's rows.

    All columns are measured in one pass. Distinct values and the heaviest value come from
    sketches of fixed size: exact for few values, else off by a few percent of the values
    and by less than 0.1 percent of the rows.
    """
    measures = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        blank = F.count_if(F.trim(column) == "") if isinstance(field.dataType, StringType) else F.lit(0)
        heaviest = F.expr(
            f"approx_top_k(`{field.name}`, 1, {TRACKED_VALUES}) FILTER (WHERE `{field.name}` IS NOT NULL)"
        )
        measures.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(column.isNull()).alias("null_count"),
                blank.cast("long").alias("blank_count"),
                distinct_estimate(column).alias("distinct_values"),
                F.coalesce(F.get(heaviest, F.lit(0))["count"], F.lit(0)).cast("long").alias("top_rows"),
            )
        )
    return df.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the operational sources, to choose partition and bucket columns."""
    sources = SourceTables(spark, source_dir)
    profiles = [
        column_profile(sources.read_as_stored(name)).select(F.lit(name).alias("table_name"), "*") for name in OPERATIONAL_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def compare_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """``expected_rows, actual_rows, missing_rows, surplus_rows`` of two tables with the same columns.

    Whole rows are compared, nulls equal to nulls, in any order. A row expected more often
    than found is missing that many times, and the other way round surplus. Only a digest of
    each row is exchanged, not its values.
    """
    both = expected.withColumns({"_e": F.lit(1), "_a": F.lit(0)}).unionByName(actual.withColumns({"_e": F.lit(0), "_a": F.lit(1)}))
    first, second = row_digests(expected.schema)
    counts = both.groupBy(first.alias("_first"), second.alias("_second")).agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))
    zero = F.lit(0).cast("long")
    return counts.agg(
        F.coalesce(F.sum("_e"), zero).alias("expected_rows"),
        F.coalesce(F.sum("_a"), zero).alias("actual_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_e") - F.col("_a"), zero)), zero).alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_e"), zero)), zero).alias("surplus_rows"),
    )


def expected_rows(sources: SourceTables) -> list[tuple[TableSpec, DataFrame]]:
    """What one load of the whole sources puts into each application's target."""
    return [
        (loads.DEVICE_STATUS_TARGET, loads.device_status_projection(sources.read("device_status_log"))),
        (loads.DEVICE_DETAILS_TARGET, loads.device_details_projection(sources.read("device_details"))),
        (loads.CARD_TARGET, loads.card_transaction_projection(sources.read("card_transaction_history"))),
        (
            loads.RETAIL_HISTORY_TARGET,
            loads.retail_item_join(sources.read("retail_transaction_history"), sources.read("retail_transaction_items")),
        ),
        (loads.RETAIL_PRODUCTS_TARGET, loads.retail_product_projection(sources.read("retail_product"))),
    ]


def verify_loads(sources: SourceTables, warehouse: Warehouse, cluster: str) -> DataFrame:
    """Compare each target of the applications with what one load of ``sources`` gives; see ``compare_rows``.

    Partition values are stored as folder names, where an empty text and a null are the
    same, so they are equal here too. Nothing is changed.
    """
    reports = []
    for spec, expected in expected_rows(sources):
        name = spec.name(cluster)
        stored = {c: empty_to_null(c) for c in spec.partition_cols}
        sides = [align_columns(side, spec.schema).withColumns(stored) for side in (expected, warehouse.table(name))]
        reports.append(compare_rows(*sides).select(F.lit(name).alias("target"), "*"))
    return reduce(DataFrame.unionByName, reports)
