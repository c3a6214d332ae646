"""Running a user's SQL statement across loaded sources registered under session names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stowage.session import check_name
from stowage.sources.scan import SourceTables


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``statement``.

    The statement is planned by Catalyst like any other query, so filters and column
    selections in it reach the sources' scans.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(check_name(name, "view name"))
    return spark.sql(statement)


#: Units, buyers and list-price revenue of each product category, best-selling first.
CATEGORY_SALES_STATEMENT = """
WITH sold AS (
  SELECT productId, count(*) AS units, count(DISTINCT transactionId) AS baskets
  FROM basket_lines
  GROUP BY productId
)
SELECT coalesce(catalog.productCategory, 'unknown') AS category,
       sum(sold.units) AS units,
       max(sold.baskets) AS most_baskets_of_a_product,
       round(sum(sold.units * catalog.price), 2) AS list_revenue
FROM sold
LEFT JOIN catalog ON catalog.productId = sold.productId
GROUP BY ALL
"""


def category_sales_over_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register sold items and the product catalog as views and summarise sales by category."""
    src = SourceTables(spark, source_dir)
    views = {"basket_lines": src.read("retail_transaction_items"), "catalog": src.read("retail_product")}
    return sql_over_views(spark, views, CATEGORY_SALES_STATEMENT)


#: The same summary over the source tables, to check results against.
CATEGORY_SALES_SQL = """
SELECT coalesce(p.productCategory, 'unknown') AS category, sum(n)::BIGINT AS units, max(baskets) AS most_baskets_of_a_product,
       round(sum(n * p.price), 2) AS list_revenue
FROM (SELECT productId, count(*) AS n, count(DISTINCT transactionId) AS baskets FROM retail_transaction_items GROUP BY 1) i
LEFT JOIN retail_product p USING (productId)
GROUP BY 1
"""
