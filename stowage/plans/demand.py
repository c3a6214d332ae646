"""Forecast how many units of each product will sell on each of the coming days.

A product sells at its own steady rate, times a factor for the day of the week that all
products share. Both are only believed as far as the past supports them: rates of products
with few sales move towards the average product, and weekday factors towards 1 when
days of the same name differ as much from each other as from the rest.
"""

from __future__ import annotations

import datetime as dt
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.columns import parse_utc_timestamp, utc_day_of_timestamp
from stowage.sources.scan import SourceTables


def daily_units(headers: DataFrame, items: DataFrame) -> DataFrame:
    """``productId, day, units`` sold; repeated headers are copies, repeated items further units."""
    day = utc_day_of_timestamp(parse_utc_timestamp("transactionTimeStamp"))
    sales = headers.filter(F.col("transactionId").isNotNull()).groupBy("transactionId").agg(F.min(day).alias("day"))
    sold = items.filter(F.col("productId").isNotNull()).join(sales.filter("day IS NOT NULL"), "transactionId")
    return sold.groupBy("productId", "day").agg(F.count(F.lit(1)).alias("units"))


def weekday_factors(totals: dict[dt.date, float]) -> list[float]:
    """Sales of each day of the week, Monday first, relative to an average day, from the totals of past days."""
    mean = fmean(totals.values()) if totals else 0.0
    by_weekday = [[n / mean for day, n in totals.items() if day.weekday() == w] if mean else [] for w in range(7)]
    seen = [days for days in by_weekday if days]
    spare = len(totals) - len(seen)
    if len(seen) < 2 or spare < 1:
        return [1.0] * 7
    between = sum(len(days) * (fmean(days) - 1) ** 2 for days in seen) / (len(seen) - 1)
    within = sum((x - fmean(days)) ** 2 for days in seen for x in days) / spare
    trust = max(0.0, 1 - within / between) if between else 0.0
    return [1 + trust * (fmean(days) - 1) if days else 1.0 for days in by_weekday]


def forecast_units(sold: DataFrame, first: dt.date, last: dt.date, days_ahead: int = 7) -> DataFrame:
    """``productId, day, forecast_units`` for the days after ``last``, from ``sold(productId, day, units)``.

    Only sales from ``first`` to ``last`` count, and only products with such sales are
    forecast. Days without any sale count as zero.
    """
    past = sold.filter(F.col("day").between(F.lit(first), F.lit(last)))
    n_days = (last - first).days + 1
    totals = {first + dt.timedelta(k): 0.0 for k in range(n_days)}
    totals |= {row["day"]: float(row["units"]) for row in past.groupBy("day").agg(F.sum("units").alias("units")).collect()}
    factors = weekday_factors(totals)
    ahead = [last + dt.timedelta(k + 1) for k in range(days_ahead)]

    products = past.groupBy("productId").agg(F.sum("units").cast("double").alias("units"))
    mean, spread = products.agg(F.avg("units"), F.var_pop("units")).first()
    # Chance alone spreads counts by their mean; the rest is how much products really differ.
    trust = max(0.0, 1 - mean / spread) if spread else 0.0
    rate = (F.lit(mean or 0.0) + trust * (F.col("units") - F.lit(mean or 0.0))) / n_days
    days = F.array(*(F.struct(F.lit(day).alias("day"), F.lit(factors[day.weekday()]).alias("factor")) for day in ahead))
    return products.select("productId", rate.alias("rate"), F.explode(days).alias("d")).select(
        "productId", "d.day", (F.col("rate") * F.col("d.factor")).alias("forecast_units")
    )


def retail_demand_forecast(
    spark: SparkSession, source_dir: str, first: dt.date = dt.date(2026, 3, 1), last: dt.date = dt.date(2026, 3, 24)
) -> DataFrame:
    """Units of each product for each day of the week after ``last``."""
    src = SourceTables(spark, source_dir)
    return forecast_units(daily_units(src.read("retail_transaction_history"), src.read("retail_transaction_items")), first, last)
