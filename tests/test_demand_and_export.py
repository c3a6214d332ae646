"""Demand forecasts against what was sold, and dictionaries exported and applied again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stowage.plans import demand
from stowage.sources.scan import SourceTables


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_the_average(spark, sf, scale):
    src = SourceTables(spark, sf(scale))
    sold = demand.daily_units(src.read("retail_transaction_history"), src.read("retail_transaction_items")).cache()
    forecast = demand.retail_demand_forecast(spark, sf(scale)).cache()
    average = sold.filter("day BETWEEN '2026-03-01' AND '2026-03-24'").groupBy("productId").agg((F.sum("units") / 24).alias("average"))
    assert forecast.count() == 7 * average.count() and forecast.filter("NOT forecast_units >= 0").count() == 0
    both = forecast.join(sold, ["productId", "day"], "left").fillna(0, ["units"]).join(average, "productId")
    ours, plain = both.agg(F.sum(F.expr("pow(forecast_units - units, 2)")), F.sum(F.expr("pow(average - units, 2)"))).first()
    assert ours <= 1.02 * plain


def test_forecast_learns_weekdays_and_ignores_later_sales(spark):
    first, last = dt.date(2026, 3, 2), dt.date(2026, 3, 29)
    days = [first + dt.timedelta(k) for k in range(35)]
    rows = [(p, day, (30 if day.weekday() == 5 else 10) * n) for p, n in (("a", 1), ("b", 5)) for day in days]
    sold = spark.createDataFrame(rows, "productId string, day date, units long")
    got = {(r.productId, r.day): r.forecast_units for r in demand.forecast_units(sold, first, last).collect()}
    assert len(got) == 14 and got["b", dt.date(2026, 4, 4)] > 2.5 * got["b", dt.date(2026, 4, 3)]
    more = sold.union(spark.createDataFrame([("a", days[30], 999), ("new", days[30], 9)], sold.schema))
    assert got == {(r.productId, r.day): r.forecast_units for r in demand.forecast_units(more, first, last).collect()}
    assert demand.forecast_units(sold.limit(0), first, last).count() == 0
