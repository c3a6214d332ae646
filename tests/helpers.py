"""Small tables built by the tests themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage import schemas


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[tuple]], schema_overrides=None) -> str:
    """Write each table as ``<root>/<name>.parquet`` with its declared (or overridden) schema."""
    schema_overrides = schema_overrides or {}
    for name, rows in tables.items():
        schema = schema_overrides.get(name, schemas.SOURCES.get(name))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def header(tid, account="A1", ship="CA", acct_type="CHECKING", ip="10.0.0.1", location="S1", amount=10.0,
           ts="2026-03-02 10:00:00"):
    return (tid, location, account, amount, "USD", "true", ip, ts, acct_type, ship)


def product(pid, category="Home", manufacturer="M", price=1.0, sub="Home Basics"):
    return (pid, category, manufacturer, f"name {pid}", price, sub)


def exchanged_rows(df: DataFrame) -> list[int]:
    """How many rows went through each exchange of a collected ``df``."""
    found, plans = [], [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        else:
            if kind == "ShuffleExchangeExec":
                found.append(plan.metrics().get("shuffleRecordsWritten").get().value())
            plans += [plan.children().apply(k) for k in range(plan.children().size())]
    return found
