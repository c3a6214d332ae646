"""Streaming jobs over card transactions: validation, running daily spend and fraud scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.plans.card import CARD_COLUMNS, account_daily_spend, with_checks
from stowage.plans.models import FRAUD_TRAIN_UNTIL, fraud_features, score_fraud, train_fraud_model
from stowage.session import new_run_dir
from stowage.sources.scan import SourceTables
from stowage.streaming.common import (
    KeyedUpdates,
    run_to_completion,
    start_batches,
    start_file_append,
    start_keyed_updates,
    table_stream,
)


class ValidationRouter:
    """Write each micro-batch's clean rows and quarantine rows, replacing them on replay."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = with_checks(batch).persist()
        try:
            clean = checked.filter(F.size("_reasons") == 0).drop("_reasons")
            bad = checked.select(
                "transactionid", "accountnumber", F.explode("_reasons").alias("reason"), "transactiontimestamp"
            )
            clean.write.mode("overwrite").parquet(f"{self.path}/clean/batch={batch_id:012d}")
            bad.write.mode("overwrite").parquet(f"{self.path}/quarantine/batch={batch_id:012d}")
        finally:
            checked.unpersist()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{table}").drop("batch")


def card_transaction_stream_validate(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Route streamed card rows to a clean table or to quarantine with every failed check."""
    out = output_dir or new_run_dir(spark, "card_transaction_stream_validate")
    router = ValidationRouter(out)
    rows = table_stream(spark, source_dir, "card_transaction_history").select(*CARD_COLUMNS)
    run_to_completion(start_batches(rows, router, f"{out}/_checkpoint"))
    return router.read(spark, "quarantine")


def card_account_spend_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running daily spend per account and currency; replays counted once, late rows in their day.

    Exact repeats are dropped by streaming deduplication (its state keeps every distinct
    row), then the daily totals are kept current in update mode.
    """
    out = output_dir or new_run_dir(spark, "card_account_spend_stream")
    keys = ["accountnumber", "day", "currency"]
    sink = KeyedUpdates(f"{out}/spend", keys)
    spend = account_daily_spend(table_stream(spark, source_dir, "card_transaction_history"))
    run_to_completion(start_keyed_updates(spend, sink, f"{out}/_checkpoint"))
    return sink.current(spark, [*keys, "transactions", "total_amount"])


def card_fraud_stream_scoring(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    train_until: str = FRAUD_TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Score streamed card transactions with a fraud model.

    With ``model_path`` the stored pipeline model there is used (for example one saved
    by ``fit_and_store``); otherwise a model is fitted once on the labelled history before
    ``train_until`` and stored under the scratch root. The stream then applies it to every
    arriving transaction with a readable timestamp and appends
    ``(transactionid, event_time, fraud_score)`` exactly once.
    """
    out = output_dir or new_run_dir(spark, "card_fraud_stream_scoring")
    if model_path:
        model = PipelineModel.load(model_path)
    else:
        model = train_fraud_model(SourceTables(spark, source_dir).read("card_transaction_history"), train_until)
    stream = table_stream(spark, source_dir, "card_transaction_history")
    scored = score_fraud(model, fraud_features(stream)).select("transactionid", "event_time", "fraud_score")
    run_to_completion(start_file_append(scored, f"{out}/scores", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/scores")
