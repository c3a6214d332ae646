"""Account-level views that combine the card and retail channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stowage.functions.columns import parse_utc_timestamp
from stowage.plans.card import _TS, distinct_rows as distinct_card_rows
from stowage.sources.scan import SourceTables


def cross_channel_spend(accounts: DataFrame, card: DataFrame, headers: DataFrame) -> DataFrame:
    """Per account: card and retail counts and amounts, with zero counts for idle accounts.

    Each channel is aggregated to one row per account before joining, so the joins see
    one row per account whatever the account's activity, and a hot account costs no more
    than any other.
    """
    card_per = distinct_card_rows(card).groupBy("accountnumber").agg(
        F.count(F.lit(1)).alias("card_txns"), F.sum("amount").alias("card_amount")
    )
    retail_per = (
        headers.dropDuplicates()
        .filter(F.col("accountNumber").isNotNull())
        .groupBy(F.col("accountNumber").alias("accountnumber"))
        .agg(F.count_distinct("transactionId").alias("retail_txns"), F.sum("amount").alias("retail_amount"))
    )
    out = accounts.select("accountnumber", "accounttype").join(card_per, "accountnumber", "left").join(
        retail_per, "accountnumber", "left"
    )
    return out.select(
        "accountnumber", "accounttype",
        F.coalesce("card_txns", F.lit(0)).alias("card_txns"), "card_amount",
        F.coalesce("retail_txns", F.lit(0)).alias("retail_txns"), "retail_amount",
    )


def last_retail_purchase(card: DataFrame, headers: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Each card transaction with the latest sale of the same account at a strictly earlier time.

    Of several sales at that time, the one with the greatest transactionId counts. Without
    such a sale, or without a readable card timestamp, the three added columns are null.
    Both tables are cut into slices of time. Within a slice the latest sale is found in
    order of time; a transaction before the first sale of its slice takes the last one of
    the slices before. So an account with a large share of the rows is spread over many
    tasks, and what is looked at across slices is one row for each account and slice.
    """
    sold = parse_utc_timestamp("transactionTimeStamp")
    details = F.struct(F.col("transactionId").alias("id"), "amount", "time")
    # Max compares the id first; a repeated header is an exact copy.
    sales = (
        headers.filter(F.col("accountNumber").isNotNull()).withColumn("time", sold).filter("time is not null")
        .groupBy(F.col("accountNumber").alias("account"), "time").agg(F.max(details).alias("sale"))
    )
    rows = card.select("transactionid", "accountnumber", "transactiontimestamp").withColumns(
        {"account": F.col("accountnumber"), "time": parse_utc_timestamp("transactiontimestamp")}
    )
    # Rows without a time find no sale, so they may be spread in slices of their own.
    scattered = -1 - F.pmod(F.xxhash64("transactionid"), F.lit(1000))
    time_slice = F.coalesce(F.floor(F.unix_seconds("time") / slice_seconds), scattered)
    both = rows.withColumn("is_sale", F.lit(False)).unionByName(sales.withColumn("is_sale", F.lit(True)), True).withColumn("slice", time_slice)
    # At equal times, card transactions come before sales, which are not earlier.
    within = Window.partitionBy("account", "slice").orderBy("time", "is_sale")
    before = Window.partitionBy("account").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last_before = both.groupBy("account", "slice").agg(F.max_by("sale", F.when(F.col("is_sale"), F.col("time"))).alias("sale")).select(
        "account", "slice", F.last("sale", ignorenulls=True).over(before).alias("carried")
    )
    found = both.withColumn("sale", F.last("sale", ignorenulls=True).over(within)).filter(~F.col("is_sale"))
    latest = F.when(F.col("time").isNotNull(), F.coalesce("sale", "carried"))
    return found.join(last_before, ["account", "slice"], "left").withColumn("sale", latest).select(
        "transactionid", "accountnumber", "transactiontimestamp",
        F.col("sale.id").alias("retail_transactionid"),
        F.col("sale.amount").alias("retail_amount"),
        ((F.unix_micros("time") - F.unix_micros("sale.time")) / 1e6).alias("seconds_since_sale"),
    )


def card_last_retail_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest earlier retail sale of each card transaction's account."""
    sources = SourceTables(spark, source_dir)
    return last_retail_purchase(sources.read("card_transaction_history"), sources.read("retail_transaction_history"))


def account_cross_channel_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return cross_channel_spend(
        src.read("customer_account"), src.read("card_transaction_history"), src.read("retail_transaction_history")
    )


ACCOUNT_CROSS_CHANNEL_SPEND_SQL = """
WITH c AS (SELECT accountnumber, count(*) AS n, sum(amount) AS amt
           FROM (SELECT DISTINCT * FROM card_transaction_history) GROUP BY 1),
     r AS (SELECT accountNumber, count(DISTINCT transactionId) AS n, sum(amount) AS amt
           FROM (SELECT DISTINCT * FROM retail_transaction_history) GROUP BY 1)
SELECT a.accountnumber, a.accounttype, coalesce(c.n, 0) AS card_txns, c.amt AS card_amount,
       coalesce(r.n, 0) AS retail_txns, r.amt AS retail_amount
FROM customer_account a LEFT JOIN c ON a.accountnumber = c.accountnumber
LEFT JOIN r ON a.accountnumber = r.accountNumber
"""

CARD_LAST_RETAIL_PURCHASE_SQL = f"""
WITH s AS (SELECT DISTINCT accountNumber AS account, transactionId AS id, amount,
                  {_TS.replace('transactiontimestamp', 'transactionTimeStamp')} AS t FROM retail_transaction_history),
     latest AS (SELECT account, t, max(id) AS id, arg_max([amount], id)[1] AS amount FROM s WHERE t IS NOT NULL GROUP BY ALL),
     c AS (SELECT transactionid, accountnumber, transactiontimestamp, {_TS} AS t FROM card_transaction_history)
SELECT c.transactionid, c.accountnumber, c.transactiontimestamp, latest.id AS retail_transactionid,
       latest.amount AS retail_amount, (epoch_us(c.t) - epoch_us(latest.t)) / 1e6 AS seconds_since_sale
FROM c ASOF LEFT JOIN latest ON c.accountnumber = latest.account AND c.t > latest.t
"""
