"""Retail sales analytics over sales headers, their items and the product catalog.

Headers repeat only as exact copies; items repeat for a second unit, may point to no
header or no product, and one product sits on a large share of item rows. Sold units are
item rows whose transaction has a header (a semi-join, so a repeated header never
multiplies them); per-product work is aggregated before it meets the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stowage import schemas
from stowage.functions.columns import (
    distinct_estimate,
    RETAIL_TIMESTAMP_FORMATS,
    empty_to_null,
    norm_code,
    parse_utc_timestamp,
    utc_day_of_timestamp,
    whole_days_between,
)
from stowage.operators.graph import connected_components
from stowage.session import write_and_reread
from stowage.plans.loads import retail_item_join
from stowage.sinks.merge import keyed_dimension, keyed_rows, merge_into
from stowage.sinks.warehouse import Warehouse
from stowage.sources.scan import SourceTables

# Fixed instant from which recency is measured.
RECENCY_AS_OF = "2026-04-01 00:00:00"
# Share of baskets a product set must reach to count as frequent, and the smallest count.
MIN_SUPPORT_SHARE = 0.001
MIN_SUPPORT_COUNT = 2
MIN_CONFIDENCE = 0.05


def retail_time() -> F.Column:
    return parse_utc_timestamp(F.col("transactionTimeStamp"), RETAIL_TIMESTAMP_FORMATS)


def ship_state() -> F.Column:
    """Ship-to state trimmed and upper-cased; empty becomes null."""
    return empty_to_null(norm_code("shipToState"))


def sold_units(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows with a product whose transaction has a header, each item row once."""
    ids = headers.select("transactionId").filter(F.col("transactionId").isNotNull())
    return items.filter(F.col("productId").isNotNull()).join(ids, "transactionId", "left_semi")


def header_states(headers: DataFrame) -> DataFrame:
    """One (transactionId, state) per transaction; repeated headers are copies."""
    return headers.filter(F.col("transactionId").isNotNull()).groupBy("transactionId").agg(
        F.min(ship_state()).alias("shipToState")
    )


def basket_sizes(headers: DataFrame, items: DataFrame) -> DataFrame:
    per = items.filter(F.col("productId").isNotNull()).groupBy("transactionId").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("productId").alias("distinct_products")
    )
    ids = headers.select("transactionId").distinct()
    return ids.join(per, "transactionId", "left").select(
        "transactionId",
        F.coalesce("items", F.lit(0)).alias("items"),
        F.coalesce("distinct_products", F.lit(0)).alias("distinct_products"),
    )


def product_revenue(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    units = sold_units(headers, items).groupBy("productId").agg(F.count(F.lit(1)).alias("units"))
    priced = units.join(products.select("productId", "price"), "productId", "left")
    return priced.select("productId", "units", (F.col("units") * F.col("price")).alias("revenue"))


def sales_by_category_state(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and list-price revenue by category and state, with category subtotals and a total.

    Items are joined to one state per transaction and to the catalog; the product side is
    a dimension, broadcast when Spark's size estimate allows and otherwise shuffled with
    adaptive splitting of a hot product.
    """
    units = items.filter(F.col("productId").isNotNull()).join(header_states(headers), "transactionId")
    joined = units.join(products.select("productId", "productCategory", "price"), "productId")
    rolled = joined.rollup("productCategory", "shipToState").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("revenue"),
        F.grouping("productCategory").alias("_gc"),
        F.grouping("shipToState").alias("_gs"),
    )
    level = F.when(F.col("_gc") == 1, "total").when(F.col("_gs") == 1, "category").otherwise("category_state")
    return rolled.select(level.alias("level"), "productCategory", "shipToState", "units", "revenue")


def top_products_per_state(headers: DataFrame, items: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by units in each state (a partial limit runs before the shuffle)."""
    units = items.filter(F.col("productId").isNotNull()).join(header_states(headers), "transactionId")
    counts = units.filter(F.col("shipToState").isNotNull()).groupBy("shipToState", "productId").agg(
        F.count(F.lit(1)).alias("units")
    )
    w = Window.partitionBy("shipToState").orderBy(F.desc("units"), F.asc("productId"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "shipToState", "rank", "productId", "units"
    )


def baskets(items: DataFrame) -> DataFrame:
    """One row per transaction: the set of distinct non-null products on its item rows."""
    return (
        items.filter(F.col("transactionId").isNotNull() & F.col("productId").isNotNull())
        .groupBy("transactionId")
        .agg(F.array_sort(F.collect_set("productId")).alias("items"))
    )


def frequent_itemsets(
    items: DataFrame, min_share: float = MIN_SUPPORT_SHARE, min_count: int = MIN_SUPPORT_COUNT
) -> tuple[DataFrame, int]:
    """Product sets in at least ``max(min_count, ceil(min_share * B))`` of the B baskets.

    Mining is Spark's parallel FP-growth. Returns ``(items, freq)`` with items sorted, and B.
    """
    from pyspark.ml.fpm import FPGrowth

    b = baskets(items)
    n = b.count()
    if n == 0:
        empty = items.sparkSession.createDataFrame([], "items array<string>, freq bigint")
        return empty, 0
    threshold = max(min_count, -(-int(round(min_share * n * 1e9)) // int(1e9)))
    # FP-growth keeps sets with count >= ceil(minSupport * B); half a basket below the
    # threshold keeps that ceiling exactly at the threshold despite rounding.
    model = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n, minConfidence=1.0).fit(b)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))
    return sets, n


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``antecedent -> consequent`` from frequent sets, with confidence, support and lift.

    Every subset of a frequent set is frequent, so each rule's antecedent and consequent
    frequencies are found by equi-joins on the sorted item arrays. The sets are written
    once, since three joins read them.
    """
    itemsets = write_and_reread(itemsets, "itemsets")
    cands = itemsets.filter(F.size("items") >= 2).select(
        "items", "freq", F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_sort(F.array_remove("items", F.col("consequent"))))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_ante_freq"))
    single = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("_cons_freq")
    )
    rules = cands.join(ante, "antecedent").join(single, "consequent")
    confidence = F.col("freq") / F.col("_ante_freq")
    return rules.select(
        "antecedent",
        "consequent",
        confidence.alias("confidence"),
        (F.col("freq") / F.lit(float(n_baskets))).alias("support"),
        (confidence / (F.col("_cons_freq") / F.lit(float(n_baskets)))).alias("lift"),
    ).filter(F.col("confidence") >= min_confidence)


def customer_rfm(headers: DataFrame, as_of: str = RECENCY_AS_OF) -> DataFrame:
    rows = (
        headers.dropDuplicates()
        .withColumn("_t", retail_time())
        .filter(F.col("accountNumber").isNotNull() & F.col("_t").isNotNull())
    )
    return rows.groupBy("accountNumber").agg(
        F.max("_t").alias("last_purchase"),
        F.count_distinct("transactionId").alias("frequency"),
        F.sum("amount").alias("monetary"),
    ).select(
        "accountNumber", "last_purchase",
        whole_days_between(F.col("last_purchase"), as_of).alias("recency_days"),
        "frequency", "monetary",
    )


def shared_ip_account_groups(headers: DataFrame) -> DataFrame:
    """Accounts linked, directly or through others, by a shared client IP address."""
    links = headers.select(F.col("accountNumber").alias("node"), F.col("ipAddress").alias("hub"))
    labels = connected_components(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").filter(F.col("group_size") >= 2).select(
        F.col("node").alias("accountNumber"), F.col("component").alias("group_id"), "group_size"
    )


def orphan_items(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows naming no header or no known product, one row per row and reason."""
    tids = headers.select("transactionId").distinct().withColumn("_sale", F.lit(True))
    pids = products.select("productId").distinct().withColumn("_known", F.lit(True))
    checked = items.select("transactionId", "productId").join(tids, "transactionId", "left").join(pids, "productId", "left")
    reasons = F.array_compact(
        F.array(F.when(F.col("_sale").isNull(), F.lit("no_transaction")), F.when(F.col("_known").isNull(), F.lit("no_product")))
    )
    return checked.select("transactionId", "productId", F.explode(reasons).alias("reason"))


def store_distinct_customers(headers: DataFrame, lg_config_k: int = 12) -> DataFrame:
    return headers.groupBy("locationId").agg(distinct_estimate("accountNumber", lg_config_k).alias("approx_customers"))


def partition_sizes(history: DataFrame) -> DataFrame:
    """Rows and transactions per stored (accountType, shipToState) partition, and row share."""
    per = history.groupBy(
        empty_to_null(F.col("accountType")).alias("accountType"),
        empty_to_null(F.col("shipToState")).alias("shipToState"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("transactionId").alias("transactions"))
    # One row per partition remains, so the total is a small single-partition window.
    total = F.sum("rows").over(Window.partitionBy())
    return per.withColumn("share", F.col("rows") / total)


def daily_store_sales(headers: DataFrame) -> DataFrame:
    rows = headers.dropDuplicates().withColumn("_t", retail_time()).filter(F.col("_t").isNotNull())
    return rows.groupBy(
        "locationId", utc_day_of_timestamp("_t").alias("day"), norm_code("currency").alias("currency")
    ).agg(F.count_distinct("transactionId").alias("transactions"), F.sum("amount").alias("total_amount"))


def item_amounts(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each sold item with its share of the sale's amount, so that the shares add up to it.

    The amount is split by list price, or evenly where an item of the sale has no positive
    price. Repeated headers are copies; repeated items are further units. Each sale's prices
    are summed before they meet its items again, so no sale has to fit into one task.
    """
    sales = headers.filter(F.col("transactionId").isNotNull()).groupBy("transactionId").agg(F.min("amount").alias("_amount"))
    prices = products.filter(F.col("productId").isNotNull()).groupBy("productId").agg(F.max("price").alias("_price"))
    usable = (F.col("_price") > 0) & (F.col("_price") < float("inf"))  # NaN is above infinity
    priced = items.select("transactionId", "productId").join(prices, "productId", "left").withColumn(
        "_price", F.when(usable, F.col("_price"))
    )
    totals = priced.groupBy("transactionId").agg(
        F.sum("_price").alias("_total"), F.count(F.lit(1)).alias("_items"), F.count("_price").alias("_priced")
    )
    share = F.when(F.col("_priced") == F.col("_items"), F.col("_price") / F.col("_total")).otherwise(1 / F.col("_items"))
    return priced.join(totals.join(sales, "transactionId"), "transactionId").select(
        "transactionId", "productId", (F.col("_amount") * share).alias("item_amount")
    )


# --- jobs over an export folder ------------------------------------------------------------------

def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def retail_basket_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return basket_sizes(s.read("retail_transaction_history"), s.read("retail_transaction_items"))


def retail_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return product_revenue(s.read("retail_transaction_history"), s.read("retail_transaction_items"), s.read("retail_product"))


def retail_sales_by_category_state(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return sales_by_category_state(
        s.read("retail_transaction_history"), s.read("retail_transaction_items"), s.read("retail_product")
    )


def retail_top_products_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return top_products_per_state(s.read("retail_transaction_history"), s.read("retail_transaction_items"))


def retail_frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    sets, _ = frequent_itemsets(_src(spark, source_dir).read("retail_transaction_items"))
    return sets


def retail_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    sets, n = frequent_itemsets(_src(spark, source_dir).read("retail_transaction_items"))
    return association_rules(sets, n)


def retail_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rfm(_src(spark, source_dir).read("retail_transaction_history"))


def retail_shared_ip_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_ip_account_groups(_src(spark, source_dir).read("retail_transaction_history"))


def retail_orphan_items(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return orphan_items(s.read("retail_transaction_history"), s.read("retail_transaction_items"), s.read("retail_product"))


def retail_store_distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_distinct_customers(_src(spark, source_dir).read("retail_transaction_history"))


def retail_item_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return item_amounts(s.read("retail_transaction_history"), s.read("retail_transaction_items"), s.read("retail_product"))


def retail_partition_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return partition_sizes(retail_item_join(s.read("retail_transaction_history"), s.read("retail_transaction_items")))


def retail_daily_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_store_sales(_src(spark, source_dir).read("retail_transaction_history"))


def retail_product_upsert(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    """Merge the product catalog into a product dimension keyed by productId, ``runs`` times."""
    warehouse = Warehouse.fresh(spark, "retail_product_upsert")
    name = keyed_dimension(warehouse, "retail_product_dim", schemas.RETAIL_PRODUCT)
    for _ in range(runs):
        merge_into(warehouse, name, _src(spark, source_dir).read("retail_product"), ["productId"])
    return keyed_rows(warehouse, name)


# DuckDB statements stating what the retail jobs return, over tables named as the sources.
_STATE = r"nullif(upper(regexp_replace(shipToState, '^\s+|\s+$', '', 'g')), '')"
_RTS = """coalesce(try_strptime(transactionTimeStamp, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(transactionTimeStamp, '%Y-%m-%dT%H:%M:%S.%gZ'))"""
_SOLD = """SELECT i.transactionId, i.productId FROM retail_transaction_items i
           WHERE i.productId IS NOT NULL
             AND EXISTS (SELECT 1 FROM retail_transaction_history h WHERE h.transactionId = i.transactionId)"""
_HSTATE = f"SELECT transactionId, min({_STATE}) AS state FROM retail_transaction_history GROUP BY 1"

RETAIL_BASKET_SIZES_SQL = """
SELECT h.transactionId, coalesce(count(i.productId), 0) AS items, coalesce(count(DISTINCT i.productId), 0) AS distinct_products
FROM (SELECT DISTINCT transactionId FROM retail_transaction_history) h
LEFT JOIN retail_transaction_items i ON h.transactionId = i.transactionId
GROUP BY 1
"""

RETAIL_PRODUCT_REVENUE_SQL = f"""
SELECT s.productId, count(*) AS units, count(*) * any_value(p.price) AS revenue
FROM ({_SOLD}) s LEFT JOIN retail_product p ON s.productId = p.productId GROUP BY 1
"""

RETAIL_SALES_BY_CATEGORY_STATE_SQL = f"""
WITH j AS (SELECT p.productCategory, hs.state AS shipToState, p.price
           FROM retail_transaction_items i JOIN ({_HSTATE}) hs ON i.transactionId = hs.transactionId
           JOIN retail_product p ON i.productId = p.productId WHERE i.productId IS NOT NULL)
SELECT CASE WHEN grouping(productCategory) = 1 THEN 'total' WHEN grouping(shipToState) = 1 THEN 'category'
            ELSE 'category_state' END AS level, productCategory, shipToState, count(*) AS units, sum(price) AS revenue
FROM j GROUP BY ROLLUP (productCategory, shipToState)
"""

RETAIL_TOP_PRODUCTS_PER_STATE_SQL = f"""
SELECT shipToState, CAST(rank AS INTEGER) AS rank, productId, units FROM (
  SELECT shipToState, productId, units,
         row_number() OVER (PARTITION BY shipToState ORDER BY units DESC, productId) AS rank
  FROM (SELECT hs.state AS shipToState, i.productId, count(*) AS units
        FROM retail_transaction_items i JOIN ({_HSTATE}) hs ON i.transactionId = hs.transactionId
        WHERE i.productId IS NOT NULL AND hs.state IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

RETAIL_CUSTOMER_RFM_SQL = f"""
SELECT accountNumber, max(t) AS last_purchase,
       CAST(floor((epoch_ms(TIMESTAMP '2026-04-01 00:00:00') - epoch_ms(max(t))) / 86400000.0) AS INTEGER) AS recency_days,
       count(DISTINCT transactionId) AS frequency, sum(amount) AS monetary
FROM (SELECT *, {_RTS} AS t FROM (SELECT DISTINCT * FROM retail_transaction_history))
WHERE accountNumber IS NOT NULL AND t IS NOT NULL GROUP BY 1
"""

RETAIL_ORPHAN_ITEMS_SQL = """
SELECT transactionId, productId, 'no_transaction' AS reason FROM retail_transaction_items i
WHERE NOT EXISTS (SELECT 1 FROM retail_transaction_history h WHERE h.transactionId = i.transactionId)
UNION ALL
SELECT transactionId, productId, 'no_product' FROM retail_transaction_items i
WHERE NOT EXISTS (SELECT 1 FROM retail_product p WHERE p.productId = i.productId)
"""

RETAIL_PARTITION_SIZES_SQL = """
WITH j AS (SELECT nullif(h.accountType, '') AS accountType, nullif(h.shipToState, '') AS shipToState, h.transactionId
           FROM retail_transaction_history h JOIN retail_transaction_items i ON h.transactionId = i.transactionId)
SELECT accountType, shipToState, count(*) AS rows, count(DISTINCT transactionId) AS transactions,
       count(*) / sum(count(*)) OVER () AS share
FROM j GROUP BY 1, 2
"""

RETAIL_DAILY_STORE_SALES_SQL = rf"""
SELECT locationId, CAST(t AS DATE) AS day, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
       count(DISTINCT transactionId) AS transactions, sum(amount) AS total_amount
FROM (SELECT *, {_RTS} AS t FROM (SELECT DISTINCT * FROM retail_transaction_history))
WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""

RETAIL_PRODUCT_UPSERT_SQL = """
SELECT productId, productCategory, manufacturer, productName, price, productSubCategory FROM retail_product
"""

RETAIL_ITEM_AMOUNTS_SQL = """
WITH sale AS (SELECT DISTINCT transactionId, amount FROM retail_transaction_history),
     item AS (SELECT i.transactionId, i.productId, p.price, coalesce(p.price > 0 AND isfinite(p.price), false) AS priced
              FROM retail_transaction_items i LEFT JOIN retail_product p USING (productId)),
     total AS (SELECT transactionId, sum(price) AS price, count(*) AS items, bool_and(priced) AS priced FROM item GROUP BY 1)
SELECT item.transactionId, item.productId,
       sale.amount * CASE WHEN total.priced THEN item.price / total.price ELSE 1 / total.items END AS item_amount
FROM item JOIN total USING (transactionId) JOIN sale USING (transactionId)
"""
