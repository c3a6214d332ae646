"""Card transaction analytics: validation, fraud summaries, spend, velocity and travel checks.

Card rows arrive with replays (exact copies), corrections (a transaction id repeated with
other contents), three timestamp forms, refunds, and missing labels and coordinates. One
account may hold a large share of all rows, so per-account ordered work uses
slice-partitioned windows and aggregations are partial before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from stowage import schemas
from stowage.functions.columns import (
    distinct_estimate,
    haversine_km,
    norm_code,
    norm_label,
    parse_decimal,
    parse_utc_timestamp,
    utc_day_of_timestamp,
    valid_latitude,
    valid_longitude,
)
from stowage.operators.sequence import HOUR_MS, trailing_count, with_previous
from stowage.session import new_run_dir
from stowage.sinks.merge import keyed_dimension, keyed_rows, merge_into
from stowage.sinks.warehouse import Warehouse
from stowage.sources.scan import SourceTables

CARD_COLUMNS = tuple(schemas.CARD_TRANSACTION_HISTORY.fieldNames())
# Fraud labels accepted as given, exactly.
LABELS = ("true", "false")
# Speed above which two consecutive transactions of an account are flagged, km/h.
MAX_TRAVEL_KMH = 900.0
# Reasons a card row is quarantined, in the order they are checked.
REASONS = ("bad_timestamp", "missing_amount", "bad_coordinates", "bad_label")


def distinct_rows(card: DataFrame) -> DataFrame:
    return card.select(*CARD_COLUMNS).dropDuplicates()


def event_time() -> F.Column:
    return parse_utc_timestamp(F.col("transactiontimestamp"))


def coordinates_ok() -> F.Column:
    lat = parse_decimal("latitude")
    lon = parse_decimal("longitude")
    return valid_latitude(lat) & valid_longitude(lon)


def with_checks(card: DataFrame) -> DataFrame:
    """Add ``_reasons``: every check the row fails (empty when it passes all)."""
    reasons = F.array_compact(
        F.array(
            F.when(event_time().isNull(), F.lit("bad_timestamp")),
            F.when(F.col("amount").isNull(), F.lit("missing_amount")),
            F.when(~coordinates_ok(), F.lit("bad_coordinates")),
            F.when(~F.col("frauduent").isin(*LABELS) | F.col("frauduent").isNull(), F.lit("bad_label")),
        )
    )
    return card.withColumn("_reasons", reasons)


def clean_rows(card: DataFrame) -> DataFrame:
    return with_checks(card).filter(F.size("_reasons") == 0).drop("_reasons")


def quarantine_rows(card: DataFrame) -> DataFrame:
    """One row per source row and failed check: transactionid, accountnumber, reason, raw timestamp."""
    return with_checks(card).select(
        "transactionid", "accountnumber", F.explode("_reasons").alias("reason"), "transactiontimestamp"
    )


def fraud_rate_by_merchant_type(card: DataFrame) -> DataFrame:
    labelled = F.col("frauduent").isin(*LABELS)
    return (
        distinct_rows(card)
        .groupBy(norm_label("merchanttype").alias("merchanttype"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.when(labelled, 1)).alias("labelled"),
            F.count(F.when(F.col("frauduent") == "true", 1)).alias("frauds"),
        )
        .withColumn("fraud_rate", F.when(F.col("labelled") > 0, F.col("frauds") / F.col("labelled")))
    )


def fraud_cube(card: DataFrame) -> DataFrame:
    """Counts over all grouping sets of (accounttype, iscardpresent); grouping_id = 2a + b."""
    cubed = distinct_rows(card).cube("accounttype", "iscardpresent").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("frauduent") == "true", 1)).alias("frauds"),
        F.sum("amount").alias("amount_sum"),
    )
    return cubed.select("grouping_id", "accounttype", "iscardpresent", "transactions", "frauds", "amount_sum")


def account_daily_spend(card: DataFrame) -> DataFrame:
    rows = distinct_rows(card).withColumn("_t", event_time()).filter(F.col("_t").isNotNull())
    return rows.groupBy(
        "accountnumber", utc_day_of_timestamp("_t").alias("day"), norm_code("currency").alias("currency")
    ).agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))


def velocity(card: DataFrame, span_ms: int = HOUR_MS) -> DataFrame:
    """Per transaction, the account's transactions in the trailing hour, itself included."""
    rows = distinct_rows(card).withColumn("event_time", event_time()).filter(F.col("event_time").isNotNull())
    rows = rows.select("transactionid", "accountnumber", "event_time", F.unix_millis("event_time").alias("_ms"))
    counted = trailing_count(rows, ["accountnumber"], "_ms", span_ms, "txns_last_hour")
    return counted.select("transactionid", "accountnumber", "event_time", "txns_last_hour")


def impossible_travel(card: DataFrame, max_kmh: float = MAX_TRAVEL_KMH) -> DataFrame:
    """Consecutive transactions of an account that would need travel faster than ``max_kmh``.

    Rows are ordered by event time, transaction id and amount (remaining columns break any
    further tie); a pair at the same instant is skipped.
    """
    rows = (
        distinct_rows(card)
        .withColumn("_ms", F.unix_millis(event_time()))
        .filter(F.col("_ms").isNotNull() & coordinates_ok())
        .withColumn("_lat", parse_decimal("latitude"))
        .withColumn("_lon", parse_decimal("longitude"))
    )
    order = ["_ms", "transactionid", "amount"] + [c for c in CARD_COLUMNS if c not in ("transactionid", "amount")]
    prev = with_previous(
        rows, ["accountnumber"], order, ["transactionid", "_lat", "_lon", "_ms"], F.floor(F.col("_ms") / HOUR_MS)
    )
    pairs = prev.filter(F.col("_has_prev") & (F.col("prev__ms") < F.col("_ms")))
    dist = haversine_km(F.col("prev__lat"), F.col("prev__lon"), F.col("_lat"), F.col("_lon"))
    hours = (F.col("_ms") - F.col("prev__ms")) / F.lit(float(HOUR_MS))
    out = pairs.select(
        "accountnumber",
        F.col("prev_transactionid").alias("prev_transactionid"),
        "transactionid",
        dist.alias("distance_km"),
        hours.alias("hours"),
    ).withColumn("speed_kmh", F.col("distance_km") / F.col("hours"))
    return out.filter(F.col("speed_kmh") > max_kmh)


def complete_distances(card: DataFrame, accounts: DataFrame) -> DataFrame:
    """``card`` with its missing distances filled in, one row for each row; given distances stay.

    ``distancefromhome`` is measured from the account holder's home, ``distancefromprev``
    from the account's latest strictly earlier instant with a valid time and position (the
    nearest of its positions, if it has several). A distance stays null where one of its
    ends is missing. Rows are reduced to the positions of each account and instant before
    they are put in order, so repeated rows cost nothing there.
    """
    lat, lon = parse_decimal("latitude"), parse_decimal("longitude")
    rows = card.select(*CARD_COLUMNS).withColumns(
        {"_lat": F.when(coordinates_ok(), lat), "_lon": F.when(coordinates_ok(), lon)}
    ).withColumn("_ms", F.when(F.col("_lat").isNotNull(), F.unix_millis(event_time())))
    places = (
        rows.filter(F.col("_ms").isNotNull())
        .groupBy("accountnumber", "_ms")
        .agg(F.array_sort(F.collect_set(F.struct("_lat", "_lon"))).alias("_places"))
    )
    before = with_previous(places, ["accountnumber"], ["_ms"], ["_places"], F.floor(F.col("_ms") / HOUR_MS)).select(
        "accountnumber", "_ms", F.col("prev__places").alias("_before")
    )
    home_lat, home_lon = parse_decimal("homelatitude"), parse_decimal("homelongitude")
    homes = (
        accounts.filter(valid_latitude(home_lat) & valid_longitude(home_lon))
        .groupBy("accountnumber")
        .agg(F.min(F.struct(home_lat.alias("lat"), home_lon.alias("lon"))).alias("_home"))
    )
    from_home = haversine_km(F.col("_home.lat"), F.col("_home.lon"), F.col("_lat"), F.col("_lon"))
    from_home = F.when(F.col("_home").isNotNull() & F.col("_lat").isNotNull(), from_home)
    from_previous = F.array_min(
        F.transform("_before", lambda p: haversine_km(p["_lat"], p["_lon"], F.col("_lat"), F.col("_lon")))
    )
    return (
        rows.join(before, ["accountnumber", "_ms"], "left")
        .join(homes, "accountnumber", "left")
        .withColumns(
            {
                "distancefromhome": F.coalesce("distancefromhome", from_home),
                "distancefromprev": F.coalesce("distancefromprev", from_previous),
            }
        )
        .select(*CARD_COLUMNS)
    )


def amount_quantiles(card: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = distinct_rows(card).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(norm_label("merchanttype").alias("merchanttype")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("merchanttype", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def merchant_reach(card: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct accounts per merchant, from mergeable HLL sketches."""
    return card.groupBy("merchantid").agg(distinct_estimate("accountnumber", lg_config_k).alias("approx_accounts"))


def account_enrichment(card: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each transaction with its holder's attributes; transactions of unknown accounts kept."""
    acc = accounts.select(
        "accountnumber", F.col("accounttype").alias("holder_accounttype"), "homestate", "creditlimit"
    )
    return card.select("transactionid", "accountnumber", "amount", "accounttype").join(
        acc, "accountnumber", "left"
    ).select("transactionid", "accountnumber", "amount", "accounttype", "holder_accounttype", "homestate", "creditlimit")


def top_merchants_per_type(card: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` merchants with the highest volume in each merchant type.

    The row-number filter is planned with a partial per-group limit before the shuffle,
    so each task sends at most ``k`` rows per type.
    """
    rows = distinct_rows(card).filter(F.col("amount").isNotNull() & F.col("merchanttype").isNotNull())
    totals = rows.groupBy(norm_label("merchanttype").alias("merchanttype"), "merchantid").agg(
        F.sum("amount").alias("total_amount")
    )
    w = Window.partitionBy("merchanttype").orderBy(F.desc("total_amount"), F.asc("merchantid"))
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "merchanttype", "rank", "merchantid", "total_amount"
    )


def corrections(card: DataFrame) -> DataFrame:
    """Transaction ids that occur with two or more different rows."""
    versions = card.select(*CARD_COLUMNS).groupBy(*CARD_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("transactionid")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_copies").alias("copies"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(F.col("versions") >= 2)
    )


def compromise_points(card: DataFrame) -> DataFrame:
    """How often the accounts seen at each merchant suffer fraud afterwards, against an average merchant.

    Stolen card data shows as fraud elsewhere, later. Of a merchant's ``accounts`` (those with
    a genuine transaction there), ``victims`` had their first fraud, at any merchant, after
    their first genuine visit. ``lift`` compares the share of victims with that over all
    merchants; it is null when there are none. Replays change nothing, since only first
    times count, and a busy account is reduced to one row for each merchant before the join.
    """
    rows = card.select("merchantid", "accountnumber", "frauduent", event_time().alias("_t")).filter(
        F.col("_t").isNotNull() & F.col("frauduent").isin(*LABELS)
    )
    is_fraud = F.col("frauduent") == "true"
    first_fraud = rows.filter(is_fraud).groupBy("accountnumber").agg(F.min("_t").alias("_fraud"))
    visits = rows.filter(~is_fraud).groupBy("merchantid", "accountnumber").agg(F.min("_t").alias("_visit"))
    merchants = visits.join(first_fraud, "accountnumber", "left").groupBy("merchantid").agg(
        F.count("accountnumber").alias("accounts"),
        F.count(F.when(F.col("_fraud") > F.col("_visit"), 1)).alias("victims"),
    )
    average = merchants.agg(F.try_divide(F.sum("victims"), F.sum("accounts"))).scalar()
    share = F.try_divide("victims", "accounts")
    return merchants.select("merchantid", "accounts", "victims", share.alias("victim_share"), F.try_divide(share, average).alias("lift"))


# --- jobs over an export folder ---------------------------------------------------------------

def _card(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceTables(spark, source_dir).read("card_transaction_history")


def card_transaction_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split card rows into a clean table and a quarantine table; return the quarantine rows.

    Both are written as Parquet under ``output_dir`` (``clean`` and ``quarantine``); every
    source row lands in exactly one of them.
    """
    target = output_dir or new_run_dir(spark, "card_transaction_quarantine")
    card = _card(spark, source_dir)
    clean_rows(card).write.mode("errorifexists").parquet(f"{target}/clean")
    quarantine_rows(card).write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def card_fraud_rate_by_merchant_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud_rate_by_merchant_type(_card(spark, source_dir))


def card_fraud_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud_cube(_card(spark, source_dir))


def card_account_daily_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_daily_spend(_card(spark, source_dir))


def card_velocity_one_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return velocity(_card(spark, source_dir))


def card_impossible_travel(spark: SparkSession, source_dir: str) -> DataFrame:
    return impossible_travel(_card(spark, source_dir))


def card_distance_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return complete_distances(src.read("card_transaction_history"), src.read("customer_account"))


def card_amount_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_quantiles(_card(spark, source_dir))


def card_merchant_reach_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return merchant_reach(_card(spark, source_dir))


def card_account_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return account_enrichment(src.read("card_transaction_history"), src.read("customer_account"))


def card_top_merchants_per_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_merchants_per_type(_card(spark, source_dir))


def card_compromise_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return compromise_points(_card(spark, source_dir))


def card_corrections_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return corrections(_card(spark, source_dir))


def card_transaction_upsert(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    """Merge the card transactions into a table keyed by transactionid, ``runs`` times.

    Returns the table after the last merge: one row per transaction id, and a rerun of
    the same input changes nothing.
    """
    warehouse = Warehouse.fresh(spark, "card_transaction_upsert")
    order = ["transactionid"] + [c for c in CARD_COLUMNS if c != "transactionid"]
    schema = schemas.CARD_TRANSACTION_HISTORY
    keyed = StructType([schema[c] for c in order])
    name = keyed_dimension(warehouse, "card_transactions_by_id", keyed)
    for _ in range(runs):
        merge_into(warehouse, name, _card(spark, source_dir), ["transactionid"])
    return keyed_rows(warehouse, name)


# DuckDB statements stating what the card jobs return, over tables named as the sources.
_COLS = ", ".join(CARD_COLUMNS)
_DISTINCT = f"SELECT DISTINCT {_COLS} FROM card_transaction_history"
_TS = """coalesce(try_strptime(transactiontimestamp, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(transactiontimestamp, '%Y-%m-%dT%H:%M:%S.%gZ'),
                  try_strptime(transactiontimestamp, '%m/%d/%Y %H:%M'))"""
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_COORDS_OK = f"""(regexp_full_match(latitude, {_DEC}) AND regexp_full_match(longitude, {_DEC})
                 AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180)"""
_LABEL = r"lower(regexp_replace(merchanttype, '^\s+|\s+$', '', 'g'))"

CARD_TRANSACTION_QUARANTINE_SQL = f"""
WITH c AS (SELECT *, {_TS} AS t, coalesce({_COORDS_OK}, false) AS coords_ok FROM card_transaction_history)
SELECT transactionid, accountnumber, 'bad_timestamp' AS reason, transactiontimestamp FROM c WHERE t IS NULL
UNION ALL SELECT transactionid, accountnumber, 'missing_amount', transactiontimestamp FROM c WHERE amount IS NULL
UNION ALL SELECT transactionid, accountnumber, 'bad_coordinates', transactiontimestamp FROM c WHERE NOT coords_ok
UNION ALL SELECT transactionid, accountnumber, 'bad_label', transactiontimestamp FROM c
          WHERE frauduent IS NULL OR frauduent NOT IN ('true', 'false')
"""

CARD_FRAUD_RATE_BY_MERCHANT_TYPE_SQL = f"""
SELECT {_LABEL} AS merchanttype, count(*) AS transactions,
       count(*) FILTER (WHERE frauduent IN ('true', 'false')) AS labelled,
       count(*) FILTER (WHERE frauduent = 'true') AS frauds,
       CASE WHEN count(*) FILTER (WHERE frauduent IN ('true', 'false')) > 0
            THEN count(*) FILTER (WHERE frauduent = 'true') / count(*) FILTER (WHERE frauduent IN ('true', 'false')) END
         AS fraud_rate
FROM ({_DISTINCT}) GROUP BY 1
"""

CARD_FRAUD_CUBE_SQL = f"""
SELECT CAST(grouping(accounttype, iscardpresent) AS INTEGER) AS grouping_id, accounttype, iscardpresent,
       count(*) AS transactions, count(*) FILTER (WHERE frauduent = 'true') AS frauds, sum(amount) AS amount_sum
FROM ({_DISTINCT}) GROUP BY CUBE (accounttype, iscardpresent)
"""

CARD_ACCOUNT_DAILY_SPEND_SQL = rf"""
SELECT accountnumber, CAST({_TS} AS DATE) AS day, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
       count(*) AS transactions, sum(amount) AS total_amount
FROM ({_DISTINCT}) WHERE {_TS} IS NOT NULL GROUP BY 1, 2, 3
"""

CARD_VELOCITY_ONE_HOUR_SQL = f"""
WITH r AS (SELECT transactionid, accountnumber, {_TS} AS event_time FROM ({_DISTINCT}) WHERE {_TS} IS NOT NULL)
SELECT transactionid, accountnumber, event_time,
       count(*) OVER (PARTITION BY accountnumber ORDER BY event_time
                      RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS txns_last_hour
FROM r
"""

CARD_IMPOSSIBLE_TRAVEL_SQL = f"""
WITH r AS (SELECT *, epoch_us({_TS}) // 1000 AS ms, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
           FROM ({_DISTINCT}) WHERE {_TS} IS NOT NULL AND {_COORDS_OK}),
     p AS (SELECT accountnumber, transactionid, ms, lat, lon,
                  lag(transactionid) OVER w AS prev_tid, lag(ms) OVER w AS prev_ms,
                  lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
           FROM r WINDOW w AS (PARTITION BY accountnumber ORDER BY ms, transactionid NULLS FIRST, amount NULLS FIRST,
                  frauduent NULLS FIRST, merchantid NULLS FIRST, merchanttype NULLS FIRST, currency NULLS FIRST,
                  iscardpresent NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
                  transactiontimestamp NULLS FIRST, distancefromhome NULLS FIRST, distancefromprev NULLS FIRST,
                  accounttype NULLS FIRST)),
     d AS (SELECT accountnumber, prev_tid AS prev_transactionid, transactionid,
                  2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(lat) - radians(prev_lat)) / 2), 2)
                    + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2))))
                    AS distance_km,
                  (ms - prev_ms) / 3600000.0 AS hours
           FROM p WHERE prev_ms IS NOT NULL AND prev_ms < ms)
SELECT *, distance_km / hours AS speed_kmh FROM d WHERE distance_km / hours > 900
"""

CARD_DISTANCE_COMPLETION_SQL = f"""
WITH r AS (SELECT *, CASE WHEN {_COORDS_OK} THEN epoch_us({_TS}) // 1000 END AS ms,
                  CASE WHEN {_COORDS_OK} THEN CAST(latitude AS DOUBLE) END AS lat,
                  CASE WHEN {_COORDS_OK} THEN CAST(longitude AS DOUBLE) END AS lon
           FROM card_transaction_history),
     places AS (SELECT DISTINCT accountnumber, ms, lat, lon FROM r WHERE ms IS NOT NULL),
     instants AS (SELECT accountnumber, ms, lag(ms) OVER (PARTITION BY accountnumber ORDER BY ms) AS earlier
                  FROM (SELECT DISTINCT accountnumber, ms FROM places)),
     near AS (SELECT c.accountnumber, c.ms, c.lat, c.lon,
                     min(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(c.lat) - radians(p.lat)) / 2), 2)
                       + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(p.lon)) / 2), 2)))))
                       AS km
              FROM places c JOIN instants i ON c.accountnumber = i.accountnumber AND c.ms = i.ms
              JOIN places p ON p.accountnumber = i.accountnumber AND p.ms = i.earlier GROUP BY ALL),
     homes AS (SELECT accountnumber, min((TRY_CAST(homelatitude AS DOUBLE), TRY_CAST(homelongitude AS DOUBLE))) AS h
               FROM customer_account
               WHERE regexp_full_match(homelatitude, {_DEC}) AND regexp_full_match(homelongitude, {_DEC})
                 AND TRY_CAST(homelatitude AS DOUBLE) BETWEEN -90 AND 90
                 AND TRY_CAST(homelongitude AS DOUBLE) BETWEEN -180 AND 180
               GROUP BY 1)
SELECT r.accountnumber, frauduent, merchantid, merchanttype, amount, currency, iscardpresent, latitude, longitude,
       transactionid, transactiontimestamp,
       coalesce(distancefromhome, CASE WHEN r.lat IS NOT NULL AND h IS NOT NULL THEN
                2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(r.lat) - radians(h[1])) / 2), 2)
                  + cos(radians(h[1])) * cos(radians(r.lat)) * pow(sin((radians(r.lon) - radians(h[2])) / 2), 2)))) END),
       coalesce(distancefromprev, near.km), accounttype
FROM r LEFT JOIN near ON near.accountnumber = r.accountnumber AND near.ms = r.ms AND near.lat = r.lat AND near.lon = r.lon
LEFT JOIN homes ON homes.accountnumber = r.accountnumber
"""

CARD_ACCOUNT_ENRICHMENT_SQL = """
SELECT t.transactionid, t.accountnumber, t.amount, t.accounttype, a.accounttype AS holder_accounttype,
       a.homestate, a.creditlimit
FROM card_transaction_history t LEFT JOIN customer_account a ON t.accountnumber = a.accountnumber
"""

CARD_TOP_MERCHANTS_PER_TYPE_SQL = f"""
SELECT merchanttype, CAST(rank AS INTEGER) AS rank, merchantid, total_amount FROM (
  SELECT merchanttype, merchantid, total_amount,
         row_number() OVER (PARTITION BY merchanttype ORDER BY total_amount DESC, merchantid) AS rank
  FROM (SELECT {_LABEL} AS merchanttype, merchantid, sum(amount) AS total_amount
        FROM ({_DISTINCT}) WHERE amount IS NOT NULL AND merchanttype IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""

CARD_CORRECTIONS_REPORT_SQL = f"""
SELECT transactionid, count(*) AS versions, sum(copies) AS copies, min(amount) AS min_amount, max(amount) AS max_amount
FROM (SELECT {_COLS}, count(*) AS copies FROM card_transaction_history GROUP BY ALL)
GROUP BY transactionid HAVING count(*) >= 2
"""

CARD_COMPROMISE_POINTS_SQL = f"""
WITH c AS (SELECT *, {_TS} AS t FROM card_transaction_history),
     fraud AS (SELECT accountnumber, min(t) AS t FROM c WHERE t IS NOT NULL AND frauduent = 'true' GROUP BY 1),
     visit AS (SELECT merchantid, accountnumber, min(t) AS t FROM c WHERE t IS NOT NULL AND frauduent = 'false' GROUP BY 1, 2),
     m AS (SELECT merchantid, count(*) AS accounts, count(*) FILTER (fraud.t > visit.t) AS victims
           FROM visit LEFT JOIN fraud USING (accountnumber) GROUP BY 1)
SELECT merchantid, accounts, victims, victims / accounts AS victim_share,
       (victims / accounts) / nullif((SELECT sum(victims) / sum(accounts) FROM m), 0) AS lift
FROM m
"""
