"""Warehouse loads of the device, card and retail applications.

Each application reads whole operational tables, projects (and for retail joins) them,
and appends the rows to per-cluster warehouse tables named ``<base>_<cluster>``. Loads
append: running one twice writes every row twice. The cluster name and the application
are validated before anything is read or written.

Typical use::

    sources = SourceTables(spark, "/exports/today")
    warehouse = Warehouse(spark, "analytics", "hdfs://nn/warehouse/analytics")
    report = run_application(spark, "Retail", "east1", sources, warehouse)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import schemas
from stowage.schemas import _schema
from stowage.session import check_name, new_run_dir
from stowage.sinks.atomic import AtomicLoad
from stowage.sinks.warehouse import TableSpec, Warehouse, orc_export
from stowage.sources.scan import SourceTables

# Target tables. Bucketing is declared by the project but off unless a load asks for it.
DEVICE_STATUS_TARGET = TableSpec(
    "telecom_device_status_log",
    _schema(
        "serialNumber string, status string, state string, internalTemp int, "
        "signalStrength int, eventTimeStamp bigint"
    ),
)
DEVICE_DETAILS_TARGET = TableSpec("telecom_device_details", schemas.DEVICE_DETAILS)
CARD_TARGET = TableSpec("transaction_history", schemas.CARD_TRANSACTION_HISTORY, ("accounttype",))
RETAIL_HISTORY_TARGET = TableSpec(
    "retail_transaction_history",
    _schema(
        "transactionId string, locationId string, item string, accountNumber string, amount double, "
        "currency string, isCardPresent string, transactionTimeStamp string, accountType string, "
        "shipToState string"
    ),
    ("accountType", "shipToState"),
    # Lets readers skip blocks of rows that can't hold the account they look for.
    properties={"orc.bloom.filter.columns": "accountNumber"},
)
RETAIL_PRODUCTS_TARGET = TableSpec("retail_products", schemas.RETAIL_PRODUCT, ("productSubCategory",))
CUSTOMER_ACCOUNT_TARGET = TableSpec("customer_account", schemas.CUSTOMER_ACCOUNT)

# Bucket layout the project declares for its warehouse tables: 30 hash buckets.
DECLARED_BUCKETS = {
    "telecom_device_status_log": "serialNumber",
    "telecom_device_details": "serialNumber",
    "retail_transaction_history": "accountNumber",
    "retail_products": "manufacturer",
}
NUM_BUCKETS = 30

# The application names accepted by run_application, exactly as given (case-sensitive).
APPLICATIONS = ("DeviceManager", "CreditFraud", "Retail")

DEFAULT_CLUSTER = "c1"


# --- projections -----------------------------------------------------------------------

def device_status_projection(log: DataFrame) -> DataFrame:
    """Status log rows for the warehouse: ``timeStamp`` becomes ``eventTimeStamp``."""
    return log.select(
        "serialNumber", "status", "state", "internalTemp", "signalStrength",
        F.col("timeStamp").alias("eventTimeStamp"),
    )


def device_details_projection(details: DataFrame) -> DataFrame:
    return details.select("serialNumber", "deviceModel", "latitude", "longitude", "ipAddress", "port")


def card_transaction_projection(transactions: DataFrame) -> DataFrame:
    """The fourteen card columns, the partition column ``accounttype`` last."""
    return transactions.select(*schemas.CARD_TRANSACTION_HISTORY.fieldNames())


def retail_item_join(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Item-level sales history: every header paired with every item of equal transactionId.

    An inner equi-join: null ids never match, unmatched rows on either side drop, and
    repeated headers or items multiply. Items contribute only ``productId`` (as ``item``);
    every other column comes from the header, and ``ipAddress`` is left out. Both sides
    grow with the data, so no side is forced into a broadcast; Spark broadcasts only when
    its size estimate allows, and adaptive execution splits skewed join partitions.
    """
    h = headers.select(
        "transactionId", "locationId", "accountNumber", "amount", "currency", "isCardPresent",
        "transactionTimeStamp", "accountType", "shipToState",
    )
    i = items.select(F.col("transactionId").alias("_item_tid"), F.col("productId").alias("item"))
    joined = h.join(i, h["transactionId"] == i["_item_tid"], "inner")
    return joined.select(
        "transactionId", "locationId", "item", "accountNumber", "amount", "currency",
        "isCardPresent", "transactionTimeStamp", "accountType", "shipToState",
    )


def retail_product_projection(products: DataFrame) -> DataFrame:
    return products.select(*schemas.RETAIL_PRODUCT.fieldNames())


# --- applications --------------------------------------------------------------------------

def _specs(bucketed: bool) -> dict[str, TableSpec]:
    specs = {
        s.base: s
        for s in (
            DEVICE_STATUS_TARGET, DEVICE_DETAILS_TARGET, CARD_TARGET,
            RETAIL_HISTORY_TARGET, RETAIL_PRODUCTS_TARGET,
        )
    }
    if bucketed:
        specs = {
            base: (spec.with_buckets(DECLARED_BUCKETS[base], NUM_BUCKETS) if base in DECLARED_BUCKETS else spec)
            for base, spec in specs.items()
        }
    return specs


def _device_manager(sources: SourceTables, warehouse: Warehouse, cluster: str, specs) -> list[tuple[str, int]]:
    log = device_status_projection(sources.read("device_status_log"))
    details = device_details_projection(sources.read("device_details"))
    out = []
    for spec, df in ((specs["telecom_device_status_log"], log), (specs["telecom_device_details"], details)):
        name = warehouse.create(spec, cluster)
        out.append((name, warehouse.append(df, name)))
    return out


def _credit_fraud(sources: SourceTables, warehouse: Warehouse, cluster: str, specs) -> list[tuple[str, int]]:
    rows = card_transaction_projection(sources.read("card_transaction_history"))
    name = warehouse.create(specs["transaction_history"], cluster)
    return [(name, warehouse.append(rows, name))]


def _retail(sources: SourceTables, warehouse: Warehouse, cluster: str, specs) -> list[tuple[str, int]]:
    history = retail_item_join(sources.read("retail_transaction_history"), sources.read("retail_transaction_items"))
    products = retail_product_projection(sources.read("retail_product"))
    out = []
    for spec, df in ((specs["retail_transaction_history"], history), (specs["retail_products"], products)):
        name = warehouse.create(spec, cluster)
        out.append((name, warehouse.append(df, name)))
    return out


_RUNNERS: dict[str, Callable] = {
    "DeviceManager": _device_manager,
    "CreditFraud": _credit_fraud,
    "Retail": _retail,
}


def run_application(
    spark: SparkSession,
    application: str,
    cluster: str,
    sources: SourceTables,
    warehouse: Warehouse,
    bucketed: bool = False,
) -> DataFrame:
    """Run one application's load and report ``(application, target, rows_written)``.

    The application name must be exactly one of ``APPLICATIONS`` and the cluster a plain
    identifier; both are checked before any source is read, so a bad call writes nothing.
    Missing targets are created with the declared schemas (and, with ``bucketed``, the
    declared 30 buckets); existing ones are appended to.
    """
    if application not in _RUNNERS:
        raise ValueError(f"unknown application {application!r}; expected one of {APPLICATIONS}")
    check_name(cluster, "cluster name")
    written = _RUNNERS[application](sources, warehouse, cluster, _specs(bucketed))
    return spark.createDataFrame(
        [(application, target, rows) for target, rows in written],
        "application string, target string, rows_written bigint",
    )


def run_application_atomically(
    spark: SparkSession, application: str, cluster: str, sources: SourceTables, warehouse: Warehouse
) -> DataFrame:
    """``run_application`` whose rows appear in all targets at once, when the last one is written."""
    load = AtomicLoad(warehouse, f"{application}_{cluster}")
    report = run_application(spark, application, cluster, sources, load)
    load.commit()
    return report


def copy_customer_accounts(
    spark: SparkSession, cluster: str, sources: SourceTables, warehouse: Warehouse
) -> str:
    """Copy the customer account table whole into ``customer_account_<cluster>``.

    The target is created unpartitioned from the source schema if absent, then every row
    is appended. Opt-in: no application runs it.
    """
    check_name(cluster, "cluster name")
    accounts = sources.read_as_stored("customer_account")
    spec = TableSpec(CUSTOMER_ACCOUNT_TARGET.base, accounts.schema)
    name = warehouse.create(spec, cluster)
    warehouse.append(accounts, name)
    return name


# --- jobs over an export folder ---------------------------------------------------------------

def _union_targets(warehouse: Warehouse, names: list[str], columns: list[str]) -> DataFrame:
    frames = [warehouse.table(n).withColumn("target", F.lit(n)) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select("target", *columns)


def device_manager_load(spark: SparkSession, source_dir: str, cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """Run the device load into a fresh warehouse and return both targets, tagged by ``target``."""
    check_name(cluster, "cluster name")
    warehouse = Warehouse.fresh(spark, "device_manager_load")
    run_application(spark, "DeviceManager", cluster, SourceTables(spark, source_dir), warehouse)
    names = [DEVICE_STATUS_TARGET.name(cluster), DEVICE_DETAILS_TARGET.name(cluster)]
    cols = DEVICE_STATUS_TARGET.schema.fieldNames() + DEVICE_DETAILS_TARGET.schema.fieldNames()[1:]
    return _union_targets(warehouse, names, cols)


def credit_fraud_load(spark: SparkSession, source_dir: str, cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """Run the card load into a fresh warehouse and return the partitioned target's rows."""
    check_name(cluster, "cluster name")
    warehouse = Warehouse.fresh(spark, "credit_fraud_load")
    run_application(spark, "CreditFraud", cluster, SourceTables(spark, source_dir), warehouse)
    return warehouse.table(CARD_TARGET.name(cluster)).select(*CARD_TARGET.schema.fieldNames())


def retail_load(spark: SparkSession, source_dir: str, cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """Run the retail load into a fresh warehouse and return both targets, tagged by ``target``."""
    check_name(cluster, "cluster name")
    warehouse = Warehouse.fresh(spark, "retail_load")
    run_application(spark, "Retail", cluster, SourceTables(spark, source_dir), warehouse)
    names = [RETAIL_HISTORY_TARGET.name(cluster), RETAIL_PRODUCTS_TARGET.name(cluster)]
    cols = RETAIL_HISTORY_TARGET.schema.fieldNames() + RETAIL_PRODUCTS_TARGET.schema.fieldNames()
    return _union_targets(warehouse, names, cols)


def read_retail_history(warehouse: Warehouse, cluster: str, account_types: list[str], states: list[str]) -> DataFrame:
    """Rows of the loaded retail history for some account types and ship-to states.

    Both are partition columns, so only the folders of the chosen values are read. Values
    are compared exactly; null and empty ones are never chosen.
    """
    history = warehouse.table(RETAIL_HISTORY_TARGET.name(cluster))
    return history.filter(F.col("accountType").isin(account_types) & F.col("shipToState").isin(states))


def warehouse_partition_read(spark: SparkSession, source_dir: str, cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """Load the retail history, then read business and credit sales shipped to three large states."""
    warehouse = Warehouse.fresh(spark, "warehouse_partition_read")
    run_application(spark, "Retail", cluster, SourceTables(spark, source_dir), warehouse)
    return read_retail_history(warehouse, cluster, ["CREDIT", "BUSINESS"], ["CA", "NY", "TX"])


def read_account_sales(warehouse: Warehouse, cluster: str, account: str) -> DataFrame:
    """All sales lines of one account in the loaded retail history; the number is compared exactly.

    An account's lines may lie in any partition. The files have a Bloom filter of the account
    numbers for each block of rows, so of nearly all blocks without the account only the
    filter is read.
    """
    return warehouse.table(RETAIL_HISTORY_TARGET.name(cluster)).filter(F.col("accountNumber") == account)


def retail_account_lookup(
    spark: SparkSession, source_dir: str, account: str = "AC000000007", cluster: str = DEFAULT_CLUSTER
) -> DataFrame:
    """Load the retail application, then find all sales lines of one account."""
    warehouse = Warehouse.fresh(spark, "retail_account_lookup")
    run_application(spark, "Retail", cluster, SourceTables(spark, source_dir), warehouse)
    return read_account_sales(warehouse, cluster, account)


def read_all_clusters(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """The rows of every cluster's table of ``spec``, each with its ``cluster``.

    The tables are found in the warehouse by their names, so a new cluster's rows appear
    with its first load. Without such a table the result is empty.
    """
    prefix = f"{spec.base}_"
    names = sorted(t.name for t in warehouse.spark.catalog.listTables(warehouse.database) if t.name.startswith(prefix))
    out = warehouse.spark.createDataFrame([], spec.schema).select(F.lit("").alias("cluster"), "*")
    for name in names:
        out = out.unionByName(warehouse.table(name).select(F.lit(name[len(prefix) :]).alias("cluster"), "*"))
    return out


def customer_account_copy(spark: SparkSession, source_dir: str, cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """Copy customer accounts into a fresh warehouse and return the target's rows."""
    warehouse = Warehouse.fresh(spark, "customer_account_copy")
    name = copy_customer_accounts(spark, cluster, SourceTables(spark, source_dir), warehouse)
    return warehouse.table(name).select(*schemas.CUSTOMER_ACCOUNT.fieldNames())


def load_by_application(spark: SparkSession, source_dir: str, cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """Run each application once into one fresh warehouse and union the run reports."""
    check_name(cluster, "cluster name")
    warehouse = Warehouse.fresh(spark, "load_by_application")
    sources = SourceTables(spark, source_dir)
    reports = [run_application(spark, app, cluster, sources, warehouse) for app in APPLICATIONS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def bucketed_warehouse_tables(spark: SparkSession, source_dir: str, cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """Create the bucketed warehouse tables, fill them once, and report their layout.

    One row per table: partition columns (comma-separated, in order), bucket column,
    bucket count as the catalog records them, and the row count after the load.
    """
    check_name(cluster, "cluster name")
    warehouse = Warehouse.fresh(spark, "bucketed_warehouse_tables")
    sources = SourceTables(spark, source_dir)
    # The tables are new, so rows after the load are the rows each append counted while
    # writing; the run reports hold one small row per table.
    written: dict[str, int] = {}
    for app in ("DeviceManager", "Retail"):
        report = run_application(spark, app, cluster, sources, warehouse, bucketed=True)
        written.update({r["target"]: r["rows_written"] for r in report.collect()})
    rows = []
    for base in DECLARED_BUCKETS:
        name = f"{base}_{cluster}"
        layout = warehouse.layout(name)
        rows.append(
            (name, ",".join(layout["partition_cols"]), layout["bucket_col"], layout["num_buckets"], written[name])
        )
    return spark.createDataFrame(
        rows,
        "table_name string, partition_columns string, bucket_column string, num_buckets int, row_count bigint",
    )


def join_stored_buckets(log: DataFrame, details: DataFrame) -> DataFrame:
    """Each reading with its device's details, from tables bucketed alike by ``serialNumber``.

    Equal serial numbers lie in buckets of the same number, so each task joins one bucket of
    either table and no row is sent to another. The details of a bucket are held in memory
    and the log streams past them, so neither side is sorted. Readings of unknown devices and
    devices without readings drop.
    """
    return log.join(details.hint("shuffle_hash"), "serialNumber")


def bucketed_status_details_join(spark: SparkSession, source_dir: str, cluster: str = DEFAULT_CLUSTER) -> DataFrame:
    """Load the device tables in their declared buckets and join them bucket by bucket."""
    warehouse = Warehouse.fresh(spark, "bucketed_status_details_join")
    run_application(spark, "DeviceManager", cluster, SourceTables(spark, source_dir), warehouse, bucketed=True)
    return join_stored_buckets(
        warehouse.table(DEVICE_STATUS_TARGET.name(cluster)), warehouse.table(DEVICE_DETAILS_TARGET.name(cluster))
    )


def retail_item_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-level retail history read from an export folder (see ``retail_item_join``)."""
    sources = SourceTables(spark, source_dir)
    return retail_item_join(sources.read("retail_transaction_history"), sources.read("retail_transaction_items"))


def retail_history_orc_export(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Export the item-level history as ORC under accountType/shipToState folders and read it back.

    ``path`` must not exist; by default a new folder under the scratch root is used.
    """
    target = path or new_run_dir(spark, "retail_history_orc_export") + "/retail_transaction_history"
    orc_export(retail_item_join_job(spark, source_dir), target, ("accountType", "shipToState"))
    return spark.read.schema(RETAIL_HISTORY_TARGET.schema).orc(target)


# DuckDB statements stating what the load jobs return, over tables named as the sources.
_DEVICE_NULLS = "NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR"
DEVICE_MANAGER_LOAD_SQL = f"""
SELECT 'telecom_device_status_log_c1' AS target, serialNumber, status, state, internalTemp, signalStrength,
       timeStamp AS eventTimeStamp, {_DEVICE_NULLS}
FROM device_status_log
UNION ALL
SELECT 'telecom_device_details_c1', serialNumber, NULL::VARCHAR, NULL::VARCHAR, NULL::INTEGER, NULL::INTEGER,
       NULL::BIGINT, deviceModel, latitude, longitude, ipAddress, port
FROM device_details
"""

CREDIT_FRAUD_LOAD_SQL = """
SELECT accountnumber, frauduent, merchantid, merchanttype, amount, currency, iscardpresent, latitude, longitude,
       transactionid, transactiontimestamp, distancefromhome, distancefromprev, nullif(accounttype, '') AS accounttype
FROM card_transaction_history
"""

RETAIL_ITEM_JOIN_SQL = """
SELECT h.transactionId, h.locationId, i.productId AS item, h.accountNumber, h.amount, h.currency, h.isCardPresent,
       h.transactionTimeStamp, h.accountType, h.shipToState
FROM retail_transaction_history h JOIN retail_transaction_items i ON h.transactionId = i.transactionId
"""

RETAIL_HISTORY_ORC_EXPORT_SQL = f"""
SELECT transactionId, locationId, item, accountNumber, amount, currency, isCardPresent, transactionTimeStamp,
       nullif(accountType, '') AS accountType, nullif(shipToState, '') AS shipToState
FROM ({RETAIL_ITEM_JOIN_SQL})
"""

RETAIL_LOAD_SQL = f"""
SELECT 'retail_transaction_history_c1' AS target, *, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR,
       NULL::DOUBLE, NULL::VARCHAR
FROM ({RETAIL_HISTORY_ORC_EXPORT_SQL})
UNION ALL
SELECT 'retail_products_c1', NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::DOUBLE, NULL::VARCHAR,
       NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, productId, productCategory, manufacturer,
       productName, price, nullif(productSubCategory, '')
FROM retail_product
"""

CUSTOMER_ACCOUNT_COPY_SQL = """
SELECT accountnumber, accounttype, holdername, homestate, homelatitude, homelongitude, creditlimit, opendate
FROM customer_account
"""

LOAD_BY_APPLICATION_SQL = f"""
SELECT 'DeviceManager' AS application, 'telecom_device_status_log_c1' AS target, count(*) AS rows_written FROM device_status_log
UNION ALL SELECT 'DeviceManager', 'telecom_device_details_c1', count(*) FROM device_details
UNION ALL SELECT 'CreditFraud', 'transaction_history_c1', count(*) FROM card_transaction_history
UNION ALL SELECT 'Retail', 'retail_transaction_history_c1', count(*) FROM ({RETAIL_ITEM_JOIN_SQL})
UNION ALL SELECT 'Retail', 'retail_products_c1', count(*) FROM retail_product
"""

BUCKETED_WAREHOUSE_TABLES_SQL = f"""
SELECT 'telecom_device_status_log_c1' AS table_name, '' AS partition_columns, 'serialNumber' AS bucket_column,
       30 AS num_buckets, count(*) AS row_count FROM device_status_log
UNION ALL SELECT 'telecom_device_details_c1', '', 'serialNumber', 30, count(*) FROM device_details
UNION ALL SELECT 'retail_transaction_history_c1', 'accountType,shipToState', 'accountNumber', 30, count(*)
          FROM ({RETAIL_ITEM_JOIN_SQL})
UNION ALL SELECT 'retail_products_c1', 'productSubCategory', 'manufacturer', 30, count(*) FROM retail_product
"""

SOURCE_SCAN_SQL = """
SELECT accountnumber, frauduent, merchantid, merchanttype, amount, currency, iscardpresent, latitude, longitude,
       transactionid, transactiontimestamp, distancefromhome, distancefromprev, accounttype
FROM card_transaction_history
"""

WAREHOUSE_PARTITION_READ_SQL = f"""
SELECT * FROM ({RETAIL_ITEM_JOIN_SQL})
WHERE accountType IN ('CREDIT', 'BUSINESS') AND shipToState IN ('CA', 'NY', 'TX')
"""

RETAIL_ACCOUNT_LOOKUP_SQL = """
SELECT transactionId, locationId, productId AS item, accountNumber, amount, currency, isCardPresent, transactionTimeStamp,
       nullif(accountType, '') AS accountType, nullif(shipToState, '') AS shipToState
FROM retail_transaction_history JOIN retail_transaction_items USING (transactionId)
WHERE accountNumber = 'AC000000007'
"""

BUCKETED_STATUS_DETAILS_JOIN_SQL = """
SELECT l.serialNumber, status, state, internalTemp, signalStrength, timeStamp AS eventTimeStamp,
       deviceModel, latitude, longitude, ipAddress, port
FROM device_status_log l JOIN device_details d ON l.serialNumber = d.serialNumber
"""
