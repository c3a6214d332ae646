"""Declared schemas of the operational sources.

Every source is read with its declared column list: names resolve regardless of letter
case, extra source columns are dropped, and a declared column that the source lacks is
an error. Types are the declared ones; all columns are nullable.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    kinds = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "timestamp": TimestampType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


DEVICE_STATUS_LOG = _schema(
    "serialNumber string, status string, state string, internalTemp int, "
    "signalStrength int, timeStamp bigint"
)
DEVICE_DETAILS = _schema(
    "serialNumber string, deviceModel string, latitude string, longitude string, "
    "ipAddress string, port string"
)
CUSTOMER_ACCOUNT = _schema(
    "accountnumber string, accounttype string, holdername string, homestate string, "
    "homelatitude string, homelongitude string, creditlimit double, opendate string"
)
CARD_TRANSACTION_HISTORY = _schema(
    "accountnumber string, frauduent string, merchantid string, merchanttype string, "
    "amount double, currency string, iscardpresent string, latitude string, longitude string, "
    "transactionid string, transactiontimestamp string, distancefromhome double, "
    "distancefromprev double, accounttype string"
)
RETAIL_TRANSACTION_HISTORY = _schema(
    "transactionId string, locationId string, accountNumber string, amount double, "
    "currency string, isCardPresent string, ipAddress string, transactionTimeStamp string, "
    "accountType string, shipToState string"
)
RETAIL_TRANSACTION_ITEMS = _schema("transactionId string, productId string")
RETAIL_PRODUCT = _schema(
    "productId string, productCategory string, manufacturer string, productName string, "
    "price double, productSubCategory string"
)
METASTORE_TABLES = _schema(
    "tbl_id bigint, db_name string, tbl_name string, tbl_type string, location string, owner string"
)
STORAGE_LISTING = _schema(
    "path string, owner string, owner_group string, permission string, modified timestamp"
)
CATALOG_ENTITIES = _schema("guid string, type_name string, qualified_name string, comment string")
DICTIONARY_LINES = _schema("ordinal bigint, line string")

SOURCES: dict[str, StructType] = {
    "device_status_log": DEVICE_STATUS_LOG,
    "device_details": DEVICE_DETAILS,
    "customer_account": CUSTOMER_ACCOUNT,
    "card_transaction_history": CARD_TRANSACTION_HISTORY,
    "retail_transaction_history": RETAIL_TRANSACTION_HISTORY,
    "retail_transaction_items": RETAIL_TRANSACTION_ITEMS,
    "retail_product": RETAIL_PRODUCT,
    "metastore_tables": METASTORE_TABLES,
    "storage_listing": STORAGE_LISTING,
    "catalog_entities": CATALOG_ENTITIES,
    "dictionary_lines": DICTIONARY_LINES,
}
