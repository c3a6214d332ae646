"""Card transactions stored by place, so that reading an area opens few files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage import schemas
from stowage.functions.columns import parse_decimal
from stowage.plans.card import _COORDS_OK, coordinates_ok
from stowage.sinks.files import FILE
from stowage.sinks.warehouse import TableSpec, Warehouse
from stowage.sources.scan import SourceTables

BY_PLACE_TARGET = TableSpec("card_transactions_by_place", schemas.CARD_TRANSACTION_HISTORY)
_SIDES = ("south", "north", "west", "east")
AREAS_TARGET = TableSpec("card_transaction_areas", schemas._schema(f"{FILE} string, " + ", ".join(f"{s} double" for s in _SIDES)))
ROWS_PER_FILE = 1_000_000


def _position() -> tuple[Column, Column]:
    """Latitude and longitude as numbers; null unless both are valid."""
    return tuple(F.when(coordinates_ok(), parse_decimal(c)) for c in ("latitude", "longitude"))


def in_bands(card: DataFrame, edges: list[float]) -> DataFrame:
    """``card`` with what its rows are dealt out by: ``_band`` of latitudes between ``edges``, ``_longitude`` and ``_any``."""
    latitude, longitude = _position()
    # A column of its own, so that a latitude is read from its text once and not for each edge.
    read = card.select("*", latitude.alias("_latitude"), longitude.alias("_longitude"), F.xxhash64(*card.columns).alias("_any"))
    below = F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e < F.col("_latitude"))
    return read.withColumn("_band", F.when(F.col("_latitude").isNotNull(), F.size(below)))


def store_by_place(warehouse: Warehouse, card: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Append ``card`` to the table of transactions by place, in files that each cover a small area.

    The latitudes are cut into bands with about equally many rows, as many as fit the root of
    the number of files, and each band is cut by longitude. Rows without a valid position
    come into files of their own, and places with very many rows are spread over files. The
    area of each new file is then listed in a second table.
    """
    latitude, longitude = _position()
    n_files = max(1, math.ceil(card.count() / rows_per_file))
    bands = math.ceil(math.sqrt(n_files))
    shares = [k / bands for k in range(1, bands)]
    edges = (card.agg(F.percentile_approx(latitude, shares, 10 * bands + 1000)).first()[0] or []) if shares else []
    stored = warehouse.create(BY_PLACE_TARGET, None)
    placed = in_bands(card, edges).repartitionByRange(n_files, "_band", "_longitude", "_any")
    warehouse.append(placed.select(*card.columns), stored)
    listed = warehouse.create(AREAS_TARGET, None)
    found = warehouse.table(stored).select(F.col("_metadata.file_path").alias(FILE), latitude.alias("y"), longitude.alias("x"))
    new = found.join(warehouse.table(listed).select(FILE), FILE, "left_anti").groupBy(FILE)
    warehouse.append(new.agg(*(f(c).alias(s) for s, f, c in zip(_SIDES, (F.min, F.max) * 2, "yyxx", strict=True))), listed)


def read_area(warehouse: Warehouse, south: float, north: float, west: float, east: float) -> DataFrame:
    """The stored transactions in an area, its edges included; files that lie outside aren't opened.

    A file whose area isn't listed, since a load broke off before, is opened.
    """
    stored = warehouse.table(BY_PLACE_TARGET.name(None))
    areas = warehouse.table(AREAS_TARGET.name(None))
    meets = (F.col("north") >= south) & (F.col("south") <= north) & (F.col("east") >= west) & (F.col("west") <= east)
    # One line for each file, as the session's own list of the table's files has.
    outside = {row[0] for row in areas.filter(~F.coalesce(meets, F.lit(False))).select(FILE).collect()}
    files = [file for file in stored.select("_metadata.file_path").inputFiles() if _uri(file) not in outside]
    latitude, longitude = _position()
    inside = latitude.between(south, north) & longitude.between(west, east)
    return stored.filter(F.col("_metadata.file_path").isin([_uri(f) for f in files]) & inside)


def _uri(file: str) -> str:
    """A local file's URI in the one of its two forms that rows name their file by."""
    return file.replace("file:///", "file:/", 1)


def card_spatial_layout(
    spark: SparkSession, source_dir: str, south: float = 36, north: float = 42, west: float = -90, east: float = -76
) -> DataFrame:
    """Store all card transactions by place, then read one area."""
    warehouse = Warehouse.fresh(spark, "card_spatial_layout")
    store_by_place(warehouse, SourceTables(spark, source_dir).read("card_transaction_history"))
    return read_area(warehouse, south, north, west, east)


CARD_SPATIAL_LAYOUT_SQL = f"""
SELECT * FROM card_transaction_history
WHERE {_COORDS_OK} AND TRY_CAST(latitude AS DOUBLE) BETWEEN 36 AND 42 AND TRY_CAST(longitude AS DOUBLE) BETWEEN -90 AND -76
"""
