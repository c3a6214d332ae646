"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM-side,
inside whole-stage code generation) and none depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

MILLIS_PER_DAY = 86_400_000
EARTH_RADIUS_KM = 6371.0

# Accepted card timestamp forms, all in UTC.
CARD_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss.SSSX", "MM/dd/yyyy HH:mm")
# Accepted retail timestamp forms, all in UTC.
RETAIL_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss.SSSX")

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def norm_label(c: Column | str) -> Column:
    """Trimmed, lower-cased label; null stays null."""
    return F.lower(strip_space(c))


def norm_code(c: Column | str) -> Column:
    """Trimmed, upper-cased code; null stays null."""
    return F.upper(strip_space(c))


def empty_to_null(c: Column | str) -> Column:
    return F.when(_col(c) != "", _col(c))


def row_digests(schema: StructType) -> list[Column]:
    """Two hashes of different kinds, 96 bits together, that stand for the values of a row.

    Equal values give equal digests, nulls being equal to nulls. Different values share theirs
    only by a chance of about one in 10^28.
    """
    names = schema.fieldNames()
    # Hashes pass over nulls, so where they stand is hashed too; within nested values, as text.
    parts = [*map(F.col, names), *(F.col(name).isNull() for name in names)]
    nested = [field.name for field in schema if isinstance(field.dataType, ArrayType | StructType)]
    if nested:
        parts.append(F.to_json(F.struct(*nested), {"ignoreNullFields": "false"}))
    return [F.xxhash64(*parts), F.hash(*parts)]


def distinct_estimate(c: Column | str, lg_config_k: int = 12) -> Column:
    """About how many distinct values a group has, nulls left out; exact for few. Sketches pass over empty texts, hence the sign."""
    value = F.concat(F.lit("="), _col(c).cast("string"))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)), F.lit(0).cast("long"))


def parse_utc_timestamp(c: Column | str, formats=CARD_TIMESTAMP_FORMATS) -> Column:
    """The instant a text timestamp names, or null when it matches none of ``formats``.

    Forms without an offset are read as UTC by appending ``Z`` and parsing with an
    offset field, so the result does not depend on the session time zone. Forms with an
    offset field take ``Z`` only.
    """
    col = _col(c)
    parsed = []
    for fmt in formats:
        if fmt.endswith("X"):
            parsed.append(F.when(col.endswith("Z"), F.try_to_timestamp(col, F.lit(fmt))))
        else:
            parsed.append(F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit(fmt + "X")))
    return F.coalesce(*parsed)


def utc_day_of_millis(c: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(c) / MILLIS_PER_DAY).cast("int"))


def utc_day_of_timestamp(c: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return utc_day_of_millis(F.unix_millis(_col(c)))


def whole_days_between(start: Column, end_iso_utc: str) -> Column:
    """Whole days from ``start`` (timestamp) to a fixed UTC instant, rounded down."""
    end = F.unix_millis(F.to_timestamp(F.lit(end_iso_utc.replace(" ", "T") + "Z"), "yyyy-MM-dd'T'HH:mm:ssX"))
    return F.floor((end - F.unix_millis(start)) / MILLIS_PER_DAY).cast("int")


def parse_decimal(c: Column | str, allow_space: bool = False) -> Column:
    """The value of a plain decimal number written as text, else null.

    Accepts an optional sign, digits and one decimal point; rejects empty text, ``N/A``,
    exponents, ``NaN`` and infinities. With ``allow_space`` surrounding white space is
    ignored.
    """
    col = strip_space(c) if allow_space else _col(c)
    return F.when(col.rlike("^(" + _DECIMAL + r")\z"), col.cast("double"))


def valid_latitude(c: Column) -> Column:
    return c.isNotNull() & (c >= -90.0) & (c <= 90.0)


def valid_longitude(c: Column) -> Column:
    return c.isNotNull() & (c >= -180.0) & (c <= 180.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def strip_trailing_slashes(c: Column | str) -> Column:
    """A path or URI with every trailing ``/`` removed; otherwise unchanged."""
    return F.regexp_replace(_col(c), r"/+\z", "")


def proper_ancestors(c: Column | str) -> Column:
    """Every prefix of a path that ends just before one of its ``/`` characters.

    A listing path is an ancestor of a location exactly when the location starts with the
    path followed by ``/``, i.e. when the path is one of these prefixes.
    """
    parts = F.split(_col(c), "/", -1)
    n = F.size(parts) - 1
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"),
    )
    return F.when(n >= 1, prefixes).otherwise(F.array().cast("array<string>"))
