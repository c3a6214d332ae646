"""Keyed merges (upserts) into warehouse tables stored as plain files.

Plain ORC/Parquet tables cannot update rows in place, so a merge is copy-on-write at the
level of key buckets. A keyed table is partitioned by ``_key_bucket``, a hash of the key
modulo a bucket count fixed when the table is created. A merge reads the buckets that the
update's keys fall in and finds the update rows that would change them (new keys or new
contents, compared null-safely by digests), then rewrites only the buckets holding such rows. It
writes their merged rows to a folder of its own and points the partitions at it. A rerun
of the same input changes no row, so it writes nothing. Every key lives in one bucket, so
a reader sees each key's old or new row, never both. A merge that fails while it writes
leaves the table as it was; one that fails while it points partitions at the new folder
leaves some buckets new and some old, and running it again completes it.

When the update carries several different rows for one key, the one kept is the greatest
row in column order, so the outcome never depends on row order or file splits.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stowage.functions.columns import row_digests
from stowage.session import write_and_reread
from stowage.sinks.warehouse import TableSpec, Warehouse, align_columns, rebalance_for_write

KEY_BUCKET = "_key_bucket"
BUCKETS_PROPERTY = "stowage.key_buckets"
# Buckets of a keyed table: the unit a merge rewrites. More buckets mean smaller rewrites
# for incremental merges and more (smaller) files.
DEFAULT_KEY_BUCKETS = 64
VERSION_PROPERTY = "stowage.snapshot"


def one_row_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse ``updates`` to one row per key with a partial aggregation (the greatest row)."""
    keys = list(keys)
    rest = [c for c in updates.columns if c not in keys]
    if not rest:
        return updates.dropDuplicates(keys)
    return updates.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in rest]
    )


def merged(target: DataFrame, updates: DataFrame, keys: Sequence[str], unique: bool = False) -> DataFrame:
    """Target rows not matched by key, plus one update row per key (rows are never deleted).

    Keys are compared null-safely: a null key is a key like any other. ``unique`` says that
    ``updates`` has one row per key already, so its rows need not be gathered by key.
    """
    keys = list(keys)
    chosen = updates.select(*target.columns)
    if not unique:
        chosen = one_row_per_key(chosen, keys)
    given = chosen.select(*[F.col(k).alias(f"_given_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_given_{k}")) for k in keys]
    kept = target.join(given, reduce(and_, same), "left_anti")
    return kept.unionByName(chosen)


def key_bucket(keys: Sequence[str], n: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n)).cast("int")


def changed_buckets(updates: DataFrame, target: DataFrame) -> DataFrame:
    """The key buckets with a row of ``updates`` that ``target`` doesn't hold; only digests of the rows are exchanged."""
    def digests(rows: DataFrame) -> DataFrame:
        first, second = row_digests(rows.schema)
        return rows.select(KEY_BUCKET, first.alias("_first"), second.alias("_second"))

    held = digests(target.select(*updates.columns))
    return digests(updates).join(held, held.columns, "left_anti").select(KEY_BUCKET).distinct()


def merge_into(warehouse: Warehouse, name: str, updates: DataFrame, keys: Sequence[str]) -> int:
    """Upsert ``updates`` into keyed table ``name`` by ``keys``; return the buckets rewritten."""
    spark = warehouse.spark
    qualified = warehouse.qualified(name)
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
    n = int(props[BUCKETS_PROPERTY])
    version = int(props.get(VERSION_PROPERTY, "0")) + 1
    target = warehouse.table(name)
    data = StructType([f for f in target.schema.fields if f.name != KEY_BUCKET])
    chosen = write_and_reread(
        one_row_per_key(align_columns(updates, data), keys).withColumn(KEY_BUCKET, key_bucket(keys, n)), "merge_updates"
    )
    # The bucket ids are at most n small integers.
    given = {r[0] for r in chosen.select(KEY_BUCKET).distinct().collect()}
    existing = {int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {qualified}").collect()}
    in_both = F.col(KEY_BUCKET).isin(sorted(given & existing))
    changed = {r[0] for r in changed_buckets(chosen.filter(in_both), target.filter(in_both)).collect()}
    touched = sorted(changed | (given - existing))
    if not touched:
        return 0
    stored = target.filter(F.col(KEY_BUCKET).isin(sorted(changed)))
    rewritten = merged(stored, chosen.filter(F.col(KEY_BUCKET).isin(touched)), keys, unique=True)
    # A folder for each attempt: what a failed one left is never in the way.
    location = f"{warehouse.snapshots(name)}/{version:06d}-{uuid.uuid4().hex[:8]}"
    # Each bucket's rows go to one task (hot buckets split), so a bucket is a few files.
    rebalance_for_write(rewritten.select(*target.columns), [KEY_BUCKET], None, 0).write.mode("errorifexists").partitionBy(KEY_BUCKET).format(
        warehouse.format_of(name)
    ).save(location)

    def spec(b: int) -> str:
        return f"PARTITION (`{KEY_BUCKET}` = {b})"

    for b in (b for b in touched if b in existing):
        spark.sql(f"ALTER TABLE {qualified} {spec(b)} SET LOCATION '{location}/{KEY_BUCKET}={b}'")
    added = [f"{spec(b)} LOCATION '{location}/{KEY_BUCKET}={b}'" for b in touched if b not in existing]
    if added:
        spark.sql(f"ALTER TABLE {qualified} ADD " + " ".join(added))
    spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}')")
    spark.catalog.refreshTable(f"{warehouse.database}.{name}")
    return len(touched)


def keyed_dimension(
    warehouse: Warehouse,
    base: str,
    schema: StructType,
    cluster: str | None = None,
    buckets: int = DEFAULT_KEY_BUCKETS,
) -> str:
    """Create an empty keyed table for merges if absent; return its name.

    The table holds ``schema``'s columns plus the ``_key_bucket`` partition column; the
    bucket count is recorded with the table, so every merge hashes keys the same way.
    """
    spec = TableSpec(base, StructType([*schema.fields, StructField(KEY_BUCKET, IntegerType())]), (KEY_BUCKET,))
    name = warehouse.create(spec, cluster)
    qualified = warehouse.qualified(name)
    props = {r["key"] for r in warehouse.spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
    if BUCKETS_PROPERTY not in props:
        warehouse.spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{int(buckets)}')")
    return name


def keyed_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """The rows of a keyed table, without its bucket column."""
    return warehouse.table(name).drop(KEY_BUCKET)
