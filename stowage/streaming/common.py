"""Stream sources and exactly-once sinks shared by the streaming jobs.

Progress lives in each query's checkpoint folder: a restart with the same checkpoint
resumes from the recorded offsets, and every micro-batch is replayed with the same
input after a failure. Sinks are idempotent per batch, so a replayed batch replaces its
own output instead of adding to it:

* append-only results in a folder of their own use Spark's file sink, whose commit log
  makes each batch's files visible exactly once;
* appends to a table that other jobs load too use :class:`PublishedBatches`;
* update-mode aggregates use :class:`KeyedUpdates`, which writes each batch's changed
  rows to a folder named by the batch id (overwritten on replay); the current result is
  the row from the latest batch for each key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stowage import schemas
from stowage.sinks.files import matching_files
from stowage.sinks.warehouse import Warehouse


def table_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Stream the files of source table ``name`` under ``source_dir`` with its declared schema.

    The table may be one file or a folder of files; new files are picked up as they
    arrive. The first letter is written as a one-character glob class so that the path is
    treated as a pattern, which lets the same call address a single file.
    """
    reader = spark.readStream.schema(schemas.SOURCES[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(f"{source_dir.rstrip('/')}/[{name[0]}]{name[1:]}.{fmt}")


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB when the session still uses the in-memory default.

    Deduplication keeps every distinct row and running aggregates keep every group, so
    state grows with the data. The default provider holds all of it in executor memory;
    RocksDB keeps it on the executors' local disks and uploads changes to the checkpoint.
    A restarted query keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(_STATE_PROVIDER, _IN_MEMORY_STATE) == _IN_MEMORY_STATE:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB_STATE)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


class PublishedBatches:
    """Appends micro-batches to an unpartitioned warehouse table that other jobs append to as well.

    A batch is first written beside the table, whole, into a table of the same layout, so
    files of a bucketed table have their bucket in their name. The files are then moved into
    the table, each once: a replay after a failure finds the written batch and moves only
    what is left of it. No log stays in the table's folder, so readers see every job's files.
    """

    def __init__(self, staging: str, warehouse: Warehouse, name: str):
        if warehouse.layout(name)["partition_cols"]:
            raise ValueError(f"{name} is partitioned; batches can be published to unpartitioned tables only")
        self.staging, self.warehouse, self.name = staging.rstrip("/"), warehouse, name

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempts = f"{self.staging}/{batch_id:012d}-*"
        if not matching_files(spark, f"{attempts}/_SUCCESS"):
            staged = self.warehouse.qualified(f"{self.name}_batch_{batch_id}")
            # The tables are external: dropping one that a failed attempt left keeps its files.
            spark.sql(f"DROP TABLE IF EXISTS {staged}")
            location = attempts[:-1] + uuid.uuid4().hex[:12]
            spark.sql(f"CREATE TABLE {staged} LIKE {self.warehouse.qualified(self.name)} LOCATION '{location}'")
            self.warehouse.arranged(batch, self.name).write.insertInto(staged)
            spark.sql(f"DROP TABLE {staged}")
        written = matching_files(spark, f"{attempts}/_SUCCESS")[0].rsplit("/", 1)[0]
        for file in matching_files(spark, f"{written}/part-*"):
            source = spark._jvm.org.apache.hadoop.fs.Path(file)
            target = spark._jvm.org.apache.hadoop.fs.Path(f"{self.warehouse.table_location(self.name)}/{file.rsplit('/', 1)[1]}")
            if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
                raise OSError(f"could not move {file} into {self.name}")


class KeyedUpdates:
    """An idempotent upsert sink for update-mode streaming aggregates.

    Every ``fold_every`` batches, the rows that are current by then are written as a base,
    and readers start from the latest base, so they never read more than that many batches.
    """

    def __init__(self, path: str, keys: Sequence[str], fold_every: int = 20):
        self.path, self.keys, self.fold_every = path.rstrip("/"), list(keys), fold_every
        self.schema: StructType | None = None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{self.path}/batch-{batch_id:012d}")
        if (batch_id + 1) % self.fold_every == 0:
            base = self._latest(batch.sparkSession)
            base.write.mode("overwrite").parquet(f"{self.path}/base-{batch_id:012d}")

    def folders(self, spark: SparkSession) -> list[str]:
        """The latest complete base, if there is one, and the batches since."""
        names = {kind: [f.rsplit("/", 2)[1] for f in matching_files(spark, f"{self.path}/{kind}-*/_SUCCESS")] for kind in ("base", "batch")}
        base = names["base"][-1:]
        since = base[0].split("-")[1] if base else ""
        return [f"{self.path}/{name}" for name in base + [n for n in names["batch"] if n.split("-")[1] > since]]

    def _latest(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(*self.folders(spark))
        whole = F.struct(*rows.columns)
        return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in self.keys]).agg(F.max_by(whole, "batch").alias("_row")).select("_row.*")

    def current(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        """The latest row for each key over all committed batches; none before the first."""
        if not self.folders(spark):
            return spark.createDataFrame([], self.schema).select(*columns)
        return self._latest(spark).select(*columns)


def start_keyed_updates(
    aggregated: DataFrame, sink: KeyedUpdates, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    prefer_disk_backed_state(aggregated.sparkSession)
    sink.schema = aggregated.schema
    writer = aggregated.writeStream.outputMode("update").foreachBatch(sink.write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_file_append(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger_once: bool = True
) -> StreamingQuery:
    prefer_disk_backed_state(df.sparkSession)
    writer = df.writeStream.outputMode("append").format(fmt).option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_batches(
    df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    prefer_disk_backed_state(df.sparkSession)
    writer = df.writeStream.outputMode("append").foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()
