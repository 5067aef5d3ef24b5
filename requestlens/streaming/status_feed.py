"""Streaming the status-change feed.

Messages arrive in delivery order (``received_at``); their event time is
the action date they carry, which can be days older. Repeated deliveries
are dropped however late they arrive, after a salted first pass that spreads a
much-copied message over many tasks; the state therefore grows with the
messages and wants a disk-backed state store. Aggregates run in update mode: every micro-batch emits the
current values of the keys it touched, and the sink appends them to a
change log partitioned by batch id. A replayed batch overwrites its own
partition, so a restart from the checkpoint neither loses nor repeats rows;
readers take the latest batch's row per key. Compaction folds the log into
a snapshot so that reads merge only the batches written since.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from requestlens.functions import dates


def read_feed(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


DEDUP_SALTS = 16


def _deduplicated(feed: DataFrame, salts: int = DEDUP_SALTS) -> DataFrame:
    """Drop repeated deliveries of a message (same update_id), whenever they arrive.

    Copies of one message are identical rows, so they would all hash to one
    task. A first pass de-duplicates on (update_id, random salt), spreading a
    heavily copied message over ``salts`` tasks and leaving at most ``salts``
    copies of it; the second pass on update_id alone keeps exactly one. The
    salt values never affect the result, only how the copies are spread.
    """
    if salts > 1:
        feed = feed.withColumn("__salt", (F.rand(17) * salts).cast("int"))
        feed = feed.dropDuplicates(["update_id", "__salt"]).drop("__salt")
    return feed.dropDuplicates(["update_id"])


def current_status(feed: DataFrame) -> DataFrame:
    """Per key, the message with the latest event time (ties to the larger id) and the message count."""
    event = dates.epoch_seconds("resolution_action_updated_date")
    latest = F.max(F.struct(
        event.alias("event"), F.col("update_id"), F.col("status"), F.col("closed_date"),
        F.col("resolution_action_updated_date"),
    ))
    return _deduplicated(feed).groupBy("unique_key").agg(
        latest.alias("current"), F.count(F.lit(1)).cast("bigint").alias("messages")
    )


def closures_by_hour_and_key(feed: DataFrame) -> DataFrame:
    """Closing messages per (event hour, request); unparseable action dates are left out."""
    event = dates.epoch_seconds("resolution_action_updated_date")
    closing = _deduplicated(feed).where(F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")) == "closed")
    closing = closing.withColumn("__event", event).where(F.col("__event").isNotNull())
    return closing.groupBy(dates.hour_start("__event").alias("hour_start"), "unique_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("closures")
    )


def _log_writer(table_dir: str, keys: list[str], compact_every: int | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{table_dir}/log")
        )
        if compact_every and (batch_id + 1) % compact_every == 0 and _tail_outgrew_snapshot(batch.sparkSession, table_dir):
            compact(batch.sparkSession, table_dir, keys)
    return write


def start_upsert(aggregated: DataFrame, table_dir: str, checkpoint: str, keys: list[str],
                 available_now: bool = True, name: str | None = None,
                 compact_every: int | None = 100) -> StreamingQuery:
    """Run an update-mode aggregation, keyed by ``keys``, into the upsert table at ``table_dir``.

    Each micro-batch lands in its own ``batch_id`` partition of the table's
    change log; a replayed batch overwrites its partition. After every
    ``compact_every`` batches the log is folded into a new snapshot if it has
    gained as many rows as the last snapshot holds. So a read merges about twice the
    table at most, and a large table is not rewritten for a few changes.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_log_writer(table_dir, keys, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that emitted it."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__row"))
    return best.select(*keys, *[F.col("__row")[c].alias(c) for c in values])


def _snapshots(spark: SparkSession, table_dir: str, schema) -> DataFrame | None:
    """Compacted snapshots, partitioned by ``upto`` (the last batch each covers)."""
    try:
        return spark.read.schema(schema.add("upto", T.LongType())).parquet(f"{table_dir}/snapshots")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _snapshot_and_tail(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, DataFrame]:
    """The newest snapshot, if there is one, and the log's batches after it.

    Batches already folded into the snapshot are pruned by partition filter.
    """
    log = spark.read.parquet(f"{table_dir}/log")
    snaps = _snapshots(spark, table_dir, log.drop("batch_id").schema)
    upto = snaps.agg(F.max("upto")).first()[0] if snaps is not None else None
    if upto is None:
        return None, log
    return snaps.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id"), log.where(F.col("batch_id") > upto)


def _tail_outgrew_snapshot(spark: SparkSession, table_dir: str) -> bool:
    snapshot, tail = _snapshot_and_tail(spark, table_dir)
    return snapshot is None or tail.count() >= snapshot.count()


def read_upsert_table(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """The current table: the newest snapshot merged with the batches written after it."""
    snapshot, tail = _snapshot_and_tail(spark, table_dir)
    return latest_rows(tail if snapshot is None else snapshot.unionByName(tail), keys)


def compact(spark: SparkSession, table_dir: str, keys: list[str]) -> int | None:
    """Fold everything logged so far into a new snapshot; returns the batch it covers.

    Snapshots are new folders, each written once; nothing is removed, and a
    reader keeps using the previous snapshot until the new one is complete.
    """
    log = spark.read.parquet(f"{table_dir}/log")
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    current = read_upsert_table(spark, table_dir, keys).withColumn("upto", F.lit(upto).cast("bigint"))
    current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(
        f"{table_dir}/snapshots"
    )
    return upto


STATUS_KEYS = ["unique_key"]
CLOSURE_KEYS = ["hour_start", "unique_key"]


def status_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current status per request from the upsert table."""
    state = read_upsert_table(spark, table_dir, STATUS_KEYS)
    return state.select(
        "unique_key", F.col("current.status").alias("status"), F.col("current.closed_date").alias("closed_date"),
        F.col("current.resolution_action_updated_date").alias("resolution_action_updated_date"),
        F.col("current.update_id").alias("update_id"), "messages",
    )


def hourly_closures(spark: SparkSession, table_dir: str) -> DataFrame:
    """Closures and distinct closed requests per event hour, from the upsert table."""
    state = read_upsert_table(spark, table_dir, CLOSURE_KEYS)
    return state.groupBy("hour_start").agg(
        F.sum("closures").cast("bigint").alias("closures"), F.count(F.lit(1)).cast("bigint").alias("requests")
    )
