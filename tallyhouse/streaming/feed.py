"""Following the feed as a stream, with every micro-batch taking effect exactly once.

Replays and corrections may come any time later, so no watermark could ever expire their state.
It is therefore kept in the stored tables themselves and not in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import utc_date
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.schemas import FEED_SCHEMA
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store

# Applies one micro-batch of raw messages to a store, inside a transaction.
BatchHandler = Callable[[Store, DataFrame], None]

FILES_PER_BATCH = 10_000
# Logs of messages are filed by their day of first arrival.
LOG_PARTITION_COLUMNS = ("received_date",)


def read_feed_stream(
    spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The messages in a folder of Parquet files, or in a single file, as a stream with a fixed schema."""
    files.require_exists(spark, source)
    pattern = files.literal(source)
    if files.is_file(spark, source):
        # A stream reads folders and patterns only, so the file is named by a pattern of one choice.
        folder, _, name = files.literal(files.qualify_path(spark, source)).rpartition(
            "/"
        )
        pattern = f"{folder}/{{{name}}}"
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def start(
    messages: DataFrame, store: Store, step: BatchHandler, interval: str | None = None
) -> StreamingQuery:
    """Apply a stream to a store: every `interval` for good or, without one, until it has caught up.

    The stream's checkpoint lies inside the store. A batch's tables and its number are committed
    together, so a batch that Spark delivers again after a stop is recognised and skipped.
    A store follows one stream: another step would miss the batches that the first has taken, and is refused.
    """
    _claim_store(store, step.__name__)
    stream_id: Future[str] = Future()

    def apply_once(batch: DataFrame, number: int) -> None:
        bookmark = f"{stream_id.result()}/{number}"
        if bookmark != store.bookmark:
            with store.transaction(bookmark):
                step(store, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = messages.writeStream.foreachBatch(apply_once).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{store.path}/_stream")
    stream_id.set_result(query.id)
    return query


def process_available_messages(
    source: str,
    store: Store,
    step: BatchHandler,
    files_per_batch: int = FILES_PER_BATCH,
) -> Store:
    """Apply all messages that the store has not seen yet. Even an empty feed leaves it with its tables."""
    start(
        read_feed_stream(store.spark, source, files_per_batch), store, step
    ).awaitTermination()
    if store.bookmark is None:
        with store.transaction("nothing yet"):
            step(store, store.spark.createDataFrame([], FEED_SCHEMA))
    return store


def _claim_store(store: Store, step: str) -> None:
    marker = f"{store.path}/_stream_step"
    if not files.exists(store.spark, marker):
        files.create_text(store.spark, marker, step)
    elif (claimed := files.read_text(store.spark, marker)) != step:
        raise ValueError(
            f"{store.path} already follows the feed with {claimed}; {step} needs another store"
        )


def deduplicate_messages(store: Store, messages: DataFrame, *logs: str) -> DataFrame:
    """One row, with its `received_date`, for each of the messages that is in none of the tables `logs`.

    A replay repeats the whole row, the time of first arrival included. So however late it comes, only
    the ids of its own day have to be read from the logs.
    """
    new = messages.distinct().withColumn("received_date", utc_date(col("received_at")))
    stored = [
        store.read(name).select("received_date", "message_id")
        for name in logs
        if name in store
    ]
    if not stored:
        return new
    new = materialize(new)
    days = [day for (day,) in new.select("received_date").distinct().collect()]
    seen = union_by_name(stored).filter(col("received_date").isin(days))
    return new.join(seen.select("message_id"), "message_id", "left_anti")


def append_new_messages(store: Store, log: str, messages: DataFrame) -> DataFrame:
    """Append the messages that the table `log` does not hold yet, and return them."""
    return store.append(
        log, deduplicate_messages(store, messages, log), LOG_PARTITION_COLUMNS
    )
