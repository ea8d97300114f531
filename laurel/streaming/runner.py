"""File stream sources and a foreachBatch runner that passes micro-batches to the batch jobs."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from laurel.scratch import scratch_scope
from laurel.session import configured, task_count
from laurel.sources.tables import Table

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. After a restart, the last batch may be replayed with the same batch number."""

    rows: DataFrame
    stream_id: str
    number: int

    def append_once(self, df: DataFrame, table: Table) -> None:
        """Append ``df`` to ``table`` idempotently, skipping the write if this batch is already committed."""
        last_batch_id = table.create_like(df).progress(self.stream_id)
        if last_batch_id is None or last_batch_id < self.number:
            table.append(df, {self.stream_id: self.number})


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, never skips a file because of its age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def replay(df: DataFrame, staging_dir: str, num_batches: int) -> DataFrame:
    """Write ``df`` to a new ``staging_dir`` and stream it in about ``num_batches`` batches, to backfill a job."""
    spark, schema = df.sparkSession, df.schema.toDDL()
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        staging_dir
    )
    num_files = (
        spark.read.schema(schema)
        .parquet(staging_dir)
        .select("_metadata.file_path")
        .distinct()
        .count()
    )
    return file_stream_reader(
        spark, schema, math.ceil(num_files / num_batches)
    ).parquet(staging_dir)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` across all micro-batches, assuming rows with the same key are identical.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task, so each Arrow batch is
    deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start_stream(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` for each micro-batch.

    The query triggers every ``interval``. Without one, it processes the available input and stops.
    No watermark expires the state, so it is kept on disk in RocksDB unless the session configures another store.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Move the batch to the main session: the stream's session may disable AQE, and with it skew join handling.
        view_name = f"batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        main_session_df = spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        spark.catalog.dropGlobalTempView(view_name)
        with scratch_scope():
            handler(
                MicroBatch(
                    main_session_df,
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                )
            )

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the defaults are only applied around start().
    defaults = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": task_count(spark),
    }
    with configured(
        spark,
        {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        },
    ):
        return writer.start()
