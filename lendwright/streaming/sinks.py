"""Start streams that write to the warehouse and resume from checkpoints.

Each stream stores its checkpoint next to its table. Without an ``interval``, it processes all available data and
stops, which suits scheduled jobs. With a trigger interval such as "5 minutes", it keeps running.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendwright.sources.files import SharedPath
from lendwright.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = threading.Lock()


def get_append_folder(table_name: str) -> str:
    """Return the warehouse folder that :func:`start_append_stream` writes to for a table."""
    return f"{table_name}/appended"


def start_append_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet folder. Spark's file sink metadata log guarantees exactly-once output."""
    path = warehouse.path(get_append_folder(table_name))
    SharedPath(warehouse.spark, path).make_folder()
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _configure_writer(writer, warehouse, table_name, interval).start()


def start_aggregate_stream(
    aggregated_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame], object],
    warehouse: Warehouse,
    table_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of an aggregation to ``write_batch``: changed rows in 'update' mode, all in 'complete'.

    The last batch may be replayed after a restart. This is idempotent because its rows hold current values, not
    deltas. There is no watermark, so late rows are never dropped and state is kept indefinitely. Unless the session
    configures another provider, state is stored in RocksDB so it is not limited by the executor heap.
    """
    writer = aggregated_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, _batch_id: write_batch(batch_df)
    )
    with _use_rocksdb_state_store(aggregated_df.sparkSession):
        return _configure_writer(writer, warehouse, table_name, interval).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless a provider is already configured.

    A stream copies the session config at startup. The lock stops concurrent starts from undoing each other's setting.
    """
    with _STREAM_START_LOCK:
        is_configured = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
        if not is_configured:
            spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            if not is_configured:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def _configure_writer(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    table_name: str,
    interval: str | None,
) -> DataStreamWriter:
    writer = writer.option(
        "checkpointLocation", warehouse.path(f"{table_name}/checkpoint")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
