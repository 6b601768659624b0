"""Starts streaming queries that resume from a checkpoint after a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``process_batch``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such
    as ``"5 minutes"``. On restart, Spark replays the uncommitted batch from ``checkpoint_dir``, so
    ``process_batch`` must be idempotent.

    These jobs accept arbitrarily late data, so there is no watermark and state grows with the number of
    keys. State is stored in RocksDB rather than on the heap, unless the session configures its own provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    conf = stream_df.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_CONF, None):
        return writer.start()
    # A query copies the session config when it starts, so the provider can be unset afterwards.
    conf.set(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_PROVIDER_CONF)
