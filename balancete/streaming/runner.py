"""Write a stream to a table store, committing each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from balancete.session import with_defaults
from balancete.sinks.folders import is_local, scratch_scope
from balancete.sinks.outputs import Outputs
from balancete.sinks.store import TableStore

# State is unbounded without watermarks, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame,
    outputs: Outputs,
    apply_batch: Callable[[DataFrame, TableStore], None],
) -> TableStore:
    """Process all available input and return the updated store.

    ``apply_batch`` receives the new rows, or the updated rows of an aggregation, and writes to the
    store's tables. The writes are committed together with the batch ID, so a batch that Spark
    replays after a restart is detected and skipped. A batch's staged data is deleted once it
    is committed. If no input has ever arrived, the tables are created empty.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = outputs.open_store()
        if batch_id > store.last_batch:
            with scratch_scope():
                apply_batch(batch_df, store)
                store.commit(batch_id)
        else:
            # A replayed batch must still be consumed for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()

    checkpoint = outputs.folder / "checkpoint"
    if not checkpoint.exists() and outputs.open_store().last_batch >= 0:
        # Batch IDs would restart from 0, so new input would be mistaken for replayed batches.
        raise FileNotFoundError(
            f"The stream's tables are there, but its checkpoint {checkpoint.uri} is not."
        )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
    )
    with with_defaults(stream.sparkSession, _state_settings(stream.sparkSession)):
        query = writer.start(checkpointLocation=checkpoint.uri)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    store = outputs.open_store()
    if store.last_batch < 0:
        with scratch_scope():
            apply_batch(
                stream.sparkSession.createDataFrame([], stream.schema).limit(0), store
            )
            store.commit()
    return store


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings. A query copies them from the session when it starts."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
