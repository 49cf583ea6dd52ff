"""Exactly-once micro-batch writes to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.store import Change, TableStore


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Change, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and commit its writes atomically with the batch ID.

    Spark may replay the last batch after a restart; the stored ID shows if it is already committed.
    The checkpoint lives inside the store so that it stays in sync with the data. Without a trigger
    ``interval``, such as ``"1 minute"``, the query processes all available data and then stops.
    """
    batch_id_key = f"{name} batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Complete-mode writes are idempotent, and Spark needs the batch consumed to save its state.
        if output_mode != "complete" and store.mark(batch_id_key) == batch_id:
            return
        with store.change() as change:
            process_batch(change, batch_df)
            change.set_mark(batch_id_key, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
