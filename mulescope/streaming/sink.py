"""An exactly-once streaming sink backed by a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from mulescope.plans.scratch import temporary_scratch
from mulescope.sources.store import Store, Transaction

_LAST_BATCH = "last_batch"


def create_store_writer(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Create an update-mode writer that commits once per micro-batch. The caller sets the trigger.

    Each commit records its batch ID. If the job stops after committing but before Spark checkpoints
    its progress, the replayed batch is detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == store.note(_LAST_BATCH):
            # Consume the batch anyway: upstream aggregations only save state once it is read.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != store.note(_LAST_BATCH, -1) + 1:
            raise RuntimeError(
                f"the checkpoint in {store.root} does not belong to its commits"
            )
        with temporary_scratch(store.spark), store.transaction() as transaction:
            write_batch(transaction, batch_df)
            transaction.set_note(_LAST_BATCH, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.root}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
