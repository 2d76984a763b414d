"""Exactly-once streaming writes to a store.

Each micro-batch is committed in one transaction that also records its batch id. If the job fails
after the commit but before Spark checkpoints it, the replayed batch is detected and skipped.

No job sets a watermark, because arbitrarily late events must still be loaded. Per-key state
therefore lives in the stored tables, and each batch reprocesses only its own keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chronomart.sources.store import Store, Transaction


@dataclass(frozen=True)
class StreamJob:
    """A stream and its micro-batch handler. ``name`` identifies the job across restarts."""

    name: str
    stream: DataFrame
    apply: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"

    def start(self, store: Store, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with the trigger interval ``every``, such as ``"10 minutes"``.

        Without an interval, the job processes all available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/_streams/{self.name}")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.publish_batch(store, batch_df, batch_id)
            )
            .start()
        )

    def catch_up(self, store: Store) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(store).awaitTermination()

    def publish_batch(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets the batch ids but also changes the query id, so track both.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        progress = {"query": query_id, "batch": batch_id}
        with store.transaction() as transaction:
            if transaction.notes.get(f"stream_{self.name}") == progress:
                # Already committed, but the batch must still run to update Spark's operator state.
                batch_df.write.format("noop").mode("append").save()
                return
            self.apply(transaction, batch_df)
            transaction.notes[f"stream_{self.name}"] = progress
