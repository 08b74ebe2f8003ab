"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lapwise.sources.warehouse import Warehouse
from lapwise.sources.workspace import releasing_working_tables


def catch_up(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    warehouse: Warehouse,
    name: str,
) -> None:
    """Call ``process_batch`` on every new micro-batch of ``stream_df``.

    After a restart, Spark replays the unfinished batch, which gets the same tag. ``process_batch`` passes
    the tag to its writes to make them idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_working_tables():
            process_batch(batch_df, f"batch{batch_id}")

    query = (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{warehouse.path}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
