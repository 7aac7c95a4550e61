"""Run streaming queries with the available-now trigger."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from homeground.folders import Folder
from homeground.functions.arrow import BYTES_PER_BATCH
from homeground.session import limit_arrow_batches
from homeground.sinks.output import Output


def run_available_now(writer: DataStreamWriter, output: Output, name: str) -> None:
    """Process all available data. The checkpoint is stored alongside the output to keep them in sync."""
    # A streaming query clones the session on start and does not see settings its batches change later.
    limit_arrow_batches(output.folder.spark, BYTES_PER_BATCH)
    checkpoint_dir = output.folder / "stream_progress" / name
    writer.option("checkpointLocation", checkpoint_dir.path).trigger(
        availableNow=True
    ).start().awaitTermination()


def get_batch_dataset_name(name: str, batch_id: int) -> str:
    """Return the name of a micro-batch's output within an append-only dataset. A replay overwrites that output."""
    return f"{name}/batch-{batch_id:08d}"


def list_published_batches(output: Output, name: str) -> list[Folder]:
    """List the published batch directories of an append-only dataset. Together they hold each row exactly once."""
    batch_names = [f"{name}/{entry}" for entry in (output.folder / name).names()]
    return [
        output.current(batch_name)
        for batch_name in batch_names
        if output.has(batch_name)
    ]
