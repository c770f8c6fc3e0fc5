"""Word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators.text import word_count
from tradeflow.streaming.runner import start_batches, write_batch


def start_word_counts(lines: DataFrame, out_dir: str, checkpoint: str, *,
                      trigger: str | None = "available_now") -> StreamingQuery:
    """Cumulative count of every word, the complete table written on every
    trigger to ``<out_dir>/batch=<id>``; counts live in the checkpointed
    state store, so they survive a restart."""
    return start_batches(word_count(lines), lambda b, i: write_batch(b, out_dir, i),
                         checkpoint, mode="complete", trigger=trigger)


def start_word_count_per_batch(lines: DataFrame, folder: str, checkpoint: str, *,
                               trigger: str | None = "1 second") -> StreamingQuery:
    """Word counts of each micro-batch on its own, nothing carried over:
    every batch is counted in ``foreachBatch`` and written to its own
    ``batch=<id>`` folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(word_count(batch), folder, batch_id)

    return start_batches(lines, handle, checkpoint, trigger=trigger)
