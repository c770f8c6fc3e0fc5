"""Starting and draining streaming queries.

Every query gets its own checkpoint folder, which records source offsets,
state and committed batches, so a restart resumes without losing or
repeating records.  Outputs written per batch overwrite that batch's own
folder, so a batch replayed after a failure leaves one copy.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeflow.session import STATE_STORE


def trigger_options(trigger: str | None) -> dict:
    """``'available_now'`` (drain what is there, then stop), ``'once'``,
    ``None`` (as fast as possible) or an interval such as ``'1 second'``."""
    if trigger is None:
        return {}
    if trigger == "available_now":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB and not on the heap,
    whatever the session's setting.  A resumed query keeps the store it has."""
    key, before = STATE_STORE[0], spark.conf.get(STATE_STORE[0], None)
    spark.conf.set(*STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                  checkpoint: str, *, mode: str = "append",
                  trigger: str | None = "available_now",
                  name: str | None = None) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for every micro-batch."""
    w = (stream.writeStream.outputMode(mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(handle)
         .trigger(**trigger_options(trigger)))
    if name:
        w = w.queryName(name)
    with disk_backed_state(stream.sparkSession):
        return w.start()


def start_files(stream: DataFrame, path: str, checkpoint: str, *,
                trigger: str | None = "available_now",
                partition_by: list[str] | None = None) -> StreamingQuery:
    """Append-mode stream into a Parquet folder (exactly once through the
    sink's own commit log)."""
    w = (stream.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint)
         .trigger(**trigger_options(trigger)))
    if partition_by:
        w = w.partitionBy(*partition_by)
    with disk_backed_state(stream.sparkSession):
        return w.start()


def write_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotent per-batch output: ``<folder>/batch=<id>`` is overwritten."""
    batch.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={int(batch_id)}")


def drain(queries: Iterable[StreamingQuery], timeout: float | None = None,
          poll: float = 0.2) -> None:
    """Wait until every query has ended.

    As soon as one fails, the others are stopped and its error is raised.  If
    some still run after ``timeout`` seconds, they are stopped and a
    ``TimeoutError`` names them, so a cut result never looks complete.
    """
    waiting = list(queries)
    started = time.monotonic()
    try:
        while waiting:
            waiting[0].awaitTermination(poll)
            for q in waiting:
                if q.exception() is not None:
                    raise q.exception()
            waiting = [q for q in waiting if q.isActive]
            if waiting and timeout is not None and time.monotonic() - started > timeout:
                names = ", ".join(q.name or str(q.id) for q in waiting)
                raise TimeoutError(f"stopped before all input was processed: {names}")
    finally:
        for q in waiting:
            q.stop()
