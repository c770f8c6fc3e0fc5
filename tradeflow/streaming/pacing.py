"""Releasing stored rows as a stream at a bounded rate.

The rows are numbered once in a stable order (exact, distributed) and written
sorted by that number.  A tick source then drives one micro-batch per tick;
micro-batch ``i`` reads the rows numbered ``i * per_trigger + 1`` to
``(i + 1) * per_trigger``, which Parquet statistics let the reader find
without scanning the rest.  The tick query's checkpoint records the batches
done, so a restart continues where the replay stopped.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators.ranking import sequence_numbers
from tradeflow.streaming.runner import start_batches


def stage_numbered(rows: DataFrame, folder: str, order_cols: Sequence[str],
                   bucket: Column) -> int:
    """Number ``rows`` 1..n in ``order_cols`` order, write them sorted to
    ``folder`` and return n."""
    numbered = sequence_numbers(rows, [], order_cols, [bucket], name="_seq")
    (numbered.repartitionByRange("_seq").sortWithinPartitions("_seq")
     .write.mode("overwrite").parquet(folder))
    return rows.sparkSession.read.parquet(folder).count()


def start_paced_replay(spark: SparkSession, staged: str, total: int, per_trigger: int,
                       handle: Callable[[DataFrame, int], None], checkpoint: str,
                       trigger: str = "0 seconds") -> tuple[StreamingQuery, int]:
    """Start releasing at most ``per_trigger`` staged rows per micro-batch.

    ``handle(rows, batch_id)`` receives each batch's rows with ``batch_id``.
    Returns the query and the number of batches the replay needs.
    """
    if per_trigger < 1:
        raise ValueError("per_trigger must be positive")
    batches = math.ceil(total / per_trigger)
    ticks = (spark.readStream.format("rate-micro-batch")
             .option("rowsPerBatch", "1").option("numPartitions", "1").load())

    def step(_tick: DataFrame, batch_id: int) -> None:
        if batch_id >= batches:
            return
        lo = batch_id * per_trigger
        out = (spark.read.parquet(staged)
               .where((F.col("_seq") > lo) & (F.col("_seq") <= lo + per_trigger))
               .drop("_seq").withColumn("batch_id", F.lit(batch_id).cast("long")))
        handle(out, batch_id)

    return start_batches(ticks, step, checkpoint, trigger=trigger), batches


def wait_for_batches(query: StreamingQuery, batches: int, poll: float = 0.2,
                     timeout: float | None = None) -> None:
    """Block until ``batches`` micro-batches are done, then stop the query.
    Raises ``TimeoutError`` if that takes more than ``timeout`` seconds."""
    start = time.monotonic()
    while True:
        err = query.exception()
        if err is not None:
            raise err
        progress = query.recentProgress
        done = max((p["batchId"] for p in progress), default=-1)
        if done >= batches - 1:
            break
        if timeout is not None and time.monotonic() - start > timeout:
            query.stop()
            raise TimeoutError(f"{done + 1} of {batches} batches were released")
        time.sleep(poll)
    query.stop()
