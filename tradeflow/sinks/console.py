"""Looking at results while developing: console and in-memory sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradeflow.streaming.runner import trigger_options


def preview(df: DataFrame, rows: int = 20, truncate: bool = False) -> None:
    """Print the schema and the first rows of a stored result."""
    df.printSchema()
    df.show(rows, truncate=truncate)


def start_console(stream: DataFrame, *, mode: str = "append", truncate: bool = False,
                  trigger: str | None = "1 second") -> StreamingQuery:
    """Print every micro-batch (for watching a stream; not for production)."""
    return (stream.writeStream.format("console").outputMode(mode)
            .option("truncate", str(truncate).lower())
            .trigger(**trigger_options(trigger)).start())


def start_memory(stream: DataFrame, name: str, *, mode: str = "append",
                 trigger: str | None = "available_now") -> StreamingQuery:
    """Keep a small stream's output as an in-memory table ``name``
    (collected on the driver, so only for small test streams)."""
    return (stream.writeStream.format("memory").queryName(name).outputMode(mode)
            .trigger(**trigger_options(trigger)).start())
