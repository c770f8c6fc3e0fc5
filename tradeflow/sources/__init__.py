"""Inputs: stored tables, topic logs (Kafka or a stored log), text files."""

from tradeflow.sources.tables import (id_range_predicates, read_jdbc_table,
                                      read_table, stream_table, table_path)
from tradeflow.sources.topics import (read_kafka, read_topic_log, select_topics,
                                      decode_messages)
from tradeflow.sources.text import read_lines, read_line_stream

__all__ = [
    "id_range_predicates", "read_jdbc_table", "read_table",
    "stream_table", "table_path", "read_kafka", "read_topic_log",
    "select_topics", "decode_messages", "read_lines", "read_line_stream",
]
