"""Outputs: topics (Kafka or a stored log), typed tables and quarantine."""

from tradeflow.sinks.topics import (encode_messages, latest_per_key, publish,
                                    read_published)
from tradeflow.sinks.tables import (append_table, load_stock_book, load_trades,
                                    read_current_version, replace_versioned)

__all__ = ["encode_messages", "publish", "read_published", "latest_per_key",
           "append_table", "load_stock_book", "load_trades",
           "read_current_version", "replace_versioned"]
