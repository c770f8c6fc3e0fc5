"""Structured Streaming: triggers, checkpoints and the clearing job."""

from tradeflow.streaming.clearing import (start_card_totals, start_clearing, start_detail,
                                          start_first_deliveries, start_security_totals,
                                          start_single_read_clearing)
from tradeflow.streaming.pacing import start_paced_replay, stage_numbered, wait_for_batches
from tradeflow.streaming.runner import drain, start_batches, start_files, trigger_options
from tradeflow.streaming.text import start_word_count_per_batch, start_word_counts

__all__ = [
    "start_card_totals", "start_clearing", "start_detail", "start_first_deliveries",
    "start_security_totals", "start_single_read_clearing", "start_paced_replay",
    "stage_numbered", "wait_for_batches", "drain", "start_batches", "start_files",
    "trigger_options", "start_word_count_per_batch", "start_word_counts",
]
