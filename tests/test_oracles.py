"""Each table job against the SQL statement of what it returns."""

import pytest

from tests.compare import diff, duck
from tradeflow.plans import book as PB
from tradeflow.plans import clearing as PC
from tradeflow.plans import messages as PM
from tradeflow.plans import streams as PS
from tradeflow.plans import tables as PT
from tradeflow.plans import text as PX

CASES = [
    (PC.clearing_summary, PC.CLEARING_SUMMARY_SQL),
    (PC.trade_enrich, PC.TRADE_ENRICH_SQL),
    (PC.trade_clear_net, PC.TRADE_CLEAR_NET_SQL),
    (PC.own_legs, PC.OWN_LEGS_SQL),
    (PC.counterparty_legs, PC.COUNTERPARTY_LEGS_SQL),
    (PC.clearing_legs, PC.CLEARING_LEGS_SQL),
    (PC.unit_lookup, PC.UNIT_LOOKUP_SQL),
    (PC.book_unit_attach, PC.BOOK_UNIT_ATTACH_SQL),
    (PC.unit_lookup_fallback, PC.UNIT_LOOKUP_FALLBACK_SQL),
    (PC.prefixed_unit_key, PC.PREFIXED_UNIT_KEY_SQL),
    (PC.volume_by_security, PC.VOLUME_BY_SECURITY_SQL),
    (PC.daily_security_volume, PC.DAILY_SECURITY_VOLUME_SQL),
    (PC.net_position_by_book_unit, PC.NET_POSITION_BY_BOOK_UNIT_SQL),
    (PC.investor_security_totals, PC.INVESTOR_SECURITY_TOTALS_SQL),
    (PC.unmapped_trade_units, PC.UNMAPPED_TRADE_UNITS_SQL),
    (PT.trade_table_scan, PT.TRADE_TABLE_SCAN_SQL),
    (PT.position_table_scan, PT.POSITION_TABLE_SCAN_SQL),
    (PT.trade_load_conform, PT.TRADE_LOAD_CONFORM_SQL),
    (PT.trade_load_rejects, PT.TRADE_LOAD_REJECTS_SQL),
    (PT.trade_table_load, PT.TRADE_TABLE_LOAD_SQL),
    (PT.trade_id_assign, PT.TRADE_ID_ASSIGN_SQL),
    (PT.trade_id_violations, PT.TRADE_ID_VIOLATIONS_SQL),
    (PT.trade_table_repair, PT.TRADE_TABLE_REPAIR_SQL),
    (PT.position_key_violations, PT.POSITION_KEY_VIOLATIONS_SQL),
    (PT.stock_book_load, PT.STOCK_BOOK_LOAD_SQL),
    (PT.position_flag_check, PT.POSITION_FLAG_CHECK_SQL),
    (PT.unit_map_upsert, PT.UNIT_MAP_UPSERT_SQL),
    (PT.position_booking, PT.POSITION_BOOKING_SQL),
    (PT.position_reconciliation, PT.POSITION_RECONCILIATION_SQL),
    (PT.position_movement_by_day, PT.POSITION_MOVEMENT_BY_DAY_SQL),
    (PT.unit_map_changes, PT.UNIT_MAP_CHANGES_SQL),
    (PB.security_price_bars, PB.SECURITY_PRICE_BARS_SQL),
    (PB.stock_book_valuation, PB.STOCK_BOOK_VALUATION_SQL),
    (PB.stock_book_by_day, PB.STOCK_BOOK_BY_DAY_SQL),
    (PB.book_unit_rebooking, PB.BOOK_UNIT_REBOOKING_SQL),
    (PX.line_tokens, PX.LINE_TOKENS_SQL),
    (PX.lines_with_needle, PX.LINES_WITH_NEEDLE_SQL),
    (PX.line_needle_counts, PX.LINE_NEEDLE_COUNTS_SQL),
    (PX.sorted_pairs, PX.SORTED_PAIRS_SQL),
    (PX.word_count_per_trigger, PX.WORD_COUNT_PER_TRIGGER_SQL),
    (PS.streaming_word_count, PX.STREAMING_WORD_COUNT_SQL),
    (PS.line_stream_read, PX.LINE_STREAM_READ_SQL),
    (PX.text_file_read, PX.TEXT_FILE_READ_SQL),
    (PX.safe_average, PX.SAFE_AVERAGE_SQL),
    (PM.message_decode, PM.MESSAGE_DECODE_SQL),
    (PM.people_message_parse, PM.PEOPLE_MESSAGE_PARSE_SQL),
    (PM.corrupt_trade_messages, PM.CORRUPT_TRADE_MESSAGES_SQL),
    (PM.message_chunks, PM.MESSAGE_CHUNKS_SQL),
    (PS.topic_read, PM.TOPIC_READ_SQL),
    (PS.topics_read, PM.TOPICS_READ_SQL),
    (PS.topic_pattern_read, PM.TOPIC_PATTERN_READ_SQL),
    (PS.topic_read_with_headers, PM.TOPIC_READ_WITH_HEADERS_SQL),
    (PS.trade_message_dedup, PM.TRADE_MESSAGE_DEDUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    report = diff(job(spark, tables), duck(tables), sql)
    assert report is None, report


def test_sorted_pairs_are_in_code_point_order(spark, tiny_dir):
    words = [r.word for r in PX.sorted_pairs(spark, tiny_dir).collect()]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_text_file_read_is_in_line_order(spark, tiny_dir):
    nos = [r.line_no for r in PX.text_file_read(spark, tiny_dir).collect()]
    assert nos == sorted(nos) and nos
