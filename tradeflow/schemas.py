"""One declaration per record type.

Codes are text and keep their leading zeros; money is ``decimal(17,2)``;
trade and book times carry no zone (``timestamp_ntz``) while broker times are
instants (``timestamp``).  Message forms (JSON field names and order) are
derived from these declarations, so each record type is stated only once.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(17, 2)
# price x volume of two decimal(17,2) values, exact
CLEAR_NET = T.DecimalType(35, 4)

TRADE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("securityId", T.StringType()),
    T.StructField("investorId", T.StringType()),
    T.StructField("tradeUnit", T.StringType()),
    T.StructField("counterpartyInvestorId", T.StringType()),
    T.StructField("counterpartyTradeUnit", T.StringType()),
    T.StructField("tradePrice", MONEY),
    T.StructField("tradeVolume", MONEY),
    T.StructField("tradeType", T.StringType()),
    T.StructField("tradeTime", T.TimestampNTZType()),
    T.StructField("tradedate", T.DateType()),
])
TRADE_COLUMNS = TRADE.fieldNames()

# Code columns of a trade and the longest text each may hold in the table.
TRADE_CODE_LENGTHS = {
    "securityId": 8,
    "investorId": 20,
    "tradeUnit": 8,
    "counterpartyInvestorId": 20,
    "counterpartyTradeUnit": 8,
    "tradeType": 20,
}

STOCK_BOOK = T.StructType([
    T.StructField("securityId", T.StringType()),
    T.StructField("investorId", T.StringType()),
    T.StructField("stockBookUnit", T.StringType()),
    T.StructField("remainingBalance", MONEY),
    T.StructField("remainingBalanceBefore", MONEY),
    T.StructField("transactionFlag", T.StringType()),
    T.StructField("bookdate", T.DateType()),
])
STOCK_BOOK_COLUMNS = STOCK_BOOK.fieldNames()
STOCK_BOOK_KEY = ["securityId", "investorId", "stockBookUnit"]
STOCK_BOOK_CODES = ["securityId", "investorId", "stockBookUnit", "transactionFlag"]

CARD_PAYMENT = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_card_type", T.StringType()),
    T.StructField("transaction_amount", MONEY),
    T.StructField("transaction_datetime", T.TimestampNTZType()),
])

PERSON = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("sex", T.StringType()),
])

# The columns a topic reader returns for each record.
HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])
TOPIC_COLUMNS = [f for f in TOPIC_RECORD.fieldNames() if f != "headers"]

# An enriched trade: the trade, its broker time, both booking units and the
# clearing amount.  This is also the field order of a published book record.
ENRICHED = T.StructType(
    TRADE.fields + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("bookUnit", T.StringType()),
        T.StructField("counterpartyBookUnit", T.StringType()),
        T.StructField("clearNet", CLEAR_NET),
    ])
ENRICHED_COLUMNS = ENRICHED.fieldNames()

# One party's signed view of a trade.
LEG_COLUMNS = ["id", "securityId", "investorId", "tradeUnit", "tradePrice",
               "tradeVolume", "tradeType", "tradeTime", "tradedate",
               "bookUnit", "clearNet"]

TRADE_LOAD = T.StructType(
    [T.StructField("load_line", T.LongType()),
     T.StructField("source_file", T.StringType()),
     T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TRADE_COLUMNS])

UNIT_MAP = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Topic names of the clearing system's feeds.
TRADE_TOPIC = "tradeDetail"
STOCK_BOOK_TOPIC = "tradingDetail"
CARD_TOPIC = "testtopic"
PEOPLE_TOPIC = "testtopic2"
BOOK_DETAIL_TOPIC = "bookDetail"
BOOK_SUM_TOPIC = "bookSum"
CLEAR_DETAIL_TOPIC = "clearDetail"
CARD_TOTALS_TOPIC = "outputtopic"

# Prefix of a trading unit's key in the unit map.
UNIT_KEY_PREFIX = "tradeUnit:"
