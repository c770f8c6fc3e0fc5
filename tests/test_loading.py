"""The trade message load against a message-by-message version."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tradeflow.operators import messages as M
from tradeflow.plans import streams as PS
from tradeflow.schemas import TOPIC_RECORD, TRADE, TRADE_CODE_LENGTHS, TRADE_COLUMNS, TRADE_TOPIC
from tradeflow.streaming.loading import conflicting_trades, loaded_trades, start_trade_load
from tradeflow.streaming.runner import drain


def plain_load(messages, stored_ids):
    """Kept trade per id, ids delivered with several values, and rejected places.
    ``messages`` are (timestamp, partition, offset, value)."""
    trades, variants, rejected = {}, {}, set()
    for timestamp, partition, offset, value in sorted(messages, key=lambda m: m[:3]):
        p = brute.parse(value, M.TRADE_FIELDS)
        for c in TRADE_CODE_LENGTHS:
            p[c] = p[c] and p[c].rstrip(" ")
        if (any(p[c] is None for c in TRADE_COLUMNS if c not in ("tradeTime", "tradedate"))
                or any(len(p[c]) > n for c, n in TRADE_CODE_LENGTHS.items())):
            rejected.add((partition, offset))
            continue
        row = tuple(p[c] for c in TRADE_COLUMNS)
        variants.setdefault(p["id"], set()).add(row)
        if p["id"] not in stored_ids:
            trades.setdefault(p["id"], row)
    return trades, variants, rejected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_log(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    log = brute.topic_rows(tables, TRADE_TOPIC)
    stored = set(pq.read_table(f"{tables}/trade_detail.parquet", columns=["id"])["id"].to_pylist())
    want, _, _ = plain_load(log[["timestamp", "partition", "offset", "value"]].itertuples(index=False, name=None), stored)
    got = {r.id: tuple(r) for r in PS.trade_message_load(spark, tables).collect()}
    assert got == want


VALUE = ('{{"id": {id}, "securityId": "{code}", "investorId": "I1  ", "tradeUnit": " ", "counterpartyInvestorId": "I2", '
         '"counterpartyTradeUnit": "000009", "tradePrice": {price}, "tradeVolume": 5, "tradeType": "auction", '
         '"tradeTime": "None"}}')
# Messages made up for the test, in order of broker time: retries, an id that comes
# back with other values, an id of the stored table with the same and with other
# values, and messages that the table can't hold.
MESSAGES = [VALUE.format(id=i, code=c, price=p) for i, c, p in [
    (1, "600100", 2), (1, "600100", 2), (2, "600100", 3), (2, "600100", 4), (2, "600100  ", 3), (2, "600100", 4),
    (3, "600100", 7), (3, "600100", 8), (5_000_000, "000777", 1), (4, "123456789", 1), (6, "600100", '"n/a"')]]
MESSAGES += ["{broken", "", None, '{"id": 7}']


@pytest.mark.parametrize("order", ["forward", "backward", "odd ones last"])
def test_any_order_and_a_restart(spark, scratch, order):
    rows = [(None, None if v is None else bytearray(v.encode()), TRADE_TOPIC, i % 2, i, i, 0, None) for i, v in enumerate(MESSAGES)]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                      "seconds long, timestampType int, headers array<struct<key: string, value: binary>>")
    log = log.withColumn("timestamp", F.timestamp_seconds("seconds")).select(*TOPIC_RECORD.fieldNames())
    numbers = list(range(len(rows)))
    read = {"forward": numbers, "backward": numbers[::-1], "odd ones last": numbers[::2] + numbers[1::2]}[order]
    stored = spark.createDataFrame(
        [(3, "600100 ", "I1", "", "I2", "000009", brute.money("7"), brute.money("5"), "auction", None, None)], TRADE)
    start = lambda: start_trade_load(
        spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/log"),
        stored, f"{scratch}/out", f"{scratch}/checkpoint", span=1000)
    for part in (read[:4], read[4:9], read[9:]):
        log.where(F.col("offset").isin(part)).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        drain([start()])
    drain([start()])  # nothing new

    want, _, rejected = plain_load([(i, i % 2, i, None if v is None else v.encode()) for i, v in enumerate(MESSAGES)], {3})
    assert {r.id: tuple(r) for r in loaded_trades(spark, f"{scratch}/out").collect()} == want
    found = spark.read.parquet(f"{scratch}/out/rejected").collect()
    assert {(r.partition, r.offset) for r in found} == rejected and len(found) == len(rejected)
    assert {r.offset: r.reason for r in found} == {
        9: "securityId", 10: "tradePrice", 11: "malformed", 12: "empty", 13: "null", 14: "securityId"}
    conflicts = {(r.id, int(r.tradePrice)): (r.first.offset, r.deliveries) for r in conflicting_trades(spark, f"{scratch}/out").collect()}
    assert conflicts == {(2, 4): (3, 2), (3, 8): (7, 1)}
