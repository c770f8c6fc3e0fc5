"""Message encodings read back to the rows they came from."""

from decimal import Decimal

from pyspark.sql import functions as F

from tradeflow.functions.jsonenc import json_value
from tradeflow.plans import clearing as PC
from tradeflow.plans import messages as PM
from tradeflow.schemas import ENRICHED
from tradeflow.streaming import clearing as SC


def test_book_detail_values_read_back_with_nulls_written(spark, odd_dir):
    msgs = PM.book_detail_encode(spark, odd_dir)
    detail = SC.book_detail(PM.topic(spark, odd_dir, "tradeDetail"), PC.unit_map(spark, odd_dir))
    back = msgs.select("partition", "offset", "key",
                       F.from_json("value", ENRICHED).alias("v")).select("partition", "offset",
                                                                         "key", "v.*")
    assert back.count() == detail.count()
    diff = back.drop("key").exceptAll(detail)
    assert diff.count() == 0
    # every value names all fifteen fields, nulls included
    keys = msgs.select(F.json_object_keys("value").alias("k")).distinct().collect()
    assert [r.k for r in keys] == [ENRICHED.fieldNames()]
    assert back.where(F.col("id").isNull() & F.col("key").isNotNull()).count() == 0


def test_totals_values_keep_every_digit(spark, tiny_dir):
    rows = [("A", Decimal("12000000.00")), ("B", Decimal("999999999999999999999999.99")),
            (None, Decimal("-0.10")), ("C\"q\\", None)]
    df = spark.createDataFrame(rows, "securityId string, total_transaction_amount decimal(27,2)")
    enc = SC.totals_messages(df, "securityId")
    values = {r.key: r.value for r in enc.collect()}
    assert values["A"] == '{"securityId":"A","total_transaction_amount":12000000.00}'
    assert '999999999999999999999999.99' in values["B"]
    back = enc.select(F.from_json("value", df.schema).alias("v")).select("v.*")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    stored = PC.totals_encode(spark, tiny_dir)
    assert stored.where(F.col("value").isNull()).count() == 0
    assert stored.count() == PC.volume_by_security(spark, tiny_dir).count()


def test_json_value_escapes_strings(spark):
    # made-up text with quotes, backslashes and non-ASCII letters
    df = spark.createDataFrame([('a"b\\c ß\n', None)], "s string, n string")
    v = df.select(json_value("s", "n").alias("v")).first().v
    import json
    assert json.loads(v) == {"s": 'a"b\\c ß\n', "n": None}
