"""Plain-Python versions of the message jobs, row by row, for checking."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pandas as pd

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TRADE = ["id", "securityId", "investorId", "tradeUnit", "counterpartyInvestorId",
         "counterpartyTradeUnit", "tradePrice", "tradeVolume", "tradeType", "tradeTime",
         "tradedate"]


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def money(v):
    if v is None or isinstance(v, bool):
        return None
    s = v if isinstance(v, str) else str(v)
    if not NUMBER.fullmatch(s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    q = d.quantize(Decimal("0.01"))
    if q != d or abs(q) >= Decimal("1e15"):
        return None
    return q


def bigint(v):
    s = text(v)
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    n = int(s)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def timestamp(v):
    s = text(v)
    if s is None or not TIME.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def date(v):
    s = text(v)
    if s is None or not DATE.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d").date()
    except ValueError:
        return None


KINDS = {"money": money, "bigint": bigint, "timestamp_ntz": timestamp, "date": date,
         "string": text}


def parse(value: bytes | None, fields: list[tuple[str, str]]) -> dict:
    out = {n: None for n, _ in fields}
    if value is None:
        return out
    try:
        obj = json.loads(value.decode("utf-8"), parse_float=lambda s: s, parse_int=lambda s: s)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for n, k in fields:
        out[n] = KINDS[k](obj.get(n))
    return out


def topic_rows(tables_dir: str, topic: str) -> pd.DataFrame:
    log = pd.read_parquet(f"{tables_dir}/topic_log.parquet")
    return log[log.topic == topic]


def unit_map(tables_dir: str) -> dict:
    m = pd.read_parquet(f"{tables_dir}/unit_params.parquet")
    return dict(zip(m.key, m.value))
