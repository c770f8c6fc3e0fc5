"""Column expressions built from Spark's own functions.

Everything here returns a ``Column`` and stays inside whole-stage code
generation: no Python runs per row.
"""

from tradeflow.functions.codes import prefixed_key, rtrim_spaces
from tradeflow.functions.money import (clear_net, exact_money, money_text_valid,
                                       negate)
from tradeflow.functions.text import capitalize_words, tokens
from tradeflow.functions.times import strict_date, strict_timestamp_ntz
from tradeflow.functions.ratio import safe_average
from tradeflow.functions.jsonenc import json_value, JSON_WRITE_OPTIONS

__all__ = [
    "prefixed_key", "rtrim_spaces", "clear_net", "exact_money",
    "money_text_valid", "negate", "capitalize_words", "tokens", "strict_date",
    "strict_timestamp_ntz", "safe_average", "json_value", "JSON_WRITE_OPTIONS",
]
