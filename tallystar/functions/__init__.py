"""Column builders: text cleaning, parsing, exact money and label formatting."""

from tallystar.functions.money import round_money, safe_ratio, sum_money
from tallystar.functions.parse import (
    is_decimal_text, parse_date, parse_decimal, parse_integer,
)
from tallystar.functions.text import (
    blank_to_null, normalize_status, strip_unicode, title_letter_runs,
)

__all__ = [
    "blank_to_null", "is_decimal_text", "normalize_status", "parse_date",
    "parse_decimal", "parse_integer", "round_money", "safe_ratio",
    "strip_unicode", "sum_money", "title_letter_runs",
]
