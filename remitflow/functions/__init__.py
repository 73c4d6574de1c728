"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from remitflow.functions.calendar import day_label, iso_dow, is_weekend
from remitflow.functions.keyed import keyed_bucket, keyed_uniform, keyed_unit
from remitflow.functions.money import money_mean, money_sum, to_minor_units
from remitflow.functions.parsing import (
    canonical_customer_id, is_missing_customer, parse_line_timestamp)
from remitflow.functions.rounding import round_away, round_even, round_exact

__all__ = [
    "canonical_customer_id", "day_label", "is_missing_customer", "is_weekend",
    "iso_dow", "keyed_bucket", "keyed_uniform", "keyed_unit", "money_mean",
    "money_sum", "parse_line_timestamp", "round_away", "round_even",
    "round_exact", "to_minor_units",
]
