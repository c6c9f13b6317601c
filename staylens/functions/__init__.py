"""Column expressions shared by every job: dates, months, keys and rounding."""

from staylens.functions.dates import (
    cast_date,
    days_in_month,
    has_date_shape,
    is_blank,
    lenient_date,
    month_label,
    month_index,
    month_index_label,
    month_index_span,
    month_labels,
    month_start,
    months_between_starts,
    stay_month_span,
    strict_date,
)
from staylens.functions.decimals import two_place_decimal
from staylens.functions.keys import hotel_key, is_canonical_key, normalized_text
from staylens.functions.sql_functions import MONTH_FUNCTION_NAME, register_month_function

__all__ = [
    "MONTH_FUNCTION_NAME",
    "cast_date",
    "has_date_shape",
    "days_in_month",
    "hotel_key",
    "is_blank",
    "is_canonical_key",
    "lenient_date",
    "month_label",
    "month_index",
    "month_index_label",
    "month_index_span",
    "month_labels",
    "month_start",
    "months_between_starts",
    "normalized_text",
    "register_month_function",
    "stay_month_span",
    "strict_date",
    "two_place_decimal",
]
