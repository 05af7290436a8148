"""Column expressions: lenient parsing, keys, labels, text rules and calendar parts."""

from transitstar.functions.keys import (
    TRIP_OUTCOME_DEFAULT,
    TRIP_OUTCOME_LABELS,
    decode,
    instant,
    run_id_for,
    surrogate_key,
    to_micros,
    trip_outcome,
)
from transitstar.functions.parsing import (
    clock_minutes,
    date_key,
    decimal_number,
    is_run_id_shape,
    iso_weekday,
    key_to_date,
    lenient_int,
    month_key,
    run_ts,
    trip_date,
    trip_date_key,
    utc_date,
)
from transitstar.functions.text import (
    has_replacement_char,
    normalize_name,
    normalize_name_col,
    normalize_reason,
    split_outside_quotes,
    unquote_field,
)

__all__ = [
    "TRIP_OUTCOME_DEFAULT",
    "TRIP_OUTCOME_LABELS",
    "clock_minutes",
    "date_key",
    "decimal_number",
    "decode",
    "has_replacement_char",
    "instant",
    "is_run_id_shape",
    "iso_weekday",
    "key_to_date",
    "lenient_int",
    "month_key",
    "normalize_name",
    "normalize_name_col",
    "normalize_reason",
    "run_id_for",
    "run_ts",
    "split_outside_quotes",
    "surrogate_key",
    "to_micros",
    "trip_date",
    "trip_date_key",
    "trip_outcome",
    "unquote_field",
    "utc_date",
]
