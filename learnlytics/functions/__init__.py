"""Column expressions shared by the batch and streaming jobs.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation, on batch and streaming frames alike.
"""

from learnlytics.functions.json_lines import is_json_object, is_json_object_sql, numbers_as_text_sql
from learnlytics.functions.values import (
    decode_register_source_sql,
    is_signed_integer_sql,
    lenient_decimal_sql,
    lenient_int_sql,
    mask_fullname_sql,
    mask_password_sql,
    mask_phone_sql,
    partition_day_to_date,
    play_seconds,
    play_seconds_sql,
    quote,
    round_half_up_ratio,
    score_segment,
    score_segment_sql,
    utc_day_of,
    utc_timestamp_sql,
)

__all__ = [
    "decode_register_source_sql", "is_json_object", "is_json_object_sql", "is_signed_integer_sql",
    "lenient_decimal_sql", "lenient_int_sql", "mask_fullname_sql", "mask_password_sql", "mask_phone_sql",
    "numbers_as_text_sql", "partition_day_to_date", "play_seconds", "play_seconds_sql", "quote",
    "round_half_up_ratio", "score_segment", "score_segment_sql", "utc_day_of", "utc_timestamp_sql",
]
