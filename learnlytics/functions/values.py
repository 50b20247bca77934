"""Typing, masking and banding expressions.

Each expression exists as SQL text (``*_sql``, taking the SQL text of its
input) and as a :class:`Column` (taking a column name or SQL text).  Wide
projections are built from the text and sent to Spark in one
``selectExpr`` call rather than one call per sub-expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _text(c: str) -> str:
    # A plain name is quoted; anything else is taken as SQL text already.
    return quote(c) if c.replace("_", "").isalnum() else c


def lenient_int_sql(x: str, target: str = "int") -> str:
    """SQL for a JSON number or numeric string as an integer, fraction truncated; NULL if not numeric.

    The text goes through a wide decimal first, so ``"7"``, ``" 7 "`` and
    ``"7.9"`` all give 7 where a direct cast to int would refuse ``"7.9"``.
    """
    return f"try_cast(try_cast({x} as decimal(38,18)) as {target})"




def lenient_decimal_sql(x: str, precision: int, scale: int) -> str:
    """SQL for numeric text as a decimal rounded half up to ``scale`` places; NULL if not numeric or too large."""
    return f"try_cast({x} as decimal({precision},{scale}))"



def utc_timestamp_sql(x: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> str:
    """SQL for text in ``pattern`` read as a UTC time, whatever the session time zone; NULL if it does not parse."""
    return f"try_to_timestamp(concat({x}, ' UTC'), '{pattern} z')"



def is_signed_integer_sql(x: str) -> str:
    """SQL test for an optionally signed run of decimal digits with no spaces."""
    return f"({x} rlike '^[+-]?[0-9]+\\\\z')"



def mask_fullname_sql(x: str) -> str:
    """First character followed by ``xx``; an empty name gives ``xx``, NULL stays NULL."""
    return f"concat(substring({x}, 1, 1), 'xx')"


def mask_phone_sql(x: str) -> str:
    """Characters 1-3, five asterisks, characters 8-11; shorter than 11 characters becomes all asterisks."""
    return (f"CASE WHEN length({x}) >= 11 THEN concat(substring({x}, 1, 3), '*****', substring({x}, 8, 4)) "
            f"ELSE repeat('*', length({x})) END")


def mask_password_sql(x: str) -> str:
    """Six asterisks; NULL stays NULL."""
    return f"CASE WHEN {x} IS NOT NULL THEN '******' END"





# Registration channel codes of the member log and their names.
REGISTER_SOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}


def decode_register_source_sql(x: str) -> str:
    """The channel name for a registration source code; anything else, NULL included, is ``other``."""
    whens = " ".join(f"WHEN {x} = '{code}' THEN '{name}'" for code, name in REGISTER_SOURCE_NAMES.items())
    return f"CASE {whens} ELSE 'other' END"



# Score bands of the paper reports: (lower bound, upper bound, label); the
# first band includes its lower bound, every band includes its upper bound.
SCORE_BANDS = [(0, 20, "0-20"), (20, 40, "20-40"), (40, 60, "40-60"), (60, 80, "60-80"), (80, 100, "80-100")]


def score_segment_sql(x: str) -> str:
    """The band label of a score; scores outside [0, 100] and NULL give NULL."""
    whens = []
    for i, (low, high, label) in enumerate(SCORE_BANDS):
        lower = f"{x} >= {low}" if i == 0 else f"{x} > {low}"
        whens.append(f"WHEN {lower} AND {x} <= {high} THEN '{label}'")
    return f"CASE {' '.join(whens)} END"


def score_segment(score: str) -> Column:
    return F.expr(score_segment_sql(_text(score)))


def partition_day_to_date(day: str) -> Column:
    """A ``yyyyMMdd`` partition day as a date; NULL when it is not a valid day."""
    return F.expr(f"try_to_date({_text(day)}, 'yyyyMMdd')")


def utc_day_of(ts: str) -> Column:
    """The UTC day of a timestamp as ``yyyyMMdd``, independent of the session time zone."""
    return F.expr(f"date_format(to_utc_timestamp({_text(ts)}, current_timezone()), 'yyyyMMdd')")


def play_seconds_sql(ts: str, te: str) -> str:
    """Wall-clock seconds of a playback event: ``te - ts`` milliseconds over 1000, truncated toward zero."""
    return f"CAST(({te} - {ts}) div 1000 AS BIGINT)"


def play_seconds(ts: str, te: str) -> Column:
    return F.expr(play_seconds_sql(_text(ts), _text(te)))


def round_half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals, exactly.

    Both sides are whole numbers; the rounding is done in integer arithmetic
    (``(2 * 10**places * |n| + d) div (2 * d)``) so a large group never
    suffers a double rounding.  NULL when the denominator is 0 or NULL.
    """
    scale = 10 ** places
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    top = F.abs(n) * F.lit(2 * scale) + d
    bottom = d * F.lit(2)
    quotient = (top - top % bottom) / bottom
    signed = F.when(n < 0, -quotient).otherwise(quotient)
    return F.when(d > 0, signed / F.lit(scale))
