"""Recognising and reading flat JSON log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(line: Column | str) -> Column:
    """True when the line is one JSON object, possibly ``{}``, with optional surrounding white space.

    ``json_object_keys`` is NULL for blank, cut-off, array, scalar and ``null``
    lines.  It stops at the end of the first object, so the line must also be
    the only element when read as the inside of an array: this rejects a
    second object or stray text after it.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.json_object_keys(line).isNotNull() & (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1)


def is_json_object_sql(x: str) -> str:
    """SQL form of :func:`is_json_object`."""
    return f"(json_object_keys({x}) IS NOT NULL AND coalesce(json_array_length(concat('[', {x}, ']')) = 1, false))"


# A number with a fraction or an exponent, as the value of a key.
_FRACTION = r":\s*-?[0-9]+[.eE]"
# What stands before a number of the outer object: keys, texts and other values, skipped as a whole.
_BEFORE_NUMBER = r"""\G((?:^\s*+\{)?(?:[^"{}\[\]:]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?[0-9]))*+:\s*+)"""
_NUMBER = r"(-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"


def numbers_as_text_sql(x: str) -> str:
    """SQL for a flat JSON object with its numbers in quotes, so that reading them as text keeps every character.

    A JSON parser turns ``1.50`` into ``1.5`` and ``1e3`` into ``1000.0``.  Only lines that hold
    such a number are changed; numbers inside or after a nested object or array stay as they are.
    """
    return f"CASE WHEN {x} RLIKE r'{_FRACTION}' THEN regexp_replace({x}, r'{_BEFORE_NUMBER}{_NUMBER}', '$1\"$2\"') ELSE {x} END"
