"""Turning raw log lines into typed, cleaned rows.

One spec-driven loader serves every cleaned table: keep the lines that are
JSON objects, read each key as text in one parse, then type the text.
Nothing is deduplicated: a line shipped twice gives two rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from learnlytics.functions import (
    decode_register_source_sql,
    is_json_object_sql,
    lenient_decimal_sql,
    lenient_int_sql,
    mask_fullname_sql,
    mask_password_sql,
    mask_phone_sql,
    numbers_as_text_sql,
    quote,
    utc_timestamp_sql,
)
from learnlytics.sources.logs import LogSpec


class Cleaned(NamedTuple):
    """Typed rows, the lines set aside with the reason, and how to free the parsed lines if kept."""

    rows: DataFrame
    quarantine: DataFrame
    release: Callable[[], None] = lambda: None


def _typed_sql(raw: str, dtype: str, spec: LogSpec, name: str) -> str:
    if dtype == "string":
        return raw
    if dtype == "int":
        value = lenient_int_sql(raw)
        return f"coalesce({value}, 0)" if spec.strict_ints else value
    if dtype.startswith("decimal"):
        precision, scale = (int(x) for x in dtype[len("decimal("):-1].split(","))
        value = lenient_decimal_sql(raw, precision, scale)
        if name in spec.defaults:
            value = f"CASE WHEN {raw} IS NULL THEN CAST('{spec.defaults[name]}' AS {dtype}) ELSE {value} END"
        return value
    if dtype == "timestamp":
        return utc_timestamp_sql(raw)
    raise ValueError(f"unknown column type {dtype!r}")


def _output_sql(spec: LogSpec, name: str) -> str:
    """The final expression of an output column over the typed columns."""
    col = quote(name)
    if spec.table == "dwd_member" and name == "fullname":
        return mask_fullname_sql(col)
    if spec.table == "dwd_member" and name == "phone":
        return mask_phone_sql(col)
    if spec.table == "dwd_member" and name == "password":
        return mask_password_sql(col)
    if name == "regsourcename" and name in spec.derived:
        return decode_register_source_sql(quote("regsource"))
    return col


def clean_log(lines: DataFrame, spec: LogSpec, keep_parsed: bool = False) -> Cleaned:
    """Type the lines of one log into the rows of ``spec.table``.

    ``lines`` has a ``line`` column.  Lines that are not one JSON object go to
    quarantine; with strict ints, so does a line whose int field holds
    non-numeric text.  Each projection is one ``selectExpr`` of SQL text.  With
    ``keep_parsed`` all parsed lines are kept on executor disk so that writing
    the rows and the quarantine parses the log once; call ``release`` afterwards.
    """
    keys = list(dict.fromkeys(k for name, _ in spec.read_columns for k in spec.json_keys(name)))
    fields = {k: f"_k{i}" for i, k in enumerate(keys)}
    key_list = ", ".join("'" + k.replace("'", "\\'") + "'" for k in keys)
    is_object = f"coalesce({is_json_object_sql('line')}, false)"

    def raw(name: str) -> str:
        cols = [fields[k] for k in spec.json_keys(name)]
        return cols[0] if len(cols) == 1 else f"coalesce({', '.join(cols)})"

    typed = [f"{_typed_sql(raw(n), t, spec, n)} AS {quote(n)}" for n, t in spec.read_columns]
    flags = [f"CASE WHEN {raw(n)} IS NOT NULL AND {lenient_int_sql(raw(n))} IS NULL THEN '{n}' END"
             for n, t in spec.read_columns if t == "int" and spec.strict_ints]
    bad = f"filter(array({', '.join(flags)}), f -> f IS NOT NULL)" if flags else "CAST(array() AS array<string>)"

    def parsed(source: DataFrame, is_object: str) -> DataFrame:
        return source.selectExpr(
            "line", f"{is_object} AS _object", f"json_tuple({numbers_as_text_sql('line')}, {key_list}) AS ({', '.join(fields.values())})",
        ).selectExpr("line", "_object", *typed, f"{bad} AS _bad")

    def rejected(lines: DataFrame, reason: str) -> DataFrame:
        return lines.selectExpr(f"'{spec.table}' AS table_name", "line", f"{reason} AS reason")

    outputs = [f"{_output_sql(spec, n)} AS {quote(n)}" for n in spec.names]
    not_numeric = "concat('non-numeric int field: ', array_join(_bad, ','))"
    if keep_parsed:
        kept = parsed(lines, is_object).persist(StorageLevel.DISK_ONLY)
        return Cleaned(
            kept.where("_object AND size(_bad) = 0").selectExpr(*outputs),
            rejected(kept.where("NOT _object OR size(_bad) > 0"),
                     f"CASE WHEN _object THEN {not_numeric} ELSE 'not a JSON object' END"),
            kept.unpersist)
    objects = parsed(lines.where(is_object), "true")
    return Cleaned(
        objects.where("size(_bad) = 0").selectExpr(*outputs),
        rejected(objects.where("size(_bad) > 0"), not_numeric)
        .unionAll(rejected(lines.where(f"NOT {is_object}"), "'not a JSON object'")))
