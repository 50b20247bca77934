"""Parsing stream messages into typed events.

Each cleaner takes frames of ``partition, offset, timestamp, value`` and
works on batch and streaming frames alike.  Cleaners that can reject
messages return the kept events and a quarantine of the rest, both with the
message columns named by ``keep``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from learnlytics.functions import is_json_object_sql, is_signed_integer_sql, lenient_int_sql, numbers_as_text_sql, quote


# What identifies a message.
POSITION = ("partition", "offset")


class Events(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


# The value's tab-separated fields.  Trailing tabs are removed first, so a
# line ending in empty fields does not count them; empty inner fields count.
TSV_FIELDS = "split(regexp_replace(value, '\\t+$', ''), '\\t', -1)"


# Registration platform codes and their names.
REGISTER_PLATFORMS = {"1": "PC", "2": "APP"}


def clean_register_events(messages: DataFrame) -> DataFrame:
    """Registrations: tab lines of exactly three fields, with the platform named from field 2.

    ``1`` is PC, ``2`` APP and anything else Other; ``uid`` is field 1.
    """
    whens = " ".join(f"WHEN f[1] = '{code}' THEN '{name}'" for code, name in REGISTER_PLATFORMS.items())
    return (
        messages.selectExpr("partition", "offset", "timestamp", f"{TSV_FIELDS} AS f")
        .where("size(f) = 3")
        .selectExpr("partition", "offset", "timestamp", "f[0] AS uid", f"CASE {whens} ELSE 'Other' END AS app_name")
    )


def clean_answer_events(messages: DataFrame, keep: Sequence[str] = POSITION) -> Events:
    """Answers: tab lines of exactly six fields whose user, course and point ids are integers.

    Lines with another field count are dropped; lines whose ids are not
    optionally signed integers go to quarantine.  ``questionid``, ``istrue``
    and ``createtime`` stay text.
    """
    fields = messages.selectExpr(*keep, "value", f"{TSV_FIELDS} AS f").where("size(f) = 6")
    ids = {"userid": "f[0]", "courseid": "f[1]", "pointid": "f[2]"}
    good = " AND ".join(f"({is_signed_integer_sql(x)} AND try_cast({x} AS INT) IS NOT NULL)" for x in ids.values())
    flagged = fields.selectExpr("*", f"coalesce({good}, false) AS _ok")
    rows = flagged.where("_ok").selectExpr(
        *keep, *[f"CAST({x} AS INT) AS {n}" for n, x in ids.items()],
        "f[3] AS questionid", "f[4] AS istrue", "f[5] AS createtime",
    )
    quarantine = flagged.where("NOT _ok").selectExpr(
        *keep, "value", "'non-integer user, course or point id' AS reason")
    return Events(rows, quarantine)


PAGE_KEYS = ["uid", "app_id", "device_id", "ip", "last_page_id", "page_id", "next_page_id"]
PAGE_IDS = ["last_page_id", "page_id", "next_page_id"]


def clean_page_events(messages: DataFrame, keep: Sequence[str] = POSITION) -> Events:
    """Page views: JSON objects with three non-empty integer page ids.

    The seven keys are read as text; a missing key gives ``''`` and a JSON
    null NULL.  Messages with an empty page id are dropped; a page id that is
    NULL or not an optionally signed integer sends the message to quarantine.
    """
    fields = ", ".join(f"_p{i}" for i in range(len(PAGE_KEYS)))
    keys = ", ".join(f"'{k}'" for k in PAGE_KEYS)
    parsed = messages.where(is_json_object_sql("value")).selectExpr(
        *keep, "value", "json_object_keys(value) AS _keys",
        f"json_tuple({numbers_as_text_sql('value')}, {keys}) AS ({fields})",
    )
    texts = [f"CASE WHEN array_contains(_keys, '{k}') THEN _p{i} ELSE '' END AS {k}" for i, k in enumerate(PAGE_KEYS)]
    typed = parsed.selectExpr(*keep, "value", *texts)
    not_empty = typed.where(" AND ".join(f"coalesce({k} <> '', true)" for k in PAGE_IDS))
    good = " AND ".join(
        f"({k} IS NOT NULL AND {is_signed_integer_sql(k)} AND try_cast({k} AS INT) IS NOT NULL)" for k in PAGE_IDS
    )
    flagged = not_empty.selectExpr("*", f"coalesce({good}, false) AS _ok")
    rows = flagged.where("_ok").selectExpr(
        *keep, "uid", "app_id", "device_id", "ip", *[f"CAST({k} AS INT) AS {k}" for k in PAGE_IDS]
    )
    quarantine = flagged.where("NOT _ok").selectExpr(*keep, "value", "'bad page id' AS reason")
    return Events(rows, quarantine)


# Playback fields: (output column, JSON key, type).
LEARN_FIELDS = [
    ("userid", "uid", "int"), ("cwareid", "cwareid", "int"), ("videoid", "videoid", "int"),
    ("chapterid", "chapterid", "int"), ("edutypeid", "edutypeid", "int"), ("subjectid", "subjectid", "int"),
    ("sourcetype", "sourceType", "string"), ("speed", "speed", "int"), ("ts", "ts", "bigint"),
    ("te", "te", "bigint"), ("ps", "ps", "int"), ("pe", "pe", "int"),
]


def clean_learn_events(messages: DataFrame, keep: Sequence[str] = POSITION) -> Events:
    """Playback events: JSON objects with numeric ids, times and positions.

    A number or numeric string is truncated to an integer; missing or null
    gives 0.  Values that are not JSON objects, numeric fields holding other
    text, and events with ``pe < ps`` or ``te < ts`` go to quarantine.
    ``sourcetype`` is the ``sourceType`` text as sent.
    """
    fields = ", ".join(f"_l{i}" for i in range(len(LEARN_FIELDS)))
    keys = ", ".join(f"'{k}'" for _, k, _ in LEARN_FIELDS)
    obj = is_json_object_sql("value")
    parsed = messages.selectExpr(
        *keep, "value", f"coalesce({obj}, false) AS _obj",
        f"json_tuple(value, {keys}) AS ({fields})",
    )
    typed, bad = [], []
    for i, (col, _, dtype) in enumerate(LEARN_FIELDS):
        raw = f"_l{i}"
        if dtype == "string":
            typed.append(f"{raw} AS {quote(col)}")
            continue
        value = lenient_int_sql(raw, dtype)
        typed.append(f"coalesce({value}, 0) AS {quote(col)}")
        bad.append(f"({raw} IS NOT NULL AND {value} IS NULL)")
    flagged = parsed.selectExpr(
        *keep, "value", "_obj", *typed, f"({' OR '.join(bad)}) AS _non_numeric"
    ).selectExpr(
        "*",
        "CASE WHEN NOT _obj THEN 'not a JSON object' "
        "WHEN _non_numeric THEN 'non-numeric field' "
        "WHEN pe < ps OR te < ts THEN 'reversed range or time' END AS reason",
    )
    rows = flagged.where("reason IS NULL").select(*keep, *[c for c, _, _ in LEARN_FIELDS])
    quarantine = flagged.where("reason IS NOT NULL").select(*keep, "value", "reason")
    return Events(rows, quarantine)
