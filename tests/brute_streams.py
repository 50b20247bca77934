"""Plain-Python derivations of the stream results from the raw messages."""

import collections
import json
import re
from decimal import Decimal, InvalidOperation

INTEGER = re.compile(r"^[+-]?[0-9]+$")
IPV4 = re.compile(r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$")


def answers(messages):
    out = []
    for _, _, _, value in messages:
        if value is None:
            continue
        f = re.sub("\t+$", "", value).split("\t")
        if len(f) == 6 and all(INTEGER.match(x) and -2 ** 31 <= int(x) < 2 ** 31 for x in f[:3]):
            out.append((int(f[0]), int(f[1]), int(f[2]), f[3], f[4], f[5]))
    return out


def point_history_and_mastery(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[:3]].append(r)
    history, mastery = [], []
    for key, rs in groups.items():
        questions = sorted({r[3] for r in rs})
        first = min(r[5] for r in rs)
        history.append((*key, questions, first))
        total, right = len(rs), sum(1 for r in rs if r[4] == "1")
        rate = right / total
        mastery.append((*key, total, len(questions), right, rate, len(questions) / 30 * rate, first))
    return history, mastery


def pages(messages):
    out = []
    for partition, offset, _, value in messages:
        try:
            obj = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue

        def text(k):
            if k not in obj:
                return ""
            v = obj[k]
            return None if v is None else (v if isinstance(v, str) else json.dumps(v))

        ids = [text(k) for k in ("last_page_id", "page_id", "next_page_id")]
        if any(x == "" for x in ids) or any(x is None or not INTEGER.match(x) for x in ids):
            continue
        out.append((partition, offset, text("ip"), *map(int, ids)))
    return out


def province(ip, blocks):
    m = IPV4.match(ip) if isinstance(ip, str) else None
    if not m or any(int(x) > 255 for x in m.groups()):
        return "unknown"
    n = sum(int(x) << s for x, s in zip(m.groups(), (24, 16, 8, 0)))
    for start, end, region in blocks:
        if start <= n <= end:
            parts = region.split("|")
            return parts[2] if len(parts) > 2 else None
    return "unknown"


def playback(messages):
    fields = [("userid", "uid"), ("cwareid", "cwareid"), ("videoid", "videoid"), ("chapterid", "chapterid"),
              ("edutypeid", "edutypeid"), ("subjectid", "subjectid"), ("speed", "speed"), ("ts", "ts"),
              ("te", "te"), ("ps", "ps"), ("pe", "pe")]
    out = []
    for _, _, _, value in messages:
        try:
            obj = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        row, bad = {}, False
        for col, key in fields:
            v = obj.get(key)
            if v is None:
                row[col] = 0
                continue
            try:
                if isinstance(v, bool):
                    raise InvalidOperation
                row[col] = int(Decimal(str(v).strip()))
            except InvalidOperation:
                bad = True
        if bad or row["pe"] < row["ps"] or row["te"] < row["ts"]:
            continue
        st = obj.get("sourceType")
        row["sourcetype"] = None if st is None else (st if isinstance(st, str) else json.dumps(st))
        out.append(row)
    return out


def merged(ranges):
    out = []
    for ps, pe in sorted(ranges):
        if out and ps <= out[-1][1]:
            out[-1][1] = max(out[-1][1], pe)
        else:
            out.append([ps, pe])
    return out
