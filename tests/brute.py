"""Plain-Python derivations of job results, used as independent checks."""

import collections
import datetime
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return Decimal(str(v))
    if isinstance(v, str):
        try:
            return Decimal(v.strip())
        except InvalidOperation:
            return None
    return None


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def clean_lines(spec, lines):
    """Rows of ``spec.table`` from raw lines, and the number of quarantined lines."""
    out, quarantined = [], 0
    for line in lines:
        try:
            obj = json.loads(line)
        except (ValueError, TypeError):
            obj = None
        if not isinstance(obj, dict):
            quarantined += 1
            continue
        row, bad = {}, False
        for name, dtype in spec.columns:
            if name in spec.derived:
                continue
            value = next((obj[k] for k in spec.json_keys(name) if obj.get(k) is not None), None)
            if dtype == "string":
                row[name] = text(value)
            elif dtype == "int":
                if value is None:
                    row[name] = 0 if spec.strict_ints else None
                else:
                    n = number(value)
                    bad |= n is None and spec.strict_ints
                    row[name] = None if n is None else int(n)
            elif dtype.startswith("decimal"):
                precision, scale = map(int, dtype[8:-1].split(","))
                if value is None:
                    row[name] = Decimal(spec.defaults[name]) if name in spec.defaults else None
                else:
                    n = number(value)
                    r = None if n is None else n.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
                    row[name] = r if r is not None and abs(r) < Decimal(10) ** (precision - scale) else None
            else:
                try:
                    row[name] = datetime.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
                except (TypeError, ValueError):
                    row[name] = None
        if bad:
            quarantined += 1
            continue
        if spec.table == "dwd_member":
            f, p = row["fullname"], row["phone"]
            row["fullname"] = None if f is None else f[:1] + "xx"
            row["phone"] = None if p is None else (p[:3] + "*****" + p[7:11] if len(p) >= 11 else "*" * len(p))
            row["password"] = None if row["password"] is None else "******"
        if "regsourcename" in spec.derived:
            row["regsourcename"] = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}.get(row["regsource"], "other")
        out.append(tuple(row[n] for n in spec.names))
    return out, quarantined


def member_wide(columns, member, regtype, ad, site, pay, vip):
    """The member wide table by expanding every join and aggregating each member, site and day."""
    def group(rows, key):
        out = collections.defaultdict(list)
        for r in rows:
            out[key(r)].append(r)
        return out

    regs = group(regtype, lambda r: (r["uid"], r["dn"]))
    ads = group(ad, lambda r: (r["adid"], r["dn"]))
    sites = group(site, lambda r: (r["siteid"], r["dn"]))
    pays = group(pay, lambda r: (r["uid"], r["dn"]))
    tiers = group(vip, lambda r: (r["vip_id"], r["dn"]))

    def amount(p):
        try:
            return Decimal(p["paymoney"].strip()).quantize(Decimal("0.0001"))
        except (AttributeError, InvalidOperation):
            return None

    found = collections.defaultdict(list)
    for m in member:
        dn = m["dn"]
        for r in (regs[(m["uid"], dn)] if dn is not None else []) or [None]:
            for a in (ads[(m["ad_id"], dn)] if dn is not None else []) or [None]:
                ws = sites[(r["websiteid"], dn)] if r and dn is not None and r["websiteid"] is not None else []
                for w in ws or [None]:
                    for p in (pays[(m["uid"], dn)] if dn is not None else []) or [None]:
                        for v in (tiers[(p["vip_id"], dn)] if p and dn is not None else []) or [None]:
                            row = {c: m.get(c) for c in ("uid", "ad_id", "fullname", "iconurl", "lastlogin",
                                                           "mailaddr", "memberlevel", "password", "phone", "qq",
                                                           "register", "regupdatetime", "unitname", "userip",
                                                           "zipcode", "dt", "dn")}
                            for c in ("appkey", "appregurl", "bdp_uuid", "domain", "isranreg", "regsource",
                                      "regsourcename"):
                                row[c] = r and r[c]
                            row["reg_createtime"] = r and r["createtime"]
                            row["adname"] = a and a["adname"]
                            for c, src in (("siteid", "siteid"), ("sitename", "sitename"), ("siteurl", "siteurl"),
                                           ("site_delete", "delete"), ("site_createtime", "createtime"),
                                           ("site_creator", "creator")):
                                row[c] = w and w[src]
                            row["vip_id"] = v and v["vip_id"]
                            row["vip_level"] = v and v["vip_level"]
                            for c in ("start_time", "end_time", "last_modify_time", "max_free", "min_free",
                                      "next_level", "operator"):
                                row["vip_" + c] = v and v[c]
                            row["_amount"] = p and amount(p)
                            found[(m["uid"], dn, m["dt"])].append(row)
    mins, maxes = ["vip_start_time"], ["vip_level", "vip_end_time", "vip_last_modify_time", "vip_next_level"]
    picked = [c for c in columns if c not in ("uid", "dn", "dt", "paymoney") and c not in mins + maxes]
    order = ["vip_id", "reg_createtime"] + [c for c in picked if c not in ("vip_id", "reg_createtime")]
    out = []
    for (uid, dn, dt), rows in found.items():
        first = min(rows, key=lambda r: tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in order))
        res = {c: first[c] for c in picked}
        amounts = [r["_amount"] for r in rows if r["_amount"] is not None]
        res.update(uid=uid, dn=dn, dt=dt, paymoney=sum(amounts) if amounts else None)
        for c in mins:
            vals = [r[c] for r in rows if r[c] is not None]
            res[c] = min(vals) if vals else None
        for c in maxes:
            vals = [r[c] for r in rows if r[c] is not None]
            res[c] = max(vals) if vals else None
        out.append(tuple(res[c] for c in columns))
    return out
