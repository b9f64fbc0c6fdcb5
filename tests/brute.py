"""Plain-Python, one-row-at-a-time readings of the log rules, for checking the jobs."""

import math
import re
import unicodedata

import pyarrow.parquet as pq

WS = "\t\n\x0b\x0c\r﻿" + "".join(
    chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp"))
WSC = re.escape(WS)
EMAIL = re.compile(rf"[^@{WSC}]+@[^@{WSC}]*\.[^@{WSC}]*")


def trim(s):
    return None if s is None else s.strip(WS)


def is_email(s):
    return s is not None and EMAIL.fullmatch(s) is not None


def normalize(e):
    e = e.lower()
    loc, _, dom = e.partition("@")
    if dom in ("gmail.com", "googlemail.com"):
        return loc.split("+")[0].replace(".", "") + "@gmail.com"
    if dom in ("outlook.com", "hotmail.com", "live.com", "icloud.com", "me.com"):
        return loc.split("+")[0] + "@" + dom
    if dom == "yahoo.com":
        return loc.split("-")[0] + "@" + dom
    return e


def rows(root, name):
    seen, out = set(), []
    for r in pq.read_table(f"{root}/{name}.parquet").to_pylist():
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        r["ms"] = int(r["ts"].timestamp() * 1000)
        out.append(r)
    out.sort(key=lambda r: (r["ms"], r["seq"]))
    return out


class Quota:
    def __init__(self, window, limit):
        self.w, self.limit, self.state = window, limit, {}

    def hit(self, key, ms):
        st = self.state.get(key)
        if st is None or ms >= st[0] + self.w:
            st = [ms, 0]
            self.state[key] = st
        st[1] += 1
        return st, st[1] > self.limit


def form_quota(root):
    q, out = Quota(3600_000, 20), {}
    for r in rows(root, "form_posts"):
        st, b = q.hit(r["ip"], r["ms"])
        out[r["seq"]] = (st[0], st[1], b)
    return out


def login_outcomes(root):
    staff = pq.read_table(f"{root}/staff_accounts.parquet").to_pylist()
    q, locks, out = Quota(900_000, 10), {}, {}
    for r in rows(root, "login_attempts"):
        st, blocked = q.hit(r["ip"], r["ms"])
        u = trim(r["username"])
        valid = (u is not None and 3 <= len(u) <= 50 and re.fullmatch(r"[A-Za-z0-9_]+", u)
                 and r["password_len"] is not None and 4 <= r["password_len"] <= 100)
        res = {"seq": r["seq"], "blocked": blocked, "minutes_left": None, "admin_id": None}
        if blocked:
            res["outcome"] = "throttled"
        elif not valid:
            res["outcome"] = "invalid"
        else:
            lk = locks.setdefault(u, [0, None])
            if lk[1] is not None and r["ms"] < lk[1]:
                res["outcome"] = "locked"
                res["minutes_left"] = math.ceil((lk[1] - r["ms"]) / 60000)
            else:
                from .ci import ci_equal
                acct = sorted((a for a in staff if ci_equal(a["username"], u)),
                              key=lambda a: a["id"])
                if not acct:
                    res["outcome"] = "not_found"
                elif not acct[0]["is_active"]:
                    res["outcome"] = "inactive"
                elif not r["password_ok"]:
                    res["outcome"] = "wrong_pw"
                else:
                    res["outcome"] = "success"
                if acct:
                    res["admin_id"] = acct[0]["id"]
                if res["outcome"] in ("not_found", "wrong_pw"):
                    lk[0] += 1
                    if lk[0] >= 5:
                        lk[0], lk[1] = 0, r["ms"] + 900_000
                elif res["outcome"] == "success":
                    lk[0], lk[1] = 0, None
                    st[1] -= 1
        out[r["seq"]] = res
    return out


def code_decisions(root):
    staff = pq.read_table(f"{root}/staff_accounts.parquet").to_pylist()
    emails = {a["email"].lower() for a in staff if a["is_active"] and a["email"]}
    q, live, out = Quota(600_000, 5), {}, {}
    for r in rows(root, "account_events"):
        if r["kind"] not in ("code_request", "code_verify"):
            continue
        _, blocked = q.hit(r["ip"], r["ms"])
        e = trim(r["email"])
        if blocked:
            out[r["seq"]] = ("throttled", None)
            continue
        code = trim(r["code"]) if r["kind"] == "code_verify" else r["code"]
        if not e or not is_email(e) or (r["kind"] == "code_verify" and (
                not code or not re.fullmatch(r"[0-9]{6}", code))):
            out[r["seq"]] = ("invalid", None)
            continue
        key = trim(normalize(e)).lower()
        c = live.get(key)
        if c and r["ms"] >= c[1] + 900_000:
            c = live.pop(key)
            c = None
        if r["kind"] == "code_request":
            if c and r["ms"] - c[1] < 60_000:
                out[r["seq"]] = ("wait", math.ceil((60_000 - (r["ms"] - c[1])) / 1000))
            elif key not in emails:
                out[r["seq"]] = ("no_account", None)
            elif not r["send_ok"]:
                live.pop(key, None)
                out[r["seq"]] = ("send_failed", None)
            else:
                live[key] = (r["code"], r["ms"])
                out[r["seq"]] = ("issued", None)
        else:
            if not c:
                out[r["seq"]] = ("no_code", None)
            elif r["ms"] > c[1] + 600_000:
                live.pop(key)
                out[r["seq"]] = ("expired", None)
            elif code != c[0]:
                out[r["seq"]] = ("mismatch", None)
            else:
                live.pop(key)
                out[r["seq"]] = ("verified", None)
    return out
