"""Plain-Python statements of the feed's rules, used as oracles in tests.

These follow the written rules line by line on small inputs; they are
deliberately simple and slow.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ASCII_WS = " \t\n\r\f\v"


def parse_long(text, allow_sign=True):
    if text is None:
        return None
    t = text.strip(ASCII_WS)
    if not re.fullmatch(r"[+-]?[0-9]+" if allow_sign else r"[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def parse_double(text):
    if text is None:
        return None
    t = text.strip(ASCII_WS)
    if re.fullmatch(r"(?i)[+-]?nan", t):
        return math.nan
    if re.fullmatch(r"(?i)\+?inf(inity)?", t):
        return math.inf
    if re.fullmatch(r"(?i)-inf(inity)?", t):
        return -math.inf
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def parse_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def blank(text):
    return text is None or text.strip(" ") == ""


def clean_row(r, run_date):
    """The clean tuple of a raw row dict, or None when the row is dropped."""
    if blank(r["name"]) or blank(r["surname"]):
        return None
    out = (
        parse_long(r["customer_id"]),
        r["name"] + " " + r["surname"],
        r["gender"],
        parse_double(r["transaction_amount"]),
        parse_date(r["birthdate"]),
        parse_date(r["date"]),
        r["merchant_name"],
        r["category"],
        run_date,
    )
    if any(v is None for v in out) or math.isnan(out[3]):
        return None
    return out


def reject_reason(r):
    if blank(r["name"]) or blank(r["surname"]):
        return "blank_name"
    if parse_long(r["customer_id"]) is None:
        return "bad_customer_id"
    if r["gender"] is None:
        return "missing_gender"
    a = parse_double(r["transaction_amount"])
    if a is None or math.isnan(a):
        return "bad_amount"
    if parse_date(r["birthdate"]) is None:
        return "bad_birthdate"
    if parse_date(r["date"]) is None:
        return "bad_date"
    if r["merchant_name"] is None:
        return "missing_merchant"
    if r["category"] is None:
        return "missing_category"
    return None


HEADER = "Customer ID,Name,Surname,Gender,Birthdate,Transaction Amount,Date,Merchant Name,Category"


def split_csv_line(line):
    """State-machine CSV split: (fields or None, status) where status is ok/unclosed_quote/field_count."""
    fields, cur, i, n = [], [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            while True:
                if i >= n:
                    return None, "unclosed_quote"
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                cur.append(line[i])
                i += 1
        while i < n and line[i] != ",":
            cur.append(line[i])
            i += 1
        fields.append("".join(cur) or None)
        cur = []
        if i >= n:
            break
        i += 1
    return fields, ("ok" if len(fields) == 9 else "field_count")


def tidy_line(line):
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def is_data_line(line):
    return line.strip(" ") != "" and line != HEADER


PAYLOAD_FIELDS = ("Customer_ID", "FullName", "Gender", "Transaction_Amount", "Birthdate", "Date",
                  "Merchant_Name", "Category", "processing_date")


def decode_value(value: bytes | None):
    """(nine fields, status) of a topic record value."""
    empty = (None,) * 9
    if value is None:
        return empty, "corrupt"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return empty, "corrupt"
    if not isinstance(obj, dict):
        return empty, "corrupt"

    def typed(name):
        v = obj.get(name)
        if name == "Customer_ID":
            return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None
        if name == "Transaction_Amount":
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        if name in ("Birthdate", "Date", "processing_date"):
            return parse_date(v) if isinstance(v, str) else None
        return v if isinstance(v, str) else None

    fields = tuple(typed(n) for n in PAYLOAD_FIELDS)
    status = "no_key" if fields[0] is None or fields[5] is None else "ok"
    return fields, status
