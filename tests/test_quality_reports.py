import math
import re
import unicodedata
from collections import Counter, defaultdict

from tests import brute
from txnflow.plans import jobs

RUN = "2025-06-19"


def _raw(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/txn_raw.parquet").collect()]


def _clean_rows(spark, folder):
    import datetime as dt
    out = []
    for r in _raw(spark, folder):
        c = brute.clean_row(r, dt.date(2025, 6, 19))
        if c is not None:
            out.append(c)
    return out


def test_merchant_folding_matches_rules(spark, odd_tables):
    want = defaultdict(lambda: [set(), 0, 0.0])
    for c in _clean_rows(spark, odd_tables):
        if math.isinf(c[3]):
            continue
        name = unicodedata.normalize("NFC", " ".join(c[6].split())).lower()
        if not name:
            continue
        e = want[name]
        e[0].add(c[6])
        e[1] += 1
        e[2] += c[3]
    got = {r["merchant"]: r for r in jobs.merchant_normalized_turnover(spark, odd_tables).collect()}
    assert set(got) == set(want)
    for m, (variants, n, t) in want.items():
        assert got[m]["variants"] == len(variants) and got[m]["purchases"] == n
        assert math.isclose(got[m]["turnover"], t, rel_tol=1e-9, abs_tol=1e-6)


def test_category_folding_matches_rules(spark, odd_tables):
    want = defaultdict(lambda: [set(), 0, 0.0])
    for c in _clean_rows(spark, odd_tables):
        if math.isinf(c[3]):
            continue
        label = c[7].strip().lower()
        if not label:
            continue
        e = want[label]
        e[0].add(c[7])
        e[1] += 1
        e[2] += c[3]
    total = sum(e[2] for e in want.values())
    got = {r["category"]: r for r in jobs.category_normalized_turnover(spark, odd_tables).collect()}
    assert set(got) == set(want)
    for k, (variants, n, t) in want.items():
        assert (got[k]["variants"], got[k]["purchases"]) == (len(variants), n)
        assert math.isclose(got[k]["share"], t / total, rel_tol=1e-9)


def test_file_inventory_matches_rules(spark, odd_tables):
    import datetime as dt
    files = defaultdict(lambda: {"rows": 0, "clean": 0, "lines": Counter(), "dates": []})
    for r in _raw(spark, odd_tables):
        f = files[r["source_file"]]
        f["rows"] += 1
        f["lines"][r["line_no"]] += 1
        c = brute.clean_row(r, dt.date(2025, 6, 19))
        if c is not None:
            f["clean"] += 1
            f["dates"].append(c[5])
    got = {r["source_file"]: r for r in jobs.raw_file_inventory(spark, odd_tables).collect()}
    assert set(got) == set(files)
    for name, f in files.items():
        g = got[name]
        m = re.search(r"(?:^|/)(\d{4}-\d{2}-\d{2})/", name)
        assert g["drop_date"] == (brute.parse_date(m.group(1)) if m else None)
        assert (g["rows"], g["clean_rows"]) == (f["rows"], f["clean"])
        assert g["repeated_lines"] == sum(1 for v in f["lines"].values() if v > 1)
        assert (g["min_date"], g["max_date"]) == ((min(f["dates"]), max(f["dates"])) if f["dates"] else (None, None))


def test_column_profile_matches_rules(spark, odd_tables):
    rows = _raw(spark, odd_tables)
    got = {r["column_name"]: r for r in jobs.raw_column_profile(spark, odd_tables).collect()}
    for col in ("customer_id", "name", "surname", "gender", "birthdate", "transaction_amount", "date", "merchant_name", "category"):
        values = [r[col] for r in rows]
        present = [v for v in values if v is not None]
        g = got[col]
        assert (g["rows"], g["nulls"]) == (len(values), len(values) - len(present))
        assert g["blanks"] == sum(1 for v in present if v.strip() == "")
        assert g["distinct_values"] == len(set(present))
        assert g["max_length"] == (max(len(v) for v in present) if present else None)


def test_append_violations_match_rules(spark, odd_tables):
    serving = {(r["customer_id"], r["date"]) for r in spark.read.parquet(f"{odd_tables}/serving_txn.parquet").collect()}
    incoming = Counter()
    for r in spark.read.parquet(f"{odd_tables}/txn_messages.parquet").collect():
        fields, status = brute.decode_value(r["value"])
        if status == "ok":
            incoming[(fields[0], fields[5])] += 1
    want = {k: (n, k in serving) for k, n in incoming.items() if n > 1 or k in serving}
    got = {(r["customer_id"], r["date"]): (r["incoming_rows"], r["already_loaded"]) for r in jobs.ingest_stream_append(spark, odd_tables).collect()}
    assert got == want


def test_end_to_end_figures_are_consistent(spark, small_tables):
    figures = jobs.end_to_end_metrics(spark, small_tables).collect()
    by = defaultdict(list)
    for f in figures:
        by[f["figure"]].append(f)
    assert set(by) == {"average_ticket", "total_turnover", "avg_ticket_by_category_gender", "daily_turnover", "category_share", "amounts_left_out"}
    total = by["total_turnover"][0]["value"]
    daily = sum(f["value"] for f in by["daily_turnover"])
    assert all(math.isfinite(f["value"]) for f in figures if f["value"] is not None)
    assert math.isclose(total, daily, rel_tol=1e-9)
