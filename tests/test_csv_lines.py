import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from txnflow.sources import csv_lines


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/txn_csv_lines.parquet")


def _expected(rows):
    typed, rejects = [], []
    for r in rows:
        line = brute.tidy_line(r["line"])
        if not brute.is_data_line(line):
            continue
        fields, status = brute.split_csv_line(line)
        if status != "ok":
            rejects.append((r["source_file"], r["line_no"], r["line"], status,
                            None if status == "unclosed_quote" else len(fields)))
            continue
        f = fields
        typed.append((r["source_file"], r["line_no"], brute.parse_long(f[0], allow_sign=False), f[1], f[2], f[3],
                      f[4], brute.parse_double(f[5]), brute.parse_date(f[6]), f[7], f[8]))
    return typed, rejects


def _norm(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_typed_import_and_quarantine_match_rules(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        lines = _lines(spark, folder)
        typed, rejects = _expected([r.asDict() for r in lines.collect()])
        got_typed = Counter(_norm(tuple(r)) for r in csv_lines.typed_landing_rows(lines).collect())
        assert got_typed == Counter(_norm(t) for t in typed)
        got_rejects = Counter(tuple(r) for r in csv_lines.csv_reject_quarantine(lines).collect())
        assert got_rejects == Counter(rejects)


def test_landing_import_keeps_latest_line_per_key(spark, odd_tables):
    lines = _lines(spark, odd_tables)
    typed, _ = _expected([r.asDict() for r in lines.collect()])
    best = {}
    for t in typed:
        if t[2] is None or t[8] is None:
            continue
        k = (t[2], t[8])
        if k not in best or (t[0], t[1]) > (best[k][0], best[k][1]):
            best[k] = t
    want = Counter(_norm((t[2], t[3], t[4], t[5], t[6], t[7], t[8], t[9], t[10])) for t in best.values())
    got = Counter(_norm(tuple(r)) for r in csv_lines.landing_csv_import(lines).collect())
    assert got == want


_field_text = st.text(alphabet=st.sampled_from(list('ab ,"\tй')), max_size=6)


_line = st.lists(st.one_of(_field_text, _field_text.map(lambda s: '"' + s.replace('"', '""') + '"')), min_size=1, max_size=11).map(",".join)


@settings(max_examples=12, deadline=None)
@given(st.lists(_line, min_size=1, max_size=25))
def test_split_matches_state_machine(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_no bigint, line string")
    got = {r["line_no"]: r for r in csv_lines.parse_lines(df).select("line_no", "fields", "line_status").collect()}
    for i, line in enumerate(lines):
        if not brute.is_data_line(line):
            assert i not in got
            continue
        fields, status = brute.split_csv_line(line)
        assert got[i]["line_status"] == status, line
        if status != "unclosed_quote":
            assert got[i]["fields"] == fields, line
