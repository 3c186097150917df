"""Lookalikes, filled rows, and rolling customer counts against plain statements of their rules."""

import datetime as dt
from collections import Counter, defaultdict

from tests import brute
from tests.test_offers_and_repairs import RUN_DATE, plain_repair
from txnflow.operators import approx
from txnflow.operators.lookalikes import customer_duplicate_candidates
from txnflow.plans import jobs


def edits(a, b):
    """0 or 1 if so few edits part two names, else 2."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) < 2 and b[i + 1 :] == a[i + (len(a) == len(b)) :] else 2


def plain_candidates(purchases):
    persons = defaultdict(set)
    for customer, name, born in purchases:
        persons[customer].add((" ".join(name.split()).lower(), born))
    by_birth = defaultdict(set)
    for customer, known in persons.items():
        for name, born in known:
            by_birth[born].add((name, customer))
    for customer, known in persons.items():
        found = {}
        for name, born in known:
            for other_name, other in by_birth[born]:
                if other != customer and (n := edits(name, other_name)) < 2:
                    found[other] = min(n, found.get(other, 2))
        if found:
            n, best = min((n, other) for other, n in found.items())
            yield customer, len(found), best, n


def test_candidates_equal_a_comparison_of_all_names(spark, medium_tables, odd_tables):
    for folder in (medium_tables, odd_tables):
        clean = jobs.clean_transactions(spark, folder)
        want = Counter(plain_candidates([(r["Customer_ID"], r["FullName"], r["Birthdate"]) for r in clean.collect()]))
        assert want and Counter(map(tuple, jobs.customer_duplicate_candidates(spark, folder).collect())) == want


def test_typing_errors_and_crowds(spark):
    day = dt.date(1990, 1, 1)
    # Made-up names: one edit of each kind, an id with two names, and many ids of one person.
    names = [(1, "Ann Lee"), (2, "ANN  LEE"), (3, "Ann Le"), (4, "Anna Lee"), (5, "Amn Lee"), (6, "An Le"), (7, "ünn lee"), (7, "Bo Li"), (8, "Bo Lin"), (9, "A"), (10, "")]
    names += [(i, "Jo Doe") for i in range(100, 400)] + [(400, "Jo Dow"), (401, "Jo Dow"), (401, "Ann Lee")]
    rows = [(i, n, day) for i, n in names] + [(500, "Ann Lee", dt.date(1990, 1, 2))]
    clean = spark.createDataFrame(rows, "Customer_ID long, FullName string, Birthdate date")
    assert Counter(map(tuple, customer_duplicate_candidates(clean).collect())) == Counter(plain_candidates(rows))
    assert customer_duplicate_candidates(clean.where("false")).count() == 0


def _filled(raw):
    history = defaultdict(lambda: (Counter(), Counter()))
    for r in raw:
        if clean := brute.clean_row(r, RUN_DATE):
            genders, births = history[clean[0]]
            genders[clean[2]] += clean[2].strip(" ") != ""
            births[clean[4]] += 1

    def usual(counts):
        return min(((-n, v) for v, n in counts.items() if n), default=(0, None))[1]

    for r in raw:
        fixed = plain_repair(r)
        if brute.clean_row(r, RUN_DATE) or brute.clean_row(fixed, RUN_DATE):
            continue
        lacks = [fixed["gender"] is None, brute.parse_date(fixed["birthdate"]) is None]
        stand_in = fixed | ({"gender": "?"} if lacks[0] else {}) | ({"birthdate": "1900-01-01"} if lacks[1] else {})
        if any(lacks) and (row := brute.clean_row(stand_in, RUN_DATE)):
            row = list(row)
            for lacking, place, counts in zip(lacks, (2, 4), history[row[0]]):
                if lacking:
                    row[place] = usual(counts)
            if None not in row:
                yield r["source_file"], r["line_no"], *row, "both" if all(lacks) else "gender" if lacks[0] else "birthdate"


def test_filled_rows_match_rules(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        raw = [r.asDict() for r in spark.read.parquet(f"{folder}/txn_raw.parquet").collect()]
        want = Counter(_filled(raw))
        assert want and Counter(map(tuple, jobs.fill_from_customer_history(spark, folder).collect())) == want


def test_rolling_counts_lie_near_exact_ones(spark, medium_tables):
    serving = spark.read.parquet(f"{medium_tables}/serving_txn.parquet")
    buyers = defaultdict(set)
    for r in serving.collect():
        buyers[r["date"]].add(r["customer_id"])

    def exact(last, days):
        return len(set().union(*(buyers.get(last - dt.timedelta(i), ()) for i in range(days))))

    rows = jobs.active_customers_rolling(spark, medium_tables).collect()
    assert {r["date"] for r in rows} == set(buyers)
    for r in rows:
        for days in (7, 30, 365):
            assert abs(r[f"active_{days}"] - exact(r["date"], days)) <= 0.05 * exact(r["date"], days)
    sketches = approx.daily_customer_sketches(serving)
    for start, days in (("2023-02-10", 100), ("2022-06-01", 1), ("1999-01-01", 5)):
        end = dt.date.fromisoformat(start) + dt.timedelta(days - 1)
        assert abs(approx.active_between(sketches, start, end.isoformat()).collect()[0][0] - exact(end, days)) <= 0.05 * exact(end, days)
