import math
from collections import Counter

from tests import brute
from txnflow.operators.customers import connected_ids, customer_identity_resolution
from txnflow.operators.cleaning import clean_transactions
from txnflow.plans import jobs


def _sortable(v):
    if v is None:
        return (0,)
    if isinstance(v, float) and math.isnan(v):
        return (2,)
    return (1, v.encode("utf-8") if isinstance(v, str) else v)


def test_keyed_load_matches_rules(spark, odd_tables):
    got = jobs.keyed_table_load(spark, odd_tables)
    table = {(r["customer_id"], r["date"]): tuple(r) for r in spark.read.parquet(f"{odd_tables}/txn_landing.parquet").collect()}
    best = {}
    for r in spark.read.parquet(f"{odd_tables}/txn_raw.parquet").collect():
        cid = brute.parse_long(r["customer_id"])
        cid = cid if cid is not None and cid >= 0 else None
        day = brute.parse_date(r["date"])
        if cid is None or day is None:
            continue
        row = (cid, r["name"], r["surname"], r["gender"], r["birthdate"], brute.parse_double(r["transaction_amount"]),
               day, r["merchant_name"], r["category"])
        # Same (source_file, line_no) with different content: the remaining columns decide, NULL lowest.
        rest = (r["name"], r["surname"], r["gender"], r["birthdate"], row[5], r["merchant_name"], r["category"])
        order = (r["source_file"], r["line_no"], *[_sortable(v) for v in rest])
        if (cid, day) not in best or order > best[(cid, day)][0]:
            best[(cid, day)] = (order, row)
    for k, (_, row) in best.items():
        table[k] = row
    norm = lambda t: tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in t)
    assert Counter(norm(tuple(r)) for r in got.collect()) == Counter(norm(t) for t in table.values())
    assert got.count() == got.select("customer_id", "date").distinct().count()
    # Loading the same batch again changes nothing.
    again = jobs.keyed_table_load(spark, odd_tables)
    assert Counter(norm(tuple(r)) for r in again.collect()) == Counter(norm(tuple(r)) for r in got.collect())


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_identity_groups_match_union_find(spark, odd_tables):
    clean = clean_transactions(spark.read.parquet(f"{odd_tables}/txn_raw.parquet"), "2025-06-19")
    got = {r["customer_id"]: (r["person_id"], r["group_size"]) for r in customer_identity_resolution(clean).collect()}
    ids = {}
    pairs = []
    for r in clean.select("Customer_ID", "FullName", "Birthdate").collect():
        ident = (" ".join(r["FullName"].split()).lower(), r["Birthdate"])
        pairs.append((("c", r["Customer_ID"]), ("i",) + ident))
    roots = _union_find(pairs)
    members = Counter(root for node, root in roots.items() if node[0] == "c")
    smallest = {}
    for node, root in roots.items():
        if node[0] == "c":
            smallest[root] = min(smallest.get(root, node[1]), node[1])
    want = {node[1]: (smallest[root], members[root]) for node, root in roots.items() if node[0] == "c"}
    assert got == want


def test_components_chain_transitively(spark):
    links = spark.createDataFrame([(5, "a"), (3, "a"), (3, "b"), (9, "b"), (9, "c"), (1, "d")], "customer_id bigint, identity string")
    got = {r["customer_id"]: r["person_id"] for r in connected_ids(links).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 1: 1}
