import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from txnflow.functions.parsing import parse_double, parse_iso_date, parse_long

_pieces = st.sampled_from(["0", "1", "7", "12", "-", "+", ".", "e", "E", " ", "\t", "NaN", "inf", "Infinity", "x",
                           ",", "2023", "-02", "-30", "-04", "-03", "9223372036854775807", "9223372036854775808", "d", "0x1p3", "٣"])
_texts = st.lists(_pieces, max_size=6).map("".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(_texts, min_size=1, max_size=30))
def test_parsers_match_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_long(F.col("t")).alias("l"), parse_long(F.col("t"), allow_sign=False).alias("u"),
                     parse_double(F.col("t")).alias("d"), parse_iso_date(F.col("t")).alias("day")).collect()
    for r in rows:
        t = r["t"]
        assert r["l"] == brute.parse_long(t), t
        assert r["u"] == brute.parse_long(t, allow_sign=False), t
        want = brute.parse_double(t)
        assert (want is None and r["d"] is None) or (math.isnan(want) and math.isnan(r["d"])) or want == r["d"], t
        assert r["day"] == brute.parse_date(t), t
