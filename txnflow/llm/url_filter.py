"""Judging web captures by the domain lists in force when they were fetched, with DataFrame functions only.

Domain lists change: a domain is blocked one day and cleared another. Dated
entries become intervals, each lasting until the domain's next entry, and a
capture is judged by the entry whose interval holds its fetch day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, null while in force).

    Entries are domain, action (``block`` or ``allow``) and listed_on (date).
    Of several on one day, ``block`` counts. Entries lacking a field are void.
    """
    daily = entries.select(F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), "action", F.col("listed_on").cast("date").alias("valid_from"))
    daily = daily.dropna().groupBy("domain", "valid_from").agg(F.max("action").alias("action"))
    return daily.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from")))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Add ``blocked`` and ``rule``, the listed domain that decided (null if none).

    An entry covers a domain and all below it; the longest listed domain in
    force decides. Captures without a host or a fetch time are not blocked.
    Columns named ``blocked`` or ``rule`` are replaced, all others stay.

    Each host is judged once per day, however many captures it has.
    """
    keyed = captures.drop("blocked", "rule").withColumn("_host", host_of(F.col(url))).withColumn("_day", F.col(fetched).cast("date"))
    days = keyed.select("_host", "_day").dropna().distinct()
    labels = F.split("_host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = days.withColumn("domain", F.explode(above))
    in_force = (F.col("_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    active = asked.join(intervals(entries), "domain").where(in_force)
    ruling = F.max_by(F.struct("domain", "action"), F.length("domain")).alias("_ruling")
    judged = keyed.join(active.groupBy("_host", "_day").agg(ruling), ["_host", "_day"], "left")
    judged = judged.withColumn("blocked", F.coalesce(F.col("_ruling.action") == "block", F.lit(False))).withColumn("rule", F.col("_ruling.domain"))
    return judged.drop("_host", "_day", "_ruling")
