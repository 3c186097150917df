"""Customer ids that may belong to one person: equal birth dates and names at most one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.text import collapse_white_space
from txnflow.session import checkpoint_root


def one_edit_apart(people: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` (both ways) of distinct people, structs of name and birthdate, whose names differ by one edit.

    Names within one edit of each other become equal when each loses one
    character or none. So only names that share such a shortened form are
    compared, never all names of a birth date.
    """
    name = F.col("person.name")
    shorter = F.transform(
        F.sequence(F.lit(0), F.length(name)),
        lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name)))),
    )
    # Dropping the character after the last one leaves the whole name.
    forms = people.select("person", F.explode(F.array_distinct(shorter)).alias("form"), F.col("person.birthdate").alias("birthdate"))
    both = forms.withColumnRenamed("person", "a").join(forms.withColumnRenamed("person", "b"), ["birthdate", "form"])
    return both.where((F.col("a.name") != F.col("b.name")) & (F.levenshtein("a.name", "b.name") == 1)).select("a", "b").distinct()


def customer_duplicate_candidates(clean: DataFrame) -> DataFrame:
    """Per customer id with a match: the number of matching ids, the closest one and its edits (0 or 1).

    Names are compared in lower case with single spaces. Ids are counted per
    person, so ids that share one person are never paired with each other;
    only ids that stand for several persons are looked at one by one.
    """
    checkpoint_root(clean.sparkSession)
    name = F.lower(collapse_white_space(F.col("FullName")))
    person = F.struct(name.alias("name"), F.col("Birthdate").alias("birthdate")).alias("person")
    holders = clean.select(F.col("Customer_ID").alias("customer_id"), person).distinct().checkpoint()
    people = holders.select("person").distinct()
    near = people.select(F.col("person").alias("a"), F.col("person").alias("b"), F.lit(0).alias("edits"))
    near = near.unionByName(one_edit_apart(people).withColumn("edits", F.lit(1)))
    # The ids around each person, with the fewest edits that lead to them.
    around = near.join(holders.select(F.col("person").alias("b"), F.col("customer_id").alias("other")), "b")
    around = around.groupBy("a", "other").agg(F.min("edits").alias("edits")).checkpoint()
    closest = F.min(F.struct("edits", "other"))
    first = around.groupBy("a").agg(F.count(F.lit(1)).alias("ids"), closest.alias("first"))
    second = around.join(first.select("a", "first"), "a").where("other != first.other").groupBy("a").agg(closest.alias("second"))
    persons = holders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("persons"), F.first("person").alias("a"))
    best = F.when(F.col("first.other") != F.col("customer_id"), F.col("first")).otherwise(F.col("second"))
    single = persons.where("persons = 1").join(first, "a").join(second, "a").select(
        "customer_id", (F.col("ids") - 1).alias("matches"), best.alias("best"))
    several = persons.where("persons > 1").select("customer_id").join(holders, "customer_id").withColumnRenamed("person", "a")
    several = several.join(around, "a").where("other != customer_id").groupBy("customer_id", "other").agg(F.min("edits").alias("edits"))
    several = several.groupBy("customer_id").agg(F.count(F.lit(1)).alias("matches"), closest.alias("best"))
    return single.unionByName(several).select("customer_id", "matches", F.col("best.other").alias("best_match"), F.col("best.edits").alias("edits"))
