"""Customer-level views: latest attributes, attribute history, conflicts and identity.

Per-customer windows run over one row per customer and day (the serving
key), so a very active customer costs at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.text import collapse_white_space
from txnflow.operators.cleaning import CLEAN_TXN_CTE
from txnflow.operators.components import connected_components
from txnflow.session import checkpoint_root


def _latest_known(value: str) -> Column:
    """Aggregate: ``value`` from the row with the greatest date among rows where it is known."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col("date"), F.col(value))))[value]


def customer_dimension_latest(serving: DataFrame) -> DataFrame:
    """Per customer: most recently known fullname, gender and birthdate, and the last date."""
    return serving.groupBy("customer_id").agg(
        _latest_known("fullname").alias("fullname"),
        _latest_known("gender").alias("gender"),
        _latest_known("birthdate").alias("birthdate"),
        F.max("date").alias("last_date"),
    )


def customer_attribute_history(serving: DataFrame) -> DataFrame:
    """Versions of each customer's (fullname, gender, birthdate) with validity intervals.

    A version is a maximal run of consecutive rows in date order with equal
    attributes, NULL equal to NULL.
    """
    attrs = ["fullname", "gender", "birthdate"]
    by_date = Window.partitionBy("customer_id").orderBy("date")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(by_date))
    changed = F.when(F.lag("date").over(by_date).isNull() | ~same, 1).otherwise(0)
    runs = serving.withColumn("_new", changed).withColumn(
        "version", F.sum("_new").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = runs.groupBy("customer_id", "version").agg(
        F.min("date").alias("valid_from"),
        *[F.first(a).alias(a) for a in attrs],
        F.count(F.lit(1)).alias("purchases"),
    )
    by_version = Window.partitionBy("customer_id").orderBy("version")
    return versions.select(
        "customer_id",
        F.col("version").cast("int"),
        "valid_from",
        F.lead("valid_from").over(by_version).alias("valid_to"),
        *attrs,
        "purchases",
    )


def customer_attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Customers whose FullName, Gender or Birthdate differs across their clean rows."""
    counts = clean.groupBy(F.col("Customer_ID").alias("customer_id")).agg(
        F.countDistinct("FullName").alias("names"),
        F.countDistinct("Gender").alias("genders"),
        F.countDistinct("Birthdate").alias("birthdates"),
        F.count(F.lit(1)).alias("purchases"),
    )
    return counts.where((F.col("names") > 1) | (F.col("genders") > 1) | (F.col("birthdates") > 1))


def identity_links(clean: DataFrame) -> DataFrame:
    """Distinct (customer_id, identity) pairs: identity = (normalised FullName, Birthdate)."""
    name = F.lower(collapse_white_space(F.col("FullName")))
    return clean.select(
        F.col("Customer_ID").alias("customer_id"),
        F.concat_ws("\u0000", name, F.col("Birthdate").cast("string")).alias("identity"),
    ).distinct()


def connected_ids(links: DataFrame) -> DataFrame:
    """Connected components of the customer/identity graph; returns (customer_id, person_id).

    Every customer is linked to the smallest customer of each of its
    identities; ``person_id`` is the smallest customer id of the component.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    first = links.groupBy("identity").agg(F.min("customer_id").alias("b"))
    persons = connected_components(links.join(first, "identity").select(F.col("customer_id").alias("a"), "b"))
    found = links.select("customer_id").distinct().join(persons.withColumnRenamed("node", "customer_id"), "customer_id", "left")
    return found.select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))


def customer_identity_resolution(clean: DataFrame) -> DataFrame:
    """Per customer id: person_id (smallest id of its linked group) and group_size."""
    components = connected_ids(identity_links(clean))
    sizes = components.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "person_id").select("customer_id", "person_id", "group_size")


# Plain SQL (DuckDB dialect) for tests.
CUSTOMER_DIMENSION_LATEST_SQL = """
SELECT customer_id,
       arg_max(fullname, date) FILTER (WHERE fullname IS NOT NULL) AS fullname,
       arg_max(gender, date) FILTER (WHERE gender IS NOT NULL) AS gender,
       arg_max(birthdate, date) FILTER (WHERE birthdate IS NOT NULL) AS birthdate,
       max(date) AS last_date
FROM serving_txn GROUP BY customer_id
"""

CUSTOMER_ATTRIBUTE_HISTORY_SQL = """
WITH o AS (
  SELECT *, CASE WHEN lag(date) OVER w IS NULL
                   OR fullname IS DISTINCT FROM lag(fullname) OVER w
                   OR gender IS DISTINCT FROM lag(gender) OVER w
                   OR birthdate IS DISTINCT FROM lag(birthdate) OVER w THEN 1 ELSE 0 END AS new_run
  FROM serving_txn WINDOW w AS (PARTITION BY customer_id ORDER BY date)),
v AS (SELECT *, sum(new_run) OVER (PARTITION BY customer_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS version FROM o),
g AS (SELECT customer_id, CAST(version AS INTEGER) AS version, min(date) AS valid_from,
             any_value(fullname) AS fullname, any_value(gender) AS gender, any_value(birthdate) AS birthdate,
             count(*) AS purchases
      FROM v GROUP BY customer_id, version)
SELECT customer_id, version, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       fullname, gender, birthdate, purchases
FROM g
"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = CLEAN_TXN_CTE + """
SELECT Customer_ID AS customer_id, count(DISTINCT FullName) AS names, count(DISTINCT Gender) AS genders,
       count(DISTINCT Birthdate) AS birthdates, count(*) AS purchases
FROM clean GROUP BY 1
HAVING count(DISTINCT FullName) > 1 OR count(DISTINCT Gender) > 1 OR count(DISTINCT Birthdate) > 1
"""
