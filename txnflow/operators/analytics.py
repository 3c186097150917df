"""Reports over the serving table: customers, time series, distributions.

Conventions: inputs carry the serving table's lower-case columns; money
totals are exact (:mod:`txnflow.functions.money`). Per-customer windows only
ever see one row per customer and day, so their size is bounded by the
number of calendar days, not by how busy a customer is. Time-series windows
run over one row per day. Distribution statistics pre-aggregate to one row
per distinct value before any ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.money import money_avg, money_sum
from txnflow.operators.ranking import exact_running_sum, top_k_with_ties
from txnflow.session import new_work_dir


def _amount():
    return F.col("transaction_amount")


def _with_amount(df: DataFrame) -> DataFrame:
    return df.where(_amount().isNotNull())


def customer_summary(df: DataFrame) -> DataFrame:
    """Per customer: first and last day, purchases, turnover and average ticket."""
    return df.groupBy("customer_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("purchases"),
        money_sum(_amount()).alias("turnover"),
        money_avg(_amount()).alias("avg_ticket"),
    )


def top_merchants_by_turnover(df: DataFrame, k: int = 20) -> DataFrame:
    """Merchants ranked by turnover; every merchant with rank <= k, ties kept."""
    per_merchant = (
        _with_amount(df)
        .where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name")
        .agg(money_sum(_amount()).alias("turnover"), F.count(F.lit(1)).alias("purchases"))
    )
    ranked = top_k_with_ties(per_merchant, [], ["merchant_name"], "turnover", k)
    return ranked.select("merchant_name", "turnover", "purchases", F.col("rank").cast("int"))


def top_customers_by_year(df: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar year, the customers with rank <= k by turnover, ties kept."""
    per_customer = (
        _with_amount(df)
        .groupBy(F.year("date").alias("year"), "customer_id")
        .agg(money_sum(_amount()).alias("turnover"), F.count(F.lit(1)).alias("purchases"))
    )
    ranked = top_k_with_ties(per_customer, ["year"], ["customer_id"], "turnover", k)
    return ranked.select(
        F.col("year").cast("int"), "customer_id", "turnover", "purchases", F.col("rank").cast("int")
    )


def _daily(df: DataFrame) -> DataFrame:
    return _with_amount(df).groupBy("date").agg(
        money_sum(_amount()).alias("turnover"), F.count(F.lit(1)).alias("purchases")
    )


def daily_turnover_running_total(df: DataFrame) -> DataFrame:
    """Per sales day: turnover and cumulative turnover up to and including the day.

    The window runs over one row per day, a size bounded by the calendar.
    """
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _daily(df).select(
        "date", "turnover", exact_running_sum(F.col("turnover"), w).alias("running_turnover")
    )


def turnover_moving_average_7d(df: DataFrame) -> DataFrame:
    """Per sales day: turnover and its trailing 7-calendar-day average, missing days as 0."""
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return _daily(df).select(
        "date", "turnover", (exact_running_sum(F.col("turnover"), w) / 7.0).alias("avg_7d")
    )


def day_over_day_change(df: DataFrame) -> DataFrame:
    """Per sales day: change of turnover from the previous sales day, absolute and relative."""
    w = Window.orderBy("date")
    daily = _daily(df)
    prev = daily.select(
        "date",
        "turnover",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("turnover").over(w).alias("prev_turnover"),
    )
    change = F.col("turnover") - F.col("prev_turnover")
    return prev.withColumn("change", change).withColumn(
        "change_ratio", F.try_divide(F.col("change"), F.col("prev_turnover"))
    )


def weekday_profile(df: DataFrame) -> DataFrame:
    """Per ISO weekday (1 = Monday): sales days, purchases, turnover, turnover per sales day."""
    return (
        _with_amount(df)
        .groupBy((F.weekday("date") + 1).alias("weekday"))
        .agg(
            F.countDistinct("date").alias("days"),
            F.count(F.lit(1)).alias("purchases"),
            money_sum(_amount()).alias("turnover"),
        )
        .withColumn("avg_daily_turnover", F.try_divide(F.col("turnover"), F.col("days").cast("double")))
        .select(F.col("weekday").cast("int"), "days", "purchases", "turnover", "avg_daily_turnover")
    )


def purchase_intervals(df: DataFrame) -> DataFrame:
    """Per customer with two or more purchase days: days, mean gap and longest gap."""
    days = df.select("customer_id", "date").where(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("customer_id").orderBy("date")
    gaps = days.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.min("date").alias("_first"),
            F.max("date").alias("_last"),
            F.max("gap").alias("max_gap_days"),
        )
        .where(F.col("purchase_days") >= 2)
        .select(
            "customer_id",
            "purchase_days",
            (F.datediff("_last", "_first") / (F.col("purchase_days") - 1)).alias("mean_gap_days"),
            F.col("max_gap_days").cast("int"),
        )
    )


def _first_dates(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(F.min("date").alias("first_date"))


def cohort_retention(df: DataFrame) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first purchase."""
    active = df.select("customer_id", F.trunc("date", "month").alias("month")).where(
        F.col("month").isNotNull()
    ).distinct()
    cohorts = _first_dates(df).select("customer_id", F.trunc("first_date", "month").alias("cohort_month"))
    joined = active.join(cohorts, "customer_id")
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    counts = joined.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_daily(df: DataFrame) -> DataFrame:
    """Per day: distinct buyers, those buying for the first time, and returning ones."""
    pairs = df.select("customer_id", "date").distinct()
    flagged = pairs.join(_first_dates(df), "customer_id")
    return (
        flagged.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("date") == F.col("first_date")).alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("customers") - F.col("new_customers"))
    )


def distinct_customers_daily(df: DataFrame) -> DataFrame:
    """Per day: exact distinct buyers and purchases."""
    return df.groupBy("date").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("purchases")
    )


def age_in_years(birth, day):
    """Full years from ``birth`` to ``day``; a 29 February birthday is reached on 1 March."""
    before_birthday = (F.month(day) < F.month(birth)) | (
        (F.month(day) == F.month(birth)) & (F.dayofmonth(day) < F.dayofmonth(birth))
    )
    return F.year(day) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band_ticket(df: DataFrame) -> DataFrame:
    """Purchases, turnover and average ticket by ten-year age band at purchase time."""
    aged = (
        _with_amount(df)
        .where(F.col("birthdate").isNotNull() & F.col("date").isNotNull())
        .withColumn("_age", age_in_years(F.col("birthdate"), F.col("date")))
        .where(F.col("_age") >= 0)
    )
    return (
        aged.groupBy((F.floor(F.col("_age") / 10) * 10).cast("int").alias("band_start"))
        .agg(F.count(F.lit(1)).alias("purchases"), money_sum(_amount()).alias("turnover"))
        .withColumn("avg_ticket", F.try_divide(F.col("turnover"), F.col("purchases").cast("double")))
    )


def refund_summary(df: DataFrame) -> DataFrame:
    """Per category: purchases, refunds (negative amounts), refunded amount and refund rate."""
    refund = F.when(_amount() < 0, -_amount())
    return (
        df.where(F.col("category").isNotNull() & _amount().isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_if(_amount() < 0).alias("refunds"),
            F.coalesce(money_sum(refund), F.lit(0.0)).alias("refunded"),
        )
        .withColumn("refund_rate", F.col("refunds") / F.col("purchases"))
    )


def monthly_turnover_by_category(df: DataFrame) -> DataFrame:
    """Per calendar month and category (NULL is a group): purchases, turnover, distinct buyers."""
    return (
        _with_amount(df)
        .groupBy(F.trunc("date", "month").alias("month"), "category")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            money_sum(_amount()).alias("turnover"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


def turnover_rollup_category_gender(df: DataFrame) -> DataFrame:
    """Turnover by category and gender with category subtotals and a grand total."""
    level = (
        F.when(F.grouping_id() == 0, "category_gender")
        .when(F.grouping_id() == 1, "category")
        .otherwise("total")
    )
    return (
        _with_amount(df)
        .rollup("category", "gender")
        .agg(level.alias("level"), F.count(F.lit(1)).alias("purchases"), money_sum(_amount()).alias("turnover"))
        .select("level", "category", "gender", "purchases", "turnover")
    )


def amount_outliers(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Purchases more than ``threshold`` population deviations from their category's mean.

    The few statistics are stored first: Spark then knows their size when it
    plans the join, and need not shuffle the purchases by category.
    """
    kept = df.where(F.col("category").isNotNull() & _amount().isNotNull())
    stats = kept.groupBy("category").agg(
        F.avg(_amount()).alias("_mean"), F.stddev_pop(_amount()).alias("_sd")
    )
    stored = new_work_dir(df.sparkSession, "category-statistics")
    stats.write.parquet(stored)
    stats = df.sparkSession.read.parquet(stored)
    z = (_amount() - F.col("_mean")) / F.col("_sd")
    return (
        kept.join(stats, "category")
        .where((F.col("_sd") > 0) & (F.abs(_amount() - F.col("_mean")) > threshold * F.col("_sd")))
        .select("customer_id", "date", "category", "transaction_amount", z.alias("z"))
    )


def _value_range(amount):
    """A whole number that never falls as the amount grows: 64 ranges for every doubling of its size."""
    steps = F.signum(amount) * F.floor(F.log2(F.abs(amount) + 1) * 64)
    return F.when(F.isnan(amount), 1e9).when(F.abs(amount) == float("inf"), F.signum(amount) * 1e8).otherwise(steps).cast("int")


def exact_amount_percentiles(df: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Nearest-rank percentiles of amounts per category: smallest x with ceil(p*n) amounts <= x.

    Amounts are counted per value and per range of values. The few ranges tell
    where each rank lies, and only the values of that range are put in order,
    so no task sorts a whole category.
    """
    kept = df.where(F.col("category").isNotNull() & _amount().isNotNull())
    freq = kept.groupBy("category", "transaction_amount").agg(F.count(F.lit(1)).alias("_cnt"))
    freq = freq.withColumn("_range", _value_range(_amount()))
    ranges = freq.groupBy("category", "_range").agg(F.sum("_cnt").alias("_in_range"))
    whole = Window.partitionBy("category")
    ranges = ranges.withColumn("_upto", F.sum("_in_range").over(whole.orderBy("_range"))).withColumn("n", F.sum("_in_range").over(whole))
    names = [f"p{round(p * 100)}" for p in probabilities]
    ranks = F.array(*[
        F.struct(F.lit(name).alias("name"), F.ceil(F.col("n") * F.lit(p).cast("decimal(12,6)")).alias("rank"))
        for p, name in zip(probabilities, names)
    ])
    sought = ranges.withColumn("_r", F.explode(ranks)).withColumn("_rest", F.col("_r.rank") - F.col("_upto") + F.col("_in_range"))
    sought = sought.where((F.col("_rest") > 0) & (F.col("_rest") <= F.col("_in_range"))).select("category", "_range", "n", "_r.name", "_rest")
    upto = F.sum("_cnt").over(Window.partitionBy("category", "_range", "name").orderBy("transaction_amount"))
    found = freq.join(sought, ["category", "_range"]).withColumn("_cum", upto).where(F.col("_cum") >= F.col("_rest"))
    aggs = [F.min(F.when(F.col("name") == name, _amount())).alias(name) for name in names]
    return found.groupBy("category").agg(F.max("n").alias("n"), *aggs)


def customer_concentration(df: DataFrame, top_fraction: float = 0.1) -> DataFrame:
    """Share of turnover held by the top ceil(N * top_fraction) customers by turnover.

    Customers are ranked with a distributed sort and gap-free numbering, so
    the top slice is never gathered in one task; ties at the cut do not
    change the sum.
    """
    from txnflow.operators.chunking import number_rows

    per_customer = _with_amount(df).groupBy("customer_id").agg(money_sum(_amount()).alias("turnover"))
    ranked = number_rows(per_customer, [F.col("turnover").desc(), F.col("customer_id")], total_col="_n")
    cut = F.ceil(F.col("_n") * F.lit(top_fraction).cast("decimal(12,6)"))
    exact = F.col("turnover").try_cast("decimal(38,6)")
    summary = ranked.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col("_row_id") < cut, exact)).alias("_top"),
        F.sum(exact).alias("_all"),
    )
    return summary.select(
        "customers",
        F.ceil(F.col("customers") * F.lit(top_fraction).cast("decimal(12,6)")).cast("bigint").alias("top_customers"),
        F.try_divide(F.col("_top").cast("double"), F.col("_all").cast("double")).alias("top_share"),
    )


# Plain SQL (DuckDB dialect) over the serving table, stating each report
# plainly for tests; the Spark versions above are what runs.
CUSTOMER_SUMMARY_SQL = """
SELECT customer_id, min(date) AS first_date, max(date) AS last_date, count(*) AS purchases,
       sum(transaction_amount) AS turnover, avg(transaction_amount) AS avg_ticket
FROM serving_txn GROUP BY customer_id
"""

TOP_MERCHANTS_BY_TURNOVER_SQL = """
WITH m AS (
  SELECT merchant_name, sum(transaction_amount) AS turnover, count(*) AS purchases
  FROM serving_txn WHERE merchant_name IS NOT NULL AND transaction_amount IS NOT NULL
  GROUP BY merchant_name),
r AS (SELECT *, CAST(rank() OVER (ORDER BY turnover DESC) AS INTEGER) AS rank FROM m)
SELECT merchant_name, turnover, purchases, rank FROM r WHERE rank <= 20
"""

TOP_CUSTOMERS_BY_YEAR_SQL = """
WITH c AS (
  SELECT CAST(year(date) AS INTEGER) AS year, customer_id, sum(transaction_amount) AS turnover,
         count(*) AS purchases
  FROM serving_txn WHERE transaction_amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY turnover DESC) AS INTEGER) AS rank FROM c)
SELECT year, customer_id, turnover, purchases, rank FROM r WHERE rank <= 10
"""

DAILY_TURNOVER_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT date, sum(transaction_amount) AS turnover FROM serving_txn
           WHERE transaction_amount IS NOT NULL GROUP BY date)
SELECT date, turnover, sum(turnover) OVER (ORDER BY date) AS running_turnover FROM d
"""

TURNOVER_MOVING_AVERAGE_7D_SQL = """
WITH d AS (SELECT date, sum(transaction_amount) AS turnover FROM serving_txn
           WHERE transaction_amount IS NOT NULL GROUP BY date)
SELECT date, turnover,
       sum(turnover) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7 AS avg_7d
FROM d
"""

DAY_OVER_DAY_CHANGE_SQL = """
WITH d AS (SELECT date, sum(transaction_amount) AS turnover FROM serving_txn
           WHERE transaction_amount IS NOT NULL GROUP BY date),
l AS (SELECT date, turnover, lag(date) OVER (ORDER BY date) AS prev_date,
             lag(turnover) OVER (ORDER BY date) AS prev_turnover FROM d)
SELECT date, turnover, prev_date, prev_turnover, turnover - prev_turnover AS change,
       (turnover - prev_turnover) / nullif(prev_turnover, 0) AS change_ratio
FROM l
"""

WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow(date) AS INTEGER) AS weekday, count(DISTINCT date) AS days, count(*) AS purchases,
       sum(transaction_amount) AS turnover, sum(transaction_amount) / count(DISTINCT date) AS avg_daily_turnover
FROM serving_txn WHERE transaction_amount IS NOT NULL GROUP BY 1
"""

PURCHASE_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, date FROM serving_txn WHERE date IS NOT NULL),
g AS (SELECT customer_id, date, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days,
       (max(date) - min(date)) / (count(*) - 1) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""

COHORT_RETENTION_SQL = """
WITH f AS (SELECT customer_id, date_trunc('month', min(date)) AS cohort_month FROM serving_txn GROUP BY 1),
a AS (SELECT DISTINCT customer_id, date_trunc('month', date) AS month FROM serving_txn WHERE date IS NOT NULL),
j AS (SELECT f.cohort_month,
             CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER) AS month_offset,
             a.customer_id
      FROM a JOIN f USING (customer_id)),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(j.cohort_month AS DATE) AS cohort_month, month_offset, count(*) AS customers, cohort_size,
       count(*) / cohort_size AS retention
FROM j JOIN s USING (cohort_month) GROUP BY j.cohort_month, month_offset, cohort_size
"""

NEW_VS_RETURNING_DAILY_SQL = """
WITH f AS (SELECT customer_id, min(date) AS first_date FROM serving_txn GROUP BY 1),
p AS (SELECT DISTINCT customer_id, date FROM serving_txn)
SELECT date, count(*) AS customers, count(*) FILTER (WHERE date = first_date) AS new_customers,
       count(*) - count(*) FILTER (WHERE date = first_date) AS returning_customers
FROM p JOIN f USING (customer_id) GROUP BY date
"""

DISTINCT_CUSTOMERS_DAILY_SQL = """
SELECT date, count(DISTINCT customer_id) AS customers, count(*) AS purchases FROM serving_txn GROUP BY date
"""

AGE_BAND_TICKET_SQL = """
WITH a AS (
  SELECT transaction_amount,
         year(date) - year(birthdate)
           - CASE WHEN month(date) < month(birthdate)
                    OR (month(date) = month(birthdate) AND day(date) < day(birthdate)) THEN 1 ELSE 0 END AS age
  FROM serving_txn
  WHERE birthdate IS NOT NULL AND transaction_amount IS NOT NULL AND date IS NOT NULL)
SELECT CAST(10 * floor(age / 10) AS INTEGER) AS band_start, count(*) AS purchases,
       sum(transaction_amount) AS turnover, sum(transaction_amount) / count(*) AS avg_ticket
FROM a WHERE age >= 0 GROUP BY 1
"""

REFUND_SUMMARY_SQL = """
SELECT category, count(*) AS purchases, count(*) FILTER (WHERE transaction_amount < 0) AS refunds,
       coalesce(sum(-transaction_amount) FILTER (WHERE transaction_amount < 0), 0) AS refunded,
       count(*) FILTER (WHERE transaction_amount < 0) / count(*) AS refund_rate
FROM serving_txn WHERE category IS NOT NULL AND transaction_amount IS NOT NULL GROUP BY category
"""

MONTHLY_TURNOVER_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, category, count(*) AS purchases,
       sum(transaction_amount) AS turnover, count(DISTINCT customer_id) AS customers
FROM serving_txn WHERE transaction_amount IS NOT NULL GROUP BY 1, 2
"""

TURNOVER_ROLLUP_CATEGORY_GENDER_SQL = """
SELECT CASE grouping(category, gender) WHEN 0 THEN 'category_gender' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, gender, count(*) AS purchases, sum(transaction_amount) AS turnover
FROM serving_txn WHERE transaction_amount IS NOT NULL
GROUP BY ROLLUP (category, gender)
"""

AMOUNT_OUTLIERS_SQL = """
WITH k AS (SELECT * FROM serving_txn WHERE category IS NOT NULL AND transaction_amount IS NOT NULL),
s AS (SELECT category, avg(transaction_amount) AS m, stddev_pop(transaction_amount) AS sd FROM k GROUP BY 1)
SELECT customer_id, date, category, transaction_amount, (transaction_amount - m) / sd AS z
FROM k JOIN s USING (category)
WHERE sd > 0 AND abs(transaction_amount - m) > 3 * sd
"""

EXACT_AMOUNT_PERCENTILES_SQL = """
WITH r AS (
  SELECT category, transaction_amount AS a,
         row_number() OVER (PARTITION BY category ORDER BY transaction_amount) AS rn,
         count(*) OVER (PARTITION BY category) AS n
  FROM serving_txn WHERE category IS NOT NULL AND transaction_amount IS NOT NULL)
SELECT category, max(n) AS n,
       min(a) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(a) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(a) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM r GROUP BY category
"""

CUSTOMER_CONCENTRATION_SQL = """
WITH c AS (SELECT customer_id, sum(transaction_amount) AS t FROM serving_txn
           WHERE transaction_amount IS NOT NULL GROUP BY 1),
r AS (SELECT t, row_number() OVER (ORDER BY t DESC, customer_id) AS rn, count(*) OVER () AS n FROM c)
SELECT (SELECT count(*) FROM c) AS customers,
       CAST(ceil((SELECT count(*) FROM c) / 10) AS BIGINT) AS top_customers,
       sum(t) FILTER (WHERE rn <= ceil(n / 10)) / nullif(sum(t), 0) AS top_share
FROM r
"""
