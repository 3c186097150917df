"""One function per report or load, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the feed's tables as ``<name>.parquet``:
``txn_raw`` (parsed CSV drops), ``txn_csv_lines`` (raw export lines),
``txn_landing`` (keyed landing table), ``txn_messages`` (topic records) and
``serving_txn`` (keyed serving table). Every job reads whole tables; jobs that
write (loads, exports, streams) do so under the session's checkpoint folder
and return what a reader of the result sees.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from txnflow.operators import (
    affinity, analytics, approx, chunking, cleaning, customers, keys, ledger, lookalikes, messages, metrics, models, privacy, quality, repair,
)
from txnflow.plans import pipelines, upkeep
from txnflow.session import new_work_dir
from txnflow.sources import csv_lines, parquet
from txnflow.sources.parquet import read_table, table_path
from txnflow.sources.topics import Topic, stored_topic, stream_topic
from txnflow.streaming import cube, ingest, sessions, stateful

# Processing date stamped on clean rows by the reports below, so their
# output is repeatable; pipelines take the run date as a parameter.
REPORT_RUN_DATE = "2025-06-19"


def _serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "serving_txn")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_raw")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_csv_lines")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_messages")


def _clean(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return cleaning.clean_transactions(_raw(spark, tables_dir), REPORT_RUN_DATE, keep)


# Cleaning -----------------------------------------------------------------

def clean_transactions(spark, tables_dir):
    return _clean(spark, tables_dir)


def clean_rejects(spark, tables_dir):
    quarantine = f"{new_work_dir(spark, 'clean-rejects')}/quarantine"
    pipelines.write_clean_rejects(_raw(spark, tables_dir), quarantine)
    return spark.read.parquet(quarantine)


def repair_rejects(spark, tables_dir):
    return repair.repair_rejects(_raw(spark, tables_dir), REPORT_RUN_DATE)


def fill_from_customer_history(spark, tables_dir):
    return repair.fill_from_customer_history(_raw(spark, tables_dir), REPORT_RUN_DATE)


def clean_category_share(spark, tables_dir):
    return metrics.clean_category_share(_clean(spark, tables_dir))


def key_violations(spark, tables_dir):
    return keys.key_violations(_clean(spark, tables_dir))


# Dashboard figures ---------------------------------------------------------

def average_ticket(spark, tables_dir):
    return metrics.average_ticket(_serving(spark, tables_dir))


def total_turnover(spark, tables_dir):
    return metrics.total_turnover(_serving(spark, tables_dir))


def average_ticket_by_category_gender(spark, tables_dir):
    return metrics.average_ticket_by_category_gender(_serving(spark, tables_dir))


def average_ticket_by_category(spark, tables_dir):
    return metrics.average_ticket_by_category(_serving(spark, tables_dir))


def daily_turnover(spark, tables_dir):
    return metrics.daily_turnover(_serving(spark, tables_dir))


def category_share(spark, tables_dir):
    return metrics.category_share(_serving(spark, tables_dir))


def gender_gap_by_category(spark, tables_dir):
    return metrics.gender_gap_by_category(_serving(spark, tables_dir))


# Serving-table reports -----------------------------------------------------

def customer_summary(spark, tables_dir):
    return analytics.customer_summary(_serving(spark, tables_dir))


def top_merchants_by_turnover(spark, tables_dir):
    return analytics.top_merchants_by_turnover(_serving(spark, tables_dir))


def top_customers_by_year(spark, tables_dir):
    return analytics.top_customers_by_year(_serving(spark, tables_dir))


def daily_turnover_running_total(spark, tables_dir):
    return analytics.daily_turnover_running_total(_serving(spark, tables_dir))


def turnover_moving_average_7d(spark, tables_dir):
    return analytics.turnover_moving_average_7d(_serving(spark, tables_dir))


def day_over_day_change(spark, tables_dir):
    return analytics.day_over_day_change(_serving(spark, tables_dir))


def weekday_profile(spark, tables_dir):
    return analytics.weekday_profile(_serving(spark, tables_dir))


def purchase_intervals(spark, tables_dir):
    return analytics.purchase_intervals(_serving(spark, tables_dir))


def cohort_retention(spark, tables_dir):
    return analytics.cohort_retention(_serving(spark, tables_dir))


def new_vs_returning_daily(spark, tables_dir):
    return analytics.new_vs_returning_daily(_serving(spark, tables_dir))


def distinct_customers_daily(spark, tables_dir):
    return analytics.distinct_customers_daily(_serving(spark, tables_dir))


def age_band_ticket(spark, tables_dir):
    return analytics.age_band_ticket(_serving(spark, tables_dir))


def refund_summary(spark, tables_dir):
    return analytics.refund_summary(_serving(spark, tables_dir))


def monthly_turnover_by_category(spark, tables_dir):
    return analytics.monthly_turnover_by_category(_serving(spark, tables_dir))


def turnover_rollup_category_gender(spark, tables_dir):
    return analytics.turnover_rollup_category_gender(_serving(spark, tables_dir))


def amount_outliers(spark, tables_dir):
    return analytics.amount_outliers(_serving(spark, tables_dir))


def exact_amount_percentiles(spark, tables_dir):
    return analytics.exact_amount_percentiles(_serving(spark, tables_dir))


# Publishing ------------------------------------------------------------------

def chunk_plan(spark, tables_dir):
    return chunking.chunk_plan(_clean(spark, tables_dir))


def chunk_report(spark, tables_dir):
    return chunking.chunk_report(_clean(spark, tables_dir))


# Topic records ---------------------------------------------------------------

def message_decode_audit(spark, tables_dir):
    return messages.decode_messages(_messages(spark, tables_dir))


def message_key_conflicts(spark, tables_dir):
    return messages.message_key_conflicts(_messages(spark, tables_dir))


# Estimates -------------------------------------------------------------------

def approx_distinct_customers_daily(spark, tables_dir):
    return approx.approx_distinct_customers_daily(_serving(spark, tables_dir))


def approx_distinct_customers_monthly_by_category(spark, tables_dir):
    return approx.approx_distinct_customers_monthly_by_category(_serving(spark, tables_dir))


def active_customers_rolling(spark, tables_dir):
    summaries = f"{new_work_dir(spark, 'active-customers')}/daily"
    parquet.replace_table(approx.daily_customer_sketches(_serving(spark, tables_dir)), summaries)
    return approx.active_customers_rolling(spark.read.parquet(summaries))


def approx_amount_quantiles(spark, tables_dir):
    return approx.approx_amount_quantiles(_serving(spark, tables_dir))


def approx_top_merchants(spark, tables_dir):
    return approx.approx_top_merchants(_serving(spark, tables_dir))


def merchant_affinity(spark, tables_dir):
    return affinity.merchant_affinity(_clean(spark, tables_dir))


def customer_concentration(spark, tables_dir):
    return analytics.customer_concentration(_serving(spark, tables_dir))


# Customers -------------------------------------------------------------------

def customer_dimension_latest(spark, tables_dir):
    return customers.customer_dimension_latest(_serving(spark, tables_dir))


def customer_attribute_history(spark, tables_dir):
    return customers.customer_attribute_history(_serving(spark, tables_dir))


def customer_attribute_conflicts(spark, tables_dir):
    return customers.customer_attribute_conflicts(_clean(spark, tables_dir))


def customer_identity_resolution(spark, tables_dir):
    return customers.customer_identity_resolution(_clean(spark, tables_dir))


def customer_duplicate_candidates(spark, tables_dir):
    return lookalikes.customer_duplicate_candidates(_clean(spark, tables_dir))


# Data quality ----------------------------------------------------------------

def raw_file_inventory(spark, tables_dir):
    return quality.raw_file_inventory(_raw(spark, tables_dir))


def raw_column_profile(spark, tables_dir):
    return quality.raw_column_profile(_raw(spark, tables_dir))


def raw_content_duplicates(spark, tables_dir):
    return quality.raw_content_duplicates(_raw(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    return quality.late_arrivals(_clean(spark, tables_dir, keep=("source_file", "line_no")))


def merchant_category_spread(spark, tables_dir):
    return quality.merchant_category_spread(_serving(spark, tables_dir))


def landing_serving_reconcile(spark, tables_dir):
    return quality.landing_serving_reconcile(read_table(spark, tables_dir, "txn_landing"), _serving(spark, tables_dir))


def merchant_normalized_turnover(spark, tables_dir):
    return quality.merchant_normalized_turnover(_clean(spark, tables_dir))


def category_normalized_turnover(spark, tables_dir):
    return quality.category_normalized_turnover(_clean(spark, tables_dir))


# CSV exports -----------------------------------------------------------------

def csv_typed_import(spark, tables_dir):
    return csv_lines.typed_landing_rows(_lines(spark, tables_dir))


def csv_reject_quarantine(spark, tables_dir):
    return csv_lines.csv_reject_quarantine(_lines(spark, tables_dir))


def landing_csv_import(spark, tables_dir):
    work = new_work_dir(spark, "landing-import")
    lines = _lines(spark, tables_dir)
    return pipelines.import_landing_csv(spark, lines, f"{work}/table", f"{work}/quarantine")


def keyed_table_load(spark, tables_dir):
    work = new_work_dir(spark, "landing")
    parquet.replace_table(read_table(spark, tables_dir, "txn_landing"), f"{work}/table")
    return pipelines.load_keyed_batch(
        spark, f"{work}/table", _raw(spark, tables_dir), refused_path=f"{work}/refused"
    )


# Loads, exports and pipelines --------------------------------------------------

def daily_clean_refresh(spark, tables_dir):
    out = new_work_dir(spark, "clean")
    return pipelines.daily_refresh(spark, table_path(tables_dir, "txn_raw"), out, REPORT_RUN_DATE)


def daily_drop_clean(spark, tables_dir):
    out = new_work_dir(spark, "clean-by-drop")
    return pipelines.backfill_drop_slices(spark, table_path(tables_dir, "txn_raw"), out)


def daily_drop_clean_single_date(spark, tables_dir, drop_date="2025-01-07", run_date=REPORT_RUN_DATE):
    """The table of all drop dates after the files of one of them were cleaned again."""
    out, raw = new_work_dir(spark, "clean-by-drop"), table_path(tables_dir, "txn_raw")
    pipelines.backfill_drop_slices(spark, raw, out)
    pipelines.daily_drop_clean(spark, raw, out, drop_date, run_date=run_date, drops_root="incoming")
    return pipelines.read_drop_slices(spark, out)


def purchase_ledger(spark, tables_dir):
    table = f"{new_work_dir(spark, 'ledger')}/purchases"
    parquet.replace_table(ledger.purchase_ledger(_clean(spark, tables_dir, keep=("source_file", "line_no"))), table)
    return spark.read.parquet(table)


def gated_drop_load(spark, tables_dir):
    return upkeep.gated_drop_load(spark, _raw(spark, tables_dir), new_work_dir(spark, "gated-load"), REPORT_RUN_DATE)


def serving_backfill(spark, tables_dir):
    work = new_work_dir(spark, "backfill")
    landing = read_table(spark, tables_dir, "txn_landing")
    return upkeep.serving_backfill(spark, landing, _serving(spark, tables_dir), f"{work}/serving", f"{work}/refused", REPORT_RUN_DATE)


def inactive_customer_purge(spark, tables_dir):
    tables = {name: read_table(spark, tables_dir, name) for name in upkeep.PERSONAL_TABLES}
    return upkeep.purge_inactive_customers(spark, tables, new_work_dir(spark, "purge"))


def landing_snapshot_export(spark, tables_dir):
    target = new_work_dir(spark, "landing-snapshot")
    return parquet.snapshot_export(read_table(spark, tables_dir, "txn_landing"), target)


def serving_snapshot_export(spark, tables_dir):
    target = new_work_dir(spark, "serving-by-month")
    written = parquet.month_partitioned_export(_serving(spark, tables_dir), target)
    return spark.read.schema(written.schema).parquet(target).select(*written.columns)


def pseudonymised_export(spark, tables_dir, secret="example-secret", k=5):
    target = new_work_dir(spark, "pseudonymised")
    return parquet.snapshot_export(privacy.pseudonymised(_serving(spark, tables_dir), secret, k), target)


def publish_in_chunks(spark, tables_dir):
    work = new_work_dir(spark, "publish")
    topic = Topic("txn-clean", folder=f"{work}/topic")
    pipelines.publish_in_chunks(_clean(spark, tables_dir), topic, f"{work}/outbox")
    return pipelines.read_outbox(spark, f"{work}/outbox")


def drops_to_serving(spark, tables_dir):
    work = new_work_dir(spark, "drops-to-serving")
    topic = Topic("txn-clean", folder=f"{work}/topic")
    return pipelines.drops_to_serving(spark, table_path(tables_dir, "txn_raw"), f"{work}/clean", topic, f"{work}/ingest", REPORT_RUN_DATE)


def purchase_change_feed(spark, tables_dir):
    work = new_work_dir(spark, "change-feed")
    topic = Topic("txn-changes", folder=f"{work}/topic")
    clean = _clean(spark, tables_dir, keep=("source_file", "line_no"))
    return pipelines.publish_changes(spark, clean, f"{work}/feed", topic, f"{work}/outbox")


def end_to_end_metrics(spark, tables_dir):
    work = new_work_dir(spark, "end-to-end")
    clean = pipelines.daily_refresh(spark, table_path(tables_dir, "txn_raw"), f"{work}/clean", REPORT_RUN_DATE)
    topic = Topic("txn-clean", folder=f"{work}/topic")
    pipelines.publish_in_chunks(clean, topic, f"{work}/outbox")
    table = ingest.run_ingest_to_end(spark, topic, ingest.IngestPaths.under(f"{work}/ingest"), starting_offsets="earliest")
    table.compact()
    return pipelines.dashboard_figures(table.read())


# Streaming ---------------------------------------------------------------------

def _messages_topic(spark: SparkSession, tables_dir: str) -> Topic:
    return stored_topic(spark, "txn-clean", table_path(tables_dir, "txn_messages"))


def _ingest(spark, tables_dir, on_conflict="upsert"):
    paths = ingest.IngestPaths.under(new_work_dir(spark, "ingest"))
    table = ingest.run_ingest_to_end(
        spark, _messages_topic(spark, tables_dir), paths, starting_offsets="earliest",
        on_conflict=on_conflict, initial=_serving(spark, tables_dir),
    )
    return table, paths


def ingest_stream_upsert(spark, tables_dir):
    table, _ = _ingest(spark, tables_dir)
    return table.read()


def ingest_rejects(spark, tables_dir):
    _, paths = _ingest(spark, tables_dir)
    return ingest.read_rejects(spark, paths.rejects)


def ingest_stream_append(spark, tables_dir):
    """Run the plain-append ingest and return the keys that stopped it: repeated in the topic or already served."""
    paths = ingest.IngestPaths.under(new_work_dir(spark, "ingest"))
    try:
        ingest.run_ingest_to_end(
            spark, _messages_topic(spark, tables_dir), paths, starting_offsets="earliest", on_conflict="error", initial=_serving(spark, tables_dir)
        )
    except StreamingQueryException as stopped:
        if ingest.KeyViolation.__name__ not in str(stopped):
            raise
    return ingest.read_violations(spark, paths)


def _run_upserting(spark, tables_dir, build, keys, name):
    work = new_work_dir(spark, name)
    records = stream_topic(spark, _messages_topic(spark, tables_dir), f"{work}/checkpoint", "earliest")
    return _run_to_end(stateful.start_upserting(spark, build(records), keys, f"{work}/table", f"{work}/checkpoint"))


def stream_dedup_replays(spark, tables_dir):
    table = _run_upserting(spark, tables_dir, stateful.dedup_replays, ["key", "value"], "dedup")
    return stateful.dedup_replays_text(table)


def stream_turnover_by_day(spark, tables_dir):
    return _run_upserting(spark, tables_dir, stateful.turnover_by_day, ["date"], "turnover-by-day")


def stream_hourly_message_counts(spark, tables_dir):
    return _run_upserting(spark, tables_dir, stateful.hourly_message_counts, ["window_start"], "hourly")


def stream_customer_running_totals(spark, tables_dir):
    return _run_upserting(spark, tables_dir, stateful.customer_running_totals, ["customer_id"], "customer-totals")


def stream_late_purchases(spark, tables_dir):
    return _run_upserting(spark, tables_dir, stateful.late_purchases, ["publish_day"], "late")


def _run_to_end(started):
    """Let a started query process every record available now; returns its table."""
    query, table = started
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return table.read()


def stream_dashboard_cube(spark, tables_dir):
    started = cube.start_cube(spark, _messages_topic(spark, tables_dir), new_work_dir(spark, "cube"), _serving(spark, tables_dir))
    return cube.current_figures(_run_to_end(started))


def stream_shopping_sessions(spark, tables_dir):
    work = new_work_dir(spark, "sessions")
    records = stream_topic(spark, _messages_topic(spark, tables_dir), f"{work}/checkpoint", "earliest")
    return sessions.current_sessions(_run_to_end(sessions.start_sessions(spark, records, work, f"{work}/checkpoint")))


def stream_refund_matching(spark, tables_dir):
    work = new_work_dir(spark, "refunds")
    records = stream_topic(spark, _messages_topic(spark, tables_dir), f"{work}/checkpoint", "earliest")
    return sessions.current_matches(_run_to_end(sessions.start_refund_matching(spark, records, work, f"{work}/checkpoint")))


def stream_archive_to_folder(spark, tables_dir):
    work = new_work_dir(spark, "archive")
    records = stream_topic(spark, _messages_topic(spark, tables_dir), f"{work}/checkpoint", "earliest")
    query = stateful.start_archive(records, f"{work}/archive", f"{work}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(stateful.archive_rows(_messages(spark, tables_dir)).schema).parquet(f"{work}/archive")


# Models ------------------------------------------------------------------------

def customer_segments_kmeans(spark, tables_dir):
    return models.customer_segments_kmeans(_serving(spark, tables_dir))


def spend_anomaly_scores(spark, tables_dir):
    return models.spend_anomaly_scores(_serving(spark, tables_dir))


def category_from_merchant_model(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    return models.category_from_merchant_model(raw, _clean(spark, tables_dir))


def daily_turnover_forecast(spark, tables_dir):
    return models.daily_turnover_forecast(_serving(spark, tables_dir))
