"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The data folder holds the raw tables as Parquet (``event_log``, ``csv_drops``,
``range_requests``).  Jobs that write tables put them in a fresh folder under
the session's checkpoint folder (see ``eventlens.session``).  Parameters that
the dashboards take from a user (date ranges, channel) are keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import activity, audits, filters, funnels, lifecycle, quality, retention, scoring
from eventlens.plans import kpis, marts, reports
from eventlens.schema import ALL_CHANNELS
from eventlens.session import work_root
from eventlens.sources import (
    assign_missing_channels,
    clean_events,
    csv_events,
    csv_rejects,
    parse_csv_lines,
    read_csv_drops,
    read_event_log,
    read_range_requests,
    table_path,
)

RANGE_START = dt.date(2024, 3, 1)
RANGE_END = dt.date(2024, 3, 31)
EXPLORER_CHANNEL = "paid_ads"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(read_event_log(spark, table_path(data_dir, "event_log")))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.stage_events(_clean(spark, data_dir))


def _parsed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_lines(read_csv_drops(spark, table_path(data_dir, "csv_drops")))


def _saved_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean events as a table, for jobs that read one part of them after another.

    Its times are typed, so a run over a few load batches neither parses those of all others
    nor reads the row groups that hold none of its batches.
    """
    return _saved(_clean(spark, data_dir), "clean_events")


def _saved(table: DataFrame, name: str) -> DataFrame:
    """The table, written to a new folder and read from there."""
    path = f"{work_root(table.sparkSession, name)}/{name}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


# --- cleaning and loading ---------------------------------------------------


def clean_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean event table and its quarantine, and return the clean table."""
    root = work_root(spark, "clean_events")
    raw = read_event_log(spark, table_path(data_dir, "event_log"))
    return reports.write_and_read_clean(spark, raw, root)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir)


def funnel_step_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.funnel_step_events(_clean(spark, data_dir))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CSV lines, write processed events and rejects, return the processed events."""
    root = work_root(spark, "csv_ingest")
    return reports.ingest_csv(spark, read_csv_drops(spark, table_path(data_dir, "csv_drops")), root)


def csv_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_rejects(_parsed_csv(spark, data_dir))


def csv_channel_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_missing_channels(_parsed_csv(spark, data_dir))


def raw_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean events, then append the processed CSV events, and read the raw table back."""
    root = work_root(spark, "raw_load")
    return reports.append_csv_to_raw(spark, _clean(spark, data_dir), csv_events(_parsed_csv(spark, data_dir)), root)


def sorted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_root(spark, "sorted_events")
    return reports.write_sorted_events(spark, _clean(spark, data_dir), f"{root}/sorted_events")


# --- activity ----------------------------------------------------------------


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_summary(_clean(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_activity(_clean(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DAU table (replacing it) and return what was written."""
    root = work_root(spark, "fct_dau")
    dau = activity.daily_active_users(_staged(spark, data_dir))
    return marts.replace_table(spark, dau, f"{root}/fct_dau", partition_by="event_date")


def event_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.event_type_summary(_clean(spark, data_dir))


def events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.events_per_user(_clean(spark, data_dir))


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.total_users(_clean(spark, data_dir))


def avg_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.avg_events_per_user(activity.events_per_user(_clean(spark, data_dir)))


def earliest_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.earliest_events_preview(_clean(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.date_bounds(_clean(spark, data_dir))


def channel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.channel_values(_clean(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_daily_active_users(_clean(spark, data_dir))


def approx_event_type_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_event_type_reach(_clean(spark, data_dir))


# --- slices ------------------------------------------------------------------


def events_between(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return filters.events_between(_staged(spark, data_dir), start, end)


def dau_between(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return filters.dau_between(activity.daily_active_users(_staged(spark, data_dir)), start, end)


def cohorts_between(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return filters.cohorts_between(_daily_retention(spark, data_dir), start, end)


def events_in_time_range(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return filters.filter_time_range(_clean(spark, data_dir), start, end).select(
        "user_id", "event_type", "timestamp", "channel"
    )


def events_for_channel(spark: SparkSession, data_dir: str, channel: str = EXPLORER_CHANNEL) -> DataFrame:
    return filters.filter_segment(_clean(spark, data_dir), channel).select(
        "user_id", "event_type", "timestamp", "channel"
    )


# --- funnels -----------------------------------------------------------------


def first_step_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.first_step_events(_clean(spark, data_dir))


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel(_clean(spark, data_dir))


def funnel_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_from_baseline(_clean(spark, data_dir))


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_by_channel(funnels.first_step_events(_clean(spark, data_dir)))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel mart (replacing it) and return what was written."""
    root = work_root(spark, "fct_funnel")
    daily = funnels.daily_funnel(_staged(spark, data_dir))
    return marts.replace_table(spark, daily, f"{root}/fct_funnel", partition_by="event_date")


def funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_totals(funnels.daily_funnel(_staged(spark, data_dir)))


def activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.activation_rate(_clean(spark, data_dir))


def explorer_funnel(
    spark: SparkSession, data_dir: str, channel: str = EXPLORER_CHANNEL, start=RANGE_START, end=RANGE_END
) -> DataFrame:
    return funnels.funnel_from_baseline(filters.explorer_filter(_clean(spark, data_dir), channel, start, end))


def channel_filtered_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explorer funnel for every channel value, in one grouped plan.

    Filtering to one channel and counting distinct users per step equals
    grouping by (channel, step), so all channels are answered by one aggregation.
    """
    clean = _clean(spark, data_dir).where(F.col("channel").isNotNull())
    return funnels.funnel_from_baseline_by(clean, "channel")


# --- retention ---------------------------------------------------------------


def _daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.daily_retention(retention.daily_cohort_counts(_staged(spark, data_dir)))


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.user_cohorts(_staged(spark, data_dir))


def events_with_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return retention.events_with_cohort(staged, _saved(retention.user_cohorts(staged), "user_cohorts"))


def daily_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.daily_cohort_counts(_staged(spark, data_dir))


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort mart (replacing it) and return what was written."""
    root = work_root(spark, "fct_cohort")
    return marts.replace_table(
        spark, _daily_retention(spark, data_dir), f"{root}/fct_cohort",
        partition_by="cohort_date", cluster_by=("days_since_signup",),
    )


def events_with_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return retention.events_with_first_seen(clean, _saved(retention.first_seen(clean), "first_seen"))


def monthly_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.monthly_cohort_counts(_clean(spark, data_dir))


def monthly_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.monthly_retention_matrix(retention.monthly_cohort_counts(_clean(spark, data_dir)), retention.MONTH_AGES)


def weekly_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.weekly_retention_matrix(_daily_retention(spark, data_dir), retention.WEEK_AGES)


def dashboard_weekly_retention(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    in_range = filters.cohorts_between(_daily_retention(spark, data_dir), start, end)
    return retention.weekly_retention_matrix(in_range, retention.WEEK_AGES)


def explorer_monthly_retention(
    spark: SparkSession, data_dir: str, channel: str = EXPLORER_CHANNEL,
    start=RANGE_START, end=dt.date(2024, 6, 30),
) -> DataFrame:
    selected = filters.explorer_filter(_clean(spark, data_dir), channel, start, end)
    return retention.monthly_retention_matrix(retention.monthly_cohort_counts(selected), retention.MONTH_AGES)


def explorer_daily_active_users(
    spark: SparkSession, data_dir: str, channel: str = EXPLORER_CHANNEL, start=RANGE_START, end=RANGE_END
) -> DataFrame:
    selected = filters.explorer_filter(_clean(spark, data_dir), channel, start, end)
    return activity.daily_active_users(selected.select("user_id", "event_type", "event_date"))


# --- checks and audits -------------------------------------------------------


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_counts(_staged(spark, data_dir))


def accepted_types_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from eventlens.schema import STAGED_VOCABULARY

    return quality.check_accepted_values(_clean(spark, data_dir), "event_type", STAGED_VOCABULARY)


def retention_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_range(_daily_retention(spark, data_dir), "retention_rate", 0.0, 1.0).select(
        "cohort_date", "days_since_signup", "retention_rate"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and the cohort mart, then run the eight checks on what was written."""
    root = work_root(spark, "quality")
    staging = marts.full_refresh(spark, _clean(spark, data_dir), f"{root}/stg_events")
    cohort = marts.build_cohort_mart(spark, staging, f"{root}/fct_cohort")
    return quality.quality_report(staging, cohort)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from eventlens.sources import with_quarantine_reason

    raw = read_event_log(spark, table_path(data_dir, "event_log"))
    return audits.quarantine_summary(with_quarantine_reason(raw), _parsed_csv(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_event_report(read_event_log(spark, table_path(data_dir, "event_log")))


def load_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.load_lag_report(_clean(spark, data_dir))


# --- KPIs --------------------------------------------------------------------


def _activation_from_totals(spark: SparkSession, data_dir: str) -> float:
    """The dashboard's range-independent activation rate, fetched as one value."""
    return funnels.activation_rate(_clean(spark, data_dir)).select("from_totals").first()[0]


def dashboard_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_range_requests(spark, table_path(data_dir, "range_requests")).where(
        F.col("surface") == "dashboard"
    )
    activation = F.lit(_activation_from_totals(spark, data_dir))
    return kpis.dashboard_request_kpis(_staged(spark, data_dir), requests, activation)


def explorer_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_range_requests(spark, table_path(data_dir, "range_requests")).where(
        F.col("surface") == "explorer"
    ).withColumnRenamed("channel", "choice")
    return kpis.explorer_request_kpis(_clean(spark, data_dir), requests)


def channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    choices = (
        activity.channel_values(clean)
        .select(F.col("channel").alias("choice"))
        .unionByName(spark.createDataFrame([(ALL_CHANNELS,)], "choice string"))
        .select(F.col("choice").alias("channel"), "choice", F.lit(None).cast("date").alias("start_date"),
                F.lit(None).cast("date").alias("end_date"))
    )
    return kpis.explorer_request_kpis(clean, choices, key="channel")


def monthly_kpis(spark: SparkSession, data_dir: str, first_month: str = "2024-01", last_month: str = "2024-06") -> DataFrame:
    months = spark.sql(
        f"SELECT explode(sequence(DATE'{first_month}-01', DATE'{last_month}-01', INTERVAL 1 MONTH)) AS start_date"
    ).select(
        F.date_format("start_date", "yyyy-MM").alias("month"),
        F.lit(ALL_CHANNELS).alias("choice"),
        "start_date",
        F.last_day("start_date").alias("end_date"),
    )
    return kpis.explorer_request_kpis(_clean(spark, data_dir), months, key="month")


def dashboard_metrics(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Build staging and the marts, then read the dashboard's figures from them."""
    root = work_root(spark, "dashboard")
    marts.build_marts(spark, _clean(spark, data_dir), root)
    return kpis.dashboard_metrics(marts.read_marts(spark, root), start, end)


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and the marts, then prepare every recorded dashboard request's page from them."""
    root = work_root(spark, "dashboard_pages")
    marts.build_marts(spark, _clean(spark, data_dir), root)
    requests = read_range_requests(spark, table_path(data_dir, "range_requests")).where(F.col("surface") == "dashboard")
    return kpis.dashboard_pages(marts.read_marts(spark, root), requests)


def explore_metrics(
    spark: SparkSession, data_dir: str, channel: str = EXPLORER_CHANNEL, start=RANGE_START, end=RANGE_END
) -> DataFrame:
    return kpis.explore_metrics(_clean(spark, data_dir), channel, start, end)


# --- jobs with tables ------------------------------------------------------------------


def full_refresh_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_root(spark, "full_refresh")
    staged = marts.full_refresh(spark, _clean(spark, data_dir), f"{root}/stg_events")
    return marts.staged_row_counts(staged)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_root(spark, "marts")
    return marts.table_measures(marts.build_marts(spark, _clean(spark, data_dir), root))


def batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_root(spark, "batch_reports")
    return reports.batch_reports(spark, _clean(spark, data_dir), root, retention.MONTH_AGES)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_root(spark, "report_export")
    return reports.report_export(spark, _clean(spark, data_dir), root, retention.MONTH_AGES)


def channel_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel funnel as a stored report in reading order."""
    return reports.channel_funnel_report(spark, _clean(spark, data_dir), f"{work_root(spark, 'channel_funnel')}/funnel_by_channel")


def csv_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_root(spark, "csv_batch_reports")
    return reports.csv_batch_reports(spark, read_csv_drops(spark, table_path(data_dir, "csv_drops")), root, retention.MONTH_AGES)


# --- incremental jobs ----------------------------------------------------------------


def incremental_stage_replay(spark: SparkSession, data_dir: str, batches_per_run: int = 64) -> DataFrame:
    """Stage every load batch in order with the incremental policy; count staged rows per date and type."""
    from eventlens.plans import incremental

    path = f"{work_root(spark, 'stg_incremental')}/stg_events"
    incremental.incremental_stage(spark, _saved_clean(spark, data_dir), path, batches_per_run)
    return marts.staged_row_counts(incremental.read_staging(spark, path))


class _Stop(RuntimeError):
    """Raised to stop a job part-way."""


def _stop_after_write(run: int):
    """A step hook that stops a job when the given run has written its rows but not committed them."""

    def stop(step: str, run_id: int) -> None:
        if step == "written" and run_id == run:
            raise _Stop("stopped before commit")

    return stop


def incremental_stage_restart(spark: SparkSession, data_dir: str, batches_per_run: int = 64) -> DataFrame:
    """Incremental staging stopped twice and restarted; must equal an uninterrupted run.

    The job is stopped once between runs, and once after a run has written its
    rows but before it committed them (as when a job dies during its commit).
    Each restart resumes from the last committed run.
    """
    from eventlens.plans import incremental

    path = f"{work_root(spark, 'stg_restart')}/stg_events"
    clean = _saved_clean(spark, data_dir)
    incremental.incremental_stage(spark, clean, path, batches_per_run, max_runs=2)

    try:
        incremental.incremental_stage(spark, clean, path, batches_per_run, on_step=_stop_after_write(3))
    except _Stop:
        pass
    incremental.incremental_stage(spark, clean, path, batches_per_run)
    return marts.staged_row_counts(incremental.read_staging(spark, path))


def stage_gap_report(spark: SparkSession, data_dir: str, batches_per_run: int = 64) -> DataFrame:
    """Per date: rows of a full refresh, rows kept by incremental staging, and the difference."""
    from eventlens.plans import incremental

    root = work_root(spark, "stage_gap")
    clean = _saved_clean(spark, data_dir)
    full = marts.full_refresh(spark, clean, f"{root}/stg_full")
    incremental.incremental_stage(spark, clean, f"{root}/stg_incremental", batches_per_run)
    inc = incremental.read_staging(spark, f"{root}/stg_incremental")
    full_rows = full.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("full_rows")
    )
    inc_rows = inc.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("incremental_rows")
    )
    return full_rows.join(inc_rows, "event_date", "left").select(
        "event_date",
        "full_rows",
        F.coalesce(F.col("incremental_rows"), F.lit(0)).cast("long").alias("incremental_rows"),
        (F.col("full_rows") - F.coalesce(F.col("incremental_rows"), F.lit(0))).cast("long").alias("missing_rows"),
    )


def user_summary_upsert(spark: SparkSession, data_dir: str, batches_per_run: int = 64) -> DataFrame:
    """Merge load batches into the per-user summary.

    The job is stopped once after a run has written its rows, so this run is merged twice.
    """
    from eventlens.plans import upserts

    path = f"{work_root(spark, 'users_derived')}/users_derived"
    clean = _saved_clean(spark, data_dir)
    try:
        upserts.upsert_user_summary(spark, clean, path, batches_per_run, on_step=_stop_after_write(2))
    except _Stop:
        upserts.upsert_user_summary(spark, clean, path, batches_per_run)
    return upserts.read_user_summary(spark, path)


def dau_mart_upsert(spark: SparkSession, data_dir: str, batches_per_run: int = 128) -> DataFrame:
    """Keep the DAU table current by replacing only the dates each run touches."""
    from eventlens.plans import upserts

    path = f"{work_root(spark, 'fct_dau_upsert')}/fct_dau"
    upserts.upsert_daily_active_users(spark, _saved_clean(spark, data_dir), path, batches_per_run)
    return upserts.read_daily_active_users(spark, path)


# --- activity by week and channel --------------------------------------------------


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    from eventlens.operators import attribution

    return attribution.weekly_active_users(_clean(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    from eventlens.operators import attribution

    return attribution.rolling_active_users(_clean(spark, data_dir))


def channel_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    from eventlens.operators import attribution

    return attribution.channel_daily_active_users(_clean(spark, data_dir))


def first_touch_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    from eventlens.operators import attribution

    return attribution.first_touch_channels(_clean(spark, data_dir))


# --- how users come, stay and leave --------------------------------------------------


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.growth_accounting(_clean(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.ordered_funnel(_clean(spark, data_dir))


def early_action_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return lifecycle.early_action_retention(clean, _saved(retention.user_cohorts(clean), "user_cohorts"))


def retention_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_heatmaps(retention.monthly_cohort_counts(_clean(spark, data_dir)), _daily_retention(spark, data_dir))


def return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.return_scores(_saved(scoring.user_days(_clean(spark, data_dir)), "user_days"))
