"""Dashboard and explorer KPIs, for one date range or for many requests at once.

The dashboard reads staged rows by *date*; the explorer filters clean rows by
channel and by *timestamp* (its range ends at midnight at the start of the end
date, and is skipped when either end is missing).

Many requests are answered in one job, not one job per request.  Rows are first
reduced to one row per (day, user) (and channel, for the explorer), and each
such row carries the user's previous active day.  A user has activity in a
range exactly once at the first day in it, the day whose previous day falls
before the range, so distinct users over any range are sums of counts kept
per (day, previous day).  That table is bounded by the calendar, not by the
users.  A running sum over previous days, probed at every distinct request
start, turns it into one total per (day, start).  The reduced rows and the counts are
stored first, so a batch of requests reads the log once.  Requests are expanded to the
days they cover that occur in the data, so one event with a far-off date adds one
day and not all days up to it, and meet those totals in an equi-join on (day, start),
one row per measure; distinct counts stay exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import percent_text, round_half_even, safe_ratio
from eventlens.operators import filters, funnels, retention
from eventlens.operators.filters import as_date
from eventlens.schema import ALL_CHANNELS
from eventlens.session import work_root

# Undated rows: a day that no four-digit year can name.
_NO_DATE = "+10000-01-01"


def _stored(df: DataFrame, path: str) -> DataFrame:
    """The table, written once, for steps that read it several times."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _day_key(day: Column) -> Column:
    """Join key for a day; undated rows share one sentinel key."""
    return F.coalesce(day, F.lit(_NO_DATE).cast("date"))


def _first_entries(pairs: DataFrame, scope: Sequence[str], day: str, flags: Sequence[str]) -> DataFrame:
    """For (scope..., user_id, day) rows, the user's previous day in the scope overall and per flag.

    ``prev`` is the user's latest earlier day; ``prev_<flag>`` the latest earlier
    day on which ``flag`` held.  A user has activity in [s, e] exactly once at the
    first such day, which is the day whose previous day is before s (or absent).
    After the reduction to one row per (user, day) a user has at most one row per
    calendar day, so the window stays bounded even for the busiest user.
    """
    earlier = (
        Window.partitionBy(*scope, "user_id").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    )
    return pairs.select(
        "*",
        F.max(day).over(earlier).alias("prev"),
        *[F.max(F.when(F.col(f), F.col(day))).over(earlier).alias(f"prev_{f}") for f in flags],
    )


def _span(rows: DataFrame) -> DataFrame:
    """One row (_days, _lo, _hi): the event dates of known users, the first and the last one.

    Safe to broadcast, as the calendar bounds it.  A one-column aggregate over the
    input, so the counting pipeline is not run twice.
    """
    dated = rows.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
    days = dated.agg(F.collect_set("event_date").alias("_days"))
    return days.select("_days", F.array_min("_days").alias("_lo"), F.array_max("_days").alias("_hi"))


def _days_from(first: Column, last: Column) -> Column:
    """Every day of ``_days`` from ``first`` to ``last``; no rows when the range is empty or open."""
    return F.explode(F.filter("_days", lambda day: (day >= first) & (day <= last)))


def _clipped_days(bounded: DataFrame, span: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bounded requests (start_date, end_date) expanded to the days of their range present in ``span``.

    The start is clipped to the first day present, which changes no count (no
    previous day lies before it), and the end to the last one, so a request
    with a range far wider than the data expands only to days that exist.
    """
    first = F.when(F.col("_lo").isNotNull(), F.greatest(F.col("start_date"), F.col("_lo")))
    last = F.when(F.col("_hi").isNotNull(), F.least(F.col("end_date"), F.col("_hi")))
    return bounded.crossJoin(F.broadcast(span)).select(
        *cols, first.alias("start"), _days_from(first, last).alias("day"), "end_date"
    )


def _totals_from_starts(
    counts: DataFrame, keys: Sequence[str], values: Sequence[str], starts: DataFrame, span: DataFrame
) -> DataFrame:
    """Per (keys..., day, start): sums of ``values`` over count rows whose ``prev`` precedes ``start``.

    ``counts`` holds (keys..., day, prev, values...); ``starts`` the distinct
    (non-NULL) request starts; rows without a ``prev`` always count.
    ``starts`` may also carry some of ``keys`` (a channel, say), and then a
    start probes only the counts of its own key; ``span`` bounds the days.
    Each start becomes a probe row on every day from it on (an equi-join on
    the day, not a range join), placed in the (prev) order just before rows
    whose prev equals it; a running sum per (keys..., day) then gives the
    totals at every probe in one pass.  Rows per day are bounded by the
    calendar (distinct previous days and starts), so a request day later
    meets exactly one row per key.
    """
    shared = [k for k in keys if k in starts.columns]
    probe_days = starts.crossJoin(F.broadcast(span)).select(
        *shared, "start", _days_from(F.col("start"), F.col("_hi")).alias("day")
    )
    days = counts.select(*keys, "day").distinct()
    probes = days.join(probe_days, [*shared, "day"], "inner").select(
        *keys,
        "day",
        F.lit(True).alias("_known"),
        F.col("start").alias("_at"),
        F.lit(0).alias("_rank"),
        *[F.lit(0).cast("long").alias(v) for v in values],
        "start",
        F.lit(True).alias("_probe"),
    )
    rows = counts.select(
        *keys,
        "day",
        F.col("prev").isNotNull().alias("_known"),
        F.col("prev").alias("_at"),
        F.lit(1).alias("_rank"),
        *[F.col(v).cast("long").alias(v) for v in values],
        F.lit(None).cast("date").alias("start"),
        F.lit(False).alias("_probe"),
    )
    upto = (
        Window.partitionBy(*keys, "day")
        .orderBy("_known", "_at", "_rank")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.unionByName(probes)
        .select(*keys, "day", "start", "_probe", *[F.sum(v).over(upto).alias(v) for v in values])
        .where(F.col("_probe"))
        .drop("_probe")
    )


def dashboard_request_kpis(staged: DataFrame, requests: DataFrame, activation: Column) -> DataFrame:
    """Per request (request_id, start_date, end_date): total_users, avg_events_per_user, activation_rate.

    Users and rows are counted over staged rows with start <= event_date <= end.
    Requests with an empty, reversed or half-open range get 0 users and a NULL mean.

    Rows are reduced to one per (day, user); each pair carries the user's
    previous active day, and pairs are then counted per (day, previous day).
    A request sums the counts of its days whose previous day falls before its
    start, so the request side never meets individual users.
    """
    per_day_user = _stored(
        staged.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(F.count(F.lit(1)).alias("rows")),
        f"{work_root(staged.sparkSession, 'request-days')}/visits",
    )
    first_visits = (
        _first_entries(per_day_user, (), "event_date", ())
        .groupBy(F.col("event_date").alias("day"), "prev")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("measure", F.lit("users"))
    )
    day_rows = (
        per_day_user.groupBy(F.col("event_date").alias("day"))
        .agg(F.sum("rows").alias("n"))
        .select("day", F.lit(None).cast("date").alias("prev"), "n", F.lit("rows").alias("measure"))
    )
    req = requests.select("request_id", "start_date", "end_date")
    bounded = req.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    span = _span(per_day_user)
    request_days = _clipped_days(bounded, span, ("request_id",)).drop("end_date")
    starts = request_days.select("start").distinct()
    totals = _totals_from_starts(first_visits.unionByName(day_rows), ("measure",), ("n",), starts, span)
    per_request = (
        request_days.join(totals, ["day", "start"], "inner")
        .groupBy("request_id")
        .agg(
            F.sum(F.when(F.col("measure") == "users", F.col("n"))).alias("total_users"),
            F.sum(F.when(F.col("measure") == "rows", F.col("n"))).alias("rows"),
        )
    )
    return req.join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("total_users"), F.lit(0)).cast("long").alias("total_users"),
        round_half_even(safe_ratio(F.col("rows"), F.col("total_users")), 2).alias("avg_events_per_user"),
        activation.cast("double").alias("activation_rate"),
    )


_EXPLORER_FLAGS = ("signup", "create")


def _explorer_rows(clean: DataFrame) -> DataFrame:
    """Clean rows of known users reduced to one row per (channel, day, user).

    Alongside whole-day figures it keeps the same figures for rows at exactly
    midnight, which is all of the end day that an explorer range includes.
    """
    at_midnight = F.col("timestamp") == F.col("event_date").cast("timestamp_ntz")
    is_signup = F.col("event_type") == "signup"
    is_create = F.col("event_type") == "create_project"
    return (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("channel", _day_key(F.col("event_date")).alias("day"), "user_id")
        .agg(
            F.count("event_type").alias("typed"),
            F.count(F.when(at_midnight, F.col("event_type"))).alias("typed_mid"),
            F.bool_or(F.coalesce(at_midnight, F.lit(False))).alias("any_mid"),
            F.coalesce(F.bool_or(is_signup), F.lit(False)).alias("signup"),
            F.coalesce(F.bool_or(is_signup & at_midnight), F.lit(False)).alias("signup_mid"),
            F.coalesce(F.bool_or(is_create), F.lit(False)).alias("create"),
            F.coalesce(F.bool_or(is_create & at_midnight), F.lit(False)).alias("create_mid"),
        )
    )


def _explorer_day_counts(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Per (scope..., day, measure, prev): whole-day and midnight-only totals.

    Measures are 'users', 'signup' and 'create' (users first seen, or first seen
    with that step, on the day since ``prev``) and 'typed' (typed rows, with no
    ``prev``, as every row counts).
    """
    marked = _first_entries(rows, scope, "day", _EXPLORER_FLAGS)

    def entry(measure: str, prev: Column, whole: Column, midnight: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            prev.alias("prev"),
            whole.cast("long").alias("whole"),
            midnight.cast("long").alias("midnight"),
        )

    entries = F.array(
        entry("users", F.col("prev"), F.lit(1), F.col("any_mid")),
        entry("signup", F.col("prev_signup"), F.col("signup"), F.col("signup_mid")),
        entry("create", F.col("prev_create"), F.col("create"), F.col("create_mid")),
        entry("typed", F.lit(None).cast("date"), F.col("typed"), F.col("typed_mid")),
    )
    return (
        marked.select(*scope, "day", F.inline(entries))
        .where((F.col("whole") != 0) | (F.col("midnight") != 0))
        .groupBy(*scope, "day", "measure", "prev")
        .agg(F.sum("whole").alias("whole"), F.sum("midnight").alias("midnight"))
    )


def explorer_request_kpis(clean: DataFrame, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Per request (key, choice, start_date, end_date): users, avg_events_per_user, activation_rate.

    ``choice`` is a channel or 'All'.  With both dates the request covers
    start 00:00:00 <= timestamp <= end 00:00:00; with either date missing it
    covers every row, undated ones included.

    A request covers whole days from start to the day before end, plus the
    midnight rows of the end day.  A user counts on the first covered day, and
    the end day counts a user whose previous day is before start as well, so
    every figure is a sum over per-day counts with no user-level join.
    """
    # After the reduction a user holds at most one row per channel and day.
    root = work_root(clean.sparkSession, "request-days")
    rows = _stored(_explorer_rows(clean), f"{root}/visits")
    everywhere = rows.groupBy("day", "user_id").agg(
        F.sum("typed").alias("typed"),
        F.sum("typed_mid").alias("typed_mid"),
        F.bool_or("any_mid").alias("any_mid"),
        *[F.bool_or(c).alias(c) for c in ("signup", "signup_mid", "create", "create_mid")],
    )
    all_counts = _stored(_explorer_day_counts(everywhere, ()), f"{root}/first_visits")
    channel_counts = _stored(_explorer_day_counts(rows, ("channel",)), f"{root}/channel_first_visits")
    req = requests.select(F.col(key).alias("_key"), "choice", "start_date", "end_date")
    result_key = key
    key = "_key"
    unbounded = F.col("start_date").isNull() | F.col("end_date").isNull()
    measures = ("users", "typed", "signup", "create")
    is_all = F.col("choice") == ALL_CHANNELS

    # Bounded requests: whole days from start to the day before end, midnight rows of the end day.
    dated = F.when(F.col("day") != F.lit(_NO_DATE).cast("date"), F.col("day")).alias("event_date")
    span = _span(rows.select("user_id", dated))
    request_days = _clipped_days(req.where(~unbounded), span, (key, "choice")).select(
        key, "choice", "start", "day", (F.col("day") == F.col("end_date")).alias("end_day")
    )
    starts = request_days.select("choice", "start").distinct()
    all_totals = _totals_from_starts(
        all_counts, ("measure",), ("whole", "midnight"), starts.where(is_all).select("start"), span
    )
    channel_totals = _totals_from_starts(
        channel_counts,
        ("channel", "measure"),
        ("whole", "midnight"),
        starts.where(~is_all).select(F.col("choice").alias("channel"), "start"),
        span,
    )
    everything = request_days.where(is_all).join(all_totals, ["day", "start"], "inner")
    one_channel = (
        request_days.where(~is_all)
        .join(channel_totals.withColumnRenamed("channel", "choice"), ["choice", "day", "start"], "inner")
    )
    value = F.when(F.col("end_day"), F.col("midnight")).otherwise(F.col("whole"))

    def total(measure: str, of: Column) -> Column:
        return F.sum(F.when(F.col("measure") == measure, of)).alias(measure)

    per_bounded = everything.unionByName(one_channel).groupBy(key).agg(*[total(m, value) for m in measures])

    # Requests missing a date cover every row: a user counts once, at the first day
    # overall, so the figures depend on the choice alone and are summed once per choice.
    def whole_history(counts: DataFrame, scope: Sequence[str]) -> DataFrame:
        firsts = counts.where(F.col("prev").isNull())
        return firsts.groupBy(*scope).agg(*[total(m, F.col("whole")) for m in measures])

    per_choice = whole_history(all_counts, ()).withColumn("choice", F.lit(ALL_CHANNELS)).unionByName(
        whole_history(channel_counts, ("channel",))
        .where(F.col("channel") != ALL_CHANNELS)
        .withColumnRenamed("channel", "choice")
    )
    per_open = req.where(unbounded).select(key, "choice").join(per_choice, "choice", "inner").drop("choice")
    per_request = per_bounded.unionByName(per_open)
    users = F.coalesce(F.col("users"), F.lit(0))
    return req.select(key).join(per_request, key, "left").select(
        F.col(key).alias(result_key),
        users.cast("long").alias("users"),
        round_half_even(
            F.when(users > 0, safe_ratio(F.coalesce(F.col("typed"), F.lit(0)), users)), 2
        ).alias("avg_events_per_user"),
        F.coalesce(safe_ratio(F.col("create"), F.col("signup")), F.lit(0.0)).alias("activation_rate"),
    )


def dashboard_metrics(tables: Mapping[str, DataFrame], start, end) -> DataFrame:
    """One row of dashboard figures for an inclusive date range, read from saved tables.

    ``tables`` holds staging and the three marts under their names (``marts.read_marts``).
    total_users and avg_events_per_user come from staged rows in the range;
    activation_rate is the range-independent user-day ratio of the funnel mart; dau_days,
    cohort_rows and week_rows are the sizes of the DAU slice, the cohort slice
    (cohorts assigned on full history) and its weekly matrix.
    """
    staged = filters.events_between(tables["stg_events"], start, end).where(F.col("user_id").isNotNull())
    cohorts = filters.cohorts_between(tables["fct_cohort"], start, end)

    def user_days(step: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("event_type") == step, F.col("users"))), F.lit(0))

    # Each part is one row.
    parts = [
        staged.agg(F.countDistinct("user_id").alias("total_users"), F.count("user_id").alias("rows")),
        tables["fct_funnel"].agg(user_days("create_project").alias("create_days"), user_days("signup").alias("signup_days")),
        filters.dau_between(tables["fct_dau"], start, end).agg(F.count("*").alias("dau_days")),
        cohorts.agg(F.count("*").alias("cohort_rows"), F.countDistinct(F.trunc("cohort_date", "week")).alias("week_rows")),
    ]
    row = reduce(DataFrame.crossJoin, parts).withColumn(
        "activation_rate", F.coalesce(safe_ratio(F.col("create_days"), F.col("signup_days")), F.lit(0.0))
    )
    return row.select(
        "total_users",
        round_half_even(safe_ratio(F.col("rows"), F.col("total_users")), 2).alias("avg_events_per_user"),
        "activation_rate",
        percent_text(F.col("activation_rate")).alias("activation_text"),
        "dau_days",
        "cohort_rows",
        "week_rows",
    )


def dashboard_pages(tables: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """All that the dashboard shows for each request (request_id, start_date, end_date), a row per value.

    ``tables`` holds staging and the three marts (``marts.read_marts``).  Panels are
    'kpi', 'dau', 'funnel' (over all days) and 'retention' (cohorts that start in the
    range); ``position`` is a value's place in its panel.  Requests lacking a date have no page.
    """
    asked = requests.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select("request_id", "start_date", "end_date")
    totals = funnels.funnel_totals(tables["fct_funnel"])
    steps = {row["event_type"]: row["users"] for row in totals.collect()}
    activation = steps.get("create_project", 0) / steps["signup"] if steps.get("signup") else 0.0

    kpi = dashboard_request_kpis(tables["stg_events"], asked, F.lit(activation))
    names = ("total_users", "avg_events_per_user", "activation_rate")
    figures = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(n).alias("label"), F.col(n).cast("double").alias("value")) for i, n in enumerate(names)])

    def in_range(table: DataFrame, day: str) -> DataFrame:
        """The rows of each request's range: requests expand to the days that the table has."""
        days = table.agg(F.collect_set(day).alias("_days"))
        wanted = asked.crossJoin(F.broadcast(days)).select("request_id", _days_from(F.col("start_date"), F.col("end_date")).alias(day))
        return wanted.join(table, day)

    no_age = F.lit(None).cast("long").alias("age")
    dau = in_range(tables["fct_dau"], "event_date")
    heatmap = retention.weekly_heatmap(in_range(tables["fct_cohort"], "cohort_date"), ["request_id"])
    panels = {
        "kpi": kpi.select("request_id", F.inline(figures)).select("request_id", "place", "label", no_age, "value"),
        "dau": dau.select("request_id", F.unix_date("event_date").alias("place"), F.col("event_date").cast("string").alias("label"), no_age, F.col("active_users").alias("value")),
        # Two rows at most.
        "funnel": asked.crossJoin(F.broadcast(totals)).select("request_id", F.col("step").alias("place"), F.col("event_type").alias("label"), no_age, F.col("users").alias("value")),
        "retention": heatmap.select("request_id", F.lit(0).alias("place"), F.col("cohort").alias("label"), "age", F.col("retention").alias("value")),
    }
    rows = reduce(DataFrame.unionByName, [df.withColumn("panel", F.lit(name)) for name, df in panels.items()])
    shown = Window.partitionBy("request_id", "panel").orderBy("place", "label", "age")
    return rows.select(
        "request_id", "panel", F.row_number().over(shown).cast("long").alias("position"), "label", "age", F.col("value").cast("double").alias("value")
    )


def explore_metrics(clean: DataFrame, channel: str, start, end) -> DataFrame:
    """One row of explorer figures for a channel and time range, recomputed after filtering.

    Cohorts are assigned from the filtered rows only, so users can move into
    later cohorts than on full history.
    """
    selected = filters.explorer_filter(clean, channel, start, end)
    per_user = (
        selected.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("event_type").alias("typed"),
            F.bool_or(F.col("event_type") == "signup").alias("signup"),
            F.bool_or(F.col("event_type") == "create_project").alias("create"),
            F.min("timestamp").alias("first_ts"),
        )
    )
    figures = per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("typed").alias("mean"),
        F.count_if(F.col("signup")).alias("signup_users"),
        F.count_if(F.col("create")).alias("create_users"),
        F.countDistinct(F.trunc("first_ts", "month")).alias("cohort_months"),
    ).first()
    active_days = selected.agg(F.countDistinct("event_date")).first()[0]
    spark = clean.sparkSession
    row = spark.createDataFrame(
        [(figures["users"], figures["mean"], figures["signup_users"], figures["create_users"],
          active_days, figures["cohort_months"])],
        "users long, mean double, signup_users long, create_users long, active_days long, cohort_months long",
    )
    return row.select(
        "users",
        round_half_even(F.col("mean"), 2).alias("avg_events_per_user"),
        F.coalesce(safe_ratio(F.col("create_users"), F.col("signup_users")), F.lit(0.0)).alias("activation_rate"),
        "active_days",
        "cohort_months",
    )


# Reference statements for DuckDB over the views ``clean`` and ``staged`` and the
# table ``range_requests``.  They filter rows per request directly (a brute-force
# form of the plans above), which is what the expansion by days must equal.
_FROM_TOTALS_SQL = """(
  SELECT coalesce(sum(CASE WHEN event_type = 'create_project' THEN users END)::DOUBLE
                  / nullif(sum(CASE WHEN event_type = 'signup' THEN users END), 0), 0.0)
  FROM (SELECT event_date, event_type, count(DISTINCT user_id) AS users FROM staged
        WHERE event_type IN ('signup', 'create_project') GROUP BY 1, 2))"""

DASHBOARD_REQUESTS_BATCH_SQL = f"""
WITH req AS (SELECT request_id, start_date, end_date FROM range_requests WHERE surface = 'dashboard'),
per_user AS (
  SELECT r.request_id, s.user_id, count(*) AS n
  FROM req r JOIN staged s ON s.event_date BETWEEN r.start_date AND r.end_date
  WHERE s.user_id IS NOT NULL
  GROUP BY 1, 2),
per_req AS (SELECT request_id, count(*) AS users, avg(n) AS mean FROM per_user GROUP BY 1)
SELECT r.request_id, coalesce(p.users, 0)::BIGINT AS total_users,
       round_even(p.mean * 100, 0) / 100 AS avg_events_per_user,
       {_FROM_TOTALS_SQL} AS activation_rate
FROM req r LEFT JOIN per_req p USING (request_id)
"""


def explorer_requests_sql(requests_sql: str, key: str) -> str:
    """Reference statement of explorer KPIs for requests (key, choice, start_date, end_date)."""
    return f"""
WITH req AS ({requests_sql}),
per_user AS (
  SELECT r.{key} AS k, c.user_id, count(c.event_type) AS typed,
         bool_or(c.event_type = 'signup') AS s, bool_or(c.event_type = 'create_project') AS cp
  FROM req r JOIN clean c
    ON (r.choice = 'All' OR c.channel = r.choice)
   AND (r.start_date IS NULL OR r.end_date IS NULL
        OR c."timestamp" BETWEEN CAST(r.start_date AS TIMESTAMP) AND CAST(r.end_date AS TIMESTAMP))
  WHERE c.user_id IS NOT NULL
  GROUP BY 1, 2),
per_req AS (
  SELECT k, count(*) AS users, avg(typed) AS mean,
         count(*) FILTER (WHERE s) AS su, count(*) FILTER (WHERE cp) AS cu
  FROM per_user GROUP BY k)
SELECT r.{key}, coalesce(p.users, 0)::BIGINT AS users,
       round_even(p.mean * 100, 0) / 100 AS avg_events_per_user,
       coalesce(p.cu::DOUBLE / nullif(p.su, 0), 0.0) AS activation_rate
FROM req r LEFT JOIN per_req p ON p.k = r.{key}
"""


EXPLORER_REQUESTS_BATCH_SQL = explorer_requests_sql(
    "SELECT request_id, channel AS choice, start_date, end_date FROM range_requests WHERE surface = 'explorer'",
    "request_id",
)

CHANNEL_KPIS_SQL = explorer_requests_sql(
    "SELECT DISTINCT channel, channel AS choice, NULL::DATE AS start_date, NULL::DATE AS end_date "
    "FROM clean WHERE channel IS NOT NULL "
    "UNION ALL SELECT 'All', 'All', NULL::DATE, NULL::DATE",
    "channel",
)

MONTHLY_KPIS_SQL = explorer_requests_sql(
    "SELECT strftime(d, '%Y-%m') AS month, 'All' AS choice, CAST(d AS DATE) AS start_date, "
    "CAST(last_day(d) AS DATE) AS end_date "
    "FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS d)",
    "month",
)


def dashboard_metrics_sql(daily_retention_sql: str, activation_sql: str) -> str:
    """Reference statement of the dashboard figures for 2024-03-01 .. 2024-03-31."""
    return f"""
WITH r AS (SELECT * FROM staged WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
u AS (SELECT count(DISTINCT user_id) AS tu, count(user_id) AS n, count(DISTINCT event_date) AS d FROM r),
coh AS (SELECT count(*) AS cr, count(DISTINCT date_trunc('week', cohort_date)) AS wr
        FROM ({daily_retention_sql}) WHERE cohort_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
act AS (SELECT from_totals, from_totals_text FROM ({activation_sql}))
SELECT u.tu::BIGINT AS total_users,
       round_even(u.n::DOUBLE / nullif(u.tu, 0) * 100, 0) / 100 AS avg_events_per_user,
       act.from_totals AS activation_rate, act.from_totals_text AS activation_text,
       u.d::BIGINT AS dau_days, coh.cr::BIGINT AS cohort_rows, coh.wr::BIGINT AS week_rows
FROM u, coh, act
"""


EXPLORE_METRICS_SQL = """
WITH f AS (SELECT * FROM clean WHERE channel = 'paid_ads'
           AND "timestamp" BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'),
pu AS (SELECT user_id, count(event_type) AS typed, bool_or(event_type = 'signup') AS s,
              bool_or(event_type = 'create_project') AS c, min("timestamp") AS ft
       FROM f WHERE user_id IS NOT NULL GROUP BY user_id),
agg AS (SELECT count(*) AS users, avg(typed) AS mean, count(*) FILTER (WHERE s) AS su,
               count(*) FILTER (WHERE c) AS cu, count(DISTINCT date_trunc('month', ft)) AS cm FROM pu)
SELECT agg.users::BIGINT AS users, round_even(agg.mean * 100, 0) / 100 AS avg_events_per_user,
       coalesce(agg.cu::DOUBLE / nullif(agg.su, 0), 0.0) AS activation_rate,
       (SELECT count(DISTINCT event_date) FROM f)::BIGINT AS active_days, agg.cm::BIGINT AS cohort_months
FROM agg
"""


def dashboard_pages_sql(daily_retention_sql: str) -> str:
    """Reference statement of the dashboard pages, given a statement of the cohort mart rows."""
    return f"""
WITH req AS (
  SELECT request_id, start_date, end_date FROM range_requests
  WHERE surface = 'dashboard' AND start_date IS NOT NULL AND end_date IS NOT NULL),
kpi AS (SELECT * FROM ({DASHBOARD_REQUESTS_BATCH_SQL}) JOIN req USING (request_id)),
dau AS (SELECT event_date, count(DISTINCT user_id) AS n FROM staged WHERE event_date IS NOT NULL GROUP BY 1),
steps AS (
  SELECT event_type, sum(n) AS n FROM (
    SELECT event_date, event_type, count(DISTINCT user_id) AS n FROM staged WHERE event_type <> 'other' GROUP BY 1, 2) GROUP BY 1),
cells AS (
  SELECT request_id, CAST(date_trunc('week', cohort_date) AS DATE) AS monday, days_since_signup AS age, avg(retention_rate) AS rate
  FROM req JOIN ({daily_retention_sql}) ON cohort_date BETWEEN start_date AND end_date GROUP BY 1, 2, 3),
grid AS (
  SELECT * FROM (SELECT DISTINCT request_id, monday FROM cells) JOIN (SELECT DISTINCT request_id, age FROM cells) USING (request_id)),
shown AS (
  SELECT request_id, 'kpi' AS panel, 1 AS place, 'total_users' AS label, NULL::BIGINT AS age, total_users::DOUBLE AS value FROM kpi
  UNION ALL SELECT request_id, 'kpi', 2, 'avg_events_per_user', NULL, avg_events_per_user FROM kpi
  UNION ALL SELECT request_id, 'kpi', 3, 'activation_rate', NULL, activation_rate FROM kpi
  UNION ALL SELECT request_id, 'dau', 0, CAST(event_date AS VARCHAR), NULL, n FROM req JOIN dau ON event_date BETWEEN start_date AND end_date
  UNION ALL SELECT request_id, 'funnel', CASE event_type WHEN 'signup' THEN 1 ELSE 3 END, event_type, NULL, n FROM req, steps
  UNION ALL SELECT request_id, 'retention', 0, CAST(monday AS VARCHAR) || '/' || CAST(monday + 6 AS VARCHAR), age,
         coalesce(round_even(rate * 1000, 0) / 10, 0.0) FROM grid LEFT JOIN cells USING (request_id, monday, age))
SELECT request_id, panel, row_number() OVER (PARTITION BY request_id, panel ORDER BY place, label, age) AS position, label, age, value
FROM shown
"""
