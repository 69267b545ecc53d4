"""Runnable jobs: read the input tables from a folder, build a table, write it, return it.

Each job takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``). Jobs whose output is a warehouse table write it
partitioned by day under the session's shared folder (see ``admart.runtime``)
with dynamic partition overwrite, and return the days written as read back, so
the returned rows are exactly what was stored.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart import functions as functions_mod
from admart import operators
from admart.model import DAY, PAYLOAD_KEYS
from admart.plans import accounts, alerts, approx, attribution, audience, backfill, detail, devices, erasure, identity, landing, late, loyalty, marts, models, quality, reports, sharing, visits
from admart.runtime import shared_dir, table_path
from admart.sources import create_table, empty_days, load_table, read_partitions, read_table, stored_days, write_partitions
from admart.sources.tables import scan_project as scan_project_exprs
from admart.streaming import streams
from admart.streaming.sources import run_to_end

log = logging.getLogger(__name__)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session log of ``data_dir``, read by its declared columns."""
    return read_table(spark, data_dir, "release_session_log")


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action log of ``data_dir``, read by its declared columns (all text)."""
    return read_table(spark, data_dir, "user_action_log")


def store(df: DataFrame, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the day-partitioned table ``name`` and return the days written, read back."""
    path = table_path(spark, data_dir, name)
    days = write_partitions(df, path)
    return read_partitions(spark, path, df.schema, days)


# Detail layer ---------------------------------------------------------------

def customer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-customer detail with payload fields, calendar-year age and gender code; stored by day."""
    df = detail.customer_detail(sessions(spark, data_dir))
    return store(df, spark, data_dir, "customer_detail")


def exposure_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure detail without payload; stored by day."""
    df = detail.exposure_detail(sessions(spark, data_dir))
    return store(df, spark, data_dir, "exposure_detail")


def exposure_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures with their session's same-day customer payload, day age and gender label; stored by day."""
    df = detail.exposure_enriched(sessions(spark, data_dir))
    return store(df, spark, data_dir, "exposure_enriched")


# Mart layer -----------------------------------------------------------------

def customers_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer devices and device rows per day and channel key; stored by day."""
    df = marts.customers_by_channel(sessions(spark, data_dir))
    return store(df, spark, data_dir, "customers_by_channel")


def customer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer device counts for all 64 subsets of the segment key; stored by day."""
    df = marts.customer_cube(detail.customer_detail(sessions(spark, data_dir)))
    return store(df, spark, data_dir, "customer_cube")


def customer_cube_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer device counts per ISO week for all 64 subsets of the segment key."""
    return marts.customer_cube_by_week(detail.customer_detail(sessions(spark, data_dir)))


def exposure_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed devices per channel key and their ratio to customer devices; stored by day."""
    df = marts.exposure_rate_by_channel_from_log(sessions(spark, data_dir))
    return store(df, spark, data_dir, "exposure_rate_by_channel")


def exposure_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed devices per full segment and their ratio to the segment's customer devices; stored by day.

    Reads the stored customer detail table for both the exposed and the
    customer devices, so the target payloads are parsed once.
    """
    cd = customer_detail(spark, data_dir)
    df = marts.exposure_rate_by_segment(sessions(spark, data_dir), cd, marts.segment_customers(cd))
    return store(df, spark, data_dir, "exposure_rate_by_segment")


def exposure_cube_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure reach and rate for all 64 subsets of the segment key, from the stored customer detail."""
    cd = customer_detail(spark, data_dir)
    return marts.exposure_cube_subtotals(sessions(spark, data_dir), cd, marts.customer_cube(cd))


# Loyalty layer --------------------------------------------------------------

def user_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action rows per day, user and action code."""
    return loyalty.user_action_counts(actions(spark, data_dir))


def user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weighted activity score per user."""
    return loyalty.user_scores(loyalty.user_action_counts(actions(spark, data_dir)))


def user_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loyalty tier per user; stored by day."""
    df = loyalty.user_tiers_from_actions(actions(spark, data_dir))
    return store(df, spark, data_dir, "user_tiers")



# Reports --------------------------------------------------------------------


def _cd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-customer rows (stage '01') with payload fields, age and gender."""
    return detail.customer_detail(sessions(spark, data_dir))


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per funnel stage code with the stage's name and description."""
    return reports.code_labels(sessions(spark, data_dir), read_table(spark, data_dir, "release_stages"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row preview of the channel customer table in key order."""
    return reports.preview_rows(marts.customers_by_channel(sessions(spark, data_dir)))


def session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: time span, rows, stages reached and first and last partition day."""
    return reports.session_spans(sessions(spark, data_dir))


def midnight_crossing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over several partition days, with their exposures on days lacking a customer row."""
    return reports.midnight_crossing_sessions(sessions(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partition day and lag in days between the UTC day of ct and the partition day."""
    return reports.late_row_report(sessions(spark, data_dir))


def session_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions and devices per day, channel key and known funnel stage."""
    return reports.session_funnel_by_channel(sessions(spark, data_dir))


def funnel_conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target sessions per day and channel key and how many reached each later stage."""
    return reports.funnel_conversion_by_channel(sessions(spark, data_dir))


def click_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed target sessions, clicked ones and their ratio per day and demographic segment."""
    s = sessions(spark, data_dir)
    return reports.click_rate_by_segment(s, detail.customer_detail(s))


def creative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures, reach, clicks and click-through per day, ad and creative from the payload."""
    return reports.creative_performance(sessions(spark, data_dir))


def ad_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad over all days: impressions, distinct devices, average frequency, devices reached 3+ times."""
    return reports.ad_reach_frequency(sessions(spark, data_dir))


def channel_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, exposed and clicking devices and registered sessions per day and channel key."""
    return reports.channel_daily_kpis(sessions(spark, data_dir))


def exposure_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the number of devices exposed exactly n times."""
    return reports.exposure_frequency_histogram(sessions(spark, data_dir))


def top_channels_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ``k`` channel keys with the most distinct exposed devices."""
    return reports.top_channels_by_reach(sessions(spark, data_dir))


def top_areas_by_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ``k`` payload area codes with the most distinct customer devices."""
    return reports.top_areas_by_customers(_cd(spark, data_dir))


def hot_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, devices producing at least ``min_share`` of all that day's rows."""
    return reports.hot_device_report(sessions(spark, data_dir))


def geo_grid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer devices per day on a grid of tenth-degree longitude/latitude cells."""
    return reports.geo_grid_customers(_cd(spark, data_dir))


def model_mix_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer devices per day, source, handset model and model version."""
    return reports.model_mix_by_channel(_cd(spark, data_dir))


def source_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and source: share of the day's customer devices and its change from the previous day."""
    return reports.source_share_change(_cd(spark, data_dir))


def rolling_reach_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exposed devices per day and channel key over the ``days`` days ending that day."""
    return reports.rolling_reach_7d(sessions(spark, data_dir))


def new_customer_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, customer devices seen for the first time and those seen on an earlier day."""
    return reports.new_customer_devices(sessions(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-day cohort, devices back as customers on each of the next ``horizon`` days."""
    return reports.customer_retention(sessions(spark, data_dir))


def channel_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a channel's traffic, reach or funnel ratios depart from their usual course."""
    return alerts.channel_anomaly_alerts(sessions(spark, data_dir))


# Audiences --------------------------------------------------------------------

def click_rate_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate of a device's first, second and each further exposure to the same ad."""
    return audience.click_rate_by_frequency(sessions(spark, data_dir))


def source_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that two traffic sources both reached, for every pair that shares any."""
    return audience.source_audience_overlap(sessions(spark, data_dir))


def reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which order to book sources and channels so that each adds the most devices not yet reached."""
    shared_dir(spark)
    return audience.reach_plan(sessions(spark, data_dir))


def retargeting_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that clicked in the last seven days and never registered, with their last click."""
    return audience.retargeting_audience(sessions(spark, data_dir))


#: Environment variable that holds the secret of shared tokens where none is given.
TOKEN_SECRET = "ADMART_TOKEN_SECRET"


def shareable_customer_detail(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Customer detail that can leave the warehouse, with tokens for devices and id cards.

    Tokens stay the same from run to run with the same ``secret``, given here
    or in the environment variable ADMART_TOKEN_SECRET. Without either, a
    random one is used once, so this run's tokens fit no other run's.
    """
    own = sharing.Secret(secret or os.environ.get(TOKEN_SECRET) or secrets.token_hex(32))
    return sharing.shareable_customer_detail(_cd(spark, data_dir), own)


def registration_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after their first ad devices register, fair to those first seen lately."""
    return devices.registration_delay_curve(sessions(spark, data_dir))


def device_profile(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """One row per device with its latest known attributes, from a stored table that each run brings up to date.

    With ``day`` only that day's rows are read and merged into the table,
    without it the whole log; a day merged again changes nothing.
    """
    rows = sessions(spark, data_dir)
    state = devices.profile_state(detail.customer_detail(operators.filter_day(rows, day) if day else rows))
    path = table_path(spark, data_dir, "device_profile")
    if _exists(spark, path):
        # Materialised before the write, because the write replaces what it reads.
        state = devices.merge_profiles(spark.read.schema(state.schema).parquet(path), state).checkpoint()
    state.write.mode("overwrite").parquet(path)
    return devices.profiles(spark.read.schema(state.schema).parquet(path))


# Quality ----------------------------------------------------------------------

def idcard_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows per day by the shape of the payload id card."""
    return quality.idcard_quality_report(_cd(spark, data_dir))


def age_band_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, target-customer rows whose age band differs between calendar-year and elapsed-day age."""
    return quality.age_band_disagreement(_cd(spark, data_dir))


def payload_keys_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day, stage and top-level payload key, over payloads that are JSON objects."""
    return quality.payload_keys_inventory(sessions(spark, data_dir))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with unreadable payloads; stored by day."""
    df = quality.payload_quarantine(sessions(spark, data_dir))
    return store(df, spark, data_dir, "payload_quarantine")


def action_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action rows with a malformed user id or action code; stored by day."""
    df = quality.action_log_quarantine(actions(spark, data_dir))
    cols = df.columns
    stored_df = store(df.select(*[c for c in cols if c != DAY], DAY), spark, data_dir, "action_log_quarantine")
    return stored_df.select(*cols)


def dedup_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct session-log row (null equal to null) with its number of copies."""
    return quality.dedup_session_log(sessions(spark, data_dir))


def device_multi_idcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose customer rows carry more than one distinct id card."""
    return quality.device_multi_idcard(_cd(spark, data_dir))


def session_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, rows failing each basic check of the session log, beside the day's row count."""
    return quality.session_log_validation(sessions(spark, data_dir))


# Loyalty reports ------------------------------------------------------------

def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily score per user: the sum of action_count times the action's weight."""
    return loyalty.user_scores(loyalty.user_action_counts(actions(spark, data_dir)))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: action rows, distinct users and distinct users with a scoring action."""
    return loyalty.daily_active_users(actions(spark, data_dir))


def action_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and action code: rows, distinct users and the code's share of the day's rows."""
    return loyalty.action_mix_by_day(actions(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str, gap: dt.timedelta = visits.GAP) -> DataFrame:
    """Each user's visits, separated by pauses longer than ``gap``, with their actions and score."""
    return visits.user_visits(actions(spark, data_dir), gap)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per day and tier (the null-user group counts as one user)."""
    return loyalty.tier_distribution(loyalty.user_tiers(_scores(spark, data_dir)))


def cumulative_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and active day: the day's score, the running total and the tier of the total."""
    return loyalty.cumulative_user_scores(_scores(spark, data_dir))


def user_tier_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tier per user, upserted from the daily tiers into a table keyed by user.

    An existing current-tier table is merged with the daily tiers (the later
    day wins), so re-applying days changes nothing.
    """
    scores = _scores(spark, data_dir)
    daily = scores.where(F.col("user").isNotNull()).select("user", loyalty.tier_of("score").alias("ulevel"), "score", DAY)
    path = table_path(spark, data_dir, "user_tier_current")
    if _exists(spark, path):
        current = spark.read.parquet(path)
        merged = loyalty.upsert_current_tiers(current, daily).checkpoint()
    else:
        merged = loyalty.user_tier_current(daily)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def user_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier periods per user, kept as a history table keyed by user and valid_from.

    The history is rebuilt from every day's tiers and replaces the stored
    table; rows are hash-partitioned by user and sorted by (user,
    valid_from) within each file, so a user's periods sit together.
    """
    history = loyalty.user_tier_history(loyalty.user_tiers(_scores(spark, data_dir)))
    path = table_path(spark, data_dir, "user_tier_history")
    history.repartition("user").sortWithinPartitions("user", "valid_from").write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def user_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, active users by their tier on their previous active day ('new' if none) and today."""
    return loyalty.user_tier_transitions(loyalty.user_tiers(_scores(spark, data_dir)))


def tier_upgrade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose tier rose, fell or stayed against their previous active day, with the score change."""
    return loyalty.tier_upgrade_report(_scores(spark, data_dir))


def exposures_by_user_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's exposures by the loyalty tier that the device's user held at that moment."""
    shared_dir(spark)
    return accounts.exposures_by_user_tier(sessions(spark, data_dir), read_table(spark, data_dir, "user_devices"), _scores(spark, data_dir))


def registration_tiers_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations of each source and channel by the highest loyalty tier reached afterwards."""
    return accounts.registration_tiers_by_source(sessions(spark, data_dir), read_table(spark, data_dir, "user_devices"), _scores(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: users with a score, and approximate 50th, 90th and 99th percentile scores."""
    return approx.approx_score_quantiles(_scores(spark, data_dir))


# Approximate marts and sampling ----------------------------------------------

def approx_customers_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel customer counts with the distinct devices estimated; row counts exact."""
    return approx.approx_customers_by_channel(sessions(spark, data_dir))


def approx_customer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64-way customer cube with distinct devices estimated."""
    return approx.approx_customer_cube(_cd(spark, data_dir))


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, devices with at least ``min_share`` of the day's exposure rows."""
    return approx.approx_heavy_devices(sessions(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling reach per channel key, merging one sketch per day and key."""
    return approx.approx_rolling_reach(sessions(spark, data_dir))


def sample_sessions_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole sessions chosen independently with probability ``fraction``, reproducibly from ``seed``."""
    return approx.sample_sessions(sessions(spark, data_dir))


# Identity graph ---------------------------------------------------------------

def device_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer device: its component id and the component's device and id-card counts."""
    shared_dir(spark)
    return identity.device_components(_cd(spark, data_dir))


def persons_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and distinct persons (device components) per day and channel key.

    The stored customer detail table feeds both the identity graph and the
    counts, so the target payloads are parsed once.
    """
    shared_dir(spark)
    cd = customer_detail(spark, data_dir)
    return identity.persons_by_channel(cd, identity.device_components(cd)).select(
        DAY, "sources", "channels", "device_type", "devices", "persons"
    )


# Loading ----------------------------------------------------------------------

def load_action_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landing lines into typed action rows (stored by day) and quarantine bad lines."""
    lines = read_table(spark, data_dir, "action_log_lines")
    store(landing.quarantined_lines(lines), spark, data_dir, "action_log_lines_quarantine")
    return store(landing.typed_actions(lines), spark, data_dir, "action_log_typed")


def session_log_table(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Name and place of the table that holds the session log of an input folder."""
    path = table_path(spark, data_dir, "session_log_table")
    return f"session_log_{os.path.basename(os.path.dirname(path))}", path


def session_log_table_load(spark: SparkSession, data_dir: str, table: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Load the session log into a named table partitioned by day, and return the whole table, read by its name.

    ``mode`` is 'overwrite' (replace the days that the log holds) or 'append'.
    Without a name, every input folder has a table of its own.
    """
    name, path = (table, None) if table else session_log_table(spark, data_dir)
    return load_table(sessions(spark, data_dir), name, mode, path)


def erase_person_sessions(spark: SparkSession, data_dir: str, idcards: list[str] | None = None) -> DataFrame:
    """Erase the sessions of people, found by id card, from the stored session log and its tables; returns the log afterwards.

    The log is the table that ``session_log_table_load`` keeps for the folder;
    it is loaded first if it isn't there yet. The seven release tables are
    rebuilt for the touched days before the log itself is rewritten, so a run
    that was stopped finds the same rows again and completes the erasure. The
    number of erased rows per day is logged, never an id card.
    """
    name, path = session_log_table(spark, data_dir)
    if not spark.catalog.tableExists(name):
        if stored_days(spark, path):
            create_table(sessions(spark, data_dir), name, path)
        else:
            session_log_table_load(spark, data_dir)
    stored = spark.table(name)
    if not idcards:
        return stored
    marked = erasure.mark_erased(stored, erasure.IdCards(idcards))
    erased = {r[DAY]: r["n"] for r in marked.where("erased").groupBy(DAY).agg(F.count(F.lit(1)).alias("n")).collect()}
    if erased:
        # Materialised before the write, because the write replaces the partitions it reads.
        kept = marked.where(~F.col("erased") & F.col(DAY).isin(list(erased))).drop("erased").checkpoint()
        backfill.refresh_release_days(spark, kept, list(erased), lambda t: table_path(spark, data_dir, t))
        load_table(kept, name)
        left = {r[DAY] for r in kept.select(DAY).distinct().collect()}
        empty_days(kept, path, sorted(set(erased) - left))
        spark.catalog.refreshTable(name)
    for day, n in sorted(erased.items()):
        log.info("erased %d session rows of %s", n, day)
    return spark.table(name)


def late_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch day: batch rows, rows already in the log, distinct new rows and the load-time span."""
    return late.late_batch_summary(sessions(spark, data_dir), read_table(spark, data_dir, "release_session_late"))


def channel_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel customer, exposure and rate figures that the late batch changes, before and after."""
    return late.channel_restatement(sessions(spark, data_dir), read_table(spark, data_dir, "release_session_late"))


def apply_late_session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the late batch into the session log without repeats and refresh the affected days.

    The log is kept as its loaded files plus a day-partitioned table of the
    late rows accepted so far, so the log itself is never copied or
    rewritten. Each run adds the batch's rows not yet in either part,
    rewrites only the affected days' partitions of the late-row table (their
    earlier late rows plus the new ones), and rebuilds the seven release
    tables for those days. These tables have a folder of their own,
    ``with_late_rows``, so jobs over the loaded log neither see nor undo them.
    Returns the merged log; applying the same batch again adds nothing.
    """
    base = sessions(spark, data_dir)
    late_path = table_path(spark, data_dir, "release_session_log_late_rows")

    def accepted() -> DataFrame:
        if _exists(spark, late_path):
            return read_partitions(spark, late_path, base.schema)
        return spark.createDataFrame([], base.schema)

    current = base.unionByName(accepted())
    batch = read_table(spark, data_dir, "release_session_late")
    shared_dir(spark)
    added = late.new_late_rows(current, batch).checkpoint()
    days = [r[DAY] for r in added.select(DAY).distinct().collect()]
    if days:
        # Materialised before the write, because the write replaces the partitions it reads.
        rewritten = accepted().where(F.col(DAY).isin(days)).unionByName(added).checkpoint()
        write_partitions(rewritten, late_path)
        refreshed = base.where(F.col(DAY).isin(days)).unionByName(accepted().where(F.col(DAY).isin(days)))
        backfill.refresh_release_days(spark, refreshed, days, lambda name: table_path(spark, data_dir, f"with_late_rows/{name}"))
    return base.unionByName(accepted())


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table at ``path`` holds committed content.

    A plain write leaves a ``_SUCCESS`` marker; a write with dynamic partition
    overwrite moves finished partition folders into place and leaves none, so
    any visible child (not a hidden or ``_``-prefixed staging entry) counts.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) or st.getPath().getName() == "_SUCCESS"
               for st in fs.listStatus(hpath))


# Backfills ---------------------------------------------------------------------

def _whole_range(df: DataFrame, stored: str) -> tuple[str, str]:
    """[begin, end) over every day of the log, and of the table stored under ``stored`` by earlier runs."""
    row = df.agg(F.min(DAY).alias("first"), F.max(DAY).alias("last")).first()
    earlier = [d for d in stored_days(df.sparkSession, stored) if d[:1].isdigit()]
    days = [dt.date.fromisoformat(d) for d in (row["first"], row["last"], *earlier) if d]
    return min(days).isoformat(), (max(days) + dt.timedelta(days=1)).isoformat()


def backfill_release_marts(spark: SparkSession, data_dir: str, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Build the seven release tables for [begin, end).

    By default that is every day of the log and of the stored tables, so days
    that have left the log are emptied; give a range where the log keeps fewer
    days than the tables.
    """
    s = sessions(spark, data_dir)
    if begin is None or end is None:
        begin, end = _whole_range(s, table_path(spark, data_dir, "customer_detail"))
    return backfill.backfill_release_marts(spark, s, begin, end, lambda name: table_path(spark, data_dir, name))


def backfill_user_tiers(spark: SparkSession, data_dir: str, begin: str | None = None, end: str | None = None) -> DataFrame:
    """Build action counts, scores and tiers for [begin, end), by default every day of the log and of the stored tables."""
    a = actions(spark, data_dir)
    if begin is None or end is None:
        begin, end = _whole_range(a, table_path(spark, data_dir, "user_tiers"))
    return backfill.backfill_user_tiers(spark, a, begin, end, lambda name: table_path(spark, data_dir, name))


# Streaming ---------------------------------------------------------------------
#
# Each streaming job treats the input folder as a landing folder and the
# table's file as the files that have arrived; it processes everything
# available, stops, and returns its output as it then stands. Output and
# checkpoint sit at stable paths in the warehouse, so running a job again
# resumes from its checkpoint instead of starting over.

SESSION_FILES = "release_session_log.parquet"
ACTION_FILES = "user_action_log.parquet"
ACTION_LINE_FILES = "action_log_lines.parquet"


# Version of the streaming queries' state layout. A checkpoint can only be resumed by
# the query that wrote it, so a change to a streaming query's stateful steps bumps this
# and the new query starts from fresh output and checkpoint folders.
STREAM_STATE_VERSION = "v1"


def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    versioned = f"{name}/{STREAM_STATE_VERSION}"
    return table_path(spark, data_dir, versioned), table_path(spark, data_dir, f"_checkpoints/{versioned}")


def stream_exposure_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure rows appended by a restartable stream over the session log."""
    out, ckpt = _stream_paths(spark, data_dir, "stream_exposure_detail")
    run_to_end(streams.start_exposure_detail(spark, data_dir, out, ckpt, SESSION_FILES))
    return streams.current_exposure_detail(spark, out)


def stream_customers_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel customer counts kept current by a stream over the session log."""
    out, ckpt = _stream_paths(spark, data_dir, "stream_customers_by_channel")
    run_to_end(streams.start_customer_counts(spark, data_dir, out, ckpt, SESSION_FILES))
    return streams.current_customer_counts(spark, out)


def stream_hourly_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures and distinct devices per event hour and channel key, kept current by a stream."""
    out, ckpt = _stream_paths(spark, data_dir, "stream_hourly_exposures")
    run_to_end(streams.start_hourly_exposures(spark, data_dir, out, ckpt, SESSION_FILES))
    return streams.current_hourly_exposures(spark, out)


def stream_exposure_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure reach and rate per day and channel key, kept current by a stream over the session log."""
    out, ckpt = _stream_paths(spark, data_dir, "stream_exposure_rate_by_channel")
    run_to_end(streams.start_channel_exposure_rates(spark, data_dir, out, ckpt, SESSION_FILES))
    return streams.current_channel_exposure_rates(spark, out)


def stream_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's funnel progress, kept current by a stream over the session log."""
    out, ckpt = _stream_paths(spark, data_dir, "stream_session_state")
    run_to_end(streams.start_session_state(spark, data_dir, out, ckpt, SESSION_FILES))
    return streams.current_session_state(spark, out)


def stream_click_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks matched to the exposures that led to them, kept current by a stream over the session log."""
    out, ckpt = _stream_paths(spark, data_dir, "stream_click_matching")
    run_to_end(streams.start_click_matching(spark, data_dir, out, ckpt, SESSION_FILES))
    return streams.current_click_matches(spark, out)


def stream_frequency_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that have seen an ad as often as allowed, kept current by a stream over the session log."""
    out, ckpt = _stream_paths(spark, data_dir, "stream_frequency_cap")
    run_to_end(streams.start_frequency_cap(spark, data_dir, out, ckpt, SESSION_FILES))
    return streams.current_capped_devices(spark, out)


def stream_dedup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session log streamed onward with exact repeats removed."""
    out, ckpt = _stream_paths(spark, data_dir, "stream_dedup_sessions")
    run_to_end(streams.start_dedup_sessions(spark, data_dir, out, ckpt, SESSION_FILES))
    return streams.current_dedup_sessions(spark, out)


def stream_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily user scores kept current by a stream over the action log."""
    out, ckpt = _stream_paths(spark, data_dir, "stream_user_scores")
    run_to_end(streams.start_user_scores(spark, data_dir, out, ckpt, ACTION_FILES))
    return streams.current_user_scores(spark, out)


def stream_action_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines loaded continuously into typed rows; malformed lines go to a quarantine."""
    out, ckpt = _stream_paths(spark, data_dir, "stream_action_log_typed")
    quarantine = table_path(spark, data_dir, f"stream_action_log_quarantine/{STREAM_STATE_VERSION}")
    for q in streams.start_action_log_load(spark, data_dir, out, quarantine, ckpt, ACTION_LINE_FILES):
        run_to_end(q)
    return streams.current_typed_actions(spark, out)


# Attribution ---------------------------------------------------------------------

def registration_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations credited to the source and channel of the device's first exposure in the prior week."""
    return attribution.registration_attribution(sessions(spark, data_dir))


def attribution_by_creative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations credited to the ad and creative of the device's first exposure in the prior week."""
    return attribution.registration_attribution_by_creative(sessions(spark, data_dir))


# Predictive jobs -------------------------------------------------------------------

def click_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click probability of the last week's exposed target sessions, learned from earlier days."""
    return models.click_propensity(sessions(spark, data_dir))


def tier_upgrade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each user's next active day earns a higher tier, for the last week's user-days."""
    a = actions(spark, data_dir)
    counts = loyalty.user_action_counts(a)
    return models.tier_upgrades(counts, loyalty.user_scores(counts))


def invalid_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid-traffic score of every device from its volume, id-card rotation and anomaly shares."""
    return models.invalid_traffic_scores(sessions(spark, data_dir))


def device_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour cluster of every device from funnel, channel and timing features."""
    return models.device_behavior_clusters(sessions(spark, data_dir))


def reach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day exposure reach per channel key from the trend of the previous week, beside the actual."""
    return models.reach_forecast(sessions(spark, data_dir))


# Building blocks -------------------------------------------------------------------
#
# The scans, filters, column functions and sinks the jobs above are made of,
# each runnable on its own over the whole session log.

def _latest_day(df: DataFrame) -> str:
    return df.agg(F.max(DAY).alias("d")).first()["d"]


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session log read by its declared column names and types."""
    return sessions(spark, data_dir)


def scan_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session log scanned through a list of SQL expressions."""
    return scan_project_exprs(
        spark, data_dir, "release_session_log",
        ["release_session", "release_status", "device_num", "lower(trim(sources)) AS source_name",
         "ct DIV 1000 AS ct_seconds", "bdp_day"],
    )


def filter_day(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Session-log rows of one day (by default the latest day in the log)."""
    s = sessions(spark, data_dir)
    return operators.filter_day(s, day or _latest_day(s))


def filter_day_range(
    spark: SparkSession, data_dir: str, begin: str | None = None, end: str | None = None
) -> DataFrame:
    """Session-log rows of the days in [begin, end); by default the log's first seven days."""
    s = sessions(spark, data_dir)
    if begin is None or end is None:
        first = s.agg(F.min(DAY).alias("d")).first()["d"]
        begin = first
        end = (dt.date.fromisoformat(first) + dt.timedelta(days=7)).isoformat()
    return operators.filter_day_range(s, begin, end)


def filter_stage(spark: SparkSession, data_dir: str, stage: str = "04") -> DataFrame:
    """Session-log rows of one funnel stage (by default the clicks)."""
    return operators.filter_stage(sessions(spark, data_dir), stage)


def _target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the payload fields as columns, parsed in their own projection."""
    return detail.with_payload(operators.filter_stage(sessions(spark, data_dir), "01"))


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight payload fields of every target-customer row."""
    rows = _target_rows(spark, data_dir)
    return rows.select("release_session", "device_num", *PAYLOAD_KEYS, DAY)


def age_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year age of every target-customer row's id card."""
    rows = _target_rows(spark, data_dir)
    return rows.select("release_session", "device_num", "idcard", functions_mod.age_by_year("idcard").alias("age"), DAY)


def age_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed-day age of every target-customer row's id card."""
    rows = _target_rows(spark, data_dir)
    return rows.select("release_session", "device_num", "idcard", functions_mod.age_by_days("idcard").alias("age"), DAY)


def gender_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender code (1 odd, 0 even digit) of every target-customer row's id card."""
    rows = _target_rows(spark, data_dir)
    return rows.select("release_session", "device_num", "idcard", functions_mod.gender_code("idcard").alias("gender"), DAY)


def gender_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender label of every target-customer row's id card."""
    rows = _target_rows(spark, data_dir)
    return rows.select("release_session", "device_num", "idcard", functions_mod.gender_label("idcard").alias("gender"), DAY)


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year age and its age band for every target-customer row."""
    cd = detail.customer_detail(sessions(spark, data_dir))
    return cd.select("release_session", "device_num", "age", functions_mod.age_band("age").alias("age_range"), DAY)


def age_band_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same banding through the SQL function ``age_band`` in SQL text."""
    functions_mod.register_age_band(spark)
    cd = detail.customer_detail(sessions(spark, data_dir))
    view = "admart_customer_ages"
    cd.select("release_session", "device_num", "age", DAY).createOrReplaceTempView(view)
    return spark.sql(f"SELECT release_session, device_num, age, age_band(age) AS age_range, {DAY} FROM {view}")


def sink_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel customer counts written by day, then the latest day rewritten alone; other days stay as written.

    Shows how the sink behaves: a write replaces exactly the days present in
    its data.
    """
    s = sessions(spark, data_dir)
    path = table_path(spark, data_dir, "sink_partition_overwrite")
    write_partitions(marts.customers_by_channel(s), path)
    latest = _latest_day(s)
    write_partitions(marts.customers_by_channel(operators.filter_day(s, latest)), path)
    return read_partitions(spark, path, marts.customers_by_channel(s).schema)


def backfill_range(spark: SparkSession, data_dir: str, begin: str | None = None, end: str | None = None) -> DataFrame:
    """The release backfill over a day range (every day of the log by default)."""
    return backfill_release_marts(spark, data_dir, begin, end)
