"""Loyalty layer: action counts, daily activity scores and loyalty tiers.

The score of a user on a day is the sum over their actions of the action's
weight; tiers are score bands. Counting first and weighting the counts keeps
the shuffle small: a heavy user-day is collapsed map-side before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions import action_weight, tier_of
from admart.model import DAY, TIER_BASIC, TIER_THRESHOLDS

USER_ACTION_COUNTS_COLUMNS = ["users", "action", "action_count", DAY]
USER_SCORES_COLUMNS = ["user", "score", DAY]
USER_TIERS_COLUMNS = ["user", "ulevel", DAY]


def user_action_counts(actions: DataFrame) -> DataFrame:
    """Rows per day, user and action code; null users or actions form their own groups."""
    return (
        actions.groupBy(DAY, "users", "action")
        .agg(F.count(F.lit(1)).alias("action_count"))
        .select(*USER_ACTION_COUNTS_COLUMNS)
    )


def user_scores(action_counts: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """Daily score per user: the sum of action_count times the action's weight.

    The user column is renamed to ``user`` only at the end; inputs are
    validated by name so a missing ``users`` column is an error, not a
    silently resolved built-in.
    """
    if "users" not in action_counts.columns:
        raise ValueError("action counts need a 'users' column")
    return (
        action_counts.groupBy(DAY, "users")
        .agg(F.sum(F.col("action_count") * action_weight("action", weights)).cast("long").alias("score"))
        .select(F.col("users").alias("user"), "score", DAY)
    )


def user_tiers(
    scores: DataFrame,
    thresholds: list[tuple[int, str]] | None = None,
    basic: str = TIER_BASIC,
) -> DataFrame:
    """Loyalty tier of each user-day from its score."""
    return scores.select("user", tier_of("score", thresholds, basic).alias("ulevel"), DAY)


def user_tiers_from_actions(actions: DataFrame) -> DataFrame:
    return user_tiers(user_scores(user_action_counts(actions)))


def daily_active_users(actions: DataFrame) -> DataFrame:
    """Per day: action rows, distinct users and distinct users with a scoring action."""
    from admart.model import ACTION_WEIGHTS

    per_user = actions.groupBy(DAY, "users").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("action").isin(*ACTION_WEIGHTS.keys()).cast("int")).alias("scoring"),
    )
    return per_user.groupBy(DAY).agg(
        F.sum("n").cast("long").alias("actions"),
        F.count("users").alias("active_users"),
        F.count(F.when(F.col("scoring") == 1, F.col("users"))).alias("scoring_users"),
    )


def action_mix_by_day(actions: DataFrame) -> DataFrame:
    """Per day and action code: rows, distinct users and the code's share of the day's rows."""
    per_action = actions.groupBy(DAY, "action").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("users").alias("users")
    )
    per_day = per_action.groupBy(DAY).agg(F.sum("actions").alias("day_actions"))
    return per_action.join(per_day, DAY).select(
        DAY, "action", "actions", "users", (F.col("actions") / F.col("day_actions")).alias("share")
    )


def tier_distribution(tiers: DataFrame) -> DataFrame:
    """Users per day and tier (the null-user group counts as one user)."""
    return tiers.groupBy(DAY, "ulevel").agg(F.count(F.lit(1)).alias("users"))


def cumulative_user_scores(
    scores: DataFrame, thresholds: list[tuple[int, str]] | None = None
) -> DataFrame:
    """Per user and active day: the day's score, the running total and the tier of the total.

    The running total is a window per user ordered by day; one user's history
    is one row per active day, bounded by the calendar.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("user").orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        scores.where(F.col("user").isNotNull())
        .select("user", DAY, F.col("score").alias("day_score"), F.sum("score").over(w).cast("long").alias("cum_score"))
        .select("user", DAY, "day_score", "cum_score", tier_of("cum_score", thresholds).alias("cum_level"))
    )


def user_tier_current(tiers_with_scores: DataFrame, tie: str | None = None) -> DataFrame:
    """One row per user with the tier and score of the user's latest day (the latest day wins).

    Of several rows for that day the one with the highest ``tie`` column wins, if given.

    Picks the latest row with ``max_by`` per user, an aggregation that merges
    partial results, so reapplying a day or applying days out of order gives
    the same answer.
    """
    latest = (
        tiers_with_scores.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.max_by(F.struct("ulevel", "score", DAY), F.struct(DAY, *([tie] if tie else []), "score", "ulevel")).alias("t"))
    )
    return latest.select("user", "t.ulevel", "t.score", F.col(f"t.{DAY}").alias("tier_day"))


def upsert_current_tiers(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge daily tiers into a current-tier table keyed by user; a later day replaces an earlier one.

    For a day that is there already the incoming row wins, so a day whose score changed is corrected.
    """
    known = current.select("user", "ulevel", "score", F.col("tier_day").alias(DAY), F.lit(0).alias("incoming"))
    incoming = updates.select("user", "ulevel", "score", DAY, F.lit(1).alias("incoming"))
    return user_tier_current(known.unionByName(incoming), tie="incoming")


def user_tier_history(tiers: DataFrame) -> DataFrame:
    """Per user, maximal runs of consecutive active days with the same tier, as validity periods."""
    from pyspark.sql import Window

    w = Window.partitionBy("user").orderBy(DAY)
    marked = tiers.where(F.col("user").isNotNull()).select(
        "user", "ulevel", DAY,
        F.when(F.lag("ulevel").over(w).eqNullSafe(F.col("ulevel")), 0).otherwise(1).alias("starts"),
    )
    starts = marked.where(F.col("starts") == 1)
    w2 = Window.partitionBy("user").orderBy(DAY)
    nxt = F.lead(DAY).over(w2)
    return starts.select(
        "user", "ulevel", F.col(DAY).alias("valid_from"),
        F.date_format(F.date_sub(F.to_date(nxt), 1), "yyyy-MM-dd").alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def user_tier_transitions(tiers: DataFrame) -> DataFrame:
    """Per day, active users by their tier on their previous active day ('new' if none) and today."""
    from pyspark.sql import Window

    w = Window.partitionBy("user").orderBy(DAY)
    moves = tiers.where(F.col("user").isNotNull()).select(
        DAY, F.coalesce(F.lag("ulevel").over(w), F.lit("new")).alias("from_level"), F.col("ulevel").alias("to_level")
    )
    return moves.groupBy(DAY, "from_level", "to_level").agg(F.count(F.lit(1)).alias("users"))


def tier_upgrade_report(scores: DataFrame) -> DataFrame:
    """Per user and active day but the first: the tier before and now, whether it rose, fell or stayed, and the score change."""
    from pyspark.sql import Window

    w = Window.partitionBy("user").orderBy(DAY)
    days = scores.where(F.col("user").isNotNull()).select(
        DAY, "user", "score", F.lag(DAY).over(w).alias("previous_day"), F.lag("score").over(w).alias("previous_score")
    )
    # A tier is higher when its score reaches more thresholds.
    rank = lambda score: sum(((F.col(score) >= bound).cast("int") for bound, _ in TIER_THRESHOLDS), F.lit(0))
    movement = F.when(rank("score") > rank("previous_score"), "rose").when(rank("score") < rank("previous_score"), "fell").otherwise("stayed")
    return days.where("previous_day is not null").select(
        DAY, "user", "previous_day", tier_of("previous_score").alias("from_level"), tier_of("score").alias("to_level"),
        movement.alias("movement"), (F.col("score") - F.col("previous_score")).alias("score_change"),
    )
