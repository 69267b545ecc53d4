"""Activity scores, loyalty tiers and rounded rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admart.model import ACTION_WEIGHTS, TIER_BASIC, TIER_THRESHOLDS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def action_weight(action: str | Column = "action", weights: dict[str, int] | None = None) -> Column:
    """Points an action code earns; codes outside the mapping (null included) earn 0."""
    a = _col(action)
    expr = None
    for code, w in (weights or ACTION_WEIGHTS).items():
        expr = F.when(a == code, F.lit(w)) if expr is None else expr.when(a == code, F.lit(w))
    return expr.otherwise(F.lit(0)).cast("long")


def tier_of(
    score: str | Column = "score",
    thresholds: list[tuple[int, str]] | None = None,
    basic: str = TIER_BASIC,
) -> Column:
    """Tier label of a score: the first threshold (highest first) the score reaches, else basic."""
    s = _col(score)
    expr = None
    for bound, label in sorted(thresholds or TIER_THRESHOLDS, key=lambda t: -t[0]):
        cond = s >= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(basic))


def rounded_rate(numerator: str | Column, denominator: str | Column, digits: int = 3) -> Column:
    """numerator / denominator rounded half up, computed exactly on integers.

    floor((2 * 10^d * a + b) / (2 * b)) / 10^d; null when the denominator is null or 0.
    """
    a = _col(numerator).cast("long")
    b = _col(denominator).cast("long")
    scale = 10**digits
    x = a * F.lit(2 * scale) + b
    y = F.when(b > 0, b * F.lit(2))
    whole = (x - x % y) / y
    return whole / F.lit(float(scale))
