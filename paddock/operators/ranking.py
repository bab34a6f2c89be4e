"""Turning podium probabilities into a ranked, published forecast.

Every operation is a window over one field (a submitted grid or a race),
which holds a few dozen rows at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import DEFAULT_RULES, Rules
from paddock.functions.columns import round_half_even


def win_share(prob: str, field: list[str]) -> Column:
    """Probability over the field's total; 1/n for everyone when the total is 0."""
    w = Window.partitionBy(*field)
    total = F.sum(prob).over(w)
    return F.when(total > 0, F.col(prob) / total).otherwise(1.0 / F.count(F.lit(1)).over(w))


def predicted_position(prob: str, field: list[str], tie_break: list[Column]) -> Column:
    """1..n by descending unrounded probability, ties by ``tie_break``."""
    w = Window.partitionBy(*field).orderBy(F.desc(prob), *tie_break)
    return F.row_number().over(w)


def band_lower(prob: str, rules: Rules = DEFAULT_RULES) -> Column:
    width = rules.band_z * rules.band_sigma
    return F.greatest(F.col(prob) - F.lit(width), F.lit(0.0))


def band_upper(prob: str, rules: Rules = DEFAULT_RULES) -> Column:
    width = rules.band_z * rules.band_sigma
    return F.least(F.col(prob) + F.lit(width), F.lit(1.0))


def rank_field(scored: DataFrame, field: list[str], prob: str = "podium_probability",
               tie_break: list[Column] | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds win share, predicted position and the probability band."""
    tie_break = tie_break if tie_break is not None else [F.col("line_no")]
    return scored.withColumns({
        "win_probability": win_share(prob, field),
        "predicted_position": predicted_position(prob, field, tie_break).cast("int"),
        "ci_lower": band_lower(prob, rules),
        "ci_upper": band_upper(prob, rules),
    })


def tier(position: Column) -> Column:
    """Display tier of a predicted position."""
    return (
        F.when(position == 1, "first")
        .when(position == 2, "second")
        .when(position == 3, "third")
        .when(position <= 10, "points")
        .otherwise("field")
    )


def round_probabilities(df: DataFrame, cols=("podium_probability", "win_probability",
                                             "ci_lower", "ci_upper"), digits: int = 4) -> DataFrame:
    return df.withColumns({c: round_half_even(F.col(c), digits) for c in cols})


def probability_from_raw(raw: str, field: list[str]) -> Column:
    """A model without probabilities: raw score over the field's largest, when
    that is positive; otherwise the raw score unchanged."""
    top = F.max(raw).over(Window.partitionBy(*field))
    return F.when(top > 0, F.col(raw) / top).otherwise(F.col(raw))
