"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.config import DNF_WORDS


def lenient_number(col: Column | str) -> Column:
    """Text read as a double; text that is no number (``NC``, ``DQ``, empty) is null.

    ``try_cast`` keeps a bad value from failing the job under ANSI mode, and
    NaN or infinite text is treated as no number too.
    """
    c = F.col(col) if isinstance(col, str) else col
    value = F.trim(c.cast("string")).try_cast("double")
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None)).otherwise(value)


def grid_slot(col: Column | str) -> Column:
    """Starting slot as a number; a pit-lane start (slot 0) and junk are null."""
    value = lenient_number(col)
    return F.when(value == 0, F.lit(None).cast("double")).otherwise(value)


def dnf_flag(status: Column | str, words: Iterable[str] = DNF_WORDS) -> Column:
    """1 when the upper-cased status contains one of the retirement words, else 0."""
    c = F.col(status) if isinstance(status, str) else status
    pattern = "|".join(re.escape(w) for w in words)
    return F.when(F.upper(c).rlike(pattern), F.lit(1)).otherwise(F.lit(0))


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on its binary value."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def floor_at_zero(col: Column | str) -> Column:
    """Negative values become 0; null stays null (unlike ``greatest``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clamp01(col: Column) -> Column:
    return F.when(col < 0, F.lit(0.0)).when(col > 1, F.lit(1.0)).otherwise(col)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over the non-null pairs; null for fewer than two
    pairs or a constant column (where ``corr`` would divide by zero)."""
    cx = F.col(x) if isinstance(x, str) else x
    cy = F.col(y) if isinstance(y, str) else y
    sxx = F.regr_sxx(cy, cx)
    syy = F.regr_syy(cy, cx)
    sxy = F.regr_sxy(cy, cx)
    denom = F.sqrt(sxx * syy)
    return F.when((F.regr_count(cy, cx) >= 2) & (denom > 0), sxy / denom)


def weight_by_year(year: Column | str, weights: dict[int, float], default: float) -> Column:
    """Look a year up in a small weight table, with a default for other years."""
    c = F.col(year) if isinstance(year, str) else year
    expr = F.lit(default)
    for y, w in sorted(weights.items()):
        expr = F.when(c == F.lit(y), F.lit(float(w))).otherwise(expr)
    return expr


def race_before(year: Column, round_: Column, target_year: Column, target_round: Column) -> Column:
    """True when (year, round) comes strictly before the target race."""
    return (year < target_year) | ((year == target_year) & (round_ < target_round))
