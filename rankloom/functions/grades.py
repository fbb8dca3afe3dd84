"""Relevance grades and discounts used by the ranking jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset inside the click grade: floor(ln(clicks + 1.7183)) maps 0 clicks to 0.
GRADE_OFFSET = 1.7183


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def click_grade(clicks) -> Column:
    """floor(ln(clicks + 1.7183)) as an int."""
    return F.floor(F.log(_col(clicks) + F.lit(GRADE_OFFSET))).cast("int")


def blended_grade(clicks, title_score) -> Column:
    """floor(3 * ln(int(clicks + title_score) + 1.7183))."""
    total = F.floor(_col(clicks) + _col(title_score))
    return F.floor(F.lit(3.0) * F.log(total + F.lit(GRADE_OFFSET))).cast("int")


def log2_discount(pos) -> Column:
    """1 / log2(pos + 2) for a 0-based position."""
    return F.lit(1.0) / F.log2(_col(pos) + F.lit(2.0))


def ln_discount(pos) -> Column:
    """1 / ln(pos + 2) for a 0-based position."""
    return F.lit(1.0) / F.log(_col(pos) + F.lit(2.0))


def exp_gain(label) -> Column:
    """2^label - 1."""
    return F.pow(F.lit(2.0), _col(label)) - F.lit(1.0)


def log2_discount_sum(n) -> Column:
    """sum_{k=0}^{n-1} 1 / log2(k + 2); 0 when n <= 0."""
    return F.when(_col(n) <= 0, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(0), _col(n).cast("int") - 1), F.lit(0.0),
                    lambda acc, k: acc + F.lit(1.0) / F.log2(k + F.lit(2.0))))
