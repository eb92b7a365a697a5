"""Customer satisfaction indicators derived from review scores of 1 to 5."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

SCORE_LEVELS = (1, 2, 3, 4, 5)
MIN_SATISFIED_SCORE = 4
MAX_DETRACTOR_SCORE = 2


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def satisfied(score: str) -> Column:
    return flag(col(score) >= MIN_SATISFIED_SCORE)


def neutral(score: str) -> Column:
    return flag((col(score) > MAX_DETRACTOR_SCORE) & (col(score) < MIN_SATISFIED_SCORE))


def detractor(score: str) -> Column:
    """Flag the low scores that count against NPS and mark a customer as at risk of churn."""
    return flag(col(score) <= MAX_DETRACTOR_SCORE)


def dissatisfied(score: str) -> Column:
    """Flag scores that are null or below `MIN_SATISFIED_SCORE`."""
    return 1 - satisfied(score)


def net_promoter(score: str) -> Column:
    """Return 100 for a satisfied score, -100 for a detractor score and 0 otherwise. The mean of this column is NPS."""
    return (satisfied(score) - detractor(score)) * 100


def rounded_score(score: str) -> Column:
    """Round to the nearest integer using half-even rounding: 2.5 becomes 2, and both 3.5 and 4.5 become 4."""
    return rint(score).try_cast("bigint")
