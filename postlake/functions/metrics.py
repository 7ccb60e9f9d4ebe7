"""Engagement arithmetic, post-date prefixes and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def engagement(prefix: str = "") -> Column:
    """Likes + retweets + replies + quotes of a stored row."""
    return (F.col(f"{prefix}like_count") + F.col(f"{prefix}retweet_count")
            + F.col(f"{prefix}reply_count") + F.col(f"{prefix}quote_count"))


def post_date(col: str = "created_at") -> Column:
    """The post date as written: the first 10 characters of the creation time.

    It is the local date of the post when the text carries an offset.
    """
    return F.substring(F.col(col), 1, 10)


def post_hour(col: str = "created_at") -> Column:
    """The first 13 characters of the creation time (``YYYY-MM-DDTHH``)."""
    return F.substring(F.col(col), 1, 13)


def round_mean(total: Column, count: Column, places: int) -> Column:
    """The exact mean ``total / count`` rounded half away from zero, as a double.

    Computed with integers, ``sign(s) * ((2 |s| 10^k + n) div (2 n)) / 10^k``,
    so that no binary-float error in the mean can flip a tie. NULL when
    ``count`` is 0 or NULL.
    """
    scale = 10 ** places
    s = total.cast("decimal(38,0)")
    numerator = (F.abs(s) * F.lit(2 * scale) + count).cast("decimal(38,0)")
    denominator = (count * F.lit(2)).cast("decimal(38,0)")
    quotient = F.call_function("div", numerator, denominator)
    signed = F.when(s < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, signed.cast("double") / F.lit(float(scale)))
