"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000

# Watch-time buckets: label, lower edge in minutes, lower edge in seconds.
# '0' holds exactly zero; the others are closed on the left.
WATCH_BUCKETS = [
    ("0", 0, 0),
    ("0-1", 0, 0),
    ("1-5", 1, 60),
    ("5-15", 5, 300),
    ("15-30", 15, 900),
    ("30-60", 30, 1800),
    ("60-120", 60, 3600),
    ("120+", 120, 7200),
]

# Upper bound of the 32-bit hash prefix used for reproducible sampling.
HASH_SPACE = 4294967296


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """Exact microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored towards minus infinity."""
    return F.floor(micros_between(start, end) / F.lit(DAY_MICROS)).cast("long")


def calendar_day(start, ts) -> Column:
    """Calendar day of ``ts`` counted from the date of ``start`` as day 1."""
    return (F.datediff(F.to_date(col_(ts)), F.to_date(col_(start))) + 1).cast("int")


def watch_bucket(x) -> Column:
    """Label of the watch-time bucket of ``x`` seconds."""
    x = col_(x)
    expr = F.when(x == 0, F.lit("0"))
    for (label, _, lo), (_, _, hi) in zip(WATCH_BUCKETS[1:], WATCH_BUCKETS[2:]):
        expr = expr.when(x < hi, F.lit(label))
    return expr.otherwise(F.lit(WATCH_BUCKETS[-1][0]))


def watch_bucket_edge(label) -> Column:
    """Lower edge in minutes of a bucket label."""
    label = col_(label)
    expr = None
    for name, minutes, _ in WATCH_BUCKETS:
        expr = (F.when(label == name, F.lit(minutes)) if expr is None
                else expr.when(label == name, F.lit(minutes)))
    return expr.cast("int")


def md5_prefix(c) -> Column:
    """First 8 hex digits of the md5 of the decimal text of ``c``, as an unsigned integer.

    A hash both Spark and other engines compute the same way, so samples and
    splits do not depend on partitioning, file layout or engine.
    """
    return F.conv(F.substring(F.md5(col_(c).cast("string")), 1, 8), 16, 10).cast("long")


def strip_tags(c) -> Column:
    """Remove every markup tag: '<', any characters other than '<' and '>', then '>'."""
    return F.regexp_replace(col_(c), r"<[^<>]*>", "")


def safe_ratio(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den, 0 when the ratio is undefined."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))
