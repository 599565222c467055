"""Message volume over time: daily counts, monthly averages, rolling totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.time import utc_day


def daily_message_counts(messages: DataFrame, time: str = "time") -> DataFrame:
    """Rows per UTC day ``yyyy-MM-dd``; rows without a time are left out."""
    return (
        messages.where(F.col(time).isNotNull())
        .groupBy(utc_day(time).alias("date"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def monthly_avg_daily(daily: DataFrame) -> DataFrame:
    """Mean of daily counts per month, over active days only."""
    return daily.groupBy(F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("active_days"), F.avg("events").alias("avg_daily")
    )


def activity_series(series: dict[str, DataFrame]) -> DataFrame:
    """Several daily series on one date axis, tagged by name."""
    frames = [df.select(F.lit(name).alias("series"), "date", "events") for name, df in series.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rolling_daily_totals(
    messages: DataFrame, first_day: str, last_day: str, group: str = "channel_name", days: int = 7, time: str = "time"
) -> DataFrame:
    """Per group and every date of a span: that day's count and the trailing ``days``-day sum.

    Each group present expands into every date of the span, so days without
    messages appear as zero.  The trailing sum is a range
    window over each group's dates, a bounded number of rows per group.
    """
    daily = (
        messages.where(F.col(time).isNotNull())
        .withColumn("date", F.to_date(time))
        .where(F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
        .groupBy(group, "date")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    span = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    grid = messages.select(group).distinct().select(group, F.explode(span).alias("date"))
    filled = grid.join(daily, [group, "date"], "left").withColumn("messages", F.coalesce("messages", F.lit(0)).cast("bigint"))
    w = Window.partitionBy(group).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return filled.withColumn("last_7_days", F.sum("messages").over(w).cast("bigint"))
