"""The calendar dimension. Dates are contiguous, so a range check can replace a join to it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.periods import Period


def calendar_columns(calendar: Period) -> dict[str, Column]:
    """Derive calendar attributes from `usage_date`. All are null outside the calendar range."""
    day = calendar.day_or_null()
    return {
        "calendar_date": day,
        "calendar_year": F.year(day),
        "calendar_month": F.month(day),
    }


def calendar_rows(spark: SparkSession, calendar: Period) -> DataFrame:
    """Build the calendar dimension with one row per day."""
    day = F.date_add(F.lit(calendar.first), F.col("id").cast("int")).alias("usage_date")
    days = spark.range(0, calendar.day_count, numPartitions=1).select(day)
    return days.withColumns(calendar_columns(calendar)).drop("usage_date")
