"""Event-time and ingestion-time expressions for queued records."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def log_date() -> Column:
    """Return a feed record's UTC date from its device timestamp, falling back to ingestion time."""
    return coalesce("logged_at", "received_at").cast("date")


def request_time() -> Column:
    """Return a request's UTC time from its sender timestamp, falling back to ingestion time."""
    return coalesce("sent_at", "received_at")


def received_date() -> Column:
    """Return the UTC date on which a row was first received."""
    return col("received_at").cast("date")


def received_in_week(monday: date) -> Column:
    """Check if a row was first received in the week, using a range filter for Parquet pushdown."""
    start, end = (
        lit(day).cast("timestamp_ntz") for day in (monday, monday + timedelta(weeks=1))
    )
    return (col("received_at") >= start) & (col("received_at") < end)


def week_start(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(days=day.weekday())
