"""Column expressions for rating scores and timestamps. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.settings import LIKE_THRESHOLD

MIN_SCORE = 1.0
MAX_SCORE = 5.0

# Timestamps are epoch seconds. Larger values are assumed to be milliseconds or corrupt.
MAX_EPOCH_SECONDS = 9_999_999_999

# Sentinel month for all-time statistics.
ALL_TIME = 0

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Return whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), _to_column(value))


def is_score_in_range(score: Column | str = "score") -> Column:
    """Return whether a score is within the shop's range of one to five stars."""
    return _to_column(score).between(MIN_SCORE, MAX_SCORE)


def is_positive_rating(score: Column | str = "score") -> Column:
    """Return whether a score exceeds ``LIKE_THRESHOLD``. The midpoint of the scale is not positive."""
    return _to_column(score) > LIKE_THRESHOLD


def round_to_stars(score: Column | str = "score") -> Column:
    """Round an in-range score to the nearest whole star, rounding half up."""
    return F.floor(_to_column(score) + 0.5).cast("int")


def is_valid_time(rated_at: Column | str = "rated_at") -> Column:
    """Return whether a rating timestamp is in the plausible range for epoch seconds."""
    return _to_column(rated_at).between(0, MAX_EPOCH_SECONDS)


def valid_time_or_null(rated_at: Column | str = "rated_at") -> Column:
    """Replace invalid rating timestamps with null."""
    return F.when(is_valid_time(rated_at), _to_column(rated_at))


def year_month(rated_at: Column | str = "rated_at", time_zone: str = "UTC") -> Column:
    """Return the calendar month of a rating timestamp as a yyyyMM integer, or null if the timestamp is invalid."""
    seconds = valid_time_or_null(rated_at)
    if time_zone == "UTC":
        local_date = _epoch_to_utc_date(seconds)
    else:
        utc_timestamp = F.timestamp_add(
            "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
        )
        local_date = F.convert_timezone(
            F.lit("UTC"), F.lit(time_zone), utc_timestamp
        ).cast("date")
    return F.year(local_date) * 100 + F.month(local_date)


def next_month(yearmonth: Column | str) -> Column:
    """Add one month to a yyyyMM integer."""
    month = _to_column(yearmonth)
    return F.when(month % 100 == 12, month - 12 + 101).otherwise(month + 1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_to_utc_date(F.unix_seconds(timestamp))


def _epoch_to_utc_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
