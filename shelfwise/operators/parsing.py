"""Parse delimited text into typed rows, for both batch and streaming input."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import (
    fields,
    integer,
    is_blank,
    number,
    extract_rating_payload,
    trimmed,
)
from shelfwise.settings import MESSAGE_KEY


@dataclass(frozen=True)
class Field:
    """A column parsed from the field at index ``place``. ``reason`` is the error code reported if parsing fails."""

    name: str
    place: int
    read: Callable[[Column], Column] = trimmed
    reason: str | None = None


@dataclass(frozen=True)
class RecordFormat:
    """A headerless delimited record format. Fields are trimmed and extra trailing fields are ignored."""

    separator: str
    fields: tuple[Field, ...]

    @property
    def field_count(self) -> int:
        return 1 + max(field.place for field in self.fields)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


_RATING_FIELDS = (
    Field("user_id", 0, integer, "bad_user_id"),
    Field("product_id", 1, integer, "bad_product_id"),
    Field("score", 2, number, "bad_score"),
    Field("rated_at", 3, integer, "bad_time"),
)

# Source record formats. The category ids and stock code in catalogue lines are skipped.
PRODUCT_LINE = RecordFormat(
    "^",
    (
        Field("product_id", 0, integer, "bad_product_id"),
        Field("product_name", 1),
        Field("image_url", 4),
        Field("categories", 5),
        Field("tags", 6),
    ),
)
RATING_LINE = RecordFormat(",", _RATING_FIELDS)
RATING_MESSAGE = RecordFormat("|", _RATING_FIELDS)
LIST_ENTRY = RecordFormat(
    ":",
    (
        Field("product_id", 0, integer, "bad_product_id"),
        Field("score", 1, number, "bad_score"),
    ),
)


def parse_records(
    records: DataFrame, text_column: str, record_format: RecordFormat
) -> DataFrame:
    """Parse ``text_column`` into the format's columns and add ``reason``: the first parse error, or null if valid."""
    parsed_columns = [
        field.read(F.get("_fields", field.place)).alias(field.name)
        for field in record_format.fields
    ]
    too_short_reason = F.when(is_blank(F.col(text_column)), "empty").otherwise(
        "too_few_fields"
    )
    reason = F.when(
        F.expr(f"_fields IS NULL OR size(_fields) < {record_format.field_count}"),
        too_short_reason,
    )
    for field in record_format.fields:
        if field.reason:
            reason = reason.when(F.isnull(field.name), field.reason)
    # Emit the columns through a generator so that predicate pushdown does not duplicate the parsing.
    return (
        records.withColumn(
            "_fields",
            fields(text_column, record_format.separator, record_format.field_count),
        )
        .select("*", F.inline(F.array(F.struct(*parsed_columns))))
        .withColumn("reason", reason)
        .drop("_fields")
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records that parsed without errors."""
    return parsed.filter("reason IS NULL").drop("reason")


def to_quarantine_rows(
    parsed: DataFrame, source_table: str, position_column: str, text_column: str
) -> DataFrame:
    """Return the malformed records in the quarantine table's schema."""
    return parsed.filter("reason IS NOT NULL").select(
        F.lit(source_table).alias("source_table"),
        F.col(position_column).alias("source_pos"),
        F.col(text_column).alias("raw_text"),
        "reason",
    )


def filter_rating_lines(logs: DataFrame) -> DataFrame:
    """Keep log lines containing the rating marker and add their ``payload``, which may be empty."""
    return logs.withColumn("payload", extract_rating_payload("log_text")).filter(
        "payload IS NOT NULL"
    )


def to_rating_messages(rating_lines: DataFrame) -> DataFrame:
    """Convert non-empty payloads to raw rating messages, reusing the log offset to preserve ordering."""
    return rating_lines.filter("payload <> ''").select(
        F.col("log_offset").alias("msg_offset"),
        "received_at",
        F.lit(MESSAGE_KEY).alias("msg_key"),
        F.col("payload").alias("msg_value"),
    )
