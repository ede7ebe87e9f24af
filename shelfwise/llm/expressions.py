"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def extract_words(text: Column) -> Column:
    """Extract the words of a text as an array, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def hash_to_uniform(*key_cols: Column | str, seed: int) -> Column:
    """Hash the key columns and seed to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 12) + 0.5) / float(
        1 << 52
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing columns of the same name. The struct is evaluated once per row."""
    fields = F.inline(F.array(struct_col))
    field_names = df.select(fields).columns
    return df.select(
        *(quoted_col(name) for name in df.columns if name.lower() not in field_names),
        fields
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, using backticks to escape special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
