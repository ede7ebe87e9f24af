"""Top-k selection and conversion between ranked rows and nested lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.lists import score_key


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``pos``.

    Spark applies the limit map-side before the shuffle, so even a heavily skewed group
    shuffles at most ``limit`` rows per task.
    """
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", pos).filter(f"pos <= {limit}")


def top_n_overall(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted ascending by ``order_by``, with a 1-based row number in ``pos``."""
    top_rows = (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(collect_sorted(F.struct("*"), order_by).alias("leaders"))
    )
    return top_rows.select(F.posexplode("leaders")).selectExpr(
        "pos + 1 AS pos", "col.*"
    )


def collect_sorted(entry: Column, order_by: Sequence[Column]) -> Column:
    """Aggregate a group's entries into an array sorted ascending by ``order_by``, breaking ties by entry value."""
    sort_keys = [key.alias(f"key_{index}") for index, key in enumerate(order_by)]
    return F.sort_array(F.collect_list(F.struct(*sort_keys, entry.alias("entry"))))[
        "entry"
    ]


def nest_recs(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect scored products into one ``recs`` array per key, sorted by descending score."""
    return scored.groupBy(*keys).agg(
        collect_sorted(F.struct("product_id", "score"), [score_key()]).alias("recs")
    )


def explode_recs(rec_lists: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``recs`` into rows with a 1-based ``pos``, product_id and score, keeping all other columns.

    If ``keep_empty`` is set, an empty list produces one row with pos 0 and a null product.
    """
    other_cols = [name for name in rec_lists.columns if name != "recs"]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return rec_lists.select(*other_cols, explode("recs")).selectExpr(
        *other_cols, "coalesce(pos + 1, 0) AS pos", "col.*"
    )
