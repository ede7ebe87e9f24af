"""Read input text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.skew import add_running_total
from shelfwise.runtime import core_count, materialize, session_with

# Above this many file splits, line offsets use a shuffle join instead of a broadcast join.
MAX_BROADCAST_SPLITS = 1_000_000

MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame of (line_no, line_text).

    ``path`` is a headerless UTF-8 text file, or a directory or glob of such files. Lines are numbered
    consecutively from 1 across files, in file name order. Lines end at LF, CRLF or CR, and a byte
    order mark at the start of a file is dropped. A path ending in ``.parquet`` is expected to contain
    lines that are already numbered.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema("line_no bigint, line_text string").parquet(path)

    # Count lines per file split and apply the offsets in a second pass, so the text itself is never shuffled.
    # Pin the minimum split count: split sizes otherwise depend on the core count, which can change between passes.
    spark = session_with(
        spark,
        {
            MIN_SPLITS_SETTING: spark.conf.get(
                MIN_SPLITS_SETTING, str(core_count(spark))
            )
        },
    )
    split_keys = ["file_path", "file_block_start", "file_block_length"]
    lines_df = spark.read.text(path).select(
        "value",
        *(f"_metadata.{name}" for name in split_keys),
        F.monotonically_increasing_id().alias("row"),
    )
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("line_count"), F.max("row").alias("last_row")
    )
    offsets_df = add_running_total(
        materialize(splits_df).withColumn("delivery", F.lit(0)),
        ["delivery"],
        split_keys,
        "line_count",
    )
    offsets_df = materialize(offsets_df.drop("delivery", "group_total"))
    if offsets_df.count() <= MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    is_within_split = F.expr("last_row - row BETWEEN 0 AND line_count - 1")
    return (
        lines_df.join(offsets_df, split_keys, "left")
        .filter(
            F.isnull(
                F.assert_true(
                    is_within_split,
                    f"{path} was split differently when its lines were counted.",
                )
            )
        )
        .selectExpr("running_total - (last_row - row) AS line_no", "value AS line_text")
    )
