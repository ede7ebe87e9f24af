"""Schemas and storage layouts for all tables that the jobs read or write."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.lists import RECS_TYPE


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        columns: Column names and their SQL types, in order.
        sort_by: Sort columns within each file. Selective lookups on the first column skip most pages.
        clustered: Whether files are also range-partitioned by ``sort_by``, so that lookups read few files.
        also_by: Sort columns of a secondary clustered copy, for lookups by another column.
        key: Primary key columns. Required for upserts.
        version: Columns that resolve key conflicts. The highest version is kept, with ties going to the latest write.
        options: Options for the Parquet writer.
        keeps_vectors: Whether input with a ``features`` column is stored using the ``with_vectors`` schema.
    """

    name: str
    columns: dict[str, str]
    sort_by: tuple[str, ...] = ()
    clustered: bool = False
    also_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    options: dict[str, str] = field(default_factory=dict)
    keeps_vectors: bool = False

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def with_line_numbers(self) -> "Table":
        """Return a copy with a ``line_no`` column, in which the loader stores each row's source line number."""
        return replace(self, columns=self.columns | {"line_no": "bigint"})

    def with_vectors(self) -> "Table":
        """Return a copy with a ``features`` column, to store each ID's factor vector with its recommendations."""
        return replace(self, columns=self.columns | {"features": "array<double>"})

    def path_in(self, folder: str) -> str:
        """Return this table's path in a directory of Parquet extracts."""
        return f"{folder.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read this table from a directory of Parquet extracts."""
        return spark.read.schema(self.schema).parquet(self.path_in(folder))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return self.conform(
            spark.range(0).selectExpr(*(f"NULL AS {name}" for name in self.columns))
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns from ``rows`` and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )


HISTORY_TYPE = "array<struct<event_seq: bigint, product_id: bigint, score: double>>"

_USER = ("user_id",)
_PRODUCT = ("product_id",)
_PAIR = ("user_id", "product_id")
_PRODUCT_MONTH = ("product_id", "yearmonth")
_RATING = dict(user_id="bigint", product_id="bigint", score="double", rated_at="bigint")
_LINE = dict(line_no="bigint", line_text="string")

# Uncapped recommendation lists repeat each product many times, so size the Parquet dictionary for a million IDs.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 << 20),
}

# Raw input files and streams.
PRODUCT_LINES = Table("product_lines", _LINE)
RATING_LINES = Table("rating_lines", _LINE)
APP_LOGS = Table(
    "app_logs", dict(log_offset="bigint", received_at="timestamp", log_text="string")
)
RATING_MESSAGES = Table(
    "rating_messages",
    dict(
        msg_offset="bigint",
        received_at="timestamp",
        msg_key="string",
        msg_value="string",
    ),
)
RATING_EVENTS = Table(
    "rating_events", dict(event_seq="bigint", received_at="timestamp", **_RATING)
)

# Loader outputs.
PRODUCTS = Table(
    "products",
    dict(
        product_id="bigint",
        product_name="string",
        image_url="string",
        categories="string",
        tags="string",
    ),
    sort_by=_PRODUCT,
    clustered=True,
)
RATINGS = Table(
    "ratings", _RATING, sort_by=_PAIR, clustered=True, also_by=("product_id", "user_id")
)
QUARANTINE = Table(
    "quarantine",
    dict(
        source_table="string", source_pos="bigint", raw_text="string", reason="string"
    ),
)

# Statistics.
RATING_COUNTS = Table("rating_counts", dict(product_id="bigint", rating_count="bigint"))
MONTHLY_RATING_COUNTS = Table(
    "monthly_rating_counts",
    dict(product_id="bigint", yearmonth="int", rating_count="bigint"),
)
AVERAGE_SCORES = Table("average_scores", dict(product_id="bigint", avg_score="double"))
RATING_TOTALS = Table(
    "rating_totals",
    dict(
        product_id="bigint",
        yearmonth="int",
        rating_count="bigint",
        score_count="bigint",
        score_sum="double",
    ),
    sort_by=_PRODUCT_MONTH,
    key=_PRODUCT_MONTH,
)

# The factor model and the recommendations derived from it.
USER_FACTORS = Table("user_factors", dict(user_id="bigint", features="array<double>"))
PRODUCT_FACTORS = Table(
    "product_factors", dict(product_id="bigint", features="array<double>")
)
USER_RECS = Table(
    "user_recs", dict(user_id="bigint", recs=RECS_TYPE), sort_by=_USER, key=_USER
)
PRODUCT_RECS = Table(
    "product_recs",
    dict(product_id="bigint", recs=RECS_TYPE),
    sort_by=_PRODUCT,
    key=_PRODUCT,
    options=_COMPRESSION_OPTIONS,
    keeps_vectors=True,
)
CO_RATED_RECS = Table("co_rated_recs", PRODUCT_RECS.columns, sort_by=_PRODUCT)
UNRATED_RECS = Table("unrated_recs", USER_RECS.columns, sort_by=_USER)
SERVED_RECS = Table(
    "served_recs",
    dict(user_id="bigint", list_source="string", recs=RECS_TYPE),
    sort_by=_USER,
)
TUNING_RESULTS = Table(
    "tuning_results",
    dict(
        factor_rank="int",
        reg="double",
        train_rows="bigint",
        test_rows="bigint",
        rmse="double",
        is_best="boolean",
    ),
)

# Real-time recommendations and rating histories.
STREAM_RECS = Table(
    "stream_recs",
    dict(save_id="bigint", saved_at="timestamp", user_id="bigint", recs=RECS_TYPE),
    sort_by=_USER,
    key=_USER,
    version=("save_id",),
)
RECENT_LISTS = Table("recent_lists", dict(list_key="string", entries="array<string>"))
RECENT_RATINGS = Table(
    "recent_ratings",
    dict(user_id="bigint", pos="int", product_id="bigint", score="double"),
)
HISTORIES = Table(
    "histories",
    dict(user_id="bigint", history=HISTORY_TYPE),
    sort_by=_USER,
    clustered=True,
    key=_USER,
)

# Tables maintained by the other streaming jobs.
LIVE_RATING_TOTALS = replace(RATING_TOTALS, name="live_rating_totals")
UNIQUE_RATINGS = Table(
    "unique_ratings", dict(event_seq="bigint", **_RATING), sort_by=_PAIR
)
MESSAGE_JOURNAL = Table(
    "message_journal",
    dict(
        log_partition="int",
        partition_offset="bigint",
        msg_value="string",
        user_id="bigint",
        user_pos="bigint",
        msg_partition="int",
        msg_offset="bigint",
    ),
)
MESSAGE_COUNTS = Table(
    "message_counts",
    dict(user_id="bigint", message_count="bigint"),
    sort_by=_USER,
    key=_USER,
)
FOLDED_RATINGS = Table("folded_ratings", _RATING, sort_by=_PAIR)
CURRENT_SCORES = Table(
    "current_scores",
    dict(**_RATING, msg_offset="bigint"),
    sort_by=_PAIR,
    key=_PAIR,
    version=("rated_at", "msg_offset"),
)
LIVE_USER_FACTORS = Table(
    "live_user_factors",
    dict(user_id="bigint", rating_count="bigint", features="array<double>"),
    sort_by=_USER,
    key=_USER,
)
USER_EQUATIONS = Table(
    "user_equations",
    dict(user_id="bigint", rating_count="bigint", equations="binary"),
    sort_by=_USER,
    key=_USER,
)
WINDOW_RANKINGS = Table(
    "window_rankings",
    dict(
        window_start="bigint",
        leaders="array<struct<product_id: bigint, rating_count: bigint>>",
    ),
    sort_by=("window_start",),
    key=("window_start",),
)
POPULARITY_SKETCH = Table(
    "popularity_sketch", dict(product_id="bigint", at_least="bigint", at_most="bigint")
)
DAILY_ERROR_TOTALS = Table(
    "daily_error_totals",
    dict(
        event_date="date",
        event_count="bigint",
        scored_count="bigint",
        score_sum="double",
        prediction_sum="double",
        squared_error_sum="double",
    ),
    key=("event_date",),
)

TABLES = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
