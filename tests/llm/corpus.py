"""Small test corpora and shared helpers. All texts are synthetic, including the junk text and PII."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.sql import get_statement
from tests.support import executed_plan, make_df, collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    " ONE\n",
    "one two",
    "Éé İ ß\N{NO-BREAK SPACE}x\N{IDEOGRAPHIC SPACE}y 茶杯 😀😀 \x00 \x1c\x85z ▁",
    "a a a a a a a",
    "same line\nsame line\n\n\nsame line\r\n \n \n",
    "12345 !!! <#*$%&|>",
]

# Input column names that collide with intermediate and output columns.
CONFLICTING_COLUMNS = "row label count score size key quota verdict own_cutoffs kept n_words length start replaced copies".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    word_count: int, seed: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate space-separated words from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a multi-partition documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows],
    )
    return docs.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMNS if clashing}
    ).repartition(3)


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Return (doc_id, text) rows for the edge-case texts and the given texts.

    Also includes a duplicate row, a duplicate ID, a null ID and the min and max bigint IDs.
    """
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    return [
        *rows,
        rows[-1],
        (3, "another text"),
        (None, "no id at all"),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
    ]


def reference_connected_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and the minimum ID in its connected component, by comparing all pairs."""
    nodes = range(len(ids))
    neighbors = [
        [other for other in nodes if other != node and has_edge(node, other)]
        for node in nodes
    ]
    results = []
    for node in nodes:
        visited = {node}
        while (
            frontier := {other for member in visited for other in neighbors[member]}
            - visited
        ):
            visited |= frontier
        results.append(
            (
                len(neighbors[node]),
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
        )
    return results


def assert_no_python_udfs(result: DataFrame) -> None:
    """Assert that the executed plan has no Python, pandas or Arrow operators."""
    assert not re.search("Python|Pandas|Arrow", executed_plan(result))


def assert_matches_statement(
    result: DataFrame, query_name: str, table: str, data_dir: str
) -> None:
    """Assert that the result's columns, types and rows match the query's SQL run in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
        actual = result.toArrow()
        expected = connection.sql(get_statement(query_name)).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
