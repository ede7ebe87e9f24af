"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.sources.tables import TABLES, Table

# Disable broadcast joins and AQE partition coalescing so that small tables are planned like large ones.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_dir(scale: str) -> str:
    """Return the directory of sample extracts for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(schema: str | Table, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema. Requires an active SparkSession."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema.schema if isinstance(schema, Table) else schema)
    )
    return pa.table(
        [[row[index] for row in rows] for index in range(len(arrow_schema))],
        schema=arrow_schema,
    )


def make_df(spark: SparkSession, schema: str | Table, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows and a schema."""
    return spark.createDataFrame(make_arrow_table(schema, list(rows)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float and then float columns, nulls last. Nested columns are not sort keys."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    flat_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            flat_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    return list(
        zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in order, comparing floats within the tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    for index, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        )
        assert rows_match, f"row {index}: {actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def write_extracts(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table's rows as a Parquet extract and return the output directory."""
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), TABLES[name].path_in(str(output_dir))
        )
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against a directory of extracts."""
    with duckdb.connect() as connection:
        for table in TABLES.values():
            if Path(table.path_in(data_dir)).exists():
                connection.execute(
                    f"CREATE TABLE {table.name} AS FROM '{table.path_in(data_dir)}'"
                )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
