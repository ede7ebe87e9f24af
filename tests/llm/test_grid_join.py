"""Test the grid order similarity join against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import queries
from shelfwise.llm.grid_join import (
    find_near_duplicate_vectors,
    find_candidate_intervals,
)
from tests.llm.corpus import assert_matches_statement, reference_connected_components
from tests.support import make_arrow_table, make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors():
    """Generate near-threshold clusters, a transitive chain, duplicates (a third of the rows) and unmatched vectors."""
    rng = np.random.default_rng(1)
    clustered = np.repeat(rng.normal(size=(12, 20)), 20, axis=0) + rng.normal(
        scale=0.16, size=(240, 20)
    )
    rows = [(vector.tolist(), i % 2) for i, vector in enumerate(clustered)] + [
        (clustered[0].tolist(), 0)
    ] * 150
    rows += [([np.cos(angle), np.sin(angle)], 0) for angle in np.arange(0, 5, 0.15)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows += (
        [(vector, 0) for vector in invalid_vectors * 2]
        + [([1.0, 0.0], None)] * 2
        + [([1.0, 0.0], 1)]
    )
    return [(1_000 - 3 * i, *row) for i, row in enumerate(rows)]


@pytest.mark.parametrize("max_block_rows", [2_048, 7])
def test_degrees_and_components_match_brute_force(spark, max_block_rows):
    rows = make_clustered_vectors()
    rows += [
        rows[5],
        (None, *rows[7][1:]),
        (-5_000, [1e200, 1e199], 0),
        (rows[9][0], [-1e-200, 0.0], 0),
    ]

    def normalize(vector):
        vector = np.array(vector or [0], float)
        is_valid = np.isfinite(vector).all() and vector.any()
        return vector / np.hypot.reduce(vector) if is_valid else None

    unit_vectors = [
        None if label is None else normalize(vector) for _, vector, label in rows
    ]

    def has_edge(i, j):
        if (
            unit_vectors[i] is None
            or unit_vectors[j] is None
            or rows[i][2] != rows[j][2]
        ):
            return False
        return (
            len(unit_vectors[i]) == len(unit_vectors[j])
            and unit_vectors[i] @ unit_vectors[j] >= 0.98
        )

    ids = [row[0] for row in rows]
    components = reference_connected_components(ids, has_edge)
    expected = [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in zip(ids, components)
    ]
    embeddings = make_df(spark, VECTOR_SCHEMA, rows).withColumns(
        {name: F.lit("theirs") for name in ("point", "width", "kept")}
    )
    assert Counter(
        collect_sorted_rows(
            find_near_duplicate_vectors(embeddings, 0.98, max_block_rows)
        )
    ) == Counter(expected)


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.000000001], 0)]
    components = find_near_duplicate_vectors(
        make_df(spark, VECTOR_SCHEMA, rows), threshold=0.8
    )
    assert collect_sorted_rows(components) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_near_threshold_cosines_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = []
    for label in range(200):
        (base, orthogonal), degree = (
            np.linalg.qr(rng.normal(size=(300, 2)))[0].T,
            label % 2,
        )
        cosine = 0.98 + (1e-11 if degree else -1e-11)
        rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * label, base.tolist(), label),
            (2 * label + 1, rotated.tolist(), label),
        ]
        expected += [
            (2 * label, degree, 2 * label, True),
            (2 * label + 1, degree, 2 * label + 1 - degree, not degree),
        ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, rows))
        )
        == expected
    )


def test_prunes_distant_intervals_and_visits_near_pairs_once():
    points = np.random.default_rng(2).uniform(-1, 1, size=(2_000, 3))
    points = points[np.lexsort(np.floor(points / 0.2).T[::-1])]
    visit_counts = np.zeros((2_000, 2_000), int)
    for left, right in find_candidate_intervals(
        points, range(2_000), range(2_000), 0.2, leaf_rows=8
    ):
        visit_counts[left.start : left.stop, right.start : right.stop] += 1
    is_near = np.triu(np.linalg.norm(points[:, None] - points, axis=2) <= 0.2)
    assert (visit_counts[is_near] == 1).all() and visit_counts.mean() < 0.06


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, [])).collect() == []
    )


def test_query_matches_reference_sql(spark, tmp_path):
    pq.write_table(
        make_arrow_table(
            VECTOR_SCHEMA.replace("double", "float"), make_clustered_vectors()
        ),
        tmp_path / "embeddings.parquet",
    )
    result = queries.embedding_near_duplicates(spark, str(tmp_path))
    assert_matches_statement(
        result, "embedding_near_duplicates", "embeddings", str(tmp_path)
    )
