"""Test source mixing against a reference that redistributes excess from capped sources, and check sampling rates."""

from collections import Counter

import pytest

from shelfwise.llm import mixing
from shelfwise.llm.__main__ import main
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_no_python_udfs,
    make_documents,
    make_edge_case_rows,
    random_text,
    words,
)
from tests.support import make_df, collect_sorted_rows

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining_budget, uncapped = sum(sizes.values()) - sum(capped.values()), [
            name for name in names if name not in capped
        ]
        allocations = {
            name: remaining_budget
            * weights[name]
            / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if allocations[name] > 3 * sizes[name]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def assert_valid_mix(rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    unit_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        unit_sizes[row.source, row.doc_id, row.size] += row.size
    targets = reference_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert row.copies - int(row.target / max(row.source_size, 1)) in (0, 1)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for key, size in unit_sizes.items() if key[0] == source) / 2
            + 1e-6
        )


def test_mix_meets_targets_with_edge_cases_and_source_skew(spark, as_if_large):
    rows = [
        (*row, None, [None, "é", "Z", "😀", "～", ""][i % 6])
        for i, row in enumerate(make_edge_case_rows("a b c"))
    ]
    rows += [(100 + i, random_text(20 + i % 50, i), None, "hot") for i in range(300)]
    rows += [(98, random_text(100_000, 0), None, "long"), (99, None, None, "wordless")]
    sized_df = mixing.with_size_and_quality(make_documents(spark, rows, clashing=True))
    mixed_df = mixing.mix_sources(sized_df, mixing.round_robin_weights([5, 2, 1]))
    result = mixed_df.collect()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    assert {
        row[name]
        for row in result
        for name in set(CONFLICTING_COLUMNS) - {"size", "copies"}
    } == {"theirs"}
    assert_valid_mix(result)
    assert mixing.explode_copies(mixed_df).count() == sum(row.copies for row in result)
    assert_no_python_udfs(mixed_df)


def test_sampling_is_proportional_to_quality_and_independent_of_partitioning(spark):
    qualities = [1.0, 0.25, None, float("nan"), -1.0]
    docs = make_df(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        [(doc_id, "web", 10, qualities[doc_id % 5]) for doc_id in range(25_000)]
        + [(1, "spam", 10, 1.0)],
    )
    weights = mixing.weights_by_name({"web": 1})
    mixed_df, repartitioned_mix_df = (
        mixing.mix_sources(df, weights, 0.02).filter("copies > 0")
        for df in (docs, docs.repartition(7))
    )
    counts_by_quality = Counter(
        row.quality for row in mixed_df.filter("source = 'web'").collect()
    )
    assert counts_by_quality.total() == mixed_df.count() == 500 and set(
        counts_by_quality
    ) == {1.0, 0.25}
    assert 3 < counts_by_quality[1.0] / counts_by_quality[0.25] < 5
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(repartitioned_mix_df)


@pytest.mark.parametrize("rows", [[], [(1, "a", None, 1.0), (2, None, -5, 1.0)]])
def test_samples_nothing_for_empty_input_or_invalid_sizes(spark, rows):
    mixed_df = mixing.mix_sources(
        make_df(spark, SIZED_DOCUMENT_SCHEMA, rows),
        mixing.round_robin_weights([5, 2, 1]),
    )
    assert collect_sorted_rows(mixed_df.select("source_size", "target", "taken")) == [
        (0, 0.0, 0)
    ] * len(rows)


def test_cli_writes_valid_mix_for_all_documents(spark, sample, tmp_path):
    main(["source_mix", "--data", sample, "--output", f"{tmp_path}/mix"])
    rows = spark.read.parquet(f"{tmp_path}/mix").collect()
    assert len(rows) == spark.read.parquet(f"{sample}/documents.parquet").count()
    assert_valid_mix(rows)
