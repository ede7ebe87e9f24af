"""Test the corpus pipeline stages on sample, edge-case and empty tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from shelfwise.runtime import stage
from tests.llm.corpus import make_documents, make_edge_case_rows, random_text, words
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def data_dir(spark, tmp_path):
    make_df(spark, "doc_id bigint, quality int", [(1, None), (None, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, sample):
    tables = [spark.read.parquet(f"{sample}/documents.parquet")]
    for name, apply in corpus_pipeline.STAGES:
        tables.append(stage(apply(spark, tables[-1], sample), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[1:-1])
    raw, filtered, deduplicated, pseudonymized = (
        dict(table.select("doc_id", "text").collect()) for table in tables[:4]
    )

    assert 0.7 * len(raw) < len(filtered) < len(raw) and filtered.items() <= raw.items()
    assert min(len(words(text)) for text in filtered.values()) >= 50
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        < len(set(filtered.values()))
        and deduplicated.items() <= filtered.items()
    )
    assert pseudonymized.keys() == deduplicated.keys()
    assert all(
        pseudonymized[doc_id] != text
        for doc_id, text in deduplicated.items()
        if "@" in text
    )
    assert all(
        pseudonymized[doc_id] == text
        for doc_id, text in deduplicated.items()
        if not re.search("[0-9@]", text)
    )

    mixed_counts = Counter(collect_sorted_rows(tables[4].select("doc_id", "text")))
    assert mixed_counts.keys() < pseudonymized.items() and set(
        mixed_counts.values()
    ) >= {1, 2}
    mixed_word_count = sum(len(words(text)) for _, text in mixed_counts.elements())
    assert mixed_word_count == pytest.approx(
        sum(len(words(text)) for text in pseudonymized.values()), rel=0.02
    )
    packed_counts = Counter(
        row.doc_id for row in tables[5].filter("start = 0").collect()
    )
    assert packed_counts == {
        doc_id: copies for (doc_id, _), copies in mixed_counts.items()
    }


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_in_isolation(spark, data_dir, name, apply):
    rows = make_edge_case_rows(random_text(40_000, 1))
    result = apply(spark, make_documents(spark, rows, clashing=True), data_dir)
    output_docs = result.filter("start = 0") if name == "packing" else result
    assert output_docs.count() == {
        "quality_rules": 2,
        "jaccard_join": len(rows) - 2,
    }.get(name, len(rows))
    assert name == "packing" or result.columns == corpus_pipeline.DOCUMENT_COLUMNS


def test_empty_input_returns_no_rows(spark, data_dir):
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
