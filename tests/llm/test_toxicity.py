"""Test the toxicity classifier on held-out texts, and its stratified training sample. The insults are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

from shelfwise.llm import queries
from shelfwise.llm.features import character_ngrams
from shelfwise.llm.sampling import ROW_BYTES, stratified_sample
from shelfwise.llm.toxicity import score_toxicity, train_toxicity_classifier
from tests.llm.corpus import make_documents, make_edge_case_rows, random_text
from tests.support import make_df, collect_sorted_rows, sample_dir

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zwyxhead", "quachjerv", "vexwhoch"]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (
            doc_id,
            f"{random_text(40, doc_id)} {f'{INSULTS[doc_id % 3]} ' * 2 * (doc_id % 5 == 0)}",
        )
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
        (9_999, 1),
    ]
    return train_toxicity_classifier(
        make_documents(spark, rows, clashing=True), make_df(spark, LABEL_SCHEMA, labels)
    )


def test_flags_unseen_misspellings_without_false_positives(spark, classifier):
    insults = [
        "ZWYXHEAD!",
        "zwyxheaad",
        "kuachjerv",
        "vexwh0ch",
        "vexwhochs",
        *[""] * 50,
    ]
    rows = [
        (doc_id, f"{insult} {random_text(40, 1_000 + doc_id)} {insult} {insult}")
        for doc_id, insult in enumerate(insults)
    ]
    scores = collect_sorted_rows(
        score_toxicity(make_documents(spark, rows), classifier)
    )
    assert [predicted for _, _, predicted in scores] == [
        int(bool(insult)) for insult in insults
    ]


def test_scores_edge_cases_and_long_texts_without_truncation(spark, classifier):
    rows = make_edge_case_rows(
        "x" * 300_000, f"{random_text(100_000, 1)} {'zwyxhead ' * 8_000}"
    )
    result = score_toxicity(
        make_documents(spark, rows, clashing=True), classifier
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 11) for row in result
    )
    assert len({row.score for row in result if row.doc_id in (0, 1, 2)}) == 1
    assert score_toxicity(make_documents(spark, []), classifier).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 0), (2, 0)], 0, 0.1), ([(2, 1)], 0.9, 1)],
)
def test_scores_are_defined_for_empty_or_single_class_labels(spark, labels, low, high):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    result = score_toxicity(
        docs,
        train_toxicity_classifier(docs, make_df(spark, LABEL_SCHEMA, labels)),
        threshold=0.5,
    )
    assert all(
        low <= row.score <= high and row.predicted == (low >= 0.5)
        for row in result.collect()
    )


def test_ngrams_are_character_level_and_mark_word_boundaries():
    bags = character_ngrams(
        pa.array(["茶éa", "", "b茶éa"]), 30, sizes=[3], affix_sizes=[4]
    )
    short, empty, long = (
        bags.features[bags.offsets[i] : bags.offsets[i + 1]].tolist() for i in range(3)
    )
    assert (
        len(set(short)),
        len(empty),
        len(set(long)),
        len(set(short) & set(long)),
    ) == (5, 0, 6, 3)


def test_sample_respects_byte_budget_and_is_independent_of_partitioning(spark):
    docs = make_documents(
        spark,
        [(doc_id, random_text(30, doc_id)) for doc_id in range(1_000)]
        + [(1_000, "x" * 20_000)],
    )
    labels = spark.range(1_001).selectExpr(
        "id AS doc_id", "if(id > 990, 'rare', 'usual') AS label"
    )
    sample = stratified_sample(docs, labels, 10_000, seed=1)
    assert sample == stratified_sample(docs.repartition(5), labels, 10_000, seed=1)
    majority_rows = [row for row in sample.to_pylist() if row["label"] == "usual"]
    assert 7_000 < sum(len(row["text"]) + ROW_BYTES for row in majority_rows) <= 10_000
    assert (
        sum(row["weight"] for row in majority_rows),
        len(sample) - len(majority_rows),
    ) == (pytest.approx(991), 9)


def test_sample_keeps_shortest_text_when_all_in_stratum_exceed_budget(spark):
    docs = make_documents(spark, [(1, "a" * 3_000), (2, "b" * 2_000), (3, "c" * 4_000)])
    sample = stratified_sample(
        docs, docs.selectExpr("doc_id", "'long' AS label"), 1_000, seed=1
    )
    assert sample.to_pylist() == [{"text": "b" * 2_000, "label": "long", "weight": 3.0}]


def test_query_detects_toxic_documents_in_held_out_split(spark):
    labels = spark.read.parquet(f"{sample_dir('sf0.1')}/labels.parquet")
    held_out = (
        queries.toxicity_scores(spark, sample_dir("sf0.1"))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(
        collect_sorted_rows(held_out.select("toxic", "predicted"))
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )
