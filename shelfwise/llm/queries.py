"""Corpus operators with their production settings. Each query takes a SparkSession and a directory of Parquet tables.

Models are trained on most documents and score all of them. ``held_out`` flags the documents excluded from training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import mixing, quality
from shelfwise.llm.grid_join import find_near_duplicate_vectors
from shelfwise.llm.jaccard_join import cluster_near_duplicates
from shelfwise.llm.language_id import identify_languages, train_language_tagger
from shelfwise.llm.language_model import fit_lattice_model, score_documents
from shelfwise.llm.lattice import Vocabulary
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.pseudonyms import pseudonymize
from shelfwise.llm.settings import SOURCE_WEIGHTS, get_pseudonym_key, read_table
from shelfwise.llm.tokenizing import WordwiseTokenizer
from shelfwise.llm.toxicity import score_toxicity, train_toxicity_classifier
from shelfwise.runtime import materialize


def lattice_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability over all subword segmentations, along with a word-count baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(fold=2, folds=7)
    scores = score_documents(
        docs, fit_lattice_model(docs.filter(~held_out), Vocabulary.load())
    )
    return _with_held_out_flag(scores, held_out)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source-reweighted mix of the same size as the corpus."""
    docs = mixing.with_size_and_quality(read_table(spark, data_dir, "documents"))
    doc_stats = materialize(docs.select("doc_id", "source", "size", "quality"))
    mixed = mixing.mix_sources(doc_stats, mixing.round_robin_weights(SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "source",
        "quality",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and are connected by a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(fold=2, folds=4)
    classifier = train_toxicity_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_held_out_flag(
        score_toxicity(docs, classifier, threshold=0.3), held_out
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with pseudonyms, and report the count and types of the replaced values."""
    docs = pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    summary_exprs = [
        "bigint(size(replaced)) AS n_replaced",
        "array_join(replaced, ',') AS kinds",
    ]
    return docs.selectExpr("doc_id", "text", *summary_exprs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check it against the base rules and certified language cutoffs."""
    metrics = quality.with_quality_metrics(
        read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    )
    metrics = materialize(metrics.drop("text"))
    results = quality.apply_cutoffs(
        metrics,
        quality.calibrate_cutoffs(metrics, read_table(spark, data_dir, "labels")),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reason_cols = [F.array_join("failed_rules", ",").alias("failed_rules"), "guarantee"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", *reason_cols)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, that language's share of words, and the number of language switches."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(fold=0, folds=5)
    tagged = identify_languages(docs, train_language_tagger(docs.filter(~held_out)))
    switch_count_expr = "bigint(greatest(size(spans) - 1, 0)) AS n_switches"
    return _with_held_out_flag(
        tagged.selectExpr("doc_id", "lang_pred", "score", switch_count_expr), held_out
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), WordwiseTokenizer.load()
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 between their sets of 3-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def _is_held_out(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])
