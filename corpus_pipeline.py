"""Turn raw documents into packed training sequences: filter, deduplicate, pseudonymize, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns a DataFrame of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import mixing
from shelfwise.llm.jaccard_join import drop_near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.pseudonyms import pseudonymize
from shelfwise.llm.quality import apply_quality_rules
from shelfwise.llm.settings import SOURCE_WEIGHTS, get_pseudonym_key, read_table
from shelfwise.llm.tokenizing import WordwiseTokenizer
from shelfwise.runtime import stage

# Columns of the document schema. The stages drop any other input columns.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds certified on ``labels``, or have null or empty text."""
    labels = read_table(spark, sf_dir, "labels")
    return (
        apply_quality_rules(docs.select(DOCUMENT_COLUMNS), labels)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by 5-word shingle Jaccard similarity >= 0.8, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving every row and its text length."""
    return pseudonymize(docs.select(DOCUMENT_COLUMNS), get_pseudonym_key(spark)).select(
        DOCUMENT_COLUMNS
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights. Each document appears zero to three times, with its original id."""
    scored_docs = mixing.with_size_and_quality(docs.select(DOCUMENT_COLUMNS))
    return mixing.explode_copies(
        mixing.mix_sources(scored_docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    ).select(DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences; return each piece with its ids and position."""
    return pack_documents(docs, WordwiseTokenizer.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to the shared directory and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
