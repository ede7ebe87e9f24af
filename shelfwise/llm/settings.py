"""Table access and settings shared by the corpus queries and the corpus pipeline."""

import logging

from pyspark.sql import DataFrame, SparkSession

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# When listing the configuration, Spark redacts values whose key contains 'secret'.
PSEUDONYM_KEY_SETTING = "spark.shelfwise.pseudonym.secret"
_TRIAL_KEY = "a public key, for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read documents, labels or embeddings from a directory of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If unset, log a warning and fall back to a publicly known key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s isn't set, so anyone can undo the pseudonyms.", PSEUDONYM_KEY_SETTING
        )
    return key or _TRIAL_KEY
