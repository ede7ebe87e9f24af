"""Tests for similar-product lists, which can be far larger than all other tables, so jobs avoid moving them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shelfwise.sources.tables import HISTORIES, PRODUCT_FACTORS, PRODUCT_RECS, RATINGS
from tests.support import make_df


def test_lists_are_stored_with_zstd_compression(spark, store):
    store.replace(
        PRODUCT_RECS, make_df(spark, PRODUCT_RECS, [(1, [(2, 0.7)])]).coalesce(1)
    )
    (parquet_file,) = Path(store.location).rglob("*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(1).compression == "ZSTD"
