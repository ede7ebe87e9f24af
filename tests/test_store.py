from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfwise.operators.skew import KeySet
from shelfwise.sources import store as store_module
from shelfwise.sources.locations import Location
from shelfwise.sources.store import ConcurrentRewriteError, MissingTableError, Store
from shelfwise.sources.tables import RATINGS, Table
from tests.support import make_df, collect_sorted_rows, spark_settings

LOG = Table("log", dict(id="bigint", note="string"))
LATEST = Table("latest", LOG.columns, key=("id",))
VERSIONED = Table(
    "versioned", dict(id="bigint", version="bigint"), key=("id",), version=("version",)
)


def test_missing_table_raises_except_with_read_or_empty(store):
    with pytest.raises(MissingTableError, match="no table log"):
        store.read(LOG)
    assert store.read_or_empty(LOG).dtypes == [("id", "bigint"), ("note", "string")]
    assert collect_sorted_rows(store.read_or_empty(LOG)) == []


def test_reads_have_snapshot_isolation(spark, store):
    store.replace(LOG, make_df(spark, LOG, [(1, "old")]))
    snapshot_df = store.read(LOG)
    store.replace(LOG, snapshot_df.withColumn("note", F.lit("new")))
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]
    assert collect_sorted_rows(store.read(LOG)) == [(1, "new")]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, store):
    store.replace(LOG, make_df(spark, LOG, [(1, "kept")]))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "id", "if(id = 3, raise_error('disk on fire'), 'lost') AS note"
    )
    for write in (store.replace, store.append):
        with pytest.raises(PySparkException, match="disk on fire"):
            write(LOG, failing_df, "monday")
    assert collect_sorted_rows(store.read(LOG)) == [(1, "kept")]
    store.append(LOG, make_df(spark, LOG, [(2, "again")]), "monday")
    assert collect_sorted_rows(store.read(LOG)) == [(1, "kept"), (2, "again")]


def test_replace_all_is_atomic(spark, store):
    old_df = make_df(spark, LOG, [(1, "old")])
    new_df = make_df(spark, LOG, [(1, "new")])
    store.replace_all((LOG, old_df), (LATEST, old_df))
    with pytest.raises(PySparkException, match="disk on fire"):
        store.replace_all(
            (LOG, new_df),
            (
                LATEST,
                spark.range(1).selectExpr("id", "raise_error('disk on fire') AS note"),
            ),
        )
    assert (
        collect_sorted_rows(store.read(LOG))
        == collect_sorted_rows(store.read(LATEST))
        == [(1, "old")]
    )
    store.replace_all((LOG, new_df), (LATEST, new_df))
    assert (
        collect_sorted_rows(store.read(LOG))
        == collect_sorted_rows(store.read(LATEST))
        == [(1, "new")]
    )


def test_labelled_append_is_idempotent_after_compaction(spark, store):
    store.append(LOG, make_df(spark, LOG, [(1, "first")]), "monday")
    store.compact(LOG)
    retry_df = Store(spark, store.location).append(
        LOG, make_df(spark, LOG, [(1, "second")]), "monday"
    )
    assert (
        collect_sorted_rows(retry_df)
        == collect_sorted_rows(store.read(LOG))
        == [(1, "first")]
    )


def test_invalid_write_mode_or_label_is_rejected(spark, store):
    df = make_df(spark, LOG, [(1, "a")])
    with pytest.raises(ValueError, match="upsert into it"):
        store.append(LATEST, df)
    with pytest.raises(ValueError, match="append to it"):
        store.upsert(LOG, df)
    with pytest.raises(ValueError, match="label"):
        store.append(LOG, df, "../elsewhere")


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, store):
    store.upsert(VERSIONED, make_df(spark, VERSIONED, [(1, 5), (2, None)]))
    store.upsert(VERSIONED, make_df(spark, VERSIONED, [(1, 4), (2, -1), (3, 0)]))
    assert collect_sorted_rows(store.read(VERSIONED)) == [(1, 5), (2, -1), (3, 0)]


def test_merging_parts_preserves_rows_and_limits_folders_read(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    rows = [(9, "base"), *((step % 3, f"step {step}") for step in range(7))]
    for table, write in ((LOG, store.append), (LATEST, store.upsert)):
        store.replace(table, make_df(spark, table, rows[:1]))
        for row in rows[1:]:
            write(table, make_df(spark, table, [row]))
        folders = sorted(
            {Path(file).parent.parent.name for file in store.read(table).inputFiles()}
        )
        assert [name.split("-")[1] for name in folders] == [
            "full",
            "merged",
            "merged",
            "part",
        ]
    assert collect_sorted_rows(store.read(LOG)) == sorted(rows)
    assert collect_sorted_rows(store.read(LATEST)) == sorted(dict(rows).items())


def test_seed_data_is_initial_version_and_is_not_modified(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    make_df(spark, VERSIONED, [(1, 1), (1, 2), (2, 1)]).write.parquet(seed_path)
    store = Store(
        spark, str(tmp_path / "a store, with a comma"), {VERSIONED.name: seed_path}
    )
    store.upsert(VERSIONED, make_df(spark, VERSIONED, [(2, 3)]))
    assert collect_sorted_rows(store.read(VERSIONED)) == [(1, 2), (2, 3)]
    store.replace(VERSIONED, make_df(spark, VERSIONED, [(4, 0)]))
    assert collect_sorted_rows(store.read(VERSIONED)) == [(4, 0)]
    assert spark.read.parquet(seed_path).count() == 3


def test_superseded_folders_exclude_batch_that_may_be_replayed(spark, store):
    for label in ("monday", "stream.0", "stream.1"):
        store.append(LOG, make_df(spark, LOG, [(1, label)]), label)
    assert store.superseded(LOG) == []
    store.compact(LOG)
    superseded_df = spark.read.parquet(
        *(f"{folder}/rows" for folder in store.superseded(LOG))
    )
    assert collect_sorted_rows(superseded_df) == [(1, "monday"), (1, "stream.0")]


def inject_concurrent_job(monkeypatch, concurrent_job):
    """Patch the next write to run another job after writing its data but before committing."""
    original_write = Store._write

    def write_then_run_job(*args):
        monkeypatch.setattr(Store, "_write", original_write)
        folder = original_write(*args)
        concurrent_job()
        return folder

    monkeypatch.setattr(Store, "_write", write_then_run_job)


def test_compaction_preserves_concurrent_writes(spark, store, monkeypatch):
    store.upsert(LATEST, make_df(spark, LATEST, [(1, "old"), (2, "old")]))
    inject_concurrent_job(
        monkeypatch,
        lambda: store.upsert(LATEST, make_df(spark, LATEST, [(1, "during")])),
    )
    store.compact(LATEST)
    inject_concurrent_job(monkeypatch, lambda: store.compact(LATEST))
    store.upsert(LATEST, make_df(spark, LATEST, [(3, "around")]))
    assert collect_sorted_rows(store.read(LATEST)) == [
        (1, "during"),
        (2, "old"),
        (3, "around"),
    ]


def test_compaction_fails_on_concurrent_replace(spark, store, monkeypatch):
    store.append(LOG, make_df(spark, LOG, [(1, "old")]))
    inject_concurrent_job(
        monkeypatch, lambda: store.replace(LOG, make_df(spark, LOG, [(1, "new")]))
    )
    with pytest.raises(ConcurrentRewriteError):
        store.compact(LOG)
    assert collect_sorted_rows(store.read(LOG)) == [(1, "new")]


def test_file_listing_on_write_stays_bounded_after_many_commits(
    spark, store, monkeypatch
):
    store.append(LOG, make_df(spark, LOG, [(1, "first")]), "stream.0")
    manifest = store._version_file(1).read_text()
    for version in range(2, 40_001):
        path = Path(store._version_file(version).path)
        path.parent.mkdir(exist_ok=True)
        path.write_text(manifest if version == 40_000 else "")
        Path(store.location, LOG.name, f"{version:010d}-part").touch()

    listed_names, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda folder: listed_names.extend(original_names(folder))
        or original_names(folder),
    )
    store.append(LOG, make_df(spark, LOG, [(2, "last")]), "stream.1")
    assert len(listed_names) < 1_000
    assert collect_sorted_rows(store.read(LOG)) == [(1, "first"), (2, "last")]


@pytest.mark.parametrize(
    ("column", "key_count"), [("user_id", 30), ("product_id", 30), ("user_id", 1_200)]
)
def test_rating_lookup_scans_bounded_rows_per_key(spark, store, column, key_count):
    id_count = 100 * key_count
    columns = [
        f"id % {id_count} user_id",
        f"id % {id_count - 1} product_id",
        "4 score",
        "id rated_at",
    ]
    ratings = spark.range(10 * id_count).selectExpr(*columns)
    with spark_settings(spark, {"parquet.page.row.count.limit": "100"}):
        store.replace(RATINGS, ratings)
    matched_df = store.read(
        RATINGS, KeySet(spark.range(0, id_count, 100).toDF(column), column)
    )
    assert sorted(matched_df.collect()) == sorted(
        ratings.filter(f"{column} % 100 = 0").collect()
    )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 200 * key_count
