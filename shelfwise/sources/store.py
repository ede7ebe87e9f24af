"""A versioned store for tables shared between jobs, backed by plain Parquet on any Hadoop file system.

Every write goes to a new directory and becomes visible once a new store version references it::

    <location>/ratings/0000000001-full-<random>/{rows, by_product_id}
    <location>/ratings/0000000002-part-<random>/rows
    <location>/_versions/00000000/0000000002

Each version is a small JSON manifest listing the directories of all tables, so commit cost does not grow with
history and several tables can change atomically. A table consists of a base (its ``full`` copy or its seed) plus
the parts written since. Nothing is overwritten or deleted: an interrupted write leaves the tables unchanged, and
readers get snapshot isolation. If two writers race for a version number, the later one retries with the next.
"""

import json
import re
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.skew import KeySet, repartition_by_range
from shelfwise.runtime import run_concurrently
from shelfwise.sources.locations import Location
from shelfwise.sources.tables import TABLES, Table

# Merge parts once this many unmerged ones accumulate, to limit the number of directories a read opens.
MAX_PARTS = 16

VERSIONS_PER_FOLDER = 256

# Marker file for a directory that is no longer part of its table.
_RETIRED = "_RETIRED"

_LABEL = re.compile(r"[A-Za-z0-9_.-]+")

# A rename can overwrite its target on a local file system, so serialize commits across threads in this process.
_VERSION_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """Raised when reading a table that has no seed and has never been written."""


class ConcurrentRewriteError(RuntimeError):
    """Raised when a concurrent replace, compaction or merge conflicts with a compaction, which is not committed."""


@dataclass
class _Contents:
    """A table's entry in a version manifest.

    Attributes:
        parts: The directories written after ``full``, oldest first, mapped to the number of writes each contains.
        labels: Maps each label series to its latest label and the directory written under that label.
    """

    full: str | None = None
    parts: dict[str, int] = field(default_factory=dict)
    labels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return list(filter(None, [self.full, *self.parts]))

    def take(self, dir_name: str, kind: str, label: str | None) -> None:
        if kind == "full":
            self.full, self.parts = dir_name, {}
        else:
            self.parts[dir_name] = 1
        if label:
            self.labels[_strip_label_suffix(label)] = [label, dir_name]

    def parts_since(self, snapshot: "_Contents") -> dict[str, int]:
        if self.full != snapshot.full or not self.parts.keys() >= snapshot.parts.keys():
            raise ConcurrentRewriteError("Another job rewrote the table meanwhile.")
        return {
            dir_name: write_count
            for dir_name, write_count in self.parts.items()
            if dir_name not in snapshot.parts
        }


class Store:
    """A collection of versioned tables under one root directory.

    ``seeds`` maps table names to external Parquet paths. A seed is the table's initial version:
    it is read in place and never modified.

    A write may include a ``label``, such as a delivery or micro-batch name, as an idempotency key.
    Each label is applied once per table, so rerunning an interrupted job does not duplicate data.
    For a numbered label series, such as ``stream.41``, only the latest label is tracked.
    """

    def __init__(
        self, spark: SparkSession, location: str, seeds: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.location = location
        self._root = Location(spark, location)
        self._seeds = dict(seeds or {})

    def in_session(self, spark: SparkSession) -> "Store":
        """Return the same store bound to another session, so reads use that session's settings."""
        return Store(spark, self.location, self._seeds)

    def exists(self, table: Table) -> bool:
        """Return whether the table has a seed or a committed write."""
        return table.name in self._seeds or bool(self._contents(table).folders)

    def read(self, table: Table, keys: KeySet | None = None) -> DataFrame:
        """Read the latest version of the table, optionally filtered to the given keys."""
        return self._read(table, self._contents(table), keys)

    def read_or_empty(self, table: Table, keys: KeySet | None = None) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table doesn't exist."""
        try:
            return self.read(table, keys)
        except MissingTableError:
            return table.empty(self.spark)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read several tables from one consistent snapshot."""
        _, manifest = self._latest()
        return [
            self._read(table, manifest.get(table.name, _Contents())) for table in tables
        ]

    def read_additions(self, table: Table) -> DataFrame:
        """Read all rows ever appended or upserted, including superseded ones, provided no directory was deleted."""
        schema = f"{table.name} struct<parts: map<string, int>>"
        manifests_df = self.spark.read.json((self._root / "_versions/*").path, schema)
        parts = (
            manifests_df.select(F.explode(f"{table.name}.parts"))
            .filter("value = 1")
            .distinct()
            .collect()
        )
        return self._scan(table, *(self._data_path(table, part.key) for part in parts))

    def register_views(self) -> None:
        """Register the current snapshot of each existing table as a temporary view of the same name."""
        existing_tables = list(filter(self.exists, TABLES.values()))
        for table, df in zip(existing_tables, self.read_all(*existing_tables)):
            df.createOrReplaceTempView(table.name)

    def replace(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored rows."""
        return self._write_once(table, rows, "full", label)

    def replace_all(self, *replacements: tuple[Table, DataFrame]) -> None:
        """Atomically replace several distinct tables."""
        self._commit_all(replacements, "full")

    def add_all(self, *additions: tuple[Table, DataFrame]) -> None:
        """Atomically write to several distinct tables, upserting into keyed tables and appending to the rest."""
        for table, _ in additions:
            self._merge_parts(table, self._contents(table))
        self._commit_all(additions, "part")

    def append(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append ``rows`` to a table without a key and return the rows written under this label."""
        if table.key:
            raise ValueError(f"{table.name} has a key: upsert into it.")
        return self._write_once(table, rows, "part", label)

    def upsert(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return the rows written under this label.

        Only the given rows are written; they supersede older rows at read time (merge-on-read).
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key: append to it.")
        return self._write_once(table, rows, "part", label)

    def compact(self, table: Table) -> DataFrame:
        """Compact the table, including its seed and parts, into one clustered copy. Keep concurrently added rows."""
        snapshot = self._contents(table)
        dir_name = self._write(table, self._read(table, snapshot), "full")

        def apply_compaction(current: _Contents) -> None:
            current.full, current.parts = dir_name, current.parts_since(snapshot)

        self._change({table.name: apply_compaction})
        return self.read(table)

    def superseded(self, table: Table) -> list[str]:
        """List obsolete table and manifest directories that can be deleted once older readers have finished."""
        table_dir = self._root / table.name
        versions_dir = self._root / "_versions"
        labelled_writes = self._contents(table).labels.values()
        retained_dirs = {
            dir_name
            for label, dir_name in labelled_writes
            if label != _strip_label_suffix(label)
        }
        retired = [
            name
            for name in table_dir.names()
            if name not in retained_dirs and (table_dir / name / _RETIRED).exists()
        ]
        return [(table_dir / name).path for name in retired] + [
            (versions_dir / name).path for name in versions_dir.names()[:-2]
        ]

    def _read(
        self, table: Table, contents: _Contents, keys: KeySet | None = None
    ) -> DataFrame:
        base_path = contents.full and self._data_path(
            table, contents.full, keys and keys.column
        )
        base_path = base_path or self._seeds.get(table.name)
        part_paths = [self._data_path(table, part) for part in contents.parts]
        if base_path is None and not part_paths:
            raise MissingTableError(
                f"The store at {self.location} has no table {table.name}."
            )
        filter_by_keys = keys.restrict if keys else lambda rows: rows
        # If the table has version columns, its seed may contain several rows per key.
        base_is_unique = base_path and (contents.full or not table.version)
        if not table.key or (base_is_unique and not part_paths):
            return filter_by_keys(
                self._scan(table, *filter(None, [base_path, *part_paths]))
            )

        scans = [self._scan_numbered(table, list(contents.parts))] if part_paths else []
        if base_path is not None:
            scans.append(self._scan(table, base_path).withColumn("_write", F.lit(0)))
        if keys or not base_is_unique:
            return _get_latest_rows(
                table, filter_by_keys(reduce(DataFrame.union, scans))
            )
        # Base rows whose keys appear in no part can skip the deduplication shuffle.
        (parts_df, base_df), join_keys = scans, list(table.key)
        affected_df = parts_df.unionByName(
            base_df.join(parts_df, join_keys, "left_semi")
        )
        return _get_latest_rows(table, affected_df).union(
            base_df.join(parts_df, join_keys, "left_anti").select(*table.columns)
        )

    def _write_once(
        self, table: Table, rows: DataFrame, kind: str, label: str | None
    ) -> DataFrame:
        if label is not None and not _LABEL.fullmatch(label):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        contents = self._contents(table)
        if existing_dir := dict(contents.labels.values()).get(label):
            data_dir = Location(self.spark, self._data_path(table, existing_dir))
            return (
                self._scan(table, data_dir.path)
                if data_dir.exists()
                else table.empty(self.spark)
            )
        if kind == "part":
            self._merge_parts(table, contents)
        return self._commit(table, rows, kind, label)

    def _merge_parts(self, table: Table, snapshot: _Contents) -> None:
        """Merge the trailing single-write parts once there are at least ``MAX_PARTS`` of them.

        Previously merged parts are included unless they hold more writes than the merge so far,
        so merged parts grow by doubling.
        """
        older_parts, parts_to_merge = dict(snapshot.parts), {}
        if list(older_parts.values())[-MAX_PARTS:] != [1] * MAX_PARTS:
            return
        while older_parts and next(reversed(older_parts.values())) <= max(
            sum(parts_to_merge.values()), 1
        ):
            parts_to_merge = dict([older_parts.popitem()]) | parts_to_merge
        numbered_df = self._scan_numbered(table, list(parts_to_merge))
        merged_df = (
            _get_latest_rows(table, numbered_df)
            if table.key
            else numbered_df.hint("rebalance")
        )
        dir_name = self._write(table, merged_df, "merged")

        def apply_merge(current: _Contents) -> None:
            current.parts = (
                older_parts
                | {dir_name: sum(parts_to_merge.values())}
                | current.parts_since(snapshot)
            )

        try:
            self._change({table.name: apply_merge})
        except ConcurrentRewriteError:
            (self._root / table.name / dir_name / _RETIRED).create("")

    def _commit(
        self, table: Table, rows: DataFrame, kind: str, label: str | None
    ) -> DataFrame:
        dir_name = self._write(table, rows, kind)
        self._change(
            {table.name: lambda contents: contents.take(dir_name, kind, label)}
        )
        return self._scan(table, self._data_path(table, dir_name))

    def _commit_all(self, writes: Sequence[tuple[Table, DataFrame]], kind: str) -> None:
        def stage_write(
            table: Table, rows: DataFrame
        ) -> tuple[str, Callable[[_Contents], None]]:
            dir_name = self._write(table, rows, kind)
            return table.name, lambda contents: contents.take(dir_name, kind, None)

        self._change(
            dict(run_concurrently(self.spark, lambda pair: stage_write(*pair), writes))
        )

    def _write(self, table: Table, rows: DataFrame, kind: str) -> str:
        """Write ``rows`` to a new, uncommitted directory and return its name."""
        dir_name = f"{self._latest_number() + 1:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        rows = (
            table.with_vectors()
            if table.keeps_vectors and "features" in rows.columns
            else table
        ).conform(rows)
        if table.clustered and kind != "part":
            rows = repartition_by_range(rows, table.sort_by)
        elif table.sort_by:
            rows = rows.sortWithinPartitions(*table.sort_by)
        rows.write.options(**table.options).parquet(self._data_path(table, dir_name))
        if table.also_by and kind == "full":
            secondary_df = repartition_by_range(
                self._scan(table, self._data_path(table, dir_name)), table.also_by
            )
            secondary_df.write.parquet(
                self._data_path(table, dir_name, table.also_by[0])
            )
        return dir_name

    def _change(self, changes: Mapping[str, Callable[[_Contents], None]]) -> None:
        """Apply per-table changes to the latest manifest and commit it as the next version, retrying on conflict."""
        with _VERSION_LOCK:
            while True:
                (version, manifest), retired = self._latest(), []
                for name, apply_change in changes.items():
                    old_dirs = manifest.setdefault(name, _Contents()).folders
                    apply_change(manifest[name])
                    retired += [
                        self._root / name / dir_name
                        for dir_name in set(old_dirs) - set(manifest[name].folders)
                    ]
                if self._version_file(version + 1).create(
                    json.dumps(manifest, default=asdict)
                ):
                    break
        for retired_dir in retired:
            (retired_dir / _RETIRED).create("")

    def _contents(self, table: Table) -> _Contents:
        return self._latest()[1].get(table.name, _Contents())

    def _latest(self) -> tuple[int, dict[str, _Contents]]:
        version = self._latest_number()
        manifest = (
            json.loads(self._version_file(version).read_text()) if version else {}
        )
        return version, {
            name: _Contents(**contents) for name, contents in manifest.items()
        }

    def _latest_number(self) -> int:
        versions_dir = self._root / "_versions"
        newest_first = (
            name
            for subdir in versions_dir.names()[::-1]
            for name in (versions_dir / subdir).names()[::-1]
        )
        return int(next(filter(str.isdigit, newest_first), 0))

    def _version_file(self, version: int) -> Location:
        return (
            self._root
            / f"_versions/{version // VERSIONS_PER_FOLDER:08d}/{version:010d}"
        )

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _scan_numbered(self, table: Table, dir_names: list[str]) -> DataFrame:
        """Read the directories, adding a ``_write`` column with each row's 1-based directory index in ``dir_names``."""
        dir_name_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1)"
        )
        df = self._scan(table, *(self._data_path(table, name) for name in dir_names))
        return df.withColumn(
            "_write", F.expr(f"find_in_set({dir_name_expr}, '{','.join(dir_names)}')")
        )

    def _data_path(
        self, table: Table, dir_name: str, lookup_column: str | None = None
    ) -> str:
        use_secondary_copy = table.also_by[:1] == (lookup_column,)
        return (
            self._root
            / table.name
            / dir_name
            / (f"by_{lookup_column}" if use_secondary_copy else "rows")
        ).path


def _strip_label_suffix(label: str) -> str:
    return re.sub(r"\.\d+$", "", label)


def _get_latest_rows(table: Table, numbered_df: DataFrame) -> DataFrame:
    """Deduplicate a keyed table, keeping the latest row per key by version columns, then by write order."""
    newest_first = [F.desc(name) for name in (*table.version, "_write")]
    return top_n_per_group(numbered_df, table.key, newest_first, 1).select(
        *table.columns
    )
