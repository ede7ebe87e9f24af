"""Spark session setup and helpers for storing intermediate results in the shared checkpoint directory."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# IN lists up to this size are pushed down to Parquet key by key, so scans of sorted files read only matching pages.
MAX_IN_FILTER_KEYS = 500
IN_FILTER_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_FILTER_KEYS)
}

# Dictionary filtering decodes a column's whole dictionary once per key. Page min/max stats suffice for sorted files.
NO_DICTIONARY_FILTER = {"parquet.filter.dictionary.enabled": "false"}

# Size the codegen cache to hold all classes generated for a micro-batch or training step. The default is 100.
CODE_CACHE_SETTING = "spark.sql.codegen.cache.maxEntries"
CODE_CACHE_CLASSES = 2_000

# With a per-session class loader, tasks make a remote call for every name the compiler resolves.
NO_ARTIFACT_ISOLATION = {"spark.sql.artifact.isolation.enabled": "false"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **IN_FILTER_PUSHDOWN_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and training plan the same queries repeatedly. These settings reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **NO_ARTIFACT_ISOLATION,
    CODE_CACHE_SETTING: str(CODE_CACHE_CLASSES),
}

# Each stage waits for its slowest task. Running a few jobs concurrently uses the cores that would sit idle.
CONCURRENT_JOBS = 4


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a session with this one's config plus ``settings``, which affect only the new session's DataFrames."""
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | settings
    ).items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(name) or not name.startswith("spark."):
            new_session.conf.set(name, value)
    return new_session


def keeps_compiled_code(spark: SparkSession) -> bool:
    """Return whether the codegen cache is large enough for repeated queries. Its size is fixed at startup."""
    return int(spark.conf.get(CODE_CACHE_SETTING)) >= CODE_CACHE_CLASSES


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors.

    The directory is located under ``spark.checkpoint.dir``. Only local sessions may omit that setting,
    in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def settle(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but also remove the shuffle files, which otherwise remain until garbage collection."""
    aliased_df = rows.alias("settled")
    checkpointed_df = materialize(aliased_df)
    aliased_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


class Workspace:
    """Manages temporary checkpoints of intermediate results. Only deletes checkpoints that it created."""

    def __init__(self):
        self._stored: list[DataFrame] = []

    def keep(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` with ``settle``. The result is readable until the next ``close``."""
        self._stored.append(checkpointed_df := settle(rows))
        return checkpointed_df

    def close(self) -> None:
        """Delete all checkpoints this workspace has created so far."""
        while self._stored:
            rdd = self._stored[-1]._jdf.logicalPlan().rdd()
            sc = self._stored.pop().sparkSession.sparkContext
            checkpoint_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(
                rdd.getCheckpointFile().get()
            )
            checkpoint_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                checkpoint_path, True
            )


def stage(
    rows: DataFrame, prefix: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet to allow column pruning and page skipping."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.options(**options or {}).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object with its class definitions. A plain broadcast would need this package on the executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, i.e. the number of tasks needed to keep the cluster busy."""
    return spark.sparkContext.defaultParallelism


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func``, which runs Spark jobs, to independent items in a thread pool; return results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
