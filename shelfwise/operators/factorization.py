"""Alternating least squares (ALS) implemented with DataFrame joins and grouped solves.

Each step refits one side (users or products) while the vectors of the opposite side, its partners, stay fixed.
Training from scratch, warm starts, fold-in of new ids and implicit feedback are all built on that step.
It minimizes the same objective as MLlib's ALS, which is unsuitable here because it only supports
32-bit ids, has no warm start, and processes all ratings for an id in a single task.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import cached_property, reduce
from itertools import batched
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import filter_valid_ratings
from shelfwise.operators.least_squares import (
    SOLVED_SCHEMA,
    Packing,
    Ridge,
    stored_owners,
)
from shelfwise.operators.matrices import gram_matrix
from shelfwise.operators.model import FactorModel
from shelfwise.operators.skew import (
    broadcast_if_small,
    repartition_round_robin,
    lookup_join,
)
from shelfwise.operators.sweeps import (
    Block,
    materialize_blocks,
    materialize_item_blocks,
    map_block_pairs,
)
from shelfwise.runtime import Workspace, core_count, materialize, run_concurrently
from shelfwise.settings import PRODUCTION_MODEL, ModelSettings

USER, PRODUCT = "user_id", "product_id"
OPPOSITE_SIDE = {USER: PRODUCT, PRODUCT: USER}

# Per-block limits on the number of rating pairs and the bytes of partner vectors received.
MIN_BLOCK_PAIRS = 8_000
MAX_BLOCK_PAIRS = 2_000_000
MAX_BLOCK_VECTOR_BYTES = 256 * 2**20

# A step solves its blocks in rounds (waves), each shuffling about this many bytes of vectors per core. Every round
# rescans the materialized vectors, so the number of rounds is capped too.
WAVE_BYTES_PER_CORE = 2 * MAX_BLOCK_VECTOR_BYTES
MAX_SHUFFLE_ROUNDS = 32

# If a step would shuffle more vector bytes than this, each block scans all materialized partner vectors instead. This
# avoids writing copies, and pays off as long as a block uses at least one in ``MAX_READ_RATIO`` of the vectors it scans.
MAX_SHUFFLED_VECTOR_BYTES = 32 * 2**20
MAX_READ_RATIO = 16

# Normal equations are aggregated in two stages when an id has more shards than this.
SHARDS_PER_TASK = 16

IMPLICIT_MODEL = ModelSettings(iterations=4, reg=0.1)
IMPLICIT_CONFIDENCE = 4.0


def train(
    ratings: DataFrame, settings: ModelSettings = PRODUCTION_MODEL
) -> FactorModel:
    """Fit a model to the valid ratings, without deduplicating them. Both factor tables include ``rating_count``."""
    with closing(
        RatingBlocks(aggregate_rating_pairs(ratings), settings.rank)
    ) as blocks:
        return blocks.fit(settings)


def continue_training(
    ratings: DataFrame,
    product_factors: DataFrame,
    settings: ModelSettings = PRODUCTION_MODEL,
) -> FactorModel:
    """Warm-start a double-precision model from ``product_factors``, preserving their rank.

    Ratings of products missing from ``product_factors`` are ignored.
    """
    with closing(
        _build_blocks_for_factors(
            aggregate_rating_pairs(ratings), product_factors, PRODUCT
        )
    ) as blocks:
        return blocks.fit(settings, product_factors)


def fit_side(
    ratings: DataFrame,
    side: str,
    partner_factors: DataFrame,
    reg: float = PRODUCTION_MODEL.reg,
) -> DataFrame:
    """Fit factors for the users or products in ``ratings`` while holding ``partner_factors`` fixed."""
    return _build_blocks_for_factors(
        aggregate_rating_pairs(ratings), partner_factors, OPPOSITE_SIDE[side]
    ).fit_side(side, partner_factors, reg)


def fold_in(
    ratings: DataFrame, model: FactorModel, side: str, reg: float = PRODUCTION_MODEL.reg
) -> DataFrame:
    """Fit factors for the users or products in ``ratings`` that are missing from the model."""
    existing, partners = (
        (model.users, model.products) if side == USER else (model.products, model.users)
    )
    new_id_pairs = lookup_join(
        aggregate_rating_pairs(ratings), existing.select(side), side, "left_anti"
    )
    return _build_blocks_for_factors(
        new_id_pairs, partners, OPPOSITE_SIDE[side]
    ).fit_side(side, partners, reg)


def update_normal_equations(
    equations: DataFrame, ratings: DataFrame, product_factors: DataFrame
) -> DataFrame:
    """Add new ratings to each user's fixed-size sufficient statistics: (user_id, rating_count, equations)."""
    new_shards = _build_blocks_for_factors(
        aggregate_rating_pairs(ratings), product_factors, PRODUCT
    ).equations(USER, product_factors)
    shards = new_shards.unionByName(_as_shards(equations), allowMissingColumns=True)
    return _merge_shards(shards, Ridge([0.0], "double"), solve=False).selectExpr(
        "id user_id", "rating_count", "equations"
    )


def solve_normal_equations(
    equations: DataFrame, reg: float = PRODUCTION_MODEL.reg
) -> DataFrame:
    """Solve each user's normal equations. Equivalent to running ``fit_side`` on the underlying ratings."""
    ridge = Ridge([reg], "double")
    return _to_factors(
        _merge_shards(_as_shards(equations), ridge, solve=True), USER, ridge.packing
    )


def train_implicit(
    ratings: DataFrame,
    settings: ModelSettings = IMPLICIT_MODEL,
    confidence: float = IMPLICIT_CONFIDENCE,
) -> FactorModel:
    """Fit an implicit-feedback model that ignores scores (Hu, Koren and Volinsky, 2008).

    Rated pairs have a target of 1 and a weight of ``1 + confidence * log2(1 + rating_count)``.
    All other pairs have a target of 0 and a weight of 1; they are accounted for through the partners'
    Gram matrix and are never materialized.
    """
    extra_weight = f"{confidence}D * log2(1 + count)"
    counts = ratings.dropna(subset=[USER, PRODUCT]).groupBy(USER, PRODUCT).count()
    pairs = counts.selectExpr(
        USER,
        PRODUCT,
        "count AS rating_count",
        f"{extra_weight} AS weight",
        f"1 + {extra_weight} AS total",
    )
    with closing(RatingBlocks(pairs, settings.rank)) as blocks:
        return blocks.fit(settings, implicit=True)


def aggregate_rating_pairs(ratings: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Aggregate valid ratings by ``group_keys``, user and product into the statistics for fitting and error metrics.

    Each row has ``rating_count``, an equal ``weight``, and the ``total`` and ``variance`` of its scores.
    """
    return (
        filter_valid_ratings(ratings)
        .groupBy(*group_keys, USER, PRODUCT)
        .agg(
            F.count("*").alias("rating_count"),
            F.sum("score").alias("total"),
            F.var_pop("score").alias("variance"),
        )
        .withColumn("weight", F.col("rating_count").cast("double"))
    )


def num_shuffle_rounds(spark: SparkSession, vector_bytes: int) -> int:
    """Return how many rounds to shuffle ``vector_bytes`` in, so that only one round's data is on disk at a time."""
    return max(
        1,
        min(
            MAX_SHUFFLE_ROUNDS,
            ceil(vector_bytes / WAVE_BYTES_PER_CORE / core_count(spark)),
        ),
    )


class RatingBlocks:
    """Rating pairs partitioned into blocks, once by user and once by product, for reuse across fits.

    A step sends each vector once to every block that needs it, not once per rating, so blocks are as large
    as the memory for their distinct partners allows. A skewed id with more than half a block of pairs is sharded
    across several blocks; each computes partial normal equations, and these small matrices are then
    summed and solved. Concurrent fits only need enough blocks for their ``core_share`` of the cores.

    A step frees its shuffle files once its vectors are materialized, so disk usage doesn't grow across iterations.
    If the shuffle would be large and each block needs a sizable fraction of all vectors, blocks scan one shared copy.
    """

    def __init__(
        self,
        pairs: DataFrame,
        max_rank: int,
        precision: str = "float",
        block_pairs: int | None = None,
        core_share: float = 1.0,
    ):
        self._workspace = Workspace()
        self._pairs = self._workspace.keep(
            pairs.select(USER, PRODUCT, "rating_count", "weight", "total")
        )
        self._precision = precision
        degrees = (
            self._pairs.unpivot([], [USER, PRODUCT], "side", "id")
            .groupBy("side", "id")
            .count()
        )
        side_stats = (
            degrees.groupBy("side")
            .agg(F.count("*"), F.sum("count"), F.max("count"))
            .collect()
        )
        id_count, pair_count = (
            max((row[index] for row in side_stats), default=1) for index in (1, 2)
        )

        max_block_vectors = MAX_BLOCK_VECTOR_BYTES // (
            max_rank * Packing(precision).dtype.itemsize
        )
        self.models_per_step = max(1, max_block_vectors // id_count)
        pairs_per_core = ceil(
            pair_count / ceil(core_share * core_count(pairs.sparkSession))
        )
        block_pairs = block_pairs or min(
            MAX_BLOCK_PAIRS, max(MIN_BLOCK_PAIRS, pairs_per_core)
        )
        shard_pairs = ceil(
            (
                block_pairs
                if id_count <= max_block_vectors
                else min(block_pairs, max_block_vectors)
            )
            / 2
        )
        self._most_shards = {
            side: ceil(max_degree / shard_pairs)
            for side, _, _, max_degree in side_stats
        }
        self._split_ids = {
            side: broadcast_if_small(
                degrees.filter(f"side = '{side}' AND count > {shard_pairs}").selectExpr(
                    f"id AS {side}", f"ceil(count / {shard_pairs}) AS {side}_shards"
                )
            )
            for side, num_shards in self._most_shards.items()
            if num_shards > 1
        }
        self.block_counts = dict.fromkeys(OPPOSITE_SIDE, ceil(pair_count / block_pairs))
        if id_count > max_block_vectors:
            self._divide_blocks(max_block_vectors)
        self._most_values_sent = {
            side: max_rank
            * min(pair_count, num_blocks * min(id_count, max_block_vectors))
            for side, num_blocks in self.block_counts.items()
        }
        self._values_stored = {
            side: max_rank * num_ids for side, num_ids, _, _ in side_stats
        }
        self._stored_layouts: dict[str, DataFrame] = {}

    def fit(
        self,
        settings: ModelSettings,
        start: DataFrame | None = None,
        implicit: bool = False,
    ) -> FactorModel:
        """Run ``settings.iterations`` ALS iterations and return the final model."""
        with closing(Workspace()) as user_workspace, closing(
            Workspace()
        ) as product_workspace:
            ridge = Ridge([settings.reg], self._precision)
            latest = {USER: user_workspace, PRODUCT: product_workspace}
            (model,) = deque(
                self._iterate(settings, ridge, start, implicit, latest), maxlen=1
            ).pop()
            return FactorModel(
                *run_concurrently(
                    self._pairs.sparkSession, materialize, [model.users, model.products]
                )
            )

    def fit_each(
        self, settings: ModelSettings, regs: Sequence[float], keep: bool = True
    ) -> Iterator[FactorModel]:
        """Yield one model per regularization value, training as many together as block memory allows.

        If ``keep`` is false, each model is only readable until the next one is requested.
        """
        for reg_batch in batched(regs, self.models_per_step):
            latest = {side: Workspace() for side in OPPOSITE_SIDE}
            yield from deque(
                self._iterate(
                    settings, Ridge(reg_batch, self._precision), latest=latest
                ),
                maxlen=1,
            ).pop()
            if not keep:
                for workspace in latest.values():
                    workspace.close()

    def iterate(
        self,
        settings: ModelSettings,
        start: DataFrame | None = None,
        implicit: bool = False,
    ) -> Iterator[FactorModel]:
        """Yield the model after each iteration, which refits all users and then all products.

        ``start`` holds the initial product vectors and defaults to a seeded random initialization. Summed over all
        products, ``explained`` is the reduction in squared training error relative to predicting 0.
        """
        return (
            model
            for (model,) in self._iterate(
                settings, Ridge([settings.reg], self._precision), start, implicit
            )
        )

    def fit_side(self, side: str, partner_factors: DataFrame, reg: float) -> DataFrame:
        """Run a single ALS step: fit the factors of ``side`` given those of all its partners."""
        ridge = Ridge([reg], self._precision)
        partners = self._with_readers(partner_factors, OPPOSITE_SIDE[side])
        with closing(Workspace()) as workspace:
            solved = self._shuffled_step(
                side,
                self._layout(side),
                _pack_features(partners, ridge.packing),
                ridge,
                workspace,
            )
            return materialize(_to_factors(solved, side, ridge.packing))

    def equations(self, side: str, partner_factors: DataFrame) -> DataFrame:
        """Return the unsolved normal equations for ``side``, in a small number of shards per id."""
        ridge = Ridge([0.0], self._precision)
        partners = _pack_features(
            self._with_readers(partner_factors, OPPOSITE_SIDE[side]), ridge.packing
        )
        layout = self._layout(side).withColumn("is_split", F.lit(True))
        return self._fewer_shards(
            side,
            _solve_blocks(range(self.block_counts[side]), layout, partners, ridge),
            ridge,
        )

    def close(self) -> None:
        """Free the disk space used by the blocks. Models already fitted remain readable."""
        self._workspace.close()

    def _iterate(
        self,
        settings: ModelSettings,
        ridge: Ridge,
        start: DataFrame | None = None,
        implicit: bool = False,
        latest: dict[str, Workspace] | None = None,
    ) -> Iterator[list[FactorModel]]:
        """Yield the models after each iteration. If ``latest`` is given, only each side's latest vectors are retained."""

        def refit(side: str, partners: DataFrame) -> DataFrame:
            workspace = latest[side] if latest else Workspace()
            workspace.close()
            if not implicit:
                return self._step(side, partners, ridge, workspace)
            gram = gram_matrix(
                partners, lambda features: packing.unpack(features)[:, 0]
            )
            basis = _inverse_sqrt(gram, settings.reg)
            return self._step(
                side, partners, Ridge([0.0], self._precision, 1.0, basis), workspace
            )

        packing = ridge.packing
        start = (
            self._random_start(settings)
            if start is None
            else self._with_readers(start, PRODUCT)
        )
        # Two Python operators in one task would start a second worker per core, and idle workers hold on to memory.
        products = (latest[PRODUCT] if latest else self._workspace).keep(
            _pack_features(start, packing)
        )
        for _ in range(settings.iterations):
            users = refit(USER, products)
            products = refit(PRODUCT, users)
            yield [
                FactorModel(
                    _to_factors(users, USER, packing, index),
                    _to_factors(products, PRODUCT, packing, index),
                )
                for index in range(packing.models)
            ]

    def _step(
        self, side: str, partners: DataFrame, ridge: Ridge, workspace: Workspace
    ) -> DataFrame:
        """Refit and materialize one side's vectors, so losing an executor costs at most one step."""
        packing = ridge.packing
        values_sent = self._most_values_sent[side]
        values_read = self.block_counts[side] * self._values_stored.get(
            OPPOSITE_SIDE[side], 0
        )
        is_small = (
            min(values_sent, values_read) * packing.models * packing.dtype.itemsize
            <= MAX_SHUFFLED_VECTOR_BYTES
        )
        if is_small or values_read > MAX_READ_RATIO * values_sent:
            return self._shuffled_step(
                side, self._layouts[side], partners, ridge, workspace
            )
        return self._stored_step(side, partners, ridge, workspace)

    def _stored_step(
        self, side: str, partners: DataFrame, ridge: Ridge, workspace: Workspace
    ) -> DataFrame:
        def to_sorted_block(batch: pa.RecordBatch) -> Block:
            batch = batch.sort_by("id")
            return np.asarray(batch["id"]), ridge.packing.unpack(batch["features"])

        if side not in self._stored_layouts:
            layout = self._layouts[side]
            num_blocks = self.block_counts[side]
            self._stored_layouts[side] = materialize_blocks(
                layout, num_blocks, stored_owners, self._workspace.keep
            )
        with closing(Workspace()) as temp_workspace:
            vectors = materialize_item_blocks(
                partners.select("id", "features"), to_sorted_block, temp_workspace.keep
            )
            solved = workspace.keep(
                map_block_pairs(
                    self._stored_layouts[side],
                    vectors,
                    1,
                    ridge.solve_stored,
                    SOLVED_SCHEMA,
                )
            )
        return self._with_split_ids(side, solved, ridge, workspace)

    def _shuffled_step(
        self,
        side: str,
        layout: DataFrame,
        partners: DataFrame,
        ridge: Ridge,
        workspace: Workspace,
    ) -> DataFrame:
        round_results = (
            _solve_blocks(blocks, layout, partners, ridge)
            for blocks in self._waves(side, ridge.packing)
        )
        return self._with_split_ids(
            side,
            reduce(DataFrame.union, map(workspace.keep, round_results)),
            ridge,
            workspace,
        )

    def _with_split_ids(
        self, side: str, solved: DataFrame, ridge: Ridge, workspace: Workspace
    ) -> DataFrame:
        """Merge and solve the equations of sharded ids, then union the result with the vectors of unsharded ids."""
        if side not in self._split_ids:
            return solved
        shards = self._fewer_shards(side, solved.filter("equations IS NOT NULL"), ridge)
        return solved.filter("equations IS NULL").union(
            workspace.keep(_merge_shards(shards, ridge, solve=True))
        )

    def _waves(self, side: str, packing: Packing) -> list[range]:
        """Split the side's blocks into shuffle rounds, sized to a multiple of the core count."""
        spark = self._pairs.sparkSession
        blocks = range(self.block_counts[side])
        num_rounds = num_shuffle_rounds(
            spark,
            self._most_values_sent[side] * packing.models * packing.dtype.itemsize,
        )
        blocks_per_round = core_count(spark) * ceil(
            len(blocks) / num_rounds / core_count(spark)
        )
        return [
            blocks[start : start + blocks_per_round]
            for start in blocks[::blocks_per_round]
        ]

    def _fewer_shards(self, side: str, shards: DataFrame, ridge: Ridge) -> DataFrame:
        """Pre-aggregate shards in groups if any id has more than ``SHARDS_PER_TASK`` of them."""
        if self._most_shards.get(side, 0) <= SHARDS_PER_TASK:
            return shards
        salt = F.spark_partition_id() % isqrt(self._most_shards[side])
        return _merge_shards(
            shards.withColumn("group", salt), ridge, "group", solve=False
        )

    def _divide_blocks(self, max_block_vectors: int) -> None:
        """Add blocks until an average block has at most ``max_block_vectors`` distinct ids on each side."""
        while True:
            hashes = (
                F.xxhash64(f"{side}_block", id_column)
                for side in OPPOSITE_SIDE
                for id_column in OPPOSITE_SIDE
            )
            count_exprs = map(F.approx_count_distinct, hashes)
            vector_counts = dict(
                zip(
                    OPPOSITE_SIDE,
                    map(max, batched(self._placed().agg(*count_exprs).first(), 2)),
                )
            )
            required_blocks = {
                side: ceil(num_vectors / max_block_vectors)
                for side, num_vectors in vector_counts.items()
            }
            if not (
                overfull_sides := [
                    side
                    for side in required_blocks
                    if required_blocks[side] > self.block_counts[side]
                ]
            ):
                return
            self.block_counts |= {
                side: ceil(1.2 * required_blocks[side]) for side in overfull_sides
            }

    def _placed(self) -> DataFrame:
        """Assign each pair to a user block and a product block."""
        pairs = self._pairs
        for side, other_side in OPPOSITE_SIDE.items():
            if side in self._split_ids:
                pairs = lookup_join(pairs, self._split_ids[side], side, "left").fillna(
                    {f"{side}_shards": 1}
                )
            else:
                pairs = pairs.withColumn(f"{side}_shards", F.lit(1))
            first_block = f"pmod(xxhash64({side}), {self.block_counts[side]})"
            block = f"({first_block} + pmod(xxhash64({other_side}), {side}_shards)) % {self.block_counts[side]}"
            pairs = pairs.withColumn(f"{side}_block", F.expr(f"CAST({block} AS int)"))
        return pairs

    @cached_property
    def _layouts(self) -> dict[str, DataFrame]:
        layouts = run_concurrently(
            self._pairs.sparkSession,
            self._workspace.keep,
            map(self._layout, OPPOSITE_SIDE),
        )
        return dict(zip(OPPOSITE_SIDE, layouts))

    def _layout(self, side: str) -> DataFrame:
        """Return one row per (block, id) with its pairs and ``readers``, the opposite-side blocks that need its vector."""
        other_side = OPPOSITE_SIDE[side]
        assigned = self._placed().withColumnsRenamed(
            {f"{side}_block": "block", side: "id"}
        )
        return (
            repartition_round_robin(assigned, "block", self.block_counts[side])
            .groupBy("block", "id")
            .agg(
                F.expr("sum(rating_count) AS rating_count"),
                F.expr(f"max({side}_shards) > 1 AS is_split"),
                F.expr(f"collect_set({other_side}_block) AS readers"),
                F.expr(f"collect_list(struct({other_side}, weight, total)) AS pairs"),
            )
        )

    def _with_readers(self, factors: DataFrame, side: str) -> DataFrame:
        readers = (
            self._placed()
            .groupBy(side)
            .agg(F.collect_set(f"{OPPOSITE_SIDE[side]}_block").alias("readers"))
        )
        return factors.join(readers, side).selectExpr(
            f"{side} AS id", "readers", "features"
        )

    def _random_start(self, settings: ModelSettings) -> DataFrame:
        """Return random product vectors of roughly unit norm, hashed from the id and seed so retries are deterministic."""
        products = self._layouts[PRODUCT]
        if PRODUCT in self._split_ids:
            reader_blocks = products.selectExpr("id", "explode(readers) AS block")
            products = reader_blocks.groupBy("id").agg(
                F.collect_set("block").alias("readers")
            )
        random_value = f"xxhash64(id, dim, {settings.seed}L) * {sqrt(3 / settings.rank) / 2**63:e}D"
        features = f"transform(sequence(1, {settings.rank}), dim -> CAST({random_value} AS {self._precision}))"
        return products.selectExpr("id", "readers", f"{features} AS features")


def _build_blocks_for_factors(
    pairs: DataFrame, factors: DataFrame, side: str
) -> RatingBlocks:
    """Build double-precision blocks from the pairs whose ``side`` id has a vector in ``factors``."""
    rank_row = factors.select(F.size("features")).first()
    pairs = lookup_join(pairs, factors.select(side), side, "left_semi")
    return RatingBlocks(pairs, rank_row[0] if rank_row else 1, "double")


def _solve_blocks(
    blocks: range, layout: DataFrame, partners: DataFrame, ridge: Ridge
) -> DataFrame:
    def solve_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from ridge.solve_block(batches).to_batches()

    layout_rows = layout.selectExpr(
        "block",
        "id",
        "rating_count",
        "is_split",
        "readers",
        "pairs",
        "binary(NULL) features",
    )
    # Partner rows use empty arrays instead of nulls: long runs of null arrays are slow to transfer to Python.
    partner_rows = partners.selectExpr(
        "explode(readers) AS block",
        "id",
        "0L",
        "false",
        "array()",
        "array()",
        "features",
    )
    rows = layout_rows.union(partner_rows).filter(
        F.col("block").between(blocks[0], blocks[-1])
    )
    return (
        repartition_round_robin(rows, "block", len(blocks))
        .groupBy("block")
        .applyInArrow(solve_block, SOLVED_SCHEMA)
    )


def _merge_shards(
    shards: DataFrame, ridge: Ridge, *group_keys: str, solve: bool
) -> DataFrame:
    def sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield ridge.add_shards(batches, solve)

    return shards.groupBy("id", *group_keys).applyInArrow(sum_shards, SOLVED_SCHEMA)


def _as_shards(equations: DataFrame) -> DataFrame:
    return equations.selectExpr(
        "user_id AS id",
        "rating_count",
        "CAST(array() AS array<int>) AS readers",
        "equations",
    )


def _pack_features(vectors: DataFrame, packing: Packing) -> DataFrame:
    return vectors.withColumn("features", packing.packed("features"))


def _to_factors(
    solved: DataFrame, side: str, packing: Packing, model_index: int = 0
) -> DataFrame:
    features = packing.unpacked("features", model_index)
    explained = F.col("explained")[model_index]
    return solved.select("id", "rating_count", features, explained).toDF(
        side, "rating_count", "features", "explained"
    )


def _inverse_sqrt(gram: np.ndarray, reg: float) -> np.ndarray:
    """Return the inverse square root of the Gram matrix, regularized by ``reg`` times its mean eigenvalue."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    return (
        eigvecs
        / np.sqrt(np.maximum(eigvals, 0) + reg * eigvals.sum() / max(len(eigvals), 1))
    ) @ eigvecs.T
