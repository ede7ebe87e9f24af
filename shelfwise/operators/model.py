"""Matrix factorization model that predicts a rating as the dot product of user and product factors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import dot
from shelfwise.operators.skew import lookup_join
from shelfwise.runtime import materialize


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``users`` (user_id, features) and ``products`` (product_id, features), with one row per id."""

    users: DataFrame
    products: DataFrame

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add an unclipped ``prediction`` column to (user_id, product_id) pairs.

        Rows with no user or product vector are dropped, or get a null prediction if ``keep_unknown`` is set.
        """
        how = "left" if keep_unknown else "inner"
        joined = lookup_join(
            pairs,
            self.products.selectExpr("product_id", "features AS _product"),
            "product_id",
            how,
        )
        joined = lookup_join(
            joined,
            self.users.selectExpr("user_id", "features AS _user"),
            "user_id",
            how,
        )
        return joined.select(
            *pairs.columns, dot("_user", "_product").alias("prediction")
        )

    def restricted_to(self, ratings: DataFrame) -> "FactorModel":
        """Return the model filtered to the users and products present in ``ratings``."""
        ids = materialize(
            ratings.unpivot([], ["user_id", "product_id"], "side", "id").distinct()
        )
        users, products = (
            factors.join(
                ids.filter(f"side = '{id_column}'").selectExpr(f"id AS {id_column}"),
                id_column,
                "left_semi",
            )
            for id_column, factors in (
                ("user_id", self.users),
                ("product_id", self.products),
            )
        )
        return FactorModel(users, products)

    def stacked(self) -> DataFrame:
        """Union both factor tables into ``kind`` ('user' or 'product'), ``owner_id`` and their remaining columns."""
        users, products = (
            factors.withColumnRenamed(f"{kind}_id", "owner_id").select(
                F.lit(kind).alias("kind"), "*"
            )
            for kind, factors in (("user", self.users), ("product", self.products))
        )
        return users.unionByName(products)


def explode_features() -> Column:
    """Explode ``features`` into one row per dimension, with a 0-based ``dim`` and its ``weight``."""
    return F.posexplode("features").alias("dim", "weight")
