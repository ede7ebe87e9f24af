"""Aggregate the per-tile links of a similarity join into a connected component and a link count for each row.

Rows with identical content share a ``fingerprint`` and are deduplicated before the join into one ``point``
id with a ``copies`` count. Tiles never emit individual pairs: for each point, a tile outputs the number of
linked rows and the root of its local component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import (
    connected_components,
    local_connected_components,
)
from shelfwise.operators.skew import lookup_join
from shelfwise.runtime import materialize

LINK_COUNTS_SCHEMA = "point bigint, root bigint, links bigint"


class LinkAccumulator:
    """Accumulates link counts and component roots for a tile. Memory use doesn't grow with the number of links."""

    def __init__(self, tile: pa.Table):
        self._points = np.asarray(tile["point"])
        self._copies = np.asarray(tile["copies"])
        self._roots = np.arange(len(tile))
        self._links = np.zeros(len(tile), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the tile rows at these indices. Each link must be passed only once."""
        if len(left):
            np.add.at(self._links, left, self._copies[right])
            np.add.at(self._links, right, self._copies[left])
            self._roots = local_connected_components(
                len(self._roots), self._roots[left], self._roots[right]
            )[self._roots]

    def table(self) -> pa.Table:
        """Return (point, root, links) for each point with at least one link."""
        link_counts = pa.table(
            {
                "point": self._points,
                "root": self._points[self._roots],
                "links": self._links,
            }
        )
        return link_counts.filter(self._links > 0)


def with_components(
    rows: DataFrame, id_column: str, points: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Replace ``fingerprint`` in ``rows`` with n_links and component_id, the lowest id in the connected component.

    ``points`` has the columns fingerprint, point, copies and first_id, the lowest id among the exact duplicates.
    A row with a null fingerprint has no links.
    """
    link_counts = materialize(link_counts)
    components = connected_components(
        link_counts.select("point", "root")
    ).withColumnRenamed("node", "point")
    linked_points = components.join(
        link_counts.groupBy("point").agg(F.sum("links").alias("links")), "point"
    )
    members = materialize(
        points.join(linked_points, "point", "left")
        .selectExpr(
            "fingerprint",
            "first_id",
            "coalesce(component, point) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup_join(members, component_ids, "component").select(
        "fingerprint", "n_links", "component_id"
    )
    defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", id_column),
    }
    return (
        lookup_join(rows, assignments, "fingerprint", "left")
        .withColumns(defaults)
        .drop("fingerprint")
    )
