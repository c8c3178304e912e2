"""Compute connected components from per-tile edge summaries without materializing all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.execution import materialize, successive_states
from quayline.functions.columns import alias_columns, explode_records
from quayline.llm.support.tasks import Columns
from quayline.operators.joins import lookup_join

LINK_SUMMARY_SCHEMA = "node bigint, root bigint, links bigint"


class LinkSummary:
    """Union-find that reduces a tile's edges to one row per node: its degree and the smallest node in its component.

    Each node represents ``copies`` identical rows, so an edge to it is weighted by that count.
    """

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._node_of = np.unique(nodes, return_inverse=True)
        self._copies = copies
        self._links = np.zeros(len(self._nodes), np.int64)
        self._roots = np.arange(len(self._nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges between the nodes at the given tile row indices. Each pair must be added at most once."""
        np.add.at(self._links, self._node_of[left], self._copies[right])
        np.add.at(self._links, self._node_of[right], self._copies[left])
        left = self._node_of[left]
        right = self._node_of[right]
        while (needs_union := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[needs_union]]
            right = self._roots[right[needs_union]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def roots(self, row_indices: np.ndarray | int) -> np.ndarray:
        """Return the current root (smallest connected node) for each of the given tile rows."""
        return self._nodes[self._roots[self._node_of[row_indices]]]

    def rows(self) -> Columns:
        """Return the nodes with at least one edge, as columns matching ``LINK_SUMMARY_SCHEMA``."""
        linked_indices = np.flatnonzero(self._links)
        return {
            "node": self._nodes[linked_indices],
            "root": self._nodes[self._roots[linked_indices]],
            "links": self._links[linked_indices],
        }


def label_members(
    members: DataFrame, nodes: DataFrame, summaries: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to ``members``.

    Args:
        members: Materialized rows with a ``digest``. Rows with equal digests are connected; null digests are isolated.
        nodes: One row per ``digest``, with its minimum id as ``node`` and its row count as ``copies``.
        summaries: Materialized edge summaries matching ``LINK_SUMMARY_SCHEMA``.
    """
    roots = connected_components(summaries.select("node", "root"))
    node_stats = (
        summaries.select("node", "links")
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(*alias_columns(links="sum(links)", root="min(root)"))
    )
    labelled = lookup_join(
        members.filter("digest IS NOT NULL"),
        nodes.select("digest", "node", "copies").join(node_stats, "node", "left"),
        ["digest"],
        key_source=members.filter("digest IS NOT NULL"),
    )
    return labelled.unionByName(
        members.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        *members.drop("digest").columns,
        *alias_columns(
            component_id=f"coalesce(root, node, {id_column})",
            n_links="nvl(links, 0) + nvl(copies, 1) - 1",
        ),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, return each ``node`` with the smallest node in its component as ``root``.

    The smallest node of each component is omitted. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until the graph is a star forest. Neither step increases the edge count, and both find a node's minimum neighbour
    with a partial aggregation, so the hub of a very large component does not cause skew.
    """
    edges = (
        edges.filter("node != root")
        .select(*alias_columns(node="greatest(node, root)", root="least(node, root)"))
        .distinct()
    )
    with successive_states() as advance:
        while not _is_star_forest(edges := advance(edges)):
            edges = _small_star(_large_star(edges))
        return materialize(edges)


def _with_lowest_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, [join_key])


def _large_star(edges: DataFrame) -> DataFrame:
    return (
        _with_lowest_neighbour(edges, "root")
        .select("node", *alias_columns(root="coalesce(lowest, root)"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    rewired_columns = alias_columns(node="if(root = lowest, node, root)", root="lowest")
    return _with_lowest_neighbour(edges, "node").select(*rewired_columns).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        explode_records(
            [{"end": "node", "is_leaf": "true"}, {"end": "root", "is_leaf": "false"}]
        )
    )
    return (
        not endpoints.groupBy("end")
        .agg(*alias_columns(is_inner="any(is_leaf) AND count(*) > 1"))
        .filter("is_inner")
        .count()
    )
