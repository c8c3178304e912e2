"""Near-duplicate clustering of embeddings using an inverted multi-index.

1. Deduplicate identical vectors.
2. Index each vector in its home cell and probe as many of the nearest cells as the target recall requires.
   The search radius depends on local density and is calibrated on the exact links between a sample and all vectors.
   Each pair is searched only from the lower-numbered of its two cells, so it is found and counted once.
3. Group neighbouring cells into regions and shuffle each vector once to every region it probes. Split large regions
   into tiles with a bounded number of indexed vectors (``is_resident``) and query vectors.
4. In each tile, compute the exact cosine similarity of each cell's indexed and query vectors, and emit one row per
   linked vector.

Vectors within half the threshold angle of a common centre are all pairwise linked. When the sample reveals a large
dense cluster of this kind (the ``crowd`` column), its internal links are counted without comparisons, and its members
are tiled only against vectors outside the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.execution import materialize, create_small_dataframe, repartition_if_small
from quayline.functions.columns import alias_columns
from quayline.llm.multi_index import (
    DENSITY_CLASSES,
    ROUNDING_TOLERANCE,
    MultiIndex,
    normalize_vectors,
)
from quayline.llm.support.arrays import run_bounds
from quayline.llm.support.components import (
    LINK_SUMMARY_SCHEMA,
    LinkSummary,
    label_members,
)
from quayline.llm.support.tasks import (
    Batches,
    Columns,
    columns_of,
    to_list_array,
    map_batches,
    map_groups,
    flatten_lists,
)
from quayline.operators.joins import lookup_join, union_all
from quayline.session import shuffle_partitions

MAX_CODEWORDS = 4096

# Number of sampled vectors tried as dense cluster seeds, which also caps the number of clusters.
DENSE_CLUSTER_TRIALS = 256

# Maximum number of entries in a distance or cosine similarity matrix.
MATRIX_ENTRIES = 2**20

# Number of sampled vectors whose exact links are used to calibrate the search radii.
PROBE_VECTORS = 2048

# Fraction of the miss budget (1 - recall) that sampled links may use. The rest is reserved for sampling error.
SAMPLED_MISSES = 1 / 3

# Candidate search radii. The largest covers every cell.
SEARCH_RADII = np.append(0, np.geomspace(2**-20, 8, 255))

TILE_KEY = ["region", "row", "column"]


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Attributes:
        recall: Target fraction of links to find, in both dense and sparse areas; 1 probes every cell.
        sample_values: Maximum number of scalar values in the codebook training sample. All vectors are still indexed.
        cell_vectors: Target number of vectors per cell, which determines the grid resolution.
        block_values: Approximate cap on scalar values in a tile's indexed vectors. Query vectors get four times this.
        crowd_vectors: Minimum estimated size for a dense cluster's links to be counted without comparisons.
    """

    recall: float = 0.97
    sample_values: int = 2**21
    cell_vectors: int = 16
    block_values: int = 2**18
    crowd_vectors: int = 200
    seed: int = 0


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find connected components of (``vec_id``, ``embedding``) rows linked by cosine similarity >= ``threshold``.

    Similarity is computed in double precision, and pairs below the threshold are never linked. Null, empty and zero
    vectors have no links, nor do vectors with null or non-finite elements. Vectors of different dimensions never link.
    Rows with a null id are dropped, and duplicate ids keep the maximum vector. Other columns are ignored, and the input
    may be empty.

    Returns:
        One row per vector with ``vec_id``, ``component_id`` (the minimum id in its component) and ``n_links``.
    """
    if not 0 < threshold <= 1 or settings.recall <= 0:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall above 0"
        )
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    digest = f"if({is_valid}, struct(xxhash64(vector) AS low, xxhash64(1, vector) AS high), NULL)"
    vectors = embeddings.groupBy(*alias_columns(vec_id="bigint(vec_id)")).agg(
        *alias_columns(vector="max(embedding)")
    )
    members = materialize(
        vectors.filter("vec_id IS NOT NULL").select("*", *alias_columns(digest=digest))
    )
    by_digest = members.filter("digest IS NOT NULL").groupBy("digest")
    nodes = materialize(
        by_digest.agg(
            *alias_columns(node="min(vec_id)", copies="count(*)", vector="min(vector)")
        )
    )

    summaries = [
        create_small_dataframe(embeddings.sparkSession, [], LINK_SUMMARY_SCHEMA)
    ]
    for dim, count in (
        nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
    ):
        same_dim_nodes = nodes.filter(F.size("vector") == dim).drop("digest")
        summaries.append(_links(same_dim_nodes, dim, count, threshold, settings))
    return label_members(
        members.drop("vector"), nodes, materialize(union_all(summaries)), "vec_id"
    )


def _links(
    nodes: DataFrame, length: int, count: int, threshold: float, settings: IndexSettings
) -> DataFrame:
    spark = nodes.sparkSession
    sample_size = max(settings.sample_values // length, 64)
    sampled_nodes = nodes.filter(
        F.pmod(F.xxhash64("node", F.lit(settings.seed)), F.lit(count)) < sample_size
    )
    sample = _extract_unit_vectors(
        sampled_nodes.select("node", "vector")
        .orderBy("node")
        .limit(sample_size)
        .toArrow()
    )
    index = MultiIndex(
        sample,
        min(math.isqrt(count // settings.cell_vectors) + 1, MAX_CODEWORDS),
        settings.seed,
    )
    num_probes = index.visits_for_recall(sample, threshold, settings.recall)

    block_size = max(settings.block_values // length, 1)
    region_cells = max(index.codewords**2 * block_size // (2 * count), 1)
    centres = _find_dense_cluster_centres(
        sample, threshold, max(settings.crowd_vectors * len(sample) / count, 2)
    )
    model = spark.sparkContext.broadcast((index, centres))
    radii = _calibrate_search_radii(nodes, sample, model, threshold, settings)
    plan_probes = partial(
        _plan_cell_probes,
        model=model,
        threshold=threshold,
        visits=num_probes,
        reaches=radii,
        region_cells=region_cells,
    )
    node_schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    probe_schema = (
        "stops array<struct<region int, is_resident boolean, cells array<int>>>"
    )
    probe_plan = materialize(
        map_batches(
            repartition_if_small(nodes),
            plan_probes,
            f"{node_schema}, home int, crowd int, {probe_schema}",
        )
    )
    tiles = _assign_tiles(
        probe_plan.select("*", F.inline("stops")).drop("stops"), block_size
    )
    tile_links = map_groups(
        tiles,
        TILE_KEY,
        partial(_find_tile_links, threshold=threshold),
        LINK_SUMMARY_SCHEMA,
    )

    cluster_members = probe_plan.filter("crowd > 0")
    clusters = cluster_members.groupBy("crowd").agg(
        *alias_columns(root="min(node)", size="sum(copies)")
    )
    return tile_links.union(
        cluster_members.join(F.broadcast(clusters), "crowd").selectExpr(
            "node", "root", "size - copies"
        )
    )


def _calibrate_search_radii(
    nodes: DataFrame,
    sample: np.ndarray,
    model: Broadcast,
    threshold: float,
    settings: IndexSettings,
) -> np.ndarray:
    """Return the smallest search radius per density class that meets the recall target on sampled vectors.

    Both per-link and mean per-vector recall must meet the target, so a large cluster cannot mask misses elsewhere.
    """
    if settings.recall >= 1:
        return np.zeros(DENSITY_CLASSES)
    probes = np.random.default_rng(settings.seed).permutation(sample)[:PROBE_VECTORS]
    probes = nodes.sparkSession.sparkContext.broadcast(probes)
    count_links = partial(
        _count_probe_links, model=model, probes=probes, threshold=threshold
    )
    link_stats = (
        map_batches(
            repartition_if_small(nodes.select("vector")),
            count_links,
            "probe int, density int, reach int, links bigint",
        )
        .groupBy("probe", "density", "reach")
        .agg(*alias_columns(links="sum(links)"))
        .withColumn(
            "share", F.col("links") / F.sum("links").over(Window.partitionBy("probe"))
        )
        .groupBy("density", "reach")
        .agg(*alias_columns(links="sum(links)", share="sum(share)"))
    )
    weights = np.zeros((DENSITY_CLASSES, len(SEARCH_RADII), 2))
    for density, radius_idx, *metrics in link_stats.collect():
        weights[density, radius_idx] = metrics
    cumulative = weights.cumsum(axis=1)
    meets_recall = (
        cumulative
        >= (1 - SAMPLED_MISSES * (1 - settings.recall)) * cumulative[:, -1:] - 1e-9
    )
    return SEARCH_RADII[meets_recall.all(axis=2).argmax(axis=1)]


def _count_probe_links(
    batches: Batches, model: Broadcast, probes: Broadcast, threshold: float
) -> Iterator[Columns]:
    """Count each probe vector's links by the query side's density class and required search radius."""
    (index, centres), probes = model.value, probes.value
    probe_locations = index.locate(probes)
    probe_cluster_ids = _assign_dense_clusters(probes, centres, threshold)
    shape = len(probes), DENSITY_CLASSES, len(SEARCH_RADII)
    for batch in _slice_batches(
        batches, max(len(probes), index.codewords, len(centres))
    ):
        vectors = _extract_unit_vectors(batch)
        locations = index.locate(vectors)
        cluster_ids = _assign_dense_clusters(vectors, centres, threshold)
        cosines = probes @ vectors.T
        needs_search = (cluster_ids == 0) | (cluster_ids != probe_cluster_ids[:, None])
        probe_idx, match_idx = np.nonzero(
            needs_search & (cosines >= threshold) & (cosines < 1 - ROUNDING_TOLERANCE)
        )
        probe_is_query = probe_locations.homes[probe_idx] <= locations.homes[match_idx]
        densities = np.where(
            probe_is_query,
            probe_locations.densities[probe_idx],
            locations.densities[match_idx],
        )
        required_radii = np.where(
            probe_is_query,
            probe_locations.detours(probe_idx, locations.homes[match_idx]),
            locations.detours(match_idx, probe_locations.homes[probe_idx]),
        )
        bins = np.ravel_multi_index(
            (probe_idx, densities, np.searchsorted(SEARCH_RADII, required_radii)), shape
        )
        bins, link_counts = np.unique(bins, return_counts=True)
        yield dict(
            zip(
                ("probe", "density", "reach"),
                np.unravel_index(bins, shape),
                strict=True,
            ),
            links=link_counts,
        )


def _assign_tiles(seats: DataFrame, block: int) -> DataFrame:
    """Replicate indexed vectors across one row of their region's tile grid, and query vectors across one column.

    The region's largest dense cluster takes the last rows and columns; the tiles where those intersect are skipped.
    """
    by_cluster = seats.groupBy("region", "crowd").agg(
        *alias_columns(
            rows=f"count_if(is_resident) / {block}",
            columns=f"count_if(NOT is_resident) / {4 * block}",
        )
    )
    largest_cluster = F.max_by(
        F.expr("nullif(crowd, 0)"), F.expr("sign(crowd) * columns")
    ).over(Window.partitionBy("region"))
    block_counts = {
        f"{state}_{axis}": f"ceil(sum(if((crowd <=> largest) = {state == 'crowded'}, {axis}, 0)))"
        for state in ("open", "crowded")
        for axis in ("rows", "columns")
    }
    regions = (
        by_cluster.withColumn("largest", largest_cluster)
        .groupBy("region", "largest")
        .agg(*alias_columns(**block_counts))
    )
    assignments = lookup_join(
        seats, materialize(regions), ["region"], "inner", key_source=seats
    )

    def build_tile_coords(axis: str, cross_axis: str) -> list[Column]:
        in_largest_cluster = "crowd <=> largest"
        node_hash = "xxhash64(node)"
        block_id = f"if({in_largest_cluster}, open_{axis}s + pmod({node_hash}, crowded_{axis}s), pmod({node_hash}, open_{axis}s))"
        num_tiles = (
            f"open_{cross_axis}s + if({in_largest_cluster}, 0, crowded_{cross_axis}s)"
        )
        return alias_columns(
            **{
                axis: block_id,
                cross_axis: f"explode(if({num_tiles} > 0, sequence(0, {num_tiles} - 1), NULL))",
            }
        )

    indexed = assignments.filter("is_resident").select(
        *seats.columns, *build_tile_coords("row", "column")
    )
    queries = assignments.filter("NOT is_resident").select(
        *seats.columns, *build_tile_coords("column", "row")
    )
    return indexed.unionByName(queries).repartition(
        shuffle_partitions(seats.sparkSession), *TILE_KEY
    )


def _find_dense_cluster_centres(
    sample: np.ndarray, threshold: float, min_members: float
) -> np.ndarray:
    """Return the centres of dense clusters containing at least ``min_members`` sampled vectors."""
    centres = []
    is_unassigned = np.ones(len(sample), bool)
    for seed_idx in np.linspace(0, len(sample) - 1, DENSE_CLUSTER_TRIALS).astype(int):
        neighbours = is_unassigned & (sample @ sample[seed_idx] >= threshold)
        centre = normalize_vectors(sample[neighbours].sum(axis=0, keepdims=True))
        members = is_unassigned & (
            _assign_dense_clusters(sample, centre, threshold) > 0
        )
        if members.sum() >= min_members:
            centres.append(centre)
            is_unassigned &= ~members
    return np.vstack([sample[:0], *centres])


def _assign_dense_clusters(
    vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the 1-based index of the first centre safely within half the threshold angle of each vector, or 0."""
    is_inside = vectors @ centres.T >= math.cos(math.acos(threshold) / 2) + 1e-9
    return np.pad(is_inside, ((0, 0), (1, 0))).argmax(axis=1)


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_vectors(flatten_lists(rows["vector"])[0].reshape(len(rows), -1))


def _slice_batches(batches: Batches, entries_per_row: int) -> Iterator[pa.RecordBatch]:
    max_rows = max(MATRIX_ENTRIES // entries_per_row, 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _plan_cell_probes(
    batches: Batches,
    model: Broadcast,
    threshold: float,
    visits: int,
    reaches: np.ndarray,
    region_cells: int,
) -> Iterator[Columns]:
    """Yield each vector's home cell and the cells it probes, skipping cells numbered below its home cell."""
    index, centres = model.value
    for batch in _slice_batches(batches, max(visits, index.codewords, len(centres))):
        vectors = _extract_unit_vectors(batch)
        cluster_ids = _assign_dense_clusters(vectors, centres, threshold)
        for vector_idx, cells in index.cells_in_reach(
            vectors, visits, reaches, MATRIX_ENTRIES
        ):
            row_slice = slice(vector_idx[0], vector_idx[-1] + 1)
            yield {
                **columns_of(batch[row_slice]),
                "crowd": cluster_ids[row_slice],
                **_group_probes_by_region(
                    vector_idx - vector_idx[0], cells, region_cells
                ),
            }


def _group_probes_by_region(
    vector: np.ndarray, cells: np.ndarray, region_cells: int
) -> Columns:
    home_cells = cells[run_bounds(vector)[:-1]]
    should_probe = cells >= home_cells[vector]
    vector = np.append(np.arange(len(home_cells)), vector[should_probe])
    cells = np.append(home_cells, cells[should_probe])
    order = np.lexsort((cells, vector))
    vector = vector[order]
    cells = cells[order]
    is_indexed = order < len(home_cells)
    bounds = run_bounds(cells // region_cells, is_indexed)
    starts = bounds[:-1]
    region_probes = [
        cells[starts] // region_cells,
        is_indexed[starts],
        to_list_array(cells, bounds),
    ]
    region_probes = pa.StructArray.from_arrays(
        region_probes, ["region", "is_resident", "cells"]
    )
    return {
        "home": home_cells,
        "stops": to_list_array(region_probes, run_bounds(vector[starts])),
    }


def _find_tile_links(tile: pa.Table, threshold: float) -> Columns:
    nodes, home_cells, cluster_ids, is_indexed = (
        tile[name].to_numpy() for name in ("node", "home", "crowd", "is_resident")
    )
    vectors = _extract_unit_vectors(tile)
    summary = LinkSummary(nodes, tile["copies"].to_numpy())
    cells, row_indices = flatten_lists(tile["cells"])
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    row_indices = row_indices[order]
    for start, stop in pairwise(run_bounds(cells)):
        cell_rows = row_indices[start:stop]
        indexed_rows = cell_rows[is_indexed[cell_rows]]
        query_rows = cell_rows[~is_indexed[cell_rows]]
        for query_chunk in np.array_split(
            query_rows, len(query_rows) * len(indexed_rows) // MATRIX_ENTRIES + 1
        ):
            query_idx, match_idx = np.nonzero(
                vectors[query_chunk] @ vectors[indexed_rows].T >= threshold
            )
            query_idx = query_chunk[query_idx]
            match_idx = indexed_rows[match_idx]
            should_count = (home_cells[query_idx] < cells[start]) | (
                nodes[query_idx] < nodes[match_idx]
            )
            should_count &= (cluster_ids[query_idx] == 0) | (
                cluster_ids[query_idx] != cluster_ids[match_idx]
            )
            summary.add(query_idx[should_count], match_idx[should_count])
    return summary.rows()
