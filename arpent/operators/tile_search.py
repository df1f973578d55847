"""Single-shuffle search for nearest earlier neighbours, for points resolvable within one tile.

The Earth is partitioned into cubic tiles, and tiles too large for a task are subdivided. Each tile
receives its own points plus those in a surrounding margin. Pairs are generated and ranked within
the task, so shuffle volume scales with the number of points rather than their density.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.geo import EARTH_RADIUS_M, unit_vector
from arpent.operators.skew import find_hot_keys, key_hash

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AXES = ["x", "y", "z"]

# Tile side length per level, in units of 1 km or the maximum search distance, whichever is larger.
_TILE_SIZES = [32 / 4**level for level in range(5)]
# At each radius, a tile compares at most this many candidate pairs per row.
_PAIRS_PER_ROW = 256
_PAIRS_PER_BATCH = 200_000


def nearest_in_tiles(
    points: DataFrame, k: int, max_distance_m: int, max_age_days: int
) -> DataFrame:
    """Return the rows of `find_nearest_earlier`, with only `id` set for unresolved points.

    A point is unresolved, and needs a wider search, if its surroundings are too dense or its
    neighbours may lie beyond its tile's margin.
    """
    null_int = F.lit(None).cast("int")
    result_schema = points.select(
        "id",
        null_int.alias("rank_no"),
        F.col("id").alias("neighbour_id"),
        null_int.alias("distance_m"),
        "value",
    ).schema.toNullable()

    def search(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(_search_tile(tile, k, max_distance_m, max_age_days))

    def matches_hot_key(tile_column: str) -> Column:
        return key_hash([tile_column, "kind"]) == F.col("_key_hash")

    searchable_dfs, hot_tiles = [], None
    for level in range(len(_TILE_SIZES)):
        tiled_points = _assign_tiles(points, level, max_distance_m)
        if hot_tiles is not None:
            tiled_points = tiled_points.join(
                hot_tiles, matches_hot_key("parent"), "left_semi"
            )
        hot_tiles = find_hot_keys(tiled_points, ["tile", "kind"])
        if hot_tiles is None:
            searchable_dfs.append(tiled_points)
            break
        searchable_dfs.append(
            tiled_points.join(hot_tiles, matches_hot_key("tile"), "left_anti")
        )

    tiles = (
        reduce(DataFrame.union, searchable_dfs).drop("parent").groupBy("tile", "kind")
    )
    neighbours = tiles.applyInArrow(search, result_schema)
    if hot_tiles is None:
        return neighbours
    unresolved = tiled_points.join(
        hot_tiles, matches_hot_key("tile"), "left_semi"
    ).filter(F.col("reach") >= 0)
    return neighbours.unionByName(unresolved.select("id"), allowMissingColumns=True)


def _assign_tiles(points: DataFrame, level: int, max_distance_m: int) -> DataFrame:
    """Return one row per point and `tile` at this level whose interior or margin contains it.

    A point's own tile contains all points within `reach` metres of it. Margin rows have reach -1.
    """
    side = _TILE_SIZES[level] * max(max_distance_m, 1000)
    margin = min(max_distance_m, int(side / 8))
    df = points.dropna(subset=["kind", "day", "longitude", "latitude"]).withColumns(
        unit_vector(F.col("longitude"), F.col("latitude"))
    )
    tile_indices = [F.col(f"tile_{axis}") for axis in _AXES]
    face_distances = []
    for axis, index in zip(_AXES, tile_indices):
        coord_m = F.col(axis) * EARTH_RADIUS_M
        # The extra metre allows for distances that are rounded down.
        bounds = [F.floor((coord_m + sign * (margin + 1)) / side) for sign in (-1, 1)]
        df = df.withColumn(f"tile_{axis}", F.explode(F.sequence(*bounds)))
        face_distances += [
            F.floor(coord_m - index * side),
            F.ceil((index + 1) * side - coord_m) - 1,
        ]
    depth = F.least(*face_distances)
    reach = F.when(depth < 0, -1).otherwise(
        F.least(depth + margin, F.lit(max_distance_m))
    )
    return df.select(
        _tile_key(level, tile_indices).alias("tile"),
        _tile_key(level - 1, [F.floor(index / 4) for index in tile_indices]).alias(
            "parent"
        ),
        "kind",
        reach.alias("reach"),
        "day",
        "id",
        "value",
        *_AXES,
    )


def _tile_key(level: int, tile_indices: list[Column]) -> Column:
    """Pack a tile's level and indices into a bigint. Each axis has fewer than 2**18 tiles."""
    return reduce(
        lambda key, index: key * 2**18 + index,
        tile_indices,
        F.lit(level).cast("bigint"),
    )


def _search_tile(
    tile: pa.Table, k: int, max_distance_m: int, max_age_days: int
) -> Iterator[pa.Table]:
    """Yield the neighbours found by doubling the search radius, then the unresolved point ids."""
    # With this sort order, lower indices win ties and each point's age window is a contiguous range.
    tile = tile.sort_by([("day", "descending"), ("id", "ascending")])
    age = -tile["day"].to_numpy().astype(np.int64)
    reach = tile["reach"].to_numpy()
    eligible_ranges = np.searchsorted(age, [age + 1, age + max(max_age_days, 0) + 1])
    vectors = np.array([tile[axis].to_numpy() for axis in _AXES])
    # Project to 2D by dropping the axis closest to the surface normal; distances never increase.
    projected = (
        np.delete(vectors, np.abs(vectors[:, 0]).argmax(), axis=0) * EARTH_RADIUS_M
    )

    is_unresolved, is_active = reach >= 0, reach >= 0
    for radius in sorted({max_distance_m // 2**step for step in range(9)}):
        queries, cell_order, starts, sizes = _candidates(
            projected, eligible_ranges, is_active, radius
        )
        n_pairs = sizes.sum(axis=1)
        if n_pairs.sum() > _PAIRS_PER_ROW * len(tile):
            is_active[queries[n_pairs > _PAIRS_PER_ROW]] = False
        # A result with fewer than k neighbours is only final at the maximum search distance.
        distance_limit = np.minimum(reach[queries], radius)
        n_required = np.where(distance_limit < max_distance_m, k, 0)
        feasible = np.flatnonzero(is_active[queries] & (n_pairs >= n_required))
        batch_splits = (
            np.flatnonzero(np.diff(n_pairs[feasible].cumsum() // _PAIRS_PER_BATCH)) + 1
        )
        for batch in np.split(feasible, batch_splits):
            query_idx = np.repeat(np.arange(len(batch)), n_pairs[batch])
            point = queries[batch][query_idx]
            neighbour = cell_order[_concat_ranges(starts[batch], sizes[batch])]
            distance = _distance_m(vectors[:, point] - vectors[:, neighbour])
            matches = np.flatnonzero(distance <= distance_limit[batch][query_idx])
            matches = matches[
                np.lexsort((neighbour[matches], distance[matches], query_idx[matches]))
            ]
            n_matches = np.bincount(query_idx[matches], minlength=len(batch))
            is_resolved = n_matches >= n_required[batch]
            rank = _concat_ranges(np.ones_like(n_matches), n_matches)
            is_top_k = is_resolved[query_idx[matches]] & (rank <= k)
            top_k = matches[is_top_k]
            resolved = queries[batch[is_resolved]]
            is_unresolved[resolved] = is_active[resolved] = False
            yield _build_result_table(
                tile, point[top_k], rank[is_top_k], neighbour[top_k], distance[top_k]
            )
        is_active &= reach > radius
        if not is_active.any():
            break
    nulls = pa.nulls(is_unresolved.sum(), pa.int32())
    yield _build_result_table(tile, np.flatnonzero(is_unresolved), nulls, nulls, nulls)


def _build_result_table(
    tile: pa.Table,
    point: ArrayLike,
    rank: ArrayLike,
    neighbour: ArrayLike,
    distance: ArrayLike,
) -> pa.Table:
    return pa.table(
        {
            "id": tile["id"].take(point),
            "rank_no": pa.array(rank, pa.int32()),
            "neighbour_id": tile["id"].take(neighbour),
            "distance_m": pa.array(distance, pa.int32()),
            "value": tile["value"].take(neighbour),
        }
    )


def _distance_m(deltas: np.ndarray) -> np.ndarray:
    chord = np.sqrt(sum(delta * delta for delta in deltas))
    return np.rint(2 * EARTH_RADIUS_M * np.arcsin(chord / 2)).astype(np.int32)


def _candidates(
    projected: np.ndarray,
    eligible_ranges: np.ndarray,
    is_active: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, ...]:
    """Find each active row's eligible candidates in the four grid cells that cover the radius.

    Returns:
        The active row indices, all row indices sorted by cell, and for each active row the start
        offsets and sizes of four ranges in that sort order.
    """
    n_rows = len(is_active)
    grid_coords = (projected - projected.min(axis=1, keepdims=True)) / (
        2 * (radius + 1)
    ) + 1
    width = int(grid_coords[1].max()) + 2
    strides = np.array([width, 1])
    keys = np.sort(strides @ grid_coords.astype(np.int64) * n_rows + np.arange(n_rows))
    cell_order = keys % n_rows
    queries = cell_order[is_active[cell_order]]
    first_cell = strides @ (grid_coords[:, queries] - 0.5).astype(np.int64)
    cells = np.add.outer([0, 1, width, width + 1], first_cell)
    starts, stops = (
        np.searchsorted(keys, cells * n_rows + bound[queries]).T
        for bound in eligible_ranges
    )
    return queries, cell_order, starts, stops - starts


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes` into one array."""
    starts, sizes = starts.ravel(), sizes.ravel()
    return np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())
