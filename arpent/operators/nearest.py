"""Exact spatiotemporal k-nearest-neighbour search, restricted to earlier points.

Joining each point to everything within the maximum distance would be quadratic in dense areas.
Instead, the search starts at a radius suited to the densest areas and expands it step by step,
resolving each point as soon as it has enough neighbours. Nearly all points are resolved within
their tile's task. The rest fall back to spatial joins, which require shuffles at every step. For
these joins, points at the same location are deduplicated to one query per day and contribute at
most k candidates at a time.

Many queries may still match the same dense cluster. The cluster is then recursively split into
boxes, each summarised by its few latest points. A box is expanded only if it could contain a
better neighbour than those found so far (branch and bound).
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.geo import EARTH_RADIUS_M, great_circle_m, unit_vector
from arpent.operators.scratch import materialize, materialize_with_count
from arpent.operators.skew import grid_join, lookup_join, max_group_rows, salted_join
from arpent.operators.tile_search import nearest_in_tiles

_SITE_KEYS = ["kind", "longitude", "latitude"]
_BLOCK_KEYS = ["kind", "cell", "season"]
_BOX_KEYS = ["kind", "box"]
_AXES = ["x", "y", "z"]
_CANDIDATE_COLUMNS = ["neighbour_day", "neighbour_id", "value"]

_RADIUS_STEP = 4
_TIME_BUCKET_DAYS = 128
# The search starts at the largest radius whose mean block size is at most this threshold.
_SPARSE_BLOCK_THRESHOLD = 16
# Blocks with up to this many candidates are searched by brute force, regardless of query count.
_SMALL_BLOCK_CANDIDATES = 256


class _SearchStep(NamedTuple):
    """A search radius with the mean and maximum size of its blocks (grid cell and time bucket)."""

    radius: int
    usual_block: float
    largest_block: float


def find_nearest_earlier(
    points: DataFrame, k: int, max_distance_m: int, max_age_days: int
) -> DataFrame:
    """Find each point's `k` nearest neighbours of the same `kind`, 1 to `max_age_days` days older.

    Args:
        points: a materialized DataFrame with a unique `id`, `kind`, `day` (a day number),
            `longitude`, `latitude` (within 85 degrees) and a `value` to return.
        max_distance_m: the maximum distance to a neighbour, up to about 100 km.

    Returns:
        id, rank_no, neighbour_id, distance_m (rounded to whole metres) and the neighbour's value.
        Neighbours are ranked by distance_m, then by latest day, then by lowest id.
    """
    tile_results = materialize(
        nearest_in_tiles(points, k, max_distance_m, max_age_days)
    )
    is_unresolved = F.col("rank_no").isNull()
    unresolved_ids, n_unresolved = materialize_with_count(
        tile_results.filter(is_unresolved).select("id")
    )
    if not n_unresolved:
        return tile_results
    query_points = materialize(
        lookup_join(points.drop("value"), unresolved_ids, ["id"], "left_semi")
    )
    candidates = _prefilter_candidates(
        query_points, points, max_distance_m, max_age_days
    )
    join_results = _search_by_joins(
        query_points, candidates, k, max_distance_m, max_age_days
    )
    return tile_results.filter(~is_unresolved).unionByName(join_results)


def _prefilter_candidates(
    query_points: DataFrame, points: DataFrame, max_distance_m: int, max_age_days: int
) -> DataFrame:
    """Filter `points` to the cells and day ranges that may contain neighbours of `query_points`."""
    search_ranges = materialize(
        query_points.withColumn("cell", _explode_nearby_cells(max_distance_m))
        .groupBy("kind", "cell")
        .agg(
            (F.min("day") - max_age_days).alias("since"),
            (F.max("day") - 1).alias("until"),
        )
    )
    nearby = lookup_join(
        points.withColumn("cell", _grid_cell(max_distance_m)),
        search_ranges,
        ["kind", "cell"],
    )
    return nearby.filter(F.col("day").between(F.col("since"), F.col("until"))).select(
        *points.columns
    )


def _search_by_joins(
    query_points: DataFrame,
    points: DataFrame,
    k: int,
    max_distance_m: int,
    max_age_days: int,
) -> DataFrame:
    """Find the neighbours of `query_points` among `points`, handling skew on either side."""
    candidates = points.withColumnsRenamed(
        {"id": "neighbour_id", "day": "neighbour_day"}
    )
    candidates = materialize(
        _filter_latest_candidates(candidates, _SITE_KEYS, k, max_age_days)
    )
    queries = materialize(
        query_points.groupBy(*_SITE_KEYS, "day").agg(F.min("id").alias("question"))
    )
    *inner_steps, last_step = _plan_search_steps(queries, candidates, max_distance_m)

    results, pending = [], queries
    for step in inner_steps:
        matches = _find_nearest_within_radius(
            pending, candidates, step, k, max_age_days
        )
        results.append(materialize(matches.filter(F.size("neighbours") == k)))
        pending = materialize(pending.join(results[-1], "question", "left_anti"))
    results.append(
        _find_nearest_within_radius(pending, candidates, last_step, k, max_age_days)
    )

    resolved = queries.join(reduce(DataFrame.unionByName, results), "question")
    return salted_join(query_points, resolved, [*_SITE_KEYS, "day"]).select(
        "id", F.inline("neighbours")
    )


def _filter_latest_candidates(
    candidates: DataFrame, keys: list[str], k: int, max_age_days: int
) -> DataFrame:
    """Keep candidates that are ever among the `k` latest for their key, and add their expiry day.

    A candidate expires (`last_day`) at `max_age_days` or when `k` higher-ranked candidates
    supersede it, whichever comes first.
    """
    daily_window = Window.partitionBy(*keys, "neighbour_day").orderBy("neighbour_id")
    reverse_rank_window = Window.partitionBy(*keys).orderBy(
        "neighbour_day", F.desc("neighbour_id")
    )
    superseded_day = F.lead("neighbour_day", k).over(reverse_rank_window)
    daily_top_k = candidates.withColumn(
        "place", F.row_number().over(daily_window)
    ).filter(F.col("place") <= k)
    last_day = F.least(F.col("neighbour_day") + max_age_days, superseded_day)
    return daily_top_k.withColumn("last_day", last_day).drop("place")


def _plan_search_steps(
    queries: DataFrame, candidates: DataFrame, max_distance_m: int
) -> list[_SearchStep]:
    """Plan increasing radii, from the largest that point density allows up to `max_distance_m`."""
    radii = [max_distance_m]
    while radii[0] > 0:
        radii.insert(0, radii[0] // _RADIUS_STEP)
    cells = F.posexplode(F.array(*[_grid_cell(radius) for radius in radii])).alias(
        "step", "cell"
    )
    candidate_points = candidates.select(
        *_SITE_KEYS, F.col("neighbour_day").alias("day")
    )
    n_queries = F.count("question")
    n_candidates = F.count_if(F.col("question").isNull())
    block_stats = (
        queries.unionByName(candidate_points, allowMissingColumns=True)
        .select("question", "kind", _time_bucket(F.col("day")).alias("season"), cells)
        .groupBy("step", *_BLOCK_KEYS)
        .agg(
            n_queries.alias("n_questions"),
            F.greatest(n_queries, n_candidates).cast("double").alias("n"),
        )
        .groupBy("step")
        .agg(
            F.sum(F.col("n") * F.col("n_questions")) / F.sum("n_questions"), F.max("n")
        )
    )
    steps = [
        _SearchStep(radii[index], *sizes)
        for index, *sizes in sorted(block_stats.collect())
    ]
    start = max(
        (
            i
            for i, step in enumerate(steps)
            if step.usual_block <= _SPARSE_BLOCK_THRESHOLD
        ),
        default=0,
    )
    return steps[start:] or [_SearchStep(max_distance_m, 0, 0)]


def _find_nearest_within_radius(
    queries: DataFrame,
    candidates: DataFrame,
    step: _SearchStep,
    k: int,
    max_age_days: int,
) -> DataFrame:
    """Collect each query's top `k` `neighbours` within the radius, omitting queries with none."""
    radius = step.radius
    vector = unit_vector(F.col("longitude"), F.col("latitude"))
    keyed_queries = queries.withColumns(
        {**vector, "season": _time_bucket(F.col("day"))}
    ).select(
        "question",
        "kind",
        "day",
        "season",
        *vector,
        _explode_nearby_cells(radius).alias("cell"),
    )
    time_buckets = F.sequence(
        _time_bucket(F.col("neighbour_day") + 1), _time_bucket(F.col("last_day"))
    )
    keyed_candidates = (
        candidates.withColumns(
            {"cell": _grid_cell(radius), **{f"to_{a}": v for a, v in vector.items()}}
        )
        .drop("longitude", "latitude")
        .withColumn("season", F.explode(time_buckets))
    )
    if step.largest_block**2 <= max_group_rows(keyed_queries.sparkSession):
        pairs = _within(
            keyed_candidates.join(keyed_queries, _BLOCK_KEYS).filter(
                _is_valid_neighbour()
            ),
            radius,
        )
    else:
        pairs = _find_pairs_in_skewed_blocks(
            keyed_queries, keyed_candidates, radius, k, max_age_days
        )
    neighbour = F.struct("rank_no", "neighbour_id", "distance_m", "value")
    return (
        _top_k_pairs(pairs, k)
        .groupBy("question")
        .agg(F.collect_list(neighbour).alias("neighbours"))
    )


def _find_pairs_in_skewed_blocks(
    queries: DataFrame, candidates: DataFrame, radius: int, k: int, max_age_days: int
) -> DataFrame:
    """Return all matching pairs from small blocks, and each query's top `k` from skewed blocks."""
    candidate_counts = candidates.groupBy(*_BLOCK_KEYS).agg(
        F.count("*").alias("n_offers")
    )
    n_pairs = F.col("count").cast("double") * F.col("n_offers")
    skewed_blocks, n_skewed = materialize_with_count(
        candidate_counts.filter(F.col("n_offers") > _SMALL_BLOCK_CANDIDATES)
        .join(queries.groupBy(*_BLOCK_KEYS).count(), _BLOCK_KEYS)
        .filter(n_pairs > max_group_rows(queries.sparkSession))
        .select(*_BLOCK_KEYS, F.xxhash64(*_BLOCK_KEYS).alias("box"))
    )
    unskewed_queries = (
        lookup_join(queries, skewed_blocks, _BLOCK_KEYS, "left_anti")
        if n_skewed
        else queries
    )
    pairs = _within(
        grid_join(unskewed_queries, candidates, _BLOCK_KEYS).filter(
            _is_valid_neighbour()
        ),
        radius,
    )
    if not n_skewed:
        return pairs
    skewed_inputs = (
        lookup_join(df, skewed_blocks, _BLOCK_KEYS) for df in (queries, candidates)
    )
    return pairs.union(_search_boxes(*skewed_inputs, radius, k, max_age_days))


def _search_boxes(
    queries: DataFrame, candidates: DataFrame, radius: int, k: int, max_age_days: int
) -> DataFrame:
    """Find each query's top `k` candidates within its `box` using branch and bound."""
    # `reach` is a query's pruning radius: the distance to its k-th nearest neighbour so far.
    columns, box_size, results = (
        ["question", "day", "reach", *_AXES, *_BOX_KEYS],
        2.0 * radius + 1,
        [],
    )
    axis_distances = (
        F.greatest(
            F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)
        )
        for a in _AXES
    )
    min_distance = _distance_m(list(axis_distances))
    frontier = queries.withColumn("reach", F.lit(radius))
    while True:
        frontier, frontier_size = materialize_with_count(frontier.select(*columns))
        if not frontier_size:
            return results[0]
        box_size /= _RADIUS_STEP
        grid_coords = [
            F.rint(F.col(f"to_{axis}") * (EARTH_RADIUS_M / box_size)) for axis in _AXES
        ]
        query_days = materialize(frontier.select(*_BOX_KEYS, "day").distinct())
        active_candidates = lookup_join(candidates, query_days, _BOX_KEYS, "left_semi")
        candidates = materialize(
            active_candidates.withColumn("part", F.xxhash64("box", *grid_coords))
        )
        sub_boxes = materialize(
            _summarise_parts_by_day(candidates, query_days, k + 1, max_age_days)
        )
        in_range = lookup_join(frontier, sub_boxes, [*_BOX_KEYS, "day"]).filter(
            min_distance <= F.col("reach")
        )
        pairs = _within(in_range.select("question", *_AXES, F.inline("shown")), radius)
        top_k = materialize(
            _top_k_pairs(reduce(DataFrame.union, results, pairs), k).distinct()
        )

        # A sub-box's remaining candidates are no closer than its bounding box, and lose the
        # tie-break to every candidate in `shown`.
        kth_rank_keys = top_k.filter(F.col("rank_no") == k).select(
            "question", _rank_key(F.col("distance_m"), _tie_break()).alias("to_beat")
        )
        can_improve = _rank_key(min_distance, F.col("last_shown")) < F.col("to_beat")
        frontier = (
            in_range.filter(F.size("shown") > k)
            .join(kth_rank_keys, "question", "left")
            .filter(F.col("to_beat").isNull() | can_improve)
            .withColumns(
                {"box": F.col("part"), "reach": F.least("reach", "to_beat.distance")}
            )
        )
        candidates = candidates.withColumn("box", F.col("part"))
        results = [top_k.drop("rank_no")]


def _summarise_parts_by_day(
    candidates: DataFrame, query_days: DataFrame, n_latest: int, max_age_days: int
) -> DataFrame:
    """Return the bounds and latest candidates (`shown`) for each sub-box (`part`) and query day."""
    keys = [*_BOX_KEYS, "part"]
    coord_columns = [f"to_{axis}" for axis in _AXES]
    bounds = candidates.groupBy(*keys).agg(
        *[F.min(f"to_{axis}").alias(f"low_{axis}") for axis in _AXES],
        *[F.max(f"to_{axis}").alias(f"high_{axis}") for axis in _AXES],
    )
    return (
        _filter_latest_candidates(candidates, keys, n_latest, max_age_days)
        .join(query_days, _BOX_KEYS)
        .filter(_is_valid_neighbour())
        .groupBy(*keys, "day")
        .agg(
            F.collect_list(F.struct(*_CANDIDATE_COLUMNS, *coord_columns)).alias(
                "shown"
            ),
            F.max(_tie_break()).alias("last_shown"),
        )
        .join(bounds, keys)
    )


def _is_valid_neighbour() -> Column:
    return (F.col("neighbour_day") < F.col("day")) & (F.col("day") <= F.col("last_day"))


def _distance_m(deltas: list[Column]) -> Column:
    return F.rint(great_circle_m(sum(delta * delta for delta in deltas))).cast("int")


def _within(pairs: DataFrame, radius: int) -> DataFrame:
    """Return the query ID (`question`), candidate and `distance_m` of pairs within `radius`."""
    distance = _distance_m([F.col(axis) - F.col(f"to_{axis}") for axis in _AXES])
    pair_distances = pairs.select(
        "question", *_CANDIDATE_COLUMNS, distance.alias("distance_m")
    )
    return pair_distances.filter(F.col("distance_m") <= radius)


def _tie_break() -> Column:
    return F.struct((-F.col("neighbour_day")).alias("age"), "neighbour_id")


def _rank_key(distance: Column, tie_break: Column) -> Column:
    return F.struct(distance.alias("distance"), tie_break.alias("tie_break"))


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top `k` pairs per query with their `rank_no`. Duplicate pairs share a rank."""
    rank_window = Window.partitionBy("question").orderBy(
        "distance_m", F.desc("neighbour_day"), "neighbour_id"
    )
    return pairs.withColumn("rank_no", F.dense_rank().over(rank_window)).filter(
        F.col("rank_no") <= k
    )


def _time_bucket(day: Column) -> Column:
    return F.floor(day / _TIME_BUCKET_DAYS)


def _explode_nearby_cells(radius: int) -> Column:
    """Explode each row into the four grid cells that cover `radius` around its location."""
    cells = [
        _grid_cell(radius, east, north) for east in (-0.5, 0.5) for north in (-0.5, 0.5)
    ]
    return F.explode(F.array(*cells))


def _grid_cell(radius: int, east_offset: float = 0, north_offset: float = 0) -> Column:
    """Return the ID of the grid cell at the given offset, in cells, from a row's location.

    Cells are slightly over two radii wide, so the four cells at half-cell offsets cover the radius.
    Each latitude band has a whole number of cells, so the grid wraps around at the antimeridian.
    """
    cell_size_deg = math.degrees(2.02 * (radius + 0.5) / EARTH_RADIUS_M)
    lat_band = F.floor(F.col("latitude") / cell_size_deg + north_offset)
    n_cells = F.floor(
        360 / cell_size_deg * F.cos(F.radians((F.abs(lat_band) + 2) * cell_size_deg))
    )
    lon_index = F.pmod(
        F.floor((F.col("longitude") + 180) / 360 * n_cells + east_offset), n_cells
    )
    return F.shiftleft(lat_band, 32) + lon_index
