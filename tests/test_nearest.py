import math
import random
from collections import namedtuple

import pytest
from pyspark.sql import DataFrameWriter

from arpent.operators import nearest
from arpent.operators.nearest import find_nearest_earlier
from arpent.operators.tile_search import nearest_in_tiles
from arpent.sources.tables import create_local_table
from tests.support import as_if_huge, assert_same_rows, physical_plan, record_calls

COLUMNS = {
    "id": "bigint",
    "kind": "int",
    "day": "int",
    "longitude": "double",
    "latitude": "double",
    "value": "double",
}
Point = namedtuple("Point", COLUMNS)


def haversine_m(a: Point, b: Point) -> int:
    dlat = math.radians(b.latitude - a.latitude)
    dlon = math.radians(b.longitude - a.longitude)
    cos_lat_product = math.cos(math.radians(a.latitude)) * math.cos(
        math.radians(b.latitude)
    )
    half_chord = math.sqrt(
        math.sin(dlat / 2) ** 2 + cos_lat_product * math.sin(dlon / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(half_chord))


def brute_force_nearest(points: list[Point]):
    for a in points:
        candidates = (
            b for b in points if a.kind == b.kind and 1 <= a.day - b.day <= 365
        )
        top_k = sorted((haversine_m(a, b), -b.day, b.id, b.value) for b in candidates)[
            :5
        ]
        for rank, (distance, _, neighbour_id, value) in enumerate(top_k, start=1):
            if distance <= 1000:
                yield a.id, rank, neighbour_id, distance, value


def generate_clustered_points(*clusters) -> list[Point]:
    rng = random.Random(0)
    samples = [
        (
            rng.choice([1, 1, 2]),
            rng.choice(days),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
            lat + rng.uniform(-spread, spread) * math.cos(math.radians(lat)),
        )
        for n, lon, lat, spread, days in clusters
        for _ in range(n)
    ]
    rng.shuffle(samples)
    return [
        Point(point_id, *sample, rng.random())
        for point_id, sample in enumerate(samples)
    ]


def assert_matches_brute_force(spark, points):
    result = find_nearest_earlier(
        create_local_table(spark, COLUMNS, points), 5, 1000, 365
    )
    assert_same_rows(result, brute_force_nearest(points))


def test_sparse_points_at_antimeridian_equator_and_high_latitude(spark):
    days = range(-400, 400)
    assert_matches_brute_force(
        spark,
        generate_clustered_points((200, 180, 84.9, 0.3, days), (200, 0, 0, 0.03, days)),
    )


def test_dense_spatial_and_temporal_clusters(spark):
    points = generate_clustered_points(
        (400, 2.35, 48.85, 0, range(1000, 1030)),
        (500, 2.35, 48.85, 0.0002, range(900, 1100)),
        (300, 2.36, 48.85, 0.001, [500]),
        (300, 2.355, 48.85, 0.0001, [865, 866]),
        (100, 2.35, 48.85, 0.02, range(400, 1500)),
    )
    with as_if_huge(spark, max_group_rows=100):
        assert_matches_brute_force(spark, points)


def test_comparisons_between_dense_clusters_grow_subquadratically(spark, monkeypatch):
    within_calls = record_calls(monkeypatch, nearest, "_within")

    def count_candidate_pairs(cluster_size: int) -> int:
        within_calls.clear()
        clusters = (cluster_size, 2.35, 48.85, 0.0003, [500]), (
            cluster_size,
            2.358,
            48.85,
            0.0003,
            [501],
        )
        assert_matches_brute_force(
            spark,
            [point._replace(kind=1) for point in generate_clustered_points(*clusters)],
        )
        return sum(pairs.count() for pairs, _ in within_calls)

    n_pairs_small = count_candidate_pairs(1000)
    n_pairs_large = count_candidate_pairs(2000)
    assert n_pairs_large < 2.7 * n_pairs_small
    assert n_pairs_large < 2000**2 / 8


@pytest.mark.parametrize("n_points", [200, 2000])
def test_search_avoids_joins_as_density_increases(spark, monkeypatch, n_points):
    points = generate_clustered_points((n_points, 2.35, 48.85, 0.01, range(700)))
    write_calls = record_calls(monkeypatch, DataFrameWriter, "parquet")
    result = find_nearest_earlier(
        create_local_table(spark, COLUMNS, points), 5, 1000, 365
    )
    materialized = [writer._df for writer, _ in write_calls]
    plans = "".join(map(physical_plan, [*materialized, result]))
    # One shuffle counts the points per tile, and the other partitions the points by tile.
    assert plans.count("Exchange") == 2 and "Join" not in plans
    assert sum(df.count() for df in materialized) == result.count()
    assert_same_rows(result, brute_force_nearest(points))


def test_oversized_tiles_are_split_and_resolve_only_searches_within_margins(spark):
    days = range(500)
    # (0, 0) lies on a tile boundary at every tile size.
    points = generate_clustered_points(
        (100, 0, 0, 0.03, days), (800, 0, 0, 0.002, days), (800, 2, 48, 0.005, days)
    )
    with as_if_huge(spark, max_group_rows=300):
        result = nearest_in_tiles(
            create_local_table(spark, COLUMNS, points), 5, 1000, 365
        ).collect()
    unresolved_ids = {row.id for row in result if row.rank_no is None}
    assert 0 < len(unresolved_ids) < len(points) / 2
    assert_same_rows(
        (row for row in result if row.rank_no is not None),
        (row for row in brute_force_nearest(points) if row[0] not in unresolved_ids),
    )


def test_finds_neighbours_beyond_tile_margin_across_antimeridian_and_equator(spark):
    days = [-365, -1, 0, 1, 365, 366]
    with as_if_huge(spark, max_group_rows=10):
        assert_matches_brute_force(
            spark,
            generate_clustered_points(
                (200, 180, 84.9, 0.2, days), (200, 0, 0, 0.02, days)
            ),
        )
