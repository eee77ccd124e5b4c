"""Test similarity joins against brute-force results, with thresholds low enough to cover every branch."""

import math
import random
from collections import defaultdict
from itertools import product

import pytest

from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.overlap import top_k_by_overlap
from playmart.operators.proximity import nearest_within, neighbours_within
from playmart.sources.tables import create_literal_df
from tests.support import assert_same_rows, collect_sorted_rows, collect_stage_metrics


def edits(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return costs[-1]


def haversine_km(point: tuple, other: tuple) -> float:
    lat, lon, other_lat, other_lon = map(math.radians, (*point[1:], *other[1:]))
    sin_half_dlat = math.sin((other_lat - lat) / 2)
    sin_half_dlon = math.sin((other_lon - lon) / 2)
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                sin_half_dlat**2
                + math.cos(lat) * math.cos(other_lat) * sin_half_dlon**2
            )
        )
    )


def compute_top_four_neighbours(
    memberships: list[tuple[int, int]], min_shared: int
) -> list[tuple]:
    groups_by_item = defaultdict(set)
    for group, item in memberships:
        groups_by_item[item].add(group)
    expected = []
    for item, groups in groups_by_item.items():
        scores = [
            (
                other,
                len(groups & other_groups),
                len(groups & other_groups) / len(groups | other_groups),
            )
            for other, other_groups in groups_by_item.items()
        ]
        neighbours = [
            neighbour
            for neighbour in scores
            if neighbour[0] != item and neighbour[1] >= min_shared
        ]
        neighbours.sort(key=lambda neighbour: (-neighbour[2], neighbour[0]))
        expected += [
            (item, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:4], start=1)
        ]
    return expected


@pytest.mark.parametrize("crowd", [1000, 12], ids=["plain", "refined"])
def test_edit_distance_join_matches_brute_force(spark, crowd):
    rng = random.Random(4)

    def generate_texts() -> set[tuple[int, str]]:
        short_texts = {
            (rng.randrange(2), "".join(rng.choices("ab\U0001f3b5", k=rng.randrange(8))))
            for _ in range(60)
        }
        return short_texts | {
            (0, f"episode number {rng.randrange(3000)}") for _ in range(50)
        }

    probes = generate_texts()
    targets = generate_texts()
    expected = [
        (key, probe, target, edits(probe, target))
        for (key, probe), (target_key, target) in product(probes, targets)
        if key == target_key and edits(probe, target) <= 2
    ]
    input_dfs = create_literal_df(
        spark, probes, "key int, probe string"
    ), create_literal_df(spark, targets, "key int, target string")
    assert_same_rows(
        collect_sorted_rows(edit_distance_join(*input_dfs, ["key"], 2, crowd)), expected
    )


@pytest.mark.parametrize(
    "tile, min_shared",
    [(500, 2), (20, 2), (20, 1), (3, 2)],
    ids=["plain", "huge groups", "one shared", "tiled"],
)
def test_top_k_by_overlap_matches_brute_force_jaccard(spark, tile, min_shared):
    rng = random.Random(5)
    group_sizes = [70, 50, 40, 30] + [rng.randint(1, 8) for _ in range(130)]
    memberships = [
        (group, item)
        for group, size in enumerate(group_sizes)
        for item in rng.sample(range(80 if size > 8 else 55), size)
    ]
    memberships_df = create_literal_df(
        spark, memberships + memberships[:50], "group int, item int"
    )
    assert_same_rows(
        collect_sorted_rows(top_k_by_overlap(memberships_df, 4, min_shared, tile)),
        compute_top_four_neighbours(memberships, min_shared),
    )


@pytest.mark.parametrize("groups, items", [(100, 120), (1100, 24)])
def test_bitmasks_handle_any_number_of_large_groups(spark, groups, items):
    rng = random.Random(7)
    memberships = [
        (group, item)
        for group in range(groups)
        for item in rng.sample(range(items), items // 2)
    ]
    memberships += [
        (-group, item)
        for group in range(1, 40)
        for item in rng.sample(range(items + 5), 3)
    ]
    result_df = top_k_by_overlap(
        create_literal_df(spark, memberships, "group int, item int"), 4, 2, tile=10
    )
    assert_same_rows(
        collect_sorted_rows(result_df), compute_top_four_neighbours(memberships, 2)
    )


def test_distinct_large_groups_are_compared_in_parallel_without_shuffling_all_pairs(
    spark,
):
    memberships_df = (
        spark.range(100 * 4000)
        .filter("hash(id) % 2 = 0")
        .selectExpr("id div 4000", "id % 4000")
    )
    stages = collect_stage_metrics(
        spark, lambda: top_k_by_overlap(memberships_df, 10, 2).collect()
    )
    largest_shuffle_stage = max(stages, key=lambda stage: stage.shuffleWriteRecords())
    assert largest_shuffle_stage.shuffleWriteRecords() < 4000**2 / 20
    assert largest_shuffle_stage.numTasks() >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("comparisons", [100_000, 200], ids=["plain", "split cells"])
def test_neighbours_within_matches_brute_force(spark, comparisons):
    rng = random.Random(6)
    city = [(rng.gauss(48, 0.15), rng.gauss(11, 0.2)) for _ in range(250)]
    date_line = [
        (rng.uniform(-0.3, 0.3), rng.choice([-1, 1]) * rng.uniform(179.7, 180))
        for _ in range(25)
    ]
    pole = [(rng.uniform(89.6, 90), rng.uniform(-180, 180)) for _ in range(25)]
    positions = [*city, *city[:1] * 30, *date_line, *pole, (-30.0, 20.0)]
    points = [
        (point_id, *position)
        for point_id, position in enumerate(rng.sample(positions, len(positions)))
    ]
    expected = []
    for point in points:
        neighbours = [
            (km, other[0])
            for other in points
            if other != point and (km := haversine_km(point, other)) <= 50
        ]
        km, nearest_id = min(neighbours, default=(None, None))
        expected.append((point[0], len(neighbours), nearest_id, km))
    result_df = neighbours_within(
        create_literal_df(spark, points, "id int, lat double, lon double"),
        50,
        comparisons,
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("comparisons", [100_000, 50], ids=["plain", "split cells"])
def test_nearest_within_matches_brute_force_per_join_key(spark, comparisons):
    rng = random.Random(8)
    locations = [
        (rng.randrange(2), rng.gauss(48, 0.5), (rng.gauss(0, 0.7) + 360) % 360 - 180)
        for _ in range(600)
    ]
    points = [*locations[:400], *locations[:1] * 30, (0, -30.0, 20.0), (2, 48.0, 180.0)]
    targets = [
        (*location, target_id)
        for target_id, location in enumerate(locations[390:] + locations[-20:])
    ]
    expected = []
    for point in set(points):
        candidates = [
            (haversine_km(point, target[:3]), target[3])
            for target in targets
            if target[0] == point[0]
        ]
        km, nearest_id = min(candidates, default=(math.inf, None))
        expected += [(*point, km, nearest_id)] * (km <= 50)
    point_schema = "kind int, lat double, lon double"
    input_dfs = create_literal_df(spark, points, point_schema), create_literal_df(
        spark, targets, f"{point_schema}, id int"
    )
    result_df = nearest_within(*input_dfs, 50, comparisons)
    assert_same_rows(collect_sorted_rows(result_df), expected)
