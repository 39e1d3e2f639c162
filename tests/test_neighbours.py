import numpy as np
import pytest

from cardsieve.operators import cells
from cardsieve.operators.distances import Points, closest, filter_queries_by_bound
from cardsieve.operators.frames import create_local_frame
from cardsieve.operators.neighbours import (
    BLOCK_ROWS,
    MIN_RECALL,
    PROBES,
    approximate_neighbours,
    build_index,
    make_nearest_cell_selector,
    nearest_neighbours,
    estimate_probes_for_recall,
    make_bounded_ring_selector,
    search_own_ring,
)
from tests import brute_force
from tests.compare import collect_rows


def create_vector_df(spark, points):
    return create_local_frame(
        spark, enumerate(points.tolist()), "id bigint, vector array<double>"
    )


def search(spark, points, method=nearest_neighbours, **options):
    return collect_rows(method(create_vector_df(spark, points), 5, **options))


def generate_gaussian_points(count):
    """Generate normally distributed points with 32 features of decreasing variance."""
    return np.random.default_rng(0).normal(size=(count, 32)) / np.linspace(1, 4, 32)


def count_compared_pairs(packs_df):
    return packs_df.groupBy().sum("pairs").first()[0]


def generate_edge_case_points():
    """Generate a grid with tied distances, two clusters, extreme outliers and duplicates (a third of rows)."""
    rng = np.random.default_rng(0)
    points = np.vstack(
        [
            rng.integers(0, 3, (100, 4)) / 10,
            rng.normal(size=(150, 4)),
            1e6 + rng.normal(size=(147, 4)) / 100,
            1e9 * rng.normal(size=(3, 4)),
            np.ones((200, 4)),
        ]
    )
    return rng.permutation(points)


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS, 50])
def test_exact_search_matches_brute_force(spark, block_rows):
    points = generate_edge_case_points()
    actual = search(spark, points, block_rows=block_rows)
    assert [row[:3] for row in actual] == [
        (query_id, rank, neighbour_id)
        for query_id, neighbour_ids in enumerate(brute_force.neighbours(points, 5))
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
    ]
    distances = [
        np.linalg.norm(points[query_id] - points[neighbour_id])
        for query_id, _, neighbour_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances)


def test_exact_search_prunes_most_pairs_in_low_dimensions(spark):
    points_df = create_vector_df(spark, generate_gaussian_points(4000)[:, :4])
    index = build_index(points_df, 5, cell_rows=32, block_rows=512)
    _, bounded_df = search_own_ring(index, points_df, 5, 4000)
    assert (
        count_compared_pairs(index.packs(bounded_df, make_bounded_ring_selector(index)))
        < 0.1 * 4000**2
    )


def test_query_is_shuffled_once_for_blocks_in_same_task(spark):
    points_df = create_vector_df(spark, generate_gaussian_points(400))
    index = build_index(points_df, 5, cell_rows=25, block_rows=100)
    queries_df = points_df.selectExpr("*", "double('inf') AS bound")
    matches_df = index.search(queries_df, make_nearest_cell_selector(index, 16), 5, 400)
    assert collect_rows(matches_df, "id", "neighbour_id") == [
        (query_id, neighbour_id)
        for query_id, neighbour_ids in enumerate(
            brute_force.neighbours(generate_gaussian_points(400), 5)
        )
        for neighbour_id in sorted(neighbour_ids)
    ]


def test_shuffle_size_scales_near_linearly_when_probing_all_blocks():
    def count_shuffled_rows(num_blocks):
        num_points = num_blocks * BLOCK_ROWS
        block_sizes = np.full(num_blocks, BLOCK_ROWS)
        query_counts = np.full(num_blocks, num_points)
        blocks_per_band, task_counts = cells.plan_bands(
            block_sizes, query_counts, num_points, cores=16
        )
        return (
            num_points * len(task_counts)
            + blocks_per_band * BLOCK_ROWS * task_counts.sum()
        )

    assert count_shuffled_rows(32) < 5 * count_shuffled_rows(8)


def test_only_hot_blocks_are_replicated_across_tasks():
    block_sizes = np.full(100, BLOCK_ROWS)
    query_counts = np.array([400_000, 0, *block_sizes[2:]])
    blocks_per_band, task_counts = cells.plan_bands(
        block_sizes, query_counts, query_counts.sum(), cores=100
    )
    assert blocks_per_band == 1 and task_counts[0] > 5 and set(task_counts[1:]) == {1}


def test_split_and_replicated_blocks_return_same_neighbours(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(cells, "_FEWEST_VISITS_PER_TASK", 1)
    monkeypatch.setattr(cells, "_VISITS_PER_TASK", 100)
    actual = search(spark, generate_edge_case_points(), block_rows=128)
    expected = brute_force.neighbours(generate_edge_case_points(), 5)
    assert [row[2] for row in actual] == [
        neighbour_id for neighbour_ids in expected for neighbour_id in neighbour_ids
    ]


def test_ring_search_skips_queries_with_no_match_within_bound(monkeypatch):
    candidates = Points(np.arange(4000), generate_gaussian_points(4000))
    ring_sizes = np.full(80, 50)
    queries = candidates.take(slice(100))
    query_counts = []
    expected = closest(queries, np.full(100, np.inf), candidates, 5)

    def closest_spy(query_batch, *args):
        query_counts.append(len(query_batch.ids))
        return closest(query_batch, *args)

    monkeypatch.setattr(cells, "closest", closest_spy)
    actual = cells._search_band(
        queries,
        expected.tie_key[4::5].copy(),
        np.ones((80, 100)),
        candidates,
        ring_sizes,
        5,
    )
    assert actual == expected.to_batch()
    assert sum(query_counts) <= 100 * 6


@pytest.mark.parametrize("scale", [1e-30, 1e-5, 1, 1e10, 1e19, 1e140])
def test_distance_bound_is_inclusive(scale):
    queries, candidates = np.split(scale * generate_edge_case_points(), 2)
    for group in np.split(candidates, 30):
        min_sq_dists = ((queries[:, None] - group) ** 2).sum(axis=2).min(axis=1)
        bounds = np.where(
            min_sq_dists < 1e15, min_sq_dists.clip(max=1e15).round(10), min_sq_dists
        )
        [retained_queries] = filter_queries_by_bound(
            queries, bounds, [group], np.ones((1, 300))
        )
        assert len(retained_queries) == 300


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS, 4])
def test_duplicate_ids_share_neighbours_and_exclude_self_matches(spark, block_rows):
    rows = [
        (1, [0.0]),
        (1, [10.0]),
        (2, [1.0]),
        (3, [10.5]),
        (4, [20.0]),
        (5, [20.0]),
        (6, [1e30]),
    ]
    points_df = create_local_frame(spark, rows, "id bigint, vector array<double>")
    assert collect_rows(
        nearest_neighbours(points_df, 1, block_rows), "id", "neighbour_id", "distance"
    ) == [
        (1, 3, 0.5),
        (2, 1, 1.0),
        (3, 1, 0.5),
        (4, 5, 0.0),
        (5, 4, 0.0),
        (6, 1, 1e30),
    ]


@pytest.mark.parametrize("method", [nearest_neighbours, approximate_neighbours])
@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_returns_all_other_points_when_fewer_than_k(spark, method, count):
    assert len(search(spark, np.eye(count), method)) == count * max(0, count - 1)


@pytest.mark.parametrize("probes", [1, PROBES])
def test_approximate_search_meets_accuracy_bounds_even_with_too_few_probes(
    spark, probes
):
    points = generate_gaussian_points(3000)
    actual = search(spark, points, approximate_neighbours, probes=probes, cell_rows=24)
    distances = np.array([row[3] for row in actual]).reshape(3000, 5)
    exact_distances = np.linalg.norm(
        points[brute_force.neighbours(points, 5)] - points[:, None], axis=2
    )
    assert 0.8 <= (distances <= exact_distances[:, 4:] + 1e-12).mean() < 1
    assert distances.sum() <= 1.01 * exact_distances.sum()


def test_approximate_search_returns_k_neighbours_for_duplicates_and_outliers(spark):
    actual = search(
        spark,
        generate_edge_case_points(),
        approximate_neighbours,
        probes=1,
        cell_rows=4,
    )
    assert (
        len(
            {
                (query_id, match_id)
                for query_id, _, match_id, _ in actual
                if query_id != match_id
            }
        )
        == 600 * 5
    )


def test_approximate_search_comparisons_scale_near_linearly(spark):
    def count_pairs(num_points):
        points_df = create_vector_df(spark, generate_gaussian_points(num_points))
        index = build_index(points_df, 5, cell_rows=64, block_rows=BLOCK_ROWS)
        probes = max(
            PROBES, estimate_probes_for_recall(index, points_df, 5, MIN_RECALL)
        )
        queries_df = points_df.selectExpr("*", "double('inf') AS bound")
        return count_compared_pairs(
            index.packs(queries_df, make_nearest_cell_selector(index, probes))
        )

    assert count_pairs(10_000) < 5 * count_pairs(2500)
