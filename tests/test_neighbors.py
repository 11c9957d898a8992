import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from seedsift.errors import DataError
from seedsift.operators import cells, neighbors
from seedsift.operators.neighbors import NeighborIndex
from seedsift.operators.points import assemble_points
from seedsift.plans.neighbors import (
    approx_knn_classify,
    approx_knn_neighbors,
    knn_neighbors,
)
from seedsift.runtime import local_frame
from tests.support import run_plain_sql

FEATURES = ("a", "b", "c", "d")
SCHEMA = "id bigint, label string, a double, b double, c double, d double"
NEIGHBOR_COUNT = 5


def _make_points(size: int, seed: int) -> np.ndarray:
    """Generate correlated points, a grid with tied distances, many duplicates and outliers."""
    rng = np.random.default_rng(seed)
    correlated = rng.normal(size=(size, 2)) @ [[1, 2, 0, 3], [0, 1, 1, 3.1]]
    grid = rng.integers(0, 4, (size // 3, 4))
    duplicates = np.full((size // 2, 4), 0.5)
    outliers = rng.normal(size=(4, 4)) * [[1e3], [1e6], [1e9], [1e12]]
    return rng.permutation(np.concatenate([correlated, grid, duplicates, outliers]))


CANDIDATES = _make_points(3000, seed=1)
QUERIES = _make_points(400, seed=2)


def _make_frame(spark, points: np.ndarray):
    return local_frame(
        spark, ((n, f"c{n % 3}", *point) for n, point in enumerate(points)), SCHEMA
    )


def _search(spark, index: NeighborIndex, queries: np.ndarray = QUERIES) -> list[list]:
    query_df = assemble_points(
        _make_frame(spark, queries).withColumnRenamed("id", "query"), FEATURES
    )
    results = index.search(query_df, "query").collect()
    assert all(row.label == f"c{row.query % 3}" for row in results)
    return [row.neighbors for row in sorted(results)]


def _brute_force(candidates: np.ndarray) -> list[list]:
    expected = []
    for query in QUERIES:
        distances = np.sqrt(((candidates - query) ** 2).sum(axis=1))
        nearest = np.argsort(distances, kind="stable")[:NEIGHBOR_COUNT]
        expected.append([(distances[n], n, f"c{n % 3}") for n in nearest])
    return expected


@pytest.fixture(scope="module")
def index(spark) -> NeighborIndex:
    return NeighborIndex.build(
        _make_frame(spark, CANDIDATES), FEATURES, "id", "label", NEIGHBOR_COUNT, 200
    )


@pytest.mark.parametrize("slice_rows", [50, 30_000])
def test_search_matches_brute_force(spark, index, monkeypatch, slice_rows):
    monkeypatch.setattr(cells, "_SLICE_ROWS", slice_rows)
    assert _search(spark, index) == _brute_force(CANDIDATES)


def test_query_is_sent_once_per_cell_group(spark, index, monkeypatch):
    request_counts = []

    def ask_cells_spy(requests_df, *args):
        request_counts.append(requests_df.count())
        return cells.ask_cells(requests_df, *args)

    monkeypatch.setattr(neighbors, "ask_cells", ask_cells_spy)
    radii = np.array([nearest[-1].distance for nearest in _search(spark, index)])
    assert sum(request_counts) < len(index.borders.cells_near(QUERIES, radii).flatten())


def test_distances_do_not_overflow_for_large_coordinates(spark):
    candidates = np.vstack([CANDIDATES[:300], [3e200, 4e200, 0, 0]])
    index = NeighborIndex.build(
        _make_frame(spark, candidates), FEATURES, "id", "label", NEIGHBOR_COUNT, 50
    )
    queries = np.array([[-1e200, 0, 0, 0], [3e200, 4e200, 1, 0], CANDIDATES[0]])
    distant, near_outlier, inlier = _search(spark, index, queries)
    assert [(n.distance, n.id) for n in distant] == [
        (1e200, i) for i in range(NEIGHBOR_COUNT)
    ]
    assert [n.distance for n in near_outlier] == pytest.approx(
        [1, *[5e200] * (NEIGHBOR_COUNT - 1)]
    )
    assert inlier[0].distance == 0


def test_build_raises_when_cell_boundaries_exceed_broadcast_limit(spark, no_broadcasts):
    with pytest.raises(DataError, match="raise cell_rows"):
        NeighborIndex.build(
            _make_frame(spark, CANDIDATES), FEATURES, "id", "label", NEIGHBOR_COUNT, 200
        )


def test_cell_size_is_bounded_with_many_duplicate_points(index):
    sizes = [row["count"] for row in index.points.groupBy("cell").count().collect()]
    assert len(sizes) > 10 and max(sizes) <= 400


def test_cells_are_split_again_when_sample_is_too_small(spark, monkeypatch):
    monkeypatch.setattr(cells, "_MAX_SAMPLE", 40)
    index = NeighborIndex.build(
        _make_frame(spark, CANDIDATES), FEATURES, "id", "label", NEIGHBOR_COUNT, 60
    )
    assert (
        max(row["count"] for row in index.points.groupBy("cell").count().collect())
        <= 120
    )
    assert _search(spark, index) == _brute_force(CANDIDATES)


@pytest.mark.parametrize("size", [0, 1, 3])
def test_search_returns_all_candidates_when_fewer_than_k(spark, size):
    candidates = CANDIDATES[:size]
    index = NeighborIndex.build(
        _make_frame(spark, candidates), FEATURES, "id", "label", NEIGHBOR_COUNT
    )
    assert _search(spark, index) == _brute_force(candidates)


def test_approximate_search_has_high_recall(spark, small_dir):
    _, exact = run_plain_sql("knn_neighbors", small_dir)
    kth_distances = {
        query: distance for query, rank, _, _, distance, _ in exact if rank == 7
    }
    approx = approx_knn_neighbors(spark, small_dir).collect()
    assert (
        len({(row.measurement_id, row.neighbor_id) for row in approx})
        == len(approx)
        == len(exact)
    )
    hits = [
        row.distance <= kth_distances[row.measurement_id] * (1 + 1e-9) for row in approx
    ]
    assert np.mean(hits) >= 0.95


def test_few_small_cells_run_in_separate_tasks(spark):
    def count_cell_rows(cell_requests, cell_contents):
        partition_id = TaskContext.get().partitionId()
        return pa.table(
            {
                "task": [partition_id],
                "asked": [len(cell_requests)],
                "held": [len(cell_contents)],
            }
        )

    requests_df, contents_df = (
        spark.range(n).selectExpr("id", "int(id % 8) AS cell") for n in (80, 24)
    )
    counts_df = cells.ask_cells(
        requests_df,
        "id",
        contents_df,
        count_cell_rows,
        "task long, asked long, held long",
    )
    assert sorted(counts_df.collect()) == [
        (partition_id, 10, 3) for partition_id in range(8)
    ]


def test_searches_reuse_table_with_one_row_per_cell(spark, index, monkeypatch):
    contents_dfs = []

    def ask_cells_spy(requests_df, key, contents_df, *args):
        contents_dfs.append(contents_df)
        return cells.ask_cells(requests_df, key, contents_df, *args)

    monkeypatch.setattr(neighbors, "ask_cells", ask_cells_spy)
    assert _search(spark, index, QUERIES[:5]) == _brute_force(CANDIDATES)[:5]
    assert _search(spark, index, QUERIES[:0]) == []
    assert all(df is contents_dfs[0] for df in contents_dfs)
    assert contents_dfs[0].count() == index.points.select("cell").distinct().count()


@pytest.mark.parametrize("scale", [1e-40, 1e-9, 1, 1e13, 1e40])
@pytest.mark.parametrize("is_bounded", [False, True])
def test_rounding_error_does_not_prune_nearly_tied_neighbors(scale, is_bounded):
    rng = np.random.default_rng(0)
    grid = rng.integers(0, 3, (2200, 4)) + rng.normal(size=(2200, 4)) * 1e-9
    queries, x = np.split(grid * scale, [200])
    queries[:100] += scale / 2
    distances = np.sqrt(((queries[:, None] - x) ** 2).sum(axis=2))
    radius = np.sort(distances)[:, NEIGHBOR_COUNT - 1]
    is_candidate = np.zeros(distances.shape, bool)
    for pairs in neighbors._find_candidate_pairs(
        queries, x, radius + (0 if is_bounded else np.inf), NEIGHBOR_COUNT
    ):
        is_candidate[pairs] = True
    assert is_candidate[distances <= radius[:, None]].all()


def test_outlier_in_cell_does_not_prevent_pruning():
    queries, x = np.split(np.random.default_rng(0).normal(size=(1100, 4)), [100])
    x[0] = 1e9
    pairs = neighbors._find_candidate_pairs(
        queries, x, np.full(100, np.inf), NEIGHBOR_COUNT
    )
    assert sum(len(rows) for rows, _ in pairs) < 2 * NEIGHBOR_COUNT * len(queries)


def test_single_cell_group_is_queried_once(spark, monkeypatch):
    calls, candidates = [], CANDIDATES[:500]
    monkeypatch.setattr(
        neighbors,
        "ask_cells",
        lambda *args: calls.append(args) or cells.ask_cells(*args),
    )
    index = NeighborIndex.build(
        _make_frame(spark, candidates), FEATURES, "id", "label", NEIGHBOR_COUNT
    )
    assert _search(spark, index) == _brute_force(candidates) and len(calls) == 1


@pytest.mark.parametrize("parcel_rows", [40, 4096])
def test_queries_to_other_cell_groups_are_batched(
    spark, index, monkeypatch, parcel_rows
):
    calls = []
    monkeypatch.setattr(
        neighbors,
        "ask_cells",
        lambda *args: calls.append(args) or cells.ask_cells(*args),
    )
    monkeypatch.setattr(neighbors, "_PARCEL_ROWS", parcel_rows)
    assert _search(spark, index) == _brute_force(CANDIDATES)
    requests_df, *_, sizes = calls[1]
    assert requests_df.count() < sum(sizes.values()) / 2


@pytest.mark.parametrize("distinct", [3, 10**9])
def test_equal_distances_are_ordered_by_id(distinct):
    rng = np.random.default_rng(0)
    query_indices = rng.integers(300, size=2000)
    ids = rng.permutation(2000)
    distances = rng.integers(distinct, size=2000) / 7
    order = neighbors._argsort_neighbors(query_indices, distances, ids)
    assert np.array_equal(order, np.lexsort((ids, distances, query_indices)))


def test_search_is_exact_with_too_many_cell_groups_to_inline_in_plan(
    spark, index, monkeypatch
):
    monkeypatch.setattr(cells, "_LISTED_CELLS", 1)
    assert _search(spark, index) == _brute_force(CANDIDATES)
