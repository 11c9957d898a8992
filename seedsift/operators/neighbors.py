"""An exact k-nearest-neighbour join that avoids a cross join.

Candidates are split into cells along their principal axes. Each query searches its own cell first,
which bounds the distance to its k-th neighbour, and then only the cells within that radius.
Adjacent cells form a spatial partition (``CellBoundaries.districts``), so a query is shuffled once
per partition instead of once per cell. The local search (a query's own partition) and the remote
search (other partitions) are both joins on the partition ID. Queries are sent to remote partitions
in bounded batches, and a final join on the batch ID (``parcel``) merges the top k per query.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seedsift.functions.draws import uniform
from seedsift.functions.sql import double, quoted
from seedsift.operators.cells import (
    CellBoundaries,
    ask_cells,
    compute_cell_boundaries,
    assign_cells,
)
from seedsift.operators.parcels import pack, unpack
from seedsift.operators.points import (
    assemble_points,
    gather,
    group_indices_by_value,
    to_matrix,
    schema_with_field,
)
from seedsift.runtime import materialize, ship_package
from seedsift.sources.tables import write_table

CELL_ROWS = 2048

_PCA_SAMPLE_SIZE = 2048
_PAIRS_PER_BLOCK = 2**17
_ROUTING_BATCH_ROWS = 1024
_PARCEL_ROWS = 4096
_QUERY_BATCH_SCHEMA = """
    parcel string, rows binary, travellers binary, goals array<struct<cell: int, size: int>>"""
# The initial radius is derived from the nearest candidate in each of this many groups per neighbour.
_GROUPS_PER_NEIGHBOR = 16
# The matrix product is safe in float32 when the largest squared norm is within this range.
_FLOAT32_SAFE_RANGE = (1e-20, 1e30)


@dataclass(frozen=True)
class NeighborIndex:
    """A spatial index: candidates (``id``, ``label``, ``point``, ``cell``) and cell boundaries.

    ``contents`` packs the same candidates into one row per cell, which is far cheaper to shuffle.
    """

    points: DataFrame
    contents: DataFrame
    neighbor_count: int
    borders: CellBoundaries

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        key: str,
        label: str,
        neighbor_count: int,
        rows_per_cell: int = CELL_ROWS,
    ) -> Self:
        """Build the index from rows with a unique integer ``key`` and no missing features.

        Ties go to the lower key, so only the first ``neighbor_count`` duplicates of a point can be
        neighbours. Dropping the rest does not change the results and avoids skew from hot points.
        """
        feature_cols = [quoted(name) for name in features]
        duplicate_rank = f"row_number() OVER (PARTITION BY {', '.join(feature_cols)} ORDER BY {quoted(key)})"
        ranked_df = rows.selectExpr(
            f"{quoted(key)} AS id",
            f"{quoted(label)} AS label",
            *feature_cols,
            f"{duplicate_rank} AS copy",
        )
        eligible_df = ranked_df.filter(f"copy <= {neighbor_count}").drop("copy")
        points_df = materialize(assemble_points(eligible_df, features))
        point_count = points_df.count()
        axes = np.eye(len(features))
        if point_count > rows_per_cell:
            sample_df = points_df.filter(
                f"{uniform('id', 0, 'axes')} < {double(_PCA_SAMPLE_SIZE / point_count)}"
            )
            axes = _principal_axes(
                to_matrix(sample_df.toArrow().sort_by("id")["point"])
            )
        borders = compute_cell_boundaries(points_df, axes, point_count, rows_per_cell)
        points_df = assign_cells(points_df, borders)
        return cls(points_df, _pack_cells(points_df, borders), neighbor_count, borders)

    def search(self, queries_df: DataFrame, key: str, reach: float = 1.0) -> DataFrame:
        """Replace each query's ``point`` with ``neighbors``: (distance, id, label), nearest first.

        ``key`` must be unique among the queries. A ``reach`` below 1 makes the search approximate:
        only cells within that fraction of the bounding radius are searched. Distances remain exact.
        """
        label_type = self.points.schema["label"].dataType.simpleString()
        neighbor_type = f"struct<distance: double, id: bigint, label: {label_type}>"
        count = self.neighbor_count
        borders = self.borders
        partition_ids = self.borders.districts()
        spark = queries_df.sparkSession
        partition_borders = borders.uncut(partition_ids >= 0)
        borders_bc = spark.sparkContext.broadcast(
            (borders, partition_ids, partition_borders)
        )

        def find_neighbors(
            partition_id: int, asked: pa.Table, cells: pa.Table
        ) -> tuple[pa.Array, np.ndarray]:
            borders, partition_ids, _ = borders_bc.value
            is_remote = (partition_ids >= 0) & (partition_ids != partition_id)
            return _search_partition(
                asked, cells, borders.uncut(is_remote), count, reach
            )

        def search_single_partition(asked: pa.Table, cells: pa.Table) -> pa.Table:
            neighbors, _ = find_neighbors(0, asked, cells)
            return asked.append_column("neighbors", neighbors).drop_columns(
                ["point", "cell"]
            )

        def search_local(asked: pa.Table, cells: pa.Table) -> pa.Table:
            neighbors, scope = find_neighbors(asked["cell"][0].as_py(), asked, cells)
            results = asked.append_column("neighbors", neighbors).append_column(
                "scope", [scope]
            )
            batches = results.combine_chunks().to_batches(batch_size)
            return pa.concat_tables(
                _pack_query_batch(batch, borders_bc.value[-1], count)
                for batch in batches
            )

        def search_remote(asked: pa.Table, cells: pa.Table) -> pa.Table:
            remote_queries = pa.Table.from_batches(
                map(unpack, asked["rows"].to_pylist())
            )
            neighbors, _ = find_neighbors(
                asked["cell"][0].as_py(), remote_queries, cells
            )
            batches = (
                remote_queries.select(["place"])
                .append_column("neighbors", neighbors)
                .to_batches()
            )
            return pa.table(
                {
                    "parcel": asked["parcel"],
                    "rows": [pack(batch, None) for batch in batches],
                }
            )

        assigned_df = materialize(assign_cells(queries_df, partition_borders))
        batch_size = _PARCEL_ROWS
        schema = schema_with_field(
            queries_df.drop("point"), "neighbors", f"array<{neighbor_type}>"
        )
        if partition_borders.axis[0] < 0:
            # There is only one spatial partition, so no remote search is needed.
            return materialize(
                ask_cells(
                    assigned_df, key, self.contents, search_single_partition, schema
                )
            )
        batches_df = ask_cells(
            assigned_df, key, self.contents, search_local, _QUERY_BATCH_SCHEMA
        )
        batches_df = materialize(batches_df)
        payload_schema = "parcel string, rows binary"
        query_counts = dict(
            batches_df.selectExpr("inline(goals)").groupBy("cell").sum("size").collect()
        )
        routed_df = batches_df.select("parcel", "travellers").mapInArrow(
            _route_query_batches, f"{payload_schema}, cell int"
        )
        remote_results_df = ask_cells(
            routed_df,
            "parcel",
            self.contents,
            search_remote,
            payload_schema,
            None,
            query_counts,
        )
        local_by_batch = batches_df.select("parcel", "rows").groupBy("parcel")
        return local_by_batch.cogroup(remote_results_df.groupBy("parcel")).applyInArrow(
            lambda local, remote: _merge_neighbors(local, remote, count), schema
        )

    def save(self, folder: str) -> dict:
        """Write the candidates to ``folder`` and return the JSON-serialisable index metadata."""
        write_table(self.points, folder, "points")
        return {
            "neighbor_count": self.neighbor_count,
            "borders": self.borders.to_json(),
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: dict) -> Self:
        points_df = spark.read.parquet(f"{folder}/points")
        borders = CellBoundaries.of(**saved["borders"])
        return cls(
            points_df, _pack_cells(points_df, borders), saved["neighbor_count"], borders
        )


def _pack_cells(points_df: DataFrame, borders: CellBoundaries) -> DataFrame:
    """Materialise one row per cell: ``part`` is its ID and ``cell`` its partition, the join key."""
    ship_package(points_df.sparkSession)
    partition_ids_bc = points_df.sparkSession.sparkContext.broadcast(
        np.int32(borders.districts())
    )

    def pack_cell(candidates: pa.Table) -> pa.Table:
        cell_id = candidates["cell"][:1].to_numpy()
        x = [to_matrix(candidates["point"]).astype(float).tobytes()]
        array_cols = {
            name: pa.ListArray.from_arrays(
                [0, len(candidates)], candidates[name].combine_chunks()
            )
            for name in ("id", "label")
        }
        return pa.table(
            {
                "cell": partition_ids_bc.value[cell_id],
                "part": cell_id,
                **array_cols,
                "x": x,
            }
        )

    label_type = points_df.schema["label"].dataType.simpleString()
    schema = (
        f"cell int, part int, id array<bigint>, label array<{label_type}>, x binary"
    )
    candidates_df = points_df.selectExpr("cell", "bigint(id) AS id", "label", "point")
    return materialize(candidates_df.groupBy("cell").applyInArrow(pack_cell, schema))


def _pack_query_batch(
    results: pa.RecordBatch, partition_borders: CellBoundaries, count: int
) -> pa.Table:
    """Serialise a batch's local results, and the queries needing a remote search, into one row."""
    nearby = _find_nearby_cells(
        partition_borders, to_matrix(results["point"]), results["scope"].to_numpy()
    )
    is_remote = nearby.flatten().to_numpy() != results["cell"][0].as_py()
    targets = nearby.flatten().filter(is_remote)
    query_idx, target_counts = np.unique(
        nearby.value_parent_indices().filter(is_remote), return_counts=True
    )
    offsets = results["neighbors"].offsets.to_numpy()
    neighbors = results["neighbors"].values
    radius = np.full(len(results), np.inf)
    has_k_neighbors = np.diff(offsets) == count
    radius[has_k_neighbors] = neighbors.field("distance").to_numpy()[
        offsets[1:][has_k_neighbors] - 1
    ]
    remote_queries = {
        "place": query_idx,
        "radius": radius[query_idx],
        **{name: results[name].take(query_idx) for name in ("point", "scope")},
        "goals": pa.ListArray.from_arrays(
            np.int32(np.append(0, target_counts.cumsum())), targets
        ),
    }
    query_counts = map(np.int32, np.unique(targets, return_counts=True))
    query_counts = pa.StructArray.from_arrays(list(query_counts), ["cell", "size"])
    row = {
        "parcel": [uuid.uuid4().hex],
        "rows": [pack(results.drop_columns(["point", "cell", "scope"]), None)],
        "travellers": [pack(pa.record_batch(remote_queries), None)],
        "goals": pa.ListArray.from_arrays([0, len(query_counts)], query_counts),
    }
    return pa.table(row)


def _route_query_batches(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each query batch into one row per remote partition that its queries must search."""
    for batch in parcels:
        for batch_id, blob in zip(
            batch["parcel"].to_pylist(), batch["travellers"], strict=True
        ):
            queries = unpack(blob.as_py())
            targets = queries["goals"]
            queries = queries.drop_columns("goals")
            query_idx = targets.value_parent_indices().to_numpy()
            for partition_id, indices in group_indices_by_value(
                targets.flatten().to_numpy()
            ):
                payloads = [pack(queries.take(query_idx[indices]), None)]
                partition_ids = np.int32([partition_id])
                yield pa.record_batch(
                    {"parcel": [batch_id], "rows": payloads, "cell": partition_ids}
                )


def _merge_neighbors(
    local_results: pa.Table, remote_results: pa.Table, count: int
) -> pa.Table:
    """Merge a batch's local and remote results, keeping the ``count`` nearest per query."""
    queries = unpack(local_results["rows"][0].as_py())
    query_idx, candidates = [queries["neighbors"].value_parent_indices()], [
        queries["neighbors"].flatten()
    ]
    for batch in map(unpack, remote_results["rows"].to_pylist()):
        query_idx.append(batch["place"].take(batch["neighbors"].value_parent_indices()))
        candidates.append(batch["neighbors"].flatten())
    query_idx, candidates = np.concatenate(query_idx), pa.concat_arrays(candidates)
    order = _argsort_neighbors(
        query_idx, *(np.asarray(candidates.field(name)) for name in ("distance", "id"))
    )
    sizes = np.bincount(query_idx, minlength=len(queries))
    ranks = np.arange(len(order)) - (sizes.cumsum() - sizes).repeat(sizes)
    offsets = np.int32(np.append(0, np.minimum(sizes, count).cumsum()))
    neighbors = pa.ListArray.from_arrays(offsets, candidates.take(order[ranks < count]))
    return pa.table([*queries.columns[:-1], neighbors], queries.column_names)


def vote_weight(neighbor: str) -> str:
    """Return SQL for a neighbour's inverse-distance weight. Only exact matches count, if any."""
    exact_match = f"double({neighbor}.distance = 0)"
    return f"IF(neighbors[0].distance = 0, {exact_match}, 1 / {neighbor}.distance)"


def _principal_axes(x: np.ndarray) -> np.ndarray:
    """Return the PCA rotation, which decorrelates the features and preserves distances."""
    centered = x - x.mean(axis=0)
    centered /= np.abs(centered).max() or 1.0
    return np.linalg.eigh(centered.T @ centered).eigenvectors


def _euclidean_norms(vectors: np.ndarray) -> np.ndarray:
    """Return row-wise L2 norms. Scaling by a power of two avoids overflow and loses no precision."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    return np.ldexp(
        np.sqrt((np.ldexp(vectors, -exponents[:, None]) ** 2).sum(axis=1)), exponents
    )


def _find_nearby_cells(
    borders: CellBoundaries, queries: np.ndarray, scope: np.ndarray
) -> pa.ListArray:
    chunks = (
        np.array_split(values, len(scope) // _ROUTING_BATCH_ROWS + 1)
        for values in (queries, scope)
    )
    return pa.concat_arrays(list(map(borders.cells_near, *chunks)))


def _argsort_neighbors(
    query_idx: np.ndarray, distances: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return indices that sort by query, distance and ID. The ID sort is only needed for ties."""
    order = distances.argsort()
    query_idx = query_idx.astype(np.min_scalar_type(query_idx.max(initial=0)))
    order = order[query_idx[order].argsort(kind="stable")]
    sorted_dists = distances[order]
    sorted_queries = query_idx[order]
    is_tie = (sorted_dists[1:] == sorted_dists[:-1]) & (
        sorted_queries[1:] == sorted_queries[:-1]
    )
    if (ids[order[1:][is_tie]] < ids[order[:-1][is_tie]]).any():
        return np.lexsort((ids, distances, query_idx))
    return order


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` of a sparse mask, bit-packing it to skip eight zeros at a time."""
    packed = np.packbits(mask)
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(np.unpackbits(packed[byte_idx]).view(bool))
    return byte_idx[bit_idx >> 3] * 8 + (bit_idx & 7)


def _find_candidate_pairs(
    queries: np.ndarray, x: np.ndarray, radius: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs left after pruning by matrix product. Pairs that overflow are kept."""
    center = np.sort(x[:9], axis=0)[len(x[:9]) // 2]
    queries, x = queries - center, x - center
    query_sq_norms, sq_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (queries, x)
    )
    fits_float32 = (
        _FLOAT32_SAFE_RANGE[0]
        < max(query_sq_norms.max(), sq_norms.max())
        < _FLOAT32_SAFE_RANGE[1]
    )
    precision = np.finfo(np.float32 if fits_float32 else np.float64)
    # Allow several times the rounding error of the product, relative to the squared norms.
    rel_tol = 4 * (x.shape[1] + 4) * float(precision.eps)
    sq_norms[np.isinf(sq_norms)] = np.nan
    queries = np.column_stack([queries, np.ones(len(queries))]).astype(precision.dtype)
    weights = np.vstack([-2 * x.T, (1 - rel_tol) * sq_norms]).astype(precision.dtype)
    bounds = radius**2 * (1 + rel_tol) - query_sq_norms
    query_tol = 2 * rel_tol * query_sq_norms + precision.tiny
    needs_initial_bound = len(x) >= count and np.isinf(radius).any()
    group_count = min(len(x), _GROUPS_PER_NEIGHBOR * count)
    remainder = len(x) % group_count
    group_tol = (
        (2 * rel_tol * sq_norms[remainder:])
        .reshape(-1, group_count)
        .max(axis=0)
        .astype(precision.dtype)
    )
    block_size = max(1, _PAIRS_PER_BLOCK // len(x))
    pairs = []
    pair_count = 0
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        lower = queries[block] @ weights
        bound = bounds[block]
        if needs_initial_bound:
            upper = (
                lower[:, remainder:].reshape(len(lower), -1, group_count).min(axis=1)
                + group_tol
            )
            bound = np.minimum(bound, np.partition(upper, count - 1)[:, count - 1])
        bound = (bound + query_tol[block]).astype(precision.dtype)
        pairs.append(start * len(x) + _sparse_flatnonzero(~(lower > bound[:, None])))
        pair_count += len(pairs[-1])
        if pair_count >= _PAIRS_PER_BLOCK or block.stop >= len(queries):
            yield np.divmod(np.concatenate(pairs), len(x))
            pairs, pair_count = [], 0


@np.errstate(over="ignore", invalid="ignore")
def _search_partition(
    asked: pa.Table, cells: pa.Table, borders: CellBoundaries, count: int, reach: float
) -> tuple[pa.Array, np.ndarray]:
    """Return each query's nearest candidates in one partition, and its remaining search radius.

    Queries without a ``radius`` search their own cell first. Candidates outside the radius may
    be omitted.
    """
    queries = to_matrix(asked["point"])
    x = np.frombuffer(b"".join(cells["x"].to_pylist())).reshape(-1, queries.shape[1])
    candidates = pa.table(
        {name: cells[name].combine_chunks().flatten() for name in ("id", "label")}
    )
    cell_ids = cells["part"].take(cells["id"].combine_chunks().value_parent_indices())
    indices_by_cell = dict(group_indices_by_value(cell_ids.to_numpy()))
    id_ranks = np.append(
        candidates["id"].to_numpy().argsort().argsort(), len(candidates)
    )
    # Empty slots hold a sentinel index, one past the last candidate, at infinite distance.
    nearest_idx = np.full((len(asked), count), len(candidates))
    distances = np.full(nearest_idx.shape, np.inf)
    is_local = "radius" not in asked.column_names
    radius = (
        np.full(len(asked), np.inf) if is_local else asked["radius"].to_numpy().copy()
    )

    def update_nearest(query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        pair_dists = _euclidean_norms(
            gather(queries, query_idx, axis=0) - gather(x, candidate_idx, axis=0)
        )
        updated = query_idx[np.diff(query_idx, prepend=-1) > 0]
        query_idx = np.append(query_idx, updated.repeat(count))
        candidate_idx = np.append(candidate_idx, nearest_idx[updated])
        pair_dists = np.append(pair_dists, distances[updated])
        order = _argsort_neighbors(query_idx, pair_dists, id_ranks[candidate_idx])
        top_k = order[
            query_idx[order].searchsorted(updated)[:, None] + np.arange(count)
        ]
        nearest_idx[updated], distances[updated] = (
            candidate_idx[top_k],
            pair_dists[top_k],
        )
        radius[updated] = np.minimum(radius[updated], distances[updated, -1])

    def search_cells(query_idx: np.ndarray, target_cells: np.ndarray) -> None:
        for cell, indices in group_indices_by_value(target_cells):
            if cell in indices_by_cell:
                rows = query_idx[indices]
                cell_points = x[indices_by_cell[cell]]
                for row_idx, point_idx in _find_candidate_pairs(
                    queries[rows], cell_points, radius[rows], count
                ):
                    update_nearest(rows[row_idx], indices_by_cell[cell][point_idx])

    initial_cells = np.full(len(asked), -1)
    if is_local:
        initial_cells = borders.cells_near(queries).flatten().to_numpy()
        search_cells(np.arange(len(asked)), initial_cells)
    scope = reach * radius if is_local else asked["scope"].to_numpy()
    nearby = _find_nearby_cells(borders, queries, scope)
    query_idx = nearby.value_parent_indices().to_numpy()
    target_cells = nearby.flatten().to_numpy()
    is_unsearched = target_cells != initial_cells[query_idx]
    search_cells(query_idx[is_unsearched], target_cells[is_unsearched])

    is_found = nearest_idx < len(candidates)
    fields = [
        candidates[name].take(nearest_idx[is_found]).combine_chunks()
        for name in ("id", "label")
    ]
    neighbors = pa.StructArray.from_arrays(
        [distances[is_found], *fields], ["distance", "id", "label"]
    )
    offsets = np.append(0, is_found.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, neighbors), np.minimum(scope, radius)
