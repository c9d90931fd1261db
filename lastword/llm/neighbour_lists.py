"""NumPy kernels that process a block of neighbour lists within a single task.

Each list belongs to a `node` with a `vector`. It holds `neighbours` sorted by ascending squared
`distances`, and `fresh` flags the entries added in the last step.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CELLS_PER_BATCH = 1 << 18
_MAX_PENDING_CANDIDATES = 1 << 20


class Edges(NamedTuple):
    """Flattened neighbour lists: source row index (`owner`), neighbour, distance and fresh flag."""

    owner: np.ndarray
    neighbour: np.ndarray
    distance: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, lists: pa.Table) -> "Edges":
        columns = (
            _flatten_to_numpy(lists[name])
            for name in ("neighbours", "distances", "fresh")
        )
        return cls(_parent_indices(lists["neighbours"]), *columns)

    @classmethod
    def offered(
        cls, source: np.ndarray, neighbour: np.ndarray, distance: np.ndarray
    ) -> "Edges":
        return cls(source, neighbour, distance, np.ones(len(source), bool))

    def take(self, selection: np.ndarray) -> "Edges":
        return Edges(*(column[selection] for column in self))

    def as_lists(self, sources: pa.Table) -> pa.Table:
        """Append the edges to their source rows as list columns. They must be sorted by `owner`."""
        offsets = self.owner.searchsorted(np.arange(len(sources) + 1))
        for name, column in zip(("neighbours", "distances", "fresh"), self[1:]):
            sources = sources.append_column(
                name, pa.ListArray.from_arrays(offsets, column)
            )
        return sources


def generate_initial_candidates(group: pa.Table, degree: int) -> pa.Table:
    """Return each node's nearest neighbours within a small group, excluding the node itself."""
    distances = _pairwise_squared_distances(_to_vector_matrix(group)[None])[0]
    np.fill_diagonal(distances, np.inf)
    count = min(degree, len(group) - 1)
    nearest = np.argpartition(distances, count, axis=1)[:, :count].ravel()
    sources = np.repeat(np.arange(len(group)), count)
    candidates = Edges.offered(
        sources, group["node"].to_numpy()[nearest], distances[sources, nearest]
    )
    return candidates.as_lists(group.select(["node"]))


def local_join(neighbourhoods: pa.Table, members: pa.Table, degree: int) -> pa.Table:
    """Compare node pairs within each neighbourhood and return candidates that may improve a list.

    `neighbourhoods` lists the nodes adjacent to a centre node in one or two rows. `members` has each
    node's `vector` and `radius`, the distance that a candidate must be below. Pairs in which neither
    node is fresh are skipped because they were already compared in that neighbourhood.
    """
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    vectors = _to_vector_matrix(members)
    radius = members["radius"].to_numpy()
    node_indices, fresh = _index_neighbourhoods(neighbourhoods, nodes)
    batch_size = max(
        1,
        _CELLS_PER_BATCH
        // (node_indices.shape[1] * max(node_indices.shape[1], vectors.shape[1])),
    )
    candidates: list[Edges] = []
    n_pending = 0
    for start in range(0, len(node_indices), batch_size):
        batch = node_indices[start : start + batch_size]
        is_fresh = fresh[start : start + batch_size]
        distances = _pairwise_squared_distances(vectors[batch])
        cells = np.flatnonzero(
            distances < np.where(batch < 0, -np.inf, radius[batch])[..., None]
        )
        centre, i, j = np.unravel_index(cells, distances.shape)
        source = batch[centre, i]
        target = batch[centre, j]
        is_candidate = (
            (target >= 0)
            & (target != source)
            & (is_fresh[centre, i] | is_fresh[centre, j])
        )
        candidates.append(
            Edges.offered(source, nodes[target], distances.take(cells)).take(
                is_candidate
            )
        )
        n_pending += len(candidates[-1].owner)
        if n_pending > max(_MAX_PENDING_CANDIDATES, len(candidates[0].owner)):
            candidates = [nearest_per_source(candidates, degree)]
            n_pending = 0
    lists = nearest_per_source(candidates, degree).as_lists(members.select(["node"]))
    return lists.filter(pc.greater(pc.list_value_length(lists["neighbours"]), 0))


def merge_candidates(lists: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Merge the candidates into each neighbour list and keep the `k` nearest."""
    lists = lists.sort_by("node")
    candidate_edges = Edges.of(candidates)
    row_indices = lists["node"].to_numpy().searchsorted(candidates["node"].to_numpy())
    return _update_neighbour_lists(
        lists, candidate_edges._replace(owner=row_indices[candidate_edges.owner]), k
    )


def update_beams(beams: pa.Table, members: pa.Table, beam_width: int) -> pa.Table:
    """Compute exact distances to each beam's `candidates` and keep its `beam_width` nearest nodes."""
    members = members.sort_by("node")
    sources = _parent_indices(beams["candidates"])
    candidates = _flatten_to_numpy(beams["candidates"])
    row_indices = members["node"].to_numpy().searchsorted(candidates)
    queries = _to_vector_matrix(beams).astype(np.float64)
    vectors = _to_vector_matrix(members)
    distances = np.empty(len(row_indices))
    batch_size = max(1, _CELLS_PER_BATCH // queries.shape[1])
    for start in range(0, len(row_indices), batch_size):
        batch = slice(start, start + batch_size)
        differences = queries[sources[batch]] - vectors[row_indices[batch]]
        distances[batch] = np.einsum("nd,nd->n", differences, differences)
    within_radius = distances <= beams["radius"].to_numpy()[sources]
    return _update_neighbour_lists(
        beams,
        Edges.offered(sources, candidates, distances).take(within_radius),
        beam_width,
    )


def brute_force_knn(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest `members` for each query, breaking ties by the smaller node id."""
    members = members.sort_by("node")
    count = min(k, len(members))
    nearest = np.empty((len(queries), count), int)
    distances = np.empty((len(queries), count))
    if nearest.size:
        vectors = _to_vector_matrix(members).astype(np.float64)
        for row, query in enumerate(_to_vector_matrix(queries).astype(np.float64)):
            differences = query - vectors
            squared_distances = np.einsum("nd,nd->n", differences, differences)
            nearest[row] = np.argsort(squared_distances, kind="stable")[:count]
            distances[row] = squared_distances[nearest[row]]
    sources = np.repeat(np.arange(len(queries)), count)
    candidates = Edges.offered(
        sources, members["node"].to_numpy()[nearest.ravel()], distances.ravel()
    )
    return candidates.as_lists(queries.select(["node"]))


def nearest_per_source(edge_batches: list[Edges], k: int) -> Edges:
    """Return the `k` shortest edges per source, breaking ties by the smaller node id.

    Duplicate edges are dropped, keeping the first occurrence.
    """
    edges = Edges(*map(np.concatenate, zip(*edge_batches)))
    neighbours, inverse = np.unique(edges.neighbour, return_inverse=True)
    edge_keys = edges.owner * len(neighbours) + inverse
    order = np.argsort(edge_keys)
    run_starts = np.flatnonzero(np.diff(edge_keys[order], prepend=-1))
    edges = edges.take(np.minimum.reduceat(order, run_starts))
    distances, ranks = np.unique(edges.distance, return_inverse=True)
    order = np.argsort(edges.owner * len(distances) + ranks, kind="stable")
    return edges.take(order[_positions_within_runs(edges.owner) < k])


def _update_neighbour_lists(lists: pa.Table, candidates: Edges, k: int) -> pa.Table:
    existing = Edges.of(lists)
    existing = existing._replace(fresh=np.zeros_like(existing.fresh))
    return nearest_per_source([existing, candidates], k).as_lists(
        lists.select(["node", "vector"])
    )


def _index_neighbourhoods(
    neighbourhoods: pa.Table, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into `nodes` (padded with -1) and fresh flags, one row per neighbourhood."""
    _, centres = np.unique(neighbourhoods["node"].to_numpy(), return_inverse=True)
    centres = centres[_parent_indices(neighbourhoods["candidates"])]
    order = np.argsort(centres, kind="stable")
    cells = centres[order], _positions_within_runs(centres[order])
    node_indices = np.full([axis.max() + 1 for axis in cells], -1)
    fresh = np.zeros(node_indices.shape, bool)
    node_indices[cells] = nodes.searchsorted(
        _flatten_to_numpy(neighbourhoods["candidates"])[order]
    )
    fresh[cells] = _flatten_to_numpy(neighbourhoods["fresh"])[order]
    return node_indices, fresh


def _pairwise_squared_distances(groups: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances within each group.

    Each group is centred first to preserve precision for near-duplicate vectors.
    """
    centred = groups.astype(np.float64)
    centred -= groups[:, :1]
    distances = centred @ (-2 * centred.transpose(0, 2, 1))
    norms = np.einsum("gnn->gn", distances) / -2
    distances += norms[:, :, None]
    distances += norms[:, None, :]
    return distances


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the position of each value within its run of equal values."""
    return np.arange(len(sorted_values)) - sorted_values.searchsorted(sorted_values)


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return _flatten_to_numpy(table["vector"]).reshape(max(1, len(table)), -1)


def _parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_parent_indices(lists.combine_chunks()).to_numpy()


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)
