"""An M-tree over integer vectors for exact maximum inner product search.

This is a bulk-loaded version of the tree by Ciaccia, Patella and Zezula (1997). The inner product
is not a metric, so each vector is augmented with one component that makes all norms equal. For a
query with 0 in that component, a higher inner product then means a smaller Euclidean distance.
Distances are used only for traversal and pruning, with a tolerance for rounding error; ranking uses
the exact inner products.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

# Tolerance for pruning bounds, relative to the vector norms. Far larger than any rounding error.
_EPSILON = 1e-6

_NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class MTree:
    """An M-tree stored in flat arrays. Page `p` holds the entries `pages[p]` to `pages[p + 1]`.

    Each entry references a row of `vectors` and stores its distance to the page's routing vector.
    Internal entries also have a child page and a covering radius. The root is the last page.
    """

    ids: np.ndarray
    vectors: np.ndarray
    pages: np.ndarray
    rows: np.ndarray
    parent_distances: np.ndarray
    children: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
        """Index one or more vectors. Duplicates and ties cannot unbalance the tree."""
        squared_norms = _squared_norms(vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages = []

        def add_page(members: np.ndarray, routing_row: int) -> int:
            if len(members) <= page_size:
                rows, children, radii = (
                    members,
                    np.full(len(members), -1),
                    np.zeros(len(members)),
                )
            else:
                partitions = _partition(points, members, page_size)
                rows = np.array(
                    [
                        _find_nearest_to_centroid(points, partition)
                        for partition in partitions
                    ]
                )
                children = np.array(
                    [
                        add_page(partition, row)
                        for partition, row in zip(partitions, rows)
                    ]
                )
                radii = np.array(
                    [_distances(points, *pair).max() for pair in zip(partitions, rows)]
                )
            pages.append((rows, _distances(points, rows, routing_row), children, radii))
            return len(pages) - 1

        add_page(np.arange(len(ids)), routing_row=0)
        page_offsets = np.cumsum([0, *(len(page[0]) for page in pages)])
        return cls(ids, vectors, page_offsets, *map(np.concatenate, zip(*pages)))

    @classmethod
    def from_bytes(cls, data: bytes) -> MTree:
        """Deserialize a tree written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        stream = io.BytesIO()
        np.savez(stream, **vars(self))
        return stream.getvalue()


class TopKSearch:
    """A batched best-first search for the top `k` vectors of each query.

    A single priority queue holds the pages, each with the queries whose results it may improve,
    ordered by the smallest distance lower bound among them. A query never matches its own id.
    """

    def __init__(
        self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.n_products = 0
        self._squares = _squared_norms(queries) + _squared_norms(tree.vectors).max()
        self._reach = np.full(len(queries), np.inf)
        # float64 multiplication is faster, and exact as long as every sum fits in 53 bits.
        self._number = np.float64 if self._squares.max() < 2.0**53 else np.int64

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbor ids and scores, per query by descending score, then by id."""
        tree = self.tree
        all_queries = np.arange(len(self.queries))
        root_distances = self._distances(
            all_queries, self._products(all_queries, np.array([0]))
        )[:, 0]
        queue = [(0.0, len(tree.pages) - 2, np.inf, all_queries, root_distances)]
        while queue:
            _, page, radius, query_indices, routing_distances = heapq.heappop(queue)
            in_range = routing_distances - radius <= self._reach[query_indices]
            query_indices, entries = self._unpruned(
                page, query_indices[in_range], routing_distances[in_range]
            )
            if not len(entries):
                continue
            products = self._products(query_indices, tree.rows[entries])
            if tree.children[entries[0]] < 0:
                self._offer(query_indices, tree.ids[tree.rows[entries]], products)
                continue
            for entry, entry_distances in zip(
                entries, self._distances(query_indices, products).T
            ):
                radius = tree.radii[entry]
                lower_bound = entry_distances.min() - radius
                heapq.heappush(
                    queue,
                    (
                        lower_bound,
                        tree.children[entry],
                        radius,
                        query_indices,
                        entry_distances,
                    ),
                )
        has_score = self.scores != _NO_SCORE
        return (
            self.query_ids[np.nonzero(has_score)[0]],
            self.ids[has_score],
            self.scores[has_score],
        )

    def _unpruned(
        self, page: int, query_indices: np.ndarray, routing_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries and page entries that cannot be pruned by stored distances alone."""
        tree = self.tree
        entries = np.arange(tree.pages[page], tree.pages[page + 1])
        lower_bounds = (
            np.abs(routing_distances[:, None] - tree.parent_distances[entries])
            - tree.radii[entries]
        )
        is_candidate = lower_bounds <= self._reach[query_indices, None]
        return (
            query_indices[is_candidate.any(axis=1)],
            entries[is_candidate.any(axis=0)],
        )

    def _products(self, query_indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.n_products += len(query_indices) * len(rows)
        n_dims = min(self.queries.shape[1], self.tree.vectors.shape[1])
        left = self.queries[query_indices, :n_dims]
        right = self.tree.vectors[rows, :n_dims]
        return (left.astype(self._number) @ right.astype(self._number).T).astype(
            np.int64
        )

    def _distances(self, query_indices: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(self._squares[query_indices, None] - 2.0 * products, 0)
        )

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, products: np.ndarray
    ) -> None:
        """Merge a leaf's inner products into the top k and shrink each query's search radius."""
        products[self.query_ids[query_indices, None] == ids] = _NO_SCORE
        can_improve = products.max(axis=1) >= self.scores[query_indices, -1]
        query_indices = query_indices[can_improve]
        products = products[can_improve]
        scores = np.hstack([self.scores[query_indices], products])
        candidate_ids = np.hstack(
            [self.ids[query_indices], np.broadcast_to(ids, products.shape)]
        )
        top_k = np.lexsort((candidate_ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_indices] = np.take_along_axis(candidate_ids, top_k, axis=1)
        kth_distances = self._distances(query_indices, self.scores[query_indices, -1:])[
            :, 0
        ]
        self._reach[query_indices] = kth_distances + _EPSILON * np.sqrt(
            self._squares[query_indices]
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _distances(points: np.ndarray, members: np.ndarray, row: int) -> np.ndarray:
    return np.sqrt(_squared_norms(points[members] - points[row]))


def _find_nearest_to_centroid(points: np.ndarray, members: np.ndarray) -> int:
    member_points = points[members]
    return members[_squared_norms(member_points - member_points.mean(axis=0)).argmin()]


def _partition(
    points: np.ndarray, members: np.ndarray, page_size: int
) -> list[np.ndarray]:
    """Bisect `members` repeatedly until each partition fits in a leaf or they fill a page."""
    partitions = [members]
    while len(partitions[0]) > page_size and 2 * len(partitions) <= page_size:
        partitions = [
            half
            for partition in partitions
            for half in _bisect_members(points, partition)
        ]
    return partitions


def _bisect_members(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Split `members` evenly by their relative distance to two far-apart pivots."""
    distances_a = _distances(
        points, members, members[_distances(points, members, members[0]).argmax()]
    )
    distances_b = _distances(points, members, members[distances_a.argmax()])
    return np.array_split(
        members[np.argsort(distances_a - distances_b, kind="stable")], 2
    )
