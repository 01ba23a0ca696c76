"""A cover tree that finds the largest inner products of many queries at once.

An extra component brings all rows to the same norm, so that rows near each
other have like inner products with every query.  A node's rows lie within its
radius of its centre, which bounds their inner products from both sides.  Radii
halve from level to level.  Rows without near neighbours stay together below
their parent, so where nothing is near anything the tree becomes a plain scan.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

#: Rows below which a node is not divided, children of a node at most, rows compared at once.
LEAF, CHILDREN, SLICE = 256, 32, 1024


class Node(NamedTuple):
    centre: np.ndarray
    radius: float
    children: list["Node"]
    rows: np.ndarray


class Queries(NamedTuple):
    """``vectors`` per anchor; the other arrays have one entry per query, ``anchor`` being the place of its vector."""

    vectors: np.ndarray
    anchor: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _node(points: np.ndarray, rows: np.ndarray, centre: int) -> Node:
    near = np.linalg.norm(points[rows] - points[centre], axis=1)
    radius, owner, count = float(near.max()), np.zeros(len(rows), dtype=int), 1
    if len(rows) <= LEAF or radius == 0:
        return Node(points[centre], radius, [], rows)
    centres = [centre]
    while count < CHILDREN and near.max() > radius / 2:
        centres.append(int(rows[near.argmax()]))
        distance = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
        owner[distance < near] = count
        near = np.minimum(near, distance)
        count += 1
    owner[near > radius / 2] = -1
    sizes = np.bincount(owner + 1, minlength=count + 1)[1:]
    worthwhile = [k for k in range(count) if sizes[k] > LEAF / 4]
    children = [_node(points, rows[owner == k], centres[k]) for k in worthwhile]
    return Node(points[centre], radius, children, rows[~np.isin(owner, worthwhile)])


class CoverTree:
    """Rows of whole numbers or floats with an id and a label each."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        lift = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.root = _node(np.column_stack([self.vectors, lift]), np.arange(len(ids)), 0)

    def best(self, queries: Queries, count: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per query up to ``count`` rows with the highest inner products from low to high, ties by smaller id.

        Only rows of the query's own label count, without the row of its id, or
        only those of other labels.  Returns the places of the queries, row ids
        and inner products, best first for each query.
        """
        found = [np.empty(0, dtype=int), np.empty(0, dtype=self.ids.dtype), np.empty(0)]
        floor = queries.low.copy()
        lengths = np.linalg.norm(queries.vectors, axis=1)

        def bounded(node: Node) -> tuple[np.ndarray, np.ndarray]:
            middle, reach = queries.vectors @ node.centre[:-1], lengths * node.radius
            reach = reach + 1e-9 * (np.abs(middle) + reach) + 1e-9
            return (middle + reach)[queries.anchor], (middle - reach)[queries.anchor]

        def push(node: Node) -> None:
            upper, lower = bounded(node)
            heapq.heappush(heap, (-float(upper.max()), len(seen), upper, lower))
            seen.append(node)

        heap, seen = [], []
        push(self.root)
        while heap:
            _, number, upper, lower = heapq.heappop(heap)
            open_ = np.flatnonzero((upper >= floor) & (lower <= queries.high))
            if not len(open_):
                continue
            for child in seen[number].children:
                push(child)
            rows = seen[number].rows
            for start in range(0, len(rows), SLICE):
                found = self._verified(queries, open_, rows[start : start + SLICE], count, same_label, floor, found)
        return tuple(found)

    def _verified(self, queries: Queries, open_, rows, count: int, same_label: bool, floor, found: list) -> list:
        """``found`` after comparing the queries at ``open_`` with some rows; raises their ``floor``."""
        anchors, place = np.unique(queries.anchor[open_], return_inverse=True)
        scores = (queries.vectors[anchors] @ self.vectors[rows].T)[place]
        fits = (scores >= floor[open_, None]) & (scores <= queries.high[open_, None])
        alike = queries.labels[open_, None] == self.labels[rows]
        fits &= (alike & (queries.ids[open_, None] != self.ids[rows])) if same_label else ~alike
        if len(rows) > count:
            scores[~fits] = -np.inf
            fits &= scores >= np.partition(scores, len(rows) - count, axis=1)[:, len(rows) - count, None]
        which, column = np.nonzero(fits)
        if not len(which):
            return found
        query = np.concatenate([found[0], open_[which]])
        ids = np.concatenate([found[1], self.ids[rows[column]]])
        values = np.concatenate([found[2], scores[which, column]])
        order = np.lexsort((ids, -values, query))
        query, ids, values = query[order], ids[order], values[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == count - 1
        floor[query[last]] = np.maximum(floor[query[last]], values[last])
        kept = rank < count
        return [query[kept], ids[kept], values[kept]]
