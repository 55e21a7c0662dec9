"""Cover trees and the dual-tree search for the largest inner products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 256
FANOUT = 16


@dataclass
class Node:
    """A group of rows within ``radius`` of ``center``."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"]


def spread_centers(points: np.ndarray, n: int) -> np.ndarray:
    """Rows of up to n centers, each the point farthest from those before it, so that they are well separated."""
    chosen = [0]
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < min(n, len(points)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return np.array(chosen)


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest center and the distance to it."""
    own = ((centers**2).sum(1) - 2 * points @ centers.T).argmin(axis=1)
    return own, np.linalg.norm(points - centers[own], axis=1)


def build_tree(points: np.ndarray, rows: np.ndarray | None = None, center: np.ndarray | None = None) -> Node:
    """A cover tree over rows of ``points``; radii are measured, so they always cover."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    center = own[0] if center is None else center
    node = Node(center, float(np.linalg.norm(own - center, axis=1).max()), rows, [])
    if len(rows) > LEAF_ROWS and node.radius > 0:
        centers = own[spread_centers(own, FANOUT)]
        part, _ = nearest(own, centers)
        node.children = [build_tree(points, rows[part == i], centers[i]) for i in range(len(centers)) if (part == i).any()]
    return node


def largest_product(a: np.ndarray, a_radius: float, b: np.ndarray, b_radius: float) -> float:
    """Upper bound of the inner product of a point within ``a_radius`` of a and one within ``b_radius`` of b."""
    bound = a @ b + a_radius * np.linalg.norm(b) + b_radius * np.linalg.norm(a) + a_radius * b_radius
    return bound + 1e-9 * abs(bound)


class BestScores:
    """The k best candidates of each query so far, ties to smaller ids."""

    def __init__(self, queries: int, k: int, floor: float):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)
        self.floor = floor

    def worst(self, rows: np.ndarray) -> float:
        """The lowest score that could still enter the results of one of these queries."""
        return max(self.floor, float(self.scores[rows, -1].min()))

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Scores of candidates ``ids`` (columns) for queries ``rows``."""
        if scores.shape[1] > self.k:  # keep what reaches each query's own kth best of this block
            cut = np.partition(scores, -self.k, axis=1)[:, -self.k]
        else:
            cut = np.full(len(rows), -np.inf)
        at, column = np.nonzero((scores >= np.maximum(cut, self.scores[rows, -1])[:, None]) & (scores > -np.inf))
        if not len(at):
            return
        touched = np.unique(at)
        query = np.concatenate([at, np.repeat(touched, self.k)])
        score = np.concatenate([scores[at, column], self.scores[rows[touched]].ravel()])
        vec = np.concatenate([ids[column], self.ids[rows[touched]].ravel()])
        order = np.lexsort((vec, -score, query))
        query, score, vec = query[order], score[order], vec[order]
        first = np.searchsorted(query, touched)
        keep = first[:, None] + np.arange(self.k)  # each query has at least its k former entries
        self.scores[rows[touched]], self.ids[rows[touched]] = score[keep], vec[keep]


def dual_tree_search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int,
                     floor: float = -np.inf) -> BestScores:
    """The k largest inner products of each query with points of another id.

    Pairs of nodes are visited from promising to poor and skipped if even
    their largest product is below the worst kth score of the query node.
    Scores below ``floor`` may be left out.
    """
    best = BestScores(len(queries), k, floor)
    stack = [(build_tree(queries), build_tree(points))]
    while stack:
        q, p = stack.pop()
        if largest_product(q.center, q.radius, p.center, p.radius) < best.worst(q.rows):
            continue
        if not q.children and not p.children:
            scores = queries[q.rows] @ points[p.rows].T
            scores[query_ids[q.rows][:, None] == ids[p.rows]] = -np.inf
            best.offer(q.rows, ids[p.rows], scores)
            continue
        pairs = [(a, b) for a in q.children or [q] for b in p.children or [p]]
        stack += sorted(pairs, key=lambda x: largest_product(x[0].center, x[0].radius, x[1].center, x[1].radius))
    return best
