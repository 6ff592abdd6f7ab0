"""Cover trees over vectors, and the search for largest inner products with two of them."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_LEAF = 64


@dataclass(eq=False)
class Node:
    """Points within ``radius`` of ``centre``; the children's balls cover them, leaves have none."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)

    @property
    def length(self) -> float:
        return float(np.sqrt(self.centre @ self.centre))


def cover_tree(v: np.ndarray) -> Node:
    """Index the rows of ``v``.

    The children of a node have half its radius, and their centres lie further apart than that. A node
    of few points is a leaf, and so is one that falls apart into single points, as no ball would hold
    enough of them to be worth a test.
    """
    root = _node(v, np.arange(len(v)), v[0])
    todo = [root]
    while todo:
        node = todo.pop()
        if len(node.points) > _LEAF and node.radius > 0:
            node.children = _halved(v, node)
            todo += node.children
    return root


def _node(v: np.ndarray, points: np.ndarray, centre: np.ndarray) -> Node:
    away = v[points] - centre
    return Node(centre, float(np.sqrt(np.einsum("ij,ij->i", away, away).max())), points)


def _halved(v: np.ndarray, node: Node) -> list[Node]:
    left, centre, children, covered = node.points, node.centre, [], 0
    while len(left):
        away = v[left] - centre
        near = np.einsum("ij,ij->i", away, away) <= (node.radius / 2) ** 2
        if near.any():
            children.append(_node(v, left[near], centre))
            covered += int(near.sum())
            left = left[~near]
        if len(children) >= 16 and covered < 4 * len(children):
            return []
        if len(left):
            centre = v[left[0]]
    return children if len(children) > 1 else []


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers that are held as doubles."""
    longest = [np.einsum("ij,ij->i", x, x).max(initial=0) for x in (a, b)]
    if longest[0] * longest[1] < 2.0**106:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Best:
    """The ``k`` highest scores of each query, ties to the smaller id, none below ``least``."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.row, self.id, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, own: np.ndarray) -> None:
        """``scores`` of queries ``rows`` and candidates ``ids``; a query's ``own`` id does not count."""
        least = self.least[rows]
        if scores.shape[1] > self.k:
            # One place more than k, as the query itself may be among them.
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        at, to = np.nonzero(scores >= least[:, None])
        other = own[at] != ids[to]
        at, to = at[other], to[other]
        row = np.concatenate([self.row, rows[at]])
        id_ = np.concatenate([self.id, ids[to]])
        score = np.concatenate([self.score, scores[at, to]])
        order = np.lexsort((id_, -score, row))
        row, id_, score = row[order], id_[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        last = place == self.k - 1
        self.least[row[last]] = np.maximum(self.least[row[last]], score[last])
        kept = place < self.k
        self.row, self.id, self.score = row[kept], id_[kept], score[kept]


def search(
    queries: Node, q: np.ndarray, data: Node, v: np.ndarray, best: Best, ids: np.ndarray, own: np.ndarray
) -> None:
    """Fill ``best`` from both trees, leaving out pairs of nodes that can't hold a good enough score."""
    todo = [(queries, data)]
    while todo:
        a, b = todo.pop()
        if may_reach(a.centre @ b.centre, a.length, a.radius, b.length, b.radius) < best.least[a.points].min():
            continue
        if a.children and (a.radius >= b.radius or not b.children):
            todo += [(child, b) for child in a.children]
        elif b.children:
            # The most promising pair comes last and is taken first.
            todo += [(a, child) for child in sorted(b.children, key=lambda x: a.centre @ x.centre + a.length * x.radius)]
        else:
            best.add(a.points, ids[b.points], products(q[a.points], v[b.points]), own[a.points])


def may_reach(centres, a_length, a_radius, b_length, b_radius):
    """The largest inner product that two balls allow, with room for rounding."""
    bound = centres + a_length * b_radius + b_length * a_radius + a_radius * b_radius
    return bound + 1e-9 * (1 + (a_length + a_radius) * (b_length + b_radius))


def cells(v: np.ndarray, wanted: int) -> np.ndarray:
    """Centres of the nodes that cut a tree over ``v`` into about ``wanted`` parts."""
    found: list[Node] = [cover_tree(v)]
    while len(found) < wanted:
        largest = max((n for n in found if n.children), key=lambda n: len(n.points), default=None)
        if largest is None or len(found) + len(largest.children) > 2 * wanted:
            break
        found.remove(largest)
        found += largest.children
    return np.stack([n.centre for n in found])
