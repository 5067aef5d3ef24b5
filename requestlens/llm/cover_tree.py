"""Cover trees over unit vectors, and all pairs between two of them within a distance."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Node:
    """A centre, the radius that covers all vectors below it, and child nodes within half the parent's radius each."""

    centre: int
    radius: float
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None
    inner: np.ndarray | None = None

    def opened(self) -> tuple[list[Node], np.ndarray, np.ndarray, np.ndarray]:
        """The children, or a leaf itself, with their centres, radii, and whether they have children."""
        if self.centres is None:
            nodes = self.children or [self]
            self.centres = np.array([n.centre for n in nodes])
            self.radii = np.array([n.radius for n in nodes])
            self.inner = np.array([bool(n.children) for n in nodes])
        return self.children or [self], self.centres, self.radii, self.inner


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def build(vectors: np.ndarray) -> Node:
    """A cover tree: each level is a net of half the radius above, and a parent's centre is one of its children's."""

    def covered(centre: int, members: np.ndarray, apart: np.ndarray) -> Node:
        radius = float(apart.max())
        node = Node(centre, radius)
        if len(members) == 1:
            return node
        if radius < 1e-7:
            node.children = [Node(int(m), 0.0) for m in members]
            return node
        next_centre, gap = centre, apart
        while len(members):
            near = gap <= radius / 2
            near |= members == next_centre
            node.children.append(covered(next_centre, members[near], gap[near]))
            members = members[~near]
            if len(members):
                next_centre = int(members[0])
                gap = distances(vectors[next_centre : next_centre + 1], vectors[members])[0]
        return node

    return covered(0, np.arange(len(vectors)), distances(vectors[:1], vectors)[0])


def close_pairs(a: np.ndarray, b: np.ndarray, least_cosine: float, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i`` in ``a`` and ``j`` in ``b`` of all pairs with at least this cosine.

    Both trees are walked together. A pair of nodes is dropped when its centres
    lie further apart than the distance sought plus both covering radii. With
    ``same``, ``b`` is ``a``: every pair then comes in both orders, and none of
    a vector with itself.
    """
    reach = float(np.sqrt(2 - 2 * least_cosine)) + 1e-6
    left = build(a)
    right = left if same else build(b)
    waiting, found = [(left, right)], []
    while waiting:
        nodes, others = waiting.pop()
        mine, centres, radii, inner = nodes.opened()
        theirs, other_centres, other_radii, other_inner = others.opened()
        near = distances(a[centres], b[other_centres]) <= reach + radii[:, None] + other_radii
        deeper = near & (inner[:, None] | other_inner)
        waiting += [(mine[i], theirs[j]) for i, j in np.argwhere(deeper)]
        i, j = np.nonzero(near & ~deeper)
        found.append((centres[i], other_centres[j]))
    i, j = (np.concatenate(side) for side in zip(*found, strict=True))
    keep = np.einsum("ij,ij->i", a[i], b[j]) >= least_cosine
    if same:
        keep &= i != j
    return i[keep], j[keep]
