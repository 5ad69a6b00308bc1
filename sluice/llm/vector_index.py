"""Centroids for posting lists: balanced clustering, a neighbour graph and its search, all in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WALKERS = 500


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add one component that gives every vector the length ``longest``.

    Among vectors of equal length, the largest inner product with a query (lifted by 0) is the
    smallest distance to it, so lists built on distance serve the inner product.
    """
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.concatenate((vectors, rest[:, None]), axis=1)


def balanced_centroids(vectors: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Halve the vectors again and again into equal parts, each around a centre of its own."""
    random = np.random.default_rng(seed)
    parts = [vectors]
    while len(parts) < lists and len(parts[0]) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            a, b = part[random.choice(len(part), 2, replace=False)]
            for _ in range(6):
                order = np.argsort(part @ (b - a), kind="stable")
                a, b = part[order[:len(part) // 2]].mean(0), part[order[len(part) // 2:]].mean(0)
            halves += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
        parts = halves
    return np.stack([part.mean(0) for part in parts if len(part)])


@dataclass(frozen=True)
class Graph:
    """Centroids with links to their nearest others and a few distant ones."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, near: int = 12, far: int = 4, seed: int = 0) -> Graph:
        random, count = np.random.default_rng(seed), len(centroids)
        squares = (centroids**2).sum(1)
        nearest = [np.argsort(squares - 2 * c @ centroids.T)[:near + 1] for c in centroids]
        links = np.concatenate((np.stack(nearest), random.integers(0, count, (count, far))), axis=1)
        return cls(centroids, links, random.permutation(count)[:max(32, int(count**0.5))])

    def search(self, vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``wanted`` nearest centroids found for each vector, nearest first, with squared distances."""
        parts = [self._walk(vectors[k:k + WALKERS], wanted) for k in range(0, max(1, len(vectors)), WALKERS)]
        found, gap = map(np.concatenate, zip(*parts))
        return found, gap

    def _walk(self, vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Search for a few hundred vectors at once, which bounds the memory for their candidates.

        All vectors walk together: each keeps its best centroids, follows their links and stops
        when no vector finds a nearer one.
        """
        wanted = min(wanted, len(self.centroids))
        squares = (self.centroids**2).sum(1)
        own = (vectors**2).sum(1)[:, None]
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        rows = np.arange(len(vectors))[:, None]
        found = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        distance = squares[found] - 2 * vectors @ self.centroids[self.entries].T + own
        seen[:, self.entries] = True
        width = max(wanted, 8)
        active = np.arange(len(vectors))
        order = np.argsort(distance, axis=1, kind="stable")[:, :width]
        best, gap = np.take_along_axis(found, order, 1), np.take_along_axis(distance, order, 1)
        if best.shape[1] < width:
            pad = width - best.shape[1]
            best = np.pad(best, ((0, 0), (0, pad)), mode="edge")
            gap = np.pad(gap, ((0, 0), (0, pad)), constant_values=np.inf)
        while len(active):
            fresh = np.zeros((len(active), len(self.centroids)), bool)
            fresh[rows[:len(active)], self.links[best[active]].reshape(len(active), -1)] = True
            fresh &= ~seen[active]
            seen[active] |= fresh
            who, which = np.nonzero(fresh)
            if not len(who):
                break
            length = squares[which] - 2 * np.einsum("ij,ij->i", vectors[active[who]], self.centroids[which]) + own[active[who], 0]
            place = np.arange(len(who)) - np.searchsorted(who, np.arange(len(active)))[who]
            most = place.max() + 1
            more, far = np.zeros((len(active), most), np.int64), np.full((len(active), most), np.inf)
            more[who, place], far[who, place] = which, length
            all_found, all_gap = np.concatenate((best[active], more), 1), np.concatenate((gap[active], far), 1)
            order = np.argsort(all_gap, axis=1, kind="stable")[:, :width]
            moved = (order >= width).any(1) & np.isfinite(np.take_along_axis(all_gap, order, 1)).any(1)
            best[active], gap[active] = np.take_along_axis(all_found, order, 1), np.take_along_axis(all_gap, order, 1)
            active = active[moved]
        return best[:, :wanted], np.maximum(gap[:, :wanted], 0)
