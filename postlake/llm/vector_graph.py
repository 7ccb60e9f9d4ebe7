"""A hierarchical navigable small-world graph of unit vectors, built and searched for many vectors at once."""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16
STEP = 4
"""Vectors of a beam whose neighbours are looked at together."""
BATCH = 256


class Graph:
    """Layers of links between vectors; each layer has about a sixteenth of the vectors of the one below."""

    def __init__(self, vectors: np.ndarray, beam: int = 48):
        """``vectors`` are rows of length 1."""
        self.x = vectors.astype(np.float32)
        n = len(vectors)
        draw = np.random.default_rng(n).random(n)
        self.level = np.minimum((-np.log(np.maximum(draw, 1e-12)) / np.log(NEIGHBOURS)).astype(int), 6)
        order = np.argsort(-self.level, kind="stable")  # upper layers first, so that the way down exists
        self.links = [np.full((n, 2 * NEIGHBOURS), -1, np.int32) for _ in range(self.level.max(initial=0) + 1)]
        self.entry = int(order[0]) if n else -1
        done = 1
        while done < n:
            new = order[done : done + min(BATCH, max(1, done))]
            self._insert(new, beam)
            done += len(new)

    def _insert(self, new: np.ndarray, beam: int) -> None:
        """Link new vectors with their nearest in the graph and among themselves, on each of their layers."""
        near = np.full((len(new), 1), self.entry)
        among = self.x[new] @ self.x[new].T
        np.fill_diagonal(among, -2)
        for layer in range(len(self.links) - 1, -1, -1):
            near, close = self.search(self.x[new], near, beam, layer)
            here = self.level[new] >= layer
            if not here.any():
                continue
            rows = np.flatnonzero(here)
            own = among[np.ix_(rows, rows)]
            k = min(NEIGHBOURS, len(rows))
            best = np.argpartition(-own, k - 1, axis=1)[:, :k]
            ids = np.concatenate((near[rows], new[rows][best]), axis=1)
            sims = np.concatenate((close[rows], np.take_along_axis(own, best, 1)), axis=1)
            chosen = self._spread(ids, sims)
            links = self.links[layer]
            links[new[rows], :NEIGHBOURS] = chosen
            source, target = np.repeat(new[rows], NEIGHBOURS), chosen.ravel()
            self._link_back(links, target[target >= 0], source[target >= 0])

    def _spread(self, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Of each row's candidates the nearest ones, but first those that no nearer choice is closer to."""
        order = np.argsort(-sims, axis=1)[:, : 3 * NEIGHBOURS]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        valid = (ids >= 0) & (sims > -1.5)
        between = np.einsum("bid,bjd->bij", self.x[ids], self.x[ids])
        keep = np.zeros(ids.shape, bool)
        for i in range(ids.shape[1]):
            covered = (keep[:, :i] & (between[:, i, :i] > sims[:, i : i + 1])).any(axis=1)
            keep[:, i] = valid[:, i] & ~covered & (keep[:, :i].sum(axis=1) < NEIGHBOURS)
        rank = np.argsort(np.where(keep, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :NEIGHBOURS]
        out = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(ids, rank, 1), -1)
        return np.pad(out, ((0, 0), (0, NEIGHBOURS - out.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, target: np.ndarray, source: np.ndarray) -> None:
        for t in np.unique(target):
            have = links[t][links[t] >= 0]
            every = np.unique(np.concatenate((have, source[target == t])))
            if len(every) > links.shape[1]:
                sims = self.x[every] @ self.x[t]
                best = self._spread(every[None, :], sims[None, :])[0]
                rest = every[np.argsort(-sims)]
                every = np.concatenate((best[best >= 0], rest[~np.isin(rest, best)]))[: links.shape[1]]
            links[t] = -1
            links[t, : len(every)] = every

    def search(self, queries: np.ndarray, start: np.ndarray, beam: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        """Each query's nearest vectors of a layer, at most ``beam``, and their cosines; -1 and -2 fill up."""
        b, links = len(queries), self.links[layer]
        seen = np.zeros((b, len(self.x) + 1), bool)  # the last column takes the fillers
        seen[:, -1] = True
        rows = np.arange(b)[:, None]
        ids = np.full((b, beam), -1, np.int64)
        ids[:, : min(beam, start.shape[1])] = start[:, :beam]
        sims = np.where(ids >= 0, np.einsum("bkd,bd->bk", self.x[ids], queries), -2).astype(np.float32)
        seen[rows, ids] = True
        waiting = ids >= 0
        while waiting.any():
            pick = np.argsort(np.where(waiting, -sims, 9), axis=1)[:, :STEP]
            from_ = np.where(np.take_along_axis(waiting, pick, 1), np.take_along_axis(ids, pick, 1), -1)
            np.put_along_axis(waiting, pick, False, 1)
            found = np.where(from_[:, :, None] >= 0, links[from_], -1).reshape(b, -1).astype(np.int64)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[rows, found]] = -1
            seen[rows, found] = True
            close = np.where(found >= 0, np.einsum("bkd,bd->bk", self.x[found], queries), -2).astype(np.float32)
            ids, sims = np.concatenate((ids, found), 1), np.concatenate((sims, close), 1)
            waiting = np.concatenate((waiting, found >= 0), 1)
            best = np.argpartition(-sims, beam - 1, axis=1)[:, :beam]
            ids, sims, waiting = (np.take_along_axis(a, best, 1) for a in (ids, sims, waiting))
        return ids, sims

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a vector whose cosine is at least ``least``, as far as the beam finds them.

        A query whose whole beam is that close gets one of twice the width, and so on.
        """
        pairs = []
        todo = np.arange(len(queries))
        while len(todo):
            again = []
            size = max(1, BATCH * 64 // beam)
            for low in range(0, len(todo), size):
                part = todo[low : low + size]
                near = np.full((len(part), 1), self.entry)
                for layer in range(len(self.links) - 1, 0, -1):
                    near = self.search(queries[part], near, 8, layer)[0]
                ids, sims = self.search(queries[part], near, beam, 0)
                close = sims >= least
                full = close.all(axis=1) & (beam < len(self.x))
                again.append(part[full])
                close[full] = False
                row, column = np.nonzero(close)
                pairs.append((part[row], ids[row, column]))
            todo, beam = np.concatenate(again), min(2 * beam, len(self.x))
        return tuple(np.concatenate(x).astype(np.int64) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
