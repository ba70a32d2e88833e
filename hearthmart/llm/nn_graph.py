"""Array code of the neighbour graph: joining neighbours of neighbours, and greedy search."""

from __future__ import annotations

import numpy as np


def join_members(members: np.ndarray, vectors: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """For every member of every neighbourhood, its ``best`` nearest other members.

    ``members`` is (neighbourhoods, size) with -1 for unused places; ``vectors`` has a vector for each.
    Returns positions among the members and their inner products.
    """
    scores = np.matmul(vectors, vectors.transpose(0, 2, 1))
    scores[np.broadcast_to((members < 0)[:, None, :], scores.shape)] = -np.inf
    scores[members[:, :, None] == members[:, None, :]] = -np.inf
    top = np.argpartition(-scores, best - 1, axis=2)[:, :, :best]
    return top, np.take_along_axis(scores, top, 2)


def search(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, starts: np.ndarray,
           beam: int, wide: int = 8) -> np.ndarray:
    """Positions of the ``beam`` vectors with the largest inner products that greedy search finds per query.

    All queries move together. Each step expands the ``wide`` best unexpanded vectors of every beam
    and keeps the best of what was known and what was found, until no beam holds an unexpanded one.
    ``graph`` has the neighbours of each vector, -1 for none.
    """
    q, n = len(queries), len(vectors)
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True
    seen[:, starts] = True
    ids = np.broadcast_to(starts, (q, len(starts)))
    scores = queries @ vectors[starts].T
    done = np.zeros(ids.shape, bool)
    rows = np.arange(q)[:, None]
    out = np.full((q, beam), -1)
    active = np.arange(q)
    while len(active):
        if ids.shape[1] > beam:
            keep = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            ids, scores, done = (np.take_along_axis(a, keep, 1) for a in (ids, scores, done))
        left = np.where(done | np.isinf(scores), -np.inf, scores)
        finished = np.isinf(left.max(1))
        if finished.any():
            out[active[finished], :ids.shape[1]] = np.where(np.isinf(scores[finished]), -1, ids[finished])
            go = ~finished
            active, ids, scores, done, left = active[go], ids[go], scores[go], done[go], left[go]
            if not len(active):
                break
        rows = np.arange(len(active))[:, None]
        expand = np.argpartition(-left, min(wide, left.shape[1]) - 1, axis=1)[:, :wide]
        open_ = ~np.isinf(np.take_along_axis(left, expand, 1))
        done = done.copy()
        done[rows, expand] = True
        found = np.where(open_[:, :, None], graph[np.take_along_axis(ids, expand, 1)], -1).reshape(len(active), -1)
        found = np.sort(np.where(found < 0, n, found), 1)
        fresh = ~seen[active[:, None], found]
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[active[:, None], found] = True
        r, c = np.nonzero(fresh)
        new = np.full(found.shape, -np.inf, np.float32)
        new[r, c] = np.einsum("ij,ij->i", queries[active[r]], vectors[found[r, c]])
        ids, scores = np.concatenate([ids, found], 1), np.concatenate([scores, new], 1)
        done = np.concatenate([done, np.zeros(found.shape, bool)], 1)
    return out
