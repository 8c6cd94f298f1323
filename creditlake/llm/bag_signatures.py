"""Signatures of multisets whose equal places estimate weighted Jaccard similarity.

Each element of a multiset starts Poisson processes over its weight: one for the
first unit and one for each doubling after it. A point of a process has a time,
a place in the signature and a height within the process's stretch of weight; it
counts only if the element weighs more than that height. Every place of the
signature keeps its earliest time. Two multisets agree in a place with a
probability of the sum of their smaller weights over that of their larger ones.

Only points up to a time limit are drawn. A multiset with an empty place gets a
later limit, so the limit never changes a signature.
"""

from __future__ import annotations

import numpy as np

from creditlake.llm.words import mix

#: Points drawn together once few processes are left.
POINTS_AHEAD = 16384
_STEP = np.uint64(0xD1342543DE82EF95)
_STRETCH = np.uint64(0xA0761D6478BD642F)
_MARK = np.uint64(0xE7037ED1A0B428DB)


def bag_signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, count: int, places: int) -> np.ndarray:
    """A signature of ``places`` times for each of ``count`` multisets.

    ``rows`` says which multiset each of the distinct ``elements`` with its
    positive ``weights`` belongs to. A multiset without elements has infinite
    times.
    """
    signatures = np.full((count, places), np.inf)
    total = np.bincount(rows, weights, count)
    limit = np.divide(np.log(places) + 3, total, out=np.zeros(count), where=total > 0)
    todo = total > 0
    while todo.any():
        own = todo[rows]
        _draw_points(signatures, rows[own], elements[own], weights[own], limit, places)
        todo &= np.isinf(signatures).any(axis=1)
        signatures[todo] = np.inf
        limit *= 2
    return signatures


def _draw_points(signatures, rows, elements, weights, limit, places) -> None:
    """Enters every point before its multiset's limit into the signatures."""
    stretches = 1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    at = np.repeat(np.arange(len(rows)), stretches)
    stretch = np.arange(len(at)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    low = np.where(stretch > 0, 2.0 ** (stretch - 1), 0.0)
    length = np.maximum(low, 1.0)
    seed = mix(elements[at] + stretch.astype(np.uint64) * _STRETCH)
    row, weight, end = rows[at], weights[at], limit[rows[at]]
    time, turn, flat = np.zeros(len(at)), 0, signatures.reshape(-1)
    while len(time):
        ahead = max(1, min(POINTS_AHEAD // len(time), 256))
        turns = np.arange(turn + 1, turn + 1 + ahead, dtype=np.uint64)
        draw = mix(seed[:, None] + turns * _STEP)
        gaps = -np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (places * length)[:, None]
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        process, column = np.nonzero(times < end[:, None])
        mark = mix(draw[process, column] ^ _MARK)
        height = low[process] + length[process] * ((mark >> np.uint64(32)) * 2.0**-32)
        place = ((mark & np.uint64(0xFFFFFFFF)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        counts = height < weight[process]
        np.minimum.at(flat, (row[process] * places + place)[counts], times[process, column][counts])
        more = times[:, -1] < end
        time = times[more, -1]
        seed, row, weight, end, low, length = (x[more] for x in (seed, row, weight, end, low, length))
        turn += ahead
