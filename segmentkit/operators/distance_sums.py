"""Sums of Euclidean distances from a point to many others, without visiting every pair.

Points lie in the cells of a binary tree of boxes. A box far from the points that ask is replaced by a few weighted nodes:
the distance is smooth there, so interpolating it on a Chebyshev grid of the box gives the same sum up to a tiny error, which falls
about tenfold with each further node per dimension. A box with a small share of the points adds little to a sum, so it may be nearer
when it is replaced. Near cells are summed point by point. Every point counts in every sum.

The nodes of an inner box come from the nodes of its two halves. Boxes are numbered as in a heap: box i has the halves 2i and 2i + 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from segmentkit.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

SEPARATION, LIGHT_SEPARATION = 0.5, 0.9  # a box is far when its radius is at most this share of the distance to its centre
HEAVY_SHARE = 1 / 64  # boxes with a smaller share of every cluster count as lighter the fewer points they hold
SINGLE_PRECISION_ORDER = 6  # up to this order the nodes' error is greater than that of single precision
CELL_SIZE = 500
FEW_ASKING = 1500  # for so few points, visiting every pair takes less time than building a tree
_TILE = 256


def cells_for(points: int, cell_size: int) -> int:
    """The power of two that gives at most ``cell_size`` points a cell."""
    return 1 << max(0, -(-points // cell_size) - 1).bit_length()


@dataclass
class Splits:
    """Where each inner box is halved: points above ``value`` in dimension ``dim`` go to the second half."""

    dim: np.ndarray
    value: np.ndarray

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        box = np.ones(len(points), dtype=np.int64)
        for _ in range(len(self.dim).bit_length() - 1):
            box = 2 * box + (points[np.arange(len(points)), self.dim[box]] > self.value[box])
        return box


def split_evenly(points: np.ndarray, cells: int) -> Splits:
    """Halve the widest side at its median until there are ``cells`` cells, a power of two."""
    splits = Splits(np.zeros(cells, dtype=np.int64), np.zeros(cells))
    inside = {1: points}
    for box in range(1, cells):
        held = inside.pop(box)
        if len(held):
            dim = int(np.argmax(np.ptp(held, axis=0)))
            side = held[:, dim]
            middle = np.median(side)
            if middle == side.max() > side.min():
                middle = side[side < middle].max()
            splits.dim[box], splits.value[box] = dim, middle
        above = held[:, splits.dim[box]] > splits.value[box]
        inside[2 * box], inside[2 * box + 1] = held[~above], held[above]
    return splits


@dataclass
class Box:
    """A box's corners and the weighted nodes that stand for its points; ``weights`` has one column per cluster."""

    low: np.ndarray
    high: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray


def summarise(points: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray, order: int) -> Box:
    """The box with at most ``order`` nodes per dimension; few points are kept as they are."""
    orders = [order if h > l else 1 for l, h in zip(low, high)]
    if len(points) <= np.prod(orders):
        return Box(low, high, points, weights)
    sides, shares = [], []
    for d, p in enumerate(orders):
        angles = (np.arange(p) + 0.5) * np.pi / p
        half = (high[d] - low[d]) / 2
        sides.append((low[d] + high[d]) / 2 + half * np.cos(angles))
        at = np.arccos(np.clip((points[:, d] - (low[d] + high[d]) / 2) / half, -1, 1)) if p > 1 else np.zeros(len(points))
        degree = np.arange(p)
        factor = np.where(degree == 0, 1.0, 2.0) / p
        shares.append(np.cos(np.outer(at, degree)) * factor @ np.cos(np.outer(degree, angles)))
    nodes = np.stack(np.meshgrid(*sides, indexing="ij"), axis=-1).reshape(-1, len(sides))
    product = np.ones((len(points), 1))
    for share in shares[:-1]:
        product = (product[:, :, None] * share[:, None, :]).reshape(len(points), -1)
    filled = weights.any(axis=0)
    last = (shares[-1][:, :, None] * weights[:, None, filled]).reshape(len(points), -1)
    held = np.zeros((len(nodes), weights.shape[1]))
    held[:, filled] = (product.T @ last).reshape(len(nodes), -1)
    return Box(low, high, nodes, held)


def join_halves(cells: dict[int, Box], order: int) -> dict[int, Box]:
    """All boxes of the tree from its cells; boxes without points are left out."""
    boxes = dict(cells)
    for i in range(max(cells) // 2, 0, -1):
        halves = [boxes[j] for j in (2 * i, 2 * i + 1) if j in boxes]
        if len(halves) == 1:
            boxes[i] = halves[0]
        elif halves:
            low, high = np.minimum(halves[0].low, halves[1].low), np.maximum(halves[0].high, halves[1].high)
            boxes[i] = summarise(np.concatenate([h.nodes for h in halves]), np.concatenate([h.weights for h in halves]), low, high, order)
    return boxes


def _separation(box: Box, totals: np.ndarray) -> float:
    """The greatest radius of a far box, as a share of the distance: a sixth root, as the error grows about with the sixth power."""
    share = np.max(box.weights.sum(axis=0) / np.maximum(totals, 1))
    return float(np.clip(SEPARATION * (HEAVY_SHARE / max(share, 1e-12)) ** (1 / 6), SEPARATION, LIGHT_SEPARATION))


def far_and_near(boxes: dict[int, Box], cells: set[int], asking: dict[int, list[int]]) -> tuple[dict[int, list[int]], dict[int, list[int]]]:
    """For each group of cells that asks, the boxes far from all its cells and the cells too near for that; together they hold every point once."""
    names = list(asking)
    far: dict[int, list[int]] = {a: [] for a in names}
    near: dict[int, list[int]] = {a: [] for a in names}
    group = np.repeat(np.arange(len(names)), [len(asking[a]) for a in names])
    low = np.array([boxes[c].low for a in names for c in asking[a]])
    high = np.array([boxes[c].high for a in names for c in asking[a]])
    totals = boxes[1].weights.sum(axis=0)
    waiting = [(1, np.arange(len(group)))]
    while waiting:
        i, who = waiting.pop()
        if i not in boxes or not len(who):
            continue
        centre = (boxes[i].low + boxes[i].high) / 2
        radius = np.linalg.norm(boxes[i].high - centre)
        gap = np.linalg.norm(np.maximum(0, np.maximum(low[who] - centre, centre - high[who])), axis=1)
        close = np.zeros(len(names), dtype=bool)
        close[group[who[(gap == 0) | (radius > _separation(boxes[i], totals) * gap)]]] = True
        for a in np.unique(group[who]):
            if not close[a]:
                far[names[a]].append(i)
            elif i in cells:
                near[names[a]].append(i)
        if i not in cells:
            rest = who[close[group[who]]]
            waiting += [(2 * i, rest), (2 * i + 1, rest)]
    return far, near


def _near_sums(points: np.ndarray, others: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per point and weight column: the weighted sum of its distances to ``others``, in the arrays' precision."""
    sums = np.zeros((len(points), weights.shape[1]))
    columns = np.ascontiguousarray(others.T)
    for first in range(0, len(points), _TILE):
        asked = points[first : first + _TILE]
        for start in range(0, len(others), _TILE):
            part = slice(start, start + _TILE)
            squares = (asked[:, :1] - columns[0, part]) ** 2
            for dim in range(1, len(columns)):
                gap = asked[:, dim : dim + 1] - columns[dim, part]
                gap *= gap
                squares += gap
            sums[first : first + _TILE] += np.sqrt(squares, out=squares) @ weights[part]
    return sums


def _far_sums(points: np.ndarray, others: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """As ``_near_sums``, about twice as fast, for ``others`` well apart from the points, which lie around 0: squares come from one matrix product."""
    sums = np.zeros((len(points), weights.shape[1]))
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones_like(points[:, 0])])
    right = np.vstack([-2 * others.T, np.ones_like(others[:, 0]), (others**2).sum(axis=1)])
    for first in range(0, len(points), _TILE):
        for start in range(0, len(others), _TILE):
            squares = left[first : first + _TILE] @ right[:, start : start + _TILE]
            np.maximum(squares, 0, out=squares)
            sums[first : first + _TILE] += np.sqrt(squares, out=squares) @ weights[start : start + _TILE]
    return sums


def distance_sums(asking: np.ndarray, others: np.ndarray, weights: np.ndarray, order: int, cell_size: int = CELL_SIZE) -> np.ndarray:
    """For each of ``others`` that ``asking`` marks, and each weight column: the weighted sum of its distances to ``others``."""
    precision = np.float32 if order <= SINGLE_PRECISION_ORDER else np.float64
    if np.count_nonzero(asking) <= FEW_ASKING:
        points = others[asking]
        cell = split_evenly(points, cells_for(len(points), cell_size)).cell_of(points)
        sums = np.zeros((len(points), weights.shape[1]))
        held = weights.astype(precision)
        for i in np.unique(cell):
            middle = points[cell == i].mean(axis=0)
            sums[cell == i] = _near_sums((points[cell == i] - middle).astype(precision), (others - middle).astype(precision), held)
        return sums
    splits = split_evenly(others, cells_for(len(others), cell_size))
    cell = splits.cell_of(others)
    by_cell = np.argsort(cell, kind="stable")
    ids, starts = np.unique(cell[by_cell], return_index=True)
    members = dict(zip(ids.tolist(), np.split(by_cell, starts[1:])))
    cells = {i: summarise(others[m], weights[m], others[m].min(axis=0), others[m].max(axis=0), order) for i, m in members.items()}
    boxes = join_halves(cells, order)
    asked = {i: m[asking[m]] for i, m in members.items() if asking[m].any()}
    far, near = far_and_near(boxes, set(cells), {i: [i] for i in asked})
    sums = np.zeros((len(others), weights.shape[1]))
    for i, m in asked.items():
        middle = others[m].mean(axis=0)  # around it, single precision is enough for short distances too
        points, close = (others[m] - middle).astype(precision), np.concatenate([members[j] for j in near[i]])
        sums[m] = _near_sums(points, (others[close] - middle).astype(precision), weights[close].astype(precision))
        if far[i]:
            nodes, held = (np.concatenate([getattr(boxes[j], part) for j in far[i]]) for part in ("nodes", "weights"))
            sums[m] += _far_sums(points, (nodes - middle).astype(precision), held.astype(precision))
    return sums[asking]
