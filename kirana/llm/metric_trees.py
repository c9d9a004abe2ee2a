"""Metric trees over points, built middle-out by the anchors hierarchy.

About the square root of n points become anchors: each new one is the point that
lies furthest from its anchor, and takes over the points closer to it. Anchors are
then merged upwards, always the two whose common ball is smallest, and large ones
are split downwards the same way. Every ball keeps the number and the sum of its
points, so a ball that belongs to one codebook entry as a whole is added to it
without a look at the points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Balls of up to this many points are not split.
LEAF = 48


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of a and b."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


@dataclass
class Balls:
    """A tree's balls, the root last. Ball i holds the points order[first[i]:last[i]]."""

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray  # two ball numbers, or -1 twice
    center: np.ndarray
    radius: np.ndarray
    total: np.ndarray  # sum of the points, exact


def anchors(points: np.ndarray) -> list[np.ndarray]:
    """Split rows among about the square root of their number of anchors."""
    owner, away = np.zeros(len(points), np.int64), np.sqrt(squared(points, points[:1])[:, 0])
    chosen = [0]
    while len(chosen) < len(points) ** 0.5 and (furthest := int(away.argmax())) is not None and away[furthest] > 0:
        between = np.sqrt(squared(points[chosen], points[furthest:furthest + 1])[:, 0])
        near = np.flatnonzero(away > between[owner] / 2)  # closer points cannot change their anchor
        distance = np.sqrt(squared(points[near], points[furthest:furthest + 1])[:, 0])
        taken = distance < away[near]
        owner[near[taken]], away[near[taken]] = len(chosen), distance[taken]
        chosen.append(furthest)
    return [rows for i in range(len(chosen)) if len(rows := np.flatnonzero(owner == i))]


class _Builder:
    def __init__(self, points: np.ndarray):
        self.points, self.places, self.balls = points.astype(np.float64), [], []

    def add(self, rows: np.ndarray, children: tuple[int, int]) -> int:
        own = self.points[rows]
        center = own.mean(axis=0)
        self.balls.append((len(rows), children, center, np.sqrt(((own - center) ** 2).sum(axis=1).max())))
        self.places.append(rows)
        return len(self.balls) - 1

    def build(self, rows: np.ndarray) -> int:
        groups = anchors(self.points[rows]) if len(rows) > LEAF else [np.arange(len(rows))]
        if len(groups) == 1:  # few points, or all of them equal
            return self.add(rows, (-1, -1))
        tops = [self.build(rows[group]) for group in groups]
        center = np.array([self.balls[t][2] for t in tops])
        radius = np.array([self.balls[t][3] for t in tops])
        common = np.sqrt(squared(center, center)) + radius[:, None] + radius[None, :]
        np.fill_diagonal(common, np.inf)
        while len(tops) > 1:
            a, b = sorted(map(int, np.unravel_index(common.argmin(), common.shape)))
            merged = self.add(np.concatenate([self.places[tops[a]], self.places[tops[b]]]), (tops[a], tops[b]))
            tops[a] = merged
            del tops[b]
            common = np.delete(np.delete(common, b, 0), b, 1)
            center, radius = np.delete(center, b, 0), np.delete(radius, b)
            center[a], radius[a] = self.balls[merged][2:]
            common[a] = common[:, a] = np.sqrt(squared(center, center[a:a + 1])[:, 0]) + radius + radius[a]
            common[a, a] = np.inf
        return tops[0]


def build_tree(points: np.ndarray) -> Balls:
    """The tree of one or more rows of whole numbers."""
    builder = _Builder(points)
    root = builder.build(np.arange(len(points)))
    order = builder.places[root]
    size = np.array([ball[0] for ball in builder.balls])
    place = np.empty(len(points), np.int64)
    place[order] = np.arange(len(points))
    first = np.array([place[rows[0]] for rows in builder.places])
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0)])
    return Balls(order, first, first + size, np.array([ball[1] for ball in builder.balls]), np.array([ball[2] for ball in builder.balls]),
                 np.array([ball[3] for ball in builder.balls]), sums[first + size] - sums[first])


def assign(balls: Balls, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Give every point its nearest entry, ties to the lower one.

    Balls hand their list of candidate entries down. An entry leaves the list when
    no point of the ball can be as close to it as to the ball's nearest entry.
    Returns the balls that have one candidate left with that entry, and the points
    of undecided smallest balls, compared one by one, with theirs.
    """
    apart = np.sqrt(squared(entries, entries).astype(np.float64))
    at = np.array([len(balls.first) - 1])
    listed = np.ones((1, len(entries)), bool)
    whole, whole_entry, single, single_entry = [], [], [], []
    while len(at):
        distance = np.where(listed, squared(balls.center[at], entries.astype(np.float64)), np.inf)
        best = distance.argmin(axis=1)
        row = np.arange(len(at))
        margin = 2 * balls.radius[at][:, None] * apart[best]
        # A little more than exact arithmetic needs, so that rounding cannot drop an entry.
        listed = listed & (distance - distance[row, best][:, None] <= margin * (1 + 1e-9) + 1e-9 * (1 + np.where(listed, distance, 0)))
        listed[row, best] = True
        sole = listed.sum(axis=1) == 1
        whole.append(at[sole])
        whole_entry.append(best[sole])
        leaf = ~sole & (balls.children[at, 0] < 0)
        for ball, candidates in zip(at[leaf], listed[leaf], strict=True):
            rows, few = balls.order[balls.first[ball]:balls.last[ball]], np.flatnonzero(candidates)
            single.append(rows)
            single_entry.append(few[squared(points[rows], entries[few]).argmin(axis=1)])
        inner = ~sole & ~leaf
        at, listed = balls.children[at[inner]].ravel(), np.repeat(listed[inner], 2, axis=0)
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *x]) for x in (whole, whole_entry, single, single_entry))
