"""Boosted trees over binned rows, fitted by tasks that hold a share of the rows each.

All trees of a model grow inside one stage: for each level of a tree every task
sums the gradients of its rows per node, feature and bin, the tasks add up their sums, and
all of them choose the same splits. A model whose rows fit into one task needs no exchange. Gradients are whole numbers of a fixed unit, so sums
are exact: neither the order of rows nor their division among tasks changes a tree. What the
tasks exchange depends on the features and the depth, not on the number of rows.

A row is a string of bytes, one bin for each feature. A split sends a set of bins to the left,
kept as the bits of one number, for numeric and categorical features alike.
"""

from __future__ import annotations

import base64
import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, cloudpickle
from pyspark.sql import DataFrame

# Tasks get this module's code with them, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bins of a feature; a set of them fits into 64 bits.
MAX_BINS = 64
#: Gradients are rounded to a multiple of 1 / UNIT.
UNIT = float(1 << 20)
#: Rows that one task holds, about 500 bytes each; more rows are fitted by more tasks. Tasks wait
#: a second for every exchange, several times a tree, so a fit is only divided when it has to be.
ROWS_PER_TASK = 4_000_000
#: Most combinations of bins that joined features may have.
MOST_COMBINED = 2048
#: Rows of a column that are summed at a time, so that they stay in the processor's cache.
_BLOCK = 1 << 15
FOREST_COLUMNS = "bias double, root binary, feature binary, bins binary, child binary, value binary, gain binary"
_TYPES = {"root": np.int32, "feature": np.int16, "bins": np.uint64, "child": np.int32, "value": np.float64,
          "gain": np.float64}


@dataclass(frozen=True)
class BoostParams:
    """Settings of one fit. ``crossed``: most categories that a combined feature may join."""

    trees: int
    max_depth: int
    learning_rate: float
    l2: float = 1.0
    leaves: int = 1 << 30
    min_rows: int = 1
    min_weight: float = 0.0
    crossed: int = 1
    row_share: float = 1.0


@dataclass(frozen=True)
class Layout:
    """Bins of each feature, whether they are categories, and how many categories it combines."""

    sizes: list[int]
    categorical: list[bool]
    order: list[int]


@dataclass
class Forest:
    """Trees as flat arrays: a node's rows go to ``child`` if their bin is in ``bins``, else to the node after it."""

    bias: float
    root: np.ndarray
    feature: np.ndarray  # -1 at leaves
    bins: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def to_row(self) -> dict:
        return {"bias": self.bias} | {k: getattr(self, k).astype(t).tobytes() for k, t in _TYPES.items()}

    @classmethod
    def from_row(cls, row) -> Forest:
        return cls(row["bias"], **{k: np.frombuffer(row[k], t) for k, t in _TYPES.items()})

    def log_odds(self, codes: np.ndarray) -> np.ndarray:
        """Score of each row of bins."""
        out = np.full(len(codes), self.bias)
        for a in range(0, len(codes), 256):
            part = codes[a:a + 256]
            row = np.arange(len(part))[:, None]
            node = np.repeat(self.root[None, :], len(part), 0)
            while True:
                feature = self.feature[node]
                inner = feature >= 0
                if not inner.any():
                    break
                left = (self.bins[node] >> part[row, np.maximum(feature, 0)].astype(np.uint64)) & np.uint64(1)
                node = np.where(inner, self.child[node] + 1 - left.astype(np.int32), node)
            out[a:a + 256] += self.value[node].sum(1)
        return out

    def importance(self, n_features: int) -> np.ndarray:
        """Total gain of the splits on each feature."""
        inner = self.feature >= 0
        return np.bincount(self.feature[inner], self.gain[inner], n_features)


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


class _Column:
    """Neighbouring features as one: each row has the number of its combination of bins.

    Sums per combination give the sums per bin of every joined feature, so rows are added up
    once for all of them. Features that tell much the same have few combinations.
    """

    def __init__(self, first: int, codes: np.ndarray) -> None:
        self.first, self.bins, self.codes = first, [np.zeros(1, np.int64)], np.zeros(len(codes), np.uint16)
        self.add(codes, MAX_BINS)
        del self.bins[0]

    def add(self, codes: np.ndarray, most: int) -> bool:
        """Join one more feature, unless that gives more than ``most`` combinations."""
        both = self.codes * np.int32(MAX_BINS) + codes
        seen = np.zeros(len(self.bins[0]) * MAX_BINS, bool)
        seen[both] = True
        found = np.flatnonzero(seen)
        if len(found) > most:
            return False
        number = np.zeros(len(seen), np.uint16)
        number[found] = np.arange(len(found))
        self.codes = number[both]
        self.bins = [b[found // MAX_BINS] for b in self.bins] + [found % MAX_BINS]
        return True

    def close(self, starts: np.ndarray) -> None:
        """Note which combinations add to which bins."""
        bins = np.concatenate([b + start for b, start in zip(self.bins, starts[self.first:])])
        by_bin = np.argsort(bins, kind="stable")
        self.place, self.begin = np.unique(bins[by_bin], return_index=True)
        self.combination = by_bin % len(self.bins[0])

    def per_bin(self, held: np.ndarray) -> np.ndarray:
        """Sums of the bins in ``place``, given those of the combinations in each row of ``held``."""
        return np.add.reduceat(np.take(held, self.combination, 1), self.begin, 1)


class _Splitter:
    """Sums of gradients per bin, and the best split of each node by them."""

    def __init__(self, codes: np.ndarray, layout: Layout, params: BoostParams, total: Callable) -> None:
        self.features = np.flatnonzero([o <= params.crossed and s > 1 for o, s in zip(layout.order, layout.sizes)])
        sizes = np.array(layout.sizes, np.int64)[self.features]
        self.starts = np.cumsum(sizes) - sizes
        self.size, self.params, self.total = int(sizes.sum()), params, total
        self.columns: list[_Column] = []
        most = min(MOST_COMBINED, max(MAX_BINS, len(codes) // 16))
        for i, feature in enumerate(self.features):
            if not self.columns or not self.columns[-1].add(codes[:, feature], most):
                self.columns.append(_Column(i, codes[:, feature]))
        for column in self.columns:
            column.close(self.starts)
        self.widest = max((len(c.bins[0]) for c in self.columns), default=0)
        self.column = np.repeat(np.arange(len(self.columns)), [len(c.bins) for c in self.columns])
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        category = np.array(layout.categorical, bool)[self.features]
        last = np.zeros(self.size, bool)
        last[self.starts + sizes - 1] = True
        self.ordered = np.flatnonzero(~last & ~category[self.owner])
        self.categories = np.flatnonzero(category)
        widest = int(sizes[category].max()) if category.any() else 0
        at = np.arange(widest)[None, :]
        # Bins of the categorical features, one row each; missing ones point behind the last bin.
        self.table = np.where(at < sizes[self.categories, None], self.starts[self.categories, None] + at, self.size)

    def sums(self, nodes: list[np.ndarray], stats: np.ndarray) -> np.ndarray:
        """(node, statistic, bin) over all tasks, given the rows of each node; their number comes last, if limited.

        Both statistics of a row are the parts of one complex number, so they are added in one step.
        """
        limited = self.params.min_rows > 1
        out = np.zeros((2 + limited, len(nodes), self.size))
        rows = np.concatenate(nodes)
        every = len(rows) == stats.shape[1]  # then they are in order, and nothing has to be picked
        values = np.empty(len(rows), complex)
        values.real, values.imag = stats if every else np.take(stats, rows, 1)
        room = self.widest * len(nodes)
        slot = np.repeat(np.arange(len(nodes)) * self.widest, [len(n) for n in nodes])
        buffer = np.empty(min(_BLOCK, len(rows)), np.intp)
        for column in self.columns:
            held, number = np.zeros(room, complex), np.zeros(room)
            for a in range(0, len(rows), _BLOCK):
                part = slice(a, min(a + _BLOCK, len(rows)))
                at = buffer[:part.stop - a]
                at[:] = column.codes[part] if every else np.take(column.codes, rows[part], mode="clip")
                if len(nodes) > 1:
                    at += slot[part]
                np.add.at(held, at, values[part])
                if limited:
                    number += np.bincount(at, minlength=room)
            both = column.per_bin(held.reshape(len(nodes), -1))
            out[0][:, column.place], out[1][:, column.place] = both.real, both.imag
            if limited:
                out[2][:, column.place] = column.per_bin(number.reshape(len(nodes), -1))
        return self.total(out).transpose(1, 0, 2)

    def goes_left(self, feature: int, bins: np.uint64, rows: np.ndarray) -> np.ndarray:
        """Whether each row's bin of a feature, by its place among the used ones, is in a set."""
        column = self.columns[self.column[feature]]
        return _members(bins)[column.bins[feature - column.first]][column.codes[rows]]

    def left_part(self, sums: np.ndarray, feature: int, bins: np.uint64) -> np.ndarray:
        """Each statistic of a node's rows that go to the left."""
        start = self.starts[feature]
        end = self.starts[feature + 1] if feature + 1 < len(self.starts) else self.size
        return sums[:, start:end][:, _members(bins)[:end - start]].sum(-1)

    def _gain(self, left: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Gain of sending ``left`` to the left, zero where a side would be too small."""
        right = whole - left
        room = self.params.l2 * UNIT + 1

        def fit(part):
            return part[:, 0] ** 2 / (part[:, 1] + room)

        least = self.params.min_weight * UNIT
        fine = (left[:, 1] > least) & (right[:, 1] > least)
        if whole.shape[1] > 2:
            fine &= (left[:, 2] >= self.params.min_rows) & (right[:, 2] >= self.params.min_rows)
        return np.where(fine, fit(left) + fit(right) - fit(whole), 0) / UNIT

    def best(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gain, place of the feature and left bins of the best split of each node."""
        nodes = np.arange(len(sums))
        whole = self.whole(sums)[:, :, None]
        through = np.cumsum(sums, -1)
        before = np.concatenate([np.zeros((*sums.shape[:2], 1)), through], -1)[:, :, self.starts]
        if len(self.ordered):
            gain = self._gain(through[:, :, self.ordered] - before[:, :, self.owner[self.ordered]], whole)
            place = gain.argmax(1)
            best, at = gain[nodes, place], self.ordered[place]
        else:
            best, at = np.zeros(len(sums)), np.zeros(len(sums), np.int64)
        feature = self.owner[at]
        bins = (np.uint64(2) << (at - self.starts[feature]).astype(np.uint64)) - np.uint64(1)
        if len(self.categories):
            held = np.concatenate([sums, np.zeros((*sums.shape[:2], 1))], -1)[:, :, self.table]
            mean = np.where(held[:, 1] > 0, held[:, 0] / np.maximum(held[:, 1], 1), np.inf)
            order = np.argsort(mean, -1, kind="stable")
            left = np.cumsum(np.take_along_axis(held, order[:, None], -1), -1)
            gain = self._gain(left, whole[:, :, None]).reshape(len(sums), -1)
            at = gain.argmax(1)
            which, place = at // order.shape[2], at % order.shape[2]
            for node in np.flatnonzero(gain[nodes, at] > best):
                chosen = order[node, which[node], :place[node] + 1].astype(np.uint64)
                best[node], feature[node] = gain[node, at[node]], self.categories[which[node]]
                bins[node] = np.bitwise_or.reduce(np.uint64(1) << chosen)
        return best, feature, bins

    def whole(self, sums: np.ndarray) -> np.ndarray:
        """(node, statistic) over all rows of each node; every feature has them all."""
        return sums[:, :, :self.starts[1] if len(self.starts) > 1 else self.size].sum(-1)


def _members(bins: np.uint64) -> np.ndarray:
    """Whether each bin is in a set."""
    return (bins >> np.arange(MAX_BINS, dtype=np.uint64)) & np.uint64(1) == 1


def _grow(splitter: _Splitter, stats: np.ndarray, drawn: np.ndarray | None,
          params: BoostParams) -> tuple[dict, dict[int, np.ndarray]]:
    """One tree, summed over the ``drawn`` rows, and the rows of each of its leaves."""
    def counted(rows: np.ndarray) -> np.ndarray:
        return rows if drawn is None else rows[drawn[rows]]

    held = {0: np.arange(stats.shape[1])}
    sums = splitter.sums([counted(held[0])], stats)
    whole = [splitter.whole(sums)[0]]
    feature, bins, child, gains = [-1], [0], [0], [0.0]
    level, leaves = [0], 1
    for depth in range(params.max_depth):
        gain, chosen, left = splitter.best(sums)
        order = np.argsort(-gain, kind="stable")[:params.leaves - leaves]
        split = np.sort(order[gain[order] > 1e-9])
        if not len(split):
            break
        leaves += len(split)
        below, lighter = [], []
        for i in split:
            n, first = level[i], len(feature)
            feature[n], bins[n], child[n], gains[n] = int(splitter.features[chosen[i]]), int(left[i]), first, float(gain[i])
            for values, empty in ((feature, -1), (bins, 0), (child, 0), (gains, 0.0)):
                values += [empty, empty]
            rows = held.pop(n)
            goes = splitter.goes_left(chosen[i], left[i], rows)
            held[first], held[first + 1] = rows[goes], rows[~goes]
            part = splitter.left_part(sums[i], chosen[i], left[i])
            whole += [part, whole[n] - part]
            below += [first, first + 1]
            lighter.append(bool(part[1] * 2 > whole[n][1]))
        if depth + 1 == params.max_depth:
            break
        # Only the lighter child of each split is summed; the other one is the rest of its parent.
        some = splitter.sums([counted(held[n + right]) for n, right in zip(below[::2], lighter)], stats)
        rest = sums[split] - some
        right = np.array(lighter)[:, None, None]
        sums = np.stack([np.where(right, rest, some), np.where(right, some, rest)], 1).reshape(-1, *some.shape[1:])
        level = below
    g, h = np.array(whole)[:, 0], np.array(whole)[:, 1]
    value = np.where(np.array(feature) < 0, -params.learning_rate * g / (h + params.l2 * UNIT + 1), 0.0)
    return {"feature": feature, "bins": bins, "child": child, "gain": gains, "value": value}, held


def boost(codes: np.ndarray, target: np.ndarray, keys: np.ndarray, class_weights: tuple[float, float],
          layout: Layout, params: BoostParams, seed: int, total: Callable = lambda sums: sums) -> Forest:
    """Fit a forest to rows of bins by Newton steps on the log loss.

    ``keys`` tell rows apart whatever task holds them; they choose the rows of each tree.
    ``total`` adds up an array over all tasks.
    """
    weight = np.where(target == 1, class_weights[1], class_weights[0])
    parts = total(np.array([np.rint(weight * UNIT)[target == k].sum() for k in (0, 1)]))
    bias = math.log((parts[1] + 1) / (parts[0] + 1))
    splitter = _Splitter(codes, layout, params, total)
    score = np.full(len(codes), bias)
    trees, roots, size = [], [], 0
    for tree in range(params.trees if len(splitter.features) else 0):
        p = probability(score)
        stats = np.stack([np.rint((p - target) * weight * UNIT), np.rint(p * (1 - p) * weight * UNIT)])
        drawn = None
        if params.row_share < 1:
            draw = (keys.astype(np.uint64) ^ np.uint64(seed * 1_000_003 + tree)) * np.uint64(0x9E3779B97F4A7C15)
            draw = (draw ^ (draw >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            drawn = (draw >> np.uint64(11)) < np.uint64(int(params.row_share * (1 << 53)))
        grown, held = _grow(splitter, stats, drawn, params)
        for leaf, rows in held.items():
            score[rows] += grown["value"][leaf]
        grown["child"] = np.array(grown["child"]) + size
        trees.append(grown)
        roots.append(size)
        size += len(grown["feature"])

    def joined(name, kind):
        return np.concatenate([np.asarray(t[name], kind) for t in trees]) if trees else np.zeros(0, kind)

    return Forest(bias, np.array(roots, np.int32), **{k: joined(k, _TYPES[k]) for k in _TYPES if k != "root"})


def _exchange(context: BarrierTaskContext) -> Callable:
    """Adds up an array over the tasks of the stage."""
    def total(sums: np.ndarray) -> np.ndarray:
        sent = context.allGather(base64.b64encode(sums.tobytes()).decode())
        return sum(np.frombuffer(base64.b64decode(s), np.float64) for s in sent).reshape(sums.shape)

    return total


def fit_forest(rows: DataFrame, n_rows: int, class_weights: tuple[float, float], layout: Layout, params: BoostParams,
               seed: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row of ``FOREST_COLUMNS``, fitted when it is read. Takes ``row_key``, ``target`` and ``bins``."""
    def run(batches):
        keys, targets, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, width), np.uint8)]
        for batch in batches:
            keys.append(np.array(batch["row_key"]))
            targets.append(np.array(batch["target"]).astype(np.int64))
            codes.append(np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8).reshape(-1, width))
        codes = np.concatenate(codes)
        context = BarrierTaskContext.get() if tasks > 1 else None
        forest = boost(codes, np.concatenate(targets), np.concatenate(keys), class_weights, layout, params, seed,
                       _exchange(context) if context else lambda sums: sums)
        if context is None or context.partitionId() == 0:
            yield pa.RecordBatch.from_pylist([forest.to_row()])

    width = len(layout.sizes)
    tasks = max(1, math.ceil(n_rows / rows_per_task))
    held = rows.selectExpr("row_key", "cast(target as int) as target", "bins")
    # A single task reads the rows where they are; nothing is shuffled for it.
    held = held.repartition(tasks) if tasks > 1 else held.coalesce(1)
    return held.mapInArrow(run, FOREST_COLUMNS, barrier=tasks > 1)
