"""Exact nearest rows in any number of dimensions.

The table searched is cut into leaves: boxes that hold about equally many positions, found by halving a bounded
sample along its widest axis. Every row first looks in its own leaf. The distance found there bounds the search, so
the row then visits only the leaves whose extent is no farther away. Leaves follow the data, so neither dense spots
nor far outliers gather many positions in one place; rows that meet in one leaf are spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberline.session import work_root

#: Positions that a leaf should hold. Beyond `MAX_LEAVES` leaves they hold more, never fewer rows are searched.
LEAF_ROWS = 2_000
MAX_LEAVES = 4_096
#: Sampled positions for each leaf that place the cuts.
SAMPLED = 20
#: Rows that look into one leaf in one task, about.
VISITS = 50_000
#: Distances held in memory at once.
BLOCK = 2_000_000


@dataclass
class Cuts:
    """A full binary tree: node k has the children 2k + 1 and 2k + 2, and the right one starts at `at[k]`."""

    axis: np.ndarray
    at: np.ndarray
    depth: int

    @classmethod
    def halving(cls, sample: np.ndarray, depth: int) -> Cuts:
        """Each reachable leaf holds at least one of the sampled positions."""
        nodes = (1 << depth) - 1
        cuts, parts = cls(np.zeros(nodes, int), np.full(nodes, np.inf), depth), {0: sample}
        for node in range(nodes):
            part = parts.pop(node)
            spread = np.ptp(part, axis=0) if len(part) else np.zeros(1)
            left = np.ones(len(part), bool)
            if spread.max() > 0:
                axis = cuts.axis[node] = spread.argmax()
                values = np.sort(part[:, axis])
                middle = values[len(values) // 2]
                cuts.at[node] = middle if middle > values[0] else values[values > middle][0]
                left = part[:, axis] < cuts.at[node]
            parts[2 * node + 1], parts[2 * node + 2] = part[left], part[~left]
        return cuts

    def leaf(self, positions: np.ndarray) -> np.ndarray:
        node = np.zeros(len(positions), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (positions[np.arange(len(node)), self.axis[node]] >= self.at[node])
        return node - len(self.at)


def least(rows: np.ndarray, known: np.ndarray, others: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first of the nearest known positions and the squared distance; infinite if there is none."""
    best, apart = np.zeros(len(rows), int), np.full(len(rows), np.inf)
    step = max(1, BLOCK // max(1, len(known)))
    for first in range(0, len(rows) if len(known) else 0, step):
        block = slice(first, first + step)
        total = np.zeros((len(rows[block]), len(known)))
        for k in range(rows.shape[1]):
            total += np.square(rows[block, k, None] - known[None, :, k])
        if others:
            total[total == 0] = np.inf
        best[block] = total.argmin(axis=1)
        apart[block] = total.min(axis=1)
    return best, apart


def closest(rows: DataFrame, known: DataFrame, keys: list[str], carry: list[str], others: bool = False, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``keys, apart, carry``: for each row the nearest known row and their squared distance.

    Both tables hold `position`, an array of finite numbers of one length. `keys` identify a row; `carry` are
    columns of `known` without nulls, and of equally near rows the one smallest in them is taken. With `others`,
    known rows at the row's own position don't count. Rows for which nothing is known are left out.
    """
    work_root(rows.sparkSession)
    known = known.groupBy("position").agg(F.min(F.struct(*carry)).alias("_it")).select("position", "_it.*").checkpoint()
    depth = int(np.clip(np.ceil(np.log2(max(1, known.count()) / leaf_rows)), 0, np.log2(MAX_LEAVES)))
    sample = known.select("position").orderBy(F.xxhash64("position"), "position").limit(SAMPLED << depth).collect()
    if not sample:
        return rows.select(*keys, F.lit(0.0).alias("apart")).join(known.select(*carry), F.lit(False))
    width = len(sample[0][0])
    cuts = Cuts.halving(np.array([r[0] for r in sample], float), depth)

    @F.pandas_udf("int")
    def leaf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(cuts.leaf(np.stack(batch)) if len(batch) else [], dtype="int32")

    known = known.withColumn("_leaf", leaf("position"))
    ends = [f(F.col("position")[k]) for f in (F.min, F.max) for k in range(width)]
    extents = known.groupBy("_leaf").agg(F.array(*ends).alias("ends")).collect()
    number = np.array([r["_leaf"] for r in extents], np.int32)
    low, high = np.split(np.array([r["ends"] for r in extents], float), 2, axis=1)

    @F.pandas_udf("array<int>")
    def leaves_within(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for positions, reach in batches:
            found, step = [], max(1, BLOCK // max(1, low.size))
            for first in range(0, len(reach), step):
                at = np.stack(positions[first : first + step])[:, None, :]
                gap = np.square(np.maximum(np.maximum(low - at, at - high), 0)).sum(axis=2)
                found += [number[near] for near in gap <= reach.to_numpy()[first : first + step, None]]
            yield pd.Series(found, dtype=object)

    def visit(visits: DataFrame, found: list[str]) -> DataFrame:
        """The distance to the nearest known row in the leaf that each row visits, and the columns `found` of that row.

        Known rows move with no other columns than these. Busy leaves are copied to several tasks.
        """
        tasks = visits.groupBy("_leaf").agg(F.ceil(F.count(F.lit(1)) / VISITS).cast("int").alias("_tasks"))
        visits = visits.join(F.broadcast(tasks), "_leaf").withColumn("_task", F.pmod(F.xxhash64(*keys), "_tasks").cast("int")).drop("_tasks")
        copies = known.select("_leaf", "position", *found).join(F.broadcast(tasks), "_leaf").withColumn("_task", F.explode(F.sequence(F.lit(0), F.col("_tasks") - 1))).drop("_tasks")
        fields = [visits.schema[k] for k in [*keys, "position"]] + [T.StructField("apart", T.DoubleType())] + [known.schema[c] for c in found]

        def search(own: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
            there = there.sort_values(found, ignore_index=True) if found else there
            matrix = lambda df: np.stack(df["position"]) if len(df) else np.zeros((0, width))
            best, apart = least(matrix(own), matrix(there), others)
            out = own[[*keys, "position"]].assign(apart=apart)
            if found:
                out = out[apart < np.inf]
                out[found] = there[found].iloc[best[apart < np.inf]].to_numpy()
            return out

        return visits.groupBy("_leaf", "_task").cogroup(copies.groupBy("_leaf", "_task")).applyInPandas(search, T.StructType(fields))

    bounded = visit(rows.select(*keys, "position").withColumn("_leaf", leaf("position")), [])
    near = bounded.select(*keys, "position", F.explode(leaves_within("position", "apart")).alias("_leaf")).checkpoint()
    found = visit(near, carry).groupBy(*keys).agg(F.min(F.struct("apart", *carry)).alias("_it"))
    return found.select(*keys, "_it.*")
