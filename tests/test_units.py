"""Harvest units: no unit is empty, and pixels lie almost as near to their unit as to any other."""

from __future__ import annotations

import numpy as np
import pytest

from timberline import jobs
from timberline.plans.units import grouped


def check(points, units, count):
    """Every unit has pixels, and the squared distances to own units are at most 1 % above the least."""
    assert sorted(set(units)) == list(range(1, count + 1))
    means = np.array([points[units == k].mean(0) for k in range(1, count + 1)])
    far = ((points[:, None, :] - means) ** 2).sum(2)
    assert far[np.arange(len(points)), units - 1].sum() <= 1.01 * far.min(1).sum() + 1e-9


@pytest.mark.parametrize("case", ["spread", "many equal", "few distinct", "all equal", "few pixels"])
def test_made_up_pixels(spark, case):
    order = np.random.default_rng(6)
    points = order.normal(0, 1, (600, 4))
    if case == "many equal":
        points[100:] = points[0]
    if case == "few distinct":
        points = points[order.integers(0, 5, 600)]
    if case == "all equal":
        points[:] = 0.1
    if case == "few pixels":
        points = points[:7]
    df = spark.createDataFrame([(i, 0, p.tolist()) for i, p in enumerate(points)], "col int, row int, features array<double>")
    got = grouped(df, 20).toPandas().sort_values("col")
    assert len(got) == len(points)
    check(points, got["unit"].to_numpy(), min(20, len(points)))


def test_units_of_a_dataset(spark, odd):
    got = jobs.delineate_harvest_units(spark, odd, 12)
    cells = spark.read.parquet(f"{odd}/terrain_cells.parquet").where("elevation_m is not null").select("col", "row").distinct()
    assert got.count() == cells.count() and got.select("unit").distinct().count() == 12


def test_no_pixels(spark):
    assert grouped(spark.createDataFrame([], "col int, row int, features array<double>")).count() == 0
