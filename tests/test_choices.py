"""Greedy choices, hotspots and window sums against plain loops over random input."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import sql_rows
from timberline import jobs
from timberline.operators.selection import choose_apart, choose_by_gain
from timberline.operators.windows import window_sums
from timberline.plans import hauling
from timberline.plans.clusters import CLUSTER_CELLS_SQL, CLUSTER_CENTROIDS_SQL
from timberline.plans.hotspots import hotspots
from timberline.plans.residue import SUPPLY_CURVE_SQL


def taken_in_order(ranks: dict, spots: dict) -> dict:
    """item -> (chosen, blocked by), for items with a rank and their sets of spots."""
    owner, out = {}, {}
    for item in sorted(ranks, key=ranks.get):
        rivals = [owner[s] for s in spots.get(item, ()) if s in owner]
        out[item] = (not rivals, min(rivals, key=ranks.get) if rivals else None)
        if not rivals:
            owner |= dict.fromkeys(spots.get(item, ()), item)
    return out


def test_apart_as_one_after_another(spark):
    rnd = random.Random(3)
    spots = {i: {rnd.randrange(150) for _ in range(rnd.randrange(4))} for i in range(200)}
    chain = {i: {1000 + i, 1001 + i} for i in range(200, 320)}  # each shares a spot with the next, over four tiles
    spots |= chain
    scopes = {s: dict(zip([*rnd.sample(range(200), 200), *chain], range(1, 321))) for s in ("a", "b")}
    rows = [(s, i, r, i // 40) for s, ranks in scopes.items() for i, r in ranks.items()]
    claims = [(s, i) for i, own in spots.items() for s in own]
    got = choose_apart(
        spark.createDataFrame(rows, "scope string, item long, rank long, tile long"), spark.createDataFrame(claims, "spot long, item long")
    ).collect()
    assert len(got) == len(rows)
    for scope, ranks in scopes.items():
        assert {r["item"]: (r["chosen"], r["blocked_by"]) for r in got if r["scope"] == scope} == taken_in_order(ranks, spots)


def greedy_places(offers: list[tuple]) -> list[tuple]:
    """(place, items, gain) in order of choice, from (places, items, gain)."""
    out, left = [], list(offers)
    while left:
        gains = {p: round(sum(g for places, _, g in left if p in places), 3) for places, _, _ in left for p in places}
        best = min(gains, key=lambda p: (-gains[p], p))
        won = [o for o in left if best in o[0]]
        out.append((best, sum(n for _, n, _ in won), sum(g for *_, g in won)))
        left = [o for o in left if best not in o[0]]
    return out


def test_places_as_one_after_another(spark):
    rnd = random.Random(8)
    sets = {tuple(sorted({k, *(rnd.randrange(max(0, k - 3), min(40, k + 4)) for _ in range(3))})) for k in range(40) for _ in range(4)}
    offers = [(places, rnd.randrange(1, 5), float(rnd.randrange(1, 6))) for places in sorted(sets)]
    rows = [("t", list(p), n, g) for p, n, g in offers]
    got = choose_by_gain(spark.createDataFrame(rows, "scope string, places array<int>, items long, gain double"))
    got = sorted(((r["place"], r["items"], r["gain"]) for r in got.collect()), key=lambda r: (-r[2], r[0]))
    assert got == greedy_places(offers)


@pytest.mark.parametrize("reach, tile", [(2, 8), (9, 4), (0, 5)])
def test_window_sums(spark, reach, tile):
    rnd = np.random.default_rng(1)
    cells = {(int(c), int(r)): float(rnd.integers(0, 9)) for c, r in rnd.integers(-15, 15, (300, 2))}
    got = window_sums(spark.createDataFrame([(*k, v) for k, v in cells.items()], "col int, row int, v double"), "v", reach, tile)
    want = {}
    for c, r in cells:
        near = [v for (x, y), v in cells.items() if abs(x - c) <= reach and abs(y - r) <= reach]
        want[c, r] = (len(near), sum(near))
    rows = got.collect()
    assert len(rows) == len(want) and {(r[0], r[1]): (r[2], round(r[3], 6)) for r in rows} == want


def test_hotspots_ignore_scale_and_offset(spark):
    cells = spark.range(900).select((F.col("id") % 30).cast("int").alias("col"), (F.col("id") / 30).cast("int").alias("row"))
    cells = cells.withColumn("v", F.abs(F.hash("col", "row")) % 50 / 7)
    score = lambda v: [r["z_score"] for r in hotspots(cells.withColumn("v", v), "v", 3, 16).orderBy("row", "col").collect()]
    assert score(F.col("v")) == pytest.approx(score(F.col("v") * 4 + 1e6), abs=1e-6)
    assert set(score(F.lit(0.1))) == {None}
    assert hotspots(cells.limit(0), "v").count() == 0 and hotspots(cells.limit(1), "v").first()["z_score"] is None


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_harvest_plan_on_a_dataset(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    cells = sql_rows(root, f"SELECT cluster_no, col, row FROM ({CLUSTER_CELLS_SQL}) WHERE col IS NOT NULL")
    spots = {k: set(zip(g["col"], g["row"])) for k, g in cells.groupby("cluster_no")}
    supply = sql_rows(root, SUPPLY_CURVE_SQL)
    got = jobs.harvest_plan_without_overlap(spark, root).collect()
    assert len(got) == len(supply)
    for treatment, rows in supply.groupby("treat_name"):
        want = taken_in_order(dict(zip(rows["cluster_no"], rows["supply_rank"])), spots)
        assert {r["cluster_no"]: (r["chosen"], r["blocked_by"]) for r in got if r["treat_name"] == treatment} == want


@pytest.mark.parametrize("radius", [hauling.RADIUS_KM, 6.0])
def test_plant_sites_on_a_dataset(spark, data_dir, radius):
    root = f"{data_dir}/sf0.01"
    centroids = sql_rows(root, CLUSTER_CENTROIDS_SQL).set_index("cluster_no")[["x", "y"]]
    sites = sorted({(int(x // 10_000) * 10_000 + 5000, int(y // 10_000) * 10_000 + 5000) for x, y in centroids.to_numpy()})
    got = jobs.choose_plant_sites(spark, root, radius).orderBy("treat_name", "site_rank").toPandas()
    for treatment, supply in sql_rows(root, SUPPLY_CURVE_SQL).groupby("treat_name"):
        offers = []
        for cluster, tons in zip(supply["cluster_no"], supply["tons"]):
            x, y = centroids.loc[cluster]
            offers.append(([s for s in sites if np.hypot(x - s[0], y - s[1]) <= radius * 1000], 1, tons))
        want = greedy_places([o for o in offers if o[0]])
        rows = got[got["treat_name"] == treatment]
        assert [((r.x, r.y), r.clusters) for r in rows.itertuples()] == [w[:2] for w in want]
        assert rows["added_tons"].tolist() == pytest.approx([w[2] for w in want])
        assert rows["covered_share"].iloc[-1] == pytest.approx(sum(w[2] for w in want) / supply["tons"].sum())
