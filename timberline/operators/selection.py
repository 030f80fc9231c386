"""Greedy choices that are settled in many places at once, with the result of taking one item after another."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.session import work_root


def _settle(members: pd.DataFrame) -> pd.DataFrame:
    """Decides the items of one tile, best rank first, as far as no open item elsewhere stands before them.

    members: scope, item, rank, spot, and the best open rank of the spot's items in other tiles (`elsewhere`).
    """

    def decided() -> Iterator[tuple]:
        taken, waits = set(), set()
        ranked = members.sort_values("rank")
        for (rank, item), own in ranked.groupby(["rank", "item"], sort=True):
            spots = own["spot"].tolist()
            if not taken.isdisjoint(spots):
                yield own["scope"].iloc[0], item, False
            elif waits.isdisjoint(spots) and not (own["elsewhere"] < rank).any():
                taken.update(spots)
                yield own["scope"].iloc[0], item, True
            else:
                waits.update(spots)

    return pd.DataFrame(decided(), columns=["scope", "item", "chosen"])


def choose_apart(candidates: DataFrame, spots: DataFrame) -> DataFrame:
    """``scope, item, chosen, blocked_by``: items taken in order of rank unless a chosen one shares a spot with them.

    candidates: ``scope string, item long, rank long, tile`` with ranks that are unique in a scope; every scope
    is settled by itself. spots: ``spot, item`` for places that several items claim. `blocked_by` is the best of the
    chosen items that share a spot with one not chosen. `tile` says which items are settled together, so items that
    share spots should mostly share it. Items of one tile are settled in one pass, however long their chains; only
    chains from tile to tile take more passes. Pairs of items are never listed.
    """
    work_root(candidates.sparkSession)
    members = candidates.join(spots, "item").select("scope", "item", "rank", "tile", "spot").checkpoint()
    open_, chosen = members, None
    while not open_.isEmpty():
        heads = open_.groupBy("scope", "spot", "tile").agg(F.min("rank").alias("head"))
        heads = heads.groupBy("scope", "spot").agg(F.collect_list(F.struct("tile", "head")).alias("heads"))
        others = F.array_min(F.transform(F.filter("heads", lambda h: h["tile"] != F.col("tile")), lambda h: h["head"]))
        dealt = open_.join(heads, ["scope", "spot"]).withColumn("elsewhere", others.cast("double")).drop("heads")
        settled = dealt.groupBy("scope", "tile").applyInPandas(_settle, "scope string, item long, chosen boolean").checkpoint()
        won = members.join(settled.filter("chosen"), ["scope", "item"], "left_semi").select("scope", "spot", "item", "rank")
        chosen = (won if chosen is None else chosen.union(won)).checkpoint()
        lost = open_.join(won.select("scope", "spot"), ["scope", "spot"], "left_semi").select("scope", "item")
        gone = settled.select("scope", "item").union(lost).distinct()
        open_ = open_.join(gone, ["scope", "item"], "left_anti").checkpoint()
    if chosen is None:
        return candidates.select("scope", "item", F.lit(True).alias("chosen"), F.lit(None).cast("long").alias("blocked_by"))
    rivals = members.join(chosen.select("scope", "spot", F.struct("rank", "item").alias("rival")), ["scope", "spot"])
    best = rivals.groupBy("scope", "item").agg(F.min("rival")["item"].alias("by"))
    free = F.col("by").isNull() | (F.col("by") == F.col("item"))
    return candidates.join(best, ["scope", "item"], "left").select(
        "scope", "item", free.alias("chosen"), F.when(~free, F.col("by")).alias("blocked_by")
    )


def choose_by_gain(offers: DataFrame, digits: int = 3) -> DataFrame:
    """``scope, place, items, gain`` of the places chosen one after another, each adding the most not yet reached.

    offers: ``scope, places, items, gain``, where `places` is the array of all places that reach these items, and
    together the rows of a scope hold each item once. Gains are compared after rounding, ties go to the lesser place.
    A place is settled as soon as none that shares an open offer with it gains more: gains only ever fall, so it would
    come before all of those anyway. Hence many places are chosen in each pass, and falling gains give their order.
    """
    work_root(offers.sparkSession)
    open_, chosen = offers.checkpoint(), None
    while chosen is None or not open_.isEmpty():
        reach = open_.select("scope", "places", "items", "gain", F.explode("places").alias("place"))
        gains = reach.groupBy("scope", "place").agg(
            F.sum("items").alias("items"), F.sum("gain").alias("gain"), F.count("*").alias("offers")
        ).checkpoint()
        order = F.struct((-F.round("total", digits)).alias("first"), F.col("place"))
        totals = gains.select("scope", "place", F.col("gain").alias("total"))
        best = reach.join(totals, ["scope", "place"]).groupBy("scope", "places").agg(F.min(order)["place"].alias("place"))
        best = best.checkpoint()
        leads = best.groupBy("scope", "place").agg(F.count("*").alias("leads"))
        won = gains.join(leads, ["scope", "place"]).filter("leads = offers").select("scope", "place", "items", "gain").checkpoint()
        covered = best.join(won, ["scope", "place"], "left_semi").select("scope", "places")
        open_ = open_.join(covered, ["scope", "places"], "left_anti").checkpoint()
        chosen = won if chosen is None else chosen.union(won)
    return chosen
