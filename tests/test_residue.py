"""Residue means on hand-computed cases, text parsing and treatment numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from timberline.functions import forest
from timberline.plans import residue

NODATA = forest.NODATA_CLASS
M = list(forest.MEASURES)
RATE_SCHEMA = "FCID2018 int, " + ", ".join(f"{m} double" for m in M) + ", treat_name string"


def _rates(spark, rows):
    return spark.createDataFrame(rows, RATE_SCHEMA)


def _row(fcid, value, treat="Clearcut", **overrides):
    vals = [overrides.get(m, value) for m in M]
    return (fcid, *vals, treat)


def test_nodata_counts_as_zero_and_unknown_class_leaves(spark):
    # one cluster: pixels of class 10 (rate 4), class 20 (rate 8), no data, and class 99 (no rates)
    pixels = spark.createDataFrame([(1, 10), (1, 20), (1, NODATA), (1, 99)], "cluster_no long, fcid int")
    cents = spark.createDataFrame([(1, -120.0, 40.0)], "cluster_no long, lng double, lat double")
    rates = _rates(spark, [_row(10, 4.0), _row(20, 8.0), _row(NODATA, 0.0)])
    out = residue.residue_means(pixels, cents, rates).collect()
    assert len(out) == 1
    assert all(out[0][m] == pytest.approx(4.0) for m in M)


def test_one_null_measure_nulls_only_that_measure(spark):
    pixels = spark.createDataFrame([(1, 10), (1, 20)], "cluster_no long, fcid int")
    cents = spark.createDataFrame([(1, 0.0, 0.0)], "cluster_no long, lng double, lat double")
    rates = _rates(spark, [_row(10, 2.0), _row(20, 6.0, Branch_tonsAcre=None)])
    r = residue.residue_means(pixels, cents, rates).collect()[0]
    assert r["Branch_tonsAcre"] is None
    assert r["Stem6to9_tonsAcre"] == pytest.approx(4.0)


def test_pixel_pairs_with_every_matching_row(spark):
    pixels = spark.createDataFrame([(1, 10), (1, NODATA)], "cluster_no long, fcid int")
    cents = spark.createDataFrame([(1, 0.0, 0.0)], "cluster_no long, lng double, lat double")
    rates = _rates(spark, [_row(10, 3.0), _row(10, 6.0), _row(NODATA, 0.0)])
    r = residue.residue_means(pixels, cents, rates).collect()[0]
    assert r["Foliage_tonsAcre"] == pytest.approx(3.0)


def test_treatment_ids_follow_names_after_zero_rows_drop(spark):
    rows = [(1, 0.0, 0.0, t, *([1.0] * len(M))) for t in forest.TREATMENTS]
    rows[0] = (1, 0.0, 0.0, forest.TREATMENTS[0], *([0.0] * len(M)))
    schema = "cluster_no long, lng double, lat double, treat_name string, " + ", ".join(f"{m} double" for m in M)
    df = residue.finish_residue(spark.createDataFrame(rows, schema))
    ids = {r["treat_name"]: r["treatmentid"] for r in df.collect()}
    assert len(ids) == 12
    assert ids == {t: i for i, t in enumerate(sorted(forest.TREATMENTS), start=1) if t != forest.TREATMENTS[0]}


def test_zero_or_null_rows_drop(spark):
    schema = "cluster_no long, lng double, lat double, treat_name string, " + ", ".join(f"{m} double" for m in M)
    rows = [
        (1, 0.0, 0.0, "Clearcut", 0.0, None, 0.0, 0.0, 0.0),
        (2, 0.0, 0.0, "Clearcut", 0.0, 0.0, 0.0, 0.0, 0.5),
    ]
    out = residue.finish_residue(spark.createDataFrame(rows, schema)).collect()
    assert [r["cluster_no"] for r in out] == [2]


def test_measure_text_parsing(spark):
    # made-up cells of a residue CSV, in the forms seen in the raw file
    texts = [" 1.5 ", "NA", "", "n/a", "1.294e+01", "\t2\n", "-.5", "3.", "1e", "abc", None]
    expected = [1.5, None, None, None, 12.94, 2.0, -0.5, 3.0, None, None, None]
    cols = {m: F.lit(None).cast("string") for m in M}
    base = spark.createDataFrame([(str(i), 7, t, "Clearcut") for i, t in enumerate(texts)],
                                 "row_name string, FCID2018 int, txt string, treat_name string")
    raw = base.withColumns(cols).withColumn(M[0], F.col("txt")).drop("txt")
    got = {r["FCID2018"]: r for r in residue.residue_rates_clean(raw).collect() if r["FCID2018"] == 7}
    values = sorted((r[M[0]] for r in residue.residue_rates_clean(raw).where(F.col("FCID2018") == 7).collect()),
                    key=lambda v: (v is None, v))
    want = sorted(set(expected), key=lambda v: (v is None, v))
    assert values == want
    assert got


def test_clean_table_adds_one_nodata_row_per_treatment(spark, small):
    rates = spark.read.parquet(f"{small}/residue_rates.parquet")
    clean = residue.residue_rates_clean(rates)
    nod = clean.where(F.col("FCID2018") == NODATA).collect()
    assert sorted(r["treat_name"] for r in nod) == sorted(forest.TREATMENTS)
    assert all(r[m] == 0.0 for r in nod for m in M)


@pytest.mark.parametrize("range_rows", [500_000, 7])
def test_supply_is_ranked_across_ranges(spark, range_rows):
    rows = [(i, t, float(i % 5 + 1), float(i * 37 % 23)) for i in range(60) for t in ("cut", "thin")]
    found = spark.createDataFrame(rows, "cluster_no long, treat_name string, tons double, tons_per_hectare double")
    got = {(r["treat_name"], r["supply_rank"]): (r["cluster_no"], r["cumulative_tons"]) for r in residue.ranked_supply(found, range_rows).collect()}
    for treatment in ("cut", "thin"):
        total = 0.0
        for rank, row in enumerate(sorted((r for r in rows if r[1] == treatment), key=lambda r: (-r[3], r[0])), 1):
            total += row[2]
            assert got.pop((treatment, rank)) == (row[0], pytest.approx(total))
    assert not got
