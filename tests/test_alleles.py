"""Split alleles and per-person variant counts against plain-Python versions."""

import os

import pytest
from pyspark.sql import functions as F

from lofspark.functions.arrays import filled
from lofspark.operators import alleles as A
from tests import brute


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_alleles_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = A.split_multiallelic_variants(spark, folder).collect()
    got = {(r.variant_id, r.allele_num): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) and got == brute.split_alleles(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_carried_outliers_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = A.sample_qc_outliers(spark, folder).collect()
    want = brute.carried_outliers(folder)
    assert len(rows) == len(want)
    for r in rows:
        assert tuple(r)[1:4] == want[r.sample_id][:3] and r.outliers == want[r.sample_id][6], r
        assert tuple(r)[4:7] == pytest.approx(want[r.sample_id][3:6], nan_ok=True), r


def test_alleles_are_cut_from_the_end_first(spark):
    rows = [(10, "CAA", "CA"), (10, "GCACA", "GCA"), (10, "A", "AT"), (10, "TCC", "TCC"), (10, "acc", "ac"), (10, "CTT", "*"), (10, "GGA", "GTA")]
    df = spark.createDataFrame(rows, "pos int, ref string, alt string")
    got = [tuple(r["s"]) for r in df.select(A.shortest_form(F.col("pos"), F.col("ref"), F.col("alt")).alias("s")).collect()]
    assert got == [brute.shortest_form(*r) for r in rows]


def test_gaps_are_filled(spark):
    df = spark.createDataFrame([([(3, "c"), (0, "a")], 5), ([], 2), (None, 1), ([(0, "x")], 1), (None, 0)], "e array<struct<at:int,value:string>>, n int")
    got = [r[0] for r in df.select(filled(F.col("e"), F.col("n"), F.lit("-"))).collect()]
    assert got == [["a", "-", "-", "c", "-"], ["-", "-"], ["-"], ["x"], []]


def test_split_alleles_shuffle_no_calls(spark, data_root):
    plan = A.split_multiallelic_variants(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
