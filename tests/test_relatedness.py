"""Kinship, cohorts without relatives and burden association against plain-Python versions."""

import os

import numpy as np
import pytest

from lofspark.operators import relatedness as R
from lofspark.operators.association import burden_association
from tests import brute


@pytest.mark.parametrize("scale,block", [("sf0.01", 2048), ("sf0.01", 100), ("odd", 2048)])
def test_kinship_matches_brute_force(spark, data_root, monkeypatch, scale, block):
    monkeypatch.setattr(R, "BLOCK_SAMPLES", block)
    folder = os.path.join(data_root, scale)
    want, called = brute.kinship(folder)
    compared = R.compared_samples(*_tables(spark, folder))
    got = {(r.sample_a, r.sample_b): (r.n_sites, r.phi) for r in R.related_pairs(compared).collect()}
    assert got == want
    assert {r.sample_a: r.n_sites for r in compared.where("sample_a = sample_b").collect()} == called


def _tables(spark, folder):
    from lofspark.sources import tables as T

    return T.vcf_records(spark, folder), T.vcf_headers(spark, folder)


def test_cohort_equals_one_chosen_in_order(spark):
    random = np.random.default_rng(6)
    samples = [(f"s{i:03}", int(n)) for i, n in enumerate(random.integers(0, 40, 150))]
    ends = random.integers(0, 150, (260, 2))
    pairs = sorted({(f"s{a:03}", f"s{b:03}") for a, b in np.sort(ends, axis=1).tolist() if a != b} | {(f"s{i:03}", f"s{i + 1:03}") for i in range(20)})
    got = R.without_relatives(spark.createDataFrame(samples, "sample_id string, n_called long"), spark.createDataFrame(pairs, "sample_a string, sample_b string"))
    related = {}
    for a, b in pairs:
        related.setdefault(a, set()).add(b)
        related.setdefault(b, set()).add(a)
    kept, want = [], set()
    for name, n in sorted(samples, key=lambda s: (-s[1], s[0])):
        reason = next((k for k in kept if k in related.get(name, ())), None)
        kept += [] if reason else [name]
        want.add((name, n, reason is None, reason))
    assert {tuple(r) for r in got.collect()} == want
    none = R.without_relatives(spark.createDataFrame(samples[:2], "sample_id string, n_called long"), spark.createDataFrame([], "sample_a string, sample_b string"))
    assert all(r.kept for r in none.collect())


def test_association_from_carriers_equals_regression_on_everybody(spark):
    random = np.random.default_rng(1)
    people = [f"s{i}" for i in range(60)]
    y = random.normal(1000, 3, 60)
    genotype = {"A": random.integers(0, 3, 60), "B": np.zeros(60, int), "C": np.r_[1, np.zeros(59, int)], "D": random.integers(0, 2, 60)}
    unseen = {"D": 57, "B": 60}  # people from the end without any call
    sparse = []
    for gene, x in genotype.items():
        for i, name in enumerate(people):
            if i >= 60 - unseen.get(gene, 0):
                x[i] = 0
                sparse.append(("1", gene, name, 0, 0, 5))
            elif x[i] or i % 7 == 0:
                sparse.append(("1", gene, name, int(x[i] == 2), int(x[i] > 0), 2))
    sparse.append(("1", "A", "without trait", 1, 0, 0))
    got = burden_association(
        spark.createDataFrame(sparse, "chrom string, gene_symbol string, sample_id string, hom long, het long, nocall long"),
        spark.createDataFrame([("1", g, 5) for g in "ABCDE"], "chrom string, gene_symbol string, n_sites long"),
        spark.createDataFrame(list(zip(people, y.tolist())), "sample_id string, y double"),
    )
    rows = {r.gene_symbol: r for r in got.collect()}
    assert set(rows) == set("ABCDE") and rows["E"].n == 60 and rows["E"].beta is None and rows["B"].n == 0 and rows["B"].mean_others is None
    for gene, x in genotype.items():
        n = 60 - unseen.get(gene, 0)
        want = brute.regression(x[:n].tolist(), y[:n].tolist())
        assert [float("nan") if v is None else v for v in tuple(rows[gene])[2:]] == pytest.approx([float("nan") if v is None else v for v in want], rel=1e-7, nan_ok=True), gene
