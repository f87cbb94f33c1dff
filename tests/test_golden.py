"""End-to-end LoF counting on the hand-made chromosome 1 cohort."""

import math

import pytest
from pyspark.sql import functions as F

from lofspark.operators import burden as B
from lofspark.operators.lof import LofOptions, lof_lines, lof_variant_rows
from lofspark.plans import runs as R
from lofspark.session import run_dir
from lofspark.sources.headers import sample_roster
from tests.cohort import golden_headers, golden_records

EXPECTED = {
    # gene: (no_lofs, obs_het_lof, obs_hom_lof, defined, p, exp_hom_lof, oe)
    "GA": (1, 2, 1, 4, 0.5, 1.0, 1.0),
    "GB": (3, 1, 0, 4, 0.133975, 0.071797, 0.0),
    "GD": (5, 0, 0, 5, 0.0, 0.0, None),
    "GE": (0, 0, 0, 0, None, None, None),
    "GF": (3, 1, 1, 5, 0.225403, 0.254033, 3.936492),
}

GT_LOF = {"GA": [1, 2, 1, 0, 0], "GB": [1, 0, 0, 0, 0], "GD": [0] * 5, "GE": [0] * 5, "GF": [2, 1, 0, 0, 0]}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-6)


def _summary(spark, options=LofOptions()):
    rec, hd = golden_records(spark), golden_headers(spark)
    lines = lof_lines(rec, hd, options)
    roster = sample_roster(hd)
    sparse = B.sparse_gene_counts(lines, hd, roster)
    sites = B.gene_sites(lines)
    return lines, roster, sparse, sites, B.with_expectation(B.carrier_counts_sparse(sparse, sites, roster))


def _rows(df):
    return {r["gene_symbol"]: r for r in df.collect()}


def test_eager_summary_matches_golden(spark):
    _, _, _, _, summary = _summary(spark)
    got = _rows(summary)
    assert set(got) == set(EXPECTED)
    for gene, exp in EXPECTED.items():
        r = got[gene]
        assert (r["no_lofs"], r["obs_het_lof"], r["obs_hom_lof"], r["defined"]) == exp[:4], gene
        for name, value in zip(("p", "exp_hom_lof", "oe"), exp[4:]):
            assert _close(r[name], value), (gene, name, r[name], value)


def test_dense_counts_and_genotype_matrix(spark):
    _, roster, sparse, sites, summary = _summary(spark)
    dense = B.dense_gene_sample_counts(sparse, sites, roster)
    ga = {r["sample_id"]: (r["num_hom_alt"], r["num_het"], r["defined_sites"]) for r in dense.where("gene_symbol = 'GA'").collect()}
    assert ga == {"P1": (0, 2, 2), "P2": (1, 1, 2), "P3": (0, 1, 2), "P4": (0, 0, 1), "P5": (0, 0, 0)}
    gt = B.gene_lof_genotype(dense)
    order = {f"P{i}": i - 1 for i in range(1, 6)}
    got = {}
    for r in gt.collect():
        got.setdefault(r["gene_symbol"], [0] * 5)[order[r["sample_id"]]] = r["GT_LOF"]
    assert got == GT_LOF
    # The dense path gives the same summary as the sparse one.
    from_dense = _rows(B.with_expectation(B.carrier_counts(dense)))
    for gene, r in _rows(summary).items():
        assert r.asDict() == from_dense[gene].asDict()


def test_deferred_mode_loses_transcript_ablation_gene(spark):
    rec, hd = golden_records(spark), golden_headers(spark)
    root = run_dir(spark, "golden-deferred")
    res = R.chromosome_run(spark, rec, hd, root, options=LofOptions(mode="deferred"))
    got = _rows(res.summary)
    assert set(got) == set(EXPECTED) - {"GF"}
    for gene in got:
        assert got[gene]["defined"] == EXPECTED[gene][3]


def test_all_ids_adds_entrez_gene_and_collapses_shared_site(spark):
    _, _, _, _, summary = _summary(spark, LofOptions(allow_all_ids=True))
    got = _rows(summary)
    assert set(got) == set(EXPECTED) | {"GG"}
    gg, gb = got["GG"].asDict(), got["GB"].asDict()
    for k in ("no_lofs", "obs_het_lof", "obs_hom_lof", "defined", "p", "exp_hom_lof", "oe"):
        assert gg[k] == gb[k]


def test_lof_variant_rows(spark):
    lines, *_ = _summary(spark)
    rows = lof_variant_rows(lines).collect()
    assert sorted((r["variant_id"], r["gene_symbol"]) for r in rows) == [
        ("1:1000:C:T", "GF"),
        ("1:100:C:T", "GA"),
        ("1:200:C:T", "GA"),
        ("1:700:C:T,G", "GB"),
        ("1:800:C:T", "GD"),
        ("1:900:C:T", "GE"),
    ]
    by = {r["variant_id"]: r for r in rows}
    assert by["1:1000:C:T"]["most_severe_consequence"] == "transcript_ablation"
    assert by["1:700:C:T,G"]["alleles"] == ["C", "T", "G"]


@pytest.mark.parametrize("rebuild,expected", [("variants", [True] * 4), ("genes", [False, True, True, True])])
def test_rebuild_forces_downstream(spark, rebuild, expected):
    rec, hd = golden_records(spark), golden_headers(spark)
    root = run_dir(spark, "golden-rebuild")
    R.chromosome_run(spark, rec, hd, root)
    res = R.chromosome_run(spark, rec, hd, root, rebuild=rebuild)
    assert res.built == {"1": expected}


def test_stage_with_other_options_is_refused(spark):
    from lofspark.plans.stages import LOF_LINES_SCHEMA, StageError, read_stage

    rec, hd = golden_records(spark), golden_headers(spark)
    root = run_dir(spark, "golden-options")
    R.chromosome_run(spark, rec, hd, root, exports=False)
    with pytest.raises(StageError):
        read_stage(spark, f"{root}/lof_variants", LOF_LINES_SCHEMA, ["1"], LofOptions(mode="deferred").as_dict())
    ok = read_stage(spark, f"{root}/lof_variants", LOF_LINES_SCHEMA, ["1"], LofOptions().as_dict())
    assert ok.count() == 6
