"""LoF rows and gene-sample counts compared with plain-Python versions on the delivery tables."""

import os

import pytest

from lofspark import jobs
from tests import brute


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lof_variants_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = sorted(
        (r.variant_id, r.gene_symbol, r.chrom, r.pos, r.transcript_id, r.most_severe_consequence, r.hgvsc, r.shard_file, r.line_no)
        for r in jobs.lof_variants(spark, folder).collect()
    )
    want = sorted(
        (d["variant_id"], d["gene_symbol"], d["chrom"], d["pos"], d["transcript_id"], d["most_severe_consequence"],
         d["hgvsc"], d["shard_file"], d["line_no"])
        for d in brute.lof_rows(folder)
    )
    assert got == want and len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gene_sample_counts_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {
        (r.chrom, r.gene_symbol, r.sample_id): (r.num_hom_alt, r.num_het, r.defined_sites)
        for r in jobs.gene_sample_counts(spark, folder).collect()
    }
    want = brute.gene_sample_counts(folder)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_redelivery_diff_matches_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {
        (r.chrom, r.batch, r.variant_id, r.occurrence, r.change, r.old_filter, r.new_filter)
        for r in jobs.redelivery_diff(spark, folder).collect()
    }
    assert got == brute.redelivery_diff(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_call_rate_matches_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {(r.chrom, r.sample_id): (r.n_sites, r.n_called, r.call_rate) for r in jobs.sample_call_rate(spark, folder).collect()}
    want = brute.sample_call_rate(folder)
    assert set(got) == set(want)
    for k, (n, c, rate) in want.items():
        g = got[k]
        assert g[:2] == (n, c), k
        assert (rate is None and g[2] is None) or abs(g[2] - rate) < 1e-12


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sparse_nonref_genotypes_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {(r.variant_id, r.sample_id, r.cls, r.raw_gt) for r in jobs.sparse_nonref_genotypes(spark, folder).collect()}
    assert got == brute.sparse_nonref(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_sex_check_matches_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {
        r.sample_id: (r.x_sites, r.x_called, r.x_het, r.y_sites, r.y_called, r.inferred_sex)
        for r in jobs.sample_sex_check(spark, folder).collect()
    }
    assert got == brute.sample_sex_check(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_carrier_reports_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    knockouts, multi, carriers = brute.carrier_reports(folder)
    got_ko = {
        (r.chrom, r.gene_symbol, r.sample_id): (r.num_hom_alt, list(r.hom_variants))
        for r in jobs.homozygous_lof_knockouts(spark, folder).collect()
    }
    assert got_ko == knockouts
    got_multi = {
        (r.chrom, r.gene_symbol, r.sample_id): (r.num_het, list(r.het_variants))
        for r in jobs.multi_het_lof_carriers(spark, folder).collect()
    }
    assert got_multi == multi
    got_carriers = {
        (r.variant_id, r.gene_symbol): (list(r.het_samples), list(r.hom_samples), r.n_called)
        for r in jobs.lof_variant_carriers(spark, folder).collect()
    }
    assert got_carriers == carriers


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_genome_outputs_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    burden, summary = brute.genome_outputs(folder)
    got_b = {
        r.sample_id: (r.het_genes, r.hom_genes, r.carrier_sites, r.called_sites)
        for r in jobs.per_sample_lof_burden(spark, folder).collect()
    }
    assert got_b == burden
    got_s = {(r.chrom, r.gene_symbol): r for r in jobs.genome_gene_summary(spark, folder).collect()}
    assert set(got_s) == set(summary)
    for k, (no, het, hom, defined, p, exp, oe) in summary.items():
        r = got_s[k]
        assert (r.no_lofs, r.obs_het_lof, r.obs_hom_lof, r.defined) == (no, het, hom, defined), k
        assert _close(r.p, p) and _close(r.exp_hom_lof, exp) and _close(r.oe, oe), k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lof_allele_counts_match_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {
        r.variant_id: (r.ac, r.an, r.af, r.n_het, r.n_hom_alt, r.n_no_call)
        for r in jobs.lof_variant_allele_counts(spark, folder).collect()
    }
    want = brute.allele_counts(folder)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[:2] == w[:2] and g[3:] == w[3:], k
        assert _close(g[2], w[2]), k


def test_scan_genotypes_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {
        (r.shard_file, r.line_no, r.sample_idx, r.sample_id, r.raw_gt, tuple(r.gt) if r.gt is not None else None,
         r.phased, r.dp, r.gq)
        for r in jobs.vcf_scan_genotypes(spark, folder).collect()
    }
    assert got == brute.scan_genotypes(folder)


def test_scan_variants_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {
        (r.shard_file, r.line_no): (r.chrom, r.pos, r.variant_id, list(r.alleles), r.rsid, r.qual,
                                    list(r.filters) if r.filters is not None else None, dict(r.info))
        for r in jobs.vcf_scan_variants(spark, folder).collect()
    }
    assert got == brute.scan_variants(folder)
