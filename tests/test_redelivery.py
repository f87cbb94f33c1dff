"""Genome-wide outputs after shards were delivered again, and what a merge's outputs hold."""

import pytest
from pyspark.sql import functions as F
from lofspark.plans.redelivery import  files_only, genome_redelivery_refresh_run
from tests.cohort import SAMPLES, calls, headers_df, line, records_df, tx

ONE, OLD, NEW = "cohortx_c1_b0_v1.vcf.gz", "cohortx_c2_b0_v1.vcf.gz", "cohortx_c2_b0_v3.vcf.gz"


def _line(shard, chrom, gene, line_no, *gts):
    return line(shard, line_no, chrom, 100 + line_no, "C", "T", "PASS", [tx(100, gene, "HGNC", True, "stop_gained", "HC")], calls(*gts))


@pytest.fixture
def delivery(spark, tmp_path):
    rows = [
        _line(ONE, "chr1", "GA", 20, "1/1", "0/1", "0/0", "0/0", "0/0"),
        _line(OLD, "chr2", "GB", 20, "1/1", "0/1", "0/0", "0/0", "0/0"),
        _line(OLD, "chr2", "GONE", 21, "0/1", "0/0", "0/0", "0/0", "0/0"),
        _line(NEW, "chr2", "GB", 20, "0/1", "0/1", "0/0", "0/0", "0/0"),
        _line(NEW, "chr2", "GNEW", 22, "0/1", "0/0", "./.", "0/0", "0/0"),
    ]
    records_df(spark, rows).write.parquet(f"{tmp_path}/vcf_records.parquet")
    headers_df(spark, dict.fromkeys((ONE, OLD, NEW), SAMPLES)).write.parquet(f"{tmp_path}/vcf_headers.parquet")
    return str(tmp_path)


def test_redelivered_chromosome_changes_its_genes_only(spark, delivery):
    rows = {(r.chrom, r.gene_symbol): r for r in genome_redelivery_refresh_run(spark, delivery).collect()}
    assert {k: r.change for k, r in rows.items()} == {("1", "GA"): "same", ("2", "GB"): "changed", ("2", "GONE"): "removed", ("2", "GNEW"): "added"}
    changed = rows["2", "GB"]
    assert (changed.old_obs_het_lof, changed.old_obs_hom_lof, changed.obs_het_lof, changed.obs_hom_lof) == (1, 1, 2, 0)
    assert rows["2", "GONE"].defined is None and rows["2", "GNEW"].old_defined is None and rows["2", "GNEW"].defined == 4


def test_plans_over_headers_do_not_list_the_files(spark, delivery, tmp_path):
    records, headers = (spark.read.parquet(f"{delivery}/{t}.parquet") for t in ("vcf_records", "vcf_headers"))
    lines, kept = files_only(records, headers, [ONE, NEW], f"{tmp_path}/kept")
    assert {r.shard_file for r in lines.select("shard_file").collect()} == {ONE, NEW}
    expected = headers.where(F.col("shard_file") != OLD)
    assert kept.columns == headers.columns and sorted(kept.collect()) == sorted(expected.collect())
    assert NEW not in kept._jdf.queryExecution().toString()
