"""Staged runs over two chromosomes: what rebuilds, exports and upserts leave behind."""

import glob
import gzip
import os

import pytest

from lofspark.operators.annotations import StrictAnnotationError
from lofspark.plans import runs as R
from lofspark.session import run_dir
from tests.cohort import SAMPLES, calls, headers_df, line, records_df, tx

ONE, TWO, TEN = (f"cohortx_c{c}_b0_v1.vcf.gz" for c in (1, 2, 10))


def _line(shard, chrom, gene, lof="HC", gts=("1/1", "0/1", "0/0", "0/0", "0/0"), line_no=20, records=None):
    return line(shard, line_no, chrom, 100 + line_no, "C", "T", "PASS", records or [tx(100, gene, "HGNC", True, "stop_gained", lof)], calls(*gts))


def _tables(spark, second="HC", extra=()):
    rows = [_line(ONE, "chr1", "GA"), _line(TWO, "chr2", "GB", second), _line(TEN, "chr10", "GC"), *extra]
    return records_df(spark, rows), headers_df(spark, dict.fromkeys((ONE, TWO, TEN), SAMPLES))


def _paths(root):
    root = root.removeprefix("file:")
    return sorted(os.path.join(d, f) for d, _, files in os.walk(root) for f in files)


def _text(folder):
    """All parts of an export in name order."""
    parts = sorted(glob.glob(folder.removeprefix("file:") + "/part-*.gz"))
    return [text for part in parts for text in gzip.open(part, "rt").read().splitlines()], len(parts)


def test_malformed_annotations_are_set_aside_or_stop_the_run(spark):
    bad = _line(TWO, "chr2", "GB", line_no=21, records=[tx(100, "GB", "HGNC", True, "stop_gained", "HC") + "|one|field|more"])
    records, headers = _tables(spark, extra=[bad])
    root = run_dir(spark, "rejected")
    R.chromosome_run(spark, records, headers, root, exports=False)
    rejected = spark.read.parquet(f"{root}/rejected_lines").select("shard_file", "line_no").collect()
    assert [tuple(r) for r in rejected] == [(TWO, 21)]
    with pytest.raises(StrictAnnotationError):
        R.chromosome_run(spark, records, headers, run_dir(spark, "strict"), strict=True)


def test_exports_stay_in_order_when_sorting_spills(spark):
    root = run_dir(spark, "spilled")
    genes = [f"G{i:03}" for i in range(300)]
    rows = [_line(s, c, g, line_no=20 + i) for i, g in enumerate(reversed(genes)) for s, c in ((ONE, "chr1"), (TWO, "chr2"))]
    headers = headers_df(spark, dict.fromkeys((ONE, TWO), SAMPLES))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    # A local session's tasks read this setting from the driver's own environment.
    conf, spill = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().conf(), "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(spill, "20")
    try:
        R.chromosome_run(spark, records_df(spark, rows), headers, root)
    finally:
        conf.remove(spill)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for export in ("summary_tsv", "genotypes_tsv"):
        for chrom in "12":
            lines, _ = _text(f"{root}/{export}/chrom={chrom}")
            assert [text.split("\t")[1] for text in lines] == ["gene_symbol", *genes]


def test_stopped_merge_completes_on_the_second_attempt(spark, monkeypatch):
    root = run_dir(spark, "stopped")
    records, headers = _tables(spark)
    run = R.chromosome_run(spark, records, headers, root, exports=False)
    with monkeypatch.context() as m:
        m.setattr(R, "export_matrix_tsv", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            R.genome_merge(spark, headers, root, run.chroms)
    done = {p: os.stat(p).st_mtime_ns for p in _paths(f"{root}/allchr")}
    for _ in range(2):
        R.genome_merge(spark, headers, root, run.chroms)
        assert {p: os.stat(p).st_mtime_ns for p in done} == done
        assert len(_text(f"{root}/allchr/genotypes_tsv")[0]) == 4
        assert spark.read.parquet(f"{root}/allchr/gene_sample_counts").count() == 15
