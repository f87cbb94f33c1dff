"""Physical-plan properties of the main jobs."""

import os

from lofspark import jobs
from lofspark.operators import burden as B
from lofspark.operators.lof import lof_lines
from lofspark.operators.quality import used_calls
from lofspark.sources import tables as T
from lofspark.sources.catalog import ShardCatalog
from lofspark.sources.headers import sample_roster
from lofspark.sources.scan import scan_genotypes


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lof_selection_is_pushed_down_and_python_free(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rec, hd = T.vcf_records(spark, folder), T.vcf_headers(spark, folder)
    cat = ShardCatalog.build(rec, hd)
    plan = _plan(lof_lines(rec, hd, catalog=cat))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    # One read of the line table, with the current-file list applied inside the scan.
    assert len(scans) == 1, scans
    assert "PushedFilters: [" in scans[0] and "In(shard_file" in scans[0], scans


def test_sparse_counting_is_python_free(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rec, hd = T.vcf_records(spark, folder), T.vcf_headers(spark, folder)
    cat = ShardCatalog.build(rec, hd)
    lines = lof_lines(rec, hd, catalog=cat)
    roster = sample_roster(hd)
    sparse = B.sparse_gene_counts(lines, hd, roster, cat)
    dense = B.dense_gene_sample_counts(sparse, B.gene_sites(lines), roster)
    plan = _plan(dense)
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_annotation_is_read_and_repaired_once(spark, data_root):
    plan = _plan(jobs.vep_by_feature_type(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("FileScan parquet") == 1 and plan.count("regexp_replace") == 1


def _after_explode(df):
    """The part of the plan that handles a row per call."""
    return _plan(df).split("Generate posexplode", 1)[0]


def test_used_calls_are_never_moved(spark, data_root):
    calls = _after_explode(used_calls(T.vcf_records(spark, os.path.join(data_root, "sf0.01"))))
    assert not any(step in calls for step in ("Exchange", "Sort", "Window", "Join"))


def test_calls_are_named_without_a_join_per_call(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    calls = _after_explode(scan_genotypes(T.vcf_records(spark, folder), T.vcf_headers(spark, folder)))
    assert not any(step in calls for step in ("Exchange", "Sort", "Join"))
