"""Queries compared with their DuckDB reference SQL over the delivery tables."""

import math
import os

import duckdb
import pytest

from lofspark import jobs
from lofspark.operators.annotations import FIND_REPLACE_REPAIR_SQL
from lofspark.operators.cohort import SHARED_SAMPLES_BY_ID_SQL, SHARED_SAMPLES_SQL
from lofspark.operators.quality import DUPLICATE_VARIANT_LINES_SQL, FILTER_STATUS_COUNTS_SQL, SITE_CALL_RATE_SQL
from lofspark.sources.headers import SAMPLE_ROSTER_SQL
from lofspark.sources.scan import PASSING_LINES_SQL

CASES = {
    "filter_pass": (jobs.filter_pass, PASSING_LINES_SQL),
    "vcf_scan_find_replace": (jobs.vcf_scan_find_replace, FIND_REPLACE_REPAIR_SQL),
    "sample_roster": (jobs.sample_roster, SAMPLE_ROSTER_SQL),
    "shared_samples": (jobs.shared_samples, SHARED_SAMPLES_SQL),
    "shared_samples_by_id": (jobs.shared_samples_by_id, SHARED_SAMPLES_BY_ID_SQL),
    "filter_status_counts": (jobs.filter_status_counts, FILTER_STATUS_COUNTS_SQL),
    "duplicate_variant_lines": (jobs.duplicate_variant_lines, DUPLICATE_VARIANT_LINES_SQL),
    "site_call_rate": (jobs.site_call_rate, SITE_CALL_RATE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("vcf_records", "vcf_headers", "shard_manifest", "output_listing"):
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    fn, sql = CASES[name]
    df = fn(spark, folder)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    names, rows = _duck(folder, sql)
    assert sorted(names) == sorted(cols)
    pos = [names.index(c) for c in cols]
    want = sorted((tuple(_norm(row[i]) for i in pos) for row in rows), key=repr)
    assert got == want
