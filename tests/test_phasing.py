"""Phase-aware pairs of LoF sites."""

from lofspark.operators.lof import materialized_lof_lines
from lofspark.operators.phasing import carrier_pairs, phased_het_calls
from lofspark.sources.catalog import ShardCatalog
from tests.cohort import SAMPLES, SHARD, headers_df, line, records_df, tx


def test_pairs_are_trans_cis_or_unknown(spark):
    first = ["0|1:7", "0|1:7", "0|1:7", "0/1:7", "0|1"]
    second = ["1|0:7", "0|1:7", "1|0:8", "1|0:7", "1|0:."]
    third = ["0|1:7", "0|0", "1|1:7", "./.", "1|2"]
    rows = [
        line(SHARD, 20 + i, "chr1", 100 * (i + 1), "C", "T", "PASS", [tx(100 * (i + 1), "GA", "HGNC", True, "stop_gained", "HC")], calls, fmt="GT:PS")
        for i, calls in enumerate((first, second, third))
    ]
    records, headers = records_df(spark, rows), headers_df(spark, {SHARD: SAMPLES})
    catalog = ShardCatalog.build(records, headers)
    lines = materialized_lof_lines(records, headers, catalog=catalog)
    found = carrier_pairs(phased_het_calls(lines, headers, catalog)).collect()
    assert {r["sample_id"]: (r["trans_pairs"], r["cis_pairs"], r["compound_het"]) for r in found} == {
        "P1": (2, 1, True),
        "P2": (0, 1, False),
        "P5": (3, 0, True),
    }
