"""Edge cases of the column functions and small operators."""

import pytest
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.functions import vep as V
from lofspark.operators import cohort as C
from lofspark.operators.annotations import arity_rejects, repaired_values
from lofspark.sources.scan import filters_array, info_map
from lofspark.sources.shards import select_shards, shard_files
from tests.cohort import SAMPLES, SHARD, headers_df, line, record, records_df


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first()["out"]


def test_find_replace_repairs_comma_before_any_token(spark):
    v = "a|PERCENTILE:0.5,GERP_DIST:1|x,b|c"
    assert one(spark, v, V.repair_find_replace) == "a|PERCENTILE:0.5;GERP_DIST:1|x,b|c"
    assert one(spark, "END_TRUNC,SMALL_INTRON,ANC_ALLELE", V.repair_find_replace) == "END_TRUNC;SMALL_INTRON;ANC_ALLELE"
    assert one(spark, "OTHER,END_TRUNC", V.repair_find_replace) == "OTHER;END_TRUNC"
    # Matching is case-sensitive and only needs the token at the start of the next text.
    assert one(spark, "x,end_trunc", V.repair_find_replace) == "x,end_trunc"
    assert one(spark, "x,SINGLE_EXONX", V.repair_find_replace) == "x;SINGLE_EXONX"


def test_delimiter_repair_needs_filter_names_on_both_sides(spark):
    assert one(spark, "END_TRUNC,SMALL_INTRON,ANC_ALLELE", V.repair_delimiters) == "END_TRUNC;SMALL_INTRON;ANC_ALLELE"
    assert one(spark, "OTHER,END_TRUNC", V.repair_delimiters) == "OTHER,END_TRUNC"
    assert one(spark, "a,PERCENTILE:0.5", V.repair_delimiters) == "a;PERCENTILE:0.5"


def test_arity_check_counts_bad_records_of_a_line(spark):
    ok = record(Allele="T")
    short = "|".join(ok.split("|")[:44])
    long = ok + "|extra"
    rows = [
        line("s_c1_b0_v1.vcf.gz", 10, "chr1", 5, "C", "T", "PASS", [short, long], ["0/0"] * 5),
        line("s_c1_b0_v1.vcf.gz", 11, "chr1", 6, "C", "T", "PASS", [ok, ok], ["0/0"] * 5),
        line("s_c1_b0_v1.vcf.gz", 12, "chr1", 7, "C", "T", "PASS", None, ["0/0"] * 5),
    ]
    rej = arity_rejects(records_df(spark, rows)).collect()
    assert len(rej) == 1
    r = rej[0]
    assert (r["line_no"], r["n_records"], r["n_bad"], r["widths"]) == (10, 2, 2, [44, 46])
    assert r["variant_id"] == "1:5:C:T"


def test_repaired_values_skip_lines_without_vep(spark):
    rows = [
        line("s_c1_b0_v1.vcf.gz", 10, "chr1", 5, "C", "T", "PASS", [record(Allele="T", LoF_info="PERCENTILE:1,GERP_DIST:2")], None),
        line("s_c1_b0_v1.vcf.gz", 11, "chr1", 6, "C", "T", "PASS", None, None),
    ]
    out = repaired_values(records_df(spark, rows)).collect()
    assert [(r["line_no"], r["n_records"]) for r in out] == [(10, 1)]
    assert "PERCENTILE:1;GERP_DIST:2" in out[0]["vep_repaired"]


def test_vep_value_is_the_first_vep_entry_not_only_the_last_key(spark):
    assert one(spark, "AC=1;vep=a|b;AN=2", V.vep_value) == "a|b"
    assert one(spark, "AC=1;AN=2", V.vep_value) is None
    assert one(spark, "AC=1;xvep=zz", V.vep_value) is None


def test_blank_int(spark):
    assert one(spark, "", V.blank_int) is None
    assert one(spark, "-1", V.blank_int) == -1
    with pytest.raises(Exception):
        one(spark, "x", V.blank_int)


@pytest.mark.parametrize(
    "text,label,score",
    [("deleterious(0.01)", "deleterious", 0.01), ("unknown(0)", "unknown", 0.0), ("benign", None, None), ("", None, None)],
)
def test_prediction_parts(spark, text, label, score):
    row = spark.createDataFrame([(text,)], "v string").select(
        V.prediction_parts(F.col("v"))[0].alias("l"), V.prediction_parts(F.col("v"))[1].alias("s")
    ).first()
    assert (row["l"], row["s"]) == (label, score)


@pytest.mark.parametrize("hgvsc,site", [("T:c.1:x", "c.1:x"), ("", None), ("abc", None)])
def test_variant_site(spark, hgvsc, site):
    assert one(spark, hgvsc, V.variant_site) == site


def test_term_rank_ignores_unknown_terms(spark):
    terms = [["splice_region_variant", "frameshift_variant"], ["made_up_term"], ["made_up_term", "intron_variant"]]
    df = spark.createDataFrame([(t,) for t in terms], "v array<string>")
    got = [(r["t"], r["r"]) for r in df.select(V.term_at(V.term_rank(F.col("v"))).alias("t"), V.term_rank(F.col("v")).alias("r")).collect()]
    assert got == [("frameshift_variant", 4), (None, None), ("intron_variant", 22)]


def test_filters_array(spark):
    df = spark.createDataFrame([("PASS",), (".",), ("RF;AC0",)], "v string")
    assert [r["f"] for r in df.select(filters_array(F.col("v")).alias("f")).collect()] == [[], None, ["RF", "AC0"]]


def test_info_map_keeps_first_value_and_bare_flags(spark):
    m = one(spark, "AC=1;lcr;AC=2;vep=a=b|c", info_map)
    assert m == {"AC": "1", "lcr": None, "vep": "a=b|c"}


@pytest.mark.parametrize(
    "gt,cls",
    [
        ("0|1", "het"), ("1/2", "het"), ("0/2", "het"), ("2/2", "hom_alt"), ("1", "hom_alt"), ("0", "ref"),
        ("0/0", "ref"), ("./1", "no_call"), ("./.", "no_call"), (".", "no_call"),
    ],
)
def test_call_classes(spark, gt, cls):
    assert one(spark, gt, G.class_of_text) == cls


def test_shard_select_uses_batch_prefix(spark):
    names = ["x_c1_b1_v1.vcf.gz", "x_c1_b10_v1.vcf.gz", "x_c1_b2_v1.vcf.gz", "x_c10_b1_v1.vcf.gz"]
    files = shard_files(spark.createDataFrame([(n,) for n in names], "shard_file string"))
    got = sorted(r["shard_file"] for r in select_shards(files, "1", "1").collect())
    assert got == ["x_c1_b10_v1.vcf.gz", "x_c1_b1_v1.vcf.gz"]
    full = {r["shard_file"]: (r["batch"], r["version"]) for r in select_shards(files, "1").collect()}
    assert full["x_c1_b10_v1.vcf.gz"] == (10, 1)


def _rosters(spark, rosters):
    return headers_df(spark, {f"x_c{c}_b0_v1.vcf.gz": names for c, names in rosters.items()})


def test_positional_and_by_id_reconciliation(spark):
    hd = _rosters(spark, {"1": ["P1", "P2", "P3", "P4", "P5"], "2": ["P1", "P3", "P2", "P4", "P5"]})
    pos = sorted(r["sample_id"] for r in C.shared_samples(hd).collect())
    by_id = sorted(r["sample_id"] for r in C.shared_samples_by_id(hd).collect())
    assert pos == ["P1", "P4", "P5"]
    assert by_id == SAMPLES
    mism = sorted((r["chrom"], r["sample_idx"], r["expected_id"], r["found_id"]) for r in C.roster_mismatches(hd).collect())
    assert mism == [("2", 1, "P2", "P3"), ("2", 2, "P3", "P2")]


def test_short_roster_drops_the_tail_without_failing(spark):
    hd = _rosters(spark, {"1": ["P1", "P2", "P3"], "X": ["P1", "P2"]})
    assert sorted(r["sample_id"] for r in C.shared_samples(hd).collect()) == ["P1", "P2"]
    rep = {r["chrom"]: (r["n_samples"], r["n_before"], r["n_after"]) for r in C.sample_size_report(hd).collect()}
    assert rep == {"1": (3, 3, 2), "X": (2, 3, 2)}
    mism = [(r["chrom"], r["sample_idx"], r["expected_id"], r["found_id"]) for r in C.roster_mismatches(hd).collect()]
    assert mism == [("X", 2, "P3", None)]


def test_header_metadata_keeps_description_text(spark):
    from lofspark.sources.headers import header_metadata, vep_format_fields

    hd = headers_df(spark, {"x_c1_b0_v1.vcf.gz": SAMPLES})
    meta = {(r["section"], r["id"]): r for r in header_metadata(hd).collect()}
    assert meta[("FILTER", "PASS")]["number"] is None
    assert meta[("INFO", "AC")]["number"] == "A" and meta[("INFO", "AC")]["type"] == "Integer"
    assert meta[("INFO", "vep")]["description"].startswith("Consequence annotations, made up. Format: Allele|")
    names = [r["name"] for r in vep_format_fields(hd).orderBy("idx").collect()]
    assert names[:3] == ["allele", "consequence", "impact"] and len(names) == 45


def test_distinct_lines_keeps_one_copy_of_repeated_rows(spark, tmp_path):
    from lofspark.sources import shards

    base = [line("s_c1_b0_v1.vcf.gz", i, "chr1", 10 + i, "C", "T", "PASS", None, ["0/0"] * 5) for i in range(6)]
    repeated = records_df(spark, base + [base[1], base[4], base[4]])
    repeated.repartition(3).write.parquet(str(tmp_path / "lines"))
    for table in (repeated, spark.read.parquet(str(tmp_path / "lines"))):
        assert sorted(map(tuple, shards.distinct_lines(table).collect())) == sorted(map(tuple, records_df(spark, base).collect()))
        narrow = shards.distinct_lines(table, ["shard_file", "line_no", "pos"]).collect()
        assert sorted(map(tuple, narrow)) == sorted((r[0], r[1], r[3]) for r in base)


def test_allele_counts_without_format_are_zero(spark):
    from lofspark.operators.quality import info_allele_count_check

    rows = [
        line(SHARD, 20, "chr1", 100, "C", "T", "PASS", None, ["0/1"] * 5, info_extra="AC=5;AN=10"),
        line(SHARD, 21, "chr1", 200, "C", "T", "PASS", None, ["0/1"] * 5, info_extra="AC=5;AN=10", fmt=None),
    ]
    found = info_allele_count_check(records_df(spark, rows), headers_df(spark, {SHARD: SAMPLES})).collect()
    assert [(r["line_no"], r["calc_ac"], r["calc_an"]) for r in found] == [(21, "0", 0)]
