"""Builders for small hand-made shard tables used by the tests.

All sample names, genes, transcripts and calls here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lofspark.sources.tables import VCF_HEADERS_SCHEMA, VCF_RECORDS_SCHEMA

FIELDS = (
    "Allele|Consequence|IMPACT|SYMBOL|Gene|Feature_type|Feature|BIOTYPE|EXON|INTRON|HGVSc|HGVSp|"
    "cDNA_position|CDS_position|Protein_position|Amino_acids|Codons|Existing_variation|ALLELE_NUM|"
    "DISTANCE|STRAND|FLAGS|VARIANT_CLASS|MINIMISED|SYMBOL_SOURCE|HGNC_ID|CANONICAL|TSL|APPRIS|CCDS|"
    "ENSP|SWISSPROT|GENE_PHENO|SIFT|PolyPhen|DOMAINS|HGVS_OFFSET|MOTIF_NAME|MOTIF_POS|HIGH_INF_POS|"
    "MOTIF_SCORE_CHANGE|LoF|LoF_filter|LoF_flags|LoF_info"
).split("|")


def record(**values: str) -> str:
    """One annotation record; keys are field names (case as in FIELDS), others blank."""
    out = []
    for name in FIELDS:
        out.append(values.get(name, ""))
    return "|".join(out)


def header_lines(samples: list[str], fields: list[str] | None = None) -> list[str]:
    fmt = "|".join(fields or FIELDS)
    return [
        "##fileformat=VCFv4.2",
        '##FILTER=<ID=PASS,Description="All filters passed">',
        '##FILTER=<ID=RF,Description="Failed the site quality classifier">',
        '##INFO=<ID=AC,Number=A,Type=Integer,Description="Alternate allele count">',
        '##INFO=<ID=AN,Number=1,Type=Integer,Description="Number of called alleles">',
        f'##INFO=<ID=vep,Number=.,Type=String,Description="Consequence annotations, made up. Format: {fmt}">',
        '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">',
        '##FORMAT=<ID=DP,Number=1,Type=Integer,Description="Read depth">',
        "##contig=<ID=chr1,length=1000000>",
        "\t".join(["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", *samples]),
    ]


def headers_df(spark: SparkSession, shards: dict[str, list[str]], fields: list[str] | None = None) -> DataFrame:
    rows = []
    for shard, samples in shards.items():
        for i, line in enumerate(header_lines(samples, fields), start=1):
            rows.append((shard, i, line))
    return spark.createDataFrame(rows, VCF_HEADERS_SCHEMA)


def line(shard, line_no, chrom, pos, ref, alt, flt, records, calls, info_extra="AC=1;AN=10", fmt="GT:DP"):
    info = f"{info_extra};vep={','.join(records)}" if records is not None else info_extra
    call_text = None if calls is None else "\t".join(calls)
    return (shard, line_no, chrom, pos, ".", ref, alt, "100.0", flt, info, fmt, call_text)


def records_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, VCF_RECORDS_SCHEMA)


SAMPLES = ["P1", "P2", "P3", "P4", "P5"]
SHARD = "cohortx_c1_b0_v1.vcf.gz"


def tx(pos, symbol, source, canonical, consequence, lof, flags="", feature=None, allele="T", ftype="Transcript"):
    feat = feature or f"TR{symbol}{pos}"
    return record(
        Allele=allele,
        Consequence=consequence,
        SYMBOL=symbol,
        Gene=f"G{symbol}",
        Feature_type=ftype,
        Feature=feat,
        HGVSc=f"{feat}:c.{pos}C>T" if ftype == "Transcript" else "",
        CANONICAL="YES" if canonical else "",
        SYMBOL_SOURCE=source,
        LoF=lof,
        LoF_flags=flags,
    )


def calls(*gts):
    return [f"{g}:30" for g in gts]


def golden_records(spark: SparkSession) -> DataFrame:
    """The golden chromosome 1 cohort: one VCF line per position."""
    rows = [
        line(SHARD, 20, "chr1", 100, "C", "T", "PASS", [tx(100, "GA", "HGNC", True, "stop_gained", "HC")],
             calls("0/1", "1/1", "0/0", "0/0", "./.")),
        line(SHARD, 21, "chr1", 200, "C", "T", "PASS",
             [tx(200, "GA", "HGNC", True, "splice_region_variant&frameshift_variant", "HC")],
             calls("0/1", "0/1", "0/1", "./.", "./.")),
        line(SHARD, 22, "chr1", 300, "C", "T", "RF", [tx(300, "GA", "HGNC", True, "stop_gained", "HC")],
             calls("1/1", "1/1", "1/1", "1/1", "1/1")),
        line(SHARD, 23, "chr1", 400, "C", "T", "PASS",
             [tx(400, "GA", "HGNC", True, "stop_gained", "HC", flags="SINGLE_EXON")],
             calls("1/1", "1/1", "1/1", "1/1", "1/1")),
        line(SHARD, 24, "chr1", 500, "C", "T", "PASS", [tx(500, "GA", "HGNC", True, "stop_gained", "LC")],
             calls("1/1", "1/1", "1/1", "1/1", "1/1")),
        line(SHARD, 25, "chr1", 600, "C", "T", "PASS",
             [tx(600, "GA", "HGNC", False, "stop_gained", "HC", feature="TRGA600a"),
              tx(600, "GA", "HGNC", True, "missense_variant", "", feature="TRGA600b")],
             calls("1/1", "1/1", "1/1", "1/1", "1/1")),
        line(SHARD, 26, "chr1", 700, "C", "T,G", "PASS",
             [tx(700, "GB", "HGNC", True, "splice_donor_variant", "HC"),
              tx(700, "GC", "EntrezGene", True, "splice_donor_variant", "HC")],
             calls("1/2", "0/0", "0/0", "0/0", "./.")),
        line(SHARD, 27, "chr1", 800, "C", "T", "PASS", [tx(800, "GD", "HGNC", True, "stop_gained", "HC")],
             calls("0/0", "0/0", "0/0", "0/0", "0/0")),
        line(SHARD, 28, "chr1", 900, "C", "T", "PASS", [tx(900, "GE", "HGNC", True, "stop_gained", "HC")],
             calls("./.", "./.", "./.", "./.", "./.")),
        line(SHARD, 29, "chr1", 1000, "C", "T", "PASS",
             [tx(1000, "GF", "HGNC", True, "transcript_ablation&stop_gained", "HC")],
             calls("1/1", "0/1", "0/0", "0/0", "0/0")),
        line(SHARD, 30, "chr1", 1100, "C", "T", "PASS",
             [tx(1100, "", "", False, "regulatory_region_variant", "", feature="REG1", ftype="RegulatoryFeature")],
             calls("1/1", "1/1", "1/1", "1/1", "1/1")),
        line(SHARD, 31, "chr1", 1200, "C", "T", "PASS", [tx(1200, "GG", "EntrezGene", True, "stop_gained", "HC")],
             calls("0/1", "0/0", "0/0", "0/0", "./.")),
    ]
    return records_df(spark, rows)


def golden_headers(spark: SparkSession) -> DataFrame:
    return headers_df(spark, {SHARD: SAMPLES})
