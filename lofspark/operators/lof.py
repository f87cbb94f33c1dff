"""Selection of high-confidence loss-of-function (LoF) variant lines.

The LoF table is built in one pass over the raw lines:

1. keep the current file version of each chromosome and batch, and complete
   lines (with FORMAT and calls);
2. in eager mode, keep ``PASS`` lines (a filter pushed into the scan);
3. repair and split the annotation, drop lines with malformed records;
4. pick each gene's worst canonical transcript record and keep the LoF ones,
   all inside the row;
5. keep the used line of each variant id (the smallest shard and line
   number among the variant's complete lines) and one copy of each line.

The table is read once. Only step 5 shuffles: a narrow (variant id,
shard, line) key per line, plus the payload of the few LoF candidate lines;
the wide sample calls of other lines are never shuffled. The result keeps each LoF line's packed calls so
gene counts can be derived later without re-reading the shards.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lofspark.functions.terms import LOF_TERMS, VEP_WIDTH
from lofspark.operators.annotations import FieldIndex, with_annotation
from lofspark.operators.consequences import (
    is_hc_lof,
    select_lof,
    transcript_records,
    worst_canonical_by_gene,
)
from lofspark.session import checkpoint_root
from lofspark.sources.catalog import ShardCatalog, select_current
from lofspark.sources.scan import alleles
from lofspark.sources.shards import complete, strip_chr, variant_id


@dataclass(frozen=True)
class LofOptions:
    """Options that decide what a LoF stage holds; saved with every stage."""

    mode: str = "eager"  # 'eager' or 'deferred'
    allow_all_ids: bool = False
    repair: str = "find_replace"  # or 'delimiters'
    width: int = VEP_WIDTH
    validate: bool = True
    batch_prefix: str = ""

    def as_dict(self) -> dict:
        return asdict(self)


GENE_FIELDS = [
    "gene_symbol",
    "gene_symbol_source",
    "record_idx",
    "transcript_id",
    "most_severe_consequence",
    "hgvsc",
    "lof",
    "lof_flags",
    "polyphen_prediction",
    "variant_site",
]

LOF_VARIANT_COLUMNS = [
    "variant_id",
    "gene_symbol",
    "chrom",
    "pos",
    "alleles",
    "transcript_id",
    "most_severe_consequence",
    "hgvsc",
    "shard_file",
    "line_no",
]


def lof_lines(
    records: DataFrame,
    headers: DataFrame,
    options: LofOptions = LofOptions(),
    chroms: list[str] | None = None,
    field_names: list[str] | None = None,
    catalog: ShardCatalog | None = None,
) -> DataFrame:
    """One row per used LoF line: locus, FILTER text, kept gene records and packed calls.

    One scan: every complete line of a current file contributes its narrow
    key (variant id, shard, line number); only lines that pass the cheap
    prefilter are parsed and carry a payload (their kept gene records and
    calls). A window per variant id then picks the used line, the smallest
    (shard, line number), which also drops repeated copies of a line; the
    line is kept when its payload is set.
    """
    cat = catalog if catalog is not None else ShardCatalog.build(records, headers)
    lines = complete(select_current(records, cat, chroms, options.batch_prefix))
    if field_names is None:
        field_names = cat.field_list(cat.latest(chroms, options.batch_prefix))
    idx = FieldIndex(field_names)
    candidate = lof_prefilter(F.col("info"), options, idx)
    if options.mode == "eager":
        candidate = candidate & (F.col("filter") == "PASS")
    ann = with_annotation(lines, options.repair, options.width)
    worst = worst_canonical_by_gene(transcript_records(F.col("vep_fields"), idx))
    kept = F.transform(
        select_lof(worst, options.mode, options.allow_all_ids),
        lambda r: F.struct(*[r[n].alias(n) for n in GENE_FIELDS]),
    )
    ok = F.col("vep_repaired").isNotNull()
    if options.validate:
        ok = ok & (F.col("n_bad") == 0)
    # The parse runs inside a generator, only for candidate lines, so it is
    # evaluated once per line; later filters cannot be pushed below it.
    parsed = ann.select(
        "shard_file",
        "line_no",
        "chrom",
        "pos",
        "ref",
        "alt",
        "filter",
        "format",
        "calls",
        F.inline(F.array(F.struct(F.when(candidate & ok, kept).alias("genes")))),
    )
    keyed = parsed.select(
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        "shard_file",
        "line_no",
        F.when(
            F.size("genes") > 0,
            F.struct(
                strip_chr(F.col("chrom")).alias("chrom"),
                F.col("pos").alias("pos"),
                alleles(F.col("ref"), F.col("alt")).alias("alleles"),
                F.col("filter").alias("filter"),
                F.col("genes").alias("genes"),
                F.col("format").alias("format"),
                F.col("calls").alias("calls"),
            ),
        ).alias("p"),
    )
    first = Window.partitionBy("variant_id").orderBy("shard_file", "line_no")
    used = keyed.withColumn("_rn", F.row_number().over(first)).where((F.col("_rn") == 1) & F.col("p").isNotNull())
    return used.select(
        "variant_id",
        "shard_file",
        "line_no",
        "p.chrom",
        "p.pos",
        "p.alleles",
        "p.filter",
        "p.genes",
        "p.format",
        "p.calls",
    )


def materialized_lof_lines(
    records: DataFrame,
    headers: DataFrame,
    options: LofOptions = LofOptions(),
    chroms: list[str] | None = None,
    catalog: ShardCatalog | None = None,
) -> DataFrame:
    """LoF lines computed once and checkpointed to the session's checkpoint folder.

    Jobs that use the LoF lines several times (variant rows, sparse calls,
    gene lists, size checks) read the checkpoint instead of re-running the
    scan and the parse; the checkpoint also cuts the lineage, so a lost
    executor does not send later stages back to the raw shards.
    """
    lines = lof_lines(records, headers, options, chroms=chroms, catalog=catalog)
    checkpoint_root(records.sparkSession)
    return lines.checkpoint(eager=True)


def lof_prefilter(info, options: LofOptions, idx: FieldIndex):
    """Cheap text test every line that can yield a kept record passes.

    Eager mode keeps only records whose LoF field is ``HC``; that field is
    never the first, so the raw INFO must contain ``|HC``. Deferred mode
    keeps records whose most severe term is a LoF term, so one of those
    terms must occur. Lines failing the test skip the annotation parse.
    """
    if options.mode == "eager" and idx.pos.get("lof", 0) > 0:
        return info.contains("|HC")
    if options.mode == "deferred":
        test = None
        for term in LOF_TERMS:
            t = info.contains(term)
            test = t if test is None else test | t
        return test
    return F.lit(True)


def apply_deferred_filters(stage: DataFrame) -> DataFrame:
    """Deferred mode, after reading the stage back: PASS lines, unflagged HC records."""
    return (
        stage.where(F.col("filter") == "PASS")
        .withColumn("genes", F.filter("genes", is_hc_lof))
        .where(F.size("genes") > 0)
    )


def lof_variant_rows(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (variant_id, gene_symbol) of LoF lines."""
    g = lines.select(
        "variant_id", "chrom", "pos", "alleles", "shard_file", "line_no", F.explode("genes").alias("g")
    )
    cols = [
        "variant_id",
        F.col("g.gene_symbol").alias("gene_symbol"),
        "chrom",
        "pos",
        "alleles",
        F.col("g.transcript_id").alias("transcript_id"),
        F.col("g.most_severe_consequence").alias("most_severe_consequence"),
        F.col("g.hgvsc").alias("hgvsc"),
        "shard_file",
        "line_no",
    ]
    cols += [F.col("g." + e).alias(e) for e in (extra or [])]
    return g.select(*cols)
