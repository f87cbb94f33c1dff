"""Staged runs: per-chromosome LoF counting and the genome-wide merge.

All wanted chromosomes are processed together in one Spark job per stage
(``chrom`` is a column and the partition key of every stage), not one job
per chromosome. Each stage is saved with its options and per-chromosome
success markers, so a stopped run resumes by rebuilding only the
chromosomes, and the stages after them, that are missing.

Layout under a run folder::

    lof_variants/chrom=<c>/           LoF lines with kept gene records and packed calls
    gene_carriers/chrom=<c>/          sparse counts that all further outputs are made from
    gene_sample_counts/chrom=<c>/     dense gene x sample counts (output 2)
    rejected_lines/chrom=<c>/         lines whose annotation records have a wrong width
    summary_tsv/chrom=<c>/            per-gene summary export (output 3)
    genotypes_tsv/chrom=<c>/          wide 0/1/2 matrix export (output 4)
    allchr/...                        genome-wide outputs on shared samples
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.functions.arrays import filled
from lofspark.operators import burden as B
from lofspark.operators.annotations import arity_rejects, check_arity_strict
from lofspark.operators.cohort import restrict_to, sample_size_report, shared_samples, shared_samples_by_id
from lofspark.operators.ordering import with_positions
from lofspark.operators.lof import LofOptions, apply_deferred_filters, lof_lines, lof_variant_rows
from lofspark.plans.exports import export_matrix_tsv, export_summary_tsv
from lofspark.plans.refresh import decide
from lofspark.plans.stages import (
    GENE_CARRIERS_SCHEMA,
    GENE_SAMPLE_COUNTS_SCHEMA,
    LOF_LINES_SCHEMA,
    mark_complete,
    read_stage,
    stage_build,
    stage_complete,
    write_stage,
)
from lofspark.session import read_text_file, write_text_file
from lofspark.sources.catalog import ShardCatalog, select_current
from lofspark.sources.headers import ordered_chroms, sample_roster
from lofspark.sources.shards import shard_chrom

MADE_FROM = "_MADE_FROM"


@dataclass
class RunResult:
    """What a run produced: the returned summary plus the paths it wrote."""

    summary: DataFrame
    root: str
    chroms: list[str]
    built: dict[str, list[bool]] = field(default_factory=dict)


def run_paths(root: str) -> dict[str, str]:
    r = root.rstrip("/")
    return {
        "lof_variants": f"{r}/lof_variants",
        "gene_carriers": f"{r}/gene_carriers",
        "gene_sample_counts": f"{r}/gene_sample_counts",
        "rejected_lines": f"{r}/rejected_lines",
        "summary_tsv": f"{r}/summary_tsv",
        "genotypes_tsv": f"{r}/genotypes_tsv",
        "allchr": f"{r}/allchr",
    }


def chromosomes_with_files(headers: DataFrame, wanted: list[str] | None = None) -> list[str]:
    """Chromosomes that have shards, in the order 1..22, X, Y (a list of at most a few dozen names)."""
    rows = ordered_chroms(headers).orderBy("chrom_rank", "chrom").collect()
    chroms = [r["chrom"] for r in rows]
    if wanted is not None:
        chroms = [c for c in chroms if c in set(wanted)]
    return chroms


def _export_options(spark: SparkSession, root: str, chrom: str, options: dict) -> dict:
    """What an export records: the run's options and the build of the counts it shows."""
    return {**options, "counts_build": stage_build(spark, run_paths(root)["gene_sample_counts"], chrom)}


def reject_stage(
    spark: SparkSession, records: DataFrame, root: str, chroms: list[str], options: LofOptions, catalog: ShardCatalog, strict: bool
) -> None:
    """Set aside the lines of ``chroms`` with malformed annotation records; with ``strict``, any such line stops the run."""
    selected = select_current(records, catalog, chroms, options.batch_prefix)
    rejects = arity_rejects(selected, options.repair, options.width).withColumn("chrom", shard_chrom(F.col("shard_file")))
    path = run_paths(root)["rejected_lines"]
    write_stage(spark, rejects, path, chroms, options.as_dict())
    if strict:
        check_arity_strict(spark.read.schema(rejects.schema).parquet(path).where(F.col("chrom").isin(chroms)))


def lof_stage(spark: SparkSession, root: str, chroms: list[str], options: LofOptions) -> DataFrame:
    """The LoF lines of ``chroms`` read back, with deferred filters applied when deferred."""
    lines = read_stage(spark, run_paths(root)["lof_variants"], LOF_LINES_SCHEMA, chroms, options.as_dict())
    return apply_deferred_filters(lines) if options.mode == "deferred" else lines


def chromosome_run(
    spark: SparkSession,
    records: DataFrame,
    headers: DataFrame,
    root: str,
    chroms: list[str] | None = None,
    options: LofOptions = LofOptions(),
    rebuild: str = "none",
    exports: bool = True,
    strict: bool = False,
    quarantine: bool = True,
) -> RunResult:
    """Per-chromosome outputs for every wanted chromosome with shards.

    Builds (or reuses) the LoF stage, the gene-sample count stage and the
    two exports; returns the per-gene summaries of the run's chromosomes.
    Lines with malformed annotation records are set aside beside the LoF stage (with ``quarantine``),
    or stop the run if it is ``strict``. An export records which build of the
    counts it shows, so it is written again once they have changed, also if the
    run that changed them skipped exports.
    """
    paths = run_paths(root)
    catalog = ShardCatalog.build(records, headers)
    todo = [c for c in catalog.chroms() if chroms is None or c in set(chroms)]
    opts = options.as_dict()
    flags = {}
    for c in todo:
        flags[c] = [
            stage_complete(spark, paths["lof_variants"], c, opts),
            all(stage_complete(spark, paths[s], c, opts) for s in ("gene_carriers", "gene_sample_counts")),
            *(stage_complete(spark, paths[e], c, _export_options(spark, root, c, opts)) for e in ("summary_tsv", "genotypes_tsv")),
        ]
    built = decide(flags, rebuild)
    if not exports:
        built = {c: [*stages[:2], False, False] for c, stages in built.items()}

    lof_build = [c for c in todo if built[c][0]]
    if lof_build:
        if options.validate and (quarantine or strict):
            reject_stage(spark, records, root, lof_build, options, catalog, strict)
        stage = lof_lines(records, headers, options, chroms=lof_build, catalog=catalog)
        write_stage(spark, stage, paths["lof_variants"], lof_build, opts)

    roster = sample_roster(headers)
    counts_build = [c for c in todo if built[c][1]]
    if counts_build:
        lines = lof_stage(spark, root, counts_build, options)
        r = roster.where(F.col("chrom").isin(counts_build))
        write_stage(spark, B.sparse_gene_counts(lines, headers, r, catalog), paths["gene_carriers"], counts_build, opts)
        write_stage(spark, B.dense_gene_sample_counts(*sparse_stage(spark, root, counts_build, options), r), paths["gene_sample_counts"], counts_build, opts)

    sparse, sites = sparse_stage(spark, root, todo, options)
    summary = B.with_expectation(B.carrier_counts_sparse(sparse, sites, roster))

    if exports:
        summary_chroms = [c for c in todo if built[c][2]]
        matrix_chroms = [c for c in todo if built[c][3]]
        made_with = {c: _export_options(spark, root, c, opts) for c in todo}
        jobs = []
        if summary_chroms:
            part = summary.where(F.col("chrom").isin(summary_chroms))
            recorded = {c: made_with[c] for c in summary_chroms}
            jobs.append(lambda: export_summary_tsv(spark, part, paths["summary_tsv"], per_chrom=True, options=recorded))
        if matrix_chroms:
            wide = {c: made_with[c] for c in matrix_chroms}
            jobs.append(lambda: _export_matrix(spark, sparse, sites, roster, paths["genotypes_tsv"], wide))
        _run_all(jobs)
    return RunResult(summary=summary, root=root, chroms=todo, built=built)


def sparse_stage(spark: SparkSession, root: str, chroms: list[str], options: LofOptions) -> tuple[DataFrame, DataFrame]:
    """Saved sparse counts of ``chroms``, and the number of LoF sites of each of their genes."""
    sparse = read_stage(spark, run_paths(root)["gene_carriers"], GENE_CARRIERS_SCHEMA, chroms, options.as_dict())
    return sparse, B.gene_sites(lof_stage(spark, root, chroms, options))


def _carrier_cells(sparse: DataFrame) -> DataFrame:
    """Non-zero cells of the 0/1/2 matrix."""
    carriers = sparse.where((F.col("het") > 0) | (F.col("hom") > 0))
    return carriers.select("chrom", "gene_symbol", "sample_id", B.gt_lof(F.col("hom"), F.col("het")).alias("GT_LOF"))


def _export_matrix(spark: SparkSession, sparse: DataFrame, sites: DataFrame, roster: DataFrame, path: str, options: dict[str, dict]) -> None:
    genes, carriers, samples = (t.where(F.col("chrom").isin(list(options))) for t in (sites.select("chrom", "gene_symbol"), _carrier_cells(sparse), roster))
    export_matrix_tsv(spark, genes, carriers, samples, path, per_chrom=True, options=options)


def _run_all(jobs: list) -> None:
    """Run small independent Spark jobs (exports) concurrently from driver threads."""
    if not jobs:
        return
    with ThreadPoolExecutor(max_workers=min(8, len(jobs))) as pool:
        for f in [pool.submit(j) for j in jobs]:
            f.result()


@dataclass
class GenomeResult:
    summary: DataFrame
    counts: DataFrame
    shared: DataFrame
    root: str


def genome_merge(
    spark: SparkSession,
    headers: DataFrame,
    root: str,
    chroms: list[str],
    options: LofOptions = LofOptions(),
    by_id: bool = False,
    write_variants: bool = True,
    exports: bool = True,
    folder: str = "allchr",
    starting: Callable[[str, str], None] = lambda output, path: None,
) -> GenomeResult:
    """Genome-wide outputs from saved per-chromosome stages, on shared samples only.

    Everything comes from the sparse counts and the LoF lines of each chromosome; a symbol on
    two chromosomes keeps two rows, and the summary is computed after the restriction.

    Each output records what it was made from. A merge that stopped halfway is completed by calling this again: what
    is whole and still up to date stays, partial and outdated outputs are replaced. So a rebuilt
    chromosome costs the genome-wide counts of that chromosome only, unless it changes the shared samples.

    Outputs lie in ``folder`` below ``root``; another folder keeps those of an earlier merge as they are.
    ``starting`` is told the name and path of each output that is about to be written.
    """
    paths, out = run_paths(root), f"{root.rstrip('/')}/{folder}"
    builds = {c: stage_build(spark, paths["gene_carriers"], c) for c in chroms}
    wanted = shared_samples_by_id(headers) if by_id else shared_samples(headers)
    samples = {**merged_options(options, by_id), "shared": shared_digest(wanted)}
    made_from = json.dumps({**samples, "builds": builds}, sort_keys=True)

    def write_once(output: str, made_from: str, write: Callable[[str], None]) -> None:
        """Write an output and record what it was made from, unless it is whole and was made from just that."""
        path = f"{out}/{output}"
        if read_text_file(spark, f"{path}/{MADE_FROM}") != made_from:
            starting(output, path)
            write(path)
            write_text_file(spark, f"{path}/{MADE_FROM}", made_from)

    write_once("shared_samples", json.dumps(samples, sort_keys=True), with_positions(wanted, "sample_idx", "col").write.mode("overwrite").parquet)
    shared = spark.read.schema("sample_idx int, sample_id string, col int").parquet(f"{out}/shared_samples")
    sizes = lambda path: sample_size_report(headers).write.mode("overwrite").parquet(path)
    write_once("sample_size_report", made_from, sizes)
    if write_variants:
        variants = lambda path: union_lof_variants(lof_stage(spark, root, chroms, options), headers, shared).write.mode("overwrite").parquet(path)
        write_once("lof_variants", made_from, variants)

    sparse, sites = sparse_stage(spark, root, chroms, options)
    sparse, roster = restrict_to(sparse, shared), restrict_to(sample_roster(headers).where(F.col("chrom").isin(chroms)), shared)
    recorded = {c: {**samples, "build": builds[c]} for c in chroms}
    outdated = [c for c in chroms if not stage_complete(spark, f"{out}/gene_sample_counts", c, recorded[c])]
    if outdated:
        starting("gene_sample_counts", f"{out}/gene_sample_counts")
        saved = read_stage(spark, paths["gene_sample_counts"], GENE_SAMPLE_COUNTS_SCHEMA, outdated, options.as_dict())
        write_stage(spark, restrict_to(saved, shared), f"{out}/gene_sample_counts", outdated, {"unfinished": True})
        for c in outdated:
            mark_complete(spark, f"{out}/gene_sample_counts", c, recorded[c])
    merged = read_stage(spark, f"{out}/gene_sample_counts", GENE_SAMPLE_COUNTS_SCHEMA, chroms, None)

    summary = B.with_expectation(B.carrier_counts_sparse(sparse, sites, roster))
    if exports:
        table = lambda path: export_summary_tsv(spark, summary, path, mode="overwrite")
        matrix = lambda path: export_matrix_tsv(spark, sites.select("chrom", "gene_symbol"), _carrier_cells(sparse), shared, path, mode="overwrite")
        write_once("summary_tsv", made_from, table)
        write_once("genotypes_tsv", made_from, matrix)
    return GenomeResult(summary=summary, counts=merged, shared=shared, root=root)


def merged_options(options: LofOptions, by_id: bool = False) -> dict:
    """Options recorded with the genome-wide counts."""
    return {**options.as_dict(), "samples": "shared_by_id" if by_id else "shared"}


def shared_digest(shared: DataFrame) -> str:
    """Digest of the set of shared samples and their positions, independent of row order."""
    row = shared.agg(F.count("*").alias("n"), F.sum(F.xxhash64("sample_idx", "sample_id").cast("decimal(38,0)")).alias("total")).first()
    return f"{row['n']}:{row['total']}"


def shared_positions(spark: SparkSession, headers: DataFrame, path: str, by_id: bool = False) -> DataFrame:
    """Shared samples with their dense column position, written once and read back.

    Later steps (restriction, the variant union, the wide export) all reuse
    this small table instead of recomputing the reconciliation.
    """
    shared = shared_samples_by_id(headers) if by_id else shared_samples(headers)
    with_positions(shared, "sample_idx", "col").write.mode("errorifexists").parquet(path)
    return spark.read.schema("sample_idx int, sample_id string, col int").parquet(path)


def union_lof_variants(lines: DataFrame, headers: DataFrame, shared: DataFrame) -> DataFrame:
    """LoF variant rows of all chromosomes with their calls on shared samples.

    ``calls`` is the class of each shared sample's call on the row's line, in
    shared-sample order; samples absent from the sparse calls are reference,
    and samples without a call on the line are ``no_call``. The gaps between a
    line's sparse calls are filled in one pass.
    """
    if "col" in shared.columns:
        cols = shared.select("sample_id", "sample_idx", "col")
    else:
        cols = with_positions(shared.select("sample_id", "sample_idx"), "sample_idx", "col")
    rows = B.line_class_rows(lines, headers).join(cols.select("sample_id", "col"), "sample_id")
    per_line = rows.groupBy("shard_file", "line_no").agg(
        F.collect_list(F.struct(F.col("col").alias("at"), F.col("cls").alias("value"))).alias("entries")
    )
    calls = filled(F.col("entries"), F.lit(cols.count()), F.lit(G.REF))
    rows = lof_variant_rows(lines)
    return rows.join(per_line, ["shard_file", "line_no"], "left").select(*rows.columns, calls.alias("calls"))

