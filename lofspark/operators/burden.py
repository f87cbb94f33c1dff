"""Gene-by-sample LoF counts and per-gene observed/expected homozygote summaries.

Counting is sparse. Most calls are homozygous reference, so only
heterozygous, homozygous-alternate and missing calls are exploded and
shuffled. With a gene's LoF site count ``n_sites`` known, a sample's
``defined_sites`` is ``n_sites`` minus its missing calls, and the per-gene
summary needs only the sparse rows plus the roster size. The dense
gene-by-sample table is produced last, from the roster and each sample's
sparse counts, so the dense rows themselves are never shuffled.

A sample on the chromosome roster with no call on a line (its file's roster
lacks it, or the line has fewer calls) counts as a missing call. Only such
irregular lines are expanded against the roster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.functions.arrays import filled
from lofspark.session import broadcast_if_small
from lofspark.sources.catalog import ShardCatalog, attach_sample_ids
from lofspark.sources.headers import file_roster_long, sample_roster
from lofspark.sources.scan import explode_calls

LINE_COLS = ["chrom", "shard_file", "line_no", "variant_id", "symbols"]


def _symbols(lines: DataFrame) -> DataFrame:
    return lines.withColumn("symbols", F.transform("genes", lambda g: g["gene_symbol"]))


def sparse_line_calls(lines: DataFrame, carry: list[str], only_missing: bool = False) -> DataFrame:
    """Non-reference and missing calls of ``lines``, by roster position.

    The reference fast path drops the dominant ``0/0`` calls right after the
    explode, inside the same generated code stage. With ``only_missing`` only
    missing calls are kept.
    """
    exploded = explode_calls(lines, carry)
    gt = G.raw_gt(F.col("call"))
    out = (
        exploded.withColumn("raw_gt", gt)
        .where(~G.is_plain_ref(F.col("raw_gt")))
        .withColumn("cls", G.call_class(G.gt_alleles(F.col("raw_gt"))))
        .where(F.col("cls") != G.REF)
    )
    if only_missing:
        out = out.where(F.col("cls") == G.NO_CALL)
    return out.select(*carry, "sample_idx", "raw_gt", "cls")


def _catalog(headers: DataFrame, catalog: ShardCatalog | None) -> ShardCatalog:
    return catalog if catalog is not None else ShardCatalog.build(None, headers)


def named_calls(calls: DataFrame, headers: DataFrame, catalog: ShardCatalog | None = None) -> DataFrame:
    """Attach the sample id from the line's own file roster (positions without a name drop)."""
    return attach_sample_ids(calls, headers, _catalog(headers, catalog))


def named_sparse_calls(lines: DataFrame, headers: DataFrame, catalog: ShardCatalog | None = None) -> DataFrame:
    """Sparse calls of LoF lines with the sample id from the line's own file roster."""
    return named_calls(sparse_line_calls(_symbols(lines), LINE_COLS), headers, catalog)


def absent_calls(
    lines: DataFrame, headers: DataFrame, carry: list[str] | None = None, catalog: ShardCatalog | None = None
) -> DataFrame:
    """Chromosome-roster samples with no call on a line, as missing calls.

    A file is regular when its ``#CHROM`` line equals its chromosome's roster
    line (compared by digest); a regular file's line with at least as many
    calls as roster names has no absent sample. Only the other lines are
    expanded against the roster. ``lines`` needs ``chrom``, ``shard_file``,
    ``line_no`` and ``calls`` (or a precomputed ``n_calls``).
    """
    carry = carry or ["chrom", "shard_file", "line_no"]
    files = _catalog(headers, catalog).file_facts(lines.sparkSession)
    n_calls = F.col("n_calls") if "n_calls" in lines.columns else F.size(F.split("calls", "\t", -1))
    per_line = lines.select(*carry, n_calls.alias("n_calls"))
    irregular = (
        per_line.join(files, "shard_file", "left")
        .where(~F.coalesce(F.col("same"), F.lit(False)) | (F.col("n_calls") < F.col("chrom_n")))
        .drop("same", "chrom_n", "file_n")
    )
    # Irregular lines are few: broadcast after a size check (cheap, since the
    # callers pass materialised lines), so the roster is never shuffled by
    # chromosome, which would put a whole chromosome's roster in one task.
    irregular = broadcast_if_small(irregular)
    pairs = sample_roster(headers).select("chrom", "sample_id").join(irregular, "chrom")
    # Only the irregular lines' files need their roster positions.
    files_needed = irregular.select("shard_file").distinct()
    present = file_roster_long(headers).join(files_needed, "shard_file", "left_semi").select(
        F.col("shard_file").alias("p_file"), F.col("sample_id").alias("p_id"), F.col("sample_idx").alias("p_idx")
    )
    cond = (
        (pairs["shard_file"] == present["p_file"])
        & (pairs["sample_id"] == present["p_id"])
        & (present["p_idx"] < pairs["n_calls"])
    )
    return pairs.join(present, cond, "left_anti").select(
        *carry, "sample_id", F.lit(None).cast("string").alias("raw_gt"), F.lit(G.NO_CALL).alias("cls")
    )


def line_class_rows(lines: DataFrame, headers: DataFrame, catalog: ShardCatalog | None = None) -> DataFrame:
    """Non-reference, missing and absent calls of LoF lines, by sample id."""
    cat = _catalog(headers, catalog)
    named = named_sparse_calls(lines, headers, cat).select(*LINE_COLS, "sample_id", "raw_gt", "cls")
    return named.unionByName(absent_calls(_symbols(lines), headers, LINE_COLS, cat))


def gene_sites(lines: DataFrame) -> DataFrame:
    """LoF site count of each (chrom, gene_symbol)."""
    return (
        lines.select("chrom", F.explode("genes.gene_symbol").alias("gene_symbol"))
        .groupBy("chrom", "gene_symbol")
        .agg(F.count("*").alias("n_sites"))
    )


def sparse_gene_counts(
    lines: DataFrame, headers: DataFrame, roster: DataFrame | None = None, catalog: ShardCatalog | None = None
) -> DataFrame:
    """(chrom, gene_symbol, sample_id) with het, hom-alt and missing counts; carriers and
    samples with missing calls only. ``roster`` (chrom, sample_id) limits the samples."""
    rows = line_class_rows(lines, headers, catalog)
    counts = (
        rows.select("chrom", "sample_id", "cls", F.explode("symbols").alias("gene_symbol"))
        .groupBy("chrom", "gene_symbol", "sample_id")
        .agg(
            F.count_if(F.col("cls") == G.HOM_ALT).alias("hom"),
            F.count_if(F.col("cls") == G.HET).alias("het"),
            F.count_if(F.col("cls") == G.NO_CALL).alias("nocall"),
        )
    )
    r = roster if roster is not None else sample_roster(headers).select("chrom", "sample_id")
    return counts.join(r.select("chrom", "sample_id").distinct(), ["chrom", "sample_id"], "left_semi")


def dense_gene_sample_counts(sparse: DataFrame, sites: DataFrame, roster: DataFrame) -> DataFrame:
    """Every (chrom, gene_symbol, sample_id) of the roster: num_hom_alt, num_het, defined_sites.

    A chromosome's genes are one row in order, bounded by its number of genes. Each roster row fills the
    gaps between its own sparse counts in that order, so the dense rows are made after the last shuffle and
    no cell is searched for.
    """
    ordered = sites.groupBy("chrom").agg(F.array_sort(F.collect_list(F.struct("gene_symbol", "n_sites"))).alias("genes"))
    numbered = ordered.select("chrom", F.posexplode("genes").alias("at", "gene")).select("chrom", "at", "gene.gene_symbol")
    counts = F.struct("hom", "het", "nocall")
    per_sample = (
        sparse.join(numbered, ["chrom", "gene_symbol"])
        .groupBy("chrom", "sample_id")
        .agg(F.collect_list(F.struct("at", counts.alias("value"))).alias("entries"))
    )
    samples = roster.select("chrom", "sample_id").distinct().join(per_sample, ["chrom", "sample_id"], "left")
    nothing = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("hom", "het", "nocall")])
    cells = filled(F.col("entries"), F.size("genes"), nothing)
    dense = samples.join(F.broadcast(ordered), "chrom").select("chrom", "sample_id", F.inline(F.arrays_zip("genes", cells.alias("counts"))))
    return dense.select(
        "chrom",
        "genes.gene_symbol",
        "sample_id",
        F.col("counts.hom").alias("num_hom_alt"),
        F.col("counts.het").alias("num_het"),
        (F.col("genes.n_sites") - F.col("counts.nocall")).alias("defined_sites"),
    )


def carrier_counts_sparse(sparse: DataFrame, sites: DataFrame, roster: DataFrame) -> DataFrame:
    """Per (chrom, gene_symbol): no_lofs, obs_het_lof, obs_hom_lof, defined from sparse counts.

    ``defined`` is the roster size minus samples missing every site of the
    gene; ``no_lofs`` is ``defined`` minus both carrier counts.
    """
    n_samples = roster.select("chrom", "sample_id").distinct().groupBy("chrom").agg(F.count("*").alias("n"))
    per_gene = (
        sparse.join(sites, ["chrom", "gene_symbol"])
        .groupBy("chrom", "gene_symbol")
        .agg(
            F.count_if(F.col("hom") > 0).alias("obs_hom_lof"),
            F.count_if((F.col("het") > 0) & (F.col("hom") == 0)).alias("obs_het_lof"),
            F.count_if(F.col("nocall") >= F.col("n_sites")).alias("undefined"),
        )
    )
    out = sites.join(n_samples, "chrom", "left").join(per_gene, ["chrom", "gene_symbol"], "left")
    hom = F.coalesce(F.col("obs_hom_lof"), F.lit(0))
    het = F.coalesce(F.col("obs_het_lof"), F.lit(0))
    defined = F.coalesce(F.col("n"), F.lit(0)) - F.coalesce(F.col("undefined"), F.lit(0))
    return out.select(
        "chrom",
        "gene_symbol",
        (defined - het - hom).cast("long").alias("no_lofs"),
        het.cast("long").alias("obs_het_lof"),
        hom.cast("long").alias("obs_hom_lof"),
        defined.cast("long").alias("defined"),
    )


def carrier_counts(dense: DataFrame) -> DataFrame:
    """Per (chrom, gene_symbol) sample counts from dense gene-sample rows."""
    return dense.groupBy("chrom", "gene_symbol").agg(
        F.count_if((F.col("defined_sites") > 0) & (F.col("num_hom_alt") + F.col("num_het") == 0)).alias("no_lofs"),
        F.count_if((F.col("num_het") > 0) & (F.col("num_hom_alt") == 0)).alias("obs_het_lof"),
        F.count_if(F.col("num_hom_alt") > 0).alias("obs_hom_lof"),
        F.count_if(F.col("defined_sites") > 0).alias("defined"),
    )


def with_expectation(carriers: DataFrame) -> DataFrame:
    """Add p = 1 - sqrt(no_lofs / defined), exp_hom_lof = defined * p^2, oe = obs / exp.

    A zero denominator gives null instead of NaN or an error.
    """
    p = F.lit(1.0) - F.sqrt(F.try_divide(F.col("no_lofs").cast("double"), F.col("defined").cast("double")))
    return (
        carriers.withColumn("p", p)
        .withColumn("exp_hom_lof", F.col("defined") * F.col("p") * F.col("p"))
        .withColumn("oe", F.try_divide(F.col("obs_hom_lof").cast("double"), F.col("exp_hom_lof")))
        .select(
            "chrom", "gene_symbol", "no_lofs", "obs_het_lof", "obs_hom_lof", "defined", "p", "exp_hom_lof", "oe"
        )
    )


def gt_lof(num_hom_alt: Column, num_het: Column) -> Column:
    """2 with any homozygous LoF call, else 1 with any heterozygous one, else 0."""
    return F.when(num_hom_alt > 0, 2).when(num_het > 0, 1).otherwise(0).cast("int")


def gene_lof_genotype(dense: DataFrame) -> DataFrame:
    return dense.select(
        "chrom", "gene_symbol", "sample_id", gt_lof(F.col("num_hom_alt"), F.col("num_het")).alias("GT_LOF")
    )
