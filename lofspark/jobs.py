"""Ready-to-run jobs over a delivery folder.

Every function here takes ``(spark, tables_dir)``: the folder holding the
``vcf_records``, ``vcf_headers``, ``shard_manifest`` and ``output_listing``
tables. Jobs that write stages or exports write them under a new folder
below the session's checkpoint directory (``spark.checkpoint.dir``) and
return a DataFrame of their main result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.functions import vep as V
from lofspark.functions.terms import AC_BINS, CHROMOSOMES, INT_FIELDS
from lofspark.operators import burden as B
from lofspark.operators import cohort as C
from lofspark.operators import quality as Q
from lofspark.operators.annotations import (
    FieldIndex,
    arity_rejects,
    check_arity_strict,
    feature_type_counts,
    repaired_values,
    valid_annotated_lines,
    vep_records,
    vep_struct,
    without_vep,
)
from lofspark.operators.consequences import (
    is_hc_lof,
    is_hgnc,
    is_lof_term,
    transcript_records,
    worst_canonical_by_gene,
)
from lofspark.operators.constraint import constraint
from lofspark.operators.lof import LofOptions, lof_lines, lof_variant_rows, materialized_lof_lines
from lofspark.plans import runs as R
from lofspark.plans.exports import export_summary_tsv, read_matrix_tsv, read_summary_tsv
from lofspark.plans.refresh import refresh_plan
from lofspark.plans.stages import read_stage, write_stage
from lofspark.session import run_dir
from lofspark.sources import tables as T
from lofspark.sources.headers import (
    file_rosters,
    header_field_agreement as _header_field_agreement,
    header_metadata,
    resolve_field_list,
    sample_roster as _sample_roster,
    vep_format_fields as _vep_format_fields,
)
from lofspark.sources.scan import scan_genotypes, scan_variants
from lofspark.sources.shards import chrom_order, select_shards, shard_files, strip_chr, variant_id


def _rh(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return T.vcf_records(spark, d), T.vcf_headers(spark, d)


def _idx(headers: DataFrame) -> FieldIndex:
    return FieldIndex(resolve_field_list(headers))


def _valid_lines(records: DataFrame) -> DataFrame:
    return valid_annotated_lines(records).withColumn(
        "variant_id", variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt"))
    )


# ---------------------------------------------------------------- headers and shards


def vcf_header_metadata(spark: SparkSession, d: str) -> DataFrame:
    """Declared INFO, FORMAT and FILTER fields of every shard header."""
    return header_metadata(T.vcf_headers(spark, d))


def vep_format_fields(spark: SparkSession, d: str) -> DataFrame:
    """Lower-cased annotation field names of each shard, in order."""
    return _vep_format_fields(T.vcf_headers(spark, d))


def header_field_agreement(spark: SparkSession, d: str) -> DataFrame:
    """Per chromosome, whether its shards declare one annotation field list equal to chromosome 1's."""
    return _header_field_agreement(T.vcf_headers(spark, d))


def vcf_shard_select(spark: SparkSession, d: str, chroms: list[str] | None = None, batch_prefix: str = "") -> DataFrame:
    """Shards picked for each chromosome (all by default) and a batch-number prefix, by name."""
    files = shard_files(T.vcf_headers(spark, d))
    out = None
    for c in chroms or CHROMOSOMES:
        part = select_shards(files, c, batch_prefix)
        out = part if out is None else out.unionByName(part)
    return out


def sample_roster(spark: SparkSession, d: str) -> DataFrame:
    """Ordered sample ids of each chromosome."""
    return _sample_roster(T.vcf_headers(spark, d))


def shared_samples(spark: SparkSession, d: str) -> DataFrame:
    """Samples at the same roster position with the same id on every chromosome."""
    return C.shared_samples(T.vcf_headers(spark, d))


def shared_samples_by_id(spark: SparkSession, d: str) -> DataFrame:
    """Samples of the first roster present on every roster, at any position."""
    return C.shared_samples_by_id(T.vcf_headers(spark, d))


def sample_size_report(spark: SparkSession, d: str) -> DataFrame:
    """Samples per chromosome, and before and after reconciliation."""
    return C.sample_size_report(T.vcf_headers(spark, d))


def roster_mismatches(spark: SparkSession, d: str) -> DataFrame:
    """Positions where a chromosome's roster departs from the first roster."""
    return C.roster_mismatches(T.vcf_headers(spark, d))


def latest_shard_versions(spark: SparkSession, d: str) -> DataFrame:
    """Current file of each chromosome and batch per the delivery manifest."""
    return Q.latest_shard_versions(T.shard_manifest(spark, d))


# ---------------------------------------------------------------- scans


def vcf_scan_variants(spark: SparkSession, d: str) -> DataFrame:
    """Typed variant rows of every distinct shard line."""
    return scan_variants(T.vcf_records(spark, d))


def vcf_scan_genotypes(spark: SparkSession, d: str) -> DataFrame:
    """One row per line and named sample position."""
    records, headers = _rh(spark, d)
    return scan_genotypes(records, headers)


def genotype_class(spark: SparkSession, d: str) -> DataFrame:
    """Class of every sample call: hom_alt, het, ref or no_call."""
    records, headers = _rh(spark, d)
    return scan_genotypes(records, headers).select(
        "shard_file", "line_no", "sample_idx", "sample_id", G.call_class(F.col("gt")).alias("cls")
    )


def filter_pass(spark: SparkSession, d: str) -> DataFrame:
    """Lines whose FILTER is exactly PASS."""
    v = scan_variants(T.vcf_records(spark, d))
    return v.where(F.size("filters") == 0).select("shard_file", "line_no", "variant_id")


# ---------------------------------------------------------------- annotation


def vcf_scan_find_replace(spark: SparkSession, d: str) -> DataFrame:
    """Default annotation repair of every line with a vep entry."""
    return repaired_values(T.vcf_records(spark, d), "find_replace")


def vep_repair_delimiters(spark: SparkSession, d: str) -> DataFrame:
    """Alternative annotation repair of every line with a vep entry."""
    return repaired_values(T.vcf_records(spark, d), "delimiters")


def vep_arity_check(spark: SparkSession, d: str, strict: bool = False, repair: str = "find_replace") -> DataFrame:
    """Lines with annotation records of the wrong width; saved, and fatal in strict mode."""
    rejects = arity_rejects(T.vcf_records(spark, d), repair)
    out = run_dir(spark, "vep_arity_check") + "/rejected_lines"
    rejects.write.mode("errorifexists").parquet(out)
    saved = spark.read.parquet(out)
    if strict:
        check_arity_strict(saved)
    return saved


def vep_records_job(spark: SparkSession, d: str) -> DataFrame:
    """One row per annotation record of a valid line, fields named by header."""
    records, headers = _rh(spark, d)
    return vep_records(records, headers)


def vep_int_fields(spark: SparkSession, d: str) -> DataFrame:
    """The eight integer annotation fields of every record, cast; blank is null."""
    records, headers = _rh(spark, d)
    recs = vep_records(records, headers)
    return recs.select(
        "shard_file",
        "line_no",
        "record_idx",
        *[V.blank_int(F.coalesce(F.col("fields")[n], F.lit(""))).alias(n) for n in INT_FIELDS],
    )


def vep_by_feature_type(spark: SparkSession, d: str) -> DataFrame:
    """Per valid line, records per feature-type group and dropped ones."""
    records, headers = _rh(spark, d)
    return feature_type_counts(records, _idx(headers))


def vep_prediction_score(spark: SparkSession, d: str) -> DataFrame:
    """SIFT and PolyPhen labels and scores of every transcript record."""
    records, headers = _rh(spark, d)
    recs = vep_records(records, headers).where(F.col("fields")["feature_type"] == "Transcript")
    sift = V.prediction_parts(F.coalesce(F.col("fields")["sift"], F.lit("")))
    poly = V.prediction_parts(F.coalesce(F.col("fields")["polyphen"], F.lit("")))
    return recs.select(
        "shard_file",
        "line_no",
        "record_idx",
        sift[0].alias("sift_prediction"),
        sift[1].alias("sift_score"),
        poly[0].alias("polyphen_prediction"),
        poly[1].alias("polyphen_score"),
    )


def vep_structure(spark: SparkSession, d: str) -> DataFrame:
    """Per valid line: the nested annotation struct and INFO without its vep entry."""
    records, headers = _rh(spark, d)
    idx = _idx(headers)
    lines = valid_annotated_lines(records)
    return lines.select(
        "shard_file",
        "line_no",
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        without_vep(F.col("info")).alias("info"),
        vep_struct(F.col("vep_fields"), idx).alias("vep"),
    )


def transcript_consequences(spark: SparkSession, d: str) -> DataFrame:
    """One typed row per transcript record of every valid line."""
    records, headers = _rh(spark, d)
    idx = _idx(headers)
    lines = _valid_lines(records)
    return lines.select(
        "shard_file", "line_no", "variant_id", F.explode(transcript_records(F.col("vep_fields"), idx)).alias("r")
    ).select(
        "shard_file",
        "line_no",
        "r.record_idx",
        "variant_id",
        "r.variant_allele",
        "r.consequence_terms",
        "r.most_severe_consequence",
        "r.gene_symbol",
        "r.gene_id",
        "r.gene_symbol_source",
        "r.transcript_id",
        "r.protein_id",
        "r.canonical",
        "r.hgvsc",
        "r.lof",
        "r.lof_filter",
        "r.lof_flags",
        "r.lof_info",
        "r.polyphen_prediction",
        "r.sift_prediction",
    )


def non_transcript_consequences(spark: SparkSession, d: str) -> DataFrame:
    """One row per regulatory, motif or intergenic record of every valid line."""
    records, headers = _rh(spark, d)
    idx = _idx(headers)
    lines = valid_annotated_lines(records)

    def rec(f, i):
        return F.struct(
            i.cast("int").alias("record_idx"),
            idx.text(f, "feature_type").alias("feature_type"),
            idx.text(f, "feature").alias("feature_id"),
            V.consequence_terms(idx.text(f, "consequence")).alias("consequence_terms"),
            idx.text(f, "motif_name").alias("motif_name"),
            V.blank_int(idx.text(f, "motif_pos")).alias("motif_pos"),
            idx.text(f, "allele").alias("variant_allele"),
        )

    kinds = ["RegulatoryFeature", "MotifFeature", "Intergenic"]
    recs = F.filter(F.transform("vep_fields", rec), lambda r: r["feature_type"].isin(kinds))
    return lines.select("shard_file", "line_no", F.explode(recs).alias("r")).select("shard_file", "line_no", "r.*")


def most_severe_consequence(spark: SparkSession, d: str) -> DataFrame:
    """Most severe consequence term and its rank for every transcript record."""
    records, headers = _rh(spark, d)
    idx = _idx(headers)
    lines = valid_annotated_lines(records)
    return lines.select(
        "shard_file", "line_no", F.explode(transcript_records(F.col("vep_fields"), idx)).alias("r")
    ).select("shard_file", "line_no", "r.record_idx", "r.most_severe_consequence", "r.term_rank")


def _worst_rows(records: DataFrame, headers: DataFrame) -> DataFrame:
    idx = _idx(headers)
    lines = _valid_lines(records)
    worst = worst_canonical_by_gene(transcript_records(F.col("vep_fields"), idx))
    return lines.select("shard_file", "line_no", "variant_id", F.explode(worst).alias("w"))


def worst_canonical_by_gene_job(spark: SparkSession, d: str) -> DataFrame:
    """Per line and gene symbol, the worst canonical transcript record."""
    records, headers = _rh(spark, d)
    return _worst_rows(records, headers).select(
        "shard_file",
        "line_no",
        "variant_id",
        "w.gene_symbol",
        "w.gene_symbol_source",
        "w.record_idx",
        "w.transcript_id",
        "w.most_severe_consequence",
        "w.lof",
        "w.lof_flags",
        "w.hgvsc",
        "w.polyphen_prediction",
    )


def variant_site(spark: SparkSession, d: str) -> DataFrame:
    """Coding-site text of each worst canonical record."""
    records, headers = _rh(spark, d)
    return _worst_rows(records, headers).select(
        "shard_file", "line_no", "w.gene_symbol", V.variant_site(F.col("w.hgvsc")).alias("variant_site")
    )


def filter_hc_lof(spark: SparkSession, d: str) -> DataFrame:
    """Worst canonical records of unflagged high LoF confidence."""
    records, headers = _rh(spark, d)
    return _worst_rows(records, headers).where(is_hc_lof(F.col("w"))).select(
        "shard_file", "line_no", "w.gene_symbol", "variant_id"
    )


def filter_lof_terms(spark: SparkSession, d: str) -> DataFrame:
    """Worst canonical records whose most severe term is a LoF term."""
    records, headers = _rh(spark, d)
    return _worst_rows(records, headers).where(is_lof_term(F.col("w"))).select(
        "shard_file", "line_no", "w.gene_symbol", "w.most_severe_consequence"
    )


def filter_hgnc(spark: SparkSession, d: str) -> DataFrame:
    """Worst canonical records with an official (HGNC) symbol."""
    records, headers = _rh(spark, d)
    return _worst_rows(records, headers).where(is_hgnc(F.col("w"))).select(
        "shard_file", "line_no", "w.gene_symbol", "w.gene_symbol_source"
    )


def symbols_on_several_chromosomes(spark: SparkSession, d: str) -> DataFrame:
    """Gene symbols annotated on two or more chromosomes."""
    records, headers = _rh(spark, d)
    idx = _idx(headers)
    lines = valid_annotated_lines(records)
    tx = lines.select(
        "shard_file",
        "line_no",
        strip_chr(F.col("chrom")).alias("chrom"),
        F.explode(F.array_distinct(F.transform(transcript_records(F.col("vep_fields"), idx), lambda r: r["gene_symbol"]))).alias(
            "gene_symbol"
        ),
    )
    return Q.symbol_chromosomes(tx.select("shard_file", "line_no", "gene_symbol"), tx.select("shard_file", "line_no", "chrom").distinct())


def consequence_spectrum(spark: SparkSession, d: str) -> DataFrame:
    """Per chromosome and most severe term: variant-gene pairs and unflagged-HC ones."""
    records, headers = _rh(spark, d)
    rows = _used_worst(records, headers)
    return rows.groupBy("chrom", F.col("w.most_severe_consequence").alias("most_severe_consequence")).agg(
        F.count("*").alias("n_pairs"), F.count_if(is_hc_lof(F.col("w"))).alias("n_hc")
    )


def gene_lof_confidence_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per gene, how LoF-term records split by LoF confidence."""
    records, headers = _rh(spark, d)
    rows = _used_worst(records, headers).where(is_lof_term(F.col("w")) & is_hgnc(F.col("w")))
    lof = F.col("w.lof")
    flags = F.col("w.lof_flags")
    return rows.groupBy("chrom", F.col("w.gene_symbol").alias("gene_symbol")).agg(
        F.count_if((lof == "HC") & (flags == "")).alias("n_hc"),
        F.count_if((lof == "HC") & (flags != "")).alias("n_hc_flagged"),
        F.count_if(lof == "LC").alias("n_lc"),
        F.count_if(~lof.isin("HC", "LC")).alias("n_other"),
    )


def gene_lof_constraint_run(spark: SparkSession, d: str) -> DataFrame:
    """Genes ranked by how few different LoF variants they have relative to their synonymous ones.

    Variants count once, however many people carry them.
    """
    rows = _used_worst(*_rh(spark, d)).where(is_hgnc(F.col("w")))
    genes = rows.groupBy("chrom", F.col("w.gene_symbol").alias("gene_symbol")).agg(
        F.count_if(F.col("w.most_severe_consequence") == "synonymous_variant").alias("n_syn"), F.count_if(is_hc_lof(F.col("w"))).alias("obs_lof")
    )
    return constraint(genes)


def _used_worst(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Worst canonical records of used PASS lines with valid annotation (any symbol source).

    One scan: every complete line gives a narrow key, PASS lines with valid
    annotation also carry their per-gene picks (made inside the row), and
    the used line of each variant id is chosen by one window.
    """
    from lofspark.operators.annotations import with_annotation
    from lofspark.sources.shards import complete, current_lines, pick_used

    idx = _idx(headers)
    ann = with_annotation(complete(current_lines(records)))
    worst = worst_canonical_by_gene(transcript_records(F.col("vep_fields"), idx))
    ok = (F.col("filter") == "PASS") & F.col("vep_repaired").isNotNull() & (F.col("n_bad") == 0)
    keyed = ann.select(
        "shard_file",
        "line_no",
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        strip_chr(F.col("chrom")).alias("chrom"),
        F.when(ok, worst).alias("ws"),
    )
    used = pick_used(keyed).where(F.col("ws").isNotNull())
    return used.select("shard_file", "line_no", "variant_id", "chrom", F.explode("ws").alias("w"))


# ---------------------------------------------------------------- LoF variants


def _lof_stage(spark: SparkSession, d: str, options: LofOptions, name: str) -> tuple[DataFrame, str]:
    """Build the LoF line stage for all chromosomes with files, save it, read it back."""
    records, headers = _rh(spark, d)
    root = run_dir(spark, name)
    chroms = R.chromosomes_with_files(headers)
    write_stage(spark, lof_lines(records, headers, options, chroms=chroms), f"{root}/lof_variants", chroms, options.as_dict())
    return R.lof_stage(spark, root, chroms, options), root


def lof_variants(spark: SparkSession, d: str) -> DataFrame:
    """Output 1, eager mode: unflagged high-confidence LoF rows on official symbols."""
    lines, _ = _lof_stage(spark, d, LofOptions(), "lof_variants")
    return lof_variant_rows(lines)


def lof_variants_deferred(spark: SparkSession, d: str) -> DataFrame:
    """Output 1, deferred mode: LoF-term rows saved first, PASS and HC applied after reading back."""
    lines, _ = _lof_stage(spark, d, LofOptions(mode="deferred"), "lof_variants_deferred")
    return lof_variant_rows(lines)


def lof_variants_all_ids(spark: SparkSession, d: str) -> DataFrame:
    """Output 1 with every symbol source, one row per variant and coding site."""
    lines, _ = _lof_stage(spark, d, LofOptions(allow_all_ids=True), "lof_variants_all_ids")
    return lof_variant_rows(lines, ["gene_symbol_source", "variant_site"])


def distinct_variant_site(spark: SparkSession, d: str) -> DataFrame:
    """With every symbol source allowed, the surviving row per variant and coding site."""
    records, headers = _rh(spark, d)
    lines = lof_lines(records, headers, LofOptions(allow_all_ids=True))
    return lines.select("variant_id", F.explode("genes").alias("g")).select(
        "variant_id", "g.variant_site", "g.gene_symbol", "g.gene_symbol_source", "g.record_idx"
    )


def lof_stage_persist(spark: SparkSession, d: str) -> DataFrame:
    """Save the eager LoF stage by chromosome with its options and read it back by schema."""
    lines, root = _lof_stage(spark, d, LofOptions(), "lof_stage_persist")
    return lof_variant_rows(lines)


# ---------------------------------------------------------------- counts


def _counts(spark: SparkSession, d: str, options: LofOptions = LofOptions()):
    records, headers = _rh(spark, d)
    lines = materialized_lof_lines(records, headers, options)
    roster = _sample_roster(headers)
    sparse = B.sparse_gene_counts(lines, headers, roster)
    sites = B.gene_sites(lines)
    return lines, headers, roster, sparse, sites


def gene_sample_counts(spark: SparkSession, d: str) -> DataFrame:
    """Output 2: dense per-gene, per-sample LoF counts, saved per chromosome."""
    records, headers = _rh(spark, d)
    root = run_dir(spark, "gene_sample_counts")
    res = R.chromosome_run(spark, records, headers, root, exports=False, quarantine=False)
    from lofspark.plans.stages import GENE_SAMPLE_COUNTS_SCHEMA

    return read_stage(
        spark, f"{root}/gene_sample_counts", GENE_SAMPLE_COUNTS_SCHEMA, res.chroms, LofOptions().as_dict()
    ).select("chrom", "gene_symbol", "sample_id", "num_hom_alt", "num_het", "defined_sites")


def gene_carrier_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per gene: samples without LoF, het-only and hom carriers, and called samples."""
    _, _, roster, sparse, sites = _counts(spark, d)
    return B.carrier_counts_sparse(sparse, sites, roster)


def gene_lof_summary(spark: SparkSession, d: str) -> DataFrame:
    """Output 3: carrier counts with Hardy-Weinberg expectation and observed/expected ratio."""
    _, _, roster, sparse, sites = _counts(spark, d)
    return B.with_expectation(B.carrier_counts_sparse(sparse, sites, roster))


def gene_lof_genotype(spark: SparkSession, d: str) -> DataFrame:
    """Output 4: 0/1/2 per gene and sample."""
    _, _, roster, sparse, sites = _counts(spark, d)
    return B.gene_lof_genotype(B.dense_gene_sample_counts(sparse, sites, roster))


def _sample_calls(spark: SparkSession, d: str):
    records, headers = _rh(spark, d)
    lines = materialized_lof_lines(records, headers)
    rows = B.line_class_rows(lines, headers)
    roster = _sample_roster(headers).select("chrom", "sample_id").distinct()
    rows = rows.join(roster, ["chrom", "sample_id"], "left_semi")
    return lines, headers, rows


def homozygous_lof_knockouts(spark: SparkSession, d: str) -> DataFrame:
    """Every person and gene with a homozygous high-confidence LoF call."""
    _, _, rows = _sample_calls(spark, d)
    hom = rows.where(F.col("cls") == G.HOM_ALT).select(
        "chrom", "sample_id", "variant_id", F.explode("symbols").alias("gene_symbol")
    )
    return hom.groupBy("chrom", "gene_symbol", "sample_id").agg(
        F.count("*").alias("num_hom_alt"), F.array_sort(F.collect_set("variant_id")).alias("hom_variants")
    )


def multi_het_lof_carriers(spark: SparkSession, d: str) -> DataFrame:
    """People with two or more heterozygous LoF sites in one gene and no homozygous one."""
    _, _, rows = _sample_calls(spark, d)
    carr = rows.where(F.col("cls").isin(G.HET, G.HOM_ALT)).select(
        "chrom", "sample_id", "variant_id", "cls", F.explode("symbols").alias("gene_symbol")
    )
    per = carr.groupBy("chrom", "gene_symbol", "sample_id").agg(
        F.count_if(F.col("cls") == G.HET).alias("num_het"),
        F.count_if(F.col("cls") == G.HOM_ALT).alias("num_hom"),
        F.array_sort(F.collect_list(F.when(F.col("cls") == G.HET, F.col("variant_id")))).alias("het_variants"),
    )
    return per.where((F.col("num_hom") == 0) & (F.col("num_het") >= 2)).select(
        "chrom", "gene_symbol", "sample_id", "num_het", "het_variants"
    )


def _line_named_stats(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per LoF line: named call positions (min of calls and roster length)."""
    sizes = file_rosters(headers).select("shard_file", F.col("n_samples").alias("file_n"))
    return lines.join(F.broadcast(sizes), "shard_file", "left").select(
        "shard_file",
        "line_no",
        F.least(F.size(F.split("calls", "\t", -1)), F.coalesce(F.col("file_n"), F.lit(0))).alias("n_named"),
    )


def lof_variant_carriers(spark: SparkSession, d: str) -> DataFrame:
    """Per LoF variant and gene: heterozygous and homozygous carriers, and called samples."""
    records, headers = _rh(spark, d)
    lines = materialized_lof_lines(records, headers)
    named = B.named_sparse_calls(lines, headers)
    per_line = named.groupBy("shard_file", "line_no").agg(
        F.array_sort(F.collect_list(F.when(F.col("cls") == G.HET, F.col("sample_id")))).alias("het_samples"),
        F.array_sort(F.collect_list(F.when(F.col("cls") == G.HOM_ALT, F.col("sample_id")))).alias("hom_samples"),
        F.count_if(F.col("cls") == G.NO_CALL).alias("n_missing"),
    )
    stats = _line_named_stats(lines, headers)
    rows = lof_variant_rows(lines).join(per_line, ["shard_file", "line_no"], "left").join(stats, ["shard_file", "line_no"])
    empty = F.array().cast("array<string>")
    return rows.select(
        "variant_id",
        "gene_symbol",
        F.coalesce("het_samples", empty).alias("het_samples"),
        F.coalesce("hom_samples", empty).alias("hom_samples"),
        (F.col("n_named") - F.coalesce(F.col("n_missing"), F.lit(0))).cast("long").alias("n_called"),
    )


def _allele_counts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per LoF line: ac, an and class counts from named calls (ref calls add ploidy to an)."""
    sizes = F.broadcast(file_rosters(headers).select("shard_file", F.col("n_samples").alias("file_n")))
    calls = (
        lines.join(sizes, "shard_file", "left")
        .select(
            "shard_file",
            "line_no",
            "variant_id",
            "chrom",
            F.posexplode(F.split("calls", "\t", -1)).alias("sample_idx", "call"),
            "file_n",
        )
        .where(F.col("sample_idx") < F.coalesce(F.col("file_n"), F.lit(0)))
        .withColumn("gt", G.gt_alleles(G.raw_gt(F.col("call"))))
        .withColumn("cls", G.call_class(F.col("gt")))
    )
    return calls.groupBy("variant_id", "chrom").agg(
        F.sum(F.coalesce(F.size(F.filter("gt", lambda a: a > 0)), F.lit(0))).cast("long").alias("ac"),
        F.sum(F.coalesce(F.size("gt"), F.lit(0))).cast("long").alias("an"),
        F.count_if(F.col("cls") == G.HET).alias("n_het"),
        F.count_if(F.col("cls") == G.HOM_ALT).alias("n_hom_alt"),
        F.count_if(F.col("cls") == G.NO_CALL).alias("n_no_call"),
    )


def lof_variant_allele_counts(spark: SparkSession, d: str) -> DataFrame:
    """Allele count, number and frequency of each LoF variant from its calls."""
    records, headers = _rh(spark, d)
    lines = materialized_lof_lines(records, headers)
    ac = _allele_counts(lines, headers)
    return ac.select(
        "variant_id",
        "ac",
        "an",
        F.try_divide(F.col("ac").cast("double"), F.col("an").cast("double")).alias("af"),
        "n_het",
        "n_hom_alt",
        "n_no_call",
    )


def lof_frequency_spectrum(spark: SparkSession, d: str) -> DataFrame:
    """Per chromosome, LoF variants per allele-count bin."""
    records, headers = _rh(spark, d)
    ac = _allele_counts(lof_lines(records, headers), headers)
    a = F.col("ac")
    bin_ = (
        F.when(a == 0, AC_BINS[0])
        .when(a == 1, AC_BINS[1])
        .when(a == 2, AC_BINS[2])
        .when(a <= 10, AC_BINS[3])
        .when(a <= 100, AC_BINS[4])
        .otherwise(AC_BINS[5])
    )
    return ac.groupBy("chrom", bin_.alias("bin")).agg(F.count("*").alias("n_variants"))


# ---------------------------------------------------------------- genome-wide


def _genome_sparse(spark: SparkSession, d: str, by_id: bool = False):
    _, headers, roster, sparse, sites = _counts(spark, d)
    shared = C.shared_samples_by_id(headers) if by_id else C.shared_samples(headers)
    r = C.restrict_to(roster, shared)
    return headers, C.restrict_to(sparse, shared), sites, r, shared


def restrict_samples(spark: SparkSession, d: str) -> DataFrame:
    """Each chromosome's gene-sample counts on shared samples only."""
    _, sparse, sites, r, _ = _genome_sparse(spark, d)
    return B.dense_gene_sample_counts(sparse, sites, r)


def union_gene_counts(spark: SparkSession, d: str) -> DataFrame:
    """Genome-wide output 2 on shared samples, written as one table partitioned by chromosome."""
    _, sparse, sites, r, _ = _genome_sparse(spark, d)
    dense = B.dense_gene_sample_counts(sparse, sites, r)
    out = run_dir(spark, "union_gene_counts")
    dense.write.mode("errorifexists").partitionBy("chrom").parquet(out)
    from lofspark.plans.stages import GENE_SAMPLE_COUNTS_SCHEMA

    return spark.read.schema(GENE_SAMPLE_COUNTS_SCHEMA).parquet(out).select(
        "chrom", "gene_symbol", "sample_id", "num_hom_alt", "num_het", "defined_sites"
    )


def genome_gene_summary(spark: SparkSession, d: str) -> DataFrame:
    """Genome-wide output 3: summary recomputed on shared samples, per chromosome and gene."""
    _, sparse, sites, r, _ = _genome_sparse(spark, d)
    return B.with_expectation(B.carrier_counts_sparse(sparse, sites, r))


def per_sample_lof_burden(spark: SparkSession, d: str) -> DataFrame:
    """Genome-wide per-person LoF burden on shared samples."""
    _, sparse, sites, r, shared = _genome_sparse(spark, d)
    total_sites = sites.join(r.select("chrom").distinct(), "chrom", "left_semi").agg(
        F.sum("n_sites").alias("total")
    ).first()["total"] or 0
    per = sparse.groupBy("sample_id").agg(
        F.count_if((F.col("het") > 0) & (F.col("hom") == 0)).alias("het_genes"),
        F.count_if(F.col("hom") > 0).alias("hom_genes"),
        F.sum(F.col("het") + F.col("hom")).alias("carrier_sites"),
        F.sum("nocall").alias("missing"),
    )
    zero = F.lit(0).cast("long")
    return shared.select("sample_id").join(per, "sample_id", "left").select(
        "sample_id",
        F.coalesce("het_genes", zero).cast("long").alias("het_genes"),
        F.coalesce("hom_genes", zero).cast("long").alias("hom_genes"),
        F.coalesce("carrier_sites", zero).cast("long").alias("carrier_sites"),
        (F.lit(total_sites) - F.coalesce("missing", zero)).cast("long").alias("called_sites"),
    )


def gene_depletion_ranking(spark: SparkSession, d: str, k: int = 100, min_expected: float = 1.0) -> DataFrame:
    """Top-k genes most depleted of homozygous LoF carriers, genome-wide (a top-k report)."""
    summary = genome_gene_summary(spark, d)
    q = summary.where(F.col("oe").isNotNull() & (F.col("exp_hom_lof") >= min_expected))
    order = [
        F.col("oe").asc(),
        F.col("exp_hom_lof").desc(),
        chrom_order(F.col("chrom")).asc(),
        F.col("chrom").asc(),
        F.col("gene_symbol").asc(),
    ]
    # The limit is the report itself; ranking the k kept rows needs one small task.
    top = q.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "chrom",
        "gene_symbol",
        "oe",
        "exp_hom_lof",
        "obs_hom_lof",
    )


# ---------------------------------------------------------------- runs and exports


def lof_chromosome_run(spark: SparkSession, d: str) -> DataFrame:
    """Whole per-chromosome job for every chromosome; returns the per-gene summaries."""
    records, headers = _rh(spark, d)
    return R.chromosome_run(spark, records, headers, run_dir(spark, "lof_chromosome_run")).summary


def lof_deferred_filter_run(spark: SparkSession, d: str) -> DataFrame:
    """Per-chromosome job in deferred mode."""
    records, headers = _rh(spark, d)
    return R.chromosome_run(
        spark, records, headers, run_dir(spark, "lof_deferred_filter_run"), options=LofOptions(mode="deferred")
    ).summary


def lof_all_ids_run(spark: SparkSession, d: str) -> DataFrame:
    """Per-chromosome job accepting every symbol source, one row per variant and coding site."""
    records, headers = _rh(spark, d)
    return R.chromosome_run(
        spark, records, headers, run_dir(spark, "lof_all_ids_run"), options=LofOptions(allow_all_ids=True)
    ).summary


def lof_genome_run(spark: SparkSession, d: str) -> DataFrame:
    """All chromosomes, then the genome-wide merge on shared samples."""
    records, headers = _rh(spark, d)
    root = run_dir(spark, "lof_genome_run")
    run = R.chromosome_run(spark, records, headers, root)
    return R.genome_merge(spark, headers, root, run.chroms).summary


def lof_merge_saved_stages(spark: SparkSession, d: str) -> DataFrame:
    """Genome-wide outputs from saved per-chromosome stages only (no shard is read by the merge)."""
    records, headers = _rh(spark, d)
    root = run_dir(spark, "lof_merge_saved_stages")
    run = R.chromosome_run(spark, records, headers, root, exports=False)
    return R.genome_merge(spark, headers, root, run.chroms, write_variants=False).summary


def union_lof_variants(spark: SparkSession, d: str) -> DataFrame:
    """Genome-wide LoF rows with calls on shared samples, written as one table."""
    lines, root = _lof_stage(spark, d, LofOptions(), "union_lof_variants")
    headers = T.vcf_headers(spark, d)
    out = f"{root}/allchr_lof_variants"
    shared = R.shared_positions(spark, headers, f"{root}/shared_samples")
    R.union_lof_variants(lines, headers, shared).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def export_summary_tsv_job(spark: SparkSession, d: str) -> DataFrame:
    """Write the per-chromosome summaries as one gzip TSV and read the data lines back."""
    summary = lof_chromosome_run(spark, d)
    out = run_dir(spark, "export_summary_tsv") + "/summary_tsv"
    export_summary_tsv(spark, summary, out)
    return read_summary_tsv(spark, out)


def export_matrix_tsv_job(spark: SparkSession, d: str) -> DataFrame:
    """Write each chromosome's 0/1/2 matrix as gzip TSV and read the gene lines back."""
    records, headers = _rh(spark, d)
    root = run_dir(spark, "export_matrix_tsv")
    R.chromosome_run(spark, records, headers, root)
    return read_matrix_tsv(spark, f"{root}/genotypes_tsv")


def refresh_chromosomes(spark: SparkSession, d: str, root: str = "out/run_a", rebuild: str = "none") -> DataFrame:
    """Reuse or rebuild decision per chromosome and stage from an output listing."""
    return refresh_plan(spark, T.output_listing(spark, d), root, None, rebuild)


def gene_counts_chromosome_upsert(spark: SparkSession, d: str, chrom: str = "1") -> DataFrame:
    """Replace one rebuilt chromosome's rows in the saved genome-wide counts."""
    from lofspark.plans.upsert import upsert_chromosome

    records, headers = _rh(spark, d)
    root = run_dir(spark, "gene_counts_chromosome_upsert")
    run = R.chromosome_run(spark, records, headers, root, exports=False)
    R.genome_merge(spark, headers, root, run.chroms, write_variants=False, exports=False)
    return upsert_chromosome(spark, records, headers, root, chrom, run.chroms)


# ---------------------------------------------------------------- delivery checks


def filter_status_counts(spark: SparkSession, d: str) -> DataFrame:
    """Used lines per chromosome and FILTER text."""
    return Q.filter_status_counts(T.vcf_records(spark, d))


def sample_call_rate(spark: SparkSession, d: str) -> DataFrame:
    """Per chromosome and person, the share of used sites with a call."""
    records, headers = _rh(spark, d)
    return Q.sample_call_rate(records, headers)


def site_call_rate(spark: SparkSession, d: str) -> DataFrame:
    """Per used site, the share of people with a call."""
    records, headers = _rh(spark, d)
    return Q.site_call_rate(records, headers)


def sample_sex_check(spark: SparkSession, d: str) -> DataFrame:
    """Per sample, chrX heterozygosity and chrY call rate, and the sex they suggest."""
    records, headers = _rh(spark, d)
    return Q.sample_sex_check(records, headers)


def sparse_nonref_genotypes(spark: SparkSession, d: str) -> DataFrame:
    """Only the het, hom-alt and missing calls of every used line."""
    records, headers = _rh(spark, d)
    return Q.sparse_nonref_genotypes(records, headers)


def info_allele_count_check(spark: SparkSession, d: str) -> DataFrame:
    """Lines whose INFO AC/AN disagree with their calls."""
    records, headers = _rh(spark, d)
    return Q.info_allele_count_check(records, headers)


def duplicate_variant_lines(spark: SparkSession, d: str) -> DataFrame:
    """Variants on more than one distinct line, and whether the copies agree."""
    return Q.duplicate_variant_lines(T.vcf_records(spark, d))


def redelivery_diff(spark: SparkSession, d: str) -> DataFrame:
    """Lines added, removed or changed by a batch's newest version."""
    return Q.redelivery_diff(T.vcf_records(spark, d))


def shard_validation_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Per-shard validation report; malformed lines are written to a quarantine table."""
    records, headers = _rh(spark, d)
    report, quarantine = Q.shard_validation(records, headers, T.shard_manifest(spark, d))
    quarantine.write.mode("errorifexists").parquet(run_dir(spark, "shard_validation_quarantine") + "/quarantine")
    return report
