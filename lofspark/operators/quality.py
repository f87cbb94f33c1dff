"""Delivery and call-quality checks over raw shard lines.

Per-line measures are computed inside each row (the packed calls are
never shuffled); only narrow per-line results or sparse call rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.operators.annotations import arity_rejects
from lofspark.operators.burden import absent_calls, named_calls
from lofspark.sources.scan import explode_calls
from lofspark.session import broadcast_if_small, checkpoint_root
from lofspark.sources.headers import chrom_header_lines, file_rosters, sample_roster
from lofspark.sources.shards import (
    chrom_order,
    complete,
    current_lines,
    keep_used,
    pick_used,
    shard_batch,
    shard_chrom,
    shard_files,
    shard_version,
    USED_LINES_SQL,
    strip_chr,
    used_line_keys,
    used_rows,
    variant_id,
)

def _file_sizes(headers: DataFrame) -> DataFrame:
    return broadcast_if_small(file_rosters(headers).select("shard_file", F.col("n_samples").alias("file_n")))


def filter_status_counts(records: DataFrame) -> DataFrame:
    """Used lines per chromosome and FILTER text as written (one scan, narrow rows only)."""
    keyed = complete(current_lines(records)).select(
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        "shard_file",
        "line_no",
        strip_chr(F.col("chrom")).alias("chrom"),
        "filter",
    )
    return pick_used(keyed).groupBy("chrom", "filter").agg(F.count("*").alias("n_lines"))


def _called_count(calls: Column, n: Column) -> Column:
    """Calls with a defined genotype among the first ``n`` positions."""
    named = F.slice(F.split(calls, "\t", -1), 1, n)
    return F.size(F.filter(named, lambda c: G.gt_alleles(G.raw_gt(c)).isNotNull()))


def site_call_rate(records: DataFrame, headers: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per used line: roster length of its file, called samples and call rate."""
    lines = complete(current_lines(records)).join(_file_sizes(headers), "shard_file", "left")
    per_line = lines.select(
        "shard_file",
        "line_no",
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        strip_chr(F.col("chrom")).alias("chrom"),
        F.coalesce(F.col("file_n"), F.lit(0)).cast("long").alias("n_samples"),
        _called_count(F.col("calls"), F.coalesce(F.col("file_n"), F.lit(0))).cast("long").alias("n_called"),
    )
    used = pick_used(per_line)
    rate = F.try_divide(F.col("n_called").cast("double"), F.col("n_samples").cast("double"))
    return used.select(
        "variant_id", "chrom", "n_samples", "n_called", rate.alias("call_rate"), (rate < threshold).alias("low")
    )


def used_calls(records: DataFrame, chroms: list[str] | None = None) -> DataFrame:
    """Non-reference and missing calls of used lines, plus one marker row per used line.

    A narrow read finds the used line of each variant id, so calls are exploded
    where their line is read and never move (reference calls drop at once,
    except position 0, kept as the line's marker carrying ``n_calls``).
    """
    lines = used_rows(complete(current_lines(records, chroms))).where(F.col("line_no").isNotNull()).select(
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        "shard_file",
        "line_no",
        strip_chr(F.col("chrom")).alias("chrom"),
        F.size(F.split("calls", "\t", -1)).alias("n_calls"),
        "calls",
    )
    carry = ["variant_id", "shard_file", "line_no", "chrom", "n_calls"]
    exploded = explode_calls(lines, carry).withColumn("raw_gt", G.raw_gt(F.col("call")))
    return (
        exploded.where(~G.is_plain_ref(F.col("raw_gt")) | (F.col("sample_idx") == 0))
        .withColumn("cls", G.call_class(G.gt_alleles(F.col("raw_gt"))))
        .drop("call")
    )


def used_call_rows(records: DataFrame, chroms: list[str] | None = None) -> DataFrame:
    """``used_calls``, checkpointed because callers read them several times."""
    checkpoint_root(records.sparkSession)
    return used_calls(records, chroms).checkpoint(eager=True)


def sample_call_rate(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Per chromosome and roster sample: used lines, lines with a call, and the rate.

    Only missing calls are counted per sample; samples a line lacks count as
    missing (only irregular lines are expanded against the roster).
    """
    used = used_call_rows(records)
    markers = used.where(F.col("sample_idx") == 0)
    missing = named_calls(used.where(F.col("cls") == G.NO_CALL), headers).select("chrom", "variant_id", "sample_id")
    absent = absent_calls(markers, headers, ["chrom", "variant_id", "shard_file", "line_no"]).select(
        "chrom", "variant_id", "sample_id"
    )
    per_sample = (
        missing.unionByName(absent)
        .groupBy("chrom", "sample_id")
        .agg(F.countDistinct("variant_id").alias("n_missing"))
    )
    sites = markers.groupBy("chrom").agg(F.count("*").alias("n_sites"))
    roster = sample_roster(headers).select("chrom", "sample_id").distinct()
    out = roster.join(sites, "chrom", "left").join(per_sample, ["chrom", "sample_id"], "left")
    n_sites = F.coalesce(F.col("n_sites"), F.lit(0)).cast("long")
    n_called = (n_sites - F.coalesce(F.col("n_missing"), F.lit(0))).cast("long")
    return out.select(
        "chrom",
        "sample_id",
        n_sites.alias("n_sites"),
        n_called.alias("n_called"),
        F.try_divide(n_called.cast("double"), n_sites.cast("double")).alias("call_rate"),
    )


def sample_sex_check(
    records: DataFrame, headers: DataFrame, y_call_min: float = 0.5, x_het_max: float = 0.05
) -> DataFrame:
    """Per sample on the X or Y roster: chrX heterozygosity and chrY call rate, and the sex they suggest.

    Over used lines of X and Y: ``x_het_rate`` is heterozygous calls over
    called X sites, ``y_call_rate`` called Y sites over Y sites. A sample is
    ``XY`` when ``y_call_rate >= y_call_min`` and ``x_het_rate <= x_het_max``,
    ``XX`` when ``y_call_rate < y_call_min`` and ``x_het_rate > x_het_max``,
    otherwise ``check``: a roster swap or a poorly covered sample.
    """
    used = used_call_rows(records, ["X", "Y"])
    markers = used.where(F.col("sample_idx") == 0)
    named = named_calls(used.where(F.col("cls").isin(G.NO_CALL, G.HET)), headers).select(
        "chrom", "variant_id", "sample_id", "cls"
    )
    absent = absent_calls(markers, headers, ["chrom", "variant_id", "shard_file", "line_no"]).select(
        "chrom", "variant_id", "sample_id", "cls"
    )
    per = named.unionByName(absent).groupBy("sample_id").agg(
        F.countDistinct(F.when((F.col("chrom") == "X") & (F.col("cls") == G.NO_CALL), F.col("variant_id"))).alias("x_missing"),
        F.countDistinct(F.when((F.col("chrom") == "X") & (F.col("cls") == G.HET), F.col("variant_id"))).alias("x_het"),
        F.countDistinct(F.when((F.col("chrom") == "Y") & (F.col("cls") == G.NO_CALL), F.col("variant_id"))).alias("y_missing"),
    )
    sites = markers.groupBy("chrom").agg(F.count("*").alias("n"))
    n_x = F.coalesce(F.first(F.when(F.col("chrom") == "X", F.col("n")), ignorenulls=True), F.lit(0))
    n_y = F.coalesce(F.first(F.when(F.col("chrom") == "Y", F.col("n")), ignorenulls=True), F.lit(0))
    totals = sites.agg(n_x.alias("x_sites"), n_y.alias("y_sites")).first()
    x_sites, y_sites = int(totals["x_sites"]), int(totals["y_sites"])
    # A sample missing from a chromosome's roster has no call on any of its lines.
    samples = (
        sample_roster(headers)
        .where(F.col("chrom").isin("X", "Y"))
        .groupBy("sample_id")
        .agg(
            F.max(F.col("chrom") == "X").alias("on_x"),
            F.max(F.col("chrom") == "Y").alias("on_y"),
        )
    )
    zero = F.lit(0).cast("long")
    out = samples.join(per, "sample_id", "left").select(
        "sample_id",
        F.lit(x_sites).cast("long").alias("x_sites"),
        F.when(F.col("on_x"), F.lit(x_sites) - F.coalesce("x_missing", zero)).otherwise(0).cast("long").alias("x_called"),
        F.coalesce("x_het", zero).cast("long").alias("x_het"),
        F.lit(y_sites).cast("long").alias("y_sites"),
        F.when(F.col("on_y"), F.lit(y_sites) - F.coalesce("y_missing", zero)).otherwise(0).cast("long").alias("y_called"),
    )
    x_rate = F.try_divide(F.col("x_het").cast("double"), F.col("x_called").cast("double"))
    y_rate = F.try_divide(F.col("y_called").cast("double"), F.col("y_sites").cast("double"))
    out = out.withColumn("x_het_rate", x_rate).withColumn("y_call_rate", y_rate)
    sex = (
        F.when((F.col("y_call_rate") >= y_call_min) & (F.col("x_het_rate") <= x_het_max), "XY")
        .when((F.col("y_call_rate") < y_call_min) & (F.col("x_het_rate") > x_het_max), "XX")
        .otherwise("check")
    )
    return out.withColumn("inferred_sex", sex)


def sparse_nonref_genotypes(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Het, hom-alt and missing calls of every used line, by variant and sample id."""
    used = used_call_rows(records).where(F.col("cls") != G.REF)
    return named_calls(used, headers).select("variant_id", "sample_id", "cls", "raw_gt")


def info_value(info: Column, key: str) -> Column:
    """Value of an INFO key (first occurrence); null when absent or a bare flag."""
    pat = r"(?:^|;)" + key + r"=([^;]*)"
    return F.when(info.rlike(r"(^|;)" + key + "="), F.regexp_extract(info, pat, 1))


def info_allele_count_check(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines whose INFO AC or AN disagree with counts recomputed from their named calls.

    Calls are exploded and counted per line and allele index with map-side
    partial aggregation (all calls of a row sit in one task, so only a few
    rows per line are shuffled). A row loaded k times contributes k times;
    dividing by its copy count, taken from a narrow aggregate, gives the
    counts of the distinct line exactly, without shuffling the calls.
    """
    lines = records.where(F.col("calls").isNotNull()).join(_file_sizes(headers), "shard_file", "left")
    # Without a format, a line's sample values can't be read as genotypes.
    calls = lines.where(F.col("format").isNotNull()).select(
        "shard_file",
        "line_no",
        F.coalesce(F.col("file_n"), F.lit(0)).alias("file_n"),
        F.posexplode(F.split("calls", "\t", -1)).alias("k", "call"),
    ).where(F.col("k") < F.col("file_n"))
    gt = G.raw_gt(F.col("call"))
    called = calls.select("shard_file", "line_no", G.gt_alleles(gt).alias("gt")).where(F.col("gt").isNotNull())
    per_allele = (
        called.select("shard_file", "line_no", F.explode("gt").alias("a"))
        .groupBy("shard_file", "line_no", "a")
        .agg(F.count("*").alias("n"))
    )
    copies = records.where(F.col("calls").isNotNull()).groupBy("shard_file", "line_no").agg(F.count("*").alias("copies"))
    counted = (
        per_allele.join(copies, ["shard_file", "line_no"])
        .groupBy("shard_file", "line_no")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("a", (F.col("n") / F.col("copies")).cast("long")))).alias("m"),
            (F.sum("n") / F.max("copies")).cast("long").alias("calc_an"),
        )
    )
    info = records.where(F.col("calls").isNotNull()).select(
        "shard_file",
        "line_no",
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        info_value(F.col("info"), "AC").alias("info_ac"),
        info_value(F.col("info"), "AN").try_cast("long").alias("info_an"),
        F.size(F.split("alt", ",", -1)).alias("n_alt"),
    ).dropDuplicates(["shard_file", "line_no"])
    out = info.join(counted, ["shard_file", "line_no"], "left").select(
        "shard_file",
        "line_no",
        "variant_id",
        "info_ac",
        F.array_join(
            F.transform(
                F.sequence(F.lit(1), F.col("n_alt")),
                lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0)).cast("string"),
            ),
            ",",
        ).alias("calc_ac"),
        "info_an",
        F.coalesce(F.col("calc_an"), F.lit(0)).cast("long").alias("calc_an"),
    )
    bad = (
        F.col("info_ac").isNull()
        | F.col("info_an").isNull()
        | (F.col("info_ac") != F.col("calc_ac"))
        | (F.col("info_an") != F.col("calc_an"))
    )
    return out.where(bad)


def duplicate_variant_lines(records: DataFrame) -> DataFrame:
    """Variant ids on two or more distinct lines, their files, and whether all copies agree.

    Copies are compared by a digest of their content columns, so only
    narrow rows are shuffled.
    """
    content = F.sha2(
        F.to_json(F.struct("chrom", "pos", "id", "ref", "alt", "qual", "filter", "info", "format", "calls")), 256
    )
    lines = records.select(
        "shard_file",
        "line_no",
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        content.alias("digest"),
    ).dropDuplicates(["shard_file", "line_no"])
    return (
        lines.groupBy("variant_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.array_sort(F.collect_set("shard_file")).alias("files"),
            (F.countDistinct("digest") == 1).alias("identical"),
        )
        .where(F.col("n_lines") >= 2)
    )


def redelivery_diff(records: DataFrame) -> DataFrame:
    """Lines added, removed or changed by the newest version of a redelivered batch.

    Lines are matched by variant id and occurrence (k-th line of that id in
    a file by line number). Content is compared through a digest of the
    compared columns, so the packed calls never move.
    """
    content = F.sha2(F.to_json(F.struct("filter", "qual", "info", "format", "calls")), 256)
    lines = records.select(
        "shard_file",
        "line_no",
        shard_chrom(F.col("shard_file")).alias("chrom"),
        shard_batch(F.col("shard_file")).alias("batch"),
        shard_version(F.col("shard_file")).alias("version"),
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        "filter",
        content.alias("digest"),
    ).dropDuplicates(["shard_file", "line_no"])
    versions = shard_files(records).groupBy("chrom", "batch").agg(
        F.sort_array(F.collect_set("version"), asc=False).alias("vs")
    ).where(F.size("vs") >= 2).select("chrom", "batch", F.get("vs", 0).alias("new_v"), F.get("vs", 1).alias("old_v"))
    pick = broadcast_if_small(versions)
    occ = Window.partitionBy("shard_file", "variant_id").orderBy("line_no")
    sided = lines.join(pick, ["chrom", "batch"]).where(
        (F.col("version") == F.col("new_v")) | (F.col("version") == F.col("old_v"))
    ).withColumn("occurrence", F.row_number().over(occ).cast("int"))
    new = sided.where(F.col("version") == F.col("new_v")).select(
        "chrom", "batch", "variant_id", "occurrence", F.col("filter").alias("new_filter"), F.col("digest").alias("nd")
    )
    old = sided.where(F.col("version") == F.col("old_v")).select(
        "chrom", "batch", "variant_id", "occurrence", F.col("filter").alias("old_filter"), F.col("digest").alias("od")
    )
    both = new.join(old, ["chrom", "batch", "variant_id", "occurrence"], "full_outer")
    change = (
        F.when(F.col("od").isNull(), "added")
        .when(F.col("nd").isNull(), "removed")
        .when(F.col("nd") != F.col("od"), "changed")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "chrom", "batch", "variant_id", "occurrence", "change", "old_filter", "new_filter"
    )


def latest_shard_versions(manifest: DataFrame) -> DataFrame:
    """Per chromosome and batch: the current file, when it was first listed, and what it supersedes."""
    files = manifest.groupBy("shard_file", "chrom", "batch", "version").agg(
        F.min("listed_at").alias("first_listed_at")
    )
    per_batch = files.groupBy("chrom", "batch").agg(
        F.max(F.struct("version", "shard_file", "first_listed_at")).alias("top"),
        F.collect_list(F.struct("version", "shard_file")).alias("all"),
    )
    return per_batch.select(
        "chrom",
        "batch",
        F.col("top.shard_file").alias("shard_file"),
        F.col("top.version").alias("version"),
        F.col("top.first_listed_at").alias("first_listed_at"),
        F.array_sort(
            F.array_distinct(
                F.transform(F.filter("all", lambda x: x["version"] < F.col("top.version")), lambda x: x["shard_file"])
            )
        ).alias("superseded"),
    )


def shard_validation(records: DataFrame, headers: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-shard report and the quarantined lines (truncated or wrong call width).

    Returns ``(report, quarantine)``.
    """
    sizes = _file_sizes(headers)
    per_row = records.select(
        "shard_file",
        "line_no",
        (F.col("format").isNull() | F.col("calls").isNull()).alias("truncated"),
        F.col("calls").isNotNull().alias("has_calls"),
        F.size(F.split("calls", "\t", -1)).alias("n_calls"),
    )
    lines = per_row.join(sizes, "shard_file", "left").groupBy("shard_file", "line_no").agg(
        F.count("*").alias("copies"),
        F.first("truncated").alias("truncated"),
        F.first("has_calls").alias("has_calls"),
        F.first("n_calls").alias("n_calls"),
        F.first("file_n").alias("file_n"),
    )
    wrong_width = F.col("has_calls") & (F.col("n_calls") != F.coalesce(F.col("file_n"), F.lit(0)))
    quarantine = lines.where(F.col("truncated") | wrong_width).select(
        "shard_file",
        "line_no",
        F.when(F.col("truncated"), "truncated").otherwise("wrong_width").alias("reason"),
    )
    rejects = arity_rejects(records).groupBy("shard_file").agg(F.count("*").alias("annotation_rejects"))
    per_file = lines.groupBy("shard_file").agg(
        F.count("*").alias("data_lines"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(F.col("truncated")).alias("truncated_lines"),
        F.count_if(wrong_width).alias("width_errors"),
    )
    listed = manifest.groupBy("shard_file").agg(F.max("declared_lines").alias("declared_lines"))
    has_header = chrom_header_lines(headers).select("shard_file", F.lit(True).alias("has_header"))
    names = (
        per_file.select("shard_file")
        .unionByName(listed.select("shard_file"))
        .unionByName(headers.select("shard_file"))
        .distinct()
    )
    out = (
        names.join(per_file, "shard_file", "left")
        .join(listed.withColumn("in_manifest", F.lit(True)), "shard_file", "left")
        .join(has_header, "shard_file", "left")
        .join(rejects, "shard_file", "left")
    )
    zero = F.lit(0).cast("long")
    report = out.select(
        "shard_file",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("repeated_rows", zero).cast("long").alias("repeated_rows"),
        "declared_lines",
        F.coalesce("truncated_lines", zero).alias("truncated_lines"),
        F.coalesce("width_errors", zero).alias("width_errors"),
        F.coalesce("annotation_rejects", zero).alias("annotation_rejects"),
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
        F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
    )
    ok = (
        F.col("has_header")
        & F.col("in_manifest")
        & F.coalesce(F.col("declared_lines") == F.col("data_lines"), F.lit(False))
        & (F.col("repeated_rows") == 0)
        & (F.col("truncated_lines") == 0)
        & (F.col("width_errors") == 0)
        & (F.col("annotation_rejects") == 0)
    )
    return report.withColumn("ok", ok), quarantine


def symbol_chromosomes(transcripts: DataFrame, chrom_of_line: DataFrame) -> DataFrame:
    """Non-empty gene symbols named on two or more chromosomes."""
    rows = transcripts.where(F.col("gene_symbol") != "").select("shard_file", "line_no", "gene_symbol").distinct()
    rows = rows.join(chrom_of_line, ["shard_file", "line_no"])
    per = rows.groupBy("gene_symbol").agg(
        F.collect_set(F.struct(chrom_order(F.col("chrom")).alias("r"), F.col("chrom").alias("c"))).alias("cs"),
        F.count("*").alias("n_lines"),
    )
    return per.where(F.size("cs") >= 2).select(
        "gene_symbol", F.transform(F.array_sort("cs"), lambda x: x["c"]).alias("chroms"), "n_lines"
    )


# Reference SQL (DuckDB): used lines per chromosome and FILTER text.
FILTER_STATUS_COUNTS_SQL = (
    "WITH used AS (" + USED_LINES_SQL + ")\n"
    "SELECT regexp_replace(chrom, '^chr', '') AS chrom, filter, count(*) AS n_lines FROM used GROUP BY ALL"
)

# Reference SQL (DuckDB): variant ids on two or more distinct lines and whether the copies agree.
DUPLICATE_VARIANT_LINES_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM vcf_records),
k AS (
    SELECT regexp_replace(chrom, '^chr', '') || ':' || CAST(pos AS VARCHAR) || ':' || ref || ':' || alt AS variant_id, *
    FROM l
)
SELECT variant_id, count(*) AS n_lines, list_sort(list_distinct(list(shard_file))) AS files,
    count(DISTINCT (chrom, pos, id, ref, alt, qual, filter, info, format, calls)) = 1 AS identical
FROM k GROUP BY variant_id HAVING count(*) >= 2
"""

# Reference SQL (DuckDB): per used line, roster length, called samples and call rate (threshold 0.9).
SITE_CALL_RATE_SQL = (
    "WITH used AS (" + USED_LINES_SQL + "),\n"
    r"""rosters AS (
    SELECT shard_file, max(len(string_split(line, chr(9))) - 9) AS n
    FROM vcf_headers WHERE starts_with(line, '#CHROM') GROUP BY shard_file
),
per AS (
    SELECT u.variant_id, regexp_replace(u.chrom, '^chr', '') AS chrom, CAST(coalesce(r.n, 0) AS BIGINT) AS n_samples,
        CAST(len(list_filter(
            string_split(u.calls, chr(9))[1:coalesce(r.n, 0)],
            lambda c: list_bool_and(list_transform(regexp_split_to_array(split_part(c, ':', 1), '[/|]'),
                                                   lambda a: try_cast(a AS INTEGER) IS NOT NULL))
        )) AS BIGINT) AS n_called
    FROM used u LEFT JOIN rosters r USING (shard_file)
)
SELECT variant_id, chrom, n_samples, n_called,
    CAST(n_called AS DOUBLE) / nullif(CAST(n_samples AS DOUBLE), 0) AS call_rate,
    CAST(n_called AS DOUBLE) / nullif(CAST(n_samples AS DOUBLE), 0) < 0.9 AS low
FROM per
"""
)
