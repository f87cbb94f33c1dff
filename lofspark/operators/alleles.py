"""Variants one alternate allele at a time, and what each person carries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.functions import vep as V
from lofspark.functions.arrays import bound, common_prefix
from lofspark.operators.annotations import FieldIndex, with_annotation
from lofspark.sources import tables as T
from lofspark.sources.catalog import ShardCatalog, roster_by_digest, select_current
from lofspark.sources.headers import sample_roster
from lofspark.sources.shards import complete, strip_chr, used_rows, variant_id

AUTOSOMES = [str(c) for c in range(1, 23)]
MEASURES = ["n_het", "n_hom_alt", "n_singletons", "het_hom", "ti_tv", "ins_del"]


def shortest_form(pos: Column, ref: Column, alt: Column) -> Column:
    """(``pos``, ``ref``, ``alt``) without letters that both alleles share at their end, then at their start.

    One letter of each stays. Alleles with anything but A, C, G, T and N stay as written.
    """

    def letters(text: Column) -> Column:
        return F.split(text, "")

    def one_less(a: Column, b: Column) -> Column:
        return F.least(F.length(a), F.length(b)) - 1

    def cut(at_end: Column) -> Column:
        r, a = (F.substring(t, F.lit(1), F.length(t) - at_end) for t in (ref, alt))
        return bound(F.struct(r.alias("r"), a.alias("a")), lambda x: start_cut(x["r"], x["a"]))

    def start_cut(r: Column, a: Column) -> Column:
        shared = common_prefix(letters(r), letters(a), one_less(r, a))
        return bound(
            shared,
            lambda n: F.struct(
                (pos + n).cast("int").alias("pos"),
                F.substring(r, n + 1, F.length(r)).alias("ref"),
                F.substring(a, n + 1, F.length(a)).alias("alt"),
            ),
        )

    at_end = common_prefix(F.reverse(letters(ref)), F.reverse(letters(alt)), one_less(ref, alt))
    plain = ref.rlike("^[ACGTN]+$") & alt.rlike("^[ACGTN]+$")
    return F.when(plain, bound(at_end, cut)).otherwise(F.struct(pos.cast("int").alias("pos"), ref.alias("ref"), alt.alias("alt")))


def _lof_genes(fields: Column, idx: FieldIndex) -> Column:
    """(gene symbol, allele number) of each canonical record with unflagged high LoF confidence."""
    hits = F.filter(
        fields,
        lambda f: (idx.text(f, "feature_type") == "Transcript") & (idx.text(f, "canonical") == "YES") & V.hc_lof(idx.text(f, "lof"), idx.text(f, "lof_flags")),
    )
    return F.transform(hits, lambda f: F.struct(idx.text(f, "symbol").alias("gene"), idx.text(f, "allele_num").try_cast("int").alias("allele")))


def split_alleles(records: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per used line and alternate allele, with the allele's own counts and LoF genes.

    ``ac`` and ``n_hom`` count the allele's occurrences and the calls that hold nothing else; ``an`` counts all
    alleles called on the line. Everything is worked out inside the line's row.
    """
    catalog = ShardCatalog.build(records, headers)
    current = catalog.latest()
    lines = used_rows(complete(select_current(records, catalog))).join(catalog.file_facts(records.sparkSession), "shard_file")
    idx = FieldIndex(catalog.field_list(current))
    annotated = with_annotation(lines)
    valid = F.col("info").contains("|HC") & F.col("vep_repaired").isNotNull() & (F.col("n_bad") == 0)
    alternates = F.split("alt", ",", -1)
    # Generators keep the genotypes and the annotation from being worked out again for each allele.
    per_line = annotated.select(
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        strip_chr(F.col("chrom")).alias("chrom"),
        "pos",
        "ref",
        alternates.alias("alternates"),
        F.inline(
            F.array(
                F.struct(
                    G.distinct_genotypes(F.col("calls"), F.coalesce("file_n", F.lit(0))).alias("genotypes"),
                    F.when(valid, _lof_genes(F.col("vep_fields"), idx)).alias("hits"),
                )
            )
        ),
    )
    split = per_line.select("*", F.posexplode("alternates").alias("at", "allele")).withColumn("allele_num", (F.col("at") + 1).cast("int"))
    number = F.col("allele_num")
    only = lambda gt: F.when((F.array_min(gt) == number) & (F.array_max(gt) == number), 1).otherwise(0)
    genes = F.transform(F.filter("hits", lambda h: h["allele"] == number), lambda h: h["gene"])
    return split.select(
        "variant_id",
        "allele_num",
        "chrom",
        shortest_form(F.col("pos"), F.col("ref"), F.col("allele")).alias("short"),
        G.allele_total(F.col("genotypes"), lambda gt: F.size(F.filter(gt, lambda a: a == number))).alias("ac"),
        G.allele_total(F.col("genotypes"), F.size).alias("an"),
        G.allele_total(F.col("genotypes"), only).alias("n_hom"),
        F.coalesce(F.array_sort(F.array_distinct(genes)), F.array().cast("array<string>")).alias("lof_genes"),
    ).select("variant_id", "allele_num", "chrom", "short.pos", "short.ref", "short.alt", "ac", "an", "n_hom", "lof_genes")


def autosomal_sites(records: DataFrame, catalog: ShardCatalog) -> DataFrame:
    """Used lines of chromosomes 1 to 22 that pass all filters and have one alternate allele."""
    lines = used_rows(complete(select_current(records, catalog, AUTOSOMES)))
    return lines.where((F.col("filter") == "PASS") & ~F.col("alt").contains(","))


def _site_kind(ref: Column, alt: Column) -> Column:
    pair = F.concat(F.least(ref, alt), F.greatest(ref, alt))
    exchange = ref.rlike("^[ACGT]$") & alt.rlike("^[ACGT]$") & (ref != alt)
    return (
        F.when(exchange & pair.isin("AG", "CT"), "transition")
        .when(exchange, "transversion")
        .when(F.length(alt) > F.length(ref), "insertion")
        .when(F.length(alt) < F.length(ref), "deletion")
    )


def carried_variants(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Per person on an autosomal roster, how many variants of each kind they carry.

    One pass over the calls: only those with an alternate allele leave their line, and they are summed per roster
    position before names are attached.
    """
    catalog = ShardCatalog.build(records, headers)
    spark = records.sparkSession
    lines = autosomal_sites(records, catalog).join(catalog.file_facts(spark), "shard_file").join(catalog.file_digests(spark), "shard_file")
    called = F.transform(
        F.slice(F.split("calls", "\t", -1), F.lit(1), F.coalesce("file_n", F.lit(0))), lambda c, i: F.struct(i.alias("sample_idx"), G.raw_gt(c).alias("text"))
    )
    carried = F.filter(called, lambda c: ~G.is_plain_ref(c["text"]) & G.is_called(c["text"]))
    parsed = F.transform(carried, lambda c: F.struct(c["sample_idx"].alias("sample_idx"), G.gt_alleles(c["text"]).alias("gt")))
    alternate = lambda gt: F.size(F.filter(gt, lambda a: a > 0))
    site = bound(
        parsed,
        lambda all_calls: F.struct(
            all_calls.alias("calls"), F.aggregate(all_calls, F.lit(0), lambda n, c: n + alternate(c["gt"])).alias("alternates")
        ),
    )
    kind = _site_kind(F.upper("ref"), F.upper("alt"))
    sites = lines.select("digest", kind.alias("kind"), F.inline(F.array(site)))
    calls = sites.select("digest", "kind", "alternates", F.inline("calls")).withColumn("cls", G.call_class(F.col("gt")))
    counts = {
        "n_het": F.col("cls") == G.HET,
        "n_hom_alt": F.col("cls") == G.HOM_ALT,
        "n_singletons": (F.col("cls") == G.HET) & (F.col("alternates") == 1),
        **{f"n_{k}s": F.col("kind") == k for k in ("transition", "transversion", "insertion", "deletion")},
    }
    per_place = calls.groupBy("digest", "sample_idx").agg(*[F.count_if(test).alias(name) for name, test in counts.items()])
    named = per_place.join(roster_by_digest(headers, catalog), ["digest", "sample_idx"])
    per_sample = named.groupBy("sample_id").agg(*[F.sum(name).alias(name) for name in counts])
    people = sample_roster(headers).where(F.col("chrom").isin(AUTOSOMES)).select("sample_id").distinct()
    return people.join(per_sample, "sample_id", "left").fillna(0, subset=list(counts))


def carried_outliers(carried: DataFrame, distances: float = 4.0) -> DataFrame:
    """Measures of each person, and the names of those far from the median.

    A measure stands out if its distance from the median of all people is more than ``distances`` times the median of such distances.
    """
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    measured = carried.select(
        "sample_id",
        *MEASURES[:3],
        ratio("n_het", "n_hom_alt").alias("het_hom"),
        ratio("n_transitions", "n_transversions").alias("ti_tv"),
        ratio("n_insertions", "n_deletions").alias("ins_del"),
    )
    checkpointed = measured.checkpoint()
    middle = checkpointed.agg(*[F.median(m).alias(m) for m in MEASURES]).first()
    distance = {m: F.abs(F.col(m) - F.lit(middle[m]).cast("double")) for m in MEASURES}
    spread = checkpointed.agg(*[F.median(d).alias(m) for m, d in distance.items()]).first()
    far = [F.when(distance[m] > distances * spread[m] + 1e-9, F.lit(m)) for m in sorted(MEASURES) if spread[m]]
    outliers = F.array_compact(F.array(*far)) if far else F.array()
    return checkpointed.withColumn("outliers", outliers.cast("array<string>"))


def split_multiallelic_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each alternate allele in its shortest form, with its own counts and LoF genes."""
    return split_alleles(T.vcf_records(spark, folder), T.vcf_headers(spark, folder))


def sample_qc_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and ratios of each person's variants, and which of them are far from the cohort's median."""
    return carried_outliers(carried_variants(T.vcf_records(spark, folder), T.vcf_headers(spark, folder)))
