"""Transcript consequences, severity ranking and the worst canonical record per gene.

All records of a line live in that line's row, so picking the worst
canonical transcript per gene is done inside the row with higher-order array
functions: no grouping shuffle is needed, however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lofspark.functions import vep as V
from lofspark.functions.terms import LOF_TERMS
from lofspark.operators.annotations import FieldIndex

# Rank used for records whose terms are all outside the severity list: after every listed term.
_UNRANKED = 1_000_000


def transcript_records(fields: Column, idx: FieldIndex) -> Column:
    """Typed transcript records of one line: ``array<struct>``, annotation order kept."""

    def build(f: Column, i: Column) -> Column:
        terms = V.consequence_terms(idx.text(f, "consequence"))
        rank = V.term_rank(terms)
        polyphen = V.prediction_parts(idx.text(f, "polyphen"))[0]
        return F.struct(
            i.cast("int").alias("record_idx"),
            idx.text(f, "feature_type").alias("feature_type"),
            idx.text(f, "allele").alias("variant_allele"),
            terms.alias("consequence_terms"),
            rank.alias("term_rank"),
            V.term_at(rank).alias("most_severe_consequence"),
            idx.text(f, "symbol").alias("gene_symbol"),
            idx.text(f, "gene").alias("gene_id"),
            idx.text(f, "symbol_source").alias("gene_symbol_source"),
            idx.text(f, "feature").alias("transcript_id"),
            idx.text(f, "ensp").alias("protein_id"),
            F.when(idx.text(f, "canonical") == "YES", 1).otherwise(0).alias("canonical"),
            idx.text(f, "hgvsc").alias("hgvsc"),
            idx.text(f, "lof").alias("lof"),
            idx.text(f, "lof_filter").alias("lof_filter"),
            idx.text(f, "lof_flags").alias("lof_flags"),
            idx.text(f, "lof_info").alias("lof_info"),
            polyphen.alias("polyphen_prediction"),
            V.prediction_parts(idx.text(f, "sift"))[0].alias("sift_prediction"),
        )

    return F.filter(F.transform(fields, build), lambda r: r["feature_type"] == "Transcript")


def _rank_key(r: Column) -> Column:
    return F.struct(
        V.lof_tier(r["lof"], r["lof_flags"]).alias("t"),
        F.coalesce(r["term_rank"], F.lit(_UNRANKED)).alias("c"),
        V.polyphen_tier(r["polyphen_prediction"]).alias("p"),
        r["record_idx"].alias("i"),
    )


def worst_canonical_by_gene(transcripts: Column) -> Column:
    """Per gene symbol (blank included), the canonical transcript record with the smallest
    (LoF tier, term rank, PolyPhen tier, record index); genes in first-seen order."""
    canon = F.filter(transcripts, lambda r: r["canonical"] == 1)
    ranked = F.transform(canon, lambda r: F.struct(_rank_key(r).alias("key"), r.alias("rec")))
    genes = F.array_distinct(F.transform(canon, lambda r: r["gene_symbol"]))
    return F.transform(
        genes,
        lambda g: F.array_min(F.filter(ranked, lambda x: x["rec"]["gene_symbol"] == g))["rec"],
    )


def is_hc_lof(rec: Column) -> Column:
    return V.hc_lof(rec["lof"], rec["lof_flags"])


def is_hgnc(rec: Column) -> Column:
    return rec["gene_symbol_source"] == "HGNC"


def is_lof_term(rec: Column) -> Column:
    return rec["most_severe_consequence"].isin(LOF_TERMS)


def with_site(worst: Column) -> Column:
    return F.transform(worst, lambda r: r.withField("variant_site", V.variant_site(r["hgvsc"])))


def distinct_by_site(worst: Column) -> Column:
    """Keep one record per coding site (null sites form one group): an HGNC symbol
    first, then the smaller symbol, then the smaller record index."""
    sited = with_site(worst)
    ranked = F.transform(
        sited,
        lambda r: F.struct(
            F.struct(
                F.when(r["gene_symbol_source"] == "HGNC", 0).otherwise(1).alias("h"),
                r["gene_symbol"].alias("g"),
                r["record_idx"].alias("i"),
            ).alias("key"),
            r.alias("rec"),
        ),
    )
    sites = F.array_distinct(F.transform(sited, lambda r: r["variant_site"]))
    return F.transform(
        sites,
        lambda s: F.array_min(F.filter(ranked, lambda x: x["rec"]["variant_site"].eqNullSafe(s)))["rec"],
    )


def select_lof(worst: Column, mode: str = "eager", allow_all_ids: bool = False) -> Column:
    """The worst-per-gene records a run keeps.

    ``eager``: unflagged HC; then official (HGNC) symbols only, or with
    ``allow_all_ids`` one record per coding site. ``deferred``: records whose
    most severe term is a LoF term, before confidence filters.
    """
    if mode == "eager":
        kept = F.filter(worst, is_hc_lof)
    elif mode == "deferred":
        kept = F.filter(worst, is_lof_term)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'eager' or 'deferred'")
    if allow_all_ids:
        return distinct_by_site(kept)
    return with_site(F.filter(kept, is_hgnc))


def transcript_rows(lines: DataFrame, idx: FieldIndex) -> DataFrame:
    """One row per transcript record of each line (lines need ``vep_fields`` and ``variant_id``)."""
    return lines.select(
        "shard_file",
        "line_no",
        "variant_id",
        F.explode(transcript_records(F.col("vep_fields"), idx)).alias("r"),
    ).select("shard_file", "line_no", "variant_id", "r.*")
