"""Annotation (``INFO/vep``) parsing: repair, width check, records and typed structs.

A line's annotation is a comma-joined list of records, one per allele and
feature, each holding pipe-separated fields in the order the shard header
declares. All work here happens inside each row with Spark's native string
and array functions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lofspark.functions import vep as V
from lofspark.functions.terms import (
    FEATURE_ARRAYS,
    FEATURE_ID_NAMES,
    INT_FIELDS,
    TRANSCRIPT_ONLY_FIELDS,
    TRANSCRIPT_RENAMES,
    VEP_WIDTH,
)
from lofspark.session import broadcast_if_small
from lofspark.sources.headers import vep_field_lists
from lofspark.sources.shards import distinct_lines, variant_id


def with_annotation(lines: DataFrame, repair: str = "find_replace", width: int = VEP_WIDTH) -> DataFrame:
    """Add ``vep_repaired``, ``vep_fields`` (records split into fields), ``n_records`` and ``n_bad``.

    Lines without a ``vep`` entry get nulls and ``n_bad`` 0.
    """
    repaired = _once(lines, "vep_repaired", V.repair(V.vep_value(F.col("info")), repair))
    return (
        _once(repaired, "vep_fields", V.split_fields(V.split_records(F.col("vep_repaired"))))
        .withColumn("n_records", F.size("vep_fields"))
        .withColumn("n_bad", F.coalesce(V.bad_width_count(F.col("vep_fields"), width), F.lit(0)))
    )


def _once(lines: DataFrame, name: str, value: Column) -> DataFrame:
    """``lines`` with a costly ``value`` worked out once a row.

    Filters and columns that use a plain column get its expression copied into them; they can't look
    through an explode, here of one element.
    """
    return lines.select("*", F.explode(F.array(value)).alias(name))


def repaired_values(records: DataFrame, repair: str = "find_replace") -> DataFrame:
    """Per distinct line with a vep entry: the repaired value and its record count."""
    lines = distinct_lines(records, ["shard_file", "line_no", "info"])
    raw = V.vep_value(F.col("info"))
    repaired = _once(lines.where(raw.isNotNull()), "vep_repaired", V.repair(raw, repair))
    n_records = F.size(V.split_records(F.col("vep_repaired"))).cast("int")
    return repaired.select("shard_file", "line_no", "vep_repaired", n_records.alias("n_records"))


def arity_rejects(records: DataFrame, repair: str = "find_replace", width: int = VEP_WIDTH) -> DataFrame:
    """Lines whose repaired annotation holds a record of a width other than ``width``.

    Every line is checked regardless of FILTER; lines without a vep entry are
    never rejects.
    """
    lines = distinct_lines(records, ["shard_file", "line_no", "chrom", "pos", "ref", "alt", "info"])
    ann = with_annotation(lines, repair, width)
    return ann.where(F.col("n_bad") > 0).select(
        "shard_file",
        "line_no",
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        F.col("n_records").cast("int").alias("n_records"),
        F.col("n_bad").cast("int").alias("n_bad"),
        V.bad_widths(F.col("vep_fields"), width).alias("widths"),
    )


class StrictAnnotationError(ValueError):
    """Raised by the strict width check when any line has malformed records."""


def check_arity_strict(rejects: DataFrame) -> None:
    """Fail, stating the number of rejected lines, when ``rejects`` is not empty."""
    n = rejects.count()
    if n > 0:
        raise StrictAnnotationError(f"{n} lines have annotation records of the wrong width")


def valid_annotated_lines(
    records: DataFrame, repair: str = "find_replace", width: int = VEP_WIDTH
) -> DataFrame:
    """Distinct lines with a vep entry and no record of the wrong width, with parsed fields."""
    lines = distinct_lines(records, ["shard_file", "line_no", "chrom", "pos", "ref", "alt", "info"])
    ann = with_annotation(lines, repair, width)
    return ann.where(F.col("vep_repaired").isNotNull() & (F.col("n_bad") == 0))


def vep_records(records: DataFrame, headers: DataFrame, repair: str = "find_replace") -> DataFrame:
    """One row per record of a valid line, fields named by the file's own field list.

    The per-file field lists are tiny (one short array per shard) and join by
    broadcast after a size check.
    """
    valid = valid_annotated_lines(records, repair)
    lists = broadcast_if_small(vep_field_lists(headers))
    recs = valid.join(lists, "shard_file").select(
        "shard_file", "line_no", "names", F.posexplode("vep_fields").alias("record_idx", "f")
    )
    pairs = F.arrays_zip(F.col("names").alias("k"), F.col("f").alias("v"))
    named = F.map_from_entries(
        F.transform(
            F.filter(pairs, lambda e: e["k"].isNotNull()),
            lambda e: F.struct(e["k"].alias("key"), F.coalesce(e["v"], F.lit("")).alias("value")),
        )
    )
    return recs.select(
        "shard_file", "line_no", F.col("record_idx").cast("int").alias("record_idx"), named.alias("fields")
    )


class FieldIndex:
    """Positions of named annotation fields in one resolved field list."""

    def __init__(self, names: list[str]):
        self.names = [n.lower() for n in names]
        self.pos = {n: i for i, n in enumerate(self.names)}

    def get(self, rec: Column, name: str) -> Column:
        if name not in self.pos:
            raise KeyError(f"annotation field {name!r} is not in the header's field list")
        return V.field(rec, self.pos[name])

    def text(self, rec: Column, name: str) -> Column:
        """Field text, '' when the header lacks the field."""
        if name not in self.pos:
            return F.lit("")
        return F.coalesce(V.field(rec, self.pos[name]), F.lit(""))


def feature_type_counts(
    records: DataFrame, idx: FieldIndex, repair: str = "find_replace", width: int = VEP_WIDTH
) -> DataFrame:
    """Per valid line, records routed to each feature-type group and those dropped."""
    valid = valid_annotated_lines(records, repair, width)
    types = F.transform("vep_fields", lambda f: idx.text(f, "feature_type"))

    def n(t: str) -> Column:
        return F.size(F.filter(types, lambda x: x == t)).cast("int")

    routed = [n("Transcript"), n("RegulatoryFeature"), n("MotifFeature"), n("Intergenic")]
    return valid.select(
        "shard_file",
        "line_no",
        routed[0].alias("n_transcript"),
        routed[1].alias("n_regulatory"),
        routed[2].alias("n_motif"),
        routed[3].alias("n_intergenic"),
        (F.size(types) - routed[0] - routed[1] - routed[2] - routed[3]).cast("int").alias("n_dropped"),
    )


def record_struct(idx: FieldIndex) -> callable:
    """A lambda building the named struct of one split record (all fields as text)."""

    def build(f: Column, i: Column) -> Column:
        return F.struct(
            i.cast("int").alias("record_idx"), *[idx.text(f, n).alias(n) for n in idx.names]
        )

    return build


def vep_struct(fields: Column, idx: FieldIndex) -> Column:
    """The nested annotation struct: four feature-type arrays of typed, renamed records.

    Common changes: ``allele`` becomes ``variant_allele``; ``consequence``
    becomes the ``&``-split ``consequence_terms``; eight integer fields are
    cast (blank is null). Transcripts get ``canonical`` as 0/1, the two
    prediction labels and renamed id fields; other feature types lose the
    transcript-only fields. Records of any other feature type, a blank one
    included, are dropped.
    """
    recs = F.transform(fields, record_struct(idx))
    present = [n for n in idx.names]
    common_skip = {"allele", "consequence", "feature", *INT_FIELDS}

    def base(r: Column, skip: set[str]) -> list[Column]:
        cols = [r["record_idx"].alias("record_idx"), r["allele"].alias("variant_allele"),
                V.consequence_terms(r["consequence"]).alias("consequence_terms")]
        cols += [r[n].alias(n) for n in present if n not in common_skip and n not in skip]
        cols += [V.blank_int(r[n]).alias(n) for n in INT_FIELDS if n in idx.pos]
        return cols

    def transcript(r: Column) -> Column:
        skip = set(TRANSCRIPT_RENAMES) | {"canonical", "polyphen", "sift"}
        cols = base(r, skip)
        cols.append(r["feature"].alias(FEATURE_ID_NAMES["Transcript"]))
        cols.append(F.when(r["canonical"] == "YES", 1).otherwise(0).alias("canonical"))
        cols.append(r["polyphen"].alias("polyphen"))
        cols.append(r["sift"].alias("sift"))
        cols.append(V.prediction_parts(r["polyphen"])[0].alias("polyphen_prediction"))
        cols.append(V.prediction_parts(r["sift"])[0].alias("sift_prediction"))
        cols += [r[old].alias(new) for old, new in TRANSCRIPT_RENAMES.items() if old in idx.pos]
        return F.struct(*cols)

    def other_of(ftype: str):
        feature_name = FEATURE_ID_NAMES.get(ftype, "feature")

        def build(r: Column) -> Column:
            cols = base(r, set(TRANSCRIPT_ONLY_FIELDS))
            cols.append(r["feature"].alias(feature_name))
            return F.struct(*cols)

        return build

    def of_type(ftype: str):
        return lambda r: r["feature_type"] == ftype

    arrays = []
    for ftype, array_name in FEATURE_ARRAYS.items():
        subset = F.filter(recs, of_type(ftype))
        builder = transcript if ftype == "Transcript" else other_of(ftype)
        arrays.append(F.transform(subset, builder).alias(array_name))
    return F.struct(*arrays)


def without_vep(info: Column) -> Column:
    """INFO text with its vep entry removed."""
    return F.array_join(F.filter(F.split(info, ";", -1), lambda e: ~e.startswith("vep=")), ";")


# Reference SQL (DuckDB): default repair of every distinct line's vep value.
# A comma followed by one of the annotator tokens becomes ';' (the token is kept).
FIND_REPLACE_REPAIR_SQL = r"""
WITH l AS (SELECT DISTINCT shard_file, line_no, info FROM vcf_records),
v AS (
    SELECT shard_file, line_no, regexp_extract(info, '(^|;)vep=([^;]*)', 2) AS v
    FROM l WHERE regexp_matches(info, '(^|;)vep=')
),
r AS (
    SELECT shard_file, line_no,
        regexp_replace(v, ',(PHYLOCSF_|NON_CAN_SPLICE|NAGNAG_SITE|SINGLE_EXON|GERP_DIST|BP_DIST|DIST_FROM_LAST_EXON|50_BP_RULE|PERCENTILE:|ANN_ORF:|MAX_ORF:|INTRON_SIZE:|DE_NOVO_DONOR|END_TRUNC|INCOMPLETE_CDS|EXON_INTRON_UNDEF|SMALL_INTRON|ANC_ALLELE|NON_DONOR_DISRUPTING|NON_ACCEPTOR_DISRUPTING|RESCUE_DONOR|RESCUE_ACCEPTOR|GC_TO_GT_DONOR|5UTR_SPLICE|3UTR_SPLICE)', ';\1', 'g') AS vep_repaired
    FROM v
)
SELECT shard_file, line_no, vep_repaired, CAST(len(string_split(vep_repaired, ',')) AS INTEGER) AS n_records FROM r
"""
