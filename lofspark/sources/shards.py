"""Shard files: names, selection, versions and the lines a job uses.

Shards are named ``<prefix>_c<chrom>_b<batch>_v<version>.vcf.gz``. A batch can
be redelivered under a higher version; only the highest version of each
chromosome and batch is current. Lines can also repeat: a row loaded twice,
or a line at a batch boundary repeated at the start of the next batch's file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lofspark.functions.terms import CHROMOSOMES
from lofspark.session import broadcast_if_small, checkpoint_root

_NAME = r"_c([^_]+)_b([0-9]+)_v([0-9]+)\.[^_]*$"


def shard_chrom(shard_file: Column) -> Column:
    return F.nullif(F.regexp_extract(shard_file, _NAME, 1), F.lit(""))


def shard_batch(shard_file: Column) -> Column:
    return F.nullif(F.regexp_extract(shard_file, _NAME, 2), F.lit("")).cast("int")


def shard_version(shard_file: Column) -> Column:
    return F.nullif(F.regexp_extract(shard_file, _NAME, 3), F.lit("")).cast("int")


def strip_chr(chrom: Column) -> Column:
    """Chromosome without a leading ``chr``."""
    return F.regexp_replace(chrom, "^chr", "")


def chrom_order(chrom: Column) -> Column:
    """Position of a chromosome in the order 1..22, X, Y (unknown ones last)."""
    pos = F.array_position(F.array(*[F.lit(c) for c in CHROMOSOMES]), chrom)
    return F.when(pos > 0, pos).otherwise(F.lit(len(CHROMOSOMES) + 1)).cast("int")


def variant_id(chrom: Column, pos: Column, ref: Column, alt: Column) -> Column:
    """``chrom:pos:ref:alt`` with chrom stripped of ``chr`` and alt as written."""
    return F.concat_ws(":", strip_chr(chrom), pos.cast("string"), ref, alt)


def shard_files(df: DataFrame) -> DataFrame:
    """Distinct shard files of a table with a ``shard_file`` column, with their name parts."""
    return (
        df.select("shard_file")
        .distinct()
        .select(
            "shard_file",
            shard_chrom(F.col("shard_file")).alias("chrom"),
            shard_batch(F.col("shard_file")).alias("batch"),
            shard_version(F.col("shard_file")).alias("version"),
        )
    )


def select_shards(files: DataFrame, chrom: str, batch_prefix: str = "") -> DataFrame:
    """Files whose name contains ``_c<chrom>_b<batch_prefix>``, every version.

    A batch prefix of ``1`` picks batches 1, 10-19, 100-199 and so on, while
    chromosome ``1`` never matches chromosome 10-19 files because ``_b``
    follows the chromosome directly.
    """
    token = f"_c{chrom}_b{batch_prefix}"
    return (
        files.where(F.instr(F.col("shard_file"), token) > 0)
        .select("shard_file", F.lit(chrom).alias("chrom"), "batch", "version")
    )


def latest_files(files: DataFrame) -> DataFrame:
    """The highest-version file of each chromosome and batch."""
    top = files.groupBy("chrom", "batch").agg(F.max("version").alias("version"))
    return files.join(top, ["chrom", "batch", "version"], "left_semi")


def current_lines(
    records: DataFrame,
    chroms: list[str] | None = None,
    batch_prefix: str = "",
) -> DataFrame:
    """Rows of the current (highest-version) file of each chromosome and batch.

    The current file names come from a tiny aggregate over the shard-name
    column (one name per file, so bounded by the number of files, not by
    lines) and are applied as a literal ``IN`` filter, which the Parquet
    scan uses to skip row groups of superseded files.
    """
    files = shard_files(records)
    if chroms is not None:
        files = files.where(F.col("chrom").isin(list(chroms)))
    if batch_prefix:
        files = files.where(
            F.instr(F.col("shard_file"), F.concat(F.lit("_c"), F.col("chrom"), F.lit("_b" + batch_prefix))) > 0
        )
    keep = sorted(r["shard_file"] for r in latest_files(files).select("shard_file").collect())
    out = records.where(F.col("shard_file").isin(keep))
    if chroms is not None:
        # Both spellings, so the filter reaches the Parquet scan as an IN list.
        names = list(chroms) + ["chr" + c for c in chroms]
        out = out.where(F.col("chrom").isin(names))
    return out


LINE_KEY = ["shard_file", "line_no"]

def distinct_lines(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (shard_file, line_no), keeping ``columns`` (all by default).

    Copies of a line are rare and equal in every column. A read of the two key columns alone finds the repeated
    keys and where in the Parquet files the first copy of each lies; the one wide read then leaves the
    other copies out and shuffles nothing. Tables that weren't read from files have no such places and
    take one shuffle.
    """
    kept = list(columns or records.columns)
    try:
        placed = records.select(*kept, F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
        keys = records.select(*LINE_KEY, F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException:
        return records.select(*kept).dropDuplicates(LINE_KEY)
    copies = keys.groupBy(*LINE_KEY).agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    checkpoint_root(records.sparkSession)
    repeated = broadcast_if_small(copies.where(F.col("_n") > 1).drop("_n").checkpoint())
    return placed.join(repeated, LINE_KEY, "left").where(F.col("_first").isNull() | (F.col("_first") == F.col("_place"))).select(*kept)


def complete(lines: DataFrame) -> DataFrame:
    """Lines carrying both FORMAT and sample calls (not truncated)."""
    return lines.where(F.col("format").isNotNull() & F.col("calls").isNotNull())


def used_line_keys(lines: DataFrame) -> DataFrame:
    """Per variant id, the key of the line that is used: the smallest (shard_file, line_no).

    Only narrow columns are shuffled; repeated copies of a line collapse in
    the map-side partial aggregate.
    """
    return (
        lines.select(
            variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
            F.struct("shard_file", "line_no").alias("k"),
        )
        .groupBy("variant_id")
        .agg(F.min("k").alias("k"))
        .select("variant_id", F.col("k.shard_file").alias("shard_file"), F.col("k.line_no").alias("line_no"))
    )


def keep_used(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows of used lines and one copy per (variant_id, line).

    ``rows`` needs ``variant_id``, ``shard_file`` and ``line_no``. The join is
    on ``variant_id``, the key ``keys`` is already grouped by, so only
    ``rows`` moves; copies of a line then drop without another exchange.
    """
    k = keys.select(
        "variant_id", F.col("shard_file").alias("_k_file"), F.col("line_no").alias("_k_line")
    )
    joined = rows.join(k, "variant_id").where(
        (F.col("shard_file") == F.col("_k_file")) & (F.col("line_no") == F.col("_k_line"))
    )
    return joined.drop("_k_file", "_k_line")


def pick_used(keyed: DataFrame) -> DataFrame:
    """Keep, per ``variant_id``, the row of the smallest (shard_file, line_no).

    ``keyed`` carries one narrow row per line (copies included) plus whatever
    per-line results were computed inside the row, so the line table is read
    once and repeated copies drop here too.
    """
    first = Window.partitionBy("variant_id").orderBy("shard_file", "line_no")
    return keyed.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")


def used_rows(lines: DataFrame) -> DataFrame:
    """The used line of each variant id among ``lines``, with all columns and without moving any calls.

    ``lines`` are rows of Parquet files, filtered at most. A narrow read finds the rows to leave out (repeated copies
    of a line, and later lines of a variant) by their place in those files; they are few, so the
    wide read drops them by a broadcast join, or by a shuffle where they are too many.
    """
    placed = lines.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    narrow = placed.select(
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"), "shard_file", "line_no", "_file", "_row"
    )
    first = Window.partitionBy("variant_id").orderBy("shard_file", "line_no", "_file", "_row")
    surplus = narrow.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") > 1).select("_file", "_row")
    checkpoint_root(lines.sparkSession)
    surplus = broadcast_if_small(surplus.checkpoint())
    return placed.join(surplus, ["_file", "_row"], "left_anti").drop("_file", "_row")


# Reference SQL (DuckDB) over the raw tables: the used line of every variant id
# (current file version, complete line, smallest shard file and line number).
USED_LINES_SQL = r"""
WITH files AS (
    SELECT DISTINCT shard_file,
        regexp_extract(shard_file, '_c([^_]+)_b([0-9]+)_v([0-9]+)\.[^_]*$', 1) AS c,
        CAST(regexp_extract(shard_file, '_c([^_]+)_b([0-9]+)_v([0-9]+)\.[^_]*$', 2) AS INTEGER) AS b,
        CAST(regexp_extract(shard_file, '_c([^_]+)_b([0-9]+)_v([0-9]+)\.[^_]*$', 3) AS INTEGER) AS v
    FROM vcf_records
),
latest AS (
    SELECT f.shard_file FROM files f
    WHERE f.v = (SELECT max(g.v) FROM files g WHERE g.c = f.c AND g.b = f.b)
),
lines AS (
    SELECT DISTINCT * FROM vcf_records
    WHERE format IS NOT NULL AND calls IS NOT NULL AND shard_file IN (SELECT shard_file FROM latest)
),
keyed AS (
    SELECT *, regexp_replace(chrom, '^chr', '') || ':' || CAST(pos AS VARCHAR) || ':' || ref || ':' || alt AS variant_id,
        row_number() OVER (
            PARTITION BY regexp_replace(chrom, '^chr', '') || ':' || CAST(pos AS VARCHAR) || ':' || ref || ':' || alt
            ORDER BY shard_file, line_no) AS rn
    FROM lines
)
SELECT * EXCLUDE (rn) FROM keyed WHERE rn = 1
"""
