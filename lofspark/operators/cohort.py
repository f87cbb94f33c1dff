"""Sample reconciliation across chromosomes.

Each chromosome's roster is the ordered list of sample names on its shards'
``#CHROM`` line. Genome-wide outputs use only samples shared by every
chromosome: by default a sample must have the same id at the same roster
position everywhere (calls are positional, so a reordered roster is not
trusted); matching by id is an option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lofspark.sources.headers import SAMPLE_ROSTER_SQL, ordered_chroms, sample_roster


def _rosters_with_rank(headers: DataFrame) -> DataFrame:
    return sample_roster(headers).join(ordered_chroms(headers), "chrom")


def reference_roster(headers: DataFrame) -> DataFrame:
    """Roster of the first chromosome with files in the order 1..22, X, Y: (sample_idx, sample_id)."""
    rosters = _rosters_with_rank(headers)
    first = ordered_chroms(headers).agg(F.min("chrom_rank").alias("chrom_rank"))
    return rosters.join(first, "chrom_rank").select("sample_idx", "sample_id")


def shared_samples(headers: DataFrame) -> DataFrame:
    """Samples with the same id at the same position on every chromosome's roster.

    Positions beyond a shorter roster are not shared. One shuffle on
    ``sample_idx``; no roster is collected to the driver.
    """
    rosters = _rosters_with_rank(headers)
    n_chrom = ordered_chroms(headers).agg(F.count("*").alias("n_chrom"))
    ref = reference_roster(headers).withColumnRenamed("sample_id", "ref_id")
    hits = (
        rosters.join(ref, "sample_idx")
        .where(F.col("sample_id") == F.col("ref_id"))
        .groupBy("sample_idx", "ref_id")
        .agg(F.countDistinct("chrom").alias("n"))
    )
    return (
        hits.join(F.broadcast(n_chrom), F.col("n") == F.col("n_chrom"))
        .select(F.col("sample_idx").cast("int").alias("sample_idx"), F.col("ref_id").alias("sample_id"))
    )


def shared_samples_by_id(headers: DataFrame) -> DataFrame:
    """Ids of the first roster present on every chromosome's roster, at any position."""
    rosters = _rosters_with_rank(headers)
    n_chrom = ordered_chroms(headers).agg(F.count("*").alias("n_chrom"))
    present = rosters.groupBy("sample_id").agg(F.countDistinct("chrom").alias("n"))
    ids = present.join(F.broadcast(n_chrom), F.col("n") == F.col("n_chrom")).select("sample_id")
    ref = reference_roster(headers)
    return ref.join(ids, "sample_id", "left_semi").select(
        F.col("sample_idx").cast("int").alias("sample_idx"), "sample_id"
    )


def restrict_to(df: DataFrame, shared: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``sample_id`` is shared (matched by id)."""
    return df.join(shared.select("sample_id").distinct(), "sample_id", "left_semi")


def roster_mismatches(headers: DataFrame) -> DataFrame:
    """Per non-reference chromosome, the positions where its roster departs from the reference.

    Positions both rosters have are compared by an equi-join on position;
    reference positions past a shorter roster come from a range join against
    the per-chromosome lengths (at most 24 rows, broadcast).
    """
    rosters = _rosters_with_rank(headers)
    first = ordered_chroms(headers).agg(F.min("chrom_rank").alias("chrom_rank"))
    ref = reference_roster(headers).withColumnRenamed("sample_id", "expected_id")
    others = rosters.join(F.broadcast(first), "chrom_rank", "left_anti").select(
        "chrom", "sample_idx", F.col("sample_id").alias("found_id")
    )
    compared = others.join(ref, "sample_idx", "left").where(~F.col("expected_id").eqNullSafe(F.col("found_id")))
    lengths = others.groupBy("chrom").agg(F.count("*").alias("n_c"))
    missing = ref.join(F.broadcast(lengths), F.col("sample_idx") >= F.col("n_c")).select(
        "chrom", "sample_idx", "expected_id", F.lit(None).cast("string").alias("found_id")
    )
    cols = ["chrom", F.col("sample_idx").cast("int").alias("sample_idx"), "expected_id", "found_id"]
    return compared.select(*cols).unionByName(missing.select(*cols))


def sample_size_report(headers: DataFrame) -> DataFrame:
    """Per chromosome: roster length, the first roster's length and the shared count."""
    sizes = sample_roster(headers).groupBy("chrom").agg(F.count("*").alias("n_samples"))
    n_before = reference_roster(headers).count()
    n_after = shared_samples(headers).count()
    return sizes.select(
        "chrom", "n_samples", F.lit(n_before).cast("long").alias("n_before"), F.lit(n_after).cast("long").alias("n_after")
    )


# Reference SQL (DuckDB): samples with the same id at the same position on every chromosome's roster.
SHARED_SAMPLES_SQL = (
    "WITH roster AS (" + SAMPLE_ROSTER_SQL + "),\n"
    r"""ranked AS (
    SELECT DISTINCT chrom,
        CASE chrom WHEN 'X' THEN 23 WHEN 'Y' THEN 24 ELSE coalesce(try_cast(chrom AS INTEGER), 25) END AS rk
    FROM roster
),
ref AS (SELECT sample_idx, sample_id FROM roster WHERE chrom = (SELECT chrom FROM ranked ORDER BY rk, chrom LIMIT 1))
SELECT ref.sample_idx, ref.sample_id
FROM ref JOIN roster r ON r.sample_idx = ref.sample_idx AND r.sample_id = ref.sample_id
GROUP BY ref.sample_idx, ref.sample_id
HAVING count(DISTINCT r.chrom) = (SELECT count(*) FROM ranked)
"""
)

# Reference SQL (DuckDB): ids of the first roster found on every roster, at any position.
SHARED_SAMPLES_BY_ID_SQL = (
    "WITH roster AS (" + SAMPLE_ROSTER_SQL + "),\n"
    r"""ranked AS (
    SELECT DISTINCT chrom,
        CASE chrom WHEN 'X' THEN 23 WHEN 'Y' THEN 24 ELSE coalesce(try_cast(chrom AS INTEGER), 25) END AS rk
    FROM roster
),
ref AS (SELECT sample_idx, sample_id FROM roster WHERE chrom = (SELECT chrom FROM ranked ORDER BY rk, chrom LIMIT 1)),
everywhere AS (
    SELECT sample_id FROM roster GROUP BY sample_id HAVING count(DISTINCT chrom) = (SELECT count(*) FROM ranked)
)
SELECT sample_idx, sample_id FROM ref WHERE sample_id IN (SELECT sample_id FROM everywhere)
"""
)
