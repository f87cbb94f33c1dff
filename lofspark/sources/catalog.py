"""Shard catalog: one small row of metadata per shard file, gathered once per run.

The catalog holds, per file: chromosome, batch and version from the name,
whether the line table has rows of it, the length and a digest of its
sample roster, and its annotation field list. It is bounded by the number
of files (never by lines or samples), so it is brought to the driver once
and then used to

* pick current files as a literal ``IN`` list, which Parquet scans apply
  while reading instead of joining afterwards;
* size broadcasts from known row counts instead of counting jobs;
* resolve the annotation field list and check the shards agree on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast limit in roster cells (file x sample positions) for the long roster table.
ROSTER_BROADCAST_CELLS = 2_000_000


@dataclass(frozen=True)
class ShardInfo:
    shard_file: str
    chrom: str | None
    batch: int | None
    version: int | None
    in_records: bool
    n_samples: int | None
    roster_digest: str | None
    fields: tuple[str, ...] | None


class ShardCatalog:
    def __init__(self, files: list[ShardInfo]):
        self.files = sorted(files, key=lambda f: f.shard_file)
        self.by_name = {f.shard_file: f for f in self.files}

    @classmethod
    def build(cls, records: DataFrame | None, headers: DataFrame) -> ShardCatalog:
        """Two small aggregate jobs: shard names in the line table, and per-file header facts."""
        chrom_line = F.when(F.col("line").startswith("#CHROM"), F.col("line"))
        fmt = F.when(
            F.col("line").rlike(r"^##INFO=<(.*,)?ID=vep[,>]") & F.col("line").contains("Format: "),
            F.lower(F.regexp_extract("line", r"^.*Format: (.*?)\">?\s*$", 1)),
        )
        per_file = headers.groupBy("shard_file").agg(
            F.max(F.sha2(chrom_line, 256)).alias("digest"),
            F.max(F.size(F.split(chrom_line, "\t", -1)) - 9).alias("n_samples"),
            F.max(fmt).alias("fmt"),
        )
        head_rows = {r["shard_file"]: r for r in per_file.collect()}
        in_rec: set[str] = set()
        if records is not None:
            in_rec = {r["shard_file"] for r in records.select("shard_file").distinct().collect()}
        names = set(head_rows) | in_rec
        files = []
        for name in names:
            h = head_rows.get(name)
            files.append(
                ShardInfo(
                    shard_file=name,
                    chrom=_parse(name)[0],
                    batch=_parse(name)[1],
                    version=_parse(name)[2],
                    in_records=name in in_rec,
                    n_samples=int(h["n_samples"]) if h is not None and h["n_samples"] is not None else None,
                    roster_digest=h["digest"] if h is not None else None,
                    fields=tuple(h["fmt"].split("|")) if h is not None and h["fmt"] else None,
                )
            )
        return cls(files)

    def latest(self, chroms: list[str] | None = None, batch_prefix: str = "") -> list[str]:
        """Highest-version file of each chromosome and batch among files with lines."""
        best: dict[tuple, ShardInfo] = {}
        for f in self.files:
            if not f.in_records or f.chrom is None:
                continue
            if chroms is not None and f.chrom not in chroms:
                continue
            if batch_prefix and f"_c{f.chrom}_b{batch_prefix}" not in f.shard_file:
                continue
            key = (f.chrom, f.batch)
            if key not in best or (f.version or 0) > (best[key].version or 0):
                best[key] = f
        return sorted(f.shard_file for f in best.values())

    def field_list(self, shard_files: list[str] | None = None) -> list[str]:
        """The single annotation field list of the given files (all files by default)."""
        wanted = self.files if shard_files is None else [self.by_name[s] for s in shard_files if s in self.by_name]
        lists = {f.fields for f in wanted if f.fields}
        if not lists:
            raise ValueError("no selected shard declares an annotation field list (INFO vep Format)")
        if len(lists) > 1:
            raise ValueError(f"selected shards disagree on the annotation field list ({len(lists)} variants)")
        return list(next(iter(lists)))

    def roster_file(self, chrom: str) -> ShardInfo | None:
        """The file whose roster is the chromosome's: the smallest name with a header."""
        cands = [f for f in self.files if f.chrom == chrom and f.roster_digest is not None]
        return cands[0] if cands else None

    def file_facts(self, spark: SparkSession) -> DataFrame:
        """Per file: roster length, the chromosome roster length, and whether both rosters are equal."""
        rows = []
        for f in self.files:
            ref = self.roster_file(f.chrom) if f.chrom is not None else None
            rows.append(
                (
                    f.shard_file,
                    f.n_samples,
                    ref.n_samples if ref is not None else None,
                    bool(ref is not None and f.roster_digest is not None and f.roster_digest == ref.roster_digest),
                )
            )
        schema = "shard_file string, file_n int, chrom_n int, same boolean"
        return F.broadcast(spark.createDataFrame(rows, schema))

    def roster_cells(self) -> int:
        """Roster positions over distinct rosters (files sharing a roster count once)."""
        return sum(f.n_samples or 0 for f in self.roster_representatives().values())

    def roster_representatives(self) -> dict[str, ShardInfo]:
        """One file per distinct roster (by digest): the smallest file name carrying it."""
        reps: dict[str, ShardInfo] = {}
        for f in self.files:
            if f.roster_digest is not None and f.roster_digest not in reps:
                reps[f.roster_digest] = f
        return reps

    def file_digests(self, spark: SparkSession) -> DataFrame:
        """(shard_file, digest) of every file with a header: one small row per file, broadcast."""
        rows = [(f.shard_file, f.roster_digest) for f in self.files if f.roster_digest is not None]
        return F.broadcast(spark.createDataFrame(rows, "shard_file string, digest string"))

    def chroms(self) -> list[str]:
        from lofspark.functions.terms import CHROMOSOMES

        have = {f.chrom for f in self.files if f.roster_digest is not None and f.chrom is not None}
        known = [c for c in CHROMOSOMES if c in have]
        return known + sorted(have - set(CHROMOSOMES))


def _parse(name: str) -> tuple[str | None, int | None, int | None]:
    import re

    m = re.search(r"_c([^_]+)_b([0-9]+)_v([0-9]+)\.[^_]*$", name)
    if not m:
        return None, None, None
    return m.group(1), int(m.group(2)), int(m.group(3))


def select_current(records: DataFrame, catalog: ShardCatalog, chroms: list[str] | None = None, batch_prefix: str = "") -> DataFrame:
    """Rows of the current files, filtered by a literal file list the Parquet scan applies."""
    files = catalog.latest(chroms, batch_prefix)
    out = records.where(F.col("shard_file").isin(files))
    if chroms is not None:
        names = list(chroms) + ["chr" + c for c in chroms]
        out = out.where(F.col("chrom").isin(names))
    return out


def roster_by_digest(headers: DataFrame, catalog: ShardCatalog) -> DataFrame:
    """(digest, sample_idx, sample_id) with each distinct roster once.

    Shards of a chromosome normally share one roster, so this table is about
    chromosomes x samples rather than files x samples. It is broadcast when
    its known cell count is small.
    """
    from lofspark.sources.headers import file_roster_long

    reps = catalog.roster_representatives()
    names = [f.shard_file for f in reps.values()]
    digest_of = headers.sparkSession.createDataFrame(
        [(f.shard_file, d) for d, f in reps.items()], "shard_file string, digest string"
    )
    long = file_roster_long(headers.where(F.col("shard_file").isin(names))).join(F.broadcast(digest_of), "shard_file")
    long = long.select("digest", "sample_idx", "sample_id")
    return F.broadcast(long) if catalog.roster_cells() <= ROSTER_BROADCAST_CELLS else long


def with_rosters(lines: DataFrame, headers: DataFrame, catalog: ShardCatalog) -> DataFrame | None:
    """Add each line's roster as ``samples`` (names in order); lines of files without one drop.

    A call then finds its name by position instead of by a join of its own. None
    when the distinct rosters are too large to broadcast.
    """
    from lofspark.sources.headers import file_rosters

    if catalog.roster_cells() > ROSTER_BROADCAST_CELLS:
        return None
    names = [f.shard_file for f in catalog.roster_representatives().values()]
    rosters = file_rosters(headers.where(F.col("shard_file").isin(names))).select("shard_file", "samples")
    digests = catalog.file_digests(lines.sparkSession)
    by_digest = rosters.join(digests, "shard_file").select("digest", "samples")
    return lines.join(digests, "shard_file").join(F.broadcast(by_digest), "digest").drop("digest")


def attach_sample_ids(calls: DataFrame, headers: DataFrame, catalog: ShardCatalog) -> DataFrame:
    """Add ``sample_id`` to rows keyed by (shard_file, sample_idx); positions without a name drop.

    Rows find their roster through the file's roster digest (a tiny
    broadcast), then join the distinct-roster table by (digest, position).
    """
    keyed = calls.join(catalog.file_digests(calls.sparkSession), "shard_file")
    return keyed.join(roster_by_digest(headers, catalog), ["digest", "sample_idx"]).drop("digest")
