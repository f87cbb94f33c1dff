"""Annotation records and the genome-wide variant table, compared with plain Python over the raw lines."""

import os
import re
from collections import Counter

import pytest

from lofspark import jobs
from lofspark.functions.terms import CONSEQUENCE_ORDER, FEATURE_ARRAYS, INT_FIELDS, TRANSCRIPT_ONLY_FIELDS, TRANSCRIPT_RENAMES
from tests import brute

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])
ROUTED = ["Transcript", "RegulatoryFeature", "MotifFeature", "Intergenic"]


def annotated_lines(folder):
    """Per valid line: (shard_file, line_no), the line, and its records as dictionaries."""
    rec, hd = brute.load(folder)
    names = brute.field_names(hd)
    for r in rec.itertuples():
        found = re.search(r"(?:^|;)vep=([^;]*)", r.info or "")
        records = [x.split("|") for x in brute.REPAIR.sub(";", found.group(1)).split(",")] if found else []
        if records and all(len(x) == 45 for x in records):
            yield (r.shard_file, r.line_no), r, [dict(zip(names[r.shard_file], x)) for x in records]


def label(text):
    parts = re.sub(r"\)$", "", text).split("(", 1)
    return parts[0] if len(parts) == 2 else None


def most_severe(terms):
    ranks = [brute.RANK[t] for t in terms if t in brute.RANK]
    return CONSEQUENCE_ORDER[min(ranks)] if ranks else None


def number(text):
    return int(text) if text else None


@SCALES
def test_records_and_feature_types(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lines = list(annotated_lines(folder))
    got = {(r["shard_file"], r["line_no"], r["record_idx"]): r["fields"] for r in jobs.vep_records_job(spark, folder).collect()}
    assert got == {(*key, i): x for key, _, records in lines for i, x in enumerate(records)} and got

    types = {key: Counter(x["feature_type"] for x in records) for key, _, records in lines}
    counts = {tuple(r[:2]): tuple(r[2:]) for r in jobs.vep_by_feature_type(spark, folder).collect()}
    assert counts == {key: (*(n[t] for t in ROUTED), n.total() - sum(n[t] for t in ROUTED)) for key, n in types.items()}


@SCALES
def test_consequences(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    transcripts, others = {}, {}
    for key, line, records in annotated_lines(folder):
        variant = f"{line.chrom.removeprefix('chr')}:{line.pos}:{line.ref}:{line.alt}"
        for i, x in enumerate(records):
            terms = x["consequence"].split("&")
            if x["feature_type"] == "Transcript":
                plain = [x[n] for n in ("symbol", "gene", "symbol_source", "feature", "ensp")]
                loss = [x[n] for n in ("hgvsc", "lof", "lof_filter", "lof_flags", "lof_info")]
                canonical = int(x["canonical"] == "YES")
                transcripts[(*key, i)] = [variant, x["allele"], terms, most_severe(terms), *plain, canonical, *loss, label(x["polyphen"]), label(x["sift"])]
            elif x["feature_type"] in ROUTED:
                others[(*key, i)] = [x["feature_type"], x["feature"], terms, x["motif_name"], number(x["motif_pos"]), x["allele"]]
    assert {tuple(r[:3]): list(r[3:]) for r in jobs.transcript_consequences(spark, folder).collect()} == transcripts
    assert {tuple(r[:3]): list(r[3:]) for r in jobs.non_transcript_consequences(spark, folder).collect()} == others
    assert transcripts and others


@SCALES
def test_nested_structure(spark, data_root, scale):
    """Every field of every record reaches its array under its new name and type; the rest of INFO stays."""
    folder = os.path.join(data_root, scale)
    got = {(r["shard_file"], r["line_no"]): r for r in jobs.vep_structure(spark, folder).collect()}
    lines = list(annotated_lines(folder))
    assert set(got) == {key for key, _, _ in lines}
    for key, line, records in lines:
        assert got[key]["info"] == ";".join(e for e in line.info.split(";") if not e.startswith("vep="))
        for kind, array in FEATURE_ARRAYS.items():
            typed = [(i, x) for i, x in enumerate(records) if x["feature_type"] == kind]
            assert [r["record_idx"] for r in got[key]["vep"][array]] == [i for i, _ in typed]
            for r, (_, x) in zip(got[key]["vep"][array], typed, strict=True):
                assert r["variant_allele"] == x["allele"] and r["consequence_terms"] == x["consequence"].split("&")
                assert [r[n] for n in INT_FIELDS] == [number(x[n]) for n in INT_FIELDS]
                if kind == "Transcript":
                    assert r["canonical"] == (x["canonical"] == "YES") and r["transcript_feature_id"] == x["feature"]
                    assert [r[new] for new in TRANSCRIPT_RENAMES.values()] == [x[old] for old in TRANSCRIPT_RENAMES]
                else:
                    assert not set(TRANSCRIPT_ONLY_FIELDS) & set(r.asDict())


@SCALES
def test_genome_wide_variants_and_counts(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    _, headers = brute.load(folder)
    rosters, shared = brute.rosters(headers), brute.shared_positional(headers)
    want = {}
    for row in brute.lof_rows(folder):
        classes = dict(zip(rosters[row["shard_file"]], map(brute.call_class, row["calls"].split("\t"))))
        want[row["variant_id"], row["gene_symbol"]] = [classes.get(s, "no_call") for s in shared]
    assert {(r["variant_id"], r["gene_symbol"]): r["calls"] for r in jobs.union_lof_variants(spark, folder).collect()} == want

    counts = {k: v for k, v in brute.gene_sample_counts(folder).items() if k[2] in set(shared)}
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.restrict_samples(spark, folder).collect()} == counts
