"""Column expressions over sample calls (the VCF ``GT`` subfield)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lofspark.functions.arrays import bound

NO_CALL = "no_call"
HET = "het"
HOM_ALT = "hom_alt"
REF = "ref"


def raw_gt(call: Column) -> Column:
    """Text of a call before its first ``:`` (the whole call when there is none)."""
    return F.substring_index(call, ":", 1)


def is_plain_ref(gt_text: Column) -> Column:
    """Cheap test for an all-reference call (``0/0``, ``0|0``, haploid ``0``).

    Used to drop the dominant reference calls before any further parsing, so
    only non-reference and missing calls are materialised.
    """
    return gt_text.rlike(r"^0([/|]0)*$")


_GT = r"^[0-9]{1,9}([/|][0-9]{1,9})*$"


def gt_alleles(gt_text: Column) -> Column:
    """Allele indexes of a call as ``array<int>``; null when any allele is ``.`` or not a number.

    A regex guard and an array cast keep this inside generated code (no
    per-call lambda), and the commonest call isn't parsed at all.
    """
    parsed = F.when(gt_text.rlike(_GT), F.split(gt_text, r"[/|]", -1).cast("array<int>"))
    return F.when(gt_text == "0/0", F.array(F.lit(0), F.lit(0))).otherwise(parsed)


def is_called(gt_text: Column) -> Column:
    """True when every allele of the call is a number."""
    return gt_text.rlike(_GT)


def call_class(gt: Column) -> Column:
    """``no_call``, ``het``, ``hom_alt`` or ``ref`` from parsed allele indexes."""
    lo = F.array_min(gt)
    hi = F.array_max(gt)
    return (
        F.when(gt.isNull() | (F.size(gt) == 0), F.lit(NO_CALL))
        .when(lo != hi, F.lit(HET))
        .when(lo > 0, F.lit(HOM_ALT))
        .otherwise(F.lit(REF))
    )


def class_of_text(gt_text: Column) -> Column:
    """Call class straight from GT text, with the reference fast path first."""
    return F.when(is_plain_ref(gt_text), F.lit(REF)).otherwise(call_class(gt_alleles(gt_text)))


def format_index(fmt: Column, key: str) -> Column:
    """0-based position of a FORMAT key (``GT``, ``DP``, ``GQ``); null when absent."""
    pos = F.array_position(F.split(fmt, ":", -1), F.lit(key))
    return F.when(pos > 0, (pos - 1).cast("int"))


def subfield_int(call: Column, idx: Column) -> Column:
    """Integer subfield ``idx`` of a call; null when missing, ``.`` or not a number."""
    return F.get(F.split(call, ":", -1), idx).try_cast("int")


def distinct_genotypes(calls: Column, n_samples: Column) -> Column:
    """The different genotypes among a line's first ``n_samples`` calls: array of (``gt`` allele indexes, ``n`` calls).

    Only the few distinct texts are parsed. Missing calls are left out.
    """
    texts = F.transform(F.slice(F.split(calls, "\t", -1), F.lit(1), n_samples), raw_gt)
    counted = bound(
        texts,
        lambda all_texts: F.transform(
            F.array_distinct(all_texts),
            lambda t: F.struct(gt_alleles(t).alias("gt"), F.size(F.filter(all_texts, lambda x: x == t)).cast("long").alias("n")),
        ),
    )
    return F.filter(counted, lambda g: g["gt"].isNotNull())


def allele_total(genotypes: Column, per_call: Callable[[Column], Column]) -> Column:
    """Sum of ``per_call`` (of a genotype's allele indexes) over all calls in ``distinct_genotypes``."""
    return F.aggregate(genotypes, F.lit(0).cast("long"), lambda total, g: total + g["n"] * per_call(g["gt"]))
