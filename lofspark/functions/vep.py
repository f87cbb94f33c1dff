"""Column expressions over the raw annotation (``vep``) INFO value.

Everything here is a ``Column -> Column`` function built from Spark's native
string and higher-order array functions, so it stays inside whole-stage code
generation and never ships rows to Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lofspark.functions.terms import (
    CONSEQUENCE_ORDER,
    LOF_FILTER_NAMES,
    POLYPHEN_ORDER,
    REPAIR_PREFIXES,
)

_VEP_ENTRY = r"(^|;)vep="


def _alternation(tokens: list[str]) -> str:
    return "|".join(re.escape(t) for t in tokens)


def vep_value(info: Column) -> Column:
    """Text after ``vep=`` of the first INFO entry that starts with it; null when absent."""
    return F.when(info.rlike(_VEP_ENTRY), F.regexp_extract(info, r"(?:^|;)vep=([^;]*)", 1))


def repair_find_replace(vep: Column, tokens: list[str] | None = None) -> Column:
    """Default repair: a comma directly before any annotator token becomes ``;``."""
    toks = tokens if tokens is not None else REPAIR_PREFIXES + LOF_FILTER_NAMES
    return F.regexp_replace(vep, ",(?=(?:" + _alternation(toks) + "))", ";")


def repair_delimiters(
    vep: Column,
    prefixes: list[str] | None = None,
    filter_names: list[str] | None = None,
) -> Column:
    """Alternative repair: commas before a prefix, and commas between two filter names."""
    pre = prefixes if prefixes is not None else REPAIR_PREFIXES
    names = filter_names if filter_names is not None else LOF_FILTER_NAMES
    first = F.regexp_replace(vep, ",(?=(?:" + _alternation(pre) + "))", ";")
    alt = _alternation(names)
    return F.regexp_replace(first, "(?<=(?:" + alt + ")),(?=(?:" + alt + "))", ";")


def repair(vep: Column, method: str = "find_replace") -> Column:
    if method == "find_replace":
        return repair_find_replace(vep)
    if method == "delimiters":
        return repair_delimiters(vep)
    raise ValueError(f"unknown repair method {method!r}; use 'find_replace' or 'delimiters'")


def split_records(repaired: Column) -> Column:
    """Records of a repaired value: ``array<string>``."""
    return F.split(repaired, ",", -1)


def split_fields(records: Column) -> Column:
    """Pipe-split every record, keeping empty trailing fields: ``array<array<string>>``."""
    return F.transform(records, lambda r: F.split(r, r"\|", -1))


def bad_width_count(fields: Column, width: int) -> Column:
    """Number of records whose field count differs from ``width``."""
    return F.size(F.filter(fields, lambda f: F.size(f) != F.lit(width)))


def bad_widths(fields: Column, width: int) -> Column:
    """Distinct record widths other than ``width``, ascending."""
    return F.array_sort(
        F.array_distinct(
            F.filter(F.transform(fields, lambda f: F.size(f)), lambda w: w != F.lit(width))
        )
    )


def field(rec: Column, idx: int) -> Column:
    """Field ``idx`` (0-based) of a split record; null when out of range."""
    return F.get(rec, F.lit(idx))


def blank_int(text: Column) -> Column:
    """Integer text to int; blank becomes null and junk fails the job (ANSI cast)."""
    return F.nullif(text, F.lit("")).cast("int")


def consequence_terms(consequence: Column) -> Column:
    return F.split(consequence, "&", -1)


def _order() -> Column:
    return F.array(*[F.lit(t) for t in CONSEQUENCE_ORDER])


def term_rank(terms: Column) -> Column:
    """0-based position of the most severe listed term; null when none is listed."""
    order = _order()
    positions = F.filter(F.transform(terms, lambda t: F.array_position(order, t)), lambda p: p > 0)
    return (F.array_min(positions) - 1).cast("int")


def term_at(rank: Column) -> Column:
    """Term at a 0-based severity rank; null for a null rank."""
    return F.get(_order(), rank)


def prediction_parts(text: Column) -> tuple[Column, Column]:
    """Split ``label(score)`` into (label, score); both null for blank or unsplit text."""
    parts = F.split(F.regexp_replace(text, r"\)$", ""), r"\(", 2)
    ok = (F.length(text) > 0) & (F.size(parts) == 2)
    label = F.when(ok, F.get(parts, 0))
    score = F.when(ok, F.get(parts, 1).try_cast("double"))
    return label, score


def lof_tier(lof: Column, lof_flags: Column) -> Column:
    """LoF-confidence tier: unflagged HC 0, flagged HC 1, OS 2, LC 3, else 4."""
    return (
        F.when((lof == "HC") & (F.coalesce(lof_flags, F.lit("")) == ""), 0)
        .when(lof == "HC", 1)
        .when(lof == "OS", 2)
        .when(lof == "LC", 3)
        .otherwise(4)
    )


def polyphen_tier(label: Column) -> Column:
    expr = F.when(label == POLYPHEN_ORDER[0], 0)
    for i, name in enumerate(POLYPHEN_ORDER[1:], start=1):
        expr = expr.when(label == name, i)
    return expr.otherwise(len(POLYPHEN_ORDER))


def hc_lof(lof: Column, lof_flags: Column) -> Column:
    """High-confidence LoF with an empty flag text."""
    return (lof == "HC") & (F.length(lof_flags) == 0)


def variant_site(hgvsc: Column) -> Column:
    """Text of an HGVSc notation after its first ``:``; null when blank or without a colon."""
    return F.get(F.split(hgvsc, ":", 2), 1)
