"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything runs inside Spark's own expressions, row by row, without a shuffle.
Positions count code points from 0; a span's end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.llm.tables import read

# Characters before and after a span that are searched for context words.
CONTEXT = 40
# Spans that score at least this are reported.
THRESHOLD = 0.5
# Matches that are handled before their results are set aside: appending to one long list would copy it each time.
BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``score`` is what a match of ``pattern`` is worth once ``confirmed``;
    ``near`` is a pattern of context words that add ``bonus``.
    """

    name: str
    pattern: str
    score: float
    near: str = ""
    bonus: float = 0.0


# Possessive quantifiers and look-behinds keep the search linear in the text; they change no match.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 1.0),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 1.0),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 1.0),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 1.0),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", 1.0),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"(?i)\b(?:ssn|social security|tax id|national id)\b", 0.4),
    Kind("secret", r"\b(?:AKIA[0-9A-Z]{16}|[0-9a-f]{16,64})\b", 0.3, r"(?i)\b(?:token|password|secret|api[_ ]?key|AKIA[0-9A-Z]{16})\b", 0.4),
)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(account: Column) -> Column:
    """Remainder of an account number: its first four characters moved to the end, letters as 10 to 35."""
    plain = F.regexp_replace(account, " ", "")
    symbols = F.regexp_extract_all(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), F.lit("."), F.lit(0))
    values = F.transform(symbols, lambda s: F.conv(s, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97)


def _confirmed(kind: str, match: Column) -> Column:
    """Whether a match of ``kind`` passes the kind's own check."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return _mod_97(match) == 1
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a ``value`` that is worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_blocks(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Results of ``step`` for each ``BLOCK`` of ``items``, given the result before (``start`` at first, which is included)."""
    places = lambda found: F.sequence(F.lit(0), F.size(found), F.lit(BLOCK))
    blocks = _bound(items, lambda found: F.transform(places(found), lambda at: F.slice(found, at + 1, BLOCK)))
    return F.aggregate(blocks, F.array(start), lambda done, block: F.concat(done, F.array(step(F.element_at(done, -1), block))))


def _located(text: Column, pattern: str, found: Column) -> Column:
    """(start, end, match) of each of the ``found`` matches; the lengths of the texts between them give the positions."""
    gaps = F.transform(F.slice(F.split(text, pattern, -1), 1, F.size(found)), F.length)
    pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def block(before: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(before["at"].alias("at"), none.alias("spans")), step)

    located = _in_blocks(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), block)
    return F.flatten(F.transform(located, lambda done: done["spans"]))


def _scored(text: Column, order: int, kind: Kind, spans: Column) -> Column:
    """The confirmed spans of a kind as (start, order, end, kind, score), of which low scores are dropped."""
    confirmed = F.filter(spans, lambda s: _confirmed(kind.name, s["match"]))

    def scored(span: Column) -> Column:
        score = F.lit(kind.score)
        if kind.near:
            begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
            around = F.substring(text, begin + 1, span["end"] + CONTEXT - begin)
            score = score + F.when(around.rlike(kind.near), kind.bonus).otherwise(0.0)
        return F.struct(
            span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"), F.lit(kind.name).alias("kind"), score.alias("score")
        )

    return F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= THRESHOLD)


def find(documents: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, into: str = "personal_data") -> DataFrame:
    """``documents`` with spans (start, order, end, kind, score) in column ``into``, by start, then by the order of ``kinds``.

    Per kind, matches are the leftmost ones without overlap; those that fail their
    check are dropped and not retried. Spans of different kinds may overlap. Null and
    empty texts have no spans. A column that is already named like ``into`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != into.lower()]
    body, matches = F.col(f"`{text}`"), {k.name: _free_name(documents, k.name) for k in kinds}
    matched = documents.select(*kept, *(F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0)).alias(matches[k.name]) for k in kinds))
    spans = [
        F.when(F.size(matches[k.name]) > 0, _scored(body, i, k, _located(body, k.pattern, F.col(matches[k.name])))).otherwise(F.array())
        for i, k in enumerate(kinds)
    ]
    return matched.select(*kept, F.array_sort(F.concat(*spans)).alias(into))


def _free_name(table: DataFrame, name: str) -> str:
    """A column name that ``table`` doesn't have, as it is longer than all of its names."""
    return "_" * max(map(len, table.columns)) + name


def redact(documents: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, such as ``<email>``.

    Overlapping spans are replaced as one, under the first one's kind. All other columns stay as they are.
    """
    body, spans = F.col(f"`{text}`"), _free_name(documents, "spans")
    none = F.array().cast("array<string>")

    def block(before: Column, part: Column) -> Column:
        """Parts of the new text up to the furthest end in ``part``, cut from the piece of text that it covers."""
        base = before["at"]
        covered = F.substring(body, base + 1, F.coalesce(F.array_max(F.transform(part, lambda s: s["end"])), base) - base)

        def replaced(piece: Column) -> Column:
            def step(done: Column, span: Column) -> Column:
                kept = F.substring(piece, done["at"] - base + 1, span["start"] - done["at"])
                parts = F.concat(done["parts"], F.array(kept, F.concat(F.lit("<"), span["kind"], F.lit(">"))))
                at = F.greatest(done["at"], span["end"])
                return F.struct(at.alias("at"), F.when(span["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"))

            return F.aggregate(part, F.struct(base.alias("at"), none.alias("parts")), step)

        return _bound(covered, replaced)

    def joined(blocks: Column) -> Column:
        parts = F.flatten(F.transform(blocks, lambda done: done["parts"]))
        return F.concat(F.array_join(parts, ""), F.substring(body, F.element_at(blocks, -1)["at"] + 1, F.length(body)))

    clean = _bound(_in_blocks(F.col(spans), F.struct(F.lit(0).alias("at"), none.alias("parts")), block), joined)
    found = find(documents, text, kinds, spans)
    return found.select(*(F.when(F.size(spans) > 0, clean).otherwise(body).alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of those four kinds), spans (all kinds)."""
    found = find(read(spark, folder, "documents").select("doc_id", "text"))
    spans, basic = F.col("personal_data"), [k.name for k in KINDS[:4]]
    return found.select(
        "doc_id",
        *(_count(spans, name).alias(f"n_{name}") for name in basic),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
