"""Array expressions that take time in proportion to their arrays' length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` refers to it inside other lambdas."""
    return F.get(F.transform(F.array(value), use), 0)


def filled(entries: Column, length: Column, default: Column) -> Column:
    """Array of ``length`` items from sparse ``entries`` (structs ``at``, ``value``; null: none), gaps holding ``default``.

    Entries may come in any order but lie at different places below ``length``. The gaps between sorted
    entries are filled one by one, so no place is searched for.
    """

    def dense(found: Column) -> Column:
        before = lambda i: F.when(i > 0, F.get(found, i - 1)["at"]).otherwise(F.lit(-1))
        parts = F.transform(found, lambda e, i: F.concat(F.array_repeat(default, (e["at"] - before(i) - 1).cast("int")), F.array(e["value"])))
        last = F.when(F.size(found) > 0, F.get(found, F.size(found) - 1)["at"]).otherwise(F.lit(-1))
        return F.concat(F.flatten(parts), F.array_repeat(default, (length - last - 1).cast("int")))

    return F.when(entries.isNull(), F.array_repeat(default, length.cast("int"))).otherwise(bound(F.array_sort(entries), dense))


def common_prefix(a: Column, b: Column, most: Column) -> Column:
    """How many of the first ``most`` items two arrays share from the start."""
    differs = F.array_position(F.zip_with(F.slice(a, F.lit(1), most), F.slice(b, F.lit(1), most), lambda x, y: x == y), F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(most).cast("int")
