"""Periodic runs against a plain search over all periods."""

import numpy as np

from lofspark.llm.periodic_runs import periodic_runs, strongest, with_periodic_runs


def plain_runs(items):
    """Every maximal stretch of at least 24 items and three periods, by trying each period everywhere."""
    n, found = len(items), {}
    for period in range(1, n // 3 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and items[end] == items[end + period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                found.setdefault((at, end + period), period)  # the smallest period comes first
            at = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_a_search_over_all_periods():
    random = np.random.default_rng(5)
    for trial in range(400):
        parts = []
        for _ in range(random.integers(1, 5)):
            unit = random.integers(0, random.choice([1, 2, 3, 50]), random.integers(1, 40))
            parts += [np.resize(unit, int(len(unit) * random.uniform(1, 7))), random.integers(0, 3, random.integers(0, 6))]
        items = np.concatenate(parts)
        assert periodic_runs(items) == plain_runs(items.tolist()), trial
    nested = np.tile(np.r_[np.tile([1, 2], 15), 7, 8, np.zeros(30, int)], 5)  # runs inside the periods of a run
    assert periodic_runs(nested) == plain_runs(nested.tolist())


def test_long_sequences_finish():
    assert periodic_runs(np.zeros(1_000_000, np.int32)) == [(0, 1_000_000, 1)]
    assert periodic_runs(np.resize(np.arange(300_000), 1_000_000)) == [(0, 1_000_000, 300_000)]
    periodic_runs(np.random.default_rng(1).integers(0, 2, 1_000_000))


def test_texts_collapse_to_one_period(spark):
    loop = "a b c " * 10
    rows = [(1, f"start\t{loop}end", "x"), (2, None, None), (3, "", "y"), (4, "A a " * 11, "z"), (5, "A a " * 12 + "\n" + "é " * 24, "")]
    found = with_periodic_runs(spark.createDataFrame(rows, "id long, text string, runs string")).orderBy("id")
    found = found.select("periodic.collapsed", strongest(found["periodic.runs"]).alias("best"), "runs").collect()
    assert [r["collapsed"] for r in found] == ["start a b c end", "", "", ("A a " * 11).strip(), "A a é"]
    assert [tuple(r["best"]) if r["best"] else None for r in found] == [(1, 30, 3), None, None, None, (24, 24, 1)]
    assert [r["runs"] for r in found] == ["x", None, "y", "z", ""]
    assert with_periodic_runs(spark.createDataFrame([], "text string")).count() == 0
