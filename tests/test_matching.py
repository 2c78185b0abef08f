"""Keys, renamed columns, other serials, merged events and changed residuals, against comparing everything with everything."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from twinrecon.operators import keys, renaming
from twinrecon.operators.identity import _histories, _met, mistyped_entities, renumbered_entities
from twinrecon.operators.renaming import counterpart_columns
from twinrecon.plans.merging import run_merge
from twinrecon.plans.residuals import residual_changes, store_residuals
from twinrecon.sources.storage import fresh_dir


def random_rows(rng, n, choices):
    return [tuple(rng.choice(c) for c in choices) for _ in range(n)]


def test_smallest_keys(spark, monkeypatch):
    monkeypatch.setattr(keys, "FIRST_VALUES", 50)
    rng = random.Random(1)
    names = ["a", "b", "c", "d", "e"]
    numbers = [*map(str, range(60)), None]
    sides = [random_rows(rng, 400, [numbers, numbers, numbers, "xy", [*"pq", None]]) for _ in range(2)]
    found = keys.find_keys(*[spark.createDataFrame(s, ", ".join(f"{c} string" for c in names)) for s in sides], share=0.85)

    def alone(rows, columns):
        counts = Counter(tuple(r[c] for c in columns) for r in set(rows))
        return sum(n == 1 for n in counts.values())

    expected = set()
    for size in range(1, 6):
        for columns in itertools.combinations(range(5), size):
            counts = [alone(s, columns) for s in sides]
            if all(n >= 0.85 * len(set(s)) for n, s in zip(counts, sides)):
                right = {tuple(r[c] for c in columns) for r in sides[1]}
                matched = sum(k in right and None not in k for k in (tuple(r[c] for c in columns) for r in set(sides[0])))
                expected.add((",".join(names[c] for c in columns), size, *counts, matched))
        if expected:
            break
    assert {tuple(r) for r in found.collect()} == expected and size == 2


def test_keys_of_empty_tables(spark):
    none = spark.createDataFrame([], "a string, b string")
    assert {tuple(r) for r in keys.find_keys(none, none).collect()} == {("a", 1, 0, 0, 0), ("b", 1, 0, 0, 0)}


def test_counterpart_columns(spark):
    rng = random.Random(2)
    left = random_rows(rng, 60, ["kl", "12", ["x", "y", None], ["x", "z", None], ["only"]])
    right = [(k, d, b, a, None) for k, d, a, b, _ in left[:40]] + [(None, "1", "x", "x", None)] * 3
    lefts, rights = ["p", "q", "r"], ["q", "s", "t"]
    found = counterpart_columns(
        spark.createDataFrame(left, "k string, d string, p string, q string, r string"),
        spark.createDataFrame(right, "k string, d string, q string, s string, t string"), ["k", "d"],
    )
    aligned = [(a[2:], b[2:]) for a in left for b in right if a[:2] == b[:2]]
    agreement = {}
    for (i, c), (j, d) in itertools.product(enumerate(lefts), enumerate(rights)):
        filled = sum(a[i] is not None or b[j] is not None for a, b in aligned)
        agreement[c, d] = sum(a[i] is not None and a[i] == b[j] for a, b in aligned) / filled if filled else 0.0
    expected = set()
    for side, own, others in (("left", lefts, rights), ("right", rights, lefts)):
        for c in own:
            best = max(others, key=lambda o: (agreement[(c, o) if side == "left" else (o, c)], o == c, -others.index(o)))
            value = agreement[(c, best) if side == "left" else (best, c)]
            expected.add((side, c, best if value else None, value))
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("pairs", [0, 3])
def test_counterpart_columns_however_rows_meet(spark, monkeypatch, pairs):
    rng = random.Random(5)
    left = spark.createDataFrame(random_rows(rng, 40, ["kl", "12", ["x", "y", None], ["x", "z", None]]), "k string, d string, p string, q string")
    right = spark.createDataFrame(random_rows(rng, 30, ["klm", "12", ["x", "z", None], ["x", "y", ""]]), "k string, d string, q string, s string")
    expected = {tuple(r) for r in counterpart_columns(left, right, ["k", "d"]).collect()}
    monkeypatch.setattr(renaming, "PAIRS_PER_KEY", pairs)
    assert {tuple(r) for r in counterpart_columns(left, right, ["k", "d"]).collect()} == expected


def test_serials_one_edit_apart(spark):
    # Made-up serials, with an empty one and characters of several bytes.
    lefts = [("12345", "d"), ("12é45", "d"), ("", "d"), ("1 2", "d"), ("777", "e"), (None, "d"), ("12345", "d")]
    rights = [("1245", "d"), ("12x45", "d"), ("21345", "d"), ("1", "d"), ("12", "d"), ("777", "e"), ("778", "e"), ("123456", "d"), ("12中45", "d")]
    found = mistyped_entities(*[spark.createDataFrame(s, "esn string, day string") for s in (lefts, rights)], ["esn", "day"], "esn", ["day"])
    expected = [
        ("", "1", "d"), ("1 2", "12", "d"), ("12345", "1245", "d"), ("12345", "123456", "d"), ("12345", "12x45", "d"), ("12345", "12中45", "d"),
        ("12é45", "1245", "d"), ("12é45", "12x45", "d"), ("12é45", "12中45", "d"),
    ]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_renumbered_entities(spark):
    rng = random.Random(3)
    days = [str(d) for d in range(40)]
    histories = {f"l{i}": set(rng.sample(days, rng.randint(1, 12))) for i in range(40)}
    others = {f"r{i}": set(rng.sample(sorted(h), -(-len(h) * 2 // 3))) | set(rng.sample(days, 2)) for i, h in enumerate(histories.values())}
    rows = [[(e, d) for e, h in side.items() for d in h] + [("both", "1"), (None, "2"), ("l0", None)][: 3 - n] for n, side in enumerate((histories, others))]
    found = renumbered_entities(*[spark.createDataFrame(r + r[:9], "esn string, day string") for r in rows], "esn", ["day"])
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in itertools.product(histories.items(), others.items()) if 2 * len(x & y) >= len(x | y)
    }
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 20


def test_merged_events(spark, scratch):
    left = [("1", "a", "x", "NULL"), ("1", "a", "w", None), ("2", "a", "x", "y"), (None, "a", "x", "y")]
    right = [("y", "1", "a", "z"), (None, "3", "a", "NULL"), ("v", "3", None, "z")]
    frames = spark.createDataFrame(left, "k string, d string, p string, q string"), spark.createDataFrame(right, "p string, k string, d string, q string")
    merged = run_merge(*frames, ["k", "d"], f"{scratch}/merge")
    assert merged.columns == ["k", "d", "status", "conflicts", "p", "q"]
    assert {tuple(r) for r in merged.collect()} == {
        ("1", "a", "both", 1, "y", "z"), ("2", "a", "left_only", 0, "x", "y"), ("3", "a", "right_only", 0, None, None),
    }
    unnamed = spark.read.parquet(f"{scratch}/merge/unnamed").select("side", "k", "d", "p")
    assert {tuple(r) for r in unnamed.collect()} == {("left", None, "a", "x"), ("right", "3", None, "v")}


def test_changed_residuals(spark, scratch):
    schema = "esn string, wash_date string, wash_type string, source_type string, engine_family string"
    yesterday = [("1", "2020-01-01", "W", None, "F"), ("2", "2020-01-01", "W", "S", "F"), ("2", "2020-01-01", "W", "S", "F")]
    today, partner = [*yesterday, ("3", "2020-01-01", "W", "S", "F")], [("2", "2020-01-04", "W", "S", "F")]
    runs = [
        store_residuals(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema), f"{scratch}/{name}")
        for name, a, b in (("before", yesterday, []), ("now", today, partner))
    ]
    assert {(r.side, r.esn, r.change) for r in residual_changes(*runs).collect()} == {("left", "1", "open"), ("left", "2", "settled"), ("left", "3", "new")}


def test_renumbered_entities_equal_brute_force_and_few_meet(spark):
    draw = random.Random(5)
    sides = []
    for side in "lr":
        histories = {f"{side}{i}": set(draw.sample(range(150), draw.randint(1, 12))) for i in range(150)}
        sides.append(histories)
    # Some right histories are left ones with events left out and added, down to an overlap of exactly a half.
    for i in range(0, 150, 3):
        kept = sorted(sides[0][f"l{i}"])
        sides[1][f"r{i}"] = set(kept[: (len(kept) + 1) // 2]) if i % 2 else {*kept, *range(200, 200 + len(kept))}
    left, right = (spark.createDataFrame([(e, d) for e, days in s.items() for d in days], "esn string, day int") for s in sides)
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y)) for a, x in sides[0].items() for b, y in sides[1].items() if 2 * len(x & y) >= len(x | y)
    }
    assert {tuple(r) for r in renumbered_entities(left, right, "esn", ["day"]).collect()} == expected
    lefts, rights = _histories(left.withColumnRenamed("esn", "a"), "a", ["day"], "left"), _histories(right.withColumnRenamed("esn", "b"), "b", ["day"], "right")
    share_an_event = sum(bool(x & y) for x in sides[0].values() for y in sides[1].values())
    assert _met(lefts, rights, "a", "b", 0.5).count() < share_an_event / 5


def test_key_search_stores_rows_without_their_hashes(spark, monkeypatch):
    paths = []
    monkeypatch.setattr(keys, "fresh_dir", lambda *args: paths.append(fresh_dir(*args)) or paths[-1])
    rows = spark.createDataFrame([("1", "x"), ("2", "x"), ("2", "x")], "a string, b string")
    assert [tuple(r) for r in keys.find_keys(rows, rows).collect()] == [("a", 1, 2, 2, 2)]
    for path in paths:
        stored = spark.read.parquet(path)
        assert stored.columns == ["is_left", "values"]
        assert stored.count() == 4
