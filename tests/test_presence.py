"""Presence job on small hand-made extracts, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from twinrecon.operators.drift import drift_clusters, transitive_right_residual
from twinrecon.operators.presence import (
    candidate_pairs,
    left_residual,
    near_pairs_with_counts,
    one_sided,
    one_sided_counts,
    right_residual,
)

SCHEMA = "esn string, wash_date string, wash_type string, source_type string, engine_family string"
GROUP = ["esn", "wash_type"]
KEYS = ["esn", "wash_date"]


def day(n: int) -> str:
    return (dt.date(2020, 1, 1) + dt.timedelta(days=n - 1)).isoformat()


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def residual_counts(spark, left_rows, right_rows, rounds=2, days=7):
    left, right = frame(spark, left_rows), frame(spark, right_rows)
    lo, ro = one_sided(left, right, KEYS)
    pairs = near_pairs_with_counts(lo, ro, GROUP, "wash_date", days)
    lres = left_residual(lo, pairs, GROUP, "wash_date")
    rres = right_residual(ro, pairs, GROUP, "wash_date", days, rounds)
    return pairs.count(), sorted(r.wash_date for r in lres.collect()), sorted(r.wash_date for r in rres.collect())


def row(n, esn="1", kind="WW", src="FDM", fam="TX40"):
    return (esn, day(n), kind, src, fam)


def test_six_days_apart_pair(spark):
    assert residual_counts(spark, [row(1)], [row(7)]) == (1, [], [])


def test_seven_days_apart_do_not_pair(spark):
    assert residual_counts(spark, [row(1)], [row(8)]) == (0, [day(1)], [day(8)])


def test_second_round_hop(spark):
    rows_r = [row(6), row(11), row(16)]
    assert residual_counts(spark, [row(1)], rows_r) == (1, [], [day(16)])
    assert residual_counts(spark, [row(1)], rows_r, rounds=1) == (1, [], [day(11), day(16)])


def test_right_row_with_empty_left(spark):
    assert residual_counts(spark, [], [row(3)]) == (0, [], [day(3)])


def test_many_to_many(spark):
    assert residual_counts(spark, [row(1), row(2)], [row(3), row(4)]) == (4, [], [])


def test_different_kind_never_pairs(spark):
    assert residual_counts(spark, [row(1, kind="WW")], [row(2, kind="FW")]) == (0, [day(1)], [day(2)])


def test_null_entity_always_one_sided(spark):
    left = frame(spark, [(None, day(1), "WW", "FDM", "TX40")])
    right = frame(spark, [(None, day(1), "WW", "FDM", "TX40")])
    lo, ro = one_sided(left, right, KEYS)
    assert (lo.count(), ro.count()) == (1, 1)
    counts = one_sided_counts(left, right, KEYS).first()
    assert (counts.left_only, counts.right_only) == (1, 1)


def test_repeated_rows_pair_once(spark):
    left = frame(spark, [row(1), row(1)])
    right = frame(spark, [row(3), row(3), row(3)])
    lo, ro = one_sided(left, right, KEYS)
    pairs = near_pairs_with_counts(lo, ro, GROUP, "wash_date")
    (p,) = pairs.collect()
    assert p["__n_left"] * p["__n_right"] == 6


# ---------------------------------------------------------------- brute force

def random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        esn = rnd.choice(["1", "2", "999999", None])
        d = rnd.choice([day(rnd.randint(1, 40)), day(rnd.randint(1, 40)) + " 00:00:00", "N/A", None])
        kind = rnd.choice(["WW", "FW", "ww", None])
        src = rnd.choice(["FDM", "RDO", "FDM ", None])
        fam = rnd.choice(["TX40", "TX40-7B", " TX40-7B ", "tx40", None])
        out.append((esn, d, kind, src, fam))
    return out


def py_day(s):
    if s is None:
        return None
    head = s[:10]
    try:
        if len(head) == 10 and head[4] == "-" and head[7] == "-":
            return dt.date.fromisoformat(head)
    except ValueError:
        return None
    return None


def eq(a, b):
    return a is not None and b is not None and a == b


def brute_presence(lrows, rrows, days=7):
    lo = [r for r in lrows if not any(eq(r[0], s[0]) and eq(r[1], s[1]) for s in rrows)]
    ro = [s for s in rrows if not any(eq(r[0], s[0]) and eq(r[1], s[1]) for r in lrows)]
    pairs = set()
    for a in lo:
        for b in ro:
            da, db = py_day(a[1]), py_day(b[1])
            if eq(a[0], b[0]) and eq(a[2], b[2]) and da and db and abs((da - db).days) < days:
                pairs.add((a, b))
    lres = [a for a in lo if not any(eq(a[0], p[0][0]) and eq(a[2], p[0][2]) and eq(a[1], p[0][1]) for p in pairs)]
    rres = []
    for b in ro:
        db = py_day(b[1])
        hit = any(
            eq(b[0], p[1][0]) and eq(b[2], p[1][2]) and db and abs((db - py_day(p[1][1])).days) < days for p in pairs
        )
        if not hit:
            rres.append(b)
    return lo, ro, pairs, lres, rres


@pytest.mark.parametrize("seed", [4, 5])
def test_candidate_pairs_match_brute_force(spark, seed):
    lrows, rrows = random_rows(seed, 40), random_rows(seed + 7, 40)
    lo, ro, *_ = brute_presence(lrows, rrows)
    expected = 0
    for a in lo:
        partners = [b for b in ro if eq(a[0], b[0]) and eq(a[2], b[2])]
        expected += max(1, len(partners))
    expected += sum(1 for b in ro if not any(eq(a[0], b[0]) and eq(a[2], b[2]) for a in lo))
    left, right = frame(spark, lrows), frame(spark, rrows)
    slo, sro = one_sided(left, right, KEYS)
    assert candidate_pairs(slo, sro, GROUP, "wash_date").count() == expected


def brute_attribution(lrows, rrows, cols=5, norm=None):
    ln = [tuple(norm(v) if (i == 4 and norm and v is not None) else v for i, v in enumerate(r)) for r in lrows]
    out = []
    for k in range(1, cols + 1):
        ml = sum(1 for r in ln if not any(all(eq(r[i], s[i]) for i in range(k)) for s in rrows))
        mr = sum(1 for s in rrows if not any(all(eq(r[i], s[i]) for i in range(k)) for r in ln))
        out.append(ml + mr)
    return out


def brute_transitive(ro, pairs, days=7):
    explained = set()
    frontier = {(p[1][0], p[1][2], py_day(p[1][1])) for p in pairs}
    explained |= frontier
    changed = True
    while changed:
        changed = False
        for b in ro:
            db = py_day(b[1])
            if b[0] is None or b[2] is None or db is None:
                continue
            node = (b[0], b[2], db)
            if node in explained:
                continue
            if any(e[0] == b[0] and e[1] == b[2] and abs((e[2] - db).days) < days for e in explained):
                explained.add(node)
                changed = True
    return [b for b in ro if b[0] is None or b[2] is None or py_day(b[1]) is None or (b[0], b[2], py_day(b[1])) not in explained]


def chain_rows(seed: int, n: int):
    rnd = random.Random(seed)
    return [(rnd.choice(["1", "2"]), day(rnd.randint(1, 90)), rnd.choice(["WW", "FW"]), "FDM", "TX40") for _ in range(n)]


@pytest.mark.parametrize("seed", [8, 9, 10])
def test_transitive_residual_matches_iteration(spark, seed):
    lrows, rrows = chain_rows(seed, 25), chain_rows(seed + 50, 40)
    _, ro, pairs, _, rres2 = brute_presence(lrows, rrows)
    expected = brute_transitive(ro, pairs)
    left, right = frame(spark, lrows), frame(spark, rrows)
    lo_s, ro_s = one_sided(left, right, KEYS)
    got = transitive_right_residual(ro_s, near_pairs_with_counts(lo_s, ro_s, GROUP, "wash_date"), GROUP, "wash_date")
    assert got.count() == len(expected)
    assert len(expected) <= len(rres2)


def brute_clusters(lo, ro, days=7):
    nodes = set()
    for side, rows in ((0, lo), (1, ro)):
        for r in rows:
            d = py_day(r[1])
            if r[0] is not None and r[2] is not None and d is not None:
                nodes.add((side, r[0], r[2], d))
    nodes = sorted(nodes, key=lambda n: (n[1], n[2], n[3], n[0]))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = set()
    for a, b in itertools.combinations(nodes, 2):
        if a[0] != b[0] and a[1] == b[1] and a[2] == b[2] and abs((a[3] - b[3]).days) < days:
            parent[find(a)] = find(b)
            linked.add(a)
            linked.add(b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    out = set()
    for members in comps.values():
        if len(members) > 1:
            out.add((
                members[0][1], members[0][2], min(m[3] for m in members), max(m[3] for m in members),
                sum(1 for m in members if m[0] == 0), sum(1 for m in members if m[0] == 1),
            ))
    return out


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_drift_clusters_match_union_find(spark, seed):
    lrows, rrows = chain_rows(seed, 30), chain_rows(seed + 70, 30)
    lo, ro, *_ = brute_presence(lrows, rrows)
    left, right = frame(spark, lrows), frame(spark, rrows)
    lo_s, ro_s = one_sided(left, right, KEYS)
    got = {tuple(r) for r in drift_clusters(lo_s, ro_s, GROUP, "wash_date").collect()}
    assert got == brute_clusters(lo, ro)


def test_one_sided_never_broadcasts_event_keys(spark):
    rows = spark.createDataFrame([("1", "2020-01-01"), ("2", None)], "esn string, wash_date string")
    for df in one_sided(rows, rows, ["esn", "wash_date"]):
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
