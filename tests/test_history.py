"""Type-2 history and as-of joins against brute-force versions, on made-up observations."""

import datetime as dt
import random

from salesmart.operators.history import asof_join, max_before, scd2_history

T0 = dt.datetime(2020, 4, 1, tzinfo=dt.timezone.utc)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def naive(x):
    return x.astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_history(obs):
    by_key = {}
    for k, v, t in obs:
        if k is None or t is None:
            continue
        by_key.setdefault(k, {}).setdefault(t, []).append(v)
    out = []
    for k, points in by_key.items():
        seq = []
        for t in sorted(points):
            vals = [v for v in points[t] if v is not None]
            seq.append((t, max(vals) if vals else None))
        starts = [seq[0]] + [p for prev, p in zip(seq, seq[1:]) if p[1] != prev[1]]
        for i, (t, v) in enumerate(starts):
            end = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((k, v, naive(t), naive(end) if end else dt.datetime(9999, 12, 31), end is None))
    return sorted(out, key=repr)


def run_history(spark, obs, bucket):
    df = spark.createDataFrame(obs, "k string, v string, t timestamp")
    rows = scd2_history(df, "k", "t", "v", bucket_seconds=bucket).collect()
    return sorted([(r.k, r.v, r.start_date, r.end_date, r.is_current) for r in rows], key=repr)


def test_runs_of_equal_values_are_versions(spark):
    obs = [("c", "a", at(1)), ("c", "a", at(2)), ("c", "b", at(3)), ("c", None, at(4)), ("c", "a", at(5))]
    rows = run_history(spark, obs, 3600)
    assert [(r[1], r[2], r[3]) for r in rows] == sorted(
        [("a", naive(at(1)), naive(at(3))), ("b", naive(at(3)), naive(at(4))), (None, naive(at(4)), naive(at(5))),
         ("a", naive(at(5)), dt.datetime(9999, 12, 31))], key=repr)


def test_same_instant_keeps_greatest_value(spark):
    rows = run_history(spark, [("c", "a", at(1)), ("c", "b", at(1)), ("c", None, at(1))], 3600)
    assert [(r[1], r[4]) for r in rows] == [("b", True)]


def test_history_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    obs = []
    for _ in range(600):
        key = rng.choice(["hot", "hot", "hot", "a", "b", None])
        val = rng.choice(["x", "y", "Y", "", None])
        t = None if rng.random() < 0.02 else at(rng.randrange(0, 20000))
        obs.append((key, val, t))
    obs += obs[:30]
    expected = brute_history(obs)
    for bucket in (60, 3600, 10**9):
        assert run_history(spark, obs, bucket) == expected


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(11)
    right = {}
    for key in ["hot", "a", "b"]:
        for t in rng.sample(range(0, 5000), 40):
            right[(key, t)] = f"{key}-{t}"
    left = [(i, rng.choice(["hot", "hot", "a", "b", "c", None]), rng.choice([None] + list(range(-100, 5200))))
            for i in range(800)]
    ldf = spark.createDataFrame([(i, k, at(t) if t is not None else None) for i, k, t in left],
                                "id int, k string, t timestamp")
    rdf = spark.createDataFrame([(k, at(t), v) for (k, t), v in right.items()], "rk string, rt timestamp, v string")
    for bucket in (50, 3600):
        got = {r.id: r.v for r in asof_join(ldf, rdf, ("k", "rk"), ("t", "rt"), ["v"], bucket).collect()}
        assert len(got) == len(left)
        for i, k, t in left:
            cands = [rt for (rk, rt) in right if rk == k and t is not None and rt <= t]
            want = right[(k, max(cands))] if cands else None
            assert got[i] == want, (i, k, t)


def test_max_before_strictly_earlier(spark):
    rng = random.Random(3)
    rows = [(i, at(rng.randrange(0, 600)), at(rng.randrange(0, 100000))) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, e timestamp, v timestamp")
    got = {r.id: r.w for r in max_before(df, "e", "v", "w", bucket_micros=50_000_000).collect()}
    for i, e, _ in rows:
        earlier = [v for _, e2, v in rows if e2 < e]
        assert got[i] == (naive(max(earlier)) if earlier else None)
