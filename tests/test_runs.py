"""Runs of linked events come out whole wherever buckets cut them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shoplens.plans.logins import breakin_alerts
from shoplens.plans.visits import transitions, visits


@pytest.mark.parametrize("bucket", [10, 13, 1000])
def test_visits_match_model_across_buckets(spark, bucket):
    rng = random.Random(bucket)
    # Made-up requests of three visitors; one of them never pauses.
    rows = [(k, f"10.0.0.{rng.randrange(2)}", "-", rng.randrange(-300, 2000), f"/{k}") for k in range(300)]
    rows += [(1000 + k, "10.0.0.9", "ann", 7 * k, f"/{k}") for k in range(100)]
    rows += [(2000, "10.0.0.8", "-", 2 ** 63 - 1, "/end"), (2001, "10.0.0.8", "-", -2 ** 63, "/start")]
    expected, last = [], {}
    for seq, ip, user, t, url in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[0])):
        visit = last.get((ip, user))
        if visit is None or t - visit[4] >= 10:
            visit = last[ip, user] = [ip, user, seq, t, t, 0, url, url]
            expected.append(visit)
        visit[4], visit[5], visit[7] = t, visit[5] + 1, url
    df = spark.createDataFrame(rows, "seq long, ip string, user_id string, event_time long, url string")
    assert sorted(map(list, visits(df, 10, bucket).collect())) == sorted(expected)


@pytest.mark.parametrize("bucket", [10, 11, 1000])
def test_long_streak_is_one_alert(spark, bucket):
    # Made-up attack: 40 failures 9 s apart from 7 addresses, then the right password; later a single slip.
    rows = [(k, 1, f"10.1.1.{k % 7}", "fail", 9 * k) for k in range(40)] + [(40, 1, "10.1.1.99", "success", 360)]
    rows += [(41, 1, "", "fail", 400), (42, 1, "", "success", 401), (43, 2, "", "fail", 0), (44, 2, "", "FAIL", 1),
             (45, 2, "", "fail", 2), (46, 2, "", "success", 3)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, event_time long")
    assert [tuple(r) for r in breakin_alerts(df, bucket=bucket).collect()] == [(1, 40, 360, "10.1.1.99", 0, 40, 7)]


@pytest.mark.parametrize("bucket", [10, 13, 1000])
def test_transitions_match_model_across_buckets(spark, bucket):
    rng = random.Random(bucket)
    # Made-up requests: one visitor never pauses, the other makes many short visits.
    rows = [(k, "10.0.0.9", "ann", 4 * k, rng.choice("abc")) for k in range(150)]
    rows += [(500 + k, "10.0.0.8", "-", rng.randrange(3000), rng.choice("abc")) for k in range(250)]
    counts, where, last, visit = Counter(), defaultdict(set), {}, 0
    for seq, ip, user, t, url in sorted(rows, key=lambda r: (r[1], r[3], r[0])):
        if ip in last and t - last[ip][0] < 10:
            counts[last[ip][1], url] += 1
            where[last[ip][1], url].add(visit)
        else:
            visit += 1
        last[ip] = t, url
    df = spark.createDataFrame(rows, "seq long, ip string, user_id string, event_time long, url string")
    got = transitions(df, 10, bucket).collect()
    assert {(r.from_url, r.to_url): (r.transitions, r.visits) for r in got} == {
        pair: (n, len(where[pair])) for pair, n in counts.items()}
    assert sum(r.share for r in got) == pytest.approx(len({a for a, _ in counts}))
