"""Rings of reviewers and hidden tastes against plain Python that compares every pair and fits every user apart."""

import glob
import hashlib
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from starcast.operators.rings import review_rings
from starcast.sources.listings import read_table

SCHEMA = "review_id long, user_id long, app string, stars long, reviewed_at timestamp"


def plain_rings(rows):
    """``rows``: (user, app, stars, time)."""
    by_app = defaultdict(set)
    for user, app, stars, at in rows:
        if stars in (1, 5):
            by_app[app, stars].add((user, at))
    acts = defaultdict(set)
    for (app, _), sent in by_app.items():
        for (u, s), (v, t) in combinations(sent, 2):
            if u != v and abs(s - t) <= timedelta(hours=72):
                acts[min(u, v), max(u, v)].add(app)
    links = {pair: apps for pair, apps in acts.items() if len(apps) >= 2}
    near = defaultdict(set)
    for u, v in links:
        near[u].add(v)
        near[v].add(u)
    out = {}
    for start in sorted(near):
        if start not in out:
            ring, todo = {start}, [start]
            while todo:
                new = near[todo.pop()] - ring
                ring |= new
                todo += new
            apps = set().union(*(a for (u, _), a in links.items() if u in ring))
            out |= {u: (start, len(near[u]), len(ring), len(apps)) for u in ring}
    return out


def as_rings(df):
    rows = df.collect()
    found = {r.user_id: (r.ring, r.links, r.ring_users, r.ring_apps) for r in rows}
    assert len(found) == len(rows)
    return found


def test_rings_on_popular_apps_and_at_the_edge_of_three_days(spark):
    rng = random.Random(5)
    start = datetime(2026, 1, 1)
    rows = [(u, rng.choice(["hit", "hit", "second", f"a{rng.randrange(30)}"]), rng.choice([1, 5, 5, 3, None]), start + timedelta(hours=12 * rng.randrange(120))) for u in range(1, 90) for _ in range(6)]
    # Two users exactly 72 hours apart on two apps, and two a second further apart.
    rows += [(u, app, stars, start + timedelta(seconds=at)) for u, at in ((201, 0), (200, 259200), (301, 0), (300, 259201)) for app, stars in ((f"edge{u // 100}", 1), (f"edge{u // 100}b", 5))]
    # A chain of users, each acting with the next on two apps of their own.
    rows += [(u, f"chain{k}-{i}", 1, start) for k in range(400, 440) for i in range(2) for u in (k, k + 1)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)] * 2, SCHEMA)
    found = as_rings(review_rings(table))
    assert found == plain_rings(rows)
    assert found[200] == (200, 1, 2, 2) and 300 not in found and found[440] == (400, 1, 41, 80)
    assert as_rings(review_rings(table.limit(0))) == {}


def plain_fit(ratings, penalty, size=8, rounds=10):
    apps = {a: np.array([int(hashlib.md5(f"{k}:{a}".encode()).hexdigest()[:8], 16) / 2**32 - 0.5 for k in range(1, size + 1)]) for _, a, _ in ratings}
    users = {}

    def solve(at, other):
        rows = defaultdict(list)
        for r in ratings:
            rows[r[at]].append((other[r[1 - at]], r[2]))
        out = {}
        for key, seen in rows.items():
            x, y = np.array([v for v, _ in seen]), np.array([v for _, v in seen])
            out[key] = np.linalg.solve(x.T @ x + penalty * np.eye(size), x.T @ y)
        return out

    for _ in range(rounds):
        users = solve(0, apps)
        apps = solve(1, users)
    return users, apps
