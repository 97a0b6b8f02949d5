"""Review sentiment and the monthly backtest against plain Python, and what they must not grow with."""

import datetime
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from starcast.operators import sentiment
from starcast.plans import model_queries
from starcast.plans.study import CatalogStudy
from starcast.sources.listings import read_table

ZERO = 1e-9


def plain_sentiment(rows):
    """(score, sentiment) by review_id, from rows (review_id, app, stars, review)."""
    texts = {i: (app, stars, regex.findall(r"[\p{L}\p{Nd}]+", text.lower())) for i, app, stars, text in rows if text is not None}
    kinds = {True: [w for _, s, w in texts.values() if s in (4, 5)], False: [w for _, s, w in texts.values() if s in (1, 2)]}
    good, bad = (Counter(x for words in kinds[k] for x in words) for k in (True, False))
    v = len(good | bad)
    out = {}
    for i, (app, stars, words) in texts.items():
        if not kinds[True] or not kinds[False]:
            out[i] = app, stars, None, None
            continue
        score = math.log(len(kinds[True]) / len(kinds[False]))
        for w in words:
            if good[w] or bad[w]:
                score += math.log((good[w] + 1) / (good.total() + v)) - math.log((bad[w] + 1) / (bad.total() + v))
        out[i] = app, stars, score, "neutral" if abs(score) <= ZERO else "positive" if score > 0 else "negative"
    return out


def same_sentiment(got, want):
    found = {r.review_id: r for r in got}
    assert len(got) == len(found) == len(want)
    for i, (app, stars, score, kind) in want.items():
        r = found[i]
        assert (r.app, r.stars, r.sentiment) == (app, stars, kind)
        assert r.score is None if score is None else abs(r.score - score) < ZERO


SCHEMA = "review_id long, app string, stars long, review string"


def test_sentiment_of_odd_texts_and_unseen_words(spark, monkeypatch):
    """Made-up reviews; a few broadcast rows and a low share for common words put every kind of join to work."""
    rows = [(1, "a", 5, "Great, GREAT app"), (2, "a", 1, "bad app 42"), (3, "b", None, "great unseen"), (4, "b", 3, ""), (5, "b", 3, "…!"), (6, "c", 4, "ÉTÉ été 日本"), (7, "c", None, None), (8, "c", 9, "bad"), (9, "d", 2, "the the the bad")]
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    want = plain_sentiment(rows)
    same_sentiment(sentiment.review_sentiment(docs).collect(), want)
    for share in (1, 5, 100):
        monkeypatch.setattr(sentiment, "COMMON_SHARE", share)
        same_sentiment(sentiment.review_sentiment(docs, max_broadcast_rows=0).collect(), want)


@pytest.mark.parametrize("rows", [[], [(1, "a", 5, "only good")], [(1, "a", None, "x")]])
def test_sentiment_without_examples_of_both_kinds(spark, rows):
    same_sentiment(sentiment.review_sentiment(spark.createDataFrame(rows, SCHEMA)).collect(), plain_sentiment(rows))


def shrunk(rows, lambdas, mu):
    """Effects of the three factors, each fitted on what the ones before leave."""
    effects = []
    for k, lam in enumerate(lambdas):
        sums = defaultdict(list)
        for y, levels in rows:
            sums[levels[k]].append(y - mu - sum(e[levels[j]] for j, e in enumerate(effects)))
        effects.append({level: math.fsum(v) / (len(v) + lam) for level, v in sums.items()})
    return effects


def plain_backtest(rows):
    """One tuple per month from the third on, each month fitted apart, from rows (month, rating, levels)."""
    months, grid, out = sorted({m for m, *_ in rows}), np.arange(1601) * 0.25, []
    for previous, month in zip(months[1:], months[2:]):
        early, last = ([(y, f) for m, y, f in rows if keep(m)] for keep in (lambda m: m < previous, lambda m: m == previous))
        mu, lambdas = np.mean([y for y, _ in early]), []
        for k in range(3):
            effects = shrunk(early, [*lambdas, 0.0], mu)
            sizes = Counter(f[k] for _, f in early)
            left = np.array([y - mu - sum(effects[j].get(f[j], 0.0) for j in range(k)) for y, f in last])
            n = np.array([sizes[f[k]] for _, f in last])
            total = n * np.array([effects[k].get(f[k], 0.0) for _, f in last])
            effect = np.where(n > 0, total / np.maximum(n + grid[:, None], 1e-9), 0.0)
            lambdas.append(float(grid[np.argmin(np.sqrt(np.mean((left - effect) ** 2, axis=1)))]))
        past, test = early + last, [(y, f) for m, y, f in rows if m == month]
        mu = np.mean([y for y, _ in past])
        effects = shrunk(past, lambdas, mu)
        plain = [y - mu for y, _ in test]
        full = [y - mu - sum(e.get(level, 0.0) for e, level in zip(effects, f)) for y, f in test]
        out.append((month, len(past), len(test), *lambdas, *(math.sqrt(np.mean(np.square(x))) for x in (plain, full))))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_equals_separate_fits(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    clean = CatalogStudy.from_folder(spark, data_dir).clean.selectExpr("date_format(scraped_at, 'yyyy-MM-01') m", "rating", "category", "installs", "genres").collect()
    want = plain_backtest([(datetime.date.fromisoformat(r.m), r.rating, (r.category, r.installs, r.genres)) for r in clean])
    got = sorted(tuple(r) for r in model_queries.monthly_backtest(spark, data_dir).collect())
    assert [r[:6] for r in got] == [r[:6] for r in want]
    np.testing.assert_allclose([r[6:] for r in got], [r[6:] for r in want], rtol=1e-10)
