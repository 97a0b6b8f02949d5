"""Rings of users who push the same apps up or down together.

Two users act together on an app when both give it one star, or both five,
within three days. Users who do so on two or more apps are linked, and a ring
is everyone reached over links.

Nearly everybody reviews the most popular apps, so comparing all their
reviewers would drown the search. Two users with two apps in common share at
least one that is not the most popular app of either. Pairs are therefore
sought without each user's most popular app, which is then looked up only for
the pairs found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.components import connected_components
from starcast.session import materialize

EXTREMES = (1, 5)
HOURS = 72
LEAST_APPS = 2


def _extreme_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with one or five stars: user_id, app, stars, at (microseconds), top (the user's most popular app)."""
    sent = reviews.filter(F.col("stars").isin(*EXTREMES)).select("user_id", "app", "stars", F.unix_micros("reviewed_at").alias("at")).distinct()
    popularity = sent.groupBy("app").agg(F.count(F.lit(1)).alias("popularity"))
    by_user = sent.select("user_id", "app").distinct().join(popularity, "app")
    tops = by_user.groupBy("user_id").agg(F.max(F.struct("popularity", "app")).alias("most"), F.count(F.lit(1)).alias("apps"))
    # A user of a single app shares no second one with anybody.
    active = tops.filter(F.col("apps") >= LEAST_APPS).select("user_id", F.col("most.app").alias("top_app"))
    return sent.join(active, "user_id").select("user_id", "app", "stars", "at", (F.col("app") == F.col("top_app")).alias("top"))


def _close_pairs(sent: DataFrame, span: int) -> DataFrame:
    """Every two users (a < b) who act together on an app: a, b, app.

    Time is cut into pieces of the longest distance, so the later review lies
    in the same piece as the earlier one or in the next.
    """
    piece = F.floor(F.col("at") / span)
    earlier = sent.select("app", "stars", piece.alias("piece"), F.col("user_id").alias("u"), F.col("at").alias("first_at"))
    later = sent.select("app", "stars", F.explode(F.array(piece, piece - 1)).alias("piece"), F.col("user_id").alias("v"), F.col("at").alias("last_at"))
    met = earlier.join(later, ["app", "stars", "piece"]).filter((F.col("u") != F.col("v")) & (F.col("last_at") - F.col("first_at")).between(0, span))
    return met.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"), "app").distinct()


def _on_top_apps(pairs: DataFrame, sent: DataFrame, span: int) -> DataFrame:
    """The given pairs (a, b) once more for the most popular app of either user, where they act together on it."""
    one = sent.filter("top").select(F.col("user_id").alias("u"), "app", "stars", F.col("at").alias("u_at"))
    other = sent.select(F.col("user_id").alias("v"), "app", "stars", F.col("at").alias("v_at"))
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))
    met = both.join(one, "u").join(other, ["v", "app", "stars"]).filter(F.abs(F.col("u_at") - F.col("v_at")) <= span)
    return met.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"), "app")


def joint_apps(reviews: DataFrame, hours: int = HOURS) -> DataFrame:
    """Linked users and the apps on which they act together: a, b (a < b), app."""
    span = hours * 3_600_000_000
    sent = materialize(_extreme_reviews(reviews))
    found = materialize(_close_pairs(sent.filter("not top"), span))
    acts = materialize(found.unionByName(_on_top_apps(found.select("a", "b").distinct(), sent, span)).distinct())
    linked = acts.groupBy("a", "b").count().filter(F.col("count") >= LEAST_APPS).select("a", "b")
    return acts.join(linked, ["a", "b"], "left_semi")


def review_rings(reviews: DataFrame, hours: int = HOURS) -> DataFrame:
    """One row for each user with a link: user_id, ring, links, ring_users, ring_apps.

    ``ring`` is the smallest user_id of the ring, ``links`` the number of users
    linked to this one directly, ``ring_apps`` the number of apps on which
    linked users of the ring act together. Reviews delivered twice count once.
    """
    acts = materialize(joint_apps(reviews, hours))
    links = acts.select("a", "b").distinct()
    rings = materialize(connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("ring")))
    degrees = links.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("links"))
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_users"))
    apps = acts.join(rings, acts["a"] == rings["user_id"]).select("ring", "app").distinct().groupBy("ring").agg(F.count(F.lit(1)).alias("ring_apps"))
    return rings.join(degrees, "user_id").join(sizes, "ring").join(apps, "ring").select("user_id", "ring", "links", "ring_users", "ring_apps")
