"""How users rate each release of an app, compared with the release before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.clean import drop_malformed
from starcast.operators.joins import MAX_BROADCAST_ROWS
from starcast.session import materialize_counted

NO_VERSION = "Varies with device"


def releases(listings: DataFrame) -> DataFrame:
    """(app, version, released_at, replaced_at) of every release seen in the catalog.

    Successive listings of an app with the same version are one release, which
    lasts until the first listing with another version (null for the last one).
    Malformed listings and those without an app or a version are ignored.
    """
    usable = drop_malformed(listings).filter(F.col("app").isNotNull() & F.col("current_ver").isNotNull() & (F.col("current_ver") != NO_VERSION))
    in_order = Window.partitionBy("app").orderBy("scraped_at", "row_id")
    # Copies of a record follow each other with the same version, so they start no release.
    seen = usable.select("app", "row_id", "scraped_at", F.col("current_ver").alias("version"))
    starts = seen.withColumn("before", F.lag("version").over(in_order)).filter(F.col("before").isNull() | (F.col("before") != F.col("version")))
    return starts.select("app", "version", F.col("scraped_at").alias("released_at"), F.lead("scraped_at").over(in_order).alias("replaced_at"))


def release_ratings(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews and mean stars of each release, and the change from the app's previous release with reviews.

    A review belongs to the release that was current when it was sent. Reviews
    without 1 to 5 stars, or sent before the app's first listing, do not count;
    a review delivered again counts once.
    """
    found, n_releases = materialize_counted(releases(listings))
    found = F.broadcast(found) if n_releases <= MAX_BROADCAST_ROWS else found
    starred = reviews.filter(F.col("stars").between(1, 5)).select("review_id", "app", "stars", "reviewed_at").dropDuplicates(["review_id"])
    current = (F.col("released_at") <= F.col("reviewed_at")) & (F.col("replaced_at").isNull() | (F.col("reviewed_at") < F.col("replaced_at")))
    rated = starred.join(found, "app").filter(current).groupBy("app", "released_at", "version").agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
    previous = F.lag("mean_stars").over(Window.partitionBy("app").orderBy("released_at"))
    return rated.withColumn("change", F.col("mean_stars") - previous)
