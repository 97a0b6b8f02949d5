"""Per-group reports over the clean catalog, app listing histories and spellings of app names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.numbers import is_number_text, parse_number
from starcast.operators.joins import lookup_join
from starcast.session import materialize


def _distinct_with_null(c: str):
    """Distinct values of ``c`` in a group, a null counting as one more value."""
    return F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def category_dashboard(clean: DataFrame, effects: DataFrame, effects_rows: int | None = None) -> DataFrame:
    """Per category: apps, mean rating, install span, distinct genres, paid apps and the effect."""
    paid = F.coalesce(F.col("type") == "Paid", F.lit(False))
    per = clean.groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"),
        F.avg("rating").alias("mean_rating"),
        F.min("installs").alias("min_installs"),
        F.max("installs").alias("max_installs"),
        _distinct_with_null("genres").alias("genres"),
        F.count_if(paid).alias("paid"),
    )
    return lookup_join(per, effects.select("category", "effect"), ["category"], "left", effects_rows)


def install_tier_report(clean: DataFrame) -> DataFrame:
    """Per install tier: apps, mean rating, mean reviews and the share of paid apps."""
    paid = F.coalesce(F.col("type") == "Paid", F.lit(False))
    n = F.count(F.lit(1))
    return clean.groupBy("installs").agg(
        n.alias("apps"),
        F.avg("rating").alias("mean_rating"),
        F.avg("reviews").alias("mean_reviews"),
        (F.count_if(paid) / n).alias("paid_share"),
    )


def app_listing_history(listings: DataFrame) -> DataFrame:
    """Per app: listings, rated listings, first and last crawl time and first and last rating.

    Re-deliveries of a record count once. First and last rating come from the
    rated listings with the smallest and largest (scraped_at, row_id).
    """
    records = listings.dropDuplicates(["row_id"])
    r = parse_number("rating")
    rated = is_number_text("rating")
    when_rated = F.when(rated, F.struct("scraped_at", "row_id"))
    return records.groupBy("app").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(rated).alias("rated"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.min_by(r, when_rated).alias("first_rating"),
        F.max_by(r, when_rated).alias("last_rating"),
    )


def price_tier_report(clean: DataFrame) -> DataFrame:
    """Per price band: apps, mean rating and reviews, and Welch's t of the rating against free apps.

    A band holds its lower bound. ``paid`` covers all prices above 0 once more;
    texts that are not a price, null included, are ``unknown``.
    """
    text = F.regexp_extract("price", r"\A[$]?([0-9]+(?:[.][0-9]+)?)\z", 1)
    price = F.when(text != "", text.cast("double"))
    band = (
        F.when(price.isNull(), "unknown").when(price == 0, "free").when(price < 1, "under 1")
        .when(price < 10, "1 to 10").when(price < 100, "10 to 100").otherwise("100 and up")
    )
    bands = F.when(price > 0, F.array(band, F.lit("paid"))).otherwise(F.array(band))
    per = clean.select(F.explode(bands).alias("band"), "rating", "reviews").groupBy("band").agg(
        F.count(F.lit(1)).alias("apps"),
        F.avg("rating").alias("mean_rating"),
        F.avg("reviews").alias("mean_reviews"),
        F.var_samp("rating").alias("_v"),
    )
    # At most seven rows reach this window.
    everywhere = Window.partitionBy(F.lit(1))

    def free(c: str) -> Column:
        return F.max(F.when(F.col("band") == "free", F.col(c))).over(everywhere)

    compared = ~F.col("band").isin("free", "unknown")
    diff = F.when(compared, F.col("mean_rating") - free("mean_rating"))
    error = F.sqrt(F.col("_v") / F.col("apps") + free("_v") / free("apps"))
    return per.select("band", "apps", "mean_rating", "mean_reviews", diff.alias("rating_diff"), F.try_divide(diff, error).alias("t"))


def size_distribution(clean: DataFrame) -> DataFrame:
    """Apps per download size, in bands from one power of two (in k) to the next.

    ``kind`` is sized, varies (by device) or unknown; a size beyond 64-bit
    whole numbers counts as unknown.
    """
    number = F.regexp_extract("size", r"\A([0-9]+(?:[.][0-9]+)?)[kM]\z", 1)
    k = F.when(number != "", number.cast("double") * F.when(F.endswith("size", F.lit("M")), 1024).otherwise(1))
    whole = k.try_cast("bigint")
    # A number of n binary digits is at least 2^(n-1).
    low = F.when(whole == 0, F.lit(0).cast("bigint")).otherwise(F.pow(F.lit(2), F.length(F.bin(whole)) - 1).cast("bigint"))
    kind = F.when(low.isNotNull(), "sized").when(F.col("size") == "Varies with device", "varies").otherwise("unknown")
    per = clean.select(kind.alias("kind"), low.alias("from_k")).groupBy("kind", "from_k").agg(F.count(F.lit(1)).alias("apps"))
    # At most 66 rows reach this window.
    return per.withColumn("share", F.col("apps") / F.sum("apps").over(Window.partitionBy(F.lit(1))))


def canonical_names(listings: DataFrame) -> DataFrame:
    """Every spelling of an app name with the one most used: app, canonical_app, listings, spellings.

    Names are the same if they differ only in upper and lower case and in white
    space at both ends. Ties go to the spelling with the smallest row_id.
    Re-deliveries of a record count once; null names are left out.
    """
    spellings = materialize(
        listings.filter(F.col("app").isNotNull())
        .groupBy("app")
        .agg(F.count_distinct("row_id").alias("listings"), F.min("row_id").alias("_first"))
        .withColumn("_name", name_key("app"))
    )
    best = F.struct(F.col("listings"), -F.col("_first"))
    names = spellings.groupBy("_name").agg(F.max_by("app", best).alias("canonical_app"), F.count(F.lit(1)).alias("spellings"))
    return spellings.join(names, "_name").select("app", "canonical_app", "listings", "spellings")


def name_key(c: str) -> Column:
    """An app name in upper case without white space (of any script) at its ends."""
    return F.upper(F.regexp_replace(c, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))
