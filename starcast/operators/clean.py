"""Cleaning the raw catalog.

Cleaning runs in a fixed order, because each step changes which row survives
the next:

1. drop malformed rows: ``type`` contains ``NaN`` or ``installs`` starts with
   an ASCII letter or a comma (a null cell matches neither test);
2. drop unrated rows: ``rating`` is not a plain number (``NaN`` included);
3. keep, for each app name, the rated row with the smallest ``row_id``.

Then ``rating``, ``reviews`` and ``installs`` are parsed. App names compare
exactly and a null name is one app. Exact re-deliveries of a record share its
``row_id`` and survive once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.numbers import is_number_text, parse_installs, parse_number, parse_whole
from starcast.functions.text import installs_letter_or_comma_led, type_has_nan
from starcast.operators.joins import lookup_join
from starcast.session import materialize_counted
from starcast.sources.listings import LISTING_COLUMNS

MALFORMED = "malformed"
UNRATED = "unrated"
REPEATED = "repeated app"


def malformed(type_col: str = "type", installs_col: str = "installs") -> Column:
    """A NaN type or a letter- or comma-led install tier."""
    return type_has_nan(type_col) | installs_letter_or_comma_led(installs_col)


def rated(rating_col: str = "rating") -> Column:
    """The rating text is a plain number (so neither missing nor NaN)."""
    return is_number_text(rating_col)


def drop_malformed(listings: DataFrame) -> DataFrame:
    """Step 1: rows that are not malformed."""
    return listings.filter(~malformed())


def rated_rows(listings: DataFrame) -> DataFrame:
    """Steps 1 and 2: well-formed rows with a numeric rating, copies kept."""
    return listings.filter(~malformed() & rated())


def parse_fields(df: DataFrame) -> DataFrame:
    """Parse rating to double, reviews and installs to bigint, in place."""
    return (
        df.withColumn("rating", parse_number("rating"))
        .withColumn("reviews", parse_whole("reviews"))
        .withColumn("installs", parse_installs("installs"))
    )


def first_row_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """The row with the smallest ``order`` value for each ``key`` (null is a key), as ``columns``.

    ``row_number() == 1`` over the key lets Spark keep only each key's first
    row in every map task before the shuffle (a partial group limit), so a key
    repeated across the whole table costs one row per task; and since no
    whole row is packed into one value, later projections prune the columns
    that are read and shuffled. Exact copies share ``order`` and one survives.
    """
    first = F.row_number().over(Window.partitionBy(key).orderBy(F.col(order).asc()))
    return df.withColumn("_first", first).filter(F.col("_first") == 1).select(*columns)


def clean_catalog(listings: DataFrame) -> DataFrame:
    """One parsed row per app: its first well-formed, rated listing."""
    return parse_fields(first_row_per_key(rated_rows(listings), "app", "row_id", LISTING_COLUMNS))


def quarantine(listings: DataFrame) -> DataFrame:
    """Rows that cleaning drops, each with its reason: malformed, unrated or repeated app.

    Re-deliveries of a kept record are the same record and are not listed.
    """
    reason = F.when(malformed(), F.lit(MALFORMED)).when(~rated(), F.lit(UNRATED))
    tagged = listings.withColumn("reason", reason)
    early = tagged.filter(F.col("reason").isNotNull())
    kept_ids = (
        tagged.filter(F.col("reason").isNull())
        .groupBy("app")
        .agg(F.min("row_id").alias("_kept"))
        .select(F.col("_kept").alias("row_id"))
    )
    # Whole rows are not shuffled to find the repeated ones, only their ids.
    good = tagged.filter(F.col("reason").isNull())
    repeated_ids, n_repeated = materialize_counted(good.select("row_id").join(kept_ids, "row_id", "left_anti").distinct())
    repeated = lookup_join(good, repeated_ids, ["row_id"], "left_semi", n_repeated)
    return early.unionByName(repeated.withColumn("reason", F.lit(REPEATED)))


def cleaning_funnel(listings: DataFrame) -> DataFrame:
    """Row counts after each cleaning step: (order, stage, n)."""
    step_counts = listings.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(~malformed()).alias("after_malformed"),
        F.count_if(~malformed() & rated()).alias("after_unrated"),
    )
    per_app = rated_rows(listings).groupBy("app").count()
    app_counts = per_app.agg(
        F.count_if(F.col("count") > 1).alias("repeated_apps"),
        F.count(F.lit(1)).alias("clean"),
    )
    def stage(order: int, name: str):
        return F.struct(F.lit(order).alias("order"), F.lit(name).alias("stage"), F.col(name).alias("n"))

    first = step_counts.select(F.inline(F.array(stage(1, "raw"), stage(2, "after_malformed"), stage(3, "after_unrated"))))
    second = app_counts.select(F.inline(F.array(stage(4, "repeated_apps"), stage(5, "clean"))))
    return first.unionByName(second)


def parse_numeric_fields(listings: DataFrame) -> DataFrame:
    """Every raw row with rating, reviews and installs parsed (null where not a number)."""
    return listings.select(
        "row_id",
        parse_number("rating").alias("rating"),
        parse_whole("reviews").alias("reviews"),
        parse_installs("installs").alias("installs"),
    )


def valid_ratings(listings: DataFrame, max_rating: float = 5.0) -> DataFrame:
    """Raw rows whose rating is a number, not NaN and at most ``max_rating``."""
    r = parse_number("rating")
    return listings.filter(r.isNotNull() & ~F.isnan(r) & (r <= F.lit(max_rating))).select(
        "row_id", "app", "category", r.alias("rating")
    )
