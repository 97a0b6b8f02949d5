"""Named queries that audit, clean and describe the catalog.

Each takes a session and a data folder holding ``app_listings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import audit, clean as cleaning, distributions as dist, profile, reports
from starcast.operators.approx import approx_quantiles, frequent_keys
from starcast.operators.effects import table_from_sums
from starcast.operators.evaluate import top_rows
from starcast.operators.ordering import ordinal
from starcast.operators.splines import smooth_band
from starcast.plans.study import TARGET, CatalogStudy
from starcast.plans.tables import write_table
from starcast.session import materialize, output_dir
from starcast.sources.listings import LISTING_COLUMNS, read_listings


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and type of every stored column of the raw catalog."""
    prof = audit.table_profile(read_listings(spark, data_dir))
    return prof.select(
        F.col("position").cast("int").alias("position"),
        "column_name",
        "data_type",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_columns").cast("int").alias("n_columns"),
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of unparseable ratings and reviews, letter-led sizes and installs, NaN types."""
    return audit.catalog_audit(read_listings(spark, data_dir))


def pattern_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed raw rows (NaN type or letter/comma-led installs) with the reason."""
    return audit.pattern_rows(read_listings(spark, data_dir))


def non_numeric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose review count is not a number."""
    return audit.non_numeric_rows(read_listings(spark, data_dir), "reviews")


def parse_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed view of rating, reviews and installs for every raw row."""
    return cleaning.parse_numeric_fields(read_listings(spark, data_dir))


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a usable rating (a number, not NaN, at most 5)."""
    return cleaning.valid_ratings(read_listings(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each cleaning step."""
    funnel = cleaning.cleaning_funnel(read_listings(spark, data_dir))
    return funnel.select(F.col("order").cast("int").alias("order"), "stage", F.col("n").cast("bigint").alias("n"))


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalog; writes it and the quarantine of dropped rows, replacing earlier runs."""
    listings = read_listings(spark, data_dir)
    root = output_dir(spark, data_dir, "catalog_clean")
    write_table(cleaning.quarantine(listings), f"{root}/quarantine")
    return write_table(cleaning.clean_catalog(listings), f"{root}/clean")


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cleaning drops, with its reason: malformed, unrated or repeated app."""
    return cleaning.quarantine(read_listings(spark, data_dir)).select(*LISTING_COLUMNS, "reason")


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rated_rows(read_listings(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of the categorical columns among rated rows."""
    return profile.value_counts(_rated(spark, data_dir))


def duplicate_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps with more than one rated row, most repeated first."""
    return profile.duplicate_keys(_rated(spark, data_dir), "app").select("app", "count", "rank")


def repeated_app_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated row of an app that has more than one, for review before deduplication."""
    return profile.rows_of_repeated_keys(_rated(spark, data_dir), "app").select(*LISTING_COLUMNS)


def app_lookup(spark: SparkSession, data_dir: str, app: str | None = None) -> DataFrame:
    """All raw rows of one app name; by default the app with the most rated rows."""
    listings = read_listings(spark, data_dir)
    if app is not None:
        return listings.filter(F.col("app") == F.lit(app)).select(*LISTING_COLUMNS)
    top = top_rows(
        profile.key_counts(cleaning.rated_rows(listings).filter(F.col("app").isNotNull()), "app"),
        [F.col("count").desc(), F.col("app").asc()],
        1,
        ["app"],
    ).select("app")
    return listings.join(F.broadcast(top), "app", "left_semi").select(*LISTING_COLUMNS)


def genre_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each genre word over rated rows."""
    return profile.genre_token_counts(_rated(spark, data_dir))


def popular_genre_tokens(spark: SparkSession, data_dir: str, k: int = 250) -> DataFrame:
    """Genre words carried by more than ``k`` rated rows."""
    return genre_token_counts(spark, data_dir).filter(F.col("count") > k)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_catalog(read_listings(spark, data_dir))


def cardinality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of the descriptive columns of the clean catalog."""
    out = profile.cardinality_summary(_clean(spark, data_dir))
    return out.select(F.col("position").cast("int").alias("position"), "column_name", "total")


def approx_cardinality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of the descriptive columns of the clean catalog."""
    return profile.approx_cardinality(_clean(spark, data_dir))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartile breaks of the clean catalog."""
    return approx_quantiles(_clean(spark, data_dir), TARGET)


def approx_frequent_apps(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """App names holding at least ``phi`` of all raw rows, from bounded-memory summaries."""
    return frequent_keys(read_listings(spark, data_dir), "app", phi)


def genre_tokens_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre words of every clean app, one row per word."""
    return profile.genre_tokens_per_row(_clean(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The categories holding the most clean apps."""
    return profile.top_groups(_clean(spark, data_dir), "category", n)


def catalog_by_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole clean catalog numbered by install tier descending, then file order."""
    clean = _clean(spark, data_dir).select("row_id", "app", "installs")
    ordered = ordinal(clean, [F.col("installs").desc_nulls_last(), F.col("row_id").asc()])
    return ordered.select("position", "row_id", "app", "installs")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean apps per rating value up to 5."""
    return dist.rating_distribution(_clean(spark, data_dir))


def installs_distribution(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Clean apps per install tier, for tiers with more than ``k`` apps."""
    return dist.installs_distribution(_clean(spark, data_dir), k)


def installs_range_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest install tier in each category."""
    return dist.range_by_group(_clean(spark, data_dir), "category", "installs")


def reviews_installs_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean apps per (reviews, installs) pair."""
    return _clean(spark, data_dir).groupBy("reviews", "installs").agg(F.count(F.lit(1)).alias("count"))


def installs_count_trend(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """LOESS curve of app count against install tier over the install distribution."""
    return dist.local_quadratic(dist.installs_distribution(_clean(spark, data_dir), k), "installs", "count")


def reviews_installs_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curve of install tier against review count over all clean apps.

    Apps are first counted per distinct (reviews, installs) pair, so the curve
    costs one pass over the catalog and then work in the number of pairs.
    """
    return dist.local_quadratic(reviews_installs_pairs(spark, data_dir), "reviews", "installs", weight="count")


def category_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of log10 training apps per category."""
    return dist.group_size_histogram(CatalogStudy.from_folder(spark, data_dir).training, "category", 30)


def genre_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of log10 training apps per genres value."""
    return dist.group_size_histogram(CatalogStudy.from_folder(spark, data_dir).training, "genres", 30)


def category_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-bin histogram of the unregularized category effects."""
    study = CatalogStudy.from_folder(spark, data_dir)
    sums, _ = study.first_sums
    return dist.chart_histogram(table_from_sums(sums, study.factors[0], 0.0), "effect", 10)


def category_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: size, ratings, install span, genre variety, paid apps and the category effect."""
    study = CatalogStudy.from_folder(spark, data_dir)
    sums, n_levels = study.first_sums
    return reports.category_dashboard(study.clean, table_from_sums(sums, study.factors[0], 0.0), n_levels)


def install_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per install tier: apps, mean rating, mean reviews and paid share."""
    return reports.install_tier_report(_clean(spark, data_dir))


def app_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: how often and when it was listed and how its rating moved."""
    return reports.app_listing_history(read_listings(spark, data_dir))


def score_unrated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings for apps with no rated listing, from the training-fitted tuned model."""
    study = CatalogStudy.from_folder(spark, data_dir)
    listings = study.listings
    unrated = cleaning.drop_malformed(listings).filter(~cleaning.rated())
    # One row per app first, so that a popular app's rows do not meet in the join.
    first = cleaning.first_row_per_key(unrated, "app", "row_id", ["row_id", "app", "category", "installs", "genres"])
    first = first.join(study.rated.select("app"), first["app"].eqNullSafe(study.rated["app"]), "left_anti")
    first = first.withColumn("installs", cleaning.parse_installs("installs"))
    return study.tuned.transform(first)


def price_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps, mean rating and mean reviews per price band, with paid apps compared to free ones."""
    return reports.price_tier_report(_clean(spark, data_dir))


def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean apps per band of download size."""
    return reports.size_distribution(_clean(spark, data_dir))


def app_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical name of every spelling; writes the clean catalog with one record per canonical name."""
    listings = read_listings(spark, data_dir)
    names = materialize(reports.canonical_names(listings))
    rated = cleaning.rated_rows(listings).withColumn("_name", reports.name_key("app"))
    first = cleaning.parse_fields(cleaning.first_row_per_key(rated, "_name", "row_id", LISTING_COLUMNS))
    renamed = first.join(names.select("app", "canonical_app"), "app", "left").withColumn("app", F.col("canonical_app"))
    write_table(renamed.select(*LISTING_COLUMNS), f"{output_dir(spark, data_dir, 'app_name_resolution')}/clean")
    return names


def reviews_installs_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth curve of install tier against review count over all clean apps, with its 95% confidence band."""
    return smooth_band(CatalogStudy.from_folder(spark, data_dir).clean, "reviews", "installs")
