"""Named queries of the rating model: split, effects, tuning, leaderboard and scoring.

Each takes a session and a data folder holding ``app_listings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.stats import round_half_even_exact
from starcast.operators.backtest import monthly_backtest as backtest
from starcast.operators.drivers import digits, rating_drivers as drive
from starcast.operators.evaluate import holdout_rmse, leaderboard, prediction_summary as summarize_predictions
from starcast.operators.evaluate import residuals_by, top_rows
from starcast.operators.split import HOLDOUT, TRAINING, split_strata as strata_table
from starcast.operators.tuning import added_effect
from starcast.plans.study import ADDED, TARGET, CatalogStudy
from starcast.plans.tables import write_table
from starcast.session import output_dir


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every clean row in the seeded, stratified 10% holdout; writes both sides."""
    study = CatalogStudy.from_folder(spark, data_dir)
    study.write_sides(output_dir(spark, data_dir, "holdout_split"))
    return study.split.select(
        "row_id", F.col("stratum").cast("int").alias("stratum"), "side", "moved"
    )


def split_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds, size, candidates, moved and kept rows of each rating stratum."""
    study = CatalogStudy.from_folder(spark, data_dir)
    return strata_table(study.split, study.breaks, study.fraction).select(
        F.col("stratum").cast("int").alias("stratum"), "lower", "upper", "n", "candidates", "moved", "holdout"
    )


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mean, its holdout RMSE and the sizes of both sides."""
    study = CatalogStudy.from_folder(spark, data_dir)
    mu = F.lit(study.mu).cast("double")
    sides = study.split.agg(
        F.count_if(F.col("side") != HOLDOUT).alias("n_training"),
        F.count_if(F.col("side") == HOLDOUT).alias("n_holdout"),
        F.sqrt(F.avg(F.when(F.col("side") == HOLDOUT, F.pow(F.col(TARGET) - mu, 2)))).alias("rmse"),
    )
    return sides.select(mu.alias("mu"), "rmse", "n_training", "n_holdout")


def _effects(study: CatalogStudy, k: int) -> DataFrame:
    f = study.factors[k]
    return study.plain.tables[k].select(f, F.col("n").cast("bigint").alias("n"), "effect")


def category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training residual after the global mean, per category."""
    return _effects(CatalogStudy.from_folder(spark, data_dir), 0)


def installs_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training residual after mean and category effect, per install tier."""
    return _effects(CatalogStudy.from_folder(spark, data_dir), 1)


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training residual after mean, category and install effects, per genres value."""
    return _effects(CatalogStudy.from_folder(spark, data_dir), 2)


def _curve(study: CatalogStudy, k: int) -> DataFrame:
    return study.tuning.stages[k].curve


def lambda_curve_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE at each penalty of the grid, tuning stage 1 (category)."""
    return _curve(CatalogStudy.from_folder(spark, data_dir), 0)


def lambda_curve_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE at each penalty of the grid, tuning stage 2 (install tier)."""
    return _curve(CatalogStudy.from_folder(spark, data_dir), 1)


def lambda_curve_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE at each penalty of the grid, tuning stage 3 (genres)."""
    return _curve(CatalogStudy.from_folder(spark, data_dir), 2)


def tuned_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen penalty of each factor and the holdout RMSE at it."""
    study = CatalogStudy.from_folder(spark, data_dir)
    return study.tuning.table()


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the seven models; writes the board."""
    study = CatalogStudy.from_folder(spark, data_dir)
    board = leaderboard(study.holdout, study.plain, study.tuned, TARGET)
    return write_table(board, output_dir(spark, data_dir, "model_leaderboard")).select(
        F.col("step").cast("int").alias("step"), "method", "rmse"
    )


def holdout_refit_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects refitted on the holdout at the tuned penalties, keeping the training mean.

    This is the final model of the scoring report; since it is fitted on the
    rows it is then checked on, its holdout errors are optimistic.
    """
    return CatalogStudy.from_folder(spark, data_dir).refit.effects()


def training_tuned_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects fitted on training rows at the tuned penalties, free of holdout leakage."""
    return CatalogStudy.from_folder(spark, data_dir).tuned.effects()


def effects_by_content_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content rating as a fourth tuned effect, with the holdout RMSE before and after adding it."""
    study = CatalogStudy.from_folder(spark, data_dir)
    return added_effect(study.side_cells(TRAINING), study.side_cells(HOLDOUT), study.tuned, ADDED)


def _scored_catalog(study: CatalogStudy) -> DataFrame:
    cols = ["row_id", "app", "category", "installs", "genres", TARGET]
    return study.refit.transform(study.clean.select(*cols, "type"))


def catalog_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean app scored by the holdout-refitted model; writes the scored table."""
    study = CatalogStudy.from_folder(spark, data_dir)
    scored = _scored_catalog(study).drop("type")
    return write_table(scored, output_dir(spark, data_dir, "catalog_scoring"))


def _scored_holdout(study: CatalogStudy) -> DataFrame:
    return study.refit.transform(study.side_rows(HOLDOUT).select("row_id", "app", *study.factors, TARGET))


def residuals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted against mean actual rating per category on the holdout."""
    return residuals_by(_scored_holdout(CatalogStudy.from_folder(spark, data_dir)), "category")


def residuals_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted against mean actual rating per app on the holdout."""
    return residuals_by(_scored_holdout(CatalogStudy.from_folder(spark, data_dir)), "app")


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: scored apps, mean rating and mean prediction."""
    study = CatalogStudy.from_folder(spark, data_dir)
    return summarize_predictions(_scored_catalog(study), "category")


def prediction_summary_rounded(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The largest categories of the scoring summary with means rounded half-even to one decimal."""
    summary = prediction_summary(spark, data_dir)
    order = [F.col("n").desc(), F.col("category").asc_nulls_last()]
    head = top_rows(summary, order, n, ["category", "n", "avg_rating", "avg_prediction"])
    return head.select(
        "position",
        "category",
        "n",
        round_half_even_exact(F.col("avg_rating"), 1).alias("avg_rating"),
        round_half_even_exact(F.col("avg_prediction"), 1).alias("avg_prediction"),
    )


def prediction_snapshot(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First scored apps in category order, then file order."""
    study = CatalogStudy.from_folder(spark, data_dir)
    scored = _scored_catalog(study).filter(F.col("prediction").isNotNull())
    order = [F.col("category").asc_nulls_last(), F.col("row_id").asc()]
    return top_rows(scored, order, n, ["row_id", "app", TARGET, "category", "type", "genres", "prediction"])


def _training_scored(study: CatalogStudy) -> DataFrame:
    rows = study.split.select("row_id", "side", TARGET, *study.factors)
    return study.tuned.transform(rows)


def catalog_scoring_training_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean app scored by the training-fitted tuned model, with its split side; written."""
    study = CatalogStudy.from_folder(spark, data_dir)
    scored = _training_scored(study).select("row_id", "side", TARGET, "prediction")
    return write_table(scored, output_dir(spark, data_dir, "catalog_scoring_training_fit"))


def honest_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the training-fitted tuned model."""
    study = CatalogStudy.from_folder(spark, data_dir)
    return holdout_rmse(_training_scored(study).filter(F.col("side") == HOLDOUT))


def top_reviewed_apps(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most-reviewed training apps."""
    study = CatalogStudy.from_folder(spark, data_dir)
    order = [F.col("reviews").desc_nulls_last(), F.col("row_id").asc()]
    return top_rows(study.side_rows(TRAINING), order, n, ["row_id", "app", "reviews"])


def least_reviewed_apps(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The least-reviewed training apps."""
    study = CatalogStudy.from_folder(spark, data_dir)
    order = [F.col("reviews").asc_nulls_last(), F.col("row_id").asc()]
    return top_rows(study.side_rows(TRAINING), order, n, ["row_id", "app", "reviews"])


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the rating model on each month's new apps, learned and tuned on earlier months only."""
    return backtest(CatalogStudy.from_folder(spark, data_dir).clean)


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of seven descriptive columns fitted together, and what each column adds on the holdout."""
    study = CatalogStudy.from_folder(spark, data_dir)
    columns = ["category", "installs", "genres", "content_rating", "type", "android_ver"]
    factors = {c: F.col(c) for c in columns} | {"reviews": digits(F.col("reviews"))}
    sides = study.split.select("row_id", (F.col("side") == TRAINING).alias("training"))
    return drive(study.clean.select("row_id", TARGET, "reviews", *columns).join(sides, "row_id"), factors, study.mu or 0.0)
