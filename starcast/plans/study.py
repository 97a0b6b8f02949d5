"""The catalog study: clean, split, tune and score, each step computed once.

A study reads one raw listing table and exposes every stage of the analysis
as a lazily built, materialized DataFrame, so the queries that share stages
(the split, the tuned model) do not recompute them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.clean import clean_catalog
from starcast.operators.effects import FACTORS, AdditiveModel, StagewiseFit, alike, fit, global_mean, residuals_after, table_from_sums, with_weight
from starcast.operators.split import HOLDOUT, TRAINING, holdout_split, rating_breaks
from starcast.operators.tuning import Tuning, level_sums, tune
from starcast.plans.tables import write_table
from starcast.session import materialize, materialize_counted, run_token, shared_dir, store
from starcast.sources.listings import listings_path, read_listings

TARGET = "rating"
ADDED = "content_rating"
"""A column that is tried as one more factor."""


class CatalogStudy:
    """Stages of the rating analysis over one raw listing table."""

    def __init__(self, listings: DataFrame, factors: tuple[str, ...] = FACTORS, seed: int = 1, fraction: float = 0.1, clean_path: str | None = None):
        self.listings = listings
        self.clean_path = clean_path
        self.factors = factors
        self.seed = seed
        self.fraction = fraction

    _registry: dict[tuple, "CatalogStudy"] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, **kwargs) -> "CatalogStudy":
        """The study of a data folder, shared by all queries of one session.

        Stages are materialized on first use, so later queries on the same
        files and settings reuse them. Replaced files (other names, sizes or
        times) start a new study. ``forget()`` drops the shared studies.
        """
        listings = read_listings(spark, data_dir)
        # The binary source lists files without reading them, as long as their content is not asked for.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(listings_path(data_dir))
        version = tuple(sorted(tuple(f) for f in files.select("path", "length", "modificationTime").collect()))
        key = (spark.sparkContext.applicationId, data_dir, version, tuple(sorted(kwargs.items())))
        study = cls._registry.get(key)
        if study is None:
            study = cls._registry[key] = cls(listings, **kwargs)
        return study

    @classmethod
    def forget(cls) -> None:
        cls._registry.clear()

    @property
    def spark(self) -> SparkSession:
        return self.listings.sparkSession

    @cached_property
    def clean(self) -> DataFrame:
        """The clean catalog as a Parquet table, so that later steps read only their columns."""
        return write_table(clean_catalog(self.listings), self.clean_path or f"{shared_dir(self.spark)}/clean-{run_token()}")

    @cached_property
    def rated(self) -> DataFrame:
        """The columns of the clean catalog that the model reads; without a clean table so far, only they are shuffled and written."""
        columns = ["row_id", "app", TARGET, *self.factors, *[c for c in [ADDED] if c not in self.factors]]
        if self.clean_path or "clean" in self.__dict__:
            return self.clean.select(*columns)
        return store(clean_catalog(self.listings).select(*columns))

    @cached_property
    def breaks(self) -> list[float]:
        return rating_breaks(self.rated, TARGET)

    @cached_property
    def split(self) -> DataFrame:
        """Row id, rating, factors and content rating of the clean rows with stratum, side and moved."""
        return holdout_split(self.rated.drop("app"), TARGET, self.factors, self.fraction, self.seed, breaks=self.breaks)

    @property
    def training(self) -> DataFrame:
        return self.split.filter(F.col("side") == TRAINING)

    @property
    def holdout(self) -> DataFrame:
        return self.split.filter(F.col("side") == HOLDOUT)

    @cached_property
    def cells(self) -> DataFrame:
        """Rows of the split that are alike for the model, as one row with their number: fits read these few rows again and again."""
        columns = [c for c in self.split.columns if c not in ("row_id", "stratum", "moved")]
        return materialize(alike(self.split, columns))

    def side_cells(self, side: str) -> DataFrame:
        """The cells on one side of the split."""
        return self.cells.filter(F.col("side") == side)

    def side_rows(self, side: str) -> DataFrame:
        """All columns of the clean rows on one side of the split."""
        drawn = self.split.filter(F.col("side") == side).select("row_id", "stratum", "moved", "side")
        return self.clean.join(drawn, "row_id")

    def write_sides(self, path: str) -> None:
        """Write the training and the holdout table, as the folders ``side=training`` and ``side=holdout``, in one pass."""
        drawn = self.split.select("row_id", "stratum", "moved", "side")
        self.clean.join(drawn, "row_id").write.partitionBy("side").parquet(path)

    @cached_property
    def mu(self) -> float | None:
        """Mean training rating."""
        return global_mean(self.side_cells(TRAINING), TARGET)

    @cached_property
    def first_sums(self) -> tuple[DataFrame, int]:
        """Training residual sums and counts per level of the first factor, shared by both fits."""
        f = self.factors[0]
        residuals = residuals_after(with_weight(self.side_cells(TRAINING), TARGET, f), TARGET, self.mu)
        return materialize_counted(level_sums(residuals, f))

    @cached_property
    def plain(self) -> AdditiveModel:
        """Unregularized effects fitted on training rows."""
        stages = StagewiseFit(with_weight(self.side_cells(TRAINING), TARGET, *self.factors), TARGET, self.mu)
        sums, n_levels = self.first_sums
        stages.add_table(self.factors[0], 0.0, table_from_sums(sums, self.factors[0], 0.0), n_levels)
        for f in self.factors[1:]:
            stages.add(f, 0.0)
        return stages.model

    @cached_property
    def tuning(self) -> Tuning:
        return tune(self.side_cells(TRAINING), self.side_cells(HOLDOUT), TARGET, self.factors, mu=self.mu, first_sums=self.first_sums)

    @property
    def tuned(self) -> AdditiveModel:
        """Effects fitted on training rows at the tuned penalties."""
        return self.tuning.model

    @cached_property
    def refit(self) -> AdditiveModel:
        """Effects refitted on the holdout at the tuned penalties, keeping the training mean."""
        return fit(self.side_cells(HOLDOUT), TARGET, self.factors, self.tuned.lambdas, mu=self.tuned.mu)
