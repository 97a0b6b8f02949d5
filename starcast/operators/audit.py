"""Data-quality audits of the raw catalog: shape, unparseable numbers, malformed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import is_number_text
from starcast.functions.text import installs_letter_or_comma_led, size_letter_led, type_has_nan


def table_profile(df: DataFrame) -> DataFrame:
    """One row per stored column: position, name, Spark type name, row and column counts."""
    fields = df.schema.fields
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n_rows").alias("n_rows"),
            F.lit(len(fields)).alias("n_columns"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.inline(F.array(*rows)))


def catalog_audit(listings: DataFrame) -> DataFrame:
    """Counts of each data-quality check over all rows, in one scan: (check, n)."""
    checks = {
        "rows": F.lit(True),
        "rating_not_numeric": ~is_number_text("rating"),
        "reviews_not_numeric": ~is_number_text("reviews"),
        "size_starts_with_letter": size_letter_led("size"),
        "installs_starts_with_letter_or_comma": installs_letter_or_comma_led("installs"),
        "type_contains_nan": type_has_nan("type"),
    }
    counts = listings.agg(*[F.count_if(test).alias(name) for name, test in checks.items()])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("check"), F.col(name).alias("n")) for name in checks]))
    )


def non_numeric_rows(listings: DataFrame, column: str = "reviews") -> DataFrame:
    """Rows whose ``column`` is null, NaN or otherwise not a plain number."""
    return listings.filter(~is_number_text(column))


def pattern_rows(listings: DataFrame) -> DataFrame:
    """Malformed rows with the reason they match: 'type', 'installs' or 'both'."""
    bad_type = type_has_nan("type")
    bad_installs = installs_letter_or_comma_led("installs")
    reason = (
        F.when(bad_type & bad_installs, F.lit("both"))
        .when(bad_type, F.lit("type"))
        .otherwise(F.lit("installs"))
    )
    return listings.filter(bad_type | bad_installs).withColumn("reason", reason)
