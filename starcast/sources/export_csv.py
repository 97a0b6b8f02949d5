"""Parsing catalog export files delivered as one row per text line.

Each file's line 1 is its header. A record line is split at commas outside
double quotes; a quoted field loses its enclosing quotes and each doubled
quote inside becomes one; an unquoted empty field is null. A field with quotes
elsewhere, or with one that is never closed, is kept as written. Fields map in order
to the thirteen source fields; missing trailing fields are null and extra
ones are dropped, and ``n_fields`` keeps the count found so that records
with a wrong field count can be quarantined.

Parsing is a per-line projection built from Spark's regex functions, so it
runs inside whole-stage code and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.sources.listings import SOURCE_FIELDS

# One field after its leading comma: stretches without quotes or commas, and quoted stretches, which may hold
# commas and may stay open to the end of the line. Possessive repeats keep long fields off the matcher's stack.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
BOM = "\ufeff"


def clean_line(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"\\A{BOM}", ""), r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Array of decoded fields of one CSV record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)

    def decode(f: Column) -> Column:
        inner = f.substr(F.lit(2), F.length(f) - 2)
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"') & ~F.contains(F.replace(inner, F.lit('""')), F.lit('"'))
        return (
            F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
            .when(f == "", F.lit(None).cast("string"))
            .otherwise(f)
        )

    return F.transform(raw, decode)


def parse_export_lines(lines: DataFrame, n_columns: int = len(SOURCE_FIELDS)) -> DataFrame:
    """Records of every non-header, non-blank line: file_id, line_no, the fields, n_fields, line."""
    text = clean_line(F.col("line"))
    records = lines.filter((F.col("line_no") > 1) & (text != "")).select(
        "file_id", "line_no", "line", split_fields(text).alias("_f")
    )
    fields = [F.try_element_at("_f", F.lit(i + 1)).alias(name) for i, name in enumerate(SOURCE_FIELDS[:n_columns])]
    return records.select("file_id", "line_no", *fields, F.size("_f").cast("int").alias("n_fields"), "line")


def ingest_rejects(records: DataFrame, n_columns: int = len(SOURCE_FIELDS)) -> DataFrame:
    """Records whose field count differs from the header's: file_id, line_no, line, n_fields."""
    return records.filter(F.col("n_fields") != n_columns).select("file_id", "line_no", "line", "n_fields")
