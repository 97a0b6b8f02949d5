"""starcast: profile, clean and model rated app catalogs with PySpark.

The library turns a raw app-store catalog (text fields straight from a crawler or
a CSV export) into a clean one-row-per-app table, describes it, draws a
reproducible stratified holdout, and fits, tunes and applies a regularized
additive rating model ``rating ~ mu + b[category] + b[installs] + b[genres]``.
Every step is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst plans it and the work spreads across a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
