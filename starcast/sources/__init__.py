"""Sources: the listing table, raw CSV export lines and the export manifest."""

from starcast.sources.listings import LISTING_COLUMNS, SOURCE_FIELDS, read_listings, read_table

__all__ = ["LISTING_COLUMNS", "SOURCE_FIELDS", "read_listings", "read_table"]
