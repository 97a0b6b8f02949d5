"""Small listing tables built inside tests; every value is made up for the test."""

import datetime

from starcast.sources.listings import LISTING_COLUMNS

BASE = datetime.datetime(2026, 1, 1)


def listing_rows(spark, rows, type_="Free", installs="1,000+", category="TOOLS", genres="Tools"):
    """Listing rows from (app, rating, row_id) or dicts overriding any column."""
    out = []
    for r in rows:
        if isinstance(r, dict):
            rec = dict(r)
        else:
            app, rating, row_id = r
            rec = {"app": app, "rating": rating, "row_id": row_id}
        base = {
            "row_id": rec.get("row_id"),
            "app": rec.get("app"),
            "category": rec.get("category", category),
            "rating": rec.get("rating"),
            "reviews": rec.get("reviews", "10"),
            "size": rec.get("size", "1.0M"),
            "installs": rec.get("installs", installs),
            "type": rec.get("type", type_),
            "price": rec.get("price", "0"),
            "content_rating": rec.get("content_rating", "Everyone"),
            "genres": rec.get("genres", genres),
            "last_updated": rec.get("last_updated", "May 1, 2018"),
            "current_ver": rec.get("current_ver", "1.0"),
            "android_ver": rec.get("android_ver", "4.1 and up"),
            "scraped_at": rec.get("scraped_at", BASE + datetime.timedelta(hours=rec.get("row_id") or 0)),
        }
        out.append(tuple(base[c] for c in LISTING_COLUMNS))
    schema = ", ".join(
        f"{c} {'bigint' if c == 'row_id' else 'timestamp' if c == 'scraped_at' else 'string'}" for c in LISTING_COLUMNS
    )
    return spark.createDataFrame(out, schema)
