"""Reports with expected values worked out by hand, on made-up listings."""

import datetime
import math
import os

from starcast.operators import audit, clean as cleaning, reports
from starcast.sources.listings import LISTING_COLUMNS
from tests.listings import BASE, listing_rows


def test_price_bands_and_welch_t(spark):
    prices = [("0", 4.0), ("$0.00", 2.0), ("$0.99", 5.0), ("1", 3.0), ("$9.99", 4.0), ("$10", 1.0), ("$100.0", 2.0), ("USD 3", 4.0), (None, 3.0), ("$$1", 5.0)]
    rows = [(p, r, 10 * i if i else None) for i, (p, r) in enumerate(prices)]
    df = spark.createDataFrame(rows, "price string, rating double, reviews bigint")
    got = {r.band: r for r in reports.price_tier_report(df).collect()}
    assert {b: r.apps for b, r in got.items()} == {"free": 2, "under 1": 1, "1 to 10": 2, "10 to 100": 1, "100 and up": 1, "unknown": 3, "paid": 5}
    assert got["free"].mean_reviews == 10 and got["free"].rating_diff is None and got["unknown"].t is None
    # Free: mean 3, variance 2, n 2. Paid: 5, 3, 4, 1, 2 with mean 3 and variance 2.5. 1 to 10: 3, 4 with mean 3.5 and variance 0.5.
    assert got["paid"].rating_diff == 0 and got["paid"].t == 0
    assert math.isclose(got["1 to 10"].t, 0.5 / math.sqrt(0.5 / 2 + 2 / 2))
    assert got["under 1"].rating_diff == 2 and got["under 1"].t is None


def test_size_bands(spark):
    sizes = ["14.5M", "1M", "1024k", "1023.9k", "0.5k", "0k", "1k", "Varies with device", "varies with device", "3m", None, "9" * 30 + "M"]
    df = spark.createDataFrame([(s,) for s in sizes], "size string")
    got = {(r.kind, r.from_k): r.apps for r in reports.size_distribution(df).collect()}
    assert got == {("sized", 8192): 1, ("sized", 1024): 2, ("sized", 512): 1, ("sized", 0): 2, ("sized", 1): 1, ("varies", None): 1, ("unknown", None): 4}


def test_spellings_share_one_canonical_name(spark):
    rows = [("Maps", "4", 5), ("Maps", "4", 6), ("MAPS", "4", 1), (" maps ", "4", 2), ("Ma ps", "4", 3), ("straße", "4", 7), ("STRASSE", "4", 8), (None, "4", 9)]
    got = {r.app: (r.canonical_app, r.listings, r.spellings) for r in reports.canonical_names(listing_rows(spark, rows + [rows[2]])).collect()}
    assert got == {
        "Maps": ("Maps", 2, 3), "MAPS": ("Maps", 1, 3), " maps ": ("Maps", 1, 3), "Ma ps": ("Ma ps", 1, 1),
        "straße": ("straße", 1, 2), "STRASSE": ("straße", 1, 2),
    }


def test_table_profile(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    got = [(r.position, r.column_name, r.data_type, r.n_rows, r.n_columns) for r in audit.table_profile(df).orderBy("position").collect()]
    assert [(g[0], g[1], g[3], g[4]) for g in got] == [(1, "id", 2, 2), (2, "name", 2, 2)]


def test_listing_history_ignores_redelivered_records(spark):
    rows = [("a", "3.0", 1), ("a", "NaN", 2), ("a", "4.5", 3), ("a", "4.5", 3), ("b", None, 4)]
    got = {r.app: r for r in reports.app_listing_history(listing_rows(spark, rows)).collect()}
    a, b = got["a"], got["b"]
    assert (a.listings, a.rated, a.first_rating, a.last_rating) == (3, 2, 3.0, 4.5)
    assert (a.first_seen, a.last_seen) == (BASE + datetime.timedelta(hours=1), BASE + datetime.timedelta(hours=3))
    assert (b.listings, b.rated, b.first_rating) == (1, 0, None)


def test_clean_quarantined_and_redelivered_rows_add_up(spark):
    rows = [("a", "4", 1), ("a", "4", 1), ("a", "5", 2), ("b", "NaN", 3), {"app": "c", "rating": "4", "row_id": 4, "type": "NaN"}, ("d", "2", 5)]
    listings = listing_rows(spark, rows)
    clean = sorted(r.row_id for r in cleaning.clean_catalog(listings).collect())
    dropped = sorted((r.row_id, r.reason) for r in cleaning.quarantine(listings).collect())
    assert clean == [1, 5]
    assert dropped == [(2, "repeated app"), (3, "unrated"), (4, "malformed")]
    # One of the six rows is a second delivery of record 1, which stays in the clean catalog.
    assert len(clean) + len(dropped) + 1 == len(rows)


def test_fourth_effect_counts_unseen_levels_as_zero(spark):
    from starcast.operators.effects import fit
    from starcast.operators.tuning import added_effect

    train = spark.createDataFrame([("x", 4.0, "e"), ("x", 2.0, "t"), ("x", 4.0, "e"), ("x", 2.0, "t")], "category string, rating double, content string")
    holdout = spark.createDataFrame([("x", 4.0, "e"), ("x", 2.0, "t"), ("x", 5.0, "new")], train.schema)
    got = {r.content: r for r in added_effect(train, holdout, fit(train, factors=("category",)), "content").collect()}
    # The mean is 3, so the residuals are 1, -1 and 2; without a penalty the first two vanish and the new level keeps its own.
    assert {c: (r.n, r.effect) for c, r in got.items()} == {"e": (2, 1.0), "t": (2, -1.0)}
    assert got["e"]["lambda"] == 0 and math.isclose(got["e"].rmse_before, math.sqrt(2)) and math.isclose(got["e"].rmse_after, math.sqrt(4 / 3))


def test_csv_folder_gives_the_scores_of_the_same_records(spark, scratch):
    from starcast.plans.ingest_queries import csv_folder_scoring
    from starcast.plans.model_queries import catalog_scoring

    # Made-up export files; file 10 comes after file 2 although its name sorts first.
    head = "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver"
    records = [(f"app {i}", "GAME" if i % 3 else "TOOLS", f"{1 + i * 7 % 40 / 10}", str(i), "1M", "1,000+", "Free", "0", "Teen", "Fun", "x", "1", "4.0") for i in range(80)]
    folder, tables = os.path.join(scratch, "csv-in"), os.path.join(scratch, "csv-records")
    os.makedirs(folder)
    for name, part in (("2.csv", records[:30]), ("10.csv", records[30:])):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in [head, "", *[",".join(f'"{v}"' for v in r) for r in part]]))
    rows = listing_rows(spark, [{"row_id": i + 1, **dict(zip(LISTING_COLUMNS[1:], r))} for i, r in enumerate(records)])
    rows.write.parquet(f"{tables}/app_listings.parquet")
    want = {r.row_id: r for r in catalog_scoring(spark, tables).collect()}
    got = csv_folder_scoring(spark, folder).collect()
    assert len(got) == len(want) == 80
    for r in got:
        assert r.file_name == ("2.csv" if r.row_id <= 30 else "10.csv")
        assert r[1:-1] == want[r.row_id][:-1]
        a, b = r.prediction, want[r.row_id].prediction
        assert a == b or math.isclose(a, b, rel_tol=1e-12)
