import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from creditlake import queries, schemas
from creditlake.functions.dates import month_range
from creditlake.plans import bronze, jobs
from creditlake.sources import feeds
from creditlake.sources.feeds import Feeds
from creditlake.sources.store import Store
from tests.oracle import rows_of


def test_rerun_and_empty_months(spark, sf0001):
    store = Store(spark, tempfile.mkdtemp(prefix="run-store-"))
    feeds = Feeds(spark, sf0001)
    months = month_range(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    first = rows_of(jobs.write_bronze_loans(store, feeds, months))
    again = rows_of(jobs.write_bronze_loans(store, feeds, months[3:5]))
    assert rows_of(store.read("bronze", "loan_daily", schemas.BRONZE_LOANS, "snapshot_date")) == first
    assert len(again) == sum(1 for r in first if r[-1] in {m.isoformat() for m in months[3:5]})
    # A month with no rows in the input replaces the stored month with an empty partition.
    empty = feeds.loan_daily.where(F.lit(False))
    from creditlake.plans import bronze

    store.write(bronze.bronze_loans(empty, [months[0]]), "bronze", "loan_daily", "snapshot_date", [months[0]])
    stored = store.read("bronze", "loan_daily", schemas.BRONZE_LOANS, "snapshot_date")
    assert stored.where(F.col("snapshot_date") == months[0]).count() == 0
    assert stored.count() == len([r for r in first if r[-1] != months[0].isoformat()])
    assert os.path.isdir(os.path.join(store.path("bronze", "loan_daily"), f"snapshot_date={months[0].isoformat()}"))


def test_backfill_equals_single_months(spark, sf0001):
    whole = rows_of(queries.label_store_backfill(spark, sf0001))
    parts = []
    for m in month_range(dt.date(2023, 1, 1), dt.date(2024, 12, 1)):
        parts += rows_of(queries.label_store_backfill(spark, sf0001, [m]))
    assert sorted(parts, key=str) == sorted(whole, key=str)


def test_future_rows_do_not_change_past_features(spark, sf0001):
    from creditlake.plans import bronze

    feeds = Feeds(spark, sf0001)
    months = month_range(dt.date(2023, 1, 1), dt.date(2023, 12, 1))
    full = bronze.bronze_latest_state(feeds.attribute_history, months)
    cut = feeds.attribute_history.where(
        F.coalesce(F.try_to_date("snapshot_date", "yyyy-MM-dd"), F.try_to_date("snapshot_date", "M/d/yyyy")) <= F.lit(dt.date(2023, 12, 1))
    )
    past = bronze.bronze_latest_state(cut, months)
    assert rows_of(full) == rows_of(past)


def test_csv_feed_and_sink_round_trip(spark, sf0001):
    from creditlake.plans import bronze
    from creditlake.sources.feeds import read_feed_csv

    landing = tempfile.mkdtemp(prefix="run-csv-")
    raw = Feeds(spark, sf0001).loan_daily
    raw.write.mode("overwrite").option("header", True).csv(os.path.join(landing, "loan_daily"))
    typed = read_feed_csv(spark, os.path.join(landing, "loan_daily"), "loan_daily")
    text = read_feed_csv(spark, os.path.join(landing, "loan_daily"), "loan_daily", all_strings=True)
    assert typed.count() == raw.count() and all(t == "string" for _, t in text.dtypes)
    months = month_range(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    store = Store(spark, tempfile.mkdtemp(prefix="run-store-"))
    written = store.write(bronze.bronze_loans(typed, months), "bronze", "loan_daily", "snapshot_date", months,
                          file_format="csv")
    assert rows_of(written) == rows_of(bronze.bronze_loans(raw, months))


def test_path_exists(spark):
    from creditlake.sources.store import path_exists

    folder = tempfile.mkdtemp(prefix="run-exists-")
    assert path_exists(spark, folder)
    assert not path_exists(spark, os.path.join(folder, "absent"))


def test_backfill_writes_twelve_tables_for_every_month(spark, sf0001):
    store = Store(spark, tempfile.mkdtemp(prefix="run-datamart-"))
    months = month_range(dt.date(2024, 5, 1), dt.date(2024, 8, 1))

    def contents() -> dict:
        found = {}
        for layer in ("bronze", "silver", "gold"):
            for table in os.listdir(os.path.join(store.root, layer)):
                folder = store.path(layer, table)
                kept = {d.split("=")[1] for d in os.listdir(folder) if "=" in d}
                assert kept == {m.isoformat() for m in months}, table
                found[layer, table] = sorted(rows_of(spark.read.parquet(folder)), key=str)
        return found

    report = jobs.datamart_job(spark, sf0001, store, months).first()
    first = contents()
    assert sorted(layer for layer, _ in first) == ["bronze"] * 5 + ["gold"] * 2 + ["silver"] * 5
    assert jobs.datamart_job(spark, sf0001, store, months).first() == report
    assert contents() == first


def test_labels_from_csv_feeds_equal_those_from_parquet(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="run-csv-")
    Feeds(spark, sf0001).loan_daily.write.option("header", True).csv(os.path.join(landing, "loan_daily.csv"))
    assert rows_of(queries.label_store_backfill(spark, landing)) == rows_of(queries.label_store_backfill(spark, sf0001))


def test_month_has_one_file_if_small(spark, sf0001):
    store = Store(spark, tempfile.mkdtemp(prefix="run-files-"))
    months = month_range(dt.date(2024, 5, 1), dt.date(2024, 6, 1))
    loans = Feeds(spark, sf0001).loan_daily.repartition(16)
    from creditlake.plans import bronze

    store.write(bronze.bronze_loans(loans, months), "bronze", "loan_daily", "snapshot_date", months)
    for month in months:
        folder = os.path.join(store.path("bronze", "loan_daily"), f"snapshot_date={month.isoformat()}")
        assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1


def test_landing_address_does_not_depend_on_working_directory(spark, monkeypatch, tmp_path):
    from creditlake.sources.store import job_root

    before = job_root(spark, "job", "file:///feeds/landing")
    monkeypatch.chdir(tmp_path)
    assert job_root(spark, "job", "file:///feeds/landing/") == before
    assert job_root(spark, "job", "/feeds/landing") == before


def test_csv_feeds_keep_every_value(spark, tmp_path):
    """Texts made up for the test: line breaks, quotes, backslashes, separators and outer blanks."""
    texts = ["CU1 ", " x", "a\nb", "a\r\nb", "\r", 'q"q', '"', "\\", '\\"', "a,b", "#c", "\tx\t", "東京 é", "x\\", '1\n"2","3"\n', "", None]
    rows = [(text, text, k, text, "x", text) for k, text in enumerate(texts)]
    path = str(tmp_path / "attribute_history.csv")
    feeds.write_feed_csv(spark.createDataFrame(rows, schemas.RAW_ATTRIBUTES), path)
    found = {r.Age: r for r in feeds.read_feed_csv(spark, path, "attribute_history").collect()}
    assert [tuple(v or "" for v in (found[k].Customer_ID, found[k].Name, found[k].SSN, found[k].snapshot_date)) for k in range(len(texts))] == [
        (text or "",) * 4 for text in texts
    ]
    numbers = [0.1 + 0.2, 1e308, 5e-324, 1 / 3, float("inf"), None]
    path = str(tmp_path / "clickstream_monthly.csv")
    feeds.write_feed_csv(spark.createDataFrame([(str(k), "d", *[x] * 20) for k, x in enumerate(numbers)], schemas.RAW_CLICKSTREAM), path)
    assert [r.fe_1 for r in feeds.read_feed_csv(spark, path, "clickstream_monthly").orderBy("Customer_ID").collect()] == numbers


def test_csv_ingest_lands_all_rows_and_counts_them(spark, tmp_path):
    """Feeds made up for the test, of which only the attributes have rows."""
    for name in schemas.MAIN_FEEDS:
        rows = [("c", "Ann\nLee ", 30, "", None, "2023-01-01"), ("d", None, None, "1", "x", "1/1/2023"), ("é", "b", 5, "1", "x", "?")]
        feed = spark.createDataFrame(rows if name == "attribute_history" else [], schemas.RAW_FEEDS[name])
        feeds.write_feed_csv(feed, str(tmp_path / f"{name}.csv"))
    store = Store(spark, str(tmp_path / "store"))
    totals = {r.snapshot_date: tuple(r)[2:] for r in jobs.csv_ingest_job(spark, str(tmp_path), store).collect()}
    assert totals == {dt.date(2023, 1, 1): (2, 4, 30, 30.0), None: (1, 0, 5, 5.0)}
    assert bronze.date_columns(spark.createDataFrame([], schemas.RAW_FINANCIALS)) == ["snapshot_date"]
    landed = spark.read.parquet(store.path("bronze", "attribute_history"))
    assert landed.where("snapshot_date = '2023-01-01'").count() == 2 and landed.where("Name = 'Ann\\nLee '").count() == 1


def test_rows_written_in_place_replace_their_months(spark):
    store, months = Store(spark, tempfile.mkdtemp(prefix="run-place-")), [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    rows = spark.range(10).select("id", F.add_months(F.lit(months[0]), F.col("id").cast("int") % 2).alias("month"))
    store.write(rows, "bronze", "t", "month", months, in_place=True)
    kept = store.write(rows.where("id < 5 and id % 2 = 0"), "bronze", "t", "month", months[:1], in_place=True)
    assert sorted(r.id for r in kept.collect()) == [0, 2, 4]
    assert store.read("bronze", "t", rows.schema, "month", months).count() == 8
