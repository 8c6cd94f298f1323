"""Command-line entry points for the monthly jobs.

    python -m creditlake.cli bronze-loans --landing DIR --snapshotdate 2024-06-01
    python -m creditlake.cli backfill --landing DIR --start 2023-01-01 --end 2024-12-01
    python -m creditlake.cli train --landing DIR --snapshotdate 2024-09-01
    python -m creditlake.cli score --landing DIR --snapshotdate 2024-10-01 --modelname credit_model_2024_09_01.pkl
    python -m creditlake.cli forecast --landing DIR --snapshotdate 2024-06-01

``score`` takes ``--enddate`` to score all months from the snapshot date to that one.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark import SparkConf
from pyspark.sql import SparkSession

from creditlake import queries
from creditlake.functions.dates import month_range
from creditlake.session import local_session


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def session(cores: str) -> SparkSession:
    """The cluster session when a master is configured (spark-submit), else a local one."""
    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("creditlake").getOrCreate()
    return local_session(cores)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="creditlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("bronze-loans", "train", "score", "forecast", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True, help="folder with one <feed>.parquet or <feed>.csv per feed")
        p.add_argument("--master", default="*", help="local cores when no cluster master is configured")
        if name == "backfill":
            p.add_argument("--start", type=_date, default=dt.date(2023, 1, 1))
            p.add_argument("--end", type=_date, default=dt.date(2024, 12, 1))
        else:
            p.add_argument("--snapshotdate", type=_date, required=True)
        if name == "score":
            p.add_argument("--modelname", required=True)
            p.add_argument("--enddate", type=_date, help="last month to score, by default the snapshot date's")
    args = parser.parse_args(argv)
    spark = session(args.master)
    if args.command == "bronze-loans":
        result = queries.bronze_loan_snapshot(spark, args.landing, args.snapshotdate)
    elif args.command == "train":
        result = queries.train_default_model(spark, args.landing, args.snapshotdate)
    elif args.command == "forecast":
        result = queries.new_loan_default_forecast(spark, args.landing, args.snapshotdate)
    elif args.command == "score":
        result = queries.prediction_backfill(
            spark, args.landing, month_range(args.snapshotdate, args.enddate or args.snapshotdate), args.modelname
        )
    else:
        result = queries.datamart_backfill(spark, args.landing, month_range(args.start, args.end))
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
