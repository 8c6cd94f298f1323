import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from creditlake import queries, schemas
from creditlake.functions.dates import parse_feed_date
from creditlake.plans import bronze
from creditlake.sources.feeds import Feeds
from creditlake.streaming import jobs as streams
from tests.oracle import rows_of

MONTHS = queries.BACKFILL_MONTHS


def _split_feed(src_dir: str, name: str, parts: int) -> tuple[str, list]:
    """Cut a feed into ``parts`` files in reverse row order, so later files hold earlier rows."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)][::-1]
    return tempfile.mkdtemp(prefix="run-landing-"), chunks


def _land(landing: str, chunks, upto: int, start: int = 0) -> None:
    for i in range(start, upto):
        pq.write_table(chunks[i], os.path.join(landing, f"part-{i:03d}.parquet"))


def _exact_rollup(pdf) -> list[tuple]:
    """Brute force over the small table in plain Python, means in exact decimals."""
    import datetime as dt
    from collections import defaultdict
    from decimal import Decimal

    def parse(text):
        for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
            try:
                if fmt == "%Y-%m-%d" and len(text) != 10:
                    continue
                return dt.datetime.strptime(text, fmt).date()
            except (TypeError, ValueError):
                pass
        return None

    groups = defaultdict(lambda: ([], [], []))
    for cid, day, dur, views, tos in pdf[["customer_id", "snapshot_date", "session_duration", "page_views", "time_on_site"]].itertuples(index=False):
        d = parse(day)
        if d is None:
            continue
        month = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        g = groups[(cid, month)]
        if dur == dur and dur is not None:
            g[0].append(Decimal(repr(float(dur))))
        if views == views and views is not None:
            g[1].append(int(views))
        if tos == tos and tos is not None:
            g[2].append(Decimal(repr(float(tos))))

    def trunc_mean(values):
        return int(sum(values) / len(values)) if values else None

    return [
        (cid, trunc_mean(d), sum(v) if v else None, trunc_mean(t), month.isoformat())
        for (cid, month), (d, v, t) in groups.items()
    ]


def test_loan_stream_survives_restart(spark, sf0001):
    landing, chunks = _split_feed(sf0001, "loan_daily", 3)
    out = tempfile.mkdtemp(prefix="run-stream-")
    sink, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    _land(landing, chunks, 2)
    streams.loan_bronze_stream(spark, landing, sink, ckpt, MONTHS, max_files_per_trigger=1).awaitTermination()
    _land(landing, chunks, 3, 2)
    streams.loan_bronze_stream(spark, landing, sink, ckpt, MONTHS).awaitTermination()
    streams.loan_bronze_stream(spark, landing, sink, ckpt, MONTHS).awaitTermination()
    got = spark.read.schema(schemas.BRONZE_LOANS).parquet(sink).select(*schemas.column_names(schemas.BRONZE_LOANS))
    expected = bronze.bronze_loans(Feeds(spark, sf0001).loan_daily, MONTHS)
    assert rows_of(got) == rows_of(expected)


def test_session_rollup_stream_counts_late_sessions(spark, sf0001):
    landing, chunks = _split_feed(sf0001, "web_sessions", 3)
    out = tempfile.mkdtemp(prefix="run-stream-")
    sink, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    _land(landing, chunks, 1)
    streams.session_partials_stream(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(landing, chunks, 3, 1)
    streams.session_partials_stream(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = streams.session_rollup(spark.read.parquet(sink))
    expected = _exact_rollup(Feeds(spark, sf0001).web_sessions.toPandas())
    assert sorted(rows_of(got), key=str) == sorted(expected, key=str)
    assert got.groupBy("customer_id", "snapshot_date").count().where("count > 1").count() == 0
