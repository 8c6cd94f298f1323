"""Exact deduplication as a stream over documents, with keyed state.

Each document arrives as a digest of its normalised text, its id and a locator
of its content. The state, kept on the executors' disks without expiry, holds
for every digest the smallest id seen, that row's locator and how many rows
came. Documents that hit an existing digest are then compared with the row
that stays, byte for byte; should two different texts ever share a digest,
they are grouped by their full text instead.

Everything is DataFrame work: digests and comparisons are built-in functions,
and the state is that of a streaming aggregate, so the rows of a digest are
combined before the shuffle however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.tables import new_folder, small_side, stored

WHITE_RUN = r"[ \t-\r]{2,}|[\t-\r]"
#: State on disk in bounded memory, with no space set aside in advance for each partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """Text with every run of white space turned into one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUN, " ")


def text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def keyed_state(arrivals: DataFrame, folder: str) -> DataFrame:
    """The final state for each digest after streaming ``arrivals`` through it.

    ``arrivals`` has ``digest``, ``doc_id`` and ``locator``. The stream works
    in a session of its own, so its settings don't touch the caller's.
    """
    spark = arrivals.sparkSession
    arrivals.write.parquet(f"{folder}/arrivals")
    stream = spark.newSession()
    settings = {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")} | STATE_SETTINGS
    for key, value in settings.items():
        stream.conf.set(key, value)
    latest = f"{folder}/state"
    (
        stream.readStream.schema(arrivals.schema)
        .parquet(f"{folder}/arrivals")
        .groupBy("digest")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(lambda batch, _: batch.write.mode("overwrite").parquet(latest))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    schema = "digest string, keeper struct<unnamed: boolean, doc_id: {0}, locator: string>, group_size long".format(
        arrivals.schema["doc_id"].dataType.simpleString()
    )
    return spark.read.schema(schema).parquet(latest)


def unequal_digests(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Digests whose texts are not all the same bytes; ``texts`` has ``digest`` and ``text``."""
    return (
        texts.join(small_side(hits.select("digest")), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("text").alias("low"), F.max("text").alias("high"))
        .where("low <> high")
        .select("digest")
    )


def exact_duplicates(documents: DataFrame, digest=text_digest) -> DataFrame:
    """The group of each document among those whose normalised texts are equal.

    Returns one row per row of ``documents``: ``doc_id``, ``keep_id`` (the
    smallest id of the group, which stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. ``documents`` needs ``doc_id`` and
    ``text``; other columns are ignored. A null text is an empty one. A row
    without an id stays only if no row of its group has one. Rows that repeat
    an id count separately in ``group_size`` and stay or go together. An empty
    table gives an empty result. ``digest`` may be any function of the text
    column: texts that share a digest but differ are told apart.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "exact-duplicates")
    texts = documents.select(
        "doc_id", normalised(F.col("text")).alias("text"), F.input_file_name().alias("locator")
    ).withColumn("digest", digest(F.col("text")))
    arrivals = texts.select("doc_id", "locator", "digest", text_digest(F.col("text")).alias("text_sha256"))
    state = keyed_state(arrivals, folder)
    grouped = spark.read.schema(arrivals.schema).parquet(f"{folder}/arrivals").join(state, "digest")
    columns = ["doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"]
    by_digest = grouped.withColumn("keep_id", F.col("keeper.doc_id"))
    unequal = stored(unequal_digests(texts, state.where("group_size > 1")), "unequal-texts")
    if unequal.isEmpty():
        return by_digest.select(columns)
    apart = texts.join(unequal, "digest", "left_semi").withColumn("text_sha256", text_digest(F.col("text")))
    groups = apart.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (
        by_digest.join(unequal, "digest", "left_anti")
        .select(columns)
        .unionByName(apart.join(groups, "text").select(columns))
    )
