import random
from collections import Counter

from pyspark.sql import functions as F

from creditlake.operators import hot_keys


def tables(spark):
    """Rows made up for the test: one key holds most rows, some keys have no partner, one is NULL."""
    draw = random.Random(1)
    many = [("hot" if k % 3 else f"k{draw.randrange(60)}", k % 2, k) for k in range(900)] + [(None, 0, -1)]
    few = [(f"k{k}", k % 2, f"x{k}") for k in range(80)] + [("hot", 0, "h0"), ("hot", 0, "again"), ("hot", 1, "h1"), (None, 0, "n")]
    return spark.createDataFrame(many, "key string, month int, row int"), spark.createDataFrame(few, "key string, month int, name string")


def test_joins_give_the_rows_of_plain_joins(spark):
    many, few = tables(spark)
    keys = ["key", "month"]
    for found, plain in [
        (hot_keys.join_hot_left(many, [few], keys), many.join(few, keys, "left")),
        (hot_keys.join_hot_right(few, many, keys), few.join(many, keys, "left")),
    ]:
        assert found.columns == plain.columns
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, plain.collect()))


def test_a_hot_key_is_joined_in_several_tasks(spark):
    many, few = tables(spark)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for joined in (hot_keys.join_hot_left(many, [few], ["key", "month"]), hot_keys.join_hot_right(few, many, ["key", "month"])):
            tasks = joined.where("key = 'hot' and month = 0").select(F.spark_partition_id().alias("task")).distinct().count()
            assert tasks > 1
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_only_likely_partners_are_sent_to_a_join(spark):
    few = spark.range(50).selectExpr("concat('k', id * 100) as key", "cast(id % 2 as int) as month")
    many = spark.range(5000).selectExpr("concat('k', id) as key", "cast(id / 100 % 2 as int) as month", "id as row")
    keys = ["key", "month"]
    found = hot_keys.likely_partners(many, few, keys)
    assert found.columns == many.columns
    partners = set(many.join(few, keys, "left_semi").select("row").toPandas()["row"])
    kept = list(found.toPandas()["row"])
    assert len(partners) == 50 and partners <= set(kept)
    assert len(kept) == len(set(kept)) < 100
