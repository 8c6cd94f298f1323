"""How filters on a corpus interact: what each removes in every order of applying them.

Every filter has a table of the ids that it fails. What a filter removes after
others is found by joins with those tables: of the ids that fail it (left-semi),
those that fail none of the earlier ones (left-anti). That depends on which filters
came before, not on their order, so each set of earlier filters is worked out once.
Documents that pass every filter take no part in the joins.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.tables import small_side, stored

WHITE_RUN = r"[ \t-\r]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of four filters on a text that isn't null.

    A: fewer than 200 words. B: fewer than half of the words are different.
    C: more than one character in fifty is a capital letter (A-Z). D: a sign of
    markup or code. Words stand between white space and differ by case.
    """
    words = F.array_remove(F.split(text, WHITE_RUN), "")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    capitals = F.length(text) - F.length(F.translate(text, letters, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def repeats_earlier(rows: DataFrame) -> DataFrame:
    """``row`` of each of ``rows`` whose ``digest`` also occurs with a smaller ``doc_id``.

    A missing id comes after all others.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    first = rows.groupBy("digest").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first < last")
    return rows.join(small_side(first.select("digest", "first")), "digest").where(order > F.col("first")).select("row")


def removals(failing: dict[str, DataFrame], rows: DataFrame, groups: list[str], counts: list[Column]) -> DataFrame:
    """What each filter removes after each set of other filters.

    ``failing`` has the ``row`` ids that fail each filter, ``rows`` each ``row``
    with its ``groups``. Returns one row for each group, ``filter`` (its place in
    ``failing``) and ``before`` (the bits of the earlier filters' places) in
    which rows are removed, with the ``counts`` over those.
    """
    parts = []
    for at, own in enumerate(failing.values()):
        before = [b for b in range(1 << len(failing)) if not b >> at & 1]
        left = rows.join(own, "row", "left_semi").withColumn("before", F.explode(F.lit(before)))
        for k, others in enumerate(failing.values()):
            if k != at:
                earlier = F.col("before").bitwiseAND(F.lit(1 << k)) != 0
                other = others.select(F.col("row").alias("failed"))
                left = left.join(other, (F.col("row") == F.col("failed")) & earlier, "left_anti")
        parts.append(left.groupBy(*groups, "before").agg(*counts).withColumn("filter", F.lit(at)))
    return reduce(DataFrame.unionByName, parts)


def audit_filters(
    documents: DataFrame, filters: dict[str, Column], losses: dict[str, DataFrame], repeats: str | None = None
) -> DataFrame:
    """What filters remove from each source of a corpus, in every order.

    ``filters`` gives each filter's failure condition on the column ``text``.
    With ``repeats``, a further filter of that name fails documents whose text a
    document with a smaller id also has. ``losses`` names tables of ``doc_id``
    whose removal is to be counted.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. A null text is an empty one, a null source the source ``""``, and a
    condition that gives null isn't a failure. Repeated rows count as documents
    of their own.

    Returns one row for each ``part`` (a source), ``filter_order`` (names of all
    filters) and ``step`` (from 1 on): how many documents are ``kept`` after the
    step, ``removed`` by it, ``redundant`` (they fail its filter but were removed
    earlier) and ``unique_fails`` (they fail no other filter), one column
    for each of ``losses`` with how many of those it removes, and ``shapley``,
    all that the filter removes over all orders. An empty table gives no rows.
    """
    names = [*filters, *([repeats] if repeats else [])]
    texts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(
        texts.select(
            "doc_id",
            "part",
            F.monotonically_increasing_id().alias("row"),
            F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
            *(condition.alias(f"fails_{k}") for k, condition in enumerate(filters.values())),
        ),
        "audited-rows",
    )
    failing = {name: stored(rows.where(f"fails_{k}").select("row"), "failing-ids") for k, name in enumerate(filters)}
    if repeats:
        failing[repeats] = stored(repeats_earlier(rows), "failing-ids")
    marked = rows.select("row", "part", "doc_id")
    for name, lost in losses.items():
        ids = lost.select("doc_id").where("doc_id is not null").distinct().withColumn(name, F.lit(1))
        marked = marked.join(small_side(ids), "doc_id", "left")
    marked = stored(marked.select("row", "part", *losses), "marked-rows")
    counts = [F.count(F.lit(1)).alias("removed"), *(F.count(name).alias(name) for name in losses)]
    removed = stored(removals(failing, marked, ["part"], counts), "removals")

    sizes = marked.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    return by_order(sizes, removed, names, list(losses))


def by_order(sizes: DataFrame, removed: DataFrame, names: list[str], losses: list[str]) -> DataFrame:
    """The steps of every order, from the ``size`` of each part and what ``removals`` returns."""
    steps = []
    for order in permutations(range(len(names))):
        for k, at in enumerate(order):
            steps.append((len(steps), "".join(names[f] for f in order), k + 1, at, sum(1 << f for f in order[:k])))
    # One row for each step of each order, whatever the size of the corpus.
    plan = F.broadcast(sizes.sparkSession.createDataFrame(steps, "at int, filter_order string, step int, filter int, before int"))
    all_others = F.expr(f"{(1 << len(names)) - 1} - shiftleft(1, filter)")
    # In how many orders exactly these filters come before this one, by their number.
    orders = F.lit([factorial(k) * factorial(len(names) - 1 - k) for k in range(len(names))])
    in_orders = F.element_at(orders, F.bit_count("before") + 1)
    of_filter = removed.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("fails"),
        F.sum(F.when(F.col("before") == all_others, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * in_orders).alias("shapley"),
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (
        sizes.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1))))
        .join(plan, "at")
        .join(removed, ["part", "filter", "before"], "left")
        .join(of_filter, ["part", "filter"], "left")
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("size") - F.sum(number("removed")).over(so_far)).alias("kept"),
            number("removed").alias("removed"),
            (number("fails") - number("removed")).alias("redundant"),
            number("unique_fails").alias("unique_fails"),
            *(number(name).alias(name) for name in losses),
            number("shapley").alias("shapley"),
        )
    )
