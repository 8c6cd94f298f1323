"""The modelling set, hyperparameter search, training job and model bank."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake import config
from creditlake.functions.dates import parse_feed_date
from creditlake.ml import model as mdl
from creditlake.ml import splits
from creditlake.ml.boosting import BoostedTrees, held_out_scores
from creditlake.operators.auc import auc_by_group
from creditlake.sources.store import path_exists

FEATURES = config.FEATURE_COLUMNS


def training_set(labels: DataFrame, clickstream_raw: DataFrame, windows: dict[str, dt.date]) -> DataFrame:
    """Labels of the modelling window left-joined to the raw clickstream of the
    same customer and month; unmatched labels keep NULL features."""
    lab = labels.where(
        F.col("snapshot_date").between(F.lit(windows["train_test_start"]), F.lit(windows["oot_end"]))
    )
    click = clickstream_raw.withColumn("snapshot_date", parse_feed_date(F.col("snapshot_date")))
    return lab.join(click, ["Customer_ID", "snapshot_date"], "left").select(
        "loan_id", "Customer_ID", "label", "label_def", "snapshot_date", *FEATURES
    )


def modelling_set(labels: DataFrame, clickstream_raw: DataFrame, windows: dict[str, dt.date]) -> DataFrame:
    """Training rows tagged train, test or oot.

    The tagged rows are cached before the stratified split, which reads them
    several times.
    """
    tagged = splits.out_of_time_split(training_set(labels, clickstream_raw, windows), windows).persist()
    return splits.stratified_split(tagged)


def content_fingerprint(df: DataFrame, *parts) -> str:
    """A digest of a table's rows (as a multiset) and of extra parameters.

    One aggregate: the row count and two order-independent sums of a row
    hash, so it reads the table once and depends on nothing but its content.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(h, F.lit(2147483647)).cast("decimal(38,0)")).alias("a"),
        F.sum(F.pmod(F.xxhash64(h), F.lit(1000000007)).cast("decimal(38,0)")).alias("b"),
    ).first()
    text = json.dumps([row["n"], str(row["a"]), str(row["b"]), df.schema.simpleString(), [str(p) for p in parts]])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def random_search(
    train: DataFrame,
    settings: list[mdl.Setting],
    folds: int = config.CV_FOLDS,
    seed: int = config.SPLIT_SEED,
    results_dir: str | None = None,
) -> DataFrame:
    """Mean held-out AUC over stratified folds for each setting, ranked.

    The models of all settings and folds grow together, and one grouped pass
    over their held-out scores gives every AUC. Results are kept by content
    in ``results_dir`` and used again for the same rows and settings.
    """
    spark = train.sparkSession
    stored = None
    if results_dir is not None:
        stored = os.path.join(results_dir, content_fingerprint(train, settings, folds, seed))
        if path_exists(spark, os.path.join(stored, "_SUCCESS")):
            return spark.read.parquet(stored)
    data = splits.stratified_folds(train.select(*mdl.SCALED, "label"), "label", folds, seed).persist()
    scored = held_out_scores(data, mdl.SCALED, settings, folds, seed)
    by_fold = auc_by_group(scored, "label", "margin", ["setting", "fold"])
    mean_auc = {r["setting"]: r["auc"] for r in by_fold.groupBy("setting").agg(F.avg("auc").alias("auc")).collect()}
    data.unpersist()
    rows = []
    for order, s in enumerate(settings):
        rows.append((*s.__dict__.values(), mean_auc.get(order), order))
    schema = T.StructType(
        [
            T.StructField("n_estimators", T.IntegerType()), T.StructField("max_depth", T.IntegerType()),
            T.StructField("learning_rate", T.DoubleType()), T.StructField("subsample", T.DoubleType()),
            T.StructField("colsample_bytree", T.DoubleType()), T.StructField("gamma", T.DoubleType()),
            T.StructField("min_child_weight", T.IntegerType()), T.StructField("reg_alpha", T.DoubleType()),
            T.StructField("reg_lambda", T.DoubleType()), T.StructField("mean_cv_auc", T.DoubleType()),
            T.StructField("_order", T.IntegerType()),
        ]
    )
    results = spark.createDataFrame(rows, schema)
    # One row per sampled setting: a table bounded by the search size.
    rank = F.row_number().over(Window.orderBy(F.col("mean_cv_auc").desc_nulls_last(), F.col("_order")))
    ranked = results.withColumn("rank", rank.cast("int")).withColumn("best", F.col("rank") == 1).drop("_order")
    if stored is None:
        return ranked
    ranked.write.mode("overwrite").parquet(stored)
    return spark.read.parquet(stored)


def best_setting(results: DataFrame) -> mdl.Setting:
    row = results.where(F.col("best")).first()
    return mdl.Setting(*[row[k] for k in mdl.GRID])


# ---------------------------------------------------------------- model bank


def version_name(model_name: str) -> str:
    """The bare version of a model name: ``credit_model_2024_09_01.pkl`` -> ``credit_model_2024_09_01``."""
    base = os.path.basename(model_name)
    return base[: -len(".pkl")] if base.endswith(".pkl") else base


def train_date_of(version: str) -> dt.date:
    """The train date that a version name states."""
    try:
        return dt.datetime.strptime(version, "credit_model_%Y_%m_%d").date()
    except ValueError:
        raise ValueError(f"no saved model {version!r}, and its name states no train date") from None


def model_version(train_date: dt.date) -> str:
    return f"credit_model_{train_date.strftime('%Y_%m_%d')}"


class ModelBank:
    """Saved models by version: the trees, the scaler parameters, the training
    metadata and the scores of the out-of-time rows, each under ``root/<version>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.searches = os.path.join(root, "searches")

    def _path(self, version: str, *parts: str) -> str:
        return os.path.join(self.root, version, *parts)

    def save(self, version: str, fitted: BoostedTrees, scaler: dict, metadata: DataFrame | None = None) -> None:
        fitted.save(self.spark, self._path(version, "model"))
        rows = [(c, m, s) for c, (m, s) in scaler.items()]
        self.spark.createDataFrame(rows, "feature string, mean double, sd double").write.mode("overwrite").parquet(
            self._path(version, "scaler")
        )
        if metadata is not None:
            metadata.write.mode("overwrite").parquet(self._path(version, "metadata"))

    def load(self, version: str) -> tuple[BoostedTrees, dict]:
        fitted = BoostedTrees.load(self.spark, self._path(version, "model"))
        scaler = {r.feature: (r.mean, r.sd) for r in self.spark.read.parquet(self._path(version, "scaler")).collect()}
        return fitted, dict(sorted(scaler.items(), key=lambda kv: FEATURES.index(kv[0])))

    def metadata(self, version: str) -> DataFrame:
        return self.spark.read.parquet(self._path(version, "metadata"))

    def save_scores(self, version: str, scored: DataFrame) -> None:
        """Keep rows as the model scored them before it was saved."""
        scored.write.mode("overwrite").parquet(self._path(version, "scores"))

    def scores(self, version: str) -> DataFrame:
        return self.spark.read.parquet(self._path(version, "scores"))

    def exists(self, version: str) -> bool:
        return path_exists(self.spark, self._path(version, "scaler", "_SUCCESS")) and path_exists(
            self.spark, self._path(version, "model")
        )


# ---------------------------------------------------------------- training job


def train_default_model(
    spark: SparkSession,
    labels: DataFrame,
    clickstream_raw: DataFrame,
    bank: ModelBank,
    train_date: dt.date = config.TRAIN_DATE,
    iterations: int = config.SEARCH_ITERATIONS,
) -> DataFrame:
    """Build the modelling set, tune, refit the best setting on all train rows,
    evaluate per split, save everything under the version name, reload and
    check the reloaded model scores identically. Returns the metadata row."""
    windows = splits.modelling_windows(train_date)
    data = modelling_set(labels, clickstream_raw, windows).persist()
    scaler = mdl.fit_scaler(data.where(F.col("split") == "train"))
    scaled = mdl.apply_scaler(data, scaler)
    train = scaled.where(F.col("split") == "train")
    search = random_search(train, mdl.sample_settings(iterations), results_dir=bank.searches)
    best = best_setting(search)
    fitted = mdl.fit(train, best)
    scored = mdl.score(fitted, scaled).persist()
    version = model_version(train_date)
    stats = {r["split"]: r for r in splits.split_stats(scored).collect()}
    aucs = {r["split"]: r for r in auc_by_group(scored, "label", "p_default", ["split"]).collect()}
    meta = {
        "model_version": version,
        **windows,
        **{f"{s}_rows": int(stats[s]["rows"]) if s in stats else 0 for s in ("train", "test", "oot")},
        **{f"{s}_label_rate": stats[s]["label_rate"] if s in stats else None for s in ("train", "test", "oot")},
        **{f"auc_{s}": aucs[s]["auc"] if s in aucs else None for s in ("train", "test", "oot")},
        **{f"gini_{s}": aucs[s]["gini"] if s in aucs else None for s in ("train", "test", "oot")},
        "hp_params": best.as_text(),
    }
    metadata = spark.createDataFrame([meta], METADATA_SCHEMA)
    bank.save(version, fitted, scaler, metadata)
    oot = scored.where(F.col("split") == "oot")
    bank.save_scores(version, oot.select("loan_id", "Customer_ID", "snapshot_date", *FEATURES, "p_default"))
    reloaded, reloaded_scaler = bank.load(version)
    check = mdl.score(reloaded, mdl.apply_scaler(scored, reloaded_scaler), "p_reloaded")
    if check.where(F.col("p_reloaded") != F.col("p_default")).limit(1).count():
        raise RuntimeError(f"reloaded model {version} scores differently")
    scored.unpersist()
    data.unpersist()
    return bank.metadata(version)


METADATA_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("train_test_start", T.DateType()),
        T.StructField("train_test_end", T.DateType()),
        T.StructField("oot_start", T.DateType()),
        T.StructField("oot_end", T.DateType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("oot_rows", T.LongType()),
        T.StructField("train_label_rate", T.DoubleType()),
        T.StructField("test_label_rate", T.DoubleType()),
        T.StructField("oot_label_rate", T.DoubleType()),
        T.StructField("auc_train", T.DoubleType()),
        T.StructField("auc_test", T.DoubleType()),
        T.StructField("auc_oot", T.DoubleType()),
        T.StructField("gini_train", T.DoubleType()),
        T.StructField("gini_test", T.DoubleType()),
        T.StructField("gini_oot", T.DoubleType()),
        T.StructField("hp_params", T.MapType(T.StringType(), T.StringType())),
    ]
)

