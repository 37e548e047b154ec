"""Day-type classification: one class-balanced random forest per listed area.

Day rows are labelled area-days of listed areas with six features: the
previous calendar day's total use, the day's mean temperature, humidity and
wind, and that year's population and household size. Labels are the k-means
load-shape clusters of ``load_curve_clustering``.

Per area: a seeded stratified 80/20 split, features z-scored with training
statistics, class weights n / (classes x class rows), and a 200-tree forest
with two candidate features per split. The model is written as two tables -
one row per area (classes, scaler statistics, row counts, status) and one row
per tree (node arrays) - and every score is computed from the reloaded tables.

Every step is keyed by area and an area has at most one row per calendar day,
so no group grows with the number of meters or readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.operators import metrics as M
from loadscope.operators import prepare as P
from loadscope.operators import readings as R
from loadscope.operators.context import listed_codes
from loadscope.operators.features import DAY_FEATURES, day_feature_table
from loadscope.operators.forest import score_forests, train_forests
from loadscope.plans.clustering_jobs import find_load_shapes
from loadscope.session import checkpoint_root, run_folder
from loadscope.sources.tables import meter_readings, postal_codes, socio_economic, weather_obs

N_TREES = 200
SEED = 42
MAX_FEATURES = 2
Z = [f"z_{f}" for f in DAY_FEATURES]


def _listed(df: DataFrame, codes: DataFrame) -> DataFrame:
    return df.join(listed_codes(codes).select("postalcode"), "postalcode", "left_semi")


def _complete(df: DataFrame) -> DataFrame:
    return df.na.drop("any", subset=DAY_FEATURES)


@dataclass
class DayTables:
    labelled: DataFrame  # labelled day rows with all six features
    unlabelled: DataFrame  # every area-day with all six features, cluster null


def day_tables(spark: SparkSession, folder: str) -> DayTables:
    """Labelled and all feature-complete day rows of the listed areas."""
    checkpoint_root(spark)
    # One pass over the readings feeds both the clustering and the day features.
    profile = R.area_day_profile(R.current_readings(meter_readings(spark, folder)), with_daily_total=True).checkpoint()
    shapes = find_load_shapes(spark, folder, write_csv=False, profile=profile)
    labels = shapes.table.where(F.col("cluster").isNotNull()).select("postalcode", "date", "cluster")
    weather, socio, codes = weather_obs(spark, folder), socio_economic(spark, folder), postal_codes(spark, folder)
    labelled = _complete(_listed(day_feature_table(profile, weather, socio, labels), codes))
    # The day after a day with readings has all features of its own, too.
    days = profile.select("postalcode", F.explode(F.array("date", F.date_add("date", 1))).alias("date")).distinct()
    every_day = days.withColumn("cluster", F.lit(None).cast("int"))
    unlabelled = _complete(_listed(day_feature_table(profile, weather, socio, every_day), codes))
    return DayTables(labelled, unlabelled)


def split_rows(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """Day rows with ``is_train``, ``splittable``, z-scored features and class positions.

    An area can be split when both the test and the training part hold rows. A
    class with a single day is learned from and not tested.
    """
    flagged = P.stratified_flags(labelled, seed).withColumn("is_train", ~F.col("is_test"))
    area = Window.partitionBy("postalcode")
    n = F.count(F.lit(1)).over(area)
    n_test = F.sum(F.col("is_test").cast("int")).over(area)
    scaled = P.standardize_with_train_stats(flagged.withColumn("splittable", (n_test > 0) & (n_test < n)), DAY_FEATURES)
    classes = F.array_sort(F.collect_set(F.when(F.col("is_train"), F.col("cluster"))).over(area))
    return (
        scaled.withColumn("classes", classes)
        .withColumn("class_index", (F.array_position("classes", F.col("cluster")) - 1).cast("int"))
        .withColumn("n_classes", F.size("classes"))
    )


def fit_models(spark: SparkSession, rows: DataFrame, out_folder: str) -> tuple[DataFrame, DataFrame]:
    """Train and write the model tables; return them reloaded (areas, trees)."""
    train = rows.where(F.col("is_train") & F.col("splittable"))
    weights = P.balanced_class_weights(train).select("postalcode", "cluster", "weight")
    trees = train_forests(
        train.join(weights, ["postalcode", "cluster"]).select("postalcode", "date", "class_index", "n_classes", "weight", *Z),
        Z,
        n_trees=N_TREES,
        seed=SEED,
        max_features=MAX_FEATURES,
    )
    stats = [F.avg(F.when(F.col("is_train"), F.col(f))).alias(f"mean_{f}") for f in DAY_FEATURES]
    stats += [P.safe_deviation(F.stddev_pop(F.when(F.col("is_train"), F.col(f)))).alias(f"sd_{f}") for f in DAY_FEATURES]
    areas = rows.groupBy("postalcode").agg(
        F.sum(F.col("is_train").cast("int")).alias("train_rows"),
        F.sum(F.col("is_test").cast("int")).alias("test_rows"),
        F.first("classes").alias("classes"),
        F.min(F.col("splittable").cast("int")).alias("_ok"),
        *stats,
    )
    areas = areas.select(
        "postalcode",
        "train_rows",
        "test_rows",
        "classes",
        F.when(F.col("_ok") == 1, F.lit(N_TREES)).otherwise(F.lit(0)).alias("trees"),
        F.when(F.col("_ok") == 1, F.lit("ok")).otherwise(F.lit("too_few_rows")).alias("status"),
        F.array(*[F.col(f"mean_{f}") for f in DAY_FEATURES]).alias("feature_means"),
        F.array(*[F.col(f"sd_{f}") for f in DAY_FEATURES]).alias("feature_sds"),
    )
    areas.write.mode("errorifexists").parquet(f"{out_folder}/areas")
    trees.write.mode("errorifexists").parquet(f"{out_folder}/trees")
    return spark.read.parquet(f"{out_folder}/areas"), spark.read.parquet(f"{out_folder}/trees")


def scale_with_model(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Z-score feature rows with the scaler statistics stored in the model table."""
    m = areas.where(F.col("status") == "ok").select("postalcode", "classes", "feature_means", "feature_sds")
    joined = rows.join(m, "postalcode")
    return joined.select(
        "*",
        *[
            ((F.col(f) - F.col("feature_means")[i]) / F.col("feature_sds")[i]).alias(f"z_{f}")
            for i, f in enumerate(DAY_FEATURES)
        ],
    )


def predict(rows: DataFrame, areas: DataFrame, trees: DataFrame, keys: list[str]) -> DataFrame:
    """Keys plus ``classes``, ``proba`` (by class position), ``probabilities`` map and ``predicted``."""
    scaled = scale_with_model(rows.drop(*[c for c in rows.columns if c.startswith("z_")]), areas)
    scored = score_forests(scaled, trees, Z, keys)
    classes = areas.select("postalcode", "classes")
    out = scored.join(classes, "postalcode")
    best = F.array_position("proba", F.array_max("proba"))
    return out.select(
        *keys,
        "classes",
        "proba",
        F.map_from_arrays("classes", "proba").alias("probabilities"),
        F.col("classes")[(best - 1).cast("int")].alias("predicted"),
    )


@dataclass
class DayTypeRun:
    rows: DataFrame
    areas: DataFrame
    trees: DataFrame
    test_scores: DataFrame


def run_day_type(spark: SparkSession, folder: str) -> DayTypeRun:
    tables = day_tables(spark, folder)
    rows = split_rows(tables.labelled).checkpoint()
    areas, trees = fit_models(spark, rows, run_folder(spark, "day_type_models"))
    test = rows.where(F.col("is_test")).select("postalcode", "date", "cluster", *DAY_FEATURES)
    scored = predict(test, areas, trees, ["postalcode", "date"]).join(
        test.select("postalcode", "date", "cluster"), ["postalcode", "date"]
    )
    return DayTypeRun(rows, areas, trees, scored)


def fit_area_forests(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed area: training and test rows, training classes, trees and status of its forest."""
    run = run_day_type(spark, folder)
    return run.areas.select(
        "postalcode",
        F.col("train_rows").cast("int"),
        F.col("test_rows").cast("int"),
        F.when(F.col("status") == "ok", F.col("classes")).alias("classes"),
        F.col("trees").cast("int"),
        "status",
    )


def predict_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Every test day: class probabilities of its area's forest and the most likely cluster."""
    run = run_day_type(spark, folder)
    return run.test_scores.select("postalcode", "date", "probabilities", F.col("predicted").cast("int"))


def day_type_report(scores: DataFrame) -> DataFrame:
    """Per area and class: support, precision, recall, F1, plus the area's accuracy and log loss."""
    pairs = scores.select("postalcode", F.col("cluster").alias("truth"), "predicted")
    report = M.classification_report(pairs)
    per_class = report.where(~F.col("label").isin("accuracy", "macro avg", "weighted avg")).select(
        "postalcode", F.col("label").cast("int").alias("cluster"), "support", "precision", "recall", "f1_score"
    )
    accuracy = report.where(F.col("label") == "accuracy").select("postalcode", F.col("f1_score").alias("accuracy"))
    p_true = scores.select("postalcode", F.element_at("probabilities", F.col("cluster")).alias("p_true"))
    loss = M.log_loss(p_true).select("postalcode", "log_loss")
    return per_class.join(accuracy, "postalcode").join(loss, "postalcode").select(
        "postalcode", "cluster", F.col("support").cast("long"), "precision", "recall", "f1_score", "accuracy", "log_loss"
    )


def day_type_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out quality of each listed area's forest, per class."""
    return day_type_report(run_day_type(spark, folder).test_scores)


def next_day_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and training class: probability for the day after the area's latest complete feature day."""
    tables = day_tables(spark, folder)
    rows = split_rows(tables.labelled).checkpoint()
    areas, trees = fit_models(spark, rows, run_folder(spark, "day_type_models"))
    latest = tables.unlabelled.groupBy("postalcode").agg(F.max_by(F.struct(*DAY_FEATURES), "date").alias("f"), F.max("date").alias("as_of_date"))
    feats = latest.select("postalcode", "as_of_date", *[F.col(f"f.{f}").alias(f) for f in DAY_FEATURES])
    scored = predict(feats, areas, trees, ["postalcode", "as_of_date"])
    return scored.select(
        "postalcode", "as_of_date", F.posexplode("proba").alias("i", "probability"), "classes"
    ).select("postalcode", "as_of_date", F.col("classes")[F.col("i")].alias("cluster"), "probability")
