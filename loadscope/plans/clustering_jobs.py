"""Load-curve clustering jobs: typical 24-hour shapes and which area-days follow them.

Share vectors (each area-day's hourly sums over its signed total, days with
total 0 left out) are computed once per job and checkpointed before the
iterative steps, so k-means rounds and silhouette passes reread a short
lineage from the shared checkpoint folder instead of recomputing the dedup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from loadscope.functions.profile import HOUR_COLS, SHARE_COLS
from loadscope.operators import clustering as CL
from loadscope.operators import readings as R
from loadscope.operators.labels import calendar_transitions, label_shares_by_peak
from loadscope.plans.sql_common import (
    CURRENT_READINGS_CTE,
    PROFILE_CTE,
    SHARES_CTE,
    peak_label_sql,
    with_ctes,
)
from loadscope.session import checkpoint_root, run_folder
from loadscope.sources.tables import meter_readings

K_RANGE = list(range(2, 11))
SAMPLE_LIMIT = 20_000


def _shares(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return R.share_vectors(R.current_readings(meter_readings(spark, folder))).checkpoint()


def _mean_of(df: DataFrame, col: str) -> float | None:
    return df.agg(F.avg(col)).first()[0]


def cluster_profiles(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means (k = 3, seed 42) label of every area-day share vector."""
    result = CL.fit_kmeans(_shares(spark, folder), k, seed=seed)
    return result.labelled.select("postalcode", "date", "cluster")


def silhouette(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Exact silhouette of each area-day under the peak-hour labelling, and the overall mean."""
    labelled = label_shares_by_peak(_shares(spark, folder), k)
    table = CL.silhouette_table(labelled, ["cluster"]).checkpoint()
    mean = _mean_of(table, "silhouette")
    return table.select("postalcode", "date", "cluster", "silhouette", F.lit(mean).cast("double").alias("mean_silhouette"))


def silhouette_sampled(spark: SparkSession, folder: str, k: int = 3, limit: int = SAMPLE_LIMIT) -> DataFrame:
    """Mean silhouette estimated on a seeded sample of at most ``limit`` area-days."""
    shares = _shares(spark, folder)
    days = shares.count()
    sample = CL.sampled_points(shares, limit).checkpoint()
    sampled = sample.count()
    table = CL.silhouette_table(label_shares_by_peak(sample, k), ["cluster"])
    mean = _mean_of(table, "silhouette")
    return spark.createDataFrame(
        [(k, days, sampled, mean)], "k int, days bigint, sampled bigint, mean_silhouette double"
    )


def silhouette_by_k(spark: SparkSession, shares: DataFrame, ks: list[int] = K_RANGE) -> DataFrame:
    """(k, silhouette) for peak-hour labellings of each k, from one distance pass."""
    labelled = label_shares_by_peak(shares, ks)
    table = CL.silhouette_table(labelled, [f"k{k}" for k in ks])
    return table.groupBy(F.substring("labelling", 2, 3).cast("int").alias("k")).agg(
        F.avg("silhouette").alias("silhouette")
    )


def best_k(spark: SparkSession, folder: str) -> DataFrame:
    """The k in 2..10 with the highest mean silhouette (smallest k on ties)."""
    scores = silhouette_by_k(spark, _shares(spark, folder))
    return scores.orderBy(F.desc("silhouette"), "k").limit(1)


def cluster_centroids(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Mean share curve and member count of each peak-hour cluster."""
    labelled = label_shares_by_peak(_shares(spark, folder), k)
    return CL.centroids(labelled)


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Two centred principal-component coordinates per area-day."""
    return CL.pca_projection(_shares(spark, folder)).coordinates


def pca_loadings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The two loading vectors and their explained variance."""
    res = CL.pca_projection(_shares(spark, folder))
    return res.loadings, res.explained_variance


def cluster_transitions(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Counts of day-to-day cluster changes per area over consecutive calendar dates."""
    labelled = label_shares_by_peak(_shares(spark, folder), k).select("postalcode", "date", "cluster")
    return calendar_transitions(labelled)


def area_pattern_clustering(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means of areas by their mean daily share curve (k capped at the number of areas)."""
    shapes = (
        _shares(spark, folder)
        .groupBy("postalcode")
        .agg(F.count(F.lit(1)).alias("days"), *[F.avg(s).alias(s) for s in SHARE_COLS])
        .checkpoint()
    )
    areas = shapes.count()
    if areas == 0:
        return shapes.withColumn("cluster", F.lit(None).cast("int"))
    result = CL.fit_kmeans(shapes, min(k, areas), seed=seed)
    return result.labelled.select("postalcode", "days", *SHARE_COLS, "cluster")


@dataclass
class LoadShapes:
    """Everything the load-curve clustering produces."""

    table: DataFrame  # keys, h00..h23, cluster (null for days with total 0)
    k: int
    scores: DataFrame  # k, silhouette for every k tried
    centroids: DataFrame  # cluster, days, s00..s23
    labelled: DataFrame  # keys, s00..s23, cluster
    csv_path: str | None

    def coordinates(self) -> DataFrame:
        """Keys, pca1, pca2 and cluster, for plotting."""
        labels = self.labelled.select("postalcode", "date", "cluster")
        return CL.pca_projection(self.labelled).coordinates.join(labels, ["postalcode", "date"])


def find_load_shapes(
    spark: SparkSession,
    folder: str,
    ks: list[int] = K_RANGE,
    seed: int = 42,
    write_csv: bool = True,
    profile: DataFrame | None = None,
) -> LoadShapes:
    """Label every area-day with a k-means cluster, k chosen by exact silhouette.

    Fits k-means for each k on the checkpointed share vectors, scores all
    labellings in one blocked silhouette pass, keeps the best k (smallest on
    ties), and writes the cluster table as headed CSV under the run folder.
    A caller that already holds the area-day profile (``h00..h23`` per area-day)
    passes it as ``profile``, so the readings are not deduplicated twice.
    """
    from loadscope.sources.csv_io import write_headed_csv

    checkpoint_root(spark)
    if profile is None:
        profile = R.area_day_profile(R.current_readings(meter_readings(spark, folder))).checkpoint()
    profile = profile.select("postalcode", "date", *HOUR_COLS)
    shares = R.profile_shares(profile).where(F.col("total") != 0).drop("total").checkpoint()
    labelled = shares
    for k in ks:
        labelled = CL.fit_kmeans(shares, k, seed=seed, out_col=f"k{k}").assign(labelled)
    labelled = labelled.checkpoint()
    table = CL.silhouette_table(labelled, [f"k{k}" for k in ks])
    scores = (
        table.groupBy(F.substring("labelling", 2, 3).cast("int").alias("k"))
        .agg(F.avg("silhouette").alias("silhouette"))
        .checkpoint()
    )
    best = scores.orderBy(F.desc("silhouette"), "k").first()
    k = int(best["k"]) if best else ks[0]
    chosen = labelled.select("postalcode", "date", *SHARE_COLS, F.col(f"k{k}").alias("cluster"))
    out = profile.join(chosen.select("postalcode", "date", "cluster"), ["postalcode", "date"], "left").select(
        "postalcode", "date", *HOUR_COLS, "cluster"
    )
    csv_path = None
    if write_csv:
        csv_path = run_folder(spark, "cluster_table")
        write_headed_csv(out, csv_path)
    return LoadShapes(out, k, scores, CL.centroids(chosen), chosen, csv_path)


def load_curve_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Area-day hourly sums with the k-means cluster of the silhouette-best k."""
    return find_load_shapes(spark, folder).table


# ---------------------------------------------------------------- reference SQL

_SHARE_LIST = "[" + ", ".join(SHARE_COLS) + "]"


def _silhouette_ctes(points_sql: str) -> tuple[str, ...]:
    """CTEs ending in ``sil(postalcode, date, lab, cluster, silhouette)``; ``points_sql``
    selects ``postalcode, date, v, lab, cluster`` from ``shares``."""
    return (
        CURRENT_READINGS_CTE,
        PROFILE_CTE,
        SHARES_CTE,
        f"""
pts AS ({points_sql}),
d AS (
  SELECT a.postalcode, a.date, a.lab, a.cluster AS own, b.cluster AS c,
         sum(list_distance(a.v, b.v)) AS s, count(*) AS n
  FROM pts a JOIN pts b ON a.lab = b.lab AND NOT (a.postalcode = b.postalcode AND a.date = b.date)
  GROUP BY 1, 2, 3, 4, 5
),
per AS (
  SELECT postalcode, date, lab, own,
         max(CASE WHEN c = own THEN s / n END) AS a,
         min(CASE WHEN c <> own THEN s / n END) AS b
  FROM d GROUP BY 1, 2, 3, 4
),
sil AS (
  SELECT p.postalcode, p.date, p.lab, p.cluster,
         CASE WHEN per.a IS NULL OR per.b IS NULL OR greatest(per.a, per.b) = 0 THEN 0.0
              ELSE (per.b - per.a) / greatest(per.a, per.b) END AS silhouette
  FROM pts p LEFT JOIN per ON per.postalcode = p.postalcode AND per.date = p.date AND per.lab = p.lab
)""",
    )


_K3_POINTS = f"SELECT postalcode, date, {_SHARE_LIST} AS v, 3 AS lab, {peak_label_sql(_SHARE_LIST, 3)} AS cluster FROM shares"

_ALL_K_POINTS = (
    f"SELECT postalcode, date, {_SHARE_LIST} AS v, k.lab, {peak_label_sql(_SHARE_LIST, 'k.lab')} AS cluster "
    "FROM shares CROSS JOIN range(2, 11) k(lab)"
)

SILHOUETTE_SQL = with_ctes(
    *_silhouette_ctes(_K3_POINTS),
    body="SELECT postalcode, date, cluster, silhouette, avg(silhouette) OVER () AS mean_silhouette FROM sil",
)

# Exact whenever all days fit in the sample, which holds at the tested scales.
SILHOUETTE_SAMPLED_SQL = with_ctes(
    *_silhouette_ctes(_K3_POINTS),
    body=f"""SELECT 3 AS k, count(*) AS days, least(count(*), {SAMPLE_LIMIT}) AS sampled,
       avg(silhouette) AS mean_silhouette FROM sil""",
)

BEST_K_SQL = with_ctes(
    *_silhouette_ctes(_ALL_K_POINTS),
    body="""SELECT CAST(lab AS INTEGER) AS k, avg(silhouette) AS silhouette FROM sil
GROUP BY lab ORDER BY silhouette DESC, k LIMIT 1""",
)

CLUSTER_CENTROIDS_SQL = with_ctes(
    CURRENT_READINGS_CTE,
    PROFILE_CTE,
    SHARES_CTE,
    body=f"""SELECT {peak_label_sql(_SHARE_LIST, 3)} AS cluster, count(*) AS days,
       {", ".join(f"avg({s}) AS {s}" for s in SHARE_COLS)}
FROM shares GROUP BY 1""",
)

CLUSTER_TRANSITIONS_SQL = with_ctes(
    CURRENT_READINGS_CTE,
    PROFILE_CTE,
    SHARES_CTE,
    f"lab AS (SELECT postalcode, date, {peak_label_sql(_SHARE_LIST, 3)} AS cluster FROM shares)",
    body="""SELECT a.postalcode, a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS transitions
FROM lab a JOIN lab b ON a.postalcode = b.postalcode AND b.date = a.date + INTERVAL 1 DAY
GROUP BY 1, 2, 3""",
)


CLUSTER_TABLE_CSV = StructType(
    [StructField("postalcode", StringType()), StructField("date", DateType())]
    + [StructField(h, DoubleType()) for h in HOUR_COLS]
    + [StructField("cluster", IntegerType())]
)


def export_cluster_table(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Write the labelled area-day table (keys, h00..h23, cluster) as headed CSV and read it back typed."""
    from loadscope.sources.csv_io import read_headed_csv, write_headed_csv

    write_headed_csv(table.select("postalcode", "date", *HOUR_COLS, F.col("cluster").cast("int")), path)
    return read_headed_csv(spark, path, CLUSTER_TABLE_CSV)
