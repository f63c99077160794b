"""Similarity search and clustering of hitters by style: plate discipline, power, speed and batted-ball profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, broadcast, col, lit

from dugout.operators.casting import select_numeric_columns
from dugout.operators.columns import aggregate_by
from dugout.operators.features import standardise
from dugout.operators.neighbours import nearest_neighbours
from dugout.operators.rows import filter_not_null
from dugout.plans import job
from dugout.sources.tables import read_table
from dugout.workspace import checkpoint

STYLE_STATS = (
    "bb_perc",
    "k_perc",
    "iso",
    "spd",
    "gb_perc",
    "pull_perc",
    "hard_perc",
    "contact_perc",
)
MIN_PLATE_APPEARANCES = 50


def build_style_profiles(fg_batters: DataFrame) -> DataFrame:
    """Return each qualified batter's ``id`` and a ``vector`` of ``STYLE_STATS``, standardised across batters."""
    qualified_df = select_numeric_columns(
        fg_batters.filter(f"pa >= {MIN_PLATE_APPEARANCES}"), ["fg_id"], STYLE_STATS
    )
    non_null_df = filter_not_null(qualified_df, "fg_id", *STYLE_STATS)
    batters = checkpoint(
        aggregate_by(
            non_null_df, ["fg_id"], **{name: f"avg({name})" for name in STYLE_STATS}
        )
    )
    return standardise(batters, STYLE_STATS).selectExpr(
        "fg_id AS id", f"array({', '.join(STYLE_STATS)}) AS vector"
    )


@job
def similar_batters(
    spark: SparkSession, data_dir: str, comparables: int = 5
) -> DataFrame:
    """Find each batter's most similar hitters by style, using exact nearest-neighbour search."""
    profiles = build_style_profiles(read_table(spark, data_dir, "fg_batters"))
    neighbours = nearest_neighbours(profiles, comparables, len(STYLE_STATS))
    return neighbours.toDF("fg_id", "place", "similar_fg_id", "distance")


def _fit_kmeans(profiles: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialisation steps if any cluster is empty.

    A few extreme outliers can cause the sampled initialisation to pick too few centroids.
    """
    kmeans = KMeans(
        featuresCol="vector",
        predictionCol="archetype",
        k=num_clusters,
        maxIter=50,
        tol=0.01,
    )
    for attempt in range(num_clusters):
        model = (
            kmeans.setSeed(seed + attempt)
            .setInitSteps(2 + attempt * num_clusters)
            .fit(profiles)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model


def _with_centroid_distance(clustered_df: DataFrame) -> DataFrame:
    """Add each profile's Euclidean ``distance`` from the centroid of its ``archetype``."""
    dimensions = range(len(STYLE_STATS))
    centroids = aggregate_by(
        clustered_df,
        ["archetype"],
        centre=f"array({', '.join(f'avg(vector[{i}])' for i in dimensions)})",
    )
    distance_expr = f"sqrt({' + '.join(f'pow(vector[{i}] - centre[{i}], 2)' for i in dimensions)}) AS distance"
    # Only one centroid per archetype, so this is small enough to broadcast.
    return clustered_df.join(broadcast(centroids), "archetype").selectExpr(
        "id", "vector", "archetype", distance_expr
    )


@job
def batter_archetypes(
    spark: SparkSession, data_dir: str, archetypes: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster hitters by style using k-means, with each hitter's ``distance`` from the cluster centroid."""
    profiles = build_style_profiles(read_table(spark, data_dir, "fg_batters"))
    distinct_sample = profiles.select("vector").distinct().take(archetypes + 1)
    if len(distinct_sample) <= archetypes:
        centroids = lit([row.vector for row in sorted(distinct_sample)]).cast(
            "array<array<double>>"
        )
        clustered_df = profiles.withColumn(
            "archetype", (array_position(centroids, col("vector")) - 1).cast("int")
        )
    else:
        clustered_df = _fit_kmeans(profiles, archetypes, seed).transform(profiles)
    return _with_centroid_distance(clustered_df).selectExpr(
        "id AS fg_id", "archetype", "distance"
    )
