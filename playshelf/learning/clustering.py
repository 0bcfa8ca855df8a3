"""K-means over sparse vectors of any dimensionality, given as ``id, feature, weight`` rows.

MLlib computes an initial clustering on fixed-size hashed vectors. Lloyd iterations on the original features then
correct for hash collisions. These store the centers as a DataFrame, so the number of features is unbounded.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playshelf.functions import named_exprs
from playshelf.learning import RANDOM_SEED
from playshelf.operators.skew import NARROW_ROW_BYTES, lookup_join, hint_by_size
from playshelf.scratch import materialize, materialize_with_metrics, write_scratch

MAX_ITERATIONS = 100


def cluster(
    vectors: DataFrame,
    k: int,
    settled_share: float,
    *,
    hashed_size: int = 8_192,
    rough_distance: str = "euclidean",
) -> tuple[DataFrame, DataFrame]:
    """Fit up to ``k`` clusters, iterating until at least ``settled_share`` of the ids are nearest their own center.

    Returns the members as ``id, cluster_id, cluster_size`` and the centers as ``cluster_id, feature,
    weight``. A cluster's id is its lowest member id. For text, set ``rough_distance`` to 'cosine' to avoid
    one huge cluster around the origin.
    """
    vectors = materialize(vectors)
    labels = _fit_initial_labels(vectors, k, hashed_size, rough_distance)
    for _ in range(MAX_ITERATIONS):
        sizes = labels.groupBy("label").agg(
            *named_exprs(cluster_id="min(id)", cluster_size="count(*)")
        )
        members, metrics = materialize_with_metrics(
            labels.join(hint_by_size(sizes, k), "label").select(
                "id", "cluster_id", "cluster_size"
            ),
            ids="count(*)",
            clusters="collect_set(cluster_id)",
        )
        hinted_members = hint_by_size(members, metrics["ids"])
        grouped = vectors.join(hinted_members, "id").groupBy("cluster_id", "feature")
        centers = grouped.agg(*named_exprs(weight="sum(weight / cluster_size)"))
        nearest = _assign_nearest_center(
            vectors, centers, metrics["clusters"]
        ).withColumnRenamed("cluster_id", "label")
        labels, metrics = materialize_with_metrics(
            nearest.join(hinted_members, "id"),
            settled="coalesce(avg(int(label = cluster_id)), 1)",
        )
        if metrics["settled"] >= settled_share:
            return members, centers
        labels = write_scratch(labels.select("id", "label"))
    raise RuntimeError(f"Clusters did not settle in {MAX_ITERATIONS} iterations")


def assign_clusters(vectors: DataFrame, centers: DataFrame) -> DataFrame:
    """Assign new vectors to the nearest of the saved centers, returning ``id, cluster_id``."""
    return _assign_nearest_center(
        vectors, centers, centers.selectExpr("collect_set(cluster_id)").first()[0]
    )


def _assign_nearest_center(
    vectors: DataFrame, centers: DataFrame, cluster_ids: list[int]
) -> DataFrame:
    if not cluster_ids:
        return vectors.selectExpr("id", "bigint(NULL) AS cluster_id").distinct()
    columns = {
        f"center_{i}": cluster_id for i, cluster_id in enumerate(sorted(cluster_ids))
    }
    weights = {
        column: f"sum(if(cluster_id = {cluster_id}, weight, 0))"
        for column, cluster_id in columns.items()
    }
    pivoted_centers, metrics = materialize_with_metrics(
        centers.groupBy("feature").agg(*named_exprs(**weights)),
        features="count(*)",
        **{column: f"sum({column} * {column})" for column in columns},
    )

    def distance_struct_sql(column: str) -> str:
        # Round so that floating-point summation order cannot put identical vectors in different clusters.
        distance = f"rint(1e10 * ({metrics[column]}D - 2 * coalesce(sum(weight * {column}), 0)))"
        return f"struct({distance} AS distance, {columns[column]}L AS cluster_id)"

    hinted_centers = hint_by_size(
        pivoted_centers, metrics["features"], 2 * NARROW_ROW_BYTES + 8 * len(columns)
    )
    return (
        lookup_join(vectors, hinted_centers, ["feature"], "left")
        .groupBy("id")
        .agg(
            *named_exprs(
                cluster_id=f"array_min(array({', '.join(map(distance_struct_sql, columns))})).cluster_id"
            )
        )
    )


def _fit_initial_labels(
    vectors: DataFrame, k: int, hashed_size: int, distance_measure: str
) -> DataFrame:
    # Spark SQL has no constructor for MLlib sparse vectors, but it can parse their JSON representation.
    sparse_sql = f"struct(0 AS type, {hashed_size} AS size, entries.slot AS indices, entries.weight AS `values`)"
    parsed = F.from_json(
        F.expr(f"to_json(struct({sparse_sql} AS v))"),
        StructType([StructField("v", VectorUDT())]),
    )
    hashed = materialize(
        vectors.repartition("id")
        .groupBy(
            "id", *named_exprs(slot=f"int(pmod(xxhash64(feature), {hashed_size}))")
        )
        .agg(*named_exprs(weight="sum(weight)"))
        .groupBy("id")
        .agg(
            *named_exprs(
                entries="sort_array(collect_list(struct(slot, float(weight) AS weight)))"
            )
        )
        .select(
            "id", F.xxhash64("entries").alias("print"), parsed["v"].alias("features")
        )
    )
    # MLlib fails if k exceeds the number of distinct vectors.
    k = hashed.select("print").distinct().limit(k).count()
    if k < 2:
        return materialize(hashed.selectExpr("id", "0 AS label"))
    kmeans = KMeans(
        k=k,
        maxIter=12,
        tol=2e-3,
        distanceMeasure=distance_measure,
        seed=RANDOM_SEED,
        predictionCol="label",
    )
    return materialize(kmeans.fit(hashed).transform(hashed).select("id", "label"))
