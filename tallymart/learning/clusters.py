"""K-means customer segmentation, as an alternative to the fixed RFM rules."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.errors import MartError
from tallymart.scaling.staging import materialize

# Customer feature expressions, before standardization.
RFM_FEATURES = {
    "z_recency": "log1p(recency_days)",
    "z_frequency": "log1p(frequency)",
    "z_monetary": "log1p(greatest(monetary, 0))",
}
# In the rare case that a fit produces an empty cluster, retry with the next seed.
SEEDS = range(10)


def customer_clusters(
    snapshot: DataFrame, num_clusters: int = 5
) -> tuple[DataFrame, PipelineModel]:
    """Return each identified buyer's cluster and distance to its centroid, plus a model for assigning new customers."""
    buyers = snapshot.filter("customer_id IS NOT NULL AND orders > 0")
    model = _fit(buyers, num_clusters)
    assigned = materialize(
        model.transform(buyers).selectExpr(
            "customer_id", *RFM_FEATURES, "bigint(prediction + 1) AS cluster_no"
        )
    )
    centroids = assigned.groupBy("cluster_no").agg(
        *(F.avg(feature).alias(f"mean_{feature}") for feature in RFM_FEATURES)
    )
    distance = F.sqrt(
        sum(
            (F.col(feature) - F.col(f"mean_{feature}")) ** 2 for feature in RFM_FEATURES
        )
    )
    return (
        assigned.join(F.broadcast(centroids), "cluster_no").select(
            *assigned.columns, distance.alias("distance")
        ),
        model,
    )


def _fit(buyers: DataFrame, num_clusters: int) -> PipelineModel:
    scaler = _fit_scaler(buyers)
    assembler = VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="features")
    points = materialize(
        scaler.transform(buyers)
        .groupBy(*RFM_FEATURES)
        .agg(F.count("*").alias("customers"))
    )
    effective_k = points.limit(num_clusters).count()
    if effective_k < 2:
        return PipelineModel(
            [
                scaler,
                SQLTransformer(statement="SELECT *, 0 AS prediction FROM __THIS__"),
            ]
        )
    return PipelineModel(
        [scaler, assembler, _fit_kmeans(assembler.transform(points), effective_k)]
    )


def _fit_scaler(buyers: DataFrame) -> SQLTransformer:
    """Fit a scaler using the population standard deviation, which ``StandardScaler`` lacks. Constant features become 0."""
    moments = buyers.selectExpr(
        *(
            f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
            for expr in RFM_FEATURES.values()
        )
    ).first()
    scaled = (
        (
            f"({expr} - {mean!r}D) / {stddev!r}D AS {feature}"
            if stddev
            else f"0D AS {feature}"
        )
        for (feature, expr), (mean, stddev) in zip(
            RFM_FEATURES.items(), moments, strict=True
        )
    )
    return SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__")


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    for seed in SEEDS:
        model = KMeans(
            k=num_clusters, weightCol="customers", seed=seed, maxIter=40, tol=0.01
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise MartError(f"k-means found no {num_clusters} non-empty clusters")
