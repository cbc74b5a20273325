"""Random forests trained with Spark ML, then saved and scored as a plain table of trees."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from seafret import settings
from seafret.ml import kernels
from seafret.ml.dataset import SEED, feature_array
from seafret.ml.scaler import Scaler
from seafret.schemas import EVENING_KEY, FEATURES
from seafret.session import cached, run_concurrently, new_scratch_path
from seafret.sources.versions import arrow_uri

N_TREES = 100
DEFAULT_DEPTH = 8
# A leaf's fog share is used as a probability, so it must be estimated from several rows.
MIN_LEAF_ROWS = 10

# Each partition keeps statistics for every active node, so the overhead of small partitions
# outweighs their parallelism. A small table is still split into a few of them.
_PARTITION_ROWS = 100_000
_SLIM_PARTITION_ROWS = 6_000
_MAX_SLIM_PARTITIONS = 8
_NODE_BYTES = 28
_TREES_PER_READ = 4


@dataclass(frozen=True)
class ForestModel:
    """A scaler and a table with one row of node arrays per tree."""

    scaler: Scaler
    trees: DataFrame

    def probability(
        self, features_col: str | None = None, depth: int | None = None
    ) -> Column:
        """Predict fog probability from the feature columns or the array column ``features_col``.

        A null array is skipped and returns null. ``depth`` truncates the trees at that level,
        which is equivalent to training the forest with that maximum depth.
        """
        read_trees, (means, scales) = self._read_trees, self.scaler.as_arrays()

        @arrow_udf("double")
        def forest_probability(values: pa.Array) -> pa.Array:
            is_null = values.is_null().to_numpy(zero_copy_only=False)
            z = (kernels.as_matrix(values, len(means)) - means) / scales
            probability = np.zeros(len(values))
            probability[~is_null] = kernels.predict_forest_proba(z, read_trees(), depth)
            return pa.array(probability, mask=is_null)

        return forest_probability(features_col or feature_array(self.scaler.features))

    def explanation(self) -> Column:
        """Return the ``unit``, ``base_value`` and exact per-feature Shapley ``contributions``."""
        read_trees, (means, scales) = self._read_trees, self.scaler.as_arrays()

        @arrow_udf("unit string, base_value double, contributions array<double>")
        def forest_explanation(values: pa.Array) -> pa.Array:
            z = (kernels.as_matrix(values, len(means)) - means) / scales
            base_value = kernels.predict_forest_proba(
                np.zeros((1, len(means))), read_trees()
            )
            columns = {
                "unit": ["probability"] * len(z),
                "base_value": np.repeat(base_value, len(z)),
                "contributions": list(kernels.mean_shapley_values(z, read_trees())),
            }
            return pa.record_batch(columns).to_struct_array()

        return forest_explanation(feature_array(self.scaler.features))

    @cached_property
    def _read_trees(self) -> Callable[[], Iterable[pa.RecordBatch]]:
        return _make_tree_reader(self.trees)


@dataclass(frozen=True)
class FittedForest:
    """A fitted Spark ML random forest and the scaler applied to its inputs."""

    scaler: Scaler
    model: RandomForestClassificationModel
    n_rows: int

    @property
    def importances(self) -> list[float]:
        """Each feature's share of the decrease in Gini impurity."""
        return self.model.featureImportances.toArray().tolist()

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted fog probability as ``output_col``."""
        vectors = rows.withColumn("_vector", array_to_vector(self.scaler.standardise()))
        probability = vector_to_array(col("_probabilities"))[1]
        return self.model.transform(vectors).select(
            *rows.columns, probability.alias(output_col)
        )

    def as_table(self, spark: SparkSession) -> ForestModel:
        """Convert the forest to the table format that scoring jobs load."""
        scratch_path = new_scratch_path(spark)
        self.model.write().save(scratch_path)
        node = col("nodeData")
        n_clear = node["impurityStats"][0]
        n_foggy = node["impurityStats"][1]
        threshold = get(node["split"]["leftCategoriesOrThreshold"], 0)
        fields = struct(
            node["id"],
            node["split"]["featureIndex"].alias("split_feature"),
            coalesce(threshold, lit(0.0)).alias("threshold"),
            node["leftChild"].alias("left_child"),
            node["rightChild"].alias("right_child"),
            coalesce(try_divide(n_foggy, n_clear + n_foggy), lit(0.5)).alias(
                "fog_share"
            ),
        )
        trees = (
            spark.read.parquet(f"{scratch_path}/data")
            .groupBy(col("treeID").cast("bigint").alias("tree_id"))
            .agg(sort_array(collect_list(fields)).alias("nodes"))
            .select("tree_id", *(f"nodes.{name}" for name in kernels.TREE_COLUMNS))
        )
        return ForestModel(self.scaler, trees)


def grow_forest(
    rows: DataFrame, scaler: Scaler | None = None, depth: int = DEFAULT_DEPTH
) -> FittedForest | None:
    """Train a forest of 100 trees on ``rows``, or return None if either class is missing.

    Trees are scale-invariant, so ``scaler`` is needed only if it should be saved with the forest.
    Rows are partitioned and sorted by key, so file layout and cluster size do not affect the model.
    """
    (forest,) = grow_forests(rows, [lit(True)], scaler, depth)
    return forest


def grow_forests(
    rows: DataFrame,
    subsets: Sequence[Column],
    scaler: Scaler | None = None,
    depth: int = DEFAULT_DEPTH,
) -> list[FittedForest | None]:
    """Train a forest per subset as in ``grow_forest``, sharing one shuffled and cached dataset.

    Training caches each row's weight and node id for every tree and reads them at each level.
    Concurrency is therefore limited for large forests, or they would evict each other's caches to
    disk.
    """
    spark = rows.sparkSession
    scaler = scaler or Scaler.from_statistics((), FEATURES)
    count_exprs = (
        array(*(count_if(s & (col("label") == n)) for n in (0, 1))) for s in subsets
    )
    n_rows, *class_counts = rows.agg(count("*"), *count_exprs).first()
    min_partitions = min(n_rows / _SLIM_PARTITION_ROWS, _MAX_SLIM_PARTITIONS)
    vector = array_to_vector(scaler.standardise()).alias("_vector")
    examples = (
        rows.repartition(
            math.ceil(max(n_rows / _PARTITION_ROWS, min_partitions, 1)), *EVENING_KEY
        )
        .sortWithinPartitions(*EVENING_KEY)
        .select(vector, "label", array(*subsets).alias("_member_of"))
    )
    classifier = RandomForestClassifier(
        featuresCol="_vector",
        probabilityCol="_probabilities",
        rawPredictionCol="",
        predictionCol="_prediction",
        numTrees=N_TREES,
        maxDepth=depth,
        minInstancesPerNode=MIN_LEAF_ROWS,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=SEED,
    )

    def fit_subset(index: int) -> FittedForest | None:
        if min(class_counts[index]) == 0:
            return None
        model = classifier.copy().fit(examples.filter(col("_member_of")[index]))
        return FittedForest(scaler, model, sum(class_counts[index]))

    row_budget = settings.FOREST_ROWS.of(spark) * spark.sparkContext.defaultParallelism
    max_subset_rows = max([1, *map(sum, class_counts)])
    concurrency = max(row_budget // max_subset_rows, 1)
    with cached(examples):
        return run_concurrently(
            spark, [partial(fit_subset, n) for n in range(len(subsets))], concurrency
        )


def _make_tree_reader(trees: DataFrame) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Return a tree reader backed by a broadcast, or streaming from shared storage if too large."""
    spark = trees.sparkSession
    (n_nodes,) = trees.agg(F.sum(size("threshold"))).first()
    if not n_nodes:
        raise ValueError("the forest has no trees")
    if n_nodes * _NODE_BYTES <= settings.BROADCAST_BYTES.of(spark):
        broadcast_trees = spark.sparkContext.broadcast(
            trees.toArrow().sort_by("tree_id")
        )
        return lambda: broadcast_trees.value.to_batches()
    scratch_path = new_scratch_path(spark)
    trees.write.option("maxRecordsPerFile", _TREES_PER_READ).parquet(scratch_path)
    uri = arrow_uri(spark, scratch_path)
    return lambda: pyarrow.dataset.dataset(uri).to_batches(
        batch_readahead=1, fragment_readahead=1
    )
