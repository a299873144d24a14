"""A random forest trained with Spark ML and scored with a plain SQL expression."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from barlab.llm.columns import numeric_array_literal
from barlab.runtime import new_temp_path

N_TREES = 48
MAX_DEPTH = 9


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees, stored as parallel arrays. A leaf's ``left`` and ``right`` point to itself."""

    roots: tuple[int, ...]
    depth: int
    feature: tuple[int, ...]
    threshold: tuple[float, ...]
    left: tuple[int, ...]
    right: tuple[int, ...]
    positive_share: tuple[float, ...]

    @classmethod
    def constant(cls, probability: float) -> "Forest":
        """Return a single-leaf forest that always predicts ``probability``."""
        return cls((0,), 1, (0,), (0.0,), (0,), (0,), (probability,))

    def probability(self, features: str) -> str:
        """Return SQL for the positive-class probability of the ``features`` array, averaged over all trees."""
        roots = numeric_array_literal(self.roots, "int")
        feature = numeric_array_literal(self.feature, "int")
        left = numeric_array_literal(self.left, "int")
        right = numeric_array_literal(self.right, "int")
        threshold = numeric_array_literal(self.threshold, "double")
        probs = numeric_array_literal(self.positive_share, "double")
        next_node = f"IF({features}[{feature}[node]] <= {threshold}[node], {left}[node], {right}[node])"
        leaf = (
            f"aggregate(sequence(1, {self.depth}), root, (node, step) -> {next_node})"
        )
        return f"aggregate({roots}, 0D, (total, root) -> total + {probs}[{leaf}]) / {len(self.roots)}"


def fit(
    examples: DataFrame, n_trees: int = N_TREES, max_depth: int = MAX_DEPTH
) -> Forest:
    """Train a forest on ``examples``, which need a ``features`` array and a 0/1 ``label`` with both classes present."""
    spark = examples.sparkSession
    model_path = new_temp_path(examples.sparkSession, "forest")
    # Many features are sparse flags, so each split needs a larger feature subset than usual.
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.25",
        minInstancesPerNode=2,
        seed=42,
    )
    classifier.fit(examples.withColumn("features", array_to_vector("features"))).save(
        model_path
    )
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    node_index = {(node.treeID, node.id): i for i, node in enumerate(node_rows)}
    nodes = [
        (
            max(node.split.featureIndex, 0),
            next(iter(node.split.leftCategoriesOrThreshold), 0.0),
            node_index.get((node.treeID, node.leftChild), i),
            node_index.get((node.treeID, node.rightChild), i),
            node.impurityStats[1] / (sum(node.impurityStats) or 1),
        )
        for i, node in enumerate(node_rows)
    ]
    return Forest(
        tuple(node_index[tree_id, 0] for tree_id in range(n_trees)),
        max_depth,
        *zip(*nodes),
    )
