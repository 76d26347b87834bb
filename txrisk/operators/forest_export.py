"""Export of histogram-based trees as a standard Spark ML model that supports prediction, saving and loading."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from txrisk.operators.shared_trees import BINS, SharedTree
from txrisk.sources.storage import join_path, scratch_folder, scratch_scope
from txrisk.sources.tables import create_small_table

# Table schemas of Spark ML's random forest persistence format.
_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_NO_SPLIT = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
_LEAF_FIELDS = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": _NO_SPLIT}


@scratch_scope()
def as_spark_forest(
    spark: SparkSession,
    trees: Sequence[SharedTree],
    edges: Sequence[np.ndarray],
    estimator: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Convert ``trees`` to a Spark ML model with the estimator's params.

    The trees must have been trained for a single minimum leaf size, using the given bin ``edges``.
    """

    def build_metadata(class_name: str, uid: str, params: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header | {"uid": uid, "paramMap": params, "defaultParamMap": {}} | sizes
        )

    params = {
        param.name: value
        for param, value in estimator.extractParamMap().items()
        if estimator.isSet(param)
    }
    sizes = {"numFeatures": len(edges), "numClasses": 2, "numTrees": len(trees)}
    forest_metadata = build_metadata(
        "RandomForestClassificationModel",
        estimator.uid,
        params | {"impurity": "gini"},
        **sizes,
    )
    tree_rows = [
        (i, build_metadata("DecisionTreeClassificationModel", f"tree_{i}", {}), 1.0)
        for i in range(len(trees))
    ]
    node_rows = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _flatten_subtree(tree, edges)
    ]

    model_dir = scratch_folder(spark)
    create_small_table(spark, [(forest_metadata,)], "value string").coalesce(
        1
    ).write.text(join_path(model_dir, "metadata"))
    create_small_table(spark, tree_rows, _TREE_METADATA_SCHEMA).coalesce(
        1
    ).write.parquet(join_path(model_dir, "treesMetadata"))
    create_small_table(spark, node_rows, _NODE_SCHEMA).write.parquet(
        join_path(model_dir, "data")
    )
    return RandomForestClassificationModel.load(model_dir)


def _flatten_subtree(
    tree: SharedTree,
    edges: Sequence[np.ndarray],
    depth: int = 0,
    node: int = 0,
    start_id: int = 0,
) -> list[dict]:
    """Flatten a subtree into node records in pre-order, with IDs starting at ``start_id``.

    As in Spark ML, sibling leaves with the same prediction are pruned into a single leaf.
    """
    size = float(tree.sizes[depth][node])
    event_rate = float(tree.shares[depth][node])
    event_count = round(size * event_rate)
    record = {
        "id": start_id,
        "prediction": float(event_rate > 0.5),
        "impurity": 2 * event_rate * (1 - event_rate),
    }
    record |= {
        "impurityStats": [size - event_count, event_count],
        "rawCount": int(size),
    } | _LEAF_FIELDS
    if depth == len(tree.splits) or tree.splits[depth].last_bin[0, node] == BINS - 1:
        return [record]

    feature, last_bin, left_node = (int(field[0, node]) for field in tree.splits[depth])
    left = _flatten_subtree(tree, edges, depth + 1, left_node, start_id + 1)
    right = _flatten_subtree(
        tree, edges, depth + 1, left_node + 1, start_id + 1 + len(left)
    )
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [record]
    gain = max(
        record["impurity"]
        - sum(child[0]["impurity"] * child[0]["rawCount"] for child in (left, right))
        / size,
        0.0,
    )
    split = _NO_SPLIT | {
        "featureIndex": feature,
        "leftCategoriesOrThreshold": [float(edges[feature][last_bin])],
    }
    return [
        record
        | {
            "gain": gain,
            "leftChild": start_id + 1,
            "rightChild": right[0]["id"],
            "split": split,
        },
        *left,
        *right,
    ]
