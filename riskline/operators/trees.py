"""Tree ensembles held as node tables, scored as generated column expressions.

Each tree becomes one nested ``if`` over standardised features, so a row walks every
tree inside compiled code, without a join and without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.functions.scores import logistic
from riskline.sources.bundles import Bundle

#: Nodes that an expression may hold; larger ensembles are scored from their saved model folder.
MAX_NODES = 100_000


@dataclass
class Node:
    """A split on one feature, or a leaf (``left`` is -1) with its value."""

    feature: str
    split: float
    left: int
    right: int
    value: float


Tree = dict[int, Node]


def load_trees(nodes: DataFrame, bundle_id: int) -> list[Tree]:
    """The trees of a bundle from a table of nodes, in order; too many nodes or none are an error."""
    rows = nodes.filter(F.col("bundle_id") == bundle_id).limit(MAX_NODES + 1).collect()
    if not rows:
        raise ValueError(f"bundle {bundle_id} has no trees")
    if len(rows) > MAX_NODES:
        raise ValueError(f"bundle {bundle_id} has more than {MAX_NODES} nodes; score it from its saved model folder")
    trees: dict[int, Tree] = {}
    for r in rows:
        trees.setdefault(r["tree_no"], {})[r["node_no"]] = Node(
            r["feature_name"].strip(), r["split_value"], r["left_node"], r["right_node"], r["node_value"])
    return [trees[i] for i in sorted(trees)]


def _number(x: float) -> str:
    return f"double('{x!r}')" if x != x or abs(x) == float("inf") else f"{x!r}D"


def _tree_sql(tree: Tree, columns: dict[str, str], at: int = 0) -> str:
    node = tree[at]
    if node.left == -1:
        return _number(node.value)
    return (f"if(`{columns[node.feature]}` <= {_number(node.split)}, "
            f"{_tree_sql(tree, columns, node.left)}, {_tree_sql(tree, columns, node.right)})")


def leaf_values(trees: list[Tree], columns: dict[str, str]) -> Column:
    """The value of the leaf that a row reaches in each tree; ``columns`` names each feature's column, standardised."""
    return F.expr(f"array({', '.join(_tree_sql(tree, columns) for tree in trees)})")


def ensemble_probability(leaves: str, family: str) -> Column:
    """Class-1 probability: a forest's mean leaf value, or the logistic of the summed steps of boosted trees."""
    total = F.aggregate(leaves, F.lit(0.0), lambda total, value: total + value)
    if family == "random_forest":
        return total / F.size(leaves)
    if family == "gbt":
        return logistic(total)
    raise ValueError(f"{family} is no family of trees")


def score_with_trees(imputed: DataFrame, bundle: Bundle, trees: list[Tree], keep: list[str], prob_col: str,
                     decision_col: str) -> DataFrame:
    """Rows with the probability and the thresholded 0.0/1.0 decision of a tree bundle."""
    columns = {f: f"_scaled_{f}" for f in bundle.features}
    scaled = imputed.select(*keep, *[((F.col(f) - F.lit(bundle.means[f])) / F.lit(bundle.scales[f])).alias(c)
                                     for f, c in columns.items()])
    # Functions such as aggregate interpret what they are given, so the trees are walked in a step before it.
    walked = scaled.select(*keep, leaf_values(trees, columns).alias("_leaves"))
    scored = walked.select(*keep, ensemble_probability("_leaves", bundle.model_name).alias(prob_col))
    return scored.withColumn(decision_col, F.when(F.col(prob_col) >= F.lit(bundle.threshold), 1.0).otherwise(0.0))
