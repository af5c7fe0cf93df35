"""Classification trees with minimum split size and cost-complexity pruning.

Spark MLlib grows a deep Gini tree; its node table (class counts, children
and splits, read from the saved model's Parquet data) is small and is pruned
on the driver: nodes with fewer than ``min_split`` rows are collapsed, then
weakest-link pruning gives every internal node the complexity at which it
is cut. A pruned tree is scored as a column expression that routes each row
to its full-tree leaf, joined with a small (leaf, complexity) -> class table,
so scoring and cross-validated errors stay distributed.

MLlib bins continuous features (``max_bins``) and needs complete rows, so gaps
hold the middle value of the column (for text the most frequent one) while splits
are searched. Then every split remembers its larger side. A row with a gap in the
split's column goes there, in scoring and in the counts of the tree, which come from
sending the training rows down once more.

While it grows a tree, MLlib makes a table of counts for every node in every partition. A deep
tree has many small nodes, so the rows are first put together in partitions of a useful size.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.columns import nan_to_null

#: Training rows that a partition holds at least while a tree grows, if there are as many.
PARTITION_ROWS = 50_000


@dataclass
class Node:
    id: int
    counts: list[float]
    left: int
    right: int
    feature: int
    threshold: float | None
    left_categories: set[int]
    num_categories: int
    depth: int = 0
    parent: int | None = None
    #: Where rows go that have no value for the split.
    gaps_left: bool = False

    @property
    def n(self) -> float:
        return sum(self.counts)

    @property
    def errors(self) -> float:
        return self.n - max(self.counts)

    @property
    def klass(self) -> int:
        best = max(self.counts)
        return self.counts.index(best)


@dataclass
class Tree:
    nodes: dict[int, Node]
    features: list[str]
    categorical: dict[str, list[str]]
    classes: list[str]
    cut_at: dict[int, float] = field(default_factory=dict)

    @property
    def root(self) -> Node:
        return self.nodes[0]

    def children(self, nid: int) -> list[int]:
        n = self.nodes[nid]
        return [] if n.left < 0 else [n.left, n.right]


def fill_gaps(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """``df`` with gaps filled by the column's median (text: the most frequent value); NaN is a gap."""
    typical = df.agg(
        *[F.percentile_approx(nan_to_null(c), 0.5, 10_000).alias(c) for c in numeric],
        *[F.mode(c, True).alias(c) for c in categorical],
    ).first()
    numbers = {c: typical[c] if typical[c] is not None else 0 for c in numeric}
    return df.fillna(numbers | {c: typical[c] if typical[c] is not None else "" for c in categorical})


def in_few_partitions(rows: DataFrame) -> DataFrame:
    """``rows`` in at most one partition for every ``PARTITION_ROWS`` of them."""
    return rows.coalesce(max(1, rows.count() // PARTITION_ROWS))


def _worth_splitting(nodes: DataFrame, least: float) -> DataFrame:
    """Nodes that pruning at ``least`` can keep: none below a node with fewer errors than that share of the root's.

    A node never has more errors than its parent, so one look at the parent is
    enough. At most ``1 / least`` nodes of a level are above the limit, however
    many rows the tree was grown on.
    """
    stats = F.col("impurityStats")
    errors = F.aggregate(stats, F.lit(0.0), lambda a, x: a + x) - F.array_max(stats)
    root = nodes.filter("id = 0").select(errors).first()[0]
    below = nodes.filter((F.col("leftChild") >= 0) & (errors < least * root))
    dropped = below.select(F.explode(F.array("leftChild", "rightChild")).alias("id"))
    return nodes.join(dropped, "id", "left_anti")


def grow(
    df: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    classes: Sequence[str],
    work: str,
    min_split: int = 20,
    max_depth: int = 30,
    max_bins: int = 256,
    least: float = 0.0,
    seed: int = 699,
) -> Tree:
    """Grow a Gini tree on all rows of ``df`` and return its node table with pruning complexities.

    ``max_bins`` limits the thresholds tried per number; it is raised to the
    number of levels of a text column that has more. Branches that pruning at
    ``least`` removes in any case are left behind in the saved model.
    """
    rows = in_few_partitions(fill_gaps(df, numeric, categorical))
    idx_cols = [f"_{c}_idx" for c in categorical]
    indexers = [
        StringIndexer(inputCol=c, outputCol=o, stringOrderType="alphabetAsc", handleInvalid="keep").fit(rows)
        for c, o in zip(categorical, idx_cols)
    ]
    max_bins = max(max_bins, *(len(ix.labels) + 1 for ix in indexers)) if indexers else max_bins
    stages = [
        *indexers,
        VectorAssembler(inputCols=[*numeric, *idx_cols], outputCol="_features"),
        StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc"),
        DecisionTreeClassifier(
            featuresCol="_features", labelCol="_label", impurity="gini", maxDepth=max_depth,
            minInstancesPerNode=max(1, round(min_split / 3)), maxBins=max_bins, seed=seed,
        ),
    ]
    model = Pipeline(stages=stages).fit(rows)
    cats = {c: list(ix.labels) for c, ix in zip(categorical, indexers)}
    label_levels = list(model.stages[-2].labels)
    tree_model = model.stages[-1]
    path = os.path.join(work, "tree")
    tree_model.save(path)
    nodes: dict[int, Node] = {}
    for r in _worth_splitting(df.sparkSession.read.parquet(os.path.join(path, "data")), least).collect():
        split = r["split"]
        num_cat = split["numCategories"]
        vals = list(split["leftCategoriesOrThreshold"] or [])
        counts = [0.0] * len(classes)
        for i, v in enumerate(r["impurityStats"]):
            counts[list(classes).index(label_levels[i])] = float(v)
        nodes[r["id"]] = Node(
            r["id"], counts, r["leftChild"], r["rightChild"], split["featureIndex"],
            vals[0] if num_cat < 0 and vals else None, {int(v) for v in vals} if num_cat >= 0 else set(), num_cat,
        )
    for node in nodes.values():
        if node.left not in nodes:
            node.left = node.right = -1
    tree = Tree(nodes, [*numeric, *categorical], cats, list(classes))
    _link(tree)
    _count_again(tree, df, label)
    _collapse_small(tree, min_split)
    tree.cut_at = _weakest_links(tree)
    return tree


def _link(tree: Tree) -> None:
    stack = [(0, 0, None)]
    while stack:
        nid, depth, parent = stack.pop()
        node = tree.nodes[nid]
        node.depth, node.parent = depth, parent
        for c in tree.children(nid):
            stack.append((c, depth + 1, nid))


def _count_again(tree: Tree, df: DataFrame, label: str) -> None:
    """Send gaps to the larger side of each split, and count the classes of ``df`` that way."""
    for node in tree.nodes.values():
        if node.left >= 0:
            node.gaps_left = tree.nodes[node.left].n >= tree.nodes[node.right].n
    # One row per leaf and class.
    counts = df.groupBy(leaf_column(tree).alias("leaf"), F.col(label).alias("label")).count().collect()
    for node in tree.nodes.values():
        node.counts = [0.0] * len(tree.classes)
    for r in counts:
        nid = r["leaf"]
        while nid is not None:
            tree.nodes[nid].counts[tree.classes.index(r["label"])] += r["count"]
            nid = tree.nodes[nid].parent


def _collapse_small(tree: Tree, min_split: int) -> None:
    for node in tree.nodes.values():
        if node.left >= 0 and node.n < min_split:
            node.left = node.right = -1


def _subtree(tree: Tree, nid: int, cut: set[int]) -> tuple[float, int]:
    """(errors of the leaves, number of leaves) below ``nid`` with nodes in ``cut`` treated as leaves."""
    if nid in cut or tree.nodes[nid].left < 0:
        return tree.nodes[nid].errors, 1
    e1, l1 = _subtree(tree, tree.nodes[nid].left, cut)
    e2, l2 = _subtree(tree, tree.nodes[nid].right, cut)
    return e1 + e2, l1 + l2


def _reachable_internal(tree: Tree, cut: set[int]) -> list[int]:
    out, stack = [], [0]
    while stack:
        nid = stack.pop()
        if nid in cut or tree.nodes[nid].left < 0:
            continue
        out.append(nid)
        stack.extend(tree.children(nid))
    return out


def _weakest_links(tree: Tree) -> dict[int, float]:
    """Complexity (in errors per removed leaf) at which each internal node becomes a leaf."""
    cut: set[int] = set()
    cut_at: dict[int, float] = {}
    while True:
        internal = _reachable_internal(tree, cut)
        if not internal:
            break
        scored = []
        for nid in internal:
            e, leaves = _subtree(tree, nid, cut)
            scored.append(((tree.nodes[nid].errors - e) / (leaves - 1), nid))
        alpha = min(s for s, _ in scored)
        for s, nid in scored:
            if s <= alpha + 1e-12:
                cut.add(nid)
        for nid in _reachable_internal(tree, set()):
            if nid in cut and nid not in cut_at:
                cut_at[nid] = alpha
    # A node removed with an ancestor is cut no later than that ancestor.
    for nid in sorted(cut_at, key=lambda n: tree.nodes[n].depth):
        parent = tree.nodes[nid].parent
        if parent is not None and parent in cut_at:
            cut_at[nid] = min(cut_at[nid], cut_at[parent])
    return cut_at


def is_leaf(tree: Tree, nid: int, cp: float) -> bool:
    """Whether node ``nid`` is a leaf of the tree pruned at complexity ``cp`` (relative to root errors)."""
    node = tree.nodes[nid]
    return node.left < 0 or tree.cut_at.get(nid, math.inf) <= cp * tree.root.errors + 1e-12


def pruned_leaf(tree: Tree, leaf: int, cp: float) -> int:
    """The node of the pruned tree that a full-tree leaf falls into."""
    path = [leaf]
    while tree.nodes[path[-1]].parent is not None:
        path.append(tree.nodes[path[-1]].parent)
    for nid in reversed(path):
        if is_leaf(tree, nid, cp):
            return nid
    return leaf


def leaf_column(tree: Tree) -> Column:
    """Column expression routing each row to its full-tree leaf id; a gap goes to the larger side of the split."""

    def goes_left(node: Node) -> Column:
        name = tree.features[node.feature]
        if node.num_categories < 0:
            return F.col(name).cast("double") <= F.lit(node.threshold)
        labels = tree.categorical[name]
        left = [labels[i] for i in sorted(node.left_categories) if i < len(labels)]
        known = F.col(name).isin(*labels) if labels else F.lit(False)
        unknown_left = len(labels) in node.left_categories
        in_left = F.col(name).isin(*left) if left else F.lit(False)
        return F.when(known, in_left).otherwise(F.lit(unknown_left))

    def build(nid: int) -> Column:
        node = tree.nodes[nid]
        if node.left < 0:
            return F.lit(nid)
        value = F.col(tree.features[node.feature])
        missing = value.isNull() | F.isnan(value.cast("double")) if node.num_categories < 0 else value.isNull()
        left = F.when(missing, F.lit(node.gaps_left)).otherwise(goes_left(node))
        return F.when(left, build(node.left)).otherwise(build(node.right))

    return build(0)


def full_leaves(tree: Tree) -> list[int]:
    return [nid for nid in _all_reachable(tree) if tree.nodes[nid].left < 0]


def _all_reachable(tree: Tree) -> list[int]:
    out, stack = [], [0]
    while stack:
        nid = stack.pop()
        out.append(nid)
        stack.extend(tree.children(nid))
    return out


def pruned_leaves(tree: Tree, cp: float) -> set[int]:
    """Leaves of the tree pruned at complexity ``cp``."""
    return {pruned_leaf(tree, leaf, cp) for leaf in full_leaves(tree)}


def complexity_table(tree: Tree, least: float = 0.0) -> list[tuple[float, int, float]]:
    """Rows (cp, splits, relative error) from the root-only tree to the one pruned at ``least``.

    Row i is the tree pruned at its own cp; cp values are the weakest-link
    complexities divided by the root's errors, the last row having cp ``least``.
    """
    root_err = tree.root.errors or 1.0
    cps = [a / root_err for a in sorted(set(tree.cut_at.values()), reverse=True) if a / root_err > least] + [least]
    rows = []
    for cp in cps:
        leaves = pruned_leaves(tree, cp)
        rows.append((cp, len(leaves) - 1, sum(tree.nodes[n].errors for n in leaves) / root_err))
    return rows


def validation_levels(cps: Sequence[float]) -> list[float]:
    """Complexities used to prune the cross-validation trees: geometric means of neighbouring rows."""
    return [math.inf] + [math.sqrt(cps[i] * cps[i - 1]) for i in range(1, len(cps))]


def prediction_table(spark, tree: Tree, cps: Sequence[float]) -> DataFrame:
    """``(leaf, cp_index, predicted)``: the class each full-tree leaf gets under each pruning."""
    rows = []
    for i, cp in enumerate(cps):
        for leaf in full_leaves(tree):
            node = tree.nodes[pruned_leaf(tree, leaf, cp)]
            rows.append((leaf, i, tree.classes[node.klass]))
    return spark.createDataFrame(rows, "leaf int, cp_index int, predicted string")


def node_rows(tree: Tree, cp: float) -> list[tuple]:
    """Nodes of the tree pruned at ``cp``: (node, parent, depth, rule, rows, errors, class, leaf, shares...)."""
    out = []
    stack = [(0, "root")]
    while stack:
        nid, rule = stack.pop()
        node = tree.nodes[nid]
        leaf = is_leaf(tree, nid, cp)
        shares = [c / node.n if node.n else None for c in node.counts]
        out.append((nid, node.parent, node.depth, rule, int(node.n), int(node.errors), tree.classes[node.klass], leaf, *shares))
        if not leaf:
            name = tree.features[node.feature]
            if node.num_categories < 0:
                left_rule, right_rule = f"{name} <= {node.threshold:g}", f"{name} > {node.threshold:g}"
            else:
                labels = tree.categorical[name]
                left = [labels[i] for i in sorted(node.left_categories) if i < len(labels)]
                left_rule = f"{name} in {{{', '.join(left)}}}"
                right_rule = f"{name} not in {{{', '.join(left)}}}"
            stack.append((node.right, right_rule))
            stack.append((node.left, left_rule))
    return out
