"""Tree properties: counts add up, pruning is monotone, a planted rule is recovered."""

import random
import tempfile

from pyspark.sql import functions as F

from rentscope.operators import trees
from rentscope.plans import trees as rating_queries


def _planted(spark, n=400, seed=7, noise=0.03):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x, z = rnd.uniform(0, 10), rnd.uniform(0, 10)
        cat = rnd.choice(["a", "b", "c"])
        label = "hi" if (x > 6 and cat != "c") else "lo"
        if rnd.random() < noise:
            label = "hi" if label == "lo" else "lo"
        rows.append((i, x, z, cat, label))
    return spark.createDataFrame(rows, "id long, x double, z double, cat string, label string")


def test_planted_rule_and_properties(spark):
    df = _planted(spark)
    tree = trees.grow(df, "label", ["x", "z"], ["cat"], ["hi", "lo"], tempfile.mkdtemp(prefix="tree-"), min_split=20)
    for node in tree.nodes.values():
        if node.left >= 0:
            kids = [tree.nodes[node.left], tree.nodes[node.right]]
            assert [sum(k.counts[i] for k in kids) for i in range(2)] == node.counts
    sizes = [len(trees.pruned_leaves(tree, cp)) for cp in (0.0, 0.01, 0.05, 0.1, 0.5, 1.0)]
    assert sizes == sorted(sizes, reverse=True)
    table = trees.complexity_table(tree)
    assert table[0][1] == 0 and table[0][2] == 1.0
    assert [r[2] for r in table] == sorted((r[2] for r in table), reverse=True)
    scored = df.withColumn("leaf", trees.leaf_column(tree)).join(
        F.broadcast(trees.prediction_table(spark, tree, [0.01])), "leaf"
    )
    acc = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9
    rules = [r[3] for r in trees.node_rows(tree, 0.01)]
    assert any(r.startswith("x ") for r in rules) and any(r.startswith("cat ") for r in rules)


def test_gaps_are_filled_and_small_branches_left_out(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1, 1.0, "a"), (2, None, "b"), (4, nan, "b"), (None, 5.0, None), (9, 6.0, "c")], "n int, x double, cat string"
    )
    filled = [tuple(r) for r in trees.fill_gaps(df, ["n", "x"], ["cat"]).collect()]
    assert filled == [(1, 1.0, "a"), (2, 5.0, "b"), (4, 5.0, "b"), (2, 5.0, "b"), (9, 6.0, "c")]
    planted = _planted(spark, 900, noise=0.25)
    full, small = (
        trees.grow(planted, "label", ["x", "z"], ["cat"], ["hi", "lo"], tempfile.mkdtemp(prefix="tree-"), least=least)
        for least in (0.0, 0.05)
    )
    assert len(small.nodes) < len(full.nodes)
    for cp in (0.05, 0.2, 1.0):
        assert trees.pruned_leaves(small, cp) == trees.pruned_leaves(full, cp)


def test_a_gap_goes_to_the_larger_side(spark):
    # A tree made by hand: x <= 5 has 30 rows on the left and 10 on the right, and the right is cut by text.
    node = trees.Node
    nodes = {
        0: node(0, [20.0, 20.0], 1, 2, 0, 5.0, set(), -1, gaps_left=True),
        1: node(1, [20.0, 10.0], -1, -1, -1, None, set(), -1, 1, 0),
        2: node(2, [0.0, 10.0], 3, 4, 1, None, {0}, 2, 1, 0, gaps_left=False),
        3: node(3, [0.0, 2.0], -1, -1, -1, None, set(), -1, 2, 2),
        4: node(4, [0.0, 8.0], -1, -1, -1, None, set(), -1, 2, 2),
    }
    tree = trees.Tree(nodes, ["x", "cat"], {"cat": ["a", "b"]}, ["hi", "lo"])
    rows = [(1.0, "a", 1), (None, "a", 1), (float("nan"), "a", 1), (9.0, "a", 3), (9.0, "b", 4), (9.0, None, 4)]
    df = spark.createDataFrame(rows, "x double, cat string, want int")
    assert all(r.leaf == r.want for r in df.withColumn("leaf", trees.leaf_column(tree)).collect())


def test_splits_remember_their_larger_side_and_count_gaps_there(spark):
    df = _planted(spark).withColumn("x", F.when(F.col("id") % 5 > 0, F.col("x")))
    tree = trees.grow(df, "label", ["x", "z"], ["cat"], ["hi", "lo"], tempfile.mkdtemp(prefix="tree-"), min_split=20)
    leaves = {(r.leaf, r.label): r["count"] for r in df.groupBy(trees.leaf_column(tree).alias("leaf"), "label").count().collect()}
    for leaf in trees.full_leaves(tree):
        assert [leaves.get((leaf, c), 0) for c in tree.classes] == tree.nodes[leaf].counts
    assert tree.root.n == df.count() and any(n.left >= 0 and tree.features[n.feature] == "x" for n in tree.nodes.values())


def test_a_tree_grows_on_few_partitions(spark, monkeypatch):
    """MLlib counts every node in every partition, so 400 rows in 40 partitions are put together first; the tree stays the same."""
    partitions, fit = [], trees.Pipeline.fit
    monkeypatch.setattr(trees.Pipeline, "fit", lambda self, rows: partitions.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    one, many = (
        trees.grow(_planted(spark).repartition(n), "label", ["x", "z"], ["cat"], ["hi", "lo"], tempfile.mkdtemp(prefix="tree-")) for n in (1, 40)
    )
    assert partitions == [1, 1] and trees.node_rows(one, 0.0) == trees.node_rows(many, 0.0)


def test_every_rated_listing_is_predicted(spark, folder_sf001):
    rows = rating_queries.tree_confusion_report(spark, folder_sf001).toPandas()
    assert len(rows) == 18
    rated = spark.read.parquet(f"{folder_sf001}/listings.parquet").toPandas().sort_values("scrape_id").drop_duplicates("id", keep="last")
    rated = rated[(rated["neighbourhood_cleansed"] == "Las Glicinas") & rated["review_scores_rating"].notna()]
    per_split = rows.groupby("split")["rows"].sum()
    assert (per_split["train"], per_split["valid"]) == (len(rated) * 6 // 10, len(rated) - len(rated) * 6 // 10)
    for (split, actual), part in rows.groupby(["split", "actual"]):
        assert set(part["actual_rows"]) == {part["rows"].sum()}
    train = rows[rows["split"] == "train"]
    assert train[train["actual"] == train["predicted"]]["rows"].sum() >= train["actual_rows"].max()
