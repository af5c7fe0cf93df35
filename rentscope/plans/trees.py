"""Rating-class tree queries on the analysed neighbourhood."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from rentscope.functions.columns import flag, nan_to_null
from rentscope.operators import evaluation, trees
from rentscope.operators.features import RATING_LABELS, bin_column, equal_frequency_cuts
from rentscope.operators.split import train_valid_split
from rentscope.plans.common import analysis
from rentscope.session import work_folder

# Numeric and categorical predictors of the rating class.
TREE_NUMERIC = [
    "host_total_listings_count", "latitude", "longitude", "accommodates", "bedrooms", "beds", "price",
    "minimum_nights", "maximum_minimum_nights", "availability_30", "availability_60", "availability_90",
    "availability_365", "number_of_reviews", "review_scores_accuracy", "review_scores_cleanliness",
    "calculated_host_listings_count", "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms",
]
TREE_CATEGORICAL = ["property_type", "room_type", "bathrooms_text", "host_is_superhost", "instant_bookable"]
CP = 0.01
MIN_SPLIT = 20
FOLDS = 10
SEED = 699
# Cross-validation fits submitted at the same time.
PARALLEL_FITS = 5
CP_GRID = [round(0.01 * i, 2) for i in range(1, 11)]


def tree_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All analysis rows with a rating: its class, the predictors and the split."""
    rows = analysis(spark, folder, [*TREE_NUMERIC, *TREE_CATEGORICAL, "review_scores_rating"])
    rows = rows.withColumns({
        "review_scores_rating": nan_to_null("review_scores_rating"),
        **{c: flag(c).cast("string") for c in ("host_is_superhost", "instant_bookable")},
    })
    # The cut points are an action of their own: keep the rows so the listings are read once.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    cuts = equal_frequency_cuts(rows, "review_scores_rating", len(RATING_LABELS))
    rows = rows.withColumn("rating_class", bin_column("review_scores_rating", cuts, RATING_LABELS))
    return train_valid_split(rows.filter(F.col("rating_class").isNotNull())).persist(StorageLevel.MEMORY_AND_DISK)


def _grow(spark: SparkSession, train: DataFrame) -> trees.Tree:
    return trees.grow(
        train, "rating_class", TREE_NUMERIC, TREE_CATEGORICAL, RATING_LABELS, work_folder(spark, "tree"), MIN_SPLIT, least=CP
    )


def _fitted(spark: SparkSession, folder: str):
    rows = tree_rows(spark, folder)
    train = rows.filter(F.col("split") == "train")
    return rows, train, _grow(spark, train)


def _cross_validated(spark: SparkSession, train: DataFrame, tree: trees.Tree) -> list[tuple]:
    table = trees.complexity_table(tree, CP)
    levels = trees.validation_levels([r[0] for r in table])
    data = train.withColumn("_fold", F.pmod(F.xxhash64(F.lit(SEED), F.col("id")), F.lit(FOLDS))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    # The fold fits are independent: submit them as concurrent Spark jobs.
    grow_fold = inheritable_thread_target(lambda f: _grow(spark, data.filter(F.col("_fold") != f)))
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        fold_trees = list(pool.map(grow_fold, range(FOLDS)))
    parts = None
    for f, fold_tree in enumerate(fold_trees):
        held = data.filter(F.col("_fold") == f).withColumn("leaf", trees.leaf_column(fold_tree))
        # One row per (leaf, complexity level): a small table.
        classes = trees.prediction_table(spark, fold_tree, levels)
        errs = held.join(F.broadcast(classes), "leaf").groupBy("cp_index").agg(
            F.count_if(F.col("predicted") != F.col("rating_class")).alias("errors")
        )
        parts = errs if parts is None else parts.unionByName(errs)
    totals = {r["cp_index"]: r["errors"] for r in parts.groupBy("cp_index").agg(F.sum("errors").alias("errors")).collect()}
    n = data.count()
    data.unpersist()
    root = tree.root.errors or 1.0
    out = []
    for i, (cp, splits, rel) in enumerate(table):
        e = float(totals.get(i, 0))
        out.append((cp, splits, rel, e / root, math.sqrt(max(e * (1 - e / n), 0.0)) / root if n else None))
    return out


def tree_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Gini tree for rating class, minimum split 20, pruned at complexity 0.01: its nodes."""
    _, _, tree = _fitted(spark, folder)
    rows = [r[:8] for r in trees.node_rows(tree, CP)]
    return spark.createDataFrame(
        rows, "node int, parent int, depth int, rule string, rows long, errors long, class string, leaf boolean"
    )


def tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per node of the pruned tree: rule, rows, errors, class and class shares."""
    _, _, tree = _fitted(spark, folder)
    schema = (
        "node int, parent int, depth int, rule string, rows long, errors long, class string, leaf boolean, "
        + ", ".join(f"share_{c} double" for c in RATING_LABELS)
    )
    return spark.createDataFrame(trees.node_rows(tree, CP), schema)


def tree_complexity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Complexity table of the rating tree with ten-fold cross-validated error."""
    _, train, tree = _fitted(spark, folder)
    return spark.createDataFrame(
        _cross_validated(spark, train, tree), "cp double, nsplit int, rel_error double, xerror double, xstd double"
    )


def lowest_error(table: list[tuple], cp: float) -> float:
    """Lowest cross-validated error of the trees down to the one pruned at ``cp``.

    ``table`` is the complexity table, largest value first. The tree pruned at
    ``cp`` is the one of the first row whose value is not above it.
    """
    larger = sum(row[0] > cp for row in table)
    return min(row[3] for row in table[: larger + 1])


def tree_cp_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest cross-validated error for each complexity value from 0.01 to 0.10."""
    _, train, tree = _fitted(spark, folder)
    table = _cross_validated(spark, train, tree)
    rows = []
    for cp in CP_GRID:
        rows.append((cp, lowest_error(table, cp)))
    return spark.createDataFrame(rows, "cp double, xerror double")


def _predict(rows: DataFrame, tree: trees.Tree, cp: float) -> DataFrame:
    spark = rows.sparkSession
    classes = trees.prediction_table(spark, tree, [cp])
    return rows.withColumn("leaf", trees.leaf_column(tree)).join(F.broadcast(classes), "leaf")


def tree_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted rating class of each validation listing by the pruned tree."""
    rows, _, tree = _fitted(spark, folder)
    valid = rows.filter(F.col("split") == "valid")
    return _predict(valid, tree, CP).select("id", F.col("rating_class").alias("actual"), "predicted")


def tree_confusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted rating class of the pruned tree, per split, with every combination."""
    rows, _, tree = _fitted(spark, folder)
    counts = _predict(rows, tree, CP).groupBy("split", F.col("rating_class").alias("actual"), "predicted").agg(
        F.count(F.lit(1)).alias("rows")
    )
    grid = spark.createDataFrame(
        list(product(("train", "valid"), RATING_LABELS, RATING_LABELS)), "split string, actual string, predicted string"
    )
    every = grid.join(counts, ["split", "actual", "predicted"], "left").fillna(0, ["rows"])
    return every.withColumn("actual_rows", F.sum("rows").over(Window.partitionBy("split", "actual")))


def tree_class_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating class against the other two, per split: what the tree finds of it, and how often its verdict is right."""
    return evaluation.class_measures(tree_confusion_report(spark, folder), "split", RATING_LABELS)


def rating_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bin ratings, grow the tree, choose the complexity of least cross-validated error, and evaluate it."""
    rows, train, tree = _fitted(spark, folder)
    table = _cross_validated(spark, train, tree)
    best = min(table, key=lambda r: (r[3], -r[0]))
    cp = best[0]
    valid = _predict(rows.filter(F.col("split") == "valid"), tree, cp)
    res = valid.agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.avg((F.col("predicted") == F.col("rating_class")).cast("double")).alias("accuracy"),
    )
    return res.select(
        F.lit(cp).alias("cp"), F.lit(best[1]).alias("nsplit"), F.lit(best[3]).alias("xerror"),
        F.lit(train.count()).alias("train_rows"), "valid_rows", "accuracy",
    )
