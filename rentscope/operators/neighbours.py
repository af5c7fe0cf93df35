"""Exact k-nearest-neighbour search and voting.

Training rows are dealt over cells that follow their density: a cell is cut at the
quartiles of the feature in which most of its rows differ most, until it holds few rows,
and every value that many rows share becomes a slice of its own. So cells are about as
wide in one feature as in another. A cell knows its row count and the box around its rows.

Queries walk down the cells in two rounds. The first goes to the nearest cell that
holds k rows, and measures how far the k-th of them is. The second visits
only cells that lie no further away than that. So a query is compared with the rows of
a few small cells however many training rows there are and however they are spread.
A query carries its distance from the first round into the second, so nothing is joined in between.
Rows and queries of a cell meet in one task, in NumPy, and only rows that can be among
the k nearest leave it: pairs are neither shuffled nor sorted. Every task holds the
boxes of all cells, a few hundred times fewer than rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rentscope.session import checkpoint_root

#: A cell with more rows is cut.
CELL_ROWS = 1024
# The quartiles, between the ends of what most rows have.
_QUANTILES = [1 / 16, 1 / 4, 1 / 2, 3 / 4, 15 / 16]
#: Cells that are sent to every executor; more are joined by a shuffle.
_BROADCAST_CELLS = 20_000
# Queries that walk down together, and distances held at once in a task.
_TOGETHER = 1_000
_AT_ONCE = 500_000


def _boxes(rows: DataFrame, width: int, cell_rows: int) -> DataFrame:
    """One row per open cell: its size, the box around its rows, and where to cut it (null: it stays whole)."""
    dims = range(width)
    boxes = rows.filter("open").groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.min(F.col("t")[i]) for i in dims]).alias("low"),
        F.array(*[F.max(F.col("t")[i]) for i in dims]).alias("high"),
        F.array(*[F.percentile_approx(F.col("t")[i], _QUANTILES, 1000) for i in dims]).alias("quantiles"),
    )
    spread = F.zip_with("high", "low", lambda h, l: h - l)
    # A few far rows make a feature wide without keeping the others apart.
    most = F.transform("quantiles", lambda q: q[4] - q[0])
    width_of = F.when(F.array_max(most) > 0, most).otherwise(spread)
    widest = F.array_position(width_of, F.array_max(width_of)).cast("int") - 1
    cut = (F.col("n") > cell_rows) & (F.array_max(spread) > 0)
    return boxes.select(
        "cell", "n", "low", "high", F.when(cut, F.struct(widest.alias("dim"), F.array_distinct(F.slice(F.col("quantiles")[widest], 2, 3)).alias("at"))).alias("cut")
    )


def _small(cells: DataFrame, n: int) -> DataFrame:
    return F.broadcast(cells) if n <= _BROADCAST_CELLS else cells


def _deal(rows: DataFrame, width: int, cell_rows: int) -> tuple[DataFrame, list[pa.Table]]:
    """Put ``t`` (a row's features) into cells; return the rows with their ``cell``, and the cells of every level below the first.

    The rows start in the ``cell`` of their group. A cell that is not cut stays in the levels below, as its own child.
    """
    rows = rows.select("*", F.lit(True).alias("open"))
    boxes = _boxes(rows, width, cell_rows).checkpoint()
    levels = []
    whole = boxes.filter("cut is null")
    while not (cut := boxes.filter("cut is not null")).isEmpty():
        value = F.col("t")[F.col("cut.dim")]
        # Values below, at and above each cut part.
        slice_no = F.size(F.filter("cut.at", lambda c: c < value)) + F.size(F.filter("cut.at", lambda c: c <= value))
        child = F.concat("cell", F.char(slice_no + 65))
        rows = rows.join(_small(cut.select("cell", "cut"), cut.count()), "cell", "left").select(
            "tid", "t", F.when(F.col("cut").isNotNull(), child).otherwise(F.col("cell")).alias("cell"), F.col("cut").isNotNull().alias("open")
        ).checkpoint()
        boxes = _boxes(rows, width, cell_rows).checkpoint()
        parent = F.expr("left(cell, length(cell) - 1)").alias("parent")
        level = boxes.select(parent, "cell", "n", "low", "high").union(whole.select(F.col("cell").alias("parent"), "cell", "n", "low", "high"))
        levels.append(level.toArrow().sort_by("parent"))
        whole = whole.union(boxes.filter("cut is null"))
    return rows.select("tid", "t", "cell"), levels


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _squares(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Sum of squares, added in the order of the features wherever distances are compared."""
    total = np.zeros(parts[0].shape)
    for x in parts:
        total += x * x
    return total


def _cell_search(levels: list[pa.Table], k: int, slack: float, first: bool = False) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The search of ``_near_cells``, from batches of queries to batches of pairs."""
    names = [level["cell"].combine_chunks() for level in levels]
    sizes = [level["n"].to_numpy() for level in levels]
    boxes = [(_matrix(level["low"].combine_chunks()), _matrix(level["high"].combine_chunks())) for level in levels]
    # Where the children of each cell of the level above begin and end.
    children = []
    for i, level in enumerate(levels):
        parents = level["parent"].to_numpy()
        above = np.unique(parents) if i == 0 else names[i - 1].to_numpy(zero_copy_only=False)
        children.append((np.searchsorted(parents, above), np.searchsorted(parents, above, "right")))
    groups = {name: i for i, name in enumerate(np.unique(levels[0]["parent"].to_numpy()))}

    def walk(q: np.ndarray, limit: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and cell of the last level."""
        query = np.flatnonzero(cell >= 0)
        cell = cell[query]
        for (begin, end), n, (low, high) in zip(children, sizes, boxes):
            count = end[cell] - begin[cell]
            query, skipped = np.repeat(query, count), np.repeat(begin[cell] - (np.cumsum(count) - count), count)
            cell = skipped + np.arange(len(query))
            if not len(query):
                break
            below, above = (low[cell] - q[query]).T, (q[query] - high[cell]).T
            nearest = _squares(np.maximum(np.maximum(below, above), 0.0))
            farthest = _squares(np.maximum(np.abs(below), np.abs(above)))
            order = np.lexsort((farthest, nearest, n[cell] < k, query) if first else (farthest, query))
            cell, nearest, farthest = cell[order], nearest[order], farthest[order]
            start = np.flatnonzero(np.diff(query, prepend=-1))
            if first:
                keep = start
            else:
                each = np.diff(start, append=len(query))
                before = np.cumsum(n[cell]) - n[cell]
                before -= np.repeat(before[start], each)
                enough = np.minimum.reduceat(np.where(before + n[cell] >= k, farthest, np.inf), start)
                bound = np.minimum(np.repeat(enough, each), limit[query])
                # A row at exactly the k-th distance may have the smaller key.
                keep = ~(nearest > (np.sqrt(bound) + slack) ** 2 * (1 + 1e-12))
            query, cell = query[keep], cell[keep]
        return query, cell

    def search(batches):
        for batch in batches:
            for part in (batch.slice(i, _TOGETHER) for i in range(0, batch.num_rows, _TOGETHER)):
                qid, q, limit, cell, _ = part.columns
                roots = np.array([groups.get(c, -1) for c in cell.to_pylist()], dtype=np.int64)
                query, found = walk(_matrix(q), limit.to_numpy(), roots)
                taken = [column.take(pa.array(query)) for column in (qid, q, limit)]
                yield pa.RecordBatch.from_arrays([*taken, names[-1].take(pa.array(found)), pa.array(sizes[-1][found])], names=part.schema.names)

    return search


def _near_cells(queries: DataFrame, levels: list[pa.Table], k: int, slack: float, first: bool = False) -> DataFrame:
    """``qid, q, limit, cell, n``: the cells that can hold one of the k nearest rows of each query, or one up to ``slack`` further away.

    ``limit`` is a squared distance within which a query is known to have k rows, if there
    is one. With ``first``, each query gets one cell: the nearest that holds k rows, or the nearest of all if none does.
    """
    if "limit" not in queries.columns:
        queries = queries.withColumn("limit", F.lit(float("inf")))
    queries = queries.select("qid", "q", "limit", "cell", F.lit(0).cast("long").alias("n"))
    return queries.mapInArrow(_cell_search(levels, k, slack, first), queries.schema) if levels else queries


def _meet(pairs: DataFrame, rows: DataFrame, answer: Callable[[pa.RecordBatch, pa.Array, np.ndarray], Iterator[pa.RecordBatch]], schema: StructType) -> DataFrame:
    """What ``answer`` makes of queries (``cell, qid, v, limit``), the keys of their cell's rows, and the squared distances between both."""
    types = {"qid": pairs.schema["qid"].dataType, "tid": rows.schema["tid"].dataType}
    none = {name: F.lit(None).cast(kind).alias(name) for name, kind in types.items()}
    both = rows.select("cell", F.lit(False).alias("asks"), none["qid"], "tid", F.col("t").alias("v"), F.lit(0.0).alias("limit")).union(
        pairs.select("cell", F.lit(True), "qid", none["tid"], "q", "limit")
    )

    def compared(batches):
        # A cell's rows come first. They are kept while its queries pass by.
        here, held, points, keys = None, [], None, None
        for batch in batches:
            cell, asks = batch.column("cell"), batch.column("asks").to_numpy(zero_copy_only=False)
            runs = cell.dictionary_encode().indices.to_numpy() * 2 + asks
            starts = np.flatnonzero(np.diff(runs, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                part, name = batch.slice(start, end - start), cell[start].as_py()
                if name != here:
                    here, held, points = name, [], None
                if not asks[start]:
                    held.append((part.column("tid"), _matrix(part.column("v"))))
                    continue
                if points is None:
                    keys, points = pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held]).T
                step = max(_AT_ONCE // len(keys), 1)
                for some in (part.slice(i, step) for i in range(0, part.num_rows, step)):
                    yield from answer(some, keys, _squares([x[:, None] - t for x, t in zip(_matrix(some.column("v")).T, points)]))

    return both.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(compared, schema)


def _second_round(queries: DataFrame, rows: DataFrame, levels: list[pa.Table], k: int, slack: float) -> DataFrame:
    """``_near_cells`` of each query, within the distance of the k-th row in the nearest cell that holds k rows."""
    pairs = _near_cells(queries, levels, k, slack, first=True)
    search = _cell_search(levels, k, slack)

    def within_kth(queries, keys, squares):
        limit = np.partition(squares, k - 1, axis=1)[:, k - 1] if len(keys) >= k else np.full(len(squares), np.inf)
        cell = queries.column("cell")[0].as_py()
        group = pa.array([cell[: cell.rfind("}") + 1]] * len(limit))
        columns = [queries.column("qid"), queries.column("v"), pa.array(limit), group, pa.array(np.zeros(len(limit), np.int64))]
        yield from search([pa.RecordBatch.from_arrays(columns, names=["qid", "q", "limit", "cell", "n"])])

    return _meet(pairs, rows, within_kth, pairs.schema)


def _compare(pairs: DataFrame, rows: DataFrame, k: int, slack: float) -> DataFrame:
    """``qid, tid, squares``: of each query and cell in ``pairs`` the k nearest rows within the query's limit, all equally near ones included."""

    def nearest(queries, keys, squares):
        bound = queries.column("limit").to_numpy()
        if len(keys) > k:
            bound = np.minimum(bound, np.partition(squares, k - 1, axis=1)[:, k - 1])
        query, row = np.nonzero(~(squares > ((np.sqrt(bound) + slack) ** 2 * (1 + 1e-12))[:, None]))
        found = [queries.column("qid").take(pa.array(query)), keys.take(pa.array(row)), pa.array(squares[query, row])]
        yield pa.RecordBatch.from_arrays(found, names=["qid", "tid", "squares"])

    schema = StructType([StructField("qid", pairs.schema["qid"].dataType), StructField("tid", rows.schema["tid"].dataType), StructField("squares", DoubleType())])
    return _meet(pairs, rows, nearest, schema)


def knn_join(
    query: DataFrame, train: DataFrame, features: Sequence[str], k: int, query_key: str = "id", train_key: str = "id", cell_rows: int = CELL_ROWS,
    within: Sequence[str] = (), measure: Callable[[Column], Column] | None = None, slack: float = 0.0,
) -> DataFrame:
    """``(query_id, rank, neighbour_id, distance)``: the k nearest training rows of each query.

    Euclidean distance over ``features``, which have to be there in every row; ties
    go to the smaller training key. Fewer than k rows come back only when the
    training table is smaller than k.

    With ``within``, only rows that agree in these columns are neighbours.
    ``measure`` turns the Euclidean distance into the one that ranks and is
    returned. It never falls as that distance grows; if it rounds, ``slack`` is
    the greatest difference between Euclidean distances that become equal.
    """
    checkpoint_root(query.sparkSession)
    vector = F.array(*[F.col(f).cast("double") for f in features])
    # Cut cells add letters to their group's text, which ends with a brace.
    cell = (F.to_json(F.struct(*within)) if within else F.lit("")).alias("cell")
    queries = query.select(F.col(query_key).alias("qid"), vector.alias("q"), cell)
    # No query needs more than the k smallest keys of identical rows.
    copy = F.row_number().over(Window.partitionBy("cell", "t").orderBy("tid"))
    rows = train.select(F.col(train_key).alias("tid"), vector.alias("t"), cell).withColumn("copy", copy).filter(F.col("copy") <= k).drop("copy").checkpoint()
    rows, levels = _deal(rows, len(features), cell_rows)
    pairs = _second_round(queries, rows, levels, k, slack) if levels else _near_cells(queries, levels, k, slack)
    squares = F.col("squares")
    far = measure(F.sqrt(squares)) if measure else squares
    compared = _compare(pairs, rows, k, slack).select("qid", "tid", far.alias("far"))
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("far", "tid"))
    return compared.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        F.col("qid").alias("query_id"), "rank", F.col("tid").alias("neighbour_id"), (F.col("far") if measure else F.sqrt("far")).alias("distance")
    )


def vote(neighbours: DataFrame, labels: DataFrame, label: str, key: str = "id", ks: Sequence[int] = (6,)) -> DataFrame:
    """``(query_id, k, votes, n, predicted, share)`` for each k: majority of boolean labels, ties to false.

    Every neighbour row adds to each k at or above its rank, so one search at
    the largest k serves all smaller ones.
    """
    kmax = max(ks)
    lab = labels.select(F.col(key).alias("neighbour_id"), F.col(label).cast("boolean").alias("_y"))
    joined = neighbours.filter(F.col("rank") <= kmax).join(lab, "neighbour_id")
    grid = F.array(*[F.lit(int(x)) for x in sorted(ks)])
    per_k = joined.select(
        "query_id", "_y", F.explode(F.filter(grid, lambda x: x >= F.col("rank"))).alias("k")
    )
    counted = per_k.groupBy("query_id", "k").agg(
        F.count_if(F.col("_y")).alias("votes"), F.count(F.lit(1)).alias("n")
    )
    predicted = F.col("votes") * 2 > F.col("n")
    share = F.when(predicted, F.col("votes")).otherwise(F.col("n") - F.col("votes")) / F.col("n")
    return counted.select("query_id", F.col("k").cast("int").alias("k"), "votes", "n", predicted.alias("predicted"), share.alias("share"))


def confusion_report(df: DataFrame, actual: str, predicted: str, positive: bool | str = False) -> DataFrame:
    """Confusion counts and measures of a prediction of two classes, ``positive`` as the positive class."""
    a, p = F.col(actual), F.col(predicted)
    pos = F.lit(positive)
    counts = df.agg(
        F.count_if((p == pos) & (a == pos)).alias("tp"),
        F.count_if((p != pos) & (a == pos)).alias("fn"),
        F.count_if((p == pos) & (a != pos)).alias("fp"),
        F.count_if((p != pos) & (a != pos)).alias("tn"),
    )
    tp, fn, fp, tn = (F.col(c).cast("double") for c in ("tp", "fn", "fp", "tn"))
    n = tp + fn + fp + tn
    acc = F.try_divide(tp + tn, n)
    expected = F.try_divide((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    sens = F.try_divide(tp, tp + fn)
    spec = F.try_divide(tn, tn + fp)
    return counts.select(
        "tp", "fn", "fp", "tn",
        acc.alias("accuracy"),
        F.try_divide(acc - expected, F.lit(1.0) - expected).alias("kappa"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        F.try_divide(tp, tp + fp).alias("ppv"),
        F.try_divide(tn, tn + fn).alias("npv"),
        F.try_divide(tp + fn, n).alias("prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"),
    )


# Workers may not have this package installed; its functions travel with the map functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
