"""Every query of the library by name: the functions of this package that take ``(spark, folder)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentscope.plans import (
    bayes, charts, evaluation, exports, features, imputation, neighbours, prices, profiles, regression, report_job, reports,
    segments, snapshots, streams, text, trees,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    bayes, charts, evaluation, exports, features, imputation, neighbours, prices, profiles, regression, report_job, reports,
    segments, snapshots, streams, text, trees,
]

QUERIES: dict[str, Query] = {
    name: found
    for module in _MODULES
    for name, found in inspect.getmembers(module, inspect.isfunction)
    if found.__module__ == module.__name__ and not name.startswith("_") and list(inspect.signature(found).parameters) == ["spark", "folder"]
}
