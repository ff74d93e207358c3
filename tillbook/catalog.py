"""Registry of built-in queries by name.

Collects the public functions of the ``queries`` modules, each of which takes a SparkSession and a dataset directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import queries as models
from tillbook.operators import queries as analyses
from tillbook.plans import queries as jobs
from tillbook.sources import queries as workbooks
from tillbook.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (workbooks, analyses, jobs, streams, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
