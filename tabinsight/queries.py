"""Query registry for the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabinsight.plans.efficiency import queries as efficiency
from tabinsight.plans.perfume import queries as perfume
from tabinsight.plans.purchase import queries as purchase
from tabinsight.plans.salary import queries as salary
from tabinsight.plans.sessions import queries as sessions
from tabinsight.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sessions, efficiency, salary, perfume, streaming, purchase)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
