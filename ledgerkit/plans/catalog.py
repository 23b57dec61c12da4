"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerkit.plans import (
    budgets,
    controls,
    kpis,
    models,
    periods,
    portfolio,
    sheets,
    statements,
    stores,
    streams,
    units,
    workbooks,
    workings,
)

_TOPIC_MODULES = (
    workbooks,
    sheets,
    statements,
    units,
    periods,
    kpis,
    budgets,
    controls,
    stores,
    streams,
    portfolio,
    models,
    workings,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name and ordered by module."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
