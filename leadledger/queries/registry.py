"""Registry of built-in queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadledger.queries import (
    attribution,
    audits,
    cleaning,
    dimensions,
    history,
    identity,
    lake,
    learning,
    matching,
    quality,
    refresh,
)

_MODULES = (
    cleaning,
    matching,
    refresh,
    audits,
    history,
    dimensions,
    lake,
    attribution,
    quality,
    identity,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
