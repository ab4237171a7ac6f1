"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barlake.plans import (
    dashboards,
    exports,
    feed,
    files,
    indicators,
    loads,
    market,
    models,
    performance,
    quality,
    streams,
)

_MODULES = (
    loads,
    exports,
    files,
    feed,
    quality,
    indicators,
    dashboards,
    performance,
    market,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name, whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
