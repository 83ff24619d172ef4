"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from effortbook.queries import (
    audits,
    extraction,
    learning,
    ledger,
    live,
    loading,
    management,
    projects,
    relations,
    timesheets,
)

QUERY_MODULES = (
    ledger,
    projects,
    timesheets,
    extraction,
    loading,
    audits,
    management,
    relations,
    learning,
    live,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
