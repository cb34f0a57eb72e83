"""Registry of predefined queries by name, built from this package's public module functions."""

import inspect

from weirwatch.plans import (
    dashboard,
    forecasts,
    ingest,
    limits,
    metrics,
    monitors,
    readings,
    series,
)

QUERIES = {
    name: member
    for module in (
        ingest,
        limits,
        readings,
        series,
        forecasts,
        metrics,
        dashboard,
        monitors,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
