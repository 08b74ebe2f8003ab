"""Job registry: the public functions of the job modules whose first parameters are ``(spark, data_dir)``, by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lapwise.plans import (
    athletes,
    corrections,
    crawl,
    dashboard,
    datasets,
    exports,
    field,
    ingest,
    layout,
    models,
    profile,
    quality,
    rivals,
    scoring,
    seasons,
)
from lapwise.streaming import crawl as live_crawl
from lapwise.streaming import exports as live_exports
from lapwise.streaming import laps as live_laps
from lapwise.streaming import profiles as live_profiles

_BATCH_MODULES = (
    *(crawl, ingest, exports, datasets, seasons, layout, quality),
    *(athletes, dashboard, corrections, field, rivals, profile, models, scoring),
)
_STREAMING_MODULES = (live_crawl, live_exports, live_laps, live_profiles)


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job
    for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
    for name, job in _discover_jobs(module).items()
}
