"""Registry of named jobs that run on a directory of stored tables."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_PACKAGES = ("yearbook.plans", "yearbook.models", "yearbook.streaming")
_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking `(spark, data_dir)` as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover and return all registered jobs, sorted by name."""
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            if not module.name.endswith("_sql"):
                importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
