"""Discover jobs: the public functions in the ``jobs`` modules under plans and streaming."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tapeline import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return job functions by name. Each takes a session, a data directory and options."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            if module.name.endswith(".jobs"):
                jobs.update(get_module_jobs(importlib.import_module(module.name)))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module``, excluding imported ones."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
