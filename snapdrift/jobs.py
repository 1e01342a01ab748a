"""Job discovery. Jobs are the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "control",
    "catalog",
    "definitions",
    "configdata",
    "agent",
    "snapshot",
    "drift",
    "runs",
    "streaming",
    "lake",
    "insights",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Each takes a SparkSession and the input data directory."""
    modules = (import_module(f"snapdrift.{package}.queries") for package in PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
