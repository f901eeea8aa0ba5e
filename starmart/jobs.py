"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

import starmart

# A job takes a SparkSession, the raw data directory and any keyword options, and returns a DataFrame.
Job = Callable[..., DataFrame]
SomeJob = TypeVar("SomeJob", bound=Job)

JOB_PACKAGES = (
    "identity",
    "incremental",
    "models",
    "plans",
    "quality",
    "reports",
    "streaming",
    "warehouse",
)

_job_registry: dict[str, Job] = {}


def job(function: SomeJob) -> SomeJob:
    """Register a function as a job and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def discover_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered payroll jobs, keyed by name and sorted by module."""
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{starmart.__name__}.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items(), key=lambda item: item[1].__module__))
