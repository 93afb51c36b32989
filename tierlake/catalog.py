"""Discover job entry points so they can be listed and run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tierlake import plans, streaming

Job = Callable[..., DataFrame]


def _iter_public_functions() -> Iterator[tuple[str, Callable]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module_info.name and not name.startswith("_"):
                    yield name, function


def jobs() -> dict[str, Job]:
    """Return public functions with signature `name(spark, data_dir, ...)`, ordered by module."""
    return {
        name: function
        for name, function in _iter_public_functions()
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def uses_lake(job: Job) -> bool:
    return "lake_root" in inspect.signature(job).parameters
