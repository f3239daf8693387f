"""Job discovery for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from tillwake import plans
from tillwake.streaming import jobs as streaming_jobs
from tillwake.streaming.runner import StreamJob


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in _iter_modules(plans, streaming_jobs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_streaming_jobs() -> dict[str, StreamJob]:
    """Return all streaming jobs, keyed by name."""
    return {
        job.name: job
        for module in _iter_modules(plans, streaming_jobs)
        for job in vars(module).values()
        if isinstance(job, StreamJob)
    }


def _iter_modules(*packages: ModuleType) -> Iterator[ModuleType]:
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)
