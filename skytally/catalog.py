"""Job registry: discovers ``run_<name>`` functions in the plans and streaming packages."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from skytally import plans, streaming

_JOB_PREFIX = "run_"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map each job name to its function, which takes a SparkSession and a data directory."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    name.startswith(_JOB_PREFIX)
                    and function.__module__ == module_info.name
                ):
                    jobs[name.removeprefix(_JOB_PREFIX)] = function
    return jobs
