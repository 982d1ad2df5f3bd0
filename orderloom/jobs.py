"""Job discovery. A job is any public function of (`spark`, `data_dir`) returning a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from orderloom import models, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def get_jobs_by_name() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
