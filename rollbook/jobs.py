"""Job discovery. A job is a public function whose first parameters are ``spark, input_dir``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

from rollbook import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name and ordered by module."""
    jobs = {}
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs, keyed by name."""
    return dict(inspect.getmembers(module, _is_job))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
