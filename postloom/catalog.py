"""Job registry, keyed by name. A job is a public function defined in a package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "cleaning",
    "labelling",
    "plans",
    "dashboard",
    "analytics",
    "graph",
    "learning",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_jobs_for_area(area: str) -> dict[str, Job]:
    module = import_module(f"postloom.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job for area in AREAS for name, job in get_jobs_for_area(area).items()
    }
