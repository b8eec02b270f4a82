"""Job registry. A job takes a SparkSession and a source directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from admart.analytics import jobs as analytics
from admart.modelling import jobs as modelling
from admart.plans import (
    checks,
    dashboard,
    export,
    loads,
    marts,
    publishing,
    release,
    resume,
)
from admart.quality import jobs as quality
from admart.restatements import jobs as restatements
from admart.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


JOBS = discover_jobs(
    *(loads, marts, publishing, checks, release, resume, export, dashboard),
    *(quality, restatements, analytics, modelling, streaming),
)
