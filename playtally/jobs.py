"""Job discovery. A job is a public function whose first parameters are ``spark, data``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from playtally import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. New jobs get a CLI command and a SQL test without registration."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    jobs = {name: member for name, member in vars(module).items() if _is_job(member)}
    return {
        name: job for name, job in jobs.items() if job.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data"]
    )


def writes_output(job: Job) -> bool:
    """Check whether the job writes its own tables under an ``output`` path."""
    return "output" in inspect.signature(job).parameters


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring, without inline code markup."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
