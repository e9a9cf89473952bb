"""Job discovery. Jobs are public functions whose first two parameters are ``spark`` and ``data_dir``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "streaming", "audits", "analytics", "models")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by their defining module."""
    jobs = {}
    for package in (import_module(f"tillbook.{name}") for name in _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(import_module(module_info.name)).items()
            jobs.update(
                {
                    name: member
                    for name, member in members
                    if _is_job(member, module_info.name)
                }
            )
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
