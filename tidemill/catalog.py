"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemill import plans

_COMMON_JOB_PARAMETERS = ["spark", "data_dir", "options"]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the :mod:`tidemill.plans` functions taking ``(spark, data_dir, options)``, by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if inspect.isfunction(member) and member.__module__ == module_info.name:
                if (
                    list(inspect.signature(member).parameters)[:3]
                    == _COMMON_JOB_PARAMETERS
                ):
                    jobs[name] = member
    return jobs


def get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the job-specific (keyword-only) parameters and their defaults."""
    return dict(job.__kwdefaults__ or {})
