"""Registry of the library's jobs, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame

from clearshelf.plans import (
    audits,
    catalog,
    coherence,
    estimates,
    exports,
    files,
    integrity,
    learning,
    licensing,
    loading,
    metadata,
    packages,
    registries,
    resumable,
)
from clearshelf.streaming import citations, deliveries

_LOADING_MODULES = [catalog, loading, resumable, files, packages, registries]
_REPORTING_MODULES = [
    metadata,
    audits,
    integrity,
    licensing,
    coherence,
    estimates,
    learning,
    exports,
]

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find the functions in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in modules
        for name, func in getmembers(module, isfunction)
        if list(signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_LOADING_MODULES, *_REPORTING_MODULES, deliveries, citations)
