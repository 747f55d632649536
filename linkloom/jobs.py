"""Discover the available jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linkloom.plans import (
    dump_ranks,
    explain,
    first_step,
    ingest,
    models,
    profile,
    resume,
    search,
    spam,
    store_ranks,
    structure,
    top_pages,
    updates,
)
from linkloom.streaming import replay

Job = Callable[..., DataFrame]

_MODULES = (
    top_pages,
    dump_ranks,
    resume,
    store_ranks,
    ingest,
    profile,
    explain,
    first_step,
    structure,
    spam,
    search,
    models,
    updates,
    replay,
)


def discover_jobs() -> dict[str, Job]:
    """Return, by name, each job module function that takes ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
