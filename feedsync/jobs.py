"""Every job by name, for command-line runs and schedulers.

Each job takes (spark, folder) where the folder holds the input tables as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedsync.plans import (
    activity,
    audits,
    changesets,
    database,
    facts,
    graph,
    history,
    lifecycle,
    loads,
    maintenance,
    mysql_script,
    replay,
    reports,
    sketches,
    streams,
)
from feedsync.sources import jdbc

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    reports, activity, lifecycle, changesets, loads, replay, maintenance, audits, graph, sketches, streams, jdbc, database,
    history, facts, mysql_script,
]


def all_jobs() -> dict[str, Job]:
    """Job name → function, collected from the ``*_job`` functions of the plan modules."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))
