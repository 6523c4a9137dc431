"""Slowly changing dimension (SCD) Type 2 history tables on Spark.

This package exports the core API for maintaining the history of any entity. The subpackages add
change feeds, audits, corrections, temporal joins and streaming jobs.
"""

from annals.dimension import Dimension
from annals.functions.dates import OPEN_END
from annals.operators.merge import initial_history, merge_snapshot
from annals.operators.snapshots import backfill
from annals.operators.timeline import as_of, current
from annals.plans.runs import first_run, monthly_run
from annals.sources.catalog import CatalogStore
from annals.sources.store import Store

__all__ = [
    "OPEN_END",
    "CatalogStore",
    "Dimension",
    "Store",
    "as_of",
    "backfill",
    "current",
    "first_run",
    "initial_history",
    "merge_snapshot",
    "monthly_run",
]
