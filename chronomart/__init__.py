"""A change-history warehouse on Spark that builds versioned tables from change logs and snapshots."""

from chronomart.plans.feeds import Feed
from chronomart.plans.warehouse import Warehouse, run_load
from chronomart.session import build_session, local_session
from chronomart.spec import CLOSED, HALF_OPEN, HistorySpec, Validity

__all__ = [
    "CLOSED",
    "HALF_OPEN",
    "Feed",
    "HistorySpec",
    "Validity",
    "Warehouse",
    "build_session",
    "local_session",
    "run_load",
]
