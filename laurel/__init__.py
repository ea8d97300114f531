"""Laurel: load student grades, rank them by merit, and award scholarships and platform access, on Spark."""

from laurel.operators.ranking import merit_ranking
from laurel.plans.database import School, reset_tables
from laurel.plans.refresh import RefreshError, rebuild_ranking
from laurel.rules import MeritRules
from laurel.session import build_session
from laurel.sources.tables import Table

__all__ = [
    "MeritRules",
    "RefreshError",
    "School",
    "Table",
    "build_session",
    "rebuild_ranking",
    "reset_tables",
]
