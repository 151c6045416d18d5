"""Jobs: functions that take ``(spark, source)``, read inputs, apply operators, write tables and return a result.

``source`` is the input table directory. Jobs that write or read built tables also take a ``target`` directory and use
scratch space if it is omitted. ``JOBS`` is the registry of all jobs by name.
"""

from tenura.plans import (
    analysis,
    building,
    checking,
    estimating,
    finance,
    housekeeping,
    loading,
    maintenance,
    modelling,
    privacy,
    reporting,
    streams,
)
from tenura.plans.registry import JOBS

__all__ = [
    "JOBS",
    "analysis",
    "building",
    "checking",
    "estimating",
    "finance",
    "housekeeping",
    "loading",
    "maintenance",
    "modelling",
    "privacy",
    "reporting",
    "streams",
]
