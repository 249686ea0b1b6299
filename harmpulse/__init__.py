"""Harm-kinetics surveillance on Spark.

Scores graded safety-incident reports, builds daily harm series for the whole
hospital or per unit, smooths them, measures how fast they change and
accelerate, tests them against statistical control limits and names the units
and categories that drive the harm. Every operator is a plain
``DataFrame -> DataFrame`` function or a ``Column`` expression built from
Spark's own functions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
