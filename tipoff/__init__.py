"""tipoff: head-to-head game analytics as Spark DataFrame jobs.

The library turns a store of crawled basketball pages into a team-game table,
builds rolling-form and next-opponent features from that table, and selects,
fits and backtests ridge classifiers season by season.  Every step is a
``DataFrame -> DataFrame`` operator; the ``jobs`` package wires them to the
stored tables, one function of ``(spark, root)`` per job.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
