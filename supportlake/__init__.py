"""supportlake: helpdesk ticket analytics on Apache Spark.

Raw ticket, agent, department, calendar and survey loads are deduplicated and
cleaned into staging tables, turned into a star schema (three dimensions, a
ticket fact and a daily support fact), checked for data quality and reported
on.  Every step is a ``DataFrame -> DataFrame`` function so Catalyst plans the
whole chain; only the I/O helpers in ``sources`` and the ``plans.refresh``
entry points write anything.

Subpackages
-----------
functions  Column expressions (normalisers, durations, SLA flags).
operators  Generic relational building blocks (keep-last dedup, interval
           sweeps, change periods, percentiles, graph components).
sources    Readers and writers: CSV lines, JSON survey feeds, workbooks,
           JDBC, lineage stamping, the table store.
plans      The helpdesk tables and reports composed from the above.
streaming  Structured Streaming versions of the ticket and survey jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
