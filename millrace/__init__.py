"""millrace: turn messy operational data into analysis-ready tables with Spark.

The package is organised by role:

- ``sources``   read raw tables, landing folders and JDBC databases; write targets.
- ``functions`` ``Column`` builders for parsing, cleaning and business rules.
- ``operators`` reusable ``DataFrame -> DataFrame`` building blocks: dense keys,
  one-row-per-key choice, grouped statistics, correlation, least squares,
  constraint checks, connected components.
- ``plans``     the jobs: the sportsbook warehouse and its reports, the race
  entrant folder load, the branch sales consolidation and the small survey
  reports (bridges, households, daily log).
- ``streaming`` the same loads run as Structured Streaming queries.

Every job is a lazy Spark plan; only model-sized aggregates reach the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
