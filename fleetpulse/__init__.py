"""fleetpulse: health analytics for a fleet of database servers, built on Spark.

Captured telemetry (server registry, backup and job history, error logs, file and
disk counters, services and role memberships) goes in as DataFrames; findings,
inventories and reports come out as DataFrames.  Every operator is one fleet-wide
plan keyed by instance or machine, so one job covers all servers at once.

Layout:

* ``functions``  - column helpers (name folding, packed dates, LIKE patterns, versions)
* ``sources``    - typed table reads, CSV round trips, table sinks and snapshots
* ``operators``  - pure ``DataFrame -> DataFrame`` transformations per domain
* ``plans``      - runnable jobs ``(spark, root) -> DataFrame`` that read the
                   captured tables below ``root`` and call the operators
* ``streaming``  - Structured Streaming versions of the log, backup and job feeds
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
