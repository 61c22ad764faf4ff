"""creatorlens: creator-marketing analytics as Spark DataFrame jobs.

The package turns collected social posts, campaigns, attributions and payment
events into staged tables, creator and campaign marts, ROAS models and
monitors, data-quality reports, and analytics over text-to-SQL run logs.

Layout:

- ``sources``    explicit schemas and readers for the stored tables, payloads and logs
- ``functions``  reusable Column expressions (exact rounding, safe division, percentiles)
- ``operators``  ``DataFrame -> DataFrame`` building blocks grouped by domain
- ``plans``      jobs that compose operators end to end, one function per query
- ``streaming``  incremental, restartable ingestion of landed post payloads
"""

__version__ = "0.1.0"
