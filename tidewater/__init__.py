"""tidewater: landing-zone to star-schema pipelines on Spark.

The package turns raw advertising-API responses and medical-claims deliveries
into tested, analysis-ready tables:

* ``sources``   - readers for the landing zone (tables, raw text, envelopes, CSV).
* ``functions`` - column expressions: JSON scalars, hashed keys, lenient casts.
* ``operators`` - reusable DataFrame operators: merge/upsert, versioning,
  data-quality checks, page-chain following, partitioned sinks.
* ``plans``     - the models and reports of the ads, claims and social-ads jobs.
* ``streaming`` - Structured Streaming forms of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
