"""tidewatch: service-log health analytics on Apache Spark.

Raw JSON request logs land in an append-only Bronze table, are typed and
deduplicated into Silver, aggregated into per-service per-minute health in
Gold, and published as a Serving copy laid out by service.  Dashboard,
semantic-metric, ingest-audit and incident queries run on those layers as
ordinary DataFrame plans, in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
