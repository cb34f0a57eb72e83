"""River and outfall monitoring on Apache Spark: ingest, limit checks, forecasts and dashboards."""

__version__ = "0.1.0"
