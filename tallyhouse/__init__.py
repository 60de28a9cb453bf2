"""Sales analytics on Spark: from raw exports and a change feed to dashboards, reports and models."""

__version__ = "0.1.0"
