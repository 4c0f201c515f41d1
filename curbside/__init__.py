"""Stream and batch analytics for a cab fleet's ride-status feed, on Apache Spark."""

__version__ = "0.2.0"
