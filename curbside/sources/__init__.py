"""Data sources and sinks: subscriptions, input datasets, output tables and scratch storage."""
