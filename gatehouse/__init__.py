"""gatehouse: load auditing, dependency readiness, SLA reporting and table
materialization as Spark DataFrame and Structured Streaming jobs."""

__version__ = "0.1.0"
