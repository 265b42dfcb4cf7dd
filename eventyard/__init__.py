"""Spark-native engine for multi-tenant business events.

Events arrive as single JSON requests or as NDJSON/XML uploads. The operators in
this package validate, normalize, fingerprint and deduplicate them, apply tenant
quotas and business rules, route failures to retry and dead-letter tables, replay
events without repeating their effects, and report on status, failure reasons,
backlog and latency. Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so the same code serves batch jobs and Structured
Streaming micro-batches.
"""

from eventyard.session import configure

__all__ = ["configure"]
