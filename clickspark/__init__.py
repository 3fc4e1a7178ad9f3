"""Clickstream ingestion, archiving and analytics on Apache Spark."""

from clickspark.session import build_session, configure

__all__ = ["build_session", "configure"]
