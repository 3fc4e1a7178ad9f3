"""Idempotent batch jobs that write to topics, tables and lakes."""
