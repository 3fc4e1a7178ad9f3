"""Readers and writers: captured tables, topics, event files, stored tables and lakes."""
