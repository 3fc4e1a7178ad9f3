"""Normalization of free-text fields sent by clients and services."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def page_address(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def url_host(url: Column) -> Column:
    """Return the lowercase host after the first '://', or null if there is none. Malformed URLs never raise."""
    return F.nullif(F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1)), F.lit(""))


def client_name(user_agent: Column) -> Column:
    """Extract the lowercase browser or app name from a user agent, without its version."""
    return F.lower(F.trim(F.substring_index(user_agent, "/", 1)))


def search_term(query: Column) -> Column:
    """Lowercase a search query and normalize its whitespace. Return null if it is blank."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(query), r"[ \t\r\n]+", " ")), F.lit("")
    )


def mask_quoted(message: Column) -> Column:
    """Replace each quoted value in an error message with '?', so that errors with the same cause group together."""
    return F.regexp_replace(message, "'[^']*'", "?")


def deterministic_uuid(*columns: Column) -> Column:
    """Hash the given columns into a UUID-formatted ID, so that a retried task generates the same ID."""
    digest = F.md5(F.concat_ws("|", *(column.cast("string") for column in columns)))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
