"""Helpers for parsing object keys and URIs, and for building URIs and archive keys."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.dates import today

# Prefixes for pending and archived play files, relative to the lake root.
INBOX_PREFIX = "raw/streams/"
ARCHIVE_PREFIX = "archive/streams/"
CSV_SUFFIX = ".csv"

# Group 1 is the bucket or host, group 2 the key. Scheme and bucket are optional.
URI_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:(?=/))?(?://([^/]*))?/*(.*)"


def base_name(key: Column | str) -> Column:
    """Return the part of a key after the last slash; empty for a directory marker."""
    return F.substring_index(key, "/", -1)


def parent_prefix(key: Column | str) -> Column:
    """Return the key prefix up to and including the last slash; empty if there is no slash."""
    return F.regexp_extract(key, r"(?s)^.*/", 0)


def uri_bucket(uri: Column | str) -> Column:
    """Extract the bucket or host from a URI; empty for a plain path."""
    return F.regexp_extract(uri, URI_PATTERN, 1)


def uri_key(uri: Column | str) -> Column:
    """Extract the object key (the path without its leading slash) from a URI."""
    return F.regexp_extract(uri, URI_PATTERN, 2)


def object_uri(bucket: Column | str, key: Column | str, scheme: str = "s3") -> Column:
    """Build a URI from a bucket and key. This is the inverse of `uri_bucket` and `uri_key`."""
    return F.concat(F.lit(f"{scheme}://"), bucket, F.lit("/"), key)


def archive_key(key: Column | str, run_date: dt.date | None = None) -> Column:
    """Build the archive key for a file processed on the run date. The source subdirectory is not preserved."""
    return F.concat(
        F.lit(f"{ARCHIVE_PREFIX}{(run_date or today()).isoformat()}/"), base_name(key)
    )
