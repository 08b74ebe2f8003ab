"""URL helpers for resolving links according to RFC 3986 and extracting query parameters.

Spark's ``parse_url`` rejects URLs with spaces or a stray '%', both of which occur on real pages, so
the components are extracted with regular expressions instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapwise.functions.text import bind, empty_to_null

SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*+:"
# Capture groups: (1) origin (scheme and host), (2) path, (3) query and fragment.
URL_PARTS_PATTERN = rf"(?s)((?:{SCHEME_PATTERN})?(?://[^/?#]*+)?)([^?#]*+)(.*)"
DOT_SEGMENT_PATTERN = r"/\.\.?(?:[/?#]|\z)"


def origin(url: Column) -> Column:
    """Extract the origin ('scheme://host') of a URL."""
    return F.regexp_extract(url, URL_PARTS_PATTERN, 1)


def extract_host(url: Column) -> Column:
    """Extract the host of a URL without normalising it, including the port if present."""
    return F.substring_index(origin(url), "//", -1)


def extract_query_param(url: Column, name: str) -> Column:
    """Return the first non-empty value of a query parameter, URL-decoded, or null if there is none."""
    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)
    name_pattern = "".join(
        f"(?:{re.escape(char)}|(?i:%{ord(char):02x}))" for char in name
    )
    value = F.regexp_extract(query, rf"(?:\A|&){name_pattern}=([^&]++)", 1)
    return empty_to_null(
        F.try_url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))
    )


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against the ``base`` URL. No other normalisation is applied."""
    base_without_fragment = F.substring_index(base, "#", 1)
    base_dir = F.regexp_replace(
        F.regexp_extract(base, URL_PARTS_PATTERN, 2), r"/[^/]*+\z", ""
    )
    absolute_url = (
        F.when(href.rlike(SCHEME_PATTERN), href)
        .when(
            href.startswith("//"),
            F.concat(F.regexp_extract(base, SCHEME_PATTERN, 0), href),
        )
        .when(href.startswith("/"), F.concat(origin(base), href))
        .otherwise(F.concat(origin(base), base_dir, F.lit("/"), href))
    )
    return (
        F.when(
            href.startswith("?"),
            F.concat(F.substring_index(base_without_fragment, "?", 1), href),
        )
        .when(href.rlike(r"\A(?:#|\z)"), F.concat(base_without_fragment, href))
        .otherwise(bind(absolute_url, _remove_dot_segments))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, r"/?[^/]*+\z", "")
        return (
            F.when(segment == "/.", path)
            .when(segment == "/..", parent)
            .otherwise(F.concat(path, segment))
        )

    url_origin, path, suffix = (
        F.regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/?[^/]*+"), 0
    )
    normalised_url = F.concat(
        url_origin, F.aggregate(segments, F.lit(""), apply_segment), suffix
    )
    return F.when(url.rlike(DOT_SEGMENT_PATTERN), normalised_url).otherwise(url)
