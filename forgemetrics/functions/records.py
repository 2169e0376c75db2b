"""Checks on raw JSON records as landed from the code host's issue listing.

The issue listing returns issues and pull requests together, plus the odd error body or
truncated text. A record is *valid* when it is a JSON object whose ``number`` is an integer
within int range and whose ``id`` is an integer. Key presence is tested on the raw text:
parsing into a struct would make an absent ``pull_request`` key and ``"pull_request": null``
look the same, and the listing marks pull requests by the key alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of an issue record that the jobs read; everything else in the record is ignored.
ISSUE_RECORD_DDL = (
    "number INT, id BIGINT, state STRING, html_url STRING, title STRING, "
    "created_at STRING, updated_at STRING, closed_at STRING, "
    "user STRUCT<login: STRING, html_url: STRING>, "
    "reactions STRUCT<total_count: BIGINT>, "
    "labels ARRAY<STRUCT<name: STRING>>"
)

MALFORMED = "malformed"
NOT_A_RECORD = "not_a_record"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def complete_value(text) -> Column:
    """The one JSON value that ``text`` consists of, as a variant; null where it is cut off, holds
    more than one value, or isn't JSON. An object that repeats a key counts as incomplete."""
    # A parser stops after the first complete value. The text's hash, put behind it in one
    # array, is found there only if nothing but one value stands before it.
    text = _col(text)
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return once(both, lambda b: F.when(F.try_variant_get(b, "$[1]", "bigint") == mark, F.try_variant_get(b, "$[0]", "variant")))


def object_fields(value: Column) -> Column:
    """The fields of a variant as ``map<string, variant>``; null if it isn't an object."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def record_keys(record) -> Column:
    """Top-level keys of a JSON object; null when the text is not a complete JSON object."""
    return F.map_keys(object_fields(complete_value(record)))


def has_key(record, key: str) -> Column:
    """True when the top-level object has ``key``, whatever its value (null included)."""
    return F.array_contains(record_keys(record), F.lit(key))


def parse_issue_record(record) -> Column:
    """The issue fields of a record as a struct; fields of the wrong JSON type are null."""
    return F.from_json(_col(record), ISSUE_RECORD_DDL)


def reject_reason(keys: Column, parsed: Column) -> Column:
    """Why a record cannot be read as an issue or pull request, or null when it can.

    ``keys`` is :func:`record_keys` of the text and ``parsed`` is :func:`parse_issue_record`.
    """
    return (
        F.when(keys.isNull(), F.lit(MALFORMED))
        .when(parsed["number"].isNull() | parsed["id"].isNull(), F.lit(NOT_A_RECORD))
    )
