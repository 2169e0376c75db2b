"""Text rules: relation names, JSON text columns, title prefixes, version families and
question-title search."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relation_base(repo) -> Column:
    """A repository name made safe as a relation name: lower case, and every character
    outside ``a-z``, ``0-9`` and ``_`` replaced by one underscore each."""
    return F.regexp_replace(F.lower(_col(repo)), "[^a-z0-9_]", "_")


def json_text(c, keep_nulls: bool = True) -> Column:
    """A nested value as compact JSON text (arrays and structs). Struct fields that are
    null are written as ``null`` unless ``keep_nulls`` is false; a null value stays null."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(_col(c), opts)


# Leading white space of a title (any Unicode space).
_LEADING_SPACE = r"(?U)^\s+"
# '[scope] ...' prefix: the text between the first '[' and the first ']' after it.
_BRACKET_PREFIX = r"^\[([^\]]*)\]"
# 'type(scope): ...' or 'type: ...' prefix: ASCII letters, optional parenthesised scope.
_TYPE_PREFIX = r"^([A-Za-z]+)(\([^)]*\))?:"


def _trim_unicode(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def title_prefix(title) -> Column:
    """The conventional type prefix of a pull request title, in lower case.

    ``[DOC] x`` gives ``doc``, ``Feat(writer): x`` gives ``feat``, and anything else,
    such as ``FIX x``, gives ``none``. Leading white space is ignored.
    """
    t = F.regexp_replace(_col(title), _LEADING_SPACE, "")
    bracket = F.regexp_extract(t, _BRACKET_PREFIX, 1)
    typed = F.regexp_extract(t, _TYPE_PREFIX, 1)
    return (
        F.when(t.rlike(_BRACKET_PREFIX), F.lower(_trim_unicode(bracket)))
        .when(t.rlike(_TYPE_PREFIX), F.lower(typed))
        .otherwise(F.lit("none"))
    )


def python_minor(version) -> Column:
    """``3.11.7`` gives ``3.11``; text with fewer than two dots is kept whole."""
    return F.substring_index(_col(version), ".", 2)


_SEARCH_SCHEMA = StructType([StructField("title_text", StringType()), StructField("matches", BooleanType())])


def title_search(title, term: str) -> Column:
    """Decode HTML character references in ``title`` and test whether ``term`` occurs as a
    whole word, ignoring case by full Unicode case folding.

    Returns a struct ``(title_text, matches)``. This is the one per-row Python step in the
    package: Spark has no HTML entity decoder, and the JVM's case-insensitive regex only
    does simple case folding (so it would miss ``Straße`` for ``strasse``). It runs as an
    Arrow-batched pandas UDF.
    """
    needle = re.compile(r"(?<!\w)" + re.escape(term.casefold()) + r"(?!\w)")

    @F.pandas_udf(_SEARCH_SCHEMA)
    def _search(titles: pd.Series) -> pd.DataFrame:
        decoded = [None if t is None else html.unescape(t) for t in titles]
        hits = [None if d is None else bool(needle.search(d.casefold())) for d in decoded]
        return pd.DataFrame({"title_text": decoded, "matches": hits})

    return _search(_col(title))
