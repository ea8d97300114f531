"""Text normalization for join and grouping keys."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT_KEY_COLUMNS = ("student_name", "class_code")


def normalize_text(text: Column | str) -> Column:
    """Upper-case ``text`` and trim trailing spaces. Values with the same normalized form are treated as equal."""
    return F.upper(F.rtrim(text))


def normalize_key_columns(key_columns: Iterable[str]) -> list[Column | str]:
    """Return ``key_columns`` with the text columns normalized, preserving column names."""
    return [
        normalize_text(name).alias(name) if name in _TEXT_KEY_COLUMNS else name
        for name in key_columns
    ]


def series(class_code: Column | str = "class_code") -> Column:
    """Return the year of study: the first character of the class code, or '' if that is a space or missing."""
    return normalize_text(F.substring(class_code, 1, 1))


def has_outcome(*outcomes: str) -> Column:
    """Return whether a grade row's outcome is one of ``outcomes``. The result is never null."""
    return F.coalesce(
        normalize_text("outcome").isin([outcome.upper() for outcome in outcomes]),
        F.lit(False),
    )


def normalize_name(name: Column | str) -> Column:
    """Strip accents from a name, upper-case and trim it, and collapse repeated spaces."""

    # Spark has no built-in Unicode normalization.
    @F.arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    # Marked as nondeterministic only so that the optimizer preserves an upstream `distinct`.
    unaccented = F.regexp_replace(
        normalize_nfd.asNondeterministic()(name), r"\p{M}+", ""
    )
    return F.regexp_replace(F.trim(F.upper(unaccented)), " {2,}", " ")
