"""Detect licenses by the digest of their normalized text.

Normalization follows the SPDX matching guidelines. It ignores case, whitespace, punctuation, comment and
list markers, copyright lines and spelling variants. Any other change in wording produces a different digest, so a
license with an added clause is never mistaken for the original.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.llm.expressions import let
from laurel.llm.license_texts import catalogue
from laurel.llm.rows import left_join_on_keys, text_or_empty
from laurel.scratch import drop_staged, stage

# Maps equivalent spellings in license text to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = (
    _LINE_START
    + r"(?:copyright[ \t:]*+(?:©|\(c\)|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4}).*+"
    r"(?:\R[^\p{L}\p{N}\n]*+all rights reserved\b)?"
)
_LIST_MARKER = _LINE_START + r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]++(?=\S)"


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against ``known_licenses``.

    ``known_licenses`` has ``license_id`` and ``text``, and defaults to `load_known_licenses`. Adds
    ``canonical_sha256``; ``license_id``, set if the full text is a license; and ``licenses``, the sorted ids of
    all matches.

    A text that is null or empty after normalization has a null digest and matches nothing; such entries in
    ``known_licenses`` are ignored. If known licenses share a digest, the smallest id is used. Ids may be null or
    duplicated.
    """
    known_licenses = (
        load_known_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    by_digest = known_licenses.groupBy(
        _digest(_normalize_lines(text_or_empty())).alias("sha256")
    )
    license_lookup = stage(by_digest.agg(F.min("license_id").alias("match")).dropna())

    join_keys = {"doc_id": F.col("doc_id"), "digest": F.xxhash64("text")}
    texts = docs.select(
        *[key.alias(name) for name, key in join_keys.items()],
        text_or_empty().alias("text"),
    )
    segments = texts.select(
        *join_keys,
        F.posexplode(
            let(_normalize_lines(F.col("text")), _compute_segment_digests)
        ).alias("place", "sha256"),
    )
    is_full_text = F.col("place") == 0
    matches = segments.join(license_lookup, "sha256", "left").where(
        is_full_text | F.col("match").isNotNull()
    )
    doc_licenses = matches.groupBy(*join_keys).agg(
        F.max(F.when(is_full_text, F.lower(F.hex("sha256")))).alias("canonical_sha256"),
        F.max(F.when(is_full_text, F.col("match"))).alias("license_id"),
        F.sort_array(F.collect_set("match")).alias("licenses"),
    )
    doc_licenses = stage(doc_licenses)
    drop_staged(license_lookup)
    return left_join_on_keys(docs, doc_licenses, join_keys)


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in license catalogue. Add rows to it to match longer licenses or custom wording."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*catalogue()))), ["license_id", "text"])
    )


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list markers, and keep only letters, digits and newlines."""
    text = F.regexp_replace(
        F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, ""), _LIST_MARKER, ""
    )
    text = F.replace(
        F.replace(text, F.lit(" & "), F.lit("and")), F.lit("https:"), F.lit("http")
    )
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _compute_segment_digests(lines: Column) -> Column:
    """Return the digest of the full text, followed by those of its remaining distinct paragraphs and lines."""
    segments = F.array_distinct(
        F.concat(F.array(lines), F.split(lines, "\n\n+"), F.split(lines, "\n"))
    )
    return F.transform(segments, _digest)


def _digest(lines: Column) -> Column:
    canonical = F.replace(lines, F.lit("\n"))

    def normalize_spelling(text: Column) -> Column:
        for variant, replacement in SPELLING_VARIANTS.items():
            text = F.replace(text, F.lit(variant), F.lit(replacement))
        return text

    return F.when(canonical != "", F.unhex(F.sha2(normalize_spelling(canonical), 256)))
