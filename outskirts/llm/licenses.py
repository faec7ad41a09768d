"""License detection by hashing canonicalized text, using only built-in Spark functions.

Two texts have the same canonical form if they differ only in case, whitespace, punctuation, list markers,
copyright lines and equivalent spellings, roughly following the SPDX matching guidelines. A document's full text and
each of its lines are canonicalized, hashed and joined to the digests of known license texts. Matching is exact:
modified terms and mentions within a longer sentence do not match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from outskirts.llm.license_texts import list_license_variants
from outskirts.operators.joins import lookup

# Maps variant word stems and symbols in license texts to their canonical spelling.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalis": "capitaliz",
    "catalogue": "catalog",
    "categoris": "categoriz",
    "centre": "center",
    "emphasis": "emphasiz",
    "favour": "favor",
    "fulfill": "fulfil",
    "initialis": "initializ",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "maximis": "maximiz",
    "modell": "model",
    "offence": "offense",
    "optimis": "optimiz",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "realis": "realiz",
    "recognis": "recogniz",
    "signall": "signal",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
    "https:": "http:",
    "&": "and",
}

# Equivalent phrases. They can span a line break, so they are replaced after whitespace is removed.
PHRASES = {"copyrightowner": "copyrightholder"}

# Treated as a notice on its own, but as part of the copyright statement within a license.
_ALL_RIGHTS_RESERVED = "allrightsreserved"

# Matches a copyright statement or list marker after any leading comment characters. Wrapped lines that just start
# with the word "copyright" and list items labeled "(c)" are not treated as copyright statements.
_LINE_NOISE = (
    r"\n[^\p{L}\p{N}\n©(]*+"
    r"(?:(?:©|\(c\) *\d{4}|copyright:? *(?:©|\(c\)|\d{4}|[<\[{]y))[^\n]*|\(?(?:\d{1,2}|[a-z])[.)](?= ))"
)


def canonicalize_lines(text: Column | str) -> Column:
    """Convert text to canonical form, preserving newlines."""
    lowered = concat(lit("\n"), lower(coalesce(text, lit(""))))
    normalized = _replace_all(
        regexp_replace(lowered, _LINE_NOISE, "\n"), {**SPELLINGS, " ": ""}
    )
    return _replace_all(regexp_replace(normalized, r"[^a-z\p{L}\p{N}\n]+", ""), PHRASES)


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the license variants from `license_texts` as `license` and `text` columns."""
    rows = [
        struct(lit(id_).alias("license"), lit(text).alias("text"))
        for id_, text in list_license_variants()
    ]
    return spark.range(1).select(inline(array(*rows)))


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of license files, such as the SPDX list, into `license` (from the file name) and `text`."""
    name = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return spark.read.text(path, wholetext=True).select(
        name.alias("license"), col("value").alias("text")
    )


def scan_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Match `documents` (`doc_id`, `text`) against `licenses` (`license`, `text`). Only digests are shuffled.

    Returns one row per `doc_id`, including null. Rows with the same id are treated as one document:

    - `digest`: the SHA-256 of the canonical text, or null if that text is empty (e.g. for null or empty input);
    - `license`: the license matching the full text, or null;
    - `licenses`: a sorted array of all licenses matching the full text or a complete line.

    If several licenses have the same canonical text, the first by name is reported.
    """
    canonical_licenses = licenses.select(
        "license", canonicalize_lines("text").alias("lines")
    )
    digest_variants = array(
        _digest(_join_canonical_lines("lines")),
        _digest(_replace_all(col("lines"), {"\n": ""})),
    )
    digests = canonical_licenses.select(
        "license", explode(digest_variants).alias("digest")
    ).dropna()
    catalog = digests.groupBy("digest").agg(F.min("license").alias("license"))

    canonical_docs = documents.select(
        "doc_id", canonicalize_lines("text").alias("lines")
    )
    candidates = posexplode(
        concat(array(_join_canonical_lines("lines")), split("lines", "\n"))
    ).alias("part", "canonical")
    candidate_digests = canonical_docs.select("doc_id", candidates).select(
        "doc_id", "part", _digest(col("canonical")).alias("digest")
    )
    is_full_text = col("part") == 0
    matches = lookup(candidate_digests, catalog, ["digest"], "left").filter(
        is_full_text | col("license").isNotNull()
    )
    return matches.groupBy("doc_id").agg(
        F.min(when(is_full_text, col("digest"))).alias("digest"),
        F.min(when(is_full_text, col("license"))).alias("license"),
        sort_array(collect_set("license")).alias("licenses"),
    )


def _join_canonical_lines(lines_col: str) -> Column:
    return _replace_all(col(lines_col), {"\n": "", **PHRASES, _ALL_RIGHTS_RESERVED: ""})


def _digest(canonical: Column) -> Column:
    return when(canonical != "", sha2(canonical, 256))


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda column, pair: replace(column, *map(lit, pair)),
        replacements.items(),
        text,
    )
