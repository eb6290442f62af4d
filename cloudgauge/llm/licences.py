"""Licence scan: whole texts looked up among the digests of known licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .licence_texts import LICENCE_STATEMENTS, LICENCE_TEXTS, published_forms

# Spellings that licence guidelines treat as equal; the left one becomes the right one.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"), ("organisation", "organization"), ("favour", "favor"),
    ("non commercial", "noncommercial"), ("https", "http"),
]

# A notice names a year, a sign, a placeholder or a holder. Sentences about copyright, which may
# start a line wherever a text is wrapped, are not notices.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*(?:©|(?i:\(c\)[ \t]*(?:copyright\b|\d{4}))"
    r"|(?i:copyright)[ \t:,]*(?:(?i:\(c\))|©|[<\[{]|\d{4})"
    r"|Copyright[ \t]+(?:by[ \t]+)?(?!(?i:holder|notice|owner|law|act\b|licen[sc]e|statement|treaty|interest))\p{Lu}"
    r"|(?i:all rights reserved)[^\p{L}\p{N}\n]*$).*$")


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in lower case and one spelling, words joined by single spaces.

    Copyright lines are empty, and punctuation does not count.
    """
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in EQUIVALENT_SPELLINGS:
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return F.transform(F.split(words, "\n"), lambda line: F.trim(line))


def digest(lines: Column) -> Column:
    """Digest of canonical lines, however a text is broken into lines."""
    return F.sha2(F.array_join(F.filter(lines, lambda line: line != ""), " "), 256)


def licence_digests(spark, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """Digest and identifier of each known licence text (``licences``: identifier and text).

    The built-in texts are known in each form that they are published in.
    """
    known = licences
    if known is None:
        known = [(name, form) for name, text in LICENCE_TEXTS for form in published_forms(name, text)] + LICENCE_STATEMENTS
    texts = spark.createDataFrame(known, "license_id string, text string")
    return (texts.select(digest(canonical_lines(F.col("text"))).alias("digest"), "license_id")
            .groupBy("digest").agg(F.min("license_id").alias("license_id")))


def find_licences(docs: DataFrame, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licences that the documents of ``docs`` (``doc_id, text``) hold or consist of.

    Three kinds of whole texts are looked up: the document, each of its blocks (lines up to one
    without words) and each line. A licence is found only if the canonical texts are equal, so a
    text that merely mentions one is not; a licence of several blocks must be the document.
    ``licences`` is configuration, a list of identifier and text, and is broadcast.

    Returns ``doc_id, license_id, scope`` with the widest scope (``document``, ``block`` or
    ``line``), one row per document and licence; documents without a licence have no row.
    Null and empty texts hold none; repeated rows count once. Only the two columns are read.
    """
    lines = F.col("lines")
    blocks = F.split(F.array_join(lines, "\n"), r"\n\n+")

    def units(scope: int, texts: Column, digested) -> Column:
        return F.transform(texts, lambda t: F.struct(F.lit(scope).alias("scope"), digested(t).alias("digest")))

    digests = (docs.where("text is not null").select("doc_id", canonical_lines(F.col("text")).alias("lines"))
               .select("doc_id", F.inline(F.concat(
                   units(0, F.array(lines), digest),
                   units(1, blocks, lambda block: F.sha2(F.replace(block, F.lit("\n"), F.lit(" ")), 256)),
                   units(2, lines, lambda line: F.sha2(line, 256))))))
    found = digests.join(F.broadcast(licence_digests(docs.sparkSession, licences)), "digest")
    names = F.array(*map(F.lit, ("document", "block", "line")))
    return (found.groupBy("doc_id", "license_id").agg(F.min("scope").alias("scope"))
            .select("doc_id", "license_id", F.get(names, F.col("scope")).alias("scope")))
