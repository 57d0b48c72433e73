"""Find known licences by the digest of their canonical wording.

Case, punctuation, spacing, copyright lines and equivalent spellings do not count. The
digest of each whole text is joined with those of the known licences. Notices, licences
named in a line of a longer text, are whole lines and looked up the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lexistaff.llm.license_digests import LICENSE_DIGESTS
from lexistaff.llm.license_texts import LICENSE_NOTICES, LICENSE_TEXTS

# Spellings that mean the same, as whole words of a canonical text.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "merchantibility": "merchantability", "non infringement": "noninfringement",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "per cent": "percent", "wilful": "willful",
}
# Words of titles, with which a licence may be headed or not.
_TITLE = (r"the|mit|expat|isc|bsd|zero|two|three|clause|new|revised|modified|simplified|apache|gnu|lesser|library|general|public|mozilla|free|documentation|"
          r"artistic|creative|commons|legal|code|cc0|universal|licenses?|version|january|february|june|november|https?|www|org|\d+[a-z]*")
# Every known text says one of these, so other texts need no digest.
_ANCHOR = "(?i)licen[cs]e|software"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, in one spelling and without copyright lines."""
    lines = F.regexp_replace(text, r"(?im)^[^\p{L}\p{N}©\n]*(?:copyright\b|\(c\)|©|all rights reserved)[^\n]*$", "")
    words = F.trim(F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS.items():
        words = F.regexp_replace(words, rf"\b{other}\b", usual)
    return words


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def text_digest(text: Column) -> Column:
    """The digest of an entire licence: title, list numbers and the organisation named in a BSD licence do not count."""
    words = F.regexp_replace(canonical(text), r"\b\d{1,2} ", "")
    words = F.regexp_replace(words, rf"^(?:(?:{_TITLE}) )++", "")
    return F.sha2(F.regexp_replace(words, "neither the name of .{1,120}? nor the names of", "neither the name nor the names of"), 256)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, texts: dict[str, str] | None = None, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``license`` and ``notices``.

    ``license`` names the licence whose wording is the whole text, else it is null. ``notices``
    are the licences that lines of the text name, in order and once each. ``texts`` and
    ``notices`` replace the known wordings; each must hold the word license or software. Null
    and empty texts have neither. Repeated rows stay; other columns are not read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    own_texts = texts is None
    texts, notices = LICENSE_TEXTS if texts is None else texts, LICENSE_NOTICES if notices is None else notices
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    known = spark.range(1).select(F.explode(F.create_map(*(F.lit(x) for pair in texts.items() for x in pair))).alias("license", "wording"))
    known = known.select("license", text_digest(F.col("wording")).alias("digest"))
    if own_texts:
        entire = F.create_map(*(F.lit(x) for pair in LICENSE_DIGESTS.items() for x in pair))
        known = known.union(spark.range(1).select(F.explode(entire).alias("digest", "license")).select("license", "digest"))
    known = known.groupBy("digest").agg(F.min("license").alias("license"))
    lines = spark.range(1).select(*(digest(F.lit(line)) for own in notices.values() for line in own)).first()
    names = [name for name, own in notices.items() for _ in own]
    named = F.create_map(*(F.lit(x) for pair in dict(zip(lines, names)).items() for x in pair))
    candidate = F.col("text").rlike(_ANCHOR)
    said = F.filter(F.split("text", r"\r?\n"), lambda line: line.rlike(_ANCHOR))
    found = F.array_compact(F.transform(said, lambda line: F.try_element_at(named, digest(line))))
    scanned = docs.select("doc_id", F.when(candidate, text_digest(F.col("text"))).alias("digest"), F.when(candidate, F.array_distinct(found)).otherwise(F.array().cast("array<string>")).alias("notices"))
    return scanned.join(F.broadcast(known), "digest", "left").select("doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
