"""Licence scan by canonical digests.

Two spellings of one licence differ in case, punctuation, line breaks, their
heading, their copyright line and a few equivalent words. With these
differences removed, a licence has one canonical form, and finding known
licences is a hash join of digests. Looked up are every whole text and every
single line of it, so a text that is a licence and a one-line notice inside
another text are both found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.license_texts import NAMES, TEXTS

#: Words that open a notice, before "under".
GRANTED = "(licensed|released|distributed|published|available|provided)"
#: Equivalent spellings: pattern in lower-case text without punctuation -> canonical wording.
EQUIVALENT = {
    r"\blicence(s|d)?\b": "license$1",
    r"\b(acknowledgement)\b": "acknowledgment",
    r"\bnon infringement\b": "noninfringement",
    r"\bmerchantibility\b": "merchantability",
    r"\bcopyright owners?\b": "copyright holder",
    r"\b(gnu )?(lesser|affero) general public license\b": "$2 gpl",
    r"\b(gnu )?general public license\b": "gpl",
    r"\b(version|v) (?=\d)": "",
    r"(?<=\d) 0\b": "",
    r"^(this (work|file|software|program|project|document|code) is )?"
    rf"((dual )?{GRANTED}) under (the terms of )?(the |an? )?": "license notice ",
}
#: A heading, made of licence names only, before the first words of a licence.
HEADING = (r"^(?:(?:the|mit|expat|isc|zlib|libpng|bsd|free|freebsd|[0-9]|clause|new|revised|modified|simplified|or|license) )+"
           r"(?=permission (?:is|to) |redistribution and use |this software is provided )")


#: Words after "copyright" where a line that starts with it is part of the licence, not a copyright line.
WORDING = "also|and|holders?|interest|law|licen[sc]es?|line|notices?|on|or|owners?|rights?|statement|treaty"


def may_match(text: Column) -> Column:
    """False only for texts that cannot be known: licences speak of warranties or are the lesser GPL, notices grant "under" something."""
    lower = F.lower(text)
    opening = rf"{GRANTED.replace('licensed', 'licen[sc]ed')}[^\p{{L}}\p{{N}}]+under|licen[sc]e[^\p{{L}}\p{{N}}]+notice"
    return F.contains(lower, F.lit("warrant")) | F.contains(lower, F.lit("lesser")) | (
        F.contains(lower, F.lit("under")) | F.contains(lower, F.lit("notice"))) & lower.rlike(opening)


def canonical(text: Column) -> Column:
    """Lower case, no heading, copyright lines, punctuation or repeated white space, one wording for equivalent spellings."""
    out = F.regexp_replace(F.lower(text), rf"(?m)^\W*(copyright\b(?!\W+(?:{WORDING})\b)|\(c\)|©|all rights reserved).*$", " ")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for pattern, wording in EQUIVALENT.items():
        out = F.regexp_replace(out, pattern, wording)
    return F.trim(F.regexp_replace(out, HEADING, ""))


def known_digests(spark: SparkSession) -> DataFrame:
    """license_id, digest of every known text and notice (a fixed list, a few hundred rows)."""
    lead = ("Licensed under {}", "Licensed under the {}", 'Licensed under the {} (the "License")')
    end = "END OF TERMS AND CONDITIONS"  # what follows tells how to apply the licence and is often left out
    terms = [(k, text[:text.index(end)] + part) for k, text in TEXTS.items() if end in text for part in ("", end)]
    rows = [*TEXTS.items(), *terms, *((k, line.format(name)) for k, names in NAMES.items() for name in names for line in lead)]
    return (spark.createDataFrame(rows, "license_id string, text string")
            .select("license_id", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct())


def scan_licenses(documents: DataFrame) -> DataFrame:
    """doc_id, line, license_id, digest for every known licence text or notice found.

    ``line`` is 0 where the entire text is the licence, else the number of the
    line (from 1). Null and empty texts have no rows; repeated documents are
    each reported.
    """
    lines = (documents.where(may_match(F.col("text")))
             .select("doc_id", F.posexplode(F.concat(F.array("text"), F.split("text", r"\r?\n"))).alias("line", "part"))
             .where(may_match(F.col("part"))))
    found = (lines.select("doc_id", "line", F.sha2(canonical(F.col("part")), 256).alias("digest"))
             .join(F.broadcast(known_digests(documents.sparkSession)), "digest"))
    # a text of one line is its own first line
    once = found.groupBy("doc_id", "license_id", "digest", F.greatest("line", F.lit(1)).alias("at")).agg(
        F.min("line").alias("line"), F.count("*").alias("n_found"))
    return once.select("doc_id", "line", "license_id", "digest")
