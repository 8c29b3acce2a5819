"""Recognise texts that are a known licence, whatever their spelling and layout.

A text is normalised by SQL functions alone: lower case, no copyright lines, one form for
quotes, dashes and other signs, one spelling for words that licences write in two ways,
and single spaces. The digest of the whole normalised text is then looked up among the
digests of known licences, in one hash join.

Null texts count as empty. An empty text, or one of copyright lines and signs alone, has
no digest and no licence. The result has one row for each input row. When two known texts
share a digest, the first licence name is given.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.sources.tables import read_table

#: Words that count as one: a pattern of lower-case letters, what stands for it, and pieces
#: of which a text needs at least one before the pattern is tried at all.
SPELLINGS = (
    (r"\b(acknowledg|judg)ement", "$1ment", "dgement"),
    (r"\b(licen|defen|offen|practi)c(e|es|ed|ing|ee|or)\b", "$1s$2", "licenc defenc offenc practic"),
    (r"\b(fav|behavi|col|hon|lab)our", "$1or", "favour behaviour colour honour labour"),
    (
        r"\b(initial|organ|recogn|author|util|custom|special|legal|final|optim|categor)is(e|es|ed|er|ing|ation|ations)\b",
        "$1iz$2",
        "initialis organis recognis authoris utilis customis specialis legalis finalis optimis categoris",
    ),
    (r"\b(analog|catalog)ue", "$1", "analogue catalogue"),
    (r"\bwhilst\b", "while", "whilst"),
    (r"\bfulfil\b", "fulfill", "fulfil"),
    (r"\bwilful", "willful", "wilful"),
    (r"\b(sub|non) (licens|commercial|infringement)", "$1$2", "sub\u00a0licens non\u00a0commercial non\u00a0infringement"),
    (r"\bper cent\b", "percent", "per\u00a0cent"),
    (r"\bcopyright owner", "copyright holder", "copyright\u00a0owner"),
)
#: Lines that state a copyright.
COPYRIGHT_LINE = r"(?m)^[^a-z0-9\n]*(?:copyright\b[^\n]*(?:\(c\)|©|[0-9]{4})|\(c\)|©|all rights reserved)[^\n]*$"

#: Titles that stand above short licences, or are left out; the first is that of the packaged text.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "Zlib": ("zlib License", "The zlib License", "The zlib/libpng License", "zlib/libpng License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", "BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "BSD License", "The BSD License", 'BSD 3-Clause "New" or "Revised" License'),
}
#: Where a long licence begins below its title, and what comes before or after its terms.
BODY = re.compile(r"(?m)^\s*(?:Preamble|TERMS AND CONDITIONS FOR USE|1\. Definitions|0\. PREAMBLE|Statement of Purpose|This version of the GNU)")
APPENDIX = re.compile(r"(?m)^\s*(?:END OF TERMS AND CONDITIONS|Exhibit A - .*|EXHIBIT A -.*|The End|ADDENDUM: .*)$")
#: The address in the packaged GNU licences, and those in older and newer copies.
ADDRESS = re.compile(r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA")
FORMER_ADDRESSES = ("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA", "")


def _replaced(text: Column, pattern: str, by: str, pieces: list[str]) -> Column:
    """``text`` with ``pattern`` replaced, trying it only on texts that hold one of ``pieces``."""

    def step(value: Column) -> Column:
        possible = reduce(or_, [value.contains(piece) for piece in pieces])
        return F.when(possible, F.regexp_replace(value, pattern, by)).otherwise(value)

    return F.transform(F.array(text), step)[0]  # names the value, which is then worked out once


def normalised(text: Column) -> Column:
    """The words of a licence text in one spelling, with single spaces between them."""
    out = F.lower(F.coalesce(text, F.lit("")))
    out = _replaced(out, COPYRIGHT_LINE, " ", ["copyright", "(c)", "©", "all rights reserved"])
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for pattern, spelling, pieces in SPELLINGS:
        out = _replaced(out, pattern, spelling, [piece.replace("\u00a0", " ") for piece in pieces.split(" ")])
    return out


def with_digest(texts: DataFrame) -> DataFrame:
    """``texts`` with digest, the SHA-256 of the normalised text; null if nothing is left of it."""
    digest = F.transform(F.array(normalised(F.col("text"))), lambda whole: F.when(whole != "", F.sha2(whole, 256)))[0]
    return texts.withColumn("digest", digest)


def usual_forms(licence: str, text: str) -> set[str]:
    """``text`` as it is passed on: with and without title, appendix and numbers, and with former addresses."""
    if licence in TITLES:
        body = text.removeprefix(TITLES[licence][0])
        bodies = {body, re.sub(r"(?m)^\s*[0-9]\.\s", "", body)}
        return {f"{title}\n\n{body}" for title in ("", *TITLES[licence]) for body in bodies}
    starts = {0, *(m.start() for m in [BODY.search(text)] if m)}
    ends = {len(text), *(place for m in APPENDIX.finditer(text) for place in m.span())}
    parts = {text[start:end] for start in starts for end in ends}
    return parts | {ADDRESS.sub(address, part) for part in parts for address in FORMER_ADDRESSES}


def known_licences(spark: SparkSession) -> DataFrame:
    """Public licences that come with this package, in their usual forms: licence, text."""
    folder = resources.files("channelmart.llm") / "licence_texts"
    texts = [(f.name.removesuffix(".txt").split("@")[0], f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    rows = sorted((licence, form) for licence, text in texts for form in usual_forms(licence, text))
    return spark.createDataFrame(rows, "licence string, text string")


def match_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """doc_id, digest and licence (null if unknown) of each of ``docs`` (doc_id, text)."""
    known = with_digest(licences).where("digest is not null").groupBy("digest").agg(F.min("licence").alias("licence"))
    found = with_digest(docs.select("doc_id", "text")).select("doc_id", "digest")
    return found.join(known, "digest", "left").select("doc_id", "digest", "licence")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence of each document of the whole ``documents`` table."""
    return match_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))
