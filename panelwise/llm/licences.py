"""Licence scan: whole texts and single lines that are a known licence or notice.

Every text is brought to a canonical form (lower case, copyright lines, list markers and
the holder's name in clauses dropped, punctuation and spacing folded, spelling variants
made equal), hashed, and looked up by a hash join in the digests of known texts.  A licence inside
other prose on the same line is no match: a unit has to be the licence as a
whole.  The known texts are a table of licences, standard headers and notices,
one row each, and can be replaced by a fuller one.  Only digests are joined; the
texts of documents are neither shuffled nor sent to Python.

Defined results: NULL and blank texts match nothing; rows with several
licence lines yield a row for each; repeated rows are reported alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.licence_texts import known_texts

#: Spellings that mean the same in a licence, as canonical words: found, put in its place.
EQUIVALENT = (
    ("licence", "license"),
    ("sublicence", "sublicense"),
    ("organisation", "organization"),
    ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("https", "http"),
    ("creative commons", "cc"),
    ("gnu gpl", "gnu general public license"),
)
_COPYRIGHT_LINE = r"(?m)^[ \t*#/]*(?:portions )?(?:copyright(?: ©| \(c\))? (?:\(c\) )?[\d<\[{].*|©.*|\(c\) .*|all rights reserved\.?)$"

#: Lines before the body: blank ones and titles, which stay, or copyright lines that start with a holder's name.
_HEAD_LINE = (r"\G(?:((?:[^\p{L}\p{N}\n]*|[^\n]{0,60}\blicen[sc]e\b[^\n]{0,40})\n)"
              r"|[ \t*#/]*(?:portions )?(?:copyright\b|\(c\)|©)[^\n]*(\n))")

#: Numbers and letters of list items, which begin a text or follow punctuation: "; and (b) ", but not "version 2.".
_LIST_MARKER = r"(\A|[:;.,])([\s*#/>-]+(?:(?:and|or)\s+)?|\A)[(\[]?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)\]](?=\s)"

#: Clauses in which a licence lets everyone put the holder's name, up to 15 words of it.
_HOLDERS = (
    (r"\bneither the names? of (?:\S+ ){1,15}?nor the names? of (?:\S+ ){0,15}?contributors\b", "neither holder nor contributors"),
    (r"\bis provided by (?:\S+ ){1,15}?as is\b", "is provided by holder as is"),
    (r"\bin no event shall (?:\S+ ){1,15}?be liable\b", "in no event shall holder be liable"),
)


def canonical(text: Column) -> Column:
    """Canonical form of ``text``, its lines kept apart."""
    form = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    form = F.regexp_replace(form, _HEAD_LINE, "$1$2")
    form = F.regexp_replace(form, _LIST_MARKER, "$1$2")
    form = F.regexp_replace(form, r"[^\p{L}\p{M}\p{N}\n]+", " ")
    for found, put in EQUIVALENT:
        form = F.replace(form, F.lit(found), F.lit(put))
    return form


def _digest(form: Column) -> Column:
    """The digest of a canonical text or line, whatever its line breaks and the holder it names."""
    folded = F.trim(F.regexp_replace(form, r"\s+", " "))
    for clause, put in _HOLDERS:
        folded = F.regexp_replace(folded, clause, put)
    return F.md5(folded)


def licence_table(spark: SparkSession) -> DataFrame:
    """``(license_id, body)`` of the texts that come with this package."""
    return spark.createDataFrame(list(known_texts()), "license_id string, body string")


def known_digests(known: DataFrame) -> DataFrame:
    """``(license_id, digest)`` of the canonical form of each text of ``known(license_id, body)``."""
    return known.select("license_id", _digest(canonical(F.col("body"))).alias("digest")).distinct()


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  known: DataFrame | None = None) -> DataFrame:
    """Rows ``(id, license_id, scope, line)`` for each text or line that is a known licence.

    ``scope`` is ``text`` when the whole text is the licence (``line`` is then NULL)
    and ``line`` when one of several lines is; lines count from 1.  ``known`` has the
    licences to find as ``(license_id, body)``, by default those of ``licence_table``.
    """
    digests = known_digests(licence_table(docs.sparkSession) if known is None else known)
    unit = "struct<line:int,digest:string>"
    lines = F.split("form", "\n")
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"),
                             _digest(F.col("form")).alias("digest")).cast(unit))
    single = F.transform(lines, lambda x, i: F.struct(
        (i + 1).alias("line"), _digest(x).alias("digest")).cast(unit))
    units = (docs.select(F.col(id_column), canonical(F.col(text_column)).alias("form"))
             .where(F.col("form").isNotNull())
             .select(id_column, F.explode(F.when(F.size(lines) > 1, F.concat(whole, single))
                                          .otherwise(whole)).alias("unit")))
    return (units.join(digests, F.col("unit.digest") == digests["digest"])
            .select(id_column, "license_id",
                    F.when(F.col("unit.line").isNull(), "text").otherwise("line").alias("scope"),
                    F.col("unit.line").alias("line")))
