"""Quality rules on repetition: how much of a text is said more than once.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Each text is measured on its own, so the work
spreads evenly and nothing is shuffled.  Windows of several lengths are hashed
with a rolling 64-bit polynomial in numpy; a window length is only tried when
the shorter one had duplicates, since longer duplicates contain shorter ones.

Defined results: a NULL or blank text has no words and is rejected as too
short; repeated rows are measured alike; columns other than the text are not
read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_WORDS_PERCENT = 20
#: Largest share of a text's word characters inside repeats of an n-word window, by n.
MAX_DUPLICATE_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines that repeat an earlier line.
MAX_DUPLICATE_LINE_CHARS = 0.20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MEASURES = StructType([
    StructField("n_words", LongType()),
    StructField("word_chars", LongType()),
    StructField("n_symbols", LongType()),
    StructField("n_dup_lines", LongType()),
    StructField("n_repeat_words", LongType()),
    StructField("dup_line_char_share", DoubleType()),
    StructField("dup_ngram_char_share", DoubleType()),
    StructField("base_failed", BooleanType()),
    StructField("kept", BooleanType()),
])


def _covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``width`` words starting at a true entry."""
    steps = np.zeros(n + 1, np.int64)
    steps[:len(starts)] += starts
    steps[width:width + len(starts)] -= starts
    return np.cumsum(steps[:n]) > 0


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Windows whose hash occurs twice or more, and those among them that are not the first."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return None
    every = np.isin(hashes, twice)
    at = np.flatnonzero(every)
    later = every.copy()
    later[at[np.unique(hashes[at], return_index=True)[1]]] = False
    return every, later


def measure(text: str | None) -> tuple:
    """The measures of one text, in the order of the struct that ``repetition`` returns."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at the six spaces only
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in (x for x in text.split("\n") if x.strip(SPACES)):
        if line in seen:
            dup_lines += 1
            dup_chars += len(line)
        seen.add(line)
    line_share = dup_chars / max(1, len(text))

    repeated, worst, varied = 0, 0.0, True
    shortest = min(MAX_DUPLICATE_SHARE)
    if n > shortest:
        codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        window, lengths = codes, None
        for width in range(2, max(MAX_DUPLICATE_SHARE) + 1):
            if width > n:
                break
            window = window[:-1] * _FACTOR + codes[width - 1:]
            if width not in MAX_DUPLICATE_SHARE:
                continue
            found = _repeats(window)
            if found is None:
                break
            every, later = found
            if width == shortest:
                repeated = int(_covered(every, width, n).sum())
            if lengths is None:
                lengths = np.fromiter((len(w.decode("utf-8", "surrogatepass")) for w in words),
                                      np.int64, n)
            share = float(lengths[_covered(later, width, n)].sum()) / chars
            worst = max(worst, share)
            varied &= share <= MAX_DUPLICATE_SHARE[width]
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_WORDS_PERCENT * n
    kept = not failed and varied and line_share <= MAX_DUPLICATE_LINE_CHARS
    return (n, chars, sum(map(text.count, SYMBOLS)), dup_lines, repeated, line_share, worst,
            failed, kept)


@F.pandas_udf(_MEASURES)
def _measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([measure(t) for t in texts], columns=_MEASURES.names)


def repetition(text: Column) -> Column:
    """A struct of repetition measures of ``text`` and the verdict ``kept``."""
    return _measured(text)


def repetition_report(docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and every measure of its text."""
    return (docs.select(F.col(id_column), repetition(F.col(text_column)).alias("measures"))
            .select(id_column, "measures.*"))


def keep_varied(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with their columns unchanged."""
    return docs.where(repetition(docs[text_column])["kept"])
