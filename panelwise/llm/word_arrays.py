"""Words and five-word shingles as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 5


def words(text: Column, separators: str) -> Column:
    """The words of ``text`` in lower case; NULL for a NULL text."""
    return F.array_remove(F.split(F.lower(text), separators), "")


def windows(tokens: Column, width: int = WIDTH) -> Column:
    """Each token beside the ``width - 1`` after it; the last ones end in NULLs."""
    later = [F.slice(tokens, i + 1, F.size(tokens) + 1) for i in range(1, width)]
    return F.arrays_zip(tokens, *later)


def settled(value: Column) -> Column:
    """``value`` as a generated column, so that later expressions read it and don't repeat its work."""
    return F.explode(F.array(value))
