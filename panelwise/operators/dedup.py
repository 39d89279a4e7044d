"""Finding and removing repeated rows of a panel.

Survivor selection is an aggregate of a struct (``min``/``max`` compare struct
fields left to right with NULL lowest), so copies of a key are combined on the
map side before the shuffle: a key with millions of copies costs one row per
map task in the exchange, never one hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.operators.positions import number_within


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "num_of_copies") -> DataFrame:
    """Keys that occur in more than one row, with their number of rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .filter(F.col(name) > 1))


def number_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      name: str = "row_num") -> DataFrame:
    """Add each row's copy number within its key (1 for the survivor, above 1 for surplus).

    Only the rows of repeated keys are sorted and numbered; every other row is number 1.
    """
    repeated = duplicate_keys(df, keys, "_copies").select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = [df[k].eqNullSafe(repeated[f"_{k}"]) for k in keys]
    single = df.join(repeated, same, "left_anti").withColumn(name, F.lit(1))
    return single.unionByName(number_within(df.join(repeated, same, "left_semi"), keys, order, name))


def surplus_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 name: str = "row_num") -> DataFrame:
    """The rows that deduplication removes: copy number above 1."""
    return number_duplicates(df, keys, order, name).filter(F.col(name) > 1)


def keep_lowest_id(df: DataFrame, keys: Sequence[str], unique_id: str,
                   copies: str | None = None) -> DataFrame:
    """One row per key: the row with the lowest ``unique_id``, which no two rows of a key share.

    Each column is an aggregate of its own, so those that a query never uses are
    neither read nor shuffled.
    """
    rest = [c for c in df.columns if c not in keys and c != unique_id]
    picked = df.groupBy(*keys).agg(
        F.min(unique_id).alias(unique_id), *[F.min_by(c, unique_id).alias(c) for c in rest],
        *([F.count(F.lit(1)).alias(copies)] if copies else []))
    return picked.select(*df.columns, *([copies] if copies else []))


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool,
          copies: str | None) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    chosen = (F.max if largest else F.min)(packed).alias("_row")
    aggs = [chosen] + ([F.count(F.lit(1)).alias(copies)] if copies else [])
    picked = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) if k in keys else F.col(f"_row.{k}").alias(k) for k in df.columns]
    return picked.select(*out, *([F.col(copies)] if copies else []))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               copies: str | None = None) -> DataFrame:
    """One row per key: the row smallest by ``order`` (then by the other columns).

    With ``copies`` set, also return how many input rows the key had.
    """
    return _pick(df, keys, order, largest=False, copies=copies)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                copies: str | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order``, then by the remaining columns
    in table order, NULL lowest.  Exact repeats collapse to one row, and the
    result does not depend on input order."""
    return _pick(df, keys, order, largest=True, copies=copies)


def delete_matching(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Remove the rows whose key appears in ``other`` (never multiplies rows)."""
    return df.join(other.select(*on).distinct(), list(on), "left_anti")


def update_matching(df: DataFrame, other: DataFrame, on: Sequence[str],
                    assignments: dict[str, Column]) -> DataFrame:
    """Overwrite columns on the rows whose key appears in ``other`` (never multiplies rows)."""
    marks = other.select(*on).distinct().withColumn("_matched", F.lit(True))
    joined = df.join(marks, list(on), "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = [F.when(matched, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
           else F.col(c) for c in df.columns]
    return joined.select(*out)


def update_from(df: DataFrame, other: DataFrame, on: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Take ``columns`` from the row of ``other`` with the same key, NULLs included; other rows stay as they are.

    ``other`` must have at most one row for each key.
    """
    found = other.select(*on, F.struct(*columns).alias("_new"))
    new = F.col("_new")
    return df.join(found, list(on), "left").select(*[
        F.when(new.isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])
