"""Relational operators expressed with the DataFrame API.

Each function takes and returns DataFrames and adds no action of its own;
Catalyst plans the whole chain.  Grouped operators are written so that a
single hot key (for example every NULL uuid) is reduced by partial,
map-side aggregation before the shuffle instead of being gathered into one
task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exclude_like(df: DataFrame, col: str, patterns: Iterable[str]) -> DataFrame:
    """Drop rows whose ``col`` contains any of ``patterns`` ignoring case.
    NULL is dropped as well, as a SQL ``NOT LIKE`` does."""
    cond = F.lit(True)
    lowered = F.lower(F.col(col))
    for p in patterns:
        cond = cond & ~lowered.contains(p.lower())
    return df.where(F.col(col).isNotNull() & cond)


def exclude_equal(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows whose ``col`` equals ``value`` ignoring case; NULL is dropped too."""
    return df.where(F.lower(F.col(col)) != F.lit(value.lower()))


def exclude_names(df: DataFrame, col: str, names: Iterable[str]) -> DataFrame:
    """Drop rows whose ``col`` is exactly one of ``names`` (case matters); NULL is kept."""
    names = list(names)
    return df.where(F.col(col).isNull() | ~F.col(col).isin(names))


def blank_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn exactly empty text into NULL in the given (default: all string) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in cols})


def drop_all_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Remove every row whose ``key`` occurs on more than one row; NULL keys
    are equal to each other, so two NULLs both go while a lone NULL stays.

    One grouped aggregation does it: a group with a single row carries that
    row along, and both the count and the carried row combine map-side, so a
    hot key costs one partial row per task rather than one task for all of it.
    """
    cols = df.columns
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("__rows"),
                 F.first(F.struct(*cols)).alias("__row"))
            .where(F.col("__rows") == 1)
            .select("__row.*"))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``keys`` with no NULL part."""
    return df.select(*keys).dropna(subset=list(keys)).distinct()


def top_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order`` (row number 1)."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1).drop("__rn"))


def pivot_tags(df: DataFrame, entity: str, tag: str, values: Sequence[str],
               names: Sequence[str] | None = None) -> DataFrame:
    """Widen entity-tag pairs: one row per entity, one column per tag value.

    A cell holds the stored tag text of a row whose tag equals the value
    ignoring case (the greatest text if spellings differ), else NULL.  The
    value list is fixed, so no discovery pass is needed; the pivot is a
    conditional aggregation that combines map-side."""
    names = list(names) if names is not None else [v.lower() for v in values]
    lowered = F.lower(F.col(tag))
    aggs = [F.max(F.when(lowered == F.lit(v.lower()), F.col(tag))).alias(n)
            for v, n in zip(values, names)]
    return df.groupBy(entity).agg(*aggs)


def preview(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows under ``order`` (a top-n, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def count_distinct_ci(col: str) -> Column:
    """Distinct count of a text column compared ignoring case; NULL not counted."""
    return F.count_distinct(F.lower(F.col(col)))


def newest_value(df: DataFrame, ts: str) -> Column:
    """The table's greatest ``ts`` as a scalar subquery: computed once, then used
    as a literal, and pushed into the Parquet scan as a filter."""
    return df.select(F.max(ts)).scalar()


def newest_rows(df: DataFrame, ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the table's greatest ``ts``."""
    return df.where(F.col(ts) == newest_value(df, ts))


def newest_per_key(df: DataFrame, key: Sequence[str], ts: str,
                   tiebreak: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``ts``; among rows sharing
    it, the smallest ``tiebreak`` tuple in binary order with NULLs first.

    Written as one ``min`` over a struct that leads with the negated
    timestamp, so the choice combines map-side like any aggregate and a hot
    key never has to sit in a single window partition."""
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    tb = [_col(c) for c in tiebreak]
    order = F.struct((-F.unix_micros(F.col(ts))).alias("__neg_ts"),
                     *[c.alias(f"__tb{i}") for i, c in enumerate(tb)],
                     F.struct(*rest).alias("__row"))
    return (df.groupBy(*key).agg(F.min(order).alias("__pick"))
            .select(*key, "__pick.__row.*"))
