"""Relational operators built from DataFrame calls.

Each one is written so that a hot key (one value holding a third of the rows) does not
land whole in one task: inputs are pre-aggregated per key before any join, and joins that
must carry raw rows are left to Spark's adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nest(
    df: DataFrame,
    key: Column,
    key_name: str,
    bag: str,
    columns: Sequence[str] | None = None,
    max_elements: int | None = None,
) -> DataFrame:
    """Group ``df`` by ``key`` and gather each group's rows into an array of structs.

    The arrays keep duplicates and have no defined order. ``columns`` picks the fields
    of each element (all columns by default). A NULL key forms one group.

    By default a group's rows form one array, which must fit in one task's memory. With
    ``max_elements`` the output gets a ``part`` column and a large group is spread over
    several rows of about that many elements each: group sizes come from a partial
    aggregate, each row is dealt to a part round-robin by its row id, and the parts of
    a hot key are gathered by different tasks.
    """
    columns = list(columns) if columns is not None else df.columns
    if max_elements is None:
        return df.groupBy(key.alias(key_name)).agg(F.collect_list(F.struct(*columns)).alias(bag))
    if max_elements < 1:
        raise ValueError("max_elements must be at least 1")
    rows = df.select(
        key.alias("__key"), F.struct(*columns).alias("__row"), F.monotonically_increasing_id().alias("__id")
    )
    sizes = rows.groupBy(F.col("__key").alias("__size_key")).agg(F.count(F.lit(1)).alias("__n"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(max_elements)))
    dealt = rows.join(sizes, F.col("__key").eqNullSafe(F.col("__size_key"))).select(
        F.col("__key").alias(key_name), F.pmod(F.col("__id"), parts).cast("int").alias("part"), "__row"
    )
    return dealt.groupBy(key_name, "part").agg(F.collect_list("__row").alias(bag))


def cogroup(key: str, *grouped: DataFrame) -> DataFrame:
    """Full outer combination of per-key results, one row per key found in any input.

    Every input must already hold at most one row per non-NULL ``key`` (for example the
    output of :func:`nest`). Keys are matched with ``=``, so a NULL key of one input never
    meets a NULL key of another: each input holding NULL keys adds its own NULL row. Array
    columns of an input without the key become empty arrays, never NULL.
    """
    if not grouped:
        raise ValueError("cogroup needs at least one input")
    array_cols: dict[str, Column] = {}
    renamed = []
    for i, df in enumerate(grouped):
        tag = f"__k{i}"
        renamed.append(df.withColumnRenamed(key, tag))
        for field in df.schema.fields:
            if field.name != key and isinstance(field.dataType, T.ArrayType):
                array_cols[field.name] = F.array().cast(field.dataType)
    acc = renamed[0]
    acc_key = F.col("__k0")
    for i, df in enumerate(renamed[1:], start=1):
        acc = acc.join(df, acc_key == F.col(f"__k{i}"), "full")
        acc_key = F.coalesce(acc_key, F.col(f"__k{i}"))
    value_cols = [c for df in grouped for c in df.columns if c != key]
    out = [acc_key.alias(key)]
    for c in value_cols:
        out.append(F.coalesce(F.col(c), array_cols[c]).alias(c) if c in array_cols else F.col(c))
    return acc.select(*out)


def unmatched_rows(left: DataFrame, right: DataFrame, on: str, right_id: str) -> DataFrame:
    """Rows kept by ``left LEFT JOIN right ON on WHERE right.right_id IS NULL``.

    That is: one row per left row whose key has no right row (a NULL key never matches),
    plus one row per (left row, matching right row whose ``right_id`` is NULL). The right
    side is reduced to its distinct keys and its NULL-id rows before any join, so a hot
    key is collapsed by partial aggregation instead of being shuffled row by row.
    """
    right_keys = right.select(on).where(F.col(on).isNotNull()).distinct()
    no_match = left.join(right_keys, on, "left_anti")
    null_ids = right.where(F.col(right_id).isNull() & F.col(on).isNotNull()).select(on)
    matched_null = left.join(null_ids, on, "inner").select(*left.columns)
    return no_match.select(*left.columns).unionByName(matched_null)


def members(df: DataFrame, on: str, keys: DataFrame, keys_col: str | None = None, reduce_keys: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``keys``; never multiplies rows, NULL is never a member.

    ``reduce_keys`` makes the keys distinct first, which pays when ``keys`` is the large side.
    Without it both sides are plain scans, so Spark can split a hot key of a large ``df``.
    """
    wanted = keys.select(F.col(keys_col or on).alias(on)).where(F.col(on).isNotNull())
    return df.join(wanted.distinct() if reduce_keys else wanted, on, "left_semi")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``: a per-partition top-k, then one small merge."""
    return df.orderBy(*order).limit(k)
