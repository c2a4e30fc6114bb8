"""Ranking within groups: dense ranks that keep ties, and capped top-N lists.

Two different questions are answered here and they are deliberately not the
same operator:

* ``top_ranks_per_group`` keeps every row holding one of the group's K largest
  *distinct* values, so a group may return more than K rows;
* ``top_n_rows`` / ``top_n_lists`` keep exactly the first N rows under a total
  order, cutting ties at N.

Scale notes. A window partitioned only by the group key sends a whole group to
one task, which is a problem when one key holds a third of the rows. The
operators therefore reduce before they shuffle: the ``row_number() <= N``
filter is planned as a ``WindowGroupLimit`` on both sides of the exchange, so
each task ships at most N rows per key. The dense-rank filter does the same over
the distinct (group, value) pairs and then filters the rows with a semi-join
against the kept pairs, so the rows themselves are never shuffled. Full dense ranks
rank the distinct (group, value) pairs and join the ranks back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popweave.session import broadcast_if_small


def record_order() -> list[Column]:
    """Order of the capped top-N over typed records: largest population
    first, then locality, then record id, so the order is total."""
    return [
        F.col("population").desc_nulls_last(),
        F.col("locality").asc_nulls_last(),
        F.col("record_id").asc(),
    ]


def line_order() -> list[Column]:
    """Order of the capped top-N over parsed lines: largest population
    first, equal populations by locality."""
    return [F.col("population").desc_nulls_last(), F.col("locality").asc_nulls_last()]


TOP_STRUCT_FIELDS = ["pos", "record_id", "locality", "population"]


def _check_n(n: int, name: str = "N") -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"{name} must be a positive integer, got {n!r}")


def dense_rank_per_group(df: DataFrame, group: str = "state", measure: str = "population", rank: str = "rank") -> DataFrame:
    """Rank rows in their group by ``measure``, largest first. Equal values
    share a rank and ranks leave no gaps; nulls rank after every value.

    The dense rank of a row depends only on its (group, value) pair, so the
    pairs are ranked instead of the rows: a partial aggregate reduces the rows
    to distinct pairs before any shuffle, the window sorts only those, and the
    ranks are joined back on both columns, which spreads a hot group over as
    many partitions as it has values."""
    values = df.select(group, measure).distinct()
    w = Window.partitionBy(group).orderBy(F.col(measure).desc_nulls_last())
    ranked = broadcast_if_small(values.withColumn(rank, F.row_number().over(w).cast("long")))
    cond = [df[group].eqNullSafe(ranked[group]), df[measure].eqNullSafe(ranked[measure])]
    return df.join(ranked, cond, "inner").select(df["*"], ranked[rank])


def top_values_per_group(df: DataFrame, k: int, group: str = "state", measure: str = "population") -> DataFrame:
    """The K largest distinct values of each group (null counts as the
    smallest value), one row per (group, value).

    Rows are reduced to distinct pairs first, so ties never meet in one task;
    of these, every task then ships at most K per group."""
    _check_n(k, "K")
    w = Window.partitionBy(group).orderBy(F.col(measure).desc_nulls_last())
    numbered = df.select(group, measure).distinct().withColumn("_nth", F.row_number().over(w))
    return numbered.where(F.col("_nth") <= k).drop("_nth")


def top_ranks_per_group(df: DataFrame, k: int = 2, group: str = "state", measure: str = "population") -> DataFrame:
    """Every row whose value is among its group's K largest distinct values
    (its dense rank is at most K). Ties are all kept."""
    kept = broadcast_if_small(top_values_per_group(df, k, group, measure))
    cond = [df[group].eqNullSafe(kept[group]), df[measure].eqNullSafe(kept[measure])]
    return df.join(kept, cond, "left_semi")


def top_n_rows(df: DataFrame, n: int, group: str = "state", order: Sequence[Column] | None = None, pos: str = "pos") -> DataFrame:
    """The first N rows of each group under ``order``, numbered 1..N in
    ``pos``. Ties are cut at N."""
    _check_n(n)
    w = Window.partitionBy(group).orderBy(*(order or record_order()))
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)


def lists_from_rows(rows: DataFrame, group: str = "state", fields: Sequence[str] = TOP_STRUCT_FIELDS, top: str = "top") -> DataFrame:
    """Collect numbered rows into one ordered list per group. The input holds
    at most N rows per group, so each list is bounded."""
    entry = F.struct(*[F.col(f) for f in fields])
    return rows.groupBy(group).agg(F.sort_array(F.collect_list(entry)).alias(top))


def top_n_lists(df: DataFrame, n: int = 5, group: str = "state", order: Sequence[Column] | None = None, fields: Sequence[str] = TOP_STRUCT_FIELDS) -> DataFrame:
    """Per group, the ordered list of its first N rows (``pos`` first in each
    entry, so sorting the list orders it by position)."""
    return lists_from_rows(top_n_rows(df, n, group, order), group, fields)


def flatten_sorted_groups(lists: DataFrame, group: str = "state", top: str = "top", pos: str = "pos") -> DataFrame:
    """Expand per-group lists into adjacent rows, in list order within each
    group (secondary-sort layout: the rows of a group sit together in one
    partition, ordered by position)."""
    return lists.select(group, F.inline(top)).sortWithinPartitions(group, pos)


def merge_top_n(*partials: DataFrame, n: int = 5, group: str = "state", order: Sequence[Column] | None = None, fields: Sequence[str] = TOP_STRUCT_FIELDS, top: str = "top") -> DataFrame:
    """Merge partial top-N lists into the top N of their union. Each input is
    a result of ``top_n_lists``; the result equals ``top_n_lists`` over all
    the rows the partials were built from."""
    _check_n(n)
    entries = None
    for part in partials:
        flat = part.select(group, F.inline(top)).drop("pos")
        entries = flat if entries is None else entries.unionByName(flat)
    return top_n_lists(entries, n, group, order, fields)


def merge_top_n_rows(stored: DataFrame, new_rows: DataFrame, n: int, group: str = "state", order: Sequence[Column] | None = None, pos: str = "pos") -> DataFrame:
    """Top N of the union of a stored top-N table and new rows, renumbered.
    Both sides have the same columns; ``pos`` is recomputed."""
    base = stored.drop(pos) if pos in stored.columns else stored
    fresh = new_rows.drop(pos) if pos in new_rows.columns else new_rows
    return top_n_rows(base.unionByName(fresh), n, group, order or line_order(), pos)
