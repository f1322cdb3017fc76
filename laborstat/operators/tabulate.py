"""Shares, crosstabs, per-group rankings and scoped aggregates.

All of them aggregate first (partial aggregation before the shuffle, so a hot
key is combined map-side) and only then apply windows, on the aggregated rows.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborstat.functions import col_of, distinct_labels, percent, percent_half_up, pivot_label


# Most columns that a crosstab makes of values it finds itself.
MAX_CELLS = 10_000


def _total(values: DataFrame, measure: str, within: Sequence[str], many_groups: bool) -> Column:
    """The total of `measure` over the aggregated groups, per value of `within`.

    A grand total is a window over the aggregated rows, which meet in one
    task: one row per group, so this suits groups that a domain bounds
    (occupations, years, ages, provinces). With `many_groups` the total is
    a scalar subquery instead, at the price of a second pass over the input.
    """
    if within:
        return F.sum(measure).over(Window.partitionBy(*within))
    if many_groups:
        return values.select(F.sum(measure)).scalar()
    return F.sum(measure).over(Window.partitionBy())


def share_of_total(
    df: DataFrame,
    keys: Sequence[str | Column],
    measure: str | Column | None = None,
    within: Sequence[str] = (),
    digits: int | None = None,
    value_name: str | None = None,
    many_groups: bool = False,
) -> DataFrame:
    """Each group's count (or sum of `measure`) as a percentage of all groups.

    The denominator is the total over the groups shown, per value of
    `within` when given. `digits` rounds half up; None leaves it unrounded.
    Result columns: the keys, `value_name` ("n" or "income" by default), pct.
    A total of 0 or NULL gives a NULL pct. See `_total` for `many_groups`.
    """
    if measure is None:
        name = value_name or "n"
        agg = F.count(F.lit(1)).alias(name)
    else:
        name = value_name or "value"
        agg = F.sum(col_of(measure)).alias(name)
    grouped = df.groupBy(*keys).agg(agg)
    total = _total(grouped, name, within, many_groups)
    if digits is None:
        pct = percent(F.col(name), total)
    else:
        pct = percent_half_up(F.col(name), total, digits)
    return grouped.withColumn("pct", pct)


def share_of_population(
    df: DataFrame,
    keys: Sequence[str | Column],
    where: Column,
    digits: int | None = 2,
    value_name: str = "n",
    many_groups: bool = False,
) -> DataFrame:
    """Rows matching `where` per group, as a percentage of all input rows.

    Groups with no matching row are left out. The denominator counts every
    input row, so the shares total under 100 when some rows do not match.
    Numerator and denominator come from one aggregate. See `_total` for
    `many_groups`.
    """
    grouped = df.groupBy(*keys).agg(
        F.count_if(where).alias(value_name), F.count(F.lit(1)).alias("__rows")
    )
    total = _total(grouped, "__rows", (), many_groups)
    pct = (
        percent(F.col(value_name), total)
        if digits is None
        else percent_half_up(F.col(value_name), total, digits)
    )
    keys_out = [c for c in grouped.columns if c not in (value_name, "__rows")]
    # The total is taken before groups without a match are dropped.
    return (
        grouped.select(*keys_out, value_name, pct.alias("pct"))
        .where(F.col(value_name) > 0)
    )


def crosstab(
    df: DataFrame,
    row: str | Column | Sequence[str | Column],
    col: str | Column,
    agg: str = "count",
    measure: str | Column | None = None,
    values: Sequence | None = None,
    prefix: str = "",
) -> DataFrame:
    """Count, sum or mean matrix of `row` by the values of `col`.

    With `values` given, each cell is a conditional aggregate and the whole
    matrix is one grouped aggregate (one shuffle, no discovery job); a None
    in `values` makes a column for NULL. A cell with no rows (or, for sum and
    mean, no non-null measure) is NULL. Without `values`, a first job finds the
    distinct values, in ascending order with NULL last; over MAX_CELLS are an error. Cell columns are named `prefix + value`, and
    `prefix + "null"` for NULL.
    """
    rows = list(row) if isinstance(row, (list, tuple)) else [row]
    key = col_of(col)
    if values is None:
        found = df.select(key.alias("value")).distinct().limit(MAX_CELLS + 1).collect()
        if len(found) > MAX_CELLS:
            raise ValueError(f"more than {MAX_CELLS} values to make columns of")
        values = sorted((r["value"] for r in found), key=lambda v: (v is None, v))
    return df.groupBy(*rows).agg(*crosstab_cells(key, agg, measure, values, prefix))


def crosstab_cells(
    col: str | Column,
    agg: str,
    measure: str | Column | None,
    values: Sequence,
    prefix: str = "",
    names: Sequence[str] | None = None,
) -> list[Column]:
    """The conditional aggregates of one crosstab, one per value of `col`.

    Cells of several crosstabs over the same rows can share one grouped
    aggregate, so they come from one scan. Values whose names would be equal get
    numbered names; `names` gives other names, one per value.
    """
    key = col_of(col)
    cells = []
    names = names or distinct_labels([pivot_label(prefix, v) for v in values])
    for v, name in zip(values, names, strict=True):
        hit = key.isNull() if v is None else key == F.lit(v)
        if agg == "count":
            cell = F.sum(F.when(hit, F.lit(1).cast("long")))
        elif agg == "sum":
            cell = F.sum(F.when(hit, col_of(measure)))
        elif agg == "avg":
            cell = F.avg(F.when(hit, col_of(measure)))
        else:
            raise ValueError(f"unknown aggregate {agg!r}")
        cells.append(cell.alias(name))
    return cells


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    item: str | Column,
    k: int,
    item_name: str | None = None,
) -> DataFrame:
    """The k most frequent items in each group, with rank 1..k and count n.

    Ties are broken by the item ascending with NULLs last. Counting happens
    before the ranking window, which then sees one row per (group, item);
    Spark limits each window partition to k rows (WindowGroupLimit).
    """
    counted = df.groupBy(*group, item if item_name is None else col_of(item).alias(item_name)).agg(
        F.count(F.lit(1)).alias("n")
    )
    item_col = counted.columns[len(group)]
    group_cols = counted.columns[: len(group)]
    w = Window.partitionBy(*group_cols).orderBy(F.desc("n"), F.asc_nulls_last(item_col))
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*group_cols, "rank", item_col, "n")
    )


def scope_tags(df: DataFrame, scopes: Mapping[str, Column], scope_name: str = "scope") -> DataFrame:
    """Each row once per named scope it belongs to, with the scope's name.

    A row in no scope disappears; a row in three scopes appears three times.
    """
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in scopes.items()])
    return df.select("*", F.explode(tags).alias(scope_name)).where(F.col(scope_name).isNotNull())


def aggregate_by_scope(
    df: DataFrame,
    scopes: Mapping[str, Column],
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    scope_name: str = "scope",
) -> DataFrame:
    """Runs one grouped aggregation over several named, possibly overlapping row sets.

    Each row is tagged with the names of the scopes it belongs to and exploded
    once per match, so all scopes come from one scan and one shuffle.
    """
    return scope_tags(df, scopes, scope_name).groupBy(scope_name, *keys).agg(*aggs)
