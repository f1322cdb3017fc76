"""Column profiles, frequency tables, extreme values and histograms.

Every profile is a single aggregate over its input (one scan) whose one wide
row is turned into one row per column with `inline`. Exact quartiles use the
discrete percentile, whose state is a map from distinct value to count, so it
grows with the number of distinct values and not with the rows; approximate
quartiles use Spark's quantile sketch.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)

# Relative rank accuracy of approximate quartiles: 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


# Wide decimals are split into two parts of at most 13 digits, each exact in a double.
_SPLIT = 10**13


def sample_stddev(df: DataFrame, c: str) -> Column:
    """Sample standard deviation of a column, as an aggregate expression.

    Wide decimals (such as 26-digit ids) lose their low digits when cast to
    double, which ruins the deviation. Such a value x is split as
    x = h * B + l with B = 10^13, both parts exact in a double, and the
    variance is assembled from the parts in the same pass:
    var(x) = B^2 var(h) + 2 B cov(h, l) + var(l).
    """
    dt = df.schema[c].dataType
    if isinstance(dt, T.DecimalType) and dt.precision > 15:
        x = F.col(c)
        high = F.floor(x / F.lit(_SPLIT))
        low = (x - high * F.lit(_SPLIT)).cast("double")
        high = high.cast("double")
        b = float(_SPLIT)
        variance = (
            F.lit(b * b) * F.var_samp(high) + F.lit(2 * b) * F.covar_samp(high, low) + F.var_samp(low)
        )
        return F.sqrt(F.greatest(variance, F.lit(0.0)))
    return F.stddev_samp(c)


def discrete_percentile(c: str, p: float) -> Column:
    """Smallest value v such that at least p * n of the non-null values are <= v."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{c}`)")


STATISTICS = ("n", "mean", "stddev", "min", "q25", "q50", "q75", "max")


def profile(
    df: DataFrame,
    cols: Sequence[str],
    exact: bool = False,
    value_type: str | None = None,
    name_column: str = "column_name",
    stats: Sequence[str] = STATISTICS,
) -> DataFrame:
    """One row per column with the chosen statistics, in the order of STATISTICS.

    n, mean, stddev (sample), min, q25, q50, q75, max. Quartiles are exact
    discrete percentiles when `exact`, else approximate (rank error at most
    n / APPROX_ACCURACY). min, max and quartiles are cast to `value_type`
    when given (e.g. "int" or "double"). Only the chosen statistics are
    computed, all in one aggregate. With n = 0 every statistic but n is NULL.
    """
    unknown = set(stats) - set(STATISTICS)
    if unknown:
        raise ValueError(f"unknown statistics {sorted(unknown)}")
    chosen = [s for s in STATISTICS if s in stats]
    quartiles = [s for s in chosen if s.startswith("q")]

    def typed(x: Column) -> Column:
        return x.cast(value_type) if value_type else x

    aggs = []
    rows = []
    for c in cols:
        v = F.col(c)
        cells: dict[str, Column] = {}
        if "n" in chosen:
            aggs.append(F.count(v).alias(f"{c}__n"))
            cells["n"] = F.col(f"{c}__n")
        if "mean" in chosen:
            aggs.append(F.avg(v).cast("double").alias(f"{c}__mean"))
            cells["mean"] = F.col(f"{c}__mean")
        if "stddev" in chosen:
            aggs.append(sample_stddev(df, c).alias(f"{c}__sd"))
            cells["stddev"] = F.col(f"{c}__sd")
        if "min" in chosen:
            aggs.append(F.min(v).alias(f"{c}__min"))
            cells["min"] = typed(F.col(f"{c}__min"))
        if quartiles:
            if exact:
                for q in quartiles:
                    aggs.append(discrete_percentile(c, int(q[1:]) / 100).alias(f"{c}__{q}"))
                    cells[q] = typed(F.col(f"{c}__{q}"))
            else:
                ps = [int(q[1:]) / 100 for q in quartiles]
                aggs.append(F.percentile_approx(v, ps, APPROX_ACCURACY).alias(f"{c}__qs"))
                for i, q in enumerate(quartiles):
                    cells[q] = typed(F.col(f"{c}__qs")[i])
        if "max" in chosen:
            aggs.append(F.max(v).alias(f"{c}__max"))
            cells["max"] = typed(F.col(f"{c}__max"))
        rows.append(F.struct(F.lit(c).alias(name_column), *[cells[s].alias(s) for s in chosen]))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, stddev, min and max of every column, typed, in column order.

    Numeric columns fill mean, stddev, min_num and max_num; string columns
    fill min_text and max_text (code-point order). Numeric and string
    columns are described by two aggregates: Parquet is columnar, so the two
    read disjoint columns, and each aggregate stays small enough for code
    generation (text extremes need a variable-width buffer).
    """
    cols = list(cols or df.columns)
    types = dict(df.dtypes)
    numeric = [c for c in cols if types[c] != "string"]
    text = [c for c in cols if types[c] == "string"]
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    parts = []
    if numeric:
        aggs, rows = [], []
        for c in numeric:
            v = F.col(c)
            aggs.extend(
                [
                    F.count(v).alias(f"{c}__n"),
                    F.avg(v).cast("double").alias(f"{c}__mean"),
                    sample_stddev(df, c).alias(f"{c}__sd"),
                    F.min(v).cast("double").alias(f"{c}__min"),
                    F.max(v).cast("double").alias(f"{c}__max"),
                ]
            )
            rows.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(cols.index(c)).alias("__pos"),
                    F.col(f"{c}__n").alias("n"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__sd").alias("stddev"),
                    F.col(f"{c}__min").alias("min_num"),
                    F.col(f"{c}__max").alias("max_num"),
                    null_s.alias("min_text"),
                    null_s.alias("max_text"),
                )
            )
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    if text:
        aggs, rows = [], []
        for c in text:
            v = F.col(c)
            aggs.extend([F.count(v).alias(f"{c}__n"), F.min(v).alias(f"{c}__tmin"), F.max(v).alias(f"{c}__tmax")])
            rows.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(cols.index(c)).alias("__pos"),
                    F.col(f"{c}__n").alias("n"),
                    null_d.alias("mean"),
                    null_d.alias("stddev"),
                    null_d.alias("min_num"),
                    null_d.alias("max_num"),
                    F.col(f"{c}__tmin").alias("min_text"),
                    F.col(f"{c}__tmax").alias("max_text"),
                )
            )
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.orderBy("__pos").drop("__pos")


def summary_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, stddev, exact min and max, approximate quartiles; all doubles."""
    out = profile(df, cols, exact=False)
    return out.select(
        "column_name",
        "n",
        "mean",
        "stddev",
        *[F.col(c).cast("double").alias(c) for c in ("min", "q25", "q50", "q75", "max")],
    )


def null_counts_by(df: DataFrame, group: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Per value of `group` (NULL a value) and per column: rows and NULL count.

    One grouped aggregate; its few wide rows are unpivoted with `inline`.
    """
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in cols]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("n_rows"),
            F.col(f"{c}__nulls").alias("n_null"),
        )
        for c in cols
    ]
    return df.groupBy(group).agg(*aggs).select(group, F.inline(F.array(*rows)))


def value_counts(
    df: DataFrame,
    cols: Sequence[str | Column],
    by: str = "count",
    k: int | None = None,
    name: str = "n",
) -> DataFrame:
    """Frequency table of the given columns (NULL a value).

    `by="count"` orders by count descending, ties by the values ascending
    with NULLs last; `by="value"` orders by the values ascending. `k` keeps
    only the first k rows (a top-k report).
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
    keys = [c for c in counted.columns if c != name]
    if by == "count":
        order = [F.desc(name)] + [F.asc_nulls_last(c) for c in keys]
    else:
        order = [F.asc_nulls_last(c) for c in keys]
    out = counted.orderBy(*order)
    return out.limit(k) if k is not None else out


def extreme_values(df: DataFrame, c: str, k: int, largest: bool = True) -> DataFrame:
    """The k largest (or smallest) distinct non-null values of `c` as (value, n), in order."""
    counted = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return counted.orderBy(F.desc("value") if largest else F.asc("value")).limit(k)


def extreme_values_of(
    df: DataFrame, cols: Sequence[str], k: int, largest: bool = True, value_type: str | None = None
) -> DataFrame:
    """`extreme_values` of several columns as rows (column_name, value, n).

    Values are cast to `value_type` (default: the first column's type) once they
    are found, so columns of different types share a column.
    """
    typ = value_type or df.schema[cols[0]].dataType
    parts = [
        extreme_values(df, c, k, largest).select(F.lit(c).alias("column_name"), F.col("value").cast(typ).alias("value"), "n")
        for c in cols
    ]
    return reduce(DataFrame.unionByName, parts)


def _edges(lo, hi, bins: int) -> list:
    """The bins' edges: whole numbers if all of them are, else doubles."""
    if isinstance(lo, int) and isinstance(hi, int) and (hi - lo) % bins == 0:
        return list(range(lo, hi + 1, (hi - lo) // bins))
    return [float(lo) + i * ((hi - lo) / bins) for i in range(bins)] + [float(hi)]


def histograms(df: DataFrame, specs: Sequence[tuple]) -> DataFrame:
    """Several equal-width histograms from one scan.

    `specs` are (column, lo, hi, bins, closed) tuples; the histogram is named
    after its column. Rows (histogram, bin, lo, hi, n) in order, empty bins included.
    closed="both": every bin is closed at both ends, so a value on an inner
    edge counts in two bins. closed="left": bins are [lo_b, hi_b) and the
    last one [lo_b, hi]; each value in range counts once. Values outside the
    range and NULLs count nowhere. One aggregate counts each bin by the very edges
    that it is shown with. Bin edges must have one type across the specs (all
    whole numbers or not).
    """
    counts, rows = [], []
    for c, lo, hi, bins, closed in specs:
        if closed not in ("both", "left"):
            raise ValueError("closed must be 'both' or 'left'")
        edges = _edges(lo, hi, bins)
        for b, (low, high) in enumerate(zip(edges, edges[1:]), 1):
            below = F.col(c) <= F.lit(high) if closed == "both" or b == bins else F.col(c) < F.lit(high)
            name = f"{c}__{b}"
            counts.append(F.count_if((F.col(c) >= F.lit(low)) & below).alias(name))
            rows.append(
                F.struct(
                    F.lit(c).alias("histogram"), F.lit(b).alias("bin"), F.lit(low).alias("lo"), F.lit(high).alias("hi"),
                    F.col(name).alias("n"),
                )
            )
    return df.agg(*counts).select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, c: str, lo, hi, bins: int, closed: str = "both") -> DataFrame:
    """One equal-width histogram of `c` over [lo, hi]: rows (bin, lo, hi, n); see `histograms`."""
    return histograms(df, [(c, lo, hi, bins, closed)]).drop("histogram")
