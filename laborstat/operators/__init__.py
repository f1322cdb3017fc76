"""Reusable DataFrame operators: each takes and returns a DataFrame, any schema."""

from laborstat.operators.lookups import CodeList, decode_codes, unmatched_codes
from laborstat.operators.outliers import (
    bounds_columns,
    sigma_bounds,
    sigma_outliers,
    sigma_trim,
    trim_report,
)
from laborstat.operators.profiling import (
    describe_columns,
    extreme_values,
    extreme_values_of,
    histogram,
    histograms,
    null_counts_by,
    profile,
    summary_columns,
    value_counts,
)
from laborstat.operators.tabulate import (
    aggregate_by_scope,
    crosstab,
    crosstab_cells,
    share_of_population,
    share_of_total,
    top_k_per_group,
)
from laborstat.operators.thresholds import threshold_rate, threshold_split

__all__ = [
    "CodeList",
    "aggregate_by_scope",
    "bounds_columns",
    "crosstab",
    "crosstab_cells",
    "decode_codes",
    "describe_columns",
    "extreme_values",
    "extreme_values_of",
    "histogram",
    "histograms",
    "null_counts_by",
    "profile",
    "share_of_population",
    "share_of_total",
    "sigma_bounds",
    "sigma_outliers",
    "sigma_trim",
    "summary_columns",
    "threshold_rate",
    "threshold_split",
    "top_k_per_group",
    "trim_report",
    "unmatched_codes",
    "value_counts",
]
