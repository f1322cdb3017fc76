"""Decoding geographic codes through code lists.

Code lists are small and do not grow with the survey. The joins carry no
hint: Spark broadcasts a side only when its size, estimated from the files
and measured again at run time by adaptive execution, is under
spark.sql.autoBroadcastJoinThreshold, and falls back to a sort-merge join
(with adaptive skew splitting) beyond it. A broadcast code list means the
large survey side is never shuffled, so a hot canton holding a third of the
rows costs nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.functions import strip_blanks

@dataclass(frozen=True)
class CodeList:
    """One decode step: `code_column` of the data is looked up in `table`.

    `key` and `label` name the code and name columns of the code list; the
    decoded column is called `output` and takes the place of `code_column`.
    `name` says which list failed in reports of unmatched codes. A `small`
    list (a few thousand rows at most, like the province and canton lists)
    can be deduplicated in one task without a shuffle.
    """

    code_column: str
    table: DataFrame
    key: str
    label: str
    output: str
    name: str
    small: bool = False


def _one_task_if_small(df: DataFrame, small: bool) -> DataFrame:
    return df.coalesce(1) if small else df


def _prepared(code_list: CodeList, tag: str) -> DataFrame:
    # Identical rows of a code list count once, so a response is never
    # multiplied by a repeated line of the list.
    pairs = code_list.table.select(
        F.col(code_list.key).alias(f"__key_{tag}"),
        F.col(code_list.label).alias(f"__label_{tag}"),
    )
    return (
        _one_task_if_small(pairs, code_list.small)
        .distinct()
        .select(f"__key_{tag}", strip_blanks(f"__label_{tag}").alias(f"__name_{tag}"))
    )


def decode_codes(df: DataFrame, code_lists: list[CodeList]) -> DataFrame:
    """Replaces each code column by its stripped label, in the same position.

    Rows whose code is NULL or missing from its list are dropped (inner join).
    """
    out = df
    replace: dict[str, str] = {}
    for i, cl in enumerate(code_lists):
        tag = str(i)
        lk = _prepared(cl, tag)
        out = out.join(lk, out[cl.code_column] == lk[f"__key_{tag}"], "inner")
        replace[cl.code_column] = tag
    cols = []
    for name in df.columns:
        if name in replace:
            tag = replace[name]
            output = next(c.output for c in code_lists if c.code_column == name)
            cols.append(F.col(f"__name_{tag}").alias(output))
        else:
            cols.append(df[name])
    return out.select(*cols)


def unmatched_codes(df: DataFrame, code_lists: list[CodeList]) -> DataFrame:
    """Code combinations whose rows a decode would drop, with counts and reason.

    One row per distinct tuple of code values (NULL a value) among failing
    rows, `reason` naming the code column that failed, or 'both' when more
    than one failed. Each code list is reduced to its distinct keys, so the
    left joins never multiply rows.
    """
    out = df
    flags = []
    for i, cl in enumerate(code_lists):
        keys = _one_task_if_small(
            cl.table.select(F.col(cl.key).alias(f"__key_{i}")).where(F.col(f"__key_{i}").isNotNull()), cl.small
        ).distinct()
        out = out.join(keys, out[cl.code_column] == keys[f"__key_{i}"], "left")
        flags.append((cl, F.col(f"__key_{i}").isNull()))
    any_fail = None
    n_fail = None
    for _, failed in flags:
        any_fail = failed if any_fail is None else any_fail | failed
        one = failed.cast("int")
        n_fail = one if n_fail is None else n_fail + one
    reason = F.when(n_fail > 1, F.lit("both"))
    for cl, failed in flags:
        reason = reason.when(failed, F.lit(cl.name))
    group = [df[cl.code_column] for cl in code_lists]
    return (
        out.where(any_fail)
        .groupBy(*group, reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
