"""Parsing delivered extract lines into typed survey records.

Each extract line is one tab-delimited record with the 17 survey fields in
order, no quoting. Lines are parsed with Spark's own CSV parser (`from_csv`),
the same one that reads delivered files, so a line gives the same record
whether it arrives in a file or as a row. The parse is a projection and works
the same on a batch or a streaming DataFrame of lines.

Bad fields become NULL and the row stays; `quality` says whether the line is
a clean record ('good'), has the wrong number of fields ('field_count'), or
has a non-empty field that does not parse as its column type ('bad_value').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborstat.schema import EXTRACT_HEADER, SURVEY_COLUMN_NAMES, SURVEY_COLUMNS, SURVEY_DDL, SURVEY_DDL_INT_ID

# A whole number of at most 26 digits with an optional minus sign.
ID_PATTERN = r"^-?[0-9]{1,26}\z"
# A decimal number, optionally with an exponent (no NaN, infinity or blanks).
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

FIELD_COUNT = len(SURVEY_COLUMNS)
_BAD = "__unparsed"
_PARSE_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _BAD,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_record_line(line: Column, header: str = EXTRACT_HEADER) -> Column:
    """True for lines that are neither empty nor the header line."""
    return (line != F.lit("")) & (line != F.lit(header))


def parse_extract_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: tuple[str, ...] = ("file_name", "line_no", "received_at"),
    id_type: str = "decimal(26,0)",
    header: str = EXTRACT_HEADER,
) -> DataFrame:
    """Typed records of the record lines, with `n_fields` and `quality`.

    Output: the `keep` columns present in `lines`, the 17 survey columns,
    n_fields and quality. `id_type` "int" reads ids beyond the 32-bit range
    as NULL. An id with a fraction is NULL and a bad value (the CSV parser
    alone would round it), and so is a weight that is not a plain decimal
    number (the CSV parser alone would accept NaN, infinity or blanks).
    """
    line = F.col(line_col)
    ddl = SURVEY_DDL_INT_ID if id_type == "int" else SURVEY_DDL
    parsed = F.from_csv(line, f"{ddl}, {_BAD} STRING", _PARSE_OPTIONS)
    id_text = F.substring_index(line, "\t", 1)
    id_ok = (id_text == F.lit("")) | id_text.rlike(ID_PATTERN)
    fields = F.split(line, "\t", -1)
    n_fields = F.size(fields)
    weight_text = F.get(fields, FIELD_COUNT - 1)
    weight_ok = weight_text.isNull() | (weight_text == F.lit("")) | weight_text.rlike(DOUBLE_PATTERN)
    present_keep = [c for c in keep if c in lines.columns]
    # The parse result comes out of a one-element generator: filters on the
    # parsed fields (such as quality) then stay above it instead of being
    # pushed down and parsing every line once per condition.
    staged = lines.where(is_record_line(line, header)).select(
        *present_keep,
        F.inline(
            F.array(
                F.struct(
                    parsed.alias("__r"),
                    id_ok.alias("__id_ok"),
                    weight_ok.alias("__weight_ok"),
                    n_fields.alias("n_fields"),
                )
            )
        ),
    )
    checked = {"id": "__id_ok", "factor_expansion": "__weight_ok"}
    values = [
        (F.when(F.col(checked[name]), F.col(f"__r.{name}")) if name in checked else F.col(f"__r.{name}")).alias(name)
        for name in SURVEY_COLUMN_NAMES
    ]
    quality = (
        F.when(F.col("n_fields") != F.lit(FIELD_COUNT), F.lit("field_count"))
        .when(F.col(f"__r.{_BAD}").isNotNull() | ~F.col("__id_ok") | ~F.col("__weight_ok"), F.lit("bad_value"))
        .otherwise(F.lit("good"))
    )
    return staged.select(*present_keep, *values, "n_fields", quality.alias("quality"))
