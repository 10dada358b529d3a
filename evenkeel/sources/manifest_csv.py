"""Parse CSV manifests line by line, so a malformed line can be rejected without affecting the others."""

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.sources.catalog import CASE_FIELDS, CONTROL_FIELDS

OPTIONAL_FIELDS = ("png_path", "ethnicity")

# Missing-value markers written by pandas and spreadsheets.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's CSV parser accepts unclosed quotes, so quoting is validated separately.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^",]++|"[^",]*+")*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\\A(-?[0-9]+)(?:[.]0)?\\z"


def _parse_raw_fields(csv_columns: Sequence[str]) -> Column:
    """Parse a line into string fields, setting ``_miscounted`` if the field count is wrong."""
    schema = ", ".join(f"{name} string" for name in [*csv_columns, "_miscounted"])
    return F.from_csv(
        "line_text", schema, {"escape": '"', "columnNameOfCorruptRecord": "_miscounted"}
    )


def _cast_field_sql(name: str, dtype: str) -> str:
    if dtype == "string":
        return f"IF({name} IN {NULL_VALUES}, NULL, {name})"
    return f"try_cast(regexp_extract({name}, '{_INTEGER_PATTERN}') AS {dtype})"


def parse_lines(
    lines: DataFrame, fields: Mapping[str, str], csv_columns: Sequence[str]
) -> DataFrame:
    """Parse lines into the typed ``fields``, with a rejection ``reason`` for invalid lines. Empty lines are dropped.

    ``csv_columns`` lists the columns in file order. Any of the ``fields`` missing from it are set to null.
    """
    casts = {
        name: _cast_field_sql(name, dtype) if name in csv_columns else f"{dtype}(NULL)"
        for name, dtype in fields.items()
    }
    numeric_checks = " ".join(
        f"WHEN {name} NOT IN {NULL_VALUES} AND {casts[name]} IS NULL THEN 'bad_{name}'"
        for name, dtype in fields.items()
        if dtype != "string"
    )
    reason = f"CASE WHEN _misquoted THEN 'bad_quotes' WHEN _miscounted IS NOT NULL THEN 'field_count' {numeric_checks} END"
    return (
        lines.where("line_text != ''")
        .select("*", F.inline(F.array(_parse_raw_fields(csv_columns))))
        .withColumn("_misquoted", ~F.col("line_text").rlike(_VALID_LINE_PATTERN))
        .selectExpr(
            *lines.columns,
            *(f"{expr} AS {name}" for name, expr in casts.items()),
            f"{reason} AS reason",
        )
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Parse the lines of ``cases_*`` and ``controls_*`` files, skipping headers and adding the class ``label``."""

    def parse_by_prefix(
        prefix: str, label: int, fields: Mapping[str, str]
    ) -> DataFrame:
        data_lines = lines.where(
            f"startswith(file_name, '{prefix}') AND NOT startswith(line_text, 'png_path,')"
        )
        return parse_lines(
            data_lines.withColumn("label", F.lit(label)), fields, list(fields)
        )

    cases = parse_by_prefix("cases_", 1, CASE_FIELDS)
    controls = parse_by_prefix("controls_", 0, CONTROL_FIELDS)
    return controls.unionByName(cases, allowMissingColumns=True)


def parse_with_header(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse one file's numbered lines using its header, ignoring case and punctuation in column names."""

    def normalize_name(name: str) -> str:
        return "".join(filter(str.isalnum, name.lower()))

    header = lines.where("line_no = 1").first()
    unmatched = {normalize_name(name): name for name in fields}
    header_names = next(csv.reader([header.line_text])) if header else []
    csv_columns = [
        unmatched.pop(normalize_name(name), f"_unknown_{index}")
        for index, name in enumerate(header_names)
    ]
    missing = [name for name in unmatched.values() if name not in OPTIONAL_FIELDS]
    if missing:
        raise ValueError(
            f"The manifest's header lacks the columns {', '.join(missing)}."
        )
    return parse_lines(lines.where("line_no > 1"), fields, csv_columns)
