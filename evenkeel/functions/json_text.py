"""Strict parsing and lossless serialization of JSON Lines."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wrapper field names are randomized so that input lines cannot collide with or spoof them.
_PAIR, _CLOSED, _ERROR = (f"_{secrets.token_hex(8)}" for _ in range(3))


def parse_strict_object(json_col: str, fields_ddl: str) -> Column:
    """Return a single-row generator that parses ``json_col`` as a struct of ``fields_ddl``, or null if it is invalid.

    Spark's parser ignores trailing content after the first object, so the text is parsed as the first of two array
    elements, where trailing content is a syntax error. Using a generator also prevents Catalyst from repeating the
    parse in every filter that references the result.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_PAIR}": ['), json_col, F.lit(f', {{"{_CLOSED}": true}}]}}')
    )
    schema = f"{_PAIR} array<struct<{fields_ddl}, {_CLOSED} boolean>>, {_ERROR} string"
    parsed = F.from_json(
        wrapped,
        schema,
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _ERROR},
    )

    def unwrap(wrapper: Column) -> Column:
        pair = wrapper[_PAIR]
        is_single_object = (
            wrapper[_ERROR].isNull() & (F.size(pair) == 2) & F.get(pair, 1)[_CLOSED]
        )
        return F.when(is_single_object, pair[0].dropFields(_CLOSED))

    return F.explode(F.transform(F.array(parsed), unwrap))


def variant_to_double_sql(variant: str) -> str:
    """Return SQL that casts a numeric variant (including unquoted NaN) to double and any other value to null."""
    return f"IF(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS double))"


def to_json_object(*cols: Column) -> Column:
    """Merge struct and map columns into one JSON object. Nulls are preserved and NaN is written unquoted."""
    json_strings = (F.to_json(col, {"ignoreNullFields": "false"}) for col in cols)
    without_braces = F.array(
        *(F.regexp_replace(json_str, r"\A\{|\}\z", "") for json_str in json_strings)
    )
    fields = F.concat_ws(",", F.array_remove(without_braces, ""))
    return F.concat(
        F.lit("{"), F.regexp_replace(fields, '":"(NaN|-?Infinity)"', '":$1'), F.lit("}")
    )
