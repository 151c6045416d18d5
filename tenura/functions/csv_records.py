"""Strict CSV parsing and type validation using built-in Spark expressions.

Spark's CSV reader tolerates input that a load must reject: it accepts unclosed quotes and loosely formatted dates,
drops whitespace-only lines, and cannot report why a line is malformed. These expressions enforce the export format
instead. Fields are comma-separated; a field that opens with a double quote must close with one, and embedded quotes
are escaped by doubling; empty fields are null; whitespace is not trimmed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a quoted, unquoted or empty field. Possessive quantifiers keep matching linear in the input length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Maps each column type to its validation pattern and the rejection reason for values that don't match.
_TYPE_RULES = {
    "bigint": (r"\A[+-]?[0-9]++\z", "bad_id"),
    "date": (r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "bad_date"),
}


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), F.transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _cast_field(field: Column, dtype: str) -> Column:
    if dtype in _TYPE_RULES:
        return F.when(field.rlike(_TYPE_RULES[dtype][0]), field.try_cast(dtype))
    return F.when(field != "", field)


def parse_records(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse ``line_text`` into the declared ``columns`` by position, and add a rejection ``reason``.

    The reason is the first failed check out of 'quoting', 'field_count', 'bad_id' and 'bad_date', or null if valid.
    """
    return parse_mixed_records(lines, [(F.lit(True), columns)])


def parse_mixed_records(
    lines: DataFrame, schemas: Sequence[tuple[Column, Mapping[str, str]]]
) -> DataFrame:
    """Parse each line with the one schema whose condition it matches. Columns outside that schema are null."""
    dtypes = {name: dtype for _, columns in schemas for name, dtype in columns.items()}
    positions = {
        name: F.coalesce(
            *(
                F.when(condition, list(schema).index(name))
                for condition, schema in schemas
                if name in schema
            )
        )
        for name in dtypes
    }
    fields = {name: F.get("fields", position) for name, position in positions.items()}
    expected_count = F.coalesce(
        *(F.when(condition, len(columns)) for condition, columns in schemas)
    )
    reason = F.when(F.col("fields").isNull(), "quoting").when(
        F.size("fields") != expected_count, "field_count"
    )
    for dtype, (_, reason_code) in _TYPE_RULES.items():
        for name in (name for name in dtypes if dtypes[name] == dtype):
            reason = reason.when(
                (fields[name] != "") & F.col(name).isNull(), reason_code
            )
    values = F.struct(
        *(
            _cast_field(fields[name], dtype).alias(name)
            for name, dtype in dtypes.items()
        )
    )
    # The single-row generators block predicate pushdown, which would make a later filter parse each line repeatedly.
    return (
        lines.withColumn("fields", F.explode(F.array(split_fields(F.col("line_text")))))
        .select("*", F.inline(F.array(values)))
        .withColumn("reason", reason)
        .drop("fields")
    )
