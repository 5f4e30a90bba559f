"""Conversion of delivered text to the declared column types.

An integer is an optional sign and digits; a decimal may add a point and digits and is rounded
half up to the declared scale. Spaces around a number are allowed. Anything else (words,
thousands separators, decimal commas, exponents) and any number beyond the declared type
converts to NULL. Text columns keep their exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schema import SOURCE_COLUMNS, SOURCE_FILE, SourceColumn

# Shapes of a number, spaces around it allowed. Unlike ``$``, ``\z`` refuses a final line break.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def number_pattern(column: SourceColumn) -> str:
    """The shape a numeric field must have to convert."""
    return INTEGER_PATTERN if column.kind == "int" else DECIMAL_PATTERN


def convert_value(text: Column, column: SourceColumn) -> Column:
    """Convert one text field to its declared type; NULL when it does not convert."""
    if not column.is_numeric:
        return text
    shaped = text.rlike(number_pattern(column))
    return F.when(shaped, F.trim(text).try_cast(column.spark_type))


def conform(lines: DataFrame, keep_source_file: bool = True) -> DataFrame:
    """Convert the 50 delivered text fields of ``lines`` to their declared types.

    One ``select`` of built-in expressions, so the whole conversion stays inside one generated
    code stage. Rows are neither added nor dropped.
    """
    cols = [convert_value(F.col(c.name), c).alias(c.name) for c in SOURCE_COLUMNS]
    if keep_source_file:
        cols.append(F.col(SOURCE_FILE))
    return lines.select(*cols)
