"""Parse and validate the lines of external labelled CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_replace, split, when

from kerbside.domain import ACCIDENTS, FEATURES, LABEL
from kerbside.operators.rows import block_filter_pushdown
from kerbside.sources.text_files import CSV_HEADER

_COLUMNS = (*FEATURES, LABEL)
_FIELD = '(?:[+-]?[0-9]++|"[+-]?[0-9]++")'

# Any line may start with a byte-order mark and end with a carriage return.
_DATA_LINE = rf"\A\ufeff?{_FIELD}(?:,{_FIELD}){{{len(_COLUMNS) - 1}}}\r?\z"
_HEADER_OR_BLANK = rf"\A\ufeff?(?:{CSV_HEADER})?\r?\z"


def parse_dataset_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into ten values and an `accepted` flag, skipping headers and blank lines.

    A line is accepted if it holds ten 32-bit integers and the last is a valid class label. Rejected
    lines have null values and keep their raw text in `line`. Lines are parsed independently, so an
    unclosed quote cannot corrupt other records.
    """
    line = col("line")
    cleaned_line = regexp_replace(line, r'[\ufeff"\r]', "")
    fields = when(line.rlike(_DATA_LINE), split(cleaned_line, ","))
    cast_exprs = (
        f"try_cast(fields[{i}] AS int) AS {name}" for i, name in enumerate(_COLUMNS)
    )
    parsed_df = (
        lines_df.filter(~line.rlike(_HEADER_OR_BLANK))
        .withColumn("fields", fields)
        .selectExpr(*lines_df.columns, *cast_exprs)
    )
    return (
        block_filter_pushdown(parsed_df, _COLUMNS)
        .withColumn("accepted", ACCIDENTS.is_usable())
        .withColumns({name: expr(f"if(accepted, {name}, NULL)") for name in _COLUMNS})
        .withColumn("line", expr("if(accepted, NULL, line)"))
    )
