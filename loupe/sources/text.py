"""Readers and line parsers for whitespace-delimited text and CSV.

The line parsers are stricter than Spark's CSV reader, which tolerates stray quotes and pads short
lines. They keep every line and flag whether it is well formed, so that bad input can be quarantined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract_all, when
from pyspark.sql.types import StructField, StructType

from loupe.functions.numeric import parse_decimal, parse_digits
from loupe.functions.sql import any_of, quote_identifier, quote_identifiers
from loupe.operators.cleaning import nullify_sentinels
from loupe.operators.ordering import add_row_id

# A field is either fully double-quoted or contains no quotes. Possessive quantifiers prevent backtracking,
# which keeps matching linear in the line length.
_WHITESPACE_FIELD_PATTERN = r'(?:"[^"]*+"|[^ \t"]++)'
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# Maximum number of digits that cannot overflow each integer type.
_MAX_DIGITS = {"int": 9, "bigint": 18}


def split_whitespace_lines(
    lines: DataFrame, text_col: str, columns: Sequence[str]
) -> DataFrame:
    """Split lines on runs of spaces or tabs, adding ``well_formed`` and one string column per field.

    Quoted fields keep their inner whitespace. A line with a stray quote or the wrong number of fields is
    malformed, and all of its fields are NULL.
    """
    line = col(quote_identifier(text_col))
    line_pattern = rf"\A[ \t]*+{_WHITESPACE_FIELD_PATTERN}(?:[ \t]++{_WHITESPACE_FIELD_PATTERN}){{{len(columns) - 1}}}[ \t]*+\z"
    tokens = when(
        line.rlike(line_pattern),
        regexp_extract_all(line, lit(_WHITESPACE_FIELD_PATTERN), 0),
    )
    return _tokens_to_columns(lines, tokens, columns)


def split_csv_lines(
    lines: DataFrame, text_col: str, columns: Sequence[str]
) -> DataFrame:
    """Like :func:`split_whitespace_lines`, but for comma-separated fields with quotes escaped by doubling."""
    line = concat(lit(","), quote_identifier(text_col))
    line_pattern = rf"\A(?:,{_CSV_FIELD_PATTERN}){{{len(columns)}}}\z"
    tokens = when(
        line.rlike(line_pattern),
        regexp_extract_all(line, lit(f",({_CSV_FIELD_PATTERN})"), 1),
    )
    return _tokens_to_columns(lines, tokens, columns)


def parse_csv_lines(
    lines: DataFrame, text_col: str, schema: str, na_values: Sequence[str] = ("", "NA")
) -> DataFrame:
    """Parse CSV lines against a schema of string, double, int and bigint columns, and add a ``status`` column.

    ``status`` is ``bad_shape`` for a malformed line, ``bad_number`` if a numeric field is not a plain number
    (the field becomes NULL), and ``ok`` otherwise.
    """
    parsed_schema = StructType.fromDDL(schema)
    numeric_fields = [
        field for field in parsed_schema if field.dataType.simpleString() != "string"
    ]
    tokens = nullify_sentinels(
        split_csv_lines(lines, text_col, parsed_schema.names),
        na_values,
        parsed_schema.names,
    )
    typed_columns = {
        field.name: quote_identifier(f"_typed_{field.name}") for field in numeric_fields
    }
    bad_number = any_of(
        f"{quote_identifier(name)} IS NOT NULL AND {value} IS NULL"
        for name, value in typed_columns.items()
    )
    return tokens.withColumns(
        {f"_typed_{field.name}": _parse_number(field) for field in numeric_fields}
    ).selectExpr(
        *quote_identifiers(lines.columns),
        f"CASE WHEN NOT well_formed THEN 'bad_shape' WHEN {bad_number} THEN 'bad_number' ELSE 'ok' END AS status",
        *(
            f"{typed_columns.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in parsed_schema.names
        ),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)``, with 1-based line numbers per file.

    Large files are still read in parallel. Line order is restored from the offsets of the input splits.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "value AS line_text",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place_in_split",
    )
    numbered = add_row_id(
        lines, ["split_start", "place_in_split"], ["file_name"], "line_no"
    )
    return numbered.select("file_name", "line_no", "line_text")


def read_whitespace_table(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read headerless whitespace-delimited files as ``(line_text, well_formed, columns...)``."""
    return split_whitespace_lines(
        spark.read.text(path).toDF("line_text"), "line_text", columns
    )


def read_csv(
    spark: SparkSession,
    path: str,
    na_values: Sequence[str] = ("NA",),
    names: Sequence[str] | None = None,
    schema: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header line. ``names`` renames the columns by position.

    With a ``schema``, columns are matched by position and a value of the wrong type fails the job. Without
    one, types are inferred in an extra pass, which recognises only the first of the ``na_values``. Quoted line
    breaks require ``multi_line``, which makes files non-splittable.
    """
    reader = spark.read.options(
        header=True, escape='"', multiLine=multi_line, mode="FAILFAST"
    )
    if schema is None:
        inferred = reader.csv(
            path, inferSchema=True, nullValue=na_values[0] if na_values else ""
        )
        df = nullify_sentinels(inferred, na_values)
    else:
        parsed_schema = StructType.fromDDL(schema)
        string_schema = ", ".join(
            f"{name} string" for name in quote_identifiers(parsed_schema.names)
        )
        df = nullify_sentinels(reader.csv(path, string_schema), na_values).selectExpr(
            *(
                f"CAST({quote_identifier(f.name)} AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
                for f in parsed_schema
            )
        )
    return df.toDF(*names) if names else df


def _tokens_to_columns(
    lines: DataFrame, tokens: Column, columns: Sequence[str]
) -> DataFrame:
    def unquote(token: str) -> str:
        return f"""IF(startswith({token}, '"'), replace(substr({token}, 2, length({token}) - 2), '""', '"'), {token})"""

    return lines.withColumn("_tokens", tokens).selectExpr(
        *quote_identifiers(lines.columns),
        "_tokens IS NOT NULL AS well_formed",
        *(
            f"{unquote(f'_tokens[{index}]')} AS {quote_identifier(name)}"
            for index, name in enumerate(columns)
        ),
    )


def _parse_number(field: StructField) -> Column:
    type_name = field.dataType.simpleString()
    if type_name == "double":
        return parse_decimal(field.name)
    if type_name in _MAX_DIGITS:
        return parse_digits(field.name, _MAX_DIGITS[type_name]).cast(type_name)
    raise ValueError(f"Cannot parse {field.name} as {type_name}.")
