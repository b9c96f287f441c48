"""Read and write the text interchange format for word models.

A file has five header lines followed by ``term;spam_count;ham_count`` lines. Files from other
systems can contain duplicate terms, in which case the last occurrence is used. Header values are
used as written and never recomputed from the terms.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.errors import ModelError
from mailsift.sources.files import HIDDEN_PREFIXES, Location
from mailsift.sources.tables import create_small_df
from mailsift.sources.text_files import write_text_files

# The header fields in file order.
PRIOR_FIELDS = ("p_ham", "p_spam")
SIZE_FIELDS = ("spam_terms", "ham_terms", "vocab_size")
HEADER_FIELDS = PRIOR_FIELDS + SIZE_FIELDS

SEPARATOR = ";"
MAX_COUNT = 10**18 - 1

_COUNT_PATTERN = "[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?"
_TERM_LINE_PATTERN = rf"\A[^{SEPARATOR}]++{SEPARATOR}{_COUNT_PATTERN}{SEPARATOR}{_COUNT_PATTERN}({SEPARATOR}|\z)"


def parse_header(files_df: DataFrame, lines: Column | str) -> DataFrame:
    """Parse the header fields from the ``lines`` array column and add ``header_problem``.

    Priors must be in (0, 1] and sizes must be positive. Missing or invalid fields are null.
    ``header_problem`` reports the first such field, and is null if the header is valid.
    """
    # The explode blocks predicate pushdown, so that a later filter on the fields cannot make Spark
    # split the text again.
    files_df = files_df.select("*", F.explode(F.array(lines)).alias("_lines"))
    fields = {
        name: (_parse_prior if name in PRIOR_FIELDS else _parse_size)(
            F.get("_lines", index)
        )
        for index, name in enumerate(HEADER_FIELDS)
    }
    errors = (
        F.expr(f"IF({name} IS NULL, 'invalid {name}', NULL)") for name in HEADER_FIELDS
    )
    parsed_df = files_df.withColumns(fields).drop("_lines")
    return parsed_df.withColumn("header_problem", F.coalesce(*errors))


def is_term_line() -> Column:
    """Return whether ``line`` starts with a term and two counts. Extra fields are ignored."""
    return F.col("line").rlike(_TERM_LINE_PATTERN)


def parse_term_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``term, spam_count, ham_count``, all null unless ``line`` is a term line."""
    return _split_fields(lines_df, F.when(is_term_line(), F.col("line")))


def term_lines(lines_df: DataFrame) -> DataFrame:
    """Filter to term lines and add ``term, spam_count, ham_count``."""
    return _split_fields(lines_df.filter(is_term_line()), F.col("line"))


def last_count_aggregates(order_by: Column | str) -> list[Column]:
    """Return aggregate expressions that select the counts from a term's last line."""
    return [
        F.max_by(name, order_by).alias(name) for name in ("spam_count", "ham_count")
    ]


def read_model_text(
    spark: SparkSession, path: str
) -> tuple[dict[str, float], DataFrame]:
    """Read a model file in parallel splits and return its header and deduplicated terms."""
    file = Location(spark, path)
    if file.name.startswith(HIDDEN_PREFIXES):
        raise ModelError(
            f"Spark takes {file.name} for a hidden file; rename the model file"
        )
    header_df = create_small_df(
        spark, [(file.first_lines(len(HEADER_FIELDS)),)], "lines array<string>"
    )
    header = parse_header(header_df, "lines").first()
    if header.header_problem:
        raise ModelError(f"the model file {path} is unusable: {header.header_problem}")

    # Each task reads its split in file order, so (split offset, row ID) gives a global line order.
    position = F.struct(
        F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
    )
    lines_df = spark.read.text(file.pattern).select(
        F.col("value").alias("line"), position.alias("place")
    )
    # Valid header lines have no separator, so they are filtered out with the other non-term lines.
    terms_df = term_lines(lines_df).groupBy("term").agg(*last_count_aggregates("place"))
    return {name: header[name] for name in HEADER_FIELDS}, terms_df


def write_model_text(
    header: Mapping[str, float], terms_df: DataFrame, path: str
) -> None:
    """Write a model file. An existing file is replaced only once the new one is complete."""
    target = Location(terms_df.sparkSession, path)
    header_text = "".join(
        f"{_format_decimal(header[name])}\n" for name in HEADER_FIELDS
    )
    lines_df = terms_df.filter("term != ''").select(F.lit(target.name), term_line())
    write_text_files(lines_df, target.parent, {target.name: header_text})


def term_line() -> Column:
    """Format a row's ``term, spam_count, ham_count`` as a term line."""
    return F.concat_ws(SEPARATOR, "term", "spam_count", "ham_count")


def format_header() -> Column:
    """Format a row's ``HEADER_FIELDS`` as header text, without a trailing newline."""
    priors = (
        F.regexp_replace(F.format_string("%.40f", name), r"(\.\d+?)0+$", "$1")
        for name in PRIOR_FIELDS
    )
    return F.concat_ws("\n", *priors, *SIZE_FIELDS)


def _split_fields(lines_df: DataFrame, line: Column) -> DataFrame:
    fields = (
        "_fields[0] term",
        "bigint(_fields[1]) spam_count",
        "bigint(_fields[2]) ham_count",
    )
    split_df = lines_df.withColumn("_fields", F.split(line, SEPARATOR, 4))
    return split_df.selectExpr("*", *fields).drop("_fields")


def _format_decimal(number: float) -> str:
    return format(Decimal(repr(number)), "f")


def _parse_prior(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}\z") & (value > 0) & (value <= 1), value
    )


def _parse_size(text: Column) -> Column:
    return F.when(text.rlike(rf"\A{_COUNT_PATTERN}\z"), F.nullifzero(text.cast("long")))
