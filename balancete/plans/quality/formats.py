"""Profile value formats in the raw statements to detect format drift before it corrupts totals."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, regexp_replace, struct

from balancete.functions.amounts import zero_if_null
from balancete.functions.periods import named_quarter
from balancete.operators.staging import evaluate_once, stage
from balancete.operators.totals import previous_quarter_value
from balancete.sources.tables import read_table

PROFILED_COLUMNS = (
    "data_txt",
    "reg_ans",
    "cd_conta_contabil",
    "vl_saldo_inicial",
    "vl_saldo_final",
)


def to_format_pattern(text: Column | str) -> Column:
    """Replace each run of ASCII digits with ``9`` and each run of ASCII letters with ``A``."""
    return regexp_replace(regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "A")


def profile_formats(raw_lines: DataFrame) -> DataFrame:
    """Return the line count, current and previous share, and an example per column, file quarter and pattern.

    ``shape`` holds the format pattern. ``previous_share`` is 0 for a new pattern, and null if the
    previous quarter has no lines.
    """
    grouped = _aggregate_patterns_per_batch(raw_lines).groupBy(
        "column_name", "quarter", "shape"
    )
    patterns = stage(
        grouped.agg(F.sum("lines").alias("lines"), F.min("example").alias("example"))
    )

    line_counts = patterns.groupBy("column_name", "quarter").agg(
        F.sum("lines").alias("size")
    )
    join_key = struct("column_name", "quarter").alias("cell")
    # Safe to broadcast: there are only five small rows per quarter.
    line_counts = broadcast(
        line_counts.select(
            join_key,
            "size",
            previous_quarter_value("size", "column_name").alias("previous_size"),
        )
    )
    previous_lines = zero_if_null(
        previous_quarter_value("lines", "column_name", "shape")
    )
    return (
        patterns.select("*", join_key)
        .join(line_counts, "cell")
        .select(
            "column_name",
            "quarter",
            "shape",
            "lines",
            expr("lines / size AS share"),
            (previous_lines / col("previous_size")).alias("previous_share"),
            "example",
        )
    )


def _aggregate_patterns_per_batch(raw_lines: DataFrame) -> DataFrame:
    """Pre-aggregate each Arrow batch to a ``lines`` count and minimum ``example`` per column, quarter and pattern.

    Spark would use a sort-based aggregate for a string minimum, sorting every value that a task reads.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            for name in PROFILED_COLUMNS:
                group_keys = ["quarter", f"{name}_shape"]
                groups = table.group_by(group_keys, use_threads=False).aggregate(
                    [([], "count_all"), (name, "min")]
                )
                groups = groups.select([*group_keys, "count_all", f"{name}_min"])
                renamed = groups.rename_columns(
                    ["quarter", "shape", "lines", "example"]
                )
                yield from renamed.append_column(
                    "column_name", pa.repeat(name, len(renamed))
                ).to_batches()

    pattern_columns = (
        to_format_pattern(name).alias(f"{name}_shape") for name in PROFILED_COLUMNS
    )
    dated_lines = evaluate_once(raw_lines, quarter=named_quarter("source_file"))
    with_patterns = dated_lines.select("quarter", *PROFILED_COLUMNS, *pattern_columns)
    return with_patterns.mapInArrow(
        aggregate_batches,
        "quarter date, shape string, lines bigint, example string, column_name string",
    )


def value_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of each quarter's dates, keys, account codes and amounts."""
    return profile_formats(read_table(spark, data_dir, "statement_lines"))
