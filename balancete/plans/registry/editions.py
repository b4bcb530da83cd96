"""Current master records and their change history across registry editions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    sort_array,
    struct,
    when,
)

from balancete.functions.amounts import sum_amounts
from balancete.operators.cleaning import aggregate_expenses_by_insurer
from balancete.operators.registry import ATTRIBUTE_COLUMNS, build_master_records
from balancete.plans.inputs import load_lines_and_insurers
from balancete.sinks.outputs import Outputs
from balancete.sources.tables import read_table


def registry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the current registry into one master record per insurer, with its source row count."""
    return build_master_records(
        read_table(spark, data_dir, "registry_rows"), count("*").alias("source_rows")
    )


def _with_edition_dates(df: DataFrame, editions: DataFrame) -> DataFrame:
    """Add ``dates``, a sorted array of all edition dates. It stays small, with at most one entry per day."""
    return df.withColumn(
        "dates", editions.agg(sort_array(collect_set("edition_date"))).scalar()
    )


def _with_adjacent_editions(editions: DataFrame) -> DataFrame:
    """Return each insurer's ``record`` per edition, with columns describing the previous and next editions.

    ``earlier`` is the insurer's record in the previous edition, or null if it wasn't listed there.
    ``is_last`` is true if there is no ``next_edition`` or the insurer is missing from it.
    """
    records = _with_edition_dates(
        build_master_records(editions, within=["edition_date"]), editions
    ).select(
        "registro_ans",
        "edition_date",
        struct(*ATTRIBUTE_COLUMNS).alias("record"),
        expr("int(array_position(dates, edition_date)) AS edition_no"),
        expr("get(dates, int(array_position(dates, edition_date))) AS next_edition"),
    )
    window = Window.partitionBy("registro_ans").orderBy("edition_date")
    edition_no = col("edition_no")
    return records.withColumns(
        {
            "earlier": when(
                lag(edition_no).over(window) == edition_no - 1,
                lag("record").over(window),
            ),
            "is_last": ~lead(edition_no).over(window).eqNullSafe(edition_no + 1),
        }
    )


def build_version_history(editions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per insurer and run of consecutive editions with the same attributes.

    ``valid_to`` is exclusive, and null for a version that is still current in the latest edition.
    """
    running_window = Window.partitionBy("registro_ans").orderBy("edition_date")
    version_no = (
        count_if(expr("NOT earlier <=> record")).over(running_window).cast("int")
    )
    return (
        _with_adjacent_editions(editions)
        .withColumn("version_no", version_no)
        .groupBy("registro_ans", "version_no", "record")
        .agg(
            F.min("edition_date").alias("valid_from"),
            max_by("next_edition", "edition_date").alias("valid_to"),
        )
        .select("registro_ans", "version_no", "valid_from", "valid_to", "record.*")
    )


def registry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each insurer's version history to the ``registry_history`` table."""
    history = build_version_history(read_table(spark, data_dir, "registry_editions"))
    return Outputs(spark, output_dir).write_table("registry_history", history)


def diff_editions(editions: DataFrame) -> DataFrame:
    """Return one row per change between consecutive editions: an added insurer, a removed one or an updated attribute."""

    def change_sql(
        condition: str,
        date_column: str,
        kind: str,
        old: str = "string(NULL)",
        new: str = "string(NULL)",
    ) -> str:
        fields = f"{date_column} AS changed_on, '{kind}' AS change_kind, {old} AS old_value, {new} AS new_value"
        return f"IF({condition}, struct({fields}), NULL)"

    change_exprs = [
        change_sql("earlier IS NULL AND edition_no > 1", "edition_date", "entered"),
        change_sql("is_last AND next_edition IS NOT NULL", "next_edition", "left"),
    ]
    for column in ATTRIBUTE_COLUMNS:
        old, new = f"earlier.{column}", f"record.{column}"
        change_exprs.append(
            change_sql(
                f"earlier IS NOT NULL AND NOT {old} <=> {new}",
                "edition_date",
                column,
                old,
                new,
            )
        )
    return (
        _with_adjacent_editions(editions)
        .selectExpr(
            "registro_ans", f"inline(array_compact(array({', '.join(change_exprs)})))"
        )
        .selectExpr(
            "changed_on AS edition_date",
            "registro_ans",
            "change_kind",
            "old_value",
            "new_value",
        )
    )


def registry_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive registry editions."""
    return diff_editions(read_table(spark, data_dir, "registry_editions"))


def expenses_by_current_and_historical_state(
    lines: DataFrame, insurers: DataFrame, editions: DataFrame
) -> DataFrame:
    """Aggregate expenses by the insurer's current state and by its state as of the publication date.

    The effective edition is resolved per insurer and day, which turns the as-of join into an
    equi-join.
    """
    daily_expenses = aggregate_expenses_by_insurer(
        lines,
        insurers,
        count("*").alias("lines"),
        sum_amounts("valor").alias("total"),
        by=[expr("date(published_at) AS day")],
    )
    expenses_with_edition = _with_edition_dates(daily_expenses, editions).selectExpr(
        "registro_ans",
        "uf AS uf_now",
        "lines",
        "total",
        "array_max(filter(dates, d -> d <= day)) AS edition_date",
    )
    historical_states = build_master_records(
        editions, within=["edition_date"]
    ).selectExpr("edition_date", "registro_ans", "uf AS uf_then", "true AS listed")
    return (
        expenses_with_edition.join(
            historical_states, ["edition_date", "registro_ans"], "left"
        )
        .fillna({"listed": False})
        .groupBy("edition_date", "listed", "uf_then", "uf_now")
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("registro_ans").alias("insurers"),
            sum_amounts("total").alias("total"),
        )
    )


def expenses_as_of_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expenses by state between the point-in-time registry and the current one."""
    editions = read_table(spark, data_dir, "registry_editions")
    return expenses_by_current_and_historical_state(
        *load_lines_and_insurers(spark, data_dir), editions
    )
