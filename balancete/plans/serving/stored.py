"""Serving the dashboard from an existing summary export."""

from pyspark.sql import DataFrame, SparkSession

from balancete.plans.inputs import load_serving_summary
from balancete.plans.serving.dashboard import write_statistics
from balancete.plans.serving.listing import (
    listing_requests,
    validate_requests,
    write_responses,
)
from balancete.sinks.background import in_background
from balancete.sinks.outputs import Outputs


def stored_summary_serving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    page: int | None = None,
    limit: int | None = None,
    search: str | None = None,
) -> DataFrame:
    """Serve listing requests and statistics from a stored export, without reading facts or statements.

    The export is read from ``export_dir``, which defaults to ``data_dir``. It is not modified; nulls
    are filled on read. Passing ``page``, ``limit`` or ``search`` runs a single request instead of the
    requests table. Writes the ``answers`` and ``statistics`` JSON documents and returns their contents
    as rows in three sections: ``page``, ``state`` and ``total``.
    """
    outputs = Outputs(spark, output_dir)
    summary = load_serving_summary(spark, data_dir, outputs, export_dir or data_dir)
    with in_background(spark) as submit:
        statistics_future = submit(write_statistics, summary, outputs)
        validated_requests = validate_requests(
            listing_requests(spark, data_dir, page, limit, search)
        )
        items = write_responses(summary, validated_requests, outputs)
    statistics = statistics_future.result()

    pages = items.selectExpr(
        "'page' AS section", "request_id", "item", "total AS matches", *summary.columns
    )
    states = statistics.selectExpr(
        "'state' AS section", "position AS item", "uf", "total_uf AS total_despesas"
    )
    grand_total = statistics.limit(1).selectExpr(
        "'total' AS section", "0 AS item", "total_geral AS total_despesas"
    )
    totals = states.filter("item > 0").unionByName(
        grand_total, allowMissingColumns=True
    )
    return pages.unionByName(totals, allowMissingColumns=True)
