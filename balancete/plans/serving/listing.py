"""Name search and pagination over the ranked summary.

A search term is a Perl-style regular expression that may match anywhere in the legal name. Matching
is case-insensitive (including non-ASCII letters) but accent-sensitive. Prefix a term with ``\\Q`` to
match it literally. Page numbers start at 1.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    when,
)

from balancete.functions.amounts import zero_if_null
from balancete.operators.ranking import top_n, with_position
from balancete.operators.search import (
    compile_term,
    is_valid_regex,
    matches_term,
    search_terms,
)
from balancete.operators.staging import stage
from balancete.operators.summary import (
    GROUP_COLUMNS,
    summarise_lines,
    summary_sort_order,
)
from balancete.plans.inputs import load_lines_and_insurers, load_serving_summary
from balancete.sinks.background import in_background
from balancete.sinks.outputs import Outputs
from balancete.sources.tables import read_table

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100


def get_listing_page(
    summary: DataFrame,
    page: int = 1,
    limit: int = DEFAULT_PAGE_SIZE,
    search: str | None = None,
) -> DataFrame:
    """Return one page as a single row of ``data`` and ``meta``. Raises ``ValueError`` for an invalid request.

    Each task keeps only the rows up to the end of the page. For many requests or deep pagination,
    use :func:`build_responses`.
    """
    if page < 1 or not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"Pages count from 1 and hold 1 to {MAX_PAGE_SIZE} rows.")
    if search and not compile_term(search):
        raise ValueError(f"{search!r} is not a regular expression.")
    matches = (
        summary.filter(matches_term(col("razao_social"), search)) if search else summary
    )
    total = matches.count()
    page_rows = (
        matches.orderBy(*_listing_sort_order(summary))
        .offset(min((page - 1) * limit, total))
        .limit(limit)
    )
    meta = _pagination_meta(lit(total).cast("bigint"), lit(page), lit(limit))
    return top_n(page_rows, _listing_sort_order(summary), limit).agg(
        _collect_page_rows(summary.columns), meta
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults to the listing requests and flag the valid ones as ``accepted``."""
    with_defaults = requests.select(
        "request_id",
        coalesce("page_no", lit(1)).alias("page"),
        coalesce("page_size", lit(DEFAULT_PAGE_SIZE)).alias("page_limit"),
        coalesce("search_term", lit("")).alias("term"),
    )
    in_range = expr(f"page >= 1 AND page_limit BETWEEN 1 AND {MAX_PAGE_SIZE}")
    return stage(
        with_defaults.withColumn("accepted", in_range & is_valid_regex(col("term")))
    )


def build_responses(summary: DataFrame, validated_requests: DataFrame) -> DataFrame:
    """Build one response per request, with ``request_id``, ``accepted`` and the page's ``data`` and ``meta``.

    Each distinct term is searched and ranked once, however many requests use it. Pages are then
    fetched by joining on row position, so a deep page costs no more than the first.
    """
    accepted_requests = validated_requests.filter("accepted")
    matches = with_position(
        search_terms(summary, "razao_social", accepted_requests),
        _listing_sort_order(summary),
        within=["term"],
    )
    match_counts = matches.groupBy("term").count()

    positions = expr(
        "explode(sequence((page - 1L) * page_limit + 1, bigint(page) * page_limit)) AS position"
    )
    pages = (
        accepted_requests.select("term", "page", "page_limit")
        .distinct()
        .select("*", positions)
        .join(matches, ["term", "position"])
        .groupBy("term", "page", "page_limit")
        .agg(_collect_page_rows(summary.columns))
    )
    meta = _pagination_meta(
        when(col("accepted"), zero_if_null("count")), col("page"), col("page_limit")
    )
    return (
        validated_requests.join(match_counts, "term", "left")
        .join(pages, ["term", "page", "page_limit"], "left")
        .select("request_id", "accepted", coalesce("data", array()).alias("data"), meta)
    )


def listing_requests(
    spark: SparkSession,
    data_dir: str,
    page: int | None,
    limit: int | None,
    search: str | None,
) -> DataFrame:
    """Return a single request with id 0 if any option is given, and otherwise the ``listing_requests`` table."""
    if (page, limit, search) == (None, None, None):
        return read_table(spark, data_dir, "listing_requests")
    options = lit(page).cast("int"), lit(limit).cast("int"), lit(search).cast("string")
    return (
        spark.range(1)
        .select("id", *options)
        .toDF("request_id", "page_no", "page_size", "search_term")
    )


def _listing_sort_order(summary: DataFrame) -> list[Column | str]:
    """Return the summary's sort order with the metrics as tiebreakers, as filling nulls can duplicate a name and state."""
    return [
        *summary_sort_order(),
        *(
            column
            for column in summary.columns
            if column not in (*GROUP_COLUMNS, "total_despesas")
        ),
    ]


def _collect_page_rows(columns: list[str]) -> Column:
    """Aggregate the rows of one page into the ``data`` array, ordered by position."""
    return sort_array(collect_list(struct("position", struct(*columns).alias("row"))))[
        "row"
    ].alias("data")


def _pagination_meta(total: Column, page: Column, limit: Column) -> Column:
    fields = (
        total.alias("total"),
        page.alias("page"),
        limit.alias("limit"),
        _page_count(total, limit),
    )
    return struct(*fields).alias("meta")


def _page_count(total: Column, limit: Column) -> Column:
    return ceil(try_divide(total, limit)).alias("pages_total")


def insurer_listing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    page: int | None = None,
    limit: int | None = None,
    search: str | None = None,
) -> DataFrame:
    """Process all listing requests and return one row per item on each requested page.

    Reads the summary from the export in ``export_dir`` if given, and otherwise exports it first.
    Passing ``page``, ``limit`` or ``search`` runs a single request instead of the requests table.
    """
    outputs = Outputs(spark, output_dir)
    with in_background(spark) as submit:
        validation_future = submit(
            validate_requests, listing_requests(spark, data_dir, page, limit, search)
        )
        summary = load_serving_summary(spark, data_dir, outputs, export_dir)
    return write_responses(summary, validation_future.result(), outputs)


def write_responses(
    summary: DataFrame, validated_requests: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write one JSON response per request to ``answers`` and return one row per response item.

    A rejected request or an empty page produces a single row with item 0.
    """
    responses = outputs.write_json(
        "answers", build_responses(summary, validated_requests)
    )
    items = responses.select("*", posexplode_outer("data").alias("index", "row"))
    return items.selectExpr(
        "request_id",
        "coalesce(index + 1, 0) AS item",
        "accepted",
        "meta.page",
        "meta.limit AS page_limit",
        "meta.total",
        "meta.pages_total",
        "row.*",
    )


def build_page_documents(
    summary: DataFrame, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate the whole summary into one document per ``page``, with its ``data`` and ``meta``."""
    ranked = with_position(summary, summary_sort_order())
    pages = ranked.groupBy(expr(f"(position - 1) div {limit:d} + 1 AS page")).agg(
        _collect_page_rows(summary.columns)
    )
    meta = struct(
        "total", lit(limit).alias("limit"), _page_count(col("total"), lit(limit))
    )
    return pages.withColumn("total", ranked.agg(count("*")).scalar()).select(
        "page", "data", meta.alias("meta")
    )


def listing_pages_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute the ranked summary's pages of ten rows and write them to ``pages`` as JSON."""
    totals = summarise_lines(*load_lines_and_insurers(spark, data_dir)).select(
        *GROUP_COLUMNS, "total_despesas"
    )
    return Outputs(spark, output_dir).write_json("pages", build_page_documents(totals))
