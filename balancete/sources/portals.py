"""Discover files on open-data portals from their fetched directory listings.

Each site's base URL contains ``operadoras/``, which links to registry files, and
``demonstracoes/``, which links to one folder of statement archives per year. A page's links are
kept in an array column, so selecting among them needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    regexp_substr,
    row_number,
    sort_array,
    struct,
)

from balancete.functions.amounts import zero_if_null
from balancete.functions.html import anchor_targets, links_with_suffix
from balancete.operators.lookup import Lookup
from balancete.operators.staging import evaluate_once, stage

REGISTRY_FOLDER = "operadoras/"
STATEMENTS_FOLDER = "demonstracoes/"

# URL keywords that distinguish the registry file from other CSV files.
REGISTRY_KEYWORDS = ("relatorio", "cadop")


def extract_site(page_url: Column | str) -> Column:
    """Extract the site's base URL from a registry or statements page URL; null for any other page."""
    return regexp_substr(
        page_url, lit(rf"(?s)\A.*/(?=(?:{REGISTRY_FOLDER}|{STATEMENTS_FOLDER})\z)")
    )


def pages_with_link_targets(listings: DataFrame) -> DataFrame:
    """Return each page's ``url`` and array of link ``targets``, which is null if the request failed."""
    targets = anchor_targets(expr("IF(http_status = 200, html, NULL)"))
    return evaluate_once(listings, targets=targets).select("url", "targets")


def links_ending(suffix: str) -> Column:
    """Return the array of links to files with ``suffix``, for a row of :func:`pages_with_link_targets`."""
    return links_with_suffix(col("url"), col("targets"), suffix)


def select_downloads(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``url``, ``extra_columns`` and ``file_bytes``, which is null unless the request succeeded."""
    return files.selectExpr(
        "url", *extra_columns, "IF(http_status = 200, file_bytes, NULL) AS file_bytes"
    )


def select_archive_downloads(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply :func:`select_downloads` to the files whose URL ends in ``.zip`` (case-insensitive)."""
    return select_downloads(
        files.filter(col("url").rlike(r"(?i)\.zip\z")), *extra_columns
    )


def with_file_bytes(links: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``file_bytes`` for each ``link``; null if the download failed or was never attempted.

    The links are broadcast to avoid shuffling the file contents, which are shuffled only if there
    are too many links to broadcast.
    """
    link_lookup = Lookup(links, "link")
    contents = select_downloads(files).withColumnRenamed("url", "link")
    unmatched_links = link_lookup.rows.join(contents.select("link"), "link", "anti")
    return (
        link_lookup.join(contents)
        .unionByName(unmatched_links, allowMissingColumns=True)
        .select(*links.columns, "file_bytes")
    )


def find_registry_links(listings: DataFrame) -> DataFrame:
    """Return each site's registry link: the first CSV link with a keyword, else the first CSV link, else null."""
    pages = evaluate_once(
        _filter_folder_pages(listings, REGISTRY_FOLDER), links=links_ending("csv")
    )
    keyword_match = get(
        F.filter(
            "links", lambda link: link.rlike(f"(?i){'|'.join(REGISTRY_KEYWORDS)}")
        ),
        0,
    )
    return pages.select(
        "site",
        coalesce(keyword_match, get("links", 0)).alias("link"),
        keyword_match.isNotNull().alias("by_keyword"),
        zero_if_null(array_size("links")).cast("bigint").alias("candidates"),
    )


def find_archive_links(listings: DataFrame, years: int = 3) -> DataFrame:
    """Return the ZIP links in each site's latest year folders as ``site``, ``link`` and ``age``.

    ``age`` is a sort key that orders a site's links from newest to oldest by folder and file name.
    Folders and links are not deduplicated.
    """
    year_folders = F.filter("targets", lambda target: target.rlike(r"\A/*[0-9]+/*\z"))
    latest_year_folders = F.slice(sort_array(year_folders, asc=False), 1, years)
    folders = (
        _filter_folder_pages(listings, STATEMENTS_FOLDER)
        .select(
            "site", "url", posexplode(latest_year_folders).alias("folder_no", "folder")
        )
        .select("site", "folder_no", concat("url", "folder").alias("url"))
    )
    year_pages = pages_with_link_targets(
        listings.filter(col("url").rlike(r"[0-9]/*\z"))
    )
    sorted_zip_links = sort_array(links_ending("zip"), asc=False)
    links = year_pages.select(
        "url", posexplode(sorted_zip_links).alias("link_no", "link")
    )
    return folders.join(links, "url").select(
        "site", "link", struct("folder_no", "link_no").alias("age")
    )


def open_newest(
    links: DataFrame,
    files: DataFrame,
    open_archives: Callable[[DataFrame], DataFrame],
    count: int = 3,
) -> DataFrame:
    """Open each site's archives from :func:`find_archive_links`, newest first, until ``count`` are usable.

    ``open_archives`` inspects or unpacks archives and stages the result. The newest ``count`` archives
    per site are opened without repartitioning. Only for sites with too few usable archives are the
    older ones repartitioned by site and tried sequentially as fallbacks.
    """
    ranked_links = stage(
        links.withColumn(
            "age", row_number().over(Window.partitionBy("site").orderBy("age"))
        )
    )
    latest_archives = open_archives(
        with_file_bytes(ranked_links.filter(col("age") <= count), files)
    )
    failure_counts = (
        latest_archives.filter("outcome != 'usable'").groupBy("site").count()
    )
    quotas = failure_counts.select(
        "site", struct(col("site").alias("owner"), "count").alias("quota")
    )
    fallback_archives = with_file_bytes(
        ranked_links.filter(col("age") > count).join(quotas, "site"), files
    )
    return latest_archives.unionByName(
        open_archives(
            fallback_archives.repartition("site").sortWithinPartitions("site", "age")
        )
    )


def _filter_folder_pages(listings: DataFrame, folder: str) -> DataFrame:
    pages = pages_with_link_targets(listings.filter(col("url").endswith(f"/{folder}")))
    return pages.withColumn("site", extract_site("url"))
