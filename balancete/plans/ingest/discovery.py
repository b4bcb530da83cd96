"""Discovery of the files listed on the portals and selection of those to ingest."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
)

from balancete.operators.staging import stage
from balancete.sources.archives import inspect_archives
from balancete.sources.portals import (
    find_archive_links,
    links_ending,
    open_newest,
    pages_with_link_targets,
    find_registry_links,
)
from balancete.sources.tables import read_table


def extract_links(
    listings: DataFrame, suffixes: tuple[str, ...] = ("zip", "csv")
) -> DataFrame:
    """Return one row per link ending in one of ``suffixes``, numbered per page and suffix in document order."""
    links_map = map_from_arrays(
        lit(list(suffixes)), array(*map(links_ending, suffixes))
    )
    links_by_suffix = pages_with_link_targets(listings).select(
        "url", explode(links_map).alias("suffix", "links")
    )
    indexed_links = links_by_suffix.select(
        "url", "suffix", posexplode("links").alias("index", "link")
    )
    return indexed_links.selectExpr("url", "suffix", "index + 1 AS position", "link")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archive and CSV links from all successfully fetched pages."""
    return extract_links(read_table(spark, data_dir, "portal_listings"))


def preferred_registry_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's registry link, the rule that selected it and the number of candidate CSV links."""
    return find_registry_links(read_table(spark, data_dir, "portal_listings"))


def latest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's three latest usable archives from its three latest year folders."""
    listings = read_table(spark, data_dir, "portal_listings")
    files = read_table(spark, data_dir, "portal_files")
    inspected = open_newest(
        find_archive_links(listings),
        files,
        lambda archives: stage(inspect_archives(archives)),
    )
    recency_rank = row_number().over(Window.partitionBy("site").orderBy("age"))
    return inspected.filter("outcome = 'usable'").select(
        "site", recency_rank.alias("slot"), "link", "member"
    )
