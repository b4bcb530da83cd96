"""End-to-end batch pipelines, from source files to exports. A rerun overwrites its outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from balancete.operators.cleaning import (
    build_known_insurer_lookup,
    typed_lines,
    with_cnpj_flag,
)
from balancete.operators.lookup import Lookup
from balancete.operators.ranking import with_position
from balancete.operators.registry import build_master_records
from balancete.operators.staging import stage
from balancete.operators.summary import summarise_expenses, summary_sort_order
from balancete.plans.inputs import load_current_insurers
from balancete.sinks.background import in_background
from balancete.sinks.exports import (
    CONSOLIDATED_HEADER,
    export_consolidated,
    export_summary,
)
from balancete.sinks.folders import scratch_scope
from balancete.sinks.outputs import Outputs
from balancete.sources.archives import unpack_archives
from balancete.sources.headed_csv import split_into_blocks
from balancete.sources.portals import find_archive_links, open_newest, extract_site
from balancete.sources.registry_files import (
    find_registry_files,
    read_registry_records,
    find_unreadable_registries,
)
from balancete.sources.statements import (
    find_skipped_archives,
    find_skipped_files,
    read_statement_records,
)
from balancete.sources.tables import read_statement_files, read_table


def run_from_portals(
    listings: DataFrame,
    files: DataFrame,
    outputs: Outputs,
    years: int = 3,
    archives_per_site: int = 3,
) -> DataFrame:
    """Consolidate each site's latest archives against its own registry; see :func:`portal_to_exports`."""
    with scratch_scope(), in_background(files.sparkSession) as submit:
        blocks_future = submit(
            open_newest,
            find_archive_links(listings, years),
            files,
            unpack_archives,
            archives_per_site,
        )
        registries = stage(find_registry_files(listings, files))
        insurers = build_master_records(
            read_registry_records(registries), within=["site"], order="place"
        )
        insurer_lookup = build_known_insurer_lookup(
            with_cnpj_flag(insurers), within=["site"]
        )
        blocks = blocks_future.result()
        submit(
            lambda: outputs.write_table(
                "skipped", _build_skip_report(listings, registries, blocks)
            )
        )
        expenses = _write_expenses(
            read_statement_records(blocks, "site"),
            insurer_lookup,
            outputs,
            within=["site"],
        )
    return _write_exports(expenses, outputs, within=["site"], compressed_copy=True)


def _write_expenses(
    records: DataFrame, insurer_lookup: Lookup, outputs: Outputs, within: Sequence[str]
) -> DataFrame:
    """Write the ``expenses`` table from statement records, parsing the source text only once."""
    lines = (
        typed_lines(records, "valor_txt")
        .filter("valor > 0")
        .select(*within, "registro_ans", "valor")
    )
    enriched = insurer_lookup.join(
        lines if insurer_lookup.is_broadcast else stage(lines)
    )
    return outputs.write_table(
        "expenses", enriched.select(*within, *CONSOLIDATED_HEADER, "cnpj_valido")
    )


def _write_exports(
    expenses: DataFrame, outputs: Outputs, within: Sequence[str], compressed_copy: bool
) -> DataFrame:
    """Write the exports and return the ranked summary."""
    with in_background(expenses.sparkSession) as submit:
        submit(export_consolidated, outputs, expenses, compressed_copy)
        ranked = with_position(
            summarise_expenses(expenses, within), summary_sort_order(), within
        )
        export_summary(outputs, ranked.orderBy(*summary_sort_order(), *within))
    return ranked


def _build_skip_report(
    listings: DataFrame, registries: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Report skipped inputs as rows of ``kind`` (site, archive or file), ``site``, ``link`` and ``reason``."""
    sites = listings.select(extract_site("url").alias("site")).dropna().distinct()
    sites_without_page = sites.join(registries, "site", "anti").withColumn(
        "reason", lit("no_registry_page")
    )
    usable_blocks = blocks.filter("outcome = 'usable'")
    sites_without_archive = sites.join(
        usable_blocks.select("site").distinct(), "site", "anti"
    )
    skipped_sites = (
        find_unreadable_registries(registries)
        .unionByName(sites_without_page, allowMissingColumns=True)
        .unionByName(
            sites_without_archive.withColumn("reason", lit("no_archive")),
            allowMissingColumns=True,
        )
    )
    return (
        skipped_sites.selectExpr("'site' AS kind", "site", "link", "reason")
        .union(
            blocks.filter("outcome != 'usable'").selectExpr(
                "'archive'", "site", "link", "outcome"
            )
        )
        .union(
            find_skipped_archives(usable_blocks, "site", "link").selectExpr(
                "'file'", "site", "link", "outcome"
            )
        )
    )


def portal_to_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from fetched portal pages and files to exports, and return each site's ranking.

    Sites are processed in parallel, and an unreadable site doesn't block the others. Writes
    the ``expenses`` table, the consolidated export with its gzip copy, the summary export, and
    the ``skipped`` report. The exports include the site as their last column.
    """
    listings = read_table(spark, data_dir, "portal_listings")
    files = read_table(spark, data_dir, "portal_files")
    return run_from_portals(listings, files, Outputs(spark, output_dir))


def run_from_files(
    files: DataFrame, insurers: DataFrame, outputs: Outputs
) -> DataFrame:
    """Consolidate statement files, such as those from ``list_folder``, and return the ranked summary."""
    with scratch_scope(), in_background(files.sparkSession) as submit:
        submit(outputs.write_table, "skipped_files", find_skipped_files(files))
        records = read_statement_records(split_into_blocks(files), "file_path")
        expenses = _write_expenses(
            records,
            build_known_insurer_lookup(with_cnpj_flag(insurers)),
            outputs,
            within=[],
        )
    return _write_exports(expenses, outputs, within=[], compressed_copy=False)


def extracted_files_to_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from extracted statement files to exports, and return the ranked summary.

    Writes the ``expenses`` table, both CSV exports and the ``skipped_files`` report.
    """
    files = read_statement_files(spark, data_dir)
    return run_from_files(
        files, load_current_insurers(spark, data_dir), Outputs(spark, output_dir)
    )
