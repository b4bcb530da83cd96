"""Re-export all jobs and register them by name for the CLI."""

from balancete.plans.consolidation.expenses import (
    consolidate_expenses,
    enrich_defaults,
    expense_summary,
)
from balancete.plans.consolidation.incremental import summary_incremental_refresh
from balancete.plans.consolidation.ledger import deliveries_to_ledger
from balancete.plans.consolidation.runs import (
    extracted_files_to_summary,
    portal_to_exports,
)
from balancete.plans.estimates.sketches import (
    approx_amount_quantiles,
    approx_distinct_insurers,
    approx_frequent_values,
)
from balancete.plans.filings.accounts import (
    account_rollup,
    balance_continuity,
    expense_revenue_ratio,
)
from balancete.plans.filings.oversight import (
    filing_punctuality,
    warehouse_reconciliation,
)
from balancete.plans.filings.restatements import latest_filings, restatement_deltas
from balancete.plans.filings.vintages import expense_vintages
from balancete.plans.ingest.archives import (
    archive_backfill,
    archive_inventory,
    zip_scan,
)
from balancete.plans.ingest.discovery import (
    latest_archives,
    page_links,
    preferred_registry_link,
)
from balancete.plans.ingest.files import (
    header_drift,
    registry_file_scan,
    statement_csv_scan,
    statement_file_gate,
)
from balancete.plans.ingest.recovery import statement_file_recovery
from balancete.plans.market.benchmarks import (
    above_average_streaks,
    clipped_benchmark,
    period_benchmarks,
)
from balancete.plans.market.index import expense_index
from balancete.plans.market.structure import (
    growth_decomposition,
    market_concentration,
    state_leaders,
    state_type_cube,
)
from balancete.plans.market.trends import (
    filing_gaps,
    quarter_growth,
    quarter_outliers,
    quarterly_summary,
)
from balancete.plans.models.anomalies import filing_anomaly_scores
from balancete.plans.models.classifiers import (
    account_group_classifier,
    insurer_type_classifier,
)
from balancete.plans.models.forecast import expense_forecast
from balancete.plans.models.peers import nearest_peers
from balancete.plans.models.segments import insurer_segments
from balancete.plans.quality.formats import value_format_profile
from balancete.plans.quality.integrity import (
    constraint_audit,
    orphan_audit,
    unmatched_keys,
)
from balancete.plans.quality.lines import (
    cleaning_reconciliation,
    duplicate_lines,
    parse_amounts,
    statement_periods,
)
from balancete.plans.quality.sampling import audit_sample
from balancete.plans.quality.tax_ids import (
    cnpj_audit,
    cnpj_conflicts,
    invalid_cnpj_exposure,
)
from balancete.plans.registry.editions import (
    expenses_as_of_registry,
    registry_dedup,
    registry_edition_changes,
    registry_history,
)
from balancete.plans.registry.linkage import (
    insurer_groups,
    registry_entity_resolution,
    similar_names,
)
from balancete.plans.serving.dashboard import (
    dashboard_stats,
    money_report,
    pareto_ranking,
    state_top10,
)
from balancete.plans.serving.listing import insurer_listing, listing_pages_export
from balancete.plans.serving.stored import stored_summary_serving
from balancete.plans.warehouse.delivery import (
    insurer_history_documents,
    packaged_export,
    summary_null_fill,
)
from balancete.plans.warehouse.loads import (
    bulk_load_expenses,
    bulk_load_insurers,
    warehouse_load_run,
)
from balancete.plans.warehouse.merges import refiling_merge, registry_upsert
from balancete.plans.warehouse.publish import (
    star_schema_publish,
    statements_to_rankings,
)
from balancete.plans.warehouse.rankings import above_average, growth_top5, state_top5
from balancete.streaming.archives import stream_archive_ingest
from balancete.streaming.expenses import stream_consolidate, stream_expense_summary
from balancete.streaming.filings import stream_daily_intake, stream_restated_totals
from balancete.streaming.reattribution import stream_registry_reattribution
from balancete.streaming.registry import stream_registry_current
from balancete.streaming.watch_list import stream_above_average

_ALL_JOBS = (
    enrich_defaults,
    consolidate_expenses,
    expense_summary,
    summary_incremental_refresh,
    portal_to_exports,
    extracted_files_to_summary,
    deliveries_to_ledger,
    archive_inventory,
    zip_scan,
    archive_backfill,
    page_links,
    preferred_registry_link,
    latest_archives,
    statement_csv_scan,
    statement_file_gate,
    header_drift,
    statement_file_recovery,
    registry_file_scan,
    orphan_audit,
    constraint_audit,
    unmatched_keys,
    parse_amounts,
    statement_periods,
    duplicate_lines,
    value_format_profile,
    cleaning_reconciliation,
    audit_sample,
    cnpj_audit,
    cnpj_conflicts,
    invalid_cnpj_exposure,
    summary_null_fill,
    packaged_export,
    insurer_history_documents,
    bulk_load_insurers,
    bulk_load_expenses,
    warehouse_load_run,
    registry_upsert,
    refiling_merge,
    star_schema_publish,
    statements_to_rankings,
    growth_top5,
    state_top5,
    above_average,
    state_top10,
    dashboard_stats,
    money_report,
    pareto_ranking,
    insurer_listing,
    listing_pages_export,
    stored_summary_serving,
    registry_dedup,
    registry_history,
    registry_edition_changes,
    expenses_as_of_registry,
    similar_names,
    insurer_groups,
    registry_entity_resolution,
    balance_continuity,
    account_rollup,
    expense_revenue_ratio,
    filing_punctuality,
    warehouse_reconciliation,
    latest_filings,
    restatement_deltas,
    expense_vintages,
    period_benchmarks,
    above_average_streaks,
    clipped_benchmark,
    expense_index,
    growth_decomposition,
    state_type_cube,
    state_leaders,
    market_concentration,
    quarter_growth,
    quarterly_summary,
    quarter_outliers,
    filing_gaps,
    approx_amount_quantiles,
    approx_distinct_insurers,
    approx_frequent_values,
    filing_anomaly_scores,
    insurer_type_classifier,
    account_group_classifier,
    expense_forecast,
    insurer_segments,
    nearest_peers,
    stream_archive_ingest,
    stream_consolidate,
    stream_expense_summary,
    stream_daily_intake,
    stream_restated_totals,
    stream_registry_current,
    stream_registry_reattribution,
    stream_above_average,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
