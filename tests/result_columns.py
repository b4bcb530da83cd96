"""Expected output schema (column names and types) for each job."""

from pyspark.sql.types import StructType

EXPECTED_SCHEMAS = {
    "enrich_defaults": (
        "source_file string, line_no bigint, registro_ans string, valor decimal(15,2), matched boolean, cnpj string, "
        "razao_social string, uf string, modalidade string, cnpj_valido boolean"
    ),
    "consolidate_expenses": (
        "cnpj string, razao_social string, registro_ans string, modalidade string, uf string, valor decimal(15,2)"
    ),
    "expense_summary": (
        "razao_social string, uf string, total_despesas decimal(20,2), media_trimestral double, desvio_padrao double,"
        " position bigint"
    ),
    "summary_incremental_refresh": (
        "batch_month date, razao_social string, uf string, inserted boolean, lines bigint, "
        "total_despesas decimal(20,2), media_trimestral double, desvio_padrao double"
    ),
    "portal_to_exports": (
        "site string, razao_social string, uf string, total_despesas decimal(20,2), media_trimestral double, "
        "desvio_padrao double, position bigint"
    ),
    "extracted_files_to_summary": (
        "razao_social string, uf string, total_despesas decimal(20,2), media_trimestral double, desvio_padrao double,"
        " position bigint"
    ),
    "deliveries_to_ledger": (
        "registro_ans string, quarter date, channel string, delivery string, lines bigint, total decimal(20,2), "
        "filings bigint, disagreeing bigint"
    ),
    "archive_inventory": "url string, outcome string, member string, member_bytes bigint",
    "zip_scan": "url string, member string, data_txt string, reg_ans string, conta string, valor_txt string",
    "archive_backfill": "site string, link string, quarter date, lines bigint, total decimal(20,2)",
    "page_links": "url string, suffix string, position int, link string",
    "preferred_registry_link": "site string, link string, by_keyword boolean, candidates bigint",
    "latest_archives": "site string, slot int, link string, member string",
    "statement_csv_scan": "file_path string, data_txt string, reg_ans string, conta string, valor_txt string",
    "statement_file_gate": "file_path string, outcome string, kept bigint, padded bigint, dropped bigint",
    "header_drift": "layout string, files bigint, first_file string, missing string, extra string",
    "statement_file_recovery": (
        "file_path string, encoding string, separator string, lines bigint, dated bigint, total decimal(20,2), "
        "text_chars bigint"
    ),
    "registry_file_scan": (
        "site string, record_no bigint, registro_ans string, cnpj string, razao_social string, uf string, "
        "modalidade string"
    ),
    "orphan_audit": "id bigint, registro_ans string, data_evento date, valor decimal(15,2)",
    "constraint_audit": "rule string, violations bigint, checked bigint",
    "unmatched_keys": (
        "registro_ans string, lines bigint, positive_total decimal(20,2), last_listed date, similar_key string"
    ),
    "parse_amounts": "source_file string, line_no bigint, valor decimal(15,2), outcome string",
    "statement_periods": "source_file string, own_date date, quarter date, verdict string, lines bigint",
    "duplicate_lines": (
        "source_file string, lines bigint, redelivered bigint, reentered bigint, overstated decimal(20,2)"
    ),
    "value_format_profile": (
        "column_name string, quarter date, shape string, lines bigint, share double, previous_share double, "
        "example string"
    ),
    "cleaning_reconciliation": "source_file string, fate string, lines bigint, amount decimal(20,2)",
    "audit_sample": "id bigint, quarter date, registro_ans string, valor decimal(15,2), hits int",
    "cnpj_audit": "row_no bigint, digits string, cnpj_valido boolean, reason string",
    "cnpj_conflicts": "digits string, key_count bigint, name_count bigint, current_name string",
    "invalid_cnpj_exposure": (
        "uf string, insurers bigint, invalid_insurers bigint, total decimal(20,2), invalid_total decimal(20,2), "
        "invalid_share double"
    ),
    "summary_null_fill": (
        "razao_social string, uf string, total_despesas decimal(20,2), media_trimestral double, desvio_padrao double"
    ),
    "packaged_export": "folder string, lines bigint, insurers bigint, total decimal(20,2), text_chars bigint",
    "insurer_history_documents": (
        "registro_ans string, cnpj string, razao_social string, uf string, total_despesas decimal(20,2), "
        "history array<struct<quarter:date,total:decimal(20,2),lines:bigint>>"
    ),
    "bulk_load_insurers": (
        "registro_ans string, cnpj string, razao_social string, modalidade string, uf string, file_path string"
    ),
    "bulk_load_expenses": (
        "id bigint, file_path string, registro_ans string, data_evento date, valor decimal(15,2), "
        "descricao_conta string"
    ),
    "warehouse_load_run": (
        "report string, subject string, old_position bigint, old_figure decimal(25,2), new_position bigint, "
        "new_figure decimal(25,2)"
    ),
    "registry_upsert": (
        "registro_ans string, cnpj string, razao_social string, modalidade string, uf string, change_kind string"
    ),
    "refiling_merge": "registro_ans string, quarter date, origin string, lines bigint, total decimal(20,2)",
    "star_schema_publish": (
        "id bigint, registro_ans string, data_evento date, valor decimal(15,2), descricao_conta string, "
        "razao_social string, uf string"
    ),
    "statements_to_rankings": "report string, position bigint, label string, figure decimal(25,2)",
    "growth_top5": (
        "position int, registro_ans string, razao_social string, total_ini decimal(20,2), total_fim decimal(20,2), "
        "crescimento_pct decimal(25,2)"
    ),
    "state_top5": (
        "position int, uf string, total_despesas_estado decimal(20,2), qtd_operadoras bigint, "
        "media_por_operadora decimal(20,2)"
    ),
    "above_average": "razao_social string, trimestres_acima_media bigint, position bigint",
    "state_top10": "position int, uf string, total_uf decimal(20,2)",
    "dashboard_stats": "position int, uf string, total_uf decimal(20,2), total_geral decimal(20,2)",
    "money_report": "position bigint, razao_social string, uf string, total_text string",
    "pareto_ranking": (
        "position bigint, razao_social string, uf string, total_despesas decimal(20,2), running_total decimal(20,2), "
        "running_share double, band string"
    ),
    "insurer_listing": (
        "request_id bigint, item int, accepted boolean, page int, page_limit int, total bigint, pages_total bigint, "
        "razao_social string, uf string, total_despesas decimal(20,2), media_trimestral double, desvio_padrao double"
    ),
    "listing_pages_export": (
        "page bigint, data array<struct<razao_social:string,uf:string,total_despesas:decimal(20,2)>>, "
        "meta struct<total:bigint,limit:int,pages_total:bigint>"
    ),
    "stored_summary_serving": (
        "section string, request_id bigint, item int, matches bigint, razao_social string, uf string, "
        "total_despesas decimal(20,2), media_trimestral double, desvio_padrao double"
    ),
    "registry_dedup": (
        "registro_ans string, cnpj string, razao_social string, modalidade string, uf string, source_rows bigint"
    ),
    "registry_history": (
        "registro_ans string, version_no int, valid_from date, valid_to date, cnpj string, razao_social string, "
        "modalidade string, uf string"
    ),
    "registry_edition_changes": (
        "edition_date date, registro_ans string, change_kind string, old_value string, new_value string"
    ),
    "expenses_as_of_registry": (
        "edition_date date, listed boolean, uf_then string, uf_now string, lines bigint, insurers bigint, "
        "total decimal(20,2)"
    ),
    "similar_names": "name_a string, name_b string, similarity double",
    "insurer_groups": "registro_ans string, group_key string, group_size bigint, group_total decimal(20,2)",
    "registry_entity_resolution": (
        "record_id string, registro_ans string, cnpj string, razao_social string, modalidade string, uf string, "
        "entity_id string, entity_records bigint, entity_keys bigint"
    ),
    "balance_continuity": (
        "registro_ans string, quarter date, conta string, previous_closing decimal(20,2), opening decimal(20,2), "
        "difference decimal(20,2)"
    ),
    "account_rollup": (
        "quarter date, prefix string, lines bigint, insurers bigint, total decimal(20,2), own_total decimal(20,2)"
    ),
    "expense_revenue_ratio": (
        "registro_ans string, quarter date, revenue decimal(20,2), care_costs decimal(20,2), "
        "other_expenses decimal(20,2), care_ratio double, expense_ratio double"
    ),
    "filing_punctuality": (
        "registro_ans string, quarters bigint, late_quarters bigint, refiled_quarters bigint, mean_delay_days double,"
        " max_delay_days int"
    ),
    "warehouse_reconciliation": (
        "registro_ans string, quarter date, source_file string, stored_total decimal(20,2), "
        "filed_total decimal(20,2), difference decimal(20,2)"
    ),
    "latest_filings": (
        "registro_ans string, quarter date, filings bigint, source_file string, lines bigint, total decimal(20,2)"
    ),
    "restatement_deltas": (
        "registro_ans string, quarter date, conta string, first_amount decimal(20,2), last_amount decimal(20,2), "
        "delta decimal(20,2)"
    ),
    "expense_vintages": (
        "quarter date, as_of_month date, insurers bigint, total decimal(20,2), added decimal(20,2), "
        "restated decimal(20,2)"
    ),
    "period_benchmarks": (
        "data_evento date, registro_ans string, total decimal(20,2), period_mean double, acima_da_media int"
    ),
    "above_average_streaks": (
        "registro_ans string, first_quarter date, last_quarter date, quarters int, total decimal(20,2)"
    ),
    "clipped_benchmark": (
        "quarter date, insurers bigint, kept bigint, rounds int, plain_mean double, clipped_mean double, "
        "clipped_stddev double"
    ),
    "expense_index": "quarter date, insurers bigint, index_value double",
    "growth_decomposition": (
        "uf string, quarter date, previous_total decimal(20,2), entering decimal(20,2), leaving decimal(20,2), "
        "continuing decimal(20,2), total decimal(20,2)"
    ),
    "state_type_cube": (
        "rolled int, uf string, modalidade string, quarter date, total decimal(20,2), insurers bigint, "
        "mean_per_insurer decimal(20,2)"
    ),
    "state_leaders": (
        "uf string, quarter date, position int, registro_ans string, razao_social string, total decimal(20,2), "
        "previous_position bigint"
    ),
    "market_concentration": (
        "uf string, quarter date, insurers bigint, total decimal(20,2), hhi double, top4_share double, gini double"
    ),
    "quarter_growth": (
        "registro_ans string, quarter date, total decimal(20,2), qoq_pct decimal(25,2), yoy_pct decimal(25,2), "
        "trailing_total decimal(20,2), trailing_quarters int"
    ),
    "quarterly_summary": (
        "registro_ans string, razao_social string, quarters bigint, mean_total double, median_total double, "
        "stddev_total double, peak_quarter date"
    ),
    "quarter_outliers": (
        "registro_ans string, quarter date, total decimal(20,2), median_total double, mad double, score double"
    ),
    "filing_gaps": "registro_ans string, gap_start date, gap_end date, quarters int, gap_kind string",
    "approx_amount_quantiles": (
        "uf string, lines bigint, min_valor decimal(15,2), p50 decimal(15,2), p90 decimal(15,2), p99 decimal(15,2), "
        "max_valor decimal(15,2)"
    ),
    "approx_distinct_insurers": "conta string, period string, lines bigint, insurers bigint",
    "approx_frequent_values": "column_name string, raw_value string, occurrences bigint, table_rows bigint",
    "filing_anomaly_scores": (
        "registro_ans string, razao_social string, modalidade string, quarter date, source_file string, "
        "history_score double, peer_score double, score double, reason string, position bigint"
    ),
    "insurer_type_classifier": "registro_ans string, modalidade string, predicted string, confidence double",
    "account_group_classifier": "description string, fact_rows bigint, known_group string, predicted_group string",
    "expense_forecast": (
        "registro_ans string, quarter date, last_total decimal(20,2), actual decimal(20,2), forecast double"
    ),
    "insurer_segments": "registro_ans string, total decimal(20,2), segment int, distance double",
    "nearest_peers": (
        "registro_ans string, position int, peer string, similarity double, total decimal(20,2), "
        "peer_total decimal(20,2)"
    ),
    "stream_archive_ingest": "url string, outcome string, lines bigint, positive_total decimal(20,2)",
    "stream_consolidate": (
        "source_file string, line_no bigint, registro_ans string, cnpj string, razao_social string, "
        "modalidade string, uf string, valor decimal(15,2), cnpj_valido boolean"
    ),
    "stream_expense_summary": (
        "razao_social string, uf string, lines bigint, total_despesas decimal(20,2), media_trimestral double, "
        "desvio_padrao double"
    ),
    "stream_daily_intake": (
        "published_day date, files bigint, lines bigint, bad_amounts bigint, positive_total decimal(20,2)"
    ),
    "stream_restated_totals": "quarter date, insurers bigint, refiled bigint, lines bigint, total decimal(20,2)",
    "stream_registry_current": (
        "registro_ans string, cnpj string, razao_social string, modalidade string, uf string, first_seen date, "
        "last_seen date"
    ),
    "stream_registry_reattribution": (
        "status string, razao_social string, uf string, insurers bigint, lines bigint, total decimal(20,2)"
    ),
    "stream_above_average": "registro_ans string, razao_social string, periods_above bigint, last_period date",
}


def assert_result_schema(job_name, df):
    assert (
        df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[job_name]).simpleString()
    )
