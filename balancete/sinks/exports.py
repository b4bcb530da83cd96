"""CSV exports for downstream consumers: the consolidated expenses and their summary."""

from pyspark.sql import DataFrame

from balancete.sinks.background import in_background
from balancete.sinks.outputs import Outputs

CONSOLIDATED_EXPORT = "consolidado_despesas"
COMPRESSED_EXPORT = "consolidado_despesas_gz"
SUMMARY_EXPORT = "despesas_agregadas"

# Map column names to CSV header names, in export order.
CONSOLIDATED_HEADER = {
    "cnpj": "CNPJ",
    "razao_social": "RazaoSocial",
    "registro_ans": "RegistroANS",
    "modalidade": "Modalidade",
    "uf": "UF",
    "valor": "Valor",
}
SUMMARY_HEADER = {
    "razao_social": "Razao_Social",
    "uf": "UF",
    "total_despesas": "Total_Despesas",
    "media_trimestral": "Media_Trimestral",
    "desvio_padrao": "Desvio_Padrao",
}

_SUMMARY_SCHEMA = "Razao_Social string, UF string, Total_Despesas decimal(20,2), Media_Trimestral double, Desvio_Padrao double"


def export_consolidated(
    outputs: Outputs, expenses: DataFrame, compressed_copy: bool = True
) -> None:
    """Overwrite the consolidated export and, optionally, its gzip copy."""
    export_df = _select_export_columns(expenses, CONSOLIDATED_HEADER)
    with in_background(export_df.sparkSession) as submit:
        submit(outputs.write_csv, CONSOLIDATED_EXPORT, export_df)
        if compressed_copy:
            outputs.write_csv(COMPRESSED_EXPORT, export_df, compression="gzip")


def export_summary(outputs: Outputs, summary: DataFrame) -> None:
    """Overwrite the summary export, preserving row order."""
    outputs.write_csv(SUMMARY_EXPORT, _select_export_columns(summary, SUMMARY_HEADER))


def read_summary_export(outputs: Outputs) -> DataFrame:
    """Read the summary export. Fails if it is missing or unreadable."""
    return outputs.read_csv(SUMMARY_EXPORT, _SUMMARY_SCHEMA).toDF(*SUMMARY_HEADER)


def fill_nulls(df: DataFrame) -> DataFrame:
    """Fill null numbers with 0 and null or empty strings with ``'0'``, for consumers that can't handle nulls."""
    return df.replace("", None).fillna(0).fillna("0")


def _select_export_columns(df: DataFrame, header: dict[str, str]) -> DataFrame:
    """Select and rename the exported columns. Multi-site data gets a trailing ``Site`` column."""
    if "site" in df.columns:
        header = {**header, "site": "Site"}
    return df.select(*header).toDF(*header.values())
