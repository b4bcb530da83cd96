"""Storage layout of the warehouse tables.

The fact table is partitioned by quarter and its files are sorted by insurer, so date filters use
partition pruning and insurer filters use Parquet statistics. In both the fact and dimension tables,
``file_path`` holds the file that a row was bulk-loaded from, if any.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from balancete.functions.amounts import zero_if_null
from balancete.functions.periods import to_quarter
from balancete.operators.registry import ATTRIBUTE_COLUMNS
from balancete.sinks.outputs import Outputs
from balancete.sources.tables import read_table

DIMENSION_TABLE = "operadoras"
FACT_TABLE = "despesas_consolidadas"
SUMMARY_TABLE = "despesas_agregadas"
LOADED_FILES_TABLE = "loaded_files"

DIMENSION_COLUMNS = ("registro_ans", *ATTRIBUTE_COLUMNS)
FACT_COLUMNS = ("id", "registro_ans", "data_evento", "valor", "descricao_conta")


class Warehouse:
    """The dimension and fact tables in a job's output folder. Changes are published when ``store`` commits.

    A table that isn't stored yet is initialized from the data folder, which is never modified.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.outputs = Outputs(spark, output_dir)
        self.store = self.outputs.open_store()
        self._spark, self._data_dir = spark, data_dir

    def insurers(self) -> DataFrame:
        """Return the current dimension table."""
        return (
            self.store.read(DIMENSION_TABLE)
            if DIMENSION_TABLE in self.store
            else self._initial(DIMENSION_TABLE)
        )

    def replace_insurers(self, insurers: DataFrame) -> DataFrame:
        """Overwrite the dimension table with ``insurers`` and return the stored rows."""
        return self.store.replace(
            DIMENSION_TABLE, _select_with_file_path(insurers, DIMENSION_COLUMNS)
        )

    def add_insurers(self, insurers: DataFrame) -> None:
        """Append rows to the dimension table."""
        if DIMENSION_TABLE not in self.store:
            insurers = self._initial(DIMENSION_TABLE).unionByName(
                insurers, allowMissingColumns=True
            )
        self.store.append(
            DIMENSION_TABLE, _select_with_file_path(insurers, DIMENSION_COLUMNS)
        )

    def facts(self) -> DataFrame:
        """Return the current fact table, including ``quarter``. Initializes and commits it if not yet stored."""
        if FACT_TABLE not in self.store:
            self.replace_facts(self._initial(FACT_TABLE))
            self.store.commit()
        return self.store.read(FACT_TABLE)

    def replace_facts(self, facts: DataFrame) -> DataFrame:
        """Overwrite the fact table with ``facts`` and return the stored rows."""
        return self.store.replace(
            FACT_TABLE, _apply_fact_layout(facts), partition_by="quarter"
        )

    def replace_quarters(self, quarters: Iterable[str], facts: DataFrame) -> None:
        """Overwrite the partitions for ``quarters``, given as ISO dates, with ``facts``."""
        self.store.replace_partitions(
            FACT_TABLE, _apply_fact_layout(facts), "quarter", quarters
        )

    def add_facts(self, facts: DataFrame) -> None:
        """Append rows to the fact table. Their ids must come from :meth:`unused_id`."""
        self.store.append(FACT_TABLE, _apply_fact_layout(facts), partition_by="quarter")

    def unused_id(self) -> Column:
        """Return a column of unique surrogate keys above the fact table's maximum id. There may be gaps."""
        return (
            self.facts().agg(zero_if_null(F.max("id")) + 1).scalar()
            + monotonically_increasing_id()
        )

    def _initial(self, table: str) -> DataFrame:
        df = read_table(self._spark, self._data_dir, table)
        return _select_with_file_path(df, df.columns)


def _select_with_file_path(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.selectExpr(
        *columns,
        "file_path" if "file_path" in df.columns else "string(NULL) AS file_path"
    )


def _apply_fact_layout(facts: DataFrame) -> DataFrame:
    with_quarter = _select_with_file_path(facts, FACT_COLUMNS).withColumn(
        "quarter", to_quarter("data_evento")
    )
    return with_quarter.sortWithinPartitions("quarter", "registro_ans")
