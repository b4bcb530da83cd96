"""Read and write the exports and reports in a job's output folder."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from balancete.sinks.folders import SharedPath, unique_folder_path
from balancete.sinks.store import TableStore

DRAFTS_FOLDER = "_drafts"
REPLACED_FOLDER = "_replaced"

_log = logging.getLogger(__name__)

# Standard CSV that round-trips strings unchanged. By default Spark trims values and escapes
# quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Outputs:
    """The outputs of a job, each stored as a named folder of part files.

    An existing output is replaced only after the new version is fully written, so a failed write
    leaves it readable. Nothing is deleted: previous versions are archived under ``_replaced``.
    ``folder`` defaults to a unique path in the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.folder = (
            SharedPath(spark, folder)
            if folder
            else unique_folder_path(spark, "outputs")
        )
        _log.info("Writing outputs to %s", self.folder.uri)

    def write_csv(
        self,
        name: str,
        rows: DataFrame,
        compression: str = "none",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write UTF-8 CSV files with headers. Sort order is preserved across part files in name order."""
        with self._new_version(name) as uri:
            _create_writer(rows).partitionBy(*partition_by).options(
                compression=compression, **_CSV_OPTIONS
            ).csv(uri)

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV export. Fails if it is missing, incomplete or malformed."""
        export_path = self.folder / name
        if not (export_path / "_SUCCESS").exists():
            raise FileNotFoundError(f"There is no finished export in {export_path.uri}")
        reader = self.folder.spark.read.schema(schema).options(**_CSV_OPTIONS)
        # Use a null sentinel that never occurs, so only unquoted empty fields are read as null.
        return reader.csv(
            export_path.uri,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue="\0null\0",
        )

    def write_json(self, name: str, documents: DataFrame) -> DataFrame:
        """Write one JSON document per row, keeping null fields, and return the stored rows."""
        with self._new_version(name) as uri:
            _create_writer(documents).json(uri, ignoreNullFields=False)
        return self.folder.spark.read.schema(documents.schema).json(
            (self.folder / name).uri, mode="FAILFAST"
        )

    def write_table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return the stored rows."""
        with self._new_version(name) as uri:
            _create_writer(rows).partitionBy(*partition_by).parquet(uri)
        return self.folder.spark.read.schema(rows.schema).parquet(
            (self.folder / name).uri
        )

    def open_store(self) -> TableStore:
        """Open the job's persistent table store at its latest commit."""
        return TableStore(self.folder / "tables")

    @contextmanager
    def _new_version(self, name: str) -> Iterator[str]:
        """Yield the URI to write to: the final path for a new output, else a staging path swapped in on success."""
        output_path = self.folder / name
        if not output_path.exists():
            yield output_path.uri
            return
        version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_path = self.folder / DRAFTS_FOLDER / version
        yield staging_path.uri
        output_path.move_to(self.folder / REPLACED_FOLDER / version)
        staging_path.move_to(output_path)
        self.folder.spark.catalog.refreshByPath(output_path.uri)


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
