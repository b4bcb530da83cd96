"""Read ZIP archives of statements. Spark has no ZIP codec, so executors extract them in Python.

Data is read from each archive's largest CSV member, or the first one in case of a tie. The archive's
``outcome`` is ``not_fetched``, ``corrupt``, ``no_csv`` or ``usable``.

The input may have a ``quota`` column, a struct of ``owner`` and ``count``. An owner's archives must be
consecutive within one task. Once ``count`` of them are usable, the rest are skipped and produce no rows.
"""

import io
import sys
import zipfile
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, monotonically_increasing_id

from balancete.functions.delimited import SEMICOLON_DIALECT
from balancete.operators.lookup import Lookup
from balancete.operators.staging import SMALL_ROW_GROUP_OPTIONS, stage_with_metrics
from balancete.sources.cutting import (
    BLOCK_BYTES,
    BLOCK_COLUMNS,
    iter_block_rows,
    expand_files,
)
from balancete.sources.headed_csv import ENCODING, decode_blocks

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INSPECTION_COLUMNS = {
    "outcome": pa.string(),
    "member": pa.string(),
    "member_bytes": pa.int64(),
}


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``outcome`` and, for usable archives, ``member`` and ``member_bytes``."""
    return _expand_archives(archives, with_blocks=False).drop(
        "is_spoilt", *BLOCK_COLUMNS
    )


def unpack_archives(archives: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Like :func:`inspect_archives`, but return one row per block of the member. Every archive has a block 0.

    Each member is decompressed once and streamed, so it may be larger than memory. The blocks are
    staged in small row groups, which many tasks can read without a shuffle. A checksum failure is only
    detected at the end of a member, so blocks already emitted for a corrupt archive are filtered out afterwards.
    """
    archives_with_id = archives.withColumn("archive_no", monotonically_increasing_id())
    blocks, metrics = stage_with_metrics(
        _expand_archives(archives_with_id, with_blocks=True),
        SMALL_ROW_GROUP_OPTIONS,
        spoilt=count_if("is_spoilt"),
    )
    if metrics["spoilt"]:
        corrupt_archives = blocks.filter("is_spoilt")
        blocks = (
            Lookup(corrupt_archives.select("archive_no"), "archive_no")
            .join(blocks, "anti")
            .unionByName(corrupt_archives)
        )
    return decode_blocks(blocks.drop("archive_no", "is_spoilt"), encoding)


def _expand_archives(archives: DataFrame, with_blocks: bool) -> DataFrame:
    # Each task gets its own copy of this counter.
    usable_counts = Counter()

    def expand_archive(archive: dict) -> Iterator[dict]:
        quota = archive.get("quota")
        if quota and usable_counts[quota["owner"]] >= quota["count"]:
            return
        for row in _iter_archive_rows(archive["file_bytes"], with_blocks):
            yield row
        if quota:
            usable_counts[quota["owner"]] += row["outcome"] == "usable"

    return expand_files(
        archives,
        expand_archive,
        {**_INSPECTION_COLUMNS, "is_spoilt": pa.bool_(), **BLOCK_COLUMNS},
    ).drop("quota")


def _iter_archive_rows(content: bytes | None, with_blocks: bool) -> Iterator[dict]:
    """Yield an archive's blocks. Block 0 is yielded last and holds the final outcome."""
    final_row = {"outcome": "not_fetched"}
    has_emitted_blocks = False
    try:
        if content is not None:
            archive = zipfile.ZipFile(io.BytesIO(content))
            csv_members = (
                entry
                for entry in archive.infolist()
                if entry.filename.lower().endswith(".csv")
            )
            final_row = {"outcome": "no_csv"}
            if member := max(
                csv_members, key=lambda entry: entry.file_size, default=None
            ):
                metadata = {
                    "outcome": "usable",
                    "member": member.filename,
                    "member_bytes": member.file_size,
                }
                rows = _iter_member_rows(archive, member, with_blocks)
                final_row = metadata | next(rows, {})
                for row in rows:
                    has_emitted_blocks = True
                    yield metadata | row
    except MemoryError:
        raise
    except Exception:
        # Corrupt data raises many unrelated exception types, depending on the codec and where the corruption is.
        final_row = {"outcome": "corrupt", "is_spoilt": has_emitted_blocks}
    yield final_row | {"block_no": 0}


def _iter_member_rows(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, with_blocks: bool
) -> Iterator[dict]:
    """Yield a member's blocks if ``with_blocks`` is set. Always reads to the end to verify the checksum."""
    if with_blocks:
        yield from iter_block_rows(partial(archive.open, member), SEMICOLON_DIALECT)
        return
    with archive.open(member) as stream:
        while stream.read(BLOCK_BYTES):
            pass
