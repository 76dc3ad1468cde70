"""Writer for a single sorted CSV file of any size, for consumers that cannot read a folder of part files.

Tasks format and sort range partitions, and records are never collected to the driver. How the partitions are merged
into one file depends on the storage backend:

- ``in place``: on a mounted file system, each task writes its partition at its own byte offset.
- ``concat``: on HDFS and similar file systems, the part files' blocks are concatenated without copying.
- ``one writer``: object stores support neither, so a single executor task sorts and writes all lines.

The file is renamed to its final path only once it is complete.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import as_column
from tabinsight.operators.ordering import SLICE_COL, sort_into_slices
from tabinsight.sources.storage import Storage

IN_PLACE = "in place"
CONCAT = "concat"
ONE_WRITER = "one writer"

_NEEDS_QUOTES = '[,"\r\n]'


def write_csv_file(
    df: DataFrame,
    path: str,
    columns: Mapping[str, Column | str],
    order_by: Sequence[Column | str],
    line_end: str = "\r\n",
    method: str | None = None,
) -> None:
    """Write ``columns``, keyed by header, to one UTF-8 file in ascending ``order_by`` order, overwriting ``path``.

    Only fields containing a comma, quote or line break are quoted. Values are not trimmed, and nulls become empty
    fields. Empty input produces a header-only file. ``method`` overrides the automatically selected strategy; this is
    required for a mounted object store, which does not support writing at an offset.
    """
    sort_keys = {f"key_{index}": as_column(key) for index, key in enumerate(order_by)}
    lines = df.select(*sort_keys.values(), _format_csv_record(columns.values())).toDF(
        *sort_keys, "line"
    )
    header = (
        df.sparkSession.sql("VALUES (0)")
        .select(_format_csv_record(map(F.lit, columns)))
        .first()[0]
    )
    storage = Storage(df.sparkSession, path)
    method = method or (
        IN_PLACE
        if storage.mounted_path(path)
        else CONCAT if storage.can_concat(path) else ONE_WRITER
    )
    with storage.drafts_beside(path) as staging_folder:
        staging_writer = _StagingFileWriter(
            storage, staging_folder, lines, list(sort_keys), header, line_end
        )
        writers = {
            IN_PLACE: staging_writer.write_in_place,
            CONCAT: staging_writer.concat_parts,
            ONE_WRITER: staging_writer.write_at_once,
        }
        storage.commit(writers[method](), path)


def _format_csv_record(values: Iterable[Column | str]) -> Column:
    def format_field(value: Column | str) -> Column:
        text = F.coalesce(as_column(value).cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)

    fields = list(map(format_field, values))
    # Readers skip empty lines, so a record consisting of one empty field must be quoted.
    return (
        F.concat_ws(",", *fields)
        if len(fields) > 1
        else F.coalesce(F.nullif(fields[0], F.lit("")), F.lit('""'))
    )


@dataclass(frozen=True)
class _StagingFileWriter:
    """Strategies for building the file in a staging folder. Each returns the staged file's path."""

    storage: Storage
    folder: str
    lines: DataFrame
    keys: Sequence[str]
    header: str
    line_end: str

    def write_in_place(self) -> str:
        """Write each partition at its offset. Partitions are materialized first, so task retries are idempotent."""
        path = f"{self.storage.mounted_path(self.folder)}/whole"
        header = (self.header + self.line_end).encode()
        line_bytes = F.concat("line", F.lit(self.line_end)).cast("binary").alias("line")
        sorted_df = sort_into_slices(self.lines, self.keys).select(
            SLICE_COL, line_bytes
        )
        # Collects only one row per shuffle partition.
        sizes = dict(
            sorted(
                sorted_df.groupBy(SLICE_COL)
                .agg(F.sum(F.octet_length("line")))
                .collect()
            )
        )
        offsets = dict(zip(sizes, accumulate(sizes.values(), initial=len(header))))
        with open(path, "xb") as file:
            file.write(header)
            file.truncate(len(header) + sum(sizes.values()))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Synchronous writes stop a network mount from flushing whole pages, which adjacent partitions share.
            with open(os.open(path, os.O_WRONLY | os.O_DSYNC), "wb") as shared_file:
                for index, batch in enumerate(batches):
                    if index == 0:
                        shared_file.seek(offsets[batch[SLICE_COL][0].as_py()])
                    batch_lines = pa.ListArray.from_arrays(
                        [0, len(batch)], batch["line"].cast(pa.binary())
                    )
                    yield pa.record_batch(
                        {
                            "written": [
                                shared_file.write(
                                    pc.binary_join(batch_lines, b"")[0].as_buffer()
                                )
                            ]
                        }
                    )

        bytes_written = (
            sorted_df.mapInArrow(write_partition, "written bigint")
            .agg(F.sum("written"))
            .first()[0]
            or 0
        )
        if bytes_written != sum(sizes.values()):
            raise OSError(
                f"Wrote {bytes_written:,} of {sum(sizes.values()):,} bytes to {path}."
            )
        return f"{self.folder}/whole"

    def concat_parts(self) -> str:
        part_paths = self._write_parts(self.lines.orderBy(*self.keys))
        path = f"{self.folder}/parts/whole"
        header_path = f"{self.folder}/parts/header"
        self.storage.create(header_path, (self.header + self.line_end).encode())
        self.storage.concat(path, [header_path, *part_paths])
        return path

    def write_at_once(self) -> str:
        header_df = self.lines.sparkSession.range(1).select(
            F.lit(self.header).alias("line"), F.lit(0).alias("rank")
        )
        lines = self.lines.withColumn("rank", F.lit(1)).unionByName(
            header_df, allowMissingColumns=True
        )
        return self._write_parts(
            lines.repartition(1).sortWithinPartitions("rank", *self.keys)
        )[0]

    def _write_parts(self, sorted_df: DataFrame) -> list[str]:
        """Write one file per non-empty partition and return the paths in partition order."""
        folder = f"{self.folder}/parts"
        sorted_df.select("line").write.option("maxRecordsPerFile", 0).text(
            folder, "none", self.line_end
        )
        names = [
            name
            for name, size in self.storage.sizes_in(folder).items()
            if size and name.startswith("part-")
        ]
        return [
            f"{folder}/{name}"
            for name in sorted(
                names, key=lambda name: int(re.search("[0-9]+", name)[0])
            )
        ]
