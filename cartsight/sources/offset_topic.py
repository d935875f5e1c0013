"""A topic kept in Parquet files, as a stream that is planned by message offset.

Spark's file source takes whole files. This one takes any range of offsets, so
a run can stop at a given message inside a file and the next one goes on from
there. Only footers are read to plan a batch, and every row group in its range
becomes a task of its own.

Messages must be added in the order of their offsets, as a topic does: one that
turns up later with an offset already passed is not read, nor is one without an
offset. The folder may lie on any store that pyarrow opens by its address.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from cartsight.schemas import CLICK_MESSAGES_SCHEMA

OFFSET = "msg_offset"
UTC_TIME = pa.timestamp("us", tz="UTC")


@dataclass
class OffsetRange(InputPartition):
    """The messages of one row group with offsets from ``start`` up to, not including, ``end``."""

    file: str
    group: int
    start: int
    end: int


def topic_files(store: fs.FileSystem, folder: str) -> list[str]:
    """Files and folders of part files named ``click_messages*.parquet``."""
    found = []
    for entry in store.get_file_info(fs.FileSelector(folder)):
        if entry.base_name.startswith("click_messages") and entry.base_name.endswith(".parquet"):
            parts = [entry] if entry.is_file else store.get_file_info(fs.FileSelector(entry.path))
            found += [p.path for p in parts if p.is_file and p.extension == "parquet" and p.base_name[0] not in "._"]
    return sorted(found)


class OffsetReader(DataSourceStreamReader):
    """Options: ``path``, the topic's folder, and ``until``, an offset that is not read any more."""

    def __init__(self, options: dict[str, str], columns: list[str]):
        self.path = options["path"]
        self.until = int(options["until"]) if "until" in options else None
        self.columns = columns
        self.spans: dict[str, list[tuple[int, int] | None]] = {}

    def row_groups(self) -> Iterator[tuple[str, int, int, int]]:
        """(file, row group, lowest, highest offset); each footer is read once."""
        store, folder = fs.FileSystem.from_uri(self.path)
        for file in topic_files(store, folder):
            if file not in self.spans:
                self.spans[file] = [*self.spans_of(pq.ParquetFile(store.open_input_file(file)))]
            for group, span in enumerate(self.spans[file]):
                if span:
                    yield file, group, *span

    @staticmethod
    def spans_of(file: pq.ParquetFile) -> Iterator[tuple[int, int] | None]:
        place = file.schema_arrow.get_field_index(OFFSET)
        for group in range(file.num_row_groups):
            known = file.metadata.row_group(group).column(place).statistics
            if known is not None and known.has_min_max:
                yield known.min, known.max
            else:
                span = pc.min_max(file.read_row_group(group, columns=[OFFSET])[OFFSET]).as_py()
                yield None if span["min"] is None else (span["min"], span["max"])

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        end = max((high + 1 for *_, high in self.row_groups()), default=0)
        return {"next": end if self.until is None else min(end, self.until)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        first, stop = start["next"], end["next"]
        return [
            OffsetRange(file, group, first, stop)
            for file, group, low, high in self.row_groups()
            if low < stop and high >= first
        ]

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        file = pq.ParquetFile(store.open_input_file(partition.file))
        for batch in file.iter_batches(row_groups=[partition.group], columns=self.columns):
            offsets = batch[OFFSET]
            inside = pc.and_(pc.greater_equal(offsets, partition.start), pc.less(offsets, partition.end))
            batch = batch.filter(inside).select(self.columns)
            yield pa.RecordBatch.from_arrays(
                [c.cast(UTC_TIME) if pa.types.is_timestamp(c.type) else c for c in batch.columns], self.columns
            )


class OffsetTopic(DataSource):
    """``spark.readStream.format("offset_topic")``, once registered with the session."""

    @classmethod
    def name(cls) -> str:
        return "offset_topic"

    def schema(self) -> StructType:
        return CLICK_MESSAGES_SCHEMA

    def streamReader(self, schema: StructType) -> OffsetReader:
        return OffsetReader(self.options, schema.fieldNames())
