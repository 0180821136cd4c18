"""The `fixed_width` Spark data source, for files whose records all have the same byte length.

A record's offset follows from its index, so any file can be split across tasks, even if its values
contain line breaks. Each data directory has a `_layout.json` such as

    {"widths": {"lopnr": 12, "diagnos": 40}, "end_mark": "|", "line_end": "\\n"}

Fields are UTF-8, space-padded, and null if all spaces. An `end_mark` after each value distinguishes
empty strings and trailing spaces from padding. Files are opened through PyArrow.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LAYOUT_FILE = "_layout.json"

_TASK_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BLANK = ord(" ")

_COMPARISONS = {
    source.EqualTo: "equal",
    source.LessThan: "less",
    source.LessThanOrEqual: "less_equal",
    source.GreaterThan: "greater",
    source.GreaterThanOrEqual: "greater_equal",
}
_NULL_TESTS = {source.IsNull: "is_null", source.IsNotNull: "is_valid"}


@dataclass(frozen=True)
class Layout:
    """A record layout. `widths` lists each field's byte width in order, including `end_mark`."""

    widths: dict[str, int]
    end_mark: str = ""
    line_end: str = "\n"

    @property
    def record_bytes(self) -> int:
        """The record length in bytes, including the line terminator."""
        return sum(self.widths.values()) + len(self.line_end)

    def records(self, data: bytes) -> np.ndarray:
        """Reshape bytes into one row per record. Raises `ValueError` on a bad line terminator."""
        records = np.frombuffer(data, np.uint8).reshape(-1, self.record_bytes)
        if (
            records[:, sum(self.widths.values()) :] != list(self.line_end.encode())
        ).any():
            raise ValueError("a record does not end where the layout says")
        return records

    def values(self, records: np.ndarray, field: pa.Field) -> pa.Array:
        """Decode one field of all records. Raises `ValueError` if a value cannot be parsed."""
        stop = dict(zip(self.widths, accumulate(self.widths.values())))[field.name]
        cells = records[:, stop - self.widths[field.name] : stop]
        non_blank = cells != _BLANK
        valid = non_blank.any(axis=1)
        lengths = valid * (
            cells.shape[1] - non_blank[:, ::-1].argmax(axis=1) - len(self.end_mark)
        )
        if self.end_mark and (cells[valid, lengths[valid]] != ord(self.end_mark)).any():
            raise ValueError(f"a value of {field.name} lacks its end mark")
        buffers = (
            np.append(0, np.cumsum(lengths)).astype(np.int32),
            cells[np.arange(cells.shape[1]) < lengths[:, None]],
            np.packbits(valid, bitorder="little"),
        )
        array = pa.StringArray.from_buffers(len(records), *map(pa.py_buffer, buffers))
        array.validate(full=True)
        return (
            array
            if field.type == pa.string()
            else pc.ascii_ltrim(array, " ").cast(field.type)
        )


@dataclass
class ByteRange(source.InputPartition):
    """An input partition covering one file from byte `start` up to, but excluding, `stop`."""

    path: str
    start: int
    stop: int
    layout: Layout


class FixedWidthSource(source.DataSource):
    """Reads a directory recursively. The `task_bytes` option sets the input partition size.

    Set `push_filters` only if every scan of the loaded table has the same filters: Spark reuses one
    reader for all scans, with the most recently pushed filters.
    """

    @classmethod
    def name(cls) -> str:
        return "fixed_width"

    def reader(self, schema: StructType) -> FixedWidthReader:
        task_bytes = int(self.options.get("task_bytes", _TASK_BYTES))
        reader_cls = (
            FilteringReader
            if self.options.get("push_filters") == "true"
            else FixedWidthReader
        )
        return reader_cls(self.options["path"], to_arrow_schema(schema), task_bytes)


class FixedWidthReader(source.DataSourceReader):
    """Splits files into byte ranges and decodes each batch of records column by column."""

    def __init__(self, folder: str, schema: pa.Schema, task_bytes: int) -> None:
        self._folder = folder
        self._schema = schema
        self._task_bytes = task_bytes

    def partitions(self) -> list[ByteRange]:
        """Return record-aligned byte ranges. Raises `ValueError` on a layout mismatch."""
        fs, root = FileSystem.from_uri(self._folder)
        ranges, layouts = [], {}
        for file in fs.get_file_info(FileSelector(root, recursive=True)):
            path = PurePosixPath(file.path)
            if not file.is_file or any(
                name[0] in "._" for name in path.relative_to(root).parts
            ):
                continue
            if path.parent not in layouts:
                with fs.open_input_stream(str(path.parent / LAYOUT_FILE)) as stream:
                    layouts[path.parent] = Layout(**json.load(stream))
            layout = layouts[path.parent]
            if missing := set(self._schema.names).difference(layout.widths):
                raise ValueError(f"{path} has no field {', '.join(sorted(missing))}")
            if file.size % layout.record_bytes:
                raise ValueError(f"{path} ends inside a record")
            step = max(self._task_bytes // layout.record_bytes, 1) * layout.record_bytes
            for start in range(0, file.size, step):
                ranges.append(
                    ByteRange(file.path, start, min(start + step, file.size), layout)
                )
        return ranges

    def read(self, partition: ByteRange | None) -> Iterator[pa.RecordBatch]:
        """Read a partition in batches of a few MB. Spark passes None if there are no files."""
        if partition is None:
            return
        layout, (fs, _) = partition.layout, FileSystem.from_uri(self._folder)
        step = max(_BATCH_BYTES // layout.record_bytes, 1) * layout.record_bytes
        with fs.open_input_file(partition.path) as file:
            for start in range(partition.start, partition.stop, step):
                data = file.read_at(min(step, partition.stop - start), start)
                try:
                    yield self._decoded(layout.records(data), layout)
                except ValueError as exc:
                    raise ValueError(
                        f"{partition.path}, after byte {start}: {exc}"
                    ) from exc

    def _decoded(self, records: np.ndarray, layout: Layout) -> pa.RecordBatch:
        columns = [layout.values(records, field) for field in self._schema]
        return pa.record_batch(columns, schema=self._schema)


class FilteringReader(FixedWidthReader):
    """Applies pushed-down filters first, decoding the other columns only for matching records."""

    _filters: tuple[source.Filter, ...] = ()

    def pushFilters(self, filters: list[source.Filter]) -> Iterator[source.Filter]:
        """Push down simple string and integer filters only, as Spark has its own NaN ordering."""
        for predicate in filters:
            is_supported = type(predicate) in (*_COMPARISONS, *_NULL_TESTS, source.In)
            if is_supported and not pa.types.is_floating(
                self._schema.field(predicate.attribute[0]).type
            ):
                self._filters += (predicate,)
            else:
                yield predicate

    def _decoded(self, records: np.ndarray, layout: Layout) -> pa.RecordBatch:
        for predicate in self._filters:
            values = layout.values(records, self._schema.field(predicate.attribute[0]))
            if type(predicate) in _NULL_TESTS:
                mask = pc.call_function(_NULL_TESTS[type(predicate)], [values])
            elif type(predicate) in _COMPARISONS:
                mask = pc.call_function(
                    _COMPARISONS[type(predicate)], [values, predicate.value]
                )
            else:
                mask = pc.is_in(
                    values, pa.array(predicate.value, values.type), skip_nulls=True
                )
            records = records[mask.fill_null(False).to_numpy(zero_copy_only=False)]
        return super()._decoded(records, layout)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
