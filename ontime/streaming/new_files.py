"""A streaming source of files that are new in a folder.

    spark.dataSource.register(NewFiles)
    spark.readStream.format("new_files").option("state", ...).load(folder)

Spark's own file source looks at ages and skips empty files and names that
start with ``_`` or ``.``. This one compares names only: what lies in the
folder when it first starts is its baseline and is never reported; any other
file is reported once, whatever its age or size.

Names are kept in numbered logs under ``state``, which belongs in the query's
checkpoint folder. Log 0 is the baseline, and each pass that finds new files
adds one. A log is complete before its number becomes an offset, so a batch
that is run again reports the same files, and none is lost or repeated.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterator

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "file_name string, source_path string, file_size long, modified_at timestamp"


class NewFiles(DataSource):
    """Options: ``path``, the watched folder; ``state``; ``suffix`` of the names (``.csv``).

    A store that keeps an inventory need not be listed: ``inventory`` names a Parquet
    table with the columns of this source, and ``until`` (ISO time) leaves out files
    modified later.
    """

    @classmethod
    def name(cls) -> str:
        return "new_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return NewFilesReader(dict(self.options))


class Log(InputPartition):
    """One log, read by one task."""

    def __init__(self, number: int):
        super().__init__(number)


class NewFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.suffix = options["path"].rstrip("/"), options.get("suffix", ".csv")
        self.state, self.inventory, self.until = options["state"].rstrip("/"), options.get("inventory"), options.get("until")
        self.seen: set[str] = set()
        self.last = -1

    # logs ---------------------------------------------------------------------
    def _log(self, number: int) -> tuple[fs.FileSystem, str]:
        store, root = fs.FileSystem.from_uri(_uri(self.state))
        return store, f"{root}/{number:010d}.json"

    def _read_log(self, number: int) -> list[list] | None:
        store, path = self._log(number)
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with store.open_input_stream(path) as log:
            return json.loads(log.read())

    def _write_log(self, number: int, files: list[list]) -> None:
        store, path = self._log(number)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with store.open_output_stream(f"{path}.part") as log:
            log.write(json.dumps(files).encode())
        store.move(f"{path}.part", path)

    def _catch_up(self) -> None:
        """Read the logs not read yet."""
        while (files := self._read_log(self.last + 1)) is not None:
            self.seen.update(name for name, *_ in files)
            self.last += 1

    # the folder -----------------------------------------------------------------
    def _present(self) -> list[list]:
        """Name, path, size and modification time in microseconds of each file, in name order."""
        if self.inventory:
            store, path = fs.FileSystem.from_uri(_uri(self.inventory))
            table = pq.read_table(path, filesystem=store, columns=["file_name", "source_path", "file_size", "modified_at"])
            times = pc.cast(pc.cast(table["modified_at"], "timestamp[us]"), "int64")
            found = list(zip(*(column.to_pylist() for column in (*table.columns[:3], times))))
        else:
            store, root = fs.FileSystem.from_uri(_uri(self.folder))
            infos = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
            found = [(f.base_name, f"{self.folder}/{f.base_name}", f.size, f.mtime_ns // 1000)
                     for f in infos if f.type == fs.FileType.File]
        latest = self.until and _micros(_dt.datetime.fromisoformat(self.until))
        return sorted(list(f) for f in found if f[0].endswith(self.suffix) and f[1] == f"{self.folder}/{f[0]}"
                      and (latest is None or f[3] <= latest))

    # what Spark asks for ----------------------------------------------------------
    def initialOffset(self) -> dict:
        if self._read_log(0) is None:
            self._write_log(0, self._present())
        return {"log": 0}

    def latestOffset(self) -> dict:
        self._catch_up()
        new = {f[0]: f for f in self._present() if f[0] not in self.seen}
        if new:
            self._write_log(self.last + 1, list(new.values()))
            self._catch_up()
        return {"log": self.last}

    def partitions(self, start: dict, end: dict) -> list[Log]:
        return [Log(number) for number in range(start["log"] + 1, end["log"] + 1)]

    def read(self, partition: Log) -> Iterator[tuple]:
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        for name, path, size, micros in self._read_log(partition.value):
            yield name, path, size, epoch + _dt.timedelta(microseconds=micros)


def _uri(path: str) -> str:
    """``path`` as Arrow takes it: local paths stay plain, without the ``file:`` in front."""
    return "/" + path[5:].lstrip("/") if path.startswith("file:") else path


def _micros(time: _dt.datetime) -> int:
    time = time if time.tzinfo else time.replace(tzinfo=_dt.timezone.utc)
    return (time - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
