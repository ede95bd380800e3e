"""Delivery of text lines to an outside target, as a Spark data source.

``df.write`` hands the lines of each task to the target in bounded chunks. When all
tasks have delivered, the target is told once that the whole is complete; if one
fails, the write fails and the caller may repeat it.
"""

from __future__ import annotations

import base64
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

# The target travels with the job, so that executors need no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LineTarget(Protocol):
    """Where lines go. It is pickled, and may get lines again after a failure."""

    def send(self, delivery: str, lines: list[str]) -> None:
        """Take one chunk, on an executor."""

    def complete(self, delivery: str, lines: int) -> None:
        """All of a delivery has arrived. Called once, with the number of its lines."""


@dataclass
class FolderTarget:
    """Keeps each chunk as a text file ``<folder>/<delivery>/<unique>.txt``, on any file system that pyarrow knows."""

    folder: str

    def send(self, delivery: str, lines: list[str]) -> None:
        from pyarrow import fs

        # Spark writes local paths as file:/folder, pyarrow reads file:///folder.
        uri = "file:///" + self.folder[5:].lstrip("/") if self.folder.startswith("file:") else self.folder
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(f"{path}/{delivery}", recursive=True)
        with system.open_output_stream(f"{path}/{delivery}/{uuid.uuid4().hex}.txt") as out:
            out.write("".join(f"{line}\n" for line in lines).encode())

    def complete(self, delivery: str, lines: int) -> None:
        pass


@dataclass
class Delivered(WriterCommitMessage):
    lines: int


@dataclass
class LineWriter(DataSourceWriter):
    target: LineTarget
    delivery: str
    chunk: int

    def write(self, iterator: Iterator[Row]) -> Delivered:
        lines, total = [], 0
        for row in iterator:
            lines.append(row[0])
            if len(lines) == self.chunk:
                self.target.send(self.delivery, lines)
                lines, total = [], total + self.chunk
        if lines:
            self.target.send(self.delivery, lines)
        return Delivered(total + len(lines))

    def commit(self, messages: list[Delivered | None]) -> None:
        self.target.complete(self.delivery, sum(m.lines for m in messages if m))


class LineDelivery(DataSource):
    @classmethod
    def name(cls) -> str:
        return "line_delivery"

    def writer(self, schema: object, overwrite: bool) -> LineWriter:
        target = cloudpickle.loads(base64.b64decode(self.options["target"]))
        return LineWriter(target, self.options["delivery"], int(self.options["chunk"]))


def deliver(lines: DataFrame, target: LineTarget, delivery: str, chunk: int = 5000) -> None:
    """Send the ``line`` column in chunks of at most ``chunk`` lines, under the name ``delivery``."""
    lines.sparkSession.dataSource.register(LineDelivery)
    lines.select("line").write.format("line_delivery").mode("append").options(
        target=base64.b64encode(cloudpickle.dumps(target)).decode(), delivery=delivery, chunk=str(chunk)).save()
