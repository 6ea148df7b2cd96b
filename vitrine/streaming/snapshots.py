"""Snapshots of a stream's output: a reader sees whole batches only, in few files.

Each batch is written to a folder of its own and then committed: a small list in
``_snapshots/`` names the folders that make up the output from then on.  Once ``FAN_IN``
folders of one level are listed, their rows are copied into one folder of the next level in
``_merged/``, so a list names a few folders per level however many batches there were, and a
row is copied once per level.  The batch folders stay, and so does what older lists name: a
reader keeps a complete snapshot while new batches arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Listed folders of one level that are merged into one of the next.
FAN_IN = 16


def batch_folder(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch_id={batch_id}"


class Snapshots:
    """The lists of one output.  Only one stream at a time may commit to them."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.output).getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [f.getPath().getName() for f in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def newest(self) -> int:
        """The last committed batch; -1 if there is none."""
        return max((int(name) for name in self._names(f"{self.output}/_snapshots") if name.isdecimal()), default=-1)

    def folders(self, batch_id: int) -> list[tuple[int, str]]:
        """(level, folder below the output) of everything that the list of a batch names."""
        stream = self._fs.open(self._path(f"{self.output}/_snapshots/{batch_id}"))
        try:
            lines = bytes(stream.readAllBytes()).decode().splitlines()
        finally:
            stream.close()
        return [(int(level), name) for level, name in (line.split(" ", 1) for line in lines)]

    def _before(self, batch_id: int) -> list[tuple[int, str]]:
        """What the output holds ahead of a batch.  Outputs without lists have finished
        batch folders only, but for the one that is being written."""
        newest = self.newest()
        if newest >= 0:
            return self.folders(newest)
        found = [int(name[9:]) for name in self._names(self.output) if name.startswith("batch_id=")]
        return [(0, f"batch_id={i}") for i in sorted(found) if i < batch_id]

    def _merged(self, listed: list[tuple[int, str]], batch_id: int) -> list[tuple[int, str]]:
        level = 0
        while len(full := [name for at, name in listed if at == level]) >= FAN_IN:
            name = f"_merged/{level + 1}-{batch_id}"
            self._read(full).write.mode("overwrite").parquet(f"{self.output}/{name}")
            listed = [(at, other) for at, other in listed if at != level] + [(level + 1, name)]
            level += 1
        return listed

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.output}/{name}" for name in names])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch and commit it.  A batch that was committed before is left as it
        is; one that failed halfway is written anew."""
        if batch_id <= self.newest():
            return
        before = self._before(batch_id)
        rows.write.mode("overwrite").parquet(batch_folder(self.output, batch_id))
        listed = self._merged([*before, (0, f"batch_id={batch_id}")], batch_id)
        # Written under another name first, so that no reader finds half a list.
        draft = self._path(f"{self.output}/_snapshots/.{uuid.uuid4().hex}")
        stream = self._fs.create(draft)
        stream.write("".join(f"{level} {name}\n" for level, name in listed).encode())
        stream.close()
        if not self._fs.rename(draft, self._path(f"{self.output}/_snapshots/{batch_id}")):
            raise OSError(f"batch {batch_id} of {self.output} could not be committed")

    def read(self) -> DataFrame:
        """All rows of the committed batches."""
        newest = self.newest()
        if newest < 0:
            return self.spark.read.parquet(self.output).drop("batch_id")
        return self._read([name for _, name in self.folders(newest)])
