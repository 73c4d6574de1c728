"""Tables that change together, kept as plain Parquet layers behind one commit record.

A job that keeps several tables current must switch them all at once, must not count a
delivery twice when it is repeated after a stop, and must not rewrite or reread everything for a
small change. A ``TableSet`` is a folder that does this with Parquet files alone:

- Each change writes only its own rows, as a new layer of the table.
- ``publish`` writes one small record that names the layers of every table and what has been
  loaded so far. Readers follow the newest record. Until it is written, nothing has changed;
  files of a change that was stopped midway are never read.
- Layers are merged as they grow: a new layer takes in every layer before it that is not at least
  twice as large. A table of n rows therefore has about log2(n) layers however many changes it
  has had, and a row is rewritten about log2(n) times.

How layers combine is a property of the table. Without ``combine``, the newest row of a key
replaces earlier ones. With it, rows of a key are aggregated column by column, so a change can take
back earlier amounts by adding negative ones.

One job at a time may change a set. Files of merged layers stay, as running queries may
still read them; ``unused_folders`` lists those that no record newer than a given one names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LAYER = "__rf_layer"
_RECORDS = "_records"


class TableSet:
    """The tables in ``folder`` as of the newest record, with changes made through this object."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())
        numbers = self._record_numbers()
        self.version = max(numbers, default=0)
        record = self._read_record(self.version) if numbers else {"tables": {}, "progress": {}}
        self._tables: dict[str, dict] = record["tables"]
        self.progress: dict[str, Any] = record["progress"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def most_rows(self) -> int:
        """Rows stored for the largest table, those of all its layers together."""
        return max((sum(layer["rows"] for layer in table["layers"]) for table in self._tables.values()), default=0)

    def read(self, name: str) -> DataFrame:
        """One row per key, with the changes made so far through this object."""
        return self._merged(self._tables[name], self._tables[name]["layers"])

    def change(self, name: str, rows: DataFrame, keys: Sequence[str],
               combine: Mapping[str, str] | None = None) -> None:
        """Add ``rows``, one per key. ``combine`` names an aggregate (sum, min or max) per other column."""
        table = self._tables.setdefault(name, {"keys": list(keys), "combine": combine and dict(combine), "layers": []})
        added = self._write(name, rows)
        earlier, total = list(table["layers"]), added["rows"]
        if not total and earlier:
            return
        taken = []
        while earlier and earlier[-1]["rows"] < 2 * total:
            taken.insert(0, earlier.pop())
            total += taken[0]["rows"]
        merged = self._write(name, self._merged(table, [*taken, added])) if taken else added
        table["layers"] = [*earlier, merged]

    def replace(self, name: str, rows: DataFrame) -> None:
        """Put ``rows`` in place of the whole table."""
        self._tables[name] = {"keys": [], "combine": None, "layers": [self._write(name, rows)]}

    def publish(self, **progress: Any) -> None:
        """Switch all readers to the changed tables at once, and note what has been loaded."""
        self.progress = {**self.progress, **progress}
        record = json.dumps({"tables": self._tables, "progress": self.progress})
        draft = self._path(f"{_RECORDS}/draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(record.encode()))
        stream.close()
        if not self._files.rename(draft, self._path(f"{_RECORDS}/{self.version + 1:012d}")):
            raise RuntimeError(f"version {self.version + 1} of {self.folder} exists: another job changed the tables")
        self.version += 1

    def unused_folders(self, since_version: int | None = None) -> list[str]:
        """Layer folders that no record from ``since_version`` (default: the newest) on names."""
        oldest = self.version if since_version is None else since_version
        used = {layer["path"] for n in self._record_numbers() if n >= oldest
                for table in self._read_record(n)["tables"].values() for layer in table["layers"]}
        found = [str(layer.getPath()) for table in self._files.listStatus(self._path(""))
                 if table.getPath().getName() != _RECORDS for layer in self._files.listStatus(table.getPath())]
        return sorted(path for path in found if "/".join(path.split("/")[-2:]) not in used)

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def _record_numbers(self) -> list[int]:
        records = self._path(_RECORDS)
        found = self._files.listStatus(records) if self._files.exists(records) else []
        return [int(name) for name in (f.getPath().getName() for f in found) if name.isdigit()]

    def _read_record(self, number: int) -> dict:
        path = f"{self.folder}/{_RECORDS}/{number:012d}"
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def _write(self, name: str, rows: DataFrame) -> dict:
        path = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{path}")
        written = self.spark.read.parquet(f"{self.folder}/{path}")
        return {"path": path, "rows": written.count(), "schema": written.schema.json()}

    def _layer(self, layer: Mapping) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(json.loads(layer["schema"]))).parquet(
            f"{self.folder}/{layer['path']}")

    def _merged(self, table: Mapping, layers: Sequence[Mapping]) -> DataFrame:
        keys, combine = table["keys"], table["combine"]
        frames = [self._layer(layer) for layer in layers]
        if len(frames) == 1:
            return frames[0]
        if combine:
            stacked = reduce(DataFrame.unionByName, frames)
            return stacked.groupBy(*keys).agg(*(getattr(F, how)(c).alias(c) for c, how in combine.items())).select(
                *frames[0].columns)
        # the first layer is by far the largest: only keys are compared with it, and none of its rows are regrouped
        first, later = frames[0], frames[1:]
        changed = later[0]
        if len(later) > 1:
            values = [c for c in first.columns if c not in keys]
            stacked = reduce(DataFrame.unionByName, [f.withColumn(_LAYER, F.lit(i)) for i, f in enumerate(later)])
            newest = stacked.groupBy(*keys).agg(F.max_by(F.struct(*values), _LAYER).alias(_LAYER))
            changed = newest.select(*keys, f"{_LAYER}.*")
        return rows_without(first, changed, keys).unionByName(changed)


def rows_without(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` whose key doesn't occur in ``other``; null keys match null keys."""
    return _by_key(rows, other, keys, "left_anti")


def rows_within(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` whose key occurs in ``other``; null keys match null keys."""
    return _by_key(rows, other, keys, "left_semi")


def _by_key(rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    wanted = other.select(*(F.col(k).alias(f"__rf_k{i}") for i, k in enumerate(keys)))
    return rows.join(wanted, [rows[k].eqNullSafe(wanted[f"__rf_k{i}"]) for i, k in enumerate(keys)], how)
