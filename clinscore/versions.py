"""Folders whose content is replaced in one step, so that readers never see half of it.

The content is split into parts (one for a model, many for a keyed table), and each part has two
slots. New content goes to the slot that is not in use. Then one empty marker file, whose name says
which slot of every part counts, switches them all. A writer that dies before that leaves the earlier
content in force, and its half-written slots are overwritten by the next writer. A reader may
go on with earlier content until the part has been replaced twice. One writer works at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKERS = "_current"


@dataclass(frozen=True)
class Version:
    """Which parts exist and which slot each of them uses, as bit masks."""

    number: int = 0
    exists: int = 0
    slots: int = 0

    @property
    def name(self) -> str:
        return f"{self.number:012d}-{self.exists:x}-{self.slots:x}"

    @staticmethod
    def named(name: str) -> Version:
        number, exists, slots = name.split("-")
        return Version(int(number), int(exists, 16), int(slots, 16))

    def slot(self, part: int) -> int:
        return self.slots >> part & 1

    def switched(self, parts: list[int], empty: tuple[int, ...] = ()) -> Version:
        """The version after these parts have been replaced, some of them by nothing."""
        slots, exists = self.slots, self.exists
        for p in parts:
            slots ^= (exists >> p & 1) << p
            exists |= 1 << p
        for p in empty:
            exists &= ~(1 << p)
        return Version(self.number + 1, exists, slots)


class Replaceable:
    """A folder with switchable parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._made: list[Version] = []

    def _file(self, version: Version | None = None):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.path, _MARKERS, *([version.name] if version else [])]))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def current(self) -> Version:
        """The version in force; number 0 if nothing was written yet."""
        files, folder = self._file()
        if not files.exists(folder):
            return Version()
        names = [s.getPath().getName() for s in files.listStatus(folder)]
        return max((Version.named(n) for n in names if n[:1].isdigit()), key=lambda v: v.number, default=Version())

    def switch(self, version: Version) -> None:
        """Put a version in force; its parts must be complete."""
        files, marker = self._file(version)
        files.create(marker, False).close()
        for old in self._made:
            files, marker = self._file(old)
            files.delete(marker, False)
        self._made = [version]

    def folder(self, version: Version, part: int = 0) -> str:
        return f"{self.path}/slot={version.slot(part)}/part={part}"


class KeyedTable:
    """A stored table that is updated by key.

    Rows are split into parts by a hash of their key, and an update rewrites only the parts that it
    touches. ``parts`` cannot change once the table is written.
    """

    def __init__(self, spark: SparkSession, path: str, key: tuple[str, ...], parts: int = 64):
        self.store = Replaceable(spark, path)
        self.key, self.parts = list(key), parts

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int")

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(self._part()).distinct().collect())

    def _rows(self, version: Version, parts: list[int]) -> DataFrame | None:
        there = [self.store.folder(version, p) for p in parts if version.exists >> p & 1]
        return self.store.spark.read.parquet(*there) if there else None

    def _write(self, rows: DataFrame, version: Version) -> None:
        second = [p for p in range(self.parts) if version.slot(p)]
        placed = rows.withColumn("slot", self._part().isin(second).cast("int")).withColumn("part", self._part())
        # Rebalancing gives a part one file, or several if it is large.
        writer = placed.hint("rebalance", "slot", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("slot", "part").parquet(self.store.path)
        self.store.switch(version)

    def read(self) -> DataFrame | None:
        """The table as it is now; None if it is empty."""
        return self._rows(self.store.current(), list(range(self.parts)))

    def merge(self, rows: DataFrame, newest: str) -> None:
        """Keep one row per key, the one with the greatest ``newest`` column, out of the table's and these.

        Merging the same rows again changes nothing, so an interrupted merge can simply be repeated.
        """
        version, touched = self.store.current(), self._parts_of(rows)
        if not touched:
            return
        stored = self._rows(version, touched)
        both = rows if stored is None else stored.select(rows.columns).unionByName(rows)
        others = [c for c in rows.columns if c not in self.key]
        # Each column by itself: numbers are then kept in a hash table, where whole rows would have to be sorted.
        last = both.groupBy(*self.key).agg(*[F.max_by(c, newest).alias(c) for c in others])
        self._write(last.select(rows.columns), version.switched(touched))

    def replace(self, rows: DataFrame, keys: DataFrame) -> None:
        """Remove all rows with one of these keys and add ``rows``, whose keys are among them.

        A key may have many rows. Replacing twice by the same rows changes nothing.
        """
        keys = keys.select(self.key).distinct()
        version, touched = self.store.current(), self._parts_of(keys)
        if not touched:
            return
        stored, filled = self._rows(version, touched), set(self._parts_of(rows))
        if stored is not None:
            others = stored.select(rows.columns).join(keys, self.key, "left_anti")
            filled.update(self._parts_of(others))
            rows = others.select(rows.columns).unionByName(rows)
        self._write(rows, version.switched(touched, tuple(p for p in touched if p not in filled)))
