"""Reading the landing tables and storing derived tables.

Raw tables are read by name from an input folder (``<folder>/<name>.parquet``)
and cast to their declared schemas.  Derived tables are written as Parquet
under a store root; each write is read back so later steps start from the
stored files instead of recomputing the lineage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlake import schemas
from supportlake.session import namespace_for, warehouse_root


def nullable(data_type: T.DataType) -> T.DataType:
    """The same type with every field, element and value nullable, as Parquet
    files are read back."""
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, nullable(f.dataType), True) for f in data_type.fields])
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(nullable(data_type.elementType), True)
    if isinstance(data_type, T.MapType):
        return T.MapType(nullable(data_type.keyType), nullable(data_type.valueType), True)
    return data_type


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.
    Columns the frame lacks are added as typed NULLs."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def scan_table(spark: SparkSession, source_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema (no
    footer inference; a column the files lack reads as NULL)."""
    declared = schema or schemas.RAW.get(name) or schemas.LANDING.get(name)
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if declared is None:
        return spark.read.parquet(path)
    return spark.read.schema(declared).parquet(path)


class RawTables:
    """The five raw landing tables of one input folder, plus the two feeds.

    ``extra_loads`` maps a raw table name to further DataFrames appended to
    it (for example a newly landed load), unioned by column name.
    """

    NAMES = ("raw_tickets", "raw_agents", "raw_departments", "raw_calendar", "raw_surveys")

    def __init__(self, spark: SparkSession, source_dir: str,
                 extra_loads: dict[str, Sequence[DataFrame]] | None = None,
                 batches: Sequence[int] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.extra_loads = extra_loads or {}
        self.batches = list(batches) if batches is not None else None
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = scan_table(self.spark, self.source_dir, name)
            for extra in self.extra_loads.get(name, ()):
                df = df.unionByName(conform(extra, schemas.RAW[name]))
            if self.batches is not None:
                df = df.where(F.col("batch_id").isin(self.batches))
            self._tables[name] = df
        return self._tables[name]

    @property
    def tickets(self) -> DataFrame:
        return self.table("raw_tickets")

    @property
    def agents(self) -> DataFrame:
        return self.table("raw_agents")

    @property
    def departments(self) -> DataFrame:
        return self.table("raw_departments")

    @property
    def calendar(self) -> DataFrame:
        return self.table("raw_calendar")

    @property
    def surveys(self) -> DataFrame:
        return self.table("raw_surveys")

    def with_landed(self, store: "TableStore") -> "RawTables":
        """The same tables together with all loads that landed in ``store``."""
        loads = {k: list(v) for k, v in self.extra_loads.items()}
        for name in self.NAMES:
            loads.setdefault(name, []).append(store.read_loads("raw", name, schemas.RAW[name]))
        return RawTables(self.spark, self.source_dir, loads, self.batches)

    def only_batches(self, batches: Sequence[int]) -> "RawTables":
        """The same tables restricted to some loads (pushed to the scan)."""
        return RawTables(self.spark, self.source_dir, self.extra_loads, batches)

    def through(self, batch_id: int) -> "RawTables":
        """The same tables as they were after load ``batch_id``."""
        earlier = RawTables(self.spark, self.source_dir)
        earlier._tables = {name: self.table(name).where(F.col("batch_id") <= batch_id) for name in self.NAMES}
        return earlier


#: The column of a version that lists the folders of its partitions.
PARTITION = "_partition_folder"


class TableStore:
    """Parquet tables under ``root/<layer>/<name>``, each write in a version folder of its own.

    A version counts once Spark has marked its write as complete, and the
    latest complete one is the table.  A failed write leaves the table as it
    was, and a DataFrame read earlier stays readable after the table is
    written again.  Old versions are never removed here; expire them with the
    storage's own rules, once no job reads them.

    A version of a partitioned table lists the folders of its partitions.  A
    partial write adds folders for the partitions it replaces and a version
    that lists them with the untouched ones of the version before.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, suffix: str = "") -> "TableStore":
        """The store of tables derived from one input folder, in the warehouse."""
        name = namespace_for(source_dir) + (f"_{suffix}" if suffix else "")
        return cls(spark, f"{warehouse_root(spark)}/{name}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def versions(self, layer: str, name: str) -> list[str]:
        """The folders of all complete versions; ``name`` may be a pattern."""
        return [mark.rsplit("/", 1)[0] for mark in self._folders(f"{self.path(layer, name)}/v*/_SUCCESS")]

    def live(self, layer: str, name: str) -> str | None:
        """The folder of the latest complete version, if there is one."""
        return max(self.versions(layer, name), default=None)

    def write_load(self, df: DataFrame, layer: str, name: str, load: int, part: int | None = None) -> DataFrame:
        """Store ``df`` as one load of a table that grows by loads and return
        it as stored.  The same load again takes the place of its earlier
        rows; other loads stay.

        A stream stores its load in parts, numbered from 0.  A part written
        again replaces itself, and part 0, like a whole load, starts the load
        anew."""
        return self.write(df, layer, f"{name}/load-{load}" + ("" if part is None else f".part-{part}"))

    def read_loads(self, layer: str, name: str, schema: T.StructType, load: int | None = None) -> DataFrame:
        """All loads of a table that grows by loads, or one of them, in their
        latest versions; no rows when none was stored."""
        latest: dict[str, dict[str, str]] = {}
        for folder in sorted(self.versions(layer, f"{name}/load-*"), key=lambda f: f.rsplit("/", 1)[1]):
            number, _, part = folder.rsplit("/", 2)[1].partition(".part-")
            if part in ("", "0"):
                latest[number] = {}
            latest.setdefault(number, {})[part] = folder
        folders = [f for number, parts in latest.items() if load is None or number == f"load-{load}" for f in parts.values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite",
              partition_by: Sequence[str] | None = None, dynamic: bool = False,
              read_back: bool = True) -> DataFrame | None:
        """Store ``df`` as a new version and return it as stored.  ``dynamic``
        replaces only the partitions that ``df`` has; ``mode="append"`` adds to
        the live version, or makes one with more folders if the table is
        partitioned."""
        live = self.live(layer, name) if mode == "append" and not partition_by else None
        folder = live or f"{self.path(layer, name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            self._write_partitions(df, layer, name, folder, partition_by, dynamic, mode == "append")
        else:
            df.write.mode(mode).parquet(folder)
        if not read_back:
            return None
        return self._open(folder, nullable(df.schema)).select(*df.columns)

    def _write_partitions(self, df: DataFrame, layer: str, name: str, folder: str, partition_by: Sequence[str], replace: bool, add: bool) -> None:
        """Write the partitions of ``df`` beside the versions, then the version that lists them."""
        data = f"{self.path(layer, name)}/partitions-{uuid.uuid4().hex}"
        # the files keep all columns, so a version can name folders of several writes
        copies = {f"_by_{c}": F.col(c) for c in partition_by}
        df.withColumns(copies).write.partitionBy(*copies).parquet(data)
        found = self._folders(f"{data}/{'/'.join(f'{c}=*' for c in copies)}")
        old = self.live(layer, name) if replace or add else None
        new = {path.split("/partitions-")[1].split("/", 1)[1] for path in found}
        if old and self.spark.read.parquet(old).columns == [PARTITION]:
            listed = [row[PARTITION] for row in self.spark.read.parquet(old).collect()]
            found += [path for path in listed if add or path.split("/partitions-")[1].split("/", 1)[1] not in new]
        listing = self.spark.createDataFrame([(path,) for path in found], f"{PARTITION} string") if found else df.limit(0)
        listing.coalesce(1).write.parquet(folder)

    def _folders(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        return sorted(f.getPath().toString() for f in found)

    def _open(self, folder: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows of a version, which holds them itself or lists folders."""
        df = self.spark.read.parquet(folder)
        read = self.spark.read if schema is None else self.spark.read.schema(schema)
        return read.parquet(*[row[PARTITION] for row in df.collect()]) if df.columns == [PARTITION] else read.parquet(folder)

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        df = self._open(self.live(layer, name) or self.path(layer, name))
        return conform(df, schema) if schema is not None else df

    def exists(self, layer: str, name: str) -> bool:
        return self.live(layer, name) is not None

    def ensure(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """Create an empty typed table when none exists yet."""
        if not self.exists(layer, name):
            self.write(self.spark.createDataFrame([], schema), layer, name, read_back=False)
        return self.read(layer, name, schema)
