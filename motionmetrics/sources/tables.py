"""Reading input tables and writing layer tables.

Layer tables live in a *lake*, a schema of Spark's catalog.  Every write is
recorded in a small write log (table, version, rows, write time) that the
table audit reads.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir, checkpoint_root, lake_root

WRITE_LOG = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)


# Largest number of rows in one written file.
MAX_RECORDS_PER_FILE = 5_000_000
# Appends that a table takes before they are stored as one.
MAX_PARTS = 50


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan the table ``name`` stored as ``<data_dir>/<name>.<fmt>``."""
    return spark.read.format(fmt).load(f"{data_dir.rstrip('/')}/{name}.{fmt}")


class Lake:
    """Layer tables (bronze, silver, gold) of one root folder, as tables of a schema in Spark's catalog.

    Each write is saved as a table under a new name. When it is complete, the
    view that bears the layer table's name is pointed at it. A write that stops
    half-way therefore changes nothing, and results returned earlier keep
    reading the tables they were planned on. One writer at a time may change a
    table. To keep the tables for later sessions, use a lasting catalog, such as
    a Hive metastore.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = "lake_" + hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:12]

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str) -> "Lake":
        return cls(spark, lake_root(spark, data_dir))

    def path(self, table: str) -> str:
        """Folder for files that belong to the lake but aren't tables, such as exports."""
        return f"{self.root}/{table}"

    def _name(self, table: str) -> str:
        return f"{self.schema}.{re.sub('[^a-z0-9]+', '_', table.lower())}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def _parts(self, table: str) -> list[dict]:
        """The saved tables that the view adds up: {"name", "replaces": where the groups it replaces are listed}."""
        if not self.exists(table):
            return []
        return json.loads(self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table)} ('parts')").first()["value"])

    def _save(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> str:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.schema} LOCATION '{self.root}'")
        name = f"{self._name(table)}_{uuid.uuid4().hex}"
        writer = df.write.format("parquet").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)
        return name

    def _point(self, table: str, parts: list[dict], columns: list[str]) -> None:
        """Let the view show all rows of ``parts`` but those that a later part replaces."""
        listed = ", ".join(f"`{c}`" for c in columns)
        selects = []
        for i, part in enumerate(parts):
            joins = "".join(f" LEFT ANTI JOIN {later['replaces']} USING (`{later['by']}`)" for later in parts[i + 1 :] if later.get("replaces"))
            selects.append(f"SELECT {listed} FROM {part['name']}{joins}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(table)} TBLPROPERTIES ('parts' = '{json.dumps(parts)}') AS "
                       + " UNION ALL ".join(selects))

    def write(self, df: DataFrame, table: str, *, mode: str = "overwrite",
              partition_by: list[str] | tuple[str, ...] = (),
              cluster_by: list[str] | tuple[str, ...] = (), groups: DataFrame | None = None,
              arranged: bool = False) -> DataFrame:
        """Write ``df``, log the write and return the stored table.

        Mode "overwrite" replaces the table, "append" adds rows, and "replace"
        puts the new rows in place of all rows of some groups and keeps the
        others. The only column of ``groups`` lists these, such as game ids.

        A partitioned write is first range-partitioned by the partition columns
        and ``cluster_by``: every task then writes few partition folders, a
        large partition (one busy game) is split over many tasks instead of
        one, and files carry narrow min/max statistics for the clustered
        columns.  Files are capped at ``MAX_RECORDS_PER_FILE`` rows.  Rows read
        from a table that was stored so already are ``arranged`` and stay in place.
        """
        columns = df.columns
        if partition_by and not arranged:
            df = df.repartitionByRange(*partition_by, *cluster_by)
        part = {"name": self._save(df, table, tuple(partition_by))}
        parts = [] if mode == "overwrite" else self._parts(table)
        if mode == "replace" and parts:
            part |= {"replaces": self._save(groups.distinct(), table + "_replaced"), "by": groups.columns[0]}
        if len(parts) >= MAX_PARTS:  # many small additions become one table before the next
            parts = [{"name": self._save(self.read(table), table, tuple(partition_by))}]
        self._point(table, [*parts, part], columns)
        stored = self.read(table)
        self._log(table, mode, stored.count())
        return stored

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _log(self, table: str, mode: str, rows: int) -> None:
        log_path = self.path("_write_log")
        version = 0
        if self._logged():
            last = (
                self.spark.read.schema(WRITE_LOG).parquet(log_path)
                .where(F.col("table") == table).agg(F.max("version")).first()[0]
            )
            version = 0 if last is None else last + 1
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(table, version, mode, rows, now)], WRITE_LOG)
        entry.coalesce(1).write.mode("append").parquet(log_path)

    def _logged(self) -> bool:
        fs, log = self._fs(self.path("_write_log"))
        return bool(fs.exists(log))

    def write_log(self) -> DataFrame:
        if not self._logged():
            return self.spark.createDataFrame([], WRITE_LOG)
        return self.spark.read.schema(WRITE_LOG).parquet(self.path("_write_log"))


def stage_table(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write an intermediate result as Parquet under the checkpoint folder and read it back.

    Like a reliable checkpoint this cuts the lineage (a lost executor does not
    recompute upstream work), and the stored copy is columnar: later scans
    read only the columns they need and push filters down.  The copy is
    deleted when the application ends.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = f"{checkpoint_root(spark)}/staged/{label}-{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    df.write.mode("error").parquet(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


# Text survives a round trip: padding is kept, quotes are doubled, and a value may hold line breaks.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "quote": '"'}


def export_csv(df: DataFrame, path: str, *, order_by=None) -> str:
    """Write a table as a single CSV file with a header row, ``part-00000.csv`` in the folder ``path``.

    The rows are sorted and written in parallel; the sorted parts are then
    joined byte by byte. The columns' types are stored beside the file.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    parts = f"{path}-parts-{uuid.uuid4().hex}"
    rows = df.orderBy(*order_by) if order_by is not None else df
    rows.write.mode("error").options(**CSV_OPTIONS).csv(parts)

    target = jvm.org.apache.hadoop.fs.Path(path)
    fs, folder = target.getFileSystem(conf), jvm.org.apache.hadoop.fs.Path(parts)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(path + "/part-00000.csv"), True)
    try:
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        for name in sorted(f.getPath().getName() for f in fs.listStatus(folder)):
            if name.startswith("part-"):
                piece = fs.open(jvm.org.apache.hadoop.fs.Path(folder, name))
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(piece, out, 1 << 20, False)
                piece.close()
    finally:
        out.close()
    fs.delete(folder, True)
    types = fs.create(jvm.org.apache.hadoop.fs.Path(path + "/_schema.json"), True)
    types.write(bytearray(df.schema.json().encode("utf-8")))
    types.close()
    return path


def exported_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The column types stored with an export; None for a CSV from elsewhere."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path + "/_schema.json")
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return T.StructType.fromJson(json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV back with a declared schema (ids stay text, a quoted nothing is an empty text, not null)."""
    options = CSV_OPTIONS | {"header": True, "multiLine": True, "nullValue": "\0"}
    return spark.read.schema(schema).options(**options).csv(path)
