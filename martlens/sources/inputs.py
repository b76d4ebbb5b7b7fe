"""Reading raw inputs from a folder of exports.

Each table is ``<folder>/<name>.parquet`` (a file or a directory of part
files), ``<folder>/<name>``, headed CSV ``<folder>/<name>.csv``, or a file named for it. Columns are cast to the declared schema, so a
loosely typed export still yields stable types; columns the library never
names pass through at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlens.operators.rollups import FILE_ORDER, with_file_order
from martlens.schemas import ORDER_SENSITIVE_TABLES, RAW_SCHEMAS
from martlens.sources.csv import csv_scan

#: Tables whose CSV exports hold line breaks within fields; Spark can split the files of the others.
MULTI_LINE_TABLES = frozenset({"shop_reviews", "rate_pages"})

_FILE_ORDER_TYPE = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("block", T.LongType()), T.StructField("row", T.LongType())]
)


def conform(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast to ``schema``: declared columns first, in order, missing ones as NULL;
    undeclared columns follow unchanged."""
    declared = [
        (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    names = set(schema.fieldNames())
    extra = [F.col(c) for c in df.columns if c not in names and c not in keep]
    return df.select(*declared, *extra, *[F.col(c) for c in keep if c in df.columns])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed, empty stand-in for an optional input that is missing."""
    df = spark.createDataFrame([], RAW_SCHEMAS[name])
    if name in ORDER_SENSITIVE_TABLES:
        df = df.withColumn(FILE_ORDER, F.lit(None).cast(_FILE_ORDER_TYPE))
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_input(spark: SparkSession, folder: str, name: str, files: dict[str, str] | None = None) -> DataFrame | None:
    """Read one raw table from ``folder`` cast to its declared schema; None if there is none.

    It is ``<name>.parquet``, ``<name>`` or headed CSV ``<name>.csv``, or the file that ``files``
    names for the table. A table that is there but can't be read is an error, as is a CSV without the table's key (its first
    column) or with broken records.
    Order-sensitive tables also get ``_file_order`` (file path, row position),
    captured at the scan before anything can reorder rows."""
    named = [files[name]] if files and name in files else [f"{name}.parquet", name, f"{name}.csv"]
    path = next((p for p in (f"{folder}/{n}" for n in named) if path_exists(spark, p)), None)
    if path is None:
        return None
    ordered = name in ORDER_SENSITIVE_TABLES
    if path.endswith(".csv"):
        raw = csv_scan(spark, path, RAW_SCHEMAS[name], multi_line=name in MULTI_LINE_TABLES, infer_rest=False, file_order=ordered, strict=True)
        key = RAW_SCHEMAS[name].fieldNames()[0]
        if key not in raw.columns:
            raise ValueError(f"{path} is no export of {name}: it has no column {key!r}")
    else:
        raw = spark.read.parquet(path)
        raw = with_file_order(raw) if ordered else raw
    return conform(raw, RAW_SCHEMAS[name], keep=(FILE_ORDER,))


def read_inputs(
    spark: SparkSession, folder: str, names: tuple[str, ...], required: frozenset[str] = frozenset(),
    files: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read several raw tables; missing optional ones become typed empty tables."""
    out: dict[str, DataFrame] = {}
    for name in names:
        df = read_input(spark, folder, name, files)
        if df is None:
            if name in required:
                raise FileNotFoundError(f"required input {name!r} not found in {folder}")
            df = empty_table(spark, name)
        out[name] = df
    return out
