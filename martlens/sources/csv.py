"""Headed UTF-8 CSV in and out.

Reading follows the common spreadsheet/pandas conventions: quoted fields may
hold commas, doubled quotes and line breaks (so records are parsed, not
lines), a byte-order mark may lead the file, and a whole field equal to one of
the usual null tokens is NULL. Everything is read as text first and cast to
declared types afterwards, so a numeric column holding ``NA`` stays numeric.

Writing keeps text exactly (no trimming, quotes doubled, line breaks quoted)
and timestamps with microseconds, so an export reads back to the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlens.operators.rollups import FILE_ORDER, with_file_order
from martlens.sources.store import CSV_WRITE_OPTIONS, TableStore, Version

# Whole-field values read as NULL (the pandas defaults).
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_BOM = "\ufeff"
_INT = r"^[+-]?\d+$"
_FLOAT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_BOOL = r"^(True|False|true|false|TRUE|FALSE)$"


def _nulled(c: Column) -> Column:
    return F.when(~c.isin(*NULL_TOKENS), c)


def _typed(c: Column, t: T.DataType) -> Column:
    if isinstance(t, T.StringType):
        return c
    if isinstance(t, T.BooleanType):
        return F.lower(c).try_cast("boolean")
    if isinstance(t, (T.DoubleType, T.FloatType)):
        v = c.try_cast(t)
        return F.when(~F.isnan(v), v)
    return c.try_cast(t)


def infer_types(df: DataFrame, columns: list[str]) -> dict[str, T.DataType]:
    """One aggregate pass choosing bigint, double, boolean or string per column:
    the narrowest type every non-null value fits."""
    if not columns:
        return {}
    probes = []
    for c in columns:
        v = F.col(c)
        probes += [
            F.bool_and(v.isNull() | v.rlike(_INT)).alias(f"{c}\0int"),
            F.bool_and(v.isNull() | v.rlike(_FLOAT)).alias(f"{c}\0float"),
            F.bool_and(v.isNull() | v.rlike(_BOOL)).alias(f"{c}\0bool"),
            F.count(v).alias(f"{c}\0n"),
        ]
    r = df.agg(*probes).collect()[0]
    out: dict[str, T.DataType] = {}
    for c in columns:
        if not r[f"{c}\0n"]:
            out[c] = T.StringType()
        elif r[f"{c}\0int"]:
            out[c] = T.LongType()
        elif r[f"{c}\0float"]:
            out[c] = T.DoubleType()
        elif r[f"{c}\0bool"]:
            out[c] = T.BooleanType()
        else:
            out[c] = T.StringType()
    return out


def csv_scan(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    multi_line: bool = True,
    infer_rest: bool = True,
    file_order: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read headed CSV into typed rows.

    Columns named in ``schema`` get its types; the others are inferred in one
    pass (``infer_rest``) or stay text. ``multi_line`` allows quoted line breaks
    but makes each file one split; turn it off for large files known to have
    none, so Spark can split them. ``file_order`` adds each row's place in the files
    (see ``rollups.with_file_order``). With ``strict``, a record with more or fewer fields than the header is an error."""
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true" if multi_line else "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )
    names = [c[1:] if c.startswith(_BOM) else c for c in raw.columns]
    renamed = (with_file_order(raw, text_files=True) if file_order else raw).toDF(*names, *[FILE_ORDER] * file_order)
    place = [F.col(FILE_ORDER)] * file_order
    nulled = renamed.select(*[_nulled(F.col(c)).alias(c) for c in names], *place)
    declared = {f.name: f.dataType for f in (schema.fields if schema else [])}
    rest = [c for c in names if c not in declared]
    types = {**(infer_types(nulled, rest) if infer_rest else {}), **declared}
    return nulled.select(*[_typed(F.col(c), types.get(c, T.StringType())).alias(c) for c in names], *place)


def csv_export(store: TableStore, table: str, df: DataFrame, run_key: str | None = None) -> Version:
    """Export ``df`` as headed UTF-8 CSV part files, replacing the earlier export."""
    return store.write(table, df, fmt="csv", options=CSV_WRITE_OPTIONS, run_key=run_key)


def read_export(store: TableStore, table: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared column types."""
    opts = {k: v for k, v in CSV_WRITE_OPTIONS.items() if k != "ignoreLeadingWhiteSpace"}
    opts.update({"multiLine": "true", "ignoreLeadingWhiteSpace": "false", "mode": "FAILFAST"})
    return store.read(table, schema=schema, options=opts)
