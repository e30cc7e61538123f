"""Scans of the raw tables.

``load_table`` is the everyday reader: Parquet with the declared schema, so the
scan prunes columns and receives pushed-down filters. ``read_table`` applies a
column spec (keep, cast, drop rows with null integer fields, filter);
``read_shards`` unions every file of a folder whose name matches a pattern;
``read_tolerant`` and ``read_inferred`` are the CSV scans used on exported
files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.sources.specs import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan of one raw table (a file or a folder of shards) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def spec_filter(spec_filters: dict) -> Column | None:
    """AND of the spec's conditions: a scalar is equality, a list membership; null fails."""
    conds = []
    for column, value in spec_filters.items():
        if isinstance(value, (list, tuple, set)):
            conds.append(F.col(column).isin(*list(value)))
        else:
            conds.append(F.col(column) == F.lit(value))
    if not conds:
        return None
    return reduce(lambda a, b: a & b, conds)


def apply_filters(df: DataFrame, spec_filters: dict) -> DataFrame:
    cond = spec_filter(spec_filters)
    return df if cond is None else df.where(cond)


def apply_spec(df: DataFrame, spec: dict) -> DataFrame:
    """Keep and cast the declared columns, drop rows with a null required field, apply filters.

    Casts use ``try_cast`` so a malformed value becomes null instead of failing
    the job; a required field that fails its cast then drops the row.
    """
    cols = [F.col(f"`{name}`").try_cast(dtype).alias(name)
            for name, dtype in spec["columns"].items()]
    out = df.select(*cols)
    if spec.get("required"):
        out = out.dropna(how="any", subset=list(spec["required"]))
    return apply_filters(out, spec.get("filters", {}))


def read_table(spark: SparkSession, path: str, spec: dict, fmt: str = "parquet") -> DataFrame:
    """Scan ``path`` by a column spec. CSV files are read with a header and no inference."""
    if fmt == "csv":
        raw = spark.read.option("header", True).option("multiLine", True).option(
            "escape", '"').csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return apply_spec(raw, spec)


def read_shards(spark: SparkSession, pattern: str, spec: dict, fmt: str = "parquet"
                ) -> DataFrame:
    """Every file (or folder of files) matching the path glob ``pattern``, as one table
    read by a column spec; the shards are one multi-file scan."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    return apply_spec(reader.load(pattern), spec)


def read_tolerant(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """CSV scan that skips lines with too many fields instead of failing.

    Fields that a short line lacks, and values that do not fit their column's type, are null.
    """
    fields = spark.createDataFrame([], schema).schema.fields
    text = ", ".join([f"`{f.name}` string" for f in fields] + ["_surplus string"])
    # An empty surplus field is still one too many, so empty fields are not read as null here.
    lines = (spark.read.schema(text).option("header", True).option("multiLine", True).option("escape", '"')
             .option("nullValue", "\u0000").option("emptyValue", "").csv(path))
    return lines.where(F.col("_surplus").isNull()).select(*[
        F.nullif(F.col(f"`{f.name}`"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in fields])


def read_inferred(spark: SparkSession, path: str, index_column: str = "_c0") -> DataFrame:
    """Schema-less CSV scan: infers types, drops a saved index column and parses
    every column whose name contains ``time`` (or ``date``) as a timestamp."""
    raw = (spark.read.option("header", True).option("inferSchema", True)
           .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
           .option("preferDate", False).csv(path))
    keep = [c for c in raw.columns if c != index_column and c != ""]
    cols = []
    for name in keep:
        if "time" in name or "date" in name:
            cols.append(F.try_to_timestamp(F.col(f"`{name}`").cast("string"))
                        .cast("timestamp_ntz").alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return raw.select(*cols)
