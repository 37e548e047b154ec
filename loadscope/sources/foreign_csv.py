"""Headed CSV files made elsewhere, read into typed rows with the malformed records set aside.

Files may order their columns differently and may have further ones: the header of
each file says what its fields are. Files of one header are read together by Spark's
CSV reader with the declared types. A record with too few or too many fields, or with a
field that isn't of its type, isn't guessed at: its values are null, ``problem`` says
which of the two it is (``fields`` or ``value``), and ``line`` keeps its text.

An empty field is null, a quoted empty one is empty text. White space, leading zeros and
quoted line breaks are kept, so a file is read by one task. Only file names and headers
reach the driver, as many as there are files.
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadscope.sources.csv_io import LOSSLESS

_LINE, _OTHER = "_line", "_other_"
_OPTIONS = {"encoding": "UTF-8", "multiLine": True, "nullValue": "\0", "emptyValue": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _LINE} | LOSSLESS


def files_by_header(spark: SparkSession, path: str, names: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by their column order; a file whose header lacks one of ``names`` is an error."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    fields = F.transform(F.split(F.regexp_replace("value", "^\ufeff|\r$", ""), ","), lambda name: F.trim(F.regexp_replace(name, '^ *"|" *$', "")))
    is_header = F.size(F.array_except(F.lit(names), fields)) == 0
    files = defaultdict(list)
    for row in lines.groupBy("file").agg(F.first(F.when(is_header, fields), ignorenulls=True).alias("header")).collect():
        if row["header"] is None:
            raise ValueError(f"{row['file']} has no header with the columns {', '.join(names)}")
        files[tuple(row["header"])].append(unquote(row["file"]))
    return files


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per record of all files below ``path``: the columns of ``schema``, ``problem`` and ``line``."""
    parts = []
    for header, files in sorted(files_by_header(spark, path, schema.names).items()):
        own = [schema[name] if name in schema.names else StructField(f"{_OTHER}{i}", StringType()) for i, name in enumerate(header)]
        rows = spark.read.schema(StructType([*own, StructField(_LINE, StringType())])).options(header=True, **_OPTIONS).csv(files)
        as_text = StructType([*(StructField(f"_{i}", StringType()) for i in range(len(header))), StructField(_LINE, StringType())])
        has_all_fields = F.from_csv(_LINE, as_text.simpleString()[7:-1].replace(":", " "), {k: str(v) for k, v in _OPTIONS.items()})[_LINE].isNull()
        problem = F.when(F.col(_LINE).isNotNull(), F.when(has_all_fields, "value").otherwise("fields"))
        parts.append(rows.select(*[F.when(F.col(_LINE).isNull(), F.col(name)).alias(name) for name in schema.names], problem.alias("problem"), F.col(_LINE).alias("line")))
    out = parts[0] if parts else spark.createDataFrame([], StructType([*schema, StructField("problem", StringType()), StructField("line", StringType())]))
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_csv(spark: SparkSession, path: str, schema: StructType, out_folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the records into two tables below ``out_folder``, read again: sound rows, and malformed ones (``problem``, ``line``)."""
    table = f"{out_folder}/records"
    scan_csv(spark, path, schema).withColumn("sound", F.col("problem").isNull()).write.partitionBy("sound").parquet(table)
    records = spark.read.schema(StructType([*schema, StructField("problem", StringType()), StructField("line", StringType())]).add("sound", "boolean")).parquet(table)
    return records.where("sound").select(schema.names), records.where("not sound").select("problem", "line")
