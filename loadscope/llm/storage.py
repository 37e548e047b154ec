"""Intermediate tables in the shared folder, and fixed-size key filters.

A written table cuts the lineage and survives the loss of any executor. A key
filter answers "may this key be in that set?" with a bitmap whose size is fixed
before the data is seen, so it can be broadcast at any scale: a full filter
lets more rows through to the exact join behind it, never fewer.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.session import run_folder

#: 2^25 bits are 4 MB.
FILTER_BITS = 25
_PER_ROW = 15
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Where the tables stand that this process has written and not yet removed.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python in batches of ``BATCH_BYTES``; a size that the session sets itself stays.

    By default a batch ends after 10,000 rows, whatever their size, and texts or
    sets of shingles then take hundreds of megabytes in each task.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table into a new folder of the shared checkpoint directory and read it again."""
    bound_batches(df.sparkSession)
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``saved`` returned, once no later step reads them.

    Spark deletes the shuffle files behind them only when the driver collects its garbage, which may take hours on a
    driver with much memory, so that is asked for here too.
    """
    for table in tables:
        path, jvm = _WRITTEN.pop(table, None), table.sparkSession.sparkContext._jvm
        if path:
            place = jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
    if tables:
        jvm.System.gc()


def key_filter(df: DataFrame, key: Column, bits: int = FILTER_BITS) -> DataFrame:
    """Bitmap rows ``(_part, _bits)`` marking every 64-bit key; at most 2^(bits - 15) rows of 4 KB."""
    place = key.bitwiseAND(F.lit((1 << bits) - 1))
    return df.groupBy(F.shiftright(place, _PER_ROW).alias("_part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << _PER_ROW) - 1))).alias("_bits"))


def mark_possible(df: DataFrame, key: str, marks: DataFrame, name: str, bits: int = FILTER_BITS) -> DataFrame:
    """Add a boolean column ``name``: false only if the key is surely not in the filter."""
    place = F.col(key).bitwiseAND(F.lit((1 << bits) - 1))
    byte = F.shiftright(place.bitwiseAND(F.lit((1 << _PER_ROW) - 1)), 3).cast("int")
    value = F.conv(F.hex(F.substring(F.col("_bits"), byte + 1, F.lit(1))), 16, 10).cast("int")
    found = F.expr("shiftright(_value, _bit)").bitwiseAND(F.lit(1)) == 1
    joined = df.withColumn("_part", F.shiftright(place, _PER_ROW)).join(F.broadcast(marks), "_part", "left")
    return joined.withColumn("_value", value).withColumn("_bit", place.bitwiseAND(F.lit(7)).cast("int")).withColumn(name, F.coalesce(found, F.lit(False))).drop("_part", "_bits", "_value", "_bit")


def filter_array(marks: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter as one boolean array of 2^bits places for vectorised tests inside tasks (sent as packed bits)."""
    packed = np.zeros((1 << (bits - _PER_ROW), 1 << (_PER_ROW - 3)), np.uint8)
    for row in marks.collect():
        packed[row["_part"]] = np.frombuffer(row["_bits"], np.uint8)
    return packed.ravel()


def possible(packed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit keys may be in a packed filter."""
    place = keys & np.uint64(len(packed) * 8 - 1)
    return (packed[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def without(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` isn't in ``keys``; only rows that may be in it are shuffled."""
    marked = mark_possible(df, key, key_filter(keys, F.col(key)), "_possible")
    clear = marked.where(~F.col("_possible"))
    doubtful = marked.where("_possible").join(keys.select(key), key, "left_anti")
    return clear.unionByName(doubtful).drop("_possible")


def ordered_places(rows: DataFrame, key: str) -> DataFrame:
    """Write the rows with ``at``, their place (from 0) in the order of ``key``; no task sorts more than a range of them."""
    parts = saved(rows.repartitionByRange(key).withColumn("_range", F.spark_partition_id()), "ranges")
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.groupBy("_range").agg(F.count("*").alias("_rows")).select("_range", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    return saved(parts.withColumn("at", place).join(starts, "_range").withColumn("at", F.col("at") + F.col("_before")).drop("_range", "_before"), "ordered")
