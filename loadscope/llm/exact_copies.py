"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they agree after every run of ASCII white space is replaced
by one space. Most texts have no copy, and their length together with the hash
of their first characters shows it, so only groups that survive both need the
hash of the whole text. Which groups survive is broadcast as a fixed-size bitmap:
no text is shuffled to find out, and a false hit only costs one needless hash.

All work is done by SQL functions. Null texts count as empty, so null and empty
texts are copies of each other. Of equal texts the row with the smallest id
stays (nulls last); of several rows with that id exactly one stays. An empty
table gives an empty result. Other columns never take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.storage import key_filter, mark_possible

PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def refined(docs: DataFrame, text: str, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Add ``_text`` (normalised), ``_group`` (hash of length and prefix) and ``_survives`` (the group has other rows)."""
    keyed = docs.withColumn("_text", normalised(F.col(text)))
    keyed = keyed.withColumn("_group", F.xxhash64(F.length("_text"), F.substring("_text", 1, prefix_chars)))
    shared = keyed.groupBy("_group").count().where("count > 1")
    return mark_possible(keyed, "_group", key_filter(shared, F.col("_group")), "_survives")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", hash_all: bool = False) -> DataFrame:
    """One row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``text_sha256`` is only filled where a copy was possible, unless ``hash_all``
    asks for the digest of every text. Rows are counted per (text, id) before
    they meet their group, so a text with very many copies stays small.
    """
    rows = refined(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_raw")), "_raw")
    digest = F.sha2("_text", 256)
    rows = rows.select("_id", "_survives", (digest if hash_all else F.when(F.col("_survives"), digest)).alias("_sha"), F.col("_group").cast("string").alias("_alone"))
    counted = rows.groupBy("_id", "_sha", F.coalesce("_sha", "_alone").alias("_key")).agg(F.count("*").alias("_rows"))
    groups = counted.groupBy("_key").agg(F.min("_id").alias("keep_id"), F.sum("_rows").alias("group_size"))
    joined = counted.join(groups, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))))
    return joined.select(F.col("_id").alias(id_col), "keep_id", "group_size", (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"), F.col("_sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows and columns without exact copies.

    Rows that surely have no copy pass straight through; only the texts of
    surviving groups are hashed in full and meet the ids that stay.
    """
    names = docs.columns
    inner = docs.toDF(*[f"c{i}" for i in range(len(names))])
    own_id, own_text = f"c{names.index(id_col)}", f"c{names.index(text)}"
    rows = refined(inner, own_text)
    alone = rows.where(~F.col("_survives")).select(inner.columns)
    shared = rows.where("_survives").withColumn("_sha", F.sha2("_text", 256))
    keepers = shared.groupBy("_sha").agg(F.min(own_id).alias("_keep"))
    kept = shared.join(keepers, (shared["_sha"] == keepers["_sha"]) & shared[own_id].eqNullSafe(keepers["_keep"])).drop(keepers["_sha"])
    return alone.unionByName(kept.dropDuplicates(["_sha"]).select(inner.columns)).toDF(*names)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text, the size of its group and the digest of its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return copy_groups(docs, hash_all=True)


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
), numbered AS (
  SELECT *, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size, row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id) AS place
  FROM texts WINDOW g AS (PARTITION BY text_sha256)
)
SELECT doc_id, keep_id, group_size, place = 1 AS kept, text_sha256 FROM numbered
"""
