"""Mix sources in given proportions by taking each document never, once or twice.

Entropy balancing picks, among all rates of documents that give a source its target
number of words, those that stay closest to taking every document once. They are
tilted exponentially by size: rate / (2 - rate) = exp(tilt * size). A source's tilt
solves a convex problem of one unknown. All sources take Newton steps at once over a
table of how many documents have which size, so a step costs no pass over documents.
Steps are taken on the log-odds of a source's share of its most words, which grow almost
evenly with the tilt, so a handful of steps is enough even for nearly full sources.

Rates become copies by a fixed random number of each id, so that reruns agree; then the
documents closest to the other choice change it, smaller ones last, until a source's
words are as near to its target as its documents allow.

All work is done by SQL functions. A null text has no words, a null source is a source
of its own, null ids share one random number, and so do repeated rows. Other columns
take no part. An empty table gives an empty result; a source without words has a
target of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.llm.storage import ordered_places, saved

#: A document is taken twice at most.
MOST = 2
#: Words of the mix for each word of the documents, and the weights that sources get in turn.
MIX_SIZE, WEIGHTS = 1.5, (3, 1, 2)
#: Steps end when each source's expected words are this close to its target.
CLOSE = 1e-6
_CHANGES, _BINS = 3, 4096


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shared_targets(sources: DataFrame, amount: float) -> DataFrame:
    """Add ``target``: ``amount`` shared by ``weight``, but never above ``MOST`` times ``source_size``.

    What a full source can't take is shared again among the others. Only sums reach the driver.
    """
    full, share = F.lit(MOST) * F.col("source_size"), 0.0
    while True:
        is_full = full <= F.lit(share) * F.col("weight")
        taken, weight = sources.agg(F.sum(F.when(is_full, full)), F.sum(F.when(~is_full, F.col("weight")))).first()
        level = (amount - (taken or 0)) / weight if weight else share
        if level <= share:
            return sources.withColumn("target", F.least(full.cast("double"), F.lit(share) * F.col("weight")))
        share = level


def rate(size: Column) -> Column:
    """How often a document of this size should be taken, from its source's ``tilt`` and ``mean_size``."""
    return F.when(F.col("target") >= F.lit(MOST * (1 - 1e-9)) * F.col("source_size"), F.lit(float(MOST))).otherwise(F.lit(MOST) / (F.exp(-F.col("tilt") * size / F.col("mean_size")) + 1))


def tilts(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``tilt`` to the sources by Newton steps; ``sizes`` has ``key``, ``size`` and ``n``, its number of documents."""
    now = saved(sources.withColumn("tilt", F.lit(0.0)), "tilts")
    words, scaled = F.col("n") * F.col("size"), F.col("size") / F.col("mean_size")
    while True:
        own = rate(F.col("size"))
        sums = sizes.where("size > 0").join(now, "key").groupBy("key").agg(F.sum(words * own).alias("_words"), F.sum(words * scaled * own * (1 - own / MOST)).alias("_slope"))
        ahead, most = now.join(sums, "key", "left"), MOST * F.col("source_size")
        spread = F.col("_words") * (1 - F.col("_words") / most)
        odds = F.ln(F.col("target") / (most - F.col("target"))) - F.ln(F.col("_words") / (most - F.col("_words")))
        step = F.when((F.col("target") < most) & (F.abs(F.col("target") - F.col("_words")) > CLOSE * F.col("target")), odds * spread / F.col("_slope")).otherwise(0.0)
        ahead = saved(ahead.withColumn("_step", step).withColumn("tilt", F.col("tilt") + F.col("_step")).drop("_words", "_slope"), "tilts")
        now = ahead.drop("_step")
        if not ahead.where("_step <> 0").limit(1).count():
            return now


def _nearer(rows: DataFrame, key: str = "key") -> DataFrame:
    """Change ``copies`` by one for the documents closest to it, as many as bring each source nearest to its target."""
    gaps = rows.groupBy(key).agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("_gap"))
    gaps = saved(gaps.select(key, F.abs("_gap").alias("_gap"), F.signum("_gap").cast("int").alias("_way")), "gaps")
    open_rows = rows.join(gaps, key)
    able = (F.col("size") > 0) & (F.col("size") < 2 * F.col("_gap")) & (F.col("copies") + F.col("_way")).between(0, MOST) & (F.col("_way") != 0)
    away = F.when(F.col("_way") > 0, F.col("copies") + 1 - F.col("_drawn")).otherwise(F.col("_drawn") - F.col("copies"))
    # Documents change in the order of their distance to the other choice, and of their size where that is alike.
    rank = F.floor(away * _BINS).cast("long") * 64 + F.floor(F.log2("size")).cast("long")
    open_rows = open_rows.withColumn("_rank", F.when(able, rank))
    steps = open_rows.where("_rank is not null").groupBy(key, "_rank").agg(F.sum("size").alias("_words"), F.first("_gap").alias("_most"))
    before = F.sum("_words").over(Window.partitionBy(key).orderBy("_rank")) - F.col("_words") / 2
    last = saved(steps.withColumn("_before", before).where("_before <= _most").groupBy(key).agg(F.max("_rank").alias("_last")), "gaps")
    changed = F.when(F.col("_rank") <= F.col("_last"), F.col("copies") + F.col("_way")).otherwise(F.col("copies"))
    return open_rows.join(last, key, "left").withColumn("copies", changed).select(rows.columns)


def mix(docs: DataFrame, id_col: str = "doc_id", source: str = "source", text: str = "text", mix_size: float = MIX_SIZE, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per document: its id, ``size`` in words, ``source_size``, ``target`` (its source's), ``rate``, ``copies`` and ``taken`` words.

    Sources get the weights in turn, in the order of their names (null last).
    """
    key = F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1"))
    sized = saved(docs.select(F.col(id_col).alias("_id"), key.alias("key"), word_count(F.col(text)).alias("size")), "document-sizes")
    sizes = saved(sized.groupBy("key", "size").agg(F.count("*").alias("n")), "size-counts")

    sources = sizes.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"))
    turn = F.array(*[F.lit(float(weight)) for weight in weights])
    sources = ordered_places(sources, "key").withColumn("weight", turn[(F.col("at") % len(weights)).cast("int")]).drop("at")
    amount = mix_size * (sources.agg(F.sum("source_size")).first()[0] or 0)
    balanced = tilts(sizes, shared_targets(sources, amount))

    number = F.shiftrightunsigned(F.xxhash64("_id"), 11) / F.lit(float(1 << 53))
    rows = sized.join(balanced, "key").withColumn("rate", rate(F.col("size"))).withColumn("_drawn", F.col("rate") + number)
    rows = rows.withColumn("copies", F.floor("_drawn").cast("int"))
    for _ in range(_CHANGES):
        rows = _nearer(rows)
    return rows.select(F.col("_id").alias(id_col), "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
