"""A hash-tree manifest of a dataset, which proves for each document that it is still what it was.

Every row is a leaf. Inside a source, leaves stand in the order of their ids; every 16
neighbours are hashed into a parent, level by level, until one hash is left for the
source, and the hashes of all sources are joined in the same way into one root. To
check a document its leaf is hashed again and carried up to the root with the hashes
beside its way: no other document is read.

Where a leaf stands is counted, not sorted: each source keeps a bitmap of its ids as
64-bit words, empty words left out, and a directory of how many ids stand before each
word, with sums over 1,024 neighbours at each level. A leaf's place is its word's
count and the bits below its own. No task sees more than 1,024 words, 64 ids or 16
hashes of a source at once, however large it is.

Ids are integers. Nulls take part in the hashes; a null id stands before all others
and a null source before all others. Rows that share source and id are leaves of
their own, in the order of their hashes, and only they are sorted. Columns that aren't
hashed are ignored. An empty table gives an empty manifest, and a document that is
not in the manifest is not verified.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.storage import ordered_places, saved

#: Columns that make up a leaf, in this order; the first is the id, the second the source.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: 2^4 = 16 hashes make a parent; 2^6 = 64 ids a word; 2^10 = 1,024 entries a group of the directory.
FAN, WORD, GROUP = 4, 6, 10
_ALL = (1 << FAN) - 1
#: Words are numbered from 1, that of the smallest long; word 0 is that of null ids.
_FIRST_WORD = (1 << 63 - WORD) + 1
_PATH = "array<struct<left: string, right: string>>"


class Manifest(NamedTuple):
    """``index`` tells where an id's leaf stands; ``runs`` holds 16 leaves a row with the hashes beside their way up."""

    index: DataFrame
    runs: DataFrame


def leaves(docs: DataFrame, columns: tuple[str, ...] = LEAF_COLUMNS) -> DataFrame:
    """``id``, ``tree`` (the source's key) and ``leaf``, the SHA-256 of all columns with their lengths."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    tree = F.coalesce(F.concat(F.lit("."), F.col(columns[1]).cast("string")), F.lit(""))
    return docs.select(F.col(columns[0]).cast("long").alias("id"), tree.alias("tree"), F.sha2(F.concat(*[part(name) for name in columns]), 256).alias("leaf"))


def _keyed(rows: DataFrame) -> DataFrame:
    word = F.coalesce(F.shiftright("id", WORD) + F.lit(_FIRST_WORD), F.lit(0))
    return rows.withColumn("word", word).withColumn("place", F.coalesce(F.col("id").bitwiseAND(F.lit((1 << WORD) - 1)), F.lit(0)).cast("int"))


def _counted_before(words: DataFrame, low: int, high: int) -> DataFrame:
    """Add ``before``, the rows of the tree in lower words, and ``total``, all its rows; words lie from ``low`` to ``high``."""
    group = F.shiftright("word", GROUP)
    all_of = Window.partitionBy("tree", group)
    before = F.coalesce(F.sum("n").over(all_of.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if low >> GROUP == high >> GROUP:
        return words.withColumn("before", before).withColumn("total", F.sum("n").over(all_of))
    upper = _counted_before(words.groupBy("tree", group.alias("word")).agg(F.sum("n").alias("n")), low >> GROUP, high >> GROUP)
    upper = upper.select("tree", F.col("word").alias("group"), F.col("before").alias("base"), "total")
    joined = words.withColumn("before", before).withColumn("group", group).join(upper, ["tree", "group"])
    return joined.withColumn("before", F.col("before") + F.col("base")).drop("group", "base")


def id_index(rows: DataFrame) -> DataFrame:
    """The bitmaps of all ids with their directory: ``tree``, ``word``, ``bits``, ``more`` (repeats by place), ``before``, ``total``."""
    ids = _keyed(rows).groupBy("tree", "word", "place").agg(F.count("*").alias("n"))
    words = ids.groupBy("tree", "word").agg(
        F.expr("bit_or(shiftleft(1L, place))").alias("bits"),
        F.collect_list(F.when(F.col("n") > 1, F.struct("place", (F.col("n") - 1).alias("n")))).alias("more"),
        F.sum("n").alias("n"),
    )
    words = saved(words, "id-bitmaps")
    low, high = words.agg(F.min("word"), F.max("word")).first()
    return saved(_counted_before(words, low or 0, high or 0).drop("n"), "id-index")


def located(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``at``, the place of each row's leaf in its tree (null: not in the index), and ``total``, the leaves of the tree."""
    keyed, names = _keyed(rows), rows.columns
    below = F.expr("bit_count(bits & ~shiftleft(-1L, place))") + F.expr("aggregate(filter(more, x -> x.place < place), 0L, (sum, x) -> sum + x.n)")
    at = F.when(F.expr("bits & shiftleft(1L, place)") != 0, F.col("before") + below)
    repeated = F.expr("exists(more, x -> x.place = place)")
    alone = keyed.join(index, ["tree", "word"], "left").where(~F.coalesce(repeated, F.lit(False)))
    shared = keyed.join(index.where(F.size("more") > 0), ["tree", "word"]).where(repeated)
    turn = F.row_number().over(Window.partitionBy("tree", "word", "place").orderBy("leaf")) - 1
    return alone.select(*names, at.alias("at"), "total").unionByName(shared.select(*names, (at + turn).alias("at"), "total"))


def _parents(nodes: DataFrame) -> DataFrame:
    """Put each 16 neighbours (``tree``, ``at``, ``leaf``, ``total``) into the slots of one row and hash them."""
    entry = F.struct(F.col("at").bitwiseAND(F.lit(_ALL)).cast("int").alias("slot"), "leaf")
    runs = nodes.groupBy("tree", F.shiftright("at", FAN).alias("at")).agg(F.map_from_entries(F.collect_list(entry)).alias("by_slot"), F.max("total").alias("total"))
    runs = runs.withColumn("slots", F.expr("transform(sequence(0, size(by_slot) - 1), slot -> by_slot[slot])"))
    return runs.select("tree", "at", "total", "slots", F.when(F.col("total") == 1, F.col("slots")[0]).otherwise(F.sha2(F.concat_ws("", "slots"), 256)).alias("hash"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The rows of slots of every level above these nodes, up to one row for each tree."""
    levels = [saved(_parents(nodes), "hash-tree")]
    while levels[-1].where(F.col("total") > _ALL + 1).limit(1).count():
        upper = levels[-1].where(F.col("total") > _ALL + 1).select("tree", "at", F.col("hash").alias("leaf"), F.shiftright(F.col("total") + _ALL, FAN).alias("total"))
        levels.append(saved(_parents(upper), "hash-tree"))
    return levels


def _ends(levels: list[DataFrame]) -> DataFrame:
    """The last hash of each tree."""
    ends = [runs.where(F.col("total") <= _ALL + 1).select("tree", "hash") for runs in levels]
    return ends[0] if len(ends) == 1 else ends[0].unionByName(_ends(levels[1:]))


def beside(slot: Column) -> Column:
    """The hashes left and right of a slot, as an array of one step; a lone leaf has no step."""
    left, right = F.concat_ws("", F.slice("slots", F.lit(1), slot)), F.concat_ws("", F.slice("slots", slot + 2, F.lit(_ALL + 1)))
    return F.when(F.col("total") == 1, F.array().cast(_PATH)).otherwise(F.array(F.struct(left.alias("left"), right.alias("right"))))


def _with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Rows of the lowest level with the columns of ``roots`` (one row a tree) and ``path`` lengthened down to them."""
    carried, known = [name for name in roots.columns if name not in ("tree", "path")], None
    for runs in reversed(levels):
        here = runs.where(F.col("total") <= _ALL + 1).join(roots, "tree")
        if known is not None:
            here = here.unionByName(runs.where(F.col("total") > _ALL + 1).join(known, ["tree", "at"]))
        children = here.withColumn("slot", F.explode(F.expr("sequence(0, size(slots) - 1)")))
        known = children.select("tree", (F.shiftleft("at", FAN) + F.col("slot")).alias("at"), F.concat(beside(F.col("slot")), "path").alias("path"), *carried)
    return here


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = LEAF_COLUMNS) -> Manifest:
    """Hash all documents and write the manifest's tables into the shared folder."""
    rows = saved(leaves(docs, columns), "leaves")
    index = id_index(rows)
    levels = _levels(located(rows, index))

    sources = ordered_places(_ends(levels), "tree")
    everything = sources.select(F.lit("").alias("tree"), "at", F.col("hash").alias("leaf"), F.lit(sources.count()).cast("long").alias("total"))
    tops = _levels(everything)
    root = _ends(tops).select("tree", F.array().cast(_PATH).alias("path"), F.col("hash").alias("root"))
    top_paths = _with_paths(tops, root).withColumn("slot", F.explode(F.expr("sequence(0, size(slots) - 1)")))
    top_paths = top_paths.select((F.shiftleft("at", FAN) + F.col("slot")).alias("at"), F.concat(beside(F.col("slot")), "path").alias("path"), "root")
    roots = saved(sources.join(top_paths, "at").select("tree", "path", F.col("hash").alias("subroot"), "root"), "source-hashes")
    return Manifest(index, saved(_with_paths(levels, roots).drop("hash"), "manifest"))


def verified(manifest: Manifest, docs: DataFrame, columns: tuple[str, ...] = LEAF_COLUMNS) -> DataFrame:
    """Hold documents as they are now against the manifest.

    One row per document: its id, ``leaf`` as the manifest has it, ``subroot`` (of its source), ``root``,
    ``proof_sha256`` (of the hashes beside its way up), ``folded_root`` (the root that follows from the document
    as it is now) and ``verified``.
    """
    now = located(leaves(docs, columns), manifest.index).drop("total").withColumnRenamed("leaf", "now")
    now = now.withColumn("slot", F.col("at").bitwiseAND(F.lit(_ALL)).cast("int")).withColumn("at", F.shiftright("at", FAN))
    found = now.join(manifest.runs, ["tree", "at"], "left").withColumn("way", F.concat(beside(F.col("slot")), "path"))
    folded = F.aggregate("way", F.col("now"), lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))
    proof = F.sha2(F.array_join(F.transform("way", lambda step: F.concat(step["left"], step["right"])), ""), 256)
    found = found.select(F.col("id").alias(columns[0]), F.col("slots")[F.col("slot")].alias("leaf"), "subroot", "root", proof.alias("proof_sha256"), F.when(F.col("way").isNotNull(), folded).alias("folded_root"))
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
