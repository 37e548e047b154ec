"""Text quality by co-training on two views of each document.

One classifier sees the text (its mix of characters and words), the other only
the metadata (source, language, stated length). Both start from labelled
documents. In each round each view labels the unlabelled documents it is surest
of, and the other view learns from them. Labelled documents that no view has
learned from then calibrate both, and a last model weighs the two.

Fitting uses a bounded sample: at most ``LABELLED`` labelled and ``UNLABELLED``
other documents, drawn by a hash of the id. Every document is scored, over its
whole text. Null texts, sources and languages are values of their own. Without
labels of both kinds every document scores 1 and stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.words import WHITE_SPACE, in_pieces, text_bytes, words_of

LABELLED, UNLABELLED = 20_000, 20_000
#: Rounds of exchange, and the share of the unlabelled documents each view labels in a round.
ROUNDS, EXCHANGED = 3, 0.05
#: Documents that score lower are rejected.
KEEP_FROM = 0.5
SOURCE_PLACES = 64

#: Kinds of bytes: white space, line breaks, digits, upper case, lower case, sentence marks, other ASCII, beyond ASCII.
_KINDS = np.full(256, 6)
_KINDS[0x80:], _KINDS[[9, 11, 12, 13, 32]], _KINDS[10] = 7, 0, 1
_KINDS[0x30:0x3A], _KINDS[0x41:0x5B], _KINDS[0x61:0x7B] = 2, 3, 4
_KINDS[[ord(x) for x in ".,;:?'\"-()"]] = 5


def text_view(texts: pa.Array) -> np.ndarray:
    """A row of features per text."""
    data, begins = text_bytes(texts)
    words, n = words_of(texts, WHITE_SPACE), len(texts)
    sizes, counts = np.maximum(np.diff(begins), 1), np.diff(words.first)
    rows = np.repeat(np.arange(n), np.diff(begins))
    kinds = np.bincount(rows * 8 + _KINDS[data], minlength=n * 8).reshape(n, 8) / sizes[:, None]
    owner, lengths = words.text, words.ends - words.starts

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, n) / np.maximum(counts, 1)

    same = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))
    last, before = data[words.ends - 1], data[np.maximum(words.ends - 2, words.starts)]
    odd_end = (last == before) & (_KINDS[last] != 4) & (_KINDS[last] != 3) & (lengths > 1)
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]) / np.maximum(counts, 1)
    long_words, short_lines = mean(lengths > 20), np.bincount(rows[data == 124], minlength=n) / np.maximum(counts, 1)
    return np.column_stack([kinds, np.log1p(counts), np.log1p(counts) ** 2 / 10, mean(lengths) / 10, mean(same), mean(odd_end), distinct, long_words, short_lines, mean(lengths == 1)])


def metadata_view(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """A row of features per document from its metadata."""
    out = np.zeros((len(source), SOURCE_PLACES + 2))
    for column, prefix in ((source, "source"), (lang, "lang")):
        encoded = column.cast(pa.string()).fill_null("\0").dictionary_encode()
        places = np.array([zlib.crc32(f"{prefix} {x}".encode()) % SOURCE_PLACES for x in encoded.dictionary.to_pylist()], np.int64)
        out[np.arange(len(source)), places[encoded.indices.to_numpy()]] = 1
    known = n_chars.cast(pa.float64()).fill_null(-1).to_numpy()
    out[:, -2], out[:, -1] = np.log1p(np.maximum(known, 0)), known < 0
    return out


class Logistic:
    """Logistic regression on standardised features by Newton steps with a ridge."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> None:
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = self._inputs(x)
        self.weights = np.zeros(z.shape[1])
        penalty = np.full(z.shape[1], ridge)
        penalty[-1] = 1e-6
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            slope = z.T @ (y - p) - penalty * self.weights
            self.weights += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty), slope)

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])

    def logit(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class."""
        return np.clip(self._inputs(x) @ self.weights, -15, 15)

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class."""
        return 1 / (1 + np.exp(-self.logit(x)))


class CoTrained:
    """Two views trained on each other's confident labels, calibrated and combined."""

    def __init__(self, views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = ROUNDS) -> None:
        """``labels``: 0, 1, or -1 for unlabelled rows."""
        known = np.flatnonzero(labels >= 0)
        learn, calibrate, free = known[known % 4 != 0], known[known % 4 == 0], np.flatnonzero(labels < 0)
        if any(len(np.unique(labels[x])) < 2 for x in (learn, calibrate)):
            learn = calibrate = known
        taught = [(learn, labels[learn])] * 2
        for turn in range(rounds + 1):
            self.models = [Logistic(view[rows], y) for view, (rows, y) in zip(views, taught, strict=True)]
            if turn == rounds or not len(free):
                break
            share = labels[learn].mean()
            most = max(2, int(EXCHANGED * len(free)))
            for k in (0, 1):
                order = np.argsort(self.models[k].logit(views[k][free]), kind="stable")
                good, bad = order[len(order) - int(most * share) :], order[: most - int(most * share)]
                sure = np.concatenate([good[self.models[k].chance(views[k][free[good]]) > 0.95], bad[self.models[k].chance(views[k][free[bad]]) < 0.05]])
                rows, y = taught[1 - k]
                taught[1 - k] = np.concatenate([rows, free[sure]]), np.concatenate([y, self.models[k].chance(views[k][free[sure]]) > 0.5])
        raw = [model.logit(view[calibrate]) for model, view in zip(self.models, views, strict=True)]
        self.scales = [Logistic(x[:, None], labels[calibrate]) for x in raw]
        self.joint = Logistic(np.column_stack([s.logit(x[:, None]) for s, x in zip(self.scales, raw, strict=True)]), labels[calibrate])

    def chances(self, views: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated probabilities of good quality: by text, by metadata, and by both."""
        raw = [s.logit(m.logit(v)[:, None]) for s, m, v in zip(self.scales, self.models, views, strict=True)]
        return *(1 / (1 + np.exp(-x)) for x in raw), self.joint.chance(np.column_stack(raw))


def _inputs(docs: DataFrame, id_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), "text", "source", "lang", F.col("n_chars").cast("double").alias("n_chars"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> CoTrained | None:
    """Fit on a bounded sample of labelled and unlabelled documents; null without labels of both kinds."""
    known = labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min("quality").cast("int").alias("label"))
    drawn = F.xxhash64("id", F.lit("sample"))
    labelled = known.join(docs.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi").orderBy(drawn, "id").limit(LABELLED)
    others = docs.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct().join(known, "id", "left_anti").orderBy(drawn, "id").limit(UNLABELLED).withColumn("label", F.lit(-1))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            both = [text_view(batch.column(1)), metadata_view(*(batch.column(k) for k in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(5), *(pa.array(list(x), pa.list_(pa.float64())) for x in both)], ["id", "label", "text_view", "metadata_view"])

    kind = dict(docs.dtypes)[id_col]
    sample = _inputs(docs, id_col).join(F.broadcast(labelled.unionByName(others)), "id").mapInArrow(features, f"id {kind}, label int, text_view array<double>, metadata_view array<double>")
    table = sample.toPandas().sort_values("id", kind="stable")
    if set(table["label"]) & {0, 1} != {0, 1}:
        return None
    return CoTrained((np.stack(table["text_view"]), np.stack(table["metadata_view"])), table["label"].to_numpy())


def _with_scores(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    score = "struct<text_score: double, metadata_score: double, score: double>"

    @F.arrow_udf(score)
    def scored(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        out = [np.ones((len(text), 3))] if model is None else []
        batches = in_pieces(iter([pa.RecordBatch.from_arrays([text, source, lang, n_chars], ["text", "source", "lang", "n_chars"])]), "text")
        for piece in batches if model else ():
            out.append(np.column_stack(model.chances((text_view(piece.column(0)), metadata_view(*piece.columns[1:])))))
        table = np.concatenate(out) if out else np.zeros((0, 3))
        return pa.StructArray.from_arrays([pa.array(x) for x in table.T], ["text_score", "metadata_score", "score"])

    return docs.withColumn("_scores", scored(F.col("text"), F.col("source"), F.col("lang"), F.col("n_chars").cast("double")))


def score_quality(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """The input columns with ``text_score``, ``metadata_score`` and ``score`` (0 to 1); columns of these names are replaced."""
    found = _with_scores(docs, model)
    return found.select(*(c for c in docs.columns if c not in ("text_score", "metadata_score", "score")), "_scores.*")


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The input rows and columns without documents of poor quality."""
    return _with_scores(docs, fit_quality(docs, labels)).where(F.col("_scores.score") >= KEEP_FROM).drop("_scores")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by both views, and whether it stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return found.select("doc_id", "score", "text_score", "metadata_score", (F.col("score") >= KEEP_FROM).alias("kept"))
