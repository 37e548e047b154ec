"""Label spans of mixed-language text, and name each text's main language.

Languages are learned from labelled texts as counts of letter trigrams and of
scripts. A word's script (by Unicode range) leaves only languages that use it;
the others are considered again if none does. Each word gets a score per
language, and the Viterbi path through them pays a penalty for each switch, so
a few foreign words don't break a span but a foreign paragraph does.

A text's language is the one with most letters in its spans, and the score is
that share. A null text, or one without letters, is ``und`` with score 0. All
texts are labelled word by word in full; texts of a batch are walked in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.words import NOT_ALPHANUMERIC, Words, in_pieces, text_bytes, words_of

UNKNOWN = "und"
#: Trigrams are counted in so many places; a switch costs so much log-likelihood; a script counts from this share of a language's words.
PLACES, SWITCH, SCRIPT_SHARE = 1 << 14, 10.0, 0.01

#: First bytes of UTF-8 characters by script: Latin is 0.
_SCRIPT_RANGES = {1: (0xCD, 0xCF), 2: (0xD0, 0xD3), 3: (0xD4, 0xD5), 4: (0xD6, 0xD7), 5: (0xD8, 0xDB), 6: (0xE0, 0xE0), 7: (0xE1, 0xE1), 8: (0xE3, 0xE9), 9: (0xEA, 0xED)}
SCRIPTS = np.zeros(256, np.int8)
for _script, (_low, _high) in _SCRIPT_RANGES.items():
    SCRIPTS[_low : _high + 1] = _script
NUMBER_OF_SCRIPTS = len(_SCRIPT_RANGES) + 1

_NO_LETTER = NOT_ALPHANUMERIC.copy()
_NO_LETTER[0x30:0x3A] = True
_FOLDED = np.where(_NO_LETTER, 0, np.arange(256)).astype(np.uint32)
_FOLDED[0x41:0x5B] += 32


def letters(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words made of letters, the trigram place that ends at each byte (words are framed), and each word's script."""
    data, _ = text_bytes(texts)
    words = words_of(texts, _NO_LETTER)
    folded = np.concatenate([np.zeros(2, np.uint32), _FOLDED[data], np.zeros(1, np.uint32)])
    codes = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    places = (codes * np.uint32(2654435761)) >> np.uint32(32 - 14)
    scripts = np.maximum.reduceat(SCRIPTS[data], words.starts) if len(words.starts) else np.zeros(0, np.int8)
    return words, places, scripts


def count_features(texts: DataFrame) -> DataFrame:
    """``lang``, ``place`` and ``n`` over all rows of (lang, text): trigrams, and scripts of words behind them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in in_pieces(batches, "text"):
            words, places, scripts = letters(batch.column(1))
            names = batch.column(0).dictionary_encode()
            own = names.indices.to_numpy()
            lengths = words.ends - words.starts + 1
            inside = np.repeat(words.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            lang = own[words.text]
            both = np.concatenate([np.repeat(lang, lengths) * (PLACES + NUMBER_OF_SCRIPTS) + places[inside], lang * (PLACES + NUMBER_OF_SCRIPTS) + PLACES + scripts])
            found = np.bincount(both, minlength=len(names.dictionary) * (PLACES + NUMBER_OF_SCRIPTS)).reshape(-1, PLACES + NUMBER_OF_SCRIPTS)
            for name, row in zip(names.dictionary.to_pylist(), found, strict=True):
                sums[name] = sums.get(name, 0) + row
        for name, row in sums.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(row[at], pa.int64())], ["lang", "place", "n"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-likelihoods of trigrams by language, and which languages use which script."""

    def __init__(self, counts: DataFrame) -> None:
        """The counts have at most ``PLACES`` + scripts rows for each language, so they fit the driver."""
        table = counts.toPandas()
        self.names = sorted(table["lang"].unique())
        sums = np.zeros((len(self.names), PLACES + NUMBER_OF_SCRIPTS))
        sums[np.searchsorted(self.names, table["lang"]) if len(table) else [], table["place"].astype(int)] = table["n"]
        trigrams, scripts = sums[:, :PLACES] + 0.5, sums[:, PLACES:]
        self.scores = np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).T.astype(np.float32)
        self.uses = (scripts >= SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)).T & (scripts.T > 0)

    def word_scores(self, words: Words, places: np.ndarray, scripts: np.ndarray) -> np.ndarray:
        """A row per word, a column per language."""
        out = np.empty((len(words.starts), len(self.names)), np.float32)
        bounds = np.stack([words.starts, np.minimum(words.ends + 1, len(places))], axis=1).ravel()
        for k in range(len(self.names)) if len(out) else ():
            values = np.append(self.scores[places, k], np.float32(0))
            out[:, k] = np.add.reduceat(values, bounds)[::2]
        allowed = self.uses[scripts]
        out[~allowed & allowed.any(axis=1, keepdims=True)] -= 1e4
        return out


def best_paths(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language number of every word on the best path through each text; all texts move on word by word together."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
    total, path = scores.copy(), np.zeros(len(scores), np.int64)
    for step in range(1, len(active)):
        now = begins[: active[step]] + step
        before = total[now - 1]
        total[now] += np.maximum(before, before.max(axis=1, keepdims=True) - switch)
    full = np.flatnonzero(lengths)
    ends = begins[full] + lengths[full] - 1
    path[ends] = total[ends].argmax(axis=1)
    for step in range(len(active) - 1, 0, -1):
        now = begins[: active[step]] + step
        before, state = total[now - 1], path[now]
        best = before.argmax(axis=1)
        rows = np.arange(len(now))
        path[now - 1] = np.where(before[rows, state] >= before[rows, best] - switch, state, best)
    return path


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, ``lang_pred``, ``score`` and ``spans`` (lang, first, last: words from 0)."""
    names = np.array([*model.names, UNKNOWN], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", 8 << 20):
            words, places, scripts = letters(batch.column(1))
            if not model.names:
                words = Words(*(x[:0] for x in words[:3]), np.zeros(len(batch) + 1, np.int64))
            path = best_paths(model.word_scores(words, places, scripts), words.first) if model.names else np.zeros(0, np.int64)
            rows, sizes = words.text, words.ends - words.starts
            weights = np.bincount(rows * len(names) + path, sizes, len(batch) * len(names)).reshape(len(batch), len(names))
            for row in np.flatnonzero(weights.any(axis=1)):
                if not any(map(str.isalpha, batch.column(1)[row].as_py())):  # ends at the first letter
                    weights[row] = 0  # symbols outside ASCII only
            totals = weights.sum(axis=1)
            chosen = np.where(totals > 0, weights.argmax(axis=1), len(names) - 1)
            share = weights.max(axis=1) / np.maximum(totals, 1)
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(rows) != 0) | (np.diff(path) != 0)])) if len(rows) else np.zeros(0, np.int64)
            last = np.append(starts[1:], len(rows)) - 1
            spans = pa.StructArray.from_arrays([pa.array(names[path[starts]], pa.string()), pa.array(starts - words.first[rows[starts]]), pa.array(last - words.first[rows[starts]])], ["lang", "first", "last"])
            offsets = pa.array(np.searchsorted(starts, words.first), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[chosen], pa.string()), pa.array(share), pa.ListArray.from_arrays(offsets, spans)], ["id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(label, f"id {dict(docs.dtypes)[id_col]}, lang_pred string, score double, spans array<struct<lang: string, first: long, last: long>>").withColumnRenamed("id", id_col)


def held_out(doc_id: Column, parts: int = 4) -> Column:
    """A fixed part of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = LanguageModel(count_features(docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())))
    return label_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
