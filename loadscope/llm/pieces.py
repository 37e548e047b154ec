"""Encode texts into the pieces of a SentencePiece model, with the N best segmentations, and decode them.

All segmentations of a text form a lattice of pieces. Pieces don't reach across
the beginning of a word, so the lattice falls into chunks, and equal chunks are
solved once. A forward Viterbi pass gives the best score up to every byte; these
scores are exact heuristics for a backward A* search, which therefore only walks
along segmentations that it returns. To find a text's N best, only the N - 1
chunks whose second best segmentation costs least need that search.

As the model expects, a space is put before the text, and spaces belong to the
piece that follows. Bytes that no piece covers have pieces of their own, at a score
below every other piece. So every text, with white space of any kind, decodes to
itself. A null text is encoded as an empty one, which has a single piece for the space.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadscope.llm.storage import bound_batches
from loadscope.llm.words import hash_spans, in_pieces, mix, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
#: Segmentations for each text; how much lower than all others a single byte's piece scores.
BEST, BYTE_PENALTY = 3, 10.0
#: Bytes of chunks that are solved together; a group takes about a hundred times as much memory.
GROUP_CELLS = 400_000
_BASE, _NONE = np.uint64(0x9E3779B97F4A7C15), -1e18
_SPACE_MARK = "▁"


class Vocabulary(NamedTuple):
    """Pieces as bytes (the space mark is a plain space), with ids and scores."""

    pieces: dict[bytes, tuple[int, float]]
    single: list[tuple[int, float]]  # by byte
    texts: list[bytes]  # by id


def read_vocabulary(model: str) -> Vocabulary:
    """The pieces of a SentencePiece model file."""
    source = sentencepiece.SentencePieceProcessor(model_file=model)
    pieces, single, texts = {}, [(source.unk_id(), 0.0)] * 256, []
    for k in range(source.get_piece_size()):
        text = source.id_to_piece(k)
        if source.is_byte(k):
            texts.append(bytes([int(text[1:-1], 16)]))
        elif source.is_control(k) or source.is_unknown(k) or source.is_unused(k):
            texts.append(b"")
        else:
            texts.append(text.replace(_SPACE_MARK, " ").encode())
            pieces[texts[-1]] = k, source.get_score(k)
    least = min(score for _, score in pieces.values()) - BYTE_PENALTY
    for k, text in enumerate(texts):
        if source.is_byte(k):
            single[text[0]] = k, least
    return Vocabulary(pieces, single, texts)


class Solved(NamedTuple):
    """Chunks with their best pieces (``ids[first[i]:first[i + 1]]``), scores, and the loss of the second best."""

    ids: np.ndarray
    first: np.ndarray
    scores: np.ndarray
    losses: np.ndarray
    forward: list[np.ndarray]  # best score up to each byte


class Lattice:
    """Solves many chunks at a time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary.pieces))
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(self.longest, _BASE)), dtype=np.uint64)
        names = list(vocabulary.pieces)
        data = np.frombuffer(b"".join(names), np.uint8)
        ends = np.cumsum([len(x) for x in names])
        hashes = np.array([self._hash(data[b - len(x) : b]) for x, b in zip(names, ends, strict=True)], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([vocabulary.pieces[x][0] for x in names])[order]
        self.scores = np.array([vocabulary.pieces[x][1] for x in names])[order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[mix(self.hashes) >> np.uint64(42)] = True
        self.single_ids, self.single_scores = (np.array(x) for x in zip(*vocabulary.single, strict=True))
        used = np.zeros(256, bool)
        used[data] = True
        self.alone = ~used  # bytes that no longer piece holds

    def _hash(self, data: np.ndarray) -> np.uint64:
        return ((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)][::-1]).sum(dtype=np.uint64)

    def solve(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Solved:
        """Best segmentations of the chunks ``data[start : start + size]``, solved in groups of like sizes."""
        parts: list[tuple] = [()] * len(sizes)
        scores, losses = np.zeros(len(sizes)), np.full(len(sizes), np.inf)
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            width = max(12, int(sizes[order[at]] * 1.5))
            upto = min(int(np.searchsorted(sizes[order], width, "right")), at + max(1, GROUP_CELLS // width))
            group = order[at:upto]
            scores[group], losses[group], solved = self._group(data, starts[group], sizes[group])
            for k, one in zip(group.tolist(), solved, strict=True):
                parts[k] = one
            at = upto
        lengths = np.array([len(x[0]) for x in parts], np.int64)
        return Solved(np.concatenate([x[0] for x in parts]) if parts else np.zeros(0, np.int64), np.append(0, np.cumsum(lengths)), scores, losses, [x[1] for x in parts])

    def _group(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        n, width, rows = len(starts), int(sizes.max()), np.arange(len(starts))
        chars = data[np.minimum(starts[:, None] + np.arange(width), len(data) - 1)].T
        prefix = np.zeros((width + 1, n), np.uint64)
        forward = np.full((width + 1, n), _NONE)
        forward[0] = 0
        back, piece = np.zeros((width + 1, n), np.int32), np.zeros((width + 1, n), np.int32)
        edges = []
        for end in range(1, width + 1):
            prefix[end] = prefix[end - 1] * _BASE + chars[end - 1] + np.uint64(1)
            ids, best = self.single_ids[chars[end - 1]], forward[end - 1] + self.single_scores[chars[end - 1]]
            edges.append((end, 1, rows, self.single_scores[chars[end - 1]]))
            steps = np.ones(n, np.int32)
            for size in range(1, min(end, self.longest) + 1):
                keys = prefix[end] - prefix[end - size] * self.powers[size]
                hit = np.flatnonzero(self.filter[mix(keys) >> np.uint64(42)])
                at = np.minimum(np.searchsorted(self.hashes, keys[hit]), len(self.hashes) - 1)
                same = self.hashes[at] == keys[hit]
                hit, at = hit[same], at[same]
                if not len(hit):
                    continue
                edges.append((end, size, hit, self.scores[at]))
                total = forward[end - size][hit] + self.scores[at]
                better = total > best[hit]
                best[hit[better]], ids[hit[better]], steps[hit[better]] = total[better], self.ids[at[better]], size
            forward[end], piece[end], back[end] = best, ids, steps

        on_path = np.zeros((width + 1, n), bool)
        place, order = sizes.copy(), []
        while (live := np.flatnonzero(place > 0)).size:
            on_path[place[live], live] = True
            order.append((live, piece[place[live], live]))
            place[live] -= back[place[live], live]
        backward = np.full((width + 1, n), _NONE)
        backward[sizes, rows] = 0
        second = np.full(n, -np.inf)
        for end, size, own, gains in reversed(edges):
            behind = backward[end][own] + gains
            start = backward[end - size]
            start[own] = np.maximum(start[own], behind)
        for end, size, own, gains in edges:
            whole = forward[end - size][own] + gains + backward[end][own]
            aside = ~(on_path[end][own] & (back[end][own] == size) & (forward[end][own] == forward[end - size][own] + gains)) & (whole > _NONE / 2)
            second[own[aside]] = np.maximum(second[own[aside]], whole[aside])
        scores = forward[sizes, rows]
        owner = np.concatenate([x[0] for x in order]) if order else np.zeros(0, np.int64)
        flat = np.concatenate([x[1] for x in order]) if order else np.zeros(0, np.int64)
        turn = np.lexsort((-np.arange(len(owner)), owner))
        lists = np.split(flat[turn], np.cumsum(np.bincount(owner, minlength=n))[:-1])
        columns = np.ascontiguousarray(forward.T)
        return scores, scores - second, [(ids, columns[k]) for k, ids in enumerate(lists)]

    def n_best(self, chunk: bytes, forward: np.ndarray, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of one chunk by backward A* search."""
        found, agenda, number = [], [(-float(forward[len(chunk)]), 0, len(chunk), 0.0, ())], 0
        while agenda and len(found) < n:
            _, _, end, behind, tail = heapq.heappop(agenda)
            if not end:
                ids = []
                while tail:
                    ids.append(tail[0])
                    tail = tail[1]
                found.append((behind, ids))
                continue
            for size in range(1, min(end, self.longest) + 1):
                part = chunk[end - size : end]
                for edge in (self.vocabulary.pieces.get(part), self.vocabulary.single[part[0]] if size == 1 else None):
                    if edge:
                        number += 1
                        score = behind + edge[1]
                        heapq.heappush(agenda, (-(float(forward[end - size]) + score), number, end - size, score, (edge[0], tail)))
        return found


def chunks_of(texts: pa.Array, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts with a space before each; where chunks start and end; and each text's first chunk."""
    data, begins = text_bytes(texts)
    begins = begins + np.arange(len(begins))
    spaced = np.full(begins[-1], 0x20, np.uint8)
    inner = np.ones(len(spaced), bool)
    inner[begins[:-1]] = False
    spaced[inner] = data
    space, lone = spaced == 0x20, alone[spaced]
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens |= lone
    opens[1:] |= lone[:-1]
    opens[begins[:-1]] = True
    starts = np.flatnonzero(opens)
    return spaced, starts, np.append(starts[1:], len(spaced)), np.searchsorted(starts, begins)


def gather(first: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Places of all entries of the chosen lists, list after list."""
    sizes = (first[1:] - first[:-1])[which]
    return np.repeat(first[:-1][which] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


ENCODED = "struct<ids: array<int>, scores: array<double>, changes: array<array<struct<at: int, size: int, ids: array<int>>>>>"
_ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("scores", pa.list_(pa.float64())), ("changes", pa.list_(pa.list_(pa.struct([("at", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))]))))])


def encode_batch(lattice: Lattice, texts: pa.Array, best: int) -> pa.Array:
    """Segmentations of a batch: piece ids of the best, scores of all, and what the others change in the best."""
    data, starts, ends, first = chunks_of(texts, lattice.alone)
    _, at, which = np.unique(hash_spans(data, starts, ends, lower=False), return_index=True, return_inverse=True)
    solved = lattice.solve(data, starts[at], (ends - starts)[at])
    counts = np.diff(solved.first)[which]
    before = np.append(0, np.cumsum(counts))
    losses, totals = solved.losses[which], np.append(0, np.cumsum(solved.scores[which]))
    known: dict[int, list] = {}
    scores, changes = [], []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = losses[low:high]
        near = np.argpartition(own, best - 2)[: best - 1] if len(own) >= best > 1 else np.arange(len(own) if best > 1 else 0)
        ways: list[tuple[float, list]] = [(0.0, [])]
        for k in near[np.isfinite(own[near])].tolist():
            kind = int(which[low + k])
            if kind not in known:
                chunk = data[starts[at[kind]] : ends[at[kind]]].tobytes()
                known[kind] = lattice.n_best(chunk, solved.forward[kind], best)
            top, place = known[kind][0][0], {"at": int(before[low + k] - before[low]), "size": int(counts[low + k])}
            joined = [(loss + top - score, [*done, place | {"ids": ids}] if turn else done) for loss, done in ways for turn, (score, ids) in enumerate(known[kind])]
            ways = sorted(joined, key=lambda x: x[0])[:best]
        whole = totals[high] - totals[low]
        scores.append([float(whole - loss) for loss, _ in ways])
        changes.append([done for _, done in ways[1:]])
    ids = pa.ListArray.from_arrays(pa.array(before[first], pa.int32()), pa.array(solved.ids[gather(solved.first, which)].astype(np.int32)))
    return pa.StructArray.from_arrays([ids, pa.array(scores, _ENCODED[1].type), pa.array(changes, _ENCODED[2].type)], fields=list(_ENCODED))


def encode(text: Column, vocabulary: Vocabulary, best: int = BEST) -> Column:
    """A struct per text: ``ids`` of the best segmentation, ``scores`` of the best few, and ``changes``.

    ``changes`` tells for each further segmentation which ``size`` ids from
    place ``at`` are replaced by which ``ids``.
    """

    @F.arrow_udf(ENCODED)
    def encoded(texts: pa.Array) -> pa.Array:
        lattice = _lattice(vocabulary)
        parts = [encode_batch(lattice, x.column(0), best) for x in in_pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 1 << 20)]
        return pa.concat_arrays(parts) if parts else pa.array([], _ENCODED)

    return encoded(F.coalesce(text, F.lit("")))


_LATTICES: dict[int, Lattice] = {}


def _lattice(vocabulary: Vocabulary) -> Lattice:
    """One lattice for each vocabulary and Python process."""
    key = hash((len(vocabulary.texts), b"\0".join(vocabulary.texts)))
    if key not in _LATTICES:
        _LATTICES[key] = Lattice(vocabulary)
    return _LATTICES[key]


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that a list of piece ids stands for; a null list gives null."""
    first = np.append(0, np.cumsum([len(x) for x in vocabulary.texts]))
    data = np.frombuffer(b"".join(vocabulary.texts), np.uint8)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        flat, offsets = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
        parts = []
        for low in range(0, len(lists), 256):
            own = offsets[low : low + 257]
            chosen = flat[own[0] : own[-1]]
            text = data[gather(first, chosen)].tobytes()
            ends = np.append(0, np.cumsum(np.diff(first)[chosen]))[own - own[0]].tolist()
            parts += [text[a + 1 : b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.array([x if y else None for x, y in zip(parts, lists.is_valid().to_pylist(), strict=True)], pa.string())

    return decoded(ids)


def encode_documents(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """The input columns with ``encoded`` appended, which replaces a column of that name.

    ``model`` is a SentencePiece model file; by default the one in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    bound_batches(docs.sparkSession)
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    kept = [k for k, name in enumerate(docs.columns) if name.lower() != "encoded"]
    schema = StructType([*(docs.schema[k] for k in kept), *StructType.fromDDL(f"encoded {ENCODED}")])
    names = schema.names

    # Results leave a task piece by piece; a column function would hold those of a whole batch.
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(vocabulary)
        for batch in in_pieces(batches, text, 1 << 18):
            found = encode_batch(lattice, batch.column(batch.schema.get_field_index(text)), BEST)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), found], names)

    return docs.mapInArrow(encoded, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, the scores of its best segmentations, and whether the ids decode to its text."""
    bound_batches(spark)
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").withColumn("encoded", encode(F.col("text"), vocabulary))
    same = decode(F.col("encoded.ids"), vocabulary) == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.size("encoded.ids").cast("long").alias("n_pieces"), F.col("encoded.ids").alias("piece_ids"), F.col("encoded.scores").alias("scores"), same.alias("decodes_to_text"))
