"""Subword encoding and decoding with a SentencePiece vocabulary.

The encoding of a text is the sequence of pieces with the highest total score (the unigram
rule), characters without a piece being spelled in bytes.  That is a shortest-path problem
in the max-plus semiring, and it is solved as a parallel scan:

* no piece runs on from a word into the space behind it, so texts fall apart into *atoms*
  (spaces and the word after them), and each distinct atom of a slice is solved once, all
  atoms abreast;
* a text longer than ``CHUNK`` bytes is split at any character into chunks that go to
  different tasks.  A chunk's *transfer matrix* holds, for every number of bytes by which a
  piece may reach into it and out of it, the best score in between.  Matrices combine
  associatively; once the reach at every boundary is known, each chunk is traced back alone.

Spaces take the place of SentencePiece's mark U+2581, and a text starts with one, as usual.
The mark itself, where a text holds it, is spelled in bytes, so every text decodes exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.llm.textarrays import HashIndex, mix, powers, prefix_hashes, ranges, text_slices, word_hashes
from seastate.plans.io import publish_new

CHUNK = 1 << 17
ATOM_BYTES = 40  # longer atoms are solved one by one
SLICE_BYTES = 1 << 21
_NEVER = -1e300


@dataclass
class Vocabulary:
    """Pieces as bytes with their scores, and the ids that spell single bytes."""

    texts: list[bytes]  # what each id decodes to
    scores: dict[bytes, tuple[float, int]]  # piece -> (score, id)
    spell: np.ndarray
    unknown: float

    def __reduce__(self):
        """Only the pieces travel; the lookup tables are built where they are needed."""
        return Vocabulary, (self.texts, self.scores, self.spell, self.unknown)

    def __post_init__(self):
        self.longest = max(map(len, self.scores), default=1)
        starts = {p[:n]: (_NEVER, 0) for p in self.scores for n in range(1, len(p))}  # a string that starts no piece ends a search
        known = starts | self.scores
        ends = np.cumsum([len(p) for p in known])
        keys = word_hashes(np.frombuffer(b"".join(known), np.uint8), ends - [len(p) for p in known], ends)
        self.index = HashIndex(keys, 20)
        self.single = np.array([bytes([b]) in self.scores for b in range(256)])
        self.known_scores = np.array([s for s, _ in known.values()])
        self.known_ids = np.array([i for _, i in known.values()], np.int32)
        self.lengths = np.array([len(t) for t in self.texts])
        self.bytes = np.frombuffer(b"".join(self.texts), np.uint8)
        self.begins = np.cumsum(self.lengths) - self.lengths


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model with byte fallback.

    Models whose pieces run on from a word into the space behind it are refused, as atoms
    rely on there being none.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts, scores, spell = [], {}, np.zeros(256, np.int32)
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            spell[int(piece[3:-1], 16)] = i
            texts.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            scores[texts[-1]] = (model.get_score(i), i)
    low = min(s for s, _ in scores.values())
    across = [p for p in scores if b" " in p.lstrip(b" ")]
    if across:
        raise ValueError(f"pieces that run on past a word's end are not supported: {across[:5]}")
    return Vocabulary(texts, scores, spell, low - 10)


def _char_length(first: int) -> int:
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


def transfer(v: Vocabulary, data: bytes, size: int) -> np.ndarray:
    """Best scores through ``data[:size]``: entry (i, j) starts at byte i and ends at byte size + j.

    ``data`` goes on past ``size`` by up to a piece's length, as far as the text does.
    """
    reach = v.longest
    best = np.full((size + reach + 1, reach), _NEVER)
    best[np.arange(reach), np.arange(reach)] = 0.0
    for at in range(size):
        if best[at].max() > _NEVER / 2 and (at == 0 or data[at] & 0xC0 != 0x80):
            for length, score in _steps(v, data, at):
                np.maximum(best[at + length], best[at] + score, out=best[at + length])
    return best[size:size + reach].T


def _steps(v: Vocabulary, data: bytes, at: int):
    """Lengths and scores of all pieces at a place, and of its character spelled in bytes."""
    steps = [(n, v.scores[data[at:at + n]][0]) for n in range(1, min(v.longest, len(data) - at) + 1) if data[at:at + n] in v.scores]
    return [*steps, (min(_char_length(data[at]), len(data) - at), v.unknown)]


def trace(v: Vocabulary, data: bytes, start: int, end: int) -> list[int]:
    """Ids of the best pieces from byte ``start`` to byte ``end``; of equals, the one with the shortest last piece."""
    best, back = {start: 0.0}, {}
    for at in range(start, end):
        if at in best:
            for length, score in _steps(v, data, at):
                to, total = at + length, best[at] + score
                if to <= end and total >= best.get(to, _NEVER):
                    best[to], back[to] = total, at
    ids: list[int] = []
    while end > start:
        piece = data[back[end]:end]
        ids[:0] = [v.scores[piece][1]] if piece in v.scores else v.spell[list(piece)].tolist()
        end = back[end]
    return ids


def _solve_atoms(v: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every atom, end to end, and how many each has."""
    sizes = ends - starts
    counts, parts = np.zeros(len(starts), np.int64), []
    h, down = prefix_hashes(data), powers(len(data) + 1)[1]
    for low, high in ((0, 6), (6, 10), (10, 16), (16, 24), (24, ATOM_BYTES)):
        own = np.flatnonzero((sizes > low) & (sizes <= high))
        if not len(own):
            continue
        at, size = starts[own], sizes[own]
        best = np.full((high + 1, len(own)), _NEVER)
        back, made = np.zeros((high + 1, len(own)), np.int64), np.zeros((high + 1, len(own)), np.int32)
        best[0] = 0.0
        width = np.array([_char_length(b) for b in range(256)])
        for i in range(high):
            live = np.flatnonzero((size > i) & (best[i] > _NEVER / 2))
            if not len(live):
                continue
            spot = at[live] + i
            bare = np.flatnonzero(~v.single[data[spot]])  # the others have a piece of their own, which is always better
            column = live[bare]
            step = np.minimum(width[data[spot[bare]]], size[column] - i)
            _improve(best, back, made, column, i, step, best[i, column] + v.unknown, np.full(len(column), -1, np.int32))
            for n in range(1, min(v.longest, high - i) + 1):
                key = mix((h[spot + n] - h[spot]) * down[spot] + np.uint64(n))
                place = v.index.find(key)
                on = np.flatnonzero(place >= 0)
                live, spot, place = live[on], spot[on], place[on]
                score = v.known_scores[place]
                hit = score > _NEVER / 2
                column = live[hit]
                _improve(best, back, made, column, i, n, best[i, column] + score[hit], v.known_ids[place[hit]])
                on = np.flatnonzero(size[live] > i + n)
                live, spot = live[on], spot[on]
                if not len(live):
                    break
        # read the choices from the end, one piece of every atom at a time
        where, place, atoms, order, found = size.copy(), np.arange(len(own)), [], [], []
        turn = 0
        while len(place):
            piece, begin = made[where[place], place], back[where[place], place]
            spelled = piece < 0
            atoms.append(place[~spelled]); order.append(np.full(int((~spelled).sum()), turn * 4)); found.append(piece[~spelled])
            some, a, b = place[spelled], begin[spelled], where[place[spelled]]
            for k in range(4):
                has = b - a > k
                atoms.append(some[has]); order.append(np.full(int(has.sum()), turn * 4 + k))
                found.append(v.spell[data[at[some[has]] + b[has] - 1 - k]])
            where[place] = begin
            place, turn = place[begin > 0], turn + 1
        atoms, order, found = map(np.concatenate, (atoms, order, found))
        rank = np.argsort(atoms * (4 * high + 4) - order, kind="stable")
        counts[own] = np.bincount(atoms, minlength=len(own))
        parts.append((own, found[rank]))
    for i in np.flatnonzero(sizes > ATOM_BYTES):
        ids = trace(v, data[starts[i]:ends[i]].tobytes(), 0, int(sizes[i]))
        counts[i] = len(ids)
        parts.append((np.array([i]), np.array(ids, np.int32)))
    out, begins = np.empty(int(counts.sum()), np.int32), np.cumsum(counts) - counts
    for own, ids in parts:
        out[ranges(begins[own], counts[own])] = ids
    return out, counts


def _improve(best, back, made, column, at, step, total, ids):
    to = at + step
    better = total >= best[to, column]
    column, to = column[better], to[better] if isinstance(to, np.ndarray) else to
    best[to, column], back[to, column], made[to, column] = total[better], at, ids[better]


def encode_slice(v: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a slice, end to end, and each text's bounds in them."""
    sizes = np.diff(offsets)
    full = sizes > 0
    spaced = np.full(len(data) + int(full.sum()), 32, np.uint8)  # one space before each text that isn't empty
    begins = offsets[:-1] + np.cumsum(full) - full
    spaced[ranges((begins + 1)[full], sizes[full])] = data
    opens = spaced == 32
    opens[1:] &= spaced[:-1] != 32
    opens[begins[full]] = True
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(len(sizes) + 1, np.int64)
    ends = np.append(starts[1:], len(spaced))
    _, first, which = np.unique(word_hashes(spaced, starts, ends), return_index=True, return_inverse=True)
    ids, counts = _solve_atoms(v, spaced, starts[first], ends[first])
    own = counts[which]
    out = ids[ranges((np.cumsum(counts) - counts)[which], own)]
    total = np.concatenate(([0], np.cumsum(own)))
    return out, total[np.searchsorted(starts, np.append(begins, len(spaced)))]


def decode(v: Vocabulary, ids: np.ndarray) -> bytes:
    """The text that was encoded, in UTF-8."""
    return v.bytes[ranges(v.begins[ids], v.lengths[ids])].tobytes()[1:]


def _long_texts(shared: Broadcast, docs: DataFrame, chunk: int) -> DataFrame:
    """``doc_id, row, chunk, ids`` of texts longer than ``chunk`` bytes."""
    spark, reach = docs.sparkSession, shared.value.longest

    def split(batches):
        for batch in batches:
            for i, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text"))):
                data, at, number = b" " + text.encode(), 0, 0
                while at < len(data):
                    end = min(at + chunk, len(data))
                    while end < len(data) and data[end] & 0xC0 == 0x80:
                        end += 1
                    yield pa.RecordBatch.from_pydict({"doc_id": [i], "row": [row], "chunk": [number], "size": [end - at], "data": [data[at:end + reach]]})
                    at, number = end, number + 1

    parts = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        split, "doc_id long, row long, chunk long, size long, data binary")
    parts = publish_new(spark, "text_chunks", parts.repartition("row", "chunk"))

    def cuts(data: bytes, size: int) -> tuple[int, int]:
        """Starts of the first and last atom of a chunk: what lies between doesn't depend on its neighbours."""
        first = data.find(b" ", size - len(data[:size].lstrip(b" ")), size)
        last = len(data[:data.rfind(b" ", 0, size) + 1].rstrip(b" "))
        return (first, last) if first >= 0 else (size, size)

    def matrices(batches):
        v = shared.value
        for batch in batches:
            for row, number, size, data in zip(*(c.to_pylist() for c in batch.columns)):
                first, last = cuts(data, size)
                if first == size:
                    m = transfer(v, data, size)
                else:  # the score between the two atoms is the same on every way and is left out
                    head, tail = transfer(v, data[:first], first)[:, :1], transfer(v, data[last:], size - last)[:1]
                    m = np.maximum(head + tail, _NEVER)
                yield pa.RecordBatch.from_pydict({"row": [row], "chunk": [number], "scores": [m.reshape(-1).tolist()]})

    def boundaries(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        best, ways = np.full(reach, _NEVER), []
        best[0] = 0.0
        for scores in table.column("scores"):
            m = np.array(scores.as_py()).reshape(reach, reach) + best[:, None]
            ways.append(m.argmax(axis=0))
            best = np.maximum(m.max(axis=0), _NEVER)
        at, starts, ends = 0, [], []
        for way in reversed(ways):
            ends.append(at)
            at = int(way[at])
            starts.append(at)
        return pa.table({"row": table.column("row"), "chunk": table.column("chunk"), "from": starts[::-1], "to": ends[::-1]})

    scores = parts.select("row", "chunk", "size", "data").mapInArrow(matrices, "row long, chunk long, scores array<double>")
    bounds = scores.groupBy("row").applyInArrow(boundaries, "row long, chunk long, from long, to long")

    def traced(batches):
        v = shared.value
        for batch in batches:
            for i, row, number, size, data, begin, end in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "chunk", "size", "data", "from", "to"))):
                first, last = cuts(data, size)
                if first == size:
                    ids = trace(v, data, begin, size + end)
                else:
                    middle = np.frombuffer(data[first + 1:last], np.uint8)
                    inner = encode_slice(v, middle, np.array([0, len(middle)]))[0].tolist()
                    ids = trace(v, data, begin, first) + inner + trace(v, data, last, size + end)
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([row]), pa.array([number]), pa.array([ids], pa.list_(pa.int32()))],
                                                 ["doc_id", "row", "chunk", "ids"])

    return parts.join(bounds, ["row", "chunk"]).mapInArrow(traced, "doc_id long, row long, chunk long, ids array<int>")


def encoded_documents(docs: DataFrame, vocabulary: Vocabulary, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, ids``, a row for every row of ``docs``, repeated ids included.

    A NULL or empty text has no ids.  Texts longer than ``chunk`` bytes are encoded in chunks,
    which are put together again.
    """
    return _encoded(docs, docs.sparkSession.sparkContext.broadcast(vocabulary), chunk)


def _encoded(docs: DataFrame, shared: Broadcast, chunk: int) -> DataFrame:
    size = F.coalesce(F.octet_length("text"), F.lit(0))

    def encode(batches):
        for batch, data, offsets in text_slices(batches, limit=SLICE_BYTES, rows=1 << 15):
            ids, bounds = encode_slice(shared.value, data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))], ["doc_id", "ids"])

    own = docs.select("doc_id", "text")
    short = own.filter(size <= chunk).mapInArrow(encode, "doc_id long, ids array<int>")
    parts = _long_texts(shared, own.filter(size > chunk), chunk).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda p: p.ids)).alias("ids"))
    return short.unionByName(parts.drop("row"))


def encoding_report(docs: DataFrame, vocabulary: Vocabulary, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, n_pieces, n_bytes, ids_sha256, text_sha256`` of every text.

    ``ids_sha256`` covers the ids as little-endian 32-bit numbers.  ``n_bytes`` and
    ``text_sha256`` are those of the text decoded from them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches):
        for batch in batches:
            ids, own = batch.column("ids"), []
            values, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
            for a, b in zip(bounds[:-1], bounds[1:]):
                text = decode(shared.value, values[a:b])
                own.append((b - a, len(text), hashlib.sha256(values[a:b].astype("<i4").tobytes()).hexdigest(), hashlib.sha256(text).hexdigest()))
            columns = list(zip(*own)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                ["doc_id", "n_pieces", "n_bytes", "ids_sha256", "text_sha256"])

    return _encoded(docs, shared, chunk).mapInArrow(
        digest, "doc_id long, n_pieces long, n_bytes long, ids_sha256 string, text_sha256 string")

