"""Scoring texts by a language model of mixed bit predictors.

A text is the tokens between its white space, A-Z lower-cased, and one end token.  The
model spells each token bit by bit, with a closing byte.  Four predictors look the next bit
up in hashed tables of bit counts, by different contexts: the previous byte, two bytes,
four bytes, and the whole token so far.  Their log-odds are added with weights that depend
on how often the longest context was seen (the gate), and a last table corrects the result
by what really followed such predictions.  The bit counts and
the weights, a hundred numbers, cover all training tokens.  The weights are learned online: one
Newton step per batch of tokens, with each token's own occurrence taken out of the counts first;
tasks learn side by side and their weights are averaged by how much each has seen.

These contexts end with the token, so equal tokens cost the same: tokens are counted over the
whole corpus first, each distinct one is learned and scored once, and documents add up the
scores.  Scores of frequent tokens are broadcast (at most ``BROADCAST_TOKENS``), those of the
others are joined.

The token before counts too.  With ``q`` for the spelled probability of ``w``, ``w`` follows
``u`` with probability ``(n(u, w) + prior * q) / (n(u) + prior)``; the end token stands before the
first word.  The logarithm is a sum of ``q``'s, a term of ``u`` alone, and a
gain that only pairs seen in training have.  Pairs of two of the ``HOT_TOKENS`` most frequent
tokens are counted in a small table, which also tells the prior; all others meet by the hash of the pair, in packed
buckets that hold about ``BUCKET_PAIRS`` places each, so their number grows with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.llm.textarrays import (HashIndex, lower, mix, per_text, powers, prefix_hashes, ranges, take_strings,
                                     text_slices, word_bounds, word_hashes)
from seastate.plans.io import publish_new

END = "\n"  # the end token: no word holds white space
_END_HASH = word_hashes(np.frombuffer(END.encode(), np.uint8), np.array([0]), np.array([1]))[0]
BROADCAST_TOKENS = 1 << 18
TABLE_BITS = (16, 18, 20, 21)
PRIOR = 0.03  # added to both counts of a context
GATES = 24
STEPS = 32  # of the correction table
SLICE_BYTES = 1 << 21
HOT_TOKENS = 512
BUCKET_PAIRS = 1 << 21
_BATCH = 1 << 13  # tokens handled at once, few enough for the processor's cache
_CLOSE = 32
_FINE = 4096  # steps of the log-odds when scoring


class BitMixer:
    """The learned model, ready to look bits up: log-odds of every context, and the final log10 probabilities."""

    def __init__(self, counts: list[np.ndarray], weights: np.ndarray, correction: np.ndarray):
        self.odds = [np.log((one + np.float32(PRIOR)) / (zero + np.float32(PRIOR))) for zero, one in counts]
        self.gate = _gate(*counts[-1]).astype(np.uint8)
        self.weights = [np.ascontiguousarray(w) for w in weights.T.astype(np.float32)]
        x = (np.arange(_FINE) + 0.5) * (32 / _FINE) - 16
        p = np.tile(1 / (1 + np.exp(-x)), (GATES, 1))
        hits, seen = correction[:, :, _step_of(x)]
        p = np.clip((p + (hits + 50 * p) / (seen + 50)) / 2, 1e-9, 1 - 1e-9)
        self.log10 = np.stack((np.log10(1 - p), np.log10(p))).reshape(-1)

    def bits(self, slots: list[np.ndarray], ones: np.ndarray) -> np.ndarray:
        """The log10 probability of each bit."""
        gate = self.gate[slots[-1]]
        x = self.weights[0][gate] * self.odds[0][slots[0]]
        for weight, odds, slot in zip(self.weights[1:], self.odds[1:], slots[1:]):
            x += weight[gate] * odds[slot]
        fine = np.clip((x + np.float32(16)) * np.float32(_FINE / 32), 0, _FINE - 1).astype(np.int32)
        return self.log10[fine + gate * np.int32(_FINE) + ones * np.int32(GATES * _FINE)]


def _gate(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Which weights to use: by how often a context was seen, and whether always with the same bit."""
    often = np.minimum(np.log2(zero + one + 1).astype(np.int64), GATES // 2 - 1)
    return often * 2 + (np.minimum(zero, one) == 0)


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """All tokens with their closing bytes, end to end: bytes, token numbers, and the hash of each place's contexts."""
    sizes = ends - starts + 1
    begins = np.cumsum(sizes) - sizes
    flat = np.full(int(sizes.sum()), _CLOSE, np.uint8)
    flat[ranges(begins, sizes - 1)] = data[ranges(starts, sizes - 1)]
    token = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - begins[token]
    before = []
    for back in range(1, 5):
        byte = np.zeros(len(flat), np.uint64)
        byte[back:] = flat[:-back]
        before.append(np.where(place >= back, byte, np.uint64(0)))
    two = before[0] | before[1] << np.uint64(8)
    four = two | before[2] << np.uint64(16) | before[3] << np.uint64(24)
    h = prefix_hashes(flat)
    whole = (h[:-1] - h[begins[token]]) * powers(len(flat) + 1)[1][begins[token]]
    contexts = [before[0], mix(two + np.uint64(1 << 40)), mix(four + np.uint64(1 << 41)), mix(whole + place.astype(np.uint64))]
    return flat, token, contexts


def _slots(contexts: list[np.ndarray], flat: np.ndarray, bit: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each table's slot for the next bit, and the bit."""
    partial = (np.uint64(1 << bit) | (flat.astype(np.uint64) >> np.uint64(8 - bit)))
    slots = [(contexts[0] << np.uint64(8) | partial).astype(np.int64)]
    for context, bits in zip(contexts[1:], TABLE_BITS[1:]):
        slots.append(((context + partial * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64))
    return slots, (flat >> (7 - bit)) & 1


def _token_slices(batches):
    """Token tables as ``(batch, bytes, starts, ends)``."""
    for batch, data, offsets in text_slices(batches, "token", rows=_BATCH):
        yield batch, data, offsets[:-1], offsets[1:]


def _fit_counts(tokens: DataFrame) -> list[np.ndarray]:
    """Counts of zeros and ones in every context of the training tokens."""
    part = 1 << 16

    def count(batches):
        sums = [np.zeros((2, 1 << bits)) for bits in TABLE_BITS]
        seen = 0
        for batch, data, starts, ends in _token_slices(batches):
            seen += batch.num_rows
            n = batch.column("n").to_numpy().astype(float)
            flat, token, contexts = _spelled(data, starts, ends)
            own = n[token]
            for bit in range(8):
                slots, ones = _slots(contexts, flat, bit)
                for table, slot in zip(sums, slots):
                    np.add.at(table.reshape(-1), slot + ones * np.int64(table.shape[1]), own)
        if seen:
            for number, table in enumerate(sums):
                for at in range(0, table.shape[1], part):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([at]), pa.array([table[:, at:at + part].astype(np.float32).tobytes()])], ["number", "at", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(2 * part, np.float64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.float32)
        return pa.table({"number": table.column("number")[:1], "at": table.column("at")[:1], "counts": [total.astype(np.float32).tobytes()]})

    form = "number long, at long, counts binary"
    parts = tokens.mapInArrow(count, form)
    parts = parts.groupBy("number", "at", F.spark_partition_id() % 32).applyInArrow(add, form)  # in two steps, so that a group stays small
    out = [np.zeros((2, 1 << bits), np.float32) for bits in TABLE_BITS]
    for row in parts.groupBy("number", "at").applyInArrow(add, form).toLocalIterator():
        out[row.number][:, row.at:row.at + part] = np.frombuffer(row.counts, np.float32).reshape(2, -1)
    return out


def _evidence(counts: list[np.ndarray], slots: list[np.ndarray], ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of a one by each predictor, and the gate, with the bits' own occurrences taken out."""
    odds = np.empty((len(slots), len(slots[0])))
    for k, (table, slot) in enumerate(zip(counts, slots)):
        zero, one = np.maximum(table[0][slot] - (1 - ones), 0), np.maximum(table[1][slot] - ones, 0)
        odds[k] = np.log((one + PRIOR) / (zero + PRIOR))
    return odds, _gate(zero, one)


def _mixed(weights: np.ndarray, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return np.clip(np.einsum("kn,nk->n", odds, weights[gate]), -16, 16)


def _step_of(x: np.ndarray) -> np.ndarray:
    return np.clip((x + 16) * (STEPS / 32), 0, STEPS - 1).astype(np.int64)


def _fit_weights(tokens: DataFrame, counts) -> tuple[np.ndarray, np.ndarray]:
    """Mixing weights and correction table, learned online from the training tokens."""
    k = len(TABLE_BITS)
    first = np.tile([0.1, 0.1, 0.2, 0.6], (GATES, 1))

    def learn(batches):
        weights, seen = first.copy(), np.tile(np.eye(k) * 1e-3, (GATES, 1, 1))
        actual = np.zeros((2, GATES, STEPS))
        for batch, data, starts, ends in _token_slices(batches):
            n = batch.column("n").to_numpy().astype(float)
            flat, token, contexts = _spelled(data, starts, ends)
            slope = np.zeros((GATES, k))
            for bit in range(8):
                slots, ones = _slots(contexts, flat, bit)
                odds, gate = _evidence(counts.value, slots, ones)
                x = _mixed(weights, odds, gate)
                p = 1 / (1 + np.exp(-x))
                cell = gate * STEPS + _step_of(x)
                actual[0] += np.bincount(cell, n[token] * ones, GATES * STEPS).reshape(GATES, STEPS)
                actual[1] += np.bincount(cell, n[token], GATES * STEPS).reshape(GATES, STEPS)
                error, pull = n[token] * (ones - p), n[token] * (p * (1 - p) + 1e-4)
                for i in range(k):
                    slope[:, i] += np.bincount(gate, error * odds[i], GATES)
                    for j in range(i + 1):
                        both = np.bincount(gate, pull * odds[i] * odds[j], GATES)
                        seen[:, i, j] += both
                        if i != j:
                            seen[:, j, i] += both
            weights += np.clip(np.linalg.solve(seen + np.eye(k) * 1e-3, slope[..., None])[..., 0], -0.5, 0.5)
        parts = np.concatenate([np.einsum("gij,gj->gi", seen, weights).reshape(-1), seen.reshape(-1), actual.reshape(-1)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(parts)], ["place", "part"])

    added = tokens.mapInArrow(learn, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
    sums = np.zeros(GATES * (k + k * k + 2 * STEPS))
    sums[added.column("place").to_numpy()] = added.column("part").to_numpy()
    top, bottom, actual = np.split(sums, [GATES * k, GATES * (k + k * k)])
    top, bottom = top.reshape(GATES, k) + first * 1e-6, bottom.reshape(GATES, k, k) + np.eye(k) * 1e-6
    return np.linalg.solve(bottom, top[..., None])[..., 0], actual.reshape(2, GATES, STEPS)


def token_log10(model: BitMixer, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The log10 probability of each token."""
    flat, token, contexts = _spelled(data, starts, ends)
    total = np.zeros(len(flat))
    for bit in range(8):
        slots, ones = _slots(contexts, flat, bit)
        total += model.bits(slots, ones)
    return np.bincount(token, total, len(starts))


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token, n``: every token of ``docs`` and how often those with ``training`` hold it."""
    def count(batches):
        for batch, data, offsets in text_slices(batches, limit=SLICE_BYTES, rows=1 << 15):
            data = lower(data)
            starts, ends, firsts = word_bounds(data, offsets)
            training = batch.column("training").to_numpy(zero_copy_only=False)
            _, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            n = np.bincount(which, np.repeat(training, np.diff(firsts)), len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([take_strings(data, starts[first], ends[first]), pa.array(n)], ["token", "n"])
            yield pa.RecordBatch.from_pydict({"token": [END], "n": [int(training.sum())]})

    return docs.mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _frequent(tokens: DataFrame, most: int) -> DataFrame:
    """The most frequent tokens, ``most`` at most: those above a count that few enough exceed."""
    bucket = F.floor(F.log2(F.col("n") + 1) * 8)
    left, least = most, None
    for row in sorted(tokens.filter("n > 0").groupBy(bucket.alias("b")).count().collect(), key=lambda r: -r.b):
        if row["count"] > left:
            break
        left, least = left - row["count"], row.b
    return tokens.filter(bucket >= least) if least is not None else tokens.limit(0)


def _followed(data: np.ndarray, offsets: np.ndarray):
    """Every token of a slice with the one before it: word bounds, hashes, the hashes before, texts, and which are words."""
    starts, ends, firsts = word_bounds(data, offsets)
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(firsts) + 1)
    words = np.ones(len(owner), bool)
    words[firsts[1:] + np.arange(texts)] = False
    tokens = np.full(len(owner), _END_HASH)
    tokens[words] = word_hashes(data, starts, ends)
    return starts, ends, tokens, np.concatenate(([_END_HASH], tokens[:-1])), owner, words


def _gain(n: np.ndarray, log10_q: np.ndarray, prior: float) -> np.ndarray:
    """What ``n`` earlier occurrences of a pair add to the log10 probability of its second token."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(0, np.log(n / prior) - log10_q * np.log(10)) / np.log(10)


def _hot_pairs(docs: DataFrame, hot: np.ndarray) -> np.ndarray:
    """How often each of the ``hot`` tokens follows each other one in the training documents."""
    size = len(hot)

    def count(batches):
        index, sums = HashIndex(hot), np.zeros(size * size, np.int64)
        for _, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            token = index.find(_followed(lower(data), offsets)[2]).astype(np.int64)
            before = np.concatenate((index.find(np.array([_END_HASH])), token[:-1]))
            sums += np.bincount((before * size + token)[(before >= 0) & (token >= 0)], minlength=size * size)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["pair", "n"])

    out = np.zeros(size * size, np.int64)
    found = docs.filter("training").select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return out


def _follow_prior(pairs: np.ndarray, log10_q: np.ndarray) -> float:
    """The prior under which the pairs of hot tokens are likeliest, each occurrence judged by all others."""
    n, q = pairs.reshape(len(log10_q), len(log10_q)), 10.0 ** log10_q
    before, after = np.nonzero(n)
    n, total = n[before, after], n.sum(axis=1)[before]
    choices = 10 ** np.arange(1, 9.1, 0.25)
    fits = [(n * np.log((n - 1 + prior * q[after]) / (total - 1 + prior * q.sum()))).sum() for prior in choices]
    return float(choices[np.argmax(fits)])


def _order_gains(docs: DataFrame, frequent, pairs: np.ndarray, prior: float, end_log10: float, mixer, buckets: int) -> DataFrame:
    """``doc_id, gain``: what the pairs of neighbouring tokens add to each text's score.

    ``frequent`` has the hashes of frequent tokens, those of ``pairs`` first, and their spelled
    log10 probabilities; ``mixer`` makes the model that spells the others.
    """
    size = round(len(pairs) ** 0.5)
    pairs = docs.sparkSession.sparkContext.broadcast(pairs)

    def deal(batches):
        keys, known = frequent.value
        index, known, model = HashIndex(keys, 20), np.append(known, 0.0), mixer()
        first = TaskContext.get().partitionId() << 32
        for number, (batch, data, offsets) in enumerate(text_slices(batches, limit=SLICE_BYTES), first):
            data = lower(data)
            starts, ends, token, before, owner, words = _followed(data, offsets)
            place = index.find(token).astype(np.int64)
            log10_q = known[place]
            rare = np.flatnonzero((place < 0) & words)
            if len(rare):
                _, first, which = np.unique(token[rare], return_index=True, return_inverse=True)
                word = (np.cumsum(words) - 1)[rare[first]]
                log10_q[rare] = np.concatenate([token_log10(model, data, starts[w], ends[w]) for w in np.split(word, range(_BATCH, len(word), _BATCH))])[which]
            log10_q[~words] = end_log10
            last = np.concatenate((index.find(np.array([_END_HASH])), place[:-1]))
            both = (place >= 0) & (place < size) & (last >= 0) & (last < size)
            gain = np.bincount(owner[both], _gain(pairs.value[last[both] * size + place[both]], log10_q[both], prior), batch.num_rows)
            ids, training = batch.column("doc_id").to_numpy(), batch.column("training").to_numpy(zero_copy_only=False)
            key = mix(before[~both] * np.uint64(0x9E3779B97F4A7C15) + token[~both])
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")  # texts stay in order within a bucket
            bucket, key, log10_q = bucket[order], key[order], log10_q[~both][order].astype(np.float32)
            text = owner[~both][order]
            bounds = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True]))) if len(bucket) else [0]
            rows = [(number % buckets, number, ids.tobytes(), gain.tobytes(), b"", b"", b"", b"", b"")]
            for a, b in zip(bounds[:-1], bounds[1:]):
                begins = np.flatnonzero(np.concatenate(([True], text[a + 1:b] != text[a:b - 1])))
                held = text[a:b][begins]
                rows.append((int(bucket[a]), number, b"", b"", held.astype(np.int32).tobytes(), np.diff(begins, append=b - a).astype(np.int32).tobytes(),
                             training[held].tobytes(), key[a:b].tobytes(), log10_q[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 7)],
                                             ["bucket", "slice", "ids", "gains", "texts", "sizes", "training", "keys", "log10_q"])

    def joined(table: pa.Table, name: str, kind) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])

    def meet(table: pa.Table) -> pa.Table:
        """Per slice, its texts with pairs in this bucket and what these add."""
        sizes = joined(table, "sizes", np.int32)
        which = np.unique(joined(table, "keys", np.uint64), return_inverse=True)[1]
        n = np.bincount(which, np.repeat(joined(table, "training", bool), sizes))[which]
        gain = _gain(n, joined(table, "log10_q", np.float32).astype(float), prior)
        gain = np.add.reduceat(gain, np.cumsum(sizes) - sizes).astype(np.float32) if len(sizes) else gain
        gains, at = [], 0
        for texts, whole in zip(table.column("texts"), table.column("gains")):
            held = len(texts.as_buffer()) // 4
            gains.append(gain[at:at + held].tobytes() if held else whole.as_py())
            at += held
        return pa.table({"slice": table.column("slice"), "ids": table.column("ids"), "texts": table.column("texts"), "gains": gains})

    def add_up(table: pa.Table) -> pa.Table:
        """The texts of a slice with the sum over all buckets."""
        ids = joined(table, "ids", np.int64)
        total = np.zeros(len(ids))
        for own, whole, gains in zip(table.column("texts"), table.column("ids"), table.column("gains")):
            if len(whole.as_buffer()):
                total += np.frombuffer(gains.as_buffer(), float)
            else:
                total[np.frombuffer(own.as_buffer(), np.int32)] += np.frombuffer(gains.as_buffer(), np.float32)
        return pa.table({"doc_id": ids, "gain": total})

    dealt = docs.mapInArrow(deal, "bucket long, slice long, ids binary, gains binary, texts binary, sizes binary, training binary, keys binary, log10_q binary")
    return (dealt.groupBy("bucket").applyInArrow(meet, "slice long, ids binary, texts binary, gains binary")
            .groupBy("slice").applyInArrow(add_up, "doc_id long, gain double")
            .groupBy("doc_id").agg(F.max("gain").alias("gain")))  # repeated rows gain the same


def score_texts(docs: DataFrame, training: Column, broadcast_tokens: int = BROADCAST_TOKENS) -> DataFrame:
    """Scores of every text under a model learned from the ``training`` documents.

    Columns: ``doc_id, n_tokens`` (words and the end), ``n_known`` (tokens that the training
    documents hold), ``train_tokens``, ``base_score`` (a unigram model with 0.1 added to every
    count, for comparison), ``score`` (log10 probability) and ``bits_per_byte``.  A NULL text
    counts as empty and has its end token only.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    tokens = publish_new(spark, "token_counts", count_tokens(docs))
    total, kinds = tokens.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    known = tokens.filter("n > 0")
    shared = spark.sparkContext.broadcast(_fit_counts(known))
    weights, correction = _fit_weights(known, shared)

    def score(batches):
        model = BitMixer(shared.value, weights, correction)
        for batch, data, starts, ends in _token_slices(batches):
            base = np.log10((batch.column("n").to_numpy() + 0.1) / (total + 0.1 * (kinds + 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base), pa.array(token_log10(model, data, starts, ends))],
                                             ["token", "n", "base", "log10_p"])

    scored = publish_new(spark, "token_scores", tokens.mapInArrow(score, "token string, n long, base double, log10_p double"))
    top = _frequent(scored, broadcast_tokens).toArrow().sort_by([("n", "descending"), ("token", "ascending")])
    end = scored.filter(F.col("token") == END).select("n", "base", "log10_p").first()
    end = (end.n, end.base, end.log10_p) if end else (0, 0.0, 0.0)
    text = top.column("token").combine_chunks().cast(pa.large_string()) if top.num_rows else pa.array([], pa.large_string())
    bounds = np.frombuffer(text.buffers()[1] or bytes(8), np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    hashes = word_hashes(data, bounds[:-1], bounds[1:]) if len(text) else np.zeros(0, np.uint64)
    spelled = top.column("log10_p").to_numpy()
    pairs = _hot_pairs(docs, hashes[:HOT_TOKENS])
    prior = _follow_prior(pairs, spelled[:HOT_TOKENS])
    end_before = -np.log10(1 + end[0] / prior)
    frequent = spark.sparkContext.broadcast((
        hashes, top.column("base").to_numpy(), spelled - np.log10(1 + top.column("n").to_numpy() / prior)))
    gains = _order_gains(docs, spark.sparkContext.broadcast((hashes, spelled)), pairs, prior, end[2],
                         lambda: BitMixer(shared.value, weights, correction), total // BUCKET_PAIRS + 1)

    def add_up(batches):
        """Per text the sums over its frequent tokens and its end, and a row for each other token."""
        keys, base, log10_p = frequent.value
        index, base, log10_p = HashIndex(keys, 20), np.append(base, 0.0), np.append(log10_p, 0.0)
        for batch, data, offsets in text_slices(batches):
            size = np.diff(offsets)
            data = lower(data)
            starts, ends, firsts = word_bounds(data, offsets)
            place = index.find(word_hashes(data, starts, ends))
            ids, n, rare = batch.column("doc_id"), np.diff(firsts), np.flatnonzero(place < 0)
            owner = np.repeat(np.arange(len(n)), n)[rare]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.nulls(len(n), pa.string()), pa.array(n + 1), pa.array(per_text((place >= 0).astype(np.int64), firsts) + int(end[0] > 0)),
                 pa.array(per_text(base[place], firsts) + end[1]), pa.array(per_text(log10_p[place], firsts) + end[2] + end_before), pa.array(size)], names)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owner)), take_strings(data, starts[rare], ends[rare]), *([pa.nulls(len(rare), pa.int64())] * 2),
                 *([pa.nulls(len(rare), pa.float64())] * 2), pa.nulls(len(rare), pa.int64())], names)

    names = ["doc_id", "token", "n_tokens", "n_known", "base", "log10_p", "size"]
    parts = publish_new(spark, "text_scores", docs.select("doc_id", "text").mapInArrow(
        add_up, "doc_id long, token string, n_tokens long, n_known long, base double, log10_p double, size long"))
    rare = parts.filter("token IS NOT NULL").select("doc_id", "token").join(scored, "token").groupBy("doc_id").agg(
        F.count(F.when(F.col("n") > 0, 1)).alias("more_known"), F.sum("base").alias("more_base"),
        F.sum(F.col("log10_p") - F.log10(1 + F.col("n") / prior)).alias("more_log10_p"))
    plus = lambda name: F.col(name) + F.coalesce(F.col(f"more_{name.removeprefix('n_')}"), F.lit(0))
    log10_text = plus("log10_p") + F.coalesce("gain", F.lit(0.0))
    return parts.filter("token IS NULL").join(rare, "doc_id", "left").join(gains, "doc_id", "left").select(
        "doc_id", "n_tokens", plus("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base").alias("base_score"), log10_text.alias("score"),
        (log10_text * -np.log2(10) / F.greatest("size", F.lit(1))).alias("bits_per_byte"))
