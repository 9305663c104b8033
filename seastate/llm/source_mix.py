"""Mixing sources to target weights by random blocks.

Each source's documents, in a fixed order, form one long run of words that is cut into
blocks of ``BLOCK_WORDS``.  A source's target gives it a number of slots, one block each;
a multinomial draw deals them to the output shards, so each shard holds every source in
proportion and the targets are met exactly.  The n-th slot of a source takes the
block at place n of the source's pseudorandom permutation; when a source is used up, a
new permutation starts, so no block is taken more than once above any other.  A seed
fixes everything, and reruns agree.

Sources may be as many as web sites, so they stay in a table; only sources that hold more
than one in ``_HOT_SHARE`` of all documents are broadcast.  ``doc_id`` has to be unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.llm.textarrays import text_slices, word_bounds
from seastate.plans.io import publish_new

BLOCK_WORDS = 128
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2
SHARDS = 256
SEED = 17
SLOTS_PER_TASK = 1 << 18
_BUCKETS = 4096
_HOT_SHARE = 1024


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: words between white space; 0 for NULL."""
    def count(batches):
        for batch, data, offsets in text_slices(batches):
            firsts = word_bounds(data, offsets)[2]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(np.diff(firsts))], ["doc_id", "source", "size"])

    return docs.select("doc_id", "source", "text").mapInArrow(count, "doc_id long, source string, size long")


def number_sources(sources: DataFrame) -> DataFrame:
    """Add ``source_no``: the place of each source by code point from 0, NULL last."""
    order = F.col("source").asc_nulls_last()
    placed = publish_new(sources.sparkSession, "sources", sources.repartitionByRange(order).sortWithinPartitions(order)
                         .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)  # the upper bits number the partitions, the others the rows inside
    parts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = parts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(parts), part == F.col("part")).select(
        *sources.columns, (F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("source_no"))


def target_sizes(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words wanted of each source, to ``source_no, source_size``.

    Sources take ``weights`` in turn and share ``share`` times all words.  A target stops at
    ``most`` times the source's size; the excess goes to the others by weight until no target
    is above.  All targets follow from one number, the words for a weight of one; each step
    raises it by what the sources stopped so far leave over.
    """
    turn = (F.col("source_no") % len(weights) + 1).cast("int")
    weight = F.element_at(F.array(*map(F.lit, weights)), turn)
    limit = F.col("source_size") * F.lit(float(most))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    unit, last = 0.0, -1.0
    while unit > last:
        full = weight * unit > limit
        used, free = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(weight))).first()
        unit, last = (wanted - used) / free if free else unit, unit
    return sources.withColumn("target", F.least(weight * unit, limit))


def with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``docs`` to the table of their sources, which tells their number of ``documents``.

    Sources with many documents are few and are broadcast; the others are joined by a shuffle,
    in which none of them can crowd a task.
    """
    least = (sources.agg(F.sum("documents")).first()[0] or 0) / _HOT_SHARE
    facts = sources.withColumnRenamed("source", "s")
    same = F.col("source").eqNullSafe(F.col("s"))
    hot = F.broadcast(facts.filter(F.col("documents") > least))
    rest = docs.join(hot, same, "left_anti").join(facts.filter(F.col("documents") <= least), same)
    return docs.join(hot, same).unionByName(rest).drop("s", "documents")


def draw_slots(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """``shard, source_no, first, count, blocks``: the slots of each source, dealt to shards by a multinomial draw."""
    def draw(batches, step=256):
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                source, blocks, slots = (c.to_numpy() for c in batch.slice(at, step).columns)
                counts = np.stack([np.random.default_rng((seed, s)).multinomial(n, np.full(shards, 1 / shards))
                                   for s, n in zip(source.tolist(), slots.tolist())])
                row, shard = np.nonzero(counts)
                first = (np.cumsum(counts, axis=1) - counts)[row, shard]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (shard.astype(np.int32), source[row], first, counts[row, shard], blocks[row])],
                    ["shard", "source_no", "first", "count", "blocks"])

    return sources.select("source_no", "blocks", "slots").mapInArrow(
        draw, "shard int, source_no long, first long, count long, blocks long")


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of ``index`` in a keyed pseudorandom permutation of ``range(size)`` (a Feistel network)."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, out, todo = np.uint64((1 << half) - 1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):  # places outside the range are sent on until they fall inside
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for step in range(4):
            h = (right + np.uint64((key * 4 + step + 1) % (1 << 32))) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((h >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _document_starts(sizes: DataFrame) -> DataFrame:
    """Add ``start``, the words before each document in its source's run, in two levels so that no source meets in one task."""
    sizes = sizes.select("doc_id", "source_no", "size", F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS)).alias("bucket"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sizes.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).select(
        "source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(buckets, ["source_no", "bucket"])
            .select("doc_id", "source_no", "size", (F.col("before") + F.col("within")).alias("start")))


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, block_words: int = BLOCK_WORDS,
                shards: int = SHARDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The mix as ``(sizes, pieces)``.

    ``sizes``: ``doc_id, source, size, source_size, target``, a row per document.
    ``pieces``: ``shard, slot, round, doc_id, first_word, n_words``: which words of which
    document fill each slot; ``round`` counts how often the source was used up before.
    Documents without words give no piece.
    """
    spark = docs.sparkSession
    sizes = publish_new(spark, "word_counts", word_counts(docs))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = publish_new(spark, "source_targets", target_sizes(number_sources(sources), weights, share).select(
        "*", blocks.alias("blocks"),
        F.when(blocks > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0).cast("long").alias("slots")))
    full = publish_new(spark, "mix_sizes", with_source(
        sizes, sources.select("source", "source_no", "source_size", "target", "documents")))
    end = F.col("first") + F.col("count")
    plan = (draw_slots(sources, shards, seed)
            .withColumn("at", F.explode(F.sequence("first", end - 1, F.lit(SLOTS_PER_TASK))))
            .select("shard", "source_no", F.col("at").alias("first"), F.least(end - F.col("at"), F.lit(SLOTS_PER_TASK)).alias("count"), "blocks"))

    def fill(batches, step=1 << 16):
        for batch in batches:
            for shard, source, first, count, size in zip(*(c.to_pylist() for c in batch.columns)):
                for at in range(first, first + count, step):
                    slot = np.arange(at, min(at + step, first + count))
                    block = np.empty_like(slot)
                    for again in np.unique(slot // size):
                        own = slot // size == again
                        block[own] = permuted(slot[own] % size, size, seed * 1_000_003 + source * 1009 + int(again))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(slot), shard, np.int32)), pa.array(np.full(len(slot), source)),
                         pa.array(slot), pa.array((slot // size).astype(np.int32)), pa.array(block)],
                        ["shard", "source_no", "slot", "round", "block"])

    tasks = 1 + (sources.agg(F.sum("slots")).first()[0] or 0) // SLOTS_PER_TASK
    slots = plan.repartition(tasks, "shard", "source_no", "first").mapInArrow(
        fill, "shard int, source_no long, slot long, round int, block long")
    spans = (_document_starts(full.filter("size > 0"))
             .select("source_no", "doc_id", "start", "size",
                     F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                          F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block")))
    low = F.greatest("start", F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    spans = spans.select("source_no", "block", "doc_id", (low - F.col("start")).alias("first_word"),
                         (high - low).alias("n_words"))
    # Spark sizes the slots by the small plan they are made from and would broadcast them
    pieces = slots.hint("merge").join(spans, ["source_no", "block"]).select(
        "shard", "slot", "round", "doc_id", "first_word", "n_words")
    return full.select("doc_id", "source", "size", "source_size", "target"), pieces


def taken_words(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words the mix takes of each document."""
    sizes, pieces = mix_sources(docs)
    taken = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: for each document and round, the text of the words taken in it.

    Neighbouring blocks of a document stay joined with their white space; where blocks
    between them are missing, a newline parts the passages.  A document that the mix takes
    whole keeps its text unchanged.  All columns of ``docs`` are kept; ``n_chars``, if there
    is one, counts the new text.
    """
    sizes, pieces = mix_sources(docs)
    cuts = pieces.groupBy("doc_id", "round").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_cuts"))
    cuts = cuts.groupBy("doc_id").agg(F.collect_list("_cuts").alias("_cuts"))
    chosen = docs.join(cuts, "doc_id")
    names = docs.columns

    def cut(batches):
        for batch, data, offsets in text_slices(batches):
            starts, ends, firsts = word_bounds(data, offsets)
            rows, texts = [], []
            for i, passes in enumerate(batch.column("_cuts").to_pylist()):
                own_starts, own_ends = starts[firsts[i]:firsts[i + 1]], ends[firsts[i]:firsts[i + 1]]
                for passages in passes:
                    runs: list[list[int]] = []
                    for passage in passages:
                        a, n = passage["first_word"], passage["n_words"]
                        if runs and runs[-1][1] == a:
                            runs[-1][1] += n
                        else:
                            runs.append([a, a + n])
                    parts = [data[offsets[i] if a == 0 else own_starts[a]:
                                  offsets[i + 1] if b == len(own_ends) else own_ends[b - 1]].tobytes()
                             for a, b in runs]
                    rows.append(i)
                    texts.append(b"\n".join(parts).decode())
            out = batch.select(names).take(pa.array(rows, pa.int64()))
            text = pa.array(texts, pa.string())
            out = out.set_column(names.index("text"), "text", text)
            if "n_chars" in names:
                lengths = pa.array([len(t) for t in texts], pa.int64()).cast(out.schema.field("n_chars").type)
                out = out.set_column(names.index("n_chars"), "n_chars", lengths)
            yield out

    return chosen.mapInArrow(cut, docs.schema)
