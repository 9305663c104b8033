"""Removal of passages that occur more than once, by a sparse suffix sort.

Every byte covered by a ``LENGTH``-byte string that also starts somewhere else, in the same
text or another, is removed.  Strings are judged on the input and never cross texts.

1. *Anchors.*  Of the ``GRAM``-byte strings inside a window of ``LENGTH`` bytes, the one with the
   smallest hash is its anchor, so equal windows have the same anchor at the same place.
   Neighbouring windows mostly share theirs: such a run of windows is a block, and a text has
   about one in 85 bytes.
2. *Exact repeats.*  Only blocks whose anchor string occurs again can hold repeated windows.
   Blocks that are equal as a whole are settled by counting them.
3. *Suffix sort.*  The remaining blocks are compared with one copy of every other block of the
   same anchor.  The suffixes that start at the anchors are merge-sorted; a comparison finds the
   common extension of two suffixes by binary search over hashes of their prefixes.  Windows
   that start before the anchor need no sort of their own: among those with the same bytes up
   to the anchor, the order is that of the anchors' suffixes.  A window is repeated if it
   equals a neighbour in that order, and equal hashes are confirmed on the bytes.
   An anchor string with more than ``GROUP`` different blocks is not gathered in one task: its
   windows are counted one by one in a shuffle.
"""

from __future__ import annotations

from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.llm.textarrays import mix, powers, prefix_hashes, ranges, text_slices
from seastate.plans.io import publish_new

LENGTH = 200
GRAM = 32
GROUP = 20_000
_PLACE = np.uint64((1 << 24) - 1)
_PIECE = 1 << 23  # longer texts are read in overlapping pieces


def _hash(h: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges from prefix hashes."""
    return mix((h[end] - h[start]) * powers(len(h))[1][start] + (end - start).astype(np.uint64))


def blocks_of(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM):
    """Blocks of a slice: text number, first and last window, anchor (from the text's start), and the hashes of anchor string and block."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    h, width = prefix_hashes(data), length - gram + 1
    at = np.arange(len(data) - gram + 1)
    grams = _hash(h, at, at + gram)
    ranked = (grams & ~_PLACE) | at.astype(np.uint64)
    padded = np.full(-(-len(at) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(at)] = ranked
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    windows = len(data) - length + 1
    anchor = (np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & _PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    use = np.flatnonzero(np.arange(windows) + length <= offsets[1:][owner])
    if not len(use):
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    anchor, owner = anchor[use], owner[use]
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))))
    low, high = use[new], use[np.append(new[1:], len(use)) - 1]
    own, begin = owner[new], offsets[owner[new]]
    return own, low - begin, high - begin, anchor[new] - begin, grams[anchor[new]], _hash(h, low, high + length)


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int):
    """The slice, or overlapping pieces of its one very long text, with the bytes before each."""
    if len(data) <= _PIECE:
        yield data, offsets, 0
    else:
        for at in range(0, len(data) - length + 1, _PIECE - length + 1):
            part = data[at:at + _PIECE]
            yield part, np.array([0, len(part)]), at


def text_blocks(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``gram, block, doc_id, low, high``: hashes of anchor string and block, first and last window."""
    def find(batches):
        for batch, data, offsets in text_slices(batches):
            for part, bounds, before in _pieces(data, offsets, length):
                own, low, high, _, gram, block = blocks_of(part, bounds, length)
                ids = batch.column("doc_id").take(pa.array(own))
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(block.view(np.int64)), ids, pa.array(low + before), pa.array(high + before)],
                                                 ["gram", "block", "doc_id", "low", "high"])

    return docs.select("doc_id", "text").mapInArrow(find, "gram long, block long, doc_id long, low long, high long")


class _Suffixes:
    """Blocks of a table end to end, compared by hashes of their prefixes."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data, self.ends, self.h = data, ends, prefix_hashes(data)
        self.down = powers(len(data) + 1)[1]

    def common(self, a: int, b: int, most: int) -> int:
        """Bytes that the suffixes at ``a`` and ``b`` share, by binary search."""
        h, down, low = self.h, self.down, 0
        with np.errstate(over="ignore"):
            while low < most:
                half = (low + most + 1) // 2
                if (h[a + half] - h[a]) * down[a] == (h[b + half] - h[b]) * down[b]:
                    low = half
                else:
                    most = half - 1
        return low

    def order(self, anchors: list[int], ends: list[int]) -> list[int]:
        """Places of the anchors in the order of their suffixes, by merge sort."""
        def compare(i: int, j: int) -> int:
            a, b = anchors[i], anchors[j]
            most = min(ends[i] - a, ends[j] - b)
            n = self.common(a, b, most)
            return int(self.data[a + n]) - int(self.data[b + n]) if n < most else ends[i] - a - (ends[j] - b)

        return sorted(range(len(anchors)), key=cmp_to_key(compare))


def repeated_windows(groups: np.ndarray, data: np.ndarray, ends: np.ndarray, anchors: np.ndarray, length: int = LENGTH):
    """Which windows of blocks occur in another block of their group.

    ``groups`` is sorted.  ``data`` holds the blocks end to end, ``anchors`` the places of their
    anchors.  Returns block numbers and windows, counted from the block's start.
    """
    begins = np.concatenate(([0], ends[:-1]))
    suffixes, rank = _Suffixes(data, ends), np.zeros(len(groups), np.int64)
    bounds = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    spots, stops = anchors.tolist(), ends.tolist()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        rank[[a + i for i in suffixes.order(spots[a:b], stops[a:b])]] = np.arange(a, b)

    windows = ends - begins - length + 1
    block = np.repeat(np.arange(len(groups)), windows)
    start = ranges(begins, windows)
    before = anchors[block] - start
    h = suffixes.h
    left = mix(_hash(h, start, anchors[block]) + groups[block].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + before.astype(np.uint64))
    right = _hash(h, anchors[block], start + length)
    order = np.lexsort((rank[block], left))
    one, other = order[:-1], order[1:]
    same = np.flatnonzero((left[one] == left[other]) & (right[one] == right[other]) & (block[one] != block[other]))
    one, other = one[same], other[same]
    # confirm each pair of blocks once, over all the bytes that its equal windows cover
    if len(one):
        pair = block[one] * len(groups) + block[other]
        by = np.argsort(pair, kind="stable")
        one, other, pair = one[by], other[by], pair[by]
        first = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
        which = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(pair))))
        low = np.minimum.reduceat(start[one], first)
        size = np.maximum.reduceat(start[one], first) + length - low
        shift = (start[other] - start[one])[first]
        right_pair = np.ones(len(first), bool)
        for at in range(0, len(first), 1 << 14):
            a = ranges(low[at:at + (1 << 14)], size[at:at + (1 << 14)])
            n = size[at:at + (1 << 14)]
            equal = data[a] == data[a + np.repeat(shift[at:at + (1 << 14)], n)]
            right_pair[at:at + (1 << 14)] = np.logical_and.reduceat(equal, np.cumsum(n) - n)
        if not right_pair.all():  # windows of a pair may lie apart: then each is confirmed by itself
            for i in np.flatnonzero(~right_pair[which]):
                if data[start[one[i]]:start[one[i]] + length].tobytes() != data[start[other[i]]:start[other[i]] + length].tobytes():
                    one[i] = other[i] = -1
            one, other = one[one >= 0], other[other >= 0]
    found = np.unique(np.concatenate((one, other)))
    return block[found], start[found] - begins[block[found]]


def _runs(block: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows: block, first and last."""
    new = np.flatnonzero(np.concatenate(([True], (block[1:] != block[:-1]) | (window[1:] != window[:-1] + 1))))
    return block[new], window[new], window[np.append(new[1:], len(window)) - 1]


_SPANS = "doc_id long, low long, high long"


def _sorted_groups(batches, length: int):
    """Spans of repeated windows from rows sorted by anchor string; groups are read whole, some thousand blocks at a time."""
    held: list[pa.RecordBatch] = []

    def solve(rows: pa.Table):
        rows = rows.combine_chunks()
        texts = rows.column("bytes").combine_chunks().cast(pa.large_binary()) if rows.num_rows else None
        if texts is None:
            return
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        ends = bounds[1:] - bounds[0]
        gram, low = rows.column("gram").to_numpy(), rows.column("low").to_numpy()
        anchors = np.concatenate(([0], ends[:-1])) + rows.column("anchor").to_numpy()
        block, window = repeated_windows(gram, data, ends, anchors, length)
        if len(block):
            block, first, last = _runs(block, window)
            yield pa.RecordBatch.from_arrays([pa.array(rows.column("doc_id").to_numpy()[block]), pa.array(low[block] + first), pa.array(low[block] + last)],
                                             ["doc_id", "low", "high"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 8192:
            rows = pa.Table.from_batches(held)
            gram = rows.column("gram").to_numpy()
            whole = int(np.searchsorted(gram, gram[-1]))
            if whole:
                yield from solve(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held:
        yield from solve(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``doc_id, low, high``: runs of repeated windows, by the byte at which the first and last start.

    Runs of one text may touch or overlap.
    """
    spark = docs.sparkSession
    blocks = publish_new(spark, "text_blocks", text_blocks(docs, length))
    kinds = blocks.groupBy("gram", "block").agg(  # equal blocks have equally many windows
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"), F.min_by("low", "doc_id").alias("low"),
        F.min(F.col("high") - F.col("low")).alias("more"))
    sizes = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("all")).filter("all > 1").drop("all")
    kinds = publish_new(spark, "block_kinds", kinds.join(sizes, "gram"))

    whole = blocks.join(kinds.filter("copies > 1").select("gram", "block"), ["gram", "block"], "left_semi").select("doc_id", "low", "high")

    # the bytes of one copy of each block that has company, fetched from its text
    mixed = kinds.filter("kinds > 1").withColumn("high", F.col("low") + F.col("more"))
    wanted = mixed.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "low", "high", "kinds")).alias("wanted"))

    def fetch(batches):
        for batch, data, offsets in text_slices(batches):
            lists = batch.column("wanted")
            n, rows = lists.value_lengths().to_numpy(), lists.flatten()
            column = lambda name: rows.field(name).to_numpy()
            own = np.repeat(np.arange(len(n)), n)
            low, size = column("low"), column("high") - column("low") + length
            for at in range(0, len(own), 1 << 14):
                part = slice(at, at + (1 << 14))
                flat = data[ranges(offsets[own[part]] + low[part], size[part])]
                bounds = np.concatenate(([0], np.cumsum(size[part])))
                anchor = _anchors(flat, bounds, length)
                texts = pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column("gram")[part]), batch.column("doc_id").take(pa.array(own[part])), pa.array(low[part]), pa.array(anchor),
                     pa.array(column("kinds")[part]), texts],
                    ["gram", "doc_id", "low", "anchor", "kinds", "bytes"])

    fetched = docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        fetch, "gram long, doc_id long, low long, anchor long, kinds long, bytes binary")
    fetched = publish_new(spark, "block_bytes", fetched)

    usual = fetched.filter(F.col("kinds") <= group).repartition("gram").sortWithinPartitions("gram")
    partly = usual.mapInArrow(lambda batches: _sorted_groups(batches, length), _SPANS)

    window = F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("i")
    crowded = fetched.filter(F.col("kinds") > group).select("doc_id", "low", "bytes", window)
    crowded = crowded.select("doc_id", (F.col("low") + F.col("i")).alias("low"), F.sha2(F.substring("bytes", F.col("i") + 1, F.lit(length)), 256).alias("window"))
    often = crowded.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    single = crowded.join(often, "window", "left_semi").select("doc_id", "low", F.col("low").alias("high"))
    return whole.unionByName(partly).unionByName(single)


def _anchors(data: np.ndarray, bounds: np.ndarray, length: int, gram: int = GRAM) -> np.ndarray:
    """The anchor of each block, from its start: the same for all its windows."""
    h = prefix_hashes(data)
    width = length - gram + 1
    at = ranges(bounds[:-1], np.full(len(bounds) - 1, width))
    ranked = ((_hash(h, at, at + gram) & ~_PLACE) | np.tile(np.arange(width, dtype=np.uint64), len(bounds) - 1)).reshape(-1, width)
    return (ranked.min(axis=1) & _PLACE).astype(np.int64)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_bytes``: every text without its repeated passages.

    ``kept_bytes`` is binary, as a passage may begin or end inside a character.  A NULL text counts
    as empty; texts shorter than ``length`` bytes are never changed.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("_spans"))

    def cut(batches):
        for batch, data, offsets in text_slices(batches):
            lists = batch.column("_spans")
            n = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            rows = lists.flatten()
            begin = offsets[np.repeat(np.arange(len(n)), n)]
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, begin + rows.field("low").to_numpy(), 1)
            np.add.at(edge, begin + rows.field("high").to_numpy() + length, -1)
            gone = np.cumsum(edge)[:-1] > 0
            total = np.concatenate(([0], np.cumsum(gone)))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            starts = offsets[:-1][np.diff(offsets) > 0]
            opens[starts] = gone[starts]
            runs = np.concatenate(([0], np.cumsum(opens)))
            kept = data[~gone]
            bounds = offsets - total[offsets]
            texts = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(kept)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(total[offsets])), pa.array(np.diff(runs[offsets])), texts],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """:func:`without_repeats` with the SHA-256 of the kept bytes in place of them."""
    return without_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
