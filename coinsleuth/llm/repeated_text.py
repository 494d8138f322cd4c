"""Removing long strings that a text shares with an earlier one.

Equal windows of ``length`` bytes have the same key, the least hash among their runs of
``RUN`` bytes. Texts are packed in blocks. Each block reports its keys; those that only one
text has are settled. The windows of the others meet by key as short pieces of text. A suffix array of the
pieces puts equal windows side by side, and tells each which text has it first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinsleuth.llm.shingles import mixed
from coinsleuth.llm.suffix_order import equal_to_previous, suffix_order, word_offsets
from coinsleuth.session import cut_lineage

RUN = 16
CACHED_WINDOWS = 1 << 15  # keys are computed for so many windows at a time
BLOCK_BYTES = 4 << 20
# A key in so many blocks is frequent: its windows meet by their whole content instead.
FREQUENT_BLOCKS = 512
PIECE_WINDOWS = 1024
NO_TEXT = 255  # a byte that UTF-8 never uses
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    count = len(text) - length + 1
    total = np.zeros(count, np.uint64)
    for at in word_offsets(length):
        total ^= total >> np.uint64(32)
        total *= _MIX[1]
        total ^= words[at:at + count]
    total *= _MIX[0]
    total ^= total >> np.uint64(32)
    total *= _MIX[1]
    return total


def window_keys(text: np.ndarray, length: int) -> np.ndarray:
    """The key of the window at each position: the least hash of the runs inside."""
    keys = np.empty(len(text) - length + 1, np.uint64)
    for start in range(0, len(keys), CACHED_WINDOWS):
        least, covered = hashes(text[start:start + CACHED_WINDOWS + length - 1], RUN), 1
        while covered < length - RUN + 1:
            step = min(covered, length - RUN + 1 - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        keys[start:start + CACHED_WINDOWS] = least
    return keys


def buckets(keys: np.ndarray, count: int) -> np.ndarray:
    return (mixed(keys) % np.uint64(count)).astype(np.int64)


def pack(values: np.ndarray | bytes) -> bytes:
    return pa.compress(values if isinstance(values, bytes) else values.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True) if size else b"", np.uint8)


class Block:
    """Texts one after another, in order of their ids, and the windows that lie in one text."""

    def __init__(self, ids: list[int], sizes: list[int], packed: bytes, length: int):
        self.ids, self.sizes, self.length = np.array(ids, np.int64), np.array(sizes, np.int64), length
        self.text = unpack(packed, int(self.sizes.sum()))
        self.ends = np.cumsum(self.sizes)
        self.keys, self.owner, self.whole = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
        if len(self.text) >= length:
            self.keys = window_keys(self.text, length)
            self.owner = np.repeat(np.arange(len(ids)), self.sizes)[:len(self.keys)]
            self.whole = self.ends[self.owner] - np.arange(len(self.keys)) >= length

    def distinct_keys(self, count: int) -> tuple[np.ndarray, ...]:
        """The keys of the block by bucket, whether several of its texts have each, and the buckets."""
        new = (self.keys[1:] != self.keys[:-1]) | (self.owner[1:] != self.owner[:-1]) | ~self.whole[:-1]
        first = np.flatnonzero(np.append(True, new)[:len(self.keys)] & self.whole)
        first = first[np.argsort(self.keys[first], kind="stable")]
        keys, owner = self.keys[first], self.owner[first]
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        several = owner[start] != owner[np.append(start[1:], len(keys)) - 1][:len(start)]
        bucket = buckets(keys[start], count)
        order = np.argsort(bucket, kind="stable")
        return keys[start][order], several[order], bucket[order]

    def pieces(self, shared: list[dict], count: int) -> tuple[np.ndarray, ...]:
        """Runs of neighbouring windows of one shared key: their key, first window and number.

        ``shared`` holds, by bucket, a bit for each distinct key: do several texts have it? A
        second bit marks the frequent ones.
        """
        known, _, bucket = self.distinct_keys(count)
        several, frequent = np.zeros(len(known), bool), np.zeros(len(known), bool)
        parts = {b: slice(i, j) for b, i, j in by_bucket(bucket)}
        for part in shared:
            here = parts[part["bucket"]]
            for flags, column in ((several, "several"), (frequent, "frequent")):
                flags[here] = bits(part[column], here.stop - here.start)
        order = np.flatnonzero(several)[np.argsort(known[several])]
        known, frequent = known[order], frequent[order]
        there = np.flatnonzero(self.whole)
        if not len(known) or not len(there):
            return self.keys[:0], there[:0], there[:0]
        # Neighbours mostly have one key, which is looked up once.
        keys = self.keys[there]
        run = np.append(True, keys[1:] != keys[:-1])
        place = np.minimum(np.searchsorted(known, keys[run]), len(known) - 1)
        found = known[place] == keys[run]
        number = np.cumsum(run) - 1
        there, often = there[found[number]], (frequent[place] & found)[number][found[number]]
        keys = self.keys[there]
        if often.any():
            keys[often] = hashes(self.text, self.length)[there[often]]
        new = (keys[1:] != keys[:-1]) | (np.diff(there) != 1) | (np.diff(self.owner[there]) != 0)
        start = np.flatnonzero(np.append(True, new)[:len(keys)])
        inside = np.arange(len(there)) - np.repeat(start, np.diff(np.append(start, len(there))))
        start = np.flatnonzero(inside % PIECE_WINDOWS == 0)
        return keys[start], there[start], np.diff(np.append(start, len(there)))

    def distinct_pieces(self, shared: list[dict], count: int) -> tuple[np.ndarray, ...]:
        """Each piece's place in the list of different pieces, that list by bucket, and the buckets.

        The list names the piece's first occurrence, which is in the block's first text to have it.
        """
        keys, first, windows = self.pieces(shared, count)
        data, known, number = self.text.tobytes(), {}, np.empty(len(first), np.int64)
        more = self.length - 1
        for i, (at, size) in enumerate(zip(first.tolist(), windows.tolist())):
            number[i] = known.setdefault(data[at:at + size + more], len(known))
        _, chosen = np.unique(number, return_index=True)
        bucket = buckets(keys[chosen], count)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return first, windows, place[number], chosen[order], bucket[order]


def bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


def by_bucket(bucket: np.ndarray) -> list[tuple[int, int, int]]:
    """(bucket, start, end) of each stretch of equal values."""
    start = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
    return list(zip(bucket[start].tolist(), start.tolist(), [*start[1:].tolist(), len(bucket)]))


def spread(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... within each of consecutive parts of these sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def packed_blocks(df: DataFrame, text: str) -> DataFrame:
    """Rows (block, ids, sizes, packed) of about ``BLOCK_BYTES`` of text each; no text is cut."""
    def build(batches):
        ids, texts, size = [], [], 0

        def block():
            order = np.argsort(ids)
            joined = b"".join(texts[i] for i in order)
            return pa.RecordBatch.from_pylist([{
                "block": min(ids), "ids": [ids[i] for i in order],
                "sizes": [len(texts[i]) for i in order], "packed": pack(joined)}])
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append((value.as_py() or "").encode())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, size = [], [], 0
        if ids:
            yield block()

    return df.select(F.col("doc_id").cast("long"), text).mapInArrow(
        build, "block long, ids array<long>, sizes array<long>, packed binary")


def shared_keys(blocks: DataFrame, length: int, count: int) -> DataFrame:
    """Per block and bucket, a bit for each of its distinct keys: do several texts have it?

    Keys are compared by 32 bits besides their bucket. A chance match costs some work later on, and
    changes nothing else.
    """
    def report(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, several, bucket = Block(row["ids"], row["sizes"], row["packed"], length).distinct_keys(count)
                parts = by_bucket(bucket)
                keys = (keys >> np.uint64(16)).astype(np.uint32)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([row["block"]] * len(parts), pa.int64()),
                    "bucket": pa.array([b for b, _, _ in parts], pa.int32()),
                    "keys": pa.array([keys[i:j].tobytes() for _, i, j in parts], pa.binary()),
                    "several": pa.array([np.packbits(several[i:j]).tobytes() for _, i, j in parts], pa.binary())})

    def compare(rows: pa.Table) -> pa.Table:
        data = rows["keys"].to_pylist()
        sizes = [len(d) // 4 for d in data]
        _, number, times = np.unique(np.frombuffer(b"".join(data), np.uint32),
                                     return_inverse=True, return_counts=True)
        inside = np.concatenate([bits(s, n) for s, n in zip(rows["several"].to_pylist(), sizes)])
        several = (np.bincount(number, inside) > 0) | (times > 1)
        ends = np.cumsum(sizes)[:-1]
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], **{
            name: pa.array([np.packbits(part).tobytes() for part in np.split(flags[number], ends)], pa.binary())
            for name, flags in (("several", several), ("frequent", times >= FREQUENT_BLOCKS))}})

    flags = F.struct("bucket", "several", "frequent")
    return (blocks.mapInArrow(report, "block long, bucket int, keys binary, several binary")
            .groupBy("bucket").applyInArrow(compare, "block long, bucket int, several binary, frequent binary")
            .groupBy("block").agg(F.collect_list(flags).alias("shared")))


def earlier_windows(blocks: DataFrame, length: int, count: int) -> DataFrame:
    """Per block and bucket, a bit for each window of its pieces: does an earlier text have it?

    "Earlier" is before the first text of the block that has the piece.
    """
    def report(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["ids"], row["sizes"], row["packed"], length)
                first, windows, _, chosen, bucket = block.distinct_pieces(row["shared"], count)
                for b, i, j in by_bucket(bucket):
                    at, size = first[chosen[i:j]], windows[chosen[i:j]] + length - 1
                    text = block.text[np.repeat(at, size) + spread(size)]
                    yield pa.RecordBatch.from_pydict({
                        "block": [row["block"]], "bucket": pa.array([b], pa.int32()),
                        "sizes": [size.astype(np.int32).tobytes()], "pieces": [pack(text)],
                        "ids": [block.ids[block.owner[at]].tobytes()]})

    def compare(rows: pa.Table) -> pa.Table:
        sizes = [np.frombuffer(s, np.int32).astype(np.int64) for s in rows["sizes"].to_pylist()]
        every = np.concatenate(sizes)
        raw = np.concatenate([unpack(p, int(s.sum())) for p, s in zip(rows["pieces"].to_pylist(), sizes)])
        text = np.full(len(raw) + len(every) + length, NO_TEXT, np.uint8)
        text[np.arange(len(raw)) + np.repeat(np.arange(len(every)), every)] = raw
        windows = every - length + 1
        start = np.repeat(np.cumsum(every + 1) - every - 1, windows) + spread(windows)
        wanted = np.zeros(len(text), bool)
        wanted[start] = True
        has = np.zeros(len(text), np.int64)
        has[start] = np.repeat(np.frombuffer(b"".join(rows["ids"].to_pylist()), np.int64), windows)
        order = suffix_order(text, wanted, length)
        order = order[wanted[order]]
        group = np.flatnonzero(~equal_to_previous(text, order, length))
        least = np.repeat(np.minimum.reduceat(has[order], group), np.diff(np.append(group, len(order))))
        earlier = np.zeros(len(text), bool)
        earlier[order] = least < has[order]
        ends = np.cumsum([(s - length + 1).sum() for s in sizes])
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "earlier": pa.array(
            [np.packbits(part).tobytes() for part in np.split(earlier[start], ends[:-1])], pa.binary())})

    return (blocks.mapInArrow(report, "block long, bucket int, sizes binary, pieces binary, ids binary")
            .groupBy("bucket").applyInArrow(compare, "block long, bucket int, earlier binary")
            .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "earlier"))).alias("found")))


def remove_repeats(df: DataFrame, length: int = 50, text: str = "text") -> DataFrame:
    """Cut every string of ``length`` bytes that also starts in a text with a smaller doc_id.

    ``df`` holds doc_id (unique, not null) and the text column; texts are taken as UTF-8 bytes.
    Returns doc_id, ``kept`` (binary: the other bytes, which may end within a character) and
    ``removed``, the cut runs as (start, end) in bytes, end exclusive. Strings are judged on the whole input, so both
    neighbours of an overlap go. Repeats inside one text stay. Null and empty texts, and texts
    shorter than ``length`` (24 at least), come back whole. Other columns are ignored.
    """
    if length < RUN + 8:
        raise ValueError(f"length must be at least {RUN + 8}")
    blocks = cut_lineage(packed_blocks(df, text))
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, s: a + s))).first()[0]
    count = (total or 0) // BLOCK_BYTES + 1
    known = cut_lineage(shared_keys(blocks, length, count))
    found = earlier_windows(blocks.join(known, "block"), length, count)

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["ids"], row["sizes"], row["packed"], length)
                first, windows, place, chosen, bucket = block.distinct_pieces(row["shared"] or [], count)
                edge = np.zeros(len(block.text) + 1, np.int64)
                if len(first):
                    sizes = windows[chosen]
                    starts = np.cumsum(sizes) - sizes
                    earlier = np.concatenate([bits(f["earlier"], int(sizes[i:j].sum()))
                                              for f, (_, i, j) in zip(row["found"], by_bucket(bucket))])
                    # Later texts of the block lose the whole piece to the first that has it.
                    owner = block.owner[first]
                    later = np.repeat(owner != owner[chosen][place], windows)
                    at = np.repeat(first, windows) + spread(windows)
                    at = at[later | earlier[np.repeat(starts[place], windows) + spread(windows)]]
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept, removed = [], []
                for end, size in zip(block.ends, block.sizes):
                    mine = gone[end - size:end]
                    kept.append(block.text[end - size:end][~mine].tobytes())
                    turns = np.flatnonzero(np.diff(mine, prepend=False, append=False)).tolist()
                    removed.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.ids), pa.array(kept, pa.binary()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["doc_id", "kept", "removed"])

    return (blocks.join(known, "block", "left").join(found, "block", "left")
            .mapInArrow(cut, "doc_id long, kept binary, removed array<struct<start:long,end:long>>"))
