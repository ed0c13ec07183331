"""Removal of long passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.session import cut_lineage

PACK_BYTES = 2 << 20  # text that a task works on at a time
REPLY = "stage int, bucket int, pack long, hits binary"


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's bits evenly (the finisher of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Pack:
    """Some documents' words, hashed, with the places where windows may start."""

    def __init__(self, texts: list[bytes | None]):
        self.words = [(t or b"").split() for t in texts]
        self.counts = np.fromiter(map(len, self.words), np.int64, len(texts))
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(self.words)), np.uint64, self.counts.sum())
        first = np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.place = np.arange(len(self.hashes)) - first  # in its document
        self.left = np.repeat(self.counts, self.counts) - self.place  # words from here to the document's end

    def windows(self, length: int, base: int) -> np.ndarray:
        """Hashes of the ``length`` words from each place on; only those with ``left >= length`` mean anything."""
        padded = np.concatenate([self.hashes, np.zeros(length, np.uint64)])
        h = np.zeros(len(self.hashes), np.uint64)
        for k in range(length):
            h = h * np.uint64(base) + padded[k : k + len(h)]
        return _mixed(h)


class Probe:
    """The distinct windows of a pack, by bucket and value, as they are sent to be compared."""

    def __init__(self, pack: Pack, length: int, at: np.ndarray, buckets: int, dtype: type):
        self.at = at
        h = pack.windows(length, 0x9E3779B97F4A7C15)[at]
        if dtype is np.uint32:
            bucket, value = (h >> np.uint64(32)) % np.uint64(buckets), h & np.uint64(0xFFFFFFFF)
        else:  # the bucket adds bits of a second hash to the 64 sent
            bucket, value = pack.windows(length, 0xD6E8FEB86659FD93)[at] % np.uint64(buckets), h
        order = np.lexsort((value, bucket))
        bucket, value = bucket[order], value[order]
        new = np.ones(len(order), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (value[1:] != value[:-1])
        self.of = np.empty(len(order), np.int64)  # each window's number among the distinct ones
        self.of[order] = np.cumsum(new) - 1
        self.bucket, self.value = bucket[new].astype(np.int64), value[new].astype(dtype)
        self.repeated = np.diff(np.append(np.flatnonzero(new), len(order))) > 1

    def rows(self, number: int, reference: np.ndarray) -> Iterator[tuple]:
        """A row for each bucket; ``reference`` tells which windows are in the index."""
        indexed = np.zeros(len(self.value), bool)
        indexed[self.of[reference]] = True
        names, starts = np.unique(self.bucket, return_index=True)
        for name, a, b in zip(names, starts, [*starts[1:], len(self.value)]):
            yield int(name), number, self.value[a:b].tobytes(), np.packbits(self.repeated[a:b]).tobytes(), np.packbits(indexed[a:b]).tobytes()

    def hits(self, replies: list[dict]) -> np.ndarray:
        """Which places had a hit, from the replies of all buckets."""
        hit = np.zeros(len(self.value), bool)
        for r in replies:
            a, b = np.searchsorted(self.bucket, [r["bucket"], r["bucket"] + 1])
            hit[a:b] = np.unpackbits(np.frombuffer(r["hits"], np.uint8), count=b - a)
        return self.at[hit[self.of]] if len(hit) else self.at


def _compare(stage: int, dtype: type):
    """For one bucket: which windows of each pack equal one in the index at another place."""

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        values = [np.frombuffer(r["values"], dtype) for r in rows]
        bits = {c: np.concatenate([np.unpackbits(np.frombuffer(r[c], np.uint8), count=len(v)) for r, v in zip(rows, values)]) for c in ("repeated", "indexed")}
        every, of = np.unique(np.concatenate(values), return_inverse=True)
        places = np.bincount(of, 1 + bits["repeated"], len(every))
        found = (places > 1) & (np.bincount(of, bits["indexed"], len(every)) > 0)
        ends = np.cumsum([0, *map(len, values)])
        # a bit for each window, in the order in which the pack sent them
        hits = [np.packbits(found[of[a:b]]).tobytes() for a, b in zip(ends, ends[1:])]
        n = len(rows)
        return pa.table({"stage": pa.array([stage] * n, pa.int32()), "bucket": table["bucket"], "pack": table["pack"], "hits": pa.array(hits, pa.binary())})

    return compare


def _packed(docs: DataFrame, key: str, text: str) -> DataFrame:
    def pack(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        options = pa.ipc.IpcWriteOptions(compression="zstd")

        def row() -> pa.RecordBatch:
            whole = pa.Table.from_batches(held).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, whole.schema, options=options) as out:
                out.write_table(whole)
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["pack", "body"])

        for batch in it:
            lengths = np.fromiter((len(x.as_buffer()) if x.is_valid else 0 for x in batch.column("text")), np.int64, batch.num_rows)
            start = 0
            for i, n in enumerate(lengths):
                size += n + 16
                if size >= PACK_BYTES:
                    held.append(batch.slice(start, i + 1 - start))
                    yield row()
                    number, held, size, start = number + 1, [], 0, i + 1
            if start < batch.num_rows:
                held.append(batch.slice(start))
        if held:
            yield row()

    return docs.select(docs[key].alias("key"), docs[text].cast("binary").alias("text")).mapInArrow(pack, "pack long, body binary")


def remove_repeats(docs: DataFrame, key: str, text: str, window: int = 35) -> DataFrame:
    """Remove every word that lies in ``window`` words in a row which occur at another place too.

    Every document is cut into non-overlapping reference blocks of about half a window, which form
    an index, so any window holds a whole block. Every rolling window of a block's length
    probes the index. Around the hits, full windows are compared by longer hashes; those that
    repeat make up the maximal exact repeats. All copies are removed, within a document too.

    Documents are packed and compressed into a table in the shared folder. The comparisons get hashes only, each distinct one once for each pack, so a passage
    that a third of all documents share is no hot key.

    Returns ``key``, ``text`` (kept words, joined by a space), ``n_words`` and ``n_removed`` for
    every row. A null text has no words; repeated rows are copies of each other; words
    are runs without ASCII white space; other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    block = (window + 1) // 2
    inputs = docs.rdd.getNumPartitions()
    buckets = 4 * max(8, inputs)
    packs = cut_lineage(_packed(docs, key, text), "packs")
    kind = docs.select(docs[key]).schema[0].dataType.simpleString()

    def opened(batch: pa.RecordBatch) -> Iterator[tuple]:
        for i in range(batch.num_rows):
            rows = pa.ipc.open_stream(batch.column("body")[i].as_buffer()).read_all()
            replies = batch.column("replies")[i].as_py() or [] if "replies" in batch.schema.names else []
            yield batch.column("pack")[i].as_py(), rows, Pack(rows["text"].to_pylist()), [[r for r in replies if r["stage"] == s] for s in (0, 1)]

    def sent(rows: Iterator[tuple]) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "pack", "values", "repeated", "indexed"])

    def anchors(pack: Pack) -> Probe:
        return Probe(pack, block, np.flatnonzero(pack.left >= block), buckets, np.uint32)

    def candidates(pack: Pack, replies: list[dict]) -> Probe:
        """Full windows that hold a hit."""
        hit = np.zeros(len(pack.hashes) + window, np.int64)
        hit[anchors(pack).hits(replies)] = 1
        upto = np.concatenate([[0], np.cumsum(hit)])
        n = len(pack.hashes)
        holds = upto[window - block + 1 : window - block + 1 + n] > upto[:n]
        return Probe(pack, window, np.flatnonzero(holds & (pack.left >= window)), buckets, np.uint64)

    def probe(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for number, _, pack, _ in opened(batch):
                found = anchors(pack)
                yield sent(found.rows(number, pack.place[found.at] % block == 0))

    def extend(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for number, _, pack, (first, _) in opened(batch):
                found = candidates(pack, first)
                yield sent(found.rows(number, np.ones(len(found.at), bool)))

    def remove(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for _, rows, pack, (first, second) in opened(batch):
                change = np.zeros(len(pack.hashes) + window + 1, np.int64)
                repeats = candidates(pack, first).hits(second)
                np.add.at(change, repeats, 1)
                np.add.at(change, repeats + window, -1)
                keep = np.cumsum(change)[: len(pack.hashes)] == 0
                ends = np.cumsum([0, *pack.counts])
                texts = [b" ".join(w if k.all() else [x for x, y in zip(w, k) if y]).decode() for w, k in ((w, keep[a:b]) for w, a, b in zip(pack.words, ends, ends[1:]))]
                removed = [int(b - a - keep[a:b].sum()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows["key"].combine_chunks(), pa.array(texts, pa.string()), pa.array(pack.counts), pa.array(removed, pa.int64())], ["key", "text", "n_words", "n_removed"]
                )

    def answered(replies: DataFrame) -> DataFrame:
        """Each pack beside what the buckets replied to it."""
        lists = replies.groupBy("pack").agg(F.collect_list(F.struct("stage", "bucket", "hits")).alias("replies"))
        return packs.join(lists, "pack", "left").select("pack", "body", "replies")

    probes = "bucket int, pack long, values binary, repeated binary, indexed binary"
    hits = cut_lineage(packs.mapInArrow(probe, probes).groupBy("bucket").applyInArrow(_compare(0, np.uint32), REPLY), "block-hits")
    repeats = cut_lineage(answered(hits).mapInArrow(extend, probes).groupBy("bucket").applyInArrow(_compare(1, np.uint64), REPLY), "repeats")
    return answered(hits.union(repeats)).mapInArrow(remove, f"key {kind}, text string, n_words long, n_removed long").withColumnRenamed("key", key)
