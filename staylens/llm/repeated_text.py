"""Removing text that stands in an earlier document, byte for byte.

Follows prefix-free parsing: a rolling hash cuts the corpus at triggers that
depend only on the bytes around them, so equal passages are cut alike wherever
they stand, and the corpus is put in order through its distinct pieces instead
of through every suffix.

* A trigger is a run of 24 bytes with the smallest hash of all runs in some
  window of 50 bytes.  So every window holds a trigger, and equal windows hold
  the same one at the same place.
* Copies of a whole text are settled by its digest; only the first goes on.
* Only triggers that two different texts share can lie in a repeated window.
  They are found from hashes alone, packed by batch.
* For those, the bytes that a window around the trigger can reach are sorted by
  trigger and document.  In this order each window is looked up among those of
  smaller documents, and equal pieces are settled as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.text import pieces, prefix_hashes, run_hashes
from staylens.sources.storage import ensure_checkpoint_dir

LEAST = 50
_TRIGGER = 24
_REACH = LEAST - _TRIGGER
_PARTS = 64  # least number of parts that triggers are matched in


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours, by doubling."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def triggers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every trigger."""
    if len(data) < LEAST:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(len(data) - _TRIGGER + 1)
    hashes = run_hashes(prefix_hashes(data), starts, starts + _TRIGGER)
    smallest = _sliding(hashes, _REACH + 1, np.minimum)
    # Windows that reach into the next text do not count.
    for end in offsets[1:-1].tolist():
        smallest[max(0, end - LEAST + 1) : end] = 0
    padded = np.concatenate([np.zeros(_REACH, np.uint64), smallest, np.zeros(_REACH, np.uint64)])
    at = np.flatnonzero((_sliding(padded, _REACH + 1, np.maximum) == hashes) & (hashes > 0))
    return at, hashes[at]


def _shared_triggers(docs: DataFrame, parts: int) -> DataFrame:
    """For each text, named by its hash ``owner``, the hashes ``shared`` of its triggers that another text has too."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            hashes, owners = [], []
            for first, _, data, offsets in pieces(batch.column(1)):
                at, found = triggers(data, offsets)
                hashes.append(found)
                owners.append(keys[first + np.searchsorted(offsets, at, "right") - 1])
            if not sum(map(len, hashes)):
                continue
            found, owner = np.concatenate(hashes), np.concatenate(owners)
            part = (found >> np.uint64(32)).astype(np.int64) % parts
            order = np.lexsort((owner, part))
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(p, order[a:b]) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in rows], pa.int32()), pa.array([found[o].astype(np.uint32).tobytes() for _, o in rows]), pa.array([owner[o].tobytes() for _, o in rows])],
                names=["part", "hashes", "owners"],
            )

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, owners = [], []
        for batch in batches:
            hashes += [np.frombuffer(b, np.uint32) for b in batch.column(1).to_pylist()]
            owners += [np.frombuffer(b, np.int64) for b in batch.column(2).to_pylist()]
        if not hashes:
            return
        found, owner = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(found, kind="stable")
        found, owner = found[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        several = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
        keep = np.repeat(several, np.diff(np.append(starts, len(found))))
        found, owner = found[keep], owner[keep]
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        found, owner = found[new], owner[new]
        docs_at = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)])
        for a in range(0, len(docs_at), 10_000):
            some = np.append(docs_at, len(owner))[a : a + 10_001]
            lists = pa.ListArray.from_arrays(pa.array(some - some[0], pa.int32()), pa.array(found[some[0] : some[-1]].view(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(owner[some[:-1]]), lists], names=["owner", "shared"])

    rows = docs.select(F.xxhash64("body"), "body").mapInArrow(packed, "part int, hashes binary, owners binary").repartition(parts, "part")
    return rows.mapInArrow(matched, "owner long, shared array<int>").groupBy("owner").agg(F.flatten(F.collect_list("shared")).alias("shared"))


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each shared trigger that windows with it can reach."""
    for batch in batches:
        keys, owners, shared = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
        for first, last, data, offsets in pieces(batch.column(2)):
            at, hashes = triggers(data, offsets)
            cuts = np.searchsorted(at, offsets)
            whole = data.tobytes()
            rows = []
            for row in range(last - first):
                own = slice(cuts[row], cuts[row + 1])
                hit = np.isin(hashes[own].astype(np.uint32), shared[first + row].values.to_numpy().view(np.uint32))
                rows.append(np.flatnonzero(hit) + cuts[row])
            counts = [len(r) for r in rows]
            which = np.concatenate(rows)
            begin = np.maximum(at[which] - _REACH, np.repeat(offsets[:-1], counts))
            end = np.minimum(at[which] + LEAST, np.repeat(offsets[1:], counts))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[which].view(np.int64)),
                    pa.array(np.repeat(keys[first:last], counts)),
                    pa.array(np.repeat(owners[first:last], counts)),
                    pa.array(begin - np.repeat(offsets[:-1], counts), pa.int32()),
                    pa.array([whole[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()),
                ],
                names=["trigger", "doc", "owner", "start", "bytes"],
            )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From surroundings sorted by trigger and document: the ranges that windows of smaller documents cover."""
    trigger = doc = None
    known: set[bytes] = set()  # surroundings of smaller documents
    windows: set[bytes] = set()  # their windows
    waiting: set[bytes] = set()  # surroundings of the current document
    for batch in batches:
        out: list[tuple[int, int, int, int]] = []
        for t, d, owner, start, near in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if t != trigger:
                trigger, doc = t, d
                known, windows, waiting = set(), set(), set()
            elif d != doc:
                doc = d
                for w in waiting - known:
                    windows.update([w[i : i + LEAST] for i in range(len(w) - LEAST + 1)])
                known |= waiting
                waiting = set()
            waiting.add(near)
            if near in known:
                out.append((d, owner, start, start + len(near)))
            elif windows:
                end = -1
                for i in range(len(near) - LEAST + 1):
                    if near[i : i + LEAST] in windows:
                        if i > end:
                            out.append((d, owner, start + i, start + i + LEAST))
                        else:
                            out[-1] = (d, owner, out[-1][2], start + i + LEAST)
                        end = i + LEAST
        if out:
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns[:2], columns[2].cast(pa.int32()), columns[3].cast(pa.int32())], names=["doc", "owner", "start", "end"])


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` of every row.

    Removed is each byte of the UTF-8 text that lies in a run of 50 bytes which
    also starts in a document with a smaller key.  ``kept`` holds the other
    bytes, ``n_spans`` counts the removed stretches.  Texts under 50 bytes and
    rows with a NULL key keep everything, NULL texts are empty, and rows that
    repeat a key count as one document, so they do not remove each other.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    plain = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("body"))
    # A document may have several texts, so each text goes by its hash as well.
    known = plain.where("doc is not null").withColumn("owner", F.xxhash64("body"))
    digests = known.select("doc", F.md5(F.col("body").cast("binary")).alias("digest"), "owner", F.octet_length("body").alias("size"))
    digests = digests.checkpoint()
    firsts = digests.groupBy("digest").agg(F.min("doc").alias("doc"), F.min("owner").alias("owner"))
    copies = digests.where(F.col("size") >= LEAST).join(firsts.select("digest", F.col("doc").alias("first")), "digest").where("doc > first")
    shared = _shared_triggers(known, max(_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))).join(firsts, "owner").select("doc", "owner", "shared")
    # Both joins with the texts shuffle them alike, so Spark does it once.
    near = known.join(shared, ["doc", "owner"]).select("doc", "owner", "body", "shared").mapInArrow(_surroundings, "trigger long, doc long, owner long, start int, bytes binary")
    ordered = near.repartition("trigger").sortWithinPartitions("trigger", "doc")
    ranges = ordered.mapInArrow(_repeats, "doc long, owner long, start int, end int").union(copies.select("doc", "owner", F.lit(0), "size"))
    ranges = ranges.groupBy("doc", "owner").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text_value, covered in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                whole = (text_value or "").encode()
                ends = covered.values.flatten() if covered.is_valid else None  # starts and ends
                if ends is None:
                    rows.append((len(whole), 0, 0, whole))
                    continue
                depth = np.zeros(len(whole) + 1, np.int64)
                np.add.at(depth, ends[0].to_numpy(), 1)
                np.add.at(depth, ends[1].to_numpy(), -1)
                gone = np.cumsum(depth[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(whole), int(gone.sum()), spans, np.frombuffer(whole, np.uint8)[~gone].tobytes()))
            counts = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts], names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    schema = T.StructType([T.StructField(key, T.LongType()), *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")], T.StructField("kept", T.BinaryType())])
    unknown = plain.where("doc is null").withColumn("ranges", F.lit(None).cast(ranges.schema["ranges"].dataType))
    return known.join(ranges, ["doc", "owner"], "left").select("doc", "body", "ranges").union(unknown).mapInArrow(cut, schema)
