"""Exact joining of near-duplicate documents by the Jaccard similarity of their word runs.

Documents and word runs (shingles) form a sparse matrix.  Its product with
itself counts the shingles that two documents share; it is worked out by
blocks, and only where the documents' sizes allow a link:

1. With all shingles in one fixed order, two linked documents share one among
   the first quarter or so of each.  Only these columns of the matrix are
   multiplied.  The order puts frequent shingles last, so that passages shared
   by many documents bring few of them together.  Any order gives the same
   links; frequencies only decide the work.
2. Pairs whose sizes are too different go.  So do pairs that meet too late: from
   their first common shingle on, linked documents must share enough for a link.
   Loose copies share most of their early shingles.  Each shingle therefore
   knows the one before it in its document, and a pair that has that one in
   common too was listed there.  So pairs are listed a few times at most, however
   many shingles they share and however many tasks look for them.
3. Each set is summed up by whether it has an even or odd number of shingles of
   each kind.  Two sets differ in at least as many shingles as these bits, so
   pairs with too many different bits go.  There are at least as many kinds as
   shingles, as fewer would differ too little between unlike sets.  So documents
   that share only a passage are told apart, long ones too, without their texts.
4. Full overlap counts are made for the remaining pairs, block by block.

A group of thousands of near copies would make millions of pairs.  So a shingle
first pairs each document with a few neighbours only, those whose sketches look
alike.  The links found tie most of the group together.  From then on whole
components are paired: two of them that share an early shingle are listed once,
however many documents they have, and one link between them is enough.  No link
between two components can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.text import mix, pieces, shingle_hashes, word_hashes
from staylens.operators.components import connected_components
from staylens.sources.storage import ensure_checkpoint_dir

_BUCKET_BITS = 20
_CHUNK = 4096
_NEAR = 4
_BITS = np.arange(32, dtype=np.uint64)
#: Bits in which the sketches of similar sets may differ; unlike ones differ in about 14.
_APART = 9
#: Pairs that a task gathers before it leaves out repeated ones.
_PAIRS_HELD = 1_000_000
#: Least number of kinds of shingles that are counted as even or odd.
_KINDS = 1024
#: Different documents up to which a component is judged by their kinds of shingles.
_FEW = 8
#: Documents of a large cluster that are compared with as many others at a time.
_BLOCK_DOCS = 500

#: Rows up to which a table of document numbers is broadcast instead of shuffling the texts.
BROADCAST_ROWS = 500_000


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(data, offsets), size)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def frequency_levels(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How far the count of each hash bucket of shingles is above what chance explains, as a power of two; counted over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0)):
                hashes, _ = _shingles(data, offsets, size)
                total += np.bincount((hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64), minlength=len(total))
        if total.any():
            yield pa.RecordBatch.from_pydict({"chunk": np.arange(len(total) // _CHUNK), "counts": list(total.reshape(-1, _CHUNK))})

    def added(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"chunk": [key[0]], "counts": [np.sum(np.stack(parts["counts"]), axis=0)]})

    schema = "chunk long, counts array<long>"
    rows = docs.select(text).mapInArrow(counted, schema).groupBy("chunk").applyInPandas(added, schema).orderBy("chunk").toArrow()
    if not rows.num_rows:
        return np.zeros(1 << _BUCKET_BITS, np.uint64)
    counts = rows["counts"].combine_chunks().flatten().to_numpy()
    usual = max(1.0, float(np.median(counts)))
    above = counts - usual - 4 * np.sqrt(usual)
    return np.clip(np.floor(np.log2(np.maximum(above, 0.5)) + 1), 0, 63).astype(np.uint64)


def _odd_kinds(own: np.ndarray) -> np.ndarray:
    """A bit for each kind of shingle, set where the set has an odd number of them; twice the kinds for twice the shingles."""
    kinds = max(_KINDS, 1 << max(len(own) - 1, 0).bit_length())
    counts = np.bincount((own >> np.uint64(6) & np.uint64(kinds - 1)).astype(np.int64), minlength=kinds)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def prefixes(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Size, a 32-bit sketch and odd kinds of each document's shingle set, its first shingles in the common order, and a document of the same task with an equal set."""
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, text, size))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], int] = {}
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, last, data, offsets in pieces(batch.column(1)):
                hashes, at = _shingles(data, offsets, size)
                # The level takes the hash's place in the order and leaves 58 bits to tell shingles apart.
                ordered = levels.value[(hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)] << np.uint64(58) | mix(hashes) >> np.uint64(6)
                counts, same_as, kept, sketches, odd = [], [], [], [], []
                for row in range(last - first):
                    own = _distinct(ordered[at[row] : at[row + 1]])
                    n = len(own)
                    counts.append(n)
                    bits = np.zeros(32, np.uint64)
                    # The first shingle of each of 32 kinds gives a bit; going backwards, the first one stays.
                    bits[(own[::-1] & np.uint64(31)).astype(np.int64)] = own[::-1] >> np.uint64(5) & np.uint64(1)
                    sketches.append(int((bits << _BITS).sum()))
                    odd.append(_odd_kinds(own))
                    twin = seen.setdefault((n, int(mix(own).sum())), keys[first + row]) if n and keys[first + row] is not None else None
                    new = twin is not None and twin == keys[first + row]
                    same_as.append(twin)
                    kept.append(own[: n + percent * n // -100 + 1] if new else own[:0])
                columns = [pa.array(keys[first:last], pa.int64()), pa.array(counts, pa.int64()), pa.array(same_as, pa.int64()), pa.array(sketches, pa.int64())]
                ends = np.concatenate([[0], np.cumsum([len(k) for k in kept])])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept).view(np.int64)))
                yield pa.RecordBatch.from_arrays([*columns, lists, pa.array(odd, pa.list_(pa.int64()))], names=["doc", "n", "same_as", "sketch", "first", "odd"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(measured, "doc long, n long, same_as long, sketch long, first array<long>, odd array<long>")


def _early(n_i: np.ndarray, place_i: np.ndarray, n_j: np.ndarray, place_j: np.ndarray, percent: int) -> np.ndarray:
    """Whether two documents of these sizes can be linked if a shingle at these places is their first common one."""
    shared = -(-percent * (n_i + n_j) // (100 + percent))  # for a link
    left = np.minimum(n_i - (place_i >> _BEFORE_BITS), n_j - (place_j >> _BEFORE_BITS))
    return (100 * np.minimum(n_i, n_j) >= percent * np.maximum(n_i, n_j)) & (left >= shared)


#: The size stands above the 32 bits of the sketch.  The place is the shingle's number in its document's order above some bits of the shingle before it.
_LIST = ["shingle", "doc", "sized", "place"]
_BEFORE_BITS = 40


def _places(measured: DataFrame) -> DataFrame:
    """A row for each of the first shingles of a document."""
    before = F.concat(F.array(F.lit(0).cast("long")), "first")
    rows = measured.select(F.posexplode(F.arrays_zip(F.col("first").alias("shingle"), before.alias("before"))).alias("at", "own"), "doc", "n", "sketch")
    at = F.least("at", F.lit((1 << 63 - _BEFORE_BITS) - 1)).cast("long")
    return rows.where("own.shingle is not null").select(
        "own.shingle",
        "doc",
        F.shiftleft("n", 32).bitwiseOR(F.col("sketch")).alias("sized"),
        F.shiftleft(at, _BEFORE_BITS).bitwiseOR(F.col("own.before").bitwiseAND(F.lit((1 << _BEFORE_BITS) - 1))).alias("place"),
    )


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([c.to_numpy() for c in batch.columns])


def _neighbours(percent: int):
    """From rows sorted by shingle: pairs of each document with its nearest and the first in its list, and rows whose shingle recurs."""

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, alone = np.zeros((len(_LIST), 0), np.int64), False  # the first and the last rows of the list that goes on
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([held, _columns(batch)], axis=1)
            shingle, doc, sized, place = rows
            old, everything = held.shape[1], np.arange(rows.shape[1])
            new_list = np.concatenate([[True], shingle[1:] != shingle[:-1]])
            starts = np.flatnonzero(new_list)
            start = starts[np.cumsum(new_list) - 1]
            length = np.diff(np.append(starts, len(shingle)))[np.cumsum(new_list) - 1]
            out = (length > 1) & ((everything >= old) | alone)
            left = np.concatenate([everything - k for k in range(1, _NEAR + 1)] + [start + k for k in range(_NEAR)])
            right = np.tile(everything, 2 * _NEAR)
            inside = (left >= start[right]) & (left < right) & (right >= old)
            left, right = left[inside], right[inside]
            alike = np.bitwise_count((sized[left] ^ sized[right]) & 0xFFFFFFFF) <= _APART
            left, right = left[alike], right[alike]
            good = _early(sized[left] >> 32, place[left], sized[right] >> 32, place[right], percent) & (doc[left] != doc[right])
            left, right = doc[left[good]], doc[right[good]]
            pairs = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)]), axis=1)
            none = [pa.nulls(int(out.sum()), pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([*[pa.array(r[out]) for r in rows], *none], names=[*_LIST, "a", "b"])
            none = [pa.nulls(pairs.shape[1], pa.int64())] * len(_LIST)
            yield pa.RecordBatch.from_arrays([*none, *map(pa.array, pairs)], names=[*_LIST, "a", "b"])
            last = everything[starts[-1] :]
            held, alone = rows[:, np.unique(np.concatenate([last[:_NEAR], last[-_NEAR:]]))], len(last) == 1

    return paired


def _meetings(percent: int):
    """From rows ``shingle, component, n, place`` sorted by shingle: pairs of components that may be linked."""

    def distinct(found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(found, axis=1), axis=1))], names=["a", "b"])

    def met(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        shingle, component, n, place = rows
        before = np.where(place >> _BEFORE_BITS, place & ((1 << _BEFORE_BITS) - 1), -1)
        end = np.searchsorted(shingle, shingle, "right")
        found, size, step, i = [], 0, 1, np.arange(len(shingle))
        while len(i := i[i + step < end[i]]):
            j = i + step
            listed = (before[i] == before[j]) & (before[i] >= 0)
            good = ~listed & (component[i] != component[j]) & _early(n[i], place[i], n[j], place[j], percent)
            a, b = component[i[good]], component[j[good]]
            found.append(np.stack([np.minimum(a, b), np.maximum(a, b)]))
            size, step = size + len(a), step + 1
            if size > _PAIRS_HELD:
                yield distinct(found)
                found, size = [], 0
        if size:
            yield distinct(found)

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the list that goes on, and whole ones before it
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _columns(batch)
            cut = int(np.searchsorted(rows[0], rows[0, -1]))
            if cut or (held and held[-1][0, -1] != rows[0, 0]):
                yield from met(np.concatenate([*held, rows[:, :cut]], axis=1))
                held = []
            held.append(rows[:, cut:])
        if held:
            yield from met(np.concatenate(held, axis=1))

    return paired


def _different_bits(a: Column, b: Column) -> Column:
    """In how many kinds two sets differ, NULL if one has more than twice as many kinds as the other."""

    def halved(odd: Column, size: Column) -> Column:
        return F.zip_with(F.slice(odd, 1, size), F.slice(odd, size + 1, size), lambda x, y: x.bitwiseXOR(y))

    def count(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, bits: total + bits)

    more, fewer = F.when(F.size(a) == 2 * F.size(b), count(halved(a, F.size(b)), b)), F.when(2 * F.size(a) == F.size(b), count(a, halved(b, F.size(a))))
    return F.coalesce(F.when(F.size(a) == F.size(b), count(a, b)), more, fewer)


def _near_enough(pairs: DataFrame, measured: DataFrame, tied: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs of components in which any two documents differ in too many kinds of shingles.

    Pairs with a component of more than a few different documents stay.
    """
    # Another document with an equal set is in the same component and speaks for this one.
    sets = measured.where("same_as = doc").join(tied, "doc", "left").select(F.coalesce("component", "doc").alias("component"), "n", "odd")
    few = sets.groupBy("component").agg(F.count("*").alias("sets")).where(F.col("sets") <= _FEW).select("component")
    sets = sets.join(few, "component").groupBy("component").agg(F.collect_set(F.struct("n", "odd")).alias("sets"))

    def near(x: Column, y: Column) -> Column:
        both = x["n"] + y["n"]
        return F.coalesce((100 + percent) * (both - _different_bits(x["odd"], y["odd"])) >= 2 * percent * both, F.lit(True))

    found = pairs.join(sets.select(F.col("component").alias("a"), F.col("sets").alias("sets_a")), "a", "left")
    found = found.join(sets.select(F.col("component").alias("b"), F.col("sets").alias("sets_b")), "b", "left")
    return found.where(F.coalesce(F.exists("sets_a", lambda x: F.exists("sets_b", lambda y: near(x, y))), F.lit(True))).select("a", "b")


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _cells(pairs: DataFrame, tied: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Where pairs of components are counted: each pair with its cells, and each document with its component and cells.

    Components that are paired, directly or through others, form a cluster.  A
    cluster is one cell, so each of its texts is sent once.  The documents of a
    large cluster are dealt into blocks, and two blocks that hold a pair make a cell.
    """
    clusters = connected_components(pairs, "a", "b", "component", "cluster")
    places = pairs.select(F.explode(F.array("a", "b")).alias("component")).distinct().join(clusters, "component", "left")
    places = places.withColumn("cluster", F.coalesce("cluster", "component"))
    # A component is named after its smallest document, which has no row in ``tied``.
    sizes = F.lit(1) if tied is None else F.coalesce("others", F.lit(0)) + 1
    if tied is not None:
        places = places.join(tied.groupBy("component").agg(F.count("*").alias("others")), "component", "left")
    blocks = places.groupBy("cluster").agg(F.ceil(F.sum(sizes) / _BLOCK_DOCS).alias("blocks"))
    places = _broadcast_if_small(places.join(blocks, "cluster").select("component", "cluster", "blocks"))
    members = places.select(F.col("component").alias("doc"), "component", "cluster", "blocks")
    if tied is not None:
        members = members.union(tied.join(places, "component").select("doc", "component", "cluster", "blocks"))
    members = members.select("doc", "component", "cluster", F.pmod(F.xxhash64("doc"), "blocks").alias("block")).checkpoint()

    spots = members.select("component", "cluster", "block").distinct()
    one = spots.select(F.col("component").alias("a"), "cluster", F.col("block").alias("block_a"))
    other = spots.select(F.col("component").alias("b"), F.col("block").alias("block_b"))
    met = pairs.join(one, "a").join(other, "b")
    met = met.withColumn("cell", F.struct("cluster", F.least("block_a", "block_b").alias("low"), F.greatest("block_a", "block_b").alias("high"))).checkpoint()
    sides = F.explode(F.array(F.struct(F.col("a").alias("component"), F.col("block_a").alias("block")), F.struct(F.col("b").alias("component"), F.col("block_b").alias("block"))))
    wanted = met.select("cell", sides.alias("side")).select("cell", "side.*").distinct().join(members, ["component", "block"])
    return met.select("cell", "a", "b").distinct(), wanted.select(F.col("cell").alias("place"), "doc", "component")


def linked_components(pairs: DataFrame, tied: DataFrame | None, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of components that a link joins, from the overlap counts of all their documents.

    ``tied`` has the component of each document that is not its component's
    smallest; without it every document is a component of its own.
    """
    met, wanted = _cells(pairs.checkpoint(), tied)
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).join(_broadcast_if_small(wanted), "doc").select("place", "component", "text")

    def counted(own: pa.Table, of: pa.Table) -> pa.Table:
        sets: dict[int, list[np.ndarray]] = {}
        components = own["component"].to_pylist()
        for first, last, data, offsets in pieces(own["text"]):
            hashes, at = _shingles(data, offsets, size)
            for row in range(last - first):
                values = _distinct(hashes[at[row] : at[row + 1]])
                if len(values):
                    sets.setdefault(components[first + row], []).append(values)
        columns: dict[int, tuple[np.ndarray, ...]] = {}

        def incidence(component: int) -> tuple[np.ndarray, ...]:
            """The component's shingles in order, the document of each, and the documents' sizes."""
            if component not in columns:
                sizes = np.array([len(s) for s in sets[component]])
                values, owner = np.concatenate(sets[component]), np.repeat(np.arange(len(sizes)), sizes)
                order = np.argsort(values, kind="stable")
                columns[component] = values[order], owner[order], sizes
            return columns[component]

        def joined(a: int, b: int) -> bool:
            if a not in sets or b not in sets:
                return False
            few, many = sorted((a, b), key=lambda c: len(sets[c]))
            values, owner, sizes = incidence(many)
            for one in sets[few]:
                low, high = np.searchsorted(values, one), np.searchsorted(values, one, "right")
                counts = high - low
                at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
                shared = np.bincount(owner[at], minlength=len(sizes))
                if (100 * shared >= percent * (len(one) + sizes - shared)).any():
                    return True
            return False

        keep = [joined(a, b) for a, b in zip(of["a"].to_pylist(), of["b"].to_pylist(), strict=True)]
        return of.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return texts.groupBy("place").cogroup(met.groupBy("cell")).applyInArrow(counted, "a long, b long").checkpoint()


def _number(docs: DataFrame, key: str) -> Column:
    """The key as a number: itself, or a hash of it where it is a text."""
    if isinstance(docs.schema[key].dataType, T.IntegralType):
        return F.col(key).cast("long")
    return F.when(F.col(key).isNotNull(), F.xxhash64(key))


def join_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Two documents are linked when ``100 * shared >= percent * all`` of their
    distinct runs of ``size`` words, A-Z read as a-z; a text with fewer words is
    one run.  ``component_id`` is the smallest key reachable by links, the own
    one included.  Texts without words, NULL texts and rows with a NULL key are
    linked with nothing.  Rows that repeat a key are one document, linked by
    any of its texts.  Keys may be numbers or texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    if not isinstance(docs.schema[key].dataType, T.IntegralType):
        numbered = docs.select(_number(docs, key).alias("_own"), F.col(key), F.col(text))
        grouped = join_near_duplicates(numbered.select("_own", text), "_own", text, size, percent)
        named = grouped.join(numbered.select("_own", key).distinct(), "_own", "left")
        smallest = named.groupBy("component_id").agg(F.min(key).alias("_first"))
        return named.join(smallest, "component_id", "left").select(key, "n_shingles", F.col("_first").alias("component_id"))
    measured = prefixes(docs, key, text, size, percent).checkpoint()
    rows = _places(measured).repartition("shingle").sortWithinPartitions(*_LIST)
    lists = rows.mapInArrow(_neighbours(percent), ", ".join(f"{c} long" for c in [*_LIST, "a", "b"])).checkpoint()
    near = lists.where("a is not null").select("a", "b").distinct()
    copies = measured.where("same_as != doc").select(F.col("doc").alias("a"), F.col("same_as").alias("b"))
    tied = connected_components(linked_components(near, None, docs, key, text, size, percent).union(copies), "a", "b", "doc", "component")

    recurring = lists.where("a is null").select("shingle", "doc", F.shiftright("sized", 32).alias("n"), "place").join(tied, "doc", "left")
    recurring = recurring.select("shingle", F.coalesce("component", "doc").alias("component"), "n", "place").repartition("shingle")
    # Of a component's documents of one size, the one in which the shingle stands first decides.
    recurring = recurring.groupBy("shingle", "component", "n").agg(F.min("place").alias("place")).sortWithinPartitions("shingle")
    met = recurring.mapInArrow(_meetings(percent), "a long, b long").distinct()
    more = linked_components(_near_enough(met, measured, tied, percent), tied, docs, key, text, size, percent)
    whole = connected_components(more.union(tied), "a", "b", "doc", "component")
    return measured.join(whole, "doc", "left").select(
        F.col("doc").cast(T.LongType()).alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def keep_representatives(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """The document with the smallest key of every group that :func:`join_near_duplicates` finds, with all its columns.

    Here, different texts of one key count as documents of their own, so a text
    is left out only for a copy of itself.  Of rows that repeat key and text one
    stays; rows with a NULL key all stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.where(F.col(key).isNotNull())
    hashes = known.groupBy(F.col(key).alias("_several")).agg(F.min(F.xxhash64(text)).alias("least"), F.max(F.xxhash64(text)).alias("most"))
    several = hashes.where("least != most").select("_several").checkpoint()
    own = _number(docs, key)
    if not several.isEmpty():
        known = known.join(several, F.col(key) == F.col("_several"), "left")
        own = F.when(F.col("_several").isNull(), own).otherwise(F.xxhash64(key, text))
    known = known.withColumn("_own", own)
    grouped = join_near_duplicates(known.select("_own", text), "_own", text, size, percent).select("_own", "component_id")
    members = grouped.join(known.select("_own", F.col(key).alias("_key")).distinct(), "_own")
    firsts = members.groupBy("component_id").agg(F.min(F.struct("_key", "_own")).alias("first")).select("first._own")
    kept = known.join(firsts, "_own", "left_semi").dropDuplicates(["_own"]).select(*docs.columns)
    return kept.union(docs.where(F.col(key).isNull()))
