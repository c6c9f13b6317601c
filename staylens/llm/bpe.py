"""Byte-level BPE encoding and decoding with a published rank vocabulary.

The vocabulary is a text file of ``base64(token) rank`` lines.  From it a
sentencepiece BPE model is written directly, without training: each byte is
mapped to a character of its own, a token becomes the piece of its mapped
bytes, and its score is its negative rank, so that sentencepiece merges pairs
in rank order.  Normalisation is the identity.  A text is split into
pre-tokens by the vocabulary's pattern and each pre-token is encoded by itself;
decoding looks up the bytes of each id.

Words recur, so each Python worker remembers the ids of those it has met, up to
a fixed number.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from staylens.llm.text import SPACES, pieces, prefix_hashes, run_hashes, word_spans

#: Splits a text into pre-tokens, as the published rank files expect.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_REMEMBERED = 800_000
_GAPS = np.frombuffer(SPACES, np.uint8)
_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARKS = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
_BYTE_CHARACTERS = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file in rank order; ranks run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} have gaps")
    return [ranked[i] for i in range(len(ranked))]


def _mapped(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_CHARACTERS)


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    normal, unknown, bpe = 1, 2, 2
    out = [_field(1, _field(1, _mapped(t).encode()) + _field(2, float(-i)) + _field(3, normal)) for i, t in enumerate(tokens)]
    out.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    out.append(_field(2, _field(3, bpe) + _field(4, len(tokens) + 1)))
    out.append(_field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)))
    return b"".join(out)


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that every piece splits by itself as it does in its text.

    A pre-token holds white space only before its visible part, and there only
    one space.  So a word is a unit with the one space before it; of other
    white space before a word, the last character stands alone.  A word is cut
    again where a mark follows a letter, which lets the bare word recur.
    """
    starts, ends, _ = word_spans(data, offsets)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    after_gap = starts[~cut[starts] & (starts > 0)]
    after_gap = after_gap[np.isin(data[after_gap - 1], _GAPS)]
    cut[ends] = True
    cut[starts] = True
    cut[after_gap - 1] = True
    spaced = after_gap[data[after_gap - 1] == 32]
    cut[spaced] = False
    cut[1:-1] |= _LETTERS[data[:-1]] & _MARKS[data[1:]]
    cut[-1] = False
    return np.flatnonzero(cut)


class Encoder:
    """Encodes a buffer of texts; remembers the ids of the units it has met by their hash."""

    def __init__(self, tokens: list[bytes]):
        self.whole = {t: struct.pack("<i", i) for i, t in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.odd_space = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]").search
        self.known: dict[int, bytes | None] = {}

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit integers, every pre-token encoded by itself."""
        words = [self.split(t) for t in texts]
        ids = {w: self.whole.get(w.encode()) for w in set().union(*words)}
        rest = [w for w, one in ids.items() if one is None]
        for w, merged in zip(rest, self.model.encode([_mapped(w.encode()) for w in rest], num_threads=1), strict=True):
            ids[w] = struct.pack(f"<{len(merged)}i", *merged)
        return [b"".join([ids[w] for w in ws]) for ws in words]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (and the end)."""
        starts = _unit_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, at, which = np.unique(run_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        keys = hashes.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.known]
        units = [data[starts[at[i]] : ends[at[i]]].tobytes().decode() for i in new]
        for i, unit, ids in zip(new, units, self.encode_texts(units), strict=True):
            # A space that only Unicode knows can join the white space around its unit.
            self.known[keys[i]] = None if self.odd_space(unit) else ids
        found = [self.known[h] for h in keys]
        odd = np.array([f is None for f in found], bool)
        packed = [f or b"" for f in found]
        lengths = np.array([len(f) // 4 for f in packed], np.int64)
        flat = np.frombuffer(b"".join(packed), "<i4")
        counts = lengths[which]
        unit_ends = np.concatenate([[0], np.cumsum(counts)])
        source = np.cumsum(lengths) - lengths
        out = flat[np.arange(unit_ends[-1]) + np.repeat(source[which] - unit_ends[:-1], counts)]
        first = unit_ends[np.searchsorted(starts, offsets)]
        if odd.any():
            rows = np.unique(np.searchsorted(offsets, starts[odd[which]], "right") - 1).tolist()
            texts = [data[offsets[r] : offsets[r + 1]].tobytes().decode() for r in rows]
            whole = dict(zip(rows, self.encode_texts(texts), strict=True))
            parts = [np.frombuffer(whole[r], "<i4") if r in whole else out[first[r] : first[r + 1]] for r in range(len(offsets) - 1)]
            first = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
            out = np.concatenate(parts)
        return out, first


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``, the token ids of each whole text.

    ``vocabulary`` is the path of a rank file.  Every other column is kept; one
    that is already named ``ids`` is replaced.  A NULL or empty text has no ids.
    Repeated rows stay repeated.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    kept = [c for c in docs.columns if c not in (text, ids)]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokens.value)
        for batch in batches:
            texts = batch.column(len(kept))
            for first, last, data, offsets in pieces(texts, 2 << 20):
                values, ends = encoder.encode(data, offsets)
                columns = [batch.column(i).slice(first, last - first) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))], names=[*kept, ids])

    return docs.select(*kept, text).mapInArrow(encoded, schema)


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes that the column ``ids`` stands for.

    NULL ids give NULL, an empty list gives no bytes, and an id outside the
    vocabulary stops the job.  A column already named ``out`` is replaced.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    kept = [c for c in docs.columns if c != out]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(out, T.BinaryType())])
    at = kept.index(ids)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens.value, pa.large_binary())
        for batch in batches:
            lists = batch.column(at)
            flat = lists.flatten()
            lengths = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            taken = table.take(flat)
            ends = np.frombuffer(taken.buffers()[1], np.int64)[: len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
            offsets = pa.py_buffer(ends[lengths].astype(np.int32))
            valid = lists.is_valid()
            values = pa.Array.from_buffers(pa.binary(), len(lists), [valid.buffers()[1] if lists.null_count else None, offsets, taken.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*kept, out])

    return docs.select(*kept).mapInArrow(decoded, schema)
