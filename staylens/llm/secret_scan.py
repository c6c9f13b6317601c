"""Finding and redacting secrets such as passwords, access keys and private keys.

All rules are compiled into one automaton, which tells in one pass over a
text's bytes whether it holds any secret at all.  Only the few texts that do
are searched rule by rule for the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from staylens.llm.automaton import compile_any, linked


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern of a match, and what the automaton looks for.

    Matches are found from the left without overlap, and then those shorter
    than ``least`` characters (of group ``group``) are dropped.  ``hint`` is a
    pattern without lookaround that occurs in every match that stays.
    """

    kind: str
    pattern: str
    hint: str
    least: int = 1
    group: int = 0


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

# A private key reaches to its END line.  Where that is missing, it reaches to the end of the base64 text: lines of 16
# or more characters, however they are quoted or escaped, and the padding or one shorter line after them.
_BREAK = r"""(?:\\[nrt]|[\s\\"',;>#*|()-]|[+/]+(?=\s)|<br\x20?/?>)+"""
_PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    "[^-]*(?:-(?!----(?:BEGIN|END) )[^-]*)*-----END [A-Z ]*PRIVATE KEY-----"
    rf"""|(?:{_BREAK}(?:Proc-Type|DEK-Info):\x20?[^\s\\"'<]+)*"""
    rf"(?:(?:{_BREAK}[A-Za-z0-9+/]{{16,}})+(?:=+|{_BREAK}[A-Za-z0-9+/]+=*)?|{_BREAK}[A-Za-z0-9+/]+=*\Z)?)"
)

RULES = (
    Rule("assign", _ASSIGNED + "([A-Za-z0-9+/_.=-]+)", _ASSIGNED + "[A-Za-z0-9+/_.=-]{8}", 8, 1),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{12}", 16),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{32}", 32),
    Rule("private_key", _PRIVATE_KEY, "-----BEGIN "),
    Rule("code_host", "gh[opsru]_[A-Za-z0-9]{36,}", "gh[opsru]_"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}", "xox[abprs]-"),
)

_SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType(), False), T.StructField("start", T.LongType(), False), T.StructField("end", T.LongType(), False)]),
    False,
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...], transitions: np.ndarray):
        states = linked(transitions)
        self.start, self.hit = states[0], states[1]
        self.rules = [(r, re.compile(r.pattern)) for r in rules]

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        state = self.start
        for byte in (text or "").encode():
            state = state[byte]
        if state is not self.hit:
            return []
        found = [
            (m.start(), number, m.end())
            for number, (rule, pattern) in enumerate(self.rules)
            for m in pattern.finditer(text)
            if m.end(rule.group) - m.start(rule.group) >= rule.least
        ]
        return [(self.rules[number][0].kind, start, end) for start, number, end in sorted(found)]


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace the column ``text`` by ``out``, the spans of secrets in each whole text.

    A span has its rule's kind and its first character and the one after its
    last, counted in code points; spans are ordered by start, then by rule.
    NULL and empty texts have none.  All other columns and all rows are kept;
    a column already named ``out`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, out)]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(out, _SPANS, False)])
    transitions = docs.sparkSession.sparkContext.broadcast(compile_any([r.hint for r in rules]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules, transitions.value)
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scanner.spans(t.as_py())] for t in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, _ARROW_SPANS)], names=[*kept, out])

    return docs.select(*kept, text).mapInArrow(scanned, schema)


def redact_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Put ``[kind]`` in the place of every secret; overlapping secrets are replaced together.

    ``length``, where the column exists, is set to the new length of each
    changed text.  Everything else stays as it is, NULL texts included.
    """
    columns = docs.columns
    transitions = docs.sparkSession.sparkContext.broadcast(compile_any([r.hint for r in rules]))

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules, transitions.value)
        for batch in batches:
            texts = batch.column(columns.index(text)).to_pylist()
            changed = {}
            for row, value in enumerate(texts):
                parts, end = [], 0
                for kind, start, stop in scanner.spans(value):
                    if start >= end:
                        parts += [value[end:start], f"[{kind}]"]
                    end = max(end, stop)
                if parts:
                    changed[row] = "".join([*parts, value[end:]])
            if changed:
                arrays = dict(zip(columns, batch.columns, strict=True))
                arrays[text] = pa.array([changed.get(i, t) for i, t in enumerate(texts)], arrays[text].type)
                if length in arrays:
                    lengths = arrays[length].to_pylist()
                    arrays[length] = pa.array([len(changed[i]) if i in changed else n for i, n in enumerate(lengths)], arrays[length].type)
                batch = pa.RecordBatch.from_arrays(list(arrays.values()), names=columns)
            yield batch

    return docs.mapInArrow(redacted, docs.schema)
