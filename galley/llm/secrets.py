"""Find credentials in texts, by pattern and by what source or configuration code assigns.

Besides three fixed patterns, assignments are read as pairs of a name and a literal in the
syntaxes common to programs and configuration files.  Names assigned earlier are followed
to their literals, also through concatenation.  A literal counts as a secret if the name
it ends up under is sensitive enough and its characters look random enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from galley.llm.text_batches import with_text_columns

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LONG_HEX = re.compile(r"[0-9a-f]{24}")

_TERM = r"""(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[^\s"'`;,+#]+)"""
# A name starts at the first letter of a run of word characters, which is read once, however long it is.
_STATEMENT = re.compile(
    rf"""(?<![\w.-])(?:(?![A-Za-z_])[\w.-])*+([A-Za-z_][\w.-]*+)["'\]]?[ \t]*(?::[ \t]*[\w.]+[ \t]*=|:=|=>|=|:)[ \t]*({_TERM}(?:[ \t]*\+[ \t]*{_TERM})*)""")
_TERMS = re.compile(_TERM)
# How strongly a word in a name suggests that its value is secret.
_SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 3, "apikey": 3,
              "credential": 3, "credentials": 3, "private": 2, "auth": 2, "signing": 2, "encryption": 2,
              "access": 1, "api": 1, "client": 1, "key": 2, "salt": 2}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(r"(?i)^(?:[<$%{\[(].*|x+|\*+|.*(?:example|changeme|placeholder|your[_-]).*)$")


def _name_score(name: str) -> int:
    return sum(_SENSITIVE.get(word.lower(), 0) for word in _NAME_WORDS.findall(name))


def _randomness(value: str) -> float:
    """0 to 3: one point each for length, mixed character kinds and entropy."""
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values()) if value else 0
    kinds = sum(any(test(c) for c in counts) for test in (str.isdigit, str.islower, str.isupper))
    return (len(value) >= 8) + (kinds >= 2) + (entropy >= 3)


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, in code points without their quotes."""
    if "=" not in text and ":" not in text:
        return []
    found, constants = set(), {}
    for statement in _STATEMENT.finditer(text):
        name, pieces = statement.group(1), []
        for term in _TERMS.finditer(text, *statement.span(2)):
            word = term.group()
            if word[0] in "\"'":
                pieces.append((term.start() + 1, term.end() - 1, word[1:-1]))
            else:
                pieces.extend(constants.get(word) or [(term.start(), term.end(), word)])
        constants[name] = pieces[:64]
        value = "".join(piece for _, _, piece in pieces)
        if len(value) >= 6 and not _PLACEHOLDER.match(value) and (score := _name_score(name)) >= 3 \
                and score + _randomness(value) >= 5:
            found.update((start, end) for start, end, _ in pieces if end > start)
    return sorted(found)


def _covered(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    """Whether the ``spans``, in order of their starts, leave nothing of ``start`` to ``end``."""
    for a, b in spans:
        if a > start:
            break
        start = max(start, b)
    return start >= end


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All findings as (kind, start, end), ordered by start and then kind.

    The patterns stop at the first character outside their alphabet, so a quoted value that an
    assignment begins is found as a literal too.  Literals that the patterns' findings cover
    entirely are left out.
    """
    assigned = [m for m in _ASSIGN.finditer(text) if len(m.group(1)) >= 6]
    spans = [("assign", *m.span()) for m in assigned]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if _LONG_HEX.search(text):
        spans += [("hex", *m.span()) for m in _HEX.finditer(text) if m.end() - m.start() >= 24]
    fixed = sorted((start, end) for _, start, end in spans)
    literals = set(assigned_secrets(text))
    for match in assigned:
        quote = match.start(1) - 1
        if text[quote] in "\"'" and (value := _TERMS.match(text, quote)):
            literals.add((quote + 1, value.end() - 1))
    spans += [("literal", start, end) for start, end in literals if not _covered(start, end, fixed)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, columns: Sequence[str], text_col: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with secrets: an array of (kind, start, end) in code points.

    A null or empty text has an empty array.  Null ids, repeated rows and empty tables pass
    through, and a column named secrets is replaced.
    """
    def start():
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return lambda texts: [pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)]
                                        for t in texts], kind)]

    return with_text_columns(docs, columns, "secrets array<struct<kind:string,start:bigint,end:bigint>>",
                             text_col, start)


def redact(text: str, mark: str = "[secret]") -> str:
    """``text`` with every finding replaced by ``mark``; overlapping findings share one."""
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += text[done:start], mark
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_secrets(docs: DataFrame, columns: Sequence[str], text_col: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with the text's secrets replaced; a null text becomes an empty one."""
    def start():
        return lambda texts: [pa.array([redact(t) for t in texts], pa.string())]

    return with_text_columns(docs, columns, f"`{text_col}` string", text_col, start)
