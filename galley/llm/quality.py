"""Reject junk documents by a cascade of rules that stops at the first one that fails.

Each rule's running time and rejection rate are measured on a sample.  Rules then run in
the order of most rejections per second, so most junk is settled cheaply.  The order
changes the cost only: a document is kept if every rule passes.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from galley.llm.labelled_samples import hashed_place
from galley.llm.text_batches import with_text_columns

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
              "n_repeat_words bigint, base_failed boolean, kept boolean")
_WINDOW = 8


@dataclass(frozen=True)
class Document:
    """What the rules see: the text as UTF-8 and the counts made for every document."""

    text: bytes
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Document], bool]


def _shouts(doc: Document) -> bool:
    upper = len(doc.text) - len(doc.text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lower = len(doc.text) - len(doc.text.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    return upper > lower


def _stutters(doc: Document) -> bool:
    words = doc.text.split()
    return 10 * sum(a == b for a, b in zip(words, words[1:])) > 3 * len(words)


def _repeats_itself(doc: Document) -> bool:
    return len(doc.text) > 500 and len(zlib.compress(doc.text, 1)) < 0.12 * len(doc.text)


RULES = (
    Rule("too many symbols", lambda doc: 10 * doc.n_symbols > doc.n_words),
    Rule("words too short or too long", lambda doc: not 2 <= doc.word_chars / doc.n_words <= 25),
    Rule("repeated lines", lambda doc: doc.n_dup_lines >= 3
         and 10 * doc.n_dup_lines > 3 * (doc.text.count(b"\n") + 1)),
    Rule("words said again and again", _stutters),
    Rule("mostly capitals", _shouts),
    Rule("compresses too well", _repeats_itself),
)


def repeated_window_words(documents: Sequence[list[bytes]]) -> np.ndarray:
    """Per document, its words that lie in an 8-word window found twice or more in that document."""
    counts = np.array([len(words) for words in documents], dtype=np.int64)
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for words in documents for w in words),
                      dtype=np.int64, count=int(counts.sum()))
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(owner[:-_WINDOW + 1] == owner[_WINDOW - 1:]) if len(ids) >= _WINDOW else ids[:0]
    if not len(starts):
        return np.zeros(len(counts), dtype=np.int64)
    mixed = np.random.default_rng(0).integers(1, 2**63, size=len(number), dtype=np.uint64)[ids]
    key = owner[starts].astype(np.uint64)
    for step in range(_WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + mixed[starts + step]
    order = np.argsort(key, kind="stable")
    sorted_keys, placed = key[order], starts[order]
    same = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    # Equal keys are compared word by word, so that a collision never counts as a repeat.
    left, right = placed[same], placed[same + 1]
    equal = owner[left] == owner[right]
    for step in range(_WINDOW):
        equal &= ids[left + step] == ids[right + step]
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    found = np.unique(np.concatenate([left[equal], right[equal]]))
    edges[found] += 1
    np.add.at(edges, found + _WINDOW, -1)
    return np.bincount(owner, weights=np.cumsum(edges)[:-1] > 0, minlength=len(counts)).astype(np.int64)


def measure(texts: Sequence[str]) -> list[Document]:
    """The counts of each text.  Words are separated by the ASCII white space characters."""
    encoded = [t.encode() for t in texts]
    words = [t.split() for t in encoded]
    documents = []
    for text, raw, own, repeated in zip(texts, encoded, words, repeated_window_words(words).tolist()):
        lines = [line for line in raw.split(b"\n") if line.strip()]
        spaces = len(raw) - len(raw.translate(None, b" \t\n\x0b\x0c\r"))
        documents.append(Document(raw, len(own), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
                                  len(lines) - len(set(lines)), repeated))
    return documents


def base_failed(doc: Document) -> bool:
    """Too few words, or over 30% of them in repeated passages."""
    return doc.n_words < 20 or 100 * doc.n_repeat_words > 30 * doc.n_words


def order_rules(sample: Sequence[Document], rules: Sequence[Rule]) -> list[Rule]:
    """Rules by rejections per second on the sample, highest first."""
    def worth(rule: Rule) -> float:
        begun = time.perf_counter()
        rejected = sum(rule.rejects(doc) for doc in sample)
        return rejected / max(time.perf_counter() - begun, 1e-9)
    return sorted(rules, key=worth, reverse=True) if sample else list(rules)


def judge_documents(docs: DataFrame, columns: Sequence[str], text_col: str = "text",
                    rules: Sequence[Rule] = RULES, sample_rows: int = 500) -> DataFrame:
    """``columns`` of ``docs`` with the counts of each text, base_failed and kept.

    About ``sample_rows`` texts are timed to order the rules.  A null or empty text has no words
    and is not kept.  Null ids and repeated rows are judged like any other row, an empty
    table gives no rows, and columns named like the added ones are replaced.
    """
    # Chosen by a hash of the row, since the first rows of a table may all come from one source.
    chosen = docs.where(hashed_place(*docs.columns) < sample_rows / max(docs.count(), 1)).select(text_col)
    sample = measure([r[0] or "" for r in chosen.collect()])
    cascade = [rule.rejects for rule in order_rules([d for d in sample if not base_failed(d)], rules)]

    def start():
        def judge(texts: list[str]) -> list[pa.Array]:
            found = measure(texts)
            failed = [base_failed(doc) for doc in found]
            kept = [not fails and not any(rejects(doc) for rejects in cascade)
                    for doc, fails in zip(found, failed)]
            counts = np.array([[d.n_words, d.word_chars, d.n_symbols, d.n_dup_lines, d.n_repeat_words]
                               for d in found], dtype=np.int64).reshape(-1, 5)
            return [pa.array(column) for column in counts.T] + [pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())]
        return judge

    return with_text_columns(docs, columns, STATISTICS, text_col, start)
