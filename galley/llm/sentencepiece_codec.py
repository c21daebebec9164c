"""Encode and decode texts with a SentencePiece BPE model, without replaying merges per text.

The last token of a prefix's encoding is unique.  An automaton over reversed pieces finds
every piece that ends a prefix.  A piece belongs there if it is compatible with the last
token of what precedes it: if merging the two texts on their own leaves both whole.  The
last tokens found go into a table, and the ids are read off it backwards.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from galley.llm.text_batches import with_text_columns

_SPACE = "▁"
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6
_OUTSIDE = -1
# Prefixes, segments and pairs remembered per Python worker; each store starts anew when full.
_REMEMBERED, _LONGEST_REMEMBERED = 300_000, 64

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class SentencePieceCodec:
    """A BPE model with byte fallback, identity normalisation and a leading space."""

    def __init__(self, model_file: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(model_file)
        self.pieces = [p.piece for p in model.pieces]
        self._scores = {p.piece: p.score for p in model.pieces if p.type == _NORMAL}
        self._ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self._byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self._bytes = {i: b for b, i in self._byte_ids.items()}
        shown = {_NORMAL: lambda p: p, _BYTE: lambda p: None, _UNKNOWN: lambda p: model.trainer_spec.unk_surface}
        self._plain = [shown.get(p.type, lambda p: "")(p.piece) for p in model.pieces]
        # Each state maps a character to the next state, and "" to the piece that starts there.
        self._automaton: dict = {}
        for piece, number in self._ids.items():
            # A piece that its own text does not encode to can never appear in a result.
            if len(piece) == 1 or self._merge(piece) == [piece]:
                state = self._automaton
                for character in reversed(piece):
                    state = state.setdefault(character, {})
                state[""] = number, len(piece)
        # No piece may reach from a visible character into a space for texts to be encoded in segments.
        crossing = any(_SPACE in p.lstrip(_SPACE) for p in self._ids)
        self._segments = re.compile(r"(?s).+" if crossing else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        self._compatible: dict[int, bool] = {}
        self._last_tokens: dict[str, int] = {}
        self._known: dict[str, tuple[bytes, str]] = {}

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best-scored neighbours until none are left."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(self._scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, place = max(scored)
            if score == -np.inf:
                break
            parts[-place:2 - place] = [parts[-place] + parts[1 - place]]
        return parts

    def _fits(self, before: int, token: int) -> bool:
        if before == _OUTSIDE:
            return True
        pair = before << 32 | token
        fits = self._compatible.get(pair)
        if fits is None:
            if len(self._compatible) >= _REMEMBERED:
                self._compatible.clear()
            left, right = self.pieces[before], self.pieces[token]
            fits = self._compatible[pair] = self._merge(left + right) == [left, right]
        return fits

    def _endings(self, text: str, end: int) -> list[tuple[int, int]]:
        """The pieces that end at ``end`` with their lengths, longest first."""
        found, state = [], self._automaton
        while end and (state := state.get(text[end - 1])):
            if "" in state:
                found.append(state[""])
            end -= 1
        return found[::-1]

    def _last_token(self, prefix: str) -> int:
        """The last token of a short prefix, from a table that all texts share."""
        last = self._last_tokens.get(prefix)
        if last is None:
            for last, length in self._endings(prefix, len(prefix)):
                if length == len(prefix) or self._fits(self._last_token(prefix[:-length]), last):
                    break
            else:
                last = _OUTSIDE
            self._last_tokens[prefix] = last
        return last

    def _last_token_table(self, text: str) -> list[int]:
        """The last token of every prefix of a text of any length."""
        table = [_OUTSIDE]
        for end in range(1, len(text) + 1):
            fitting = (token for token, length in self._endings(text, end)
                       if length == end or self._fits(table[end - length], token))
            table.append(next(fitting, _OUTSIDE))
        return table

    def _encode_segment(self, text: str) -> tuple[bytes, str]:
        short = len(text) <= _LONGEST_REMEMBERED
        table = None if short else self._last_token_table(text)
        ids, end = [], len(text)
        while end:
            token = self._last_token(text[:end]) if short else table[end]
            if token == _OUTSIDE:
                end -= 1
                ids.extend(self._byte_ids[b] for b in reversed(text[end].encode()))
            else:
                ids.append(token)
                end -= len(self.pieces[token])
        ids.reverse()
        coded = array("i", ids).tobytes(), self._read(ids)
        if short:
            if len(self._last_tokens) >= _REMEMBERED:
                self._last_tokens.clear()
            if len(self._known) >= _REMEMBERED:
                self._known.clear()
            self._known[text] = coded
        return coded

    def code(self, text: str) -> tuple[bytes, str]:
        """The ids of ``text`` as 32-bit integers, and the text decoded from them.

        Segments are coded one by one; no token and no run of bytes spans two of them.
        """
        if not text:
            return b"", ""
        known, encode = self._known.get, self._encode_segment
        coded = [known(s) or encode(s) for s in self._segments.findall(_SPACE + text.replace(" ", _SPACE))]
        return b"".join([ids for ids, _ in coded]), self._finish([part for _, part in coded])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.code(text)[0], dtype=np.int32).tolist()

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``: byte tokens are read as UTF-8, with U+FFFD for each invalid byte."""
        return self._finish([self._read(ids)])

    def _read(self, ids: Sequence[int]) -> str:
        parts = [self._plain[i] for i in ids]
        if None in parts:
            merged, run = [], bytearray()
            for token, part in zip(ids, parts):
                if part is None:
                    run.append(self._bytes[token])
                    continue
                merged += run.decode("utf-8", "replace_each_byte"), part
                run.clear()
            parts = [*merged, run.decode("utf-8", "replace_each_byte")]
        return "".join(parts)

    @staticmethod
    def _finish(parts: list[str]) -> str:
        return "".join(parts).removeprefix(_SPACE).replace(_SPACE, " ")


def encode_and_decode(docs: DataFrame, model_path: str, columns: Sequence[str], text_col: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with ids (the text's tokens) and decoded (the text read back from them).

    A null or empty text has no ids and decodes to an empty text.  Other nulls, repeated
    rows and empty tables pass through; columns named like the added ones are replaced.
    """
    with open(model_path, "rb") as handle:
        model_file = handle.read()

    def start():
        codec = SentencePieceCodec(model_file)

        def run(texts: list[str]) -> list[pa.Array]:
            coded = [codec.code(t) for t in texts]
            ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in coded)], dtype=np.int32)
            ids = np.frombuffer(b"".join([ids for ids, _ in coded]), dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                    pa.array([decoded for _, decoded in coded], pa.string())]
        return run

    return with_text_columns(docs, columns, "ids array<int>, decoded string", text_col, start)
