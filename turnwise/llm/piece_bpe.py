"""Encoding and decoding with a SentencePiece merge vocabulary.

Merging pairs by priority has a property that makes a table over prefixes possible: a
sequence of tokens is the encoding of its text exactly if each pair of neighbours is
the encoding of its own two texts joined. So every prefix has one last token, the one
that ends there and is compatible with the last token of what comes before. An
automaton lists the tokens that end at each character; the table is filled from left
to right, and the tokens are read off backwards.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnwise.llm.tables import slices

SPACE = "▁"
SLICE_BYTES = 1 << 21
# Characters of remembered text, and remembered pairs, before a worker starts afresh.
HELD_CHARS, HELD_PAIRS = 10_000_000, 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id; scores of those that merges can make; ids of single bytes and of the end."""

    pieces: tuple[str, ...]
    scores: dict[str, float]
    bytes: dict[int, int]
    controls: frozenset[int]
    unknown: int
    end: int


def read_vocabulary(model_path: str) -> Vocabulary:
    """Vocabulary of a .model file: merge type, byte fallback, no normalisation of texts."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    norm, kinds = model.normalizer_spec, model.SentencePiece
    plain = norm.name == "identity" and norm.add_dummy_prefix and norm.escape_whitespaces and not norm.remove_extra_whitespaces
    known = {kinds.NORMAL, kinds.UNKNOWN, kinds.CONTROL, kinds.BYTE}
    rows = list(enumerate(model.pieces))
    if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or not plain or {p.type for _, p in rows} - known:
        raise ValueError(f"{model_path} is not a plain merge vocabulary with byte fallback")
    if any(SPACE in p.piece.lstrip(SPACE) for _, p in rows):
        raise ValueError(f"{model_path} has pieces that reach across spaces")
    return Vocabulary(
        pieces=tuple(p.piece for _, p in rows),
        scores={p.piece: p.score for _, p in rows if p.type == kinds.NORMAL},
        bytes={i: int(p.piece[3:5], 16) for i, p in rows if p.type == kinds.BYTE},
        controls=frozenset(i for i, p in rows if p.type == kinds.CONTROL),
        unknown=next(i for i, p in rows if p.type == kinds.UNKNOWN),
        end=next(i for i, p in rows if p.piece == model.trainer_spec.eos_piece),
    )


class Codec:
    """Encodes and decodes texts; remembers the words and pairs of tokens it has met."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        self.scores = vocabulary.scores
        self.end = vocabulary.end.to_bytes(4, "little")
        self.byte_ids = {byte: i for i, byte in vocabulary.bytes.items()}
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(vocabulary.pieces):
            if piece in self.scores:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.words = _word_pattern(self.scores)
        self.pieces = [_written(vocabulary, i) for i in range(len(vocabulary.pieces))]
        self.pairs: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.held, self.ids_of = 0, {}

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text with the end id."""
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if self.held > HELD_CHARS:
            self.forget()
        for word in set(words).difference(self.ids_of):
            self.ids_of[word] = np.array(self.encode_word(word), dtype=np.int32).tobytes()
            self.held += len(word)
        return np.frombuffer(b"".join(map(self.ids_of.__getitem__, words)) + self.end, dtype=np.int32)

    def encode_word(self, word: str) -> list[int]:
        """Fill the table of last tokens, then read the ids off backwards."""
        last, length_of, done, pairs = [-1] * (len(word) + 1), [1] * (len(word) + 1), 0, self.pairs
        for at, (token, length) in self.automaton.iter(word):
            if at >= done:  # no token found yet for the prefix that ends here
                before = last[at + 1 - length]
                if pairs[before, token] if (before, token) in pairs else self.compatible(before, token):
                    done = at + 1
                    last[done], length_of[done] = token, length
        ids: list[int] = []
        end = len(word)
        while end:
            if last[end] >= 0:
                ids.append(last[end])
            else:  # a character that the vocabulary lacks
                ids += [self.byte_ids[byte] for byte in reversed(word[end - 1].encode())]
            end -= length_of[end]
        return ids[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens' joined text as just these two.

        Nothing on the left (-1: the start, or a character that takes part in no merge)
        asks only whether merging makes the right token at all.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > HELD_PAIRS:
                self.pairs.clear()
            tokens = [self.vocabulary.pieces[i] for i in (left, right) if i >= 0]
            known = self.pairs[left, right] = self._merge("".join(tokens)) == tokens
        return known

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space that encoding puts first is taken away again."""
        text = b"".join(map(self.pieces.__getitem__, ids)).decode(errors="one-by-one")
        first = next((i for i in ids if i not in self.vocabulary.controls), self.vocabulary.end)
        return text[1:] if self.vocabulary.pieces[first].startswith(SPACE) else text


def _written(vocabulary: Vocabulary, i: int) -> bytes:
    if i in vocabulary.controls:
        return b""
    if i in vocabulary.bytes:
        return bytes((vocabulary.bytes[i],))
    return " ⁇ ".encode() if i == vocabulary.unknown else vocabulary.pieces[i].replace(SPACE, " ").encode()


def _word_pattern(pieces: dict[str, float]) -> re.Pattern:
    """Cuts a text where no piece reaches across, so that its words are encoded on their own.

    That is before spaces and, if no piece mixes them, between letters and other signs.
    """
    letters, signs = r"[^\W_]+", f"(?:[^\\w{SPACE}]|_)+"
    pure = re.compile(f"{SPACE}*(?:{letters}|{signs})?")
    if all(pure.fullmatch(piece) for piece in pieces):
        return re.compile(f"{SPACE}*{letters}|{SPACE}*{signs}|{SPACE}+")
    return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


# Each byte that is no part of a character gives one replacement character.
codecs.register_error("one-by-one", lambda error: ("\ufffd", error.start + 1))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of every whole text with an end id, and the text they decode to.

    Columns doc_id, ids (array<int>), decoded. Null counts as empty, which gives the
    end id alone; repeated rows are encoded each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                runs = [codec.encode(text) for text in part.column("text").to_pylist()]
                decoded = [codec.decode(run.tolist()) for run in runs]
                offsets = np.concatenate(([0], np.cumsum([len(run) for run in runs]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.concatenate(runs))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


_codecs: dict[tuple[str, ...], Codec] = {}


def _codec(vocabulary: Vocabulary) -> Codec:
    """One codec for each worker process, so that what it remembers serves later tasks."""
    if vocabulary.pieces not in _codecs:
        _codecs.clear()
        _codecs[vocabulary.pieces] = Codec(vocabulary)
    return _codecs[vocabulary.pieces]
