"""Token counting with a unigram tokenizer, without materializing the tokens."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from dealtrail.llm.text import null_to_empty

# SentencePiece's whitespace marker, and its unknown-character penalty below the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramModel:
    """Piece log probabilities and the serialized SentencePiece model used for normalization."""

    scores: dict[str, float]
    byte_fallback: bool
    model_file: bytes

    @classmethod
    def load(cls, path: str | Path) -> UnigramModel:
        """Load a SentencePiece model. The file only needs to exist on the driver."""
        model_bytes = Path(path).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        piece_ids = range(len(processor))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, any(map(processor.is_byte, piece_ids)), model_bytes)

    def with_zipf_scores(self) -> UnigramModel:
        """Return a copy with Zipf (1 / rank) probabilities, for BPE models that only store ranks.

        The resulting counts reflect unigram tokenization over the vocabulary, not the BPE merges.
        """
        total = math.fsum(1 / rank for rank in range(1, len(self.scores) + 1))
        ranked_pieces = enumerate(self.scores, start=1)
        return replace(
            self,
            scores={piece: -math.log(rank * total) for rank, piece in ranked_pieces},
        )


def count_tokens(docs_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Add `n_tokens`, the number of pieces in the highest-scoring segmentation of `text`.

    Segmentation follows the tokenizer's rules, with ties going to the longer final piece. An
    out-of-vocabulary character counts as one token per UTF-8 byte. Without byte fallback, each run
    of such characters counts as one token. Special tokens are neither added nor recognized. Scores
    are summed per word in double precision.

    Null and empty texts have zero tokens. No shuffle is needed. All rows, including duplicates,
    and all columns are preserved, except that an existing `n_tokens` is overwritten.
    """

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(model)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs_df.withColumn(
        "n_tokens", n_tokens(make_valid_utf8(null_to_empty("text")))
    )


class PieceCounter(dict):
    """Bounded cache that maps each word to its piece count, computed on a cache miss."""

    def __init__(self, model: UnigramModel):
        self._normalizer = sentencepiece.SentencePieceProcessor(
            model_proto=model.model_file
        )
        self._byte_fallback = model.byte_fallback
        self._alphabet = frozenset(piece for piece in model.scores if len(piece) == 1)
        self._unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in model.scores.items():
            self._pieces.add_word(piece, (len(piece), score, 0))
        self._pieces.make_automaton()
        # Splitting text into words is only safe if no token can cross a word boundary.
        crosses_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in model.scores
        )
        can_split = SPACE_MARKER in self._alphabet and not crosses_words
        self._words = re.compile(
            f"{SPACE_MARKER}*+[^{SPACE_MARKER}]+|{SPACE_MARKER}+"
            if can_split
            else "(?s).+"
        )

    def count(self, text: str) -> int:
        return sum(
            map(self.__getitem__, self._words.findall(self._normalizer.normalize(text)))
        )

    def __missing__(self, word: str) -> int:
        piece_count = self._best_path_length(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = piece_count
        return piece_count

    def _best_path_length(self, word: str) -> int:
        """Return the Viterbi path's token count. Matches arrive by end index, longest first."""
        matches = self._pieces.iter(word)
        if not self._alphabet.issuperset(word):
            matches = heapq.merge(
                matches, self._unknown_characters(word), key=itemgetter(0)
            )
        # Entry i tracks the best path ending at character i. The extra entry at -1 is the start state.
        scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown = None
        for end, (length, score, unknown_bytes) in matches:
            score += scores[end - length]
            if score > scores[end]:
                scores[end] = score
                if unknown_bytes:
                    added_tokens = (
                        unknown_bytes
                        if self._byte_fallback
                        else last_unknown != end - 1
                    )
                    counts[end], last_unknown = counts[end - 1] + added_tokens, end
                else:
                    counts[end] = counts[end - length] + 1
        return counts[-2]

    def _unknown_characters(
        self, word: str
    ) -> Iterator[tuple[int, tuple[int, float, int]]]:
        for index, character in enumerate(word):
            if character not in self._alphabet:
                yield index, (1, self._unknown_score, len(character.encode()))
