"""Count tokens under a unigram vocabulary without materializing them.

An Aho-Corasick automaton finds the pieces ending at each character, and a Viterbi pass tracks only
the best score and its token count. Segmentation follows the unigram model in the `tokenizers`
library:

- Ties are broken in favour of the longer final piece.
- A character not in the vocabulary may be treated as unknown, scoring 10 below the minimum score.
- With byte fallback, an unknown character counts as one token per UTF-8 byte. Otherwise,
  consecutive unknown characters count as a single token.
"""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from botwatch.llm.batches import WorkerSingleton, map_texts

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 1 << 19
_LONGEST_CACHED_WORD = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores. `SPACE` replaces spaces and is prepended to each text.

    If set, `normalizer` is a serialized SentencePiece model whose normalization is used instead.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramVocabulary":
        """Load pieces and scores from a SentencePiece model, excluding special pieces."""
        serialized = Path(model_file).read_bytes()
        model = SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, any(map(model.is_byte, ids)), serialized)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return `doc_id` and `n_tokens` per row without a shuffle. Null and empty texts count as 0."""
    n_tokens = token_count(docs.sparkSession, "text", vocabulary)
    return docs.select("doc_id", n_tokens.alias("n_tokens"))


def token_count(
    spark: SparkSession, text: Column | str, vocabulary: UnigramVocabulary
) -> Column:
    """Return a column expression for the number of tokens in `text`."""
    counter_args = (
        dict(vocabulary.scores),
        vocabulary.byte_fallback,
        vocabulary.normalizer,
    )
    counter = WorkerSingleton(spark, TokenCounter, *counter_args)
    return map_texts(text, lambda texts: counter.get()(texts), "long")


class TokenCounter:
    """Counts the tokens of texts within one task."""

    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool, normalizer: bytes | None
    ):
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normalize = _build_normalizer(normalizer)
        self._cached = lru_cache(_CACHED_WORDS)(self._count)

        # Words can be counted independently and cached if no token can span a word boundary.
        can_split = SPACE in scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        self._split = re.compile(
            f"{SPACE}*[^{SPACE}]+|{SPACE}+" if can_split else "(?s).+"
        ).findall

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(self.count_text, texts.to_pylist()), np.int64, len(texts)
        )

    def count_text(self, text: str | None) -> int:
        """Return the number of tokens in a single text."""
        return sum(
            (
                self._cached(word)
                if len(word) <= _LONGEST_CACHED_WORD
                else self._count(word)
            )
            for word in (self._split(self._normalize(text)) if text else ())
        )

    def _count(self, word: str) -> int:
        scores, counts, prev_unknown = [0.0], [0], False
        matches = self._pieces.iter(word)
        match = next(matches, None)
        for position, character in enumerate(word):
            best_score, count, length = -math.inf, 0, 0
            # Matches ending here arrive longest first, so the strict > keeps the longest on ties.
            while match and match[0] == position:
                length, score = match[1]
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = length != 1 and scores[-1] + self._unknown_score > best_score
            if is_unknown:
                n_tokens = (
                    len(character.encode())
                    if self._byte_fallback
                    else int(not prev_unknown)
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + n_tokens
            scores.append(best_score)
            counts.append(count)
            prev_unknown = is_unknown
        return counts[-1]


def _build_normalizer(model: bytes | None) -> Callable[[str], str]:
    if model:
        return SentencePieceProcessor(model_proto=model).normalize
    return lambda text: SPACE + text.replace(" ", SPACE)
