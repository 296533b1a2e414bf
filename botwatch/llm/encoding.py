"""Encode texts as token ids within a single task, using the `tokenizers` library."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from botwatch.llm.batches import WordCache, to_list_array, list_offsets, split_words

_WORDS_PER_CALL = 256
_LETTER_THEN_PUNCTUATION = r"([a-z])([[:punct:]])"
_PROBE_TEXT = " Two  WORDS\n" + " ".join(
    f"a{mark} It{mark}s" for mark in string.punctuation
)


class Encoder:
    """Encodes texts into one flat array of token ids, appending `end_id` to each text.

    With `by_word`, each distinct word is tokenized only once, which is several times faster. The
    ids are the same if the tokenizer lowercases, drops whitespace and splits letters from trailing
    punctuation. Raises ValueError if the two modes disagree on a probe text.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.id_type = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = (
            "|".join(re.escape(token.content.lower()) for token in added_tokens) or "^$"
        )
        self._cache = WordCache(self._each_word)
        self._encode = self._by_word if by_word else self._whole
        probe = pa.array([_PROBE_TEXT])
        if self._encode(probe).to_pylist() != self._whole(probe).to_pylist():
            raise ValueError(
                "by_word needs a tokenizer that ignores case and white space"
            )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and each text's token count. Nulls are treated as empty."""
        id_lists = self._encode(texts.fill_null(""))
        ids = id_lists.flatten().to_numpy()
        offsets = list_offsets(id_lists)
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _by_word(self, texts: pa.Array) -> pa.Array:
        """Encode texts word by word through the cache.

        Texts containing added tokens are not normalized, because the tokenizer matches those
        tokens before it handles case and punctuation.
        """
        lowercased = pc.ascii_lower(texts)
        normalized = pc.replace_substring_regex(
            lowercased, _LETTER_THEN_PUNCTUATION, r"\1 \2"
        )
        has_added_token = pc.match_substring_regex(lowercased, self._added)
        words = split_words(pc.if_else(has_added_token, texts, normalized))
        word_tokens = self._cache(words.distinct).take(words.codes)
        return to_list_array(
            list_offsets(word_tokens)[words.offsets], word_tokens.flatten().to_numpy()
        )

    def _each_word(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, since per-call overhead is as costly as a short word."""
        ids = [np.zeros(0, self.id_type)]
        word_indices = [np.zeros(0, int)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self.id_type))
            word_indices.append(start + np.array(encoded.word_ids, int))
        offsets = np.searchsorted(
            np.concatenate(word_indices), np.arange(len(words) + 1)
        )
        return to_list_array(offsets, np.concatenate(ids))
