from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from botwatch.llm.plans import tokenizer_path
from botwatch.llm.token_counts import (
    SPACE,
    TokenCounter,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import collect_sorted

# Appending these bytes to a serialized model sets the model type in its trainer spec to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


def make_reference_counter(scores: dict[str, float], byte_fallback: bool):
    special_tokens = ["", *(f"<0x{byte:02X}>" for byte in range(256) if byte_fallback)]
    pieces = [(piece, 0.0) for piece in special_tokens] + list(scores.items())
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback))
    return lambda text: (
        len(tokenizer.encode(SPACE + text.replace(" ", SPACE))) if text else 0
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.dictionaries(
        st.text(f"abé{SPACE}", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0, -4.0, -14.0]),
        min_size=1,
        max_size=20,
    ),
    st.text("abé z\U0001f600", max_size=25),
    st.booleans(),
)
def test_tie_breaking_and_unknown_characters_match_reference_tokenizer(
    scores, text, byte_fallback
):
    expected = make_reference_counter(scores, byte_fallback)(text)
    assert TokenCounter(scores, byte_fallback, None).count_text(text) == expected


def test_counts_with_real_vocabulary_match_full_encoding(spark, sample_dir):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path("piece_bpe_32k.model")
    )
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [*EDGE_CASE_TEXTS, "a   b  ", "ab" * 100_000]
    docs = [(None, "no id"), (0, texts[0]), *enumerate(texts)]
    reference_counter = make_reference_counter(vocabulary.scores, byte_fallback=True)
    assert collect_sorted(count_tokens(table(spark, docs), vocabulary)) == [
        (doc_id, reference_counter(text)) for doc_id, text in docs
    ]
    assert collect_sorted(count_tokens(table(spark, []), vocabulary)) == []


def test_per_word_token_counts_match_sentencepiece():
    path = tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(
        model_proto=Path(path).read_bytes() + UNIGRAM_MODEL_TYPE_BYTES
    )
    vocabulary = UnigramVocabulary.from_sentencepiece(path)
    counter = TokenCounter(
        vocabulary.scores, vocabulary.byte_fallback, vocabulary.normalizer
    )
    for (
        word
    ) in (
        "tokenisation Überraschung l'été x\U0001f9ff antidisestablishment a<s>".split()
    ):
        assert counter.count_text(word) == len(model.encode(word))
