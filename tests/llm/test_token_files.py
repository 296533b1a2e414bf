import random
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from botwatch.llm import batches, varbyte
from botwatch.llm.encoding import Encoder
from botwatch.llm.plans import tokenizer_path
from botwatch.llm.token_files import read_shard, read_tokens, write_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, table
from tests.support import collect_sorted

WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_BPE_FILE = "byte_bpe_50k.json"


def test_varbyte_layout():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0x0C0B]))
    assert control.tolist() == [0b11_10_01_00, 0b01]
    assert data.tolist() == list(range(1, 13))


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_varbyte_round_trip(numbers):
    assert (
        varbyte.decode(*varbyte.encode(np.array(numbers)), len(numbers)).tolist()
        == numbers
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_BPE_FILE, True), (BYTE_BPE_FILE, False)]
)
def test_shards_store_token_ids_in_document_order(
    spark, tmp_path, name, by_word, many_tasks
):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, count)) for count in [*range(60), 30_000]]
    texts += [*EDGE_CASE_TEXTS, "a<|endoftext|> b", "e ́é ΟΔΟΣ it's 's"]
    docs = [(3 * i - 20, text) for i, text in enumerate(texts)]
    docs.insert(5, docs[5])
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    token_offset = 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, token_offset, ids))
        token_offset += len(ids)

    output_dir = tmp_path / "with space"
    shuffled_df = table(spark, rng.sample([*docs, (None, "no id")], len(docs) + 1))
    write_tokens(shuffled_df, str(output_dir), tokenizer_path(name), 1, by_word)
    assert collect_sorted(read_tokens(spark, str(output_dir))) == expected

    counts = Counter(token for *_, ids in expected for token in ids)
    ids_by_rank = np.fromfile(output_dir / "ranks.bin", "<u4")
    assert ids_by_rank.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    shard_paths = sorted(output_dir.glob("*.tok"))
    stored_doc_ids = []
    for path in shard_paths:
        with path.open("rb") as shard:
            for frame in read_shard(shard, ids_by_rank):
                stored_doc_ids += frame["doc_id"].tolist()
    assert len(shard_paths) > 1 and stored_doc_ids == [doc_id for doc_id, _ in docs]
    assert sum(path.stat().st_size for path in shard_paths) < 1.5 * token_offset


def test_per_word_encoding_matches_full_text_encoding_on_fuzzed_input():
    special_chars = "\u0301\u0338\u00a0\u2028\x1c\x85\x00\u212aİΣéß"
    fragments = [
        *string.printable,
        *special_chars,
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "'S",
        "The",
        "of",
    ]
    rng = random.Random(2)
    texts = pa.array(
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    )
    tokenizer_json = Path(tokenizer_path(WORD_BPE_FILE)).read_text(encoding="utf-8")
    actual, expected = (
        Encoder(tokenizer_json, 1, by_word)(texts) for by_word in (True, False)
    )
    assert all(map(np.array_equal, actual, expected))


def test_full_shards_roll_over_and_orphaned_files_are_ignored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_SLICE_BYTES", 100)
    docs_df = table(spark, [(doc_id, "one two three four") for doc_id in range(100)])
    manifest_df = write_tokens(
        docs_df, str(tmp_path), tokenizer_path(WORD_BPE_FILE), 1, shard_tokens=100
    )
    assert manifest_df.count() >= 4
    # Simulate a partial shard left by an executor that crashed mid-write.
    (tmp_path / f"{0:016d}-lost.tok").write_bytes(b"TOK1 cut off")
    tokens_df = read_tokens(spark, str(tmp_path))
    assert collect_sorted(tokens_df, "doc_id", "start") == [
        (doc_id, 5 * doc_id) for doc_id in range(100)
    ]


def test_empty_output_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_tokens(table(spark, []), str(tmp_path), tokenizer_path(WORD_BPE_FILE), 1)
    assert collect_sorted(read_tokens(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_tokens(table(spark, []), str(tmp_path), tokenizer_path(WORD_BPE_FILE), 1)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_tokens(
            table(spark, []),
            str(tmp_path),
            tokenizer_path(BYTE_BPE_FILE),
            1,
            by_word=True,
        )


def test_word_cache_computes_each_word_once_until_full(monkeypatch):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = batches.WordCache(compute_lengths)
    assert cache(pa.array(["a", "bb"])).to_pylist() == [1, 2]
    assert cache(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    monkeypatch.setattr(batches, "_CACHE_BYTES", 1)
    assert cache(pa.array(["bb"])).to_pylist() == [2]
    assert cache_misses == ["a", "bb", "ccc", "bb"]
