"""Tests that encoding with the fragment cache yields the same token IDs as encoding full texts."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from lendgauge.llm import tokenizing
from lendgauge.llm.queries import TOKENIZER_FILE
from lendgauge.llm.tokenizing import Encoder, resolve_vocabulary_path
from tests.llm.corpora import reference_token_ids, generate_text

TEXT_FRAGMENTS = [
    *"aZst'., \n\t\r\x0b\x1c\x00\x7f09_é€商😀́\x85    　",
    *["  ", "'ll", "'re", " the", "<|endoftext|>"],
]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_random_text_encoding_matches_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_FRAGMENTS", 3000)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    encoder = Encoder(spark, resolve_vocabulary_path(name), end_id=7)
    actual = []
    for start in range(0, len(texts), 1000):
        ids, offsets = encoder.encode(pa.array(texts).slice(start, 1000))
        actual += [ids[a:b].tolist() for a, b in pairwise(offsets)]
    assert actual == reference_token_ids(texts, 7, name)


def test_cached_and_oversized_fragments_match_reference_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_BYTES", 20_000)
    encoder = Encoder(spark, resolve_vocabulary_path(TOKENIZER_FILE), end_id=7)
    texts = [
        *[generate_text(1, 400, line_words=400)] * 2,
        "商" * 9000,
        generate_text(1, 500),
        "",
        generate_text(2),
    ]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == reference_token_ids(texts, 7)


def test_incomplete_byte_vocabulary_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "Ġ": 2, "ab": 3}, [("a", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "partial.json"))
    ids, offsets = Encoder(spark, path, end_id=9).encode(pa.array(["xxab xa", " b"]))
    assert (ids.tolist(), offsets.tolist()) == ([3, 2, 0, 9, 2, 1, 9], [0, 4, 7])


def test_empty_texts_encode_to_end_ids_only(spark):
    ids, offsets = Encoder(
        spark, resolve_vocabulary_path(TOKENIZER_FILE), end_id=2
    ).encode(pa.array(["", ""]))
    assert (ids.tolist(), offsets.tolist()) == ([2, 2], [0, 1, 2])


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path(TOKENIZER_FILE)
