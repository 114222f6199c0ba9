"""Tests comparing per-word encoding with full-text encoding by the tokenizers library."""

import random
from itertools import pairwise, product
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from starsift.llm.kernels import encoding
from starsift.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from starsift.llm.tokenization import load_encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, load_reference_encoder, random_text

TEXT_FRAGMENTS = [
    *" \n\t\r.,'a7É\x1c\x85\xa0",
    *map(chr, (0x301, 0x1680, 0x2003, 0x3000)),
    "'s",
    " the",
]
TEXT_FRAGMENTS += ["<|endoftext|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def encode(encoder, texts):
    ids, offsets = encoder.encode([(text or "").encode() for text in texts])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def both_ways(request):
    return load_encoder(request.param), load_reference_encoder(request.param)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=8))
def test_token_ids_match_reference_tokenizer(both_ways, texts):
    encoder, reference_encode = both_ways
    assert encode(encoder, texts + EDGE_CASE_TEXTS) == list(
        map(reference_encode, texts + EDGE_CASE_TEXTS)
    )


def test_cache_eviction_preserves_token_ids(both_ways, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 2000)
    encoder, reference_encode = both_ways
    for seed in [0, 1, 0, 2, 1]:
        text = random_text(random.Random(seed), 300)
        assert encode(encoder, [text]) == [reference_encode(text)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_words_containing_marker_match_reference_tokenizer(name):
    pairs = [a + b for a, b in product(ascii_lowercase, repeat=2)]
    texts = [f"and {pair} {pair}-{pair} {pair.upper()}!" for pair in pairs]
    assert encode(load_encoder(name), texts) == list(
        map(load_reference_encoder(name), texts)
    )


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    model = models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    assert encode(encoding.Encoder(Tokenizer(model).to_str()), ["a a a"]) == [[2, 2, 0]]


def test_special_token_can_be_encoded_as_plain_text(encoder, ids_of):
    text, (special_id,) = "a <|endoftext|> b", ids_of("<|endoftext|>")
    plain_text_ids = [*ids_of("a <|"), *ids_of("endoftext"), *ids_of("|> b")]
    assert special_id in encode(encoder, [text])[0]
    assert encode(load_encoder(BYTE_TOKENIZER, special_as_text=True), [text]) == [
        plain_text_ids
    ]


def test_invalid_utf8_is_decoded_as_replacement_characters(encoder, ids_of):
    ids, _ = encoder.encode([b"caf\xc3 au lait"])
    assert ids.tolist() == ids_of("caf\N{REPLACEMENT CHARACTER} au lait")
