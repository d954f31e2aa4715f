"""The word-by-word encoder against the tokenizers library on whole texts."""

import random
import sys
import unicodedata

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playlake.llm.tokens import Encoder, vocabulary


@pytest.fixture(scope="module")
def vocab():
    return vocabulary("word_bpe_49k.json")


def same_ids(vocab, texts, known_bytes=1 << 20):
    found = [ids.tolist() for ids in Encoder(vocab, known_bytes).encode(pa.array(texts))]
    return [t for t, ids, e in zip(texts, found, Tokenizer.from_str(vocab).encode_batch(texts, add_special_tokens=False), strict=True) if ids != e.ids]


def test_every_letter_before_a_mark(vocab):
    letters = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == "L"]
    letters = [c for c in letters if unicodedata.normalize("NFC", c) != c or unicodedata.decomposition(c) or len(c.lower()) > 1 or ord(c) < 0x3000]
    texts = [f"KAD{c}{mark} x{c}{mark}" for c in letters for mark in ",."]
    assert same_ids(vocab, texts) == []


def test_random_texts(vocab):
    rng = random.Random(11)
    pieces = ["word", "Word's", "İ", "é", "é", "́", ",", ".", "..", "3.14", "a.b,", "<|x|>", "'ll", " ", " ", "\n", "\t ", "日本", "🎵", "য়", "ß"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(3000)]
    assert same_ids(vocab, texts) == []


def test_words_of_letters_alone_skip_the_clean_up(vocab, monkeypatch):
    rng = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    texts = [" ".join("".join(rng.choices(letters, k=rng.randrange(1, 14))) + rng.choice(["", ",", "."]) for _ in range(300)) for _ in range(60)]
    assert same_ids(vocab, texts) == []
    cleaned = []
    encode_words = Encoder._encode_words
    monkeypatch.setattr(Encoder, "_encode_words", lambda self, words: cleaned.extend(words) or encode_words(self, words))
    assert same_ids(vocab, ["straße déjà vu, it's 3.14"]) == []
    assert sorted(cleaned) == [",", ".", "3.14", "it's"]


def test_words_met_again_stay_known_when_room_is_made(vocab, monkeypatch):
    cleaned = []
    encode_words = Encoder._encode_words
    monkeypatch.setattr(Encoder, "_encode_words", lambda self, words: cleaned.extend(words) or encode_words(self, words))
    encoder = Encoder(vocab, 20_000)
    whole = Tokenizer.from_str(vocab)
    for first in range(0, 5000, 250):
        text = " ".join(["it's", *(f"no{number}" for number in range(first, first + 250))])
        (ids,) = encoder.encode(pa.array([text]))
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
        assert encoder.words.nbytes + encoder.ids.nbytes < 40_000
    assert cleaned.count("it's") == 1
    assert len(cleaned) == 5001


def test_texts_without_words(vocab):
    assert [ids.tolist() for ids in Encoder(vocab).encode(pa.array(["", None, " \n"]))] == [[], [], []]
    assert list(Encoder(vocab).encode(pa.array([], pa.string()))) == []
