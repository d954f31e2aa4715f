"""Token ids of whole texts, by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Known words and their ids may take about so many bytes. The table is searched for each chunk of texts.
KNOWN_BYTES = 8 << 20
#: Texts are encoded together until they reach this many characters.
CHUNK_CHARS = 1 << 21
MARKS = (",", ".")
#: New words are encoded in texts of so many.
JOINED_WORDS = 200
BATCH_TEXTS = 50
#: Lower-case words of these letters alone need no clean-up and aren't taken apart.
LETTERS = "[a-z\xdf-\xf6\xf8-\xff]"


def vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR), for encoders."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python process, which keeps the words it knows from task to task."""
    # Spark runs a task on each core. Threads of the library would only compete with them and take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


class Encoder:
    """Encodes texts word by word, each different word once.

    For tokenizers that drop white space and never join text across it (as word-level BPE does),
    so that a text's ids are those of its words in turn.
    """

    def __init__(self, vocabulary: str, known_bytes: int = KNOWN_BYTES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known_bytes = known_bytes
        self.forget()
        # What the tokenizer makes of a sample tells whether these short cuts hold for it.
        ids = {text: self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("Word", "word", "word.", ".", "word,", ",")}
        self.folds_case = ids["Word"] == ids["word"]
        self.splits_marks = all(ids[f"word{mark}"] == ids["word"] + ids[mark] for mark in MARKS)
        self.letters, self.ends, self.alphabet = self._for_letters(json.loads(vocabulary))

    def _for_letters(self, parts: dict) -> tuple:
        """The same model without clean-up, for words of ``LETTERS``, which ids end a word, and how the model spells letters.

        None where it won't do.
        """
        from tokenizers import Tokenizer, models, pre_tokenizers

        model = {name: value for name, value in parts["model"].items() if name != "type" and value is not None}
        suffix, tokens = model.get("end_of_word_suffix"), model["vocab"]
        if parts["model"].get("type") != "BPE" or not suffix:
            return None, None, None
        merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        # Every word comes once, so the library's own cache would only take time.
        letters = Tokenizer(models.BPE(**model | {"merges": merges}, cache_capacity=0))
        letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        bytewise = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        every = [chr(c) for c in range(256) if re.fullmatch(LETTERS, chr(c))]
        alphabet = {ord(letter): bytewise.pre_tokenize_str(letter)[0][0] for letter in every}
        ends = np.zeros(max(tokens.values()) + 1, bool)
        ends[[number for token, number in tokens.items() if token.endswith(suffix)]] = True
        sample = " ".join([*every, *(f"{a}{b}" for a in every for b in every), "unbelievable", "stra\xdfenm\xfcller"])
        found = letters.encode(sample.translate(alphabet), add_special_tokens=False).ids
        same = found == self.tokenizer.encode(sample, add_special_tokens=False).ids
        return (letters, ends, alphabet) if same else (None, None, None)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """An array of unsigned 32-bit ids for each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + CHUNK_CHARS, side="right")))
            yield from self._encode(texts.slice(first, last - first))
            first = last

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        # Case doesn't matter to the ids, but for markup that names special tokens.
        if self.folds_case and not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        found = self._ids_of(words.dictionary).take(words.indices)
        _, ends, ids = found.buffers()
        ends = np.frombuffer(ends, np.int64, len(found) + 1) // 4 if len(found) else np.zeros(1, np.int64)
        ids = np.frombuffer(ids, np.uint32, ends[-1]) if ends[-1] else np.empty(0, np.uint32)
        bounds = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()].tolist()
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield ids[a:b]

    def _ids_of(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each of these different words."""
        if not self.splits_marks:
            return self._look_up(words)
        # A comma or full stop after a letter is a token of its own, so the word before it will do.
        # Letters beyond ASCII may end in a mark of their own once they are taken apart.
        marked = pc.match_substring_regex(words, "[A-Za-z][,.]$")
        if not pc.any(marked).as_py():
            return self._look_up(words)
        whole = words.view(pa.binary())
        stems = pc.if_else(marked, pc.binary_slice(whole, 0, -1), whole).view(pa.string())
        parts = pa.concat_arrays([stems, pa.array(MARKS)]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        endings = pa.scalar(b"", pa.large_binary())
        for mark, mark_ids in zip(MARKS, ids[len(words) :], strict=True):
            endings = pc.if_else(pc.and_(marked, pc.ends_with(words, mark)), mark_ids, endings)
        return pc.binary_join_element_wise(ids[: len(words)], endings, pa.scalar(b"", pa.large_binary()))

    def _look_up(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of each of these different words, which are known from then on."""
        if self.words.nbytes + self.ids.nbytes > self.known_bytes:
            self._make_room()
        at = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().copy()
        self.used[at[at >= 0]] = True
        new = np.flatnonzero(at < 0)
        if len(new):
            simple = np.zeros(len(new), bool)
            if self.letters:
                simple = pc.match_substring_regex(words.take(pa.array(new)), f"^{LETTERS}+$").to_numpy(zero_copy_only=False)
            for some, encode in ((new[simple], self._encode_letters), (new[~simple], self._encode_words)):
                if len(some):
                    at[some] = np.arange(len(self.words), len(self.words) + len(some))
                    learnt = words.take(pa.array(some))
                    self._learn(learnt, *encode(learnt.to_numpy(zero_copy_only=False).tolist()))
        return self.ids.take(pa.array(at))

    def _learn(self, words: pa.StringArray, ids: np.ndarray, lengths: np.ndarray) -> None:
        ends = np.zeros(len(words) + 1, np.int64)
        np.cumsum(4 * lengths.astype(np.int64), out=ends[1:])
        ids = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, ids])
        self.used = np.append(self.used, np.zeros(len(words), bool))

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_words``, for words of ``LETTERS``: the last id of each word tells where it ends."""
        every = []
        for first in range(0, len(words), JOINED_WORDS * BATCH_TEXTS):
            last = min(first + JOINED_WORDS * BATCH_TEXTS, len(words))
            joined = [" ".join(words[i : min(i + JOINED_WORDS, last)]).translate(self.alphabet) for i in range(first, last, JOINED_WORDS)]
            every += [np.array(text.ids, np.uint32) for text in self.letters.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate(every)
        return ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in turn, and the number of each word's. Joined words encode faster."""
        every, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int32)]
        # What the library returns takes much more room than the ids, so a few texts at a time.
        for first in range(0, len(words), JOINED_WORDS * BATCH_TEXTS):
            some = words[first : first + JOINED_WORDS * BATCH_TEXTS]
            joined = [some[i : i + JOINED_WORDS] for i in range(0, len(some), JOINED_WORDS)]
            found = self.tokenizer.encode_batch([" ".join(part) for part in joined], add_special_tokens=False)
            for part, text in zip(joined, found, strict=True):
                ends = np.cumsum(np.fromiter(map(len, part), np.int32, len(part)) + 1)
                starts = np.array(text.offsets, np.int32).reshape(-1, 2)[:, 0]
                counts.append(np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(part)).astype(np.int32))
                every.append(np.array(text.ids, np.uint32))
        return np.concatenate(every), np.concatenate(counts)

    def _make_room(self) -> None:
        """Keep the words that were met again since the last time, unless they are too many."""
        again = pa.array(np.flatnonzero(self.used))
        words, ids = self.words.take(again), self.ids.take(again)
        self.forget()
        if words.nbytes + ids.nbytes <= self.known_bytes // 2:
            self.words, self.ids, self.used = words, ids, np.zeros(len(words), bool)

    def forget(self) -> None:
        """Free the memory that the known words take."""
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.large_binary())
        self.used = np.zeros(0, bool)
