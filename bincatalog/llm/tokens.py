"""Exact token ids of whole texts from a tokenizer file, with each distinct word encoded once.

The tokenizer (a ``tokenizers`` JSON file) must drop white space and never join text across it, as
word-end BPE vocabularies do. A text's ids are then the ids of its space-separated words, end to end,
and a worker encodes a word only when it first meets it.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bincatalog.llm.batches import worker_state
from bincatalog.work import ship_by_value

ship_by_value(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words that a worker remembers before it starts anew, which bounds its memory.
KNOWN_WORDS = 500_000
#: Words handed to the tokenizer in one call.
WORDS_PER_CALL = 64
#: Calls that the tokenizer gets at a time.
CALLS = 64
#: Ends the vocabulary's tokens that close a word.
WORD_END = "</w>"
#: A special token of the vocabulary. The tokenizer always splits text there, so it can part words.
SEPARATOR = "<|startoftext|>"


def default_tokenizer() -> str:
    """The word-end BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes string arrays; ``ids`` of a word w are ``flat[start[w] : start[w] + length[w]]``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and ids of words of letters alone, which end at the tokens that the vocabulary marks as word ends."""
        calls = [" ".join(words[i : i + WORDS_PER_CALL]) for i in range(0, len(words), WORDS_PER_CALL)]
        ids = np.array([n for i in range(0, len(calls), CALLS) for e in self.tokenizer.encode_batch_fast(calls[i : i + CALLS], add_special_tokens=False) for n in e.ids], np.uint32)
        return np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1), ids

    def _encode_parted(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and ids of any words without the separator, which is put between them."""
        lengths, flats = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for i in range(0, len(words), WORDS_PER_CALL):
            text = SEPARATOR.join(words[i : i + WORDS_PER_CALL]) + SEPARATOR
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(ids == self.separator)
            lengths.append(np.diff(ends, prepend=-1) - 1)
            flats.append(np.delete(ids, ends))
        return np.concatenate(lengths), np.concatenate(flats)

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        parted = [w for w in words if not w.isalpha() and SEPARATOR not in w]
        special = [w for w in words if SEPARATOR in w]
        found = [self._encode_letters(letters), self._encode_parted(parted)]
        if len(found[0][0]) != len(letters):  # normalisation turned a letter into a letter and a mark
            found[0] = self._encode_parted(letters)
        for w in special:
            ids = np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.uint32)
            found.append((np.array([len(ids)]), ids))
        length = np.concatenate([n for n, _ in found])
        self.words.update(zip(letters + parted + special, range(len(self.words), len(self.words) + len(words)), strict=True))
        self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.flat = np.concatenate([self.flat, *[ids for _, ids in found]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (no NULL), end to end, and the n + 1 offsets of the texts in them."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # else letter case could make a special token
            texts = pc.ascii_lower(texts)
        texts = pc.replace_substring(texts, "\n", " ")
        # A mark between a letter and a space is a token of its own; parted, there are fewer distinct words.
        texts = pc.replace_substring_regex(texts, "([a-z])([.,]) ", r"\1 \2 ")
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        if new := [w for w in words if w not in self.words]:
            self._learn(new)
        which = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        length = self.length[which]
        ends = np.cumsum(length)
        ids = self.flat[np.repeat(self.start[which] - ends + length, length) + np.arange(ends[-1])]
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return ids, np.concatenate([[0], ends])[bounds]


def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    known = worker_state("tokenizers")
    if path not in known:
        known[path] = WordEncoder(path)
    return known[path]
