"""Token ids of whole texts, encoded by distinct word with a bounded cache of known words."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words a worker keeps with their ids; beyond it, only those of the texts at hand stay.
CACHE_WORDS = 500_000
#: Longer words are encoded each time rather than kept.
CACHE_WORD_CHARS = 64
#: What the last piece of a word ends with in the vocabulary.
WORD_END = "</w>"
#: Texts are encoded together up to about this many bytes; a longer text goes alone.
BLOCK_BYTES = 2_000_000


def default_tokenizer() -> str:
    """Path of the vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into slices of bounded size, each with the row it starts at."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield start, texts.slice(start, end - start)
        start = end
    # Workers stay for later tasks; without this they would keep the memory of their largest batch.
    pa.default_memory_pool().release_unused()


class WordEncoder:
    """Encodes texts to token ids, the same ids as encoding each text whole.

    It needs a vocabulary whose pre-tokeniser splits at white space and drops it, so that a text's
    ids are its words' ids in order. Texts are cut at spaces and line feeds only; any other white
    space stays inside a piece and is left to the tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        pieces = map(self.tokenizer.id_to_token, range(size))
        self.ends_word = np.array([str(p).endswith(WORD_END) for p in pieces])
        self.known: dict[str, bytes] = {}

    def encode_new(self, words: list[str]) -> list[bytes]:
        """Ids of words, as bytes. Words of letters alone go through the tokenizer as one text."""
        plain = [w for w in words if w.isalpha()]
        ids = self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids
        flat = np.array(ids, "<u4")
        ends = np.flatnonzero(self.ends_word[flat]) + 1 if len(flat) else flat
        if len(ends) != len(plain):
            plain, ends = [], []
        raw, marks = flat.tobytes(), [0, *(4 * np.asarray(ends, np.int64)).tolist()]
        found = {w: raw[i:j] for w, i, j in zip(plain, marks, marks[1:], strict=False)}
        rest = [w for w in words if w not in found]
        for w, e in zip(
            rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True
        ):
            found[w] = np.array(e.ids, "<u4").tobytes()
        return [found[w] for w in words]

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word, four bytes each, from the cache where it holds them.

        The vocabulary has lower case only and splits punctuation from letters, so a word's last
        comma or full stop and the case of ASCII words are taken off before looking it up.
        """
        stems, tails = [], []
        for w in words:
            tail = w[-1:] if w[-1:] in (".", ",") and w[-2:-1].isalpha() else ""
            w = w[:-1] if tail else w
            stems.append(w.lower() if w.isascii() and "<" not in w else w)
            tails.append(tail)
        new = list({w for w in (*stems, ".", ",", "") if w not in self.known})
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known = {w: self.known[w] for w in {*stems, ".", ",", ""}.difference(new)}
        self.known.update(zip(new, self.encode_new(new), strict=True))
        known = self.known
        found = [known[w] + known[t] if t else known[w] for w, t in zip(stems, tails, strict=True)]
        for w in new:
            if len(w) > CACHE_WORD_CHARS:
                del known[w]
        return found

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Where each text's words begin, the words as numbers, and the ids of each number."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        lists = pc.split_pattern(spaced, " ")
        words = lists.flatten().dictionary_encode()
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(False))])
        return starts, words.indices.to_numpy(False), self.word_ids(words.dictionary.to_pylist())

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of token ids of each text; a null text has none."""
        starts, words, ids = self.split(texts)
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64)[words] // 4)])
        return np.diff(ends[starts])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text as unsigned 32-bit numbers; a null text has none."""
        starts, words, ids = self.split(texts)
        sizes = np.fromiter(map(len, ids), np.int64) // 4
        flat, first = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        size = sizes[words]
        ends = np.concatenate([[0], np.cumsum(size)])
        # The k-th id of the block lies as far into its word as k is past the word's beginning.
        take = np.repeat(first[words] - ends[:-1], size) + np.arange(ends[-1])
        return np.split(flat[take], ends[starts[1:-1]])


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once for each process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
