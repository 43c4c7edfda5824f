"""Token ids of whole texts, with each distinct word encoded once per worker.

The vocabulary's pre-tokenizer never joins characters across white space, so
a text's ids are its words' ids in order. Web text repeats its words, and
looking one up is far cheaper than merging its pieces again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crease.llm.common import span_hashes, text_bytes, text_pieces, word_edges, worker_state

HELD_WORDS = 2_000_000
_JOINED = 500
_MARK = np.isin(np.arange(256), [ord("."), ord(",")])
_LETTER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_LEAD = np.isin(np.arange(256), np.arange(0xC3, 0xC9))


def _latin_letters(data: np.ndarray) -> np.ndarray:
    """Flags of bytes that belong to a-z or to a letter from U+00C0 to U+023F.

    These keep their single code point under NFC and lower-casing. The signs
    for times and division and the dotted capital I are not among them.
    """
    lead = _LEAD[data]
    for first, second in ((0xC3, 0x97), (0xC3, 0xB7), (0xC4, 0xB0)):
        lead[:-1] &= (data[:-1] != first) | (data[1:] != second)
    letter = _LETTER[data] | lead
    letter[1:] |= lead[:-1]
    return letter


class WordCoder:
    """Encodes texts with one tokenizers file whose words are bounded by white space."""

    def __init__(self, path: str):
        # Spark gives each core a task; threads of the tokenizer would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        # The same model for words of letters only, without the patterns that split off everything else.
        self.letters = Tokenizer(self.full.model)
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.full.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.hashes = np.empty(0, np.uint64)  # of the known words, in ascending order
        self.place = np.empty(0, np.int64)  # of their ids in the store
        self.starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _encode(self, words: list[bytes], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, the plain ones first and in bulk, and each word's count of ids."""
        letters = [w for w, is_plain in zip(words, plain.tolist()) if is_plain]
        others = [w.decode() for w, is_plain in zip(words, plain.tolist()) if not is_plain]
        joined = [b" ".join(letters[i : i + _JOINED]).decode() for i in range(0, len(letters), _JOINED)]
        found = self.letters.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.uint32), *(np.array(x.ids, np.uint32) for x in found)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(letters):
            raise ValueError("the vocabulary does not mark the ends of words")
        found = [x.ids for x in self.full.encode_batch_fast(others, add_special_tokens=False)]
        more = np.fromiter((i for x in found for i in x), np.uint32)
        return np.concatenate([ids, more]), np.concatenate([np.diff(ends, prepend=0), np.array([len(x) for x in found], np.int64)])

    def _places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Where the ids of each word lie in the store, which first learns the new words."""
        hashes, first, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > HELD_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        held = at < len(self.hashes)
        new[held] = self.hashes[at[held]] != hashes[held]
        if new.any():
            raw, a, b = data.tobytes(), starts[first[new]], ends[first[new]]
            letters = np.concatenate([[0], np.cumsum(letter)])
            plain = letters[b] - letters[a] == b - a
            ids, sizes = self._encode([raw[i:j] for i, j in zip(a.tolist(), b.tolist())], plain)
            places = np.empty(len(sizes), np.int64)
            places[np.argsort(~plain, kind="stable")] = len(self.starts) - 1 + np.arange(len(sizes))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.place = np.insert(self.place, at[new], places)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.hashes, hashes)
        return self.place[at][back]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another, and the number of ids of each; null is empty."""
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            # Special tokens are matched in the raw text, before any lower-casing.
            found = [x.ids for x in self.full.encode_batch_fast(pc.fill_null(texts, "").to_pylist(), add_special_tokens=False)]
            return np.fromiter((i for x in found for i in x), np.uint32), np.array([len(x) for x in found], np.int64)
        out, counts = [np.empty(0, np.uint32)], np.zeros(len(texts), np.int64)
        offsets = text_bytes(texts)[0]
        for at, data, inside in text_pieces(texts):
            first, last = word_edges(data, inside)
            # A stop or comma that ends a word after a letter is a word of its own to the pre-tokenizer.
            mark = last & _MARK[data]
            letter = _latin_letters(data)
            mark[1:] &= letter[:-1] & ~first[1:]
            mark[0] = False
            first |= mark
            last[:-1] |= mark[1:]
            starts = np.flatnonzero(first)
            place = self._places(data, starts, np.flatnonzero(last) + 1, letter)
            begins = self.starts[place]
            sizes = self.starts[place + 1] - begins
            ends = np.cumsum(sizes)
            if len(ends):
                out.append(self.ids[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1])])
                of = np.searchsorted(offsets, starts + at, side="right") - 1
                counts += np.bincount(of, weights=sizes, minlength=len(texts)).astype(np.int64)
        return np.concatenate(out), counts


def coder(path: str) -> WordCoder:
    """This worker's coder for the vocabulary at ``path``."""
    return worker_state(f"coder {path}", lambda: WordCoder(path))


def with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with ``end_id`` after each document's."""
    return np.insert(ids, np.cumsum(sizes), np.uint32(end_id)), sizes + 1


def split_by(ids: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The ids of each document."""
    at = 0
    for n in sizes:
        yield ids[at : at + n]
        at += n
