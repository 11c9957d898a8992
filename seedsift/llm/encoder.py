"""Encode texts into token ids inside tasks, with a tokenizer of the ``tokenizers`` library."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seedsift.llm import tokens

REMEMBERED_BYTES = 32 * 2**20
_WORDS_PER_CALL = 256
# Made-up text with every kind of ASCII white space, next to letters, digits, signs and accents.
_PROBE_TEXT = " It's 12  o'clock,\tÉté\n\n(ΟΔΟΣ) e ́x\r\n3 4 .\v. \f's 東 京 New York "


class TextEncoder:
    """Turns texts into little-endian ids of the narrowest width that the vocabulary allows.

    Many tokenizers encode each blank-separated word by itself. For those, a word is encoded once
    and remembered, which gives the same ids several times faster. Others get the whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        largest = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if largest < 2**16 else "<u4")
        self._by_word = (
            self._call(_PROBE_TEXT).ids == self._call(_PROBE_TEXT.split()).ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each followed by the end id, and their offsets."""
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _call(self, text: str | list[str]):
        words = isinstance(text, list)
        return self._tokenizer.encode(
            text, is_pretokenized=words, add_special_tokens=False
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(self._call(text).ids, self.id_type) for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), tokens.counts_to_offsets(
            list(map(len, encoded))
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        split = tokens.split_on_whitespace(texts)
        places = pc.index_in(self._words, split.vocabulary)
        entries = np.full(len(split.vocabulary), -1)
        entries[places.drop_null().to_numpy()] = pc.indices_nonzero(
            places.is_valid()
        ).to_numpy()
        new = np.flatnonzero(entries < 0)
        entries[new] = len(self._words) + np.arange(len(new))
        self._remember(split.vocabulary.take(new))
        by_word = self._ids.take(entries).take(split.ids)
        return by_word.values.to_numpy(), by_word.offsets.to_numpy()[split.offsets]

    def _remember(self, words: pa.Array) -> None:
        spelled = words.to_numpy(zero_copy_only=False)
        ids = []
        counts = []
        for first in range(0, len(words), _WORDS_PER_CALL):
            batch = spelled[first : first + _WORDS_PER_CALL].tolist()
            encoding = self._call(batch)
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, tokens.to_list_array(np.array(ids, self.id_type), counts)]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = tokens.to_list_array(np.zeros(0, self.id_type), [])


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str, end_id: int) -> TextEncoder:
    """One encoder per process, whose successive tasks then share the words that it remembers."""
    return TextEncoder(tokenizer_json, end_id)
