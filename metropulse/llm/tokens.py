"""Exact token ids of many texts at once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Texts are encoded in slices of about this many bytes, which bounds memory
# whatever the size of the incoming batch.
SLICE_BYTES = 4 * 1024 * 1024

SEPARATOR = "\x01"
WORDS_PER_CALL = 200
KNOWN_WORDS = 300_000

# Letters that are one character in every normal form in use, and have one lower-case form.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
LETTERS_ONLY = re.compile(f"{LETTER}+").fullmatch
# Marks that end a word. An apostrophe may belong to the letters after it, and "|>" to a special token.
CLOSING_MARKS = rf"({LETTER})([!-&(-/:-=?-@\[-`{{}}~]+)(\s|$)"


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> "WordEncoder":
    """The tokenizer file's encoder; a worker process keeps it for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return WordEncoder(Tokenizer.from_file(path))


def id_type(tokenizer: Tokenizer, *more_ids: int) -> str:
    """The narrowest little-endian unsigned type that holds every token id."""
    return "<u2" if max(tokenizer.get_vocab_size(), *more_ids) < 1 << 16 else "<u4"


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i] : starts[i] + lengths[i]]``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``words`` in one array, and how many each word has.

    Words are encoded many at a time with a control character between them,
    which costs far less than a call or a result object for each. A group with
    a word that holds this character is encoded word by word.
    """
    mark = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids[-1]
    flat, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for first in range(0, len(words), WORDS_PER_CALL):
        group = words[first:first + WORDS_PER_CALL]
        ids = _ids(tokenizer, f" {SEPARATOR} ".join([*group, ""]))
        ends = np.flatnonzero(ids == mark)
        if len(ends) == len(group) and not any(SEPARATOR in word for word in group):
            flat.append(np.delete(ids, ends))
            counts.append(np.diff(ends, prepend=-1) - 1)
        else:
            each = [_ids(tokenizer, word) for word in group]
            flat += each
            counts.append(np.array([len(ids) for ids in each], np.int64))
    return np.concatenate(flat), np.concatenate(counts)


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    # The fast form leaves out where each token stands in the text.
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


class WordEncoder:
    """Encodes whole texts by looking up the ids of their words.

    For tokenizers that drop white space, ignore case and never join characters across
    white space, or letters with punctuation, such as the word BPE: then a text's ids are
    those of its words in order. Each word is encoded once and remembered; when
    ``KNOWN_WORDS`` are known, the encoder starts afresh.

    Words of Latin letters alone, which are most, are put in lower case here. They need no
    normalizing, and no mark between them where the model marks the last token of a word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._closes = np.zeros(tokenizer.get_vocab_size(), bool)
        if suffix:
            self._closes[[place for token, place in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._letters = Tokenizer(tokenizer.model)
        if tokenizer.pre_tokenizer is not None:
            self._letters.pre_tokenizer = tokenizer.pre_tokenizer
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._counts = np.zeros(0, np.int64)

    def _remember(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self._place.update(zip(words, range(len(self._place), len(self._place) + len(words))))
        self._ids = np.concatenate([self._ids, ids])
        self._counts = np.concatenate([self._counts, counts])

    def _learn(self, words: list[str]) -> None:
        """Encode and remember these different words."""
        plain, others = [], []
        for word in words:
            (plain if LETTERS_ONLY(word) else others).append(word)
        groups = [plain[first:first + WORDS_PER_CALL] for first in range(0, len(plain), WORDS_PER_CALL)]
        flat, counts, known = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], []
        for group in groups:
            ids = _ids(self._letters, " ".join(group))
            ends = np.flatnonzero(self._closes[ids])
            if len(ends) == len(group):
                flat.append(ids)
                counts.append(np.diff(ends, prepend=-1))
                known += group
            else:
                others += group
        self._remember(known, np.concatenate(flat), np.concatenate(counts))
        self._remember(others, *encode_words(self.tokenizer, others))

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each of these words is remembered."""
        new = [word for word in dict.fromkeys(words) if word not in self._place]
        if len(self._place) + len(new) > KNOWN_WORDS:
            self._forget()
            new = list(dict.fromkeys(words))
        self._learn(new)
        return np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the offset where each text begins.

        A null text has no ids.
        """
        texts = pc.replace_substring_regex(pc.fill_null(texts, ""), CLOSING_MARKS, r"\1 \2\3")
        words = pc.ascii_split_whitespace(texts)
        word_offsets = words.offsets.to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary
        plain = pc.match_substring_regex(different, f"^{LETTER}+$")
        different = pc.if_else(plain, pc.utf8_lower(different), different)
        place = self._places(different.to_pylist())[coded.indices.to_numpy()]
        counts = self._counts[place]
        flat = ragged_take(self._ids, (np.cumsum(self._counts) - self._counts)[place], counts)
        ends = np.concatenate([[0], np.cumsum(counts)])
        return flat, ends[word_offsets - word_offsets[0]]


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece stay near ``slice_bytes``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes) // slice_bytes
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)
