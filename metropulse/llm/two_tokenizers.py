"""How two tokenizers cut the same text, piece by piece.

Both cut every text before a space between two words, so a text is a row of
such pieces, and most pieces occur many times. A piece is encoded and aligned once:
tokens of both sides that end at the same byte close a group, and all
tokens of a group are linked with each other.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from metropulse.llm.tokens import ragged_take

SPACE = "▁"  # how sentencepiece writes a space
PIECES_PER_CALL = 400
KNOWN_PIECES = 200_000
PAIR_SHIFT = np.uint64(24)  # a pair is the first side's id, then 24 bits for the second's

# White space, and control characters that either side might treat as such.
EDGE = r"^$|^[\s\x1c-\x1f\x{85}\p{Z}]|[\s\x1c-\x1f\x{85}\p{Z}]$"
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones themselves, then from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class ByteTable:
    """The bytes of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        return ragged_take(self.data, self.starts[ids], self.lengths[ids]).tobytes()


class Aligner:
    """Encodes and aligns pieces of text, remembering those already seen.

    Known pieces have a place in ``counts``, with a column each for the tokens of both sides,
    groups, links, and whether both sides give back the piece's bytes; in ``groups``, as
    text; and in ``n_pairs``, how many different pairs are linked. ``pairs`` and
    ``times`` hold these pairs, and how often each occurs, of all pieces one after another.
    """

    def __init__(self, byte_bpe: str, piece_bpe: str):
        self.a = Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            tokens[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.a_bytes = ByteTable(tokens)
        self.b = SentencePieceProcessor(model_file=piece_bpe)
        pieces = [self.b.id_to_piece(number) for number in range(self.b.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("this vocabulary joins words")
        byte = re.compile(r"<0x([0-9A-F]{2})>")
        self.b_bytes = ByteTable([
            bytes.fromhex(found[1]) if (found := byte.fullmatch(piece)) else piece.replace(SPACE, " ").encode() for piece in pieces
        ])
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), np.int64)
        self.n_pairs, self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def places(self, pieces: list[str]) -> np.ndarray:
        """Where each of these different pieces is remembered."""
        new = [piece for piece in pieces if piece not in self.place]
        if len(self.place) + len(new) > KNOWN_PIECES and self.place:
            self._forget()
            new = pieces
        learned = []
        for first in range(0, len(new), PIECES_PER_CALL):
            learned += self._aligned(new[first:first + PIECES_PER_CALL])
        if learned:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            groups, *arrays = zip(*learned)
            self.groups += [text for part in groups for text in part]
            self.counts, self.n_pairs, self.pairs, self.times = (
                np.concatenate([old, *parts]) for old, parts in zip((self.counts, self.n_pairs, self.pairs, self.times), arrays)
            )
        return np.fromiter(map(self.place.__getitem__, pieces), np.int64, len(pieces))

    def _aligned(self, pieces: list[str]) -> list[tuple]:
        """Encode pieces in one call each side; one by one where that does not give back their bytes."""
        whole = " ".join(["", *pieces]).encode()
        a = np.array(self.a.encode(whole.decode(), add_special_tokens=False).ids, np.int64)
        b = np.array(self.b.encode(whole[1:].decode()), np.int64)
        lengths = np.array([len(piece.encode()) + 1 for piece in pieces], np.int64)
        ends = np.cumsum(lengths)
        a_ends, b_ends = np.cumsum(self.a_bytes.lengths[a]), np.cumsum(self.b_bytes.lengths[b])
        exact = self.a_bytes.join(a) == whole == self.b_bytes.join(b)
        if not exact or not (np.isin(ends, a_ends).all() and np.isin(ends, b_ends).all()):
            if len(pieces) > 1:
                return [result for piece in pieces for result in self._aligned([piece])]
            nothing = np.zeros(0, np.int64)
            return [([""], np.zeros((1, 5), np.int64), np.zeros(1, np.int64), nothing.astype(np.uint64), nothing)]

        common = np.intersect1d(a_ends, b_ends)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        in_a, in_b = np.bincount(a_group, minlength=len(common)), np.bincount(b_group, minlength=len(common))
        piece_of = np.searchsorted(ends, common)  # the piece of each group
        total = lambda values: np.bincount(piece_of, values, len(pieces)).astype(np.int64)
        counts = np.stack([total(in_a), total(in_b), total(np.ones(len(common))), total(in_a * in_b), np.ones(len(pieces), np.int64)], 1)

        b_starts = np.cumsum(in_b) - in_b
        links_a = np.repeat(a, in_b[a_group])
        links_b = ragged_take(b, b_starts[a_group], in_b[a_group])
        link_piece = np.repeat(piece_of[a_group], in_b[a_group]).astype(np.uint64)
        pairs = links_a.astype(np.uint64) << PAIR_SHIFT | links_b.astype(np.uint64)
        keys, times = np.unique(link_piece << np.uint64(48) | pairs, return_counts=True)
        n_pairs = np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(pieces))

        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        texts, a_at, b_at = [], 0, 0
        for n, m in zip(in_a.tolist(), in_b.tolist()):
            texts.append(f"{','.join(a_text[a_at:a_at + n])}|{','.join(b_text[b_at:b_at + m])}")
            a_at, b_at = a_at + n, b_at + m
        bounds = np.searchsorted(piece_of, np.arange(len(pieces) + 1)).tolist()
        groups = [";".join(texts[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]
        return [(groups, counts, n_pairs, keys & np.uint64((1 << 48) - 1), times)]


@lru_cache(maxsize=1)
def load_aligner(byte_bpe: str, piece_bpe: str) -> Aligner:
    """A worker process keeps its aligner for its next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return Aligner(byte_bpe, piece_bpe)


def cut_texts(texts: pa.Array) -> pa.ListArray:
    """The pieces of each text, none of which is null: cut at every single space between two words."""
    pieces = pc.split_pattern(texts, " ")
    coded = pieces.flatten().dictionary_encode()
    # Where white space meets, some of these cuts are wrong.
    doubtful = pc.match_substring_regex(coded.dictionary, EDGE).to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
    before = np.concatenate([[0], np.cumsum(doubtful)])
    offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    odd = np.flatnonzero(before[offsets[1:]] > before[offsets[:-1]])
    if not len(odd):
        return pieces
    recut = pa.array([BETWEEN_WORDS.split(text) for text in texts.take(pa.array(odd)).to_pylist()], pieces.type)
    source = np.arange(len(texts))
    source[odd] = len(texts) + np.arange(len(odd))
    return pa.concat_arrays([pieces, recut]).take(pa.array(source))
