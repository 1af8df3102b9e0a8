"""Finding benchmark items in documents, also when they were slightly edited.

A random walk (the CGK embedding) copies a text's characters, repeating or
passing each by shared random bits; texts at a small edit distance then differ
in few places of their copies. Samples of those places serve as hash keys: a
document window and a window of an item that share any key become a candidate,
and the edit distance between the whole item and the text around it decides.

Windows are sized by the items, short and long ones apart. They start at every
word of an item and at every few words of a document, so each copy is met by
several. How many keys a window needs, and how far apart windows may start,
follows from the wanted recall: it is tried on randomly edited copies of the
shortest items. A window grows with its item only up to a point, as edits add up
in it and a long one would match nothing.

Items too short for windows are looked up as they are, on whole words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metropulse.llm.common import stored, text_key
from metropulse.llm.tokens import slices
from metropulse.operators.joins import broadcast_if_small

MAX_EDITS = 0.1  # edits per character of the item
RECALL = 0.95  # share of copies with that many edits to be found
SHORTEST_WINDOW, LONGEST_WINDOW = 40, 64  # steps of a walk, which takes half as many characters on average
SAMPLES, PLACES = 6, 14  # keys per walk, and characters per key
MOST_WALKS = 16
FEWEST_WORDS, FEWEST_BYTES = 3, 20  # an item below both is an ordinary phrase and never searched for
TRIALS = 400  # edited copies that an index is tried on
BLOCK_BYTES = 8 * 1024 * 1024  # benchmark text searched for in one pass over the documents

MATCH_TYPE = "array<struct<item_id: long, start: int, end: int, edits: int>>"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[9:14] = 32  # white space


def plain_bytes(text: str) -> bytes:
    """UTF-8 with ASCII letters in lower case and all ASCII white space as spaces."""
    return text.encode("utf-8", "replace").translate(_PLAIN.tobytes())


def best_match(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    Bit-parallel dynamic programming: one integer holds a whole column.
    """
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    occurs: dict[str, int] = {}
    for i, char in enumerate(item):
        occurs[char] = occurs.get(char, 0) | 1 << i
    up, down, edits, best = full, 0, len(item), (len(item), 0)
    for end, char in enumerate(text, 1):
        same = occurs.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        edits += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1, right_down << 1
        up, down = (right_down | (full & ~(diagonal | right_up))) & full, right_up & diagonal & full
        best = min(best, (edits, end), key=lambda b: b[0])
    return best


def _same_word(pair: str) -> bool:
    """Whether two neighbouring characters belong to one word; scripts from U+2E80 on put no spaces between words."""
    return len(pair) == 2 and pair.isalnum() and max(pair) < "\u2e80"


def edited(text: bytes, random: np.random.Generator) -> bytes:
    """``text`` with as many random edits as are allowed: characters left out, replaced or added."""
    data, result = bytearray(text), bytearray()
    chosen = set(random.choice(len(data), int(MAX_EDITS * len(data)), replace=False).tolist())
    for place, char in enumerate(data):
        kind = random.integers(3) if place in chosen else -1
        if kind != 0:
            result.append(char if kind != 1 else data[random.integers(len(data))])
        if kind == 2:
            result.append(data[random.integers(len(data))])
    return bytes(result)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by room for a walk to run on, and where each begins."""
    lengths = np.array([len(text) for text in texts], np.int64) + LONGEST_WINDOW
    return np.frombuffer(bytes(LONGEST_WINDOW).join([*texts, b""]), np.uint8), np.cumsum(lengths) - lengths


def word_starts(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word start, the text it is in, and its number in that text."""
    blank = (data == 32) | (data == 0)
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    owner = np.searchsorted(begins, starts, side="right") - 1
    return starts, owner, np.arange(len(starts)) - np.searchsorted(starts, begins)[owner]


class WindowIndex:
    """The keys of all windows of some items, as long as the shortest of them allows."""

    def __init__(self, items: list[int], texts: list[bytes]):
        shortest = min(map(len, texts))
        self.steps = min(shortest, LONGEST_WINDOW)
        self.data, self.begins = joined(texts)
        starts, owner, _ = word_starts(self.data, self.begins)
        fits = self.begins[owner] + np.array([len(text) for text in texts])[owner] - starts >= self.steps * 5 // 8
        starts, owner = starts[fits], owner[fits]
        random = np.random.default_rng(11)
        hardest = sorted(range(len(texts)), key=lambda i: len(texts[i]))[:TRIALS // 8]
        tried = [hardest[i % len(hardest)] for i in range(TRIALS)]
        copies = [edited(texts[i], random) for i in tried]
        # A key is the sum of a random number for each sampled character and its place.
        self.values = random.integers(0, 1 << 64, (self.steps, 256), np.uint64)
        walks, self.stride = 1, 0
        while not self.stride and walks < MOST_WALKS:
            walks *= 2
            self.moves = random.integers(0, 2, (walks, self.steps, 256))
            self.places = np.array([
                [random.choice(self.steps, min(PLACES, self.steps), replace=False) for _ in range(SAMPLES)]
                for _ in range(walks)
            ])
            keys = self._keys(self.data, starts)
            order = np.argsort(keys.ravel(), kind="stable")
            self.keys = keys.ravel()[order]
            self.owner = np.tile(owner, len(keys))[order]
            self.offset = np.tile(starts - self.begins[owner], len(keys))[order]
            self.seen = np.zeros(1 << 22, bool)
            self.seen[self.keys & np.uint64(len(self.seen) - 1)] = True
            self.stride = self._widest_stride(copies, np.array(tried))
        self.stride = max(self.stride, 1)
        self.items = np.array(items)
        del self.data, self.begins

    def _widest_stride(self, copies: list[bytes], tried: np.ndarray) -> int:
        """How many words apart document windows may start for the wanted recall; 0 if no stride gives it."""
        data, begins = joined(copies)
        starts, owner, number = word_starts(data, begins)
        met = np.zeros(len(starts), bool)
        for windows, entries in self.matches(data, starts):
            met[windows[self.owner[entries] == tried[owner[windows]]]] = True
        stride = 0
        while stride < 64:
            # A copy may begin at any of the stride's words, each equally likely.
            found = np.unique(owner[met] * 64 + number[met] % (stride + 1))
            if len(found) < RECALL * len(copies) * (stride + 1):
                break
            stride += 1
        return stride

    def _keys(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of keys per walk and sample, one column per window."""
        keys = np.zeros((len(self.moves) * SAMPLES, len(starts)), np.uint64)
        for walk in range(len(self.moves)):
            at = starts.copy()
            for step in range(self.steps):
                char = data[at]
                samples = np.flatnonzero((self.places[walk] == step).any(axis=1))
                if len(samples):
                    value = self.values[step][char]
                    for sample in samples:
                        keys[walk * SAMPLES + sample] += value
                at += self.moves[walk, step][char]
        return keys + np.arange(len(keys), dtype=np.uint64)[:, None]

    def matches(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows (their place in ``starts``) and the index entries that share a key with them."""
        for row in self._keys(data, starts):
            maybe = np.flatnonzero(self.seen[row & np.uint64(len(self.seen) - 1)])
            low, high = (np.searchsorted(self.keys, row[maybe], side) for side in ("left", "right"))
            n = high - low
            yield np.repeat(maybe, n), np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)


class BenchmarkIndex:
    """All items, and the search for them in documents."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, plain_bytes(text).strip()) for i, text in items if text]
        classes: dict[bool, list[int]] = {}
        self.phrases = ahocorasick.Automaton()
        for number, (_, text) in enumerate(self.items):
            if len(text) >= SHORTEST_WINDOW:
                classes.setdefault(len(text) < LONGEST_WINDOW, []).append(number)
            elif len(text.split()) >= FEWEST_WORDS or len(text) >= FEWEST_BYTES:
                phrase = " ".join(text.decode().split())
                self.phrases.add_word(phrase, (len(phrase), [*self.phrases.get(phrase, (0, []))[1], number]))
        if len(self.phrases):
            self.phrases.make_automaton()
        self.classes = [WindowIndex(members, [self.items[i][1] for i in members]) for members in classes.values()]

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items found in it: ``item_id``, ``start``, ``end`` (characters) and ``edits``."""
        found: list[list[dict]] = [[] for _ in texts]
        plain = [plain_bytes(text or "") for text in texts]
        if self.classes and texts:
            data, begins = joined(plain)
            starts, owner, number = word_starts(data, begins)
        for index in self.classes:
            chosen = number % index.stride == 0
            some, text_of = starts[chosen], owner[chosen]
            candidates = set()
            for windows, entries in index.matches(data, some):
                text = text_of[windows]
                begin = some[windows] - begins[text] - index.offset[entries]
                candidates.update(zip(text.tolist(), index.items[index.owner[entries]].tolist(), begin.tolist()))
            for text, item, begin in sorted(candidates):
                self._verify(found[text], plain[text], item, begin)
        if len(self.phrases):
            for matches, text in zip(found, plain):
                matches.extend(self._phrases_in(text.decode()))
        return found

    def _phrases_in(self, text: str) -> Iterator[dict]:
        """The short items that stand in ``text`` on whole words, whatever white space is between them."""
        spaced, places = " ".join(text.split()), None
        for last, (length, items) in self.phrases.iter(spaced):
            first = last + 1 - length
            if _same_word(spaced[first - 1:first + 1] if first else "") or _same_word(spaced[last:last + 2]):
                continue
            if places is None:  # where each character of ``spaced`` stands in ``text``
                places = [at for word in re.finditer(r"\S+", text) for at in range(word.start(), word.end() + 1)]
            for item in items:
                yield {"item_id": self.items[item][0], "start": places[first], "end": places[last] + 1, "edits": 0}

    def _verify(self, found: list[dict], text: bytes, item: int, begin: int) -> None:
        item_id, wanted = self.items[item]
        allowed = int(MAX_EDITS * len(wanted))
        first = max(begin - allowed, 0)
        while first > 0 and text[first] & 0xC0 == 0x80:  # inside a character
            first -= 1
        before = len(text[:first].decode())
        if any(m["item_id"] == item_id and m["start"] <= before + 2 * allowed and before < m["end"] for m in found):
            return
        around = text[first:begin + len(wanted) + allowed].decode("utf-8", "ignore")
        wanted = wanted.decode("utf-8", "ignore")
        edits, end = best_match(wanted, around)
        if edits <= MAX_EDITS * len(wanted):
            # The same match read backwards ends where it starts.
            _, length = best_match(wanted[::-1], around[:end][::-1])
            found.append({"item_id": item_id, "start": before + end - length, "end": before + end, "edits": edits})


def _search(index: BenchmarkIndex):
    """A column function that searches texts for the items of ``index``."""

    @F.arrow_udf(MATCH_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        rows = [
            row for piece in slices([pa.record_batch({"text": texts})])
            for row in index.search(piece["text"].to_pylist())
        ]
        fields = [("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    # So marked, a filter on the matches is not moved below the search, which would then run twice.
    return search.asNondeterministic()


def _found_by_block(benchmark: DataFrame, find: Callable[[Callable[[str], Column]], DataFrame]) -> DataFrame:
    """The rows that ``find`` gives for the search of each block of items.

    Each block has bounded size and is searched for and its rows stored before
    the next is read, so that no process holds more than one block's index.
    """
    items = stored(
        benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct(), "benchmark-items"
    )
    n_blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1

    def found(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        return stored(find(_search(BenchmarkIndex([(row["item_id"], row["text"]) for row in part]))), "benchmark-matches")

    return reduce(DataFrame.unionAll, map(found, range(n_blocks)))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``edits`` for every item found in a document.

    Offsets count characters of the document. An item counts as found if at
    most one edit per ten of its characters turns it into that part of the
    text; letter case (ASCII) and the kind of white space do not matter. Of copies
    with that many random edits, at least ``RECALL`` are expected to be found; copies
    with fewer edits are missed more rarely. Items under ``SHORTEST_WINDOW`` bytes
    are found word for word. Null and empty texts or items match nothing, nor do
    items of one or two short words; repeated rows are each searched.
    """
    return _found_by_block(benchmark, lambda search: (
        docs.select(F.col("doc_id").cast("long"), search("text").alias("matches"))
        .select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
    ))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    leaks = _found_by_block(benchmark, lambda search: (
        docs.select(text_key("text").alias("leak"), F.size(search("text")).alias("n_matches"))
        .where("n_matches > 0").select("leak")
    )).distinct()
    keyed = docs.select(F.struct("*").alias("doc"), text_key("text").alias("leak"))
    return keyed.join(broadcast_if_small(leaks), "leak", "left_anti").select("doc.*")
