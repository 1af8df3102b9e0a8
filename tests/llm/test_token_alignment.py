"""Aligned tokens against whole texts encoded one by one. All texts are made up."""

import collections
import hashlib
import random
import re

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from metropulse.llm.token_alignment import align_tokens
from metropulse.llm.tokens import tokenizer_path
from metropulse.llm.two_tokenizers import byte_letters

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def expected(texts):
    a_side = Tokenizer.from_file(tokenizer_path(A))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=tokenizer_path(B))
    letters = byte_letters()

    def b_bytes(number):
        piece = b_side.id_to_piece(number)
        byte = re.fullmatch("<0x(..)>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    documents = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, b_bytes(i)) for i in b_side.encode(text or "")]
        whole = (" " + (text or "")).encode()
        groups = []
        if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
            ends = []
            for side in (a, b):
                at, found = 0, {}
                for number, token in side:
                    at += len(token)
                    found[at] = number
                ends.append(found)
            start = 0
            for end in sorted(ends[0].keys() & ends[1].keys()):
                groups.append([[n for at, n in found.items() if start < at <= end] for found in ends])
                start = end
        documents.append(groups)
    held = collections.Counter(pair for groups in documents for pair in {(a, b) for g in groups for a in g[0] for b in g[1]})
    highest = collections.defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    for groups in documents:
        links = [(a, b) for g in groups for a in g[0] for b in g[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(held[link] == highest[link[0]] for link in links), sum(held[link] for link in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    rng = random.Random(2)
    stored = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(60).collect()]
    signs = ["a", "The", "isn't", "'s", " ", "  ", "\n", "\t", " \n ", " ", " ", "\u0085", "\x1c", "\x00", "é", "é", "한글",
             "🙂", "ﬁ", "①", "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "▁", "12345", "...", "x" * 50, "﻿", "​", "\r\n"]
    mixed = ["".join(rng.choice(signs) + rng.choice(["", " "]) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    return stored + mixed + mixed[:5] + [None, "", " ", "   ", "a", "word " * 20_000]


def test_equals_encoding_whole_texts(spark, texts):
    rows = [(None if i == 3 else i, text, 1, "clash") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a int, pairs string").repartition(4)
    got = align_tokens(table, tokenizer_path(A), tokenizer_path(B)).collect()
    want = [(row[0], *values) for row, values in zip(rows, expected(texts))]
    assert len(got) == len(want)
    by_id = {r.doc_id: tuple(r) for r in got}
    wrong = [(texts[i][:60] if texts[i] else texts[i], by_id[row[0]], row) for i, row in enumerate(want) if by_id[row[0]] != row]
    assert not wrong, (len(wrong), wrong[:3])
    assert align_tokens(table.limit(0), tokenizer_path(A), tokenizer_path(B)).collect() == []
