"""The text operators against brute force, on small rows made up for these tests."""

import collections
import gc
import hashlib
import os
import random
import re
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metropulse.llm import decontamination
from metropulse.llm.decontamination import BenchmarkIndex, best_match, drop_contaminated, find_benchmark_items
from metropulse.llm.length_histogram import length_histogram, length_quantile, truncated_total
from metropulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from metropulse.llm.packing import pack
from metropulse.llm.personal_data import find_personal_data, redact_personal_data
from metropulse.llm.quality_rules import apply_quality_rules, binomial_tail, certified_cutoff
from metropulse.llm.records import frame, read_frame, read_records, write_records
from metropulse.llm.repeated_spans import remove_repeated_spans
from metropulse.llm.site_classifier import judge_documents, keep_good_documents
from metropulse.llm.tokens import WordEncoder, tokenizer_path
from metropulse.llm.warc import damaged_records, write_warc
from metropulse.session import new_work_dir

WORDS = "river stone market quiet number letter window garden simple bright carry follow between morning".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, key int"


def sentences(rng: random.Random, n: int) -> str:
    """``n`` made-up words in sentences."""
    words = [f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


@pytest.fixture(scope="module")
def texts():
    """Ordinary, copied, slightly changed, odd and missing texts."""
    rng = random.Random(4)
    base = [sentences(rng, rng.randint(60, 200)) for _ in range(25)]
    changed = [t.replace(t.split()[30], "changed", 1) for t in base[:6]]
    odd = [None, "", "   \n", "one", "İstanbul, a. b <|endoftext|> it's", "word " * 3000, "x" * 60_000]
    return base + changed + base[:4] + base[:1] * 5 + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i % 17 else None, t, None if i % 5 == 0 else "en", f"s{i % 3}", 1, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:5], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame([(i, 1, 0) for i in range(0, len(texts), 2)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text, end: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_length_histogram_answers_every_limit(docs, empty, ids_of):
    histogram = length_histogram(docs, tokenizer_path())
    lengths = [len(ids_of(r.text, 0)) - 1 for r in docs.collect()]
    rows = {r.n_tokens: r for r in histogram.collect()}
    assert {n: r.n_docs for n, r in rows.items()} == dict(collections.Counter(lengths))
    for limit in (0, 1, 100, 5000, 10**6):
        assert truncated_total(histogram, limit) == sum(min(n, limit) for n in lengths)
    assert length_quantile(histogram, 0.5) == sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    assert length_histogram(empty, tokenizer_path()).count() == 0


def test_spellings_of_a_word_are_encoded_once(ids_of):
    encoder = WordEncoder(Tokenizer.from_file(tokenizer_path()))
    encoder.encode(pa.array(["Fair fair FAIR, fair!? (fair) Été été", "été."]))
    assert set(encoder._place) == {"fair", ",", "!?", "(fair", ")", "été", "."}
    rng = random.Random(2)
    parts = [*"abHTWſßẞÀéÿµº×÷'.,!?|<>`{}()*&$#@-_1 \t\n\x01\x85\xa0\u0331\u0308\u030aİΣς漢", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'LL", "|>"]
    texts = [None, "", *["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]]  # made up
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [ids_of(text, 0)[:-1] for text in texts]


def test_records_round_trip(spark, docs, empty, ids_of):
    folder = new_work_dir(spark, "records")
    index = write_records(docs, folder, tokenizer_path(), end_id=1)
    rows = sorted(read_records(index, folder).collect(), key=lambda r: r.start)
    got = [(r.doc_id, zlib.crc32(r.ids)) for r in rows]
    assert collections.Counter(got) == collections.Counter((r.doc_id, crc(ids_of(r.text, 1))) for r in docs.collect())
    present = [doc_id for doc_id, _ in got if doc_id is not None]
    assert present == sorted(present)
    assert [r.start for r in rows[1:]] == list(np.cumsum([len(r.ids) // 4 for r in rows])[:-1])
    folder = new_work_dir(spark, "records")
    assert read_records(write_records(empty, folder, tokenizer_path(), 1), folder).count() == 0


def test_damaged_record_is_noticed(tmp_path):
    path = tmp_path / "records"
    data = bytearray(frame(b"\x02abcd"))
    path.write_bytes(data)
    with path.open("rb") as f:
        assert read_frame(f, 0) == b"\x02abcd"
    data[-6] ^= 1
    path.write_bytes(data)
    with path.open("rb") as f, pytest.raises(ValueError):
        read_frame(f, 0)


def test_packing_places_every_token_once(docs, empty, ids_of):
    pieces = pack(docs, tokenizer_path(), end_id=2, sequence_tokens=512).collect()
    wanted = collections.Counter()
    for row in docs.collect():
        wanted[row.doc_id, crc(ids_of(row.text, 2))] += 1
    sequences, by_doc = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        by_doc[p.doc_id].append(p)
    sizes = []
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        sizes.append(sum(n for _, n in places))
    assert all(size == 512 or size & (size - 1) == 0 for size in sizes)
    for (doc_id, whole), copies in wanted.items():
        if len(by_doc[doc_id]) and copies == 1 and sum(p.start == 0 for p in by_doc[doc_id]) == 1:
            parts = sorted(by_doc[doc_id], key=lambda p: p.start)
            assert zlib.crc32(b"".join(p.ids for p in parts)) == whole
    assert sum(sizes) == sum(len(ids_of(r.text, 2)) for r in docs.collect())
    assert pack(empty, tokenizer_path(), 2).count() == 0


def word_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip()]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_base_rules(docs, labels, empty):
    got = apply_quality_rules(docs, labels).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert collections.Counter((r.doc_id, *(r[n] for n in names)) for r in got) == collections.Counter(
        (r.doc_id, *word_counts(r.text)) for r in docs.collect()
    )
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)
    assert all(r.kept != r.base_failed for r in got)  # too few labels to certify any cutoff
    assert apply_quality_rules(empty, labels).count() == 0


def test_cutoffs_keep_their_bound():
    assert binomial_tail(0, 100, 0.05) == pytest.approx(0.95 ** 100)
    assert binomial_tail(3, 3, 0.5) == 1
    good, bad = np.array([0, 0, 2, 90]), np.array([0, 50, 80, 100])
    assert certified_cutoff(good, bad, 2000, rate=0.01, error=0.01) == 2
    assert certified_cutoff(good, bad, 100, rate=0.01, error=0.01) is None


def test_repeated_passage_stays_in_its_first_document_only(spark, empty):
    rng = random.Random(8)
    passage = sentences(rng, 80)
    rows = [(i, f"{sentences(rng, 40)} {passage if i % 2 else ''} {sentences(rng, 40)}") for i in range(1, 9)]
    rows += [(20, f"{passage}\n{passage}"), (21, None), (22, ""), (None, passage)]
    got = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    middle = " ".join(passage.split()[20:60])
    assert len(got) == len(rows)
    holders = [doc_id for doc_id, r in got.items() if middle in (r.text or "")]
    assert len(holders) == 1
    assert all(got[i].text == text for i, text in rows if i in (2, 4, 6, 8, 21, 22))
    assert remove_repeated_spans(empty).count() == 0


def test_repeated_passages_without_full_stops_are_found(spark):
    rng = random.Random(18)
    plain = lambda n: sentences(rng, n).replace(".", "")
    chinese = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) + "\u3002" * (i % 11 == 10) for i in range(n))
    rows = []
    for i in range(60):
        write, gap = (chinese, "") if i % 3 == 2 else (plain, " ")
        passage = write(50)
        wrapped = passage.replace(" ", "\n") if i % 3 == 1 else passage
        rows += [(2 * i, gap.join([write(30), passage, write(30)])), (2 * i + 1, gap.join([write(30), wrapped, write(30)]))]
    got = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == text for i, text in rows if i % 2 == 0)
    assert all(20 <= got[i].n_removed_words <= 55 for i, _ in rows if i % 2)
    assert all(got[i].text[:20] == text[:20] and got[i].text[-20:] == text[-20:] for i, text in rows)


def ngrams(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = docs.collect()
    different = list({r.text for r in rows if r.text and r.text.split()})
    sets = [ngrams(t) for t in different]
    links = {t: [u for u, b in zip(different, sets) if u != t and len(a & b) >= 0.8 * len(a | b)] for t, a in zip(different, sets)}
    got = near_duplicate_classes(docs).collect()
    assert collections.Counter((r.doc_id, r.n_links) for r in got) == collections.Counter(
        (r.doc_id, len(links.get(r.text, []))) for r in rows
    )
    assert any(links.values())
    ids = collections.defaultdict(set)
    for r in got:
        ids[r.doc_id].add(r.class_id)
    by_text = {r.text: r.doc_id for r in rows if r.doc_id is not None}
    assert all(ids[by_text[t]] == ids[by_text[u]] for t, near in links.items() for u in near if t in by_text and u in by_text)

    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect() if r.text and r.text.split()]
    assert len(texts) == len(set(texts))
    assert not any(u in links[t] for t in texts for u in texts)
    assert kept.where("text is null").count() == docs.where("text is null").count()
    assert drop_near_duplicates(empty).count() == 0 and near_duplicate_classes(empty).count() == 0


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (
                kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15
            ):
                yield kind, m.start(), m.end()


def test_personal_data_equals_the_patterns(spark, empty):
    rng = random.Random(3)  # the addresses, numbers and passwords below are made up
    parts = [*"ab12 .-+@_%()é\n", "4111111111111111", "1.2.3.4", "a@b.c", "\U0001f600", "+1 (222) 333-4444", "300.1.1.1"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(500)]
    texts += [None, "", "a" * 2000, "1 " * 3000, "see a@b.co and a@b.co_x@d.ef"]
    texts += [f'login password={hashlib.md5(bytes([i])).hexdigest()[:18]} end' for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[0] != "secret"] == list(base_spans(text)), text
    assert all(any(s[0] == "secret" for s in got[i]) for i in range(len(texts) - 40, len(texts)))
    clean = {r.doc_id: r.text for r in redact_personal_data(docs).collect()}
    assert clean[504] == "see [EMAIL] and [EMAIL][EMAIL]"
    assert clean[500] is None and clean[501] == ""
    assert "password=" not in clean[len(texts) - 1] and clean[len(texts) - 1].endswith(" end")
    assert redact_personal_data(empty).count() == 0


def test_long_runs_do_not_exhaust_the_patterns(spark):
    rows = [(1, "a" * 400_000), (2, "7" * 400_000), (3, "7 " * 200_000), (4, "+1" + "(" * 400_000), (5, "71,  " * 400_000)]
    assert find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).agg(F.sum(F.size("spans"))).first()[0] < 5


def test_classifier_on_held_out_documents(spark, empty, labels):
    """Made-up insults mark toxic text here; junk shouts or repeats itself."""
    rng = random.Random(6)
    rows, truth = [], []
    for i in range(900):
        kind = i % 9
        text = sentences(rng, rng.randint(30, 120))
        if kind == 0:
            text += f" {rng.choice(['zzinsult', 'zzslur'])} {sentences(rng, 10)}"
        elif kind == 1:
            text = text.upper().replace(" ", "!! ") if i % 2 else " ".join(f"{w}###" for w in text.split())
        rows.append((i, text, "en", f"site{i % 40}"))
        truth.append((i, int(kind != 1), int(kind == 0)))
    docs = spark.createDataFrame(rows + [(None, None, None, None), (5000, "", "en", "site1")], "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame(truth[:600], "doc_id long, quality int, toxic int")
    rejected = {r[0] for r in judge_documents(docs, known).where("rejected").select("doc.doc_id").collect()}
    held_out = truth[600:]
    right = sum((i in rejected) == (not good or bool(toxic)) for i, good, toxic in held_out)
    assert right / len(held_out) > 0.97
    assert keep_good_documents(docs, known).columns == docs.columns
    assert keep_good_documents(empty, labels).count() == 0
    assert keep_good_documents(docs, labels.limit(0)).count() == docs.count()


def test_toxic_compounds_of_a_rare_language_are_found(spark):
    """Made-up insults: every text joins the stem to other endings, so hardly any whole word comes twice."""
    rng = random.Random(16)
    rows = []
    for i in range(900):
        rare, toxic = i % 10 == 0, i % 50 == 0 or i % 10 == 5
        insults = [f"zzgrub{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(4)] if rare else ["zzinsult"]
        text = " ".join([sentences(rng, rng.randint(30, 120)), *(insults if toxic else []), sentences(rng, 20)])
        rows.append((i, text, "xx" if rare else "en", f"site{i % 7}", 1, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int, toxic int")
    judged = judge_documents(docs.drop("quality", "toxic"), docs.where("doc_id < 600").select("doc_id", "quality", "toxic"))
    rejected = {r[0] for r in judged.where("rejected").select("doc.doc_id").collect()}
    assert {i for i in rejected if i >= 600} == {r[0] for r in rows[600:] if r[5]}


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_best_match_equals_dynamic_programming():
    rng = random.Random(9)
    for _ in range(200):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 70)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 90)))
        assert best_match(item, text)[0] == edit_distance_inside(item, text)


def test_benchmark_items_are_found_with_edits(spark, empty):
    rng = random.Random(12)
    items = [(i, sentences(rng, rng.randint(10, 40))) for i in range(30)]
    found = 0
    index = BenchmarkIndex(items)
    for item_id, text in items * 10:
        edited = list(text)
        for _ in range(len(text) // 20):
            edited[rng.randrange(len(edited))] = rng.choice(["", "q", "ab"])
        hits = index.search([f"{sentences(rng, 50)} {''.join(edited)} {sentences(rng, 30)}"])[0]
        found += item_id in {h["item_id"] for h in hits}
    assert found >= 0.95 * 300

    rows = [(1, f"É {sentences(rng, 30)} {items[3][1].upper()} end"), (2, sentences(rng, 80)), (3, None), (4, ""), (5, items[4][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (90, None), (91, "short"), (92, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, benchmark).collect()}
    assert set(got) == {(1, 3), (5, 4)}
    assert rows[0][1][got[1, 3].start:got[1, 3].end].lower() == items[3][1]
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {2, 3, 4}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert find_benchmark_items(empty, benchmark).count() == 0


@pytest.mark.parametrize("words", [(5, 6), (22, 40), (5, 40)])
def test_most_copies_with_the_most_edits_are_found(words):
    """One character in ten is left out, replaced or doubled, in short items, in long ones, and in a mixture."""
    rng = random.Random(13)
    items = [(i, sentences(rng, rng.randint(*words))) for i in range(60)]
    index, found = BenchmarkIndex(items), 0
    for item_id, text in items * 5:
        changed = list(text)
        for place in rng.sample(range(len(text)), len(text) // 10):
            changed[place] = rng.choice(["", "q", 2 * text[place]])
        hits = index.search([f"{sentences(rng, rng.randint(9, 30))} {''.join(changed)} {sentences(rng, 20)}"])[0]
        found += item_id in {h["item_id"] for h in hits}
    assert found >= 0.9 * 300


def test_short_items_are_found_on_whole_words(spark):
    items = [(1, "Who wrote the Iliad?"), (2, "a cat sat"), (3, "yes"), (4, "who wrote the iliad?"), (5, "\u8c01\u5199\u4e86\u4f0a\u5229\u4e9a\u7279")]
    rows = [(1, '\u00c9 \u201cWHO wrote\r\n the Iliad?\u201d yes'), (2, "a cat sated; a cat sat."), (3, "yes, a cat"), (4, f"\u95ee{items[4][1]}\u5462"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    texts = dict(rows)
    assert {(r.doc_id, r.item_id, texts[r.doc_id][r.start:r.end]) for r in found} == {
        (1, 1, "WHO wrote\r\n the Iliad?"), (1, 4, "WHO wrote\r\n the Iliad?"), (2, 2, "a cat sat"), (4, 5, items[4][1]),
    }
    assert len(found) == 4


def test_one_block_of_a_large_benchmark_is_held_at_a_time(spark, monkeypatch):
    rng = random.Random(21)
    items = [(i, sentences(rng, 12)) for i in range(12)]
    docs = spark.createDataFrame([(i, f"{sentences(rng, 30)} {text} end") for i, text in items] + [(50, sentences(rng, 60))], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    held, most, search = weakref.WeakSet(), [], decontamination._search

    def counted(index):
        gc.collect()
        held.add(index)
        most.append(len(held))
        return search(index)

    monkeypatch.setattr(decontamination, "_search", counted)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", sum(len(text) for _, text in items) // 3)
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()} == {(i, i) for i, _ in items}
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [50]
    assert len(most) > 4 and max(most) == 1


def test_audit_names_the_damaged_records(spark, tmp_path):
    pages = [(i, f"http://example.com/{i}", f"<p>{'text ' * (i % 50)}</p>") for i in range(300)] + [(None, None, None)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    ours, theirs = tmp_path / "ours", tmp_path / "theirs"
    catalog = write_warc(pages, str(ours), "2025-01-01T00:00:00Z")
    rows = catalog.collect()
    theirs.mkdir()
    wanted = set()
    for path in ours.glob("*.warc.gz"):
        data = bytearray(path.read_bytes())
        for r in [r for r in rows if r.file == path.name][5::60]:
            data[r.offset + r.length // 2] ^= 1
            wanted.add((r.file, r.offset))
        (theirs / path.name).write_bytes(data)
    assert damaged_records(catalog, str(ours), str(ours)).count() == 0
    assert {(r.file, r.offset) for r in damaged_records(catalog, str(ours), str(theirs)).collect()} == wanted
    lost, longer = list(theirs.glob("*.warc.gz"))[:2]
    with longer.open("ab") as file:
        file.write(b"made-up bytes that the archive lacks")
    (theirs / "extra.warc.gz").write_bytes(b"made-up file")
    unknown = damaged_records(catalog, str(ours), str(theirs)).where("length is null")
    end = max(r.offset + r.length for r in rows if r.file == longer.name)
    assert {(r.file, r.offset, r.page_id) for r in unknown.collect()} == {(longer.name, end, None), ("extra.warc.gz", 0, None)}
    os.truncate(lost, 0)
    assert {r.offset for r in damaged_records(catalog, str(ours), str(theirs)).where(F.col("file") == lost.name).collect()} == {
        r.offset for r in rows if r.file == lost.name
    }
