"""Operators on whole documents against brute force, round trips and odd rows."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlens.llm import decontamination, labelled_sample, line_runs, near_duplicates, personal_data, piece_tokenizer, quality, sharding, toxicity

SCHEMA = "doc_id long, text string, component_id string, score string, shard string, id string, size long"


def prose(seed, words, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, short, very long, equal and nearly equal ones."""
    base = prose(1, 200)
    near = base.replace(base.split()[100], "changed", 1)
    found = [None, "", "  \n ", "one two", "ONE two", base, base, near, prose(2, 30000), prose(3, 80) + "\n" + prose(4, 60), prose(5, 30) + "\n" + prose(4, 60)]
    return found + [prose(10 + k, 60) for k in range(30)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The further columns have the names that the operators give to their own.
    return spark.createDataFrame([(k, t, "x", "y", "z", "i", 1) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame([(k, k % 2, int(k % 9 == 0)) for k in range(len(texts))], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def rows(frame):
    return {r[0]: r for r in frame.collect()}


def jaccard_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for a, s in enumerate(sets):
            for b, t in enumerate(sets):
                if s and t and 100 * len(s & t) >= 75 * len(s | t):
                    component[a] = component[b] = min(component[a], component[b])
    return [(len(s), c) for s, c in zip(sets, component)]


def test_near_duplicates_match_brute_force(documents, texts, nothing):
    found = rows(near_duplicates.near_duplicates(documents))
    assert [(found[k].n_shingles, found[k].component_id) for k in range(len(texts))] == jaccard_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert near_duplicates.near_duplicates(nothing).isEmpty()


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {tuple(r) for r in near_duplicates.connected_components(links).collect()} == {(k, 0) for k in range(1, 41)}


def test_shards_have_equal_bytes_and_gapless_slots(spark, documents, texts, nothing):
    found = rows(sharding.shard_by_bytes(documents, shards=3))
    for k, text in enumerate(texts):
        data = (text or "").encode()
        assert (found[k].size, found[k].text_crc32) == (len(data) + 16, zlib.crc32(data))
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("copy " * 20)).otherwise(F.repeat(F.lit("é"), (F.col("id") % 90).cast("int"))).alias("text"))
    placed = sharding.shard_by_bytes(many, shards=7).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 0.02 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    assert sharding.shard_by_bytes(nothing).isEmpty()


def test_shards_hold_the_whole_documents(documents, texts, nothing, tmp_path):
    assert [r.text for _, r in sorted(rows(sharding.shard_by_bytes(documents, shards=3)).items())] == texts
    written = rows(sharding.write_shards(documents, f"{tmp_path}/shards", shards=3))
    assert [(written[k].text, written[k].component_id, written[k].id) for k in range(len(texts))] == [(t, "x", "i") for t in texts]
    assert {f"shard={r.shard}" for r in written.values()} == {f for f in os.listdir(tmp_path / "shards") if f.startswith("shard=")}
    assert sharding.write_shards(nothing, f"{tmp_path}/none").isEmpty()


def test_repeated_runs(spark, documents, nothing):
    found = rows(line_runs.repeated_runs(documents))
    assert (found[10].first_line, found[10].n_lines, found[10].n_words, found[10].kept_id, found[10].kept_line) == (1, 1, 60, 9, 1)
    assert found[6].kept_id == 5 and set(found) == {6, 10}
    left = rows(line_runs.delete_repeated_runs(documents))
    assert left[10].text == prose(5, 30) and 6 not in left and left[0].text is None and left[10].component_id == "x"
    assert line_runs.repeated_runs(nothing).isEmpty()
    # A run of short lines counts as a whole; the same lines in another order do not.
    short = [prose(k, 10) for k in range(50, 57)]
    texts = ["\n".join(short), "first\n" + "\n".join(short[1:]) + "\nlast", "\n".join(short[::-1])]
    found = line_runs.repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_line, r.n_lines) for r in found] == [(1, 1, 6)]


def test_runs_with_blank_lines_and_other_line_ends(spark):
    passage, short = prose(70, 60), [prose(k, 10) for k in range(71, 77)]
    texts = [passage + "\n\nfirst", "second\n" + passage, passage + " \t\r\n\r\n", "\n".join(short), "third\n" + "\r\n \r\n".join(short) + "\n\nfourth"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in line_runs.repeated_runs(frame).collect()}
    assert found == {1: (1, 1, 60, 0, 0, [0]), 2: (0, 1, 60, 0, 0, [0]), 4: (1, 11, 60, 3, 0, [3])}
    left = {k: r.text for k, r in rows(line_runs.delete_repeated_runs(frame)).items()}
    assert left == {0: texts[0], 1: "second", 3: texts[3], 4: "third\nfourth"}


def test_runs_stitched_from_two_documents_name_both(spark):
    one, two = ("\n".join(prose(k, 10) for k in range(first, first + 6)) for first in (20, 30))
    frame = spark.createDataFrame([(0, one), (1, two), (2, f"{one}\n{two}\nlast")], "doc_id long, text string")
    assert [tuple(r) for r in line_runs.repeated_runs(frame).collect()] == [(2, 0, 12, 120, 0, 0, [0, 1])]


def test_training_texts_are_bounded_in_bytes(spark, monkeypatch):
    texts = [(k, "x" * (10 if k % 3 else 500)) for k in range(60)] + [(60, None), (61, ""), (1, "y" * 10)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(62)], "doc_id long, quality int")
    chosen = lambda rows: [r.text for r in labelled_sample.labelled_sample(frame, labels, "quality", rows).collect()]
    everything = chosen(1000)
    assert len(everything) > 40 and max(len(t or "") for t in everything) == 500 and len(chosen(20)) in (20, 21)
    monkeypatch.setattr(labelled_sample, "LONGEST_BYTES", 100)
    monkeypatch.setattr(labelled_sample, "TRAINING_BYTES", 205)
    assert 180 <= sum(len(t or "") for t in chosen(1000)) <= 205 and {len(t or "") for t in chosen(1000)} <= {0, 10}


def test_runs_in_documents_with_repeated_rows(spark):
    passage = "\n".join(prose(k, 10) for k in range(80, 90))
    texts = [(0, passage + "\nfirst"), (1, "second\n" + passage), (1, "second\n" + passage), (2, prose(90, 70)), (2, prose(90, 70))]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert [tuple(r) for r in line_runs.repeated_runs(frame).collect()] == [(1, 1, 10, 100, 0, 0, [0])]
    assert sorted(map(tuple, line_runs.delete_repeated_runs(frame).collect())) == [texts[0], (1, "second"), (1, "second"), *texts[3:]]


def test_benchmark_passages(spark, documents, nothing):
    # Made-up items: one quoted with small changes, one not quoted, a null and a short one.
    quoted = prose(4, 60)[20:220]
    items = spark.createDataFrame([(1, quoted.upper()), (2, prose(99, 40)), (3, None), (4, "one two")], "item_id long, text string")
    found = decontamination.benchmark_passages(documents, items).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(9, 1, 0), (10, 1, 0)}
    changed = quoted[:50] + "x" + quoted[51:90] + quoted[93:]
    text = "é " * 9 + changed + " and more"
    (hit,) = decontamination.benchmark_passages(spark.createDataFrame([(7, text)], "doc_id long, text string"), items).collect()
    assert hit.edits <= 4 and abs(hit.start - 18) <= 4 and abs(hit.end - 18 - len(changed)) <= 4
    assert decontamination.benchmark_passages(nothing, items).isEmpty()
    assert decontamination.benchmark_passages(documents, items.limit(0)).isEmpty()


def test_tokens_equal_the_library(spark, documents, texts, nothing):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_tokenizer.MODEL_NAME)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = rows(piece_tokenizer.tokenize(documents, path))
    for k, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (found[k].token_ids, found[k].n_tokens, found[k].decoded) == (ids, len(ids), library.decode(ids))
    assert piece_tokenizer.token_digests(nothing).isEmpty()
    rng = random.Random(4)
    odd = ["▁a▁▁ b", "\x00<s> ", "a" * 3000, " " * 70, "².x m²!", "😀é\r\n\n x"]
    odd += ["".join(rng.choice("ab ▁\n.,²é😀the") for _ in range(25)) for _ in range(400)]
    with open(path, "rb") as file:
        tokenizer = piece_tokenizer.PieceTokenizer(file.read())
    for text, (count, ids, decoded) in zip(odd, tokenizer.encode_batch(odd)):
        theirs = library.encode(text)
        assert (count, ids, decoded) == (len(theirs), ",".join(map(str, theirs)), library.decode(theirs))


def test_personal_data_patterns(spark, nothing):
    # Made-up data: addresses and numbers that belong to nobody.
    parts = ["a@b.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (017) 555-7713"]
    text = " and ".join([*parts, "10.0.0.256", "4111111111111112", "+12 3"])
    frame = spark.createDataFrame([(1, text), (2, None), (3, "no data here")], "doc_id long, text string")
    found = rows(personal_data.find_personal_data(frame))
    spans = ",".join(f"{kind}:{text.index(p)}:{text.index(p) + len(p)}" for kind, p in zip(personal_data.KINDS, parts))
    assert tuple(found[1])[1:5] == (1, 1, 1, 1)
    assert found[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest() and set(spans.split(",")) <= set(found[1].spans.split(","))
    assert found[2].spans == found[3].spans == ""
    assert personal_data.find_personal_data(nothing).isEmpty()


def test_character_tagger_learns_other_forms(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    tagger = personal_data.train_tagger(documents)
    # Made-up data: addresses and numbers that belong to nobody.
    forms = [("10 . 20 . 30 . 40", 1), ("192-168-1-1", 1), ("4111/1111/1111/1111", 2), ("020 7946 0958", 3), ("555-123-4567", 3)]
    before, after = "the river said that it was ", " and then we went to the"
    found = personal_data._detect([before + form + after for form, _ in forms], tagger)
    assert found == [([], [(len(before), kind, len(before) + len(form))]) for form, kind in forms]
    # Digits that fail a check of their kind, and other numbers.
    others = ["10 . 20 . 30 . 400", "4111/1111/1111/1112", "2021-03-04 12:30", "version 3 of the license"]
    assert personal_data._detect([before + other + after for other in others], tagger) == [([], [])] * len(others)


@pytest.mark.parametrize(("score", "label", "least"), [(quality.score_quality, "quality", 0.97), (toxicity.score_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, score, label, least):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    found = score(read("documents"), read("labels")).where("held_out").join(read("labels"), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_scores_of_odd_texts(documents, labels, texts, nothing, score):
    found = rows(score(documents, labels))
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in found.items())
    assert score(nothing, labels).isEmpty() and score(documents, labels.limit(0)).count() == len(texts)


def test_short_near_copies_in_one_bucket(spark):
    """Texts of three and four shingles, some of them exactly at the similarity asked for."""
    rng = random.Random(8)
    texts = []
    for _ in range(300):
        words = [f"w{rng.randrange(10**6)}" for _ in range(8)]
        texts += [" ".join(words), " ".join(words[:7]), " ".join(["other", *words[1:]])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows(near_duplicates.near_duplicates(frame))
    # The first two of each three share 3 of 4 shingles; the third shares 3 of 5 with the first.
    missed = sum(found[k + 1].component_id != k for k in range(0, 900, 3))
    assert missed == 0 and all(found[k].component_id == k for k in range(2, 900, 3))
    # Pairs that only the block comparison sees.
    sets = list(near_duplicates.shingle_sets(pa.array(texts), 5))
    low = [near_duplicates._minima(s) for s in sets]
    pairs = 0
    for k in range(0, 900, 3):
        group = pa.table({
            "id": [k, k + 1], "label": [k, k + 1], "n": [len(sets[k]), len(sets[k + 1])], "block": [0, 0], "low": [0, 0], "high": [0, 0], "key": [7, 7],
            "sketch": [(x >> np.uint64(40)).astype(np.uint8).tobytes() for x in low[k : k + 2]],
            "cells": [near_duplicates._cells(s).tobytes() for s in sets[k : k + 2]], "bands": [[7] * near_duplicates.BANDS] * 2,
        })
        pairs += sum(len(b) for b in near_duplicates._compare_group(group))
    assert pairs == 300


def test_short_and_repetitive_benchmark_items(spark):
    rng = random.Random(9)
    lines = ["return x", "if a == b:", "for i in range(n):", "pass", "else:"]
    # Made-up code, indented and repetitive.
    code = lambda n: "".join(" " * rng.choice([4, 8, 12]) + rng.choice(lines) + "\n" for _ in range(n))
    items = [(k, code(12)) for k in range(80)] + [(100, "a phrase of 24 letters"), (101, "tiny")]
    texts = ["Here is A phrase  of 24", "x a phrase\nof 24 letters.", "xa phrase of 24 letters", "tiny", code(40) + items[3][1] + code(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.end, r.edits) for r in decontamination.benchmark_passages(frame, bench).collect()}
    assert found[1, 100] == (2, 24, 0) and found[4, 3][2] == 0
    assert {d for d, _ in found} == {1, 4}


def edits(item, text):
    """Fewest edits between the item and any passage of the text."""
    row = [0] * (len(text) + 1)
    for k, a in enumerate(item, 1):
        before, row = row, [k]
        for j, b in enumerate(text, 1):
            row.append(min(before[j - 1] + (a != b), before[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_benchmark_passages_match_all_alignments(spark, monkeypatch, block_bytes):
    """Items that travel with the function, and items joined with the documents in blocks."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(10)
    items = [prose(200 + k, rng.randrange(9, 25), 60) for k in range(40)]
    texts = []
    for k in range(60):
        passage = list(items[k % 40])
        for _ in range(rng.randrange(0, 12)):
            passage[rng.randrange(len(passage))] = rng.choice(["", "#", "w1"])
        texts.append(prose(300 + k, 15, 60) + " " + "".join(passage) + " " + prose(400 + k, 15, 60))
    frame = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (99, None)], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (50, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_passages(frame, bench).collect()}
    budget = lambda item: len(item) // 10 if len(item) >= 40 else 0
    expected = {(d, i): e for d, t in enumerate(texts) for i, item in enumerate(items) if (e := edits(item, t)) <= budget(item)}
    assert found == expected and len(expected) > 20


def test_personal_data_patterns_match_the_plain_ones():
    """The patterns as one would write them, on made-up text dense in digits and marks."""
    luhn = lambda digits: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    digits = lambda text: re.sub("[^0-9]", "", text)
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    ]
    rng = random.Random(11)
    for _ in range(20000):
        text = "".join(rng.choice("0123456789012345 .-+()@ab\n") for _ in range(rng.randrange(60)))
        expected = sorted((m.start(), kind, m.end()) for kind, (pattern, good) in enumerate(plain) for m in re.finditer(pattern, text) if good(m.group()))
        assert personal_data.pattern_spans(text) == expected


def test_training_reads_whole_stretches():
    # Made-up addresses; the last one lies far beyond the first window.
    text = " ".join(f"10.0.0.{k}" for k in range(20)) + " reach me at nobody@example.com"
    (batch,) = personal_data._training_windows(iter([pa.record_batch([pa.array([text])], names=["text"])]))
    labels = [np.frombuffer(y, np.uint8) for y in batch.column(2).to_pylist()]
    assert len(batch) > 2 and any((y == 1).any() for y in labels)


def test_a_million_digits_are_read_quickly():
    started = time.monotonic()
    tagger = personal_data.Tagger()
    assert personal_data._detect(["7" * 1_000_000, "1." * 300_000], tagger)[0] == ([], [])
    assert time.monotonic() - started < 60
