"""Text jobs against brute force, their libraries and exact round trips."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from starloom.llm import components, jaccard_join, line_dedup, packing, pieces, quality, token_counts
from starloom.llm.vocabulary import tokenizer_file

from .conftest import odd_documents


@pytest.fixture(scope="module")
def bpe():
    return tokenizer_file("byte_bpe_50k.json")


def shingles(text, width):
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    return {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()


def test_jaccard_groups_equal_brute_force(odd):
    rows = [r for r in odd_documents() if r[0] is not None]
    sets = {r[0]: shingles(r[1], 3) for r in rows}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.near_duplicates(odd, width=3, percent=80).collect()
    assert len(found) == len(odd_documents())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        k: (len(sets[k]), group[k]) for k in sets}
    assert [r.component_id for r in found if r.doc_id is None] == [5]


def test_entries_without_a_partner_of_similar_size_end(spark):
    rows = [(1, 10, 100), (1, 11, 85), (1, 12, 50), (2, 10, 100), (2, 12, 50), (3, 13, 7), (3, 13, 7), (4, 12, 50), (4, 14, 45)]
    found = components.shared_postings(spark.createDataFrame(rows, "key long, node long, size long"), 80).collect()
    assert sorted(map(tuple, found)) == [(1, 10, 2), (1, 11, 2), (4, 12, 2), (4, 14, 2)]


def test_groups_with_frequent_and_rare_shingles_equal_brute_force(spark):
    rng = random.Random(3)  # made-up texts: one large and many small groups of near copies
    rows = []
    for group, copies in enumerate([60, *[4] * 10]):
        words = rng.choices([f"w{k}" for k in range(40)], k=60)
        for _ in range(copies):
            changed = words[:]
            for k in rng.sample(range(60), rng.randrange(4)):
                changed[k] = f"x{rng.randrange(1000)}"
            rows.append((len(rows), " ".join(changed)))
    sets = {k: shingles(text, 3) for k, text in rows}
    group = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=80)
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_index_entries_share_enough():
    rng = np.random.default_rng(1)
    costs = rng.integers(0, 5, 1 << jaccard_join.CELL_BITS).astype(np.uint8)
    for _ in range(300):
        common = rng.integers(0, 2 ** 63, rng.integers(1, 80)).astype(np.uint64)
        extra = rng.integers(0, 2 ** 63, 8).astype(np.uint64)
        a, b = np.unique(np.append(common, extra[:rng.integers(0, 4)])), np.unique(np.append(common, extra[4:4 + rng.integers(0, 4)]))
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
            (x, needs), (y, need) = (jaccard_join.index_entries(s, costs, 80) for s in (a, b))
            assert len(np.intersect1d(x, y)) >= min(needs, need)


def test_repeated_lines_stay_once(odd):
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(odd).collect()}
    texts = {r[0]: r[1] for r in odd_documents()}
    assert rows[0].text == texts[0] and rows[12].text == "" and rows[13].text == ""
    assert rows[14].text == ""  # one word more than an earlier line
    assert rows[15].text == "first line"
    assert rows[16].text is None and rows[18].text == texts[18]
    assert rows[23].text == "" and (rows[23].n_lines, rows[23].n_removed) == (3, 3)
    assert rows[24].text == texts[24] and rows[None].text == texts[None]
    assert rows[4].key == "k" and rows[4].stats == 1


def test_lines_at_a_low_limit_are_found(spark):
    rng = random.Random(6)  # made-up pairs of lines that share just over 60 % of their shingles
    rows = []
    for k in range(200):
        common, *ends = ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (80, 23, 23))
        rows += [(2 * k + n, common + end) for n, end in enumerate(ends)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), percent=60)
    assert found.where("n_removed = 1").count() >= 190


def test_enough_bands_for_every_limit():
    for percent in range(1, 101):
        bands, rows = line_dedup.bands_for(percent)
        assert 1 - (1 - (percent / 100) ** rows) ** bands >= 0.985
    assert line_dedup.bands_for(80) == (8, 4)


def test_lines_are_those_of_split():
    texts = ["a\nb\n\nc", None, "", "\n", "x", " \n y\n"]
    found = defaultdict(list)
    for data, text, line, start, end in line_dedup.lines_of(pa.array(texts)):
        for t, k, a, b in zip(text, line, start, end):
            found[int(t)].append((int(k), data[a:b].tobytes().decode()))
    assert dict(found) == {k: lines for k, t in enumerate(texts) if (lines := [
        (n, s) for n, s in enumerate((t or "").split("\n")) if s.strip()])}


def test_token_counts_equal_the_library(odd, bpe):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(bpe)
    found = token_counts.with_token_counts(odd, bpe).collect()
    want = sorted((-1 if i is None else i, len((t or "").encode()),
                   len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in odd_documents())
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in found) == want


def test_pieces_equal_the_library_and_decode(odd):
    from sentencepiece import SentencePieceProcessor
    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    texts = {r[0]: r[1] or "" for r in odd_documents()}
    for row in pieces.encode_and_decode(odd, model).collect():
        assert row.ids == library.encode(texts[row.doc_id])
        assert row.decoded == library.decode(row.ids)


def test_piece_decoding_mixes_bytes_and_plain_texts():
    from sentencepiece import SentencePieceProcessor
    file = tokenizer_file("piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=file), pieces.PieceModel(file)
    texts = ["two words two words", "", "\U0001f9ff\u4e2d and words", "  two   words  ", " \n", "end\u2581", "two"]
    runs = [np.frombuffer(model.encode(t), np.int32) for t in texts]
    assert [r.tolist() for r in runs] == [library.encode(t) for t in texts]
    decoded = model.decode_all(np.concatenate(runs), np.cumsum([0, *map(len, runs)]))
    assert decoded.to_pylist() == [library.decode(r.tolist()) for r in runs]


def test_packing_places_every_id(odd, bpe):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(bpe)
    rows = packing.pack_documents(odd, bpe).collect()
    texts = odd_documents()
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t, *_ in texts}
    assert sum(r.length for r in rows) == sum(len(ids[i]) for i, *_ in texts)
    sequences = defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length])
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(q[1] for q in places[:k]) for k in range(len(places))]
        assert sum(p[1] for p in places) <= 1024


def test_plan_is_close_to_the_least_number_of_sequences():
    counts = np.zeros(1025, int)
    lengths, number = np.unique(np.random.default_rng(2).integers(20, 1000, 20_000), return_counts=True)
    counts[lengths] = number
    plan = packing.plan_sequences(counts)
    packed = np.zeros(1025, int)
    for parts, times in plan:
        assert sum(k * n for k, n in parts.items()) <= 1024
        for k, n in parts.items():
            packed[k] += n * times
    assert (packed == counts).all()
    assert sum(t for _, t in plan) <= 1.01 * (lengths * number).sum() / 1024 + 1


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.93


def test_quality_without_labels(spark, odd, nothing):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.score_quality(odd, none).collect()
    assert len(rows) == len(odd_documents()) and {r.score for r in rows} == {0.5}


def test_empty_tables(spark, nothing, bpe):
    assert jaccard_join.near_duplicates(nothing).isEmpty()
    assert line_dedup.remove_repeated_lines(nothing).isEmpty()
    assert token_counts.with_token_counts(nothing, bpe).isEmpty()
    assert packing.pack_documents(nothing, bpe).isEmpty()


def test_pipeline_keeps_one_of_each_group(spark, odd):
    kept = corpus_pipeline.keep_one_of_each_group(spark, odd, "")
    ids = sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect())
    assert len(ids) == len(set(ids)) and not {12, 13, 14, 15} & set(ids)
    assert kept.columns == odd.columns


def test_pipeline_keeps_other_texts_of_an_id(spark):
    texts = ["one two three four five six seven", "a text that no other row of the table has",
             "another text that only this row has", "and a third one under the same id as that"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[3]), (3, texts[3]), (4, texts[1])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == sorted([(1, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[3])])
