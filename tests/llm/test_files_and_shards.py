"""Vectors, token files, packing, shards and web archives on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from renewal_radar.llm import near_duplicates, near_vectors, packing, sharding, token_blocks, token_files, warc_files, web_archive
from renewal_radar.llm.word_encoder import WordEncoder, word_encoder


@pytest.mark.parametrize("block, per_pivot", [(8192, 8192), (30, 25)])
def test_vector_groups_match_brute_force(spark, monkeypatch, block, per_pivot):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "VECTORS_PER_PIVOT", per_pivot)
    draws = np.random.default_rng(4)
    points = draws.normal(size=(60, 8))
    near = points[:20].repeat(3, axis=0) + draws.normal(scale=0.12, size=(60, 8))
    vectors = np.concatenate([points, near, points[:5], 2 * points[5:8]]).astype(np.float32).astype(np.float64)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(unit))
    for _ in group:
        group = np.minimum(group, np.where(linked, group[None], len(unit)).min(axis=1))
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, [1.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    expected = {i: (int(linked[i].sum()), int(group[i]), group[i] == i) for i in range(len(unit))}
    assert found == expected | {i: (0, i, True) for i in range(len(unit), len(rows))}


def test_vectors_link_within_each_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.1, 0.0]), (5, [2.0, 0.0, 0.0]), (6, [0.0, 1.0]), (7, [3.0])]
    found = near_vectors.vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    groups = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert groups == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (0, 7)}


def test_each_vector_is_stored_in_one_block_however_many_it_meets(spark, monkeypatch):
    kept, stored = {}, near_vectors.stored
    monkeypatch.setattr(near_vectors, "stored", lambda df, purpose: kept.setdefault(purpose, stored(df, purpose)))
    monkeypatch.setattr(near_vectors, "BLOCK", 50)
    monkeypatch.setattr(near_vectors, "VECTORS_PER_PIVOT", 100)
    points = np.random.default_rng(5).normal(size=(400, 16))
    found = near_vectors.vector_groups(spark.createDataFrame(list(enumerate(points.tolist())), "vec_id bigint, embedding array<double>"))
    assert found.count() == 400
    blocks = kept["blocks"].collect()
    assert len(blocks) >= 8
    assert sorted(np.frombuffer(b"".join(b.ids for b in blocks), np.int64)) == list(range(400))


def test_no_vectors(spark):
    assert near_vectors.vector_groups(spark.createDataFrame([], "vec_id bigint, embedding array<double>")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_blocks_round_trip(n):
    draws = np.random.default_rng(n)
    for largest in (0, 5, 49_000, 2**32 - 1):
        ids = draws.integers(0, largest, n, endpoint=True, dtype=np.uint64).astype(np.uint32)
        ids[::37] = 2**32 - 1
        data, sizes = token_blocks.pack(ids)
        assert np.array_equal(token_blocks.unpack(data, np.cumsum(sizes) - sizes), ids)


ODD_TEXTS = ["Don't stop 'sun' it's.", "a\tb  c\x0bd\n\ne", "ΑΣ ΟΔΟΣ. İstanbul", "été.", "<|endoftext|> <|ENDOFTEXT|>", "½a 12a3 日本語。ok™.", "'s.'re a.'s", None, "", "x" * 4000]


def test_words_give_the_ids_of_whole_texts():
    encoder = word_encoder(token_files.default_tokenizer())
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    assert [np.frombuffer(t, "<u4").tolist() for t in encoder.encode(pa.array(ODD_TEXTS))] == whole
    for _ in range(2):  # new words, then remembered ones
        assert encoder.lengths(pa.array(ODD_TEXTS)).tolist() == [len(ids) for ids in whole]


def _allocated(run) -> tuple[int, int]:
    """The bytes that are still held after a call, and the most held during it."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_counting_ids_keeps_no_words_in_memory():
    encoder = WordEncoder(token_files.default_tokenizer())
    words = np.random.default_rng(6).choice(list("abcdefghijklmnopé"), (40_000, 9))
    text = pa.array([" ".join("".join(w) + "," for w in words)])
    encoder.lengths(pa.array(["é" + " " * len(text[0].as_py())]))
    held, _ = _allocated(lambda: encoder.lengths(text))
    assert held < 500_000


@pytest.mark.parametrize("n", [2, 8, 9, 40])
def test_overlaps_match_brute_force_in_little_memory(n):
    draws = np.random.default_rng(n)
    sets = [np.unique(draws.integers(0, 60, 50).astype(np.uint64)) for _ in range(n)]
    pairs = np.triu_indices(n, 1)
    assert near_duplicates.overlaps(sets)[pairs].tolist() == [len(np.intersect1d(sets[i], sets[j])) for i, j in zip(*pairs)]
    _, most = _allocated(lambda: near_duplicates.overlaps(sets))
    assert most < 1_000_000


def test_token_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "lost")], "doc_id bigint, text string").repartition(3)
    tokenizer = token_files.default_tokenizer()
    rows = token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer)).orderBy("doc_id").collect()
    expected, start = [t + b"\x02\0\0\0" for t in word_encoder(tokenizer).encode(pa.array(ODD_TEXTS))], 0
    assert [r.doc_id for r in rows] == [3 * i for i in range(len(ODD_TEXTS))]
    for row, tokens in zip(rows, expected):
        assert (row.start, row.n_tokens, bytes(row.tokens)) == (start, len(tokens) // 4, tokens)
        start += row.n_tokens
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), str(tmp_path / "e"), tokenizer)).count() == 0


def test_best_fit_takes_the_tightest_bin_without_a_conflict():
    bins, start = packing.best_fit([6, 5, 4, 4, 3, 10], [1, 2, 1, 4, 0, 1], 10)
    assert bins == [0, 1, 1, 0, 2, 3] and start == [0, 0, 5, 6, 0, 0]


def test_packing_keeps_bins_free_of_conflicts(spark):
    texts = [(i, "same text" if i % 3 else " ".join(["word"] * i), f"s{i % 4}" if i % 5 else None) for i in range(60)] + [(99, None, None), (100, "w " * 150, "s1")]
    rows = packing.packed_documents(spark.createDataFrame(texts, "doc_id bigint, text string, source string"), token_files.default_tokenizer(), 64).collect()
    source, text = {i: s for i, _, s in texts}, {i: t for i, t, _ in texts}
    assert {r.doc_id for r in rows} == set(source)
    assert sum(r.n_tokens for r in rows if r.doc_id == 100) == 151 and sum(r.n_tokens for r in rows if r.doc_id == 99) == 1
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.bin_id, r.start)):
        assert r.start == ends[r.bin_id]
        ends[r.bin_id] += r.n_tokens
    assert max(ends.values()) <= 64
    assert max(Counter((r.bin_id, source[r.doc_id]) for r in rows if source[r.doc_id]).values()) == 1
    assert max(Counter((r.bin_id, text[r.doc_id]) for r in rows if text[r.doc_id]).values()) == 1


def test_packing_keeps_near_copies_apart(spark):
    base = [f"word{k}" for k in range(60)]
    near = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]]), f"s{i}") for i in range(12)]
    docs = spark.createDataFrame([*near, *((i, f"text {i} alone", f"s{i}") for i in range(20, 40)), (None, None, None)], "doc_id bigint, text string, source string")
    clusters = near_duplicates.duplicate_groups(docs).selectExpr("doc_id", "component_id AS cluster")
    rows = packing.packed_documents(docs, token_files.default_tokenizer(), clusters=clusters).collect()
    assert len(rows) == 33 and len({r.bin_id for r in rows}) == 12
    assert len({r.bin_id for r in rows if r.doc_id is not None and r.doc_id < 12}) == 12


def test_shards_are_exact_and_gapless(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PARTITION_ROWS", 10)
    rows = spark.range(203).selectExpr("id AS doc_id", "'x' AS shard").unionByName(spark.createDataFrame([(None, "x"), (1, "x")], "doc_id bigint, shard string"))
    placed = sharding.shuffled_into_shards(rows, "doc_id", 8).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values()) and Counter(map(len, slots.values())) == {26: 5, 25: 3}
    assert Counter(r.doc_id for r in placed) == Counter([*range(203), None, 1])
    assert sharding.shuffled_into_shards(rows.limit(0), "doc_id", 8).count() == 0


def test_communication_matrix_has_the_right_sums():
    sizes = [5, 0, 17, 100, 1]
    matrix = sharding.communication_matrix(sizes, 4, 1)
    assert matrix.sum(axis=1).tolist() == sizes and sorted(matrix.sum(axis=0).tolist()) == [30, 31, 31, 31] and (matrix >= 0).all()


def test_archive_refers_copies_to_the_first_page(spark, tmp_path):
    long = "é" * 80
    pages = {5: long, 2: long, 9: long, 3: "short", 4: "short", 6: None, 7: "", 8: "z" * 100}
    df = spark.createDataFrame([(i, None if i == 2 else f"http://example.org/{i}", h) for i, h in pages.items()], "page_id bigint, url string, html string")
    chunks = web_archive.read_archives(web_archive.write_archives(df, str(tmp_path / "w"))).where("last").collect()
    found = {int(r.record_id.strip("<>").rpartition(":")[2]): r for r in chunks}
    assert {i: r.record_type for i, r in found.items()} == {i: "revisit" if i in (5, 9) else "response" for i in pages}
    assert {r.refers_to for r in chunks} == {None, "<urn:page:2>"}
    for i, html in pages.items():
        payload = (html or "").encode()
        assert found[i].stated_bytes == len(payload) and found[i].stated_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert found[i].record_type == "revisit" or found[i].digest == hashlib.sha256(payload).hexdigest()


def test_large_record_comes_in_chunks():
    payload, file = bytes(range(256)) * 12_000, io.BytesIO()
    for body in (payload, b"", payload[:10]):
        warc_files.write_record(file.write, {"WARC-Type": "resource"}, b"", memoryview(body))
    file.seek(0)
    chunks = list(warc_files.read_chunks(file.read))
    first = [c for c in chunks if c.record == 0]
    assert b"".join(c.data for c in first) == payload and len(first) > 2 and max(len(c.data) for c in first) <= 2 * warc_files.CHUNK
    assert all(c.digest == hashlib.sha256(payload[: c.bytes_so_far]).hexdigest() for c in first)
    assert [len(c.data) for c in chunks if c.record > 0] == [0, 10] and [c.last for c in chunks].count(True) == 3


def _record(block: bytes, kind: str = "application/http; msgtype=response") -> bytes:
    return warc_files.record_head({"WARC-Type": "response", "Content-Type": kind}, len(block)) + block + b"\r\n\r\n"


def test_http_records_without_a_body_or_header_end():
    blocks = [b"", b"HTTP/1.1 200 OK\r\nContent-Length: 5", b"HTTP/1.1 204 No Content\r\n\r\n", b"HTTP/1.1 200 OK\r\n\r\nbody", b"x" * (3 * warc_files.CHUNK)]
    file = io.BytesIO(b"".join(map(_record, blocks)))
    payloads = {}
    for c in warc_files.read_chunks(file.read):
        payloads[c.record] = payloads.get(c.record, b"") + c.data
        assert not c.last or c.digest == hashlib.sha256(payloads[c.record]).hexdigest()
    assert list(payloads.values()) == [b"", blocks[1], b"", b"body", blocks[4]]


@pytest.mark.parametrize("packed", [False, True])
def test_cut_off_files_give_what_they_have(packed):
    data = _record(b"HTTP/1.1 200 OK\r\n\r\nfirst") + _record(b"HTTP/1.1 200 OK\r\n\r\nsecond")
    data = gzip.compress(data) if packed else data
    for end in range(len(data)):
        file = io.BytesIO(data[:end])
        whole = [c.data for c in warc_files.read_chunks(file.read) if c.last]
        assert whole in ([], [b"first"], [b"first", b"second"])
    assert whole == [b"first", b"second"]
