"""Token alignment, URL verdicts and hard negatives against brute force. All texts, URLs and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewal_radar.llm import hard_negatives, token_alignment, url_rules

TEXTS = [
    "The harbour was quiet, and the boats lay close together.", "The harbour was quiet, and the boats lay close together.", "THE boats  lay\n\n  still ",
    "x▁y", "<s> </s> <|endoftext|>", "日本語 テスト　x", "é é 🎉🎉 ok", "don't 'll x's", " ", "  ", "a ", "\x00 a\x1c b", "", None, "<0x41> ab",
]  # "▁" is how the second vocabulary writes a space, so that text doesn't come back whole


def _files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _spans(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends], ends))


def _whole_text_alignment(texts: list[str | None]) -> list[tuple]:
    """Each text encoded as a whole, and every pair of tokens compared."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(_files()[0]), SentencePieceProcessor(model_file=_files()[1])
    first.encode_special_tokens = True
    letters, found = token_alignment.byte_letters(), []
    for text in texts:
        links, groups, a, b = [], [], [], []
        if text:
            encoded, ids = first.encode(" " + text, add_special_tokens=False), second.encode(text)
            one = [bytes(letters[c] for c in t) for t in encoded.tokens]
            other = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids]
            if b"".join(one) == b"".join(other) == (" " + text).encode():
                a, b = list(zip(encoded.ids, _spans(one))), list(zip(ids, _spans(other)))
                links = [(i, j) for i, (s, e) in a for j, (t, f) in b if s < f and t < e]
                cuts = sorted({e for _, (_, e) in a} & {e for _, (_, e) in b})
                for low, high in zip([0, *cuts], cuts):
                    groups.append("|".join(",".join(str(i) for i, (s, _) in side if low <= s < high) for side in (a, b)))
        found.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    highest = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("chunk", [1 << 20, 8])
def test_alignment_equals_whole_texts_compared_token_by_token(spark, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK", chunk)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    rows = token_alignment.aligned_tokens(docs, *_files()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == _whole_text_alignment(TEXTS)
    assert token_alignment.aligned_tokens(docs.limit(0), *_files()).count() == 0


def test_long_texts_come_in_pieces(monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK", 10)
    pieces = list(token_alignment.text_parts("one two three four five six"))
    assert len(pieces) > 1 and "".join(p for piece in pieces for p in piece) == " one two three four five six"


def test_listed_rules_take_hosts_with_subdomains_and_the_longest(spark):
    urls = {
        "https://EXAMPLE.org/es/1?x=/": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://a.b.example.org/en/12#top": ("a.b.example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "ftp://shop.com/de/": ("shop.com", "/de/", "com/de/", "block"),
        "shop.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    docs = spark.createDataFrame([(u, 1) for u in [*urls, None, *urls]], "url string, host int")
    rows = url_rules.judged_urls(docs, least_support=0.9).collect()
    assert len(rows) == 2 * len(urls) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls | {None: ("", "", None, "allow")}
    assert url_rules.judged_urls(docs.limit(0)).count() == 0


def test_mined_rules_judge_the_urls_that_no_listed_rule_covers(spark):
    listed = [f"http://{name}.bad{k}.com/casino/{k}" for k in range(40) for name in ("www", "m")] + [f"http://www.good{k}.com/news/{k}" for k in range(80)]
    rules = {f"bad{k}.com/": "block" for k in range(40)} | {f"good{k}.com/": "allow" for k in range(80)}
    other = ["http://elsewhere.net/casino/7", "http://elsewhere.net/news/7", "http://elsewhere.net/about"]
    hot = ["http://www.good1.com/news/1"] * 500  # one URL that occurs very often proves no more than another
    judged = url_rules.judged_urls(spark.createDataFrame([(u,) for u in listed + other + hot], "url string"), rules)
    found = {r.url: (r.verdict, r.confidence) for r in judged.where("rule IS NULL").collect()}
    assert found == {other[0]: ("block", 1.0), other[1]: ("allow", 1.0), other[2]: ("allow", None)}


def test_mined_rules_have_their_true_support_and_confidence(spark):
    examples = [(["a", "b", f"x{k}"], "block" if k < 9 else "allow") for k in range(10)] + [(["a", f"y{k}"], "allow") for k in range(10)]
    rules = url_rules.mined_rules(spark.createDataFrame(examples, "tokens array<string>, verdict string"), 0.2, 0.8)
    found = sorted((tuple(r.tokens), r.token, r.verdict, round(r.confidence, 6), round(r.support, 6)) for r in rules.collect())
    assert found == [(("a", "b"), "b", "block", 0.9, 0.45), (("b",), "b", "block", 0.9, 0.45)]


def _negatives_by_brute_force(rows: list[tuple]) -> set[tuple]:
    rows = [(i, label, np.floor(256 * np.array(v, dtype=float))) for i, label, v in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        order = sorted(((-int(v @ vector), i, other) for i, other, v in rows))
        for score, positive, _ in [r for r in order if r[2] == label and r[1] != anchor][:5]:
            near = [(i, -s) for s, i, other in order if other != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            found |= {(anchor, positive, k, i, -score, s) for k, (i, s) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("block, dimensions", [(16_384, 8), (64, 3)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block, dimensions):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    random = np.random.default_rng(5)
    rows = [(i, i % 3, random.normal(size=dimensions).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[11][2]) for i in range(60)]  # many equal scores
    rows += [(500, None, rows[0][2]), (510, 1, None), (520, 1, []), (530, 1, [1.0, None, 1.0]), (540, 1, [float("nan")] * 3), (550, 1, [float("inf")] * 3)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _negatives_by_brute_force(rows)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_sorted_access_stops_at_the_threshold(monkeypatch):
    """In two dimensions a few steps settle the result, and most rows are never scored."""
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 8)
    vectors = np.floor(np.random.default_rng(1).normal(size=(5000, 2)) * 1000)
    lists = hard_negatives.sorted_lists(np.arange(5000), np.ones(5000, np.int64), vectors)
    search = hard_negatives.Search(np.array([-1]), np.array([1]), np.array([[3.0, -2.0]]), np.array([-np.inf]), np.array([np.inf]), True, 5)
    scored, score = [], search._score
    monkeypatch.setattr(search, "_score", lambda some, scores, *rest: (scored.append(scores.shape[1]), score(some, scores, *rest)))
    search.read(lists)
    assert sum(scored) < 2500
    assert search.scores[0].tolist() == np.sort(vectors @ [3.0, -2.0])[::-1][:5].tolist()
