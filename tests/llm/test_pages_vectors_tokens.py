import gzip
import hashlib
import io
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from faultline.llm import token_counts, token_shards, url_filter, vector_search, warc
from faultline.llm.staging import Staging

PAGES = [
    (1, "https://Shop.CheapPills.example.com/buy/now?x=1", "cheap pills and more cheap pills"),
    (2, "http://gardening.example.com/cheap/", "gardening for all"),
    (3, "http://a.example.net/en/x", None),
    (4, "http://example.net", "x" * 2000),
    (5, "no scheme", "x" * 2000),
    (6, None, ""),
    (7, "http://example.com/de/a#b\nc", "x" * 2000),
]
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}


def test_url_verdicts(spark):
    table = spark.createDataFrame([(*row, "h") for row in PAGES], "page_id long, url string, html string, host string")
    rows = {row.page_id: row for row in url_filter.judged_urls(table, RULES).collect()}
    assert len(rows) == len(PAGES)
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("shop.cheappills.example.com", "/buy/now", None, "block")
    assert (rows[2].rule, rows[2].verdict) == (None, "allow")
    assert (rows[3].rule, rows[3].verdict) == ("example.net/en/", "allow")
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in (4, 5, 6, 7)] == [
        ("example.net", "", None), ("", "", None), ("", "", None), ("example.com", "/de/a", "example.com/de/")
    ]
    assert url_filter.judged_urls(table.limit(0), RULES).count() == 0


def test_words_of_the_path_decide(spark):
    # made-up addresses; a host of digits has no words of its own
    urls = [(i, f"http://casino{i}.example/roulette/{i}") for i in range(20)]
    urls += [(i, f"http://garden{i}.example/tomatoes/{i}") for i in range(20, 40)]
    urls += [(40, "http://192.0.2.7/Roulette/1"), (41, "http://192.0.2.7/tomatoes/1")]
    table = spark.createDataFrame([(*row, "garden") for row in urls], "page_id long, url string, html string")
    rows = {row.page_id: row.verdict for row in url_filter.judged_urls(table, RULES).collect()}
    assert (rows[40], rows[41]) == ("block", "allow")


def test_company_of_listed_words_decides(spark):
    # made-up addresses; "roulette" is on no list
    urls = [(i, f"http://casino-roulette.site{i}.example/") for i in range(20)]
    urls += [(i, f"http://garden-tomatoes.site{i}.example/") for i in range(20, 40)]
    urls += [(40, "http://roulette.example/"), (41, "http://tomatoes.example/"), (42, "http://casino.example/")]
    text = "casino roulette garden tomatoes site example"
    table = spark.createDataFrame([(*row, text) for row in urls], "page_id long, url string, html string")
    rows = {row.page_id: row for row in url_filter.judged_urls(table, RULES).collect()}
    assert [rows[i].verdict for i in (40, 41, 42)] == ["block", "allow", "block"]

    # the same model by hand
    seen = {True: Counter(url_filter.SEEDS), False: Counter()}
    hosts = Counter()
    for _, url in urls:
        words = re.findall("casino|roulette|garden|tomatoes|site|example", url)
        hosts["casino" in words] += 1
        seen["casino" in words].update(word for word in words if word != "casino")
    params = url_filter.UrlFilter()
    total = {kind: sum(count.values()) + params.buckets * params.smoothing for kind, count in seen.items()}
    for key, words in [(40, ["roulette", "example"]), (42, ["casino", "example"])]:
        odds = math.log((hosts[True] + params.smoothing) / (hosts[False] + params.smoothing))
        for word in words:
            odds += math.log((seen[True][word] + params.smoothing) / total[True])
            odds -= math.log((seen[False][word] + params.smoothing) / total[False])
        assert rows[key].score == pytest.approx(1 / (1 + math.exp(-odds)))


def test_names_split_into_the_likeliest_words():
    costs = {"cheap": 3.0, "pills": 4.0, "heap": 3.5, "pill": 4.0}
    assert url_filter.split_name("cheappillsq", costs, 9.0, 24) == ["cheap", "pills", "q"]


def test_archives_round_trip(spark):
    table = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    rows = {row.page_id: row for row in warc.archived(table, Staging(spark, "test"), "2026-01-01T00:00:00Z").collect()}
    for key, _, html in PAGES:
        payload = (html or "").encode()
        assert (rows[key].payload_bytes, rows[key].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {key: row.refers_to for key, row in rows.items() if row.record_type == "revisit"} == {4: 7, 5: 7}
    assert warc.archived(table.limit(0), Staging(spark, "test"), "2026-01-01T00:00:00Z").count() == 0


def test_archives_keep_repeated_rows_and_null_ids(spark):
    large, other = "x" * 2000, "y" * 2000
    pages = [(1, "http://a/", large)] * 3 + [(2, "http://b/", large)] * 2 + [(None, "http://c/", large)]
    pages += [(None, "http://d/", other)] * 2 + [((1 << 60) + 1, "http://e/", "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    rows = warc.archived(table, Staging(spark, "test"), "2026-01-01T00:00:00Z").collect()
    found = Counter((row.page_id, row.url, row.record_type, row.refers_to) for row in rows)
    assert found == {
        (1, "http://a/", "revisit", 2): 3,
        (2, "http://b/", "response", None): 2,
        (None, "http://c/", "revisit", 2): 1,
        (None, "http://d/", "response", None): 2,
        ((1 << 60) + 1, "http://e/", "response", None): 1,
    }


def test_broken_archive_is_an_error():
    whole = warc.record(1, "http://a/", "2026-01-01T00:00:00Z", b"body\r\n\r\nmore", "0", None)
    assert [fields["warc-record-id"] for _, fields, _ in warc.records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(whole * 2))))] == ["<urn:page:1>"] * 2
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(whole[:-9])))


def test_headers_without_a_blank():
    foreign = b"WARC/1.0\r\nWARC-Type:response\r\nContent-Length:4\r\n\r\nbody\r\n\r\n"
    [(_, fields, content)] = warc.records(io.BytesIO(foreign))
    assert (fields["warc-type"], content) == ("response", b"body")


def test_cells_come_in_order():
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=6), rng.normal(size=4)
    cells = list(vector_search.cells_in_order(a, b))
    sums = [a[i] + b[j] for i, j in cells]
    assert len(set(cells)) == 24 and sums == sorted(sums, reverse=True)


def test_vector_search_recall_and_odd_vectors(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select("vec_id", "embedding").collect()
    good = {row.vec_id: np.array(row.embedding) for row in rows}
    good |= {-i: good[0] for i in range(1, 40)}  # copies, more than a result can show
    odd = [(9001, None), (9002, [0.0] * 64), (9003, [float("nan")] * 64), (9004, [None] + [1.0] * 63), (9005, [1.0])]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in good.items()] + odd, "vec_id long, embedding array<float>")
    found = {}
    for row in vector_search.nearest_neighbours(table, table.where("vec_id % 20 = 0 or vec_id > 9000")).orderBy("rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found.keys() == {k for k in good if k % 20 == 0}
    ids, matrix = np.array(list(good)), np.stack(list(good.values()))
    hits = 0
    for query, near in found.items():
        scores = matrix @ good[query]
        want = [int(ids[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert len(near) == 20
        hits += len(set(want) & set(near))
    assert hits / (20 * len(found)) >= 0.9
    assert found[0] == list(range(-39, -19))
    assert vector_search.nearest_neighbours(table.limit(0), table).count() == 0


def test_repeated_queries_are_searched_once(spark):
    vectors = np.random.default_rng(6).normal(size=(60, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    once = table.where("vec_id < 3")
    found = vector_search.nearest_neighbours(table, once.union(once)).orderBy("query_id", "rank").collect()
    assert found == vector_search.nearest_neighbours(table, once).orderBy("query_id", "rank").collect()
    assert len({(row.query_id, row.vec_id) for row in found}) == len(found) == 60


def fewest_tokens(word, scores, unknown):
    """Best (score, -tokens) over all divisions of a word, by recursion."""
    if not word:
        return 0.0, 0
    size = len(word[0].encode())
    rest = fewest_tokens(word[1:], scores, unknown)
    ways = [(rest[0] + unknown * size, rest[1] - size)]
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            rest = fewest_tokens(word[end:], scores, unknown)
            ways.append((rest[0] + scores[word[:end]], rest[1] - 1))
    return max(ways)


def test_token_counts_equal_full_search(spark):
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "▁ab", "bab", "é"]
    scores = {piece: -math.log(i + 2) for i, piece in enumerate(pieces)}
    words = ["a", "ab", "abab", "ababba", "b", "babé", "日b", "abc"]
    want = {w: -fewest_tokens("▁" + w, scores, min(scores.values()) - 10)[1] for w in words}
    assert token_counts.count_pieces(words * 2, scores) == want
    large = (1 << 60) + 1
    table = spark.createDataFrame([(large, "ab  abab\nab", 3), (None, None, 3), (2, "", 3)], "doc_id long, text string, id int")
    found = {row.doc_id: (row.n_words, row.n_tokens) for row in token_counts.token_counts(table, scores).collect()}
    assert found == {large: (3, 2 * want["ab"] + want["abab"]), None: (0, 0), 2: (0, 0)}


@pytest.mark.parametrize("n", [1, 2, 7, 64, 1000])
def test_slots_are_a_permutation(n):
    slots = token_shards.permuted(np.arange(n), n, 3)
    assert sorted(slots) == list(range(n))


def test_long_runs_of_blanks_are_encoded_apart(spark, monkeypatch):
    staging, shards = Staging(spark, "test"), token_shards.Shards(length=64, sequences=8)
    table = spark.createDataFrame([("a" + " " * 1_200_000 + "b",)], "text string")
    assert token_shards.write_shards(table, staging.folder("tokens"), staging, shards=shards).count() > 0
    monkeypatch.setattr(token_shards, "_LONG_BLANKS", re.compile(r"[^\S\x1c-\x1f]{3,}"))
    parts = list(token_shards.pieces("a    b\n\n\nc   "))
    assert parts == [("a", False), ("   ", True), (" b", False), ("\n\n", True), ("\nc", False), ("   ", True), ("", False)]


def test_shards_hold_all_texts(spark):
    import tiktoken

    texts = ["Some text, and more of it.", "", None, "ends <|endoftext|> here", "long " * 3000, "日本語"]
    shards = token_shards.Shards(length=64, sequences=8)
    staging = Staging(spark, "test")
    table = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    rows = token_shards.write_shards(table, staging.folder("tokens"), staging, shards=shards).orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(len(rows)))
    read = list(token_shards.read_from(list(dict.fromkeys(row.path for row in rows)), 0, shards))
    slots = token_shards.permuted(np.arange(len(rows)), len(rows), shards.key)
    tokens = np.concatenate([read[slot] for slot in slots]).tolist()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {token_shards.base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoder = tiktoken.Encoding("test", pat_str=token_shards.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = [token for text in texts for token in [*encoder.encode_ordinary(text or ""), shards.end_mark]]
    assert tokens[: len(want)] == want and set(tokens[len(want) :]) <= {shards.end_mark}
    assert np.array_equal(next(token_shards.read_from(list(dict.fromkeys(r.path for r in rows)), 11, shards)), read[11])


def test_stored_sequences_take_little_more_than_half_their_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(Staging, "drop", lambda *names: None)
    staging, shards = Staging(spark, "test"), token_shards.Shards()
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    n = token_shards.write_shards(docs, staging.folder("tokens"), staging).count()
    packed = staging.table("sequences").selectExpr("sum(length(tokens))").first()[0]
    assert 0 < packed < 0.6 * n * shards.stride
