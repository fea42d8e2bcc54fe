"""Sharding, mixing, URL rules, web-archive records and the pipeline on small tables."""

from __future__ import annotations

import gzip
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chatpulse.llm.mixing import mix_sources, repeat_rows
from chatpulse.llm.sharding import assign_shards, numbering_bucket, row_at_position, shuffled_position
from chatpulse.llm.url_filter import UrlRule, judge_urls, site_rule, word_rule
from chatpulse.llm.warc import derive, derive_records, digest, page_links, page_title, plain_text


@pytest.mark.parametrize("n", [1, 2, 3, 10, 101, 5000])
def test_shuffle_is_a_permutation_with_an_inverse(spark, n):
    place = shuffled_position(F.col("id"), n, seed=4)
    rows = spark.range(n).select("id", place.alias("place")).withColumn("back", row_at_position(F.col("place"), n, 4)).collect()
    assert sorted(r["place"] for r in rows) == list(range(n))
    assert all(r["id"] == r["back"] for r in rows)


def test_shards_are_equal_and_slots_gapless(spark):
    ids = [*range(95), 7, 7, None, None]
    rows = spark.createDataFrame([(i, "x") for i in ids], "id long, shard string")
    dealt = assign_shards(rows, "id", 10)
    slots = defaultdict(list)
    for r in dealt.collect():
        slots[r["shard"]].append(r["slot"])
    assert sum(map(len, slots.values())) == len(ids) and len(slots) == 10
    assert all(sorted(s) == list(range(len(s))) and len(s) in (9, 10) for s in slots.values())
    assert sorted(map(str, dealt.collect())) == sorted(map(str, assign_shards(rows.repartition(5), "id", 10).collect()))
    assert assign_shards(rows.limit(0), "id", 10).isEmpty()


def test_rows_of_one_key_are_numbered_in_many_buckets(spark):
    # A bucket is numbered by one task, so a key of a third of all rows must not have a single one.
    rows = spark.range(3000).select(F.lit(None).cast("long").alias("id"), F.col("id").cast("string").alias("text"))
    widest = rows.select(numbering_bucket(rows, "id").alias("b")).groupBy("b").count().agg(F.max("count")).first()[0]
    assert widest < 10
    assert assign_shards(rows, "id", 7).select("row_number").distinct().count() == 3000


def test_mix_comes_near_its_targets(spark):
    sizes = {"a": [5] * 300, "b": [1, 2, 3] * 20, None: [7] * 40 + [None]}
    rows = [(i, s, n) for s, all_sizes in sizes.items() for i, n in enumerate(all_sizes)]
    mixed = mix_sources(spark.createDataFrame(rows, "id long, source string, n long"), "source", "n", [3, 1, 2], share=1.5)
    taken, target = Counter(), {}
    for r in mixed.collect():
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * (r["n"] or 0)
        target[r["source"]] = r["target"]
    total = sum(n or 0 for _, _, n in rows)
    # b and the unnamed source reach twice their size; a takes the rest.
    assert target == pytest.approx({"b": 240, None: 560, "a": 1.5 * total - 800})
    assert all(abs(taken[s] - target[s]) <= 8 for s in sizes)
    assert repeat_rows(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_columns_named_like_added_ones_are_kept(spark):
    names = ["score", "lang_pred", "source_size", "target", "copies", "_size", "_words", "key", "doc"]
    rows = [(i, f"{'abc' if i % 2 else 'xyz'} " * (i + 1), "xy"[i % 2], "s", *names) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each, corpus_pipeline.weighted_mix):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert {tuple(r) for r in left.collect()} <= {*rows} and not left.isEmpty()
    mixed = mix_sources(docs.withColumn("copies", F.lit(5)), "source", "doc_id", [1])
    assert mixed.columns == [*(c for c in docs.columns if c not in names[2:5]), *names[2:5]]
    assert {r["copies"] for r in mixed.collect()} <= {0, 1}


def test_url_rules_match_a_plain_check(spark):
    sites = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/a": "block"}
    urls = [
        "http://Example.COM/en/x?q=1", "https://www.example.com/en/", "https://x.example.com/EN/", "http://com/", "http://a.com",
        "http://a.net/abc#z", "http://a.net/b", "http://notexample.com/en/", "http://casino.org/", "http://mycasino.org/", "plain", "", None,
    ]
    rules = [*(site_rule(s, v) for s, v in sites.items()), word_rule("casino", "block")]
    judged = judge_urls(spark.createDataFrame([(u, "x") for u in [*urls, *urls]], "url string, token string"), "url", rules).collect()
    assert len(judged) == 2 * len(urls)
    for r in judged:
        fits = []
        for site in sites:
            host, _, path = site.partition("/")
            if (r["host"] == host or r["host"].endswith("." + host)) and r["path"].startswith("/" + path):
                fits.append(site)
        best = max(fits, key=len, default="casino" if r["url"] == "http://casino.org/" else None)
        assert r["rule"] == best
        assert r["verdict"] == {**sites, "casino": "block"}.get(best, "allow")
    with pytest.raises(ValueError):
        site_rule("é", "block")
    assert isinstance(rules[0], UrlRule)


def test_archive_records_name_their_response(spark):
    page = "<html><head><title>T &amp; t</title></head><body><p>One <b>two</b></p><script>no</script><a href='/x'>three</a></body></html>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Made-Up: yes\r\n\r\n{page}".encode()
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    rows = [("<r1>", "http://h/a", "2026-01-01T00:00:00Z", "sha1:x", http), ("<r2>", None, None, None, image), ("<r3>", None, None, None, None)]
    kind = "record_id string, target_uri string, date string, payload_digest string, http binary"
    made = derive_records(spark.createDataFrame(rows, kind)).collect()
    by = {(r["refers_to"], r["record_type"]): r for r in made}
    assert set(by) == {("<r1>", "metadata"), ("<r1>", "conversion"), ("<r2>", "metadata"), ("<r3>", "metadata"), ("<r3>", "conversion")}
    text, about = by["<r1>", "conversion"], by["<r1>", "metadata"]
    assert text["block"] == "One two\nthree" == plain_text(page)
    assert "WARC-Refers-To: <r1>\r\n" in text["header"] and "WARC-Refers-To-Payload-Digest: sha1:x\r\n" in text["header"]
    assert text["block_digest"] == digest(text["block"].encode())
    assert all(line in about["block"].split("\r\n") for line in ("http-X-Made-Up: yes", "title: T & t", "outlink: http://h/x"))


def test_pages_that_close_nothing_are_read_once():
    # Made-up broken pages: elements, comments, tags and quotes without an end.
    assert plain_text("a<script>b<p>c<!-- d<br>e") == "ab\nce"  # an open comment ends like a tag
    assert plain_text("a<!-- <p> -->b<STYLE>x</style >c<header>d</header>e < f > g") == "a b c\nd\ne < f > g"
    assert [*page_links("<a class=x href=/1>1</a><a href='2>3'><a name=y><a\nHREF = \"&amp;\"><b href=no><a href=>")] == ["/1", "2>3", "&"]
    assert page_title("<title>one") is None and page_title("<title x> a\n&lt; </title>") == "a <"

    def seconds(page: str) -> float:
        start = time.process_time()
        plain_text(page), page_title(page), [*page_links(page)]
        return time.process_time() - start

    for part in ("<script>", "<!--", "<a ", "<title>", "<", "</p", " href=", "<head x"):
        assert seconds(part * 100_000) < 5  # a scan to the end from each of them would take minutes


def test_archive_bodies_are_unpacked():
    page = b"<p>One</p><p>two</p>" * 9
    raw = zlib.compress(page)[2:-4]
    chunked = lambda b: b"%x;a=b\r\n%b\r\n%X\r\n%b\r\n0\r\n\r\n" % (11, b[:11], len(b) - 11, b[11:])
    chunks, gz = "Transfer-Encoding: chunked", "Content-Encoding: gzip"
    deflate, brotli = "Content-Encoding: deflate", "Content-Encoding: br"

    def texts(body, *headers):
        http = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
        made = derive({"record_id": "r", "target_uri": None, "date": None, "payload_digest": None, "http": http})
        return [r[-1] for r in made if r[0] == "conversion"]

    whole = [plain_text(page.decode())]
    packed = gzip.compress(page)
    assert texts(chunked(page), chunks) == texts(chunked(packed), chunks, gz) == texts(packed, gz) == whole
    assert texts(zlib.compress(page), deflate) == texts(raw, deflate) == texts(chunked(raw), deflate, chunks) == whole
    # Some archives unpack the body and keep the header.
    assert texts(page, chunks, gz) == texts(page, deflate) == texts(page, brotli) == whole
    # Deliberately broken or unknown packing.
    assert texts(packed[:-9], gz) == texts(chunked(page)[:-20], chunks) == texts(packed, brotli) == []


def test_repeated_and_null_ids_lose_no_clean_document(spark, scratch_dir):
    # Made-up texts: one benchmark passage, and documents that share an id or have none.
    passage = " ".join(f"p{k}" for k in range(12))
    spark.createDataFrame([("i", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, "a copy"), (2, "a copy"), (2, "clean"), (None, "a copy"), (3, passage), (3, "clean too"), (None, passage + " and many other words of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda stage: {tuple(r) for r in stage(spark, docs, scratch_dir).collect()}
    assert left(corpus_pipeline.one_of_each) == {*rows} - {(2, "a copy"), (None, "a copy")}
    assert left(corpus_pipeline.without_benchmarks) == {*rows} - {(3, passage), (None, passage + " and many other words of its own")}


def test_pipeline_keeps_columns_and_one_of_each_copy(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = corpus_pipeline.one_of_each(spark, docs, sf0001)
    assert kept.columns == docs.columns
    assert kept.select("text").distinct().count() == kept.count() < docs.count()
    shards = corpus_pipeline.run(spark, sf0001)
    assert shards.groupBy("shard", "slot").count().where("count > 1").isEmpty()
    assert shards.select("doc_id").distinct().join(kept, "doc_id", "left_anti").isEmpty()
