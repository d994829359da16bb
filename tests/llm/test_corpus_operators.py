"""Packing, token counts, SimHash, embeddings, sharding and URL rules against brute force."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from kestrel.llm import queries, simhash
from kestrel.llm.embedding_dups import NEEDED, cell_plan, embedding_components, sketch, unit
from kestrel.llm.packing import first_fit_decreasing, pack_pieces, tokenised_pieces
from kestrel.llm.pieces import PieceEncoder, encode_documents, tokenizer_path
from kestrel.llm.sharding import assign_shards, claim_slots
from kestrel.llm.url_filters import judge_urls
from kestrel.session import StepTables

from table_checks import tables

ENCODERS = {n: (PieceEncoder(tokenizer_path(n)), Tokenizer.from_file(tokenizer_path(n))) for n in ("word_bpe_49k.json", "byte_bpe_50k.json")}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"aBé'stİΣς.,!-_ 1½\t\n\x1c\u0301\u3000漢<|>", "<|endoftext|>", "  ", "the", "don't"]), max_size=30).map("".join), max_size=4))
def test_pieces_give_the_tokenizers_ids(texts):
    for encoder, tokenizer in ENCODERS.values():
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encode_documents(encoder, texts)]
        assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_round_trip(spark):
    path = tokenizer_path("word_bpe_49k.json")
    texts = {1: "one two three " * 900, 2: None, 3: "", 4: "short", 5: "<|endoftext|> again"}
    docs = spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id long, text string").withColumn("offset", F.lit("clash"))
    packed = pack_pieces(tokenised_pieces(docs, path, 2, capacity=64, documents_per_group=2), capacity=64).collect()
    tokenizer = ENCODERS["word_bpe_49k.json"][1]
    for doc_id, text in {**texts, None: "no id"}.items():
        pieces = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64
    assert tokenised_pieces(docs.limit(0), path, 2).count() == 0


@given(st.lists(st.integers(1, 50), max_size=60))
def test_first_fit_decreasing(sizes):
    bins, free = {}, []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins[i] = next((b for b, f in enumerate(free) if f >= sizes[i]), len(free))
        if bins[i] == len(free):
            free.append(50)
        free[bins[i]] -= sizes[i]
    assert first_fit_decreasing(np.array(sizes, np.int64), 50)[0].tolist() == [bins[i] for i in range(len(sizes))]


def test_token_counts_of_a_table(spark):
    tokenizer = ENCODERS["byte_bpe_50k.json"][1]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables('odd')}/documents.parquet").limit(60).collect()}
    rows = {r.doc_id: r for r in queries.token_counts(spark, tables("odd")).collect()}
    for doc_id, text in texts.items():
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (rows[doc_id].n_tokens, rows[doc_id].n_bytes, rows[doc_id].over_limit) == (n, len(text.encode()), n > 512)


@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=3))
def test_close_fingerprints_share_a_key(bits, flips):
    other = bits ^ sum(1 << b for b in flips)
    own = simhash.golay_keys(np.array([bits], np.uint64), near=False)[0]
    near = simhash.golay_keys(np.array([other], np.uint64), near=True)[0]
    assert set(own.tolist()) & set(near.tolist())


def test_fingerprint_keys_do_not_pass_through_the_driver(spark):
    known = spark.createDataFrame([(0, 1), (7, 2), (15, 3), (-1, 4)], "fingerprint long, first_id long")
    links = simhash.fingerprint_links(StepTables(spark, "test_links").write(known))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert {(r.src, r.dst) for r in links.collect()} == {(1, 2), (2, 3)}


def test_groups_of_fingerprints_do_not_pass_through_the_driver(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "one two three"), (3, "four")], "doc_id long, text string")
    found = simhash.simhash_components(docs)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(1, 1), (2, 1), (3, 3)}


def test_simhash_components(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(4, text), (2, text.upper()), (9, text.replace("word17 ", "")), (5, None), (6, " \n"), (7, "one"), (None, "one"), (7, "one"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    found = simhash.simhash_components(docs).collect()
    groups = {(r.doc_id, r.component_id) for r in found}
    assert len(found) == len(rows)
    distance = (simhash.fingerprint(text) ^ simhash.fingerprint(rows[2][1])).bit_count()
    assert groups == {(4, 2), (2, 2), (9, 2 if distance <= 3 else 9), (5, 5), (6, 5), (7, 7), (None, 7), (None, None)}
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def test_embedding_links_match_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((40, 64))
    vectors = np.repeat(centres, 5, axis=0) + random.standard_normal((200, 64)) * 0.12
    labels = [i % 2 for i in range(200)]
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(vectors)]
    rows += [(300, rows[0][1], 0), (301, [0.0] * 64, 0), (302, None, 0), (303, [float("nan")] * 64, 0), (304, rows[0][1], None), (305, [1.0], 0), (306, [None, 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_components(table, block_rows=30).collect()}
    units = np.array([*vectors, vectors[0]]) / np.linalg.norm([*vectors, vectors[0]], axis=1, keepdims=True)
    same = np.equal.outer([*labels, 0], [*labels, 0])
    links = ((units @ units.T >= 0.98) & same).sum(axis=1) - 1
    assert links.sum() > 20
    assert [found[i].n_links for i in [*range(200), 300]] == links.tolist()
    assert not found[300].kept and found[300].component_id == found[0].component_id
    assert all(found[i].n_links == 0 and found[i].kept for i in range(301, 307))
    assert embedding_components(table.limit(0)).count() == 0


def test_random_vectors_hardly_meet_and_close_ones_do():
    random = np.random.default_rng(3)
    for n in (2000, 20000):
        vectors = unit(random.standard_normal((n, 64)))
        noise = random.standard_normal((n, 64))
        noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
        close = 0.98 * vectors + np.sqrt(1 - 0.98**2) * unit(noise)
        plan = cell_plan(n, 0.98)
        cells, near = (sketch(v, plan, 0.98)[1] for v in (vectors, close))
        sizes = [np.unique(column, return_counts=True)[1] for column in cells.T]
        pairs = sum((s * (s - 1) // 2).sum() for s in sizes)
        assert pairs < 5 * n, "chance meetings don't grow with the number of vectors"
        assert ((cells == near).sum(axis=1) >= NEEDED).mean() > 0.995


def test_crowded_cells_are_shared_by_blocks(spark):
    random = np.random.default_rng(4)
    vectors = random.standard_normal(16) + random.standard_normal((300, 16)) * 0.1
    vectors = np.concatenate([vectors, vectors[:50] * 2])
    table = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    units = unit(vectors)
    links = (units @ units.T >= 0.98).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in embedding_components(table, block_rows=200).collect()}
    assert abs(np.array([found[i] for i in range(350)]) - links).sum() <= 0.001 * links.sum()


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = claim_slots(names, 5003), claim_slots(names[:-1], 5003)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * 5003
    rows = spark.range(1000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("key"), "id", F.lit("x").alias("shard"))
    placed = assign_shards(rows, "key", names, 5003)
    assert placed.columns == ["key", "id", "shard"] and placed.count() == 1000
    assert min(Counter(r.shard for r in placed.collect()).values()) > 50


def test_url_rules_match_brute_force(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("org", "/x/y", "allow"), ("b.c", "", "block"), ("b.c", "", "allow"), (None, "/", "block")]
    urls = ["http://a.ORG/x", "http://z.a.org/x/y?q", "https://a.org", "ftp://q.b.c#f", "http://bb.c/", "no scheme/org", None, "", "http://a.org/x", "x://y://org/z"]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0]), (None, urls[0])], "page_id long, url string")

    def expected(url):
        host, path = "", ""
        if url and "://" in url:
            rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
            host, slash, path = rest.partition("/")
            host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if h and ("." + host).endswith("." + h) and path.startswith(p)]
        return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")

    judged = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judged.collect())
    assert got == Counter((i, *expected(u)) for i, u in [*enumerate(urls), (0, urls[0]), (None, urls[0])])
