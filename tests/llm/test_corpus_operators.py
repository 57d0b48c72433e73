"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexistaff.llm import (
    curve_neighbours, graph_dedup, language, license_scan, license_texts, mixing, packing, pseudonyms, shingle_join, token_counts, url_filter,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " \n\t", "one", "One  ONE one", "é ü\u00a0ñ 中文 😀\r\n x", "word " * 30_000, "a b c d e f", "A B\tC D E  F", "<|endoftext|> x"]


def _documents(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{k} string" for k in more)])).repartition(3)


def _similar_texts(seed=3, groups=12):
    pick, texts = random.Random(seed), []
    for _ in range(groups):
        base = [f"w{pick.randrange(900)}" for _ in range(pick.randrange(6, 120))]
        for _ in range(pick.randrange(1, 9)):
            copy = list(base)
            for _ in range(pick.randrange(0, 4)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(50)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("chunk_sets", [1_000, 3])
def test_near_duplicates_match_all_pairs(spark, chunk_sets):
    texts = ODD_TEXTS + _similar_texts()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(_documents(spark, texts), chunk_sets=chunk_sets).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicates_of_an_empty_table(spark):
    assert shingle_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tokens_match_the_tokenizer_and_sequences_join_up(spark):
    from tokenizers import Tokenizer

    texts = ODD_TEXTS + _similar_texts(groups=5)
    encoded = [e.ids for e in Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(_documents(spark, texts), TOKENIZER).collect()}
    assert counts == {i: (len((t or "").encode()), len(ids), len(ids) > 512) for i, (t, ids) in enumerate(zip(texts, encoded))}

    pieces = packing.pack(packing.tokenized_pieces(_documents(spark, texts), TOKENIZER).persist()).collect()
    for i, ids in enumerate(encoded):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert b"".join(bytes(p.ids) for p in own) == np.array([*ids, 0], "<u4").tobytes()
        assert all(p.length == 2048 for p in own[1:]) and len(own) == -(-(len(ids) + 1) // 2048)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048


def test_packing_plan_is_close_to_the_lower_bound():
    pick = np.random.default_rng(1)
    lengths, counts = np.unique(np.minimum(pick.lognormal(5.5, 1.2, 50_000).astype(int) + 1, 2048), return_counts=True)
    _, _, sequence, _ = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), 2048)
    assert sequence.max() < 1.01 * (lengths * counts).sum() / 2048


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["Mail ann.7@mail.example, card 4111 1111 1111 1111, +1 (555) 555-0100.", "ip 10.0.0.1 born 2001-02-28 ssn 123-45-6789", "DE89370400440532013000",
             "again ann.7@mail.example; 4111111111111112 and 2001-02-30 stay", "password=abc12345", None, "", "clean text, version 3.1"]
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(_documents(spark, texts), "key", replaced="n").collect()}
    assert [out[i].n for i in range(len(texts))] == [3, 3, 1, 3, 1, 0, 0, 0]
    mail = re.search(r"\S+@mail.example", out[0].text)[0]
    assert mail in out[3].text and "ann.7" not in out[0].text
    assert "4111111111111112 and 2001-02-30 stay" in out[3].text and [out[i].text for i in (5, 6, 7)] == texts[5:]
    card = re.search(r"card ([\d ]+)", out[0].text)[1]
    digits = [int(c) for c in card.replace(" ", "")]
    assert re.fullmatch(r"4\d{3} \d{4} \d{4} \d{4}", card) and sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    iban = out[2].text
    assert iban != texts[2] and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_printed_ibans_and_national_phones_are_replaced(spark):
    ibans = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "AT61 1904 3002 3457 3201", "NO93 8601 1117 947"]
    phones = ["(555) 555-0100", "555-555-0100", "1-555-555-0100", "555.555.0100", "555 555 0100", "030 12345678", "(030) 123456", "0171/2345678", "020 7946 0958", "01 23 45 67 89", "044 668 18 00"]
    stay = ["DE89 3704 0044 0532 0130 01", "rows 250 300 1000 400", "0.12 345 678", "ISBN 0-306-40615-2", "2024 100 200", "0306406152"]
    texts = [f"Pay {v} BANK 2024 now" for v in ibans] + [f"Call {v}, or mail." for v in phones] + stay
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(_documents(spark, texts), "key", replaced="n").collect()}
    shape = lambda t: re.sub("[0-9]", "0", t)
    for i, text in enumerate(texts[: len(ibans) + len(phones)]):
        assert out[i].n == 1 and out[i].text != text and shape(out[i].text) == shape(text), text
    assert out[0].text.replace(" ", "") == out[1].text.replace(" ", "")
    assert [out[i].text for i in range(len(texts) - len(stay), len(texts))] == stay


def test_address_pseudonyms_never_meet(spark):
    rows = spark.range(3000).select(F.concat(F.lit("10.0."), F.floor(F.col("id") / 250).cast("int"), F.lit("."), (F.col("id") % 250).cast("int")).alias("text"))
    assert pseudonyms.pseudonymize(rows, "key").distinct().count() == 3000


def test_source_mix_reaches_its_targets(spark):
    pick = random.Random(5)
    texts = [None, "", *("w " * pick.randrange(1, 900) for _ in range(400))]
    source = [pick.choice(["a", "b", "c", "small", None]) if i % 50 else "small" for i in range(len(texts))]
    source = ["a" if s == "small" and i % 50 else s for i, s in enumerate(source)]
    docs = _documents(spark, texts, source=source)
    rows = mixing.taken_words(mixing.mix_sources(docs)).collect()
    assert len(rows) == len(texts) and all(r.taken <= 3 * r["size"] for r in rows)
    taken, target = {}, {}
    for r in rows:
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS + 0.01 * target[s] for s in target)
    assert sorted(rows) == sorted(mixing.taken_words(mixing.mix_sources(docs)).collect())
    words = sum(len((r.text or "").split()) for r in mixing.mixed_documents(docs.dropDuplicates(["text"])).collect())
    again = mixing.taken_words(mixing.mix_sources(docs.dropDuplicates(["text"]))).agg(F.sum("taken")).first()[0]
    assert words == again


def test_mixed_texts_are_unbroken_passages(spark):
    sizes = [2_000, 700, 90, 1, 400, 3_000, 150]
    texts = [" ".join(f"d{i}w{j}" for j in range(size)) for i, size in enumerate(sizes)]
    docs = _documents(spark, texts, source=["a", "a", "b", "c", "c", "c", None])
    rows = mixing.mixed_documents(docs, block_words=64).collect()
    taken = {}
    for r in rows:
        words = [int(w.split("w")[1]) for w in r.text.split()]
        assert words == list(range(words[0], words[0] + len(words)))
        taken[r.source] = taken.get(r.source, 0) + len(words)
    plan = mixing.mix_sources(docs, block_words=64)
    assert taken == {r.source: r.taken for r in mixing.taken_words(plan).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    assert all(abs(taken[r.source] - r.target) <= 64 + 0.01 * r.target for r in plan.documents.select("source", "target").distinct().collect())


def test_repeated_rows_are_mixed_as_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "x")] * 6 + [(2, "f g h i " * 40, "y")], "doc_id long, text string, source string")
    rows = mixing.mixed_documents(docs, block_words=5).where("doc_id = 1").collect()
    assert len(rows) == 18 and {r.text for r in rows} == {"a b c d e"}


def test_permutation_is_one(spark):
    for size in (1, 2, 3, 7, 1000):
        got = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit("x")).alias("at")).collect()
        assert sorted(r["at"] for r in got) == list(range(size))


def test_urls_match_a_search_through_the_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    urls = [None, "", "x", "http://", "HTTP://WWW.Example.COM/en/x?y", "http://com", "http://a.com?/en/", "s://example.com/en/", "s://b.net/es", "s://b.net/es/#/", "s://notexample.com/en/", "s://org/es/"]
    want = [None, None, None, None, "www.example.com/en/", None, None, "example.com/en/", None, "net/es/", "com/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = sorted(url_filter.judge_urls(pages, rules).collect())
    verdict = {rule: v for v, rule in rules}
    assert [(r.rule, r.verdict) for r in rows] == [(w, verdict.get(w, "allow")) for w in want]


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("first"), F.xxhash64("id", F.lit(1)).alias("second"), (F.col("id") % 7 == 0).alias("listed")).persist()
    cascade, rows = url_filter.build_cascade(keys, "listed"), keys.toPandas()
    found = url_filter.is_listed(rows["first"].to_numpy().view(np.uint64), rows["second"].to_numpy().view(np.uint64), cascade)
    assert (found == rows["listed"].to_numpy()).all()


def test_licenses_are_found_in_any_spelling(spark):
    mit = "Copyright (c) 2020 Nobody\n\n" + license_texts.LICENSE_TEXTS["MIT"].upper().replace("LICENSE", "LICENCE").replace("\n\n", "\n * ")
    texts = [mit, "Some text.\nreleased under the MIT licence\nMore.", mit + " more", None, ""]
    rows = sorted(license_scan.scan_licenses(_documents(spark, texts)).collect())
    assert [(r.license, r.notices) for r in rows] == [("MIT", []), (None, ["MIT"]), (None, []), (None, []), (None, [])]


def test_entire_licenses_are_found_under_any_title(spark):
    mit, bsd = license_texts.LICENSE_TEXTS["MIT"], license_texts.LICENSE_TEXTS["BSD-2-Clause"]
    texts = [mit.split("\n\n", 1)[1], "The " + mit.replace("License\n", "License (MIT)\n", 1), "BSD 2-Clause License\n\n" + re.sub(r"(?m)^\d\.", "*", bsd), "MIT License"]
    want = ["MIT", "MIT", "BSD-2-Clause", None]
    for name, file in {"Apache-2.0": "Apache-2.0", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}.items():
        path = f"/usr/share/common-licenses/{file}"
        if os.path.exists(path):
            with open(path, encoding="utf-8") as text:
                texts.append(text.read())
            want.append(name)
    assert [r.license for r in sorted(license_scan.scan_licenses(_documents(spark, texts)).collect(), key=lambda r: r.doc_id)] == want


def test_language_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97 and not found["rejected"].any()
    odd = sorted(language.identify(_documents(spark, [None, "", "12 !?"]), model).collect())
    assert all(r.lang_pred == "und" and r.rejected for r in odd)


def test_only_long_texts_are_rejected_by_distance(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    short = ["A.", "Re.", "Éaux.", "In. The.", "Qx zj."]
    unknown = ["Съешь же ещё этих мягких французских булок да выпей чаю. " * 5, "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏" * 5]
    found = sorted(language.identify(_documents(spark, short + unknown), language.train(docs)).collect())
    assert [r.rejected for r in found] == [False] * len(short) + [True] * len(unknown)


def _vectors(spark):
    pick = np.random.default_rng(2)
    x = pick.standard_normal((1500, 16))
    x[:300] = x[0] + 0.15 * pick.standard_normal((300, 16))
    rows = [(i, v.tolist(), i % 2 if i >= 300 else 0) for i, v in enumerate(x)]
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, x[0].tolist(), None)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)


@pytest.mark.parametrize("shard_vectors", [8192, 300])
def test_embedding_links_match_all_pairs(spark, shard_vectors):
    x, table = _vectors(spark)
    got = {r.vec_id: r for r in graph_dedup.near_duplicate_vectors(table, shard_vectors=shard_vectors).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([i % 2 if i >= 300 else 0 for i in range(len(x))])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    np.fill_diagonal(links, False)
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links.sum(1)).all() and found.sum() >= 0.98 * links.sum()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(2000, 2004))


def test_nearest_vectors_reach_the_wanted_recall(spark):
    x, table = _vectors(spark)
    rows = curve_neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, block_vectors=64).toPandas()
    hits = 0
    for query, own in rows.groupby("query_id"):
        far = np.linalg.norm(np.vstack([x, x[0]]) - (x[query] if query < len(x) else x[0]), axis=1)
        ids = np.append(np.arange(len(x)), 2003)
        order = [i for i in np.lexsort((ids, far)) if ids[i] != query][:10]
        hits += len(set(ids[order]) & set(own["vec_id"]))
        assert list(own.sort_values("rank")["score"]) == sorted(own["score"]) and len(own) == 10
    assert hits >= 0.9 * len(rows)


def test_a_short_last_block_yields_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(curve_neighbours, "_reach", lambda *_: (1, 0))
    x = np.random.default_rng(4).standard_normal((2 * 64 + 5, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    counts = curve_neighbours.nearest_vectors(table, F.lit(True), block_vectors=64).groupBy("query_id").count().collect()
    assert len(counts) == len(x) and all(r["count"] == 10 for r in counts)


def test_checksum_of_ids_is_that_of_their_bytes(spark):
    row = packing.tokenized_pieces(_documents(spark, ["a b"]), TOKENIZER).select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.ids))
