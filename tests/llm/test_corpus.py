"""Corpus operators against direct computations on small made-up tables, odd rows included.

All texts, addresses, numbers and keys here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from campuslens.llm import (
    decontamination,
    embeddings,
    factors,
    language,
    packing,
    personal,
    scoring,
    secrets,
    similarity,
    suffixes,
)
from campuslens.llm.common import span_text

SCHEMA = "doc_id long, text string, lang string, key long, content string, start int"


@pytest.fixture(scope="module", autouse=True)
def shared_folder(spark, tmp_path_factory):
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))


def table(spark, texts):
    """Documents numbered from 0, with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "xx", 7, "c", 1) for i, t in enumerate(texts)], SCHEMA)


def prose(seed, count, words=400):
    pick = random.Random(seed)
    known = ["".join(pick.choices("aeioulnrst", k=pick.randint(1, 8))) for _ in range(words)]
    return " ".join(pick.choices(known, k=count))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    words = base.split()
    edited = " ".join([*words[:150], "changed", *words[151:]])
    return [base, None, "", edited, base, prose(2, 90) + " " + " ".join(words[40:120]), "one", prose(3, 5000), " é ü\n"]


def removed(texts, split, window, join):
    first, results = {}, {}
    parts = [split((t or "").encode()) for t in texts]
    for i, p in enumerate(parts):
        for at in range(len(p) - window + 1):
            first.setdefault(tuple(p[at : at + window]), i)
    for i, p in enumerate(parts):
        gone = [False] * len(p)
        for at in range(len(p) - window + 1):
            if first[tuple(p[at : at + window])] < i:
                gone[at : at + window] = [True] * window
        kept = join([x for x, g in zip(p, gone, strict=True) if not g])
        results[i] = len(p), sum(gone), hashlib.sha256(kept).hexdigest()
    return results


def test_copied_passages_equal_a_direct_search(spark, texts):
    rows = factors.remove_copied_passages(table(spark, texts)).collect()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows}
    assert found == removed(texts, bytes.split, 50, b" ".join)
    assert found[4][1] == 300


def test_copied_strings_equal_a_direct_search(spark, texts):
    rows = suffixes.remove_copied_strings(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in rows} == removed(texts, list, 50, bytes)


def test_copied_strings_around_a_frequent_phrase(spark):
    phrase = "a phrase that many texts have in common"
    texts = [f"{prose(i % 7, 9)} {phrase} {prose(i % 5, 9)}" for i in range(60)]
    rows = suffixes.remove_copied_strings(table(spark, texts), bucket_rows=100, crowd=2).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in rows} == removed(texts, list, 50, bytes)


def test_copied_strings_store_less_than_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("campuslens.llm.common.shared_dir", lambda _: str(tmp_path))
    texts = [prose(i, 4000) for i in range(40)]
    suffixes.remove_copied_strings(table(spark, texts)).collect()
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert 0 < stored < sum(map(len, texts)) / 2


def test_blind_tries_order_and_group():
    pick = random.Random(5)
    for _ in range(50):
        strings = [bytes(pick.choices(b"ab", k=5)) for _ in range(pick.randint(1, 30))]
        groups = suffixes.blind_trie_groups(strings)
        assert [strings[g[0]] for g in groups] == sorted(set(strings))
        assert sorted(sum(groups, [])) == list(range(len(strings)))


def test_similar_documents(spark, texts):
    def grams(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in texts]
    links = [
        sum(i != j and bool(a & b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
        for i, a in enumerate(sets)
    ]
    rows = {r.doc_id: r for r in similarity.similar_documents(table(spark, texts)).collect()}
    assert [rows[i].n_links for i in range(len(texts))] == links
    assert [rows[i].class_id for i in (0, 3, 4, 1)] == [0, 0, 0, 1]


def test_packing_keeps_every_token_once_without_padding(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [*texts, "Don't ΑΣ x² ½a <|endoftext|> 12 á", "\x1c a\xa0b"]
    pieces = packing.pack(table(spark, odd), path).toPandas().sort_values(["doc_id", "start"])
    for i, text in enumerate(odd):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == i]
        assert own.length.sum() == len(ids)
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    sizes = pieces.groupby("sequence_id").length.sum()
    assert ((sizes & (sizes - 1)) == 0).all() and sizes.max() <= 2048


def test_secrets_and_their_ledger(spark):
    texts = ['é token = "abc123" x', "password: abc", None, "AKIA" + "Q7" * 8, 'é token = "abc123" x']
    docs = table(spark, texts)
    found = secrets.scan_versions(docs).select("doc_id", span_text(F.col("findings")).alias("spans"))
    assert dict(found.collect()) == {0: "assign:2:17", 1: "", 2: "", 3: "access:0:20", 4: "assign:2:17"}
    versions = docs.select(secrets.blob_id(F.coalesce("text", F.lit(""))).alias("blob_id"), "text")
    ledger = secrets.scan_blobs(versions)
    assert ledger.count() == 4
    # A content that the ledger holds isn't scanned again: here it remembers nothing found.
    known = ledger.withColumn("found", F.transform_values("found", lambda k, v: F.slice(v, 1, 0)))
    again = secrets.scan_versions(docs, ledger=known)
    assert again.where(F.size("findings") > 0).count() == 0


def test_secrets_ledger_keeps_earlier_contents_and_rules(spark, tmp_path):
    path = str(tmp_path / "ledger")
    old, new = table(spark, ["token = abcdef1", "plain"]), table(spark, ["plain", "token = zyxwvu9"])  # made-up secrets
    newer = (secrets.Rule("access", r"AKIA[A-Z0-9]{16,}", version=2), secrets.RULES[0])
    for docs, rules, contents, stored in ((old, secrets.RULES, 2, 2), (new, secrets.RULES, 3, 3), (new, secrets.RULES, 3, 3), (new, newer, 3, 5)):
        found = secrets.scan_and_store(docs, path, rules=rules)
        assert found.where(F.size("findings") > 0).count() == 1
        assert secrets.stored_ledger(spark, path).count() == contents
        assert spark.read.parquet(path).count() == stored
    sizes = [len(r.found) for r in secrets.stored_ledger(spark, path).collect()]
    assert sorted(sizes) == [5, 6, 6]


def test_personal_data_and_learnt_surroundings(spark):
    known = [f"{prose(i, 5)} dial home number +1 (555) 010-{1000 + i} please now" for i in range(30)]
    docs = table(spark, [*known, "dial home number 5550109999 please now", "mail é a.b@c.de", None, "1.2.3.400"])
    rows = {r.doc_id: r.spans for r in personal.find(docs).withColumn("spans", span_text(F.col("spans"))).collect()}
    assert rows[30] == "phone:17:27"
    assert rows[31] == "email:7:15" and rows[32] == rows[33] == ""
    clean = {r.doc_id: r.text for r in personal.redact(docs).collect()}
    assert clean[31] == "mail é <email>" and clean[32] is None and len(clean) == len(rows)


def test_personal_data_in_unseen_forms(spark):
    # All addresses and numbers are made up for the test.
    mails = [f"{prose(i, 4)} write to anna{i}@host{i}.com for more" for i in range(12)]
    phones = [f"{prose(i, 4)} home number +1 (555) 010-{1000 + i} {prose(50 + i, 4)}" for i in range(12)]
    ends = [f"{prose(i, 4)} reach me under eve{i}@host.org" for i in range(12)]
    new = ["Write to anna at host dot com for more", "home number X1234567 it is", "reach me under eve at host", "write to nobody"]
    docs = table(spark, [*new, *mails, *phones, *ends])
    clean = {r.doc_id: r.text for r in personal.redact(docs).collect()}
    assert [clean[i] for i in range(4)] == ["Write to <email> for more", "home number <phone> it is", "reach me under <email>", new[3]]
    assert len(clean) == 40


def test_languages_of_held_out_texts(spark):
    # Texts of a language share its words; the second language has other vowels.
    pick, known = random.Random(2), prose(1, 150).split()
    rows = [(i, " ".join(pick.choices(known, k=60)), "a") for i in range(20)]
    other = str.maketrans("aeiou", "xyzwq")
    rows += [(100 + i, " ".join(pick.choices(known, k=60)).translate(other), "b") for i in range(20)]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "12 !", "a")], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs, model).select("doc_id", "lang", "language.lang", "language.rejected").collect()
    assert all(truth == lang and not rejected for i, truth, lang, rejected in found if i < 500)
    assert [tuple(r)[2:] for r in sorted(found)[-2:]] == [("und", True)] * 2


def test_byte_model_is_a_distribution_and_base_scores_count_words(spark, texts):
    grams = scoring.contexts([b"abab", b"abc", b"b"] * 3)[0]
    levels = [scoring.summed(scoring.suffix(grams, k), np.ones(len(grams))) for k in range(1, scoring.DEPTH + 2)]
    model = scoring.ByteModel(levels)
    following = np.arange(256, dtype=np.uint64) | np.uint64(ord("a") << 8)
    assert (10 ** model.log10(following)).sum() == pytest.approx(1, abs=1e-3)
    rows = {r.doc_id: r for r in scoring.score(table(spark, texts), F.col("doc_id") != 4, common_words=10).collect()}
    trained = [w for i, t in enumerate(texts) if i != 4 for w in scoring.tokens((t or "").encode())]
    size = len(trained) + 0.5 * (len(set(trained)) + 1)
    expected = sum(np.log10((trained.count(w) + 0.5) / size) for w in scoring.tokens(texts[5].encode()))
    assert rows[5].base_score == pytest.approx(expected) and rows[1].n_tokens == 1


def test_benchmark_items_with_edits(spark):
    item = prose(9, 40)
    docs = table(spark, [prose(4, 50) + " " + item, item[:90] + "Z" + item[92:], prose(6, 200), None])
    bench = spark.createDataFrame([(3, item), (4, None)], "item_id long, text string")
    rows = {r.doc_id: r.leaks for r in decontamination.find_leaks(docs, bench).collect()}
    assert rows[0][0].distance == 0 and rows[0][0].end - rows[0][0].start == len(item)
    assert rows[1][0].distance == 2 and rows[2] == rows[3] == []


def test_byte_model_keeps_every_context_and_reads_across_words(spark, texts):
    shuffled = " ".join(sorted(texts[0].split()))
    docs = table(spark, [*texts, shuffled])
    rows = {few: {r.doc_id: r for r in scoring.score(docs, F.col("doc_id") < 8, common_grams=few).collect()} for few in (10, 10**6)}
    grams = scoring.contexts([(t or "").encode().lower() for t in texts[:8]])[0]
    model = scoring.ByteModel([scoring.summed(scoring.suffix(grams, k), np.ones(len(grams))) for k in range(1, scoring.DEPTH + 2)])
    for i, text in enumerate([*texts, shuffled]):
        expected = model.log10(scoring.contexts([(text or "").encode().lower()])[0]).sum()
        assert [rows[few][i].score for few in rows] == pytest.approx([expected] * 2)
    assert rows[10][9].base_score == pytest.approx(rows[10][0].base_score) and rows[10][9].score < rows[10][0].score


@pytest.mark.parametrize("size", [9, 60, 255, 394])
def test_benchmark_items_with_evenly_spread_edits(size):
    item = prose(size, 200)[:size]
    allowed = int(0.15 * size)
    changed = list(item)
    for i in range(allowed):  # corrupted on purpose
        changed[(2 * i + 1) * size // (2 * allowed)] = "#"
    missing = item[allowed:]
    found = decontamination.ItemIndex([(5, item)], 0.15).leaks(["".join(changed), None, "##" + missing])
    assert [[leak["distance"] for leak in leaks] for leaks in found] == [[allowed], [], [allowed]]


def test_embedding_links(spark):
    pick = np.random.default_rng(1)
    vectors = pick.standard_normal((60, 16))
    vectors[30:] = vectors[:30] + 0.02 * pick.standard_normal((30, 16))
    odd = [None, [0.0] * 16, [float("nan")] * 16, vectors[0].tolist()]
    rows = list(enumerate([*vectors.tolist(), *odd]))
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in (0, 1, 31, 60, 61, 62, 63)] == [2, 1, 1, 0, 0, 0, 2]
    assert [found[i].component_id for i in (30, 31, 63, 61)] == [0, 1, 0, 61]


def test_embeddings_of_several_lengths(spark):
    long, short = np.random.default_rng(2).standard_normal((5, 16)), np.random.default_rng(3).standard_normal(8)
    rows = list(enumerate([*long.tolist(), short.tolist(), short.tolist(), (1.001 * short + 0.001).tolist(), [1.0]]))
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id > 4} == {5: (2, 5), 6: (2, 5), 7: (2, 5), 8: (0, 8)}


def test_languages_without_labels_or_letters(spark):
    docs = table(spark, ["some text", "½ ² 12", None])
    for model in (language.train(docs.where("false")), language.train(docs.where("doc_id > 0"))):
        assert model is None
        rows = language.identify(docs, model).collect()
        assert [(r.language.lang, r.language.score, r.language.rejected) for r in rows] == [("und", 0.0, False)] * 3
    found = language.identify(docs, language.train(docs)).orderBy("doc_id").collect()
    assert [r.language.lang for r in found] == ["xx", "und", "und"]
    assert language.words_of("a½b ²c x") == ["a", "b", "c", "x"]


def test_a_full_word_cache_changes_no_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(n, 80) for n in range(12)]
    small, large = packing.WordTokenizer(path, cache_words=50), packing.WordTokenizer(path)
    assert [small.encode([t]) for t in texts] == [large.encode([t]) for t in texts]


def test_words_found_apart_have_the_ids_of_their_text():
    tokenizer = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(3)
    parts = ["a", "e\u0301", "\u00df", "\u03a3", "\u03c2", "\u0130", "\u0439", "\uac00", "5", "\u00b2", "'s", "...", ",", "?", "_", "\n", " ", "<|endoftext|>"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    whole = tokenizer.tokenizer.encode_batch_fast(odd, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(odd)] == [text.ids for text in whole]
    letters = " ".join(packing.LETTERS)
    assert tokenizer.plain.encode(letters).ids == tokenizer.tokenizer.encode(letters).ids


def test_tokenizer_gives_equal_ids_after_it_was_stored():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(4, 300), "", "one, two.  3,000 \u00e9t\u00e9?!"]
    tokenizer = packing.WordTokenizer(path)
    first = tokenizer.encode(texts)
    assert tokenizer.encode(texts) == first
    tokenizer.store()
    assert tokenizer.words == {"": b""}
    assert tokenizer.encode(texts) == first


def test_empty_tables(spark):
    empty = table(spark, ["x"]).where("doc_id < 0")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        factors.remove_copied_passages(empty),
        suffixes.remove_copied_strings(empty),
        similarity.similar_documents(empty),
        packing.pack(empty, path),
        secrets.scan_versions(empty),
        personal.find(empty),
        scoring.score(empty, F.lit(True)),
        embeddings.near_duplicates(empty.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))),
    ):
        assert result.count() == 0
