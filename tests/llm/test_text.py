"""Tokenizers, fingerprints, secrets and text models against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
import zlib
from functools import cache

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import jobs, pieces, ranking, secret_scan, simhash, tokenfiles, toxicity
from starloom.session import scratch_dir
from tests.support import data_dir

ODD_TEXTS = [
    None, "", " ", "a", "a ", " a", "a  b", "  a   b  ", "▁", "a▁b", "a ▁ b", "tab\tand\nline\r\n", "ÄÖ ß é é", "日本語 テキスト",
    " no break\x1c", "x" * 5000, "word " * 3000, "word " * 3000, "<s> </s> <|endoftext|> <unk>", "it's We'LL 12345", "<|ENDOFTEXT|> A", "End. Mid, x_, 7. é, %%%, a.b. ..., ², J̌,. IT'S. ǅ İx, ", "🙂🙃 👩‍👩‍👧", "\0",
]


def _documents(spark, texts=ODD_TEXTS, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "kept") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def model():
    return jobs.model_file("piece_bpe_32k.model")


def test_pieces_equal_the_library_and_decode(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = _documents(spark).select("*", pieces.encode("text", model).alias("found"))
    for row in docs.select("*", pieces.decode("found", model).alias("back")).collect():
        assert row.found == library.encode(row.text or ""), repr(row.text)
        assert row.back == library.decode(row.found)
        assert row.ids == "kept"
    assert docs.limit(0).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab ▁é\n\t 日1'.")))
def test_marked_words_segment_like_whole_texts(text):
    library = _library()
    marker = [library.piece_to_id("▁")]
    found = [i for word in pieces.marked_words(text) for i in (library.encode(word) if word else marker)]
    assert found == library.encode(text)


@cache
def _library():
    return sentencepiece.SentencePieceProcessor(model_proto=jobs.model_file("piece_bpe_32k.model"))


def test_token_files_hold_what_the_tokenizer_gives(spark):
    content = jobs.model_file("word_bpe_49k.json").decode()
    library = tokenizers.Tokenizer.from_str(content)
    folder = scratch_dir(spark, "token-test")
    ids = [None, *range(len(ODD_TEXTS) - 1, 0, -1)]
    tokenfiles.write_token_files(_documents(spark, ids=ids).repartition(3), "doc_id", "text", content, 2, folder)
    rows = {r.key: r for r in tokenfiles.read_token_files(spark, folder).collect()}
    start = 0
    for key, text in sorted(zip(ids, ODD_TEXTS, strict=True), key=lambda x: (x[0] is not None, x[0])):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (rows[key].start, rows[key].n_tokens) == (start, len(want)), repr(text)
        assert rows[key].ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


@cache
def _word_rules():
    content = jobs.model_file("word_bpe_49k.json").decode()
    rules = tokenfiles.WordRules(content)
    return rules, tokenfiles.TextIds(rules, tokenfiles._encoder(rules, "<u4"), limit=500)


def _assert_tokens_of_words(texts):
    rules, table = _word_rules()
    for text, ids in zip(texts, table.join(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == rules.words.encode(text, add_special_tokens=False).ids, repr(text)


def test_letters_that_become_several_characters_keep_their_ids():
    # Letters that the tokenizer turns into a letter and an accent: alone, in a word, before punctuation.
    several = [chr(c) for c in range(0x80, 0x30000) if not 0xD800 <= c < 0xE000 and len(unicodedata.normalize("NFC", chr(c)).lower()) > 1]
    assert len(several) > 50
    words = ["कड़", "क़", "שׁלום", "DENİZLİ, TÜRKİYE", "पहाड़, x"]
    _assert_tokens_of_words([*words, *several, *[f"ab{c}cd {c}{c}, x{c}. {c}'s {c}1, end" for c in several]])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text() | st.text(st.sampled_from("aZéİß'’,.!=<9²\u0301\u0338\u00a0\x1c \n_дΣڑक़")), max_size=4))
def test_words_of_any_text_have_the_ids_of_the_whole(texts):
    _assert_tokens_of_words(texts)


def test_a_tokenizer_that_looks_beyond_words_is_refused():
    with pytest.raises(ValueError, match="beside"):
        tokenfiles.WordRules(jobs.model_file("byte_bpe_50k.json").decode())


def test_token_files_of_no_documents(spark):
    folder = scratch_dir(spark, "token-test")
    content = jobs.model_file("word_bpe_49k.json").decode()
    tokenfiles.write_token_files(_documents(spark).limit(0), "doc_id", "text", content, 2, folder)
    assert tokenfiles.read_token_files(spark, folder).count() == 0


def _plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", lower) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version(spark):
    for row in _documents(spark).select("text", simhash.fingerprint("text").alias("p")).collect():
        assert row.p & (1 << 64) - 1 == _plain_fingerprint(row.text), repr(row.text)


@pytest.mark.parametrize("cell", [16_384, 50])
def test_close_fingerprints_connect_like_all_pairs(spark, cell):
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 40, np.uint64)
    # Forty groups, one of them large, whose members differ from their centre in up to three bits.
    prints = {int(c) for c in centres}
    for i, centre in enumerate(centres):
        for _ in range(600 if i == 0 else 5):
            prints.add(int(centre) ^ sum(1 << int(b) for b in set(random.integers(0, 64, 3))))
    values = np.array(sorted(prints), np.uint64)
    root = np.arange(len(values))
    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ value) <= 4):
            root[root == root[j]] = root[i]
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "p long")
    found = simhash.connected_components(simhash.close_pairs(frame, "p", cell=cell), "a", "b").collect()
    component = {r.node: r.component for r in found}
    got = [component.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(got)) == len(set(root)) == len(set(zip(got, root, strict=True)))


def test_near_duplicates_take_the_smallest_id(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = _documents(spark, [text, text + " more", "something else", None, " ", None], [7, 3, 9, 5, 4, None])
    rows = simhash.near_duplicates(docs, "doc_id", "text").collect()
    assert sorted((str(r.doc_id), r.component_id) for r in rows) == [("3", 3), ("4", 4), ("5", 4), ("7", 3), ("9", 9), ("None", 4)]
    assert simhash.near_duplicates(docs.limit(0), "doc_id", "text").count() == 0


def test_secrets_are_found_and_masked(spark):
    model = secret_scan.train(secret_scan.example_findings(spark))
    # All of these credentials are made up for the test.
    aws, token = "AKIA" + "Q7RZ2MXW5KLT9BVD", hashlib.sha1(b"made up").hexdigest()
    checksum = hashlib.sha256(b"a file").hexdigest()
    texts = [f"before {aws} after {aws}", f'token = "{token}"', f"file sha256:{checksum}", "see /home/user/2024/report_final_07.txt", None, "", aws * 3000]
    docs = _documents(spark, texts)
    found = {(r.key, r.value, r.start) for r in secret_scan.find_secrets(docs, "doc_id", "text", model).where("key < 6").collect()}
    assert found == {(0, aws, 8), (0, aws, 35), (1, token, 10)}
    masked = {r.doc_id: r for r in secret_scan.redact(docs, "doc_id", "text", model).collect()}
    assert masked[0].text == "before [SECRET] after [SECRET]" and masked[1].text == 'token = "[SECRET]"'
    assert [masked[i].text for i in range(2, 6)] == texts[2:6] and len(masked) == len(texts) and masked[0].ids == "kept"


def test_a_secret_is_judged_at_each_of_its_places(spark):
    model = secret_scan.train(secret_scan.example_findings(spark))
    # The token is made up for the test.
    token = hashlib.sha1(b"made up too").hexdigest()
    docs = _documents(spark, [f'commit {token} was wrong, é token = "{token}" end', f"commit {token} was right"], [None, None])
    assert {(r.value, r.start) for r in secret_scan.find_secrets(docs, "doc_id", "text", model).collect()} == {(token, 8), (token, 71)}
    masked = {r.text for r in secret_scan.redact(docs, "doc_id", "text", model, mask="$1").collect()}
    assert masked == {'commit $1 was wrong, é token = "$1" end', f"commit {token} was right"}


def test_a_value_after_a_secrets_name_is_found_whatever_its_form(spark):
    model = secret_scan.train(secret_scan.example_findings(spark))
    # All of these credentials are made up for the test.
    lines = {
        "password=correcthorsebattery": "password=[SECRET]",
        "login with password=Tr0ub4dor&3, or ask": "login with password=[SECRET], or ask",
        'x = {"db_password": "two words, \\E", "user": "bob"}': 'x = {"db_password": "[SECRET]", "user": "bob"}',
        "API_KEY: qwmznxbvalskdjfhgpqo": "API_KEY: [SECRET]",
        "my_service_2024_eu_password=hunter2": "my_service_2024_eu_password=[SECRET]",
        "secrets:\n  token:\n    db_password: zebra9! zebra99": "secrets:\n  token:\n    db_password: [SECRET] zebra99",
        "password: required": "password: required",
        'password="" user="bob"': 'password="" user="bob"',
        "compass: north by west": "compass: north by west",
        'password="${DB_PASSWORD}"': 'password="${DB_PASSWORD}"',
        "postgres://admin:hunter2pw@db.example.com/orders": "postgres://admin:[SECRET]@db.example.com/orders",
        "url: https://bob:${GIT_PASSWORD}@git.example.com/x": "url: https://bob:${GIT_PASSWORD}@git.example.com/x",
        "see http://localhost:8080/a@b": "see http://localhost:8080/a@b",
        "Das Passwort: Sommer2024! gilt": "Das Passwort: [SECRET] gilt",
        "mot de passe : azerty1234": "mot de passe : [SECRET]",
        "La contraseña: gatito99 de Ana": "La contraseña: [SECRET] de Ana",
        "IBAN DE89370400440532013000": "IBAN DE89370400440532013000",
        "Konto FR7630006000011234567890189 bitte": "Konto FR7630006000011234567890189 bitte",
        "Password: forgotten again": "Password: forgotten again",
    }
    masked = secret_scan.redact(_documents(spark, list(lines)), "doc_id", "text", model).orderBy("doc_id").collect()
    assert [r.text for r in masked] == list(lines.values())


def test_masking_keeps_repeated_rows_and_columns_of_any_name(spark):
    model = secret_scan.train(secret_scan.example_findings(spark))
    # The password is made up for the test.
    rows = [(None, "password=zebra9zebra", 1, "x")] * 3 + [(1, None, 2, "y"), (1, "plain", 3, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int, `a.key` string")
    masked = secret_scan.redact(docs, "doc_id", "text", model)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect()), key=lambda r: r[2:]) == [(None, "password=[SECRET]", 1, "x")] * 3 + rows[3:]
    assert secret_scan.redact(docs.limit(0), "doc_id", "text", model).count() == 0
    assert secret_scan.find_secrets(docs.limit(0), "doc_id", "text", model).count() == 0


def test_quality_is_learned_for_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = jobs.score_quality(spark, folder).join(labels, "doc_id").where("held_out and quality is not null")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 <= right[1] <= right[2] <= 1


def test_quality_is_learned_from_every_label(spark):
    # Made-up texts: the 20 good ones among 12,000 bad ones have the largest hashes of all keys.
    order = spark.range(12_020).orderBy(F.xxhash64("id"), "id").collect()
    rows = [(r.id, "A calm and even sentence." if i >= 12_000 else "$$$$ 777 $$$$", int(i >= 12_000)) for i, r in enumerate(order)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = ranking.train(docs, docs.select("doc_id", "good"), "doc_id", "text", "good")
    scored = docs.select("good", (ranking.score("text", model) >= 0.3).cast("int").alias("found"))
    assert scored.where("good != found").count() == 0


def test_text_models_take_odd_texts_and_no_labels(spark):
    docs = _documents(spark)
    none = spark.createDataFrame([], "doc_id long, good int, bad boolean")
    model = ranking.train(docs, none, "doc_id", "text", "good")
    assert all(r.score >= 0.3 for r in docs.select(ranking.score("text", model).alias("score")).collect())
    chain = toxicity.train(docs, none, "doc_id", "text", ["bad"], kinds=True)
    assert docs.select(toxicity.chances("text", chain).alias("c")).where("c.bad between 0 and 1").count() == len(ODD_TEXTS)


def test_toxicity_is_learned_for_unseen_documents(spark):
    # Made-up texts: "zorgle" and its forms stand for insults.
    random = np.random.default_rng(1)
    rows = []
    for i in range(600):
        words = [f"w{n}" for n in random.integers(0, 300, 40)]
        if i % 4 == 0:
            words[5] = ("zorgle", "zorglest", "zorgling")[i // 4 % 3]
        rows.append((i, " ".join(words), i % 4 == 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude boolean")
    labels = docs.where("doc_id < 400").select("doc_id", "rude", F.col("rude").alias("toxic"))
    model = toxicity.train(docs, labels, "doc_id", "text", ["rude", "toxic"])
    unseen = docs.where("doc_id >= 400").select("rude", toxicity.chances("text", model).alias("chance"))
    assert unseen.where((F.col("chance.toxic") >= 0.5) != F.col("rude")).count() == 0


def test_kinds_of_toxic_texts_are_learned(spark):
    # Made-up texts: "zorgle" and "fribbet" stand for two kinds of insults.
    random = np.random.default_rng(2)
    rows = []
    for i in range(900):
        insult = {0: ["zorgle"], 1: ["fribbet"]}.get(i % 6, [])
        rows.append((i, " ".join([f"w{n}" for n in random.integers(0, 300, 40)] + insult), i % 6))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("kind") < 2).alias("toxic"))
    model = toxicity.train(docs, labels, "doc_id", "text", ["toxic"], kinds=True)
    unseen = docs.where("doc_id >= 600").select("kind", toxicity.chances("text", model).alias("c"))
    found = {(r.kind if r.kind < 2 else None, r.c.kind_1 >= 0.5, r.c.kind_2 >= 0.5, r.c.toxic >= 0.5) for r in unseen.collect()}
    assert found in ({(None, False, False, False), (a, True, False, True), (1 - a, False, True, True)} for a in (0, 1))


def test_toxicity_is_learned_from_part_of_the_labels(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out & F.col("toxic").isNotNull()), "doc_id", "text", ["toxic"], kinds=True)
    scored = docs.join(labels.where(held_out), "doc_id").select((F.col("toxic") == 1).alias("toxic"), (toxicity.chances("text", model)["toxic"] >= 0.5).alias("found"))
    counts = {(r.toxic, r.found): r["count"] for r in scored.where("toxic is not null").groupBy("toxic", "found").count().collect()}
    # Some insults of the held-out texts are too rare to learn from this many labels.
    assert counts[True, True] > 0.85 * (counts[True, True] + counts.get((True, False), 0))
    assert counts.get((False, True), 0) < 0.01 * counts[False, False]
