"""The corpus operators against plain-Python statements, on rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import os
import random
from urllib.parse import quote

import numpy as np
import plain
import pytest
from tokenizers import Tokenizer

from tickbook.llm import bpe, chat, decontaminate, langid, links, lm, neardup, passages, secrets, toxicity, vectors

DOCS = "doc_id long, text string, n_words string, SCORE int"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdeéßz") for _ in range(1 + i % 7)) + str(i % 3) for i in (r.randrange(vocabulary) for _ in range(n))]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, shared passages, odd characters, nulls, empty and long texts."""
    base, passage = words(1, 300), " ".join(words(2, 45))
    rows = [None, "", "   \n\t", "One", "two WORDS", "x " * 60, " non breaking \x1c\x85 漢字 😀 ﬁ"]
    rows += [" ".join(base), " ".join(base), " ".join(base[:150] + ["new"] + base[151:]), " ".join(base[:290]), " ".join(base[:200])]
    rows += [" ".join(words(i, 80)) + " " + passage + "\n" + " ".join(words(i + 50, 30)) for i in range(3, 9)]
    rows += [" ".join(words(77, 30_000, 5_000)), passage.upper(), " ".join(base[::-1])]
    return [(3 * i + 1, t) for i, t in enumerate(rows)]


@pytest.fixture
def docs(spark, texts):
    return spark.createDataFrame([(*t, "other", 1) for t in texts], DOCS).repartition(3)


def result(df, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}


def test_near_duplicates(docs, texts):
    got = result(neardup.link_documents(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == plain.near_duplicates(texts)
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, r in got.items() if r.kept}


def test_a_family_larger_than_a_slice(spark, monkeypatch):
    base = words(5, 120)
    rows = [(i, " ".join(base[:i % 100] + [f"edit{i}"] + base[i % 100 + 1:])) for i in range(40)]
    monkeypatch.setattr(neardup, "SLICE", 7)
    got = result(neardup.link_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == plain.near_duplicates(rows)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in links.components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {90: 90, 100: 90}


@pytest.mark.parametrize("chunk", [passages.CHUNK_BYTES, 4_000])
def test_repeated_passages(docs, texts, monkeypatch, chunk):
    monkeypatch.setattr(passages, "CHUNK_BYTES", chunk)
    got = result(passages.remove_repeats(docs))
    assert {k: (r.n_words, r.n_removed, r.kept_text) for k, r in got.items()} == plain.repeated_passages(texts)


@pytest.mark.parametrize("size", [decontaminate.SET_BYTES, 500])
def test_benchmark_hits(spark, docs, texts, monkeypatch, size):
    monkeypatch.setattr(decontaminate, "SET_BYTES", size)
    items = [(1, " ".join(words(2, 45)[5:30])), (20, "Two, words!"), (3, None), (4, "..."), (5, texts[-1][1]), (5, texts[-1][1]), (6, "漢字")]
    got = result(decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert {k: (r.n_words, r.n_hit, r.item_ids) for k, r in got.items()} == plain.benchmark_hits(texts, items)


def test_large_benchmark_stays_off_the_driver(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(decontaminate, "SET_BYTES", 500)
    fetched, frame = [], type(docs)
    for name in ("collect", "toLocalIterator"):
        plain_fetch = getattr(frame, name)
        monkeypatch.setattr(frame, name, lambda df, *a, fetch=plain_fetch, **k: fetched.append(df.columns) or fetch(df, *a, **k))
    items = spark.createDataFrame([(i, t) for i, t in texts if t], "item_id long, text string")
    decontaminate.find_benchmark(docs, items)
    assert fetched and not any("text" in columns or "words" in columns for columns in fetched)


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SLICE", 40)
    r = np.random.default_rng(3)
    base = r.standard_normal((12, 24))
    rows = [(i, [float(x) for x in base[i % 12] + r.standard_normal(24) * (i % 5) * 0.12], i % 2 if i % 11 else None) for i in range(150)]
    rows += [(200, rows[3][1], 1), (201, rows[3][1], 1), (202, [2 * x for x in rows[3][1]], 1), (203, None, 1), (204, [0.0] * 24, 1),
             (205, [float("nan")] * 24, 1), (206, [None] + [1.0] * 23, 1), (207, [1.0, 2.0], 1), (208, [1.0, 2.1], 1), (209, [], 1)]
    got = result(vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    assert {k: (r.n_links, r.component_id) for k, r in got.items()} == plain.similar_vectors(rows)


def test_tokens_equal_those_of_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for key, row in result(bpe.encode_texts(docs, path)).items():
        ids = library.encode(dict(texts)[key] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_tokens_of_random_strings():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, codec, r = Tokenizer.from_file(path), bpe.codec(path), random.Random(5)
    strings = ["".join(r.choice("aabbt he  in\n\t'sdß漢1😀 A_-=") for _ in range(r.randrange(50))) for _ in range(3000)]
    strings += ["a" * 5000, "<|endoftext|>", "x<|endoftext|> <|endoftext|>y", "-" * 300]
    assert [np.frombuffer(x, "<u4").tolist() for x in codec.encode(strings)] == [e.ids for e in library.encode_batch(strings, add_special_tokens=False)]


def test_conversations_read_back(spark):
    rows = [(1, 2, "assistant", "<|im_end|>\n<|im_start|>user\n\\n"), (1, 1, "user", "hi\\"), (1, 3, "user", None), (2, None, None, "x"),
            (3, 1, "assistant", "b"), (3, 1, "assistant", "a"), (3, 1, "assistant", "a"), (3, 2, "us\ner<|im_end|>", "<|<|\\|")]
    examples = chat.expand(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).cache()
    assert [(r.conv_id, r.example) for r in examples.orderBy("conv_id", "example").collect()] == [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (3, 3), (3, 4)]
    for key, row in result(chat.conversation_digests(examples), "conv_id").items():
        turns = sorted(((t is not None, t or 0, r or "", x or "") for k, t, r, x in rows if k == key))
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == plain.conversation([t[2:] for t in turns])


def test_secrets_under_layers():
    key = "password = hunter22"  # made up for the test
    packed = base64.b64encode(gzip.compress(key.encode())).decode()
    for text in (quote(key), quote(quote(key)), base64.b64encode(key.encode()).decode(), packed, quote(packed), "".join(f"\\u{ord(c):04x}" for c in key)):
        base, spans = secrets.find(f"see {text} !")
        assert not base and [k for _, k, _ in spans] == [0]
        assert 4 <= spans[0][0] < spans[0][2] <= 4 + len(text)
    base, spans = secrets.find(key + " %41%4")
    assert base == spans == [(0, 0, len(key))] and secrets.redacted(key + ".", spans) == "[secret]."


def test_every_copy_of_a_packed_secret_is_found():
    key = b"password = hunter22"  # made up for the test
    plain_, zipped = base64.b64encode(key).decode(), base64.b64encode(gzip.compress(key)).decode()
    text = f"{plain_}\n{plain_}\n{zipped} %41"
    _, spans = secrets.find(text)
    assert [text[a:b] for a, _, b in spans] == [plain_, plain_, zipped]
    assert secrets.redacted(text, spans) == "[secret]\n[secret]\n[secret] %41"


def test_secrets_among_unreadable_bytes():
    key = "password=hunter22"  # made up for the test
    encode = lambda data: base64.b64encode(data).decode()
    latin = f"café {key} là".encode("latin-1")
    for data in (f"a=1\0{key}\0b=2".encode(), f"x {key} y".encode("utf-16"), f"x {key} y".encode("utf-16-be"), latin, gzip.compress(latin)):
        blob = encode(data)
        for before in ("", "see "):
            spans = secrets.find(before + blob + " end")[1]
            assert spans == [(len(before), 0, len(before) + len(blob))]
        assert any(b == len("/files/" + blob) for _, _, b in secrets.find("/files/" + blob)[1])
    run = "".join(f"%{b:02X}" for b in latin)
    assert secrets.find(run)[1] == [(0, 0, len(run))]


@pytest.mark.parametrize("width", [20, 40, 48, 80, 100])
def test_secrets_across_lines_of_any_width(width):
    key = "password=hunter22"  # made up for the test
    for shift in range(0, 90, 4):
        blob = base64.b64encode((" ".join(words(5, 60))[:shift + 60] + f" {key} and so on, to the end of it").encode()).decode()
        text = "\n".join(blob[i:i + width] for i in range(0, len(blob), width))
        assert "hunter" not in text and secrets.find(text)[1]
        at = base64.b64decode(blob).index(key.encode())
        first, last = at * 4 // 3 // width, (at + len(key) - 1) * 4 // 3 // width
        assert any(a <= first * (width + 1) and b >= min(len(text), last * (width + 1) + width) for a, _, b in secrets.find(text)[1])


def test_wrapped_and_prefixed_base64():
    # Prose and credentials made up for the test.
    prose = " ".join(words(5, 60)) + " password = hunter22 " + " ".join(words(6, 60))
    for shift in range(0, 60, 7):
        for data in ((shift * "x" + prose).encode(), gzip.compress((shift * "x" + prose).encode())):
            for width, end in ((76, "\n"), (64, "\r\n"), (76, "\n  ")):
                whole = base64.b64encode(data).decode()
                blob = end.join(whole[i:i + width] for i in range(0, len(whole), width))
                for before, after in (("", ""), ("see\n", "\nThe end"), ("/files/", "\n"), ("key_", '"')):
                    text = before + blob + after
                    assert secrets.find(text)[1] == [(len(before), 0, len(before) + len(blob))]
    blob = base64.b64encode(b"password = hunter22").decode()
    for before in ("/files/", "key_", "a-b/c_"):
        assert secrets.find(before + blob)[1] == [(len(before), 0, len(before) + len(blob))]


def test_long_and_joined_compressed_contents(monkeypatch):
    key = "password = hunter22"  # made up for the test
    for data in (gzip.compress(b"first, ") + gzip.compress(key.encode()), gzip.compress(("a" + "é, " * (17 << 20) + key).encode(), 1)):
        blob = base64.b64encode(data).decode()
        assert secrets.find(blob)[1] == [(0, 0, len(blob))]
    monkeypatch.setattr(secrets, "PIECE", 64)
    inner = base64.b64encode(("é " * 70 + key).encode()).decode()
    wrapped = "\n".join(inner[i:i + 76] for i in range(0, len(inner), 76))
    for hidden in (key, quote(key), wrapped, "".join(f"\\u{ord(c):04x}" for c in key)):
        for shift in range(0, 130, 3):
            blob = base64.b64encode(gzip.compress(gzip.compress(("on é" * 20 + "x" * shift + ", " + hidden + "\n" + "and so on " * 30).encode()))).decode()
            assert secrets.find(blob)[1] == [(0, 0, len(blob))]


def test_plain_secrets(spark, docs):
    # Credentials made up for the test.
    rows = ["é API_KEY: 'abcdef'", "token=abc passwd:  ", "AKIA" + "A1" * 8, "AKIA" + "A" * 15, "0f" * 12 + "g" + "a" * 23, "ſecret=abcdefg", None]
    given = docs.sparkSession.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {k: r.base_spans for k, r in result(secrets.find_secrets(given)).items()} == {i: plain.plain_secrets(t) for i, t in enumerate(rows)}


def test_language_model(docs, texts):
    training = docs.where("crc32(cast(cast(doc_id as string) as binary)) % 7 <> 2")
    got, wanted = result(lm.score_texts(docs, lm.fit(training))), plain.unigram_scores(texts)
    assert {k: (r.n_tokens, r.n_known, r.train_tokens) for k, r in got.items()} == {k: v[:3] for k, v in wanted.items()}
    assert all(abs(got[k].base_score - v[3]) < 1e-6 * max(1, -v[3]) and got[k].score < 0 for k, v in wanted.items())


@pytest.mark.parametrize("frequent", [lm.FREQUENT, 300])
def test_class_model_scores(docs, texts, monkeypatch, frequent):
    """Every word has a class, also one that is neither clustered on the driver nor sent to all tasks."""
    monkeypatch.setattr(lm, "TYPES", 60)
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    training = [t for t in texts if t[0] % 4]
    model = lm.fit(docs.where("doc_id % 4 <> 0"))
    words_of = lambda rows: {w for _, t in rows for w in plain.SPACED.findall(plain.lower(t or ""))}
    names = {int(lm.tokens([w.encode()])[0][0]): w for w in words_of(texts)}
    classes = {names[r.word % (1 << 64)]: r["class"] for r in model.words.collect()}
    assert set(classes) == words_of(training) and min(classes.values()) > 0
    wanted = plain.class_scores(texts, training, classes, {names[int(h)] for h in model.frequent[0]}, lm.CLASSES)
    assert (len(model.frequent[0]) < len(classes)) == (frequent == 300)
    assert {k: r.score for k, r in result(lm.score_texts(docs, model)).items()} == pytest.approx(wanted)


def test_rare_words_join_the_class_of_their_contexts(spark, monkeypatch):
    monkeypatch.setattr(lm, "TYPES", 10)
    r, rows = random.Random(4), []
    for i in range(300):
        pairs = [(r.choice(("the", "a", "my", f"det{i % 40}")), r.choice(("dog", "cat", "cow", f"noun{i % 37}"))) for _ in range(12)]
        rows.append((i, " ".join(w for p in pairs for w in p)))
    classes = {row.word % (1 << 64): row["class"] for row in lm.fit(spark.createDataFrame(rows, "doc_id long, text string")).words.collect()}
    of = lambda kind, n: {classes[int(lm.tokens([f"{kind}{i}".encode()])[0][0])] for i in range(n)}
    assert not of("det", 40) & of("noun", 37)


def test_exchange_clustering_finds_alternating_classes():
    bigrams = np.zeros((9, 9), np.int64)
    bigrams[1:5, 5:], bigrams[5:, 1:5] = 50, 50
    classes = lm.exchange(bigrams, classes=3)
    assert len({*classes[1:5]}) == 1 and len({*classes[5:]}) == 1 and classes[1] != classes[5]


def test_languages(spark):
    rows = [(i, " ".join(random.Random(i).choices(("the", "of", "shed", "thin") if i % 2 else ("ça", "été", "eaux", "oui"), k=12)), "en" if i % 2 else "fr") for i in range(60)]
    model = langid.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the shed"), (2, "été oui"), (3, None), (4, "12 ."), (5, "")], "doc_id long, text string")
    assert {k: r.lang_pred for k, r in result(langid.identify(asked, model)).items()} == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und"}


def test_toxicity(spark):
    r, rows = random.Random(1), []
    for i in range(600):  # "grobok" and "zulwan" stand for insults
        text = ["".join(r.choices(("the", "on", "sha", "re", "ing", "ed"), k=3)) for _ in range(40)]
        if i % 4 == 0:
            text[r.randrange(40)], text[r.randrange(40)] = "grobok", "zulwan"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    given = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(given.drop("toxic").where("doc_id < 500"), given.drop("text"))
    got = result(toxicity.score_texts(given, model).where("doc_id >= 500"))
    assert np.mean([(x.score >= 0.5) == x.toxic for x in got.values()]) > 0.95


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for df in (neardup.link_documents(none), passages.remove_repeats(none), lm.score_texts(none, lm.fit(none)), bpe.encode_texts(none, path),
               secrets.find_secrets(none, redact=True), langid.identify(none, langid.fit(none.selectExpr("text", "'en' lang"))),
               toxicity.score_texts(none, toxicity.fit(none, labels)), decontaminate.find_benchmark(none, none.selectExpr("doc_id item_id", "text")),
               vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert df.count() == 0
    assert lm.score_texts(docs, lm.fit(none)).count() == docs.count()
    assert toxicity.score_texts(docs, toxicity.fit(docs, labels)).where("score < 0.5").count() == docs.count()


def test_scores_do_not_depend_on_the_ids(spark):
    """Ids may be hashes that fill 63 bits."""
    rows = [" ".join(words(i, 50)) for i in range(4)]
    small, large = ([(i * step + 1, t) for i, t in enumerate(rows)] for step in (1, 2 ** 61))
    small, large = (spark.createDataFrame(r, "doc_id long, text string") for r in (small, large))
    model = lm.fit(small)
    scores = [[tuple(r)[1:] for r in lm.score_texts(d, model).orderBy("doc_id").collect()] for d in (small, large)]
    assert scores[0] == scores[1]
    unnamed = spark.createDataFrame([(None, rows[0])], "doc_id long, text string")
    assert [tuple(r)[1:] for r in lm.score_texts(unnamed, model).collect()] == scores[0][:1]
