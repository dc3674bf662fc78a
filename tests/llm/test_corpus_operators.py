"""The corpus operators against brute force, on small rows made up for the tests."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    embeddings, mixing, packing, quality, repeated_text, secret_scan, sharding, text_arrays, token_counts, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, copy int, node string, id string"


def invented(rng, n):
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "é", "san"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a shared passage, a long text, empty and null ones."""
    rng = random.Random(3)
    base, passage, long = invented(rng, 150), invented(rng, 90), invented(rng, 9000)
    near = base.split()
    near[70] = "changed"
    out = [base, base, " ".join(near), None, None, "", " \n\t ", "one two", "word\nword\nother\n\nword", long, long + " end"]
    out += [f"{invented(rng, 40)} {passage} {invented(rng, 30)}" for _ in range(4)]
    out += [passage[:500] * 3, "a\x01b c\x01", "x" * 1000, "\x0b\x0c", "Ünïcode — “quotes” 'tis it's"]
    return out + [invented(rng, rng.randint(5, 120)) for _ in range(30)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns whose names the operators use themselves."""
    rows = [(i, t, [None, "en", "fr"][i % 3], f"src{i % 4}" if i % 5 else None, len(t or ""), 1, 2, "n", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint() if spark.sparkContext.getCheckpointDir() else spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_measures_equal_a_plain_count(documents, texts, empty):
    for r in quality.measure(documents).collect():
        t = texts[r["id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        )
    assert quality.supervise(quality.measure(empty), quality.default_rules()).count() == 0


def test_estimated_accuracies_separate_two_kinds_of_documents():
    patterns = [((1, 1, 0), 900), ((-1, 1, -1), 60), ((-1, 0, 0), 40)]
    odds, weight = quality.estimate_accuracies(patterns, 3)
    scores = [odds + sum(w[v] for w, v in zip(weight, votes)) for votes, _ in patterns]
    assert scores[0] > 0 > max(scores[1:])


def test_shards_are_even_and_slots_have_no_gaps(documents, empty):
    rows = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).alias("bytes"))
    rows = rows.where("bytes < 2000")
    made = sharding.kd_tree_shards(rows, [F.col("bytes") * 100, F.col("doc_id")], 5, F.crc32(F.col("bytes").cast("string").cast("binary")), F.col("doc_id"), F.col("bytes") + 8).collect()
    assert len(made) == rows.count()
    by = {}
    for r in made:
        by.setdefault(r.shard, []).append(r)
    sums = [sum(r.size for r in v) for v in by.values()]
    assert set(by) == set(range(5)) and max(sums) - min(sums) <= 2 * max(r.size for r in made)
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by.values())
    none = empty.select("doc_id", F.lit(1).alias("bytes"))
    assert sharding.kd_tree_shards(none, [F.col("bytes")], 5, F.lit(1).cast("long"), F.col("doc_id"), F.col("bytes")).count() == 0


def test_shards_of_tables_with_any_column_names(spark):
    rows = [(i, i % 7, "n", 0, "b", None) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, size int, node string, places int, bucket string, first string")
    made = sharding.kd_tree_shards(df, [F.col("size") * 1000], 4, F.crc32(F.col("id").cast("string").cast("binary")), F.col("id"), F.col("size") + 1)
    assert made.columns == ["id", "node", "places", "bucket", "first", "size", "shard", "slot"]
    got = made.collect()
    assert sorted((r.id, r.size) for r in got) == [(i, i % 7 + 1) for i in range(60)] and {r.shard for r in got} == set(range(4))


def test_mix_reaches_its_weights_and_repeats_itself(spark, documents, empty):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 10 == 0, "a").otherwise("b").alias("source"))
    mixed = mixing.mix(many, weights={"a": 1, "b": 1})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["a"] == pytest.approx(10_000, rel=0.06) and sizes["b"] == pytest.approx(10_000, rel=0.06)
    again = mixing.mix(many.repartition(7), weights={"a": 1, "b": 1})
    assert mixed.exceptAll(again).count() == 0
    assert mixing.mix(documents, copy_column=None).columns == documents.columns
    assert "__copy" in mixing.mix(documents).columns
    assert mixing.mix(empty).count() == 0


def test_packed_pieces_are_the_tokenizer_s_own(documents, texts, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    made = packing.pack_documents(documents, path).collect()
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(texts)}
    assert sum(r.length for r in made) == sum(map(len, ids.values()))
    sequences = {}
    for r in made:
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert (len(own), zlib.crc32(own.tobytes())) == (r.length, r.ids_crc32)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.pack_documents(empty, path).count() == 0


def test_the_fullest_sequence_closes_first():
    best = packing.BestFit(10, 2)
    assert [best.place(n) for n in (6, 7, 3, 5, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (2, 5), (0, 6)]
    best = packing.BestFit(10, 2)
    assert [best.place(n)[0] for n in (6, 8, 9, 4)] == [0, 1, 2, 0]


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_tokens_add_up_to_the_whole_text(documents, texts, empty, rule):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoder, _ = token_counts.encoding(path)
    by = {}
    for r in token_counts.section_tokens(documents, path, rule).collect():
        by.setdefault(r.doc_id, []).append(r)
    for i, t in enumerate(texts):
        own = sorted(by[i], key=lambda r: r.section)
        assert sum(r.n_tokens for r in own) == len(encoder.encode_ordinary(t or ""))
        assert "".join((t or "")[r.start_char : r.end_char] for r in own) == (t or "")
    assert token_counts.section_tokens(empty, path, rule).count() == 0


def test_boundary_tokens_follow_the_rule():
    size, bounds = np.array([2, 5, 1]), np.array([0, 3])
    assert [x.tolist() for x in token_counts.allocate(size, bounds, 8, "first")] == [[2, 1], [1, 0]]
    assert [x.tolist() for x in token_counts.allocate(size, bounds, 8, "most")] == [[1, 2], [1, 0]]


def test_repeated_passages_equal_a_plain_search(documents, texts, empty):
    data = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + 400] for t in data for i in range(len(t) - 399))
    whole, changed = repeated_text.without_repeats(documents)
    cut = {r["id"]: r for r in changed.collect()}
    for r in whole.collect():
        t = data[r["id"]]
        marks = bytearray(len(t))
        for i in range(len(t) - 399):
            if count[t[i : i + 400]] > 1:
                marks[i : i + 400] = b"\1" * 400
        left = bytes(b for b, m in zip(t, marks) if not m)
        if r.copies > 1 and len(t) >= 400:
            assert not left
        else:
            assert (bytes(cut[r.same].kept) if r.same in cut else t) == left
    assert repeated_text.without_repeats(empty)[1].count() == 0


@pytest.mark.parametrize("once, twice", [(5, 9), (9, 5), (-5, 9), (5, -9)])
def test_a_passage_counts_as_repeated_whatever_the_digests_of_its_texts(once, twice):
    suffix = np.full((2, repeated_text.ANCHOR), 97, np.uint8)
    blocks = [*repeated_text._run_blocks(suffix[:1], np.array([once])), *repeated_text._run_blocks(suffix, np.array([twice, twice]))]
    names = [c.split()[0] for c in repeated_text._BLOCKS.split(", ")]
    table = pa.table({n: pa.array(c, pa.binary()) for n, c in zip(names, zip(*blocks))} | {n: pa.nulls(2, pa.binary()) for n in ("from", "to")})
    assert repeated_text._merge((0,), table).num_rows == 1


def test_search_for_anchors_needs_little_memory():
    letters = np.random.default_rng(7).integers(97, 123, 4 << 20, dtype=np.uint8).tobytes().decode()
    texts = [letters[at : at + 2048] for at in range(0, len(letters), 2048)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64())] * 2 + [pa.array(texts)], names=["id", "digest", "text"])
    tracemalloc.start()
    rows = sum(b.num_rows - b.column("id").null_count for b in repeated_text._scan(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts) and peak < 40 << 20


def test_runs_merge_in_order():
    rng = random.Random(1)
    runs = [sorted({bytes(rng.choices(b"ab", k=6)) for _ in range(rng.randint(0, 20))}) for _ in range(5)]
    coded = [(r, [0, *(len(os.path.commonprefix([x, y])) for x, y in zip(r, r[1:]))]) for r in runs]
    merged = [(runs[r][i], c) for r, i, c in repeated_text.merge_runs(coded)]
    assert [m[0] for m in merged] == sorted(x for r in runs for x in r)
    assert all(c == len(os.path.commonprefix([a[0], b])) for a, (b, c) in zip(merged, merged[1:]))


def test_secrets_are_found_and_hidden(spark, documents, empty):
    rng = random.Random(5)
    rows, key = [], lambda n, of: "".join(rng.choices(of, k=n))
    for i in range(60):  # made-up credentials, card numbers and addresses
        secret = f"token = \"{key(40, '0123456789abcdef')}\"" if i % 2 else "AKIA" + key(16, "ABCDEFGH234567")
        rows.append((i, f"{invented(rng, 9)} {secret} {invented(rng, 9)}" if i < 30 else f"{invented(rng, 9)} {key(16, '0123456789')} host{i}.example.com end", "en", "s", 1, 1, 1, "", ""))
    rows += [(99, None, None, None, None, None, None, None, None), (98, "", "en", "s", 0, 1, 1, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(docs).collect()}
    assert len(clean) == len(rows) and clean[99] is None
    assert all(("[secret]" in clean[i]) == (i < 30) for i in range(60))
    assert secret_scan.without_secrets(empty).columns == empty.columns
    assert secret_scan.scan(empty).count() == 0


def test_secrets_glued_to_other_text_are_hidden(spark):
    rng = random.Random(6)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    phrase = lambda: "".join(rng.sample(["Correct", "Horse", "Battery", "Staple", "Window", "Copper"], 4))
    forms = [  # made-up credentials
        lambda: ('{"token":"%s","user":"bob"}', key()), lambda: ("https://api.example.com/v1/items?token=%s&user=bob", key()),
        lambda: ("AccountName=store;AccountKey=%s==;Region=us", key()), lambda: ("api_keys=%s,%s", key(), key()),
        lambda: ("postgres://service:%s@db.example.com/main", key()), lambda: ('password="%s"', phrase()), lambda: ('"client_secret": "%s",', phrase()),
    ]
    rows, secrets = [], {}
    for i in range(140):
        form, *secrets[i] = forms[i % 7]()
        rows.append((i, f"{invented(rng, 9)} {form % tuple(secrets[i])} {invented(rng, 9)} {rng.randrange(10**15, 10**16)} host{i}.example.com end"))
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        for secret in secrets[i]:
            text = text.replace(secret + "==", "[secret]").replace(secret, "[secret]")
        assert clean[i] == text


def test_toxicity_generalises_to_new_texts_and_forms(spark, empty):
    rng = random.Random(8)
    rows, marks = [], []
    for i in range(600):  # invented insults: a stem with changing endings
        words = invented(rng, rng.randint(20, 60)).split()
        if i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = "grumpf" + rng.choice(["o", "ari", "eln", "ta"])
        rows.append((i, " ".join(words), "en", "s", 1, 1, 1, "", ""))
        marks.append((i, int(i % 5 == 0)))
    docs, labels = spark.createDataFrame([*rows, (9999, None, *rows[0][2:])], SCHEMA), spark.createDataFrame(marks, "doc_id long, toxic int")
    scored = {r["id"]: r.score for r in toxicity.toxicity_scores(docs, labels, F.col("doc_id") < 400).collect()}
    held = [(scored[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600)]
    assert sum(held) / len(held) > 0.95 and len(scored) == 601
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and 460 < kept.count() < 500
    assert toxicity.without_toxic(empty, labels).count() == 0
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 601


def test_all_labels_are_learnt_from(spark, monkeypatch):
    rows = spark.range(210_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"), (F.col("id") % 2).cast("int").alias("toxic"))
    learnt = []

    def fit(labelled):
        learnt.append(labelled.where("toxic is not null").count())
        return spark.createDataFrame([], "key long, ratio double"), 0

    monkeypatch.setattr(toxicity, "fit_models", fit)
    toxicity.toxicity_scores(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), F.lit(True))
    assert learnt == [rows.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(4)) != 0).count()]


def test_texts_without_a_label_are_not_shuffled_to_find_one(spark, scratch_dir):
    spark.range(2000).select(F.col("id").alias("label_id"), F.concat(F.lit("text "), "id").alias("text")).write.parquet(f"{scratch_dir}/texts")
    texts = spark.read.parquet(f"{scratch_dir}/texts")
    labels = spark.createDataFrame([(i, i % 2) for i in (*range(0, 2000, 10), 10, 5000)], "label_id int, toxic int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if labels were many
    try:
        found = toxicity._with_labels(texts, labels).select("text", "toxic", (F.input_file_name() != "").alias("in_place")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joined = texts.join(labels, "label_id", "left").select("text", "toxic").collect()
    assert Counter((r.text, r.toxic) for r in found) == Counter(map(tuple, joined))
    assert sum(r.in_place for r in found) >= 0.9 * 1800


def test_rare_toxic_expressions_count_in_large_tables(spark):
    # An invented insult, three times among 20 MB of toxic text.
    many = spark.range(8).select(F.repeat(F.lit("plain words "), 420_000).alias("text"), (F.col("id") % 2).cast("int").alias("toxic"))
    few = spark.createDataFrame([("grumpfa grumpfa grumpfo", 1), ("and others", 0)], "text string, toxic int")
    models = toxicity.fit_models(many.union(few))
    docs = spark.createDataFrame([(1, "grumpfa"), (2, "plain words"), (3, ""), (4, None), (5, "others grumpfo ünknown")], "doc_id long, text string")
    scores = {r["id"]: (r.whole, r.passage) for r in toxicity.with_likelihoods(docs, models, "doc_id").collect()}
    assert scores[1][0] > 5 > 1 > abs(scores[2][0])
    joined = toxicity.with_likelihoods(docs.repartition(2), models, "doc_id", max_shared=0).collect()
    assert {r["id"]: pytest.approx((r.whole, r.passage)) for r in joined} == scores


def test_linked_vectors_equal_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 24))
    x = np.concatenate([centres, centres[:20] + 0.1 * rng.standard_normal((20, 24)), centres[:5]])
    label = [None if i == 7 else i % 2 for i in range(len(x))]
    rows = [(i, v.tolist(), y) for i, (v, y) in enumerate(zip(x, label))]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] + [1.0] * 23, 1), (904, [], 1)]
    df = spark.createDataFrame(rows + odd, "id long, embedding array<float>, label int")
    got = {r["id"]: r for r in embeddings.linked_vectors(df).collect()}
    assert len(got) == len(rows) + len(odd)
    x = x.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in label] for a in label])
    near = (x @ x.T >= 0.93) & same & ~np.eye(len(x), dtype=bool)
    assert [got[i].n_links for i in range(len(x))] == near.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, *_ in odd)
    for i in range(len(x)):
        reach, todo = {i}, [i]
        while todo:
            new = set(np.flatnonzero(near[todo.pop()]).tolist()) - reach
            reach |= new
            todo += new
        assert got[i].component_id == min(reach)
    assert embeddings.linked_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("words", [8, 32, 128])
def test_close_vectors_share_a_filter(words):
    rng = np.random.default_rng(1)
    x, y = rng.standard_normal((2, 3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    cosine = rng.uniform(0.93, 0.95, (3000, 1))
    code = embeddings.ProductCode(64, words)
    own, other = code.passed(x), code.passed(cosine * x + np.sqrt(1 - cosine**2) * y)
    assert own.shape == (3000, embeddings.passed_filters(words))
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(own, other)]) > 0.995


def test_listed_filters_are_the_nearest_directions():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((50, 12))
    code = embeddings.ProductCode(12, 8)
    parts = [(x @ code.rotation)[:, cut] @ w.T for cut, w in zip(code.cuts, code.words)]
    scores = (parts[0][:, :, None, None] + parts[1][:, None, :, None] + parts[2][:, None, None, :]).reshape(50, -1)
    assert np.array_equal(code.passed(x), np.sort(np.argsort(-scores, axis=1)[:, : code.count], axis=1))


def test_rows_that_share_an_id_are_one_vector(spark):
    one, two = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, one, 0), (1, one, 0), (2, one, 0), (3, two, 0), (None, one, 0), (4, one, 1)]
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "id long, embedding array<double>, label int")).collect()
    assert sorted((r["id"] or 0, r.n_links, r.component_id) for r in got if r["id"]) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)]
    assert len(got) == 6


def test_large_filters_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 16)
    rng = np.random.default_rng(3)
    x = rng.standard_normal(16) + 0.2 * rng.standard_normal((150, 16))  # one group of near copies
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "id long, embedding array<double>, label int")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = {r["id"]: r.n_links for r in embeddings.linked_vectors(df).collect()}
    expected = (x @ x.T >= 0.93).sum(axis=1) - 1
    assert sum(got.values()) >= 0.99 * expected.sum() > 0 and all(got[i] <= n for i, n in enumerate(expected.tolist()))


def test_short_and_broken_passwords_are_found_by_their_names(spark):
    rng = random.Random(9)
    letters, digits = "abcdefghkmnpqrstuvwxyz", "23456789"

    def made_up(n, marks=""):
        return "".join(rng.choices(letters, k=n - 3 - len(marks))) + marks + "".join(rng.choices(digits, k=3))

    forms = [  # made-up credentials: short ones, and longer ones that marks break
        ("password=%s", lambda: made_up(8)), ("password: %s", lambda: made_up(11)), ('db_password = "%s"', lambda: made_up(12, "!@")),
        ("login?user=bob&pwd=%s&next=1", lambda: made_up(10, "!")), ('{"api_key":"%s","n":3}', lambda: made_up(9)), ("secret='%s'", lambda: made_up(16, ",;")),
    ]
    rows, secrets = [], {}
    for i in range(120):
        form, value = forms[i % 6]
        secrets[i] = value()
        rows.append((i, f"{invented(rng, 9)} {form % secrets[i]} {invented(rng, 9)} {rng.randrange(10**15, 10**16)} host{i}.example.com end"))
    plain = ["max_tokens=4096 and more", "password=abc1234 is too short", "password: ask.bob7@example.com for it", "auth: required today", "part no. ab12cd34 is here"]
    rows += [(1000 + i, t) for i, t in enumerate(plain)]
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = {i: text.replace(secrets[i], "[secret]") if i in secrets else text for i, text in rows}
    assert {i: t for i, t in clean.items() if t != expected[i]} == {}


def test_few_different_words_count_at_every_length(spark):
    rng = random.Random(10)
    few = invented(rng, 60).split()
    texts = {n: " ".join(rng.choices(few, k=n)) for n in (1999, 2001, 20_000)}
    rows = quality.measure(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    votes = quality.supervise(rows, quality.default_rules()).select("vote_monotony", "n_distinct_words", "n_words").collect()
    assert [r.vote_monotony for r in votes] == [-1, -1, -1]
    for r in votes:
        words = texts[r.n_words].split()
        assert r.n_distinct_words == sum(len(set(words[i : i + 500])) for i in range(0, len(words), 500))


def test_a_text_of_megabytes_has_the_tokenizer_s_own_ids(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    text = (invented(random.Random(11), 4000) + " ") * 150
    assert len(text.encode()) > text_arrays.SLICE_BYTES
    docs = spark.createDataFrame([(1, "a b"), (2, text), (3, None)], "doc_id long, text string")
    ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1], "<u4")
    pieces = packing.token_pieces(docs, path).where("doc_id = 2").orderBy("piece").collect()
    assert [(r.start, r.length, r.ids_crc32) for r in pieces] == [
        (k, len(ids[k : k + 4096]), zlib.crc32(ids[k : k + 4096].tobytes())) for k in range(0, len(ids), 4096)
    ]
