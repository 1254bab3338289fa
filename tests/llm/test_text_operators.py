"""Language identification, line quality, byte-pair encoding and toxicity against plain re-statements and held-out rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cartwheel.llm import bpe, jobs, language_id, quality_rules, toxicity

DOCS = "doc_id long, text string, lang string"
WORDS = {"en": "the and of with this that from which would other", "de": "der und die nicht mit eine sich auch werden oder"}


def made_up_docs(n=200, seed=1):
    """Random sequences of a few words in two languages, made up for the tests."""
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS[lang].split(), k=draw.randint(8, 40))), lang)
            for i in range(n) for lang in [("en", "de")[i % 2]]]


def test_language_of_unseen_texts(spark):
    docs = spark.createDataFrame(made_up_docs(), DOCS)
    model = language_id.fit_languages(docs.filter("doc_id < 100"))
    odd = [(900, None, "en"), (901, "", None), (902, "12 ?! ½ ² ③ Ⅷ", "de"), (903, "THE AND OF WHICH WOULD " * 5000, None)]
    found = docs.filter("doc_id >= 100").union(spark.createDataFrame(odd, DOCS)).withColumn("score", F.lit("theirs")) \
        .select("doc_id", "lang", language_id.predict_language("text", model).alias("p")).collect()
    got = {r["doc_id"]: r["p"] for r in found}
    assert all(got[r["doc_id"]]["lang_pred"] == r["lang"] for r in found if r["doc_id"] < 900)
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert not got[901]["accepted"] and got[903]["accepted"] and all(0 <= p["score"] <= 1 for p in got.values())


def test_no_labels_teach_no_language(spark):
    model = language_id.fit_languages(spark.createDataFrame([(1, "some text", None)], DOCS))
    row = spark.createDataFrame([(1, "some text", None)], DOCS).select(language_id.predict_language("text", model).alias("p")).first()
    assert row["p"]["lang_pred"] == "und"


def test_held_out_languages(spark, data_root):
    truth = jobs.table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "lang")
    right = jobs.languages(spark, f"{data_root}/sf0.01").filter("held_out").join(truth, "doc_id") \
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def restated_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, seen, repeats = Counter(windows), set(), 0
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(inside)


def test_quality_counts(spark):
    draw = random.Random(4)
    texts = [None, "", " \n\t ", "##", "a b c d e a b c d e", "x\nx\n \nx", "é ü 中文\x0bz\x1ca\n\x85"] + [
        "".join(draw.choices(["a ", "b ", "c", "\n", "# ", "ß ", "\r"], k=draw.randint(0, 120))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = quality_rules.LineModel(np.zeros(len(quality_rules.FEATURES)), np.zeros((2, 2)))
    for r in quality_rules.with_quality(docs, none).collect():
        want, q = restated_counts(r["text"]), r["q"]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == want, repr(r["text"])
        assert q["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert q["kept"] == (not q["base_failed"])  # without training every line is content


def test_viterbi_finds_the_best_labelling():
    draw = np.random.default_rng(3)
    lines = [b"one two three four five.", b"a | b | c", b"LOUD!! WORDS!!", b"Fine words stand here.", b"a | b | c", b"$$ ## %%"]
    for _ in range(20):
        model = quality_rules.LineModel(draw.normal(size=len(quality_rules.FEATURES)), draw.normal(size=(2, 2)))
        local = quality_rules.line_features(lines) @ model.weights
        labellings = [[bool(n >> i & 1) for i in range(len(lines))] for n in range(2 ** len(lines))]
        score = lambda y: sum(s for s, b in zip(local, y) if b) + sum(model.transitions[int(a), int(b)] for a, b in zip(y, y[1:]))
        assert model.boilerplate(lines).tolist() == max(labellings, key=score)


def test_quality_keeps_good_and_drops_bad(spark, data_root):
    labels = jobs.table(spark, f"{data_root}/sf0.01", "labels").select("doc_id", "quality")
    judged = jobs.quality(spark, f"{data_root}/sf0.01").join(labels, "doc_id")
    shares = {r["quality"]: r["kept"] for r in judged.filter("n_words >= 10").groupBy("quality")
              .agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.97 and shares[0] < 0.1


@pytest.fixture(scope="module")
def ranks(spark):
    return jobs.ranks(spark)


def test_encoding_agrees_and_decodes(spark, ranks):
    known = tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    parts = ["the", "Straße", " ", " ", "  ", "\n", "\t", "'s", "'ll", "12", "½", "²", "_", "--", "中文", "🙂", "é", "\x1c", "\x85", "\x00", " "]
    texts = [None, "", " ", "word " * 20000, "ab" * 3000] + ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = docs.withColumn("ids", bpe.encode_text("text", ranks))
    for r in ids.withColumn("back", bpe.decode_ids("ids", ranks)).withColumn("n", bpe.token_count("ids")).collect():
        want = known.encode_ordinary(r["text"] or "")
        assert np.frombuffer(r["ids"], "<u4").tolist() == want and r["n"] == len(want), repr(r["text"])
        assert r["back"].decode() == (r["text"] or "")


def test_toxicity_of_held_out_rows(spark, data_root):
    labels = jobs.table(spark, f"{data_root}/sf0.1", "labels").select("doc_id", "toxic")
    scored = jobs.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out").join(labels, "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[(1, 1)] > 0.9 * sum(n for (_, p), n in counts.items() if p) and counts.get((0, 1), 0) < 0.02 * counts[(0, 0)]
    assert counts[(1, 1)] > 0.8 * sum(n for (toxic, _), n in counts.items() if toxic == 1)


def test_toxicity_features_of_odd_texts(spark):
    texts = [None, "", "you are an idiot", "YOU ID10T!!", "st*pid", "a fine day"]  # made up for the test
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .select("doc_id", toxicity.text_features("text", []).alias("features")).orderBy("doc_id").collect()
    at = {name: i for i, name in enumerate(toxicity.FEATURES)}
    assert rows[0]["features"] == rows[1]["features"] and rows[2]["features"][at["near second person"]] == 25
    assert [r["features"][at["disguised"]] > 0 for r in rows] == [False, False, False, True, True, False]
    empty = spark.createDataFrame([], "doc_id long, features array<double>, toxic int")
    assert toxicity.fit_toxicity(empty).score(empty.drop("toxic")).collect() == []


@pytest.mark.parametrize("job", ["languages", "quality", "encoded", "toxicity_scores"])
def test_rows_with_nulls_and_repeats(spark, data_root, job):
    assert os.path.isdir(f"{data_root}/odd")
    assert getattr(jobs, job)(spark, f"{data_root}/odd").count() == jobs.table(spark, f"{data_root}/odd", "documents").count()


def test_little_memory_for_words_gives_the_same_ids(monkeypatch):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b" a": 257, b"aba": 258}
    texts = [" ".join(random.Random(i).choices(["ab", "aba", "b", "abab", "ä"], k=50)) + str(i) for i in range(50)]
    whole = bpe.WordIds(ranks)
    want = [whole.encode(t) for t in texts]
    monkeypatch.setattr(bpe, "KEPT_BYTES", 1000)
    small = bpe.WordIds(ranks)
    assert [small.encode(t) for t in texts] == want and len(small) <= 5
