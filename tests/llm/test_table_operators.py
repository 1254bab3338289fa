"""Vector search, mixing, shards, surrogates, near-duplicates and token totals against brute force."""

import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cartwheel.llm import common, mixing, sharding, simhash, surrogates, topk_search
from cartwheel.llm.token_totals import TokenTotals
from cartwheel.session import run_folder

DOCS = "doc_id long, text string"


def test_top_k_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, v) for i, v in enumerate((draw.integers(-3, 4, (300, 4)) / 8).tolist())]
    vectors += [(i, [0.25, 0.25, 0.25, 0.25]) for i in range(300, 380)] + [(500, None), (501, [0.1, None, 0.2, 0.3]), (502, [float("nan")] * 4)]
    frame = spark.createDataFrame(vectors, "id long, embedding array<float>").select("id", topk_search.quantized("embedding").alias("vec"))
    usable = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v in vectors if i < 500}
    want = [(q, n + 1, c, s) for q in usable if q % 50 == 0 for n, (s, c) in enumerate(sorted(
        ((int(np.dot(usable[q], v)), c) for c, v in usable.items() if c != q), key=lambda x: (-x[0], x[1]))[:10])]
    got = topk_search.top_k(frame.filter("id % 50 = 0"), frame.union(frame.limit(5)))
    assert sorted(map(tuple, got.collect())) == want
    few = topk_search.top_k(frame.filter("id = 0"), frame.filter("id < 4"))
    assert few.count() == 3 and topk_search.top_k(frame.limit(0), frame.limit(0)).collect() == []


def test_budgets_go_to_siblings_first(spark):
    supply = [("a", "x", 10), ("a", "y", 1000), ("b", "x", 5), ("b", "y", 5), ("c", "x", 1000)]
    given = mixing.leaf_budgets(spark.createDataFrame(supply, "top string, leaf string, supply long"), ["top", "leaf"], {"top": {"c": 2.0}}, 400)
    # b can give 10 of its 100; a and c take the other 90 as 1 to 2; within a, leaf y takes what x lacks.
    assert {(r["top"], r["leaf"]): round(r["given"]) for r in given.collect()} == \
        {("a", "x"): 10, ("a", "y"): 120, ("b", "x"): 5, ("b", "y"): 5, ("c", "x"): 260}


def test_mixture_fills_each_leaf_in_epochs(spark):
    rows = [(i, "w " * (i % 7) + "w", "abc"[i % 3] if i % 11 else None) for i in range(600)] + [(700, None, "a"), (701, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("tokens", F.lit(-1))
    levels = {"source": F.col("source")}
    taken = mixing.mix(docs, levels, {"source": {"a": 8.0}}, share=0.9, max_epochs=3).collect()
    assert len(taken) == len(rows) and {r["epochs"] for r in taken if r["doc_id"] == 700} == {0}
    total, budget = defaultdict(int), defaultdict(int)
    for r in taken:
        total[r["source"]] += r["tokens"]
        budget[r["source"]] += r["tokens"] * r["epochs"]
    assert abs(sum(budget.values()) - 0.9 * sum(total.values())) < 8 * len(total)
    assert abs(budget["a"] - 8 * budget["b"]) < 9 * 8 or budget["a"] >= 3 * total["a"] - 8
    assert taken == mixing.mix(docs, levels, {"source": {"a": 8.0}}, share=0.9, max_epochs=3).collect()
    assert mixing.mix(docs.limit(0), levels, {}).collect() == []


def test_mixed_corpus_keeps_all_documents(spark):
    rows = [(i, f"one two three four {i}", "en" if i < 10 else "xx", "s") for i in range(50)] + [(20, "another text of five", "xx", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sorted(tuple(r)[:4] for r in mixed) == sorted(rows)
    tokens = {lang: sum(len(r["text"].split()) * r["epochs"] for r in mixed if r["lang"] == lang) for lang in ("en", "xx")}
    assert abs(tokens["en"] - 4 * tokens["xx"]) < 50 and {r["epochs"] for r in mixed if r["lang"] == "xx"} == {1}


def test_running_total_covers_every_row_once(spark, monkeypatch):
    monkeypatch.setattr(common, "RUNNING_ROWS", 10)
    rows = spark.range(500).select("id", (F.col("id") % 2).alias("k"), (F.col("id") % 5).alias("v"))
    found = defaultdict(list)
    for r in common.with_running_total(rows, ["k"], ["id"], "v", "before").collect():
        found[r["k"]].append((r["before"], r["v"]))
    for places in found.values():
        at = 0
        for before, value in sorted(places):
            assert before == at
            at += value


def test_shards_are_even_and_keep_copies_together(spark):
    draw = random.Random(7)
    texts = ["é" * draw.randint(0, 90) + str(i) for i in range(3000)] + ["a copied text"] * 300 + [None, "", None]
    placed = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), DOCS), 5).collect()
    loads, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in placed:
        text = texts[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 8
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[text].add(r["shard"])
    assert set(loads) == set(range(5)) and max(loads.values()) - min(loads.values()) <= 400
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
    assert sharding.shard_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_the_largest_item_goes_first():
    assert sharding.least_loaded({"a": 7, "b": 6, "c": 5, "d": 4}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_surrogates_keep_kind_format_and_references(spark):
    # All of these people, numbers and credentials are made up for the test.
    texts = ["Write to Ann.Lee7@mail.example.com, or ann.lee7@mail.example.com.", "Call +1 (555) 010-7788 or +1 555 010 7788 today",
             "Card 4111 1111 1111 1111, host 10.20.30.40!", 'token = "0a1b2c3d4e5f60718293" here', "Frau Ada Berg met Mr Berg; г-жа Ольга Петрова came.",
             "Nothing to see in 2024: 3.14, v1.2.3, a@b", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("value", F.lit(1))
    rows = surrogates.replace_personal_data(docs, "key", count="n").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    assert new[5:] == texts[5:] and [r["n"] for r in rows] == [2, 2, 2, 1, 3, 0, 0, 0]
    first, second = re.findall(r"[\w.]+@[\w.]+\w", new[0])
    assert first == second and "lee" not in new[0].lower()
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} or \+1 \d{3} \d{3} \d{4} today", new[1])
    assert len({re.sub(r"\D", "", x) for x in new[1].split("or")}) == 1 and "7788" not in new[1]
    card = [int(c) for c in re.sub(r"\D", "", new[2].split(",")[0])]
    assert sum(card[-1::-2]) + sum(sum(divmod(2 * c, 10)) for c in card[-2::-2]) & -1 and \
        (sum(card[-1::-2]) + sum(sum(divmod(2 * c, 10)) for c in card[-2::-2])) % 10 == 0
    assert re.fullmatch(r'token = "[0-9a-f]{20}" here', new[3]) and new[3] != texts[3]
    names = re.fullmatch(r"Frau (\w+na) (\w+) met Mr (\w+); г-жа ([а-я]+на) ([а-я]+) came\.", new[4], re.IGNORECASE)
    assert names and names[2] == names[3]


def test_surrogates_stay_distinct(spark):
    found = spark.range(800).select(F.lit("number").alias("kind"), F.format_string("1%04d", F.col("id")).alias("core"))
    other = {r["core"]: r["value"] for r in surrogates.redrawn(found, "key").collect()}
    first = found.withColumn("v", surrogates.surrogate(F.col("kind"), F.col("core"), "key", F.lit(0))).collect()
    values = [other.get(r["core"], r["v"]) for r in first]
    assert other and len(set(values)) == 800 and not set(values) & {r["core"] for r in first}


def test_names_are_replaced_whole_and_wherever_they_return(spark):
    # All of these people are made up for the test.
    texts = ["Mr John Smith came. Smith said: John's here, Paul.", "Dr Mary Anne Smith-Jones met Mr McDonald and Jones.", "Herr Dr. Berg, Mrs O'Brien's son; O'Brien@mail.example.com",
             "Mr J. van Dyke and Monsieur d'Estaing. Dyke left Estaing", "Smith and John are not known here"]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS), "key", count="n").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    assert [r["n"] for r in rows] == [3, 3, 3, 4, 0] and new[4] == texts[4]
    assert not re.search("Smith|John|Mary|Anne|Jones|Donald|Berg|Brien|Dyke|Estaing", " ".join(new[:4]))
    name = r"([A-Z][a-z]+)"
    a = re.fullmatch(rf"Mr {name} {name} came\. {name} said: {name}'s here, Paul\.", new[0])
    assert a and a[1] == a[4] and a[2] == a[3]
    b = re.fullmatch(rf"Dr {name} {name} {name}-{name} met Mr {name} and {name}\.", new[1])
    assert b and b[4] == b[6]
    assert re.fullmatch(rf"Herr Dr\. {name}, Mrs {name}'s son; .*@.*", new[2])
    c = re.fullmatch(rf"Mr J\. van {name} and Monsieur d'{name}\. {name} left {name}", new[3])
    assert c and c[1] == c[3] and c[2] == c[4]


def test_phone_numbers_without_country_code(spark):
    # All of these numbers are made up for the test.
    phones = ["555-123-4567", "555.123.4567", "(555) 123-4567", "555 123 4567", "1-555-123-4567", "1 (555) 123-4567", "030 1234567", "(030) 1234567",
              "030/1234567", "01 23 45 67 89", "01.23.45.67.89", "0171-1234567", "0612345678"]
    others = ["01.02.2024 10:00", "05/06/2023", "01 02 2024 10", "0.123456789", "2024-05-06 07:08", "09.30 12.15"]
    docs = spark.createDataFrame([(i, f"at {t}, then") for i, t in enumerate(phones + others)], DOCS)
    found = [r[0] for r in docs.orderBy("doc_id").select(surrogates.mentions("text")).collect()]
    assert found == [[p] for p in phones] + [[]] * len(others)


def test_surrogates_where_a_format_runs_out(spark):
    # The form line and the passwords are made up for the test; the latter use up all letters that surrogates have.
    texts = ["Password: ________", *[f"Password: _______{c}" for c in "abcdef"]]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS), "key").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    assert new[0] == texts[0] and len(set(new)) == len(texts) and not set(new[1:]) & set(texts)
    ip = spark.range(1).select(surrogates.surrogate(F.lit("ip"), F.lit("10.20.30.40"), "key", F.lit(20))).first()[0]
    assert re.fullmatch(r"2001:db8(:[0-9a-f]{4}){6}", ip)


def restated_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_near_duplicates_as_by_all_pairs(spark, distance):
    draw = random.Random(11)
    base = [" ".join(draw.choices("alpha beta gamma delta ÄÖ Rho pi".split(), k=60)) for _ in range(25)]
    texts = [None, "", " \t", "One", "one", "two words"]
    for b in base:
        for _ in range(12):
            words = b.split()
            words[draw.randrange(60)] = draw.choice(["new", "other"])
            texts += [" ".join(words), b]
    prints = np.array([restated_simhash(t) for t in texts], np.uint64)
    group = np.arange(len(texts))
    for _ in range(len(texts)):
        low = np.array([group[np.bitwise_count(p ^ prints) <= distance].min() for p in prints])
        if (low == group).all():
            break
        group = low
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("fp", F.lit("theirs"))
    got = simhash.near_duplicates(docs, max_distance=distance).withColumn("hex", simhash.as_hex("fp")).collect()
    assert {(r["doc_id"], r["hex"], r["component_id"]) for r in got} == {(i, f"{int(p):016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here", "b"), (1, "same text here", "a"), (1, "same text here", "a"), (2, "another one", None), (None, "same text here", "c")]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(map(str, kept.select("doc_id").toPandas()["doc_id"])) == ["1.0", "2.0", "nan"]
    assert simhash.keep_one_of_each_group(docs.limit(0)).collect() == []


def test_dense_group_in_one_bucket():
    draw = np.random.default_rng(5)
    codes = np.full(6000, 1 << 40, np.uint64)
    for _ in range(4):
        codes ^= np.uint64(1) << draw.integers(0, 64, len(codes)).astype(np.uint64)
    codes = np.unique(codes).view(np.int64)
    zero = np.zeros(len(codes), np.int64)
    child, parent = simhash._link_buckets(zero, zero, codes, 3)
    assert len(child) <= len(codes) - 1 and len(set(child.tolist())) == len(child)


def test_totals_follow_changes_once(spark):
    schema = "op string, source string, lang string, tokenizer string, tokens long, old_tokens long, old_tokenizer string"
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    totals = TokenTotals(spark, run_folder(spark, "test_totals"))
    assert totals.totals().collect() == []
    load = batch(("insert", "s", "en", "v1", 10, None, None), ("insert", "s", "en", "v1", 5, None, None), ("insert", None, None, "v1", None, None, None))
    assert totals.apply("1", load) and not totals.apply("1", load)
    assert totals.apply("2", batch(("revise", "s", "en", "v2", 7, 10, "v1"), ("delete", "s", "en", "v1", 5, None, None)))
    assert sorted(map(tuple, totals.totals().collect()), key=str) == [("s", "en", "v2", 1, 7), (None, None, "v1", 1, 0)] or \
        {tuple(r) for r in totals.totals().collect()} == {("s", "en", "v2", 1, 7), (None, None, "v1", 1, 0)}
    with pytest.raises(Exception, match="unknown change"):
        totals.apply("3", batch(("upsert", "s", "en", "v1", 1, None, None)))
    empty = batch(("insert", "s", "en", "v1", 1, None, None)).limit(0)
    assert totals.apply("4", empty) and not totals.apply("4", load)


def test_supply_without_weight_is_not_lent(spark):
    supply = [("a", "x", 500), ("a", "y", 1000), ("b", "x", 900)]
    given = mixing.leaf_budgets(spark.createDataFrame(supply, "top string, leaf string, supply long"), ["top", "leaf"], {"leaf": {"y": 0.0}}, 1000)
    assert {(r["top"], r["leaf"]): round(r["given"]) for r in given.collect()} == {("a", "x"): 500, ("b", "x"): 500}


def test_unrelated_texts_with_one_id_both_stay(spark):
    first, second = "one two three four five six seven", "alpha beta gamma delta epsilon zeta eta"
    rows = [(1, first), (1, second), (2, second), (3, first), (3, first), (None, first)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, DOCS))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, second), (1, first), (None, first)]


def test_one_surrogate_for_a_name_in_a_text(spark):
    # Made up: people named with other titles, alone, in other scripts, and columns named like internal ones.
    texts = {"Mr John Smith came. Dr John Smith left. Smith said so.": r"Mr (\w+) (\w+) came\. Dr \1 \2 left\. \2 said so\.",
             "Ms Anne Smith spoke. Ms Anne left.": r"Ms (\w+) (\w+) spoke\. Ms \1 left\.",
             "Mr Παπαδόπουλος και Dr Սարյան": r"Mr [Α-Ωα-ω]+ και Dr [Ա-և]+"}
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], "doc_id long, text string, _names string, _mentions string, _text string")
    for row in surrogates.replace_personal_data(docs, "key").collect():
        given = list(texts)[row["doc_id"]]
        assert re.fullmatch(texts[given], row["text"]), row["text"]
        assert not set(re.findall(r"[^\W\d_]{4,}", given)) & set(re.findall(r"[^\W\d_]{4,}", row["text"])) - {"came", "left", "said", "spoke"}
        assert tuple(row)[2:] == ("a", "b", "c")


def test_many_names_in_one_text_take_seconds(spark):
    names = ["".join(p) for p in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 100, [f"{i:04d}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(2600)])]
    text = "Mr " + " ".join(names * 2)
    start = time.monotonic()
    new = surrogates.replace_personal_data(spark.createDataFrame([(1, text)], DOCS), "key").first()["text"].split()[1:]
    assert new[:2600] == new[2600:] and len(set(new)) == 2600 and time.monotonic() - start < 60
