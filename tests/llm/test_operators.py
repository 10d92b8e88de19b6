from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm import decontamination, language_id, line_dedup, mixing, neighbour_graph, sharding, surrogates, url_rules, warc
from tests.llm.conftest import sentence

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def test_urls_are_split_and_ruled(spark):
    urls = {0: ("HTTPS://WWW.Example.NET/en/1?x=/a#b", "www.example.net", "/en/1", "example.net/en/", "allow"), 1: ("http://example.net", "example.net", "", None, None),
            2: ("http://a.net/x", "a.net", "/x", "net/", "block"), 3: ("http://notexample.com/de/1", "notexample.com", "/de/1", None, None),
            4: (None, "", "", None, None), 5: ("no scheme", "", "", None, None), 6: ("x://É.org/fr/#://b", "É.org", "/fr/", "org/fr/", "allow"),
            7: ("http://h.example.com?q=/de/", "h.example.com", "", None, None)}
    pages = spark.createDataFrame([(k, v[0], "clash") for k, v in urls.items()], "page_id bigint, url string, tokens string")
    got = {r["page_id"]: r for r in url_rules.filter_urls(pages, RULES).collect()}
    assert len(got) == len(urls)
    for k, (_, host, path, rule, verdict) in urls.items():
        assert (got[k]["host"], got[k]["path"], got[k]["rule"]) == (host, path, rule)
        assert got[k]["verdict"] == verdict if verdict else got[k]["verdict"] in ("allow", "block")
    assert url_rules.filter_urls(pages.limit(0), RULES).count() == 0


def test_mined_rules_judge_other_urls(spark):
    rows = [(i, f"http://h{i % 5}.net/shop/{i}") for i in range(40)] + [(100 + i, f"http://h{i % 5}.org/fr/news/{i}") for i in range(40)]
    rows += [(200, "http://other.io/shop/9"), (201, "http://other.io/news/9"), (202, "http://other.io/")]
    got = {r["page_id"]: r for r in url_rules.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), RULES).collect()}
    assert [got[k]["verdict"] for k in (200, 201, 202)] == ["block", "allow", "allow"]
    assert got[200]["confidence"] == 1.0 and got[202]["confidence"] is None


def test_copies_of_a_long_url_are_one_item(spark):
    path = "/".join(f"part{i}" for i in range(40))
    rows = [(i, f"http://h{i}.net/{path}") for i in range(20)] + [(100 + i, f"http://h{i}.org/fr/news/{i}") for i in range(60)]
    rows += [(200, "http://other.io/part7/x"), (201, "http://other.io/news/9")]
    got = {r["page_id"]: r for r in url_rules.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), RULES).collect()}
    assert [got[k]["verdict"] for k in (200, 201)] == ["block", "allow"] and got[200]["confidence"] == 1.0


def test_surrogates_keep_kind_format_and_identity():
    key = b"test key"
    # Invented personal data.
    text = "Anna Schmidt, a.b-1@mail.example.com, +1 (555) 555-0134 or +1 555 555 0134, 10.0.0.7, 4111 1111 1111 1111, 4111111111111112, Иван Петров"
    out, found = surrogates.replace(text, key)
    new = {value: s for _, value, s in found}
    assert [k for k, _, _ in found] == ["name", "email", "phone", "phone", "ip", "card", "card", "name"]
    assert re.sub(r"\d", "", new["+1 (555) 555-0134"]) == "+ () -" and re.sub(r"\D", "", new["+1 (555) 555-0134"]) == re.sub(r"\D", "", new["+1 555 555 0134"])
    valid = lambda n: surrogates._check_digit(re.sub(r"\D", "", n)[:-1]) == n[-1]
    assert valid(new["4111 1111 1111 1111"]) and not valid(new["4111111111111112"])
    assert new["Anna Schmidt"].split()[0].lower() in surrogates.FIRST_NAMES["female", "latin"]
    assert re.fullmatch("[А-Яа-яё]+ [А-Яа-яё]+", new["Иван Петров"])
    assert surrogates.replace(text, key)[0] == out != surrogates.replace(text, b"other")[0]
    assert sorted(surrogates.permute(i, 1000, key, "x") for i in range(1000)) == list(range(1000))


def test_whole_names_later_mentions_and_national_numbers():
    # Invented people and numbers.
    cases = {"Anna Maria Schmidt came. Later Ms Schmidt left.": ["Anna Maria Schmidt", "Schmidt"], "Maria Schmidt-Meyer": ["Maria Schmidt-Meyer"],
             "José García": ["José García"], "Anna van Dyk": ["Anna van Dyk"], "030 1234567": ["030 1234567"], "(743) 555-3824 or 743-555-3824.": ["(743) 555-3824", "743-555-3824"],
             "Dr. Xiaoming Wang, Frau Okoro Blumen": ["Xiaoming Wang", "Okoro"], "Hello, my name is Tunde. Tunde!": ["Tunde", "Tunde"],
             "2024-01-02, 01.02.2024, 1,234,567 or 12345678; 02-2024": []}
    for text, values in cases.items():
        out, found = surrogates.replace(text, b"test key")
        assert [value for _, value, _ in found] == values
        for _, value, new in found:
            assert new in out and not set(re.findall(r"[^\W\d_]{4,}", value)) & set(re.findall(r"[^\W\d_]+", out))
    a, b = surrogates.replace("Anna Schmidt. Schmidt", b"test key")[0].split(". ")
    assert a.endswith(" " + b)
    numbers = surrogates.replace("(743) 555-3824 or 743-555-3824.", b"test key")[1]
    assert re.sub(r"\D", "", numbers[0][2]) == re.sub(r"\D", "", numbers[1][2])


def test_surrogates_of_long_words_take_linear_time():
    started = time.perf_counter()
    surrogates.replace("x" * 200_000 + " 12345 " + "Anna " * 20_000, b"test key")
    assert time.perf_counter() - started < 10


def test_surrogates_of_documents(spark, documents):
    docs = documents(["mail x@example.com and y@example.com", None, "", "nothing here", "x@example.com"], kind="k", value="v")
    rows = surrogates.replace_personal_data(docs, "k").orderBy("doc_id").collect()
    assert [r["__replaced"] for r in rows] == [2, 0, 0, 0, 1] and rows[1]["text"] is None and rows[3]["text"] == "nothing here"
    assert rows[4]["text"] in rows[0]["text"]
    found = surrogates.replacements(docs, "k")
    assert found.count() == 2 and surrogates.collisions(found).count() == 0
    clash = spark.createDataFrame([("ip", "a", "s"), ("ip", "b", "s"), ("ip", "A", "t")], "kind string, value string, surrogate string")
    assert surrogates.collisions(clash).count() == 1
    assert surrogates.replace_personal_data(docs.limit(0), "k").count() == 0


def edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row[0] = row[0], i
        for j, c in enumerate(text, 1):
            last, row[j] = row[j], min(last + (p != c), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_closest_stretch_matches_dynamic_programming():
    rng = random.Random(5)
    for _ in range(200):
        pattern, text = ("".join(rng.choices("ab ", k=rng.randint(1, n))) for n in (12, 40))
        assert decontamination.closest_stretch(pattern, text) == edit_distance(pattern, text)


def test_leaks_are_found_with_edits(spark, documents):
    rng = random.Random(6)
    items = [sentence(rng, 30) for _ in range(5)]
    edited = items[1][:40] + "X" + items[1][42:90] + items[1][91:]
    rewritten = " ".join(w[::-1] for w in items[2].split())
    docs = documents([f"{sentence(rng, 50)} {items[0].upper()}\n{sentence(rng, 9)}", edited, rewritten, None, "", items[3] + " " + items[4], items[0][:60]], leaks="x")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "the")], "item_id bigint, text string")
    for block in (2, 1000):
        rows = decontamination.mark_leaks(docs, benchmark, block=block, name="found").orderBy("doc_id").collect()
        assert [sorted(x["item_id"] for x in r["found"]) for r in rows] == [[0], [1], [], [], [], [3, 4], []]
        assert 0 < rows[1]["found"][0]["edits"] <= 4 and rows[0]["leaks"] == "x"
    assert decontamination.mark_leaks(docs, benchmark.limit(0), name="found").where("size(found) > 0").count() == 0
    assert decontamination.mark_leaks(docs.limit(0), benchmark, name="found").count() == 0


def test_short_items_are_found_as_whole_words(spark, documents):
    docs = documents(["Q: who  wrote\nIt? A: nobody", "who wrote it", "who wrote its end?", "xwho wrote it?", "who wrotes it?", "(Who wrote it?)", "ends with art", "party"])
    benchmark = spark.createDataFrame([(1, "Who wrote it?"), (2, "art"), (3, " "), (4, ""), (5, None)], "item_id bigint, text string")
    rows = decontamination.mark_leaks(docs, benchmark).orderBy("doc_id").collect()
    assert [[(x["item_id"], x["edits"]) for x in r["leaks"]] for r in rows] == [[(1, 0)], [], [], [], [], [(1, 0)], [(2, 0)], []]


def test_archive_round_trip(spark, tmp_path):
    big = "ü" * 700
    rows = [(i, f"http://a b.example/{i}\r\nX: 1", h) for i, h in enumerate([big, "small", "small", big, None, "", big + "x", big])] + [(50, None, "<p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    first = warc.write_archive(pages, str(tmp_path / "a"), shard_bytes=3000, file_bytes=200)
    again = warc.write_archive(pages.repartition(5), str(tmp_path / "b"), shard_bytes=3000, file_bytes=200)
    assert first == again and len(first) > 2
    assert sorted(p.name for p in (tmp_path / "a").iterdir() if p.suffix != ".crc") == sorted([warc.MANIFEST, *(f["name"] for f in first)])
    got = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    assert {k: r["refers_to"] for k, r in got.items() if r["record_type"] == "revisit"} == {0: 7, 3: 7}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert got[page_id]["payload_bytes"] == len(payload)
        assert got[page_id]["payload"] == (payload if got[page_id]["record_type"] == "response" else None)
    warc.write_archive(pages.limit(0), str(tmp_path / "c"))
    assert warc.read_archive(spark, str(tmp_path / "c")).count() == 0


def test_language_model_on_held_out_texts(spark):
    rng = random.Random(1)
    letters = {"one": "aeioustr", "two": "aeioukmz", "three": "абвгдежз"}
    rows = [(i, sentence(rng, rng.randint(3, 40), letters[name]), name) for i, name in enumerate(list(letters) * 60)]
    rows += [(500, None, "one"), (501, "12 ?!", "two"), (502, "", None), (503, "aeio", None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, score string")
    model = language_id.fit_language_model(docs.where("doc_id < 120 OR doc_id >= 500"))
    got = {r["doc_id"]: r for r in language_id.predict_language(docs, model, lang_name="found", score_name="p").collect()}
    right = [got[i]["found"] == name for i, _, name in rows if 120 <= i < 500]
    assert sum(right) / len(right) > 0.95
    assert [got[i]["found"] for i in (500, 501, 502)] == ["und"] * 3 and got[503]["found"] in letters
    assert all(0 <= r["p"] <= 1 for r in got.values()) and got[0]["score"] == "x"
    nothing = language_id.fit_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.predict_language(docs, nothing, keep=["doc_id"]).collect()} == {"und"}


def test_language_scores_do_not_depend_on_windows(monkeypatch):
    rng = random.Random(2)
    texts = [sentence(rng, 300, "abcde"), None, "", sentence(rng, 5, "wxyz"), sentence(rng, 900, "vwxyz")]
    weights = np.random.default_rng(0).normal(size=(1 << language_id.BUCKET_BITS, 2)).astype("float32") / 1000
    model = language_id.LanguageModel(["a", "b"], np.zeros(2), weights)
    whole = language_id.score_texts(texts, model)
    monkeypatch.setattr(language_id, "WINDOW", 97)
    parts = language_id.score_texts(texts, model)
    assert whole[0] == parts[0] and whole[1] == pytest.approx(parts[1], abs=1e-6)


def kept_by_scan(texts, min_chars):
    """Every line against all earlier ones."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    seen, out = [], []
    for text in texts:
        keep = []
        for line in (text or "").split("\n"):
            short = len(line) < min_chars
            if short and not line.strip() or not (line in seen if short else any(near(line, s) for s in seen if len(s) >= min_chars)):
                keep.append(line)
            seen.append(line)
        out.append(None if text is None else "\n".join(keep))
    return out


def test_many_near_lines_of_few_documents_are_not_sent_to_every_task(spark, documents, monkeypatch):
    docs = documents(["\n".join(f"{c * 24}{end}" for c in "abcdef") for end in "xy"])   # made-up lines, one edit apart
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", 3)
    monkeypatch.setattr(line_dedup.F, "broadcast", lambda df: pytest.fail("two documents hold twelve such lines"))
    assert [r["__removed"] for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [0, 6]


def test_repeated_lines_match_a_scan(spark, documents):
    rng = random.Random(4)
    pool = [sentence(rng, 5, "abc") for _ in range(25)]
    def edit(line):
        i = rng.randrange(len(line))
        return rng.choice([line, line[:i] + line[i + 1:], line[:i] + "z" + line[i:], line[:i] + "z" + line[i + 1:]])
    texts = [None, "", "\n\n", "short\nshort", " \n\u3000\n \nshore", "\u3000\nshort\nshore\n\nnew", *("\n".join(edit(rng.choice(pool)) for _ in range(rng.randint(1, 6))) for _ in range(60))]
    docs = documents(texts, kept="x", line="y")
    rows = line_dedup.drop_repeated_lines(docs, min_chars=10).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == kept_by_scan(texts, 10)
    assert rows[0]["kept"] == "x" and line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_document_of_very_many_lines(spark, documents):
    lines = [f"line number {i} of a long list {i * i}" for i in range(0, 60_000, 3)]
    docs = documents(["\n".join(lines), "\n".join([*lines[::2], "another line that is new"])])
    rows = line_dedup.drop_repeated_lines(docs, min_chars=1000).orderBy("doc_id").collect()
    assert [r["__removed"] for r in rows] == [0, len(lines[::2])] and rows[1]["text"] == "another line that is new"


def test_short_lines_repeat_only_if_equal(spark, documents):
    docs = documents(["Yes.\n\nNo.", "No.\n\nYes!\nYes.", "Yes.", "\n"])
    rows = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["__removed"]) for r in rows] == [("Yes.\n\nNo.", 0), ("\nYes!", 2), ("", 1), ("\n", 0)]


def test_shards_are_even_and_keep_copies_together(spark, documents):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(400)] + ["same text " * 5] * 60 + [None, None, "", ""]
    rows = sharding.assign_shards(documents(texts, size="x")).collect()
    assert len(rows) == len(texts)
    loads, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["__size"] == len((r["text"] or "").encode()) + 1
        loads[r["__shard"]] += r["__size"]
        slots[r["__shard"]].append(r["__slot"])
        shards[r["text"]].add(r["__shard"])
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) and len(loads) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shards.values())
    assert sharding.assign_shards(documents(texts).limit(0)).count() == 0


def test_longest_first():
    assert sharding.longest_first({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_slots_over_several_chunks(spark):
    dealt = spark.range(1000).selectExpr("id AS doc_id", "1 AS __size", "cast(id % 3 AS int) AS __shard")
    slots = defaultdict(list)
    for r in sharding.number_slots(dealt, 7).collect():
        slots[r["__shard"]].append(r["__slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_nearest_vectors_match_brute_force(spark):
    rng = random.Random(9)
    vectors = {i: [rng.gauss(0, 1) for _ in range(6)] for i in range(300)} | {i: [1.0] * 6 for i in range(300, 340)}
    odd = {400: None, 420: [], 440: [0.0] * 6, 460: [float("nan")] * 6, 480: [None, *[1.0] * 5], 500: [1.0, 2.0]}
    table = spark.createDataFrame([(i, v, "x") for i, v in (vectors | odd).items()], "vec_id bigint, e array<double>, score string")
    got = defaultdict(list)
    for r in neighbour_graph.nearest(table, "vec_id", "e", F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    assert sorted(got) == [i for i in vectors if i % 20 == 0]
    for q, found in got.items():
        ranked = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        assert found == [i for _, i in ranked[:20]]
    assert neighbour_graph.nearest(table.limit(0), "vec_id", "e", F.lit(True)).count() == 0


def test_graph_over_several_blocks_finds_most_neighbours(spark):
    x = np.random.default_rng(3).normal(size=(1500, 8)).astype("float32")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id bigint, vector array<float>")
    graph = neighbour_graph.build_graph(vectors, 8, 1500, neighbours=12, listed_by=8, rounds=4, block_size=400)
    found = neighbour_graph.search_graph(graph, vectors, vectors.where("id % 50 = 0"), 8, 30, pool=64, follow=8, steps=5, block_size=10)
    s = x @ x.T
    np.fill_diagonal(s, -9)
    rows = found.collect()
    hits = [len(set(r["ids"][:10]) & set(np.argsort(-s[r["id"]])[:10].tolist())) for r in rows]
    assert graph.count() == 1500 and len(rows) == 30 and sum(hits) / (10 * len(hits)) > 0.9


def level_targets(sizes, weights, share, most):
    """Targets by raising a common level until the words are spent."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(most * sizes[s], level * w[s]) for s in names) < share * sum(sizes.values()) else (low, level)
    return {s: min(most * sizes[s], low * w[s]) for s in names}


def test_long_documents_are_the_likelier_ones(spark, documents):
    rng = random.Random(11)
    lengths = [5] * 800 + [20] * 200
    rows = mixing.mixed_words(documents([sentence(rng, n) for n in lengths], sources=("s",)), share=0.25).collect()
    taken = Counter(r["size"] for r in rows if r["taken"])
    assert sum(r["taken"] for r in rows) == pytest.approx(0.25 * sum(lengths), abs=5)
    assert 2.5 < (taken[20] / 200) / (taken[5] / 800) < 6


def test_mix_reaches_its_targets(spark, documents):
    rng = random.Random(10)
    texts = [None, "", *(sentence(rng, rng.randint(1, 40)) for _ in range(900))]
    docs = documents(texts, sources=("b", "a", "é", None, "Z", "a"), size="x", target="y")
    rows = mixing.mixed_words(docs).collect()
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        source = sources[r["doc_id"]]
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    want = level_targets(sizes, (3, 1, 2), 1.5, 2)
    for s in sizes:
        assert math.isclose(target[s], want[s], rel_tol=1e-6) and abs(taken[s] - target[s]) <= 0.01 * target[s] + 2
    assert sorted(map(tuple, mixing.mixed_words(docs.repartition(7)).collect())) == sorted(map(tuple, rows))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len((r["text"] or "").split())
    assert words == +taken and mixing.mix_sources(docs.limit(0)).count() == 0


def test_important_documents_are_taken_more_often(spark):
    sizes = spark.range(4000).selectExpr("id AS doc_id", "'s' AS source", "10L AS size", "if(id % 2 = 0, 3.0D, 1.0D) AS importance")
    plan = mixing.plan_mix(sizes, share=0.3)
    rows = mixing.apply_mix(sizes, plan, importance=F.col("importance")).groupBy("importance").agg(F.sum("__mix_copies").alias("n")).collect()
    n = {r["importance"]: r["n"] for r in rows}
    assert n[1.0] + n[3.0] == 1200 and 2.3 < n[3.0] / n[1.0] < 3.9
