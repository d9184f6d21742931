"""Corpus operators against brute-force versions and exact round trips, on small made-up texts with odd rows."""

import hashlib
import os
import random
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import (decontaminate, fingerprints, language_id, license_scan, line_dedup, near_duplicates, packing,
                          personal_data, quality, url_filter)
from postlens.llm.queries import URL_RULES, tokenizer_json

SCHEMA = "doc_id long, text string, lang string, kept string, rule string"


def words(rng, n, stem="w"):
    return " ".join(f"{stem}{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, NULLs, empty and long texts, repeated rows, clashing column names."""
    rng = random.Random(3)
    base = words(rng, 120)
    passage = ". ".join(words(rng, 8, "p") for _ in range(9)) + "."
    texts = [base, base, base.replace("w1", "v1", 1), base.upper(), words(rng, 60) + " " + passage, passage + " " + words(rng, 60),
             None, "", "   ", "one", "two words", words(rng, 20_000), "naïve café ÿ², it's <|endoftext|> Ωmega 漢字 x"]
    out = [(i + 1, t, "en", "x", "y") for i, t in enumerate(texts)]
    return out + [out[4], (None, base, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups(docs, empty):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, 4).collect()}
    assert [got[i]["component_id"] for i in (1, 2, 3, 4)] == [1, 1, 1, 1]
    assert sorted(i for i in got if i and got[i]["kept"]) == [1, 5, 6, 7, 8, 9, 10, 11, 12, 13]
    assert got[None]["component_id"] == 1 and not got[None]["kept"]
    assert (got[7]["n_shingles"], got[8]["n_shingles"], got[10]["n_shingles"], got[1]["n_shingles"]) == (0, 0, 1, 117)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = words(rng, 80).split()
        for edits in range(12):
            copy = list(base)
            for at in rng.sample(range(80), edits // 3):
                copy[at] = f"e{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(df).collect()} == dict(enumerate(group))


def test_letters_from_one_form_equal_brute_force(spark):
    """Made-up letters from one form with 26 two-way choices: most are alike, few similar enough to link."""
    rng = random.Random(7)
    form = [words(rng, 7).split() for _ in range(26)]
    texts = [" ".join(" ".join(part) + (" yes" if rng.random() < 0.5 else " no") for part in form) for _ in range(1500)]
    held = np.array([[text.split()[7::8][i] == "yes" for i in range(26)] for text in texts])
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(texts)):
        for b in np.flatnonzero((held[:a] != held[a]).sum(axis=1) <= 8):  # more differences leave far less than 80 %
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(int(b))))
                group[high] = low
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    expected = {i: top(i) for i in range(len(texts))}
    assert 500 < len(set(expected.values())) < 1500
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(df).collect()} == expected


def test_edited_copies_are_linked_to_their_original(spark):
    """Made-up copies, each edited on its own: similar to the original, but not to each other."""
    rng = random.Random(6)
    base = words(rng, 200).split()
    texts = [" ".join(base)]
    for i in range(3000):
        copy = list(base)
        for at in rng.sample(range(10, 190, 8), 4):
            copy[at] = f"e{i}x{at}"
        texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = near_duplicates.near_duplicate_groups(df).collect()
    assert len(got) == 3001 and {r["component_id"] for r in got} == {0}


def test_connected_groups_equal_union_find(spark):
    """Paths, stars, loops, repeated links and random links, in two graphs that share their nodes."""
    rng = random.Random(9)
    graphs = {"x": [(i, i + 1) for i in range(40)] + [(99, i) for i in range(60, 99)] + [(i, 200) for i in range(201, 230)] + [(300, 300)],
              "y": [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] * 2}
    expected = set()
    for name, links in graphs.items():
        group = {node: node for a, b in links if a != b for node in (a, b)}
        for a, b in links:
            if a != b:
                low, high = sorted((group[a], group[b]))
                group = {node: low if g == high else g for node, g in group.items()}
        expected |= {(name, node, root) for node, root in group.items()}
    df = spark.createDataFrame([(name, a, b) for name, links in graphs.items() for a, b in links], "name string, a long, b long")
    got = [tuple(r) for r in near_duplicates.connected(df.select("a", "b", "name"), "name").collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_groups_are_followed_in_few_steps(spark, monkeypatch):
    """Links that are groups already need one step, and a path of 64 nodes few; each step costs shuffles however few links there are."""
    steps, materialize = [], near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", lambda df, name: steps.append(name) or materialize(df, name))
    star = spark.range(1, 50).selectExpr("id as a", "0L as b")
    assert near_duplicates.connected(star).where("root = 0").count() == 50 and len(steps) == 1
    steps.clear()
    path = spark.range(63).selectExpr("id as a", "id + 1 as b")
    assert near_duplicates.connected(path).where("root = 0").count() == 64 and len(steps) <= 15


def test_repeated_passage_stays_once(docs, rows, empty):
    out = line_dedup.remove_repeated_passages(docs).collect()
    assert len(out) == len(rows)
    by_id = {r["doc_id"]: r for r in out}
    assert by_id[1]["text"] == rows[0][1] and by_id[5]["removed_chars"] == 0
    # Chunks that reach over an end of the passage stay.
    passage = rows[5][1][:rows[5][1].rindex(".") + 1]
    assert passage not in by_id[6]["text"] and by_id[6]["removed_chars"] > 0.3 * len(passage)
    assert by_id[6]["text"].endswith(rows[5][1][-200:])
    assert by_id[7]["text"] is None and by_id[8]["text"] == "" and by_id[12]["text"] == rows[11][1]
    assert line_dedup.remove_repeated_passages(empty).count() == 0


def test_chunks_join_to_the_text(docs):
    out = line_dedup.with_chunks(docs.where("text is not null"), "text").select("text", F.array_join("_chunks", "").alias("again"))
    assert all(r["text"] == r["again"] for r in out.collect())


def test_chunks_of_texts_with_the_mark_join_to_the_text(spark):
    texts = ["\x1e", "a\x1e0b\x1e1, c\x1e. d", "no mark, here", "x" * 100_000, "、。" * 50]
    df = line_dedup.with_chunks(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    assert [r["again"] for r in df.select(F.array_join("_chunks", "").alias("again")).collect()] == texts


def test_pieces_end_alike_with_and_without_the_mark(spark):
    """Made-up texts of few characters, so that spaces, tabs, line breaks and punctuation meet in all orders."""
    rng = random.Random(8)
    texts = ["", " ", ".", "a" * 30, " " * 60] + ["".join(rng.choices("abé \t\n.,", [9, 9, 9, rng.randint(1, 9), 1, 1, rng.randint(0, 1), 1], k=rng.randint(1, 300)))
                                                for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select(line_dedup.pieces(F.col("text")).alias("fast"), F.split("text", line_dedup.PIECE_END, -1).alias("plain")).collect()
    assert all(r["fast"] == r["plain"] for r in got)


def test_texts_are_cut_once_to_find_and_once_to_remove_passages(docs, monkeypatch):
    calls, with_chunks = [], line_dedup.with_chunks
    monkeypatch.setattr(line_dedup, "with_chunks", lambda *args: calls.append(args) or with_chunks(*args))
    assert any(r["removed_chars"] for r in line_dedup.remove_repeated_passages(docs).collect())
    assert len(calls) == 2


@pytest.mark.parametrize("stops", [0, 3, 5, 7, 10])
def test_passages_between_two_texts_are_found(spark, stops):
    """Passages of 55 made-up words with few punctuation marks, each pasted into two texts; one text also holds the mark."""
    rng = random.Random(stops)
    rows, passages = [], []
    for i in range(60):
        passage = words(rng, 55).split()
        for at in rng.sample(range(54), stops):
            passage[at] += ","
        passages.append(" ".join(passage))
        rows += [(2 * i, f"{words(rng, 30)} {passages[-1]} {words(rng, 30)}"),
                 (2 * i + 1, f"{words(rng, 25)} {passages[-1]} {words(rng, 25)}{chr(30) * (i == 0)}")]
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[2 * i]["text"] == rows[2 * i][1] for i in range(60))
    cut = [got[2 * i + 1]["removed_chars"] for i in range(60)]
    assert sum(n >= 100 for n in cut) >= 57
    assert all(n <= len(p) + 2 for n, p in zip(cut, passages))
    # What was cut is one part of the passage, with the spaces around it.
    for i in range(60):
        before, after, n = rows[2 * i + 1][1], got[2 * i + 1]["text"], cut[i]
        assert any(before[k:k + n] in f" {passages[i]} " and before[:k] + before[k + n:] == after for k in range(len(before)))


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer
    source = tokenizer_json()
    tokenizer = Tokenizer.from_str(source)
    got = packing.pack_documents(docs, source, capacity=64).collect()
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(doc_id, k // 64, k, len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64].tobytes())) for k in range(0, len(ids), 64)]
    key = lambda r: tuple(-1 if x is None else x for x in r[:5])
    assert sorted(map(key, got)) == sorted(map(key, want))
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(empty, source).count() == 0


def test_best_fit_equals_one_by_one():
    rng = random.Random(1)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    bins = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(bins) if room >= length]
        if fits:
            bins[min(fits, key=lambda i: bins[i])] -= length
        else:
            bins.append(50 - length)
    counts = {n: lengths.count(n) for n in set(lengths)}
    runs = packing.best_fit(counts, 50)
    assert len({first for _, _, first, _, _ in runs}) <= len(bins)
    used = set()
    for length, n in counts.items():
        own = sorted(r for r in runs if r[0] == length)
        for rank in range(n):
            _, low, first, each, _ = [r for r in own if r[1] <= rank][-1]
            used.add(first + (rank - low) // each)
    assert len(used) == len(bins)


def test_personal_data(spark, empty):
    # All values are made up for the test.
    text = "Mail a.b@c.example.org, 4111 1111 1111 1111 or +1 (555) 010-9999 from 10.0.0.255 not 10.0.0.256; x@y"
    df = spark.createDataFrame([(1, text), (2, None), (3, "1" * 50_000 + " " + "a" * 50_000 + "@"), (1, text)], "doc_id long, text string")
    got = personal_data.find_personal_data(df).select("*", personal_data.generalise(F.col("text"), F.col("base_spans")).alias("safe")).collect()
    assert len(got) == 4
    first = [r for r in got if r["doc_id"] == 1][0]
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in first["base_spans"]] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert first["safe"] == "Mail <email>, <card> or <phone> from <ip> not 10.0.0.256; x@y"
    assert all(r["base_spans"] == [] for r in got if r["doc_id"] != 1)
    assert personal_data.find_personal_data(empty).count() == 0


def test_words_that_reveal_a_value_are_found(spark):
    lines = [(i, f"Ask Zebulon{' now' * i} under zeb@mail.example.org please") for i in range(6)]
    lines += [(10 + i, f"please do now ask number {i} under line") for i in range(60)]
    got = personal_data.find_personal_data(spark.createDataFrame([*lines, (99, "I met Zebulon there")], "doc_id long, text string"))
    found = {r["doc_id"]: [s["value"] for s in r["term_spans"]] for r in got.collect()}
    assert found[99] == ["Zebulon"] and found[10] == []


def test_a_name_inside_its_own_address_is_found(spark):
    """Made-up lines: the name reveals the address, although the address holds it; parts of a number reveal nothing."""
    lines = [(i, f"{w} Alice or alice@mail.example.org or +1 (555) 010-9999 {w}") for i, w in enumerate(["so", "then", "now", "here", "please", "soon"])]
    lines += [(10 + i, f"{w} or (555) then now here please soon {i}") for i, w in enumerate(["so"] * 60)]
    long = " ".join(f"word{i}" for i in range(5000))
    df = spark.createDataFrame([*lines, (98, long), (99, "Alice was there")], "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["term_spans"]] for r in personal_data.find_personal_data(df).collect()}
    assert found[99] == ["Alice"] and found[98] == [] and found[10] == [] and found[0] == ["Alice"]


def test_benchmark_items_with_other_values_are_found(spark, docs, empty):
    item = "A train leaves town at 9 with 120 people and Anna counts every red seat before it reaches the old harbour"
    other = item.replace("9", "7").replace("120", "85").replace("Anna", "Peter")
    mixed = item.replace("at 9 with 120", "at 4 with 4")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    df = spark.createDataFrame([(1, "so. " + item), (2, other + " and more"), (3, mixed), (4, None), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["verbatim"] for r in decontaminate.benchmark_leaks(df, bench).collect()}
    assert got == {1: True, 2: False}
    assert decontaminate.remove_contaminated(docs, bench).columns == docs.columns
    assert decontaminate.remove_contaminated(docs, bench).count() == docs.count()
    assert decontaminate.benchmark_leaks(empty, bench).count() == 0
    assert decontaminate.benchmark_leaks(df, bench.limit(0)).count() == 0


def test_benchmark_items_with_changed_middle(spark):
    """Made-up questions of 30 words, copied with one word replaced, added or left out in the middle."""
    rng = random.Random(8)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(30)]
    numbers = plain[:11] + ["12", "Ann", "30", "km", "Bob", "7", "45", "Eve"] + plain[19:]
    middle = max(plain[11:19])
    texts = [plain[:15] + ["instead"] + plain[16:], plain[:15] + ["also"] + plain[15:], plain[:15] + plain[16:],
             [("instead" if w == middle else w) for w in plain], numbers, plain[:8]]
    bench = spark.createDataFrame([(1, " ".join(plain)), (2, " ".join(numbers))], "item_id long, text string")
    df = spark.createDataFrame([(i, "so " + " ".join(t) + " then") for i, t in enumerate(texts)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(df, bench).collect())
    assert got == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 2)]


@pytest.mark.parametrize("change", [str.lower, str.upper, str.title, lambda t: t.replace(" ", "\u00a0"),
                                    lambda t: t.replace("harbour", "\u201charbour\u201d").replace("red", "\u2018red\u2019")])
def test_benchmark_items_in_other_typography_are_found(spark, change):
    """Made-up questions, copied in other case, with no-break spaces and with curly quotes."""
    items = ["How many red boats does Anna see before the old harbour closes at 9 and the last train leaves the quiet town?",
             "Name the river that runs past the mill where Peter and his sister once kept their three grey horses."]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    clean = "the old harbour and the mill are quiet when the last train leaves and Anna sees the river"
    df = spark.createDataFrame([(i, f"so, {change(item)} and then") for i, item in enumerate(items)] + [(9, change(clean))], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["verbatim"]) for r in decontaminate.benchmark_leaks(df, bench).collect()}
    assert got == {(0, 0, True), (1, 1, True)}


# How published licences are commonly stored, each in a folder that many systems have.
SYSTEM_LICENSES = "/usr/share/common-licenses"


@pytest.mark.parametrize("file, name", [("Apache-2.0", "Apache-2.0"), ("GPL-3", "GPL-3.0"), ("GPL-2", "GPL-2.0"), ("MPL-2.0", "MPL-2.0"), ("CC0-1.0", "CC0-1.0")])
def test_published_licenses_are_found_however_wrapped(spark, file, name):
    path = os.path.join(SYSTEM_LICENSES, file)
    if not os.path.exists(path):
        pytest.skip("this system has no licence texts")
    text = open(path, encoding="utf-8").read()
    forms = [text, textwrap.fill(text, 60), textwrap.fill(text, 97), " ".join(text.split()), text.upper().replace("LICENSE", "LICENCE"), text[:-200]]
    df = spark.createDataFrame(list(enumerate(forms)), "doc_id long, text string")
    got = {r["doc_id"]: r["whole_text"] and r["licenses"] for r in license_scan.scan_licenses(df, license_scan.license_table(spark)).collect()}
    assert got == {i: [name] for i in range(5)} | {5: False}


def test_short_licenses_with_their_owner(spark):
    mit = " ".join(license_scan.MIT_TERMS.split())
    bsd = " ".join(license_scan.BSD_TERMS.format(license_scan.BSD_NAMES, "HOLDER").split())
    owners = ["Copyright (c) 2020 Nobody", "(c) 2020 Nobody", "© 2020 Nobody", "Copyright 2019-2021, Nobody <no@body.example>", "Copyright (c) <year> <owner>"]
    texts = [f"{title}\n\n{owner}\n{rights}\n{textwrap.fill(terms, width)}\n" for terms, title in ((mit, "MIT License"), (bsd, "BSD 3-Clause License"))
             for owner in owners for rights, width in (("", 76), ("All rights reserved.", 79), ("", 10_000))]
    df = spark.createDataFrame(list(enumerate(texts + [mit[:-9], "copyright holders be liable"])), "doc_id long, text string")
    got = {r["doc_id"]: r["whole_text"] and r["licenses"] for r in license_scan.scan_licenses(df, license_scan.license_table(spark)).collect()}
    assert [got[i] for i in range(32)] == [["MIT"]] * 15 + [["BSD-3-Clause"]] * 15 + [False, False]


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, "the boat is in the old harbour and the sun is out", "en") for i in range(8)] + [(9, "½ ² ⅷ 12", "en"), (10, "_", None), (11, "12 é", None)]
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert (got[9], got[10], got[11]) == ("und", "und", "en")


def test_licenses(spark, empty):
    text = license_scan.MIT_TERMS.upper().replace(" ", "\n", 5)
    df = spark.createDataFrame([(1, "Copyright (c) 2020 Nobody\n" + text), (2, "Hi\nreleased under the M.I.T. licence\nreleased under the MIT licence"),
                                (3, None), (4, "")], "doc_id long, text string")
    known = license_scan.license_table(spark)
    got = {r["doc_id"]: (r["licenses"], r["whole_text"]) for r in license_scan.scan_licenses(df, known).collect()}
    assert got == {1: (["MIT"], True), 2: (["MIT"], False), 3: ([], False), 4: ([], False)}
    assert license_scan.scan_licenses(empty, known).count() == 0


def test_copyright_lines_are_left_out(spark):
    """Made-up copyright lines in all forms."""
    lines = ["(c) 2020 Nobody", "© 2020 Nobody", " * (C) Nobody", "(Copyright 2020 Nobody)", "-- ((c) Nobody", "Copyright (c) 2020 Nobody"]
    df = spark.createDataFrame([(f"{line}\nUse it",) for line in [*lines, "-" * 100_000, "(" * 100_000]], "text string")
    assert {r[0] for r in df.select(license_scan.canonical_license_text(F.col("text"))).collect()} == {"use it"}


def test_urls(spark):
    urls = ["http://WWW.example.com/en/1", "https://a.example.com/en/1?x", "http://b.com/", "http://b.com", "ftp://x.net/es/", None, "no url",
            "http://xexample.com/en/2", "http://x.net/es#/"]
    df = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    got = url_filter.judge_urls(df, rules).collect()
    assert len(got) == 10
    assert [(r["rule"], r["verdict"]) for r in sorted(got, key=lambda r: r["page_id"])[1:]] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), (None, "allow"), ("net/es/", "block"),
        (None, "allow"), (None, "allow"), ("com/", "allow"), (None, "allow")]


def test_fingerprints(docs, rows, empty):
    df = docs.where("doc_id is not null").distinct()
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(df, every=1).collect()}
    texts = {r[0]: r[1] or "" for r in rows if r[0]}
    assert len(got) == len(texts)
    for i, text in texts.items():
        following, cut = texts[i - 1 if i > 1 else max(texts)], len(text) // 3
        assert got[i]["edited_sha256"] == hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()
    prints = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    assert prints[1] == prints[2]
    assert {i: r["similar"] for i, r in got.items()} == {
        i: sum((a ^ b).bit_count() <= 3 for b in prints.values()) - 1 for i, a in prints.items()}
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_language_and_quality(spark, data_root, empty):
    folder = os.path.join(data_root, "sf0.01")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    held = language_id.identify_languages(table).join(table, "doc_id").where("held_out")
    assert held.where("lang = lang_pred").count() >= 0.95 * held.count()
    odd = spark.createDataFrame([(1, None, None), (2, "12 !", "en")], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in language_id.identify_languages(odd).collect()} == {"und"}
    assert language_id.identify_languages(empty).count() == 0

    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.select_target_like(table, labels).join(labels, "doc_id")
    good = judged.where("quality = 1 and toxic = 0")
    bad = judged.where("quality = 0 or toxic = 1")
    assert good.where("kept").count() >= 0.97 * good.count()
    assert bad.where("kept").count() <= 0.2 * bad.count()
    assert quality.select_target_like(empty, labels).count() == 0


def test_kth_largest(spark):
    values = [1.5, -3.0, 1.5, 0.0, 7.25, 7.25, 1e9, -1e9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [quality.kth_largest(df, "v", k) for k in range(1, 9)] == sorted(values, reverse=True)
