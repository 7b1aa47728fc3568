"""Deduplication, decontamination, packing, fingerprints and personal data against plain versions."""

import os
import random
import re
import textwrap
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from estatemill.llm import decontaminate, licences, packing, pii, simhash, sketch

SCHEMA = "doc_id long, text string, score string"
WORDS = "alpha beta gamma delta eta theta iota kappa lambda mu nu xi pi rho sigma tau phi chi psi omega".split()


def made_up_documents(n=120, seed=4):
    """Random words, with copies, near copies, odd rows and repeated ids."""
    rnd = random.Random(seed)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 400))) for _ in range(n)]
    for i in range(0, n, 6):
        words = texts[i].split()
        words[rnd.randrange(len(words))] = "changed"
        texts += [texts[i], " ".join(words)]
    rows = [(i * 7, t, "x") for i, t in enumerate(texts)]
    return rows + [(3, None, None), (4, "", "y"), (5, " \n ", "y"), (7, texts[1], "x"), (7, texts[1], "x"), (-20, "Énorme ligne\nÀ part", "z"), (10**12, "word " * 9000, "z")]


def test_fingerprints_link_like_a_comparison_of_all_pairs(spark):
    rows = made_up_documents()
    found = [(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    prints = {i: simhash.fingerprint(t) for i, t, _ in rows if i != 7}
    prints[7] = simhash.fingerprint(rows[1][1])
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and root(a) != root(b):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    assert sorted(found) == sorted((i, int(np.uint64(prints[i]).astype(np.int64)), root(i)) for i, _, _ in rows)


def test_golay_keys_meet_at_up_to_two_bits():
    offsets, used = simhash.codeword_offsets()
    rnd = random.Random(1)
    for _ in range(300):
        a = rnd.getrandbits(23)
        b = a
        for bit in rnd.sample(range(23), rnd.randint(0, 2)):
            b ^= 1 << bit
        keys, rest = simhash.segment_keys(np.array([a, b]), offsets)
        assert {*keys[0][used[rest[0]]]} & {*keys[1][used[rest[1]]]}


def test_fingerprint_keys_are_never_broadcast(spark):
    # A few fingerprints have far more keys than the planner expects.
    links = simhash.fingerprint_links(spark.range(1000).withColumnRenamed("id", "fingerprint"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_with_a_row_per_document_are_never_broadcast(spark):
    rows = spark.range(200).selectExpr("id AS doc_id", "concat_ws(' ', sequence(id, id + 9)) AS text")
    found = simhash.near_duplicates(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
    assert found.count() == 200


def test_more_bits_than_the_keys_cover_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.fingerprint_links(spark.createDataFrame([(1,)], "fingerprint long"), 6)


@pytest.mark.parametrize("at_once", [5_000, 3])
def test_contamination_matches_a_search_at_every_word(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", at_once)
    docs = made_up_documents()
    items = [(i, " ".join(docs[i][1].split()[3:18])) for i in range(0, 40, 3)] + [(100, "Énorme, LIGNE"), (101, None), (102, "?!"), (None, "alpha"), (103, "changed")]
    windows = {}
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words and item is not None else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(str(item))
    want = []
    for doc, text, _ in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, names = set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    names |= found
        want.append((doc, len(words), len(hit), sorted(names)))
    found = decontaminate.find_contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect()) == sorted(want)
    assert "score" in found.columns


def test_packed_pieces_hold_every_id_once_and_leave_no_gap(spark):
    rows = made_up_documents() + [(8, "end <|endoftext|> of", "x")]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc, at, zlib.crc32(ids[at : at + 1024].tobytes()), len(ids)) for at in range(0, len(ids), 1024)]
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), packing.vocabulary(), ["doc_id"]).collect()
    assert sorted((r["doc_id"], r["start"], zlib.crc32(r["ids"]), r["doc_tokens"]) for r in found) == sorted(want)
    ends = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024 and sum(1024 - n for n in ends.values()) < 0.1 * sum(ends.values())


def test_best_fill_is_the_closest_of_all_choices():
    rnd = random.Random(2)
    for _ in range(60):
        counts = {rnd.randint(1, 40): rnd.randint(1, 3) for _ in range(5)}
        room = rnd.randint(1, 90)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.best_fill(counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_likeness_is_the_exact_share_of_common_paragraphs(spark):
    rnd = random.Random(6)
    lines = [" ".join(rnd.choices(WORDS, k=6)) + str(i) for i in range(300)]
    pairs = [("", ""), ("", "a"), *[("\n".join(rnd.sample(lines, rnd.randint(0, 120))), "\n".join(rnd.sample(lines, rnd.randint(0, 120)))) for _ in range(30)]]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "row long, a string, b string")
    found = sketch.likeness(rows.select("row", sketch.digests(rows["a"]).alias("a"), sketch.digests(rows["b"]).alias("b")), "row", "a", ["b"])
    for r in found.collect():
        a, b = ({x for x in t.split("\n") if x} for t in pairs[r["row"]])
        assert r["b"] == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0)


def test_short_texts_with_a_common_half_are_alike(spark):
    rnd = random.Random(3)
    pairs = []
    for n in (8, 15, 30, 50, 70, 90, 110, 200):
        half, a, b = ([f"{rnd.choice(WORDS)}{rnd.randrange(1000)}" for _ in range(n // 2)] for _ in range(3))
        pairs.append((" ".join(half + a), " ".join(half + b)))
    pairs.append((pairs[3][0], pairs[-1][0]))
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "row long, a string, b string")
    found = sketch.likeness(rows.select("row", sketch.digests(rows["a"]).alias("a"), sketch.digests(rows["b"]).alias("b")), "row", "a", ["b"])
    alike = {r["row"]: r["b"] for r in found.collect()}
    assert alike.pop(len(pairs) - 1) == 0
    assert all(0.2 <= share <= 0.6 for share in alike.values()), alike


def test_texts_without_spaces_share_their_common_half(spark):
    rnd = random.Random(5)
    half, a, b = ("".join(chr(rnd.randrange(0x4E00, 0x9FA5)) for _ in range(1500)) for _ in range(3))
    rows = spark.createDataFrame([(0, half + a, half + b)], "row long, a string, b string")
    found = sketch.likeness(rows.select("row", sketch.digests(rows["a"]).alias("a"), sketch.digests(rows["b"]).alias("b")), "row", "a", ["b"])
    assert found.first()["b"] == pytest.approx(0.5, abs=0.1)


def test_hashed_ids_spread_over_ranges(spark):
    rnd = random.Random(8)
    ids = sorted((rnd.getrandbits(63) - (1 << 62) for _ in range(20_000)), reverse=True)
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    assert {r["text"]: r["next"] for r in sketch.with_next(rows, "doc_id", "text").collect()} == {str(i): str(j) for i, j in zip(ids, [*ids[1:], ids[0]])}
    bounds = sorted({*rows.agg({"doc_id": "min"}).first(), *ids[:: len(ids) // 256]})
    largest = rows.groupBy(sketch._range_of(rows["doc_id"], bounds).alias("r")).count().agg({"count": "max"}).first()[0]
    assert largest < 30


def test_next_row_follows_across_chunks_and_wraps(spark):
    ids = [5, 6, 63, 64, 65, 700_000, 700_001, -3, 10**12, 6]
    rows = spark.createDataFrame([(i, f"t{n}") for n, i in enumerate(ids)], "doc_id long, text string")
    order = sorted(((i, f"t{n}") for n, i in enumerate(ids)), key=lambda r: (-r[0], r[1]))
    found = {r["text"]: r["next"] for r in sketch.with_next(rows, "doc_id", "text").collect()}
    assert found == {a[1]: b[1] for a, b in zip(order, order[1:] + order[:1])}


def passes_luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def strict_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, valid in kinds for m in re.finditer(p, text or "") if valid(m[0])]


# Invented personal data and near misses.
PIECES = [
    "a@b.c", "a.b@c-d.ef", "@", ".", "1.2.3.4", "256.1.1.1", ".5", "4111111111111111", "4111-1111 1111 1111", "+1 (017) 555-7713", "+12", "+", "-", " ",
    "é", "😀", "1", "22", "55 66", "+49.30.1234567", "xxxx", "a@b", "%", "(", 'token = "ab12cd34ef56ab12cd34ef56"', "joe [at] site [dot] com", "\n",
]


def test_personal_data_keeps_every_strict_match(spark):
    rnd = random.Random(5)
    rows = [(i, "".join(rnd.choices(PIECES, k=rnd.randint(0, 12))), "x") for i in range(1500)]
    rows += [(9001, None, "x"), (9002, "7" * 30_000, "x"), (9003, "a." * 20_000, "x")]
    texts = {i: t for i, t, _ in rows}
    for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect():
        assert [tuple(s) for s in r["base"]] == strict_spans(texts[r["doc_id"]])
        assert {*map(tuple, r["base"])} <= {*map(tuple, r["spans"])}


def test_redaction_replaces_spans_and_nothing_else(spark):
    rows = [(1, "mail a@b.com, ring +1 (017) 555-7713 now", "x"), (2, "nothing here", "x"), (3, None, "x"), (4, "", "x")]
    found = {r["doc_id"]: r["text"] for r in pii.redact(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: "mail [email], ring [phone] now", 2: "nothing here", 3: None, 4: ""}


def test_licences_are_found_in_other_spellings(spark):
    mit = dict(reversed(licences.KNOWN_TEXTS))["MIT"]
    rows = [
        (1, "Copyright (c) 2020 Someone\n\n" + mit.replace("sublicense", "sub-license").upper(), "x"),
        (2, "/* " + mit.replace("\n", "\n * ") + " */", "x"),
        (3, None, "x"),
        (4, "A story.\nReleased under the MIT Licence!\nReleased under the MIT License of Smith", "x"),
    ]
    found = licences.find_licences(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(licences.KNOWN_TEXTS, "licence string, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, "MIT", 0), (2, "MIT", 0), (4, "MIT", 2)]


def test_redaction_leaves_no_strict_match(spark):
    rnd = random.Random(8)
    # Invented phone numbers that look like addresses in part.
    rows = [(1, "ring +1.415.555.0132 now", "x"), (2, "ring +33.1.42.68.53.00 now", "x")]
    rows += [(i, "".join(rnd.choices(PIECES, k=rnd.randint(0, 12))), "x") for i in range(10, 1500)]
    found = {r["doc_id"]: r["text"] for r in pii.redact(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1], found[2]) == ("ring [phone] now", "ring [phone] now")
    assert [(text, found[i]) for i, text, _ in rows if strict_spans(found[i])] == []


def test_licences_below_any_number_of_copyright_lines_and_with_long_names(spark):
    known = dict(reversed([k for k in licences.KNOWN_TEXTS if len(k[1]) > 600]))
    holders = "\n".join(f"Copyright (c) {1900 + i % 120} Holder number {i} and everybody who helped" for i in range(300))
    names = " and ".join(f"Company {i}" for i in range(60))
    isc = known["ISC"].replace("THE AUTHOR BE LIABLE", f"{names} BE LIABLE")
    long = "Copyright notice: provided by " + "some one " * 400_000 + "in no event shall " * 10_000
    rows = [(1, holders + "\n\n" + known["MIT"], "x"), (2, holders.replace("\n", " ") + " " + " ".join(known["MIT"].split()), "x"), (3, isc, "x"), (4, long, "x")]
    found = licences.find_licences(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(licences.KNOWN_TEXTS, "licence string, text string"))
    assert {(r["doc_id"], r["licence"]) for r in found.collect() if r["line"] <= 1} == {(1, "MIT"), (2, "MIT"), (3, "ISC")}


def test_full_licence_texts_are_found_at_any_line_width(spark):
    full = [(name, text) for name, text in licences.KNOWN_TEXTS if len(text) > 600]
    assert {"MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= {name for name, _ in full}
    rows, want = [], []
    for name, text in full:
        for width in (60, 70, 72, 76, 78, 80, 100, 10**6):
            paragraphs = [textwrap.fill(" ".join(p.split()), width) for p in text.split("\n\n")]
            rows.append((len(rows), "\n\n".join(paragraphs), "x"))
            want.append(name)
        rows.append((len(rows), " ".join(text.split()), "x"))
        want.append(name)
    for name in ("MIT", "ISC"):
        text = dict(full)[name]
        for above in (f"{name} License\n\nCopyright (c) 2020 Someone\n\n", f"The {name} License ({name})\n\nCopyright Someone\nAll rights reserved.\n\n", f"{name} License "):
            rows.append((len(rows), above + text, "x"))
            want.append(name)
    found = licences.find_licences(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(licences.KNOWN_TEXTS, "licence string, text string"))
    whole = {r["doc_id"]: r["licence"] for r in found.collect() if r["line"] <= 1}
    assert [whole.get(i) for i in range(len(rows))] == want


def test_notices_and_identifiers_are_found_inside_documents(spark):
    notice = """# A tool.
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.

print()"""
    rows = [
        (1, notice, "x"),
        (2, "// SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR MIT)\ncode", "x"),
        (3, "/* SPDX-License-Identifier: GPL-2.0 */", "x"),
        (4, "Copyright 2020 Someone. Licensed under the Apache License, Version 2.0.", "x"),
        (5, "A copyright story, by permission.\nNo license.", "x"),
    ]
    found = licences.find_licences(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(licences.KNOWN_TEXTS, "licence string, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, "GPL-2.0-or-later", 3), (2, "GPL-2.0-or-later", 1), (2, "MIT", 1), (3, "GPL-2.0-only", 1), (4, "Apache-2.0", 1)]


def test_long_white_space_has_the_ids_of_the_tokenizer():
    encoding = packing.load_encoding(packing.vocabulary())
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for run in (" " * 12_000, "\n" * 12_001, " \n\t " * 3000, "\x1c" * 12_000):
        for text in (run, f"one{run}two", f"{run}2{run}", f"a{run}, b {run}", f"{run}\nx"):
            assert packing.token_ids(encoding, text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_millions_of_white_space_characters_are_packed(spark):
    texts = [" " * 3_000_000, "a" + "\n" * 1_500_000 + "b", None, "word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack_documents(docs, packing.vocabulary(), ["doc_id"])
    total = packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert len(total) == 4 and all(r["sum(length)"] == r["max(doc_tokens)"] for r in total)
