"""Text operators against brute-force versions on small, odd tables made up for the test."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from clinscore.llm import (
    chat,
    decontamination,
    licenses,
    near_dedup,
    packing,
    quality,
    range_coder,
    substring_dedup,
    token_files,
    tokens,
    toxicity,
    urls,
    words,
)
from clinscore.llm.batches import small_batches

SCHEMA = "doc_id long, text string, lang string, component string, word string"
BLANK = r"[^\x20\x09-\x0D]+"
LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("abcdefghij"[k % 10] * (1 + k // 10) + "é" * (k % 3 == 0) for k in rng.integers(0, 90, n).tolist())


LONG = prose(1, 400)
TEXTS = {
    0: LONG,
    1: LONG,
    2: LONG.replace("aé", "Zz", 1),
    3: None,
    4: "",
    5: " \n\t ",
    6: "one two",
    7: "One two",
    8: prose(2, 60) + "\n" + " ".join(LONG.split()[50:90]) + "\r\nAll rights  reserved.",
    9: prose(3, 30_000),
    10: "same line\nsame line\n\nsame line ### | a b c a b c",
    11: "Licensed under CC BY-NC 4.0.\n" + prose(4, 70),
    12: " ".join(LONG.split()[50:63]),
}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, None, "x", "y") for k, t in TEXTS.items()], SCHEMA).repartition(3).cache()


def test_repeated_sequences_are_cut_like_brute_force(docs):
    first = {}
    for k, text in TEXTS.items():
        words = re.findall(BLANK, text or "")
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), k)
    for chunk_bytes in (8 << 20, 20_000):
        got = {r.doc_id: r for r in substring_dedup.cut_repeated(docs, chunk_bytes=chunk_bytes).collect()}
        for k, text in TEXTS.items():
            words = re.findall(BLANK, text or "")
            gone = [False] * len(words)
            for i in range(len(words) - 12):
                if first[tuple(words[i : i + 13])] < k:
                    gone[i : i + 13] = [True] * 13
            kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
            row = got[k]
            assert (row.n_words, row.n_removed) == (len(words), sum(gone))
            assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
            assert row.text == text if not any(gone) else row.text.split() == kept.split()


def test_texts_whose_hashes_collide_keep_their_words(monkeypatch):
    whole = substring_dedup.run_hashes

    def colliding(words, length, base=substring_dedup._BASES[0]):
        found = whole(words, length, base)
        return found >> np.uint64(56) << np.uint64(56) if base == substring_dedup._BASES[0] else found

    monkeypatch.setattr(substring_dedup, "run_hashes", colliding)
    texts = [" ".join(f"w{k}x{i}" for i in range(40)) for k in range(30)]
    chunks = [pa.table({"doc_id": [k], "text": [t], "chunk": pa.array([k], pa.int32())}) for k, t in enumerate([*texts, texts[0]])]
    join = lambda parts, key, k: pa.concat_tables(parts).filter(pc.equal(pa.concat_tables(parts)[key], k))
    marks = substring_dedup._mark(pa.concat_tables(substring_dedup._send(c, 13, 1) for c in chunks))
    sent = [substring_dedup._send_checks(c, join([marks], "chunk", k), 13, 1) for k, c in enumerate(chunks)]
    marks = substring_dedup._confirm(pa.concat_tables(sent))
    removed = [substring_dedup._cut(c, join([marks], "chunk", k), 13, 1)["n_removed"][0].as_py() for k, c in enumerate(chunks)]
    assert removed[:-1] == [0] * 30
    assert removed[-1] > 0


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for k, text in TEXTS.items():
        w = re.findall(BLANK, lower(text))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in got.items()} == {
        k: (len(s), component[k], component[k] == k) for k, s in sets.items()
    }


def test_lower_thresholds_find_their_pairs(spark):
    assert (near_dedup.bands_for(75), near_dedup.least_agreeing(75)) == (32, 73)
    texts = []
    for k in range(40):
        words = [f"w{k}x{i}" for i in range(304)]
        texts += [" ".join(words[:234]), " ".join(words[70:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, percent=50).where("not kept").collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 80, 2))


def test_chains_of_similar_texts_form_one_component(spark):
    """Each text differs a little from the next; the ends are far apart."""
    words = LONG.split()
    chain = [(k, " ".join(words[20 * k : 20 * k + 300])) for k in range(6)]
    got = near_dedup.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_contamination_matches_brute_force(spark, docs):
    items = [(1, " ".join(LONG.split()[40:75])), (2, "one two"), (2, "one two"), (3, None), (4, "?!"), (11, "RESERVED")]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = re.findall(LETTERS, lower(text))
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    got = {r.doc_id: r for r in decontamination.contamination(docs, table).collect()}
    for k, text in TEXTS.items():
        w, found = re.findall(LETTERS, lower(text)), set()
        hit = [False] * len(w)
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    found |= windows[tuple(w[i : i + n])]
                    hit[i : i + n] = [True] * n
        n_hit = sum(hit)
        row = got[k]
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), n_hit, sorted(found))
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= len(w))


def test_quality_counts_match_brute_force(docs):
    for row in quality.judge(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(BLANK, text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + j for i in range(len(words) - 2) for j in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [x for x in text.split("\n") if re.search(BLANK, x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


def test_license_phrases_and_templates(docs):
    got = {r.doc_id: r for r in licenses.license_labels(docs).collect()}
    assert (got[8].n_base, got[8].base_labels, got[8].labels) == (1, "reserved", "reserved")
    assert got[8].first_word == got[8].last_word == got[8].n_words - 3
    assert (got[11].n_base, got[11].base_labels, got[11].first_word) == (1, "cc-by", 2)
    assert "cc-by-nc-4.0" in got[11].labels.split(",")
    assert (got[3].n_words, got[3].n_base, got[3].first_word, got[3].labels, got[3].score) == (0, 0, None, "", 0.0)


def test_restricted_licenses_are_not_taken_for_their_free_relatives(spark):
    lines = {
        "Licensed under CC BY 4.0.": "cc-by-4.0",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa-4.0",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd-4.0",
        "Licensed under the GNU Lesser General Public License, version 3.": "lgpl-3.0",
        "Licensed under CC BY 4.0.\nLicensed under CC BY-SA 4.0.": "cc-by-4.0,cc-by-sa-4.0",
    }
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {k: set() for k in range(len(lines))}
    for r in licenses.template_matches(docs).collect():
        found[r.doc_id].add(r.label)
    assert [",".join(sorted(x)) for x in found.values()] == list(lines.values())


def test_license_passages_may_span_lines_and_differ_in_a_word(spark):
    mit = """Permission is hereby granted, free of charge, to any individual obtaining a copy
    of this software and associated documentation files (the "Software"), to deal
    in the Software without restriction, including without limitation the rights
    to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions:"""
    gpl = """it under the terms of the GNU General Public License as published by
    # the Free Software Foundation, either version {} of the License, or
    # (at your option) any later version."""
    texts = {
        "x " * 500 + "Licensed under the Apache\nLicense, Version 2.0. " + "y " * 500: "apache-2.0",
        "Licensed under the Apache License, Version 1.0.": "",
        "Released under MIT License.": "mit",
        "Licensed under\nCC BY-NC\n4.0": "cc-by-nc-4.0",
        "Available under CC BY 4.0, pictures under CC BY-SA 4.0": "cc-by-4.0,cc-by-sa-4.0",
        "This work is licensed under the Creative Commons\nAttribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
        mit: "mit",
        "# You can redistribute it and/or modify\n# " + gpl.format(3): "gpl-3.0",
        "# You can redistribute it and/or modify\n# " + gpl.format(2): "",
        "released " + "x " * 50 + "under the " + "x " * 50 + "mit license": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {k: set() for k in range(len(texts))}
    for r in licenses.template_matches(docs).collect():
        found[r.doc_id].add(r.label)
    assert [",".join(sorted(x)) for x in found.values()] == list(texts.values())


def test_longest_fitting_url_rule_decides(spark):
    cases = {
        "http://Example.ORG/es/1?x#y": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://a.b.org/": ("a.b.org", "/", "org/", "allow"),
        "https://a.org?q=/": ("a.org", "", None, "allow"),
        "http://x.com/a.org/de/": ("x.com", "/a.org/de/", None, "allow"),
        "http://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
        "http://x.net/setup.exe": ("x.net", "/setup.exe", None, "block"),
        "notorg/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://x.net/" + "é" * 5000 + ".zip": ("x.net", "/" + "é" * 5000 + ".zip", None, "block"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))


def test_chat_turns_survive_control_strings(spark):
    turns = [  # invented turns, some made of the format's own marks
        (1, 0, "user", "<turn user>\\<end>"),
        (1, 1, "assistant", "a\\"),
        (1, 2, None, None),
        (1, 3, "assistant", "é<image 0>"),
        (2, 0, "assistant", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    text = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert got[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (12, hashlib.sha256("a\\é<image 0>".encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)


def test_attachments_become_placeholders():
    parts = [{"kind": "text", "text": "see ", "ref": None}, {"kind": "image", "text": None, "ref": "a.png"}]
    text, start, stop, attached = chat.format_turn("assistant", parts)
    assert text[start:stop] == "see <image 0>"
    assert attached == [{"kind": "image", "ref": "a.png", "tokens": chat.EXPANDED_TOKENS["image"]}]


def test_toxic_words_are_learnt_and_found(spark):
    rows = [(k, prose(k, 80) + (" grumblefoot" if k % 4 == 0 else "") * 3, int(k % 4 == 0)) for k in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    new = [(k, prose(k, 80) + (" Grumblefoot, grumblefoot! grumblefoot" if k % 2 else ""), None) for k in range(300, 340)]
    new += [(1, None, None), (2, "", None)]
    got = toxicity.score_texts(spark.createDataFrame(new, "doc_id long, text string, score int"), model).collect()
    assert {r.doc_id for r in got if r.score >= toxicity.THRESHOLD} == set(range(301, 340, 2))


def test_maximal_segments_match_their_definition():
    """Disjoint segments found by always taking the best stretch first."""
    rng = np.random.default_rng(5)
    for _ in range(200):
        values = np.where(rng.random(30) < 0.4, rng.integers(1, 9, 30), -1.5).tolist()

        def best(a, b, values=values):
            top = max(((sum(values[i:j]), i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0))
            if top[0] <= 0:
                return []
            i = -top[2]
            j = i - top[1]
            return [*best(a, i), (i, j), *best(j, b)]

        places = [i for i, v in enumerate(values) if v > 0]
        got = toxicity.maximal_segments(places, [values[i] for i in places], -1.5)
        assert sum(s for *_, s in got) == pytest.approx(sum(sum(values[i:j]) for i, j in best(0, 30)))
        assert max((s for *_, s in got), default=0) == pytest.approx(max((sum(values[i:j]) for i, j in best(0, 30)), default=0))


def test_range_coder_round_trip_and_checksum():
    rng = np.random.default_rng(2)
    for ids in ([7], rng.integers(0, 1 << 16, 5000), rng.zipf(1.4, 40_000) % 49_408, np.zeros(3000)):
        block = range_coder.encode(np.array(ids).astype("<u4"))
        assert (range_coder.decode(block) == ids).all()
    broken = bytearray(block)
    broken[8] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        range_coder.decode(bytes(broken))


def test_cached_encoding_equals_the_tokenizer():
    from tokenizers import Tokenizer

    texts = [t or "" for t in TEXTS.values()] + ["a  b", "a \n b", "\ta\t b", "a\xa0 b ", "a <|endoftext|>b", "́ x", "x \n\n"]
    for name in (packing.TOKENIZER, token_files.TOKENIZER):
        text = tokens.tokenizer_text(name)
        whole = Tokenizer.from_str(text).encode_batch(texts, add_special_tokens=False)
        assert tokens.CachedEncoder(text).encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in whole]


def test_words_share_one_encoding_whatever_their_case_and_marks():
    from tokenizers import Tokenizer

    text = tokens.tokenizer_text(token_files.TOKENIZER)
    texts = ["Straße, straße. (STRASSE)", "It's WE'LL we'll ,'s 12a", "\u0130x K\u212a \u03a3\u03a3", "<|StartOfText|> <|startoftext|>", "e\u0301 \xe9\t\xc9", "\xbd \u0414\u0434", ""]
    cached = tokens.CachedEncoder(text)
    whole = Tokenizer.from_str(text).encode_batch(texts, add_special_tokens=False)
    assert cached.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in whole]
    cached.encode(["word ,"])
    known = len(cached.words)
    cached.encode(["Word WORD word"])
    assert len(cached.words) == known


def test_token_files_read_back_in_document_order(spark, docs, tmp_path):
    text = tokens.tokenizer_text(token_files.TOKENIZER)
    token_files.write_tokens(docs, str(tmp_path / "ids"), text)
    got = {r.doc_id: r for r in token_files.read_documents(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for k, ids in zip(TEXTS, tokens.CachedEncoder(text).encode([t or "" for t in TEXTS.values()]), strict=True):
        ids += np.array([token_files.END_ID], "<u4").tobytes()
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_packed_sequences_have_no_gap_and_lose_nothing(docs):
    rows = packing.pack_documents(docs).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    pieces = packing.token_pieces(docs, tokens.tokenizer_text(packing.TOKENIZER)).collect()
    assert Counter((r.doc_id, r.piece, r.length) for r in rows) == Counter((r.doc_id, r.piece, r.length) for r in pieces)


def test_fillings_are_close_to_the_bound():
    sizes = np.clip(np.random.default_rng(3).lognormal(5.5, 1, 20_000), 1, 1024).astype(int)
    plan = packing.fillings({int(k): n for k, n in Counter(sizes.tolist()).items()})
    served = Counter()
    for filling, copies in plan:
        assert sum(k * n for k, n in filling.items()) <= 1024
        served.update({k: n * copies for k, n in filling.items()})
    assert served == Counter(sizes.tolist())
    assert sum(copies for _, copies in plan) <= 1.01 * sizes.sum() / 1024 + 1


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        near_dedup.near_duplicates(none),
        substring_dedup.cut_repeated(none),
        decontamination.contamination(none, items),
        quality.judge(none),
        licenses.license_labels(none),
        packing.pack_documents(none),
        toxicity.score_texts(none, toxicity.ToxicityModel({}, -1.0)),
    ):
        assert result.collect() == []


def test_copies_far_from_their_smallest_member_are_linked(spark):
    """Texts around a middle one that has the largest id: most pairs are below the threshold."""
    base = LONG.split()[:200]
    texts = [[f"x{k}" if i % 100 == 7 * k else w for i, w in enumerate(base)] for k in range(12)]
    rows = [(k, " ".join(t)) for k, t in enumerate([*texts, base])]
    sets = [near_dedup.shingle_set(next(near_dedup.word_hashes(near_dedup.pa.array([t]), lower=True))[2]) for _, t in rows]
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))
    assert all(similar(s, sets[-1]) for s in sets) and not similar(sets[0], sets[1])
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=90).collect()
    assert {r.component_id for r in got} == {0}


def test_long_texts_are_hashed_like_short_ones(monkeypatch):
    texts = ["a " * 30 + "b" * 9000 + " end", "", "  x", "one two\tthree", "é" * 5000, None, "z " * 4000]
    column = pa.array(texts)
    whole = list(words.word_hashes(column))
    monkeypatch.setattr(words, "SLICE_BYTES", 50)
    parts = list(words.word_hashes(column))
    assert len(parts) > len(whole) == 1
    assert np.concatenate([n for _, n, _ in parts]).tolist() == whole[0][1].tolist() == [32, 0, 1, 3, 1, 0, 4000]
    assert np.array_equal(np.concatenate([found for _, _, found in parts]), whole[0][2])


def test_small_batches_bound_what_python_gets_and_restore_the_setting(spark):
    rows = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], names=["n"])

    largest = lambda: max(r.n for r in rows.mapInArrow(sizes, "n long").collect())
    assert largest() == 400
    with small_batches(spark, 1 << 20):
        assert largest() < 120
    assert largest() == 400
