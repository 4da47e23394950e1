"""Text operators against brute force on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from rollcall.llm.automaton import compile_patterns
from rollcall.llm.bpe import SPLIT, Tokenizer, decode_tokens, encode_text
from rollcall.llm.decontaminate import TestSuffixes, count_words, covered_words, find_passages, match_column
from rollcall.llm.language import UNDETERMINED, LanguageModel, identify_language, train_language_model
from rollcall.llm.licenses import KNOWN, find_licenses, known_licenses
from rollcall.llm.near_duplicates import near_duplicates
from rollcall.llm.repeated_bytes import remove_repeats
from rollcall.llm.repeated_sentences import remove_repeated_sentences
from rollcall.llm.secrets import Scanner, find_secrets, mask_secrets

# Extra columns with the names that operators use inside.
CLASHING = ["id", "text_key", "span", "row", "found", "set_key", "node", "start"]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def table(spark, texts, parts=3):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)
    return rows.select("*", *[F.lit("x").alias(c) for c in CLASHING])


def test_automaton_accepts_what_the_pattern_matches():
    for pattern in ("ab*c", "(a|bc)+d?", "[a-c]{2,}x", "a{3}", "(ab?){2}c"):
        a = compile_patterns([pattern], anywhere=False)
        rng = random.Random(pattern)
        for _ in range(400):
            text, state = "".join(rng.choices("abcdx", k=rng.randint(1, 6))), 0
            for byte in text.encode():
                state = a.steps[state, byte] if state >= 0 else -1
            assert (state >= 0 and bool(a.accepts[state])) == bool(re.fullmatch(pattern, text)), (pattern, text)


def test_secrets_equal_plain_expressions():
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def expected(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    # Made-up pieces of credentials, joined at random.
    parts = ["token", "Secret", "=", ":", " ", '"', "AKIA", "ABCDEF12", "deadbeef", "0123456789abcdef", "api_key", "é", "\n", "-", "a" * 30]
    rng, names, scanner = random.Random(1), ["assign", "access", "hex"], Scanner()
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    for text, found in zip(texts, scanner.find_all(pa.array(texts)).to_pylist(), strict=True):
        assert [(f["start"], names.index(f["kind"]), f["end"]) for f in found if f["kind"] in names] == expected(text), text


def test_secrets_are_masked(spark):
    key = "AKIA" + "Q7" * 8  # made up for the test
    docs = table(spark, [None, "", f"é {key} and token = abc123!", "clean"])
    found = docs.withColumn("f", find_secrets(F.col("text")))
    masked = {r.doc_id: r.t for r in found.select("doc_id", mask_secrets(F.col("text"), F.col("f")).alias("t")).collect()}
    assert masked == {0: None, 1: "", 2: "é [access] and [assign]!", 3: "clean"}


def test_text_between_mentioned_key_lines_is_kept():
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    page = f"A key file begins with {begin} and goes on with coded lines - many of them.\n\nIt ends with {end}, as every tool expects."
    assert [page[a:b] for a, _, b in Scanner().find(page.encode())] == [begin]


def test_long_lists_of_digests():
    lines = [hashlib.sha256(str(k).encode()).hexdigest() + f"  part-{k}\n" for k in range(30_000)]
    starts = [0, *accumulate(map(len, lines))][:-1]
    assert [(a, b - a) for a, _, b in Scanner().find("".join(lines).encode())] == [(a, 64) for a in starts]


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: random base64 between the usual first and last lines.
    rng = random.Random(11)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=64)) for _ in range(20)] + ["Qx7/ab=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
    body = "\n".join(lines)
    cases = {
        f"é a\n{begin}\n{body}\n{end}\nz": "é a\n[private_key]\nz",
        f"a\r\n{begin}\r\n{fields}{body}\r\n{end}\r\nz": "a\r\n[private_key]\r\nz",
        '{"key": "' + "\\n".join([begin, *lines, end]) + '\\n"}': '{"key": "[private_key]\\n"}',
        f"{begin}\n{body}\n{end}\nand\n{begin}\n{body}\n{end}": "[private_key]\nand\n[private_key]",
        f"{begin}\n{fields}{body}\n\nMore text follows.": "[private_key]\n\nMore text follows.",
        f"{begin}\n{body[:-9]}": "[private_key]",
        f"{begin}\n{body[:300]}": "[private_key]",
        f"> {begin}\n> " + body.replace("\n", "\n> ") + "\n\nMore.": "> [private_key]\n\nMore.",
        f"A file opens with {begin} and then has the key.": "A file opens with [private_key] and then has the key.",
    }
    found = table(spark, list(cases)).withColumn("f", find_secrets(F.col("text")))
    masked = {r.text: r.t for r in found.select("text", mask_secrets(F.col("text"), F.col("f")).alias("t")).collect()}
    assert masked == cases


WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def overlap_by_hand(texts, items, window):
    windows = {}
    for name, text in items:
        words = WORD.findall(lower(text))
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(name)
    out = []
    for text in texts:
        words, hit, names = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if at := windows.get(tuple(words[k : k + size])):
                    names |= at
                    hit |= set(range(k, k + size))
        out.append((len(words), len(hit), sorted(names)))
    return out


def test_benchmark_passages_equal_brute_force():
    rng = random.Random(3)
    for _ in range(500):
        letters = rng.choice(["abc", "abcdefghij", ["é", "Aé", "b1", "c", "C"]])

        def text(n, letters=letters):
            return rng.choice([" ", "-"]).join(rng.choices(letters, k=rng.randint(0, n)))

        texts, items = [text(30) for _ in range(4)] + [None], [(str(k), text(8)) for k in range(rng.randint(0, 4))]
        tests = TestSuffixes.of([k for k, _ in items], [t for _, t in items], 4)
        got = match_column(pa.array(texts, pa.string()), tests, 4).to_pylist()
        seen = [(len({w for m in r["passages"] for w in range(m["start"], m["end"])}), sorted(r["items"])) for r in got]
        assert seen == [(hit, names) for _, hit, names in overlap_by_hand(texts, items, 4)]
        for text, r in zip(texts, got, strict=True):
            for m in r["passages"]:  # each begins at the named place of the named item
                there = WORD.findall(lower(dict(items)[m["item"]]))[m["item_start"] :][:4]
                assert WORD.findall(lower(text))[m["start"] :][: len(there)] == there


@pytest.mark.parametrize("block_bytes", [40, 10000])
def test_benchmark_in_blocks(spark, block_bytes):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 40))) for _ in range(40)] + [None, "", "É-x9_Y\n漢字 😀"]
    texts += texts[:3]
    items = [(k, " ".join(rng.choices("abcd", k=rng.randint(0, 8)))) for k in range(12)] + [(None, "a b"), (99, None)]
    f = find_passages(table(spark, texts), "text", spark.createDataFrame(items, "item_id long, text string"), "item_id", "text", 5, block_bytes)
    rows = f.select("doc.doc_id", count_words(F.col("doc.text")).alias("n"), covered_words(F.col("found.passages")).alias("hit"), "found.items").collect()
    got = {r.doc_id: (r.n, r.hit, sorted(r["items"])) for r in rows}
    assert got == dict(enumerate(overlap_by_hand(texts, [(str(k), t) for k, t in items if k is not None], 5)))


def test_no_benchmark(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n for r in find_passages(table(spark, ["a b", None]), "text", none, "item_id", "text").select(F.size("found.passages").alias("n")).collect()] == [0, 0]


def test_many_items_with_one_prompt():
    prompt = " ".join(f"p{k}" for k in range(14))
    tests = TestSuffixes.of([str(k) for k in range(4000)], [f"{prompt} q{k}" for k in range(4000)], 10)
    found = match_column(pa.array([f"{prompt} and ; " * 4000]), tests, 10)
    assert found.nbytes < 1_000_000
    assert len(found[0]["passages"]) == len(found[0]["items"]) == 4000


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_equal_the_reference_encoder(tokenizer):
    exact = tiktoken.Encoding("exact", pat_str=SPLIT, mergeable_ranks=tokenizer.ids, special_tokens={})
    parts = ["a", "e", "th", "in", "ing", " ", "  ", "\n", "é", "=", "==", "-", "1", "²", "漢", "😀", "aaaa", "The", "'s", "\t", "\x1c", "\xa0", "tion"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(10000)] + ["a" * 50000, "ab" * 20000, " " * 9000]
    for text in texts:
        ids = tokenizer.encode(text)
        assert ids.tolist() == exact.encode_ordinary(text), text[:80]
        assert tokenizer.decode(ids).tobytes() == text.encode()


def test_token_columns_round_trip(spark, tokenizer):
    texts = [None, "", "One more thing.", "漢字 😀"]
    ids = table(spark, texts).select("doc_id", encode_text(F.col("text"), tokenizer).alias("ids"))
    got = {r.doc_id: bytes(r.b).decode() for r in ids.select("doc_id", decode_tokens(F.col("ids"), tokenizer).alias("b")).collect()}
    assert got == {k: t or "" for k, t in enumerate(texts)}


@pytest.mark.parametrize("group_runs", [2, 10000])
def test_repeated_bytes_equal_brute_force(spark, group_runs):
    rng, length = random.Random(5), 12
    base = ["".join(rng.choices("abcdé ", k=60)) for _ in range(6)]
    texts = [None, "", "a" * 80, "ab" * 30, "short", base[0], base[0]]
    for _ in range(120):
        (a, b), i, j = rng.choices(base, k=2), rng.randint(0, 50), rng.randint(0, 50)
        texts.append(a[i : i + rng.randint(0, 40)] + "".join(rng.choices("xyz", k=rng.randint(0, 9))) + b[j : j + rng.randint(0, 40)])
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + length] for b in data for k in range(len(b) - length + 1))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table(spark, texts), "doc_id", "text", length, 4, group_runs).collect()}
    for k, b in enumerate(data):
        gone = bytearray(len(b))
        for at in range(len(b) - length + 1):
            if seen[b[at : at + length]] > 1:
                gone[at : at + length] = b"\x01" * length
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        assert got[k] == (len(b), sum(gone), len(re.findall(b"\x01+", bytes(gone))), kept)


def test_repeated_sentences_keep_the_first(spark):
    passage = "One two three four. Five six seven, eight! Nine ten."
    texts = [f"Start here. {passage} End.", f"{passage.upper()} Other words follow now and go on.", "Start here. Nothing else.", None, "", passage]
    got = {r.doc_id: (r.n_removed > 0, r.text) for r in remove_repeated_sentences(table(spark, texts), "doc_id", "text", 8).collect()}
    assert got == {0: (False, texts[0]), 1: (True, "Other words follow now and go on."), 2: (False, texts[2]), 3: (False, None), 4: (False, ""), 5: (True, "")}


def test_repeated_sentences_of_other_scripts(spark):
    # Made-up sentences of random letters, between others that do not recur.
    rng = random.Random(13)

    def sentences(low, high, stop, count=3):
        return "".join("".join(chr(rng.randint(low, high)) for _ in range(40)) + stop for _ in range(count))

    texts, expected = [None, ""], {0: None, 1: ""}
    for low, high, stop in ((0x4E00, 0x9FFF, "。"), (0x3042, 0x3093, "！"), (0x0E01, 0x0E2E, " "), (0x1780, 0x17A2, "។"), (0x1000, 0x1020, "။")):
        passage = sentences(low, high, stop)
        before, after, other = (sentences(low, high, stop, 1) for _ in range(3))
        expected |= {len(texts): other + passage, len(texts) + 1: before + after}
        texts += [other + passage, before + passage + after]
    short = "好的。" + sentences(0x4E00, 0x9FFF, "。", 1)
    expected |= {len(texts): short, len(texts) + 1: "好的。"}
    texts += [short, "好的。"]  # too short to go
    got = {r.doc_id: r.text for r in remove_repeated_sentences(table(spark, texts), "doc_id", "text").collect()}
    assert got == expected


def groups_by_hand(texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", lower(text))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    import rollcall.llm.near_duplicates as module

    monkeypatch.setattr(module, "NODE_SETS", 12)  # make the trees branch on few documents
    rng = random.Random(6)
    texts = [None, "", "one", "One", "one two", " \n"]
    for size in (40, 3, 2, 1, 1):
        words = [f"w{rng.randint(0, 999)}" for _ in range(120)]
        for _ in range(size):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(120)] = f"new{rng.randint(0, 999)}"
            texts.append(" ".join(copy))
    got = near_duplicates(table(spark, texts), "doc_id", "text", 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_hand(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("limits", [{"NODE_SETS": 2, "SIDE_SETS": 100}, {"NODE_SHINGLES": 700, "SIDE_SHINGLES": 30000}])
def test_near_duplicates_in_a_template_crowd(spark, monkeypatch, limits):
    import rollcall.llm.near_duplicates as module

    for name, value in {"SHARED_SETS": 1, **limits}.items():  # few pages are a large node then, by their number or their length
        monkeypatch.setattr(module, name, value)
    template, texts = [f"t{k}" for k in range(300)], []
    for page in range(240):
        own = [f"p{page}w{k}" for k in range(20)]
        texts.append(" ".join(template + own))
        if page % 2:  # a near copy that only this page is close to
            texts.append(" ".join(template + own[:-2] + ["c1", f"c{page}"]))
    expected = groups_by_hand(texts, 3, 95)
    assert len({root for _, root in expected.values()}) == 240
    got = near_duplicates(table(spark, texts), "doc_id", "text", 3, 95).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_language_of_held_out_texts(spark):
    # Two made-up languages that differ in their letters and endings.
    rng = random.Random(7)
    kinds = {"xa": ["lomo", "sala", "mila", "olo"], "xb": ["krt", "strig", "brek", "tirk"]}
    rows = [(k, " ".join(rng.choices(words, k=30)), lang) for k, (lang, words) in enumerate(list(kinds.items()) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 80"), "text", "lang")
    found = {r.doc_id: r.f for r in docs.where("doc_id >= 80").select("doc_id", identify_language(F.col("text"), model).alias("f")).collect()}
    assert sum(found[k]["lang"] == lang for k, _, lang in rows[80:]) >= 0.95 * len(found)
    assert all(0 <= f["score"] <= 1 for f in found.values())


def test_language_without_letters_or_labels(spark):
    docs = table(spark, [None, "", "123 !!", "word"])
    for model in (LanguageModel.fit([], []), LanguageModel.fit(["word"], ["xa"], steps=2)):
        found = {r.doc_id: r.f["lang"] for r in docs.select("doc_id", identify_language(F.col("text"), model).alias("f")).collect()}
        assert [found[k] for k in range(3)] == [UNDETERMINED] * 3
        assert found[3] == (model.languages or [UNDETERMINED])[0]


def test_licenses_in_other_spellings(spark):
    mit = next(t for name, t in KNOWN if name == "MIT" and t.startswith("Permission"))
    changed = "Copyright (c) 2020 Some One\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace("\n", "\n  ")
    texts = [changed, "Text.\nreleased under the MIT LICENCE\nMore.", mit[:-40], None, "", "..."]
    got = {r.doc_id: (r.license, r.notices) for r in find_licenses(table(spark, texts), "doc_id", "text", known_licenses(spark)).collect()}
    assert got == {0: ("MIT", []), 1: (None, ["MIT"])} | {k: (None, []) for k in range(2, 6)}


def test_licence_files_with_their_titles(spark):
    text = {name: t for name, t in KNOWN if len(t) > 500}
    numbered = text["BSD-3-Clause"]
    for number, start in enumerate(("Redistributions of source", "Redistributions in binary", "Neither the name"), 1):
        numbered = numbered.replace(start, f"\n{number}. {start}")
    files = {
        "MIT": "The MIT License (MIT)\n\nCopyright (c) 2020 Some One\n\n" + text["MIT"],
        "ISC": "ISC License\n\nCopyright 2020, Some One\n" + text["ISC"],
        "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n" + numbered.replace("HOLDER OR", "OWNER OR"),
        "BSD-2-Clause": "Copyright (c) 2020, Some One\n\n" + text["BSD-2-Clause"].replace("Redistributions", " * Redistributions"),
    }
    found = find_licenses(table(spark, list(files.values())), "doc_id", "text", known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.license for r in found] == list(files)


def test_long_licence_files(spark):
    folder = "/usr/share/common-licenses"  # where Debian keeps them
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    if not all(os.path.exists(f"{folder}/{name}") for name in names):
        pytest.skip("no licence files here")
    texts = []
    for name in names:
        with open(f"{folder}/{name}", encoding="utf-8") as file:
            texts.append(file.read())
    # The terms without the appendix on how to apply them, with other line breaks.
    texts.append(" ".join(texts[0][: texts[0].index("APPENDIX")].split(" ")).replace("\n", "\r\n"))
    texts.append(texts[0].replace("perpetual", "temporary"))
    found = find_licenses(table(spark, texts), "doc_id", "text", known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.license for r in found] == [*names.values(), "Apache-2.0", None]
