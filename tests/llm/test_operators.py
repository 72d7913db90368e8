"""Corpus operators against plain versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import io
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from motorlens.llm import (decontamination, packing, pii, quality, queries, quotes, secrets, simhash, substrings,
                           toxicity, warc)

RNG = random.Random(11)
VOCAB = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCAB) + rng.choice(["", "", "", ".", ",", ".\n"]) for _ in range(n))


SHARED = prose(60, 1)
TEXTS = [
    None, "", " \t\n", "word", prose(20, 2), prose(300, 3), prose(300, 3), prose(300, 3) + " more", f"{prose(50, 4)} {SHARED} {prose(40, 5)}",
    f"{SHARED} {SHARED}", SHARED + " joined é🎉", "same " * 400, prose(20000, 6), "9" * 50000, "a@" * 3000, "ABC abc　x \x0b y",
]


@pytest.fixture(scope="module")
def docs(spark):
    """An extra column clashes with names that the operators use themselves."""
    rows = [(k, text, "x", None) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, n int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("doc_id < 0")


def luhn(digits):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


PLAIN_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
}


def test_personal_data_spans(spark):
    # Invented addresses and numbers.
    rows = ["é🎉 a.b@c.de_x@y.org, 1.2.3.4.5.6.7.8 300.1.1.1", "card 4111 1111-1111 1111 and 4111111111111112",
            "+1 (555) 010-9999) or +123", "IBAN GB82 WEST 1234 5698 7654 32 ok", "ssn 123-45-6789", "order 123-45-6789",
            "x@y " * 50, "7.7.7.7 " * 1500, "", None]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(rows)], "doc_id int, text string")
    for row in pii.find_personal_data(table).collect():
        text = rows[row.doc_id] or ""
        want = sorted((m.start(), k, name, m.end()) for k, (name, (pattern, ok)) in enumerate(PLAIN_KINDS.items())
                      for m in re.finditer(pattern, text) if ok(m[0]))
        assert [(f.start, f["rank"], f.kind, f.end) for f in row.findings if f.kind in PLAIN_KINDS] == want
        assert all(text[f.start : f.end] == f.value for f in row.findings)
        if row.doc_id in (3, 4):
            assert [f.kind for f in row.findings if f.kind not in PLAIN_KINDS][:1] == [["iban"], ["ssn"]][row.doc_id - 3]


def test_account_numbers_before_capitals(spark):
    # Published example numbers.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947",
               "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "BE68 5390 0754 7034"]
    rows = [(k, f"IBAN {number}{behind}") for number in numbers for k, behind in enumerate((" BIC COBADEFFXXX", " Barclays", " 12 EUR", ".", ""))]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    found = Counter(f.value for row in pii.find_personal_data(table).collect() for f in row.findings if f.kind == "iban")
    assert found == Counter({number: 5 for number in numbers})


def test_repeated_passages(docs, nothing):
    split = {k: (t or "").encode().split() for k, t in enumerate(TEXTS)}
    seen = Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    got = {r.doc_id: r for r in substrings.without_repeats(docs).collect()}
    assert len(got) == len(TEXTS) and substrings.without_repeats(nothing).count() == 0
    for doc_id, own in split.items():
        stay = [True] * len(own)
        for k in range(len(own) - 34):
            if seen[tuple(own[k : k + 35])] > 1:
                stay[k : k + 35] = [False] * 35
        kept = b" ".join(w for w, s in zip(own, stay) if s).decode()
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept_text) == (len(own), stay.count(False), kept)


def test_near_duplicates(docs, nothing):
    marks = {}
    for doc_id, text in enumerate(TEXTS):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        codes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        marks[doc_id] = sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))
    group = {k: k for k in marks}
    for _ in marks:
        group = {a: min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3) for a in marks}
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{m:016x}", group[k]) for k, m in marks.items()}
    assert simhash.near_duplicates(nothing).count() == 0


def test_close_links_connect_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 7)  # groups are dealt over pairs of pieces
    rng = random.Random(4)
    marks = {(rng.getrandbits(64) if k % 9 == 0 else centre) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
             for k, centre in enumerate([rng.getrandbits(64)] * 80)}
    table = spark.createDataFrame([(m - (1 << 64) if m >> 63 else m,) for m in marks], "fingerprint long")
    top = {m: m for m in marks}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for r in simhash.close_links(table).collect():
        a, b = (v % (1 << 64) for v in (r.a, r.b))
        assert (a ^ b).bit_count() <= 3
        top[find(a)] = find(b)
    assert all(find(a) == find(b) for a in marks for b in marks if (a ^ b).bit_count() <= 3)


def test_packing_keeps_every_token(docs, nothing):
    file = queries.vocabulary()
    encoding = packing.load_encoding(file)
    pieces = packing.pack(docs, file, 256).toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == encoding.encode_ordinary(TEXTS[doc_id] or "") + [packing.END]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert pieces.doc_id.nunique() == len(TEXTS) and packing.pack(nothing, file).count() == 0


def test_token_ids_of_texts_with_added_tokens():
    file = queries.vocabulary()
    full = tokenizers.Tokenizer.from_file(file.replace(".tiktoken", ".json"))
    encoding = packing.load_encoding(file)
    known, rng = packing.WordIds(encoding), random.Random(4)
    parts = ["<|endoftext|>", "<|endoftext|>", "<|endof", "text|>", " ", "  ", "\n", "\t", "a", "don't", "word.", "é🎉", "12", prose(5, 1)]
    for text in ["a <|endoftext|> b", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000))]:
        assert known.encode(text).tolist() == full.encode(text, add_special_tokens=False).ids, text
    assert len(packing.sentence_ends(encoding)) == full.get_vocab_size()


def test_cuts_cost_as_little_as_any():
    rng = random.Random(2)
    for _ in range(60):
        ends = np.cumsum([rng.randint(1, 9) for _ in range(12)])
        costs = np.array([rng.choice([0, 3, 7]) for _ in ends])
        cost = dict(zip(ends.tolist(), costs.tolist()))

        def total(cuts):
            return sum(cost[b] + (16 - b + a if b != ends[-1] else 0) for a, b in zip([0, *cuts], cuts))

        best = {0: 0}
        for b in ends.tolist():
            best[b] = min(best[a] + cost[b] + (16 - b + a if b != ends[-1] else 0) for a in best if b - a <= 16)
        assert total(packing.choose_cuts(ends, costs, 16)) == best[int(ends[-1])]


def test_benchmark_passages_with_exchanged_words(spark, docs, nothing):
    items = [(1, prose(40, 21)), (2, prose(12, 22)), (3, "tiny one here"), (4, None), (5, prose(200, 23))]
    leaked = items[0][1].split()
    leaked[7], leaked[20] = "other", "another"
    rows = [(1, f"{prose(80, 31)} {' '.join(leaked).upper()}!! {prose(9, 32)}"), (2, items[1][1]), (3, f"so, Tiny one: here {prose(5, 1)}"),
            (4, " ".join(items[4][1].split()[90:130])), (5, prose(500, 33)), (6, None)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3), (4, 5)} and all(r.similarity >= 0.8 for r in found)
    assert {r.doc_id for r in decontamination.without_contaminated(table, benchmark).collect()} == {5, 6}
    assert decontamination.contaminated(docs, benchmark.filter("item_id > 9")).count() == 0
    assert decontamination.contaminated(nothing, benchmark).count() == 0


def test_every_benchmark_item_with_a_fifth_of_its_words_exchanged_is_found():
    rng = random.Random(12)
    items = [(size, prose(size, 900 + size).split()) for size in range(decontamination.SHORT, 61)]
    block = decontamination.Block([(k, decontamination.tokens(" ".join(words))) for k, words in items])
    for size, words in items:
        for trial in range(12):
            exchanged = range(trial % 5, size, 5) if trial < 5 else rng.sample(range(size), size // 5)
            leaked = [f"other{n}" if n in list(exchanged)[: size // 5] else word for n, word in enumerate(words)]
            text = " ".join([*prose(30, trial).split(), *leaked, *prose(30, trial + 50).split()])
            codes, found = decontamination.tokens(text), {k: share for k, _, _, share in block.overlaps(text)}
            assert found[size] >= 0.8
            for k, other in items:
                own = decontamination.tokens(" ".join(other))
                window = min(k, decontamination.PASSAGE)
                padded = np.concatenate([np.zeros(k, np.uint64), codes, np.zeros(k, np.uint64)])
                equal = np.lib.stride_tricks.sliding_window_view(padded, k) == own
                best = max(equal.mean(1).max(), np.lib.stride_tricks.sliding_window_view(equal, window, 1).mean(2).max())
                assert (k in found) == (best >= 0.8)


def test_quality_measures(docs):
    got = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for doc_id, text in enumerate(TEXTS):
        own = (text or "").encode().split()
        runs = Counter(tuple(own[k : k + 3]) for k in range(len(own) - 2))
        hit = {k + j for k in range(len(own) - 2) if runs[tuple(own[k : k + 3])] > 1 for j in range(3)}
        failed = len(own) < 50 or 2 * len(hit) > len(own)
        row = got[doc_id]
        assert (row.n_words, row.n_repeat_words, row.base_failed) == (len(own), len(hit), failed)
        assert row.word_chars == sum(len(w.decode()) for w in own) and not (failed and row.kept)
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
    assert got[5].kept and quality.clean_lines("Home | News | Shop\nA good line of text.\nA good line of text.")[0] == "A good line of text."


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults in random prose; one in twenty labels is wrong.
    rng, rows = random.Random(8), [(0, None, 0), (1, "", 0)]
    for k in range(2, 900):
        words = prose(rng.randint(10, 200), k).split()
        toxic = k % 7 == 0
        for word in rng.sample(toxicity.INSULTS[:12], 3) if toxic else ():
            words.insert(rng.randrange(len(words)), word)
        rows.append((k, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.toxicity_scores(table, table, ~queries.held_out("doc_id")).join(table, "doc_id")
    held = got.filter(queries.held_out("doc_id"))
    assert got.count() == 900 and got.filter("score is null or score < 0 or score > 1").isEmpty()
    assert held.filter(F.col("predicted") == F.col("toxic")).count() >= 0.97 * held.count()
    assert toxicity.toxicity_scores(table.filter("doc_id < 0")).count() == 0


def test_toxicity_in_other_languages(spark):
    # Made-up words stand for insults that no list has; their endings vary.
    rng, rows = random.Random(9), []
    for k in range(900):
        words = prose(rng.randint(10, 200), k).split()
        for _ in range(3 if k % 7 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(("schuftük", "vauriën")) + rng.choice(("", "e", "en", "s")))
        rows.append((k, " ".join(words), int(k % 7 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = toxicity.toxicity_scores(table, table, ~queries.held_out("doc_id")).join(table, "doc_id").filter(queries.held_out("doc_id"))
    assert held.filter(F.col("predicted") == F.col("toxic")).count() >= 0.97 * held.count()
    kept = toxicity.without_toxic(table, table, ~queries.held_out("doc_id"))
    assert kept.filter("toxic = 1").count() <= 2 and kept.count() >= 760


def test_words_of_a_copied_toxic_text_are_not_typical(spark):
    # Made-up texts: one toxic text has 40 near copies, so its rare words occur in many toxic documents and in no others.
    rng, rows = random.Random(10), []
    copied = [f"rare{chr(97 + k % 26)}{chr(97 + k // 26)}word" for k in range(200)]
    for k in range(600):
        words, toxic = prose(rng.randint(10, 200), k).split(), k % 10 == 0 or k >= 560
        if k >= 560:
            words = list(copied)
            words[rng.randrange(200)] = "changed"
        for _ in range(2 if toxic else 0):
            words.insert(rng.randrange(len(words)), "schuftük")
        rows.append((k, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (600, None, 0), (601, "", 0)], "doc_id long, text string, toxic int")
    marks = toxicity.without_copies(table, toxicity.labelled_sample(table))
    assert marks.filter("doc_id >= 560 and toxic = 1").count() <= 3 and marks.filter("doc_id < 560").count() >= 550
    assert set(toxicity.typical_words(table, marks)) == {"schuf"}


def test_very_short_items_must_be_a_whole_line(spark):
    texts = ["I said yes to it", "Is it so?\nYes.\nGood\nyes", "yes and no", ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "Good!")], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.start_word, r.n_words) for r in decontamination.contaminated(table, benchmark).collect()}
    assert found == {(1, 1, 3, 1), (1, 2, 4, 1)}


def test_lines_of_prose_stay_and_page_furniture_goes():
    prose_lines = ["She wanted to read more books about the history of her town.", "Er wollte mehr lesen, doch die Bücherei der kleinen Stadt war schon zu.",
                   "A verse without a sign\nat its end", "Results:\nThree runs were made."]
    for text in prose_lines:
        assert quality.clean_lines(text)[0] == text
    furniture = ["Read more", "Alle Rechte vorbehalten", "En savoir plus", "Iniciar sesión", "Home\nProducts\n\nAbout us\nContact", "© 2020 Copyright, all rights reserved"]
    for text in furniture:
        assert quality.clean_lines(f"{text}\nA sentence stays.")[0].strip() == "A sentence stays."


def test_names_and_long_runs_are_no_credentials(spark):
    """Lines that only look like assignments of a secret, and a run without a space whose characters vary in width."""
    lines = ["Author: Tolkien", "Written by author: McDonald", "Secretary: Müller", "Authority: EPA", "authorized: 14:30h", "SECRETARY: SMITH-2",
             "password: " + "a🎉" * 10_000]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert found.filter(f"doc_id < {len(lines) - 1}").count() == 0


def test_secrets_and_their_mask(spark):
    # Invented keys.
    key = hashlib.sha256(b"invented").hexdigest()
    rows = [(1, f'é token = "{key[:40]}" end', 1), (2, f"see commit {key[:40]} for details", 2), (3, prose(100, 3), 3), (4, None, 4),
            (5, "open /usr/local/lib/python3/config/test_file_2 now", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, value int")
    found = secrets.find_secrets(table).collect()
    assert [(r.doc_id, rows[0][1][r.start : r.end]) for r in found] == [(1, key[:40])]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(table).collect()}
    assert masked == {k: t if k > 1 else t.replace(key[:40], secrets.MASK) for k, t, _ in rows}


def test_short_passwords_and_assigned_keys(spark):
    # Invented credentials.
    key = hashlib.sha256(b"made up").hexdigest()[:40]
    rows = [("password: Tr0ub4dor&3x", "Tr0ub4dor&3x"), (f"API_KEY={key}", key), (f"AWS_SECRET_ACCESS_KEY={key}\nDEBUG=1", key),
            (f"see https://a.example/?token={key}&page=2", key), ('db_password = "q7!Kz"', "q7!Kz"), ("The password is required.", None),
            ("password: required", None), (f"commit={key}", None), ("PASSWORD=xK9$mm2 then xK9 stays", "xK9$mm2")]
    table = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: (r.value, rows[r.doc_id][0][r.start : r.end]) for r in secrets.find_secrets(table).collect()}
    assert found == {k: (value, value) for k, (_, value) in enumerate(rows) if value}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(table).collect()}
    assert masked == {k: text.replace(value, secrets.MASK) if value else text for k, (text, value) in enumerate(rows)}


def test_conversations_from_quotes(spark):
    # Invented mail.
    rows = [(1, "Is it ready?"), (2, "Not yet.\n\nOn Monday X wrote:\n> Is it  ready?"), (3, "When then?\n> Not yet.\n>> Is it ready?"),
            (4, "Tomorrow.\n> When then?"), (5, "Is it ready?"), (6, "Alone\n> never said"), (7, None), (8, "> Is it ready?")]
    got = {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text)
           for r in quotes.conversations_from_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (1, 0, None, "Is it ready?"), 2: (1, 1, 1, "Not yet."), 3: (1, 2, 2, "When then?"), 4: (1, 3, 3, "Tomorrow."),
                   5: (5, 0, None, "Is it ready?"), 6: (6, 0, None, "Alone"), 7: (7, 0, None, ""), 8: (1, 1, 1, "")}


def test_parts_of_messages_find_them(spark):
    # Invented mail: a reply that quotes one paragraph rewrapped, one that answers between quotes, one that quotes a line too short to tell.
    first = "The garden gate is broken again.\n\nCould someone bring\nthe long ladder on Friday?\n\nOk?"
    rows = [(1, first), (2, "I can.\n> Could someone bring the long\n> ladder on Friday?"), (3, "> The garden gate is broken again.\nSince when?\n> the long ladder on Friday?\nNo."),
            (4, "Yes\n> Ok?"), (5, "Since Monday, I fear.\n> Since when?\n>> The garden gate is broken again."), (6, "Could someone bring\nthe long ladder on Friday?")]
    got = {r.message_id: (r.conversation_id, r.turn, r.parent_id)
           for r in quotes.conversations_from_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (1, 0, None), 2: (1, 1, 1), 3: (1, 1, 1), 4: (4, 0, None), 5: (5, 0, None), 6: (6, 0, None)}


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 40
    rows = [(1, "http://a.example/", page), (2, None, page), (3, "u", "short"), (4, "v", "short"), (5, "w", None), (6, "x", page + "\r\n\r\n"), (7, "y", prose(40000, 3))]
    got = {r.page_id: r for r in warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {k: ("revisit", 1) if k == 2 else ("response", None) for k in range(1, 8)}
    assert all(got[k].payload_digest == hashlib.sha256((html or "").encode()).hexdigest() for k, _, html in rows)
    assert all(bytes(got[k].payload) == (html or "").encode() for k, _, html in rows if k != 2)


def test_damaged_archives_are_noticed():
    record = warc.record_bytes({"WARC-Type": "response", "WARC-Block-Digest": "sha256:" + hashlib.sha256(b"abc").hexdigest()}, b"abc")
    assert [r.block for r in warc.read_records(io.BytesIO(record * 3))] == [b"abc"] * 3
    wrong = warc.record_bytes({"WARC-Block-Digest": "sha256:0"}, b"abc")
    for data in (record[:-9], wrong):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(data)))
