"""Operators on documents against plain Python, with odd rows among the ordinary ones."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlab.llm import decontamination, matches, mixing, neardup, personal, quality, repeats, secrets

WORDS = "amber brook cedar delta ember fjord grove haven inlet jetty knoll larch meadow north otter pebble".split()
SCHEMA = "doc_id long, text string, source string, row string, spans string, measures string, failed string"


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 30)) for _ in range(count))


def documents(spark, texts: dict | list):
    """Rows with columns whose names the operators use inside."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 5 else None, "r", "s", "m", "f") for i, t in pairs], SCHEMA)


def odd_texts() -> dict:
    base = prose(1, 200).split()
    near = base.copy()
    near[100] = "changed"
    return {
        1: " ".join(base), 2: " ".join(base).upper(), 3: " ".join(near), 4: None, 5: "", 6: " \n\t ", 7: "one two", 8: "One  two",
        9: prose(2, 200), 10: prose(3, 30_000), 11: "é 日本 😀 " * 4, 12: " ".join(base[:150]) + " " + prose(4, 50),
    }


def test_quality_measures_match_a_plain_count(spark):
    texts = odd_texts() | {20: "a b c d e\na b c d e\n\na b c d e f", 21: "x# y$ | <z>"}
    got = {r.doc_id: r for r in quality.ledger(documents(spark, texts)).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, i
        assert bool(r.failed & 1) == (len(words) < 10)
    rules = {r["rule"]: r for r in quality.ablation(quality.ledger(documents(spark, texts)), "v1").collect()}
    assert rules["few_words"].rejected >= rules["few_words"].rejected_alone > 0
    kept = quality.keep_good(documents(spark, texts))
    assert kept.columns == documents(spark, {}).columns and {1, 9} <= {r.doc_id for r in kept.collect()}


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts()
    for k in range(60):  # a group whose members are near their origin but not all near each other
        words = prose(50, 120).split()
        for j in random.Random(k).sample(range(120), k % 9):
            words[j] = f"new{k}x{j}"
        texts[100 + k] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    rows = documents(spark, list(texts.items()) + [(None, texts[1])])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.components(rows).collect()}
    assert got.pop(None) == (len(sets[1]), None)
    assert got == {i: (len(sets[i]), part[i]) for i in sets}
    assert {r.doc_id for r in neardup.one_of_each(rows).collect()} == {i for i in part if part[i] == i} | {None}


def test_repeated_passages_survive_insertions(spark):
    shared = prose(7, 60)
    texts = odd_texts() | {30: prose(31, 90) + " " + shared + " " + prose(32, 40), 31: "Inserted. " + prose(33, 17) + "\n" + shared + " " + prose(34, 70)}
    rows = documents(spark, texts)
    found = repeats.repeated_passages(rows)
    by_doc = {}
    for r in found.collect():
        by_doc.setdefault(r.doc_id, []).append(r)
        assert texts[r.doc_id][r.start : r.end].strip() and r.first_id < r.doc_id
    assert texts[31][by_doc[31][0].start : by_doc[31][0].end] in shared and by_doc[31][0].first_id == 30
    assert 3 in by_doc and 12 in by_doc and not {1, 4, 5, 6, 9, 30} & by_doc.keys()
    cut = {r.doc_id: r.text for r in repeats.without_repeats(rows, found).collect()}
    assert cut[30] == texts[30] and cut[4] is None
    assert len(texts[31]) - len(cut[31]) == sum(r.end - r.start for r in by_doc[31])


def test_phrases_of_many_documents_are_no_passage(spark):
    words = prose(70, 60).split()
    texts = {k: f"{prose(100 + k, 5)} {' '.join(words[k : k + 12])} {prose(200 + k, 5)}" for k in range(49)}
    texts |= {90: " ".join(words), 91: f"{prose(71, 9)} {' '.join(words)}"}
    found = repeats.repeated_passages(documents(spark, texts)).collect()
    assert [(r.doc_id, r.first_id) for r in found] == [(91, 90)] and texts[91].endswith(texts[91][found[0].start : found[0].end])


def test_benchmark_questions_are_found_with_other_values(spark):
    question = "Tom has 3 red apples and buys 3 more at the market for 5 dollars before he walks home with them."
    same_form = "Ann has 8 red apples and buys 8 more at the market for 2 euros before he walks home with them."
    unlike = "Ann has 8 red apples and buys 4 more at the market for 4 euros"
    items = spark.createDataFrame([(1, question), (2, None), (3, "?"), (None, question)], "item_id long, text string")
    texts = odd_texts() | {40: prose(1, 50) + ". " + question, 41: same_form + " " + prose(5, 40), 42: unlike}
    got = {r.doc_id: (r.item_id, r.verbatim) for r in decontamination.leaks(documents(spark, texts), items).collect()}
    assert got == {40: (1, True), 41: (1, False)}
    kept = {r.doc_id for r in decontamination.without_leaks(documents(spark, texts), items).collect()}
    assert kept == texts.keys() - {40, 41}


def test_short_and_number_items_are_found_word_for_word(spark):
    numbers = " ".join(str(7 * k) for k in range(21))
    texts = {1: "What is the capital of France?", 2: "Compute 12 * 7 + 5 - 3.", 3: numbers, 4: "x x", 5: "x x x", 6: "?"}
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    docs = odd_texts() | {
        40: f"{prose(1, 50)} what is the capital of france {prose(2, 9)}", 41: "What is the capital of Spain? Compute 12 * 7 + 5 - 4.",
        42: f"Compute 12 * 7 + 5 - 3. {numbers} 1", 43: numbers[:-3], 44: "so x x it is",
    }
    got = {(r.doc_id, r.item_id, r.share, r.verbatim) for r in decontamination.leaks(documents(spark, docs), items).collect()}
    assert got == {(40, 1, 1.0, True), (42, 2, 1.0, True), (42, 3, 1.0, True)}


def test_ordinary_phrases_of_items_are_no_leak(spark):
    numbers = " ".join(str(3 * k + 1) for k in range(24))
    texts = {1: f"Find the sum of all the numbers in the list {numbers}", 2: "Paris", 3: "Compute 5!"}
    items = spark.createDataFrame(list(texts.items()), "item_id long, text string")
    docs = {
        40: "The accountant wrote down the sum of all the numbers in the list and went home.", 41: "We met in Paris.", 42: "Compute 5! Then rest.",
        43: f"{prose(1, 20)} {texts[1]} {prose(2, 20)}", 44: f"{prose(1, 20)} {' '.join(texts[1].split()[12:26])} {prose(2, 20)}",
    }
    got = [(r.doc_id, r.item_id, r.verbatim) for r in decontamination.leaks(documents(spark, docs), items).collect()]
    assert sorted(got) == [(43, 1, True)]


def test_leaks_match_a_plain_search(spark):
    """Items copied word for word in part, against a search over all windows of words."""
    pick = random.Random(8)
    items = {i: prose(300 + i, pick.randint(8, 60)) for i in range(30)}
    docs = {}
    for k in range(90):
        words = items[k % 30].split()
        start, size = pick.randrange(len(words)), pick.randint(1, len(words))
        docs[k] = f"{prose(500 + k, 12)} {' '.join(words[start : start + size])} {prose(700 + k, 12)}"

    def windows(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return {tuple(words[i : i + 8]) for i in range(len(words) - 7)}

    want = set()
    for k, text in docs.items():
        for i, item in items.items():
            held = windows(item) & windows(text)
            if held and (len(held) >= 0.3 * len(windows(item)) or len(held) >= 16):
                want.add((k, i))
    frame = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert len(want) > 20 and {(r.doc_id, r.item_id) for r in decontamination.leaks(documents(spark, docs), frame).collect()} == want


def test_long_passage_of_a_longer_item_is_found(spark):
    words = prose(60, 200).split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    scattered = " ".join(" ".join(words[k : k + 12]) + " " + prose(k, 5) for k in range(0, 100, 20))
    docs = {40: f"{prose(61, 30)} {' '.join(words[70:120])} {prose(62, 30)}", 41: " ".join(words[:20]), 42: scattered}
    got = [(r.doc_id, r.item_id, round(r.share * 193), r.verbatim) for r in decontamination.leaks(documents(spark, docs), items).collect()]
    assert got == [(40, 1, 43, True)]


def test_mix_meets_targets_and_repeats_nothing_too_often(spark):
    texts = odd_texts() | {i: prose(i, 40 * i) for i in range(50, 80)}
    rows = documents(spark, texts)
    weights = spark.createDataFrame([("s0", 5.0), ("s1", 1.0), ("s2", 1.0), (None, 40.0)], "source string, weight double")
    plan = mixing.mix(rows, weights)
    taken = mixing.taken_words(plan).collect()
    assert len(taken) == len(texts) and all(r.taken <= 3 * r["size"] for r in taken)
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sorted(map(tuple, taken), key=str) == sorted(map(tuple, mixing.taken_words(mixing.mix(rows, weights)).collect()), key=str)
    parts = mixing.mixed_texts(rows, plan).collect()
    assert all(len(p.text.split()) == p.n_words and p.text.strip() in texts[p.doc_id] for p in parts)


@pytest.mark.parametrize("count", [1, 2, 7, 1000])
def test_slot_order_is_a_permutation(spark, count):
    places = spark.range(count).select(mixing.permuted(F.col("id"), F.lit(count), F.lit("x")).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(count))


def test_personal_data_found_by_form_and_by_context(spark):
    # Made-up contact data.
    known = {i: f"{prose(i, 9)} please call +1 555 010 {1000 + i} today or call +1 555 011 {2000 + i}" for i in range(8)}
    texts = odd_texts() | known | {90: "Please call 555-0199-77 soon, order 12345678 is late", 91: "a@b.example, 10.0.0.256 10.0.0.1 é 4111 1111 1111 1111"}
    got = {r.doc_id: r for r in personal.find(documents(spark, texts)).collect()}
    assert [texts[90][s.start : s.end] for s in got[90].learned] == ["555-0199-77"]
    found = [(s.kind, texts[91][s.start : s.end]) for k in personal.KINDS for s in got[91][k]]
    assert found == [("email", "a@b.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111")]
    assert got[10].learned == [] and len(got) == len(texts)


def test_values_with_spaces_and_bare_addresses_are_learned(spark):
    # Made-up contact data.
    texts = {i: f"please call +1 555 010 {1000 + i} or write to anna{i}@mail.example or charge card 4111 1111 1111 1111" for i in range(40)}
    texts |= {90: "Please call 020 7946 0958, or write to jane@intranet.", 91: "Please call (020) 7946 0958 5pm"}
    got = {r.doc_id: [(s.kind, s.text) for s in r.learned] for r in personal.find(documents(spark, texts)).collect()}
    assert got[90] == [("email", "jane@intranet"), ("phone", "020 7946 0958")]
    assert got[91] == [("phone", "(020) 7946 0958")]


def test_learned_values_support_further_patterns(spark):
    # Made-up contact data: plain numbers follow words that known ones never follow.
    texts = {i: f"please call +1 555 010 {1000 + i}" for i in range(40)}
    texts |= {100 + i: f"please call 020 7946 01{10 + i} - my desk phone: 020 7946 01{10 + i}" for i in range(8)}
    long = "desk-" * 15
    texts |= {200: "my desk phone: 020 7946 0500", 201: "order number: 020 7946 0500", 202: f"{long} {long} 020 7946 0500"}
    got = {r.doc_id: [s.text for s in r.learned] for r in personal.find(documents(spark, texts)).collect()}
    assert got[200] == ["020 7946 0500"] and got[201] == got[202] == []
    assert all(got[100 + i] == [f"020 7946 01{10 + i}"] * 2 for i in range(8))


def test_weak_parts_need_their_complements(spark):
    # Made-up credentials.
    key = "aB3" * 13 + "x"
    texts = odd_texts() | {95: f"login: robot and then {key}", 96: f"only {key} here", 97: f"login: robot {'far ' * 200} {key}", 98: 'é token = "abcdefgh1"'}
    rows = documents(spark, texts)
    got = {r.doc_id: r for r in secrets.find(rows).collect()}
    assert [s.text for s in got[95].linked] == [key] and not got[96].linked and not got[97].linked
    clean = {r.doc_id: r.text for r in secrets.without_secrets(rows).collect()}
    assert clean[95] == "login: robot and then <bare>" and clean[98] == 'é <assign>"' and clean[4] is None
    assert all(clean[i] == texts[i] for i in odd_texts())


def test_parts_meet_wherever_they_stand(spark):
    # Made-up credentials.
    key = "aB3" * 13 + "x"
    texts = {k: f"{'.' * k} login: robot{' ' * 390}{key}" for k in range(0, 900, 60)}
    texts |= {1000: f"token={'x1' * 450} login: robot at db://host/a", 1001: f"login: robot{' ' * 401}{key}"}
    got = {r.doc_id: [s.kind for s in r.linked] for r in secrets.find(documents(spark, texts)).collect()}
    assert got.pop(1000) == ["account", "endpoint"] and got.pop(1001) == []
    assert set(map(tuple, got.values())) == {("bare",)}


def test_random_keys_of_any_length_are_parts(spark):
    # Made-up credentials.
    pick = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
    keys = {n: "".join(pick.choice(letters) for _ in range(n - 3)) + end for n, end in ((24, "aZ4"), (44, "k9="), (64, "Q7x"), (88, "3=="))}
    texts = {n: f"login: robot and then {key}" for n, key in keys.items()} | {1: "login: robot in /home/Robot/Documents/Report2/final"}
    got = {r.doc_id: [s.text for s in r.linked] for r in secrets.find(documents(spark, texts)).collect()}
    assert got == {n: [key] for n, key in keys.items()} | {1: []}


def test_empty_tables(spark):
    none = documents(spark, {})
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality.ledger(none).count() == neardup.components(none).count() == repeats.repeated_passages(none).count() == 0
    assert decontamination.leaks(none, items).count() == personal.find(none).count() == secrets.find(none).count() == 0
    assert mixing.taken_words(mixing.mix(none, mixing.cycled_weights(none))).count() == 0


def test_replacing_spans_in_long_texts(spark):
    # Random spans, some of them overlapping, in texts longer than the blocks they are cut into.
    pick = random.Random(8)
    rows = [(0, "", []), (1, "short", []), (2, "abc", [(0, 1), (2, 3)])]
    for i in range(3, 9):
        size = pick.choice((4095, 4096, 20_000))
        starts = sorted(pick.randrange(size) for _ in range(pick.choice((3, 700))))
        rows.append((i, "".join(pick.choices("ab é\n😀", k=size)), [(a, min(size, a + pick.choice((1, 20, 5000)))) for a in starts]))
    table = spark.createDataFrame(rows, "id long, text string, spans array<struct<start:long,end:long>>")
    got = dict(table.select("id", matches.replaced(F.col("text"), F.col("spans"), lambda s: F.concat(F.lit("<"), s["end"], F.lit(">")))).collect())
    for i, text, spans in rows:
        want, at = "", 0
        for start, end in spans:
            if start >= at:
                want += f"{text[at:start]}<{end}>"
            at = max(at, end)
        assert got[i] == want + text[at:]


def test_monotonous_passages_are_found(spark):
    # Made-up texts that share 60 words, most of which only repeat.
    passages = ["no " * 60, "tick tock " * 30, "one two three four five six seven " * 9]
    texts = [f"start{i} of{i} text{i} {p}end{i} of{i} it{i}" for p in passages for i in range(2)]
    found = {r.doc_id: r.n_words for r in repeats.repeated_passages(documents(spark, list(enumerate(texts)))).collect()}
    assert len(found) == len(passages) and min(found.values()) >= 40
