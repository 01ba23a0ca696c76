"""Web pages, archives and chats: held-out accuracy and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

from churnlab.llm import captures, chat, layouts, pages

PAGE = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>
<p>First   paragraph,\n with <b>bold</b> text and more words to read.<p>Second one goes on for a while, too.</article>
<div class="comments"><p>I am a reader and I say so.</p></div><footer>&copy; me</footer>"""


def test_main_text_on_held_out_pages():
    model = pages.default_model()
    right = total = 0
    for html in layouts.labelled_pages(150, seed=77):
        blocks, labels = pages.labelled(html)
        right += sum(a == b for a, b in zip(labels, pages.decode(blocks, model)))
        total += len(labels)
    assert right / total > 0.97


def test_page_texts(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", None), (4, "u", "<p>" * 3000 + "<", "x")]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got[1] == "A & B\nFirst paragraph, with bold text and more words to read.\nSecond one goes on for a while, too."
    assert got[2] == got[3] == "" and len(got) == 4


def test_archives_round_trip(spark, scratch):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 200
    html = {5: long, 3: long, 9: long, 1: "short", 2: "short", 4: None, 7: "", 8: "y" * 300_000}
    rows = [(i, f"http://www.site{i % 2}.example/p?{i}" if i != 7 else "bad\r\nurl", h) for i, h in html.items()]
    frame = spark.createDataFrame(rows + [(None, None, "z")], "page_id long, url string, html string").repartition(3)
    captures.write_archives(frame, os.path.join(scratch, "warc"))
    captures.write_index(spark, os.path.join(scratch, "warc"), os.path.join(scratch, "index"))
    history = captures.capture_history(spark.read.parquet(os.path.join(scratch, "index"))).collect()
    assert [r.url_key for r in history] == sorted(r.url_key for r in history)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in history}
    data = {i: (h or "").encode() for i, h in html.items()} | {None: b"z"}
    assert got == {
        i: (len(b), hashlib.sha256(b).hexdigest(), "revisit" if i in (5, 9) else "response", 3 if i in (5, 9) else None)
        for i, b in data.items()
    }


def test_merging_sorted_runs():
    pick = random.Random(5)
    for count in (0, 1, 2, 3, 8, 13):
        runs = [sorted((pick.randint(0, 20), i) for i in range(pick.randint(0, 12))) for _ in range(count)]
        assert list(captures.merge_order(runs)) == sorted(x for run in runs for x in run)


def test_chats_read_back_exactly(spark):
    # Made-up turns, some of them made of control strings.
    pick = random.Random(6)
    bits = ["<|turn|>", "<|end|>\n", "</s>", "[INST]", "<<SYS>>", "\\", "<", "|", "\n", " ", "word ", "é"]
    turns = []
    for conversation, count in ((1, 2), (2, 900), (3, 1)):
        for turn in range(count):
            role = "system" if turn == 0 and conversation == 2 else ("user", "assistant")[turn % 2]
            turns.append((conversation, turn, role, "".join(pick.choices(bits, k=pick.choice((1, 20, 60))))))
    turns += [(4, 0, None, None), (4, 1, "assistant", "long " * 5000), (4, None, "assistant", ""), (None, 0, "user", "lost")]
    formatted = chat.windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    windows = sorted(chat.read_turns(formatted).collect(), key=lambda r: (r.conv_id, r.first_turn))
    for conversation in (1, 2, 3, 4):
        own = sorted((t for t in turns if t[0] == conversation), key=lambda t: (t[1] is None, t[1] or 0))
        read = [tuple(t) for w in windows if w.conv_id == conversation for t in w.turns]
        assert read == [(t[2] or "", t[3] or "") for t in own]
        learned = [x for w in windows if w.conv_id == conversation for x in w.learned]
        assert learned == [t[3] for t in own if t[2] == "assistant"]
    many = [w for w in windows if w.conv_id == 2]
    assert len(many) > 2 and all(len(w.text.split()) <= chat.BUDGET for w in many)
    assert all(w.n_repeated > 1 and w.text.startswith("<|turn|>system\n") for w in many[1:])


def test_windows_of_short_turns_keep_the_budget(spark):
    # Made-up turns whose marks weigh more than their words.
    turns = [(c, t, ("user", "assistant")[t % 2], text) for c, text in enumerate(("", "ok ", " ", "one two\n")) for t in range(4000)]
    sizes = [len(r.text.split()) for r in chat.windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()]
    assert len(sizes) > 8 and max(sizes) <= chat.BUDGET


def test_chat_digests_match_the_turns(spark):
    # Made-up turns, two of them made of control strings.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|end|>\n é"), (1, 3, "assistant", None)]
    (got,) = chat.digests(chat.windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got.n_turns == 4 and got.turns_sha256 == sha("".join(f"{r}\n{x or ''}\n" for _, _, r, x in turns))
    assert got.loss_chars == 10 and got.loss_sha256 == sha("<|end|>\n é")


def test_nothing_comes_of_empty_tables(spark, scratch):
    assert chat.windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    captures.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    captures.write_index(spark, f"{scratch}/warc", f"{scratch}/index")
    assert captures.capture_history(spark.read.parquet(f"{scratch}/index")).count() == 0


def test_single_records_are_read_by_their_offset(spark, scratch):
    rows = [(i, f"http://a.example/{i % 3}", "same é " * 40 if i % 2 else f"<p>{i}</p>", None if i % 5 else "2023-05-06T00:00:00Z") for i in range(40)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at string")
    captures.write_archives(table, f"{scratch}/warc", compression="none")
    captures.write_index(spark, f"{scratch}/warc", f"{scratch}/index")
    found = captures.capture_history(spark.read.parquet(f"{scratch}/index")).collect()
    assert len(found) == 40 and sorted({r.captured_at[:4] for r in found}) == ["2023", "2024"]
    for r in found:
        with open(f"{scratch}/warc/{r.archive}", "rb") as file:
            headers, content = captures.record_at(file, r.offset)
        assert headers["warc-record-id"] == f"<urn:page:{r.page_id}>"
        if r.record_type == "revisit":
            assert headers["warc-profile"] == captures.SAME_PAYLOAD and headers["warc-refers-to"] == "<urn:page:1>"
        else:
            assert content.partition(b"\r\n\r\n")[2].decode() == rows[r.page_id][2]
