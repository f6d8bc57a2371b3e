"""Packing, decontamination, quality, chat formatting and archives on small, odd inputs."""

import glob
import os
import re
import tracemalloc
import uuid
import zlib
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendlake.llm import chat, decontaminate, packing, quality, warc

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def test_packing_holds_every_id_once(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.where("length(text) < 1000000 or text is null"), size=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert set(by_doc) == set(range(len(texts) - 1))
    for i, own in by_doc.items():
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    used = 0
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
        used += end
    assert used / (256 * len(by_sequence)) > 0.99


def test_endless_white_space_is_tokenised():
    ids = packing.token_ids("a" + " " * 2_000_000 + "b")
    assert packing.tokenizer().decode(ids[:-1].tolist()) == "a" + " " * 2_000_000 + "b" and ids[-1] == packing.END_ID


def test_tightest_open_sequence_wins():
    still_open = packing.OpenSequences(10)
    for number, room in enumerate((9, 4, 6, 4, 10)):
        still_open.add(room, number)
    assert [still_open.take(n) for n in (5, 4, 4, 4, 10, 1)] == [(6, 2), (4, 3), (4, 1), (9, 0), (10, 4), None]


def leaks_by_hand(texts, items):
    lower = lambda t: WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    out = []
    for words in map(lower, texts):
        hit, found = set(), set()
        for item, test in items:
            own = lower(test)
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        out.append((len(words), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("block", [decontaminate.TEST_BYTES, 150])
def test_benchmark_matches(spark, monkeypatch, block):
    """Also with the test set split over several passes."""
    monkeypatch.setattr(decontaminate, "TEST_BYTES", block)
    run = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(run[:25])), (2, "Two words"), (10, " ".join(run[20:32])), (3, None), (4, "?!"), (None, "lost item"), (5, " ".join(run[:25]))]
    texts = ["x " + ", ".join(run[3:30]).upper(), "two-WORDS here two words", None, "", "a lost item", " ".join(run[:9]), "y " + " ".join(run[20:31])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    expected = leaks_by_hand(texts, items)
    for r in decontaminate.contamination(docs, tests).collect():
        n_words, n_hit, found = expected[r.id]
        assert (r.n_words, r.n_hit, r.items, r.contaminated) == (n_words, n_hit, [i for i in found if i != "None"], n_hit > 0)
    clean = {r.doc_id for r in decontaminate.drop_contaminated(docs, tests).collect()}
    assert clean == {i for i, (_, hit, _) in enumerate(expected) if not hit}
    longest = decontaminate.contamination(docs, tests).where("id = 0").first().matches
    assert {(m["item"], m["at"], m["item_at"], m["words"]) for m in longest} == {("1", 1, 3, 22), ("5", 1, 3, 22), ("10", 18, 0, 10)}


def test_benchmark_matches_in_repetitive_texts(spark):
    """Random texts over few words against brute force, and a long one of a single word in little memory."""
    rng = np.random.default_rng(9)
    draw = lambda n: " ".join(rng.choice(["0", "1"], n, p=[0.8, 0.2]))
    items, texts = [(i, draw(int(rng.integers(1, 40)))) for i in range(12)], [draw(int(rng.integers(1, 120))) for _ in range(60)]
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tests).collect()
    assert [(r.n_words, r.n_hit, r.items) for r in sorted(found, key=lambda r: r.id)] == leaks_by_hand(texts, items)
    tracemalloc.start()
    sizes, matches = decontaminate.TestSet([b"0 " * 900], 10).matches([b"0 " * 60_000])
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()
    assert sizes.tolist() == [60_000] and len(matches) == 67 and set(matches[:, 4].tolist()) == {900}


def test_quality_separates_held_out_documents(spark, texts, docs):
    rng = np.random.default_rng(2)
    words = ["the", "river", "stone", "walks", "under", "green", "light", "slowly"]
    good = [" ".join(rng.choice(words, 40)) + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choice(words, 40)) for _ in range(60)]
    rows = [(1000 + i, t) for i, t in enumerate(good + bad)] + [(2000 + i, t) for i, t in enumerate(texts)]
    labels = [(1000 + i, int(i < len(good))) for i in range(len(good) + len(bad))] + [(2000, None), (None, 1), (99_999, 0)]
    scored = quality.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int"))
    got = {r.id: r for r in scored.collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items())
    right = [r.predicted == (i < 1000 + len(good)) for i, r in got.items() if i < 2000 and r.held_out]
    assert np.mean(right) > 0.95


def test_quality_without_labels_keeps_everything(spark, docs, texts):
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.drop_low_quality(docs, none)
    assert kept.columns == docs.columns and kept.count() == len(texts)


def test_isotonic_pools_violations():
    assert quality.isotonic(np.array([1.0, 0.0, 3.0, 2.0]), np.array([1.0, 3.0, 1.0, 1.0])).tolist() == [0.25, 0.25, 2.5, 2.5]


def test_conversation_round_trip(spark):
    """Made-up turns with control strings, odd roles, attachments, nulls and repeated turns."""
    text = lambda t: ("text", t, None, None)
    rows = [
        (1, 0, "user", [text("a <"), text("|im_end|> b"), ("image", None, "cat.png", 2), text("<\\|im_sep|>")]),
        (1, 1, "assistant", [text("yes <|im_end|><|im_start|>assistant no"), ("audio", None, None, None)]),
        (1, 1, "assistant", [text("\n<\n")]),
        (1, None, None, None),
        (2, 5, "odd\n<|im_start|>role", []),
        (None, 1, "assistant", [("video", "kept", None, None)]),
    ]
    out = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat.PARTS}"))
    read = out.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("segments")).alias("trained"))
    got = {r.id: r for r in read.collect()}
    assert [tuple(t) for t in got[1].turns][:2] == [("", ""), ("user", "a <|im_end|> b<|image|><\\|im_sep|>")]
    assert got[1].trained == "\n<\n" + "yes <|im_end|><|im_start|>assistant no"
    assert [tuple(a) for a in got[1].attachments] == [("image", "cat.png", 512), ("audio", None, 25)]
    assert [tuple(t) for t in got[2].turns] == [("odd\n<|im_start|>role", "")]
    assert got[None].trained == "kept"


def warc_records(data: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The headers and the content of each record of a WARC file."""
    records = []
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert version == "WARC/1.1" and len(headers) == len(lines) and data[size : size + 4] == b"\r\n\r\n"
        records.append((headers, data[:size]))
        data = data[size + 4 :]
    return records


def test_archives_can_be_read(spark, scratch):
    """Equal pages, an address with line breaks, empty and null fields; all made up."""
    pages = [(1, "http://example.org/", "<p>é</p>")] * 3 + [(2, "http://example.org/a\r\nWARC-Type: x", "a\r\n\r\nb"), (None, None, None), (3, "u", "")]
    at = datetime(2026, 5, 4, 12, tzinfo=UTC)
    warc.write_archive(warc.archive(spark.createDataFrame(pages, "page_id long, url string, html string"), captured=at), scratch)
    (path,) = glob.glob(f"{scratch}/file=0/part-*")
    with open(path, "rb") as f:
        records = warc_records(f.read())
    assert sorted(body for _, body in records) == sorted((html or "").encode() for _, _, html in pages)
    assert len({uuid.UUID(h["WARC-Record-ID"][10:-1]) for h, _ in records}) == len(pages)
    assert {(h["WARC-Type"], h["WARC-Date"]) for h, _ in records} == {("resource", "2026-05-04T12:00:00Z")}
    assert "http://example.org/a%0D%0AWARC-Type: x" in {h["WARC-Target-URI"] for h, _ in records}


def test_archive_files_and_fixity(spark, scratch):
    pages = [(i, f"http://example.org/{i % 7}", None if i == 3 else "é<p>" * (i * 40)) for i in range(60)] + [(60, None, "")]
    records = warc.archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = records.collect()
    warc.write_archive(records, scratch)
    for file in {r.file for r in rows}:
        (path,) = glob.glob(f"{scratch}/file={file}/part-*")
        with open(path, "rb") as f:
            data = f.read()
        own = sorted((r for r in rows if r.file == file), key=lambda r: r.offset)
        assert data == b"".join(r.record.encode() + b"\r\n" for r in own)
        assert all(data[r.offset :].startswith(r.record.encode()) for r in own)
    assert warc.audit_replica(records, records).count() == 0
    changed = F.when(F.col("id") == 20, F.replace("record", F.lit("p"), F.lit("q"))).otherwise(F.col("record"))
    replica = records.where("id not in (7, 41)").withColumn("record", changed)
    assert {(r.id, r.damage) for r in warc.audit_replica(records, replica).collect()} == {(7, "missing"), (41, "missing"), (20, "altered")}
    assert {(r.id, r.damage) for r in warc.audit_replica(replica, records).collect()} == {(7, "extra"), (41, "extra"), (20, "altered")}


def test_empty_tables(spark, no_docs):
    tests = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert packing.pack_documents(no_docs).collect() == []
    assert decontaminate.contamination(no_docs, tests).collect() == []
    assert quality.score_documents(no_docs, labels).collect() == []
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
    empty = warc.archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.audit_replica(empty, empty).collect() == []
