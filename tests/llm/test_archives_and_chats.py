"""Web archives by round trip, and chat text from each speaker's side.  Pages and turns are made up for the test."""

from __future__ import annotations

import gzip
import hashlib

from typestats.llm.perspectives import original_text, rotate_perspectives
from typestats.llm.warc import archive_pages, inflate, read_members, split_records


def test_archives_give_every_payload_back(spark, out_dir):
    page = "<p>é</p>" * 50
    rows = [(3, "http://a/ b", page), (1, None, page), (2, "u", "short"), (5, "u", "short"), (4, "u", None), (None, "u", page), (1, None, page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    found = read_members(archive_pages(pages, f"file://{out_dir}/archives")).collect()
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found)
    assert kinds[1:] == [(1, "response", None), (1, "response", None), (2, "response", None), (3, "revisit", 1), (4, "response", None), (5, "response", None)]
    texts = {i: (html or "").encode() for i, _, html in rows}
    for r in found:
        assert r["payload_digest"] == hashlib.sha256(texts[r["page_id"]]).hexdigest() and r["payload_bytes"] == len(texts[r["page_id"]])
        assert r["payload"] is None or bytes(r["payload"]) == texts[r["page_id"]]
    assert read_members(archive_pages(pages.limit(0), f"file://{out_dir}/none")).count() == 0


def test_records_of_a_stream_of_many_members(tmp_path):
    record = b"WARC/1.1\r\nContent-Length: 7\r\n\r\nab\r\n\r\nc\r\n\r\n"
    file = tmp_path / "x.gz"
    file.write_bytes(gzip.compress(record * 2) + gzip.compress(record))
    with file.open("rb") as stream:
        assert [block for _, block in split_records(inflate(stream))] == [b"ab\r\n\r\nc"] * 3


def test_every_speaker_becomes_the_assistant(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "ann", "Hi <|im_end|>"),
        (1, 2, "bob", "Hello"),
        (1, 3, "ann", None),
        (1, 3, "ann", None),
        (2, 0, "system", "Nobody speaks."),
        (3, None, None, "Who am I?"),
    ]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = rotate_perspectives(chats)
    learned = {
        (r["conv_id"], r["speaker"]): [r["text"][s["start"] : s["end"]] for s in r["loss_spans"]] for r in found.collect()
    }
    assert learned == {
        (1, "ann"): ["Hi <\\|im_end|><|im_end|>", "<|im_end|>"],
        (1, "bob"): ["Hello<|im_end|>"],
        (3, "unknown"): ["Who am I?<|im_end|>"],
    }
    assert "user name=bob\nHello" in found.where("speaker = 'ann'").first()["text"]
    assert spark.createDataFrame([("Hi <\\|im_end|>",)], "t string").select(original_text("t")).first()[0] == "Hi <|im_end|>"
    assert rotate_perspectives(chats.limit(0)).count() == 0


def test_parts_of_a_long_conversation_begin_with_the_opening(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "system", "Be brief.")]
    rows += [(1, i, "system" if i == 70 else ("ann", "bob")[i % 2], f"turn {i}") for i in range(2, 150)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = rotate_perspectives(chats).where("speaker = 'ann'").orderBy("part").collect()
    whole = rotate_perspectives(chats, part_turns=1000).where("speaker = 'ann'").first()["text"]
    opening = "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>system\nBe brief.<|im_end|>\n"
    assert len(parts) == 3 and all(r["text"].startswith(opening) for r in parts)
    assert "".join(r["text"][r["own_start"] :] for r in parts) == whole
    learned = [r["text"][s["start"] : s["end"]] for r in parts for s in r["loss_spans"]]
    assert learned == [f"turn {i}<|im_end|>" for i in range(2, 150, 2) if i != 70]
