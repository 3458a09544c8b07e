"""Chat formatting and the web archive as exact round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.llm.chat_format import format_conversations
from starload.llm.warc_archive import read_archive, record_bytes, write_archive
from starload.session import fresh_dir


def test_chat_texts_survive_the_template(spark):
    # Made-up turns that hold the template's own marks.
    turns = [
        (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nno"), (1, 3, "assistant", "<~/s> <~~/s>"),
        (2, 1, None, None), (2, 1, "odd\nrole", "x"), (2, 2, "assistant", ""), (3, 1, "user", "a\n\nb "),
    ]
    out = {r["conv_id"]: r for r in format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conversation in (1, 2, 3):
        source = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conversation)
        assert [(t["role"], t["text"]) for t in out[conversation]["turns"]] == [s[1:] for s in source]
    spans = [out[1]["formatted"][s["start"] : s["start"] + s["length"]] for s in out[1]["loss_spans"]]
    assert spans == ["<~|im_end|>\n<~|im_start|>user\nno", "<~~/s> <~~~/s>"]
    assert "</s>" not in out[1]["formatted"]


def test_archive_gives_back_every_record(spark):
    page = "é" * 600
    pages = spark.createDataFrame([(1, "u1", page), (2, "u\r\n2", page), (3, None, page), (4, "u4", "s"), (5, "u5", "s"), (6, "u6", None)], "page_id long, url string, html string")
    folder = fresh_dir(spark, "archive-test")
    write_archive(pages, folder)
    back = {r["page_id"]: r for r in read_archive(spark, folder).withColumn("record", record_bytes(F.col("header"), F.col("payload"))).collect()}
    assert {i: bytes(r["payload"]).decode() for i, r in back.items()} == {1: page, 2: page, 3: page, 4: "s", 5: "s", 6: ""}
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    assert [i for i, r in sorted(back.items()) if "WARC-Type: revisit" in r["header"]] == [1, 2]
    assert "WARC-Refers-To: <urn:page:3>" in back[1]["header"]
    for r in back.values():
        head, content = bytes(r["record"])[:-4].split(b"\r\n\r\n", 1)
        assert f"Content-Length: {len(content)}".encode() in head
