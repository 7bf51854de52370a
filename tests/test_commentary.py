"""Reply extraction, comment clean-up and failure isolation of the text backend."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from creditlens.operators import commentary as cm

REPLY_SCHEMA = ("reply_id long, kind string, messages array<struct<role string, content string>>, "
                "generated_text string, raw_output binary")


def test_last_reply_precedence_and_bytes(spark):
    # Made-up model outputs.
    rows = [(1, "loan", [("user", "q"), ("user", "last")], "t", b"b"),
            (2, "loan", [], "text", None),
            (3, "loan", None, None, b"ab\xffcde"),
            (4, "loan", None, None, None),
            (5, "loan", [("assistant", None)], None, None)]
    got = {r.reply_id: (r.source, r.reply_text)
           for r in cm.last_reply(spark.createDataFrame(rows, REPLY_SCHEMA)).collect()}
    assert got == {1: ("MESSAGES", "last"), 2: ("TEXT", "text"), 3: ("BYTES", "abcde"),
                   4: ("NONE", ""), 5: ("MESSAGES", "")}


def test_clean_comments(spark):
    texts = [(1, "\n  hello there\r\nmore"), (2, "abcd"), (3, "�\nhello"),
             (4, "[LLM Error] boom"), (5, "　 좋은 하루입니다 \x1f"), (6, "ab�cdef")]
    df = spark.createDataFrame(texts, "id long, t string")
    got = {r.id: r for r in cm.clean_comments(df, "t", F.lit("FALLBACK")).collect()}
    assert got[1].comment == "hello there"
    assert got[2].comment == "FALLBACK" and got[2].used_fallback
    assert got[3].comment == "FALLBACK"
    assert got[4].comment is None and got[4].error == "[LLM Error] boom" and not got[4].used_fallback
    assert got[5].comment == "좋은 하루입니다"
    assert got[6].comment == "abcdef"


class FlakyBackend:
    """Fails on any transcript mentioning 'boom' (a made-up failure)."""

    model_version = "flaky-1"

    def generate(self, batch, max_new_tokens=250):
        out = []
        for messages in batch:
            text = messages[-1]["content"]
            if "boom" in text:
                raise RuntimeError("model failed")
            out.append(b"reply \xff" + text.encode())
        return out


def test_one_failing_generation_affects_only_its_row(spark):
    df = spark.createDataFrame([(1, "fine"), (2, "boom"), (3, "also fine")], "id long, q string")
    df = df.withColumn("messages", cm.chat(F.lit("sys"), F.col("q")))
    gen = {r.id: r for r in cm.generate_text(df, FlakyBackend(), ["id"]).collect()}
    assert gen[1].generated == "reply fine" and gen[1].error is None
    assert gen[2].generated is None and gen[2].error.startswith(cm.ERROR_PREFIX)
    assert gen[3].generated == "reply also fine"


class ShortBackend:
    """Leaves out the last reply of a longer batch, and any reply to 'none' (made up for the test)."""

    model_version = "short-1"

    def generate(self, batch, max_new_tokens=250):
        out = [m[-1]["content"] for m in batch if m[-1]["content"] != "none"]
        return out[:-1] if len(batch) > 1 else out


def test_a_missing_output_loses_no_reply(spark):
    df = spark.createDataFrame([(1, "one"), (2, "none"), (3, "three")], "id long, q string").coalesce(1)
    df = df.withColumn("messages", cm.chat(F.lit("sys"), F.col("q")))
    gen = {r.id: r for r in cm.generate_text(df, ShortBackend(), ["id"]).collect()}
    assert (gen[1].generated, gen[3].generated) == ("one", "three")
    assert gen[2].generated is None and gen[2].error.startswith(cm.ERROR_PREFIX)


class OneBad:
    """Counts its calls and fails for one transcript (a made-up failure)."""

    model_version = "one-bad"

    def __init__(self):
        self.calls = 0

    def generate(self, batch, max_new_tokens=250):
        self.calls += 1
        if any(m == "bad" for m in batch):
            raise RuntimeError("no")
        return batch


def test_a_failure_costs_few_calls():
    backend = OneBad()
    got = cm.replies(backend, [*["good"] * 700, "bad", *["good"] * 323], 250)
    assert [i for i, (text, error) in enumerate(got) if error] == [700] and len(got) == 1024 and backend.calls <= 21


def test_model_is_loaded_once_in_a_worker(spark, scratch):
    def load():
        with open(f"{scratch}/loads", "a") as notes:
            notes.write(f"{os.getpid()}\n")
        return cm.TemplateBackend()

    df = spark.range(64).repartition(32).withColumn("messages", cm.chat(F.lit("sys"), F.lit("- fact: 1")))
    assert cm.generate_text(df, cm.LoadedInWorker("made-up-model", load), ["id"]).filter("generated is not null").count() == 64
    with open(f"{scratch}/loads") as notes:
        workers = notes.read().split()
    assert len(workers) == len(set(workers)) < 32


def test_a_backend_gets_some_hundred_transcripts_at_a_time(spark):
    class Counting:
        model_version = "counting"

        def generate(self, batch, max_new_tokens):
            return [f"{m[-1]['content']} of {len(batch)}" for m in batch]

    chats = spark.range(0, 2300, 1, 1).withColumn("messages", F.when(F.col("id") % 7 > 0, cm.chat(F.lit("made up"), F.col("id").cast("string"))))
    got = {r.id: r.generated for r in cm.generate_text(chats, Counting(), ["id"]).collect()}
    assert len(got) == 2300 and all((text is None) == (i % 7 == 0) for i, text in got.items())
    answered = {i: text.split(" of ") for i, text in got.items() if text}
    assert all(int(asked) == i and int(size) <= cm.MAX_TRANSCRIPTS for i, (asked, size) in answered.items())
