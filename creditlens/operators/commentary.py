"""Batch commentary through a pluggable text model, and clean-up of its replies.

A backend is a picklable object with a ``model_version`` and a
``generate(batch, max_new_tokens)`` method taking a list of chat transcripts
(lists of ``{"role", "content"}``) and returning one output per transcript: a
string, UTF-8 bytes, a transcript whose last message is the reply, or a dict
with ``generated_text``.  Decoding is greedy, so re-running a task after an
executor loss gives the same text.  Generation runs in ``mapInArrow``, and only
some hundred transcripts at a time become Python objects; a failing call is repeated with ever smaller parts of its batch,
so that only the failing row carries an ``error``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.text import REPLACEMENT_CHAR, one_line

MAX_NEW_TOKENS = 250
MAX_TRANSCRIPTS = 500  # handed to a backend in one call
MIN_COMMENT_CHARS = 5
ERROR_PREFIX = "[LLM Error]"

MESSAGES_TYPE = T.ArrayType(T.StructType([T.StructField("role", T.StringType()),
                                          T.StructField("content", T.StringType())]))


class TemplateBackend:
    """A deterministic stand-in for a language model.

    It answers with one sentence built from the first facts (``- key: value``
    lines) of the last user message, which is enough to exercise the whole
    pipeline and is stable across retries.
    """

    model_version = "template-1"

    def __init__(self, facts: int = 3):
        self.facts = facts

    def generate(self, batch: list[list[dict]], max_new_tokens: int = MAX_NEW_TOKENS) -> list[str]:
        out = []
        for messages in batch:
            user = [m for m in messages if m.get("role") == "user"]
            text = (user[-1].get("content") or "") if user else ""
            facts = [line[2:].strip() for line in text.splitlines() if line.startswith("- ")]
            words = "; ".join(facts[: self.facts]) or "no figures were given"
            out.append(" ".join(f"Summary: {words}.".split()[:max_new_tokens]))
        return out


_LOADED: dict[str, object] = {}


class LoadedInWorker:
    """A backend whose model is loaded once in each Python worker, not once for each task.

    ``load`` is called without arguments where the text is generated and returns
    the backend that answers.  Only ``load`` and the version travel to the workers.
    """

    def __init__(self, model_version: str, load: Callable[[], object]):
        self.model_version, self.load = model_version, load

    def generate(self, batch: list[list[dict]], max_new_tokens: int = MAX_NEW_TOKENS) -> list:
        if self.model_version not in _LOADED:
            _LOADED[self.model_version] = self.load()
        return _LOADED[self.model_version].generate(batch, max_new_tokens)


def reply_text(output) -> str:
    """The reply carried by one backend output, whatever its form."""
    if isinstance(output, (bytes, bytearray)):
        return bytes(output).decode("utf-8", errors="ignore")
    if isinstance(output, dict):
        return reply_text(output.get("generated_text", ""))
    if isinstance(output, list):
        if not output:
            return ""
        last = output[-1]
        if isinstance(last, dict):
            return reply_text(last.get("content", str(last)))
        return str(last)
    return "" if output is None else str(output)


def _as_transcript(value) -> list[dict]:
    if value is None:
        return []
    return [{"role": m["role"], "content": m["content"]} for m in list(value)]


def replies(backend, transcripts: list[list[dict]], max_new_tokens: int) -> list[tuple[str | None, str | None]]:
    """The reply or the error of each transcript.

    A batch whose call fails, or returns a wrong number of outputs, is split in
    halves, so that one bad transcript in a thousand costs some twenty more calls.
    """
    try:
        outs = backend.generate(transcripts, max_new_tokens)
        return [(reply_text(o), None) for _, o in zip(transcripts, outs, strict=True)]
    except Exception as exc:
        if len(transcripts) == 1:
            return [(None, f"{ERROR_PREFIX} {type(exc).__name__}: {exc}")]
        half = len(transcripts) // 2
        return [r for part in (transcripts[:half], transcripts[half:]) for r in replies(backend, part, max_new_tokens)]


def generate_text(df: DataFrame, backend, keys: list[str], messages: str = "messages",
                  max_new_tokens: int = MAX_NEW_TOKENS) -> DataFrame:
    """Run ``backend`` over ``messages``; returns ``keys`` (any columns to carry), ``generated``, ``error``.

    Rows whose ``messages`` is null are passed through without a call, so
    callers can mark rows to skip instead of filtering (a filter would be
    pushed below and re-evaluate the whole prompt plan), and carrying the
    needed columns avoids joining the replies back to their prompts.
    """
    schema = T.StructType([*[df.schema[k] for k in keys],
                           T.StructField("generated", T.StringType()),
                           T.StructField("error", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, MAX_TRANSCRIPTS):
                batch = whole.slice(start, MAX_TRANSCRIPTS)
                raw = batch.column(len(keys)).to_pylist()
                todo = [i for i, v in enumerate(raw) if v is not None]
                transcripts = [_as_transcript(raw[i]) for i in todo]
                texts: list[str | None] = [None] * len(raw)
                errors: list[str | None] = [None] * len(raw)
                for i, (text, error) in zip(todo, replies(backend, transcripts, max_new_tokens) if todo else []):
                    texts[i], errors[i] = text, error
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], pa.array(texts, pa.string()), pa.array(errors, pa.string())],
                                                 [*keys, "generated", "error"])

    return df.select(*keys, messages).mapInArrow(run, schema)


def chat(system: Column, user: Column) -> Column:
    """A two-message transcript column."""
    return F.array(F.struct(F.lit("system").alias("role"), system.alias("content")),
                   F.struct(F.lit("user").alias("role"), user.alias("content")))


@F.pandas_udf(T.StringType())
def decode_utf8_ignore(raw: pd.Series) -> pd.Series:
    """UTF-8 decoding that drops invalid bytes (a valid U+FFFD is kept)."""
    return raw.map(lambda b: None if b is None else bytes(b).decode("utf-8", errors="ignore"))


def last_reply(replies: DataFrame) -> DataFrame:
    """Add ``reply_text`` and ``source`` (MESSAGES, TEXT, BYTES or NONE) to raw model outputs."""
    msgs = F.col("messages")
    has_msgs = msgs.isNotNull() & (F.size(msgs) > 0)
    last_content = F.coalesce(F.element_at(msgs, -1)["content"], F.lit(""))
    source = (F.when(has_msgs, "MESSAGES").when(F.col("generated_text").isNotNull(), "TEXT")
              .when(F.col("raw_output").isNotNull(), "BYTES").otherwise("NONE"))
    text = (F.when(has_msgs, last_content)
            .when(F.col("generated_text").isNotNull(), F.col("generated_text"))
            .when(F.col("raw_output").isNotNull(), decode_utf8_ignore(F.col("raw_output")))
            .otherwise(F.lit("")))
    return replies.withColumns({"source": source, "reply_text": text})


def clean_comments(df: DataFrame, text: str, fallback: Column) -> DataFrame:
    """Add ``cleaned``, ``used_fallback``, ``error`` and ``comment`` from a reply column.

    Error replies (text starting with the error prefix) keep a null comment.
    Otherwise the reply is stripped, cut at the first line feed, freed of
    U+FFFD and stripped again; fewer than five characters gives ``fallback``.
    """
    t = F.col(text)
    is_error = t.startswith(ERROR_PREFIX)
    cleaned = F.when(~is_error, one_line(t))
    short = F.length(F.col("cleaned")) < MIN_COMMENT_CHARS
    out = df.withColumns({"cleaned": cleaned, "error": F.when(is_error, t)})
    return out.withColumns({
        "used_fallback": F.when(F.col("error").isNotNull(), F.lit(False)).otherwise(short),
        "comment": F.when(F.col("error").isNotNull(), F.lit(None).cast("string"))
                    .when(short, fallback).otherwise(F.col("cleaned")),
    })


def comment_from_generation(df: DataFrame, fallback: Column) -> DataFrame:
    """Clean ``generated`` into ``comment``; a generation ``error`` keeps the comment null."""
    out = clean_comments(df.withColumn("__gen_error", F.col("error")).drop("error")
                         .withColumn("__text", F.coalesce(F.col("generated"), F.lit(""))),
                         "__text", fallback)
    failed = F.col("__gen_error").isNotNull()
    return out.withColumns({
        "error": F.coalesce(F.col("__gen_error"), F.col("error")),
        "comment": F.when(failed, F.lit(None).cast("string")).otherwise(F.col("comment")),
        "used_fallback": F.when(failed, F.lit(False)).otherwise(F.col("used_fallback")),
        "cleaned": F.when(failed, F.lit(None).cast("string")).otherwise(F.col("cleaned")),
    }).drop("__gen_error", "__text")


__all__ = ["TemplateBackend", "generate_text", "last_reply", "clean_comments", "chat",
           "comment_from_generation", "reply_text", "REPLACEMENT_CHAR"]
