"""Fill-in-the-middle training texts, assembled from sorted pieces, so that no step but the last join holds a document.

A document is cut into prefix, middle and suffix, and these into pieces keyed by
document and place in the output.  One shuffle brings the pieces of a document
together, sorted, and a task reads them as a stream.  Sorting the same
partitions by place in the source restores the original, without a second shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import read_table

#: The marks before prefix, middle and suffix, in source order.
MARKS = (b"<P>", b"<M>", b"<S>")
#: Output order of the three parts in each form.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PIECE = 8192  # bytes
_BATCH = 2048  # rows that a task hands on at a time
_FACTS = "n long, form string, prefix_chars long, middle_chars long"
_NUMBER, _TEXT, _BYTES = pa.int64(), pa.string(), pa.binary()
_FACT_TYPES = ("n", _NUMBER), ("form", _TEXT), ("prefix_chars", _NUMBER), ("middle_chars", _NUMBER)


def _stream(read, *columns: tuple[str, pa.DataType]):
    """A function for ``mapInArrow`` from one that turns the rows of a partition into rows of an id and ``columns``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("id", first.schema.field(0).type), *columns])
        rows = read(row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        while held := list(islice(rows, _BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
    return run


def arrange(doc_id, text: str, seed: int, rate: int, suffix_first: int) -> tuple[tuple, list[bytes]]:
    """Number of lines, form and lengths of one document, and the parts of its output with their marks."""
    letters = text.encode()
    ends = np.flatnonzero(np.frombuffer(letters, np.uint8) == 10) + 1
    ends = np.unique(np.concatenate([[0], ends, [len(letters)]]))
    n = len(ends) - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, whether, which = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not letters or whether % 100 >= rate or any(m in letters for m in MARKS):
        return (n, "plain", None, None), [letters]
    first, last = sorted((int(ends[one % (n + 1)]), int(ends[two % (n + 1)])))
    parts = letters[:first], letters[first:last], letters[last:]
    form = "spm" if which % 100 < suffix_first else "psm"
    return (n, form, len(parts[0].decode()), len(parts[1].decode())), [MARKS[k] + parts[k] for k in FORMS[form]]


def training_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, rate: int = 100,
                    suffix_first: int = 50) -> DataFrame:
    """The training text of every document as pieces of at most 8 KB, in output order and with a document's pieces in one partition.

    The cuts fall between lines and depend on ``seed`` and the id alone.  ``rate``
    percent of the documents are rearranged, and ``suffix_first`` percent of
    these begin with the suffix.  Others stay plain, as do empty texts and those
    that contain a mark.

    Returns ``id, version, rank, piece`` and, with a document's first piece, its
    number of lines ``n``, its ``form`` and the lengths of prefix and middle in
    code points.  Null texts count as empty.  Rows that share an id are told
    apart by ``version``, a hash of the text; of rows that also share the text,
    each has its pieces.  A missing id counts as an empty one for the cuts.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    narrow = narrow.withColumn("version", F.xxhash64("text"))
    kind = narrow.schema["id"].dataType.simpleString()

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, version in rows:
            facts, parts = arrange(doc_id, text, seed, rate, suffix_first)
            pieces = (part[k : k + PIECE] for part in parts for k in range(0, max(1, len(part)), PIECE))
            for rank, piece in enumerate(pieces):
                yield doc_id, version, rank, piece, *(facts if rank == 0 else (None,) * 4)

    stream = _stream(cut, ("version", _NUMBER), ("rank", _NUMBER), ("piece", _BYTES), *_FACT_TYPES)
    pieces = narrow.mapInArrow(stream, f"id {kind}, version long, rank long, piece binary, {_FACTS}")
    return pieces.repartition("id", "version").sortWithinPartitions("id", "version", "rank")


def _documents(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int, Iterator[bytes]]]:
    """First row, number of equal rows, and further pieces of each document, read as they are asked for."""
    for _, own in groupby(rows, key=itemgetter(0, 1)):
        ranks = groupby(own, key=itemgetter(2))
        _, equal = next(ranks)
        first = next(equal)
        yield first, 1 + sum(1 for _ in equal), (next(same)[3] for _, same in ranks)


def training_texts(pieces: DataFrame) -> DataFrame:
    """The pieces of ``training_pieces`` joined: ``id, text`` and the facts, one row per document."""
    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first, copies, rest in _documents(rows):
            text = b"".join([first[3], *rest]).decode()
            yield from ((first[0], text, *first[4:]) for _ in range(copies))

    kind = pieces.schema["id"].dataType.simpleString()
    return pieces.mapInArrow(_stream(join, ("text", _TEXT), *_FACT_TYPES), f"id {kind}, text string, {_FACTS}")


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every training text and of the original restored from it, with the facts; neither text is joined.

    The output's pieces are hashed as they pass.  The marks among them tell to
    which part of the source each belongs; sorted by that, they are hashed again.
    """
    def read_output(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first, copies, rest in _documents(rows):
            key, digest, part, marked = first[:2], hashlib.sha256(), 0, first[5] != "plain"
            for rank, piece in enumerate(chain([first[3]], rest)):
                digest.update(piece)
                if marked and piece[:3] in MARKS:
                    part, piece = MARKS.index(piece[:3]), piece[3:]
                yield *key, part, rank, piece, *(None,) * 6
            yield *key, -1, 0, None, *first[4:], digest.hexdigest(), copies

    def restore(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, own in groupby(rows, key=itemgetter(0, 1)):
            facts, digest = next(own), hashlib.sha256()
            for row in own:
                digest.update(row[4])
            yield from ((facts[0], *facts[5:10], digest.hexdigest()) for _ in range(facts[10]))

    kind = pieces.schema["id"].dataType.simpleString()
    facts = *_FACT_TYPES, ("output_sha256", _TEXT)
    placed = pieces.mapInArrow(
        _stream(read_output, ("version", _NUMBER), ("part", _NUMBER), ("rank", _NUMBER), ("piece", _BYTES), *facts, ("copies", _NUMBER)),
        f"id {kind}, version long, part long, rank long, piece binary, {_FACTS}, output_sha256 string, copies long")
    return placed.sortWithinPartitions("id", "version", "part", "rank").mapInArrow(
        _stream(restore, *facts, ("restored_sha256", _TEXT)), f"id {kind}, {_FACTS}, output_sha256 string, restored_sha256 string")


def fill_in_middle_report(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of the training text and of the original restored from it."""
    return digests(training_pieces(read_table(spark, root, "documents"))).withColumnRenamed("id", "doc_id")
