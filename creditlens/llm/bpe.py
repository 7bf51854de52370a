"""Byte-pair encoding by dynamic programming over prefixes.

A text's encoding ends with one certain token, and what stands before that
token is the encoding of a shorter prefix.  So each prefix needs only its last
token: among the vocabulary's entries that end there, the one that may follow
the last token of the prefix before it.  Following these back from the end
gives exactly the tokens that merging pairs by rank would leave.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlens.llm.common import read_table

WORD_END = "</w>"
#: Unicode's white space; texts are cut there before anything else, so that results can be kept by word.
_SPACE = "\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f"[^{_SPACE}]+")
_MARK = 0x10000
FAR = 1 << 60


class WordBPE:
    """Encoder and decoder of a vocabulary with word ends, in the JSON form of the tokenizers library.

    The library folds characters and cuts words into pieces as the file says,
    so that both follow its Unicode version; the encoding itself is done here.
    """

    def __init__(self, spec: str, keep: int = 700_000):
        tokenizer = json.loads(spec)
        model, library = tokenizer["model"], Tokenizer.from_str(spec)
        letters = "AzByCxDwEvFuGtHsIrJqKpLoMn"
        self.lowers = [p for p, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(letters))] == [letters.lower()]
        if model.get("end_of_word_suffix") != WORD_END:
            raise ValueError("this encoder reads vocabularies with word ends")
        self.fold, self.pieces = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.vocabulary.values(), *self.special.values()]))
        for token, i in [*self.vocabulary.items(), *self.special.items()]:
            self.tokens[i] = token
        self.size = [len(t.removesuffix(WORD_END)) for t in self.tokens]
        self.born, self.parts, self.rank = [-1] * len(self.tokens), [(0, 0)] * len(self.tokens), {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.vocabulary[a], self.vocabulary[b]
            made = self.vocabulary[a + b]
            self.rank[pair], self.born[made], self.parts[made] = rank, rank, pair
        self.matches = ahocorasick.Automaton()
        for token, i in self.vocabulary.items():
            ends = len(token) > len(WORD_END) and token.endswith(WORD_END)
            self.matches.add_word(self._ended(token[: -len(WORD_END)]) if ends else token, i)
        self.matches.make_automaton()
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.keep = keep

    @staticmethod
    def _ended(letters: str) -> str:
        """The last letter of a word is a symbol of its own."""
        return letters[:-1] + chr(ord(letters[-1]) + _MARK)

    def may_follow(self, a: int, b: int) -> bool:
        """Whether merging leaves the border between tokens ``a`` and ``b`` standing.

        Goes back through the merges that made the two, latest first, and looks
        for one across the border that would have come earlier.  Of equal pairs
        the leftmost merges first.
        """
        found = self.fits.get((a, b))
        if found is None:
            left, right, left_until, right_until = a, b, FAR, FAR
            while True:
                across = self.rank.get((left, right), FAR)
                if across < left_until and across <= right_until and across != FAR:
                    found = False
                    break
                if self.born[left] < 0 and self.born[right] < 0:
                    found = True
                    break
                if self.born[left] > self.born[right]:
                    left_until, left = self.born[left], self.parts[left][1]
                else:
                    right_until, right = self.born[right], self.parts[right][0]
            if len(self.fits) >= self.keep:
                self.fits.clear()
            self.fits[a, b] = found
        return found

    def _piece(self, piece: str) -> list[int]:
        symbols = self._ended(piece)
        last = [-1] * len(symbols)
        for end, token in self.matches.iter(symbols):  # for each end, the longest match first
            if last[end] < 0:
                before = end - self.size[token]
                if before < 0 or last[before] >= 0 and self.may_follow(last[before], token):
                    last[end] = token
        ids, end = [], len(symbols) - 1
        while end >= 0:
            ids.append(last[end])
            end -= self.size[last[end]]
        return ids[::-1]

    def _chunk(self, chunk: str) -> bytes:
        """The ids of what stands between two blanks, as 32-bit integers."""
        lower = chunk.lower()
        if self.lowers and chunk.isascii() and chunk.isalpha():  # most words; the library's answer is known for these
            ids = self.known.get(lower) or np.array(self._piece(lower), np.int32).tobytes()
        else:
            ids = np.array([i for piece, _ in self.pieces(self.fold(chunk)) for i in self._piece(piece)], np.int32).tobytes()
        if len(chunk) <= 64:
            if len(self.known) >= self.keep:
                self.known.clear()
            self.known[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        out = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                known = self.known
                out += [known.get(x) or self._chunk(x) for x in _CHUNK.findall(part)]
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with blanks between them, as the library decodes vocabularies that name no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_ENCODERS: dict[int, WordBPE] = {}


def bpe_round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to: ``id, ids, decoded``.

    ``tokenizer`` is the path of a vocabulary file; the driver reads it and
    sends it to the executors.  Null texts count as empty and have no tokens.
    There is no shuffle.  Workers keep the ids of recent words, up to a fixed
    number, and give results back in pieces of a few megabytes.
    """
    spec = docs.sparkSession.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())
    key = os.path.getmtime(tokenizer), tokenizer

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:
            _ENCODERS[key] = WordBPE(spec.value)
        encoder = _ENCODERS[key]
        for batch in batches:
            start, size, ids, decoded = 0, 0, [], []
            for k, text in enumerate(batch.column(1), 1):
                ids.append(encoder.encode(text.as_py() or ""))
                decoded.append(encoder.decode(ids[-1]))
                size += len(decoded[-1])
                if size > 1 << 22 or k == batch.num_rows:
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:k], lists, pa.array(decoded, pa.string())],
                                                     ["id", "ids", "decoded"])
                    start, size, ids, decoded = k, 0, [], []

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string")


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many tokens it has, and digests of its ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe_round_trip(read_table(spark, root, "documents"), path)
    return coded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
