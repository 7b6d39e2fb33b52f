"""SentencePiece tokens by shortest paths through a weighted transducer."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MOST_WORDS, MOST_PAIRS = 1 << 17, 1 << 18  # remembered by each Python worker, some 60 MB


class PieceTransducer:
    """Normaliser, pieces and byte fallback of a byte-pair SentencePiece model, compiled for encoding.

    Arcs of the transducer read the characters of one piece, or one character as its UTF-8
    bytes.  A second automaton, composed with it, lets a piece follow another only if merging
    in the model's order would leave both whole; with it the shortest path in the tropical
    semiring (costs add up, the least wins) is the model's own segmentation.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.values = {i: b for b, i in self.bytes.items()}
        special = {i for i in range(size) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.hidden = special - set(self.values)
        self.rank = {p: -model.get_score(i) for p, i in self.ids.items()}
        self.run_lengths = sorted(len(p) for p in self.ids if p.strip(SPACE) == "")
        self.packed = [i.to_bytes(4, sys.byteorder) for i in range(size)]
        self.readings = pa.array([bytes([self.values[i]]) if i in self.values else b"" if i in self.hidden
                                  else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)], pa.binary())
        self.encode_word = lru_cache(MOST_WORDS)(lambda word: self.shortest_path(SPACE + word))
        self.halves = {p: self.last_merge(p) for p in self.ids}
        self.made = {p for p in self.ids if self.halves[p]}
        self.arcs = ahocorasick.Automaton()
        for piece in self.made:
            self.arcs.add_word(piece, (self.ids[piece], len(piece)))
        self.arcs.make_automaton()
        self.allowed: dict[int, bool] = {}

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merging joins last to make ``piece``; None if it never makes it."""
        parts = list(piece)
        while len(parts) > 2:
            joins = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not joins:
                return None
            i = min(joins)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else (piece, "")

    def follows(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart when they stand side by side.

        Undoes the latest merge on either side again and again: had the ends that then touch
        a merge of their own before it, the pieces would never have been made.
        """
        limit = (float("inf"), 0)
        while True:
            joint = self.rank.get(left + right)
            if joint is not None and (joint, 0) < limit:
                return False
            a = self.rank[left] if len(left) > 1 else -1.0
            b = self.rank[right] if len(right) > 1 else -1.0
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = (a, 0), self.halves[left][1]
            else:
                limit, right = (b, 1), self.halves[right][0]

    def shortest_path(self, word: str) -> bytes:
        """Packed ids of the cheapest path over a word: one space mark at most, in front.

        Arcs arrive in the order of their ends, so every state before an arc is final.  The
        automaton of what may follow admits one way at most to reach a position, which then is
        the cheapest: a position needs no more state than the piece that ends there.
        """
        last: list[int | None] = [-1] + [None] * len(word)
        allowed = self.allowed
        for end, (piece, length) in self.arcs.iter(word):
            end += 1
            before = last[end - length]
            if before is None or last[end] is not None:
                continue
            follows = allowed.get(before << 20 | piece)
            if follows is None:
                if len(allowed) > MOST_PAIRS:
                    allowed.clear()
                follows = allowed[before << 20 | piece] = before < 0 or self.follows(self.pieces[before], self.pieces[piece])
            if follows:
                last[end] = piece
        if last[-1] is None:
            return self.around_bytes(word)
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= len(self.pieces[last[end]])
        return b"".join(map(self.packed.__getitem__, reversed(ids)))

    def around_bytes(self, word: str) -> bytes:
        """Packed ids of a word with characters that no piece holds: their bytes, and paths over what lies between."""
        parts = []
        for known, run in groupby(word, self.made.__contains__):
            if known:
                parts.append(self.shortest_path("".join(run)))
            else:
                parts += [self.packed[self.bytes[b]] for b in "".join(run).encode("utf-8", "surrogatepass")]
        return b"".join(parts)

    def space_run(self, n: int) -> bytes:
        """Marks that no word takes up merge from the left, so each piece is the longest that fits."""
        parts = []
        while n:
            length = max(k for k in self.run_lengths if k <= n)
            parts.append(self.packed[self.ids[SPACE * length]])
            n -= length
        return b"".join(parts)

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit numbers; an empty text has none."""
        if not text:
            return b""
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return b"".join(map(self.encode_word, words))
        parts, extra, mark = [], 0, self.packed[self.ids[SPACE]]
        for word in words:
            if not word:
                extra += 1
                continue
            found = self.encode_word(word)
            if extra:
                alone = found.startswith(mark)
                parts.append(self.space_run(extra + alone))
                found = found[len(mark) * alone:]
                extra = 0
            parts.append(found)
        return b"".join(parts) + self.space_run(extra)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts behind lists of ids; bytes that are no UTF-8 become replacement characters."""
        lists = pa.ListArray.from_arrays(ids.offsets, self.readings.take(ids.values), mask=ids.is_null())
        texts = pc.binary_join(lists, pa.scalar(b"", pa.binary()))
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(texts, 1)


@lru_cache(1)
def transducer(model_file: str) -> PieceTransducer:
    return PieceTransducer(model_file)


def encoded(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text",
            read_back: bool = False) -> DataFrame:
    """One row per document: its id as ``id`` and ``pieces``, the token ids of its whole text.

    Null texts have null pieces, empty texts no pieces.  ``read_back`` adds ``text``, which the
    same Python worker decodes from the pieces.  ``model_file`` must be readable by every executor.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = transducer(model_file)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = part.column(1)
                packed = [model.encode(t or "") for t in texts.to_pylist()]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)),
                                               mask=texts.is_null())
                texts = {"text": model.decode(ids)} if read_back else {}
                yield pa.RecordBatch.from_pydict({"id": part.column(0), "pieces": ids, **texts})

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, pieces array<int>"
                                + ", text string" * read_back)


def decoded(tokens: DataFrame, model_file: str, doc_id: str = "id", pieces: str = "pieces") -> DataFrame:
    """One row per list of token ids: ``id`` and ``text``; null lists have null texts."""
    rows = tokens.select(F.col(doc_id).alias("id"), F.col(pieces).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = transducer(model_file).decode
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = pa.concat_arrays([part.column(1)])  # a copy without the slice's offset
                yield pa.RecordBatch.from_arrays([part.column(0), decode(ids)], ["id", "text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")
