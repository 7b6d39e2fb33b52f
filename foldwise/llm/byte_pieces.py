"""Byte-level BPE token ids of whole texts, with every distinct word of the corpus encoded once."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.llm.tables import stored

# Contractions, then letters, digits or other signs with a space before them, then white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BETWEEN = b"\xff"  # between words; no text has this byte
STRETCH = 1 << 20  # characters cut into words at once
BLOCK = 16 << 20   # characters after which documents stop sharing a list of words
SMALL = 192        # numbers below are packed in one byte
PARTS, PART_BYTES = 32, 64 << 20  # groups that distinct words are dealt to: at least so many, and one more for so much text


@lru_cache(2)
def token_bytes(ranks_file: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a base64 token and its id in each line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def words_of(text: str, split: regex.Pattern, edge: regex.Pattern) -> Iterator[pa.Array]:
    """The words of a text in order, one array per stretch; stretches end where white space starts."""
    at = 0
    while at < len(text):
        cut = edge.search(text, at + STRETCH)
        end = cut.start() if cut else len(text)
        yield pa.array(split.findall(text[at:end]), pa.string())
        at = end


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0, of which small ones are common: one byte for those below ``SMALL``, more for others, compressed.

    First, second and further bytes stand apart, which compresses to less.
    """
    numbers = numbers.astype(np.int64)
    rest = numbers[numbers >= SMALL] - SMALL
    high = rest >> 8
    first = np.minimum(numbers, SMALL).astype(np.uint8)
    first[numbers >= SMALL] += np.minimum(high, 255 - SMALL).astype(np.uint8)
    further = high[high >= 255 - SMALL].astype("<u4").view(np.uint8).reshape(-1, 4).T
    sizes = np.array([len(first), len(rest)], "<i8")
    return zstandard.compress(b"".join(x.tobytes() for x in (sizes, first, rest.astype(np.uint8), further)), 9)


def unpacked(data: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(data), np.uint8)
    n, n_rest = data[:16].view("<i8")
    first, low, further = np.split(data[16:], [n, n + n_rest])
    numbers = first.astype(np.int32)
    high = numbers[numbers >= SMALL] - SMALL
    high[high == 255 - SMALL] = further.reshape(4, -1).T.copy().view("<u4").ravel()
    numbers[numbers >= SMALL] = (high << 8) + low + SMALL
    return numbers


def word_blocks(docs: DataFrame, pattern: str, parts: int) -> DataFrame:
    """Texts as positions in lists of distinct words, each shared by a ``block`` of neighbouring documents.

    A block has one row with the ``ids`` of its documents, their numbers of words (``lengths``),
    where each word stands in the list, commonest first (``places``), and the part of each word of the list (``parts``).
    The list is dealt over rows with a ``part``, the same for a word in every block, that hold its ``words`` in order.
    All but ids and lengths are packed, so that little is stored and shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, edge = regex.compile(pattern), regex.compile(r"(?<=\S)\s")
        task, made = TaskContext.get().partitionId(), 0

        def block(ids: pa.Array, texts: list[list[pa.Array]]) -> Iterator[pa.RecordBatch]:
            nonlocal made
            made += 1
            coded = pa.chunked_array([a for text in texts for a in text], pa.string()).combine_chunks().dictionary_encode()
            places = coded.indices.to_numpy(zero_copy_only=False)
            commonest = np.argsort(-np.bincount(places, minlength=len(coded.dictionary)), kind="stable")
            rank = np.empty(len(commonest), np.int64)
            rank[commonest] = np.arange(len(commonest))
            words = np.array(coded.dictionary.cast(pa.binary()).to_pylist(), object)[commonest]
            part = np.array([zlib.crc32(word) % parts for word in words], np.int32)
            by_part = np.argsort(part, kind="stable")
            own, starts = np.unique(part[by_part], return_index=True)
            lists = np.split(by_part, starts[1:]) if len(own) else []
            kinds = {"block": pa.int64(), "ids": pa.list_(ids.type), "lengths": pa.list_(pa.int32()), "places": pa.binary(),
                     "parts": pa.binary(), "part": pa.int32(), "words": pa.binary()}

            def rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
                columns["block"] = pa.array([task << 32 | made] * n, pa.int64())
                return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, kind)) for c, kind in kinds.items()], list(kinds))

            yield rows(1, ids=pa.ListArray.from_arrays([0, len(ids)], ids), places=pa.array([packed(rank[places])]), parts=pa.array([packed(part)]),
                       lengths=pa.array([[sum(map(len, text)) for text in texts]], pa.list_(pa.int32())))
            yield rows(len(own), part=pa.array(own),
                       words=pa.array([zstandard.compress(BETWEEN.join(words[at]), 9) for at in lists], pa.binary()))

        for batch in batches:
            texts, held, start = [], 0, 0
            for text in batch.column(1):
                text = text.as_py() or ""
                texts.append(list(words_of(text, split, edge)))
                held += len(text)
                if held >= BLOCK:
                    yield from block(batch.column(0)[start:start + len(texts)], texts)
                    start, texts, held = start + len(texts), [], 0
            if texts:
                yield from block(batch.column(0)[start:], texts)

    return docs.mapInArrow(run, f"block long, ids array<{docs.schema['id'].dataType.simpleString()}>, lengths array<int>, "
                                "places binary, parts binary, part int, words binary")


def word_ids(lists: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids of all ``words``, one after another, and their number for each word (``sizes``), packed, by block.

    All words of a part meet, and each distinct one is merged once.
    """
    def encode(part: pa.Table) -> pa.Table:
        encoding = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=token_bytes(ranks_file), special_tokens={})
        merged = lru_cache(None)(lambda word: encoding.encode_ordinary(word.decode()))
        rows = []
        for words in part["words"]:
            ids = [merged(word) for word in zstandard.decompress(words.as_py()).split(BETWEEN)]
            rows.append((packed(np.array(list(map(len, ids)))), packed(np.array(list(chain.from_iterable(ids))))))
        return pa.table({"held_in": part["block"], "part": part["part"], "sizes": pa.array([r[0] for r in rows], pa.binary()),
                         "token_ids": pa.array([r[1] for r in rows], pa.binary())})

    return (lists.select("block", "part", "words").groupBy("part")
            .applyInArrow(encode, "held_in long, part int, sizes binary, token_ids binary"))


def gathered(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Token ids of a block's documents: each word's ids wherever the word stands."""
    words = words.sort_by("part")

    def joined(name: str) -> np.ndarray:
        return np.concatenate([unpacked(row.as_py()) for row in words[name]] or [np.empty(0, np.int32)])

    def ends(lengths: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)

    sizes = joined("sizes")
    by_part = np.argsort(unpacked(texts["parts"][0].as_py()), kind="stable")
    places = np.argsort(by_part)[unpacked(texts["places"][0].as_py())]
    lists = pa.ListArray.from_arrays(pa.array(ends(sizes)), pa.array(joined("token_ids")))
    text_ends = ends(sizes[places])[ends(texts["lengths"].combine_chunks().flatten().to_numpy())]
    ids = pa.ListArray.from_arrays(pa.array(text_ends), lists.take(pa.array(places)).flatten())
    return pa.table({"id": texts["ids"].combine_chunks().flatten(), "ids": ids})


def byte_encoded(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text", pattern: str = WORDS,
                 read_back: bool = False) -> DataFrame:
    """One row per document: ``id`` and the token ``ids`` of its whole text, with ``read_back`` also their ``bytes``.

    Texts are cut into words by ``pattern``; the distinct words of the corpus are shuffled with their positions,
    encoded once each and joined back to the places where they stand.  Null and empty texts have no
    tokens.  Ids and texts may repeat; every row is kept.  ``ranks_file`` must be readable on
    every executor.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = stored(word_blocks(rows, pattern, PARTS + size // PART_BYTES), "word-blocks")
    lists = word_ids(blocks.filter(F.col("part").isNotNull()), ranks_file)
    texts = blocks.filter(F.col("part").isNull()).select("block", "ids", "lengths", "places", "parts")

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        found = gathered(texts, words)
        return found.append_column("bytes", bytes_of(found["ids"].combine_chunks(), ranks_file)) if read_back else found

    return (texts.groupBy("block").cogroup(lists.groupBy("held_in"))
            .applyInArrow(assemble, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", bytes binary" * read_back))


@lru_cache(2)
def token_table(ranks_file: str) -> pa.Array:
    """Bytes of every token at the place of its id."""
    by_id = {i: token for token, i in token_bytes(ranks_file).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id, default=0) + 1)], pa.binary())


def bytes_of(lists: pa.ListArray, ranks_file: str) -> pa.Array:
    """Lists of ids joined to the table of token bytes, and each list's bytes in a row."""
    ids, table = lists.flatten(), token_table(ranks_file)
    known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(table)))
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), table.take(pc.if_else(known, ids, None))), b"")


def byte_decoded(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Adds ``bytes``, the text that ``ids`` stand for, by joining them to the table of token bytes.

    The bytes need not be whole characters.  They are null if an id is null or has no token, and empty without ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = bytes_of(batch.column(batch.schema.get_field_index("ids")), ranks_file)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "bytes"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("bytes", T.BinaryType())]))
