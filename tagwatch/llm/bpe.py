"""BPE encoding and decoding through a table of distinct words.

A task splits its texts at white space, lists each distinct word once, encodes that list with
the tokenizer, and joins the ids back by word position; texts never pass through the tokenizer
whole. Decoding looks up the piece of every id in a table and joins the pieces.

The word table belongs to a task rather than to the corpus: one table for all would
send every word position through two shuffles, many times the size of the texts. Texts, words and
table are Arrow arrays, so a word costs its bytes and no Python object.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm import common

VOCABULARY = "word_bpe_49k.json"
# Bytes of text whose words are looked up together, and whose ids are put together (a longer text is taken alone).
LOOKUP_BYTES, ID_BYTES = 4_000_000, 500_000
# Texts decoded at a time.
BATCH_ROWS = 1_000
# Words in a task's table at most, after which it starts anew, and words encoded at a time.
TABLE_WORDS, CHUNK_WORDS = 500_000, 2_000
# Texts that may hold a special token, or an ASCII capital before a combining mark. The tokenizer composes the two
# before it lowers case, and not every composed small letter has a capital, so lowering case first could give other pieces.
AS_IS = r"<\||[A-Z][\x80-\xff]*[\xcc\xcd]"


class WordTokenizer:
    """A vocabulary with word ends, and the table of the distinct words encoded so far."""

    def __init__(self, path: str):
        # Spark keeps every core busy already; more threads would only take more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Stored padding and truncation would change single words.
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # A special token parts the words that are encoded in one string.
        self.stop, self.between = max((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def pieces(self) -> list[str]:
        return [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]

    def encode_words(self, words: list[str], together: int = 20) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and each word's number of ids."""
        strings = [self.between.join([*words[i:i + together], ""]) for i in range(0, len(words), together)]
        found = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        stops = np.flatnonzero(ids == self.stop)
        if len(stops) == len(words):
            return ids[ids != self.stop], np.diff(stops, prepend=-1) - 1
        # Some word holds the special token itself.
        alone = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(alone), np.uint32), np.array([len(x) for x in alone], np.int64)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """The table position of every word; words new to the table are encoded, each once."""
        if len(self.words) > TABLE_WORDS:
            self.forget()
        coded = words.dictionary_encode()
        listed = coded.dictionary.cast(pa.large_binary())
        places = pc.index_in(listed, value_set=self.words)
        new = listed.filter(places.is_null())
        places = places.fill_null(-1).to_numpy(zero_copy_only=False)
        places = np.where(places < 0, len(self.words) - 1 + np.cumsum(places < 0), places).astype(np.int32)
        parts, sizes = [self.ids], [np.zeros(0, np.int64)]
        for at in range(0, len(new), CHUNK_WORDS):
            ids, size = self.encode_words([w.decode(errors="replace") for w in new.slice(at, CHUNK_WORDS).to_pylist()])
            parts.append(ids)
            sizes.append(size)
        self.ids = np.concatenate(parts)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes), dtype=np.int64)])
        self.words = pa.concat_arrays([self.words, new])
        return places[coded.indices.to_numpy()]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Words whose codes, one after the other, are those of each text (binary, without nulls).

    The vocabulary knows lower case only, and a full stop or comma that ends a word is a piece of its
    own, so both can be settled before words are compared. Texts that match ``AS_IS`` are only split.
    """
    plain = pc.replace_substring_regex(pc.ascii_lower(texts.view(pa.string())), r"([a-z0-9])([.,])([ \n]|$)", r"\1 \2\3")
    as_is = pc.match_substring_regex(texts, AS_IS)
    return pc.ascii_split_whitespace(pc.if_else(as_is, texts.view(pa.string()), plain))


def slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges (first, end) of texts with about ``size`` bytes together."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return zip(starts, starts[1:])


def take_words(ids: np.ndarray, starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The ids of the words at ``positions``, in that order."""
    begin, size = starts[positions], starts[positions + 1] - starts[positions]
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return ids[np.arange(total) + np.repeat(begin - (ends - size), size)]


def _looked_up(vocabulary: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[WordTokenizer, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The table, some rows, the table position of all their words, and where each row's words start."""
    tokenizer = WordTokenizer(vocabulary)
    for b in batches:
        texts = b.column(1).fill_null(b"")
        for first, end in slices(texts, LOOKUP_BYTES) if len(texts) else ():
            words = split_words(texts.slice(first, end - first))
            starts = words.offsets.to_numpy() - words.offsets[0].as_py()
            yield tokenizer, b.slice(first, end - first), tokenizer.look_up(words.flatten()), starts
        del b, texts
        # Spark keeps the process for later tasks, which need the memory.
        pa.default_memory_pool().release_unused()


def encoder(vocabulary: str, id_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of (id, text as bytes) into batches of (id, ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, rows, places, starts in _looked_up(vocabulary, batches):
            for first, end in slices(rows.column(1).fill_null(b""), ID_BYTES):
                mine = places[starts[first]:starts[end]]
                flat = take_words(table.ids, table.starts, mine).view(np.int32)
                ends = np.concatenate([[0], np.cumsum(table.starts[mine + 1] - table.starts[mine])])
                lists = pa.ListArray.from_arrays(pa.array(ends[starts[first:end + 1] - starts[first]], pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays([rows.column(0).slice(first, end - first), lists], [id_col, "ids"])

    return run


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``ids`` (array of int) of every text; null and empty texts have none. One result row per input row."""
    rows, kind = _bytes(docs, id_col, text)
    return rows.mapInArrow(encoder(vocabulary, id_col), f"`{id_col}` {kind}, ids array<int>")


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_tokens`` of every text, 0 for null and empty ones, summed from the word table without building ids."""
    rows, kind = _bytes(docs, id_col, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, part, places, starts in _looked_up(vocabulary, batches):
            ends = np.concatenate([[0], np.cumsum(table.starts[places + 1] - table.starts[places])])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(ends[starts]), pa.int64())], [id_col, "n_tokens"])

    return rows.mapInArrow(count, f"`{id_col}` {kind}, n_tokens long")


def _bytes(docs: DataFrame, id_col: str, text: str) -> tuple[DataFrame, str]:
    """Ids and texts, with the ids' type. As bytes, words split at ASCII white space only; the rest is the tokenizer's to judge."""
    rows = docs.select(F.col(id_col), F.col(text).cast("binary").alias("_text"))
    return rows, rows.schema[0].dataType.simpleString()


def decoder(vocabulary: str, id_col: str, digest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of (id, ids) into batches of ids' count and digest and the decoded text, or its digest.

    A text is the pieces of its ids joined by single spaces, special tokens included.
    """
    listed = WordTokenizer(vocabulary).pieces()  # as long as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(listed, pa.string())
        for b in batches:
            for at in range(0, b.num_rows, BATCH_ROWS):
                part = b.slice(at, BATCH_ROWS)
                ids = [np.asarray(x.values, "<u4") if x.is_valid else np.zeros(0, "<u4") for x in part.column(1)]
                texts = [pc.binary_join(pa.ListArray.from_arrays([0, len(x)], pieces.take(pa.array(x))), " ")[0].as_py() for x in ids]
                if digest:
                    texts = [hashlib.sha256(t.encode()).hexdigest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, ids), pa.int64()),
                     pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()), pa.array(texts, pa.string())],
                    [id_col, "n_tokens", "ids_sha256", "decoded_sha256" if digest else "decoded"])

    return run


def decode(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """``n_tokens``, ``ids_sha256`` (over little-endian 32-bit ids) and the ``decoded`` text of every row's ``ids``."""
    kind = encoded.select(F.col(id_col)).schema[0].dataType.simpleString()
    return encoded.select(F.col(id_col), F.col("ids")).mapInArrow(
        decoder(vocabulary, id_col, False), f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded string")


def round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``encode`` and ``decode`` in one pass, with the decoded text's digest: neither ids nor texts leave the task."""
    rows, kind = _bytes(docs, id_col, text)
    there, back = encoder(vocabulary, id_col), decoder(vocabulary, id_col, True)
    return rows.mapInArrow(lambda batches: back(there(batches)),
                           f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def vocabulary_path(tokenizers: str | None = None) -> str:
    """The vocabulary in the folder ``tokenizers``, which defaults to TOKENIZER_DIR."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)


def round_trip_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both results. ``tokenizers`` defaults to TOKENIZER_DIR."""
    return round_trip(common.read(spark, folder, "documents"), vocabulary_path(tokenizers))
