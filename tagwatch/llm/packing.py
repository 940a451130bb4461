"""Variable-capacity best-fit packing of documents into training sequences.

Several sequence lengths are permitted. Pieces are placed from the longest to the shortest, each in the
open sequence that it leaves fullest. Where none has room, a new one opens with the permitted length that
costs least per token of expected content. At the end a sequence shrinks to the shortest permitted length
that holds its contents.

Lengths are tokens of the BPE vocabulary, so a sequence is as full as training sees it and long texts
are cut between tokens. Only lengths are moved and packed, never texts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm import bpe, common

CAPACITIES = (2_048, 4_096, 8_192, 16_384)
# Sequence length at which attention costs as much as everything else.
ATTENTION = 16_384
# Pieces that one task packs together, on average.
GROUP_ROWS = 20_000


def cost(capacity: int) -> float:
    """Cost of training on a sequence: linear in its length plus quadratic attention."""
    return capacity * (1 + capacity / ATTENTION)


def pack_lengths(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, its bin (numbered from 0) and that bin's capacity. No piece may exceed the largest capacity.

    Pieces come in order of falling length. Each goes to the open bin that it leaves fullest. If it fits none,
    a bin opens with the capacity that costs least per token, judged by the pieces left that would fit into it
    and are more than the other open bins can take.
    """
    rising = np.sort(lengths).tolist()
    total = [0, *np.cumsum(rising).tolist()]  # of the shortest pieces
    bins, opened = np.zeros(len(lengths), np.int64), 0
    open_bins: dict[int, list[int]] = {}  # bins by free room; bit r of ``free`` says that some have room r
    free, all_room, left = 0, 0, len(lengths)

    def price(capacity: int) -> float:
        more = total[min(left, bisect_right(rising, capacity - size))] - all_room
        return cost(capacity) / max(1, min(capacity, size + max(0, more)))

    for piece in np.argsort(-lengths, kind="stable").tolist():
        size, left = int(lengths[piece]), left - 1
        fits = free >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            number = open_bins[space].pop()
            if not open_bins[space]:
                free ^= 1 << space
        else:
            space, number = min((c for c in capacities if c >= size), key=price), opened
            opened, all_room = opened + 1, all_room + space
        all_room -= size
        bins[piece] = number
        open_bins.setdefault(space - size, []).append(number)
        free |= 1 << (space - size)
    used = np.bincount(bins, lengths).astype(np.int64)
    final = np.sort(capacities)[np.searchsorted(np.sort(capacities), used)]
    return bins, final[bins]


def pack(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, id_col: str = "doc_id", text: str = "text",
         group_rows: int = GROUP_ROWS, vocabulary: str | None = None) -> DataFrame:
    """Where every token of every text goes: one row per piece with its sequence, offset and the sequence's capacity.

    A text longer than the largest capacity is cut into pieces of that length and a rest; ``start``
    and ``length`` give a piece's tokens. Null and empty texts take no room: one piece of
    length 0. Repeated rows are packed each for itself. ``vocabulary`` defaults to that in TOKENIZER_DIR.
    """
    capacities = sorted(capacities)
    most = capacities[-1]
    pieces = common.store(
        bpe.count_tokens(docs, vocabulary or bpe.vocabulary_path(), id_col, text).toDF("id", "size")
        .select("id", "size", F.explode(F.expr(f"sequence(0, greatest(size - 1, 0) DIV {most})")).alias("piece"))
        .selectExpr("id", "CAST(piece AS INT) AS piece", f"CAST(piece * {most} AS BIGINT) AS start",
                    f"CAST(least(size - piece * {most}, {most}) AS BIGINT) AS length"), "pieces")
    groups = max(1, -(-pieces.count() // group_rows))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # The order decides which of equal pieces goes where, so a repeated task gives the same result.
        rows = rows.sort_values(["id", "piece", "length"], kind="stable", na_position="first")
        bins, capacity = pack_lengths(rows["length"].to_numpy(), capacities)
        rows = rows.assign(sequence_id=(rows["group"].to_numpy(np.int64) << 32) + bins, capacity=capacity)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows[["id", "piece", "start", "length", "sequence_id", "offset", "capacity"]]

    kind = pieces.schema["id"].dataType.simpleString()
    # Copies of a row are dealt out too, so that no group grows with them.
    dealt = pieces.withColumn("group", F.expr(f"CAST(floor(rand(7) * {groups}) AS INT)"))
    return (common.store(dealt, "dealt-pieces").groupBy("group").applyInPandas(
        run, f"id {kind}, piece int, start long, length long, sequence_id long, offset long, capacity long")
            .withColumnRenamed("id", id_col))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 to 16,384 tokens."""
    return pack(common.read(spark, folder, "documents"))
