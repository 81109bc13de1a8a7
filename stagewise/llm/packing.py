"""Packing tokenized documents into training sequences with few gaps.

Documents are tokenized where they lie; only one small row per piece is
shuffled. Pieces are dealt at random into groups of a bounded size, and each
group is packed on its own: best fit first, then a local search that exchanges
documents between underfull sequences until sequences run empty. A group
of thousands of sequences wastes less than one, so dealing costs almost nothing.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stagewise.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_TEXT_ID = 0
# Written out in a text, this is one token of the vocabulary.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
PIECES_PER_GROUP = 20_000
PASSES = 4
RANK_FILE, VOCABULARY_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
# The split pattern published with the vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_COLUMNS = f"{PIECE_COLUMNS}, sequence_id long, offset long"


@cache
def tokenizer(folder: str | None) -> tiktoken.Encoding:
    """The byte-level vocabulary in ``folder`` (default: the folder that
    TOKENIZER_DIR names on the machine that runs the task)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(RANK_FILE, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


@cache
def patient_tokenizer(folder: str | None) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def token_ids(text: str, folder: str | None) -> np.ndarray:
    """The text's ids. The fast tokenizer gives up on very long runs of white space; the
    slower one, with the same vocabulary, takes such texts."""
    try:
        return tokenizer(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(patient_tokenizer(folder).encode(text, add_special_tokens=False).ids, np.uint32)


def cut(ids: np.ndarray, most: int) -> list[tuple[int, np.ndarray]]:
    """(start, ids) of each piece: all of ``most`` tokens but the first, which
    holds what is left over."""
    first = (len(ids) - 1) % most + 1
    starts = [0, *range(first, len(ids), most)]
    return [(a, ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]


def document_pieces(documents: DataFrame, most: int = SEQUENCE_TOKENS,
                    folder: str | None = None) -> DataFrame:
    """One row per piece of each document: its place and the CRC-32 of its ids."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(token_ids(text or "", folder), END_OF_TEXT_ID).astype("<u4")
                rows += [(doc_id, number, start, len(part), zlib.crc32(part.tobytes()))
                         for number, (start, part) in enumerate(cut(ids, most))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]
                               ).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECE_COLUMNS)


def best_fit(lengths: list[int], most: int) -> list[list[int]]:
    """Longest first, each item into the fullest sequence that still takes it.

    The gaps that occur are kept as bits of one number, so the smallest gap that
    is large enough is found without a search."""
    packed: list[list[int]] = []
    with_gap: list[list[int]] = [[] for _ in range(most + 1)]
    gaps = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        if fitting := gaps >> length:
            gap = length + (fitting & -fitting).bit_length() - 1
            place = with_gap[gap].pop()
            if not with_gap[gap]:
                gaps ^= 1 << gap
            packed[place].append(item)
        else:
            gap, place = most, len(packed)
            packed.append([item])
        if left := gap - length:
            with_gap[left].append(place)
            gaps |= 1 << left
    return packed


class Exchange:
    """Local search over the sequences that still have gaps.

    It takes one sequence at a time, the emptiest first, and hands its documents
    to the others: one moves over, or one or two trade places with a shorter one.
    Each step fills a fuller sequence further, so the sum of squared fills grows,
    and the giver shrinks until it is gone or has nothing left that fits.
    """

    def __init__(self, packed: list[list[int]], lengths: list[int], most: int):
        self.packed = [set(one) for one in packed]
        self.lengths, self.most = lengths, most
        self.gaps = np.array([most - sum(lengths[i] for i in one) for one in packed])
        self.owner = {item: place for place, one in enumerate(packed) for item in one}
        self.with_length: list[set[int]] = [set() for _ in range(most + 1)]
        for item in self.owner:
            self.with_length[lengths[item]].add(item)
        # The largest gap next to a document of each length.
        self.room = np.full(most + 1, -1)
        self.refresh(set(self.owner))

    def refresh(self, items: set[int]) -> None:
        for length in {self.lengths[item] for item in items}:
            self.room[length] = max((self.gaps[self.owner[i]] for i in self.with_length[length]),
                                    default=-1)

    def give(self, source: int) -> bool:
        """Hand over one document or trade; False if nothing can be gained."""
        offered = sorted(self.packed[source], key=self.lengths.__getitem__, reverse=True)
        for item in offered:
            fits = np.flatnonzero(self.gaps >= self.lengths[item])
            if len(fits):
                self.trade(source, (item,), int(fits[self.gaps[fits].argmin()]), None)
                return True
        best = None
        for items in [*((i,) for i in offered), *combinations(offered, 2)]:
            total = sum(self.lengths[i] for i in items)
            shorter = np.arange(min(total, self.most + 1))
            fits = np.flatnonzero(total - shorter <= self.room[:len(shorter)])
            if len(fits) and (best is None or total - fits[0] > best[0]):
                best = (total - fits[0], items, int(fits[0]))
        if best is None:
            return False
        gain, items, length = best
        back = max(self.with_length[length], key=lambda i: self.gaps[self.owner[i]])
        self.trade(source, items, self.owner[back], back)
        return True

    def trade(self, source: int, items: tuple[int, ...], to: int, back: int | None) -> None:
        for item in items:
            self.packed[source].remove(item)
            self.packed[to].add(item)
            self.owner[item] = to
            self.with_length[self.lengths[item]].add(item)
            self.gaps[to] -= self.lengths[item]
        if back is not None:
            self.packed[to].remove(back)
            self.packed[source].add(back)
            self.with_length[self.lengths[back]].remove(back)
            self.gaps[to] += self.lengths[back]
            self.owner[back] = source
            self.refresh({back})
        self.refresh(self.packed[to])

    def drain(self, source: int) -> None:
        """Give all that can be given. The rest is out of the others' reach."""
        own = set(self.packed[source])
        for item in own:
            self.with_length[self.lengths[item]].remove(item)
        self.gaps[source] = -1
        self.refresh(own)
        while self.packed[source] and self.give(source):
            pass


def local_search(packed: list[list[int]], lengths: list[int], most: int, least: int,
                 passes: int = PASSES) -> list[list[int]]:
    """Drain all sequences with gaps in turn, the emptiest first, so documents
    only move to fuller ones and the gaps meet in few sequences, which then run
    empty. Ends at ``least`` sequences or after ``passes`` passes without a gain."""
    waited = 0
    while len(packed) > least and waited < passes:
        search = Exchange(packed, lengths, most)
        for source in np.argsort(-search.gaps, kind="stable").tolist():
            if search.gaps[source] > 0:
                search.drain(source)
        kept = [sorted(one) for one in search.packed if one]
        waited = 0 if len(kept) < len(packed) else waited + 1
        packed = kept
    return packed


def pack(lengths: list[int], most: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Indexes of the items of each sequence: best fit, then local search."""
    packed = best_fit(lengths, most)
    fills = [sum(lengths[i] for i in one) for one in packed]
    full = [one for one, fill in zip(packed, fills, strict=True) if fill == most]
    under = [one for one, fill in zip(packed, fills, strict=True) if fill < most]
    least = -(-sum(fill for fill in fills if fill < most) // most)
    return full + local_search(under, lengths, most, least)


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE_TOKENS,
                per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Give every piece a sequence and its place there."""
    groups = -(-max(1, pieces.count()) // per_group)

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="pack_group").reset_index(drop=True)
        lengths = group["length"].tolist()
        sequence = np.zeros(len(group), np.int64)
        offset = np.zeros(len(group), np.int64)
        for number, items in enumerate(pack(lengths, most)):
            at = 0
            for item in items:
                sequence[item], offset[item] = (int(key[0]) << 32) + number, at
                at += lengths[item]
        return group.assign(sequence_id=sequence, offset=offset)

    dealt = pieces.withColumn(
        "pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack_group, PACKED_COLUMNS)


def pack_documents(documents: DataFrame, most: int = SEQUENCE_TOKENS,
                   folder: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``most`` tokens.

    Each document is its token ids and an end id. Only documents longer than a
    sequence are cut. A null text counts as empty (the end id alone). Repeated
    rows are packed as often as they occur, rows without an id keep their null
    id, and an empty table gives no sequence. Other columns are not read.
    """
    return pack_pieces(materialize(document_pieces(documents, most, folder), "pieces"), most)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with the training sequence and offset of each."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
