"""Token counts of whole texts under a unigram vocabulary.

A word's tokens are its cheapest split into vocabulary pieces. The distinct words of
a batch form a trie, walked depth first in sorted order: the cheapest split of a
prefix is computed once for all words that begin with it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain
from math import log

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_FILE = "piece_bpe_32k.model"
WORD_START = "▁"


class Vocabulary:
    """Costs of pieces. The published file has ranks, not chances, so chances follow
    Zipf's law: the piece of rank r costs log(r) plus a constant. A character
    without a piece costs more than any piece and takes a token per byte."""

    def __init__(self, pieces: list[str]):
        base = log(log(len(pieces) + 2) + 1)
        self.costs = {piece: log(rank) + base for rank, piece in enumerate(pieces, 1)}
        self.longest = max(map(len, pieces), default=1)
        self.unknown = log(len(pieces) + 1) + base + 1

    def counts(self, words: set[str]) -> dict[str, int]:
        """Tokens of each distinct word; of equally cheap splits the shortest."""
        costs, longest = self.costs, self.longest
        found, last = {}, ""
        # best[n]: cost and tokens of the first n characters of the current branch.
        best: list[tuple[float, int]] = [(0.0, 0)]
        for word in sorted(words):
            shared = len(os.path.commonprefix((last, word)))
            del best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                cost, tokens = best[end - 1]
                least = (cost + self.unknown * size, tokens + size)
                for start in range(max(0, end - longest), end):
                    if (price := costs.get(word[start:end])) is not None:
                        cost, tokens = best[start]
                        if (total := (cost + price, tokens + 1)) < least:
                            least = total
                best.append(least)
            found[word], last = best[-1][1], word
        return found


@cache
def vocabulary(folder: str | None) -> Vocabulary:
    """The pieces in ``folder`` (default: the folder that TOKENIZER_DIR names on
    the machine that runs the task), without control and byte pieces."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return Vocabulary([model.id_to_piece(i) for i in range(model.get_piece_size())
                       if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))])


def count_tokens(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens of every document.

    Words are what white space parts; each begins with the piece that marks a word.
    Null, empty and blank texts have no tokens. Repeated rows are counted each on
    its own. Other columns are not read.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary(folder)
        for batch in batches:
            texts = [(text or "").split() for text in batch["text"]]
            counts = known.counts({WORD_START + word for word in set(chain.from_iterable(texts))})
            tokens = {word[1:]: n for word, n in counts.items()}
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [len(words) for words in texts],
                                "n_tokens": [sum(map(tokens.__getitem__, words)) for words in texts]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        count, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"))
