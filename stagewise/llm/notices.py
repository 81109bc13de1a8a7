"""Fuzzy search for short licence notices in whole texts.

A notice of n letters may differ from its text by k edits. Cut it into k + 1
parts: k edits can't touch them all, so one part stands there unchanged. All
parts of all notices are looked up in one pass over the text, and only around
such a hit does the slower bounded-error match decide and give the span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.words import byte_table, utf8

# Notices (as lower-case words), the label that each gives, the edits allowed, and the word that
# names the licence. Edits count only around that word: it tells one licence from the next.
# The first three notices must stand word for word.
NOTICES = [
    ("cc by", "cc-by", 0, ""),
    ("general public license", "gpl", 0, ""),
    ("all rights reserved", "reserved", 0, ""),
    ("gnu general public license", "gpl", 2, "general"),
    ("gnu lesser general public license", "lgpl", 2, "lesser"),
    ("gnu affero general public license", "agpl", 2, "affero"),
    ("licensed under the apache license", "apache", 3, "apache"),
    ("released under the mit license", "mit", 2, "mit"),
    ("licensed under the mit license", "mit", 2, "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6, ""),
    ("redistribution and use in source and binary forms", "bsd", 4, ""),
    ("licensed under the bsd license", "bsd", 2, "bsd"),
    ("licensed under cc by nc", "cc-by-nc", 1, "nc"),
    ("licensed under cc by nd", "cc-by-nd", 1, "nd"),
    ("licensed under cc by sa", "cc-by-sa", 1, "sa"),
    ("creative commons attribution", "cc-by", 2, "attribution"),
    ("mozilla public license", "mpl", 2, "mozilla"),
    ("licensed under the mpl license", "mpl", 2, "mpl"),
    ("eclipse public license", "epl", 2, "eclipse"),
    ("released into the public domain", "public-domain", 2, "domain"),
    ("all rights reserved", "reserved", 2, ""),
]
WORD = byte_table(lambda c: c.isalnum())
SCAN_COLUMNS = ("doc_id long, n_words long, spans array<struct<label:string,notice:string,"
                "allowed_edits:int,edits:int,first_word:long,last_word:long,start_char:long,"
                "end_char:long>>")


def parts(notice: str, edits: int) -> list[tuple[int, str]]:
    """(start, text) of ``edits`` + 1 parts of about equal length."""
    size, rest = divmod(len(notice), edits + 1)
    cuts = [0]
    for k in range(edits + 1):
        cuts.append(cuts[-1] + size + (k < rest))
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@cache
def matcher() -> tuple[ahocorasick.Automaton, list[regex.Pattern]]:
    """The automaton of all parts and, per notice, the bounded-error pattern."""
    found: dict[str, list[tuple[int, int]]] = {}
    for number, (notice, _, edits, _) in enumerate(NOTICES):
        for start, part in parts(notice, edits):
            found.setdefault(part, []).append((number, start))
    automaton = ahocorasick.Automaton()
    for part, places in found.items():
        automaton.add_word(part, (len(part), places))
    automaton.make_automaton()
    return automaton, [regex.compile(rf"(?<=^| )(?:{notice}){{e<={edits}}}(?=$| )", regex.BESTMATCH)
                       for notice, _, edits, _ in NOTICES]


def find_notices(words: str) -> list[tuple[int, int, int, int]]:
    """(notice number, start, end, edits) of every place in ``words``, lower-case
    words with one blank between them. Of places of one notice that overlap,
    the first counts."""
    automaton, patterns = matcher()
    last: dict[int, int] = {}
    found = []
    for end, (length, places) in automaton.iter(words):
        for number, start in places:
            notice, _, edits, name = NOTICES[number]
            begins = end - length + 1 - start
            if begins + len(notice) + edits <= last.get(number, 0):
                continue
            if edits:
                low = max(last.get(number, 0), begins - edits)
                match = patterns[number].search(words, low, begins + len(notice) + 2 * edits)
                if match is None or not on_word_ends(words, *match.span()):
                    continue
                if name and name not in match.group().split():
                    continue
                span, changed = match.span(), sum(match.fuzzy_counts)
            else:
                span, changed = (begins, begins + len(notice)), 0
                if begins < 0 or not on_word_ends(words, *span):
                    continue
            last[number] = span[1] if edits else 0
            found.append((number, *span, changed))
    return found


def on_word_ends(words: str, start: int, end: int) -> bool:
    return (start == 0 or words[start - 1] == " ") and (end == len(words) or words[end] == " ")


def scan_text(text: str | None) -> tuple[int, list[dict]]:
    """Number of words, and the spans of all notices in the original text."""
    raw = utf8(text)
    blanked = raw.translate(WORD)
    split = blanked.split()
    words = b" ".join(split).decode("utf-8", "surrogatepass")
    found = find_notices(words)
    if not found:
        return len(split), []
    places = [m.span() for m in re.finditer(rb"[^ ]+", blanked)]
    spans = []
    for number, start, end, edits in found:
        first = words.count(" ", 0, start)
        last = first + words.count(" ", start, end)
        begin = len(raw[:places[first][0]].decode("utf-8", "surrogatepass"))
        inside = len(raw[places[first][0]:places[last][1]].decode("utf-8", "surrogatepass"))
        notice, label, allowed, _ = NOTICES[number]
        spans.append({"label": label, "notice": notice, "allowed_edits": allowed, "edits": edits,
                      "first_word": first, "last_word": last, "start_char": begin,
                      "end_char": begin + inside})
    return len(split), spans


def scan_notices(documents: DataFrame) -> DataFrame:
    """Every licence notice in every document: doc_id, n_words and spans.

    A null text counts as empty; a text without notices has an empty list.
    Repeated rows are scanned each on its own. Other columns are not read.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [scan_text(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [n for n, _ in found],
                                "spans": [spans for _, spans in found]})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, SCAN_COLUMNS)


def document_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, places of word-for-word notices, all labels, and how
    well the best notice matches (1 without edits, 0 without any notice)."""
    exact = F.filter("spans", lambda s: s.allowed_edits == 0)
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans.label)), ",")
    likeness = F.transform("spans", lambda s: 1 - s.edits / F.length(s.notice))
    return scan_notices(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact.first_word).alias("first_word"),
        F.array_max(exact.first_word).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"), "spans")
