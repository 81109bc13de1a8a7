"""Removal of shared lines against a plain count. All texts are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash

from stagewise.llm import repeated_lines as lines

BLANK = " \t\n\v\f\r"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(rows, least):
    """(id, text without frequent lines, lines, lines dropped), straight from the definition."""
    key = lambda line: lowered(line.strip(BLANK))
    counts = {}
    for _, text in rows:
        for found in {key(line) for line in (text or "").split("\n")}:
            counts[found] = counts.get(found, 0) + 1
    out = []
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [line for line in own if not key(line) or counts[key(line)] < least]
        out.append((i, "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(out, key=repr)


def documents(spark, rows):
    return spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id long, text string, n_lines int, line string")


def result(index, docs, **options):
    return sorted(map(tuple, lines.drop_frequent_lines(index, docs, **options).collect()), key=repr)


def sample(seed, count):
    rng = random.Random(seed)
    pool = ["Share this page", " share THIS page\t", "Über uns", "über uns", "ÜBER UNS", "", "   ", "a", "A\r", "\x1f", "…"]
    return [(i, "\n".join(rng.choice(pool) if rng.random() < 0.5 else f"line {rng.randrange(40)}"
                          for _ in range(rng.randrange(8)))) for i in range(count)]


ODD = [(None, "a\na\na"), (500, None), (501, ""), (502, "\n\n"), (503, "a"), (503, "a"), (504, "x" * 300_000 + "\na")]


@pytest.mark.parametrize("most_bytes", [lines.MOST_FILTER_BYTES, 0])
def test_equals_a_plain_count(spark, most_bytes):
    rows = sample(1, 120) + ODD
    docs = documents(spark, rows)
    index = lines.add_documents(lines.new_index(spark, 5), docs)
    assert result(index, docs, most_bytes=most_bytes) == expected(rows, 5)


def test_deleting_documents_brings_lines_back(spark, tmp_path):
    first, second = sample(2, 60), sample(3, 60)
    index = lines.add_documents(lines.new_index(spark, 8), documents(spark, first))
    both = lines.add_documents(index, documents(spark, second))
    assert result(both, documents(spark, first + second)) == expected(first + second, 8)
    both.publish(str(tmp_path / "index"))
    back = lines.delete_documents(lines.read_index(spark, str(tmp_path / "index"), 8), documents(spark, second))
    assert result(back, documents(spark, first)) == expected(first, 8)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, index.counts.collect()))


def test_empty_table(spark):
    docs = documents(spark, [])
    assert result(lines.add_documents(lines.new_index(spark), docs), docs) == []


def test_filters_hold_all_keys_and_forget_deleted_ones():
    keys = [xxhash.xxh3_128_digest(str(i).encode()) for i in range(3000)]
    held = lines.CuckooFilter.of(keys)
    held.remove(keys[1000:])
    assert np.count_nonzero(held.slots) == 1000
    shards = {0: held.slots.tobytes()}
    only_first_byte_zero = [b"\0" + key[1:] for key in keys]
    found = lines.FilterSet(shards, []).have(only_first_byte_zero)
    assert found[:1000].all() and not found[1000:].any()
    assert not lines.FilterSet(shards, only_first_byte_zero[:5]).have(only_first_byte_zero[:5]).any()


def test_full_filter_says_so():
    held = lines.CuckooFilter(np.zeros(8, np.uint32))
    assert not held.add([xxhash.xxh3_128_digest(str(i).encode()) for i in range(9)])
