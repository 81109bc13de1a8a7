"""Corpus operators on small tables against brute force, round trips and held-out labels.

All texts, numbers and addresses here are made up for the tests."""

import itertools
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagewise.llm import (contamination, fixity, main_text, near_duplicates, notices, packing, pseudonyms,
                           quality, token_counts, vector_search)

SCHEMA = "doc_id long, text string, score double, row string, id long, component long, seed long, kept boolean"
WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "ra", "so", "ti") for b in ("n", "r", "st", "l", "ck", "m")]


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words)).capitalize() + "."


def table(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, text, 0.5, "x", 7, 8, 9, False) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "x"), (5, prose(5)), (5, prose(5)), (None, prose(6)),
       (7, prose(7, 30_000)), (8, "a" * 200_000)]

STAGES = {
    "quality": quality.keep_good,
    "near duplicates": near_duplicates.keep_one_of_each,
    "pseudonyms": lambda docs: pseudonyms.replace_personal_values(docs, "key"),
}
REPORTS = {
    "notices": notices.scan_notices,
    "tokens": token_counts.count_tokens,
    "components": near_duplicates.components,
}


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_all_columns_of_odd_tables(spark, name):
    for texts in (ODD, []):
        docs = table(spark, texts)
        kept = STAGES[name](docs)
        assert kept.columns == docs.columns
        assert kept.count() <= len(texts)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_give_a_row_per_document(spark, name):
    for texts in (ODD, []):
        assert REPORTS[name](table(spark, texts)).count() == len(texts)


# Quality


def test_quality_separates_junk_from_prose(spark):
    junk = ["spam " * 80, "WIN! BIG! NOW! " * 30, " ".join(w + "###" for w in prose(1).split())]
    texts = [(i, prose(i) if i % 4 else junk[i // 4 % 3]) for i in range(240)]
    kept = {r.doc_id for r in quality.keep_good(table(spark, texts)).collect()}
    assert kept == {i for i in range(240) if i % 4}


# Licence notices


def test_notices_are_found_with_edits_and_spans():
    text = "Foo. Licensd undr the APACHE License; all rights\nreserved."
    words, spans = notices.scan_text(text)
    found = {s["label"]: s for s in spans}
    assert words == 9 and set(found) == {"apache", "reserved"}
    apache = found["apache"]
    assert text[apache["start_char"]:apache["end_char"]] == "Licensd undr the APACHE License"
    assert (apache["first_word"], apache["edits"]) == (1, 2)


def test_edits_never_change_the_licence():
    labels = lambda text: {s["label"] for s in notices.scan_text(text)[1]}
    assert labels("Licensed under the MPL license") == {"mpl"}
    assert labels("Licensed under the BSD license") == {"bsd"}
    assert labels("Licenced under the MIT licence") == {"mit"}
    assert labels("Licensed under CC BY-ND") == {"cc-by", "cc-by-nd"}
    assert labels("Licensed under the apple license") == set()


def test_exact_phrases_match_a_word_by_word_search():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice(["cc", "by", "all", "rights", "reserved", "general", "public", "license"])
                 for _ in range(40)]
        _, spans = notices.scan_text(" ".join(words))
        got = Counter((s["notice"], s["first_word"]) for s in spans if s["allowed_edits"] == 0)
        want = Counter((p, i) for p, _, edits, _ in notices.NOTICES if not edits for i in range(40)
                       if words[i:i + len(p.split())] == p.split())
        assert got == want


# Archive fixity


def test_fixity_finds_each_kind_of_damage(spark):
    records = [(a, i * 5000, f"{a}-{i}") for a in range(3) for i in range(2000)]
    first = spark.createDataFrame(records, "archive long, start long, digest string")
    damaged = [r for r in records if r != records[10]] + [(9, 0, "new")]
    damaged[3000] = (*damaged[3000][:2], "changed")
    found = fixity.audit(first, spark.createDataFrame(damaged, first.schema)).collect()
    assert {(r.archive, r.start, r.problem) for r in found} == {
        (0, 50_000, "lost"), (9, 0, "added"), (*damaged[3000][:2], "changed")}
    assert fixity.audit(first, first).count() == 0
    assert fixity.audit(first.limit(0), first.limit(0)).count() == 0


# Main text


def test_main_text_leaves_out_furniture():
    page = ("<html><head><title>T</title><script>var a='</p><p>no';</script></head><body><nav><a>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies.</div><article><h1>Head &amp; tail</h1>"
            "<p><b>First\n line,<br> with more.<p>Second <i>one</i>.</p><ul><li>Item</ul>"
            "<div class='comments'>Nice!</div></article><aside>More</aside><footer>End</footer>")
    assert main_text.main_text(page) == "Head & tail\nFirst line, with more.\nSecond one.\nItem"
    assert main_text.main_text(None) == main_text.main_text("<nav>Home</nav>") == ""


def test_main_text_keeps_all_parts_and_wrapped_articles():
    parts = [f"{prose(i)} {prose(i + 50)}" for i in range(3)]
    articles = "".join(f"<article><p>{part}</p></article>" for part in parts)
    menu = "<nav>Home</nav><div class='site-footer'>End</div>"
    assert main_text.main_text(f"<body>{menu}<div>{articles}</div></body>") == "\n".join(parts)
    article = f"<article><p>{parts[0]}</p></article>"
    for page in (f"<html><head><title>T</title><body>{article}", f"<head><meta charset='utf-8'>{article}",
                 f"<body><div class='content has-sidebar'>{article}</div>", f"<body><form>{menu}{article}</form>",
                 f"<body><div class='sidebar'>{article}</div>", f"<body><form>{menu}<div><p>{parts[0]}</p></div></form>"):
        assert main_text.main_text(page) == parts[0]


@pytest.mark.parametrize("name", [
    "comment-body", "comment-thread", "user-comments", "reader-comments", "commentlist", "ad-slot", "sponsored-content",
    "promo-card", "alert", "cookie-notice", "relatedPosts", "site-ad-box"])
def test_furniture_inside_articles_goes(name):
    article = f"<article><header><h1>Title</h1></header><p>{prose(1)}</p>{{}}<p>{prose(2)}</p></article>"
    want = f"Title\n{prose(1)}\n{prose(2)}"
    assert main_text.main_text(article.format(f"<div class='{name}'><p>{prose(3)}</p></div>")) == want
    kept = main_text.main_text(article.format(f"<div class='text no-{name}'><p>{prose(3)}</p></div>"))
    assert kept == f"Title\n{prose(1)}\n{prose(3)}\n{prose(2)}"


def test_deeply_nested_pages_take_little_time():
    begun = time.perf_counter()
    assert main_text.main_text("<div>a" * 20_000).count("a") == 20_000
    assert time.perf_counter() - begun < 3


# Benchmark contamination


def test_passages_are_found_despite_changed_words(spark):
    items = spark.createDataFrame([(1, prose(100, 30)), (2, prose(101, 15)), (3, None), (4, "short one")],
                                  "item_id long, text string")
    changed = prose(100, 30).split()
    for place in (4, 13, 22):
        changed[place] = "other"
    texts = [(1, f"{prose(1)} {' '.join(changed).upper()} {prose(2)}"), (2, prose(101, 15)), (3, prose(3)), (4, None),
             (None, prose(101, 15))]
    found = contamination.overlaps(table(spark, texts), items).select("row.doc_id", "found.item_id").collect()
    assert {r.doc_id: r.item_id or [] for r in found} == {1: [1], 2: [2], 3: [], 4: [], None: [2]}
    assert {r.doc_id for r in contamination.drop_contaminated(table(spark, texts), items).collect()} == {3, 4}


def test_seeds_find_items_wherever_a_quarter_of_the_words_changed():
    for length in range(contamination.WHOLE_UNDER, contamination.STRETCH_WORDS + 1):
        windows = [sum(1 << at + k for k in seed) for seed in contamination.SEEDS for at in range(length - seed[-1])]
        for places in itertools.combinations(range(length), length // 4):
            changed = sum(1 << place for place in places)
            assert any(not window & changed for window in windows)


def test_overlaps_match_a_search_at_every_place(spark):
    rng = random.Random(8)
    items = [(i, prose(200 + i, n)) for i, n in enumerate([5, 7, 8, 10, 16, 21, 40])]
    texts = []
    for i in range(140):
        words = items[i % 7][1].lower().strip(".").split()
        for place in rng.sample(range(len(words)), rng.randint(0, len(words) // 3)):
            words[place] = "other"
        texts.append((i if i % 9 else None, f"{prose(i, 9)} {' '.join(words)} {prose(i + 1, 4)}"))

    def holds(text, item):
        text, item = re.findall(r"\w+", text.lower()), re.findall(r"\w+", item.lower())
        length = min(20, len(item))
        least = 1 if len(item) < 8 else 0.75
        return any(sum(a == b for a, b in zip(text[s:s + length], item[k:k + length], strict=False)) >= least * length
                   for k in range(len(item) - length + 1) for s in range(len(text)))

    found = contamination.overlaps(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.text: set(r.item_id or []) for r in found.select("row.text", "found.item_id").collect()}
    assert got == {text: {i for i, item in items if holds(text, item)} for _, text in texts}
    assert contamination.overlaps(table(spark, []), found.sparkSession.createDataFrame(
        [], "item_id long, text string")).count() == 0


# Pseudonyms


def test_pseudonyms_keep_format_and_links(spark):
    text = ("Ann.12@mail.example.com, +1 (301) 555-0340, 10.20.30.40, 4845168114407329, 2020-02-29, "
            "4845168114407328, 2020-02-30")
    rows = pseudonyms.with_pseudonyms(table(spark, [(1, text), (2, "So " + text)]), "key").collect()
    new = rows[0].text.split(", ")
    old = text.split(", ")
    assert rows[1].text == "So " + rows[0].text
    assert all(a != b for a, b in zip(old[:5], new[:5], strict=True)) and old[5:] == new[5:]
    kinds = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", s)))
    assert [kinds(a) for a in (new[0], new[1], new[3])] == [kinds(a) for a in (old[0], old[1], old[3])]
    digits = [int(c) for c in reversed(new[3])]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert all(int(n) < 256 for n in new[2].split("."))


def test_card_numbers_are_found_next_to_other_numbers(spark):
    """The card numbers are made up for the test."""
    cards = ["4111 1111 1111 1111", "4111111111111111", "3782-822463-10005", "3056 930902 5904"]
    around = ["{} 12/26", "{} 123", "12 {}", "12-{} 1226", "{} 2020-02-30", "7 {} 12 345"]
    texts = [a.format(c) for c in cards for a in around] + ["2024 4111 1111 1111 1111 5500 0000 0000 0004 123"]
    rows = pseudonyms.with_pseudonyms(table(spark, list(enumerate(texts))), "key").collect()
    new = {r.row.doc_id: r.text for r in rows}
    for i, text in enumerate(texts[:-1]):
        before, after = around[i % len(around)].split("{}")
        assert new[i].startswith(before) and new[i].endswith(after) and len(new[i]) == len(text)
        assert cards[i // len(around)] not in new[i]
    assert re.fullmatch(r"2024( \d{4}){8} 123", new[len(texts) - 1])
    assert "1111 1111" not in new[len(texts) - 1] and "0000 0000" not in new[len(texts) - 1]


def test_one_number_has_one_pseudonym_in_every_notation(spark):
    """The numbers are made up for the test or published as examples."""
    groups = [["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
              ["(301) 555-0340", "301-555-0340", "301.555.0340", "+1 301 555 0340"],
              ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
              ["BE68 5390 0754 7034 EUR", "BE68539007547034 EUR", "BE68 5390 0754 7034"],
              ["123-45-6789"]]
    texts = [(g * 10 + i, f"It is {value}.") for g, group in enumerate(groups) for i, value in enumerate(group)]
    texts += [(90, "ID42 4111 1111 1111 1111"), (91, "BE68 5390 0754 7034 4111 1111 1111 1111"), (92, "DE88 3704 0044 0532 0130 00"),
              (93, "000-45-6789")]
    new = {r.row.doc_id: r.text for r in pseudonyms.with_pseudonyms(table(spark, texts), "key").collect()}
    plain = lambda text: re.sub("[^0-9A-Z]", "", text.removeprefix("It is ").replace("EUR", "").replace("+1", ""))
    for g, group in enumerate(groups):
        assert len({plain(new[g * 10 + i]) for i in range(len(group))}) == 1
        for i, value in enumerate(group):
            assert re.sub(r"\d", "0", new[g * 10 + i]) == re.sub(r"\d", "0", f"It is {value}.")
            assert plain(new[g * 10 + i]) != plain(value)
    for number in (plain(new[20]), plain(new[30])):
        assert int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
    assert "1111 1111" not in new[90] + new[91] and "5390" not in new[91] and new[90].startswith("ID42 ")
    assert (new[92], new[93]) == (texts[-2][1], texts[-1][1])


def test_long_tables_of_numbers_are_read_once(spark):
    """The card number is made up for the test."""
    row = " ".join(["1234"] * 16_000)
    text = pseudonyms.with_pseudonyms(table(spark, [(1, f"{row} 4111 1111 1111 1111")]), "key").first().text
    assert text.startswith("1234 1234") and len(text) == len(row) + 20 and not text.endswith("1111 1111")


def test_a_session_without_a_key_draws_its_own(spark):
    spark.conf.unset(pseudonyms.KEY_SETTING)
    drawn = pseudonyms.pseudonym_key(spark)
    assert len(drawn) == 64 and pseudonyms.pseudonym_key(spark) == drawn


def test_pseudonyms_are_a_permutation(spark):
    days = spark.range(0, 73_049, 7).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col(
        "id").cast("int")), "yyyy-MM-dd").alias("day"))
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("day"))
    key = F.lit("key")
    moved = days.select(pseudonyms.date_pseudonym(F.col("day"), "yyyy-MM-dd", key).alias("new"))
    assert moved.where("new is not null").distinct().count() == days.count()
    assert numbers.select(pseudonyms.permuted_text(F.col("day"), key)).distinct().count() == 1000


# Packing


def test_packing_is_gapless_and_reads_back(spark):
    tokenizers = pytest.importorskip("tokenizers")
    import os
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [(i, prose(i, 1 + i * 37 % 3000)) for i in range(150)] + [(1000, None), (1001, "a  b\n\n c 12,5"),
                                                                     (1002, "It ends with <|endoftext|> here.<|endoftext|>")]
    pieces = packing.pack_documents(table(spark, texts)).toPandas()
    for doc_id, text in texts:
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and set(own.length[1:]) <= {2048}
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 2048) + 1


def test_local_search_saves_sequences():
    saved = 0
    for seed in range(100):
        rng = random.Random(seed)
        lengths = [rng.randint(100, 700) for _ in range(60)]
        packed = packing.pack(lengths)
        assert sorted(i for one in packed for i in one) == list(range(60))
        assert max(sum(lengths[i] for i in one) for one in packed) <= 2048
        saved += len(packing.best_fit(lengths, 2048)) - len(packed)
    assert saved > 0


# Token counts


def test_token_counts_match_an_independent_unigram_tokenizer():
    models = pytest.importorskip("tokenizers").models
    known = token_counts.vocabulary(None)
    unigram = models.Unigram([("<unk>", -100.0), *((p, -c) for p, c in known.costs.items())], 0, False)
    words = {"▁" + w for i in range(20) for w in prose(i).split()} | {"▁internationalization", "▁it's"}
    assert known.counts(words) == {w: len(unigram.tokenize(w)) for w in words}


# Vector search


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 40)).astype(np.float32)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == want
    assert vector_search.nearest(frame.limit(0), frame.limit(0), 5).count() == 0


# Near duplicates


@pytest.mark.parametrize("pivots", [True, False])
def test_components_match_brute_force(spark, monkeypatch, pivots):
    """Also where pivots come upon none of the links."""
    if not pivots:
        drawn = near_duplicates.pivot_pairs
        monkeypatch.setattr(near_duplicates, "pivot_pairs", lambda *args: drawn(*args).limit(0))
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 2, raising=False)
    rng = random.Random(11)
    texts = []
    for i in range(240):
        words = prose(i // 6, 80).split()
        for _ in range(rng.choice([0, 0, 1, 2, 3, 9])):
            words[rng.randrange(80)] = rng.choice(WORDS)
        texts.append((i, " ".join(words)))
    texts += [(500, "one two"), (501, "ONE  two"), (502, ""), (503, None)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()
            for i, t in texts}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    got = near_duplicates.components(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_no_table_of_shingles_is_broadcast(spark, monkeypatch):
    sent, mark = [], near_duplicates.small_side
    monkeypatch.setattr(near_duplicates, "small_side", lambda rows, *most: sent.append(rows.columns) or mark(rows, *most))
    texts = [(i, " ".join(f"w{i % 3}x{k}" for k in range(40)) + f" end{i}") for i in range(12)]
    assert len({row.component_id for row in near_duplicates.components(table(spark, texts)).collect()}) == 3
    assert sent and not [columns for columns in sent if "shingle" in columns]


def test_one_row_of_each_group_stays(spark):
    same, other, changed = prose(1, 80), prose(2, 80), prose(1, 80) + " more"
    rows = [(5, same), (3, changed), (3, changed), (3, other), (None, same), (7, None), (8, ""), (None, prose(4))]
    kept = near_duplicates.keep_one_of_each(table(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted(
        [(3, changed), (3, other), (7, None), (8, ""), (None, prose(4))], key=repr)


def test_very_long_runs_of_blanks_are_tokenized():
    text = "a" + " " * 1_000_000 + "b\n"
    ids = packing.token_ids(text, None)
    assert ids.tolist() == packing.patient_tokenizer(None).encode(text, add_special_tokens=False).ids
