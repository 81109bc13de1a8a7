"""Format-preserving pseudonyms for personal values in texts.

A keyed Feistel network permutes each value within its own format: a card number
becomes another valid card number, a date another date, an address another
address. Equal values get equal pseudonyms in every document, so they stay
linked, and nobody without the key can turn them back. All of it is
DataFrame functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.binding import bound

KEY_SETTING = "spark.stagewise.pseudonym.key"
ROUNDS = 8
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
SECRET = r"\b(?i:token|secret|password|passwd|api_?key) ?[=:] ?[\"']?(?=[A-Za-z_/+-]*\d)[A-Za-z0-9_/+-]{16,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4})(?![\d/-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
# Fours of digits: a card of 16 or 19 digits, maybe with other numbers next to it or more cards.
CARD_FOURS = (r"(?<![\d.])\d{4}(?:[ -]\d{4}){3}(?:[ -](?!\d{4}-\d\d-\d\d(?!\d))\d{4}(?!\d))*"
              r"(?:[ -]\d{3}(?![ .-]?\d))?(?!\d)")
CARD = r"(?<![\d.])(?:\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?!\d)"
SOCIAL_SECURITY = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
IBAN = r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
SHORTEST_IBAN = 15
ANY = "|".join((EMAIL, SECRET, ADDRESS, DATE, SOCIAL_SECURITY, IBAN, PHONE, CARD_FOURS, CARD))
# Characters trade places only with others of their own row.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")
# Dates from 1900 to 2099: 73,049 days are 17 times 4,297.
FIRST_DAY, DAY_BLOCKS, BLOCK_DAYS = "1900-01-01", 17, 4297


def keyed(key: Column, turn: Column, value: Column) -> Column:
    """64 hexadecimal digits that depend on all three."""
    return F.sha2(F.concat_ws("|", key, turn.cast("string"), value), 256)


def digest_number(digest: Column, place: Column) -> Column:
    """Four hexadecimal digits of the digest as a number, from any place on."""
    return F.conv(F.substr(digest, F.pmod(place * 4, F.lit(64)) + 1, F.lit(4)), 16, 10).cast("int")


def feistel(value: Column, key: Column, change) -> Column:
    """Alternately change one half of the array by a digest of the other half."""
    half = F.floor(F.size(value) / 2).cast("int")
    start = F.struct(F.slice(value, F.lit(1), half).alias("left"),
                     F.slice(value, half + 1, F.size(value)).alias("right"))

    def turn(halves: Column, number: Column) -> Column:
        by = lambda other: keyed(key, number, F.array_join(other.cast("array<string>"), ","))
        even = number % 2 == 0
        return F.struct(F.when(even, change(halves["left"], by(halves["right"]))).otherwise(halves["left"]).alias("left"),
                        F.when(even, halves["right"]).otherwise(change(halves["right"], by(halves["left"]))).alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda halves: F.concat(halves["left"], halves["right"]))


def shifted(character: Column, by: Column) -> Column:
    """The character ``by`` places on in its alphabet; others stay."""
    found = F.when(F.lit(False), character)
    for alphabet in ALPHABETS:
        letters = F.lit(alphabet)
        place = F.instr(letters, character)
        found = found.when(place > 0, F.substr(letters, F.pmod(place - 1 + by, F.lit(len(alphabet))) + 1, F.lit(1)))
    return found.otherwise(character)


def permuted_text(value: Column, key: Column) -> Column:
    """Every letter and digit replaced by one of its kind, marks kept."""
    characters = F.filter(F.split(value, ""), lambda c: c != "")
    return F.array_join(feistel(characters, key, lambda half, once: bound(once, lambda digest: F.transform(
        half, lambda c, i: shifted(c, digest_number(digest, i))))), "")


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; from the right, places 1, 3, ... (or 0, 2, ...) are doubled."""
    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: F.when(
        i % 2 == doubled, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def compact(value: Column) -> Column:
    """The value's digits and capital letters without the marks between them."""
    return F.regexp_replace(value, "[^0-9A-Z]", "")


def with_marks(value: Column, new: Column) -> Column:
    """The characters of ``new`` in the places of the value's digits and capital
    letters, so that one number has one pseudonym however it is written."""
    place = lambda i: F.length(compact(F.substr(value, F.lit(1), i + 1)))
    return bound(new, lambda new: F.array_join(F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c, i: F.when(
        c.rlike("[0-9A-Z]"), F.substr(new, place(i), F.lit(1))).otherwise(c)), ""))


def card_pseudonym(value: Column, key: Column) -> Column:
    """All digits but the last are permuted; the last makes the number valid again."""
    digits = compact(value)
    body = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    return with_marks(value, bound(body, lambda body: F.concat(
        body, F.pmod(10 - luhn_sum(body, 0) % 10, F.lit(10)).cast("string"))))


def fours(value: Column) -> Column:
    """The groups of a row of fours, each with the mark after it."""
    return F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), 0)


def groups_from(groups: Column, i: Column, n: int) -> Column:
    """``n`` groups joined. Each is taken by its place, as a slice reads the whole array."""
    return F.concat(*[F.coalesce(F.get(groups, i + k), F.lit("")) for k in range(n)])


def card_groups(groups: Column) -> Column:
    """Per group: 4 or 5 if a valid card number of so many groups begins there, '-' if it is in none.
    Of numbers that overlap, the first counts; one of five groups ends the row."""
    valid = lambda i, n, length: bound(compact(groups_from(groups, i, n)), lambda d: (F.length(d) == length) & (luhn_sum(d, 1) % 10 == 0))
    begins = F.array_join(F.transform(groups, lambda _, i: F.when(valid(i, 4, 16), "4").when(
        (i + 5 == F.size(groups)) & valid(i, 5, 19), "5").otherwise("-")), "")
    return F.split(F.regexp_replace(begins, "(4)...|(5)....", "$1$2___"), "")


def has_card(value: Column) -> Column:
    return bound(fours(value), lambda groups: F.exists(card_groups(groups), lambda kind: kind.isin("4", "5")))


def card_fours_pseudonym(value: Column, key: Column) -> Column:
    """Every valid card number in a row of fours replaced, the numbers next to it kept."""
    card = lambda groups, i, n: card_pseudonym(F.when(n == "4", groups_from(groups, i, 4)).otherwise(
        groups_from(groups, i, 5)), key)
    return bound(fours(value), lambda groups: bound(card_groups(groups), lambda kinds: F.array_join(F.transform(
        groups, lambda group, i: F.when(F.get(kinds, i).isin("4", "5"), card(groups, i, F.get(kinds, i))).when(
            F.get(kinds, i) == "-", group).otherwise("")), "")))


def iban_remainder(number: Column) -> Column:
    """The number modulo 97 with its first four characters at the end; 1 if it is valid."""
    moved = F.concat(F.substr(number, F.lit(5), F.length(number)), F.substr(number, F.lit(1), F.lit(4)))
    values = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, n: (rest * F.when(n > 9, 100).otherwise(10) + n) % 97)


def iban_length(value: Column) -> Column:
    """Characters of the longest valid number that ``value`` begins with; null if there is none.
    Words that follow a number in capital letters can look like a part of it."""
    ends = lambda n: (n == F.length(value)) | (F.substr(value, n + 1, F.lit(1)) == " ")
    return F.array_max(F.filter(F.sequence(F.lit(SHORTEST_IBAN), F.greatest(F.length(value), F.lit(SHORTEST_IBAN))), lambda n: F.when(
        ends(n), iban_remainder(compact(F.substr(value, F.lit(1), n))) == 1).otherwise(False)))


def iban_pseudonym(value: Column, key: Column) -> Column:
    """The country stays, the account is permuted, and the check digits are right again."""
    country = F.substr(value, F.lit(1), F.lit(2))
    account = permuted_text(F.substr(compact(value), F.lit(5), F.length(value)), key)
    return with_marks(value, bound(account, lambda account: F.concat(country, F.lpad((98 - iban_remainder(
        F.concat(country, F.lit("00"), account))).cast("string"), 2, "0"), account)))


def iban_row_pseudonym(value: Column, key: Column) -> Column:
    """The account number that ``value`` begins with and card numbers after it replaced."""
    rest = lambda n: F.substr(value, n + 2, F.length(value))
    head = lambda n: F.substr(value, F.lit(1), n)
    return bound(iban_length(value), lambda length: bound(F.coalesce(length, F.lit(4)), lambda n: F.concat(
        F.when(length.isNotNull(), iban_pseudonym(head(n), key)).otherwise(head(n)), F.substr(value, n + 1, F.lit(1)),
        F.when(rest(n).rlike(f"^(?:{CARD_FOURS})$"), card_fours_pseudonym(rest(n), key)).otherwise(rest(n)))))


def social_security_pseudonym(value: Column, key: Column) -> Column:
    """Another number whose three parts are all in use. Places in the lists of allowed
    parts (898 areas, 99 groups, 9,999 serials) are permuted."""
    sizes = F.array(F.lit(898), F.lit(99), F.lit(9999))
    numbers = F.split(value, "-").cast("array<int>")
    area = numbers[0] - F.when(numbers[0] > 666, 2).otherwise(1)
    parts = F.arrays_zip(F.array(area, numbers[1] - 1, numbers[2] - 1).alias("n"), sizes.alias("size"))
    moved = feistel(parts, key, lambda half, once: bound(once, lambda digest: F.transform(half, lambda p, i: F.struct(
        F.pmod(p["n"] + digest_number(digest, i), p["size"]).alias("n"), p["size"].alias("size")))))
    return bound(moved, lambda p: F.format_string(
        "%03d-%02d-%04d", p[0]["n"] + F.when(p[0]["n"] > 664, 2).otherwise(1), p[1]["n"] + 1, p[2]["n"] + 1))


def address_pseudonym(value: Column, key: Column) -> Column:
    numbers = F.split(value, r"\.").cast("array<int>")
    return F.array_join(feistel(numbers, key, lambda half, once: bound(once, lambda digest: F.transform(
        half, lambda n, i: F.pmod(n + digest_number(digest, i), F.lit(256))))).cast("array<string>"), ".")


def date_pseudonym(value: Column, pattern: str, key: Column) -> Column:
    """Another day of the same two centuries, in the same notation; null if it isn't a day."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    parts = F.array(F.floor(day / BLOCK_DAYS).cast("int"), F.pmod(day, F.lit(BLOCK_DAYS)))
    start = F.struct(parts[0].alias("left"), parts[1].alias("right"))

    def turn(halves: Column, number: Column) -> Column:
        left, right = halves["left"], halves["right"]
        by = lambda other: digest_number(keyed(key, number, other.cast("string")), F.lit(0))
        return F.struct(
            F.when(number % 2 == 0, F.pmod(left + by(right), F.lit(DAY_BLOCKS))).otherwise(left).alias("left"),
            F.when(number % 2 == 0, right).otherwise(F.pmod(right + by(left), F.lit(BLOCK_DAYS))).alias("right"))

    moved = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                        lambda halves: halves["left"] * BLOCK_DAYS + halves["right"])
    inside = (day >= 0) & (day < DAY_BLOCKS * BLOCK_DAYS)
    return F.when(inside, F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved), pattern))


def kind_of(value: Column) -> Column:
    """What a found value is; null if it fails its check and so is left alone."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.split(value, r"\.")
    return (F.when(F.contains(value, F.lit("@")), "email")
            .when(whole(r"\d{1,3}(\.\d{1,3}){3}"), F.when(
                F.forall(octets, lambda n: n.cast("int") < 256), "address"))
            .when(whole(r"\d{4}-\d\d-\d\d"), "iso_date")
            .when(whole(r"\d\d/\d\d/\d{4}"), "slash_date")
            .when(whole(r"\d\d\.\d\d\.\d{4}"), "dot_date")
            .when(whole(SOCIAL_SECURITY), "social_security")
            .when(whole(IBAN), F.when(iban_length(value).isNotNull() | has_card(F.substr(
                value, F.lit(6), F.length(value))), "iban"))
            .when(whole(PHONE), "phone")
            .when(whole(CARD_FOURS), F.when(has_card(value), "card_fours"))
            .when(whole(CARD), F.when(luhn_sum(digits, 1) % 10 == 0, "card"))
            .otherwise("secret"))


def kept_prefix(value: Column, kind: Column) -> Column:
    """Length of what stays in front: a phone number's country code, a secret's name."""
    return F.length(F.when(kind == "phone", F.regexp_extract(value, r"^(\+\d{1,3}[ .-]?)?", 1)).when(
        kind == "secret", F.regexp_extract(value, r"^(\w+ ?[=:] ?[\"']?)", 1)).otherwise(""))


def pseudonym(value: Column, key: Column) -> Column:
    """The value's stand-in. Of an e-mail address only the part before the @ changes."""
    end = lambda kind: F.when(kind == "email", F.instr(value, "@") - 1).otherwise(F.length(value))
    inner = lambda kind, start: F.concat(
        F.substr(value, F.lit(1), start), permuted_text(F.substr(value, start + 1, end(kind) - start), key),
        F.substr(value, end(kind) + 1, F.length(value)))
    return bound(kind_of(value), lambda kind: F.coalesce(
        F.when(kind.isin("email", "secret"), bound(kept_prefix(value, kind), lambda n: inner(kind, n)))
        .when(kind == "phone", bound(kept_prefix(value, kind), lambda n: bound(
            F.substr(value, n + 1, F.length(value)), lambda rest: F.concat(
                F.substr(value, F.lit(1), n), with_marks(rest, permuted_text(compact(rest), key))))))
        .when(kind == "social_security", social_security_pseudonym(value, key))
        .when(kind == "iban", iban_row_pseudonym(value, key))
        .when(kind == "card", card_pseudonym(value, key))
        .when(kind == "card_fours", card_fours_pseudonym(value, key))
        .when(kind == "address", address_pseudonym(value, key))
        .when(kind == "iso_date", date_pseudonym(value, "yyyy-MM-dd", key))
        .when(kind == "slash_date", F.coalesce(date_pseudonym(value, "dd/MM/yyyy", key),
                                               date_pseudonym(value, "MM/dd/yyyy", key)))
        .when(kind == "dot_date", date_pseudonym(value, "dd.MM.yyyy", key)), value))


def with_pseudonyms(documents: DataFrame, key: str) -> DataFrame:
    """Columns ``row`` (the whole document), ``text`` with pseudonyms, and
    ``values``: what was found, in order.

    Numbers that fail their check (Luhn sum, calendar, range) stay as they are,
    as do null and empty texts. Equal rows give equal results.
    """
    text = F.col("row.text")
    values = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), 0))
    found = documents.select(F.struct("*").alias("row")).withColumn("values", values)
    stand_ins = F.transform("values", lambda value: pseudonym(value, F.lit(key)))
    joined = F.array_join(F.flatten(F.zip_with(
        F.split(text, ANY), F.array_append(stand_ins, F.lit("")), lambda part, value: F.array(part, value))), "")
    return found.select("row", F.when(F.size("values") > 0, joined).otherwise(text).alias("text"), "values")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key from the session's settings. Without one, the session draws its own:
    equal values are then linked within the session, but not with other runs."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def replace_personal_values(documents: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text``; n_chars follows if it is there."""
    done = with_pseudonyms(documents, key)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return done.select(*[new.get(name, F.col(f"row.`{name}`")).alias(name) for name in documents.columns])


def document_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with pseudonyms, and how many values it held."""
    return with_pseudonyms(spark.read.parquet(f"{root}/documents.parquet"), pseudonym_key(spark)).select(
        "row.doc_id", "text", F.coalesce(F.size(F.filter("values", lambda v: kind_of(v).isNotNull())), F.lit(0)
                                         ).alias("n_values"))
