"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A match is checked for its kind and then permuted within the kind's format by a
keyed Feistel network, so its pseudonym is another well-formed value, equal values
get equal pseudonyms in every document, and different values never share one.
Separators stay where they are.

========= ==================================================================
kind      what is permuted
========= ==================================================================
email     letters and digits of the part before the @, class by class; letters
          keep their case, which makes no other address
ipv4      the address as a 32-bit number, if every part is 0 to 255
date      the day within the years 1800 to 2199, if the calendar has it
phone     the digits after the country code
number    card numbers: 13 to 19 digits that start with 2 to 6 and end with
          their Luhn check digit; so do their pseudonyms
========= ==================================================================

Values that fail their check, such as 31 February, a part over 255, a time stamp or an
order number, stay. A null text stays null, an empty one empty; an empty table stays empty,
and repeated rows are changed alike. Columns named like those written are replaced, but for
``_pieces`` and ``_changed``, which are used inside. The work on a text grows with its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: Characters that mark matches while a text is cut up; those of the text itself are escaped.
MARK, ESCAPE = "\u0001", "\u0002"
#: Country calling codes of one and two digits; all others have three.
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IPV4 = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
DATE = r"\d{4}-\d\d-\d\d(?!\d)|\d\d/\d\d/\d{4}(?!\d)|\d\d\.\d\d\.\d{4}(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)" \
        r"|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|\d{3}-\d{3}-\d{4}(?!\d)"
NUMBER = r"\d(?:[ -]?\d){12,18}(?!\d)"
#: One pass finds all kinds; no match starts inside a word or a longer number.
PRIVATE = rf"(?<![A-Za-z0-9.@+])(?:{EMAIL}|{IPV4}|{DATE}|{PHONE}|{NUMBER})"

#: Days from 1800-01-01 to 2199-12-31, as a product: the two sides of the network.
DAY_SIDES, FIRST_DAY = (27, 5411), "1800-01-01"


def _random(key: str, salt: str, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2^60 for the parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(salt), *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute_number(value: Column, left: int, right: int, key: str, salt: str) -> Column:
    """A keyed permutation of 0 .. left * right - 1: each round adds to one side what the other gives."""
    start = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).cast("long").alias("b"))

    def turn(s: Column, i: Column) -> Column:
        even = F.struct(((s.a + _random(key, salt, i, s.b) % left) % left).alias("a"), s.b.alias("b"))
        odd = F.struct(s.a.alias("a"), ((s.b + _random(key, salt, i, s.a) % right) % right).alias("b"))
        return F.when(i % 2 == 0, even).otherwise(odd)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s.a * right + s.b)


def _shifted(part: Column, by: Column) -> Column:
    """Moves each letter and digit on within its class, by two hexadecimal digits of ``by`` each."""
    def move(c: Column, i: Column) -> Column:
        step = F.conv(F.substring(by, (i % 31) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        rings = [("0", 10), ("a", 26), ("A", 26)]
        out = c
        for first, size in rings:
            inside = (c >= first) & (c <= chr(ord(first) + size - 1))
            out = F.when(inside, F.char((F.ascii(c) - ord(first) + step) % size + ord(first))).otherwise(out)
        return out
    return F.array_join(F.transform(F.split(part, ""), move), "")


def permute_characters(value: Column, key: str, salt: str) -> Column:
    """A keyed permutation of the strings with the same length and character classes."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"),
                     F.substring(value, half + 1, F.length(value)).alias("b"))

    def turn(s: Column, i: Column) -> Column:
        def stream(side: Column) -> Column:
            return F.sha2(F.concat_ws("|", F.lit(key), F.lit(salt), i, side), 256)
        return F.when(i % 2 == 0, F.struct(_shifted(s.a, stream(s.b)).alias("a"), s.b.alias("b"))) \
            .otherwise(F.struct(s.a.alias("a"), _shifted(s.b, stream(s.a)).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s.a, s.b))


def luhn_digit(payload: Column) -> Column:
    """The check digit that makes the digits of ``payload`` a valid card number."""
    def weigh(c: Column, i: Column) -> Column:
        d = c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return d - F.when(d > 9, 9).otherwise(0)
    digits = F.transform(F.split(F.reverse(payload), ""), weigh)
    return (10 - F.aggregate(digits, F.lit(0), lambda a, d: a + d) % 10) % 10


def refill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    def put(s: Column, c: Column) -> Column:
        is_digit = (c >= "0") & (c <= "9")
        return F.struct(F.concat(s.text, F.when(is_digit, F.substring(digits, s.at, F.lit(1))).otherwise(c)).alias("text"),
                        (s.at + is_digit.cast("int")).alias("at"))
    return F.aggregate(F.split(pattern, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), put,
                       lambda s: s.text)


def kind_of(value: Column) -> Column:
    """Which kind a match is, by its form alone."""
    return (F.when(value.contains("@"), "email")
            .when(value.rlike(rf"^(?:{IPV4})$"), "ipv4")
            .when(value.rlike(rf"^(?:{DATE})$"), "date")
            .when(value.rlike(rf"^(?:{PHONE})$"), "phone")
            .otherwise("number"))


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    changed = permute_characters(F.lower(name), key, "email")
    cased = F.zip_with(F.split(changed, ""), F.split(name, ""), lambda new, old: F.when(old != F.lower(old), F.upper(new)).otherwise(new))
    return F.concat(F.array_join(cased, ""), F.lit("@"), F.substring_index(value, "@", -1))


def _ipv4(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)

    def dotted(n: Column) -> Column:
        return F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]),
                                        lambda s: F.call_function("shiftright", n, s).bitwiseAND(F.lit(255)).cast("string")), ".")
    # The one-element array lets the permuted number be computed once and used four times.
    changed = F.transform(F.array(permute_number(number, 65536, 65536, key, "ipv4")), dotted)[0]
    return F.when(F.forall(parts, lambda p: p <= 255), changed).otherwise(value)


def _date(value: Column, key: str) -> Column:
    def changed(form: str) -> Column:
        day = F.try_to_timestamp(value, F.lit(form)).cast("date")
        index = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        valid = (index >= 0) & (index < DAY_SIDES[0] * DAY_SIDES[1])
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(index, *DAY_SIDES, key, "date").cast("int"))
        return F.when(valid, F.date_format(moved, form))
    by_form = F.when(value.contains("-"), changed("yyyy-MM-dd")).when(
        value.contains("/"), F.coalesce(changed("MM/dd/yyyy"), changed("dd/MM/yyyy"))).otherwise(changed("dd.MM.yyyy"))
    return F.coalesce(by_form, value)


def _phone(value: Column, key: str) -> Column:
    code = F.regexp_extract(value, COUNTRY_CODE, 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, refill(rest, permute_characters(F.regexp_replace(rest, r"\D", ""), key, "phone")))


def _number(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    first, middle = F.substring(payload, 1, 1), F.substring(payload, F.lit(2), F.length(payload))
    def whole(new: Column) -> Column:
        return F.concat(new, luhn_digit(new).cast("string"))
    changed = F.transform(F.array(F.concat(first, permute_characters(middle, key, "number"))), whole)[0]
    valid = first.between("2", "6") & (F.substring(digits, -1, 1).cast("int") == luhn_digit(payload))
    return F.when(valid, refill(value, changed)).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match; a value that fails its kind's check comes back unchanged."""
    kind = kind_of(value)
    return (F.when(kind == "email", _email(value, key)).when(kind == "ipv4", _ipv4(value, key))
            .when(kind == "date", _date(value, key)).when(kind == "phone", _phone(value, key))
            .otherwise(_number(value, key)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_private") -> DataFrame:
    """Replaces the private values in ``text_col``; ``count_col`` tells how many were changed.

    Row by row, without a shuffle. Only texts with a digit or an @ are searched.
    """
    text = F.col(text_col)
    escaped = F.replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "e")), F.lit(MARK), F.lit(ESCAPE + "m"))
    marked = F.regexp_replace(escaped, f"({PRIVATE})", f"{MARK}$1{MARK}")
    pieces = F.when(text.rlike("[0-9@]"), F.split(marked, MARK))
    found = docs.withColumn("_pieces", pieces)
    changed = F.transform("_pieces", lambda s, i: F.when(i % 2 == 1, pseudonym(s, key)).otherwise(s))
    found = found.withColumn("_changed", F.when(F.size("_pieces") > 1, changed))
    joined = F.replace(F.replace(F.array_join("_changed", ""), F.lit(ESCAPE + "m"), F.lit(MARK)),
                       F.lit(ESCAPE + "e"), F.lit(ESCAPE))
    differing = F.size(F.filter(F.zip_with("_pieces", "_changed", lambda a, b: a != b), lambda d: d))
    return found.withColumns({
        text_col: F.coalesce(joined, text),
        count_col: F.when(F.col("_changed").isNull(), 0).otherwise(differing)}).drop("_pieces", "_changed")
