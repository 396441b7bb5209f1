"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A keyed Feistel network permutes all values of a format among themselves: a card
number becomes another valid card number, a date another date.  Equal values get
equal pseudonyms in every document, so records stay linked, and no two values of
a format share one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
# 17 * 4297 days reach from the first day to 2099-12-31.
YEARS_SPLIT, DAYS_SPLIT = 17, 4297
# Stands before card numbers with a right check digit while a text is searched: once, or
# twice before those of five groups.  The text's own such characters are followed by "_".
MARK = "\uFDD0"


@dataclass(frozen=True)
class Format:
    """A kind of personal value: how it looks, which are valid, and its two halves.

    ``halves`` gives two whole numbers below the two ``sizes``; ``render`` writes
    them back in the layout of the original.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    halves: Callable[[Column], tuple[Column, Column]]
    sizes: Callable[[Column], tuple[Column, Column]]
    render: Callable[[Column, Column, Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _number(text: Column) -> Column:
    return text.cast("bigint")


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _fill(layout: Column, digits: Column) -> Column:
    """The layout with its digits replaced, in order, by others."""
    def at(char: Column, i: Column) -> Column:
        place = F.length(_digits(F.substring(layout, F.lit(1), i + 1)))
        return F.when(char.rlike("[0-9]"), F.substring(digits, place, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(layout, ""), at), "")


def _check_digit(payload: Column) -> Column:
    """The Luhn check digit of a card number without its last digit."""
    backwards = F.reverse(payload)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _payload(card: Column) -> Column:
    digits = _digits(card)
    return F.substring(digits, F.lit(1), F.length(digits) - 1)


def _card_halves(card: Column) -> tuple[Column, Column]:
    payload = _payload(card)
    left = F.floor(F.length(payload) / 2).cast("int")
    return (_number(F.substring(payload, F.lit(1), left)),
            _number(F.substring(payload, left + 1, F.length(payload) - left)))


def _card_sizes(card: Column) -> tuple[Column, Column]:
    length = F.length(_digits(card)) - 1
    left = F.floor(length / 2)
    return F.pow(F.lit(10), left).cast("bigint"), F.pow(F.lit(10), length - left).cast("bigint")


def _card(card: Column, a: Column, b: Column) -> Column:
    length = F.length(_digits(card)) - 1
    left = F.floor(length / 2).cast("int")
    payload = F.concat(_padded(a, left), _padded(b, (length - left).cast("int")))
    return _fill(card, F.concat(payload, _check_digit(payload)))


def _card_layouts(inner: str = "") -> tuple[str, str]:
    """Patterns of card numbers: unbroken or up to four groups, and five groups.

    ``inner`` may stand before every group but the first.
    """
    short, long = ["[0-9]{13,19}"], []
    for between in (f" {inner}", f"-{inner}"):
        fours = between.join(["[0-9]{4}"] * 3) + between
        short += [f"{fours}[0-9]{{1,4}}", f"[0-9]{{4}}{between}[0-9]{{6}}{between}[0-9]{{4,5}}",
                  f"[0-9]{{4}}{between}[0-9]{{4}}{between}[0-9]{{5}}", f"[0-9]{{6}}{between}[0-9]{{13}}"]
        long.append(f"{fours}[0-9]{{4}}{between}[0-9]{{1,3}}")
    return tuple(f"(?:{'|'.join(p)})(?![0-9A-Za-z])" for p in (short, long))


def _octet(address: Column, i: int) -> Column:
    return _number(F.get(F.split(address, r"\."), F.lit(i)))


def _phone_digits(phone: Column, start: int, length: int) -> Column:
    """Digits of the ten after the country code."""
    return _number(F.substring(F.right(_digits(phone), F.lit(10)), start, length))


def _phone_floors(phone: Column) -> tuple[Column, Column]:
    """The least area code, and the least rest, of the numbers that a phone number is permuted with."""
    return (F.when(_phone_digits(phone, 1, 3) < 200, 0).otherwise(200),
            F.when(_phone_digits(phone, 4, 7) < 2_000_000, 0).otherwise(2_000_000))


def _day(date: Column) -> Column:
    return F.datediff(F.try_to_date(date, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("bigint")


def _constant(*sizes: int) -> Callable[[Column], tuple[Column, Column]]:
    return lambda _: tuple(F.lit(n).cast("bigint") for n in sizes)


# After "+1" the groups may be unbroken.
PHONE = (r"(?<![0-9])(?:(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[.-])|(?:1[ .-])?[0-9]{3} )[0-9]{3}[ .-][0-9]{4}"
         r"|\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4})(?![0-9])")

FORMATS = (
    Format("date", r"(?<![0-9])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9])",
           lambda v: F.try_to_date(v, "yyyy-MM-dd").isNotNull(),
           lambda v: (F.floor(_day(v) / DAYS_SPLIT), _day(v) % DAYS_SPLIT),
           _constant(YEARS_SPLIT, DAYS_SPLIT),
           lambda v, a, b: F.date_add(F.lit(FIRST_DAY).cast("date"), (a * DAYS_SPLIT + b).cast("int")).cast("string")),
    # North American numbers: codes that start with 2 to 9 are permuted among themselves, and so are the others.
    Format("phone", PHONE, lambda v: F.lit(True),
           lambda v: (_phone_digits(v, 1, 3) - _phone_floors(v)[0], _phone_digits(v, 4, 7) - _phone_floors(v)[1]),
           lambda v: tuple(F.when(floor > 0, 4 * low).otherwise(low).cast("bigint")
                           for floor, low in zip(_phone_floors(v), (200, 2_000_000), strict=True)),
           lambda v, a, b: _fill(v, F.concat(F.when(F.length(_digits(v)) > 10, "1").otherwise(""),
                                             _padded(a + _phone_floors(v)[0], 3), _padded(b + _phone_floors(v)[1], 7)))),
    Format("ip", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
           lambda v: F.forall(F.split(v, r"\."), lambda octet: octet.cast("int") < 256),
           lambda v: (_octet(v, 0) * 256 + _octet(v, 1), _octet(v, 2) * 256 + _octet(v, 3)),
           _constant(1 << 16, 1 << 16),
           lambda v, a, b: F.concat_ws(".", F.floor(a / 256), a % 256, F.floor(b / 256), b % 256)),
    Format("card", f"{MARK}{MARK}{_card_layouts(f'{MARK}{{0,2}}')[1]}|{MARK}{_card_layouts(f'{MARK}{{0,2}}')[0]}",
           lambda v: F.lit(True), _card_halves, _card_sizes, _card),
)
# An address's name has no number format: a keyed digest stands for it, its domain stays.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
# Looking at one character first keeps the scan of ordinary text fast.
ANY = f"{EMAIL}|(?=[0-9+({MARK}])(?:{'|'.join(f.pattern for f in FORMATS)})"
# Any other value, or the first digits of what is laid out like a card number, which is group 1.
CARD_START = (f"{EMAIL}|(?=[0-9+(])(?:{'|'.join(f.pattern for f in FORMATS if f.name != 'card')}"
              f"|(?<![0-9A-Za-z])(?=({'|'.join(reversed(_card_layouts()))}))[0-9]+)")


def _is_card(value: Column) -> Column:
    return _check_digit(_payload(value)) == F.right(_digits(value), F.lit(1))


def _card_mark(value: Column) -> Column:
    """The marks before a possible card number; of five groups, the last may be a number of its own."""
    long = F.length(value) > 20
    return (F.when(value == "", "").when(_is_card(F.when(long, F.substring(value, 1, 19)).otherwise(value)), MARK)
            .when(long & _is_card(value), MARK * 2).otherwise(""))


def _weave(text: Column, pattern: str, values: Column) -> Column:
    """The text with the matches of a pattern replaced, in order, by other values."""
    return F.array_join(F.zip_with(F.split(text, pattern, -1), values,
                                   lambda between, new: F.concat(between, F.coalesce(new, F.lit("")))), "")


def _with_marked_cards(docs: DataFrame) -> DataFrame:
    """Marks the valid card numbers in ``docs(text)``, whatever numbers stand beside them.

    Every group of digits is looked at as a start, so an invalid number hides no valid one.
    """
    text = F.col("text")
    escaped = docs.withColumn("text", F.replace(text, F.lit(MARK), F.lit(MARK + "_")))
    marks = escaped.withColumn("marks", F.transform(F.regexp_extract_all(text, F.lit(CARD_START), F.lit(1)), _card_mark))
    marked = F.zip_with("marks", F.regexp_extract_all(text, F.lit(CARD_START), F.lit(0)),
                        lambda mark, value: F.concat(mark, value))
    return marks.withColumn("text", F.when(F.exists("marks", lambda m: m != ""), _weave(text, CARD_START, marked))
                            .otherwise(text)).drop("marks")


def _keyed(key: str, *values: Column) -> Column:
    """48 bits of a keyed digest."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *values), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")


def permuted(value: Column, kind: Format, key: str) -> Column:
    """The pseudonym of a valid value: a permutation of all pairs of halves."""
    (a, b), (size_a, size_b) = kind.halves(value), kind.sizes(value)

    def turn(state: Column, i: Column) -> Column:
        left, right = state["a"], state["b"]
        mixed_left = (left + _keyed(key, F.lit(kind.name), i, right)) % size_a
        mixed_right = (right + _keyed(key, F.lit(kind.name), i, left)) % size_b
        return F.struct(F.when(i % 2 == 0, mixed_left).otherwise(left).alias("a"),
                        F.when(i % 2 == 0, right).otherwise(mixed_right).alias("b"))

    start = F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))
    halves = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn,
                         lambda s: F.array(s["a"], s["b"]))
    # One pass over a single element gives the halves a name, so they are computed once.
    return F.get(F.transform(F.array(halves), lambda h: kind.render(value, F.get(h, F.lit(0)), F.get(h, F.lit(1)))), F.lit(0))


def _pseudonym(value: Column, key: str) -> Column:
    """The replacement of one match, or the match itself when it is not valid."""
    name = F.concat(F.lit("user-"), F.lower(F.lpad(F.hex(_keyed(key, F.lit("email"), F.lower(value))), 12, "0")))
    out = F.when(value.contains("@"), F.concat(name, F.lit("@"), F.substring_index(value, "@", -1)))
    plain = F.replace(value, F.lit(MARK), F.lit(""))
    for kind in FORMATS:
        out = out.when(value.rlike(f"^(?:{kind.pattern})$"),
                       F.when(kind.valid(plain), permuted(plain, kind, key)).otherwise(plain))
    return out.otherwise(value)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: doc_id, text with pseudonyms, and n_replaced.

    Replaced are e-mail names, ISO dates, North American phone numbers, IPv4
    addresses and card numbers with a right check digit; anything else, invalid
    numbers included, stays as it is.  The same ``key`` gives the same pseudonyms
    in every run; keep it secret.  A NULL text stays NULL with nothing replaced.
    Repeated rows give repeated results, an empty table an empty one; other
    columns are ignored.  No shuffle.
    """
    marked = _with_marked_cards(docs.select(F.col("doc_id").cast("bigint"), "text"))
    found = marked.withColumn("found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    plain = F.transform("found", lambda v: F.replace(v, F.lit(MARK), F.lit("")))
    replaced = found.withColumn("plain", plain).withColumn("new", F.transform("found", lambda v: _pseudonym(v, key)))
    changed = F.filter(F.zip_with("plain", "new", lambda a, b: a != b), lambda x: x)
    text = F.when(F.size("found") > 0, _weave(F.col("text"), ANY, F.col("new"))).otherwise(F.col("text"))
    return replaced.select("doc_id", F.replace(text, F.lit(MARK + "_"), F.lit(MARK)).alias("text"),
                           F.greatest(F.size(changed), F.lit(0)).cast("bigint").alias("n_replaced"))
