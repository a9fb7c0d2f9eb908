"""Format-preserving pseudonyms for card numbers, phone numbers, addresses and dates.

Each value is found by its format and validated; its digits are then permuted by a keyed
Feistel network over the numbers of the same format. The result looks like the original and
passes the same validation, equal values stay equal in every document, and whoever holds the
key can undo it, unless the new value can be read in two ways (04/05/2006). Only DataFrame functions run, within each row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.columns import unused

ROUNDS = 8

# Card-like numbers of 13 to 19 digits, also in groups, phone numbers with country code or area
# code, IPv4 addresses, national identity numbers, e-mail addresses and dates in digits.
GROUPED_CARD = r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5}"
CARD = rf"(?:\d{{13,19}}|{GROUPED_CARD})"
# The usual grouping comes first, so that a number after the phone number is not taken for its end.
PHONE = (
    r"(?:\+\d{1,3}[ -]?\(?\d{1,4}\)?[ -]?\d{3,4}[ -]?\d{4}(?!\d)|\+\d(?:[ -]?(?:\(\d{1,4}\) ?)?\d){6,14}(?!\d)"
    r"|\(\d{2,5}\)[ -]?\d{3,4}[ -]?\d{3,4}(?!\d)|\d{3}-\d{3}-\d{4}(?![\w-]))"
)
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
IDENTITY = r"\d{3}-\d{2}-\d{4}"
MAIL = r"[A-Za-z0-9._%+\u00C0-\u024F-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4})"
PERSONAL = rf"(?<![\w.+-])(?:{MAIL}|{PHONE}|{ADDRESS}(?!\.?\d)|{DATE}(?![\w-])|{IDENTITY}(?![\w-])|{CARD}(?!\w))"

# Dates are permuted among the 270 * 271 days from 1900-01-01 to 2100-05-02.
FIRST_DAY, LAST_DAY = "1900-01-01", "2100-05-02"
DAY_PARTS = (270, 271)
# How dates are read, in this order, and written.
DATE_FORMATS = {"yyyy-MM-dd": "yyyy-MM-dd", "d.M.yyyy": "dd.MM.yyyy", "d-M-yyyy": "dd-MM-yyyy", "M/d/yyyy": "MM/dd/yyyy", "d/M/yyyy": "dd/MM/yyyy"}


def _permuted(value: Column, low: Column, high: Column, kind: str, key: str) -> Column:
    """A keyed permutation of the numbers below low * high (value = left * high + right).

    Odd rounds add a keyed function of the right part to the left one modulo ``low``, even
    rounds the other way round, so each round can be undone and the range is never left.
    """

    def turn(state: Column, number: Column) -> Column:
        def mask(part: Column, size: Column) -> Column:
            # Without the key, a SHA-256 digest tells nothing about it, nor about other values.
            digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, low, high, part), 256)
            return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

        left = F.when(number % 2 == 1, F.pmod(state["left"] + mask(state["right"], low), low)).otherwise(state["left"])
        right = F.when(number % 2 == 0, F.pmod(state["right"] + mask(state["left"], high), high)).otherwise(state["right"])
        return F.struct(left.alias("left"), right.alias("right"))

    start = F.struct(F.floor(value / high).cast("long").alias("left"), F.pmod(value, high).cast("long").alias("right"))
    rounds = F.array(*(F.lit(i) for i in range(1, ROUNDS + 1)))
    return F.aggregate(rounds, start, turn, lambda s: s["left"] * high + s["right"])


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), (digits + 1).cast("int"), "0").cast("long")


def _digits_permuted(digits: Column, kind: str, key: str) -> Column:
    """A string of up to 18 digits permuted among the strings of its length."""
    length = F.length(digits)
    half = F.floor(length / 2)
    return F.lpad(_permuted(digits.cast("long"), _power(length - half), _power(half), kind, key).cast("string"), length, "0")


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10 of a digit string; 0 for a valid number."""
    places = F.split(F.reverse(digits), "")
    values = F.transform(F.filter(places, lambda d: d != ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.floor(d.cast("int") * 2 / 10) + d.cast("int") * 2 % 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10


def _card(number: Column, key: str) -> Column:
    """All digits but the last are permuted; the last keeps the Luhn sum, so valid stays valid."""
    body = F.substring(number, F.lit(1), F.length(number) - 1)
    changed = _digits_permuted(body, "card", key)
    return F.concat(changed, F.pmod(luhn_sum(number) - luhn_sum(F.concat(changed, F.lit("0"))), F.lit(10)).cast("string"))


def _grouped_card(value: Column, key: str) -> Column:
    """Spaces also part other numbers, such as years, so there only valid card numbers change.

    Digits after a valid number of 16 digits, such as a security code, stay.
    """
    digits = F.regexp_replace(value, r"\D", "")
    number, rest = F.substring(digits, 1, 16), F.substring(digits, 17, 3)
    whole = (luhn_sum(digits) == 0) | ~F.contains(value, F.lit(" "))
    changed = F.when(luhn_sum(number) == 0, F.concat(_card(number, key), rest)).when(whole, _card(digits, key)).otherwise(digits)
    return _filled(value, changed)


def _filled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by those of ``digits``."""
    parts = F.split(value, r"\d")
    return F.array_join(F.transform(parts, lambda p, i: F.concat(p, F.substring(digits, i + 1, F.lit(1)))), "")


def _spread(value: Column, kind: str, key: str, skip: int = 0) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    fixed, rest = F.substring(digits, 1, skip), F.substring(digits, skip + 1, 18)
    return _filled(value, F.concat(fixed, _digits_permuted(rest, kind, key)))


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p.cast("long"))
    size = F.lit(65536).cast("long")
    changed = _permuted(number, size, size, "address", key)
    return F.concat_ws(".", *(F.pmod(F.shiftright(changed, 8 * i), F.lit(256)).cast("string") for i in (3, 2, 1, 0)))


def _date(value: Column, key: str) -> Column:
    """A date within the range permuted and written as it was; others stay."""
    read = {written: F.try_to_date(value, pattern) for pattern, written in DATE_FORMATS.items()}
    date, written = F.coalesce(*read.values()), F.coalesce(*(F.when(d.isNotNull(), F.lit(w)) for w, d in read.items()))
    day = F.datediff(date, F.lit(FIRST_DAY).cast("date")).cast("long")
    changed = _permuted(day, *(F.lit(n).cast("long") for n in DAY_PARTS), "date", key)
    new = F.call_function("date_format", F.date_add(F.lit(FIRST_DAY).cast("date"), changed.cast("int")), written)
    return F.when(date.between(FIRST_DAY, LAST_DAY), new).otherwise(value)


def _mail(value: Column, key: str) -> Column:
    """A mailbox has no number range to permute; a keyed hash names it within a reserved domain."""
    name = F.conv(F.substring(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), 1, 12), 16, 10)
    return F.concat(F.lit("user"), name, F.lit("@example.com"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value that PERSONAL matches; values that fail validation stay.

    Long numbers are cards only with a valid Luhn sum, so order numbers and times stay.
    """
    octets_fit = F.forall(F.split(value, r"\."), lambda p: p.cast("int") < 256)
    return (
        F.when(F.contains(value, F.lit("@")), _mail(value, key))
        .when(F.startswith(value, F.lit("+")), _spread(value, "phone", key, skip=1))
        .when(value.rlike(rf"^{PHONE}$"), _spread(value, "phone", key))
        .when(value.rlike(rf"^{DATE}$"), _date(value, key))
        .when(F.contains(value, F.lit(".")), F.when(octets_fit, _address(value, key)).otherwise(value))
        .when(value.rlike(rf"^{IDENTITY}$"), _spread(value, "identity", key))
        .when(value.rlike("[ -]"), _grouped_card(value, key))
        .otherwise(F.when(luhn_sum(value) == 0, _card(value, key)).otherwise(value))
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal values in ``text`` and count them in ``n_values``.

    Other columns pass through; a column named n_values is replaced. Null texts stay null
    and have no values. Every row is kept, and the same key always gives the same pseudonyms.
    """
    values = F.regexp_extract_all("text", F.lit(PERSONAL), 0)
    between = F.split("text", PERSONAL)
    held = unused(documents, "found_values")
    found = documents.drop("n_values").withColumn(held, F.when(F.col("text").rlike(r"[\d@]"), values))
    changed = F.transform(held, lambda v: pseudonym(v, key))
    text = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(changed, i), F.lit("")))), "")
    columns = [F.when(F.size(held) > 0, text).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in documents.drop("n_values").columns]
    return found.select(*columns, F.greatest(F.size(held), F.lit(0)).alias("n_values"))
