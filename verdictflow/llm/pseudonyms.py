"""Replace personal data by format-preserving pseudonyms, in SQL expressions only.

A value is a row of digits in mixed radix: characters of a phone number, the
numbers of an IP address, or the day count of a date.  A keyed Feistel network
permutes it: in each round the digits at odd or at even places are shifted by
amounts that depend on the others, on the key and on the round.  That is a
permutation within the value's own format, so equal values get equal
pseudonyms in all documents, different ones stay different, and only who has
the key can reverse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: What is looked for; a match is replaced only if its number or date is valid.
PATTERNS = {
    # An address starts where its characters start, and what was matched isn't given back: long words take linear time.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "date": r"(?<![\w/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w/-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "secret": r"(?<!\w)[0-9a-f]{32,64}(?!\w)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: 400 years have 146097 = 189 * 773 days, which makes a date two digits in mixed radix.
FIRST_DAY, DAYS, SMALL = "1800-01-01", 146_097, 773
#: Two in five dates need another turn, so this many never run out in practice.
RETRIES = 64
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def permuted(digits: Column, radixes: Column, key: Column, kind: str) -> Column:
    """Permute an array of digits, each below the radix at its place."""

    def turn(state: Column, number: Column) -> Column:
        fixed = F.filter(state, lambda _, i: (i + number) % 2 == 1)
        secret = F.sha2(F.concat_ws(",", F.concat(key, F.lit(f"/{kind}")), number, F.size(state), fixed.cast("array<string>")), 256)
        shifted = lambda v, i: F.pmod(v + F.pmod(F.xxhash64(secret, i), F.lit(1 << 31)), F.get(radixes, i))
        return F.transform(state, lambda v, i: F.when((i + number) % 2 == 0, shifted(v, i)).otherwise(v))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), digits.cast("array<bigint>"), turn)


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permuted_characters(text: Column, key: Column, kind: str, letters: int = 26) -> Column:
    """Permute digits among digits and letters among letters of their case; other characters stay.

    ``letters`` is the number of lower-case letters in use, from a on.
    """

    def rebuilt(codes: Column) -> Column:
        base = F.transform(codes, lambda c: F.when(c.between(48, 57), 48).when(c.between(97, 96 + letters), 97).when(c.between(65, 90), 65).otherwise(c))
        radix = F.transform(codes, lambda c: F.when(c.between(48, 57), 10).when(c.between(97, 96 + letters), letters).when(c.between(65, 90), 26).otherwise(1))
        mixed = permuted(F.zip_with(codes, base, lambda c, b: c - b), radix, key, kind)
        return F.array_join(F.zip_with(mixed, base, lambda v, b: F.char(v + b)), "")

    return bound(F.transform(F.split(text, "(?<=.)(?=.)"), lambda c: F.ascii(c)), rebuilt)


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits, whose last digit has weight one."""
    reverse = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda c: c.cast("int"))
    weighted = F.transform(reverse, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, 2 * v - 9).otherwise(2 * v))
    return F.aggregate(weighted, F.lit(0), lambda total, v: total + v)


def in_notation(value: Column, digits: Column) -> Column:
    """Write ``digits`` with the signs that stand between those of ``value``."""
    each = F.concat(F.split(digits, "(?<=.)(?=.)"), F.array(F.lit("")))
    return F.array_join(F.zip_with(F.split(value, "[0-9]", -1), each, lambda gap, digit: F.concat(gap, digit)), "")


def card_pseudonym(value: Column, key: Column) -> Column:
    """Permute all digits but the last, which is the check digit of the new ones."""
    plain = F.regexp_replace(value, "[ -]", "")
    body = permuted_characters(F.substring(plain, F.lit(1), F.length(plain) - 1), key, "card")
    check = lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string"))
    return F.when(luhn_sum(plain) % 10 == 0, in_notation(value, bound(body, check))).otherwise(value)


def phone_pseudonym(value: Column, key: Column) -> Column:
    """Permute the digits after the country code, whatever stands between them."""
    country = F.regexp_extract(value, COUNTRY, 0)
    local = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, in_notation(local, permuted_characters(F.regexp_replace(local, "[^0-9]", ""), key, "phone")))


def ip_pseudonym(value: Column, key: Column) -> Column:
    numbers = F.split(value, r"\.").cast("array<bigint>")
    mixed = permuted(numbers, F.array(*[F.lit(256)] * 4), key, "ip")
    return F.when(F.array_max(numbers) < 256, F.array_join(mixed.cast("array<string>"), ".")).otherwise(value)


def date_pseudonym(value: Column, key: Column) -> Column:
    """Dates from 1800 to 2199 stay in these years and keep their notation; equal days in two notations stay equal.

    A date with slashes has its month first only if it can't be read otherwise,
    so after the 12th.  Such dates are permuted until they are after the 12th
    again, which keeps different ones different; they may lose the link to
    their day in other notations.
    """
    first = F.lit(FIRST_DAY).cast("date")

    def move(day: Column) -> Column:
        mixed = permuted(F.array(F.floor(day / SMALL), F.pmod(day, F.lit(SMALL))), F.array(F.lit(DAYS // SMALL), F.lit(SMALL)), key, "date")
        return (F.get(mixed, F.lit(0)) * SMALL + F.get(mixed, F.lit(1))).cast("int")

    def moved(pattern: str) -> Column:
        day = F.datediff(F.try_to_date(value, pattern), first)
        new = move(day)
        if pattern.startswith("MM"):
            new = F.aggregate(F.sequence(F.lit(1), F.lit(RETRIES)), new, lambda d, _: F.when(F.dayofmonth(F.date_add(first, d)) > 12, d).otherwise(move(d)))
        return F.when(day.between(0, DAYS - 1), F.date_format(F.date_add(first, new), pattern))

    notation = F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.contains("."), moved("dd.MM.yyyy"))
    return F.coalesce(notation.otherwise(F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"))), value)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one match; a number or date that isn't valid stays as it is."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (
        F.when(value.contains("@"), F.concat(permuted_characters(local, key, "email"), F.lit("@"), domain))
        .when(is_a("date"), date_pseudonym(value, key))
        .when(is_a("ip"), ip_pseudonym(value, key))
        .when(is_a("secret"), permuted_characters(value, key, "secret", 6))
        .when(is_a("ssn"), permuted_characters(value, key, "ssn"))
        .when(is_a("phone"), phone_pseudonym(value, key))
        .otherwise(card_pseudonym(value, key))
    )


def pseudonymize(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and count the replacements in ``replaced``.

    Covers e-mail addresses, phone, social-security and payment-card numbers,
    IP addresses, dates and hexadecimal secrets.  Without any, and for null,
    the text stays as it is.  A column named ``replaced`` is overwritten.
    """
    column = F.col(text)
    matches = F.when(column.rlike(ANY), F.regexp_extract_all(column, F.lit(f"({ANY})"), F.lit(1))).otherwise(F.array().cast("array<string>"))
    found = docs.withColumn("__values", matches)
    # A literal key would show in the query plan and so in event logs; the content of a table doesn't.
    key = docs.sparkSession.createDataFrame([(secret,)], "secret string").scalar()
    found = found.withColumn("__key", key)
    found = found.withColumn("__new", F.when(F.size("__values") > 0, F.transform("__values", lambda v: pseudonym(v, F.col("__key")))).otherwise(F.col("__values")))
    between = F.split(column, ANY, -1)
    joined = F.array_join(F.zip_with(between, F.concat("__new", F.array(F.lit(""))), lambda gap, value: F.concat(gap, value)), "")
    changed = F.size(F.filter(F.zip_with("__values", "__new", lambda a, b: a != b), lambda different: different))
    return (
        found.withColumn("replaced", F.coalesce(changed, F.lit(0)))
        .withColumn(text, F.when(F.size("__values") > 0, joined).otherwise(column))
        .drop("__values", "__new", "__key")
    )


def pseudonymize_documents(spark: SparkSession, folder: str, secret: str = "replace this key in production") -> DataFrame:
    """Pseudonymize the personal data in all documents."""
    return pseudonymize(spark.read.parquet(f"{folder}/documents.parquet"), secret).select("doc_id", "text", "replaced")
