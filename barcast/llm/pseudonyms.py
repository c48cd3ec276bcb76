"""Format-preserving pseudonyms for personal data in text, as Spark columns.

Each value found is checked (card numbers by their check digit, addresses and dates
by range) and replaced by a keyed permutation of its own format: digits stay digits,
letters stay letters, a card number keeps a right check digit, a date stays a date of
its century. A permutation gives equal values equal pseudonyms in every document and
never maps two values to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phone numbers: with a country code, grouped 3-3-4 or otherwise; then national ones.
PHONE = "|".join([
    r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    r"\+[1-9](?:[ ./()-]{0,2}\d){7,14}(?!\w)",
    r"(?:(?<![\w.-])1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?![.-]?\d)",
    r"(?<![\w.-])(?:1[ .-])?(?:\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3}-)|[2-9]\d\d [2-9]\d\d )\d{4}(?![.-]?\d)",
    r"(?<![\w.-])(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])\d{3,4}[ -]?\d{3,4}(?![.-]?\d)",
    r"(?<![\w.-])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?![.-]?\d)",
])
ADDRESS = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w|\.\w)"
DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
DAY_FIRST = r"(?<![\w/.-])\d{2}([/.])\d{2}\1\d{4}(?![\w/-])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)"
BANK = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
EMAIL = r"(?<![\p{L}\p{M}\w.+-])[\p{L}\p{M}\w.+-]++@[\p{L}\p{M}\w-]++(?:\.[\p{L}\p{M}\w-]++)++"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
#: Keys that name their kind first, as code hosts and chat services give them, and bearer tokens.
KEY_TYPE = r"(?:gh[opsu]_|github_pat_|sk-|xox[abp]-|(?i:bearer)\s)"
KEY = r"(?<![\w-])" + KEY_TYPE + r"[\w.~+/-]{16,}+"
SECRET = r"""(?<![^\W_])(?i:password|passwd|secret|token|api_key)["']?\s?[=:]\s?["']?[^\s"',;<>(){}\[\]]{8,}+"""
PRIVATE = "|".join([PHONE, ADDRESS, DATE, DAY_FIRST.replace("\\1", "[/.]"), SOCIAL, CARD, BANK, EMAIL, ACCESS_KEY, KEY, SECRET])
#: Country codes of phone numbers: one, two or three digits.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What stays in front of a value: a country code, a key's type, a field's name.
PREFIX = rf"""^(?:{COUNTRY}|1[ .-](?=\(?\d{{3}})|AKIA|{KEY_TYPE}|[A-Za-z_]+["']?\s?[=:]\s?["']?)"""


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """Permute pairs (left, right) of numbers below the two sizes, in eight rounds."""

    def turn(s: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), i, s["ls"], s["rs"], s["r"]), 256)
        mask = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(
            s["r"].alias("l"), F.pmod(s["l"] + F.pmod(mask, s["ls"]), s["ls"]).alias("r"),
            s["rs"].alias("ls"), s["ls"].alias("rs"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"),
                     left_size.cast("long").alias("ls"), right_size.cast("long").alias("rs"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(8)), start, turn)


def _symbols(c: Column) -> tuple[Column, Column]:
    """How many characters the class of ``c`` has, and the code of its first."""
    kinds = [("0", "9", 10), ("a", "z", 26), ("A", "Z", 26)]
    size, base = F.lit(1), F.lit(0)
    for low, high, n in kinds:
        size = F.when(c.between(low, high), n).otherwise(size)
        base = F.when(c.between(low, high), ord(low)).otherwise(base)
    return size.cast("long"), base.cast("long")


def _number(chars: Column) -> Column:
    def add(s: Column, c: Column) -> Column:
        size, base = _symbols(c)
        digit = F.when(size > 1, F.ascii(c) - base).otherwise(0)
        return F.struct((s["n"] * size + digit).alias("n"), (s["size"] * size).alias("size"))

    return F.aggregate(chars, F.struct(F.lit(0).cast("long").alias("n"), F.lit(1).cast("long").alias("size")), add)


def _spelled(n: Column, chars: Column) -> Column:
    """The number ``n`` in the format of ``chars``, last character first."""

    def put(s: Column, c: Column) -> Column:
        size, base = _symbols(c)
        symbol = F.when(size > 1, F.char(base + s["n"] % size)).otherwise(c)
        return F.struct(F.call_function("div", s["n"], size).alias("n"), F.concat(symbol, s["out"]).alias("out"))

    return F.aggregate(F.reverse(chars), F.struct(n.alias("n"), F.lit("").alias("out")), put, lambda s: s["out"])


def _permuted(value: Column, key: str) -> Column:
    """Permute the letters and digits of ``value`` in blocks of 24 characters."""

    def block(i: Column) -> Column:
        chars = F.split(F.substring(value, i * 24 + 1, F.lit(24)), "")
        half = F.floor(F.size(chars) / 2).cast("int")
        left, right = F.slice(chars, F.lit(1), half), F.slice(chars, half + 1, F.lit(24))
        parts = F.transform(
            F.array(F.struct(_number(left).alias("a"), _number(right).alias("b"))),
            lambda p: _feistel(p["a"]["n"], p["b"]["n"], p["a"]["size"], p["b"]["size"], key),
        )
        return F.transform(parts, lambda s: F.concat(_spelled(s["l"], left), _spelled(s["r"], right)))[0]

    blocks = F.sequence(F.lit(0), F.floor((F.length(value) - 1) / 24).cast("int"))
    return F.when(F.length(value) > 0, F.array_join(F.transform(blocks, block), "")).otherwise(value)


def _check_digit(payload: Column) -> Column:
    """The Luhn digit that completes the digits of ``payload``."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(payload, r"\D", "")), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    total = F.aggregate(digits, F.lit(0), lambda a, d: a + d)
    return F.pmod(-total, F.lit(10)).cast("string")


def _with_separators(plain: Column, value: Column) -> Column:
    """The characters of ``plain`` in place of the letters and digits of ``value``."""
    count = lambda i: F.length(F.regexp_replace(F.left(value, i + 1), "[^0-9A-Za-z]", ""))
    return F.transform(F.array(plain), lambda p: F.array_join(F.transform(
        F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9A-Za-z]"), F.substring(p, count(i), F.lit(1))).otherwise(c)), ""))[0]


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _spaced(value: Column, key: str) -> Column:
    """Permute a value that people write with different separators: these stay and don't matter."""
    return _with_separators(_permuted(_bare(value), key), value)


def _card(value: Column, key: str) -> Column:
    digits = _bare(value)
    payload, last = F.left(digits, F.length(digits) - 1), F.right(digits, F.lit(1))
    moved = F.transform(F.array(payload), lambda p: _permuted(p, key))
    renewed = F.transform(moved, lambda p: F.concat(p, _check_digit(p)))[0]
    return F.when(_check_digit(payload) == last, _with_separators(renewed, value)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("int")
    moved = F.transform(
        F.array(_feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key)),
        lambda s: F.concat_ws(".", F.shiftright(s["l"], 8), s["l"] % 256, F.shiftright(s["r"], 8), s["r"] % 256),
    )[0]
    return F.when(F.greatest(*[part(i) for i in range(4)]) < 256, moved).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Permute the days of a century: 92 x 397 of them, or 75 x 487 if it opens with a leap year."""
    day = F.try_to_date(value, "yyyy-MM-dd")
    opening = F.to_date(F.concat(F.substring(value, 1, 2), F.lit("00-01-01")))
    leap = F.substring(value, 1, 2).cast("int") % 4 == 0
    rows, columns = F.when(leap, 75).otherwise(92), F.when(leap, 487).otherwise(397)
    n = F.datediff(day, opening)
    moved = _feistel(F.call_function("div", n, columns), n % columns, rows, columns, key)
    shifted = F.transform(F.array(moved), lambda s: F.date_add(opening, (s["l"] * columns + s["r"]).cast("int")))[0]
    return F.when(day.isNotNull(), F.date_format(shifted, "yyyy-MM-dd")).otherwise(value)


def _day_first(value: Column, key: str) -> Column:
    """The pseudonym of the same date written year first, in this order."""
    part = lambda v, at, n: F.substring(v, F.lit(at), F.lit(n))
    iso = F.concat_ws("-", part(value, 7, 4), part(value, 4, 2), part(value, 1, 2))
    moved = F.transform(F.array(_date(iso, key)), lambda d: F.concat(part(d, 9, 2), part(value, 3, 1), part(d, 6, 2), part(value, 3, 1), part(d, 1, 4)))[0]
    return F.when(F.try_to_date(iso, "yyyy-MM-dd").isNotNull(), moved).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``PRIVATE``; invalid values stay.

    Phone, card and bank account numbers get the same one however their digits are grouped,
    and phone numbers with or without their country code.
    """
    prefix = F.regexp_extract(value, PREFIX, 0)
    rest = F.substring(value, F.length(prefix) + 1, F.length(value))
    plain = F.concat(prefix, _permuted(rest, key))
    local = F.substring_index(value, "@", 1)
    return (
        F.when(value.contains("@") & value.rlike(f"^(?:{EMAIL})$"),
               F.concat(_permuted(local, key), F.substring(value, F.length(local) + 1, F.length(value))))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{DAY_FIRST})$"), _day_first(value, key))
        .when(value.rlike(f"^(?:{PHONE})$"), F.concat(prefix, _spaced(rest, key)))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
        .when(value.rlike(f"^(?:{BANK})$"), F.concat(F.left(value, F.lit(2)), _spaced(F.substring(value, F.lit(3), F.length(value)), key)))
        .otherwise(plain)
    )


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the private values of ``text_col`` replaced; all else stays.

    Texts without private values, NULL and empty texts come back unchanged. Whoever
    holds ``key`` can undo the permutations, so keep it apart from the corpus.
    """
    text = F.col(f"`{text_col}`")
    between, found = F.split(text, PRIVATE, -1), F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0))
    replaced = F.transform(found, lambda v: pseudonym(v, key))
    woven = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@=:]") & text.rlike(PRIVATE), woven).otherwise(text))
