"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are checked, then permuted within their own format by a keyed
Feistel network: a card number keeps its length, spacing and a right check digit,
an address its four octets, a date its layout.  Mail names and keys are permuted
character by character in the same way.  The permutation depends on the secret
only, so equal values get equal pseudonyms in all documents and different values
of a format stay different.

Everything is a column expression; texts without a digit or an at sign are never
searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.common import column, with_results

ROUNDS = 8
LETTERS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_DONE = "text with pseudonyms"
HEX = ["0123456789", "abcdef", "ABCDEF"]

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_KEY_BEFORE = r"(?<=(?i:token|secret|key|password)\s?[=:]\s?)"
# What each kind looks like; the order decides where two kinds could begin at one place.
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    # The opening quote tells a key of digits only from a number.
    "secret": _KEY_BEFORE + r"[\x22'][0-9A-Fa-f]{16,}+",
    "date": r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}(?<dot>[./])\d{2}\k<dot>\d{4})(?![\d-])",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "number": r"(?<![\p{L}\d])(?:\d{12,18}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{1,6}|\d{3}-\d{2}-\d{4})(?![\p{L}\d])",
    # A country code, an area code in brackets or a North American number; never the thousands groups of a figure.
    "phone": r"(?<![\p{L}\d])(?:\+(?!\d{1,3}(?:[ .]\d{3})*[ .]000)\d{1,3}[ .-]?(?:\(\d{1,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"
             r"|\(\d{2,4}\) ?\d{3,4}[ .-]\d{3,4}|[2-9]\d{2}(?<part>[.-])[2-9]\d{2}\k<part>\d{4}|\+\d{8,15})(?![\d-])",
}
# Dates from 1901 to 2096: 49 cycles of four years, and as many days as 147 * 487.
FIRST_DAY, LAST_DAY, DAY_PARTS = "1901-01-01", "2096-12-31", (147, 487)
DATE_LAYOUTS = ["yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"]


def _let(value: Column, use) -> Column:
    """Use a value several times that is worked out once."""
    return F.transform(F.array(value), use)[0]


def _draw(secret: Column, *parts: Column) -> Column:
    """A keyed pseudo-random integer of 60 bits for the given parts."""
    text = F.concat_ws("|", secret, *[p.cast("string") for p in parts], secret)
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, domain: Column,
             secret: Column) -> Column:
    """Permute the pair (left, right), each from 0 to below its size, with a Feistel network."""

    def step(pair: Column, turn: Column) -> Column:
        a, b = pair.getField("a"), pair.getField("b")
        return F.when(
            turn % 2 == 0, F.struct(((a + _draw(secret, domain, turn, b)) % left_size).alias("a"), b.alias("b"))
        ).otherwise(F.struct(a.alias("a"), ((b + _draw(secret, domain, turn, a)) % right_size).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("a"), right.alias("b")), step)


def permuted_digits(digits: Column, domain: str, secret: Column) -> Column:
    """Permute a string of 1 to 18 digits among all strings of its length."""
    size = F.length(digits)
    half = F.call_function("div", size, F.lit(2)).cast("int")
    number = lambda part: F.coalesce(part.try_cast("bigint"), F.lit(0).cast("bigint"))
    ten_to = lambda n: F.pow(F.lit(10.0), n).cast("bigint")
    pair = permuted(
        number(F.substr(digits, F.lit(1), half)), number(F.substr(digits, half + 1)),
        ten_to(half), ten_to(size - half), F.concat(F.lit(domain), size.cast("string")), secret,
    )
    padded = lambda field, n: F.lpad(pair.getField(field).cast("string"), n, "0")
    return F.concat(F.when(half > 0, padded("a", half)).otherwise(F.lit("")), padded("b", size - half))


def refilled(template: Column, digits: Column) -> Column:
    """Put ``digits`` in the places of the template's digits."""
    place = lambda i: F.length(F.regexp_replace(F.substr(template, F.lit(1), i + 1), r"\D", ""))
    fill = lambda c, i: F.when(c.between("0", "9"), F.substr(digits, place(i), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(template, ""), fill), "")


def check_digit(payload: Column) -> Column:
    """The Luhn digit that completes a string of digits."""
    size = F.length(payload)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(payload, size - i + 1, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.pmod(-F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add), F.lit(10))


def permuted_card(value: Column, secret: Column) -> Column:
    """Permute a card number among those with a right Luhn digit; null for a number without one."""
    digits = F.regexp_replace(value, r"\D", "")
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    completed = lambda new: F.concat(new, check_digit(new).cast("string"))
    return F.when(
        F.substr(digits, F.length(digits)).cast("int") == check_digit(payload),
        refilled(value, _let(permuted_digits(payload, "number", secret), completed)),
    )


def permuted_social(value: Column, secret: Column) -> Column:
    """Permute a social security number among those that can be given out; null for any other.

    Areas 000, 666 and 900 to 999, group 00 and serial 0000 are never given out.
    """
    area, group, serial = (F.substring(value, at, size).cast("bigint") for at, size in ((1, 3), (5, 2), (8, 4)))
    usable = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = area - F.when(area > 666, 2).otherwise(1)
    pair = permuted(
        place * 99 + group - 1, serial - 1, F.lit(898 * 99).cast("bigint"), F.lit(9999).cast("bigint"), F.lit("social"), secret
    )

    def written(p: Column) -> Column:
        at = F.floor(p.getField("a") / 99)
        parts = [(at + F.when(at >= 665, 2).otherwise(1), 3), (p.getField("a") % 99 + 1, 2), (p.getField("b") + 1, 4)]
        return F.concat_ws("-", *[F.lpad(part.cast("string"), size, "0") for part, size in parts])

    return F.when(usable, _let(pair, written))


def permuted_number(value: Column, secret: Column) -> Column:
    """Permute a card or social security number; null for a number that is neither."""
    return F.when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), permuted_social(value, secret)).otherwise(permuted_card(value, secret))


def permuted_phone(value: Column, secret: Column) -> Column:
    """Permute the digits after a spaced country code."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(value, F.length(code) + 1)
    return F.concat(code, refilled(rest, permuted_digits(F.regexp_replace(rest, r"\D", ""), "phone", secret)))


def permuted_address(value: Column, secret: Column) -> Column:
    """Permute an address of four octets among all of them."""
    octets = F.split(value, r"\.").cast("array<bigint>")
    size = F.lit(1 << 16)
    pair = permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], size, size, F.lit("address"), secret)

    def written(p: Column) -> Column:
        halves = [p.getField("a"), p.getField("b")]
        return F.concat_ws(".", *[x.cast("string") for h in halves for x in (F.shiftright(h, 8), h % 256)])

    return _let(pair, written)


def permuted_date(value: Column, secret: Column) -> Column:
    """Permute a date from 1901 to 2096 in its layout; null for what is no such date.

    A date with slashes is read month first if it can be.
    """
    left, right = DAY_PARTS
    parsed = lambda layout: F.to_date(F.try_to_timestamp(value, F.lit(layout)))

    def moved(day: Column) -> Column:
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        pair = permuted(
            F.floor(number / right), (number % right).cast("bigint"), F.lit(left), F.lit(right), F.lit("date"), secret
        )
        moved_by = lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p.getField("a") * right + p.getField("b")).cast("int"))
        return _let(pair, moved_by)

    return F.coalesce(*[
        F.when(parsed(layout).between(FIRST_DAY, LAST_DAY), F.date_format(moved(parsed(layout)), layout))
        for layout in DATE_LAYOUTS
    ])


def permuted_characters(value: Column, alphabets: list[str], domain: str, secret: Column) -> Column:
    """Permute a string so that each character stays in its alphabet; others keep their place."""
    size = F.length(value)
    half = F.call_function("div", size, F.lit(2)).cast("int")

    def shifted(text: Column, by: Column, turn: Column) -> Column:
        key = F.sha2(F.concat_ws("|", secret, F.lit(domain), size.cast("string"), turn.cast("string"), by, secret), 512)

        def moved(c: Column, i: Column) -> Column:
            step = F.conv(F.substr(key, i % 63 * 2 + 1, F.lit(4)), 16, 10).cast("int")
            return F.coalesce(*[
                F.when(F.instr(F.lit(a), c) > 0, F.substr(F.lit(a), (F.instr(F.lit(a), c) - 1 + step) % len(a) + 1, F.lit(1)))
                for a in alphabets
            ], c)

        return F.array_join(F.transform(F.split(text, ""), moved), "")

    def step(pair: Column, turn: Column) -> Column:
        a, b = pair.getField("a"), pair.getField("b")
        return F.when(turn % 2 == 0, F.struct(shifted(a, b, turn).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), shifted(b, a, turn).alias("b"))
        )

    start = F.struct(F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1).alias("b"))
    ends = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)
    return F.concat(ends.getField("a"), ends.getField("b"))


def pseudonym(value: Column, secret: Column) -> Column:
    """A struct of the ``kind`` of a found value and what stands for it (``pseudonym``)."""
    whole = {kind: "^(?:" + pattern.replace(_KEY_BEFORE, "") + ")$" for kind, pattern in PATTERNS.items()}
    name = F.substring_index(value, "@", 1)
    made = {
        "mail": F.concat(
            permuted_characters(name, LETTERS, "mail", secret), F.substr(value, F.length(name) + 1)
        ),
        "date": permuted_date(value, secret),
        "address": permuted_address(value, secret),
        "phone": permuted_phone(value, secret),
        "number": permuted_number(value, secret),
        "secret": permuted_characters(value, HEX, "secret", secret),
    }
    result = F.lit(None)
    for kind in reversed(made):
        result = F.when(value.rlike(whole[kind]), F.struct(F.lit(kind).alias("kind"), made[kind].alias("pseudonym"))).otherwise(result)
    return result


def with_pseudonyms(df: DataFrame, secret: str, text: str = "text", findings: str | None = None) -> DataFrame:
    """Replace personal data in whole texts by pseudonyms of the same format.

    Found are mail addresses (the name before the at sign is replaced), phone
    numbers, card numbers, social security numbers, IPv4 addresses, dates and
    hexadecimal keys in assignments.  What looks like a date but is none from 1901 to
    2096 stays, and so do long numbers without a right Luhn digit and social security
    numbers that are never given out.  ``findings`` names a column to add: an array of kind
    and pseudonym for each replaced value, in order.

    Null and empty texts stay as they are, with no findings, as do all other
    columns and repeated rows.  The secret is part of the query plan, so keep plans
    and event logs as safe as the secret.
    """
    pattern = "|".join(PATTERNS.values())
    body = column(text)
    listed = F.transform(
        F.regexp_extract_all(body, F.lit(pattern), F.lit(0)),
        lambda value: F.coalesce(
            F.transform(F.array(pseudonym(value, F.lit(secret))), lambda p: F.when(p.getField("pseudonym").isNotNull(), p))[0],
            F.struct(F.lit(None).cast("string").alias("kind"), value.alias("pseudonym")),
        ),
    )

    def reported(f: Column) -> Column:
        return F.struct(f.getField("kind").alias("kind"), F.ltrim(f.getField("pseudonym"), F.lit("\"'")).alias("pseudonym"))

    def woven(found: Column) -> Column:
        between = F.split(body, pattern, -1)
        parts = F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b.getField("pseudonym"), F.lit(""))))
        return F.struct(
            F.array_join(parts, "").alias("text"),
            F.transform(F.filter(found, lambda f: f.getField("kind").isNotNull()), reported).alias("found"),
        )

    none = F.array().cast("array<struct<kind:string,pseudonym:string>>")
    done = F.when(body.rlike(r"[\d@]"), _let(listed, woven)).otherwise(F.struct(body.alias("text"), none.alias("found")))
    # A generator works the texts out once, however many columns are read from it.
    worked = df.select(*[column(c) for c in df.columns], F.inline(F.array(F.struct(done.alias(_DONE)))))
    results = {text: column(_DONE).getField("text")}
    if findings:
        results[findings] = column(_DONE).getField("found")
    out = [results.pop(c).alias(c) if c == text else column(c) for c in df.columns if c != findings]
    return worked.select(*out, *[value.alias(name) for name, value in results.items()])


def documents_with_pseudonyms(df: DataFrame, secret: str) -> DataFrame:
    """Each document's text with pseudonyms, and the kinds of what was replaced, in order."""
    found = with_pseudonyms(df.select("doc_id", "text"), secret, findings="found")
    return found.select("doc_id", "text", F.col("found.kind").alias("replaced"))
