"""Format-preserving pseudonyms for personal data in texts, as column expressions.

A keyed Feistel network permutes each value within its format: a card number gives a
valid card number, a date a date. Equal values get equal pseudonyms in every document,
so they stay linked, and different values of one format never meet. Numbers that fail
their check (Luhn digit, ISO 7064, octet or calendar ranges) are no personal data and stay.

Handled are card numbers, IBANs (also in groups of four), US social security numbers,
phone numbers (international, North American, and national ones with a leading 0 whose
area code stands apart; a bare run of digits may be any number and stays), IPv4 addresses, dates (``2024-12-31``, ``31.12.2024``, ``31/12/2024``; 1900 to
2079), the local part of e-mail addresses, and credentials (``password=...``, access keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 10
_VALUES = "_personal_values"

_CARD = r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|3\d{3}[ -]\d{6}[ -]\d{5}"
# Countries by the length of their IBANs, which tells where one in groups of four ends.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_GROUPED_IBAN = "|".join(
    rf"(?:{countries})\d{{2}}(?: [A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" [A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, countries in _IBAN_COUNTRIES.items()
)
_IBAN = rf"[A-Z]{{2}}\d{{2}}[A-Z0-9]{{11,30}}|{_GROUPED_IBAN}"
_SSN = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"
_PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
# Three numbers with only spaces between them are a phone number if no other number is next to them.
_AMERICAN = r"(?:1[ .-])?(?:\([2-9]\d{2}\) ?\d{3}[ .-]\d{4}|[2-9]\d{2}-\d{3}-\d{4}|[2-9]\d{2}\.\d{3}\.\d{4}|(?<!\d )[2-9]\d{2} [2-9]\d{2} \d{4}(?! \d))"
_AREA = r"(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}[ /-])"
_TRUNK = rf"{_AREA}(?:\d{{5,8}}|\d{{3,4}}[ -]\d{{3,4}}|\d{{3}}[ -]\d{{2}}[ -]\d{{2}})|0[1-9](?:[ .-]\d{{2}}){{4}}"
_NATIONAL = rf"(?<!\d[.-])(?:{_AMERICAN}|{_TRUNK})(?![.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_DATE = r"(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d|\d\d/\d\d/(?:19|20)\d\d"
_EMAIL = r"[\p{L}\p{N}._%+-]{1,254}+@(?:[A-Za-z0-9-]+\.){1,127}[A-Za-z]{2,}"  # a domain has at most 127 labels
_SECRET = r"""(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}["']?(?=[A-Za-z_/+-]*\d)[A-Za-z0-9_/+-]{8,}"""
_ACCESS_KEY = r"(?:AKIA|ASIA)[A-Z0-9]{16}"
# Calling codes of one and two digits; all others have three.
_CALLING_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_EDGE = r"(?![\p{L}\p{N}_])"
PERSONAL = rf"(?<![\p{{L}}\p{{N}}_])(?:(?:{_CARD}|{_EMAIL}|{_SECRET}|{_ACCESS_KEY}|{_IBAN}|{_SSN}|{_IPV4}|{_DATE}|{_NATIONAL}){_EDGE}|{_PHONE}(?!\d))"


def pseudonymize(docs: DataFrame, key: str, text: str = "text", *, replaced: str | None = None) -> DataFrame:
    """``docs`` with every personal value in column ``text`` replaced by its pseudonym.

    ``key`` is the secret of the permutation. ``replaced`` names a column to add with the
    number of values found. Everything else, rows and columns, stays as it is: null and
    empty texts too (with 0 values found). An added name that exists is overwritten.
    An empty table stays empty.
    """
    names = [*docs.columns, *([replaced] if replaced and replaced not in docs.columns else [])]
    # Every format has a digit or an @: most texts are settled by one quick look.
    values = F.when(F.col(text).rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    found = docs.withColumn(_VALUES, values)
    # Each value goes before the text that follows it; nothing goes before the first text.
    values = F.concat(F.array(F.lit("")), F.col(_VALUES))
    named = F.array_join(F.zip_with(values, F.split(text, PERSONAL, -1), lambda value, after: F.concat(_pseudonym(value, key), after)), "")
    some = F.size(_VALUES) > 0
    columns = {text: F.when(some, named).otherwise(F.col(text))}
    if replaced:
        columns[replaced] = F.when(some, F.size(_VALUES)).otherwise(0)
    return found.withColumns(columns).select(*(F.col(f"`{n}`") for n in names))


def _is(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def _pseudonym(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    compact = F.replace(value, F.lit(" "), F.lit(""))
    head = F.regexp_extract(value, r"(?s)^(.*[=:]\s*[\"']?)", 1)
    country = F.regexp_extract(digits, _CALLING_CODE, 0)
    return (
        F.when(value == "", value)
        .when(_is(value, _EMAIL), F.concat(_permuted(_in_ascii(F.substring_index(value, "@", 1)), key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(_is(value, _SECRET), F.concat(head, _permuted(_after(value, head), key)))
        .when(_is(value, _ACCESS_KEY), F.concat(F.substring(value, 1, 4), _permuted(F.substring(value, 5, 16), key)))
        .when(_is(value, _PHONE), _spaced(value, F.concat(country, _permuted(_after(digits, country), key))))
        .when(_is(value, _SSN), _social_security(digits, key))
        .when(_is(value, _IPV4), _address(value, key))
        .when(_is(value, _DATE), F.coalesce(_date(value, "yyyy-MM-dd", key), _date(value, "dd.MM.yyyy", key), _date(value, "dd/MM/yyyy", key), value))
        .when(_is(value, _CARD), F.when(F.call_function("luhn_check", digits) & digits.rlike("^(?:[3-6]|2[2-7])"), _card(value, digits, key)).otherwise(value))
        .when(_is(value, _IBAN), F.when(_rest_97(F.concat(_after(compact, F.lit("1234")), F.substring(compact, 1, 4))) == 1, _spaced(value, _iban(compact, key))).otherwise(value))
        .when(_is(value, _NATIONAL), _spaced(value, _national_phone(digits, key)))
        .otherwise(value)
    )


def _in_ascii(name: Column) -> Column:
    """Other characters as the letter u and their hexadecimal number, so that none of them stays."""
    spelled = F.transform(F.split(name, ""), lambda c: F.when(F.ascii(c) > 127, F.concat(F.lit("u"), F.lower(F.hex(F.ascii(c))))).otherwise(c))
    return F.when(name.rlike(r"[^\x00-\x7F]"), F.array_join(spelled, "")).otherwise(name)


def _after(value: Column, head: Column) -> Column:
    return F.substr(value, F.length(head) + 1)


def _permuted(value: Column, key: str) -> Column:
    """Permute the ASCII letters and digits of a string, each within its kind.

    The halves take turns: each character of one is moved by a keyed digest of the other."""

    def moved(half: Column, other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), turn, other), 512)

        def move(character: Column, i: Column) -> Column:
            by = F.conv(F.substr(digest, F.pmod(i, F.lit(32)) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            at = F.ascii(character)
            within = lambda first, size: F.char(F.lit(first) + F.pmod(at - first + by, F.lit(size)))
            return F.when(at.between(48, 57), within(48, 10)).when(at.between(97, 122), within(97, 26)).when(at.between(65, 90), within(65, 26)).otherwise(character)

        return F.array_join(F.transform(F.split(half, ""), move), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))
    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(turns, halves, lambda s, turn: F.struct(s["b"].alias("a"), moved(s["a"], s["b"], turn).alias("b")), lambda s: F.concat(s["a"], s["b"]))


def _permuted_pair(a: Column, b: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """Permute the pairs (a, b) with 0 <= a < sizes[0] and 0 <= b < sizes[1]."""

    def digest(turn: Column, other: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, other), 256), 1, 14), 16, 10).cast("long")

    def step(s: Column, turn: Column) -> Column:
        first = F.pmod(s["a"] + F.pmod(digest(turn, s["b"]), F.lit(sizes[0])), F.lit(sizes[0]))
        second = F.pmod(s["b"] + F.pmod(digest(turn, s["a"]), F.lit(sizes[1])), F.lit(sizes[1]))
        odd = turn % 2 == 1
        return F.struct(F.when(odd, first).otherwise(s["a"]).alias("a"), F.when(odd, s["b"]).otherwise(second).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")), step)


def _address(value: Column, key: str) -> Column:
    octet = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    pair = _permuted_pair(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], (1 << 16, 1 << 16), key, "ipv4")
    parts = F.array(pair["a"], pair["b"])
    return F.array_join(F.transform(parts, lambda x: F.concat_ws(".", F.floor(x / 256).cast("string"), (x % 256).cast("string"))), ".")


def _date(value: Column, pattern: str, key: str) -> Column:
    """The day's number from 1900-01-01, one of 65,536 up to 2079, is permuted."""
    day = F.date_diff(F.try_to_date(value, pattern), F.lit("1900-01-01").cast("date"))
    pair = _permuted_pair(F.floor(day / 256), day % 256, (256, 256), key, "date")
    moved = F.date_add(F.lit("1900-01-01").cast("date"), (pair["a"] * 256 + pair["b"]).cast("int"))
    return F.when(day.between(0, 65535), F.date_format(moved, pattern))


def _social_security(digits: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = F.substring(digits, 1, 3).cast("int"), F.substring(digits, 4, 2).cast("int"), F.substring(digits, 6, 4).cast("int")
    pair = _permuted_pair((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1, serial - 1, (898 * 99, 9999), key, "ssn")
    return F.transform(F.array(pair), lambda p: F.concat_ws(
        "-",
        F.lpad((F.floor(p["a"] / 99) + F.when(p["a"] >= 665 * 99, 2).otherwise(1)).cast("string"), 3, "0"),
        F.lpad((p["a"] % 99 + 1).cast("string"), 2, "0"), F.lpad((p["b"] + 1).cast("string"), 4, "0"),
    ))[0]


def _card(value: Column, digits: Column, key: str) -> Column:
    """The first digit, the card's network, stays; the last is the new check digit."""
    inner = F.concat(F.substring(digits, 1, 1), _permuted(F.substr(digits, F.lit(2), F.length(digits) - 2), key))
    checked = F.transform(F.array(inner), lambda body: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), lambda number: F.call_function("luhn_check", number))[0])[0]
    return _spaced(value, checked)


def _national_phone(digits: Column, key: str) -> Column:
    """The trunk or country prefix and the first digit of the area code stay."""
    head = F.when(digits.startswith("0"), 2).otherwise(F.length(digits) - 9)
    return F.concat(F.substr(digits, F.lit(1), head), _permuted(F.substr(digits, head + 1), key))


def _spaced(value: Column, characters: Column) -> Column:
    """``characters`` in the places of the digits and capitals of ``value``, whose separators stay."""
    return F.aggregate(
        F.split(value, ""), F.struct(F.lit("").alias("done"), characters.alias("left")),
        lambda s, c: F.when(c.rlike("[0-9A-Z]"), F.struct(F.concat(s["done"], F.substring(s["left"], 1, 1)).alias("done"), F.substr(s["left"], F.lit(2)).alias("left"))).otherwise(
            F.struct(F.concat(s["done"], c).alias("done"), s["left"].alias("left"))),
        lambda s: s["done"],
    )


def _rest_97(value: Column) -> Column:
    """The remainder by 97 of the number in which A to Z read as 10 to 35."""
    return F.aggregate(F.split(value, ""), F.lit(0), lambda rest, c: F.when(F.ascii(c) >= 65, (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97))


def _iban(value: Column, key: str) -> Column:
    country = F.substring(value, 1, 2)
    return F.transform(F.array(_permuted(F.substr(value, F.lit(5)), key)), lambda account: F.concat(
        country, F.lpad((98 - _rest_97(F.concat(account, country, F.lit("00")))).cast("string"), 2, "0"), account))[0]
