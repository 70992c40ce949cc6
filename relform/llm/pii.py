"""Replace personal numbers, dates and addresses in texts by pseudonyms of the same format.

Each value found is checked first (check digits, calendar, octet range) and then mapped by a
keyed Feistel permutation onto another valid value of its format: card numbers keep a right
check digit, dates stay dates, addresses keep their domain.  The mapping is one to one and
does not depend on the document, so equal values stay linked across documents, in whatever
notation they are written, and different values stay apart.  Without the key the original
cannot be told from the pseudonym.

Everything is a Spark SQL expression on one row; no data moves between tasks.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.tables import read

KEY_VARIABLE = "RELFORM_PSEUDONYM_KEY"
"""Environment variable that holds the secret key of jobs that are not given one."""

KEY = "change-me"
"""Used where no key is set, with a warning: anyone who knows the key can undo the mapping."""

ROUNDS = 8
"""Feistel rounds; an even number, so that both halves end where they began."""

IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
"""Countries by the length of their IBANs, which tells an IBAN from the words after it."""

PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\1[0-9]{4})(?![0-9]|[./-][0-9])",
    "iban": r"(?<![A-Z0-9])(?:" + "|".join(
        rf"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_COUNTRIES.items()
    ) + r")(?![A-Z0-9])",
    "key": r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]{32})(?<=(?:token|secret|key|TOKEN|SECRET|KEY)\s{0,2}[=:]\s{0,2}[\"']?)"
    r"(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{1,7}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}

_GAP = r"(?:[ .-]?\(|\)[ .-]?|[ .-])?"
_DIGITS_AFTER_CODE = {
    8: "45|47|65|216|356|357|370|371|852", 9: "27|31|33|34|41|48|56|61|212|351|380|420|421", 10: "1|7|30|44|52|90|91",
}
"""Country codes by the length of the numbers that follow them, where a country has one length."""

COMPLETE_PHONES = (
    r"(?<![0-9+])\+(?:" + "|".join(
        rf"(?:{codes})(?: ?\(0\))?(?:{_GAP}[0-9]){{{n}}}" for n, codes in _DIGITS_AFTER_CODE.items()
    ) + r")(?![0-9])",
    r"(?:(?<![0-9+])\+[0-9]{1,3}[ .-]?|(?<![0-9]))(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
    r"(?<![0-9+])\+[0-9]{1,3}[ .-][0-9]{1,2}[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
    r"(?<![0-9])0[0-9](?:[ .-][0-9]{2}){4}(?![0-9])",
    r"(?:(?<![0-9+])\+[0-9]{1,3}[ .-]?|(?<![0-9]))\((?:0[0-9]{1,4}|[0-9]{2,3})\)[ ./-]?[0-9]{5,8}(?:-[0-9]{1,4})?(?![0-9])",
    r"(?<![0-9+])\+[0-9]{1,3}[ .-](?:\(0\) ?)?[0-9]{1,5}[ ./-][0-9]{5,9}(?:-[0-9]{1,4})?(?![0-9])",
    r"(?<![0-9+-])0[0-9]{1,4}[ /-][0-9]{5,8}(?:-[0-9]{1,4})?(?![0-9])",
)
"""Layouts that show where a phone number ends, whatever digits follow."""


def _other_phones() -> str:
    """Nine to fifteen digits in groups, up to where another value starts."""
    others = "|".join([*(PATTERNS[k] for k in ("email", "ip", "date", "card", "ssn")), *COMPLETE_PHONES])
    # A long group is the last one; a single digit is an area right after the country code.
    size = r"[0-9]{2,8}(?![0-9])|(?<=\+[0-9]{1,3}[ .-])[0-9][ .-]"
    group = rf"(?<![0-9]{{6}})[ .-](?!{others})(?={size})"
    gap = rf"(?:(?<=\+[0-9]{{1,3}})[ .-]?\(|(?<=\([0-9]{{1,4}})\)(?:{group})?|{group})?"
    start = r"(?:(?<![0-9+])\+|(?<![0-9])(?=\(?[0-9]{2,4}\)?[ .-][0-9]{2,4}[ .-])\(?)"
    return rf"{start}[0-9](?:{gap}[0-9]){{8,14}}(?![0-9])"


PATTERNS["phone"] = "|".join([*COMPLETE_PHONES, _other_phones()])
"""What a value of each kind looks like; where two fit, the first counts."""

FIRST_DAY, DAYS_SIDE = "1900-01-01", 270
"""Dates are permuted among the 270 * 270 days from 1900 to August 2099."""


def _digest(key: Column, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), half.cast("string")).cast("binary"), 512)


def _number(hexadecimal: Column) -> Column:
    return F.conv(hexadecimal, 16, 10).cast("long")


def _feistel(left: Column, right: Column, mix) -> Column:
    """``ROUNDS`` turns of (left, right) -> (right, left mixed with a digest of right)."""
    start = F.struct(left.alias("left"), right.alias("right"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, turn: F.struct(s["right"].alias("left"), mix(s["left"], s["right"], turn).alias("right")),
    )


def permute_number(left: Column, right: Column, side: int, kind: str, key: Column) -> Column:
    """Permute pairs of whole numbers below ``side``; gives ``left`` and ``right``."""
    mix = lambda a, b, turn: F.pmod(a + _number(F.substring(_digest(key, kind, turn, b), 1, 12)), F.lit(side).cast("long"))
    return _feistel(left.cast("long"), right.cast("long"), mix)


def permute_characters(value: Column, kind: str, key: Column, letters: int = 26, any_length: bool = False) -> Column:
    """Permute strings of a length (up to 64 unless ``any_length``): digits stay digits, letters stay letters of their case
    (the first ``letters`` of the alphabet), other characters stay as they are."""

    def shifted(c: Column, by: Column) -> Column:
        turn = lambda first, n: F.char(F.pmod(F.ascii(c) - ord(first) + by, F.lit(n)) + ord(first))
        return (
            F.when(c.between("0", "9"), turn("0", 10)).when(c.between("a", "z"), turn("a", letters))
            .when(c.between("A", "Z"), turn("A", letters)).otherwise(c)
        )

    def mix(a: Column, b: Column, turn: Column) -> Column:
        # The digest is part of the folded array's elements, so it is computed once a turn.
        digest = F.array(_digest(key, kind, turn, b))
        if any_length:
            # A digest shifts 32 characters; longer halves take one more for each 32.
            more = F.transform(F.sequence(F.lit(0), F.floor(F.length(a) / 32).cast("int")), lambda i: _digest(key, kind, turn, F.concat_ws("|", b, i.cast("string"))))
            digest = F.array(F.array_join(more, ""))
        return F.array_join(F.flatten(F.transform(digest, lambda d: F.transform(
            F.split(a, ""), lambda c, i: shifted(c, _number(F.substr(d, i * 4 + 1, F.lit(4))))
        ))), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    done = _feistel(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1, F.length(value)), mix)
    return F.transform(F.array(done), lambda s: F.concat(s["left"], s["right"]))[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _fill(layout: Column, characters: Column, taken: str) -> Column:
    """``layout`` with its characters of the class ``taken`` replaced, in order, by ``characters``."""
    return F.array_join(F.transform(F.array(characters), lambda new: F.array_join(F.transform(
        F.split(layout, ""), lambda c, i: F.when(
            c.rlike(taken), F.substr(new, F.length(F.regexp_replace(F.substr(layout, F.lit(1), i + 1), f"[^{taken[1:]}", "")), F.lit(1))
        ).otherwise(c)
    ), "")), "")


def check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` followed by it pass the Luhn test."""
    doubled = lambda c, i: F.when(
        (F.length(payload) - i) % 2 == 1, (c * 2).cast("int") - F.when(c >= 5, 9).otherwise(0)
    ).otherwise(c)
    values = F.transform(F.filter(F.split(payload, ""), lambda c: c != ""), lambda c, i: doubled(c.cast("int"), i))
    return F.pmod(-F.aggregate(values, F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string")


def _iban_remainder(iban: Column) -> Column:
    """The number an IBAN stands for (first four characters last, A = 10), modulo 97."""
    moved = F.concat(F.substr(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), lambda a, c: F.when(
        c.between("0", "9"), (a * 10 + F.ascii(c) - 48) % 97
    ).otherwise((a * 100 + F.ascii(c) - 55) % 97))


def _card(found: Column, key: Column) -> Column:
    digits = _digits(found)
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new = F.transform(F.array(permute_characters(payload, "card", key)), lambda p: F.concat(p, check_digit(p)))[0]
    return F.when(check_digit(payload) == F.right(digits, F.lit(1)), _fill(found, new, "[0-9]")).otherwise(found)


def _iban(found: Column, key: Column) -> Column:
    plain = F.replace(found, F.lit(" "), F.lit(""))
    country = F.substring(plain, 1, 2)
    account = permute_characters(F.substr(plain, F.lit(5), F.length(plain)), "iban", key)
    new = F.transform(F.array(account), lambda a: F.concat(
        country, F.lpad((98 - _iban_remainder(F.concat(country, F.lit("00"), a))).cast("string"), 2, "0"), a
    ))[0]
    return F.when(_iban_remainder(plain) == 1, _fill(found, new, "[0-9A-Z]")).otherwise(found)


def _ip(found: Column, key: Column) -> Column:
    octet = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))
    new = permute_number(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], 1 << 16, "ip", key)
    shown = F.transform(F.array(new), lambda n: F.concat_ws(".", *(
        F.shiftright(n[half], by).bitwiseAND(F.lit(255)).cast("string") for half in ("left", "right") for by in (8, 0)
    )))[0]
    return F.when(F.forall(octet, lambda o: o < 256), shown).otherwise(found)


def _date(found: Column, key: Column) -> Column:
    """Day first where that is a date, else month first."""
    layouts = ["yyyy-MM-dd", "dd.MM.yyyy", "MM.dd.yyyy", "dd/MM/yyyy", "MM/dd/yyyy"]
    shown = found
    for layout in reversed(layouts):
        day = F.datediff(F.try_to_date(found, layout), F.lit(FIRST_DAY).cast("date"))
        new = permute_number(F.floor(day / DAYS_SIDE), day % DAYS_SIDE, DAYS_SIDE, "date", key)
        other = F.transform(F.array(new), lambda n: F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), (n["left"] * DAYS_SIDE + n["right"]).cast("int")), layout
        ))[0]
        shown = F.when(day.between(0, DAYS_SIDE**2 - 1), other).otherwise(shown)
    return shown


def _phone(found: Column, key: Column) -> Column:
    """The last nine digits change; so a number is linked with and without its country code."""
    digits = _digits(found)
    kept = F.substr(digits, F.lit(1), F.length(digits) - 9)
    new = F.concat(kept, permute_characters(F.right(digits, F.lit(9)), "phone", key))
    return F.when(F.length(digits).between(9, 15), _fill(found, new, "[0-9]")).otherwise(found)


def pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of one value, or the value itself where it fails its check."""
    local = F.substring_index(found, "@", 1)
    is_a = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(F.contains(found, F.lit("@")), F.concat(
            permute_characters(F.lower(local), "email", key), F.substr(found, F.length(local) + 1, F.length(found))
        ))
        .when(is_a("ip"), _ip(found, key))
        .when(is_a("date"), _date(found, key))
        .when(is_a("iban"), _iban(found, key))
        .when(found.rlike("^[0-9A-Fa-f]{32,}$"), permute_characters(found, "key", key, letters=6, any_length=True))
        .when(is_a("card"), _card(found, key))
        .when(is_a("ssn"), _fill(found, permute_characters(_digits(found), "ssn", key), "[0-9]"))
        .otherwise(_phone(found, key))
    )


def secret_key() -> str:
    """The key from the environment, or the public one with a warning."""
    if KEY_VARIABLE not in os.environ:
        warnings.warn(f"{KEY_VARIABLE} is not set: pseudonyms made with the public key can be undone by anyone")
    return os.environ.get(KEY_VARIABLE, KEY)


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = "values_replaced") -> DataFrame:
    """``docs`` with the values in its text column replaced, and ``count_column`` (long), the number
    of values replaced, unless it is None.

    All rows and the other columns stay as they are; an input column with the name of
    ``count_column`` is replaced.  A NULL text stays NULL with 0 values replaced, and so
    does a text without personal values.
    """
    pattern = F.lit("|".join(f"(?:{p})" for p in PATTERNS.values()).replace(r"\1", r"[./]"))
    secret = F.lit(key)
    text = F.col("row")[text_column]
    candidate = text.rlike("[0-9@]")
    found = F.when(candidate, F.regexp_extract_all(text, pattern, F.lit(0)))
    marked = docs.select(F.struct("*").alias("row")).withColumn("found", found)
    marked = marked.withColumn("new", F.when(F.size("found") > 0, F.transform("found", lambda v: pseudonym(v, secret))))
    # Splitting by the pattern leaves one part more than there are values.
    parts = F.zip_with(F.split(text, pattern, -1), "new", lambda part, v: F.concat(part, F.coalesce(v, F.lit(""))))
    rebuilt = F.array_join(parts, "")
    changed = F.aggregate(
        F.zip_with("found", "new", lambda a, b: (a != b).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b
    )
    columns = [c for c in docs.columns if count_column is None or c.lower() != count_column.lower()]
    count = [F.coalesce(F.when(F.col("new").isNotNull(), changed), F.lit(0).cast("long")).alias(count_column)] if count_column else []
    return marked.select(*(
        F.when(F.col("new").isNotNull(), rebuilt).otherwise(text).alias(c) if c == text_column else F.col("row")[c].alias(c)
        for c in columns
    ), *count)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced by linked pseudonyms."""
    return pseudonymize(read(spark, folder, "documents"), secret_key())
