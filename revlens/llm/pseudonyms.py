"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Every value that passes its check (the check digits of a card number or IBAN, an
address's octets, a date's calendar) is permuted under a key by a Feistel network over the
values of its own format.  Equal values get equal pseudonyms in every document, however
their digits are grouped; different values stay different, and a pseudonym passes the same
check.  The key is a literal of the query, so it can be read in its plan and event log.

Covered are:

* e-mail addresses (the part before the @) and IPv4 addresses;
* dates as 2020-12-31, 31.12.2020 and 12/31/2020;
* social security numbers as 123-45-6789, issued or not, and card numbers of 13 to 19 digits;
* phone numbers with a plus sign and 8 to 15 digits in any grouping, and those
  of ten digits grouped 3-3-4 without one; other national forms are not found;
* IBANs of the countries in ``IBAN_LENGTHS``, in one piece or in groups.

Where a country's phone numbers have no fixed length here, digits that follow a
number after a space count as part of it, up to 15.

Only DataFrame functions are used, row by row, without a shuffle.  Null texts
stay null; a text without such values is returned as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])"
ISO_DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
DOTTED_DATE = r"(?<![0-9.])[0-9]{2}\.[0-9]{2}\.[0-9]{4}(?!\.?[0-9])"
SLASHED_DATE = r"(?<![0-9/])[0-9]{2}/[0-9]{2}/[0-9]{4}(?![0-9/])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])"

#: Signs between the digits of an international phone number.
GAP = r"[ \u00A0\u202F./()-]{0,3}"
#: A date or card number after a phone number is not part of it.
NO_OTHER = (
    r"(?![ \u00A0](?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-9]{2}[./][0-9]{2}[./][0-9]{4}|(?:[0-9]{4}[ -]?){4})(?![0-9]))"
)
#: North American, French and Spanish numbers have a fixed length.
INTERNATIONAL = (
    rf"(?<![0-9+])\+(?:1(?:{GAP}[0-9]){{10}}|3[34](?:{GAP}\(0\))?(?:{GAP}[0-9]){{9}}"
    rf"|[1-9](?:{NO_OTHER}{GAP}[0-9]){{7,14}})(?![0-9])"
)

#: Calling codes of countries have one digit, two as listed, or else three.
COUNTRY_CODE = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

#: Countries by the length of their IBANs.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ibans = "|".join(
    rf"(?:{countries.replace(' ', '|')})(?:0[2-9]|[1-8][0-9]|9[0-8])(?:[ \u00A0-]?[0-9A-Z]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
IBAN = rf"(?<![0-9A-Za-z])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ibans})(?![0-9A-Za-z])"
ANY = "|".join((EMAIL, ADDRESS, ISO_DATE, DOTTED_DATE, SLASHED_DATE, SOCIAL, IBAN, CARD, INTERNATIONAL, PHONE))

#: Dates from 1900-01-01 to 2099-12-31: 73,049 days, which is 17 times 4,297.
FIRST_DATE = "1900-01-01"
DATE_PARTS = (17, 4297)


def _digest(key: str, step: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), other.cast("string")).cast("binary"), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")


def _shifted(text: Column, digest: Column) -> Column:
    """Each letter and digit moved within its own class by one byte of the digest."""

    def moved(place: Column) -> Column:
        char = F.substr(text, place, F.lit(1))
        code = F.ascii(char)
        step = F.conv(F.substr(digest, F.pmod(place - 1, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        turned = lambda first, size: F.char(F.lit(first) + F.pmod(code - first + step, F.lit(size)))
        return (
            F.when(char.between("0", "9"), turned(48, 10))
            .when(char.between("a", "z"), turned(97, 26))
            .when(char.between("A", "Z"), turned(65, 26))
            .otherwise(char)
        )

    places = F.sequence(F.lit(1), F.char_length(text))
    return F.when(F.char_length(text) == 0, F.lit("")).otherwise(F.array_join(F.transform(places, moved), ""))


def permute_text(text: Column, key: str) -> Column:
    """A keyed permutation of all texts with the same pattern of digits, letters and other signs."""
    middle = F.floor(F.char_length(text) / 2).cast("int")
    halves = F.struct(
        F.substr(text, F.lit(1), middle).alias("left"), F.substr(text, middle + 1).alias("right")
    )
    mixed = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        halves,
        lambda pair, step: F.struct(
            pair["right"].alias("left"), _shifted(pair["left"], _digest(key, step, pair["right"])).alias("right")
        ),
    )
    return F.concat(mixed["left"], mixed["right"])


def permute_number(number: Column, parts: tuple[int, int], key: str) -> Column:
    """A keyed permutation of the numbers below the product of ``parts``."""
    high, low = parts
    pair = F.struct(F.floor(number / low).cast("bigint").alias("high"), F.pmod(number, F.lit(low)).cast("bigint").alias("low"))

    def mix(state: Column, step: Column) -> Column:
        moved = F.pmod(state["high"] + _number(_digest(key, step, state["low"])), F.lit(high))
        return F.struct(moved.alias("high"), state["low"].alias("low"))

    def mix_low(state: Column, step: Column) -> Column:
        moved = F.pmod(state["low"] + _number(_digest(key, -step, state["high"])), F.lit(low))
        return F.struct(state["high"].alias("high"), moved.alias("low"))

    steps = F.sequence(F.lit(1), F.lit(2 * ROUNDS))
    mixed = F.aggregate(
        steps, pair, lambda state, step: F.when(step % 2 == 1, mix(state, step)).otherwise(mix_low(state, step))
    )
    return mixed["high"] * low + mixed["low"]


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.")
    number = sum((F.get(octets, F.lit(i)).cast("bigint") * (1 << 24 - 8 * i) for i in range(4)), F.lit(0).cast("bigint"))
    mixed = F.array(permute_number(number, (1 << 16, 1 << 16), key))
    parts = F.transform(mixed, lambda n: F.concat_ws(".", *[F.pmod(F.floor(n / (1 << 24 - 8 * i)), F.lit(256)) for i in range(4)]))
    return F.get(parts, F.lit(0))


def _date(value: Column, pattern: str, key: str) -> Column:
    """The permuted date, or the value itself if no such day exists in the range."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DATE).cast("date"))
    mixed = F.date_add(F.lit(FIRST_DATE).cast("date"), permute_number(day, DATE_PARTS, key).cast("int"))
    return F.when(day.between(0, DATE_PARTS[0] * DATE_PARTS[1] - 1), F.date_format(mixed, pattern)).otherwise(value)


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Z]", "")


def _regrouped(bare: Column, value: Column) -> Column:
    """``bare`` with the signs between its digits and letters that ``value`` has."""
    fill = lambda state, char: F.when(
        char.rlike("[0-9A-Z]"),
        F.struct(F.concat(state["done"], F.substring(state["rest"], 1, 1)).alias("done"), F.substr(state["rest"], F.lit(2)).alias("rest")),
    ).otherwise(F.struct(F.concat(state["done"], char).alias("done"), state["rest"].alias("rest")))
    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("done"), bare.alias("rest")), fill)["done"]


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the check digit that fits them."""
    digits = _bare(value)
    body = F.array(permute_text(F.substr(digits, F.lit(1), F.char_length(digits) - 1), key))
    fitted = F.transform(
        body,
        lambda b: F.concat(
            b,
            F.get(
                F.filter(
                    F.sequence(F.lit(0), F.lit(9)),
                    lambda last: F.call_function("luhn_check", F.concat(b, last.cast("string"))),
                ),
                F.lit(0),
            ).cast("string"),
        ),
    )
    return F.when(F.call_function("luhn_check", digits), _regrouped(F.get(fitted, F.lit(0)), value)).otherwise(value)


def _remainder(text: Column) -> Column:
    """The number that digits and letters (A is 10, Z is 35) spell, modulo 97."""

    def read(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substr(text, place, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(text)), F.lit(0), read)


def _iban(value: Column, key: str) -> Column:
    """The country stays, the account is permuted, and the check digits are those that fit it."""
    bare = _bare(value)
    country, check, account = F.substring(bare, 1, 2), F.substring(bare, 3, 2), F.substr(bare, F.lit(5))
    fitted = F.transform(
        F.array(permute_text(account, key)),
        lambda a: F.concat(country, F.lpad((98 - _remainder(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"), a),
    )
    return F.when(_remainder(F.concat(account, country, check)) == 1, _regrouped(F.get(fitted, F.lit(0)), value)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays; so does a (0), which is only dialled within the country."""
    shown = F.replace(value, F.lit("(0)"), F.lit("\u0001"))
    bare = _bare(shown)
    country = F.when(value.startswith("+"), F.regexp_extract(bare, COUNTRY_CODE, 0)).otherwise("")
    mixed = F.concat(country, permute_text(F.substr(bare, F.char_length(country) + 1), key))
    return F.replace(_regrouped(mixed, shown), F.lit("\u0001"), F.lit("(0)"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``ANY``; values that fail their check stay."""
    is_all = lambda pattern: value.rlike(f"^(?:{pattern})$")
    local = F.regexp_extract(value, "^[^@]+", 0)
    return (
        F.when(value.contains("@"), F.concat(permute_text(local, key), F.substr(value, F.char_length(local) + 1)))
        .when(is_all(ADDRESS), _address(value, key))
        .when(is_all(ISO_DATE), _date(value, "yyyy-MM-dd", key))
        .when(is_all(DOTTED_DATE), _date(value, "dd.MM.yyyy", key))
        .when(is_all(SLASHED_DATE), _date(value, "MM/dd/yyyy", key))
        .when(is_all(IBAN), _iban(value, key))
        .when(is_all(CARD), _card(value, key))
        .when(is_all(SOCIAL), permute_text(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymise(text: Column, key: str) -> Column:
    """The text with every personal value replaced, all else unchanged."""
    between = F.split(text, ANY, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, key))
    joined = F.zip_with(between, values, lambda kept, value: F.concat(kept, F.coalesce(value, F.lit(""))))
    return F.when(text.rlike(ANY), F.array_join(joined, "")).otherwise(text)
