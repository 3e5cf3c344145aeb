"""Pseudonyms for personal data that keep its format.

Card, phone and account numbers, addresses, dates and keys are found by pattern
and validated where their kind allows it.  Each value is numbered among all
valid values of its format, and a keyed Feistel network permutes those numbers.
So a pseudonym is valid again, equal values get equal pseudonyms in every
document, and whoever holds the key can restore the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import blake2b
from ipaddress import IPv6Address

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049

FOUND = re.compile(
    r"""
      (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    | (?P<secret>\bAKIA[0-9A-Z]{12,}\b|\b(?:gh[opsu]_|github_pat_|sk-)[0-9A-Za-z_-]{16,}
        |(?i:\b(?:password|passwd|secret|token|api_?key))["']?\s*[=:]\s*["']?[0-9A-Za-z+/_-]{12,})
    | (?P<iban>\b[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?\b)
    | (?P<iso_date>(?<![\w.-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\w-]))
    | (?P<date>(?<![\w./-])[0-9]{2}(?P<mark>[./])[0-9]{2}(?P=mark)[0-9]{4}(?![\w/-]))
    | (?P<ip>(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9]))
    | (?P<ipv6>(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){2,7}(?:[0-9A-Fa-f]{1,4}|(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:]))
    | (?P<called>(?i:\b(?:phone|tel|telephone|mobile|cell|fax|call))\b[ .:]{1,3}[2-9][0-9]{2}[2-9][0-9]{6}(?!\w))
    | (?P<ssn>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))
    | (?P<phone>(?<![\w+])(?:\+1[ .-]?)?(?:\([2-9][0-9]{2}\)[ ]?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[ .-][0-9]{4}(?!\w)
        |(?<!\w)\+[1-9][0-9](?:[ ().-]{0,2}[0-9]){7,12}(?!\w))
    | (?P<card>(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])|(?<![\w.-])[0-9]{4}(?:\.[0-9]{4}){3}(?![\w-]))
    """,
    re.VERBOSE | re.ASCII,
)
#: All that FOUND can match holds one of these.
HINT = re.compile(r"[0-9@:]|AKIA|gh[opsu]_|github_pat_|sk-|(?i:passw|secret|token|api_?key)")

#: Length of account numbers by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


class Permutation:
    """A keyed permutation of the whole numbers below a size, and its inverse."""

    def __init__(self, key: bytes, backwards: bool = False) -> None:
        self.key, self.backwards = blake2b(key, digest_size=32).digest(), backwards

    def __call__(self, value: int, size: int, purpose: str, allowed: Callable[[int], bool] = lambda _: True) -> int:
        """``value`` permuted among the allowed numbers below ``size``."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:
            value = self._network(value, half, purpose)
            if value < size and allowed(value):
                return value

    def _network(self, value: int, half: int, purpose: str) -> int:
        left, right = value >> half, value & ((1 << half) - 1)
        width = (half + 7) // 8
        order = range(ROUNDS)
        if self.backwards:
            left, right, order = right, left, reversed(order)
        for turn in order:
            stream, block = b"", 0
            while len(stream) < width:
                text = f"{purpose}/{half}/{turn}/{block}/{right}".encode()
                stream += blake2b(text, key=self.key, digest_size=min(64, width)).digest()
                block += 1
            left, right = right, left ^ (int.from_bytes(stream[:width], "big") & ((1 << half) - 1))
        if self.backwards:
            left, right = right, left
        return left << half | right


def replaced(text: str, permute: Permutation) -> tuple[str, int]:
    """The text with every validated value permuted, and the number of such values."""
    if not HINT.search(text):
        return text, 0
    # ``end`` is where the search goes on, ``last`` the end of the last value replaced.
    parts, end, last, count = [], 0, 0, 0
    while found := FOUND.search(text, end):
        kind = found.lastgroup if found.lastgroup != "mark" else "date"
        start = found.start()
        if kind == "card":
            value, new = _card_within(text, last, found, permute)
        else:
            # What follows an account number may look like a part of it.
            for value in _iban_starts(found.group()) if kind == "iban" else [found.group()]:
                if (new := KINDS[kind](value, permute)) is not None:
                    break
        if new is not None:
            count += 1
            last = start + len(value)
        parts += [text[end:start], value if new is None else new]
        end = start + len(value)
    return "".join(parts) + text[end:], count


def pseudonymized(text: str | Column, key: str | bytes, restore: bool = False) -> Column:
    """Struct of text and n_values for a text column; NULL stays NULL with 0 values.

    ``restore`` turns pseudonyms made with the same key back.  Numbers that fail
    their check, such as a card number with a wrong last digit, stay as they are.
    """
    permute = Permutation(key.encode() if isinstance(key, str) else key, restore)

    @F.pandas_udf("text string, n_values long")
    def swap(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else replaced(t, permute) for t in texts], columns=["text", "n_values"])

    return swap(text)


# --- one function per kind: the new value, or None if the old one isn't valid ---


def _refill(form: str, symbols: str) -> str:
    """``form`` with its digits and letters replaced by ``symbols`` in order."""
    fresh = iter(symbols)
    return re.sub(r"[0-9A-Za-z]", lambda _: next(fresh), form)


def _bare(form: str) -> str:
    return re.sub(r"[^0-9A-Za-z]", "", form)


def _by_class(value: str, permute: Permutation, purpose: str) -> str:
    """Digits stay digits, and letters stay letters of their case."""
    number, size = 0, 1
    classes = [next(((first, n) for first, n in (("0", 10), ("a", 26), ("A", 26)) if 0 <= ord(c) - ord(first) < n), None) for c in value]
    for c, kind in zip(value, classes, strict=True):
        if kind:
            number, size = number * kind[1] + ord(c) - ord(kind[0]), size * kind[1]
    number = permute(number, size, purpose + "".join(k[0] if k else "-" for k in classes))
    out = []
    for c, kind in zip(reversed(value), reversed(classes), strict=True):
        if kind:
            number, rest = divmod(number, kind[1])
            c = chr(ord(kind[0]) + rest)
        out.append(c)
    return "".join(reversed(out))


def _email(value: str, permute: Permutation) -> str:
    name, _, host = value.partition("@")
    return f"{_by_class(name, permute, 'email')}@{host}"


def _secret(value: str, permute: Permutation) -> str:
    prefix = re.match(r"AKIA|gh[opsu]_|github_pat_|sk-", value)
    start = prefix.end() if prefix else re.search(r"[0-9A-Za-z+/_-]+$", value).start()
    return value[:start] + _by_class(value[start:], permute, "secret")


def luhn_digit(digits: str) -> str:
    """The check digit that belongs after ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _is_card(digits: str) -> bool:
    return luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1


def _card_starts(value: str) -> list[str]:
    """``value`` up to each end of a group of digits that may end a card number, the shortest first."""
    starts = [value[: group.end()] for group in re.finditer(r"[0-9]+", value)]
    return [start for start in starts if len(_bare(start)) >= 13]


def _card_within(text: str, last: int, found: re.Match, permute: Permutation) -> tuple[str, str | None]:
    """The card number that ``found`` begins with and its pseudonym, or the first group of digits and None.

    Other digits may stand before a number, so the search then goes on at the next group.
    """
    tried = []
    # Groups of digits after the last value from which this number has been reached in vain.
    for group in re.finditer(r"[0-9]+", text[max(last, found.start() - 36) : found.start()]):
        before = FOUND.match(text, max(last, found.start() - 36) + group.start())
        if before and before.lastgroup == "card" and before.end() > found.start():
            tried += [(before.start(), before.start() + len(start)) for start in _card_starts(before.group())]
    for value in _card_starts(found.group()):
        if (new := _card(text, found.start(), value, tried, permute)) is not None:
            return value, new
        tried.append((found.start(), found.start() + len(value)))
    return re.match(r"[0-9]+", found.group()).group(), None


def _card(text: str, start: int, value: str, tried: list[tuple[int, int]], permute: Permutation) -> str | None:
    digits = _bare(value)
    if not _is_card(digits):
        return None
    inner = len(digits) - 2
    end = start + len(value)

    def filled(number: int) -> str:
        body = f"{digits[0]}{number:0{inner}}"
        return _refill(value, body + luhn_digit(body))

    def allowed(number: int) -> bool:
        # Nothing that is tried before the pseudonym may pass for a card number, or it couldn't be restored.
        new = filled(number)
        return len(set(_bare(new))) > 1 and not any(
            _is_card(_bare(text[a:start] + new[max(0, a - start) : b - start] + text[end : max(end, b)])) for a, b in tried if b > start
        )

    return filled(permute(int(digits[1:-1]), 10**inner, f"card{inner}", allowed))


def _iban_starts(value: str) -> list[str]:
    """``value`` up to the length of its country's account numbers, if it ends a group there; else all of it."""
    length = IBAN_LENGTHS.get(value[:2])
    ends = [group.end() for group in re.finditer(r"[0-9A-Z]+", value)]
    return [value[:end] for end in ends if len(_bare(value[:end])) == length] or [value]


def _iban(value: str, permute: Permutation) -> str | None:
    bare = _bare(value)

    def remainder(code: str) -> int:
        return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97

    if remainder(bare) != 1:
        return None
    body = _by_class(bare[4:], permute, "iban" + bare[:2])
    return _refill(value, f"{bare[:2]}{98 - remainder(bare[:2] + '00' + body):02}{body}")


def _phone(value: str, permute: Permutation) -> str:
    digits = _bare(value)
    if value.startswith("+") and not value.startswith("+1"):
        rest = digits[2:]
        return _refill(value, digits[:2] + f"{permute(int(rest), 10 ** len(rest), 'phone' + digits[:2]):0{len(rest)}}")
    # Area code and exchange start with 2 to 9.
    area, exchange, line = int(digits[-10:-7]) - 200, int(digits[-7:-4]) - 200, int(digits[-4:])
    number, line = divmod(permute((area * 800 + exchange) * 10_000 + line, 800 * 800 * 10_000, "phone1"), 10_000)
    return _refill(value, digits[:-10] + f"{number // 800 + 200}{number % 800 + 200}{line:04}")


def _ssn(value: str, permute: Permutation) -> str | None:
    def valid(number: int) -> bool:
        area, group, serial = number // 10**6, number // 10**4 % 100, number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(_bare(value))
    return _refill(value, f"{permute(number, 10**9, 'ssn', valid):09}") if valid(number) else None


def _ip(value: str, permute: Permutation) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in value.split(".")):
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2**32, "ip").to_bytes(4, "big")))


def _ipv6(value: str, permute: Permutation) -> str | None:
    """Hexadecimal digits stay such; those in capitals stay so, and a value without letters gets none."""
    digits, letters = _bare(value), re.sub(r"[^A-Za-z]", "", value)
    try:
        IPv6Address(value)
    except ValueError:
        return None
    if letters != letters.lower() and letters != letters.upper():
        return None
    if not letters:
        return _refill(value, f"{permute(int(digits), 10 ** len(digits), 'ipv6'):0{len(digits)}}")
    number = permute(int(digits, 16), 16 ** len(digits), "ipv6", lambda n: not f"{n:x}".isdigit())
    new = f"{number:0{len(digits)}x}"
    return _refill(value, new.upper() if letters.isupper() else new)


def _called(value: str, permute: Permutation) -> str:
    return value[:-10] + _phone(value[-10:], permute)


def _iso_date(value: str, permute: Permutation) -> str | None:
    day = _day(*map(int, value.split("-")))
    return None if day is None else str(FIRST_DAY + timedelta(permute(day, DAYS, "date")))


def _date(value: str, permute: Permutation) -> str | None:
    first, second, year = int(value[:2]), int(value[3:5]), int(value[6:])
    mark = value[2]
    if (day := _day(year, second, first)) is not None:
        return (FIRST_DAY + timedelta(permute(day, DAYS, "date"))).strftime(f"%d{mark}%m{mark}%Y")
    if (day := _day(year, first, second)) is None:
        return None
    # Only a day after the 12th shows that the month comes first.
    def late(number: int) -> bool:
        return (FIRST_DAY + timedelta(number)).day > 12

    return (FIRST_DAY + timedelta(permute(day, DAYS, "month-first", late))).strftime(f"%m{mark}%d{mark}%Y")


def _day(year: int, month: int, day: int) -> int | None:
    try:
        number = (date(year, month, day) - FIRST_DAY).days
    except ValueError:
        return None
    return number if 0 <= number < DAYS else None


KINDS = {
    "email": _email, "secret": _secret, "iban": _iban, "iso_date": _iso_date, "date": _date,
    "ip": _ip, "ipv6": _ipv6, "called": _called, "ssn": _ssn, "phone": _phone,
}
