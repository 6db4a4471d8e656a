"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value is read as a number within the range its format allows and moved by a
keyed permutation of that range (a Feistel network; results outside the range go
through again).  Equal values so keep equal pseudonyms in all documents, no two
values share one, and only the key leads back.  Numbers that carry a check
digit and dates are changed only when they are valid, and stay valid.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.storage import read_table

ROUNDS = 8
#: Where a session names the key (hexadecimal) that keeps pseudonyms equal from run to run.
KEY_SETTING = "spark.accessgap.pseudonymKey"

FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

PATTERN = re.compile(
    r"""
      (?P<email>[A-Za-z0-9_%+\-](?:[A-Za-z0-9._%+\-]*[A-Za-z0-9_%+\-])?@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+)
    | (?<![\w.+\-])(?:
        (?P<secret>(?=[0-9a-fA-F]*[0-9])(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{32,128}(?!\w))
      | (?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
      | (?P<phone>\+\d{1,3}[ \-.]?(?:\(\d{2,4}\)[ \-.]?)?\d{2,4}(?:[ \-.]?\d{2,4}){1,3}(?!\w)
                |\(\d{3}\)[ ]?\d{3}-\d{4}(?!\w)|\d{3}[\-.]\d{3}[\-.]\d{4}(?!\w))
      | (?P<ymd>\d{4}-\d{2}-\d{2}(?![\w\-]))
      | (?P<dmy>\d{2}(?P<sep>[./])\d{2}(?P=sep)\d{4}(?!\w))
      | (?P<ssn>\d{3}-\d{2}-\d{4}(?![\w\-]))
      | (?P<ip>\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
      | (?P<card>\d(?:[ \-]?\d){12,18}(?!\w))
      )
    """,
    re.VERBOSE,
)
#: A text without any of these has nothing to replace.
HINT = re.compile(r"@|\d\D{0,2}\d\D{0,2}\d")


class Permutation:
    """Keyed permutations of 0..size-1, one for each size and kind of value."""

    def __init__(self, key: bytes):
        self._key = key

    def __call__(self, value: int, size: int, kind: str) -> int:
        if size < 2:
            return value
        half = ((size - 1).bit_length() + 1) // 2
        width, mask = (half + 7) // 8, (1 << half) - 1
        tweak = f"{kind}:{size}:".encode()
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS):
                text = tweak + bytes([turn]) + right.to_bytes(width, "big")
                left, right = right, left ^ (int.from_bytes(blake2b(text, key=self._key, digest_size=width).digest(), "big") & mask)
            value = left << half | right
            if value < size:
                return value


_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CLASS_OF = {c: chars for chars in _CLASSES for c in chars}


def permute_text(text: str, kind: str, permute: Permutation, classes: dict[str, str] = _CLASS_OF) -> str:
    """Move digits among digits and letters among letters; everything else stays."""
    value, size = 0, 1
    for c in text:
        if chars := classes.get(c):
            value, size = value * len(chars) + chars.index(c), size * len(chars)
    shape = "".join("0aA"[_CLASSES.index(classes[c])] if classes.get(c) in _CLASSES else "x" if c in classes else c for c in text)
    value, out = permute(value, size, f"{kind}:{shape}"), []
    for c in reversed(text):
        if chars := classes.get(c):
            value, digit = divmod(value, len(chars))
            c = chars[digit]
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _number_of(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text))


def _card(text: str, permute: Permutation) -> str:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        # Not a card number, but long enough to name an account or a person.
        return permute_text(text, "number", permute)
    body = permute_text(digits[:-1], "card", permute)
    new = iter(body + luhn_digit(body))
    return re.sub(r"\d", lambda _: next(new), text)


def _iban(text: str, permute: Permutation) -> str:
    flat = text.replace(" ", "")
    if _number_of(flat[4:] + flat[:4]) % 97 != 1:
        return text
    body = permute_text(flat[4:], f"iban{flat[:2]}", permute)
    new = iter(f"{flat[:2]}{98 - _number_of(body + flat[:2] + '00') % 97:02d}{body}")
    return re.sub(r"[A-Z0-9]", lambda _: next(new), text)


def _date(text: str, form: str, permute: Permutation) -> str:
    try:
        day = dt.datetime.strptime(text, form).date().toordinal() - FIRST_DAY
    except ValueError:
        return text
    if not 0 <= day <= LAST_DAY - FIRST_DAY:
        return text
    return dt.date.fromordinal(FIRST_DAY + permute(day, LAST_DAY - FIRST_DAY + 1, "date")).strftime(form)


def _ip(text: str, permute: Permutation) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip").to_bytes(4, "big")))


def _phone(text: str, permute: Permutation) -> str:
    country = re.match(r"\+\d{1,3}(?=\D)|", text)[0]
    return country + permute_text(text[len(country) :], f"phone{country}", permute)


def _email(text: str, permute: Permutation) -> str:
    name, _, domain = text.rpartition("@")
    return f"{permute_text(name, f'email@{domain}', permute)}@{domain}"


_HEX = dict.fromkeys("0123456789abcdef", "0123456789abcdef")


def _secret(text: str, permute: Permutation) -> str:
    letters = "abcdef" if text == text.lower() else "ABCDEF"
    return permute_text(text.lower(), "secret", permute, _HEX).translate(
        str.maketrans("abcdef", letters)
    )


CHANGES: dict[str, Callable[[str, Permutation], str]] = {
    "email": _email,
    "secret": _secret,
    "iban": _iban,
    "phone": _phone,
    "ymd": lambda t, p: _date(t, "%Y-%m-%d", p),
    "dmy": lambda t, p: _date(t, f"%d{t[2]}%m{t[2]}%Y", p),
    "ssn": lambda t, p: permute_text(t, "ssn", p),
    "ip": _ip,
    "card": _card,
}


def pseudonymise(text: str | None, permute: Permutation) -> tuple[str | None, int]:
    """The text with its personal values replaced, and how many were."""
    if not text or not HINT.search(text):
        return text, 0
    changed = 0

    def change(match: re.Match) -> str:
        nonlocal changed
        kind = next(k for k in CHANGES if match[k] is not None)
        new = CHANGES[kind](match[0], permute)
        changed += new != match[0]
        return new

    return PATTERN.sub(change, text), changed


def session_key(spark: SparkSession) -> bytes:
    """The session's key, or a fresh one that is forgotten after the run."""
    named = spark.conf.get(KEY_SETTING, None)
    return bytes.fromhex(named) if named else secrets.token_bytes(32)


def pseudonymise_column(docs: DataFrame, key: bytes, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the personal values in ``text``; ``count`` names a column for their number."""

    @F.pandas_udf("text string, n long")
    def change(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        permute = Permutation(key)
        for texts in batches:
            yield pd.DataFrame([pseudonymise(t, permute) for t in texts], columns=["text", "n"])

    rows = docs.select(F.struct("*").alias("row"), change(F.col(text)).alias("new"))
    columns = [F.col("new.text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.select(*columns, *([F.col("new.n").alias(count)] if count else []))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms: doc_id, text, n_replaced.

    A NULL text stays NULL; texts without personal values are unchanged;
    repeated rows come out alike; an empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise_column(docs, session_key(spark), count="n_replaced")
