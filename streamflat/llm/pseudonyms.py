"""Format-preserving pseudonyms for personal numbers, addresses and dates.

A validated value is read as a number within its format's range and mapped by a
keyed Feistel permutation to another number of that range.  Card numbers stay
valid card numbers, dates stay dates, and equal values get equal pseudonyms in
every document, whatever their punctuation.  With the key, `restore=True` maps
them back.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.llm.tables import read_corpus

ROUNDS = 8
LONGEST_PART = 160  # characters permuted at once; half of their bits fit a digest
KEY_SETTING = "spark.streamflat.pseudonymKey"

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+(?=@[\w-]+(?:\.[\w-]+)+)")
# Usual groupings of card numbers, which leave out a number that follows.
CARD = r"""(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -](?:\d{4}[ -]\d{3}|\d{1,4})|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{3}){3})
    (?=[^\w-]|-\d{1,4}(?![\w-])|\Z)"""
# Phone numbers of countries where all have the same length, which tells where they end.
PHONE = r"""\+(?:(?:1|7|30|44|52|57|9[0128])(?:[ .-]?\(\d\))?(?:[ .()-]{0,2}\d){10}
    | (?:27|31|33|34|40|41|48|56|61|94|351|380|420|421)(?:[ .-]?\(\d\))?(?:[ .()-]{0,2}\d){9}
    | (?:45|47|65|852)(?:[ .()-]{0,2}\d){8})"""
# An address, a date, a time or a social security number.
OTHER = r"(?:\d{1,3}(?:\.\d{1,3}){3}(?![\w-]|\.\d)|\d{4}-\d\d-\d\d|\d\d?[/.]\d\d?[/.]\d{4}|\d\d?[:/]\d|\d{3}-\d\d-\d{4})"
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
LONGEST_PHONE = 15  # digits
VALUES = re.compile(rf"""
    (?<![\w.+-])(?:
      (?P<address>\d{{1,3}}(?:\.\d{{1,3}}){{3}})(?![\w-]|\.\d)
    | (?P<date>\d{{4}}-\d\d-\d\d|\d\d?(?P<mark>[/.])\d\d?(?P=mark)\d{{4}})(?![\w-]|[./]\d)
    | (?P<social>\d{{3}}-\d\d-\d{{4}})(?![\w-])
    | (?P<phone>{PHONE}|\+\d{{10,15}}|\(\d{{3}}\)\ ?\d{{3}}-\d{{4}}
        | \+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:(?:[.-]?|\ (?!{OTHER}))\d{{2,4}}){{2,4}})(?![\w-])
    | (?P<card>{CARD})
    | (?P<grouped>(?!\d(?:[ -]?\d){{0,11}}[ -]{CARD})\d(?:[ -]?\d){{12,18}})(?![\w-])
    | (?P<account>[A-Z]{{2}}\d\d(?:\ ?[A-Z0-9]{{4}}){{2,7}}(?:\ ?[A-Z0-9]{{1,3}})?)(?!\w)
    )
    | (?P<secret>(?i:token|secret|password|api_?key)\s*[=:]\s*["']?[0-9A-Za-z]{{16,}})""", re.VERBOSE)
ASSIGNED = re.compile(r"""[=:]\s*["']?[0-9A-Za-z]{16}""")  # as every secret is
AMID = re.compile(r"(?:\d+[ -]){3}\Z")
DIGIT = re.compile(r"\d")
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEXADECIMAL = ("0123456789abcdef",)


class Pseudonyms:
    """Pseudonyms under one key.  Values that fail validation are left alone."""

    def __init__(self, key: bytes, restore: bool = False):
        self.key, self.restore = blake2b(key, digest_size=32).digest(), restore

    def permute(self, value: int, size: int, kind: str) -> int:
        """The keyed permutation of 0 to size - 1.  Results beyond the range go
        through the network again until one falls inside."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1

        def pad(number: int, turn: int) -> int:
            content = f"{kind}:{size}:{turn}:{number}".encode()
            return int.from_bytes(blake2b(content, key=self.key, digest_size=min(64, half // 8 + 1)).digest()) & mask

        while True:
            left, right = value >> half, value & mask
            if self.restore:
                for turn in reversed(range(ROUNDS)):
                    left, right = right ^ pad(left, turn), left
            else:
                for turn in range(ROUNDS):
                    left, right = right, left ^ pad(right, turn)
            value = left << half | right
            if value < size:
                return value

    def characters(self, text: str, kind: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
        """Permute letters and digits, each within its own alphabet; others stay.

        A text longer than LONGEST_PART goes part by part, each under a kind of its
        own that depends on all parts before it."""
        if len(text) > LONGEST_PART:
            parts = []
            for start in range(0, len(text), LONGEST_PART):
                part = text[start:start + LONGEST_PART]
                parts.append(self.characters(part, kind, alphabets))
                kind = blake2b(f"{kind}:{parts[-1] if self.restore else part}".encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()
            return "".join(parts)
        sizes = [(c, next((a for a in alphabets if c in a), None)) for c in text]
        number, size = 0, 1
        for c, alphabet in sizes:
            if alphabet:
                number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
        if size == 1:
            return text
        number, out = self.permute(number, size, kind), []
        for c, alphabet in reversed(sizes):
            if alphabet:
                number, at = divmod(number, len(alphabet))
                c = alphabet[at]
            out.append(c)
        return "".join(reversed(out))

    def digits(self, text: str, kind: str, keep: int = 0, last: int | None = None) -> str:
        """Permute a text's digits after the first `keep`, up to the digit `last`,
        whatever punctuation stands between them."""
        found = DIGIT.findall(text)
        part = "".join(found[keep:last])
        changed = iter([*found[:keep], *self.characters(part, f"{kind}:{''.join(found[:keep])}"), *(found[last:] if last else [])])
        return DIGIT.sub(lambda _: next(changed), text)

    def address(self, text: str) -> str:
        parts = [int(part) for part in text.split(".")]
        if max(parts) > 255:
            return text
        return ".".join(map(str, self.permute(int.from_bytes(bytes(parts)), 1 << 32, "address").to_bytes(4)))

    def date(self, text: str) -> str:
        mark = DIGIT.sub("", text)[0]
        order = [0, 1, 2] if mark == "-" else [2, 1, 0]
        fields = text.split(mark)
        try:
            day = dt.date(*(int(fields[i]) for i in order)).toordinal() - FIRST_DAY
        except ValueError:
            return text
        if not 0 <= day < DAYS:
            return text
        new = dt.date.fromordinal(self.permute(day, DAYS, "date") + FIRST_DAY)
        parts = [f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"]
        return mark.join(parts[i] for i in order)

    def social(self, text: str) -> str:
        def valid(number: str) -> bool:
            return number[:3] not in ("000", "666") and number[0] != "9" and number[3:5] != "00" and number[5:] != "0000"

        if not valid(text.replace("-", "")):
            return text
        while not valid((text := self.digits(text, "social")).replace("-", "")):
            pass
        return text

    def phone(self, text: str) -> str:
        country = len(DIGIT.findall(re.split(r"[ .(-]", text)[0])) if text[0] == "+" else 0
        return self.digits(text, "phone", keep=country if country <= 3 else len(COUNTRY.match(text).group()) - 1)

    def card(self, text: str) -> str:
        """Issuer digit kept, check digit worked out anew.  No card starts with 20,
        as years do.  Of a longer number the first 16 digits are a valid card in the
        pseudonym only if they were in the text, so that `ends` treats both alike."""
        def valid(number: str) -> bool:
            return number[0] in "23456" and number[:2] != "20" and check_sum(number) % 10 == 0

        number = "".join(DIGIT.findall(text))
        if not valid(number):
            return text
        short = valid(number[:16])
        while True:
            text = self.digits(text, "card", keep=1, last=-1)[:-1]
            text += str(-check_sum("".join(DIGIT.findall(text)) + "0") % 10)
            number = "".join(DIGIT.findall(text))
            if valid(number) and valid(number[:16]) == short:
                return text

    grouped = card  # in any other way

    def account(self, text: str) -> str:
        """International bank account numbers: country kept, check digits anew."""
        plain = text.replace(" ", "")

        def rest(number: str) -> int:
            return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97

        if rest(plain) != 1:
            return text
        new = plain[:2] + "00" + self.characters(plain[4:], "account:" + plain[:2])
        new = iter(f"{new[:2]}{98 - rest(new):02d}{new[4:]}")
        return "".join(c if c == " " else next(new) for c in text)

    def secret(self, text: str) -> str:
        at = re.search(r"[0-9A-Za-z]+$", text).start()
        value = text[at:]
        return text[:at] + self.characters(value, "secret", HEXADECIMAL if re.fullmatch(r"[0-9a-f]+", value) else ALPHABETS)

    def email(self, text: str) -> str:
        return self.characters(text, "email")

    def replace_values(self, text: str) -> tuple[str, int]:
        """As `replace`, without e-mail addresses.  Where no value is valid, the
        search goes on behind the first group, as a number may stand before a value.
        Cards in unusual groups are not looked for behind three other numbers: in
        tables, too many would be valid by chance."""
        parts, done, at = [], 0, 0
        while match := VALUES.search(text, at):
            start, found = match.start(), match.group()
            at = start + len(found.split(" ")[0])
            if match.lastgroup == "grouped" and AMID.search(text, max(done, start - 40), start):
                continue
            for end in ends(match.lastgroup, found):
                new = getattr(self, match.lastgroup)(found[:end])
                if new != found[:end]:
                    parts += [text[done:start], new]
                    done = at = start + end
                    break
        return "".join([*parts, text[done:]]), len(parts) // 2

    def replace(self, text: str | None) -> tuple[str | None, int]:
        """The text with its values replaced, and how many were."""
        if not text:
            return text, 0
        count = 0
        if DIGIT.search(text) or ASSIGNED.search(text):
            text, count = self.replace_values(text)
        if "@" in text:
            text, found = EMAIL.subn(lambda match: self.email(match.group()), text)
            count += found
        return text, count


def ends(kind: str, found: str) -> list[int]:
    """Where a value may end, likeliest first: a number that follows can look like
    one more group of it."""
    if kind not in ("phone", "card", "grouped", "account"):
        return [len(found)]
    groups = [match.start() for match in re.finditer(r"[ .-]|\Z", found)]
    if kind == "account":
        return [end for end in reversed(groups) if end >= 15]
    sizes = {len(DIGIT.findall(found[:end])): end for end in groups}
    if kind in ("card", "grouped"):
        return [*([sizes[16]] if 16 in sizes else []), len(found)]
    return [max((end for size, end in sizes.items() if 7 <= size <= LONGEST_PHONE), default=len(found))]


def check_sum(number: str) -> int:
    """Luhn sum of a card number; a valid one is a multiple of 10."""
    doubled = [2 * int(c) for c in number[-2::-2]]
    return sum(map(int, number[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)


def pseudonymiser(key: str, restore: bool = False):
    """A column function from texts to `text` and `replaced`, the number of values
    replaced.  A null text stays null."""
    @F.pandas_udf("text string, replaced int")
    def pseudonymise(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = Pseudonyms(key.encode(), restore)
        for texts in batches:
            yield pd.DataFrame([names.replace(text) for text in texts], columns=["text", "replaced"])

    return pseudonymise


def key_of(spark: SparkSession) -> str:
    """The secret key, from the session's settings.  The default only keeps
    trial runs repeatable: set your own, or anyone can map the values back."""
    return spark.conf.get(KEY_SETTING, "trial run")


def pseudonymous_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms."""
    replaced = pseudonymiser(key_of(spark))("text")
    return read_corpus(spark, base).select("doc_id", replaced.alias("new")).select("doc_id", "new.*")
