"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their own checks are replaced by others of the same
format that pass them too, with a keyed Feistel permutation. The same value
always gets the same pseudonym, so people stay linked across documents, and
without the key nobody can tell which value it was.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_CONF = "loanscope.pseudonym.key"
ROUNDS = 10

FOUND = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>\bAKIA[0-9A-Z]{16}\b|(?:password|passwd|secret|token|api_?key)\s*[=:]\s*[\"']?[\w+/-]{8,})"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<date>(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w-]))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w))", re.I)
#: Characters of an account number in each country.
IBAN_LENGTHS = {country: int(length) for length, countries in (line.split(":") for line in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV", "22:BG BH CR DE GB GE IE ME RS VA",
    "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM",
    "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
#: No pattern matches a text without any of these.
HINT = re.compile(r"[0-9@]|AKIA|passw|secret|token|api_?key", re.I)


#: Values written in groups, which can take in the words or numbers after them.
SPACED = ("iban", "card")


def _readings(kind: str, value: str) -> Iterator[str]:
    """``value``, then what is left of it without its last groups, as far as it can be one of this kind."""
    ends = [len(value), *(k for k in range(len(value) - 1, 0, -1) if value[k] in " -")] if kind in SPACED else [len(value)]
    for end in ends:
        size = sum(c.isalnum() for c in value[:end])
        if kind == "iban" and size != IBAN_LENGTHS.get(value[:2].upper(), max(size, 15)) or kind == "card" and size < 13:
            continue
        yield value[:end]


class Pseudonyms:
    """Keyed permutations of values within their format."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def symbols(self, values: list[int], sizes: list[int], purpose: str) -> list[int]:
        """Permute a sequence of digits, where digit k has ``sizes[k]`` values."""
        half = len(values) // 2
        if not half:
            return [(values[0] + self._random(purpose, 0, []) % sizes[0]) % sizes[0]] if values else []
        left, right = list(values[:half]), list(values[half:])
        for turn in range(ROUNDS):
            changed, other, own = (left, right, sizes[:half]) if turn % 2 else (right, left, sizes[half:])
            noise = self._random(purpose, turn, other)
            for k, size in enumerate(own):
                noise, step = divmod(noise, size)
                changed[k] = (changed[k] + step) % size
        return left + right

    def number(self, value: int, size: int, purpose: str) -> int:
        """Permute the numbers below ``size``: of the next larger square, results outside are permuted again."""
        side = int(size**0.5) + 1
        while True:
            high, low = self.symbols(list(divmod(value, side)), [side, side], purpose)
            value = high * side + low
            if value < size:
                return value

    def text(self, value: str, purpose: str) -> str:
        """Permute digits and letters; all other characters stay where they are."""
        kinds = [(ord(c), base, size) for c in value for base, size in ((48, 10), (65, 26), (97, 26)) if 0 <= ord(c) - base < size]
        new = iter(self.symbols([c - base for c, base, _ in kinds], [size for *_, size in kinds], purpose))
        return "".join(chr(next(new) + (48 if c <= "9" else 65 if c <= "Z" else 97)) if c.isascii() and c.isalnum() else c for c in value)

    def _random(self, purpose: str, turn: int, values: list[int]) -> int:
        message = f"{purpose}:{turn}:{','.join(map(str, values))}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=self.key, digest_size=64).digest(), "little")

    def replace(self, text: str) -> tuple[str, int]:
        """``text`` with a pseudonym for each valid value, and their number."""
        if not HINT.search(text):
            return text, 0
        parts, count, done, at = [], 0, 0, 0
        while found := FOUND.search(text, at):
            kind = found.lastgroup
            for value in _readings(kind, found[0]):
                changed = getattr(self, "_" + kind)(value)
                if changed is not None:
                    at = found.start() + len(value)
                    parts += text[done : found.start()], changed
                    count, done = count + 1, at
                    break
            else:
                # Another value may begin at the next group of an invalid one.
                at = found.start() + (len(re.match(r"\w+|", found[0])[0]) if kind in SPACED else len(found[0]))
        return "".join([*parts, text[done:]]), count

    def _email(self, value: str) -> str:
        name, at, domain = value.partition("@")
        return self.text(name, "email") + at + domain

    def _secret(self, value: str) -> str:
        head = re.match(r"AKIA|\w+\s*[=:]\s*[\"']?", value, re.I)[0]
        return head + self.text(value[len(head) :], "secret")

    def _ip(self, value: str) -> str | None:
        try:
            octets = list(ipaddress.IPv4Address(value).packed)
        except ValueError:
            return None
        return ".".join(map(str, self.symbols(octets, [256] * 4, "ip")))

    def _date(self, value: str) -> str | None:
        parts = [int(x) for x in re.split(r"\D", value)]
        iso = "-" in value
        try:
            day = date(*parts) if iso else date(parts[2], parts[1], parts[0])
        except ValueError:
            return None
        first, last = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
        if not first <= day.toordinal() <= last:
            return None
        new = date.fromordinal(first + self.number(day.toordinal() - first, last - first + 1, "date"))
        return new.isoformat() if iso else new.strftime(f"%d{value[2]}%m{value[5]}%Y")

    def _card(self, value: str) -> str | None:
        digits = [int(c) for c in value if c.isdigit()]
        if _luhn(digits) or not any(digits):
            return None
        # The first digit names the card network and the last one is a check digit.
        new = digits[:1] + self.symbols(digits[1:-1], [10] * (len(digits) - 2), "card")
        return _filled(value, [*new, -_luhn([*new, 0]) % 10])

    def _iban(self, value: str) -> str | None:
        plain = value.replace(" ", "").upper()
        number = lambda code: int("".join(str(int(c, 36)) for c in code))
        if number(plain[4:] + plain[:4]) % 97 != 1:
            return None
        account = self.text(plain[4:], "iban")
        new = iter(f"{plain[:2]}{98 - number(account + plain[:2] + '00') % 97:02}{account}")
        return "".join(c if c == " " else next(new) for c in value)

    def _ssn(self, value: str) -> str | None:
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return None
        # Areas run from 1 to 899 without 666.
        area, group, serial = self.symbols([area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999], "ssn")
        return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"

    def _phone(self, value: str) -> str:
        head = re.match(r"\+\d{1,3}(?=[ .(-])|", value)[0]
        digits = [int(c) for c in value[len(head) :] if c.isdigit()]
        return head + _filled(value[len(head) :], self.symbols(digits, [10] * len(digits), "phone"))


def _luhn(digits: list[int]) -> int:
    """Zero for a valid card number."""
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10


def _filled(pattern: str, digits: list[int]) -> str:
    new = iter(digits)
    return "".join(str(next(new)) if c.isdigit() else c for c in pattern)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` and ``n_replaced`` for every row of ``docs``.

    Replaces e-mail addresses, phone numbers, valid card, bank account and
    social security numbers, IPv4 addresses, dates from 1900 to 2099, passwords
    and access keys. Null texts stay null; other columns are left out.
    """

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: Callable[[str], tuple[str, int]] = Pseudonyms(key).replace
        for batch in batches:
            rows = [names(text.as_py()) if text.is_valid else (None, 0) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], names=["doc_id", "text", "n_replaced"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(replaced, "doc_id long, text string, n_replaced long")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table under pseudonyms.

    The key is the setting ``loanscope.pseudonym.key``. Without it a new random
    key is drawn, so values are linked within this result only.
    """
    key = spark.conf.get(KEY_CONF, None)
    return pseudonymize(spark.read.parquet(f"{data_dir}/documents.parquet"), key.encode() if key else secrets.token_bytes(32))
