"""Personal data replaced by surrogates that keep texts usable.

Addresses, numbers and names of people are found by pattern. A surrogate has the
original's kind, script and format: letters stay letters, vowels stay vowels,
capitals, digits and punctuation stay in place, check digits stay valid, and given
names come from a list of the same gender.

A surrogate is a keyed permutation of all values of one format. The same person or
address therefore gets the same surrogate in every document, and two different
ones never share one, without any table of those seen before. A name that would
collide with the listed given names is permuted again until it does not.
"""

import hmac
import os
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt, prod

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.tables import read_texts, whole_text

KEY_VARIABLE = "SURROGATE_KEY"
ROUNDS = 6
# Fewer digits without a plus sign or brackets are taken for dates and the like.
LEAST_PHONE = 9

# Letters and digits are only replaced by others of their own group.
ALPHABETS = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäæèéêëìíîïòóôöœùúûü",
    "çñß",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
]
_GROUP = {letter: alphabet for alphabet in ALPHABETS for letter in alphabet}

GIVEN_NAMES = {
    "female latin": "Alice Anna Barbara Camille Carmen Charlotte Claire Clara Elena Elisabeth Emily Emma Eva Hannah Isabel Jane "
    "Julia Karen Laura Linda Lucia Margaret Maria Marie Martha Mary Monika Patricia Sarah Sofia Sophie Susan",
    "male latin": "Andrew Antonio Carlos Charles Daniel David Francisco Friedrich Georg George Hans Henri James Javier Jean John "
    "Juan Karl Louis Manuel Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas Walter William Wolfgang",
    "female cyrillic": "Анна Вера Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "male cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
}
_GIVEN = {name: names.split() for names in GIVEN_NAMES.values() for name in names.split()}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Г-н Г-жа".split()

# Names that are more often dates. Only whole names are replaced for these.
DATE_WORDS = set("April May June August Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split())

_WORD = r"(?:[A-Z]['’])?(?:Ma?c)?[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω][a-zß-öø-ÿа-яα-ω]+(?:-[A-ZÀ-ÖØ-ÞА-Я][a-zß-öø-ÿа-я]+)?"
_MORE = rf"(?:(?:[ ][A-Z]\.)?[ ]{_WORD})"
_NAME = re.compile(
    rf"(?<!\w)(?:(?:{'|'.join(TITLES)})\.?[ ]({_WORD}{_MORE}{{0,2}})|((?:{'|'.join(_GIVEN)}){_MORE}{{1,2}}))(?!\w)"
)
_MENTION = re.compile(rf"(?<!\w)(?:{_WORD}|[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω]{{3,}})(?!\w)")
_DATE = re.compile(r"(?:19|20)\d\d[ .-][01]?\d[ .-][0-3]?\d(?!\d)|[0-3]?\d[ .-][0-3]?\d[ .-](?:19|20)\d\d(?!\d)")
# Where a number or name can begin: these two are quick to search for.
_DIGITS = re.compile(r"[0-9][0-9 ().-]{5,}[0-9]")
_CAPITALISED = re.compile(r"[A-ZÀ-ÞА-Я][a-zß-ÿа-я-]+")
_LEADS = {*TITLES, *_GIVEN}
_LOCAL = re.compile(r"[\w.%+-]{1,64}\Z")
_DOMAIN = re.compile(r"(?:[\w-]{1,63}\.)+[A-Za-z]{2,24}")
_NUMBER = re.compile(
    r"(?<!\d)(?:"
    r"(?P<ip>(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))"
    r"|(?P<card>(?:\d{4}[ -]){3}\d{1,7}(?!\d)|\d{13,19}(?!\d))"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4}(?!\d))"
    r"|(?P<phone>(?:\+\d{1,3}[ .-](?:\(\d\)[ .-]?)?\d[ .-]|(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)[ .-]?|\d{2,4}[ .-]))\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d))"
    r"|(?P<digits>\+\d{8,15}(?!\d))"
    r")"
)


def _permute(value: int, size: int, key: bytes, backwards: bool = False) -> int:
    """A keyed permutation of the integers below ``size``: a Feistel network over
    pairs, walked on until it is back below ``size``."""
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def mix(turn: int, half: int) -> int:
        return int.from_bytes(hmac.digest(key, b"%d:%d:%d" % (size, turn, half), "sha256"), "big")

    while True:
        left, right = value % left_size, value // left_size
        for turn in range(ROUNDS - 1, -1, -1) if backwards else range(ROUNDS):
            sign = -1 if backwards else 1
            if turn % 2:
                right = (right + sign * mix(turn, left)) % right_size
            else:
                left = (left + sign * mix(turn, right)) % left_size
        value = right * left_size + left
        if value < size:
            return value


def _replaced(value: int, size: int, key: bytes) -> int:
    """Like _permute, but no value is replaced by itself."""
    if size < 2:
        return value
    return _permute((_permute(value, size, key) + 1) % size, size, key, backwards=True)


def same_format(text: str, key: bytes) -> str:
    """``text`` with its letters and digits replaced within their groups. Texts of
    one format that differ, apart from capitals, get different surrogates."""
    small = [c.lower() if len(c.lower()) == 1 else c for c in text]
    groups = [_GROUP.get(c) for c in small]
    sizes = [len(g) for g in groups if g]
    number = 0
    for c, group in zip(small, groups):
        if group:
            number = number * len(group) + group.index(c)
    number = _replaced(number, prod(sizes), key)
    out = []
    for old, group in zip(reversed(text), reversed(groups)):
        if group:
            number, at = divmod(number, len(group))
            new = group[at]
            old = new.upper() if old.isupper() and len(new.upper()) == 1 else new
        out.append(old)
    return "".join(reversed(out))


def _luhn(digits: str) -> int:
    """The check digit that belongs after ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    # The first digit tells the brand; a wrong check digit stays wrong by as much.
    body = digits[0] + same_format(digits[1:-1], key)
    last = (_luhn(body) + int(digits[-1]) - _luhn(digits[:-1])) % 10
    new = iter(f"{body}{last}")
    return re.sub(r"\d", lambda _: next(new), text)


def _ip(text: str, key: bytes) -> str:
    number = int.from_bytes(bytes(map(int, text.split("."))), "big")
    return ".".join(map(str, _replaced(number, 2**32, key).to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str:
    # The digit after a plus sign begins the country code.
    keep = 2 if text[0] == "+" else 0
    return text[:keep] + same_format(text[keep:], key)


def _email(text: str, key: bytes) -> str:
    name, dot, top = text.rpartition(".")
    return same_format(name, key) + dot + top


def _name(text: str, key: bytes) -> str:
    def word(name: str) -> str:
        if name.isupper() and name.capitalize() in _GIVEN:
            return word(name.capitalize()).upper()
        if name in _GIVEN:
            names = _GIVEN[name]
            return names[_replaced(names.index(name), len(names), key)]
        name = same_format(name, key)
        while name in _GIVEN:
            name = same_format(name, key)
        return name

    return " ".join(map(word, text.split(" ")))


SURROGATES: dict[str, Callable[[str, bytes], str]] = {
    "email": _email,
    "ip": _ip,
    "card": _card,
    "ssn": same_format,
    "phone": _phone,
    "name": _name,
}


def _mentions(text: str, names: set[str]) -> Iterator[tuple[int, int, str]]:
    """Where single words of ``names`` stand, also as a part of a double name."""
    for match in _MENTION.finditer(text):
        start = match.start()
        for word in [match[0]] if match[0] in names else match[0].split("-"):
            if word in names or word.isupper() and word.capitalize() in names:
                yield start, start + len(word), "name"
            start += len(word) + 1


def find_entities(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of personal data, in order and without overlaps. Words of
    a name count wherever else they stand in the text."""
    found, names = [], set()
    at = text.find("@")
    while at >= 0:
        local, domain = _LOCAL.search(text, max(0, at - 64), at), _DOMAIN.match(text, at + 1)
        if local and domain:
            found.append((local.start(), domain.end(), "email"))
        at = text.find("@", at + 1)
    for run in _DIGITS.finditer(text):
        start = run.start()
        while start and text[start - 1] in "+(":
            start -= 1
        for match in _NUMBER.finditer(text, start, run.end()):
            kind = match.lastgroup
            if kind == "ip" and max(map(int, match[0].split("."))) > 255:
                continue
            digits = re.sub(r"\D", "", match[0])
            if kind == "phone" and match[0][0] not in "+(" and (len(digits) < LEAST_PHONE or _DATE.match(match[0])):
                continue
            # Long plain numbers are often counters or times; those of cards check out.
            if kind == "card" and digits == match[0] and _luhn(digits[:-1]) != int(digits[-1]):
                continue
            found.append((*match.span(), "phone" if kind == "digits" else kind))
    for word in _CAPITALISED.finditer(text):
        if word[0] in _LEADS and (match := _NAME.match(text, word.start())):
            found.append((*match.span(match.lastindex), "name"))
            names.update(match[match.lastindex].split(" "))
    names = {name for name in names.difference(TITLES, DATE_WORDS) if name[-1] != "."}
    if names:
        found += _mentions(text, names)
    end = 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= end:
            yield entity
            end = entity[1]


@lru_cache(maxsize=50_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    return SURROGATES[kind](value, hmac.digest(key, kind.encode(), "sha256"))


def surrogate_key(key: str | None = None) -> str:
    """``key``, or what the environment variable SURROGATE_KEY holds. Without either, a
    random key that nobody knows: surrogates then agree within one run only."""
    return key or os.environ.get(KEY_VARIABLE) or secrets.token_hex(32)


def pseudonymised(text: Column, key: str | None = None) -> Column:
    """Each text with its personal data replaced, and what was replaced: a struct of
    ``text`` and ``entities``, an array of (start, end, kind, surrogate) with
    offsets into the original. NULL gives NULL without entities."""
    secret = surrogate_key(key).encode()

    @F.pandas_udf("text string, entities array<struct<start:int,end:int,kind:string,surrogate:string>>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            entities, parts, last = [], [], 0
            for start, end, kind in find_entities(text or ""):
                new = surrogate(kind, text[start:end], secret)
                entities.append({"start": start, "end": end, "kind": kind, "surrogate": new})
                parts += [text[last:start], new]
                last = end
            out.append((text if not parts else "".join(parts) + text[last:], entities))
        return pd.DataFrame(out, columns=["text", "entities"])

    return replaced(text)


def colliding_surrogates(docs: DataFrame, text_col: str = "text", key: str | None = None) -> DataFrame:
    """Surrogates that stand for more than one original, ignoring capitals, with
    their number: (kind, surrogate, n). Empty unless a kind's format is broken."""
    text = docs.select(F.col(text_col).alias("t"), pseudonymised(F.col(text_col), key).alias("p"))
    one = text.select("t", F.explode("p.entities").alias("e"))
    original = F.lower(F.substr("t", F.col("e.start") + 1, F.col("e.end") - F.col("e.start")))
    pairs = one.select("e.kind", F.lower("e.surrogate").alias("surrogate"), original.alias("original")).distinct()
    return pairs.groupBy("kind", "surrogate").agg(F.count("*").alias("n")).where("n > 1")


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of ``documents`` with its personal data replaced, and how many
    entities that were; a NULL text counts as empty."""
    docs = read_texts(spark, sf_dir, "documents").select("doc_id", pseudonymised(whole_text()).alias("p"))
    return docs.select("doc_id", "p.text", F.size("p.entities").alias("n_entities"), "p.entities")
