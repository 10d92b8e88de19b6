"""Replace personal data by surrogates of the same kind, format, script and gender.

A surrogate comes from a keyed permutation of all values that look alike: as
many letters, digits and signs in the same places. Digits become digits,
vowels vowels and consonants consonants of the same script, and a listed first name
another one of its gender and script. Names are replaced word by word, so a
surname keeps its surrogate wherever it stands, also where a text repeats it alone. A permutation gives different values
different surrogates and a value the same one wherever it occurs, without a
table of replacements. Case and separators stay, so spellings of one value
still belong together. Without the key no surrogate leads back.

:func:`collisions` checks this on the values of a whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from parcelscope.llm.common import slices

# First names by gender and script; a surrogate is drawn from the same list.
FIRST_NAMES = {
    ("female", "latin"): ["ana", "andrea", "anna", "camille", "carmen", "charlotte", "claire", "elena", "elizabeth", "emily", "emma", "hannah", "ingrid",
                          "isabel", "jennifer", "julia", "katharina", "laura", "lucia", "maria", "marie", "martina", "mary", "nathalie", "patricia",
                          "petra", "sabine", "sarah", "sofia", "sophie", "susan", "ursula"],
    ("male", "latin"): ["alexander", "andreas", "antoine", "antonio", "carlos", "daniel", "david", "felix", "françois", "hans", "james", "jean", "john",
                        "jorge", "josé", "juan", "klaus", "louis", "lukas", "luis", "michael", "miguel", "nicolas", "pablo", "paul", "peter", "pierre",
                        "robert", "stefan", "thomas", "william", "wolfgang"],
    ("female", "cyrillic"): ["анна", "екатерина", "елена", "ирина", "мария", "наталья", "ольга", "татьяна"],
    ("male", "cyrillic"): ["алексей", "андрей", "борис", "дмитрий", "иван", "николай", "пётр", "сергей"],
}
# Words that a person's name follows: forms of address, and phrases by which people introduce themselves.
GERMAN_TITLES = ["Herr", "Herrn", "Frau"]
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Señor", "Señora", "Sr", "Sra", "Monsieur", "Madame", "Mme"]
INTRODUCTIONS = ["my name is", "mein Name ist", "ich heiße", "me llamo", "mi nombre es", "je m'appelle", "mon nom est", "меня зовут"]
# Small words inside surnames, which stay as they are.
PARTICLES = ["al", "bin", "da", "de", "del", "della", "den", "der", "di", "dos", "du", "el", "la", "le", "ten", "van", "von", "zu"]
# Letters and digits that may stand for one another.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ"]

CAPITALISED = [n.capitalize() for names in FIRST_NAMES.values() for n in names]
_FIRST = rf"(?:{'|'.join(CAPITALISED)})\b(?:[ -](?:{'|'.join(CAPITALISED)})\b)*"
_WORD = r"[^\W\d_a-zа-яёß-ÿ][^\W\d_]+"
_SURNAME = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,3}}(?:[DO]['’])?{_WORD}(?:-{_WORD})*"

PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))"
    r"|(?P<card>(?<!\d)\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4}(?!\d))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    # Without a country code: an area code in brackets or with a leading zero, or three groups as in 555-123-4567.
    r"|(?<![\w+.,-])(?=\(?\d(?:[ ()-]{0,2}\d){6,11}(?![\d.,-]*\d))(?:\(\d{2,5}\) ?|0\d{1,4}[ -]?|\d{3}-(?=\d{3}-\d{4}))\d{3,8}(?:[ -]\d{2,5}){0,3}(?!\d))"
    # A German noun may follow the surname and has a capital too, so only one word counts there.
    rf"|\b(?:{'|'.join(GERMAN_TITLES)}) (?P<addressed>{_FIRST} {_SURNAME}|{_SURNAME})"
    rf"|\b(?:(?:{'|'.join(TITLES)})\.?|(?i:{'|'.join(INTRODUCTIONS)})) (?P<called>{_FIRST} {_SURNAME}|{_SURNAME}(?: {_SURNAME})?)"
    rf"|\b(?P<name>{_FIRST} {_SURNAME})")

# What any match of PATTERN holds; most texts don't, and are passed over quickly. The set of characters in front lets the search skip all others.
NUMBER = re.compile(r"[\d+](?:(?<=\d)(?:\.\d|\d\d)|(?<=\+)\d)")
HINTS = ["@", *CAPITALISED, *(title + end for title in GERMAN_TITLES + TITLES for end in (" ", "."))]
WORDS = re.compile(r"[^\W\d_]+")

PLACES = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}
LISTS = {name: names for names in FIRST_NAMES.values() for name in names}


def permute(value: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of ``0 .. size - 1``: four Feistel rounds, repeated until the value is in range."""
    if size < 2:
        return value
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask, width = (1 << half) - 1, -(-half // 8)
    while True:
        left, right = value >> half, value & mask
        for turn in range(4):
            seed = f"{label}:{size}:{turn}:".encode() + right.to_bytes(width, "big")
            left, right = right, left ^ int.from_bytes(hashlib.shake_256(key + seed).digest(width), "big") & mask
        value = left << half | right
        if value < size:
            return value


def swap_characters(text: str, key: bytes, label: str) -> str:
    """Another text of the same shape: letters and digits change within their alphabets, all else stays."""
    lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
    known = [(i, *PLACES[c]) for i, c in enumerate(lower) if c in PLACES]
    value, size = 0, 1
    for _, alphabet, place in known:
        value, size = value * len(alphabet) + place, size * len(alphabet)
    value, out = permute(value, size, key, label), list(text)
    for i, alphabet, _ in reversed(known):
        value, place = divmod(value, len(alphabet))
        out[i] = alphabet[place].upper() if text[i] != lower[i] else alphabet[place]
    return "".join(out)


def _check_digit(digits: str) -> str:
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def name_word(word: str, key: bytes) -> str:
    """Another first name for a listed one, and another unlisted word for any other; particles stay."""
    lower = word.lower()
    if word in PARTICLES or len(word) == 1:
        return word
    if lower in LISTS:
        names = LISTS[lower]
        other = names[permute(names.index(lower), len(names), key, "name" + names[0])]
        return other.upper() if word.isupper() else other.capitalize()
    while True:
        word = swap_characters(word, key, "name")
        if word.lower() not in LISTS:
            return word


def surrogate(kind: str, found: str, key: bytes) -> str:
    if kind == "ip":
        number = 0
        for part in found.split("."):
            number = number << 8 | int(part)
        number = permute(number, 1 << 32, key, kind)
        return ".".join(str(number >> s & 255) for s in (24, 16, 8, 0))
    if kind == "card":
        digits = re.sub(r"\D", "", found)
        if _check_digit(digits[:-1]) == digits[-1]:  # a valid number stays valid
            head = swap_characters(digits[:-1], key, "card with check digit")
            new = iter(head + _check_digit(head))
            return re.sub(r"\d", lambda _: next(new), found)
        while True:  # and an invalid one invalid
            found = swap_characters(found, key, kind)
            digits = re.sub(r"\D", "", found)
            if _check_digit(digits[:-1]) != digits[-1]:
                return found
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d|\(?0|", found)[0]
        digits = re.sub(r"\D", "", found[len(code):])
        while True:
            digits = swap_characters(digits, key, kind + code.strip("("))
            if code or digits[0] != "0":  # a number without a leading zero keeps none
                break
        new = iter(digits)
        return code + re.sub(r"\d", lambda _: next(new), found[len(code):])
    if kind == "name":
        return WORDS.sub(lambda word: name_word(word[0], key), found)
    return swap_characters(found, key, kind)


def replace(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and what was replaced: kind, value, surrogate.

    Where a person was named in full, the parts of the name are replaced in the rest of the text as well.
    """
    if not NUMBER.search(text) and not any(hint in text for hint in HINTS):
        lower = text.lower()
        if not any(phrase.lower() in lower for phrase in INTRODUCTIONS):
            return text, []
    matches = []
    for match in PATTERN.finditer(text):
        group = next(k for k in ("email", "ip", "card", "phone", "addressed", "called", "name") if match[k])
        matches.append(("name" if group in ("addressed", "called") else group, *match.span(group)))
    parts = {word for kind, a, b in matches if kind == "name" for word in WORDS.findall(text[a:b]) if len(word) > 2 and word not in PARTICLES}
    mention = re.compile(rf"\b(?:{'|'.join(sorted(parts))})\b") if parts else None
    found, out, end = [], [], 0

    def put(kind: str, value: str) -> str:
        found.append((kind, value, surrogate(kind, value, key)))
        return found[-1][2]

    for kind, a, b in [*matches, (None, len(text), len(text))]:
        between = text[end:a]
        out.append(mention.sub(lambda m: put("name", m[0]), between) if mention else between)
        if kind:
            out.append(put(kind, text[a:b]))
        end = b
    return "".join(out), found


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``__replaced``: how many values of each text were replaced.

    Other columns pass through. Null texts stay null and have 0. Equal rows
    give equal rows. Documents are not shuffled.
    """
    secret = hashlib.sha256(key.encode()).digest()
    at = docs.columns.index("text")
    rows = docs.select(*[F.col(c).alias(f"__{i}") for i, c in enumerate(docs.columns)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = [(None, []) if t is None else replace(t, secret) for t in batch.column(at).to_pylist()]
            columns = [*batch.columns, pa.array([len(f) for _, f in done], pa.int32())]
            columns[at] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "__replaced"])

    out = rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("__replaced", IntegerType())]))
    return out.select(*[F.col(f"__{i}").alias(c) for i, c in enumerate(docs.columns)], "__replaced")


def replacements(docs: DataFrame, key: str) -> DataFrame:
    """Every distinct value found in ``text`` with its ``kind`` and ``surrogate``."""
    secret = hashlib.sha256(key.encode()).digest()
    names = ["kind", "value", "surrogate"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [f for t in batch.column(0).to_pylist() if t for f in replace(t, secret)[1]]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in range(3)], names)

    return docs.select("text").mapInArrow(run, StructType([StructField(n, StringType()) for n in names])).distinct()


def collisions(found: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one value, of ``found`` from :func:`replacements`; none are expected."""
    return (found.groupBy("kind", F.lower("surrogate").alias("surrogate")).agg(F.count_distinct(F.lower("value")).alias("values"))
            .where(F.col("values") > 1))
