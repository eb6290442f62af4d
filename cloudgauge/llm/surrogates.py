"""Personal data replaced by surrogates of the same type, format, script and gender."""

from __future__ import annotations

import ipaddress
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from .common import blocks
from .permutations import LETTERS, SYLLABLES, Permutation

# Given names by script and gender. A name of a list is replaced by another one of that list.
GIVEN_NAMES = {
    "latin f": ("Alice", "Amelia", "Anna", "Barbara", "Camille", "Carmen", "Charlotte", "Clara", "Elena",
                "Emily", "Emma", "Eva", "Hannah", "Isabel", "Jane", "Julia", "Laura", "Lucia", "Marie",
                "Mary", "Monika", "Olivia", "Sarah", "Sofia", "Susan",
                "Agnes", "Alexandra", "Angela", "Anne", "Beatrice", "Brigitte", "Caroline", "Catherine",
                "Christina", "Christine", "Claudia", "Deborah", "Diana", "Dorothy", "Eleanor", "Elisabeth",
                "Elizabeth", "Esther", "Fatima", "Francesca", "Gabriela", "Giulia", "Helen", "Helena", "Ingrid",
                "Irene", "Jennifer", "Jessica", "Johanna", "Judith", "Karen", "Katharina", "Katherine", "Kathleen",
                "Linda", "Lisa", "Louise", "Lucy", "Margaret", "Maria", "Martha", "Martina", "Megan", "Michelle",
                "Nancy", "Natalie", "Nicole", "Patricia", "Petra", "Rachel", "Rebecca", "Renate", "Rosa", "Ruth",
                "Sabine", "Sandra", "Sara", "Silvia", "Sophie", "Stephanie", "Susanne", "Teresa", "Theresa",
                "Ursula", "Valentina", "Vanessa", "Yasmin"),
    "latin m": ("Alexander", "Antonio", "Carlos", "Charles", "Daniel", "David", "Felix", "George", "Hans",
                "Henri", "Jack", "James", "Jean", "John", "Juan", "Klaus", "Louis", "Lucas", "Michael",
                "Paul", "Peter", "Pierre", "Robert", "Thomas", "William",
                "Adam", "Ahmed", "Alan", "Albert", "Alessandro", "Alexandre", "Andreas", "Andrew", "Anthony",
                "Arthur", "Benjamin", "Bernard", "Brian", "Bruno", "Christopher", "Diego", "Donald", "Edward",
                "Emil", "Eric", "Fernando", "Francisco", "François", "Friedrich", "Gary", "Giovanni", "Giuseppe",
                "Günter", "Heinrich", "Henry", "Jacob", "Jason", "Javier", "Jeffrey", "Joseph", "Joshua", "José",
                "Jürgen", "Karl", "Kenneth", "Kevin", "Lorenzo", "Luis", "Manuel", "Marco", "Markus", "Martin",
                "Matthew", "Miguel", "Mohammed", "Nicholas", "Oliver", "Oscar", "Otto", "Pablo", "Patrick", "Pedro",
                "Philip", "Rafael", "Richard", "Ronald", "Samuel", "Sebastian", "Simon", "Stefan", "Stephen",
                "Steven", "Timothy", "Walter", "Wolfgang"),
    "cyrillic f": ("Анна", "Екатерина", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"),
    "cyrillic m": ("Александр", "Алексей", "Андрей", "Владимир", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"),
}
_LIST_OF = {name: names for names in GIVEN_NAMES.values() for name in names}

# A title in front of one to three capitalised words marks a person, and so does a listed given
# name in front of a surname.
_TITLES = ("Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Doctor|Sir|Dame|Lady|Lord|Herr|Herrn|Frau|Monsieur|Madame|"
           "Mademoiselle|Mme|Mlle|Señor|Señora|Señorita|Sr|Sra|Don|Doña|Signor|Signora|Dott|Господин|Госпожа|"
           "Доктор|Профессор")
_WORD = r"[^\W\d_a-z][^\W\d_]+"
_PERSON = re.compile(rf"\b(?:{_TITLES})\b\.?[ ](?:(?:{_TITLES})\b\.?[ ])*({_WORD}(?:[ -]{_WORD}){{0,2}})")
# Two capitalised words are a person where someone meets, writes or signs.
_ACTS = "met|said|says|wrote|writes|asked|told|called|emailed|phoned|replied|thanked|married"
_ACTING = re.compile(rf"\b({_WORD}[ ]{_WORD})(?=[ ](?:{_ACTS})\b)|(?<=\b(?:met|ear|ked|old)[ ])({_WORD}[ ]{_WORD})\b")
_GIVEN = re.compile(rf"\b({'|'.join(_LIST_OF)})(?:[ ][^\W\d_a-z]\.)*((?:[ -]{_WORD}){{1,2}})")
# All three begin with a capitalised word in front of another one, which is much faster to find.
# Patterns that begin with one set of characters skip all others quickly, so what must not precede comes second.
_CAPITALISED = re.compile(r"[^\W\d_a-z](?<!\w.)[^\W\d_]++(?=\.?[ -][^\W\d_a-z])")
_LOCAL = re.compile(r"[\w.%+-]")
_DOMAIN = re.compile(r"(?:[^\W_](?:[\w-]*[^\W_])?\.)+[^\W\d_]{2,}")
_NUMBER_START = re.compile(r"[\d+(](?<![\w.+(].)(?:(?<=\d)|[+(]?\d)")
_NUMBERS = (
    ("ip", re.compile(r"\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)")),
    ("card", re.compile(r"\d(?:[ -]?\d){12,18}(?!\w)")),
    ("phone", re.compile(r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)")),
)
_IBAN_DIGITS = re.compile(r"\d\d(?<=[A-Z]{2}\d\d)")
_IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b")
_IPV6 = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
_IPV6_COLONS = re.compile(r":[0-9A-Fa-f]{0,4}:")
_YEAR = re.compile(r"(?:19|20)\d\d")
KINDS = ("email", "phone", "ip", "card", "iban", "name")


def _check_digit(digits: str) -> int:
    """The last digit that makes ``digits`` plus that digit a valid card number."""
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _matches(pattern: re.Pattern, text: str, starts: Iterable[int]) -> Iterator[re.Match]:
    """What ``pattern.finditer(text)`` finds if every match begins at one of ``starts``, which ascend."""
    end = 0
    for start in starts:
        if start >= end and (m := pattern.match(text, start)):
            yield m
            end = m.end()


def _people(text: str) -> set[str]:
    """Given names and surnames of the people that ``text`` names in full or with a title."""
    people = set()
    starts = [m.start() for m in _CAPITALISED.finditer(text)]
    for m in _matches(_PERSON, text, starts):
        people.update(takewhile(lambda word: word[0].isupper(), re.split("[ -]", m[1])))
    for m in _matches(_GIVEN, text, starts):
        surnames = list(takewhile(lambda word: word[0].isupper(), re.split("[ -]", m[2])[1:]))
        if surnames:
            people.update([m[1], *surnames])
    for m in _matches(_ACTING, text, starts):
        people.update((m[1] or m[2]).split(" "))
    # What a text also writes in lower case is a common word, such as one that starts a sentence.
    # Parts of addresses do not count.
    return {name for name in people if not re.search(rf"(?<![\w.@/-]){re.escape(name.lower())}(?![\w@/-]|\.\w)", text)}


def _is_number(kind: str, value: str) -> bool:
    """Whether digits that look like ``kind`` can be that, and not a year, timestamp or ISBN."""
    digits = [c for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) < 256 for part in value.split("."))
    if kind == "card":  # issuers use these first digits, and the last one is a check digit
        issued = digits[0] in "3456" or 2221 <= int("".join(digits[:4])) <= 2720
        return issued and int(digits[-1]) == _check_digit("".join(digits[:-1]))
    if value[0] in "+(":
        return len(digits) <= 15
    groups = re.split("[ .()-]+", value)
    book = len(digits) == 13 and value.startswith(("978", "979"))
    return 9 <= len(digits) <= 15 and len(groups) > 1 and not book and not all(map(_YEAR.fullmatch, groups))


def _iban_check(country: str, account: str) -> int:
    """The two check digits of an account number."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def _is_iban(value: str) -> bool:
    packed = value.replace(" ", "")
    return int(packed[2:4]) == _iban_check(packed[:2], packed[4:])


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len([part for part in value.split(":") if part]) > 1


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the personal data in ``text``, from the left without overlaps."""
    found = []
    at = text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while start and _LOCAL.match(text[start - 1]):
            start -= 1
        if domain and start < at:
            found.append((start, domain.end(), "email"))
        at = text.find("@", at + 1)
    end = 0
    for m in _NUMBER_START.finditer(text):
        if m.start() < end:
            continue
        for kind, pattern in _NUMBERS:
            hit = pattern.match(text, m.start())
            if hit and _is_number(kind, hit[0]):
                found.append((m.start(), hit.end(), kind))
                end = hit.end()
                break
    accounts = _matches(_IBAN, text, (m.start() - 2 for m in _IBAN_DIGITS.finditer(text)))
    found += [(*m.span(), "iban") for m in accounts if _is_iban(m[0])]
    if _IPV6_COLONS.search(text):
        found += [(*m.span(), "ip") for m in _IPV6.finditer(text) if _is_ipv6(m[0])]
    people = _people(text)
    if people:  # other mentions of a part of the name are the same people
        words = "|".join(sorted(map(re.escape, people), key=len, reverse=True))
        found += [(m.start(), m.end(), "name") for m in re.finditer(rf"\b(?:{words})\b", text)]
    found.sort(key=lambda e: (e[0], -e[1]))
    kept, end = [], 0
    for entity in found:
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def surrogate(value: str, kind: str, hidden: Permutation) -> str:
    """What stands for ``value`` everywhere: never ``value`` itself, never shared with another.

    Numbers keep their punctuation; a card number keeps its first digit and stays valid (or
    invalid); an address keeps its top-level domain; a listed given name keeps its gender
    and script, any other name its pattern of vowels and consonants. A made-up name that
    collides with a listed one is moved on until it does not.
    """
    if kind == "ip" and ":" in value:
        return str(ipaddress.IPv6Address(hidden.move(int(ipaddress.IPv6Address(value)), 1 << 128, b"ipv6")))
    if kind == "iban":  # the country stays, and the check digits fit the new account
        account = hidden.text(value[4:], LETTERS, f"iban{value[:2]}")
        return f"{value[:2]}{_iban_check(value[:2], account.replace(' ', '')):02d}{account}"
    if kind == "ip":
        number = 0
        for part in value.split("."):
            number = number << 8 | int(part)
        number = hidden.move(number, 1 << 32, b"ip")
        return ".".join(str(number >> shift & 255) for shift in (24, 16, 8, 0))
    if kind == "card":
        digits = [c for c in value if c.isdigit()]
        off = int(digits[-1]) - _check_digit("".join(digits[:-1]))
        inner = digits[0] + hidden.text("".join(digits[1:-1]), LETTERS, "card")
        fresh = iter(inner + str((_check_digit(inner) + off) % 10))
        return "".join(next(fresh) if c.isdigit() else c for c in value)
    if kind == "email":
        name, _, top = value.rpartition(".")
        return f"{hidden.text(name, LETTERS, 'email')}.{top}"
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=[ .(-])", value)
        start = code.end() if code else 0
        return value[:start] + hidden.text(value[start:], LETTERS, f"phone{value[:start]}")
    if value in _LIST_OF:
        names = _LIST_OF[value]
        return names[hidden.move(names.index(value), len(names), names[0].encode())]
    fresh = hidden.text(value, SYLLABLES, "name")
    while fresh in _LIST_OF:
        fresh = hidden.text(fresh, SYLLABLES, "name")
    return fresh


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in every text of ``docs`` (``doc_id, text``).

    Found are e-mail and IP addresses, phone, card and bank account numbers, and people named with
    a title, by a listed given name and a surname, or by two names where they meet, write or
    speak, along with other mentions of their names. Card and account numbers must have valid
    check digits. Surrogates come from permutations
    under ``key``: the same value gets the same surrogate in every document and run, two
    values never get the same one, and no table of values is kept. Whoever holds the key can
    undo it.

    Returns ``doc_id, text`` and the number of replacements of each kind (``n_email, n_phone,
    n_ip, n_card, n_iban, n_name``), one row per row of ``docs``. Texts without personal data come
    back unchanged, null as null. Only the two columns are read.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hidden = Permutation(key.encode())
        for block in blocks(batches, "text"):
            texts, counts = [], {kind: [] for kind in KINDS}
            for text in block["text"].to_pylist():
                entities = find_entities(text) if text else []
                if entities:
                    parts, end = [], 0
                    for start, stop, kind in entities:
                        parts += [text[end:start], surrogate(text[start:stop], kind, hidden)]
                        end = stop
                    text = "".join([*parts, text[end:]])
                texts.append(text)
                seen = Counter(kind for _, _, kind in entities)
                for kind in KINDS:
                    counts[kind].append(seen[kind])
            yield pa.RecordBatch.from_pydict({
                "doc_id": block["doc_id"].cast(pa.int64()), "text": pa.array(texts, pa.string()),
                **{f"n_{kind}": pa.array(n, pa.int64()) for kind, n in counts.items()}})

    fields = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, text string, {fields}")
