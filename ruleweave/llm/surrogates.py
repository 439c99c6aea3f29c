"""Replaces personal data by surrogates that keep their type, format, script and gender.

A surrogate is made from the entity and a key alone, so one entity gets the same surrogate wherever
it occurs.  Characters are changed by steps that can each be undone, so different entities never
share a surrogate, and none is its own.  Only mail domains are drawn instead, from so many that two
of them never meet in practice.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ruleweave.llm.frames import add_columns

# National phone numbers: with a leading 0 (undivided, in pairs, or after an area code), and those of
# Spain and the United States.
NATIONAL = (r"(?<![\w.,+/-])(?<!\d )(?:0[1-9]\d{8,9}|0[1-9](?:[ .-]\d{2}){4}"
            r"|(?=(?:[ /()-]{0,2}\d){8,13}(?![ /-]?\d))(?:\(0\d{1,4}\) ?|0\d{1,4}[ /-])\d{2,8}(?:[ -]\d{1,5}){0,4}"
            r"|[6-9]\d{2}(?: \d{3}){2}|[6-9]\d{2}(?: \d{2}){3}|9\d \d{3} \d{2} \d{2}"
            r"|(?:1[ .-])?\d{3}([ .-])\d{3}\1\d{4})(?![ /-]?\d|[\w-]|[.,]\d)")

PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    "phone": re.compile(r"(?<![\w.+])(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
                        r"|(?<![\w.+])\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w.+-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])|" + NATIONAL),
    "card": re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"),
    "ssn": re.compile(r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "address": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"),
}
KINDS = [*PATTERNS, "name"]

# Titles that come before a name, by the gender that they tell.
TITLES = {"m": ["Mr", "Mister", "Sir", "Lord", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Don", "господин", "г-н", "κύριος", "κύριε"],
          "f": ["Mrs", "Ms", "Miss", "Madam", "Lady", "Dame", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra",
                "Señorita", "Srta", "Doña", "Dra", "госпожа", "г-жа", "κυρία"],
          None: ["Mx", "Dr", "Doctor", "Prof", "Professor", "Rev", "Docteur", "Professeur", "Doktor", "Profesor", "доктор",
                 "профессор", "Δρ",
                 # Words with which people give their own names.
                 "My name is", "my name is", "Mein Name ist", "mein Name ist", "Ich heiße", "ich heiße", "Je m'appelle",
                 "je m'appelle", "Mon nom est", "mon nom est", "Me llamo", "me llamo", "Mi nombre es", "mi nombre es"]}
GENDER_OF = {title: gender for gender, titles in TITLES.items() for title in titles}
# Words that begin a sentence after Dr. for Drive or Sr. for senior, and are no names; So, He and others are names too.
NO_NAMES = ("A And As At But By For From Her His How I If In It Its My Not Of On Or Our She That The Their Then "
            "There These They This To We What When Where Which Who With You Your Aber Als Auch Auf Bei Das Dem Den Der Die "
            "Dies Diese Dieser Ein Eine Er Es Für Ich Ihr Im Ist Mit Nach Nicht Sein Sie Und Vor Was Wenn Wer Wir Au Aux Avec "
            "Ce Ces Cette Dans Elle Elles En Est Et Il Ils Je Les Mais Nous Par Pour Que Qui Sur Un Une Vous Como Con "
            "Cuando Ella Ellos Esta Este Esto Para Pero Por Una").split()
# Words that are part of a name only if another part follows.
PARTICLES = "Al De Del Des Du El La Las Le Los Von Zu".split()
# Common given names by script and gender: they are known as names, and replace each other.
GIVEN = {
    ("latin", "m"): ["James", "John", "Robert", "Michael", "William", "David", "Thomas", "Peter", "Hans", "Klaus",
                     "Jürgen", "Pierre", "Jean", "Luc", "Carlos", "José", "Miguel", "Antonio"],
    ("latin", "f"): ["Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Susan", "Sarah", "Emma", "Greta", "Ursula",
                     "Sabine", "Marie", "Claire", "Sophie", "Carmen", "Lucía", "Pilar", "Isabel"],
    ("cyrillic", "m"): ["Иван", "Сергей", "Алексей", "Дмитрий", "Николай", "Павел"],
    ("cyrillic", "f"): ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина"],
    ("greek", "m"): ["Γιώργος", "Νίκος", "Δημήτρης", "Κώστας"],
    ("greek", "f"): ["Μαρία", "Ελένη", "Κατερίνα", "Σοφία"],
}
GIVEN_OF = {name: key for key, names in GIVEN.items() for name in names}
# Endings of the surrogates of all other given names; no name above has one of them.
ENDINGS = {("latin", "m"): "on", ("latin", "f"): "ina", ("cyrillic", "m"): "ор", ("cyrillic", "f"): "ита",
           ("greek", "m"): "ων", ("greek", "f"): "ινα"}
CAPITAL = r"[^\W\d_a-zа-яα-ω]"
WORD = rf"{CAPITAL}(?:['’]{CAPITAL})?[^\W\d_]+(?:-{CAPITAL}[^\W\d_]+)*"
TITLE = "|".join(sorted(GENDER_OF, key=len, reverse=True))
NAMED = rf"(?!(?<=[DS]r\. )(?:{'|'.join(NO_NAMES)})(?!\w))(?!(?:{'|'.join(PARTICLES)})(?!\w)(?! {CAPITAL}))"
NAME = re.compile(rf"\b(?:(?P<title>{TITLE})\.? (?:(?:{TITLE})\.? )*(?:{CAPITAL}\. ?)*{NAMED}(?P<titled>{WORD}(?: {NAMED}{WORD})?)"
                  rf"|(?P<known>(?:{'|'.join(GIVEN_OF)}) {WORD}))(?!\w)")

# What every text with such data holds, found quickly: most texts need no closer look.
HINTS = {"email": re.compile("@"), "name": re.compile(rf"\b(?:{'|'.join([*GENDER_OF, *GIVEN_OF])})\b")}
NUMBERS = re.compile(r"\d[\d .()/-]{5,}\d")

# Letters that replace each other: by case, and vowels apart from the rest so that names can be read.
# Capitals stand in the order of their small letters, so that a name in capitals gets the same surrogate.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
           "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
           "äöüáéíóúàèùâêîôû", "ÄÖÜÁÉÍÓÚÀÈÙÂÊÎÔÛ", "ñç", "ÑÇ"]
PLACE = {c: (group, i) for group in LETTERS for i, c in enumerate(group)}
BLOCK = 256             # neighbouring characters that can replace each other in all other scripts


@lru_cache(maxsize=None)
def block_groups(block: int) -> dict[str, tuple[str, int]]:
    """Group and place of every letter and digit of a block of characters that ``LETTERS`` lacks.

    Letters of one script and case form a group; those that would be alone in theirs join the largest.
    """
    groups: dict[tuple[str, str], str] = {}
    for c in map(chr, range(block * BLOCK, (block + 1) * BLOCK)):
        if c.isalnum() and c not in PLACE:
            kind = unicodedata.category(c), unicodedata.name(c, "").split(" ")[0].split("-")[0]
            groups[kind] = groups.get(kind, "") + c
    made = sorted(groups.values(), key=len, reverse=True)
    made[:1] = ["".join(made[:1] + [g for g in made[1:] if len(g) == 1])]
    return {c: (g, i) for g in made if len(g) > 1 for i, c in enumerate(g)}


def place_of(c: str) -> tuple[str, int] | None:
    """The characters that can replace ``c``, and its place among them; None for all but letters and digits."""
    return PLACE.get(c) or (block_groups(ord(c) // BLOCK).get(c) if c > "\x7f" else None)


def draw(key: bytes, *parts: object) -> int:
    """A keyed pseudo-random number for the parts."""
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode(), digest_size=8, key=key).digest())


def moved(values: list[int], sizes: list[int], key: bytes, tweak: str, rounds: int = 3) -> list[int]:
    """Map values, each below its size, one-to-one onto others; no list is mapped to itself.

    Each step moves one value by an amount drawn from all the others, so it can be undone.  Between
    the steps and their undoing, one value is moved by an amount that is never zero: what comes out
    then always differs from what went in.
    """
    out = list(values)
    steps = [(r, i) for r in range(rounds) for i in range(len(out))]

    def move(r: int, i: int, sign: int) -> None:
        out[i] = (out[i] + sign * draw(key, tweak, r, i, out[:i], out[i + 1:])) % sizes[i]
    for r, i in steps:
        move(r, i, 1)
    first = next((i for i, n in enumerate(sizes) if n > 1), None)
    if first is not None:
        out[first] = (out[first] + 1 + draw(key, tweak, "turn") % (sizes[first] - 1)) % sizes[first]
    for r, i in reversed(steps):
        move(r, i, -1)
    return out


def shifted(text: str, key: bytes, tweak: str) -> str:
    """Change the letters and digits within their groups: different texts stay different, and none stays as it is."""
    places = [(i, *p) for i, c in enumerate(text) if (p := place_of(c))]
    out = list(text)
    for (i, group, _), to in zip(places, moved([at for *_, at in places], [len(g) for _, g, _ in places], key, tweak)):
        out[i] = group[to]
    return "".join(out)


def check_sum(digits: str) -> int:
    """Luhn sum of digits that a check digit follows."""
    return sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))


def into_format(digits: str, text: str) -> str:
    """Put digits into the places of the text's own."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in text)


def surrogate_digits(digits: str, kind: str, key: bytes) -> str:
    if kind == "card":  # a valid check digit stays valid, any other as far off as it was
        body = shifted(digits[:-1], key, kind)
        return body + str((int(digits[-1]) + check_sum(digits[:-1]) - check_sum(body)) % 10)
    if kind == "phone":  # the country stays, and the 0 before an area code
        kept = digits[:-10] or digits[:digits[0] == "0"]
        rest = [int(d) for d in digits[len(kept):]]
        if kept or not rest:
            return kept + "".join(map(str, moved(rest, [10] * len(rest), key, kept)))
        first, *rest = moved([rest[0] - 1, *rest[1:]], [9] + [10] * (len(rest) - 1), key, kept)
        return "".join(map(str, [first + 1, *rest]))
    return shifted(digits, key, kind)


def surrogate_given(name: str, gender: str | None, key: bytes) -> str:
    """Common given names replace each other within their script and gender; others are changed letter
    by letter and take an ending that tells the gender."""
    if name in GIVEN_OF:
        names = GIVEN[GIVEN_OF[name]]
        return names[(names.index(name) + 1 + draw(key, "names") % (len(names) - 1)) % len(names)]
    script = unicodedata.name(name[0], "").split(" ")[0].lower()
    return shifted(name, key, "given") + ENDINGS.get((script, gender or "f"), "")


def surrogate_name(name: str, gender: str | None, key: bytes) -> str:
    """Given names are replaced by names of their script and gender, surnames letter by letter."""
    *given, surname = name.split(" ")
    return " ".join([surrogate_given(g, gender, key) for g in given] + [shifted(surname, key, "surname")])


def surrogate(kind: str, text: str, key: bytes, gender: str | None = None) -> tuple[str, str, str]:
    """The entity that a text names, its surrogate, and the surrogate in the text's own format."""
    if kind == "email":
        local, _, domain = text.lower().rpartition("@")
        number = draw(key, "domain", domain) << 64 | draw(key, "domain", "", domain)
        made = "".join("abcdefghijklmnopqrstuvwxyz"[number // 26**i % 26] for i in range(20))
        new = f"{shifted(local, key, domain)}@{made}.example"
        return f"{local}@{domain}", new, new
    if kind in ("name", "given"):
        new = (surrogate_name if kind == "name" else surrogate_given)(text, gender, key)
        return text, new, new
    if kind == "address":
        value = moved([int(x) for x in text.split(".")], [256] * 4, key, kind)
        new = ".".join(map(str, value))
        return text, new, new
    digits = "".join(c for c in text if c.isdigit())
    new = surrogate_digits(digits, kind, key)
    return digits, new, into_format(new, text)


def names_of(text: str) -> list[tuple[int, int, int, str, str | None]]:
    """Names after a title or with a common given name, and all other mentions of their parts.

    Each has its place, rank, kind (``given`` for a given name alone) and gender.
    """
    found, parts = [], {}
    for m in NAME.finditer(text):
        part = "titled" if m["titled"] else "known"
        *given, surname = m[part].split(" ")
        gender = GENDER_OF[m["title"]] if m["title"] else GIVEN_OF[given[0]][1]
        found.append((*m.span(part), m[part], gender))
        for word, kind in [*((g, "given") for g in given), (surname, "name")]:
            if kind == "name" or parts.get(word, ("given", None)) == ("given", None):
                parts[word] = kind, gender
    if not found:
        return []
    # A title such as Dr tells no gender; another mention of the person may.
    out = [(a, b, len(PATTERNS), "name", gender or parts[name.split(" ")[0]][1]) for a, b, name, gender in found]
    parts = {w.upper(): p for w, p in parts.items()} | parts
    mention = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(parts, key=len, reverse=True)))})(?!\w)")
    dated = re.compile(r" \d{1,2}(?:, |(?!\w))| \d{4}(?!\w)")     # so the word is a month, such as May
    taken = [(a, b) for a, b, *_ in found]
    at = 0
    for m in mention.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if (at == len(taken) or m.end() <= taken[at][0]) and not dated.match(text, m.end()):
            out.append((*m.span(), len(PATTERNS) + 1, *parts[m[0]]))
    return out


def entities_of(text: str) -> list[tuple[int, int, str, str | None]]:
    """Places (start, end), kind and gender of personal data; where two overlap, the first stays."""
    found = []
    numbers = NUMBERS.search(text)
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        if HINTS[kind].search(text) if kind in HINTS else numbers:
            found += [(m.start(), m.end(), order, kind, None) for m in pattern.finditer(text)]
    if HINTS["name"].search(text):
        found += names_of(text)
    out, at = [], 0
    for start, end, _, kind, gender in sorted(found, key=lambda f: (f[0], f[2], -f[1])):
        if start >= at:
            out.append((start, end, kind, gender))
            at = end
    return out


def maker(key: bytes) -> Callable[[str, str, str | None], tuple[str, str, str]]:
    """``surrogate`` with one key, which remembers recent entities."""
    return lru_cache(maxsize=50_000)(lambda kind, text, gender: surrogate(kind, text, key, gender))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in every text and add ``entities``: an array of (kind, start, end), with
    places in the original text.

    Null texts stay null and have no entities.  Rows without personal data stay as they are.  An
    existing column of the added name is replaced.  The same key gives the same surrogates in all
    texts.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def prepare():
        make = maker(secret)

        def compute(texts: list[str]) -> list[pa.Array]:
            new, entities = [], []
            for text in texts:
                found, out, at = entities_of(text), [], 0
                for a, b, kind, gender in found:
                    out += [text[at:a], make(kind, text[a:b], gender)[2]]
                    at = b
                new.append("".join(out) + text[at:] if found else None)
                entities.append([{"kind": "name" if k == "given" else k, "start": a, "end": b} for a, b, k, _ in found])
            return [pa.array(new, pa.string()), pa.array(entities, kind_type)]
        return compute

    names = [c for c in docs.columns if c.lower() not in ("entities", "replaced_text")]
    made = add_columns(docs, "replaced_text string, entities array<struct<kind: string, start: int, end: int>>", prepare, text_col)
    return made.withColumn(text_col, F.coalesce("replaced_text", F.col(f"`{text_col}`"))).select(*[f"`{c}`" for c in names], "entities")


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with surrogates, and how many entities of each kind it had."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    made = replace_personal_data(docs, key="documents")
    count = lambda kind: F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return made.select("doc_id", "text", F.size("entities").cast("long").alias("n_entities"), *[count(k) for k in KINDS])
