"""Replace personal data by keyed surrogates of the same kind and format."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Given names that may replace each other: by script and gender.
GIVEN = {
    "latin female": "Anna Clara Elena Emma Hannah Ines Julia Laura Lucia Maria Marie Nora Olivia Paula Sarah Sofia "
                    "Alice Barbara Camille Carmen Charlotte Christine Claire Elizabeth Emily Isabel Jennifer Jessica Karen Linda Margaret Mary Monika Aisha Fatima Priya Ananya Mei Yuki Leila Amina Ingrid Giulia Chiara Beatriz Fernanda Larissa Rebecca Rachel Patricia Petra Sabine Sophie Susan Ursula".split(),
    "latin male": "Adam Carlos Daniel David Felix Hugo James John Juan Lucas Louis Martin Paul Peter Simon Thomas "
                  "Andreas Andrew Antonio Charles George Hans Henry Javier Jean Joseph José Wei Ahmed Mohammed Ali Omar Rahul Arjun Hiroshi Kenji Lars Giovanni Marco Mateo Diego João Pedro Rafael Kevin Brian Steven Jürgen Klaus Manuel Matthew Michael Miguel Philippe Pierre Richard Robert Stefan William Wolfgang".split(),
    "cyrillic female": "Анна Вера Елена Ирина Мария Нина Ольга Татьяна".split(),
    "cyrillic male": "Антон Борис Виктор Иван Михаил Олег Павел Сергей".split(),
}
#: What surnames are made of.
SYLLABLES = {"latin": "bar cor del fen gal hol kem lan mar nor pel ros sen tal ver wil".split(),
             "cyrillic": "бар вер гор дан зим кол лан мор нов пал рос сан тол фед хар чер".split()}
_KINDS = {name: kind for kind, names in GIVEN.items() for name in names}
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora|Señor"
_LETTERS = "[^\\W\\d_]"

#: Patterns by kind, each with a text that must occur for it to be tried (null: any digit).
PATTERNS: dict[str, tuple[str | None, re.Pattern]] = {
    "email": ("@", re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+")),
    "key": ("AKIA", re.compile(r"\bAKIA[A-Z0-9]{16}\b")),
    "ip": (None, re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)")),
    "card": (None, re.compile(r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)")),
    "social": ("-", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")),
    "phone": (None, re.compile(r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{2,4}\)|\d{2,4})(?:[ -]?\d{2,4}){2,3}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?![\w-])|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])")),
}
#: A value after its name, in any case: in quotes (group 2), or up to the next space (group 3).
SECRET = re.compile(r"""(?:password|secret|token)[\\"'`]*[ \t]*[=:]{1,2}>?[ \t]*(?:(["'`])((?:\\.|(?!\1)[^\\\n])+)\1|[\\"'`]*(\S*\w))""", re.I)
_SECRETS = ("password", "secret", "token")
_CAPITAL = "[A-ZÀ-ÖØ-ÞА-Я]"
_PART = re.compile(rf"\b{_CAPITAL}{_LETTERS}+")
_WORD = rf"{_CAPITAL}(?:{_LETTERS}+|\.|(?=['’]))"
_NEXT = rf"(?:(?: (?:da|de|del|den|der|di|du|la|le|van|von))* |[-'’]){_WORD}"
#: All capitalised words after a title, or from a given name on if another follows it.
PERSON = re.compile(rf"\b(?:(?:(?:{_TITLES})\.? )+({_WORD}(?:{_NEXT})*)|((?:{'|'.join(_KINDS)})(?:{_NEXT})+))")
_NAMED = re.compile(rf"\b(?:{_TITLES}|{'|'.join(_KINDS)})\b")
_DIGIT = re.compile(r"[0-9]")


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of each entity, in order and without overlaps. Names are given as their parts."""
    found = []
    digits = _DIGIT.search(text) is not None
    for kind, (mark, pattern) in PATTERNS.items():
        if digits if mark is None else mark in text:
            found += [(m.start(), m.end(), kind, m.group()) for m in pattern.finditer(text)]
    low = text.lower()
    if any(name in low for name in _SECRETS):
        found += [(*m.span(m.lastindex), "secret", m.group(m.lastindex)) for m in SECRET.finditer(text)]
    if _NAMED.search(text):
        surnames = set()
        for m in PERSON.finditer(text):
            parts = list(_PART.finditer(text, *m.span(m.lastindex)))
            for part in parts:
                kind = "given" if part.group() in _KINDS and part is not parts[-1] else "surname"
                found.append((*part.span(), kind, part.group()))
                if kind == "surname":
                    surnames.add(part.group().lower())
        if surnames:  # also where they stand alone
            found += [(*m.span(), "surname", m.group()) for m in _PART.finditer(text) if m.group().lower() in surnames]
    out: list = []
    for e in sorted(found, key=lambda e: (e[0], -e[1])):
        if not out or e[0] >= out[-1][1]:
            out.append(e)
    return out


def identity(kind: str, value: str) -> str:
    """What all spellings of one entity have in common."""
    if kind in ("phone", "card"):
        return re.sub(r"\D", "", value)
    return value.lower() if kind in ("email", "surname") else value


class Surrogates:
    """Replacements under a secret key. The same entity always gets the same one; ``attempt`` gives others."""

    def __init__(self, key: bytes):
        self.key = key
        self.of = lru_cache(100_000)(self._of)

    def _numbers(self, *parts: str) -> Iterator[int]:
        n = 0
        while True:
            yield from hmac.digest(self.key, "\0".join([*parts, str(n)]).encode(), hashlib.sha256)
            n += 1

    def _like(self, text: str, numbers: Iterator[int], letters: int = 26) -> str:
        """Other characters of the same classes, from the first ``letters`` of the alphabet; separators stay."""
        def swap(c: str) -> str:
            if c.isdigit():
                return str((next(numbers) * 256 + next(numbers)) % 10)
            if c.isalpha():
                return chr((65 if c.isupper() else 97) + (next(numbers) * 256 + next(numbers)) % letters)
            return c

        return "".join(map(swap, text))

    def _of(self, kind: str, own: str, attempt: int) -> str:
        """The surrogate of an identity."""
        numbers = self._numbers(kind, own, str(attempt))
        spare = "a" * (attempt // 3)  # short ones grow, as there may be fewer others of their length than entities
        if kind == "given":
            names = GIVEN[_KINDS[own]]
            shuffled = sorted(names, key=lambda n: hmac.digest(self.key, n.encode(), hashlib.sha256))
            return shuffled[(shuffled.index(own) + 1) % len(names)]  # a cycle, so two names never become one
        if kind == "surname":
            parts = SYLLABLES["cyrillic" if re.search("[а-я]", own) else "latin"]
            return "".join(parts[next(numbers) % len(parts)] for _ in range(4 + attempt)).capitalize()
        if kind == "ip":
            return ".".join(str(1 + (next(numbers) * 256 + next(numbers)) % 254) for _ in range(4))
        if kind == "email":
            name, _, host = own.partition("@")
            labels = host.split(".")
            fresh = [self._like(x, self._numbers("host", x)) for x in labels[:-1]]
            return self._like(name + spare, numbers) + "@" + ".".join([*fresh, labels[-1]])
        if kind == "card":
            body = own[0] + self._like(own[1:-1], numbers)
            total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(body)))
            return body + str(-total % 10)  # a valid check digit
        if kind == "phone" and len(own) > 10:
            return own[:-10] + self._like(own[-10:], numbers)
        if kind == "key":
            return own[:4] + self._like(own[4:], numbers)
        if kind == "secret":
            return self._like(own + spare, numbers, 6 if re.fullmatch("[0-9a-fA-F]+", own) else 26)
        return self._like(own, numbers)

    def write(self, kind: str, value: str, attempt: int) -> str:
        """The surrogate in the format in which the entity was written."""
        fresh = self.of(kind, identity(kind, value), attempt)
        if kind in ("phone", "card"):
            digits = iter(fresh)
            return "".join(next(digits) if c.isdigit() else c for c in value)
        return fresh.upper() if kind in ("email", "surname") and value.isupper() else fresh


def _entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct entities (but given names) of each document, by a hash of its text."""
    for batch in batches:
        rows = [(d, k, i) for d, t in zip(*(c.to_pylist() for c in batch.columns)) for k, i in {(k, identity(k, v)) for _, _, k, v in find_entities(t)} if k != "given"]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else ([], [], []), (pa.int64(), pa.string(), pa.string()))], ["doc", "kind", "own"])


def _draw(make: Callable[[], Surrogates]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = make()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([own.of(*r) for r in zip(*(c.to_pylist() for c in batch.columns))], pa.string())], ["kind", "own", "attempt", "fresh"])

    return run


def _replace(make: Callable[[], Surrogates], text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = make()
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts, counts = batch.column(at).to_pylist(), []
            for i, (text, again) in enumerate(zip(texts, batch.column(batch.num_columns - 1).to_pylist())):
                attempts = {(a["kind"], a["own"]): a["attempt"] for a in again or ()}
                found, done, out = find_entities(text or ""), 0, []
                for start, end, kind, value in found:
                    out += [text[done:start], own.write(kind, value, attempts.get((kind, identity(kind, value)), 0))]
                    done = end
                if found:
                    texts[i] = "".join(out) + text[done:]
                counts.append(len(found))
            yield pa.RecordBatch.from_arrays([*(pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[:-1])), pa.array(counts, pa.int64())],
                                             [*batch.schema.names[:-1], "entities_replaced"])

    return run


def replace_entities(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone and card numbers, access keys, passwords and names in every whole text.

    The same entity gets the same surrogate in all documents, however it is spelt, and different entities get different
    ones, none of which (given names apart) is another entity of the corpus: surrogates that clash are drawn again until none
    does. Names keep gender and script, numbers their separators, cards a valid check digit.

    A name is found after a title or from a listed given name on, and then wherever its surname stands in the same text.
    Names that only ever stand without a title or a listed given name stay.

    All rows and columns stay, with ``entities_replaced`` added; null texts stay null. Without the key nobody can tell what a surrogate stands for.
    """
    texts = docs.select(F.xxhash64(F.col(text_col).cast("string")).alias("doc"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    found = materialize(texts.mapInArrow(_entities, "doc long, kind string, own string"), "entities")
    make = partial(Surrogates, key)
    drawn = found.select("kind", "own").distinct().withColumn("attempt", F.lit(0))
    while True:
        drawn = materialize(drawn.select("kind", "own", "attempt").mapInArrow(_draw(make), "kind string, own string, attempt int, fresh string"), "surrogates")
        first = drawn.groupBy("kind", F.lower("fresh").alias("low")).agg(F.min(F.struct("attempt", "own")).alias("first"))
        real = drawn.select("kind", F.lower("own").alias("low"), F.lit(True).alias("real")).distinct()
        judged = drawn.withColumn("low", F.lower("fresh")).join(first, ["kind", "low"]).join(real, ["kind", "low"], "left")
        judged = judged.withColumn("clash", (F.col("first.own") != F.col("own")) | F.coalesce("real", F.lit(False)))
        if judged.where("clash").isEmpty():
            break
        drawn = judged.withColumn("attempt", F.col("attempt") + F.col("clash").cast("int"))
    again = drawn.where("attempt > 0").select("kind", "own", "attempt")
    columns = [F.col(text_col).cast("string").alias(text_col) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "entities_replaced"]
    plain = docs.select(*columns)
    if again.isEmpty():
        marked = plain.withColumn("__again", F.expr("cast(null as array<struct<kind:string,own:string,attempt:int>>)"))
    else:
        by_doc = materialize(found.join(again, ["kind", "own"]).groupBy("doc").agg(F.collect_set(F.struct("kind", "own", "attempt")).alias("__again")), "redrawn")
        marked = plain.withColumn("doc__", F.xxhash64(text_col)).join(by_doc.withColumnRenamed("doc", "doc__"), "doc__", "left").drop("doc__")
    return marked.mapInArrow(_replace(make, text_col), plain.withColumn("entities_replaced", F.lit(0).cast("long")).schema)
