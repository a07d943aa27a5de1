"""Replace personal data with keyed surrogates of the same type.

Every entity found in a text is mapped by a permutation that depends on a
secret key. The permutation works on the characters of the entity within their
kind: a digit becomes a digit, a vowel a vowel, a letter one of its script.
So a surrogate has its original's format; the last letter of a name is kept,
as are titles, so that gender shows as before; card numbers stay valid.

An entity gets the same surrogate wherever it occurs, in whatever letter case
or punctuation, and no two entities get the same one: a permutation can't
map two values to one. Nothing has to be looked up or shared between tasks.

Names are recognized by a title before them. Each of their words is mapped by
itself and replaced wherever else it stands in the same text, so that "Mrs Anna
Weber" and "Weber" still belong together.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.workers import tidy

#: Titles before a name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Doctor", "Prof", "Professor", "Herr", "Frau", "Monsieur",
          "Madame", "Señor", "Señora", "Господин", "Госпожа")
#: Words in lower case that may stand within a name; they stay as they are.
PARTICLES = ("van", "von", "der", "den", "de", "del", "della", "di", "da", "dos", "du", "la", "le", "ten",
             "ter", "zu", "zur", "bin", "ibn", "al", "el", "y")
#: Words between two titles, as in "Mr and Mrs".
_JOINING = ("and", "or", "und", "oder", "et", "ou", "y", "o", "e", "и", "или")

_LETTERS = [*map(chr, range(0x1F000))]
_SMALL = "".join(filter(str.islower, _LETTERS))
_CAPITALS = "".join(c for c in _LETTERS if c.isupper() or c.istitle())
_TITLE = rf"(?:{'|'.join(TITLES)})\b"
_PARTICLE = rf"(?:{'|'.join(PARTICLES)})\b"
# the rest of a word; the 's of "Weber's" isn't part of the name
_REST = r"[\w-]*(?:['’](?!s\b)[\w-]+)*"
_NO_MAIL = r"(?![\w.+-]+@)"
# a word with a capital, or initials; a script without capitals gives one more word at most
_CAPITAL_WORD = rf"(?!{_TITLE}){_NO_MAIL}(?:(?:[{_CAPITALS}]\.)+|[{_CAPITALS}]{_REST})"
_NAME = (rf"(?!(?:{'|'.join(_JOINING)})\b)(?!{_TITLE}){_NO_MAIL}"
         rf"(?:(?:[{_CAPITALS}]\.)+(?= ?[{_CAPITALS}])|[^\W\d_]{_REST})"
         rf"(?:(?:(?: {_PARTICLE})* {_CAPITAL_WORD})+|(?: {_NO_MAIL}(?![{_SMALL}{_CAPITALS}])[^\W\d_]{_REST})?)")

_BEFORE, _AFTER = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"
PATTERNS = {
    "email": _BEFORE + r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?i:\b(?:token|password|passwd|secret|api[_-]?key|access[_-]?key)\b[\"']?\s*[=:]\s*"
              r"[\"']?)(?P<secret_value>[\w/+=-]{8,})",
    "access_key": r"\bA[KS]IA[0-9A-Z]{16}\b",
    "ip": _BEFORE + r"(?:\d{1,3}\.){3}\d{1,3}" + _AFTER,
    "phone": r"(?<![\w+])(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"
             r"|\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})" + _AFTER,
    "card": _BEFORE + r"\d(?:[ -]?\d){12,18}" + _AFTER,
    "name": rf"\b(?:{_TITLE}\.? ){{1,4}}(?P<name_value>{_NAME})",
}
# without one of these a text has no entity, and most texts have none
_HINT = re.compile(r"[\d@=:]|A[KS]IA").search
_FIND = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items())).finditer
# words that may be a part of a name found elsewhere in the text
_MENTIONS = re.compile(rf"\b(?![{_SMALL}])[^\W\d_](?:(?:['’](?!s\b))?\w)+").finditer

#: Characters of a longer entity that are mapped together.
PIECE = 256

# characters that may stand for each other, in lower case
_KINDS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåæéèêëíìîïóòôöõøœúùûü", "çñß",
          "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
          range(0x4E00, 0x9FA6), range(0x3041, 0x3097), range(0x30A1, 0x30FB), range(0xAC00, 0xD7A4)]
_KINDS = [k if isinstance(k, str) else "".join(map(chr, k)) for k in _KINDS]


@lru_cache(maxsize=1)
def _kind_of() -> dict[str, tuple[str, int]]:
    return {c: (kind, i) for kind in _KINDS for i, c in enumerate(kind)}


def permuted(number: int, size: int, key: bytes, domain: str) -> int:
    """Another number below ``size``, a different one for every ``number``.

    A keyed Feistel cipher puts the numbers in a secret order; the answer is the
    next in that order, so no number stands for itself unless it is the only one.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    # numbers are hashed as bytes: writing out those of long entities as text takes too long
    width = half // 8 + 1
    ground = hashlib.blake2b(f"{domain}/{half}/".encode() + size.to_bytes(2 * width + 1, "big"),
                             key=key, digest_size=32).digest()

    def turn(step: int, value: int) -> int:
        digest = hashlib.shake_256(ground + bytes([step]) + value.to_bytes(width, "big")).digest(width)
        return int.from_bytes(digest, "big") & mask

    def walk(value: int, steps: range) -> int:
        while True:  # until back among the numbers below size
            left, right = value >> half, value & mask
            for step in steps:
                left, right = (right, left ^ turn(step, right)) if steps.step > 0 else (
                    right ^ turn(step, left), left)
            value = left << half | right
            if value < size:
                return value

    return walk((walk(number, range(0, 8, 1)) + 1) % size, range(7, -1, -1))


def disguise(text: str, key: bytes, domain: str, keep: Callable[[int], bool] = lambda i: False) -> str:
    """``text`` with its letters and digits changed within their kinds, except where ``keep``."""
    if len(text) > PIECE:  # each piece is mapped by itself, in a way that depends on those before
        out = ""
        for at in range(0, len(text), PIECE):
            before = hashlib.blake2b(text[:at].lower().encode(), digest_size=16).hexdigest() if at else ""
            out += disguise(text[at:at + PIECE], key, f"{domain}/{len(text)}/{before}",
                            lambda i, at=at: keep(at + i))
        return out
    kinds, low = _kind_of(), text.lower()
    if len(low) != len(text):  # a few characters have longer lower-case forms
        low = text
    places = [i for i, c in enumerate(low) if c in kinds and not keep(i)]
    number, size = 0, 1
    for i in places:
        kind, value = kinds[low[i]]
        number, size = number * len(kind) + value, size * len(kind)
    # what stays the same tells apart what the numbers alone would not
    shape = "".join(str(_KINDS.index(kinds[low[i]][0])) + "." for i in places)
    number = permuted(number, size, key, f"{domain}/{shape}") if size > 1 else 0
    out = list(text)
    for i in reversed(places):
        kind = kinds[low[i]][0]
        number, value = divmod(number, len(kind))
        out[i] = kind[value].upper() if text[i].isupper() and len(kind[value].upper()) == 1 else kind[value]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The digit that makes ``digits`` a valid card number."""
    doubled = (2 * int(d) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-sum(x - 9 if x > 9 else x for x in doubled) % 10)


def surrogate(kind: str, entity: str, key: bytes) -> str | None:
    """What to write instead of ``entity``; None if it isn't one after all."""
    if kind == "email":
        name, host = entity.rsplit("@", 1)
        parts = host.split(".")
        return disguise(name, key, "mailbox") + "@" + ".".join(
            [*(disguise(p, key, "host") for p in parts[:-1]), parts[-1]])
    if kind == "ip":
        parts = [int(p) for p in entity.split(".")]
        if max(parts) > 255:
            return None
        number = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind in ("phone", "card"):
        digits = "".join(filter(str.isdigit, entity))
        if kind == "phone":
            new = disguise(digits, key, kind, lambda i: i == 0)
        elif check_digit(digits[:-1]) == digits[-1] and digits.isascii():
            new = disguise(digits[:-1], key, kind, lambda i: i == 0)
            new += check_digit(new)
        else:
            return None
        rest = iter(new)
        return "".join(next(rest) if c.isdigit() else c for c in entity)
    if kind == "access_key":
        return entity[:4] + disguise(entity[4:], key, kind)
    if kind == "name":  # word by word, so that a surname alone is recognized
        return "".join(w if w in PARTICLES else disguise(w, key, kind, lambda i, n=len(w): n > 3 and i == n - 1)
                       for w in re.split("([ -])", entity))
    if len(entity) <= PIECE and re.fullmatch("[0-9a-f]+", entity):
        size = 16 ** len(entity)
        return f"{permuted(int(entity, 16), size, key, 'hex'):0{len(entity)}x}"
    return disguise(entity, key, kind)


def replace_entities(text: str, key: bytes) -> tuple[str, list[dict]]:
    """``text`` with surrogates, and kind, place (in the new text) and surrogate of each."""
    if not _HINT(text) and not any(title in text for title in TITLES):
        return text, []
    spans, names = [], set()
    for match in _FIND(text):
        kind = next(k for k in PATTERNS if match.start(k) >= 0)
        group = f"{kind}_value" if f"{kind}_value" in match.re.groupindex else kind
        new = surrogate(kind, match[group], key)
        if new is None:
            continue
        spans.append((*match.span(group), kind, new))
        if kind == "name":
            names.update(m[0].lower() for m in _MENTIONS(match[group]))
    if names:
        ends, starts = [0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(text)]
        spans += [(*m.span(), "name", surrogate("name", m[0], key))
                  for low, high in zip(ends, starts) for m in _MENTIONS(text, low, high)
                  if m[0].lower() in names]
        spans.sort()
    out, at, size, found = [], 0, 0, []
    for start, end, kind, new in spans:
        out += [text[at:start], new]
        size += start - at + len(new)
        found.append({"kind": kind, "start": size - len(new), "end": size, "surrogate": new})
        at = end
    return "".join([*out, text[at:]]), found


ENTITIES = "array<struct<kind: string, start: int, end: int, surrogate: string>>"


def pseudonymize(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` rewritten and a new column ``pii_entities``.

    Whoever knows ``secret`` can undo the surrogates: keep it safe, or draw it for one run
    only. Every other column stays as it is, but for one named ``pii_entities``, which is
    replaced. Null texts stay null and have no entities. Entities may be of any length.
    """
    key = hashlib.blake2b(secret.encode(), digest_size=32).digest()
    place = docs.columns.index(text)

    @tidy
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("surrogate", pa.string())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                done = [(None, []) if t is None else replace_entities(t, key)
                        for t in part.column(place).to_pylist()]
                columns = part.columns
                columns[place] = pa.array([t for t, _ in done], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([e for _, e in done], kind)],
                    [*part.schema.names, "pii_entities"])

    kinds = ", ".join(f"`{c}` {t}" for c, t in docs.drop("pii_entities").dtypes)
    return docs.drop("pii_entities").mapInArrow(rewrite, f"{kinds}, pii_entities {ENTITIES}")


def pseudonymized_documents(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """doc_id, rewritten text, number of entities, and the entities, of every document.

    Without ``secret``, one is drawn and forgotten, so that nobody can undo the surrogates.
    """
    secret = secret or secrets.token_hex(32)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymize(docs, secret).select(
        "doc_id", "text", F.size("pii_entities").alias("n_entities"), "pii_entities")
