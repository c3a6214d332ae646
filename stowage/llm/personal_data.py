"""Find personal data in texts, also where it is disguised, at exact positions.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found by their
patterns. Disguised ones (look-alike letters, digits written as words, "at" and "dot")
are found in a normalised copy of the text: small transducers rewrite the disguises and
keep, for each character written, the span of the source it came from, so whatever is
found in the copy is reported at its place in the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession

from stowage.llm.common import documents, map_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from the others too, so only that one is tried.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> list[Span]:
    """Each ``@`` with the longest local part before it and the longest domain after it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = _NOT_DIGIT.sub("", match)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_NOT_DIGIT.sub("", match)) <= 15


def plain_spans(text: str) -> dict[str, list[Span]]:
    """The spans of each kind that the text holds undisguised, ends exclusive."""
    return {
        "email": _emails(text),
        "ip": [m.span() for m in _IP.finditer(text) if _is_ip(m[0])],
        "card": [m.span() for m in _CARD.finditer(text) if _is_card(m[0])],
        "phone": [m.span() for m in _PHONE.finditer(text) if _is_phone(m[0])] if "+" in text else [],
    }


#: Letters of other alphabets that look like these Latin ones.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅαορνιτκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijshdqwABEKMHOPCTYXIJSaopvitkABEZHIKMNOPTYX",
)
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_NUMBER = "|".join(DIGIT_WORDS)
# White space is tried from its start only, so a long run of it costs no more than its length.
_DOT = r"(?:(?<!\s)\s+)?[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|(?<!\s)\s+dot\s+"
_DISGUISE = re.compile(
    rf"(?P<at>(?:(?<!\s)\s+)?[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|(?<!\s)\s+at\s+(?=[a-z0-9-]+(?:{_DOT})))"
    rf"|(?P<dot>{_DOT})"
    rf"|(?P<plus>\bplus\s+(?=(?:{_NUMBER}|[0-9])))"
    rf"|\b(?P<digit>{_NUMBER})\b(?:[\s,-]{{1,3}}(?=(?:{_NUMBER})\b))?",
    re.I,
)


def _plain_character(character: str) -> str:
    """The ASCII character that this one stands for, nothing for an invisible one, else itself."""
    if unicodedata.category(character) == "Cf":
        return ""
    plain = unicodedata.normalize("NFKC", character).translate(LOOKALIKES)
    if (digit := unicodedata.digit(character, None)) is not None:
        plain = str(digit)
    return plain if len(plain) == 1 and plain.isascii() else character


#: Characters that may stand for others; the accented Latin letters left out stand for themselves.
_FOREIGN = re.compile(
    "[" + "".join(c for c in map(chr, range(0xAD, 0x370)) if _plain_character(c) != c) + "\u0370-\U0010ffff]"
)


def _written_out(match: re.Match) -> str:
    """What a disguise stands for."""
    return {"at": "@", "dot": ".", "plus": "+"}.get(match.lastgroup) or DIGIT_WORDS[match["digit"].lower()]


def undisguise(text: str) -> tuple[str, list[int], list[int], list[bool]]:
    """A normalised text and, for each of its characters, source start, source end and whether it was rewritten."""
    letters: list[str] = []
    where: list[int] = []
    for position, character in enumerate(text):
        plain = character if character < "­" else _plain_character(character)
        if plain:
            letters.append(plain)
            where.append(position)
    flat = "".join(letters)
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    changed: list[bool] = []

    def copy(start: int, end: int) -> None:
        out.append(flat[start:end])
        starts.extend(where[start:end])
        ends.extend(p + 1 for p in where[start:end])
        changed.extend(flat[k] != text[where[k]] or (k > 0 and where[k] - where[k - 1] > 1) for k in range(start, end))

    done = 0
    for match in _DISGUISE.finditer(flat):
        copy(done, match.start())
        kind = match.lastgroup
        last = match.end("digit") if kind == "digit" else match.end()
        out.append(_written_out(match))
        starts.append(where[match.start()])
        ends.append(where[last - 1] + 1)
        changed.append(True)
        done = match.end()
    copy(done, len(flat))
    return "".join(out), starts, ends, changed


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans that only show once disguises are rewritten.

    One that overlaps ``plain`` ones is reported if it completes them: it is of their kind,
    holds them whole and adds two characters or more besides spaces. A single number word
    after a phone number is mostly the next word of the text.
    """
    if text.isascii() or not _FOREIGN.search(text):
        # The normalised text without its positions, which most texts don't need.
        normal, rewritten = _DISGUISE.subn(_written_out, text)
        if not rewritten or not any(plain_spans(normal).values()):
            return {kind: [] for kind in KINDS}
    normal, starts, ends, changed = undisguise(text)
    taken = [(kind, span) for kind, spans in plain.items() for span in spans]
    found: dict[str, list[Span]] = {}
    for kind, spans in plain_spans(normal).items():
        found[kind] = []
        for start, end in spans:
            source = (starts[start], ends[end - 1])
            if not any(changed[start:end]):
                continue
            size = len(normal[start:end].replace(" ", "")) - 2
            if all(
                b <= source[0]
                or source[1] <= a
                or (other == kind and source[0] <= a and b <= source[1] and len(text[a:b].replace(" ", "")) <= size)
                for other, (a, b) in taken
            ):
                found[kind].append(source)
    return found


def _written(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


def _scan(doc_id: list, text: list) -> dict[str, list]:
    out: dict[str, list] = {"doc_id": doc_id, "n_email": [], "n_ip": [], "n_card": [], "n_phone": [], "base_sha256": [],
                            "spans": [], "n_disguised": []}
    for value in text:
        value = value or ""
        plain = plain_spans(value)
        hidden = disguised_spans(value, plain)
        for kind in KINDS:
            out[f"n_{kind}"].append(len(plain[kind]))
        out["base_sha256"].append(hashlib.sha256(_written(plain).encode()).hexdigest())
        out["spans"].append(_written({kind: plain[kind] + hidden[kind] for kind in KINDS}))
        out["n_disguised"].append(sum(map(len, hidden.values())))
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each row of ``docs(doc_id, text)``; positions are code points, ends exclusive.

    ``n_email, n_ip, n_card, n_phone`` count the undisguised finds, of which
    ``base_sha256`` is a digest; ``spans`` lists these and the ``n_disguised`` others as
    ``kind:start:end``. A null text has none. Repeated rows are scanned each by itself.
    """
    return map_batches(
        docs.select("doc_id", "text"),
        _scan,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long",
    )


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return find_personal_data(documents(spark, source_dir))
