"""Personal data in texts: spans proposed by patterns, confirmed by checks, weighed by their context.

Four kinds stand on their own check: e-mail addresses, IPv4 addresses, payment
cards (Luhn) and international phone numbers. Two more are added where they
don't overlap those: bank account numbers (IBAN, mod 97), and phone numbers
without a country code, which only count with a word such as "phone" nearby.

All patterns run in time proportional to the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.llm.tables import map_texts

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "iban", "local_phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}")
#: Characters of an account number by its country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: What follows the first four characters, by country; for others, as much as there is.
IBAN_REST = {country: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}\b") for n, countries in IBAN_LENGTHS.items() for country in countries.split()}
IBAN_ANY = re.compile(r"(?: ?[A-Z0-9]){11,30}\b")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9.-])")

#: Confidence of a span without context, what a matching word within ``NEAR`` characters before it adds, and what counts.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.9, "local_phone": 0.3}
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|correo)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|adresse)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|fax|mobile|telefon|t[ée]l[ée]phone|tel[ée]fono)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
}
CONTEXT["local_phone"] = CONTEXT["phone"]
NEAR, BONUS, COUNTS = 40, 0.3, 0.5


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of valid account numbers, each as long as its country has them, whatever follows."""
    at = 0
    while m := IBAN.search(text, at):
        at = m.end()
        rest = IBAN_REST.get(m[0][:2], IBAN_ANY).match(text, at)
        if rest and mod97((m[0] + rest[0]).replace(" ", "")):
            at = rest.end()
            yield m.start(), at


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost address spans: for each @, the run of name characters before it and the domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four base kinds, by kind, then position."""
    found = [("email", a, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """All spans with their confidence, by kind, then position. Added kinds never overlap base ones."""
    base = base_spans(text)
    more = [("iban", a, b) for a, b in accounts(text)]
    more += [("local_phone", *m.span()) for m in LOCAL_PHONE.finditer(text)]
    taken = sorted(s[1:] for s in base)
    out = []
    for kind, a, b in base + more:
        score = min(1.0, SCORES[kind] + BONUS * bool(CONTEXT[kind].search(text[max(0, a - NEAR) : a])))
        if kind in BASE:
            out.append((kind, a, b, score))
        elif score >= COUNTS and not any(x < b and a < y for x, y in taken):
            out.append((kind, a, b, score))
            taken.append((a, b))
    return out


def redact(text: str) -> str:
    """The text with every span replaced by its kind, such as [EMAIL]; spans that overlap are replaced as one."""
    out, done = [], 0
    for a, b, kind in sorted((a, b, kind) for kind, a, b, _ in spans(text)):
        if a >= done:
            out += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, b)
    return "".join([*out, text[done:]])


def redacted(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``, and ``n_chars`` (if there) counted anew.

    A null text stays null; rows and other columns stay as they are.
    """
    def start() -> Callable[[list[str | None]], dict[str, list]]:
        return lambda texts: {"text": [t if t is None else redact(t) for t in texts]}

    out = map_texts(documents, [c for c in documents.columns if c != "text"], {"text": ("string", pa.string())}, start)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document row: doc_id, the number of spans of each base kind, base_sha256 and spans.

    Spans read kind:start:end in code points, end exclusive, comma-joined;
    base_sha256 is the digest of the base ones. A null text counts as empty.
    """
    new = {f"n_{k}": ("bigint", pa.int64()) for k in BASE} | {k: ("string", pa.string()) for k in ("base_sha256", "spans")}

    def start() -> Callable[[list[str | None]], dict[str, list]]:
        def report(texts: list[str | None]) -> dict[str, list]:
            out: dict[str, list] = {name: [] for name in new}
            for text in texts:
                found = spans(text or "")
                listed = [f"{kind}:{a}:{b}" for kind, a, b, _ in found]
                base = ",".join(s for s, f in zip(listed, found, strict=True) if f[0] in BASE)
                for kind in BASE:
                    out[f"n_{kind}"].append(sum(f[0] == kind for f in found))
                out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
                out["spans"].append(",".join(listed))
            return out

        return report

    return map_texts(documents, ["doc_id"], new, start)
