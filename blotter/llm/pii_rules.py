"""Candidate PII span detection and labeling functions for weak supervision.

*Base* spans match an exact definition and always count as PII. Loose patterns add more candidates.
Each labeling function votes on both types of span: 1 for PII, -1 for not PII, or 0 to abstain.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

# Word lists for the gazetteer labeler, and keywords that mark the following span as non-PII.
_GIVEN_NAMES = """Ahmed Alejandro Alice Ana Andrea Anna Anne Antonio Barbara Bob Camille Carlos
    Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma Fatima George Hans Isabel Jacques
    James Jane Javier Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Klaus Laura Linda Lisa
    Luis Lukas Manuel Maria Marie Mary Michael Mohammed Nicolas Olivia Patricia Paul Peter Pierre
    Priya Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula Wei William""".split()
_STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
_MAIL_DOMAINS = "com de edu es eu fr gov info io it net nl org uk"
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
_KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
_TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra"
_NON_PII_KEYWORDS = (
    "build|checksum|commit|doi|hash|invoice|isbn|order|release|serial|sha|sku|version"
)

CONTEXT_CHARACTERS = 32


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(span: str) -> str:
    return re.sub(r"[^0-9]+", "", span)


def _is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ip(span: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(span)) if ":" in span else _is_ipv4(span)
    except ValueError:
        return False


def _is_card(span: str) -> bool:
    """Return whether the span has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(span)
    if not 12 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_phone(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def _is_iban(span: str) -> bool:
    iban = span.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_ssn(span: str) -> bool:
    return (
        re.fullmatch(r"(?!000|666|9)...(?!00)..(?!0000)....", _extract_digits(span))
        is not None
    )


def _looks_random(span: str) -> bool:
    return len(set(span)) >= 7 and 0 < len(_extract_digits(span)) < len(span)


@dataclass(frozen=True)
class _PiiRule:
    """Detection rules for one PII type. All fields except ``valid`` are regular expressions.

    Attributes:
        loose: Finds candidates. The span is the last matched group, if any, or the whole match.
        strict: Matches the standard format.
        cue: Matches context keywords that precede the span.
        listed: Matches a gazetteer entry for this type within the span.
        valid: Validates the span, for example with a checksum or range check.
    """

    loose: str
    strict: str
    cue: str
    listed: str | None = None
    valid: Callable[[str], bool] | None = None


_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_SECRET_KEYWORDS = "api.?key|bearer|passwd|password|secret|token"

PII_RULES = {
    "email": _PiiRule(
        loose=rf"\b[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}}",
        strict=rf"[\w.%+-]++(?:@|{_AT})(?:[\w-]++{_DOT})+[A-Za-z]{{2,}}",
        cue="contact|correo|courriel|e-?mail|mail|write",
        listed=rf"(?i)\b{_any_of(_MAIL_DOMAINS)}$",
    ),
    "ip": _PiiRule(
        loose=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        strict=r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}|[0-9A-Fa-f]{4}:.*",
        cue="address|client|host|ip|ipv[46]|login|server",
        valid=_is_ip,
    ),
    "card": _PiiRule(
        loose=r"(?<![\w.])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?!\w)",
        strict=r"[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,7})?",
        cue="amex|card|carte|karte|mastercard|tarjeta|visa",
        listed=r"^(?:2[2-7]|3[04-8]|4|5[1-5]|6011|6[245])",
        valid=_is_card,
    ),
    "phone": _PiiRule(
        loose=r"(?<![\w.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}"
        r"(?<=[0-9() ./-]{9})(?![\w:])",
        strict=r"\+.*|\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|0[0-9]([ .][0-9]{2}){4}",
        cue="call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone",
        valid=_is_phone,
    ),
    "ssn": _PiiRule(
        loose=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        strict=r".*",
        cue="social security|ssn",
        valid=_is_ssn,
    ),
    "iban": _PiiRule(
        loose=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        strict=r".{15,}",
        cue="account|compte|cuenta|iban|konto",
        listed=f"^{_any_of(_IBAN_COUNTRIES)}",
        valid=_is_iban,
    ),
    "secret": _PiiRule(
        loose=rf"""(?i:{_SECRET_KEYWORDS})["']? ?[:=] ?["']?([\w+/=!@#$%^&*-]{{8,}})"""
        rf"|(?<![\w-])({_any_of(_KEY_PREFIXES)}[\w-]{{16,}}|[0-9a-f]{{32,}}+\b)",
        strict=rf"{_any_of(_KEY_PREFIXES)}[\w-]{{16,}}",
        cue=f"{_SECRET_KEYWORDS}|key",
        valid=_looks_random,
    ),
    "address": _PiiRule(
        loose=r"(?<![\w.-])[0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4}\b",
        strict=rf"[0-9]+ (?:\w+ ){{1,2}}{_any_of(_STREET_TYPES)}",
        cue="address|adresse|dirección|lives?|ship",
        listed=rf" {_any_of(_STREET_TYPES)}\b",
    ),
    "name": _PiiRule(
        loose=r"[A-Z](?<!\w.)[a-z]{1,20}+(?:(?<=\b[DMS]r|\bMs)\.|(?<=\bMrs)\.)?"
        r"(?: [A-Z][a-z]{1,20}+\b){1,2}",
        strict=rf"{_any_of(_TITLES)}\.? .*",
        cue="author|dear|name|nom|nombre|patient|regards|signed",
        listed=rf"\b{_any_of(' '.join([_TITLES, *_GIVEN_NAMES]))}\.? ",
    ),
}

# When loose candidates overlap, the more specific PII type takes precedence.
_PRECEDENCE = (
    "secret",
    "email",
    "iban",
    "ip",
    "card",
    "ssn",
    "phone",
    "address",
    "name",
)

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_BASE_NUMERIC_RULES = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
_LOOSE_PATTERNS = {kind: re.compile(PII_RULES[kind].loose) for kind in _PRECEDENCE}

# Line prefilter: spans never cross lines, and every type except names requires one of these
# characters on its line.
_TRIGGER = re.compile(r"[0-9@:=_(\[].*")


def candidates(text: str) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, is_base)`` tuples, sorted by start, then ``PII_RULES`` order."""
    spans, covered = [], bytearray(len(text))

    def add_candidate(kind: str, start: int, end: int, is_base: bool) -> None:
        if is_base or covered.find(1, start, end) < 0:
            spans.append((kind, start, end, is_base))
            covered[start:end] = b"\1" * (end - start)

    for trigger in _TRIGGER.finditer(text):
        line_bounds = text.rfind("\n", 0, trigger.start()) + 1, trigger.end()
        for span in _find_base_spans(text, *line_bounds):
            add_candidate(*span, is_base=True)
        for kind in _PRECEDENCE[:-1]:
            for match in _LOOSE_PATTERNS[kind].finditer(text, *line_bounds):
                add_candidate(kind, *match.span(match.lastindex or 0), is_base=False)
    for match in _LOOSE_PATTERNS["name"].finditer(text):
        add_candidate("name", *match.span(), is_base=False)
    return sorted(spans, key=lambda span: (span[1], list(PII_RULES).index(span[0])))


LABELERS = ("pattern", "validity", "gazetteer", "cue", "surroundings")


def labeler_votes(
    kind: str, left_context: str, span: str, right_context: str
) -> list[int]:
    """Return the vote of each labeler in ``LABELERS`` for a span and its surrounding context."""
    rule = PII_RULES[kind]
    has_adjacent_alnum = left_context[-1:].isalnum() or right_context[:1].isalnum()
    non_pii_match = re.search(rf"(?i)\b(?:{_NON_PII_KEYWORDS})[0-9]*\b", left_context)
    return [
        int(re.fullmatch(rule.strict, span) is not None),
        0 if rule.valid is None else 1 if rule.valid(span) else -1,
        0 if rule.listed is None else 1 if re.search(rule.listed, span) else -1,
        int(
            re.search(rf"(?i)(?<![a-z])(?:{rule.cue})(?![a-z])", left_context)
            is not None
        ),
        -1 if has_adjacent_alnum or non_pii_match else 0,
    ]


def _find_base_spans(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each type, skipping those that fail validation.

    Email addresses are matched by scanning backwards from the ``@``, which guarantees linear time.
    """
    prev_end = start
    for domain in _EMAIL_DOMAIN.finditer(text, start, end):
        email_start = domain.start()
        while email_start > prev_end and _EMAIL_LOCAL.match(text, email_start - 1):
            email_start -= 1
        if email_start < domain.start():
            yield "email", email_start, (prev_end := domain.end())
    for kind, (pattern, is_valid) in _BASE_NUMERIC_RULES.items():
        yield from (
            (kind, *m.span())
            for m in pattern.finditer(text, start, end)
            if is_valid(m[0])
        )
