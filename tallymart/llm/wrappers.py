"""Wrapper induction: infer union-free regular expressions over the blocks of a site's pages.

See Crescenzi, Mecca and Merialdo, "RoadRunner" (VLDB 2001). Each page starts as an expression that matches itself.
Aligning two expressions resolves their mismatches: differing texts become a slot, a run of similar blocks becomes a
repeated group, and a block on only one side becomes optional. Aligning successive pages yields the site's template.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher

from tallymart.llm.html_tokens import Element, Text

TEXT = "#text"
GROUP = "#group"
MAX_GROUP_LENGTH = 3


@dataclass(slots=True)
class Term:
    """A text node, element or group of siblings, with statistics aggregated over ``pages`` pages.

    A text node is a literal if its ``digest`` is the same on every page. Otherwise it is a slot and ``digest`` is None.
    """

    label: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int | None = 0
    # Indices of the page texts that this term covers. Only meaningful in a single-page expression.
    positions: list[int] = field(default_factory=list)


def build_expression(blocks: list[Element | Text]) -> tuple[list[Term], list[str]]:
    """Return the expression for a single page, and its texts in document order."""
    texts = []

    def build_term(block: Element | Text) -> Term:
        if isinstance(block, Element):
            return Term(
                block.label,
                _collapse_repeats([build_term(child) for child in block.children]),
            )
        texts.append(block.text)
        digest = zlib.crc32(block.text.encode())
        return Term(
            TEXT,
            chars=len(block.text),
            link_chars=block.link_chars,
            digest=digest,
            positions=[len(texts) - 1],
        )

    return _collapse_repeats([build_term(block) for block in blocks]), texts


def generalize(
    left: list[Term], right: list[Term], same_page: bool = False
) -> list[Term]:
    """Merge two expressions into one that matches everything either matches. Mutates and reuses the input terms."""
    merged = []
    for left_term, right_term in align(left, right):
        if left_term and right_term:
            left_term.children = generalize(
                left_term.children, right_term.children, same_page
            )
            left_term.optional |= right_term.optional
            left_term.repeated |= right_term.repeated
            left_term.chars += right_term.chars
            left_term.link_chars += right_term.link_chars
            if same_page:
                left_term.digest = zlib.crc32(
                    right_term.digest.to_bytes(4, "big"), left_term.digest
                )
                left_term.positions += right_term.positions
            else:
                left_term.digest = (
                    left_term.digest if left_term.digest == right_term.digest else None
                )
                left_term.pages += right_term.pages
        else:
            (left_term or right_term).optional = True
        merged.append(left_term or right_term)
    return merged


def align(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Pair the terms of two sequences by label, in order. Unmatched terms are paired with None."""
    if _labels(left) == _labels(right):
        yield from zip(left, right)
        return
    left, right = _group_matching_runs(left, right), _group_matching_runs(right, left)
    # Disable autojunk: with 200 or more siblings it ignores frequent labels, leaving them unmatched.
    matcher = SequenceMatcher(None, _labels(left), _labels(right), autojunk=False)
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        if opcode == "equal":
            yield from zip(left[left_start:left_end], right[right_start:right_end])
        else:
            yield from ((term, None) for term in left[left_start:left_end])
            yield from ((None, term) for term in right[right_start:right_end])


def walk(terms: list[Term]) -> Iterator[Term]:
    """Yield all terms of an expression in pre-order."""
    for term in terms:
        yield term
        yield from walk(term.children)


def format_pattern(terms: list[Term]) -> str:
    """Format an expression as a human-readable pattern, such as ``<h1>#slot</h1>(<p>#slot</p>)+``."""
    parts = []
    for term in terms:
        if term.label == TEXT:
            body = "#slot" if term.digest is None else "#literal"
        elif term.label.startswith(GROUP):
            body = format_pattern(term.children)
        else:
            body = f"<{term.label}>{format_pattern(term.children)}</{term.label.split()[0]}>"
        quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
        parts.append(f"({body}){quantifier}" if quantifier else body)
    return "".join(parts)


def dumps(terms: list[Term]) -> str:
    """Serialize an expression to JSON, omitting positions."""

    def serialize_term(term: Term) -> list:
        stats = [term.pages, term.chars, term.link_chars, term.digest]
        return [
            term.label,
            [serialize_term(child) for child in term.children],
            term.optional,
            term.repeated,
            *stats,
        ]

    return json.dumps([serialize_term(term) for term in terms], separators=(",", ":"))


def loads(source: str) -> list[Term]:
    """Deserialize an expression from the JSON produced by :func:`dumps`."""

    def deserialize_terms(rows: list) -> list[Term]:
        return [
            Term(label, deserialize_terms(children), *rest)
            for label, children, *rest in rows
        ]

    return deserialize_terms(json.loads(source))


def _labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _make_group(terms: list[Term]) -> Term:
    return Term(
        f"{GROUP} {'|'.join(_labels(terms))}",
        terms,
        pages=max(term.pages for term in terms),
    )


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse each run of same-label siblings into a repeated term, and repeating pairs or triples into a group."""
    for width in range(1, min(MAX_GROUP_LENGTH, len(terms) // 2) + 1):
        labels, collapsed, start = _labels(terms), [], 0
        while start < len(terms):
            pattern = terms[start : start + width]
            end = start + width
            while labels[end : end + width] == labels[start : start + width]:
                pattern = generalize(pattern, terms[end : end + width], same_page=True)
                end = end + width
            if end == start + width:
                collapsed.append(terms[start])
                start += 1
            else:
                collapsed.append(
                    replace(
                        pattern[0] if width == 1 else _make_group(pattern),
                        repeated=True,
                    )
                )
                start = end
        terms = collapsed
    return terms


def _group_matching_runs(terms: list[Term], reference: list[Term]) -> list[Term]:
    """Group each run of terms that matches a single occurrence of a group in ``reference``."""
    for group_labels in (
        _labels(term.children) for term in reference if term.label.startswith(GROUP)
    ):
        labels, grouped, start = _labels(terms), [], 0
        while start < len(terms):
            width = (
                len(group_labels)
                if labels[start : start + len(group_labels)] == group_labels
                else 1
            )
            grouped.append(
                _make_group(terms[start : start + width]) if width > 1 else terms[start]
            )
            start += width
        terms = grouped
    return terms
