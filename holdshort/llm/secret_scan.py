"""Detect secrets in text, using regex patterns for known formats and entropy for everything else.

Long runs of key characters are candidates. A window slides over each run of a single character class, and its Shannon
entropy is updated incrementally as characters enter and leave. A run is flagged as a secret if any window has about
the entropy of random text in that class. Parts of a candidate that match the allow-list are excluded.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm.slabs import decode_strings, map_slabs, encode_utf8


class SecretPattern(NamedTuple):
    """Regex rule for a known secret format, using leftmost, non-overlapping matches.

    The last capture group, or the whole match if there is none, must have at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """Rule that flags runs of ``alphabet`` in which any ``window`` has at least ``bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    bits: float


class Span(NamedTuple):
    """Location of a detected secret in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 24),
)
# Narrowest alphabet first. About 95% of a class's random windows reach its threshold; longer keys have many windows.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 2.9),
    CharacterClass("entropy_base36", "0-9A-Z", 20, 3.5),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_-", 20, 3.75),
)
# Allow-list prefix that defers to the entropy check on any 20-character run of same-case letters and optional digits.
_NO_KEY_LOOKAHEAD = r"^(?!.*?(?![0-9]{20})(?:[0-9A-Z]{20}|[0-9a-z]{20}))"
# High-entropy false positives. A match suppresses a candidate only up to the nearest separator on either side.
ALLOW_LIST = (
    _NO_KEY_LOOKAHEAD + r"(?:[^0-9]*|[^A-Za-z]*)$",  # words and numbers
    _NO_KEY_LOOKAHEAD
    + r"(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+|[0-9]++|[A-Za-z]{0,2}+[0-9]*+[+/_-]++)++$",  # identifiers and paths
    r"(?i)(?<![0-9a-z]{20})[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z]{20})",  # UUIDs with no adjacent key
    r"^sha(?:256-.{1,43}|384-.{1,64}|512-.{1,86})",  # Subresource Integrity (SRI) hashes
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|01234567|12345678",  # placeholders and sequential characters
)

_SEGMENT_PATTERN = re.compile("[^+/_-]+")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding ``window`` of characters, in constant time per window."""
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts, total = Counter(), 0.0
    for index, incoming in enumerate(text):
        if index >= window:
            outgoing = text[index - window]
            counts[outgoing] -= 1
            total -= terms[counts[outgoing] + 1] - terms[counts[outgoing]]
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        if index >= window - 1:
            yield (terms[window] - total) / window


@dataclass(frozen=True)
class SecretScanner:
    """Scans each full text independently. The allow-list applies only to entropy checks, never to pattern matches.

    By default, a pattern match's span covers only the secret value. With ``whole_matches`` it also includes the
    matched prefix, such as the variable name in an assignment.
    """

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    whole_matches: bool = False

    def scan(self, text: str) -> list[Span]:
        """Return the secret spans in ``text``, sorted by start offset and then by rule order.

        Pattern matches may overlap. High-entropy spans are added only if earlier spans do not fully cover them.
        """
        spans = list(self._known(text))
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for span in self._disordered(text):
            if covered.find(0, span.start, span.end) >= 0:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
        return sorted(spans, key=lambda span: span.start)

    def _known(self, text: str) -> Iterator[Span]:
        for rule in self.shapes:
            for match in re.finditer(rule.pattern, text):
                start, end = match.span(match.lastindex or 0)
                if end - start >= rule.min_length:
                    yield Span(
                        rule.kind,
                        *(match.span() if self.whole_matches else (start, end)),
                    )

    def _disordered(self, text: str) -> Iterator[Span]:
        if not self.classes:
            return
        min_length = min(window for _, _, window, _ in self.classes)
        for candidate in re.finditer(
            f"[{self.classes[-1].alphabet}]{{{min_length},}}", text
        ):
            for bounds in self._unexplained(candidate, min_length):
                for kind, alphabet, window, min_entropy in self.classes:
                    for run in re.compile(f"[{alphabet}]{{{window},}}").finditer(
                        text, *bounds
                    ):
                        if any(
                            entropy >= min_entropy
                            for entropy in window_entropies(run[0], window)
                        ):
                            yield Span(kind, *run.span())

    def _unexplained(
        self, candidate: re.Match, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the ranges not covered by the allow-list. Text remaining after a match is rechecked on its own."""
        pending = [(candidate.start(), candidate[0])]
        while pending:
            offset, part = pending.pop()
            allowed_mask = bytearray(len(part))
            for pattern in self.allow_list:
                for match in re.finditer(pattern, part):
                    allowed_mask[match.start() : match.end()] = b"\1" * len(match[0])
            if 1 not in allowed_mask:
                yield offset, offset + len(part)
                continue
            for segment in _SEGMENT_PATTERN.finditer(part):
                if allowed_mask.find(1, *segment.span()) >= 0:
                    start = max(segment.start() - 1, 0)
                    end = min(segment.end() + 1, len(part))
                    allowed_mask[start:end] = b"\1" * (end - start)
            for remainder in re.finditer(b"\0{%d,}" % min_length, allowed_mask):
                pending.append(
                    (
                        offset + remainder.start(),
                        part[remainder.start() : remainder.end()],
                    )
                )

    def spans(self, text: Column | str) -> Column:
        """Return secret spans as an array of (``kind``, ``start``, ``end``) structs; empty for null or empty text."""

        def scan_slab(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.scan(value) for value in decode_strings(texts)], _SPANS_TYPE
            )

        return map_slabs(
            encode_utf8(text),
            lambda: scan_slab,
            "array<struct<kind: string, start: long, end: long>>",
        )

    def redact(self, docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace each group of overlapping secret spans in ``text`` with a single placeholder.

        Null texts and texts without secrets are unchanged. All other columns are preserved, except that ``n_chars``,
        if present, is recomputed for redacted rows.
        """

        def redact_text(text: str) -> str | None:
            parts, position = [], 0
            for span in self.scan(text):
                if span.start >= position:
                    parts += [text[position : span.start], placeholder]
                position = max(position, span.end)
            return "".join(parts) + text[position:] if parts else None

        def redact_slab(texts: pa.Array) -> pa.Array:
            return pa.array(
                [redact_text(value) for value in decode_strings(texts)], pa.string()
            )

        redacted = map_slabs(encode_utf8("text"), lambda: redact_slab, "string")
        document = F.col("document").withField(
            "text", F.coalesce("changed", "document.text")
        )
        if "n_chars" in docs.columns:
            n_chars = F.length("changed").cast(docs.schema["n_chars"].dataType)
            document = document.withField(
                "n_chars", F.coalesce(n_chars, "document.n_chars")
            )
        scanned = docs.select(
            F.struct("*").alias("document"), redacted.alias("changed")
        )
        return scanned.select(document.alias("document")).select("document.*")
