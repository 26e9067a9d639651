"""Detect credentials in text using known patterns and a compression-based novelty score.

An identifier such as ``default_access_token`` consists of words common in the surrounding code or in code
generally, so it compresses well once the compressor has seen them. A random key does not.
A candidate is a long string shortly after a sensitive keyword. Its novelty is the number of bytes per
character that it adds to the Zstandard frame of its context, with the compressor primed with a
dictionary of identifiers. Candidates that compress about as poorly as a random string over the same
alphabet are reported, together with any continuation segments across dots and line breaks.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.llm.arrays import split_text_batches

# Finding kinds, in tie-break order for findings with the same start offset.
KNOWN_SECRET_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*KNOWN_SECRET_KINDS, "novel")

# Known patterns: a value assigned to a sensitive name, an access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

# Keywords that mark the following text as sensitive, either standalone or as the last part of an identifier.
SENSITIVE_WORDS = """
    apikey auth authorization bearer cookie credential credentials key passphrase passwd password private
    pwd secret session signature token
""".split()

# Words commonly used in identifiers.
IDENTIFIER_WORDS = """
    access account address admin algorithm application array authentication buffer builder cache callback
    certificate change class client config configuration connection content context controller count create
    current data database default delete description development directory document element enabled encoding
    encryption endpoint environ environment error event example exception expiration factory field file filter
    format function generate get handler hash header here host identifier index information input insert
    instance interface internal item length list load local location manager message method model module name
    number object option output parameter parse path placeholder production project property provider public
    query random read refresh register replace repository request required resource response result schema
    security server service set settings source state status storage store string system table target template
    test timeout type update user username validate value variable verify version with write your
""".split()

# An identifier segment between separators: a single word or camel-case words, with an optional numeric suffix.
_IDENTIFIER_PART_PATTERN = re.compile(
    r"(?:[a-z]{0,20}(?:[A-Z]{1,5}[a-z]{2,20})*|[A-Z]{1,15})[0-9]{0,4}"
)
_SEPARATOR_PATTERN = re.compile(r"[_/-]")

# Common key alphabets other than base64, indexed by size.
_ALPHABET_PATTERNS = {
    10: re.compile(r"[0-9]+"),
    16: re.compile(r"[0-9a-f]+|[0-9A-F]+"),
    26: re.compile(r"[a-z]+|[A-Z]+"),
    32: re.compile(r"[2-7a-z]+|[2-7A-Z]+"),
    36: re.compile(r"[0-9a-z]+|[0-9A-Z]+"),
    52: re.compile(r"[A-Za-z]+"),
    62: re.compile(r"[0-9A-Za-z]+"),
}
_KEY_PREFIX_PATTERN = re.compile(r"^(?:0x|(?:[a-z]{2,8}[_-])+)")

# Frames grow by whole bytes and matches occur by chance, so a random string can score slightly below its entropy.
_MIN_ENTROPY_RATIO = 0.9

# A key can continue after a dot, a space or a line break, which may be escaped, quoted or commented.
_CONTINUATION_PATTERN = re.compile(
    r"""(?P<joint>\.|[\x20\t"',+\\]*(?:[\r\n]|\\[rn])(?:[\s"',>#*]|\\[rn\r\n]|(?:\+|//)(?=[\s"']))*|\x20)"""
    r"""(?!(?:\+|//)[\s"'])(?P<part>(?:(?!-----END)[A-Za-z0-9+/_-])+={0,2}|=[A-Za-z0-9+/]{4})"""
)
_LINE_END_PATTERN = re.compile(r"""[\x20\t]*(?:[\r\n"'<]|\\[rn]|-----END|\Z)""")
_ARMOR_END_PATTERN = re.compile(
    r"""(?:[\s"',>#*+/]|\\[rn]?|=[A-Za-z0-9+/]{4})*-----END"""
)
# Headers such as ``Proc-Type: 4,ENCRYPTED`` appear between the BEGIN line of an armored key and its body.
_ARMOR_HEADERS_PATTERN = re.compile(
    r"(-----BEGIN [A-Z0-9\x20]+-----)(?:\s*\n[\x20\t]*[A-Za-z-]+: .*)+"
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A detected secret. Offsets are zero-based code point positions, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets in texts of any length. Each text is scanned in full, independently of other rows and columns.

    A candidate has at least ``min_length`` key characters and starts within ``reach`` characters after a sensitive
    keyword (a line break and its whitespace count as one character), or continues another candidate.
    All of its segments are reported if any has a novelty of at least ``min_novelty``, measured against
    ``surroundings`` characters of context on each side. Unless the segment looks like an identifier, the threshold
    is scaled from base64 down to its alphabet. Use ``identifiers`` to add names from your own codebase.
    """

    identifiers: Sequence[str] = ()
    min_novelty: float = 0.75
    min_length: int = 16
    reach: int = 24
    surroundings: int = 1024

    def spans(self, text: Column | str) -> Column:
        """Return an array of (``kind``, ``start``, ``end``) findings sorted by start, then kind; empty for nulls."""

        @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
        def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = SecretMatcher(self)
            for texts in _iter_string_batches(batches):
                yield pa.array(
                    [matcher.find(text or "") for text in texts], _SPANS_TYPE
                )

        return find_secrets(text)

    def redacted(self, text: Column | str, mask: str = "[SECRET]") -> Column:
        """Replace each finding with ``mask``, merging overlapping spans. Nulls are preserved."""

        @F.arrow_udf("string")
        def redact_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = SecretMatcher(self)
            for texts in _iter_string_batches(batches):
                yield pa.array(
                    [
                        text and _mask_spans(text, matcher.find(text), mask)
                        for text in texts
                    ],
                    pa.string(),
                )

        return redact_secrets(text)


class SecretMatcher:
    """Holds a scanner's compiled patterns and primed compressor. Use one instance per task."""

    def __init__(self, scanner: SecretScanner):
        self._scanner = scanner
        words = [*IDENTIFIER_WORDS, *SENSITIVE_WORDS]
        entries = [
            "".join(map(str.title, words)),
            "_".join(words).upper(),
            "_".join(words),
            *scanner.identifiers,
        ]
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(entries).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        # This is the lowest compression level that finds three-byte matches.
        self._compressor = zstandard.ZstdCompressor(
            level=13, dict_data=dictionary, write_content_size=False
        )
        self._sensitive = re.compile(
            rf"(?:(?<![^\W_])|(?<=[a-z0-9])(?=[A-Z]))(?ai:{'|'.join(SENSITIVE_WORDS)})(?![^\W_])"
        )
        # Allow "=" only at the end, so that a name and its value are not matched as one candidate.
        self._candidate = re.compile(
            rf"(?<![\w+/-])[A-Za-z0-9+/_-]{{{scanner.min_length},}}={{0,2}}", re.ASCII
        )

    def find(self, text: str) -> list[Span]:
        """Return all known-pattern matches, plus incompressible candidates that they do not fully cover."""
        known = [
            Span("assign", *m.span())
            for m in _ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        ]
        known += [
            Span("access", *match.span())
            for match in _ACCESS_KEY_PATTERN.finditer(text)
        ]
        known += [Span("hex", *match.span()) for match in _HEX_PATTERN.finditer(text)]
        covered = bytearray(len(text))
        for _, start, end in known:
            covered[start:end] = b"\1" * (end - start)
        novel = [
            Span("novel", parts[0][0], parts[-1][1])
            for parts in self._candidates(text)
            if any(0 in covered[start:end] for start, end in parts)
            and any(self._is_novel(text, start, end) for start, end in parts)
        ]
        return sorted(
            known + novel, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that ``text[start:end]`` adds to its context."""
        candidate = text[start:end]
        margin = self._scanner.surroundings
        # Remove other occurrences of the candidate, which would make a repeated key look compressible.
        context = (
            text[end : end + margin] + text[max(0, start - margin) : start]
        ).replace(candidate, "")
        # Remove other keys too, since they would prime the compressor with their alphabet and common prefix.
        context = self._candidate.sub(
            lambda match: "" if _is_key_candidate(match[0]) else match[0], context
        )
        total_size, context_size = (
            len(self._compressor.compress(s.encode()))
            for s in (context + candidate, context)
        )
        return (total_size - context_size) / len(candidate)

    def _is_novel(self, text: str, start: int, end: int) -> bool:
        threshold = self._scanner.min_novelty
        if not _is_identifier(candidate := text[start:end]):
            threshold *= _MIN_ENTROPY_RATIO * math.log(_alphabet_size(candidate), 64)
        return (
            len(candidate) >= self._scanner.min_length
            and self.novelty(text, start, end) >= threshold
        )

    def _candidates(self, text: str) -> Iterator[list[tuple[int, int]]]:
        """Yield the segment offsets of each candidate that appears in a sensitive context."""
        pos = 0
        while match := self._candidate.search(text, pos):
            pos = match.end()
            if self._is_in_context(text, *match.span()):
                parts = self._parts(text, *match.span())
                pos = parts[-1][1]
                yield parts

    def _is_in_context(self, text: str, start: int, end: int) -> bool:
        max_distance = self._scanner.reach
        max_keyword_length = max(map(len, SENSITIVE_WORDS))
        prefix = text[
            max(
                0,
                start - self._scanner.surroundings - max_distance - max_keyword_length,
            ) : start
        ]
        # In a string literal, the match includes the "n" of a preceding escaped newline.
        if prefix.endswith("\\") and text[start] == "n":
            prefix += "n"
        prefix = prefix.replace("\\r\\n", "\n").replace("\\n", "\n")
        previous_lines, line_break, line = prefix.rpartition("\n")
        # An identifier at the start of a line begins a new statement, unless it is alone on that line.
        if _is_identifier(text[start:end]) and not _LINE_END_PATTERN.match(text, end):
            previous_lines = ""
        prefix = (
            _ARMOR_HEADERS_PATTERN.sub(r"\1", previous_lines).rstrip()
            + line_break
            + line.lstrip()
        )
        keywords = self._sensitive.finditer(
            prefix, max(0, len(prefix) - max_distance - max_keyword_length)
        )
        return any(len(prefix) - keyword.end() <= max_distance for keyword in keywords)

    def _parts(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        """Return the offsets of a match and its continuations, such as JWT segments or private key lines."""
        parts, n_accepted = [(start, end)], 1
        while continuation := _CONTINUATION_PATTERN.match(text, parts[-1][1]):
            separator = continuation["joint"]
            part = continuation["part"]
            end = continuation.end()
            is_long = len(part) >= self._scanner.min_length
            is_eligible = (
                is_long
                or separator == "."
                or (separator != " " and _LINE_END_PATTERN.match(text, end))
            )
            # The last line of wrapped base64 can be short enough to be mistaken for a word.
            is_wrapped = len(parts) > 1 and len({b - a for a, b in parts[-2:]}) == 1
            is_last_line = (
                len(part) % 4 == 0
                and (is_wrapped or part.endswith("="))
                and _LINE_END_PATTERN.match(text, end)
            )
            parts.append(continuation.span("part"))
            # Look past up to two dot-separated segments that resemble words, since more of the key may follow.
            can_continue = separator == "." and len(parts) <= n_accepted + 2
            if (
                is_eligible and (is_last_line or not _is_identifier(part))
            ) or _ARMOR_END_PATTERN.match(text, end):
                n_accepted = len(parts)
            elif not can_continue:
                break
        return parts[:n_accepted]


def _is_identifier(token: str) -> bool:
    return all(
        map(
            _IDENTIFIER_PART_PATTERN.fullmatch,
            _SEPARATOR_PATTERN.split(token.removesuffix("=")),
        )
    )


def _is_key_candidate(token: str) -> bool:
    return not _is_identifier(token) or (token.isalpha() and token.islower())


def _alphabet_size(key: str) -> int:
    characters = _SEPARATOR_PATTERN.sub("", _KEY_PREFIX_PATTERN.sub("", key)).rstrip(
        "="
    )
    return next(
        (
            size
            for size, pattern in _ALPHABET_PATTERNS.items()
            if pattern.fullmatch(characters)
        ),
        64,
    )


def _iter_string_batches(batches: Iterator[pa.Array]) -> Iterator[list[str | None]]:
    return (texts.to_pylist() for texts in split_text_batches(batches))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, pos = [], 0
    for _, start, end in spans:
        if start >= pos:
            parts += [text[pos:start], mask]
        pos = max(pos, end)
    return "".join([*parts, text[pos:]])
