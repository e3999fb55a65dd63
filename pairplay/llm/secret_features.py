"""Find candidate secrets in text and extract numeric features for classifying them."""

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise, product

import ahocorasick

# Candidate patterns in priority order. The capture group is the candidate.
_RULES = {
    "private_key": re.compile(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/][A-Za-z0-9+/=\s]{15,})"
    ),
    "url_password": re.compile(r"://[^\s:/@]*:([^\s/@]{4,})@"),
}

# Any value assigned to a credential-like name is a candidate. Other assigned values need at least 8 characters.
_OPERATOR = re.compile(r"[:=]={0,2}>?(?![=>]|//)[ \t]*")
_REVERSED_NAME = re.compile(r"""[ \t]*[\]"']*([\w.-]*)""")
_QUOTED_VALUE = re.compile(r"""(["']{3}|["'`])((?:\\.|[^\\\n])*?)\1""")
_BARE_VALUE = re.compile(r"""["']?([^\s"',;]+)""")
_LONG_VALUE = re.compile(_OPERATOR.pattern + r"""["']?([^\s"',;]{8,})""")

# Any run of 16 or more of these characters is also a candidate. Mapping them all to "x" allows a literal search.
_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_.-"
_TOKEN_MASK_TABLE = bytes(
    ord("x" if chr(code) in _TOKEN_CHARACTERS else " ") for code in range(256)
)
_MIN_TOKEN_LENGTH = 16
_LONG_RUN = re.compile(b"x" * _MIN_TOKEN_LENGTH + b"+")

# Keywords that indicate a credential, a harmless identifier and a placeholder, respectively.
_CREDENTIAL = re.compile("token|secret|pass|pwd|key|auth|bearer|credential")
_CONTEXT_PATTERNS = (
    _CREDENTIAL,
    re.compile(
        r"commit|sha|md5|hash|checksum|digest|etag|uuid|revision|version|\bid\b"
    ),
    re.compile("example|sample|dummy|fake|your|changeme|placeholder|redacted|xxxx"),
)

# Path patterns for examples and tests, configuration, and generated files, respectively.
_PATH_PATTERNS = (
    re.compile("test|spec|fixture|mock|example|sample|doc|readme"),
    re.compile(r"conf|settings|\.env|secret|credential|deploy|prod|\.pem"),
    re.compile(r"lock|vendor|node_modules|\.min\.|\.sum|\.log|changelog"),
)

_CHAR_CLASSES = "aA0-"
_CHAR_TO_CLASS = {
    **dict.fromkeys(string.ascii_lowercase, "a"),
    **dict.fromkeys(string.ascii_uppercase, "A"),
    **dict.fromkeys(string.digits, "0"),
}
_WORD = re.compile(r"[^\W_]+")
_WORD_BUCKETS = 8


def find_candidates(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, stop, rule)`` for each candidate, sorted by position. Overlaps are resolved by rule priority."""
    covered, candidates = bytearray(len(text)), []
    for start, stop, rule in _candidate_spans(text):
        if covered.find(1, start, stop) < 0:
            covered[start:stop] = b"\x01" * (stop - start)
            candidates.append((start, stop, rule))
    return sorted(candidates)


def _candidate_spans(text: str) -> Iterator[tuple[int, int, str]]:
    for rule, pattern in _RULES.items():
        for match in pattern.finditer(text):
            yield match.start(1), match.start(1) + len(match[1].rstrip()), rule
    for start, stop in _assigned_values(text):
        yield start, stop, "assignment"
    for run in _LONG_RUN.finditer(
        text.encode("ascii", "replace").translate(_TOKEN_MASK_TABLE)
    ):
        token = text[run.start() : run.end()].rstrip(".")
        if len(token) >= _MIN_TOKEN_LENGTH:
            yield run.start(), run.start() + len(token), "long_token"


def _assigned_values(text: str) -> list[tuple[int, int]]:
    """Return assigned value spans in priority order: quoted credentials, any long value, unquoted credentials."""
    reversed_text = text[::-1]
    quoted_spans = []
    unquoted_spans = []
    for operator in _OPERATOR.finditer(text):
        name = _REVERSED_NAME.match(reversed_text, len(text) - operator.start())[1][
            ::-1
        ]
        if not _CREDENTIAL.search(name.lower()):
            continue
        is_within_value = unquoted_spans and operator.end() < unquoted_spans[-1][1]
        if value := _QUOTED_VALUE.match(text, operator.end()):
            if value[2]:
                quoted_spans.append(value.span(2))
        elif not is_within_value and (value := _BARE_VALUE.match(text, operator.end())):
            unquoted_spans.append(value.span(1))
    return [
        *quoted_spans,
        *(value.span(1) for value in _LONG_VALUE.finditer(text)),
        *unquoted_spans,
    ]


class FeatureExtractor:
    """Builds a fixed-length feature vector for a candidate secret, using a dictionary of lowercase words."""

    def __init__(self, dictionary: Iterable[str]):
        self._words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._words.add_word(word)
        self._words.make_automaton()

    def describe(
        self, candidate: str, left_context: str, right_context: str, path: str
    ) -> list[float]:
        words_before = _WORD.findall(left_context.lower())[-3:]
        words_after = _WORD.findall(right_context.lower())[:3]
        contexts = (
            candidate.lower(),
            "".join(words_before[-1:]),
            " ".join(words_before),
            " ".join(words_after),
        )
        return [
            len(candidate),
            *_character_features(candidate),
            self.coverage(candidate),
            *(float(bool(pattern.search(path.lower()))) for pattern in _PATH_PATTERNS),
            *_hashed_bag_of_words(_WORD.findall(path.lower())[-1:]),
            *(
                float(bool(pattern.search(context)))
                for context in contexts
                for pattern in _CONTEXT_PATTERNS
            ),
            *_hashed_bag_of_words(words_before[-1:]),
            float(left_context.endswith(('"', "'"))),
            float(left_context.rstrip("\"' \t").endswith(("=", ":"))),
            float(right_context.startswith("@")),
        ]

    def coverage(self, candidate: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        covered = bytearray(len(lowered := candidate.lower()))
        for end_index, length in self._words.iter(lowered) if len(self._words) else ():
            covered[end_index + 1 - length : end_index + 1] = b"\x01" * length
        return covered.count(1) / max(len(covered), 1)


def _character_features(candidate: str) -> list[float]:
    """Return Shannon entropy, character class frequencies and transition frequencies between adjacent characters."""
    length = max(len(candidate), 1)
    n_pairs = max(len(candidate) - 1, 1)
    counts = Counter(candidate)
    classes = [_CHAR_TO_CLASS.get(character, "-") for character in candidate]
    transitions = Counter(pairwise(classes))
    codepoint_deltas = Counter(
        ord(second) - ord(first) for first, second in pairwise(candidate)
    )
    return [
        -sum(n / length * math.log2(n / length) for n in counts.values()),
        sum(n for character, n in counts.items() if character in string.hexdigits)
        / length,
        *(classes.count(char_class) / length for char_class in _CHAR_CLASSES),
        *(transitions[pair] / n_pairs for pair in product(_CHAR_CLASSES, repeat=2)),
        sum(n for (first, second), n in transitions.items() if first != second)
        / n_pairs,
        codepoint_deltas[0] / n_pairs,
        codepoint_deltas[1] / n_pairs,
    ]


def _hashed_bag_of_words(words: list[str]) -> list[float]:
    """Encode words with feature hashing, so the classifier can learn keywords that are not listed above."""
    active_buckets = {zlib.crc32(word.encode()) % _WORD_BUCKETS for word in words}
    return [float(bucket in active_buckets) for bucket in range(_WORD_BUCKETS)]
