"""Detect secrets in text using known patterns and a compression-based novelty score.

Most strings in a sensitive context, such as after ``api_key =`` or ``Bearer``, are harmless:
variables, paths or placeholders. They reuse words from the surrounding code or the corpus, so a
zstandard compressor primed with both needs few extra bytes to encode them. A real credential needs
about as many bytes as a random string, and is reported.

The corpus is read twice. The first pass counts identifier words for the compression dictionary,
and only those counts are shuffled. The second pass scans each row without a shuffle.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, explode_outer

from millwatch.llm.batches import WorkerCache, make_text_udf
from millwatch.llm.frames import text_or_empty

# Maps each known kind of secret to a regex whose capture group is the secret, and that group's
# minimum length. Secrets with the same start offset are reported in the order listed here.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL = "novel"

# Patterns for sensitive contexts, each capturing a candidate secret: assignments, headers or CLI
# options, URL passwords, private key bodies, and tokens with a known prefix.
_NAME = r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|key|credential|auth|signature)[\w.-]{0,24}"
_VALUE = r"[\w+/.=~!@#$%^*-]{11,}[\w+/=~!@#$%^*-]"
_CANDIDATE = "|".join(
    [
        rf"""{_NAME}["']?(?:[ \t]*(?::=|=>|[:=])| is )[ \t]*["']?(?i:basic |token )?({_VALUE})""",
        rf"(?:(?i:bearer)|--[a-z-]{{0,16}}{_NAME}) +({_VALUE})",
        r"://[\w.%-]{1,64}:([\w+.=~!#$%^*-]{12,})@",
        r"PRIVATE KEY-----[\r\n]+([A-Za-z0-9+/=\r\n]{11,}[A-Za-z0-9+/=])",
        rf"\b((?:gh[opsur]_|github_pat_|glpat-|sk[-_]|xox[abp]-|AIza|eyJ){_VALUE})",
    ]
)
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in SECRET_PATTERNS.values()), _CANDIDATE]
)
_ASSIGNED = 1
_MIN_REPEAT_CHARS = 12
_CALL = re.compile(r"""(?<!["'])[A-Za-z0-9]*[._][\w.]+\(""", re.ASCII)
_WORD = re.compile(r"[A-Z]?[a-z]{3,16}(?![a-z])|[A-Z]{3,16}(?![A-Za-z])")

# Words that are common in identifiers and placeholders, regardless of the corpus.
COMMON_WORDS = tuple("""
    access account admin api application auth authorization backend base bearer bucket build cache
    callback certificate change client cluster config configuration connection context create
    credentials current data database decode default deploy development directory dummy encode
    encryption endpoint env environ environment example factory field file from generate get global
    handler hash header here host identifier insert instance internal key load local login manager
    message model name number object options parameter password path placeholder private process
    production project property provider public random read redacted refresh replace request
    required resource response result sample secret secure self server service session settings
    signature signing source staging storage store string system temporary test this token type
    update user username value variable version with your
    """.split())

_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_HEXADECIMAL = re.compile(r"(?:[0-9a-f]{2,}+-?)++|(?:[0-9A-F]{2,}+-?)++")
_HEXADECIMAL_CLASSES = (string.digits, "abcdef", "ABCDEF", "-")
_COMPRESSION_LEVEL = 19
_LEAD_LETTERS = 400
# Compressed sizes are whole bytes, which is coarse for a short candidate. Repeat the measurement
# with a different prefix and random baseline until this many characters have been measured.
_CHARS_WEIGHED, _MAX_TRIALS = 144, 12
# Pad the input, because the compressor does not search for matches in its last bytes.
_TAIL = "\n" * 16
_SPANS_SCHEMA = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, novelty: DOUBLE>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)


@dataclass(frozen=True)
class ScanSettings:
    """Settings for scoring and reporting candidate secrets.

    A candidate's *novelty* is its marginal compressed size divided by that of a random string with
    the same length and alphabet. Candidates scoring at least ``min_novelty`` are secrets. The
    compressor is primed with ``context_chars`` characters on either side of the candidate and the
    ``dictionary_words`` most frequent words in the corpus.

    By default a span covers only the secret, as `redact_secrets` expects. With ``whole_matches``,
    a known pattern's span covers the full match, so an assignment starts at the variable name.
    """

    min_novelty: float = 0.8
    context_chars: int = 400
    dictionary_words: int = 2_000
    whole_matches: bool = False


def collect_identifier_words(
    docs: DataFrame, settings: ScanSettings = ScanSettings()
) -> list[str]:
    """Return the top words found near candidate secrets, by descending document frequency.

    The candidates themselves are excluded, so a duplicated secret cannot enter the dictionary.
    Ties are broken alphabetically. Returns an empty list if there are no candidates.
    """

    def extract_words(texts: pa.Array) -> pa.Array:
        word_lists = (
            text and _get_context_words(text, settings.context_chars)
            for text in _prefilter_texts(texts)
        )
        return pa.array(word_lists, pa.list_(pa.string()))

    words = make_text_udf(extract_words, "ARRAY<STRING>")(text_or_empty())
    counts = docs.select(explode_outer(words).alias("word")).groupBy("word").count()
    top_words = (
        counts.dropna().orderBy(desc("count"), "word").limit(settings.dictionary_words)
    )
    return [row.word for row in top_words.collect()]


def scan_secrets(
    docs: DataFrame,
    words: Sequence[str] | None = None,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add a ``secrets`` array column of ``kind, start, end, novelty`` structs, sorted by start.

    Offsets are in code points, and ``end`` is exclusive. Each of the `SECRET_PATTERNS` is matched
    left to right, without overlap within its kind, and is reported regardless of novelty. The kind
    'novel' is any incompressible string of 12 or more characters in a sensitive context. ``words``
    primes the compressor and defaults to the result of `collect_identifier_words` on ``docs``.

    A row's result depends only on its full text and ``words``, so nulls in other columns and
    duplicate rows do not affect it. Null and empty texts have no secrets, an empty input gives an
    empty output, and an existing ``secrets`` column is replaced.
    """
    words = collect_identifier_words(docs, settings) if words is None else list(words)
    scorer = WorkerCache(
        docs.sparkSession, NoveltyScorer, words, settings.context_chars
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        prefiltered = _prefilter_texts(texts)
        span_lists = (
            find_secrets(text, scorer.get(), settings) if text else []
            for text in prefiltered
        )
        return pa.array(span_lists, pa.list_(_SPAN_TYPE))

    return docs.withColumn(
        "secrets", make_text_udf(scan_batch, _SPANS_SCHEMA)(text_or_empty())
    )


def redact_secrets(
    text: Column,
    secrets: Column,
    marker: str = "[SECRET]",
    settings: ScanSettings = ScanSettings(),
) -> Column:
    """Replace each span of ``secrets`` in ``text`` with ``marker``, merging overlapping spans.

    A key is often reused outside a sensitive context, such as in a URL or a log line, so every
    occurrence is redacted if the secret is novel and has 12 or more characters. This does not apply
    to an ordinary word used as a password. Null text stays null, and null secrets count as empty.
    """

    def redact(content: str, spans: list[dict]) -> str:
        intervals = [(span["start"], span["end"]) for span in spans]
        novel_spans = (
            span for span in spans if span["novelty"] >= settings.min_novelty
        )
        intervals += _find_occurrences(
            content, {content[span["start"] : span["end"]] for span in novel_spans}
        )
        parts, offset = [], 0
        for start, end in sorted(intervals):
            if start >= offset:
                parts += [content[offset:start], marker]
            offset = max(offset, end)
        return "".join([*parts, content[offset:]])

    @arrow_udf("STRING")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        redacted = (
            redact(content, spans) if content and spans else content
            for content, spans in rows
        )
        return pa.array(redacted, pa.string())

    return redact_batch(text, secrets)


class NoveltyScorer:
    """Score candidate secrets by how poorly they compress.

    The compression dictionary holds ``words`` and `COMMON_WORDS` in upper, lower and title case.
    """

    def __init__(self, words: Sequence[str], context_chars: int) -> None:
        # Put frequent words last, since references to the end of the dictionary are the cheapest.
        vocabulary = [*reversed(words), *COMMON_WORDS]
        content = "".join(
            f"_{word.upper()}_{word}_{word.title()}" for word in vocabulary
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        self._compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary
        )
        # A short input would be stored uncompressed. A random prefix ensures that even unseen
        # words are entropy-coded, using the letter frequencies of the vocabulary.
        rng = random.Random(0)
        letters = "_".join(vocabulary)
        self._leads = [
            "".join(rng.choices(letters, k=_LEAD_LETTERS)) for _ in range(_MAX_TRIALS)
        ]
        self._context_chars = context_chars

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed size of ``text[start:end]`` relative to random text."""
        candidate, rng = text[start:end], random.Random(0)
        context = _get_context(text, start, end, self._context_chars)
        candidate_cost = baseline_cost = 0
        for prefix in self._leads[: -(-_CHARS_WEIGHED // len(candidate))]:
            preamble, baseline = f"{prefix}\n{context}", _generate_random_baseline(
                candidate, rng
            )
            preamble_size, candidate_size, baseline_size = (
                self._size(preamble + suffix) for suffix in ("", candidate, baseline)
            )
            candidate_cost = candidate_cost + candidate_size - preamble_size
            baseline_cost = baseline_cost + baseline_size - preamble_size
        return max(candidate_cost, 0) / max(baseline_cost, 1)

    def _size(self, text: str) -> int:
        # Normalize identifier separators so that they do not contribute to novelty.
        normalized = text.replace(".", "_").replace("-", "_")
        return len(self._compressor.compress((normalized + _TAIL).encode()))


def find_secrets(
    text: str, scorer: NoveltyScorer, settings: ScanSettings = ScanSettings()
) -> list[tuple[str, int, int, float]]:
    """Return the secrets in a single text, in the format and order used by `scan_secrets`."""
    spans = [
        (kind, match.span(0 if settings.whole_matches else 1), match.span(1))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    spans += [(NOVEL, span, span) for span in _find_candidates(text)]
    scores = {
        value_span: scorer.novelty(text, *value_span)
        for value_span in {value_span for *_, value_span in spans}
    }
    return [
        (kind, *span, scores[value_span])
        for kind, span, value_span in sorted(spans, key=lambda entry: entry[1][0])
        if kind != NOVEL or scores[value_span] >= settings.min_novelty
    ]


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Replace texts that match no pattern with None, using one vectorized regex pass."""
    matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_match else None for text, is_match in zip(texts, matches)
    ]


def _find_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of strings in sensitive contexts, skipping function calls in assignments."""
    for match in re.finditer(_CANDIDATE, text, re.ASCII):
        start, end = match.span(match.lastindex)
        if match.lastindex != _ASSIGNED or not _CALL.fullmatch(text, start, end + 1):
            yield start, end


def _find_occurrences(text: str, secrets: set[str]) -> list[tuple[int, int]]:
    """Find all spans of ``secrets`` with at least `_MIN_REPEAT_CHARS` characters, in one pass."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for secret in secrets:
        if len(secret) >= _MIN_REPEAT_CHARS:
            automaton.add_word(secret)
    automaton.make_automaton()
    matches = automaton.iter(text) if len(automaton) else []
    return [(last_index + 1 - length, last_index + 1) for last_index, length in matches]


def _get_context(text: str, start: int, end: int, context_chars: int) -> str:
    """Return the text after a candidate, followed by the text before it.

    Other occurrences of the candidate are masked so that they cannot lower its novelty.
    """
    candidate = text[start:end]
    window_size = context_chars + len(candidate)
    mask = " " * len(candidate)
    after = text[end : end + window_size].replace(candidate, mask)[:context_chars]
    before = text[max(start - window_size, 0) : start].replace(candidate, mask)
    return f"{after}\n{before[max(len(before) - context_chars, 0) :]}"


def _get_context_words(text: str, context_chars: int) -> list[str]:
    segments, offset = [], 0
    for start, end in _find_candidates(text):
        segments.append(text[offset:start])
        offset = end
    if not segments:
        return []
    preceding = segments
    following = [*segments[1:], text[offset:]]
    contexts = [
        segment[max(len(segment) - context_chars, 0) :] for segment in preceding
    ]
    contexts += [segment[:context_chars] for segment in following]
    return list(
        {word.lower() for context in contexts for word in _WORD.findall(context)}
    )


def _generate_random_baseline(candidate: str, rng: random.Random) -> str:
    """Generate a random string of equal length from the candidate's characters and their classes.

    Digits cost more to encode than letters, so a hexadecimal key with few digits could be missed.
    To avoid that, its baseline has digits in the same positions.
    """
    candidate_chars = set(candidate)
    if _HEXADECIMAL.fullmatch(candidate):
        class_by_char = {
            char: char_class
            for char_class in _HEXADECIMAL_CLASSES
            for char in char_class
        }
        return "".join(rng.choice(class_by_char[char]) for char in candidate)
    alphabets = [
        alphabet for alphabet in _ALPHABETS if not candidate_chars.isdisjoint(alphabet)
    ] or [string.punctuation]
    return "".join(
        rng.choices(sorted(candidate_chars.union(*alphabets)), k=len(candidate))
    )
