"""Detect and redact credentials: known formats by regex, unknown ones by Shannon entropy.

A scan is a single projection of built-in SQL functions, so it needs no shuffle or Python worker.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import log2
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    instr,
    least,
    lit,
    octet_length,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from platewatch.llm.expressions import find_all, let, prefix_sums, text_or_empty

_SPANS_TYPE = (
    "array<struct<start: int, rule: int, end: int, kind: string, byte_start: int>>"
)
# Matches this many consecutive visible ASCII characters, reading each character at most twice.
_RUN_LENGTH = 20
_LONG_RUN = rf"\A(?:[!-~]{{0,{_RUN_LENGTH - 1}}}+[^!-~]++)*+[!-~]{{{_RUN_LENGTH}}}"


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule: capture group `group` is a secret if it has at least `min_length` characters.

    The group must be ASCII and end the match. A match that is too short still consumes its text.
    `hint` is a cheaper prefilter regex that must match every text that `pattern` matches; texts
    that fail it are skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of characters from `alphabet`.

    A run is a secret if any `window` consecutive characters reach `min_bits` bits per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"

    @property
    def hint(self) -> str:
        is_visible_ascii = re.fullmatch("[!-~]+", self.alphabet)
        return _LONG_RUN if is_visible_ascii and self.window >= _RUN_LENGTH else ""


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        hint=r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}", hint=_LONG_RUN),
)
# Each threshold is slightly below the entropy of a random window: 3.5, 3.8 and 4.2 bits.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 24, 3.0),
    CharacterClass("entropy_base36", ascii_uppercase + digits, 20, 3.6),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 24, 4.05),
)
# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^([a-z/_-]+|[A-Z/_-]+)$",
    r"^[a-z]*+(?:[/_-]*+[A-Z]?[a-z]{2,}+)++$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|dummy|abcdefgh|01234567",
)


@dataclass(frozen=True)
class SecretRules:
    """Detection rules. `allow_list` suppresses entropy findings only, never `shapes` matches."""

    shapes: Sequence[SecretPattern] = KNOWN_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


DEFAULT_RULES = SecretRules()


def scan_secrets(
    docs: DataFrame, rules: SecretRules = DEFAULT_RULES, whole_matches: bool = False
) -> DataFrame:
    """Add a `secrets` column with each finding's `(kind, start, end)`.

    Offsets are in code points and `end` is exclusive. Findings are sorted by start, then by rule
    order; findings from different rules may overlap. Rows are scanned independently, so null or
    duplicate ids have no effect. Null or empty texts have no findings, long texts are scanned in
    full, and an existing `secrets` column is replaced.

    By default a finding spans only the secret value. With `whole_matches` it spans the full regex
    match, so the finding for `password = ...` starts at the word `password`.
    """
    spans = let(
        text_or_empty(), lambda text: _find_secret_spans(text, rules, whole_matches)
    )
    findings = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", findings)


def redact_secrets(
    docs: DataFrame, rules: SecretRules = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each finding in `text` with `mask`, merging overlapping findings.

    All rows and other columns are preserved, and null texts stay null.
    """
    redacted = let(
        col("text"),
        lambda text: let(
            _find_secret_spans(text, rules),
            lambda spans: _mask_spans(text, spans, mask),
        ),
    )
    return docs.withColumn("text", redacted)


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding window.

    Given character counts n, the entropy is log2(window) - sum(n * log2(n)) / window. Sliding by
    one character changes only two counts, so the sum is updated incrementally. `candidate` must
    have at least `window` characters, all from `alphabet`.
    """
    n_log_n = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    increments = lit([curr - prev for prev, curr in zip(n_log_n, n_log_n[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        was_full = outgoing >= 0
        decrement = when(was_full, increments[counts[outgoing] - 1]).otherwise(0.0)
        delta = when(incoming == outgoing, 0.0).otherwise(
            increments[counts[incoming]] - decrement
        )
        return make_state(
            transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            ),
            acc["total"] + delta,
            least(acc["lowest"], when(was_full, acc["total"])),
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("enters"),
                coalesce(get(symbols, i - window), lit(-1)).alias("leaves"),
            ),
        )

    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    return aggregate(
        let(symbols, build_steps),
        make_state(array_repeat(lit(0), len(alphabet)), lit(0.0), lit(n_log_n[-1])),
        slide_window,
        lambda acc: log2(window) - least(acc["lowest"], acc["total"]) / window,
    )


def _find_secret_spans(
    text: Column, rules: SecretRules, whole_matches: bool = False
) -> Column:
    """Return the sorted spans found by all rules."""

    def secret_length(rule: SecretPattern | CharacterClass, match: Column) -> Column:
        """Return the length of the finding at the end of `match`, or null if there is none."""
        if isinstance(rule, SecretPattern):
            length = F.length(regexp_extract(match, rule.pattern, rule.group))
            if whole_matches:
                return when(length >= rule.min_length, F.length(match))
            return let(length, lambda length: when(length >= rule.min_length, length))
        is_allowed = lit(False)
        for pattern in rules.allow_list:
            is_allowed |= match.rlike(pattern)
        is_high_entropy = (
            max_window_entropy(match, rule.alphabet, rule.window) >= rule.min_bits
        )
        return when(~is_allowed & is_high_entropy, F.length(match))

    def locate_spans(
        rule_id: int, rule: SecretPattern | CharacterClass, matches: Column
    ) -> Column:
        """Compute span offsets from the cumulative lengths of matches and their preceding gaps."""

        def build_spans(segments: Column) -> Column:
            match_ends = arrays_zip(
                transform(matches, lambda match: secret_length(rule, match)).alias(
                    "length"
                ),
                prefix_sums(transform(segments, lambda s: F.length(s))).alias("end"),
                prefix_sums(transform(segments, lambda s: octet_length(s))).alias(
                    "byte"
                ),
            )
            return transform(
                F.filter(match_ends, lambda match: match["length"].isNotNull()),
                lambda match: struct(
                    match["end"] - match["length"],
                    lit(rule_id),
                    match["end"],
                    lit(rule.kind),
                    match["byte"] - match["length"],
                ),
            ).cast(_SPANS_TYPE)

        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        segments = zip_with(gaps, matches, lambda gap, match: concat(gap, match))
        return when(size(matches) > 0, let(segments, build_spans)).otherwise(
            empty_spans
        )

    def apply_rule(
        rule_id: int, rule: SecretPattern | CharacterClass, hint_flags: Column
    ) -> Column:
        spans = let(
            find_all(text, rule.pattern),
            lambda matches: locate_spans(rule_id, rule, matches),
        )
        return when(hint_flags[hints.index(rule.hint)], spans).otherwise(empty_spans)

    def apply_all_rules(hint_flags: Column) -> Column:
        return concat(
            empty_spans, *(apply_rule(i, rule, hint_flags) for i, rule in indexed_rules)
        )

    empty_spans = array().cast(_SPANS_TYPE)
    indexed_rules = list(enumerate([*rules.shapes, *rules.classes]))
    hints = sorted({rule.hint for _, rule in indexed_rules})
    return sort_array(
        let(array(*(text.rlike(hint) for hint in hints)), apply_all_rules)
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Redact `spans` by joining the text segments around them with `mask`.

    With starts and ends sorted independently, the unmasked segments are exactly those between the
    n-th end and the next start. Slicing by byte instead of by character keeps the cost linear in
    the text length.
    """

    def get_unmasked_segments(text_bytes: Column) -> Column:
        ends = transform(
            spans, lambda span: span["byte_start"] + span["end"] - span["start"]
        )
        return zip_with(
            array_prepend(sort_array(ends), 0),
            array_append(spans["byte_start"], F.length(text_bytes)),
            lambda start, end: when(
                start <= end,
                substring(text_bytes, start + 1, end - start).cast("string"),
            ),
        )

    masked = array_join(let(text.cast("binary"), get_unmasked_segments), mask)
    return when(size(spans) > 0, masked).otherwise(text)
