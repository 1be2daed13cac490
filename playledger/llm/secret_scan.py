"""Secret detection with regex rules and sliding-window entropy, using only DataFrame operations.

Document text is never shuffled: the scan emits only candidate strings and their relative offsets.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    least,
    length,
    lit,
    posexplode,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from playledger.llm.columns import document_key, let


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for a known secret format.

    The reported span is capture group ``group``, which must end where the match ends. A match is
    dropped if capture group ``measured`` (default: ``group``) is shorter than ``shortest``.
    """

    kind: str
    pattern: str
    shortest: int
    group: int = 0
    measured: int | None = None


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of characters from ``alphabet``.

    A run is flagged if any ``window`` consecutive characters reach ``bits`` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    bits: float

    @property
    def candidates(self) -> SecretRule:
        """The rule that matches every run of at least ``window`` characters."""
        return SecretRule(
            self.kind, f"[{re.escape(self.alphabet)}]{{{self.window},}}", self.window
        )


_KEY_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = rf"""(?i)({_KEY_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 12, measured=2),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", 18),
    SecretRule("hex", "[0-9a-f]{16,}", 16),
)
# About 95% of random windows from each class exceed its entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)
# High-entropy false positives: numbers, words and identifiers without digits, UUIDs,
# content hashes, placeholders, and sequential characters.
ALLOW_LIST = (
    r"^[0-9_/+-]+$",
    r"^[A-Z_/-]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[_/-])++$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:256|384|512)-",
    r"(?i)example|sample|placeholder|changeme|xxxxxx",
    r"(?i)0123456789|abcdefghij",
)


def max_window_entropy(text: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of ``text``.

    For character counts c, entropy is ``log2(window_size) - sum(c log2 c) / window_size``. Each
    one-character step changes two counts, so the counts and the sum are updated incrementally.
    """
    terms = [
        count * math.log2(count) if count else 0.0 for count in range(window_size + 2)
    ]
    term_deltas = lit([curr - prev for prev, curr in zip(terms, terms[1:])])

    def build_state(counts: Column, term_sum: Column, min_term_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), term_sum.alias("mass"), min_term_sum.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        added = get(term_deltas, get(acc.counts, step.enters))
        removed = coalesce(get(term_deltas, get(acc.counts, step.leaves) - 1), lit(0.0))
        term_sum = acc.mass + when(
            step.enters != step.leaves, added - removed
        ).otherwise(0.0)
        counts = transform(
            acc.counts,
            lambda n, i: n
            + (i == step.enters).cast("int")
            - (i == step.leaves).cast("int"),
        )
        return build_state(
            counts, term_sum, least(acc.least, when(step.full, term_sum))
        )

    def build_steps(char_indices: Column) -> Column:
        return transform(
            char_indices,
            lambda char_index, i: struct(
                char_index.alias("enters"),
                coalesce(get(char_indices, i - window_size), lit(-1)).alias("leaves"),
                (i >= window_size - 1).alias("full"),
            ),
        )

    char_indices = transform(
        split(text, ""), lambda char: position(char, lit(alphabet)) - 1
    )
    initial = build_state(array_repeat(lit(0), len(alphabet)), lit(0.0), lit(math.inf))
    return (
        math.log2(window_size)
        - aggregate(let(char_indices, build_steps), initial, slide_window).least
        / window_size
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Find a rule's matches in ``text``, with end offsets relative to the previous match's end."""
    length_group = rule.group if rule.measured is None else rule.measured

    def build_match_struct(match: Column, gap: Column) -> Column:
        return struct(
            lit(rule.kind).alias("kind"),
            (length(gap) + length(match)).alias("advance"),
            regexp_extract(match, rule.pattern, rule.group).alias("secret"),
            length(regexp_extract(match, rule.pattern, length_group)).alias("measure"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, size(matches))
        return when(
            size(matches) > 0, zip_with(matches, gaps, build_match_struct)
        ).otherwise(array())

    return let(regexp_extract_all("text", lit(rule.pattern), 0), zip_with_gaps)


def _find_secret_spans(
    documents: DataFrame,
    rules: Sequence[SecretRule],
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> DataFrame:
    kind, secret = col("kind"), col("secret")
    is_allowed = secret.rlike(
        "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    )
    entropy = lit(None).cast("double")
    is_secret = lit(False)
    for rule in rules:
        is_secret |= (kind == rule.kind) & (col("measure") >= rule.shortest)
    for char_class in classes:
        max_entropy = F.round(
            max_window_entropy(secret, char_class.alphabet, char_class.window), 9
        )
        entropy = when((kind == char_class.kind) & ~is_allowed, max_entropy).otherwise(
            entropy
        )
        is_secret |= (kind == char_class.kind) & (col("entropy") >= char_class.bits)

    matches = concat(
        *map(
            _find_rule_matches,
            [*rules, *(char_class.candidates for char_class in classes)],
        )
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("document", "kind").orderBy("pos")
    )
    return (
        documents.select(document_key(), "text")
        .select("document", posexplode(matches))
        .select("document", "pos", "col.*")
        .distinct()
        .withColumn("end", end_offset)
        .withColumn("entropy", explode(array(entropy)))
        .where(is_secret)
        .selectExpr(
            "document", "kind", "`end` - length(secret) AS start", "`end`", "entropy"
        )
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return one row per secret: doc_id, kind, start, end and, for character classes, max entropy.

    Spans are zero-based, end-exclusive code point offsets. An assignment's span covers both the
    name and the value. Matches of the same kind are leftmost and non-overlapping; different kinds
    may overlap. A character-class run is reported in full unless it contains a match for an
    ``allow_list`` pattern. The allow-list never suppresses a match of ``rules``.

    Null and empty texts produce no spans. Spans are deduplicated across rows with the same doc_id
    and text, a null doc_id is treated as a regular id, and other columns are ignored. Texts are
    never truncated, and empty input produces empty output.
    """
    spans_df = _find_secret_spans(documents, rules, classes, allow_list)
    return spans_df.select("document.doc_id", "kind", "start", "end", "entropy")


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each input row's doc_id and ``spans``, an array of its :func:`find_secrets` results.

    Spans are sorted by start, then by kind in the order of ``rules`` and ``classes``.
    """
    kind_order = array_position(
        lit([rule.kind for rule in (*rules, *classes)]), col("kind")
    )
    span = struct("start", kind_order.alias("order"), "kind", "end", "entropy")
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda x: x.dropFields("order")
    )
    grouped_spans = _find_secret_spans(documents, rules, classes, allow_list).groupBy(
        "document"
    )
    return (
        documents.select(document_key())
        .join(grouped_spans.agg(sorted_spans.alias("spans")), "document", "left")
        .select("document.doc_id", coalesce("spans", array()).alias("spans"))
    )
