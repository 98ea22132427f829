"""Finding and removing credentials in texts, with one automaton for all rules.

The rules are compiled together, reversed, into one table of transitions. A single pass over the
bytes, from the end, then marks every place where a match of any rule begins, at a cost that does
not depend on the number of rules. Only the matches themselves are read again, to find their ends.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.automaton import SEPARATOR, compile_patterns
from doorstep.llm.buffers import offsets, make_text_udf


@dataclass(frozen=True)
class SecretRule:
    """A secret is ``lead`` followed by a ``value`` of at least ``min_length`` bytes, each matched as far as it goes."""

    kind: str
    lead: str
    value: str
    min_length: int = 0
    ignore_case: bool = False


# An assignment to a telling name, a cloud access key id, and a long run of hex digits.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]+",
        min_length=6,
        ignore_case=True,
    ),
    SecretRule("access", "AKIA", "[A-Z0-9]+", 16),
    SecretRule("hex", "", "[0-9a-f]{24,}"),
)
# Credentials that give themselves away by a published format.
FORMAT_RULES = (
    SecretRule("github", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    SecretRule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 20),
    SecretRule("google", "AIza", "[A-Za-z0-9_-]+", 35),
    SecretRule("stripe", "[rs]k_live_", "[A-Za-z0-9]+", 20),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]+", 16),
    SecretRule("bearer", r"Bearer\x20+", "[A-Za-z0-9+/_.=-]+", 24),
    SecretRule("url_password", r"://[^\s:/@]+:", r"[^\s/@]+@", 4),
    SecretRule(
        "private_key",
        "-{5}BEGIN [A-Z ]*PRIVATE KEY-{5}",
        r"[A-Za-z0-9+/=\r\n]*(-{5}END [A-Z ]*PRIVATE KEY-{5})?",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` for each row of ``docs``: the ``kind``, ``start`` and ``end`` of every match.

    A rule's matches are taken from the left without overlap, and one whose value is too short is then
    dropped. Matches of different rules may overlap. They are ordered by start and then by rule, and are
    counted in code points from 0, the end excluded. Texts are read whole; a null or empty one has no
    secrets. Each row is handled on its own, so ids may repeat or be null, other columns are ignored, and an
    empty table gives an empty result.
    """
    spans = make_text_udf(
        _SecretScanner(rules).spans,
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return docs.select("doc_id", spans("text").alias("secrets"))


def redact_text(
    text: Column, rules: Sequence[SecretRule] = RULES, placeholder: str = "[REDACTED]"
) -> Column:
    """``text`` with a ``placeholder`` for each secret, or each stretch of overlapping ones. Null stays null."""
    scanner = _SecretScanner(rules)
    return F.coalesce(
        make_text_udf(lambda texts: scanner.redact(texts, placeholder), "string")(text),
        text,
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` redacted and ``n_chars``, if there is one, brought up to date."""
    clean = docs.withColumn("text", redact_text(F.col("text"), rules))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


class _SecretScanner:
    """The compiled rules, applied to a chunk of texts inside a task."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = rules
        whole = [(f"({rule.lead})({rule.value})", rule.ignore_case) for rule in rules]
        self.starts = compile_patterns(whole, search=True, backwards=True)
        if self.starts.accepts[0]:
            raise ValueError("A rule must not match the empty text")
        self.leads = [
            compile_patterns([(rule.lead, rule.ignore_case)]) for rule in rules
        ]
        self.values = [
            compile_patterns([(rule.value, rule.ignore_case)]) for rule in rules
        ]

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        spans = []
        for text, matches in zip(texts, self._matches(texts)):
            before = (
                np.append(0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))
                if matches
                else None
            )
            spans.append(
                [
                    (self.rules[rule].kind, before[start], before[end])
                    for start, rule, end in matches
                ]
            )
        return spans

    def redact(self, texts: list[bytes], placeholder: str) -> list[str | None]:
        """The new texts. One without secrets gives None, which spares sending it back."""
        changed = []
        for text, matches in zip(texts, self._matches(texts)):
            parts, done = [], 0
            for start, _, end in matches:
                if start >= done:
                    parts += [text[done:start], placeholder.encode()]
                done = max(done, end)
            changed.append(
                b"".join([*parts, text[done:]]).decode(errors="replace")
                if matches
                else None
            )
        return changed

    def _matches(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """For each text, the start, rule number and end of its matches, in bytes and in order."""
        data = SEPARATOR.join(texts)
        bounds = offsets(texts)
        marks = self.starts.scan(data[::-1])[::-1]
        marked = np.flatnonzero(marks)
        found = [[] for _ in texts]
        for rule in range(len(self.rules)):
            for start, end in self._extents(
                data, rule, marked[(marks[marked] >> rule) & 1 == 1]
            ):
                text = np.searchsorted(bounds, start, "right") - 1
                found[text].append((start - bounds[text], rule, end - bounds[text]))
        return [sorted(matches) for matches in found]

    def _extents(
        self, data: bytes, rule: int, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        end = 0
        while (place := np.searchsorted(starts, end)) < len(starts):
            start = int(starts[place])
            for middle in reversed(list(self.leads[rule].ends(data, start))):
                end = max(self.values[rule].ends(data, middle), default=0)
                if end:
                    break
            if end - middle >= self.rules[rule].min_length:
                yield start, end
