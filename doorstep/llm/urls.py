"""URL parsing and matching against manually maintained allow/block rules."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.llm.expressions import null_to_empty

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def extract_query(url: Column | str) -> Column:
    """Extract the query string, between the ``?`` and any ``#``."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return a struct of ``rule`` (host plus path) and ``verdict`` for the longest matching rule, or null if none.

    Ties go to the rule listed first.
    """
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_text = F.lit(rule.host + rule.path).alias("rule")
        best_match = best_match.when(
            is_match, F.struct(rule_text, F.lit(rule.verdict).alias("verdict"))
        )
    return best_match
