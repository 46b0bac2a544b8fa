"""Secret scanning for text. A trigram index prefilters the candidate documents for each rule."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.tasks import make_scalar_udf
from tillhouse.llm.trigram_index import build_index, search
from tillhouse.llm.trigram_queries import Query, build_trigram_query, trigrams_of


@dataclass(frozen=True)
class SecretRule:
    """Finds leftmost non-overlapping matches of `pattern` whose `group` has a minimum length of `least`."""

    pattern: str
    least: int = 1
    group: int = 0

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    @property
    def query(self) -> Query:
        return build_trigram_query(self.compiled)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        return (
            match.span()
            for match in self.compiled.finditer(text)
            if len(match[self.group] or "") >= self.least
        )


GENERAL_RULES = {
    "assign": SecretRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
    ),
    "access": SecretRule(r"AKIA[A-Z0-9]+", least=16),
    "hex": SecretRule(r"[0-9a-f][0-9a-f]{31,}"),
}
# The published formats of common keys and tokens.
FORMAT_RULES = {
    "private_key": SecretRule(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
    ),
    "github": SecretRule(r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    "slack": SecretRule(r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    "stripe": SecretRule(r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    "google": SecretRule(r"\bAIza[\w-]{35}"),
    "jwt": SecretRule(r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    "bearer": SecretRule(r"\bBearer [\w.~+/-]{24,}=*"),
    "url_password": SecretRule(r"://[^\s/:@]++:[^\s/@]++@"),
}
RULES = GENERAL_RULES | FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Mapping[str, SecretRule] = RULES) -> DataFrame:
    """Index only the trigrams required by `rules`, then run `scan_index`."""
    trigrams = set().union(*[trigrams_of(rule.query) for rule in rules.values()])
    return scan_index(build_index(docs, trigrams), rules)


def scan_index(index: DataFrame, rules: Mapping[str, SecretRule] = RULES) -> DataFrame:
    """Return `doc_id`, `text` and the detected `spans` for every indexed row, including duplicates.

    Spans are sorted by start offset, then by rule order. Each covers the full match and has the rule name as its
    `kind`. Spans from different rules may overlap. Rules without a required trigram run on every document. Null
    text is treated as empty and has no spans.
    """

    def verify_candidates(doc: dict) -> tuple[list[tuple]]:
        spans = [
            (kind, *span)
            for kind in doc["candidate_for"]
            for span in rules[kind].spans(doc["text"])
        ]
        return (sorted(spans, key=lambda span: span[1]),)

    candidates_df = search(index, {kind: rule.query for kind, rule in rules.items()})
    verify_udf = make_scalar_udf(
        index.sparkSession,
        verify_candidates,
        "spans array<struct<kind string, start long, end long>>",
    )
    return with_struct_fields(
        candidates_df, verify_udf(struct("text", "candidate_for"))
    ).drop("candidate_for")
