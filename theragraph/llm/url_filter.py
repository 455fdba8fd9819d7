"""URL filtering: explicit host and path rules first, then a weighted term blocklist.

Rows are classified independently, so there is no shuffle, and page bodies are only read if selected downstream.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
)

from theragraph.functions.text import lower_ascii
from theragraph.llm.batches import make_text_udf
from theragraph.llm.rows import with_fields

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match identifies an adult, gambling or piracy site.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "hentai",
    "keygen",
    "onlinecasino",
    "porn",
    "porno",
    "sportsbook",
    "warez",
)
# Ambiguous terms that also have benign uses, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys(
        ("betting", "casino", "escort", "jackpot", "nude", "payday", "viagra", "xxx"),
        1.5,
    ),
    **dict.fromkeys(
        (
            "adult",
            "bet",
            "crack",
            "dating",
            "pills",
            "poker",
            "replica",
            "sex",
            "slots",
            "torrent",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("bonus", "cheap", "download", "free", "hot", "loans", "webcam", "win"), 0.5
    ),
}

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TERM_HITS_TYPE = pa.struct(
    {"strict_hits": pa.int32(), "soft_hits": pa.int32(), "soft_weight": pa.float64()}
)


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, including its subdomains, and a `path` prefix."""

    verdict: str
    host: str
    path: str


class TermBlocklist(NamedTuple):
    """Terms that block a URL: one strict term, or two or more distinct soft terms with total weight >= `soft_limit`."""

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = SOFT_TERMS
    soft_limit: float = 2.0


def count_terms(url: Column | str, blocklist: TermBlocklist) -> Column:
    """Return a struct of a URL's distinct term counts (`strict_hits`, `soft_hits`) and total `soft_weight`.

    An Aho-Corasick automaton matches all terms in a single pass, after percent-decoding and case folding. A match only
    counts if it is not adjacent to a letter, so `essex` does not match `sex`, but `casino777` matches `casino`.
    """
    strict = {term.casefold() for term in blocklist.strict}
    soft = {term.casefold(): weight for term, weight in blocklist.soft.items()}
    automaton = ahocorasick.Automaton()
    for term in strict | soft.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()

    def count_hits(raw_url: str) -> tuple[int, int, float]:
        padded = f" {unquote(raw_url).casefold()} "
        matches = automaton.iter(padded) if len(automaton) else ()
        hits = {
            term
            for end, term in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }
        weights = [soft[term] for term in sorted(hits - strict)]
        return len(hits & strict), len(weights), sum(weights)

    return make_text_udf(
        lambda urls: [count_hits(raw_url) for raw_url in urls], _TERM_HITS_TYPE
    )(url)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, the matching `rule`, the `count_terms` fields and `verdict`.

    Existing columns with these names are replaced. The longest matching rule applies, and block rules win ties. If no
    rule matches, the term blocklist is used. A URL that is null or has no `://` gets an empty host and path. URLs are
    never truncated, and duplicate rows get the same verdict. Empty input returns an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    scored = with_fields(parsed, count_terms("url", blocklist))

    meets_soft_limit = (col("soft_hits") > 1) & (
        col("soft_weight") >= blocklist.soft_limit
    )
    term_verdict = when((col("strict_hits") > 0) | meets_soft_limit, BLOCK).otherwise(
        ALLOW
    )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rule_verdicts = [
        when(
            _matches_rule(rule),
            _build_verdict_struct(rule.host + rule.path, lit(rule.verdict)),
        )
        for rule in sorted_rules
    ]
    return with_fields(
        scored, coalesce(*rule_verdicts, _build_verdict_struct(None, term_verdict))
    )


def _matches_rule(rule: UrlRule) -> Column:
    host_matches = concat(lit("."), "host").endswith(lower_ascii(lit(f".{rule.host}")))
    return host_matches & col("path").startswith(rule.path)


def _build_verdict_struct(rule: str | None, verdict: Column) -> Column:
    return struct(lit(rule).cast("string").alias("rule"), verdict.alias("verdict"))
