"""Judge page addresses by host rules and a weighted vocabulary.

Rules for hosts and paths decide first; the most specific one wins.  Other addresses are
searched for all terms of a vocabulary at once with an Aho-Corasick automaton.  One
strict term blocks a page; soft terms, harmless alone, block it from ``SOFT_LIMIT``
different ones on.  A term counts only between non-letters, so "essex" holds no "sex".
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.common import ascii_lower, read_table

#: Terms of which one is enough to block an address.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "warez", "phishing", "casino-bonus", "free-viagra")
#: Terms that block an address only together.
SOFT_TERMS = ("adult", "bet", "betting", "casino", "crack", "dating", "free", "gambling", "keygen", "loan", "nude",
              "pills", "poker", "sex", "slots", "torrent", "viagra", "webcam", "win")
SOFT_LIMIT = 2
#: Host and path prefix with their verdict.
HOST_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
              ("org", "/fr/", "allow"))


def count_terms(urls: pd.Series, automaton: ahocorasick.Automaton) -> pd.DataFrame:
    """Different strict and soft terms in each lower-cased address; both 0 for a null."""
    counts = []
    for url in urls.fillna(""):
        kinds = {}
        for last, (term, strict) in automaton.iter(url):
            first = last + 1 - len(term)
            if not url[max(first - 1, 0):first].isalnum() and not url[last + 1:last + 2].isalnum():
                kinds[term] = strict
        counts.append((sum(kinds.values()), len(kinds) - sum(kinds.values())))
    return pd.DataFrame(counts, columns=["n_strict", "n_soft"])


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: tuple[tuple[str, str, str], ...] = HOST_RULES,
               strict_terms: tuple[str, ...] = STRICT_TERMS, soft_terms: tuple[str, ...] = SOFT_TERMS,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Allow or block each address.

    Returns a row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict``, ``n_strict`` and ``n_soft``.  A null address, or one without
    "://", has an empty host and path, fits no rule and is judged by its terms alone.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for terms, strict in ((soft_terms, False), (strict_terms, True)):
            for term in terms:
                automaton.add_word(term, (term, strict))
        automaton.make_automaton()
        for batch in batches:
            yield pd.concat([batch.drop(columns="_url"), count_terms(batch["_url"], automaton)], axis=1)

    after = F.regexp_extract(url_col, r"(?s)^.*?://(.*)$", 1)
    host = F.coalesce(ascii_lower(F.regexp_extract(after, r"^[^/?#]*", 0)), F.lit(""))
    path = F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"),
                          ascii_lower(F.col(url_col)).alias("_url"))
    searched = parsed.mapInPandas(search, "page_id long, host string, path string, n_strict long, n_soft long")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = F.concat(F.lit("."), "host").endswith("." + rule_host) & F.col("path").startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    by_terms = F.when((F.col("n_strict") > 0) | (F.col("n_soft") >= soft_limit), "block").otherwise("allow")
    return searched.select("page_id", "host", "path", rule.alias("rule"),
                           F.coalesce(verdict, by_terms).alias("verdict"), "n_strict", "n_soft")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(read_table(spark, base_dir, "pages"))
