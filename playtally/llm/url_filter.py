"""Allow or block URLs based on a table of host and path rules, using only built-in functions.

Each URL is expanded into the few host-suffix/path-prefix expressions that a rule could match.
These are joined to the rules on a prefix of their SHA-256 digests, and each candidate match is
verified against the full digest. The cost per URL does not grow with the number of rules.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.rows import left_join_results
from playtally.operators.joins import join_dimensions
from playtally.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule`` and a ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. A rule (``host``, ``path``, ``verdict``)
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    takes precedence, with ties broken by longer host, then block over allow. If no rule matches,
    the verdict is ``default``.

    Rules with no host or an unknown verdict are ignored, and a null path matches every path.
    """
    rules = _normalize_rules(rules)
    # Safe to collect: the longest rule's length bounds the number of distinct depths and lengths.
    host_depths, path_lengths = rules.agg(
        F.collect_set(F.array_size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    host = _lower_ascii(F.regexp_extract(F.nvl("url", F.lit("")), URL_PATTERN, 1))
    path = F.regexp_extract(F.nvl("url", F.lit("")), URL_PATTERN, 2)
    parsed_pages = pages.withColumns({"host": host, "path": path})
    # Truncate URLs to the part that rules can match, so equivalent URLs are evaluated only once.
    truncated_host = F.substring_index("host", ".", -max(host_depths, default=1))
    truncated_path = F.substring("path", 1, max(path_lengths, default=0))
    distinct_urls = parsed_pages.select(
        truncated_host.alias("host"), truncated_path.alias("path")
    ).distinct()
    expressions = _hash_url_expressions(distinct_urls, host_depths, path_lengths)
    hashed_rules = rules.select(
        _digest_prefix(_hash_host_and_path("host", "path"), prefix_bytes).alias(
            "prefix"
        ),
        _hash_host_and_path("host", "path").alias("rule_digest"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == BLOCK).alias("blocks"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("precedence"),
    )
    hashed_urls = expressions.withColumn(
        "prefix", _digest_prefix(F.col("digest"), prefix_bytes)
    )
    best_matches = materialize(
        join_dimensions(hashed_urls, {"prefix": hashed_rules}, "inner")
        .where("digest = rule_digest")
        .groupBy("key")
        .agg(F.max("precedence").alias("winner"))
        .select("key", "winner.rule", "winner.verdict")
    )
    pages_with_rules = left_join_results(
        parsed_pages,
        F.concat(truncated_host, truncated_path),
        best_matches,
        skewed=True,
    )
    return pages_with_rules.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    host = _lower_ascii(F.col("host"))
    path = F.nvl("path", F.lit(""))
    return materialize(
        valid_rules.select(host.alias("host"), path.alias("path"), "verdict").distinct()
    )


def _hash_url_expressions(
    urls: DataFrame, host_depths: Sequence[int], path_lengths: Sequence[int]
) -> DataFrame:
    """Compute the ``digest`` of each host-suffix/path-prefix pair at the sizes used by rules."""
    host_depths, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in (host_depths, path_lengths)
    )
    suffixes = F.transform(
        host_depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    prefixes = F.transform(path_lengths, lambda length: F.left("path", length))
    return (
        urls.withColumn("host_suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("path_prefix", F.explode(F.array_distinct(prefixes)))
        .select(
            F.concat("host", "path").alias("key"),
            _hash_host_and_path("host_suffix", "path_prefix").alias("digest"),
        )
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hash_host_and_path(host_col: str, path_col: str) -> Column:
    # A URL's host and path cannot contain the separator, so the concatenation is unambiguous.
    return F.sha2(F.concat_ws("#", host_col, path_col), 256)


def _digest_prefix(digest: Column, prefix_bytes: int) -> Column:
    return F.substring(digest, 1, 2 * prefix_bytes)
