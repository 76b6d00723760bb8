"""URL filtering with host and path allowlists and blocklists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    least,
    left,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tiffin.execution import pinned
from tiffin.llm.digest_array import BYTES_PER_STRING, STRINGS_PER_FILE, DigestArray
from tiffin.llm.documents import unused_column_name
from tiffin.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"
MAX_ARRAY_BYTES = 8 << 30

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_array_bytes: int = MAX_ARRAY_BYTES,
) -> DataFrame:
    """Match each ``url`` against the rules and add ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lower-cased. The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path; a null or empty path matches every path.
    The longest rule takes precedence, then the longer host, then block over allow. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Rules are ignored if the host is
    missing or contains a slash, the verdict is unknown, or a non-empty path has no leading slash.

    The rules are stored as a :class:`DigestArray` on each executor's disk to avoid shuffling pages.
    If the array would exceed ``max_array_bytes``, a join is used instead, with the same result.
    """
    prepared_rules = pinned(_prepare_rules(rules))
    rule_count, size_bytes, max_labels, path_lengths = prepared_rules.agg(
        count("*"),
        F.sum(octet_length("key") + BYTES_PER_STRING),
        F.max("labels"),
        collect_set("path_length"),
    ).first()

    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    candidates = _candidate_rules(max_labels or 1, path_lengths or [0])
    match_col = unused_column_name(parsed)
    if (size_bytes or 0) <= max_array_bytes:
        digest_array = DigestArray.build(
            prepared_rules, shards=rule_count // STRINGS_PER_FILE + 1
        )
        with_matches = digest_array.with_first_found(parsed, candidates, match_col)
    else:
        with_matches = _join_first_match(
            parsed, candidates, prepared_rules.select("key", "flag"), match_col
        )

    matched_rule = col(match_col)
    verdict = (
        when(matched_rule.flag, BLOCK)
        .when(~matched_rule.flag, ALLOW)
        .otherwise(default)
    )
    return with_matches.withColumns(
        {"rule": matched_rule.key, "verdict": verdict}
    ).drop(match_col)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return (
        rules.filter(col("verdict").isin(ALLOW, BLOCK))
        .filter(
            (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
        )
        .groupBy(
            concat(host, path).alias("key"),
            _count_host_labels(host).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(bool_or(col("verdict") == BLOCK).alias("flag"))
    )


def _candidate_rules(max_labels: int, path_lengths: Sequence[int]) -> Column:
    """Return the rule keys that could match ``host`` and ``path``, in order of precedence.

    Keys are limited to ``max_labels`` host labels and to the given ``path_lengths``.
    """
    host, path = col("host"), col("path")
    label_counts = sequence(lit(1), least(_count_host_labels(host), lit(max_labels)))
    prefix_lengths = F.filter(
        lit(sorted(path_lengths)), lambda length: length <= F.length(path)
    )

    def build_domain_candidates(label_count: Column) -> Column:
        def build_candidate(prefix_length: Column) -> Column:
            domain = call_function("substring_index", host, lit("."), -label_count)
            key = concat(domain, left(path, prefix_length))
            return struct(
                F.length(key).alias("length"),
                label_count.alias("labels"),
                key.alias("key"),
            )

        return transform(prefix_lengths, build_candidate)

    return sort_array(
        flatten(transform(label_counts, build_domain_candidates)), asc=False
    ).key


def _join_first_match(
    pages: DataFrame, candidates: Column, rules: DataFrame, match_col: str
) -> DataFrame:
    host_paths = pages.select("host", "path").distinct()
    candidate_keys = pinned(
        host_paths.select("*", posexplode(candidates).alias("place", "key"))
    )
    best_matches = (
        salted_join(candidate_keys, rules, "key", host_paths.columns, "inner")
        .groupBy("host", "path")
        .agg(min_by(struct("host", "path", "key", "flag"), "place").alias(match_col))
    )
    join_condition = expr(f"host = {match_col}.host AND path = {match_col}.path")
    return pages.join(pinned(best_matches.select(match_col)), join_condition, "left")


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
