"""Finding benchmark items in documents, also with other numbers, names and units.

Both sides are read as templates and cut into overlapping windows, which are joined by their hashes.
Windows that agree on where the item begins in the document form one match, and its slots are then
checked for consistency. All of it runs as Spark expressions.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    forall,
    get,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tiffin.execution import pinned
from tiffin.llm.documents import (
    ROW_KEY,
    text_hash,
    text_or_empty,
    with_findings,
    anti_join_documents,
)
from tiffin.llm.templates import (
    NAME,
    PRONOUN,
    is_placeholder,
    build_template,
    extract_tokens,
    lowercase_tokens,
)
from tiffin.operators.joins import fits_broadcast, salted_join

# A window that is almost all placeholders, such as a table row, would produce too many false
# positives. It is hashed by its literal words instead, so it only matches an exact copy.
_MIN_FIXED_WORDS_PER_WINDOW = 2
_MIN_FIXED_WORDS_PER_MATCH = 4

# The Bloom filter applied to every corpus window has at most 2**20 blocks of 64 bits.
_BLOOM_FILTER_BITS = 20


@dataclass(frozen=True)
class OverlapConfig:
    """Token overlap thresholds for matching a document to a benchmark item.

    A match must cover ``min_tokens`` of an item, or all of a shorter item, using windows of
    ``window_tokens``. The window size is capped at the length of the shortest item. Items shorter
    than ``min_item_tokens`` are ignored because they could match by chance.
    """

    min_tokens: int = 13
    window_tokens: int = 8
    min_item_tokens: int = 5


def flag_leaks(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and match details from :func:`find_leaks` to every row.

    ``leaked_items`` is the number of distinct items matched. ``item_id``, ``matched_tokens`` and
    ``changed_slots`` describe the longest match, with ties broken by the smallest item id, and are
    null for uncontaminated rows.
    """
    match_sort_key = struct(
        -col("matched_tokens"), "item_id", "changed_slots", "matched_tokens"
    )
    match_columns = ("item_id", "matched_tokens", "changed_slots")
    candidates, matches = _find_candidates_and_matches(documents, benchmark, config)
    findings = (
        matches.groupBy("text_hash")
        .agg(
            count_distinct("item_hash").alias("leaked_items"),
            F.min(match_sort_key).alias("longest"),
        )
        .select(
            "text_hash", "leaked_items", *(f"longest.{name}" for name in match_columns)
        )
    )

    def build_columns(finding: Column) -> dict[str, Column]:
        return {
            "contaminated": finding.isNotNull(),
            "leaked_items": coalesce(finding.leaked_items, lit(0)),
            **{name: finding[name] for name in match_columns},
        }

    return with_findings(
        documents, _expand_to_duplicates(candidates, findings), build_columns
    )


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows matched by :func:`find_leaks` and return the rest unchanged."""
    candidates, matches = _find_candidates_and_matches(documents, benchmark, config)
    return anti_join_documents(
        documents,
        _expand_to_duplicates(candidates, matches.select("text_hash").distinct()),
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per occurrence of a benchmark item (``item_id``, ``text``) in a document.

    Output columns: ``ROW_KEY``, ``item_id``, ``item_hash``, ``first_token`` (zero-based position in
    the document), ``matched_tokens`` and ``changed_slots``. Matching ignores case, punctuation and
    whitespace.

    Placeholders are consistent if a value repeated in the item always has the same replacement,
    and distinct names remain distinct. A match with inconsistent placeholders is still reported if
    its unchanged windows alone meet the overlap threshold.

    Null and empty texts never match. Matches from duplicate rows are reported once, and items with
    identical text are reported under their smallest id. Null ids are treated like any other id.
    """
    return _expand_to_duplicates(
        *_find_candidates_and_matches(documents, benchmark, config)
    )


def _find_candidates_and_matches(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return candidate windows and verified matches. Duplicate texts are matched only once."""
    items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = _tokenise(items, "item_id", text_hash().alias("item_hash"))
    items = pinned(items.filter(size("words") >= config.min_item_tokens))
    window_size = items.agg(
        least(F.min(size("words")), lit(config.window_tokens))
    ).first()[0]
    index = pinned(_build_item_windows(items, window_size))

    windows = _explode_windows(_tokenise(documents, "doc_id", text_hash()), window_size)
    candidates = _apply_bloom_filter(windows, index)
    candidates = pinned(
        candidates.select(*ROW_KEY, "start", "key", _window_text("words", window_size))
    )
    hits = _salted_inner_join(
        candidates.drop("doc_id").distinct(), index, "key", ["text_hash", "start"]
    )
    return candidates, _verify_matches(hits, window_size, config.min_tokens)


def _expand_to_duplicates(
    candidates: DataFrame, results_by_text: DataFrame
) -> DataFrame:
    row_keys = candidates.select(*ROW_KEY).distinct()
    return pinned(
        _salted_inner_join(row_keys, pinned(results_by_text), "text_hash", ["doc_id"])
    )


def _salted_inner_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: list[str]
) -> DataFrame:
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), join_key)
    return salted_join(df, lookup, join_key, spread_by, "inner")


def _tokenise(df: DataFrame, *passthrough_columns: str | Column) -> DataFrame:
    tokens, words = col("tokens"), col("words")
    return (
        df.select(*passthrough_columns, extract_tokens(text_or_empty()).alias("tokens"))
        .withColumn("words", lowercase_tokens(tokens))
        .withColumn("template", build_template(tokens, words))
        .drop("tokens")
    )


def _explode_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per sliding window, with its ``start`` position and its hash as ``key``."""
    last_start = size("words") - window_size
    words, template = (
        [get(name, col("start") + offset) for offset in range(window_size)]
        for name in ("words", "template")
    )
    num_placeholders = sum(is_placeholder(element).cast("int") for element in template)
    has_enough_fixed_words = (
        num_placeholders <= window_size - _MIN_FIXED_WORDS_PER_WINDOW
    )
    key = when(has_enough_fixed_words, xxhash64(*template)).otherwise(xxhash64(*words))
    starts = explode(when(last_start >= 0, sequence(lit(0), last_start)))
    return texts.withColumn("start", starts).withColumn("key", key)


def _window_text(column_name: str, window_size: int) -> Column:
    return array_join(F.slice(column_name, col("start") + 1, window_size), " ").alias(
        column_name
    )


def _build_item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Build the window index for the benchmark items.

    A copy may use different casing, so each item is indexed in three variants: with name
    placeholders, without name placeholders, and as literal words.
    """
    words = col("words")
    template_variants = explode(array("template", build_template(words, words), words))
    return (
        _explode_windows(items.withColumn("template", template_variants), window_size)
        .select(
            "key",
            "item_id",
            "item_hash",
            size("words").alias("item_tokens"),
            col("start").alias("item_start"),
            _window_text("words", window_size).alias("item_words"),
            _window_text("template", window_size),
        )
        .distinct()
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter windows with a blocked Bloom filter of the index keys (no false negatives).

    The filter has a fixed size and can be broadcast for any benchmark, so nearly all windows are
    discarded before the shuffle.
    """
    block = shiftrightunsigned("key", 64 - _BLOOM_FILTER_BITS)
    bits = (
        expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")
        for shift in (0, 6, 12)
    )
    mask = reduce(Column.bitwiseOR, bits)
    blocks = index.groupBy(block.alias("block")).agg(bit_or(mask).alias("set_bits"))
    might_contain = (block == col("block")) & (
        bitwise_not("set_bits").bitwiseAND(mask) == 0
    )
    return windows.join(broadcast(blocks), might_contain, "left_semi")


def _verify_matches(hits: DataFrame, window_size: int, min_tokens: int) -> DataFrame:
    aligned_tokens = arrays_zip(
        sequence("item_start", col("item_start") + window_size - 1).alias("place"),
        split("template", " ").alias("element"),
        split("item_words", " ").alias("original"),
        split("words", " ").alias("copy"),
    )
    unchanged_start = when(col("words") == col("item_words"), col("start"))
    matches = hits.groupBy(
        "text_hash",
        "item_id",
        "item_hash",
        "item_tokens",
        col("start") - col("item_start"),
    ).agg(
        F.min("start").alias("first_token"),
        array_distinct(flatten(collect_set(aligned_tokens))).alias("tokens"),
        size(collect_set(unchanged_start)).alias("unchanged_windows"),
    )

    tokens = col("tokens")
    fixed_words = F.filter(tokens, lambda token: ~is_placeholder(token.element))
    placeholders = F.filter(
        tokens, lambda token: is_placeholder(token.element) & (token.element != PRONOUN)
    )
    names = F.filter(tokens, lambda token: token.element == NAME)
    changed_placeholders = F.filter(
        placeholders, lambda token: token.original != token.copy
    )
    required_tokens = least("item_tokens", lit(min_tokens))
    is_template_match = reduce(
        operator.and_,
        (
            _count_distinct(tokens, "place") >= required_tokens,
            _count_distinct(fixed_words, "original") >= _MIN_FIXED_WORDS_PER_MATCH,
            forall(fixed_words, lambda token: token.original == token.copy),
            _count_distinct(placeholders, "original", "copy")
            == _count_distinct(placeholders, "original"),
            _count_distinct(names, "original", "copy")
            == _count_distinct(names, "copy"),
        ),
    )
    return matches.filter(
        (col("unchanged_windows") + window_size > required_tokens) | is_template_match
    ).select(
        "text_hash",
        "item_id",
        "item_hash",
        "first_token",
        _count_distinct(tokens, "place").alias("matched_tokens"),
        _count_distinct(changed_placeholders, "place").alias("changed_slots"),
    )


def _count_distinct(tokens: Column, *fields: str) -> Column:
    """Count the distinct combinations of ``fields`` in an array of token structs."""
    values = transform(
        tokens, lambda token: struct(*(token[field] for field in fields))
    )
    return size(array_distinct(values))
