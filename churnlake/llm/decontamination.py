"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the tokens at a mask's 1 positions and skips its 0 positions, where substitutions are
tolerated. Matching seeds in a document and a benchmark item produce a candidate alignment, which
is then verified token by token. Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.tables import (
    select_id_and_text,
    join_with_bloom_filter,
    broadcast_if_small,
    stored,
    semi_join_ids,
    anti_join_ids,
)

# Texts with fewer tokens than this must match exactly, since one substitution makes them a different text.
_EXACT_MATCH_CUTOFF = 7
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
# The Japanese long vowel marks are listed explicitly because they belong to no specific Unicode script.
_UNSPACED = (
    "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS) + r"\u30fc\uff70"
)
# Match ASCII first to skip the script lookup for most characters.
_TOKEN = r"[[a-z0-9][\p{L}\p{M}\p{N}&&[^" + _UNSPACED + r"]]]+|[\p{L}\p{M}\p{N}]\p{M}*"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive tokens with at most ``substitutions`` mismatches.

    The masks must be lossless: for any set of substituted positions, some mask placement avoids them
    all. Items shorter than the window must match in full, with at most one substitution if they have
    seven or more tokens. Items with fewer than ``least_tokens`` tokens are ignored because they can
    match by chance; set it to 1 to include every item.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111010111", "111010000111", "1111111")
    least_tokens: int = 7

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatch_positions}"
                )

    def masks_for(self, token_count: int) -> tuple[str, ...]:
        """Return masks that are lossless for an item with ``token_count`` tokens."""
        if token_count >= self.window:
            return self.masks
        if token_count < max(self.least_tokens, 1):
            return ()
        contiguous = "1" * min(token_count, _EXACT_MATCH_CUTOFF)
        if token_count < _EXACT_MATCH_CUTOFF or not self.substitutions:
            return (contiguous,)
        return tuple(
            f"{contiguous[:gap]}0{contiguous[gap + 1 :]}".strip("0")
            for gap in range(1, len(contiguous))
        )


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find every alignment between a document and a benchmark item ``(item_id, text)`` that contains an overlap.

    Returns the document id, ``item_id``, ``shift`` (the zero-based document position aligned with the
    item's first token), ``matched_tokens`` across the whole item, and ``item_tokens``. Tokens are lowercased
    runs of letters and digits, or single characters in scripts written without spaces.
    Null or empty texts and documents with a null id never match. Duplicate rows in either input count once.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    tokenized = benchmark.select(
        "item_id", _hash_tokens(F.col("text")).alias("tokens")
    ).distinct()
    items = stored(tokenized.withColumn("item", F.xxhash64("item_id", "tokens")))
    item_masks = _get_required_masks(items, rule)
    item_seeds = _generate_seeds(items, "item", item_masks).withColumnRenamed(
        "position", "item_position"
    )
    doc_masks = dict.fromkeys(item_masks, F.lit(True))
    doc_seeds = _generate_seeds(
        texts.select("id", _hash_tokens(F.col("text")).alias("tokens")), "id", doc_masks
    ).drop("length")
    hits = join_with_bloom_filter(doc_seeds, item_seeds, "seed")
    shift = F.col("position") - F.col("item_position")
    alignments = stored(
        hits.select("id", "item", "length", shift.alias("shift")).distinct()
    )

    # Re-tokenize only documents with a seed hit, once each, and pass only the aligned tokens downstream.
    candidate_texts = semi_join_ids(texts, "id", alignments.select("id").distinct())
    per_document = alignments.groupBy("id").agg(
        F.collect_list(F.struct("item", "length", "shift")).alias("hits")
    )
    aligned = (
        candidate_texts.join(per_document, "id")
        .select("id", "hits", _hash_tokens(F.col("text")).alias("tokens"))
        .select("id", "tokens", F.inline("hits"))
        .withColumn(
            "facing",
            _build_array(
                F.col("length"), lambda index: F.get("tokens", F.col("shift") + index)
            ),
        )
        .drop("tokens")
    )
    match_flags = F.zip_with(
        "facing",
        "tokens",
        lambda doc_token, item_token: doc_token.eqNullSafe(item_token).cast("int"),
    )
    compared = stored(
        aligned.join(items, "item")
        .select("id", "item_id", "shift", match_flags.alias("agrees"))
        .distinct()
    )
    return compared.filter(_has_overlap(F.col("agrees"), rule)).select(
        F.col("id").alias(id_column),
        "item_id",
        "shift",
        _total(F.col("agrees")).alias("matched_tokens"),
        F.size("agrees").alias("item_tokens"),
    )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag, number of overlapping items and maximum matched token count."""
    overlaps = find_benchmark_overlaps(
        documents, benchmark, rule, id_column, text_column
    )
    per_item = overlaps.groupBy(id_column, "item_id").agg(
        F.max("matched_tokens").alias("matched")
    )
    per_document = per_item.groupBy(id_column).agg(
        F.count("*").alias("items"), F.max("matched").alias("matched")
    )
    report = documents.select(id_column).join(
        broadcast_if_small(per_document), id_column, "left"
    )
    return report.select(
        id_column,
        F.col("items").isNotNull().alias("contaminated"),
        F.zeroifnull("items").alias("n_items"),
        F.zeroifnull("matched").cast("long").alias("matched_tokens"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents flagged by :func:`find_benchmark_overlaps`."""
    overlaps = find_benchmark_overlaps(
        documents, benchmark, rule, id_column, text_column
    )
    return anti_join_ids(documents, id_column, overlaps.select(id_column).distinct())


def _hash_tokens(text: Column) -> Column:
    tokens = F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _get_required_masks(items: DataFrame, rule: OverlapRule) -> dict[str, Column]:
    """Map the rule's masks, plus those needed for shorter items, to predicates selecting the items they apply to."""
    length = F.least(F.size("tokens"), F.lit(rule.window))
    lengths_by_mask = {}
    for token_count in sorted(
        {rule.window, *(row[0] for row in items.select(length).distinct().collect())}
    ):
        for mask in rule.masks_for(token_count):
            lengths_by_mask.setdefault(mask, []).append(token_count)
    return {
        mask: length.isin(token_counts)
        for mask, token_counts in lengths_by_mask.items()
    }


def _generate_seeds(
    tokenized: DataFrame, key: str, masks: Mapping[str, Column]
) -> DataFrame:
    """Generate a ``seed`` for each applicable mask at each ``position`` where it fits, with the text's ``length``."""
    position = F.col("position")
    length = F.size("tokens")
    positions = tokenized.select(
        key, "tokens", F.posexplode_outer("tokens").alias("position", "token")
    )
    seeds = [
        F.when(
            predicate & (position + len(mask) <= length),
            F.xxhash64(
                F.lit(mask_index),
                *(
                    F.get("tokens", position + offset)
                    for offset in _get_mask_offsets(mask)
                ),
            ),
        )
        for mask_index, (mask, predicate) in enumerate(masks.items())
    ]
    hashed = positions.select(
        key,
        "position",
        length.alias("length"),
        F.explode(F.array(*seeds)).alias("seed"),
    )
    return hashed.filter(F.col("seed").isNotNull())


def _has_overlap(matches: Column, rule: OverlapRule) -> Column:
    window_sums = _build_array(
        F.size(matches) - rule.window + 1,
        lambda start: _total(F.slice(matches, start + 1, rule.window)),
    )
    has_window_match = F.array_max(window_sums) >= rule.window - rule.substitutions
    tolerance = F.when(F.size(matches) < _EXACT_MATCH_CUTOFF, 0).otherwise(
        min(rule.substitutions, 1)
    )
    return F.when(
        F.size(matches) < rule.window, _total(matches) >= F.size(matches) - tolerance
    ).otherwise(has_window_match)


def _build_array(length: Column, element_fn: Callable[[Column], Column]) -> Column:
    """Build an array of ``element_fn(index)`` for indexes 0 to ``length - 1``. ``length`` must be positive."""
    return F.transform(F.sequence(F.lit(0), length - 1), element_fn)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
