"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Documents and items are converted to templates, split into sliding token windows and joined on the window hash.
The benchmark can be any size: tasks only receive a bounded Bloom filter, which prunes windows before the shuffle.

Aligned windows of a document and an item must fill their slots consistently. Names must map one to one, and a
unit must always map to the same unit. Numbers are unconstrained, because they are often equal by coincidence.
A question with the same wording but a different pattern of names therefore does not match.

A window made up mostly of slots would match too many texts as a template. Every window is also hashed with its
literal values in place of slots, so verbatim copies of such windows are still detected.

A window that repeats within an item has no unique alignment with a document. Its slots only need to be
consistent within the window, which avoids pairing up all of its occurrences on the two sides.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.logic import all_of
from tallyhouse.llm.arrays import lengths_to_offsets, to_lists, window_hashes
from tallyhouse.llm.corpus import KEY_COLUMNS, MAX_ID, to_keyed_documents
from tallyhouse.llm.steps import keeps_only_result
from tallyhouse.llm.templates import NAME, NUMBER, UNIT, WORD, tokenize_texts
from tallyhouse.llm.texts import Columns, Texts, map_texts, text_struct_column
from tallyhouse.operators.keyed import lookup_join, join_materialised_lookup
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

# Each slot is encoded as the hash of its value, with the token kind in the two lowest bits.
_WINDOW_SCHEMA = "id long, variant long, window long, width int, place int, slots array<long>, start int, end int"
# The Bloom filter uses 1 to 32 MiB. Each probe reads a different bit range of the window hash.
_FILTER_BITS = (2**23, 2**28)
_BITS_PER_WINDOW = 64
_PROBE_SHIFTS = (0, 18, 36)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the ``matches`` from :func:`benchmark_matches` for every row."""
    matches = benchmark_matches(docs, benchmark, **match_options)
    return join_materialised_lookup(
        to_keyed_documents(docs).select(*KEY_COLUMNS, "document.doc_id"),
        matches,
        KEY_COLUMNS,
        "left",
    ).select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop rows that match a benchmark item and return the rest unchanged."""
    matches = benchmark_matches(docs, benchmark, **match_options).select(KEY_COLUMNS)
    return join_materialised_lookup(
        to_keyed_documents(docs).drop("text"), matches, KEY_COLUMNS, "anti"
    ).select("document.*")


@keeps_only_result
def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_words: int = 4,
    min_tokens: int = 13,
) -> DataFrame:
    """Return ``KEY_COLUMNS`` and ``matches`` for documents containing an item of ``benchmark`` (``item_id, text``).

    Each match has the ``item_id``, the number of matched ``tokens``, the item's length (``item_tokens``), whether
    a slot was ``changed``, and the ``start`` and ``end`` character offsets of the enclosing span in the document.
    A match must cover ``min_tokens`` tokens, or all of a shorter item, with windows of ``width`` tokens that are
    verbatim or have at least ``min_words`` non-slot words. Items with fewer than ``min_words`` tokens never match.
    Null and empty texts never match, and duplicate rows on either side are counted once.
    Texts are never truncated, empty input gives an empty result, and extra columns are ignored.
    """

    def count_tokens(texts: Texts) -> Columns:
        return {"tokens": np.diff(tokenize_texts(texts).bounds)}

    items = (
        to_keyed_documents(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
        .drop("document")
        .distinct()
    )
    token_count = text_struct_column(F.col("text"), count_tokens, "tokens int")[
        "tokens"
    ]
    items = materialize(
        items.withColumn("item_tokens", token_count).withColumn(
            "width", F.least("item_tokens", F.lit(width))
        )
    )
    item_widths = items.select("width").filter(F.col("width") >= min_words).distinct()
    widths = sorted({width, *(row.width for row in item_widths.collect())})

    occurrence_spec = Window.partitionBy(*KEY_COLUMNS, "window")
    is_repeated = F.min("place").over(occurrence_spec) < F.max("place").over(
        occurrence_spec
    )
    item_windows, metrics = materialize_with_metrics(
        _extract_windows(items, widths, lambda hashes: np.arange(len(hashes)))
        .join(items.drop("text"), [*KEY_COLUMNS, "width"])
        .filter(F.col("width") - F.size("slots") >= min_words)
        .distinct()
        .select("window", *KEY_COLUMNS, "item_tokens", "place", "slots", is_repeated)
        .toDF(
            "window", "item", "wording", "item_tokens", "item_place", "given", "refrain"
        ),
        windows=F.count("*"),
    )
    candidates = materialize(
        _window_patterns(
            _extract_windows(
                to_keyed_documents(docs),
                widths,
                _build_bloom_filter(item_windows, metrics["windows"]),
            )
        )
    )
    windows = (
        candidates.select("pattern", "windows")
        .dropDuplicates(["pattern"])
        .select("pattern", F.inline("windows"))
    )

    item_id = F.nullif("item", F.lit(MAX_ID)).alias("item_id")
    match = F.struct(item_id, "tokens", "item_tokens", "changed", "start", "end")
    matches_by_pattern = (
        _consistent_matches(_match_windows(windows, item_windows))
        .filter(F.col("tokens") >= F.least("item_tokens", F.lit(min_tokens)))
        .groupBy("pattern")
        .agg(F.array_sort(F.collect_list(match)).alias("matches"))
    )
    absolute_matches = _shift_fields(
        "matches", start=F.col("origin"), end=F.col("origin")
    )
    return lookup_join(candidates, matches_by_pattern, "pattern").select(
        *KEY_COLUMNS, absolute_matches.alias("matches")
    )


def _shift_fields(array_col: str, **offsets: Column) -> Column:
    """Add ``offsets`` to the named fields of each struct in an array column."""

    def apply_offsets(struct: Column) -> Column:
        return reduce(
            lambda acc, name: acc.withField(name, struct[name] + offsets[name]),
            offsets,
            struct,
        )

    return F.transform(array_col, apply_offsets)


def _window_patterns(windows: DataFrame) -> DataFrame:
    """Collect each document's ``windows``, relative to the first one at ``origin``, and hash them into a ``pattern``.

    Documents that share a phrase have the same pattern, and each pattern is joined to the benchmark only once.
    A phrase common to many documents and many items therefore costs their sum rather than their product.
    """
    sorted_windows = F.array_sort(
        F.collect_set(F.struct("place", "width", "window", "slots", "start", "end"))
    )
    windows_by_doc = windows.groupBy(KEY_COLUMNS).agg(
        sorted_windows.alias("windows"),
        F.min("place").alias("first"),
        F.min("start").alias("origin"),
    )
    relative_windows = _shift_fields(
        "windows", place=-F.col("first"), start=-F.col("origin"), end=-F.col("origin")
    )
    return windows_by_doc.withColumn("windows", relative_windows).withColumn(
        "pattern", F.sha2(F.to_json("windows"), 256)
    )


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return ``_WINDOW_SCHEMA`` rows for each text's template and literal windows that pass ``hash_filter``."""

    def extract_block(block: Texts, batch: pa.RecordBatch) -> Columns:
        tokens, parts = tokenize_texts(block), []
        for template, kinds in tokens.readings():
            for width in widths:
                hashes, bounds = window_hashes(template, tokens.bounds, width)
                selected = hash_filter(hashes)
                text_indices = np.searchsorted(bounds, selected, "right") - 1
                positions = selected - bounds[text_indices]
                token_indices = (tokens.bounds[text_indices] + positions)[
                    :, None
                ] + np.arange(width)
                is_slot = kinds[token_indices] != WORD
                slots = (tokens.values[token_indices] << 2 | kinds[token_indices])[
                    is_slot
                ]
                parts.append(
                    {
                        **{
                            name: batch[name].take(text_indices) for name in KEY_COLUMNS
                        },
                        "window": hashes[selected].view(np.int64),
                        "width": np.full(len(selected), width),
                        "place": positions,
                        "slots": to_lists(
                            slots.view(np.int64),
                            lengths_to_offsets(is_slot.sum(axis=1)),
                        ),
                        "start": tokens.starts[token_indices[:, 0]],
                        "end": tokens.ends[token_indices[:, -1]],
                    }
                )
        return {
            name: pa.concat_arrays([pa.array(part[name]) for part in parts])
            for name in parts[0]
        }

    return map_texts(texts.select(*KEY_COLUMNS, "text"), extract_block, _WINDOW_SCHEMA)


def _build_bloom_filter(
    windows: DataFrame, num_windows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a filter function that returns the indices of hashes in ``windows``, with few false positives."""
    num_bits = int(
        np.clip(1 << (num_windows * _BITS_PER_WINDOW).bit_length(), *_FILTER_BITS)
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("window", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    nonzero_words = (
        windows.select(F.explode(probes).alias("bit"))
        .groupBy(F.expr("bit DIV 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def filter_hashes(hashes: np.ndarray) -> np.ndarray:
        selected = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bits = (hashes[selected] >> shift).view(np.int64) & (num_bits - 1)
            selected = selected[(bitset[bits >> 6] >> (bits & 63) & 1).astype(bool)]
        return selected

    return filter_hashes


def _match_windows(windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join pattern and item windows on their hash, adding the ``alignment`` within which slots must be consistent.

    Windows repeated within an item join only a pattern's first occurrence of each slot signature (which slots share
    a name or unit). This keeps hits linear in the combined pattern and item length, even for repetitive text.
    """
    slot_signature = F.expr(
        f"transform(slots, slot -> if(slot & 3 = {NUMBER}, 0, array_position(slots, slot)))"
    )
    first_occurrences = (
        windows.groupBy("pattern", "window", "width", slot_signature)
        .agg(
            F.min(F.struct("place", "slots", "start")).alias("first"),
            F.max("end").alias("end"),
        )
        .select("pattern", "window", "width", "first.*", "end")
    )
    unique_hits = join_materialised_lookup(
        windows, item_windows.filter(~F.col("refrain")), "window"
    )
    repeated_hits = join_materialised_lookup(
        first_occurrences, item_windows.filter("refrain"), "window"
    )
    return unique_hits.withColumn(
        "alignment", F.array(F.col("place") - F.col("item_place"))
    ).unionByName(repeated_hits.withColumn("alignment", F.array("place", "item_place")))


def _consistent_matches(hits: DataFrame) -> DataFrame:
    """Count matched tokens per pattern and item. Windows with changed slots count only in a consistent alignment."""
    pair_cols = ["pattern", "item", "wording", "item_tokens"]
    is_changed = F.col("given") != F.col("slots")
    covered_positions = F.expr("sequence(item_place, item_place + width - 1)")
    alignments = hits.groupBy(*pair_cols, "alignment").agg(
        F.array_distinct(
            F.flatten(F.collect_set(F.arrays_zip("given", "slots")))
        ).alias("fillings"),
        F.flatten(F.collect_set(covered_positions)).alias("covered"),
        F.flatten(F.collect_set(F.when(~is_changed, covered_positions))).alias(
            "verbatim"
        ),
        F.bool_or(is_changed).alias("changed"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    name_mappings, unit_mappings = (
        F.expr(f"filter(fillings, filling -> filling.given & 3 = {kind})")
        for kind in (NAME, UNIT)
    )
    constrained_values = (
        name_mappings["given"],
        name_mappings["slots"],
        unit_mappings["given"],
    )
    uniqueness_checks = [
        F.size(F.array_distinct(values)) == F.size(values)
        for values in constrained_values
    ]
    matched_positions = F.when(F.col("consistent"), F.col("covered")).otherwise(
        F.col("verbatim")
    )
    return (
        alignments.withColumn("consistent", all_of(uniqueness_checks))
        .groupBy(pair_cols)
        .agg(
            F.size(
                F.array_distinct(
                    F.flatten(F.collect_set(F.array_distinct(matched_positions)))
                )
            ).alias("tokens"),
            F.bool_or(F.col("changed") & F.col("consistent")).alias("changed"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
