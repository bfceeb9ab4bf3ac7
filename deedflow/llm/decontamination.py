"""Detect benchmark questions in documents, even with changed numbers, names or units, using only DataFrame operations.

Documents and benchmark items are tokenized both literally and as templates (see ``readings``), and their token windows
are hashed and joined. The matches between a document and an item at the same offset form a run. A run is *consistent*
if slots with equal values in the item also have equal values in the document, and distinct names remain distinct:
"Ann ... Bob ... Ann" matches "Eve ... Max ... Eve", but not "Eve ... Max ... Max".

Many documents and items may share a question stem, so a plain many-to-many join is avoided. Documents with the same
matches are deduplicated regardless of their slot values, and first verified against one item per window. Only those
that still appear clean, and match enough tokens to contain a leak, are verified against the remaining items.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deedflow.functions.sql import (
    array,
    with_columns,
    with_columns_once,
    double,
    let,
    aliased_columns,
    named_struct,
)
from deedflow.llm.corpus import (
    TEXT,
    TEXT_KEY,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from deedflow.llm.readings import NAME, NUMBER, UNIT, read, slot_values, window_hash
from deedflow.scaling.checkpoints import store, store_with_metrics
from deedflow.scaling.joins import (
    join_sparse,
    join_skewed,
    bloom_prefilter,
    build_bloom_index_expr,
)

_WINDOW_SHAPE_TYPE = "struct<of_template: boolean, shift: int, width: int, mask: int>"
_ANCHOR_TOKENS = 3


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for contamination matching.

    Tokens are matched in windows of size ``window``; shorter items are matched whole. A document is contaminated if
    ``min_tokens`` tokens of an item, or all tokens of a shorter item, match literally. A template match also requires
    that the tokens cover ``min_coverage`` of the item, include ``min_fixed`` non-slot tokens, and lie in runs where at
    least ``min_consistency`` of the slots agree. For example, "Who wrote Paradise Lost?" can only match literally.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_fixed: int = 4
    min_consistency: float = 0.9

    def __post_init__(self) -> None:
        if min(self.window, self.min_fixed) < _ANCHOR_TOKENS or self.window > 12:
            raise ValueError(
                f"A window has {_ANCHOR_TOKENS} to 12 tokens, and a template no fewer fixed ones."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, leaks)`` for each input row, including duplicates. Other columns are ignored.

    ``benchmark`` has columns ``item_id`` and ``text``. Its rows are deduplicated, and null texts never match. Items of
    any length are searched for in the full text, but a single-token item only matches a text consisting of that token.
    Matching ignores punctuation and case, except that capitalization identifies the names in an item. ``leaks`` is a
    sorted array of ``(item_id, coverage, reparameterised)``. If only windows shared by several items match, only the
    shortest of those items may be reported. Null and empty texts are clean, as are all texts if the benchmark is empty.
    """
    keyed_docs = docs.select("doc_id", *aliased_columns(text_key=TEXT_KEY))
    joined = join_sparse(
        keyed_docs,
        _collect_leaks(_find_leaks(docs, benchmark, matching)),
        "text_key",
        "left",
    )
    return joined.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    contaminated_keys = (
        _find_leaks(docs, benchmark, matching).select("text_key").distinct()
    )
    keyed_docs = docs.select(
        *alias_passthrough_columns(docs), *aliased_columns(text_key=TEXT_KEY)
    )
    return restore_passthrough_columns(
        join_sparse(keyed_docs, contaminated_keys, "text_key", "left_anti"), docs
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``(text_key, item, covered)`` per leak. A Bloom filter drops nearly all corpus windows before the shuffle."""
    shape_expr = "struct(item.is_template AS of_template, shift, width, mask)"
    item_windows, window_metrics = store_with_metrics(
        _benchmark_windows(benchmark, matching), shapes=f"collect_set({shape_expr})"
    )
    item_by_hash, hash_metrics = store_with_metrics(
        item_windows.groupBy("hash").agg(
            *aliased_columns(item="min(item)", is_shared="min(item) != max(item)")
        ),
        shared="count_if(is_shared)",
    )
    doc_windows = _candidate_windows(
        docs, item_windows, sorted(window_metrics["shapes"]), matching
    ).distinct()
    excerpts = store(
        _build_excerpts(join_skewed(doc_windows, item_by_hash, ["hash"], "left_semi"))
    )
    hits = store(
        excerpts.dropDuplicates(["excerpt"]).selectExpr(
            "excerpt", "reach", "inline(hits)"
        )
    )

    candidates = join_skewed(hits, item_by_hash, ["hash"])
    leaks = store(_judge(candidates, hits, item_windows, matching))
    if hash_metrics["shared"]:
        unresolved = join_skewed(
            candidates.filter("is_shared AND reach >= item.needed"),
            leaks,
            ["excerpt"],
            "left_anti",
        )
        extra_candidates = join_skewed(
            unresolved.select("excerpt", "reach", "hash"), item_windows, ["hash"]
        ).filter("reach >= item.needed")
        leaks = leaks.union(_judge(extra_candidates, hits, item_windows, matching))
    return join_skewed(excerpts.select("text_key", "excerpt"), leaks, ["excerpt"]).drop(
        "excerpt"
    )


def _benchmark_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the literal and template windows of each item. ``item.needed`` is the token count required for a leak.

    ``mask`` is a bitmask of name tokens. ``anchor`` hashes the trigram with the fewest names, which starts at ``shift``.
    """
    items = read(
        benchmark.select(
            "item_id", *aliased_columns(item_key=TEXT_KEY, text=TEXT)
        ).distinct()
    )
    slot_count = f"size(filter(kinds, kind -> kind IN ({NUMBER}, {NAME}, {UNIT})))"
    items = items.filter(
        f"if(is_template, {slot_count} BETWEEN 1 AND size(kinds) - {matching.min_fixed}, size(kinds) > 0)"
    )
    coverage_tokens = (
        f"if(is_template, ceil({double(matching.min_coverage)} * size(kinds)), 0)"
    )
    required_tokens = (
        f"greatest(least(size(kinds), {matching.min_tokens}), {coverage_tokens})"
    )
    items = with_columns(
        items,
        item=f"struct({required_tokens} AS needed, size(kinds) AS tokens, item_id, item_key, is_template)",
        width=f"least(size(kinds), {matching.window})",
    )
    name_count = f"bit_count(shiftright(mask, step) & {2**_ANCHOR_TOKENS - 1})"
    set_name_bit = (
        f"(bits, step) -> bits + shiftleft(int(kinds[at + step] = {NAME}), step)"
    )
    windows = with_columns_once(
        with_columns(items, at="explode(sequence(0, size(kinds) - width))"),
        mask=f"aggregate(sequence(0, width - 1), 0, {set_name_bit})",
        shift=f"array_min(transform(sequence(0, width - {_ANCHOR_TOKENS}), step -> array({name_count}, abs(step))))[1]",
    )
    window_cols = aliased_columns(
        hash=window_hash(matching.window), values=slot_values(matching.window)
    )
    return windows.select(
        "item",
        "at",
        "shift",
        "width",
        "mask",
        *aliased_columns(anchor=_anchor_hash("at + shift")),
        *window_cols,
    )


def _candidate_windows(
    docs: DataFrame, wanted: DataFrame, shapes: list[Row], matching: MatchConfig
) -> DataFrame:
    """Return the document windows that may match the benchmark windows ``wanted``, given their distinct ``shapes``.

    A lowercase name is only detected by a window shape that expects a name at that position, so a bounded lookup table
    maps each anchor to the shapes worth hashing. This all runs in generated code, which never copies a text's arrays.
    """
    shapes_array = array(
        (named_struct(**shape.asDict()) for shape in shapes), _WINDOW_SHAPE_TYPE
    )
    shape_bit = (
        f"if(width < {_ANCHOR_TOKENS}, 1L, shiftleft(2L, (mask * 11 + width) % 61))"
    )
    shape_lookup = wanted.groupBy(
        *aliased_columns(address=build_bloom_index_expr("anchor"))
    ).agg(*aliased_columns(expected=f"bit_or({shape_bit})"))
    # Items shorter than an anchor must be checked at every position.
    join_type = (
        "left" if any(shape["width"] < _ANCHOR_TOKENS for shape in shapes) else "inner"
    )

    texts = read(
        docs.select(*aliased_columns(text_key=TEXT_KEY, text=TEXT)),
        any(shape["of_template"] for shape in shapes),
    )
    positions = with_columns(texts, place="explode(sequence(0, size(kinds) - 1))")
    anchors = with_columns(
        positions, address=build_bloom_index_expr(_anchor_hash("place"))
    ).join(F.broadcast(shape_lookup), "address", join_type)
    windows = with_columns(
        anchors.selectExpr("*", f"inline({shapes_array})"), at="place - shift"
    ).filter(
        f"of_template = is_template AND (nvl(expected, 0) | 1) & {shape_bit} != 0 AND at BETWEEN 0 AND size(kinds) - width"
    )
    candidates = bloom_prefilter(
        with_columns(windows, hash=window_hash(matching.window)), wanted, "hash"
    )
    return candidates.select(
        "text_key",
        "is_template",
        "at",
        "hash",
        *aliased_columns(values=slot_values(matching.window)),
    )


def _anchor_hash(start: str) -> str:
    token_exprs = (
        f"get(kinds, {start} + {offset})" for offset in range(_ANCHOR_TOKENS)
    )
    return f"xxhash64(is_template, {', '.join(token_exprs)})"


def _build_excerpts(hits: DataFrame) -> DataFrame:
    """Group ``hits`` by text and tokenization, adding their token count (``reach``) and 128-bit hash (``excerpt``).

    Positions are relative to the first hit and slot values are numbered by first occurrence, so texts that fill the
    same template in the same pattern get the same ``excerpt``.
    """
    sorted_hits = "sort_array(collect_list(struct(at, hash, values)))"
    texts = hits.groupBy("text_key", "is_template").agg(
        *aliased_columns(own=sorted_hits)
    )
    value_ids = "transform(hit.values, value -> array_position(seen, value))"
    normalized_hit = named_struct(
        text_at="hit.at - own[0].at", hash="hit.hash", found=value_ids
    )
    texts = with_columns_once(
        texts,
        seen="array_distinct(flatten(own.values))",
        hits=f"transform(own, hit -> {normalized_hit})",
    )
    token_count = "size(array_distinct(flatten(transform(own, hit -> sequence(hit.at, hit.at + size(hit.values) - 1)))))"
    return texts.select(
        "text_key",
        "hits",
        *aliased_columns(
            reach=token_count, excerpt="array(xxhash64(0, hits), xxhash64(1, hits))"
        ),
    )


def _judge(
    pairs: DataFrame, hits: DataFrame, wanted: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``(excerpt, item, covered)`` for candidate pairs whose consistent runs together cover enough of the item."""
    item_windows = join_skewed(
        pairs.select("excerpt", "item").distinct(), wanted, ["item"]
    )
    token_struct = named_struct(
        place="at + step",
        is_name="shiftright(mask, step) & 1 = 1",
        asked="value",
        found="found[step]",
    )
    matches = join_skewed(item_windows, hits, ["excerpt", "hash"]).selectExpr(
        "excerpt",
        "item",
        "text_at - at AS offset",
        f"explode(transform(values, (value, step) -> {token_struct})) AS token",
    )
    runs = matches.groupBy("excerpt", "item", "offset").agg(
        *aliased_columns(tokens="collect_set(token)")
    )
    runs = with_columns_once(
        runs, slots="filter(tokens, token -> token.asked IS NOT NULL)"
    )

    def count_conflicts(slots: str, field: str) -> str:
        value_pairs = f"array_distinct(transform({slots}, slot -> struct(slot.asked, slot.found)))"
        return let(
            "fillings",
            value_pairs,
            f"size(fillings) - size(array_distinct(fillings.{field}))",
        )

    conflicts = f"{count_conflicts('slots', 'asked')} + {count_conflicts('filter(slots, slot -> slot.is_name)', 'found')}"
    consistent_runs = runs.filter(
        f"size(slots) - ({conflicts}) >= {double(matching.min_consistency)} * size(slots)"
    )
    tokens_by_pair = consistent_runs.selectExpr(
        "excerpt", "item", "inline(tokens)"
    ).groupBy("excerpt", "item")
    token_counts = tokens_by_pair.agg(
        *aliased_columns(
            covered="size(collect_set(place))",
            fixed="size(collect_set(place) FILTER (WHERE asked IS NULL))",
        )
    )
    is_leak = f"covered >= item.needed AND (fixed >= {matching.min_fixed} OR NOT item.is_template)"
    return token_counts.filter(is_leak).drop("fixed")


def _collect_leaks(leaks: DataFrame) -> DataFrame:
    """Aggregate to ``(text_key, leaks)``. An item is ``reparameterised`` if it matches more as a template than literally."""
    literal_max = "max(if(item.is_template, 0, {}))".format
    coverage = "covered / item.tokens"
    items = leaks.groupBy("text_key", "item.item_id", "item.item_key").agg(
        *aliased_columns(
            coverage=f"max({coverage})",
            reparameterised=f"{literal_max('covered')} < max(covered) OR {literal_max(coverage)} < floor(max({coverage}))",
        )
    )
    sorted_leaks = (
        "sort_array(collect_list(struct(item_id, coverage, reparameterised)))"
    )
    return items.groupBy("text_key").agg(*aliased_columns(leaks=sorted_leaks))
