"""Match a table of lead requests against the leads without a cross join.

Both tables grow, so each kind of filter is converted to an equi-join key:

* Requests with identical filters are deduplicated into one *search*, which is evaluated once.
* Product, occupation and the two outcome flags define a *segment*, in which any of them may be a wildcard. A lead
  belongs to at most sixteen segments.
* The income bounds of all searches split the income axis into buckets (*cells*), and a segment tree groups them into
  progressively wider *spans*. A lead falls in one span per level, and an income range decomposes into a few spans.

A search therefore needs only the lead count of each span to count its matches, and only the top leads of each span
to find its own top k. The leads in each cell of each requested segment are pruned to the largest limit of any search
covering that cell, and each remaining lead is passed only to the spans whose top k could still include it.

Spark estimates an exploded table at its pre-explode size, and would collect it on the driver for a broadcast join.
Joins between such tables therefore use a hint to force a shuffle.
"""

from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.functions.logic import array_literal, prevent_filter_pushdown
from lendrank.functions.numeric import ceil_div, floor_div, coalesce_zero
from lendrank.functions.text import join_codes
from lendrank.operators.joins import lookup_join, salted_join
from lendrank.operators.ordering import (
    number_by_rank,
    rank_block_id,
    with_running_total,
)
from lendrank.sources.scratch import materialize
from lendrank.sources.small import collect_bounded

FILTER_COLUMNS = (
    "product",
    "occupation",
    "min_income",
    "max_income",
    "converted",
    "applied",
)
# Maps each equality filter to the lead column it is compared with.
_EQUALITY_FILTERS = {
    "product": "preferred_product",
    "occupation": "occupation_type",
    "applied": "applied_flag",
    "converted": "converted_flag",
}
_SEARCH_KEY = ("search", "lead_limit")
_MAX_SEGMENTS = 100_000
# Up to this many distinct bounds are inlined as an array literal. With more, leads and bounds are sorted together.
MAX_CONSTANT_BOUNDS = 200_000
_LEVEL_BITS = 2
_FAN_OUT = 1 << _LEVEL_BITS
# Tie-break order for bounds and leads with the same income, which makes both bounds inclusive.
_MINIMUM, _LEAD, _MAXIMUM = range(3)


@dataclass(frozen=True)
class _SegmentTree:
    """A tree of spans over the income axis. Each segment has its own copy.

    Nodes use heap numbering: the root is 1 and covers the whole axis, and shifting a node id right by
    `_LEVEL_BITS` bits gives its parent. Cells are the leaves, `depth` levels below the root.
    """

    depth: int

    @property
    def first_cell(self) -> int:
        return _FAN_OUT**self.depth

    def spans_holding(self, cells: DataFrame) -> DataFrame:
        """Explode each row into one row per `span` that contains its `segment` and `cell`."""
        nodes = (
            F.shiftright("cell", _LEVEL_BITS * level) for level in range(self.depth + 1)
        )
        return cells.withColumn("span", F.explode(F.array(*map(self._span, nodes))))

    def spans_covering(self, ranges: DataFrame) -> DataFrame:
        """Decompose each search's cell range [`start`, `end`) into the widest spans that fit.

        At each level these are the nodes inside the range whose parent is not, so only boundary nodes are checked.
        """
        width, node = F.col("width"), F.col("node")
        first = ceil_div(F.col("start"), width)
        stop = floor_div(F.col("end"), width)
        boundary_nodes = [
            edge
            for step in range(_FAN_OUT - 1)
            for edge in (first + step, stop - 1 - step)
        ]

        def is_within_range(node_id: Column, node_width: Column) -> Column:
            return (node_id * node_width >= F.col("start")) & (
                (node_id + 1) * node_width <= F.col("end")
            )

        widths = array_literal(
            [_FAN_OUT**level for level in range(self.depth + 1)], "long"
        )
        return (
            ranges.withColumn("width", F.explode(widths))
            .withColumn("node", F.explode(F.array_distinct(F.array(*boundary_nodes))))
            .filter(
                is_within_range(node, width)
                & ~is_within_range(F.shiftright(node, _LEVEL_BITS), width * _FAN_OUT)
            )
            .select(*_SEARCH_KEY, self._span(node).alias("span"))
        )

    def _span(self, node: Column) -> Column:
        """Pack the segment and node into one join key: Spark joins on a single integer much faster than on two."""
        return F.col("segment") * (2 * self.first_cell) + node


@dataclass(frozen=True)
class _SearchIndex:
    """Maps requests to searches, searches to spans, and lead ranks to their cell in each requested segment."""

    requests: DataFrame
    search_spans: DataFrame
    lead_cells: DataFrame
    tree: _SegmentTree


def answer_requests(
    requests: DataFrame, leads: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Return the top `lead_limit` matching leads for each request, one per row, numbered by `list_no` from 1.

    With `keep_unmatched`, a request without matches gets one row with `list_no` 0 and null lead columns.
    """
    layout = _build_search_index(requests, leads)
    (last_rank,) = leads.select("rank").orderBy(F.desc("rank")).first() or (0,)
    # Both sides are freshly shuffled, so Spark's skew join handling covers a lead that appears in most lists.
    top_leads = _top_k_per_search(layout, last_rank).join(leads.hint("merge"), "rank")
    request_keys = layout.requests.select("request_id", "search")
    results = salted_join(
        request_keys,
        top_leads,
        ["search"],
        spread_by="request_id",
        how="left" if keep_unmatched else "inner",
    )
    return results.select(
        "request_id", coalesce_zero(F.col("list_no")).alias("list_no"), *leads.columns
    )


def summarize_requests(requests: DataFrame, leads: DataFrame) -> DataFrame:
    """Return one row per request with the filters applied and the exact counts of matching and shown leads."""
    layout = _build_search_index(requests, leads)
    cell_sizes = layout.lead_cells.groupBy("segment", "cell").count()
    span_sizes = (
        layout.tree.spans_holding(cell_sizes)
        .groupBy("span")
        .agg(F.sum("count").alias("span_size"))
    )
    search_span_sizes = lookup_join(
        layout.search_spans, span_sizes, ["span"], spread_by="search"
    )
    totals = search_span_sizes.groupBy("search").agg(
        F.sum("span_size").alias("matches")
    )

    match_count = coalesce_zero(F.col("matches"))
    return lookup_join(
        layout.requests, totals, ["search"], spread_by="request_id", how="left"
    ).select(
        "request_id",
        match_count.alias("match_count"),
        F.least(match_count, "lead_limit").alias("shown_count"),
        join_codes(
            *(F.when(F.col(name).isNotNull(), name) for name in FILTER_COLUMNS)
        ).alias("filters_applied"),
    )


def _top_k_per_search(layout: _SearchIndex, last_rank: int) -> DataFrame:
    """Return each search's top ranks with their `list_no`, by merging the top leads of its spans."""
    span_candidates = _get_span_candidates(layout)
    top_per_span = number_by_rank(
        span_candidates, ["span", "longest_list"], "place", "longest_list", last_rank
    )

    # Join on pages that double in size, so a search with a small limit never reads another search's long list.
    pages = materialize(
        top_per_span.select(
            "span", _log2_bucket("place").alias("page"), "place", "rank"
        )
    )
    required_pages = layout.search_spans.withColumn(
        "page", F.explode(F.sequence(F.lit(1), _log2_bucket("lead_limit")))
    )
    joined = salted_join(required_pages, pages, ["span", "page"], spread_by="search")
    candidates = joined.filter(F.col("place") <= F.col("lead_limit")).select(
        *_SEARCH_KEY, "rank"
    )
    return number_by_rank(
        candidates, _SEARCH_KEY, "list_no", "lead_limit", last_rank
    ).drop("lead_limit")


def _get_span_candidates(layout: _SearchIndex) -> DataFrame:
    """Return each requested `span`, its largest limit (`longest_list`) and the candidate `rank`s from its cells.

    Cells are split into rank blocks, each pruned to that limit, so a skewed cell may hold any share of the leads.
    """
    cell_key = ["segment", "cell"]
    leads = layout.lead_cells.withColumn("block", rank_block_id())
    span_limits = layout.search_spans.groupBy("span").agg(
        F.max("lead_limit").alias("longest_list")
    )
    block_limits = (
        layout.tree.spans_holding(
            leads.groupBy(*cell_key).agg(F.collect_set("block").alias("blocks"))
        )
        .join(span_limits.hint("merge"), "span")
        .select(*cell_key, F.explode("blocks").alias("block"), "span", "longest_list")
    )
    blocks = leads.groupBy(*cell_key, "block").agg(
        F.sort_array(F.collect_list("rank")).alias("ranks")
    )
    top_ranks = F.slice("ranks", 1, F.least("longest_list", F.size("ranks")))
    required_blocks = blocks.join(block_limits.hint("merge"), [*cell_key, "block"])
    return required_blocks.select(
        "span", "longest_list", F.explode(top_ranks).alias("rank")
    )


def _log2_bucket(column: str) -> Column:
    """Return the value's bit length as its page number: 1 is on page 1, 2 and 3 on page 2, 4 to 7 on page 3."""
    return F.length(F.bin(column))


def _build_search_index(requests: DataFrame, leads: DataFrame) -> _SearchIndex:
    criteria = [*FILTER_COLUMNS, "lead_limit"]
    search_hash = F.unhex(F.md5(F.to_json(F.struct(*criteria))))
    requests = materialize(
        requests.select("request_id", search_hash.alias("search"), *criteria)
    )

    search_segment, lead_codes, requested_segments = _encode_segments(requests)
    # Null incomes sort before -inf, so only a search without income bounds includes them.
    min_income = F.coalesce("min_income", F.when(F.col("max_income").isNotNull(), -inf))
    searches = requests.select(
        *_SEARCH_KEY,
        search_segment.alias("segment"),
        min_income.alias("min_income"),
        "max_income",
    )
    income = F.nanvl("estimated_monthly_income", F.lit(None)).alias("income")
    incomes = leads.withColumns(lead_codes).select(income, "rank", *_EQUALITY_FILTERS)

    splits = _get_income_bounds(searches).select("income", "kind").dropna().distinct()
    collected_splits = splits.limit(MAX_CONSTANT_BOUNDS + 1).toArrow()
    if collected_splits.num_rows <= MAX_CONSTANT_BOUNDS:
        split_count, (ranges, lead_cells) = (
            collected_splits.num_rows,
            _bucketize_by_search(searches, incomes, collected_splits),
        )
    else:
        split_count, (ranges, lead_cells) = splits.count(), _bucketize_by_sort(
            searches, incomes, splits
        )
    # Materialize so that the literal bounds are not repeated in every branch of every downstream plan.
    ranges = materialize(ranges)
    lead_cells = materialize(lead_cells)

    tree = _SegmentTree(depth=ceil(split_count.bit_length() / _LEVEL_BITS))
    ranges = ranges.fillna({"end": tree.first_cell})
    ranges = ranges.withColumns(
        {edge: tree.first_cell + F.col(edge) for edge in ("start", "end")}
    )
    for name in _EQUALITY_FILTERS:
        matching_codes = F.when(F.col(name) > 0, F.array(F.lit(0), name)).otherwise(
            F.array(F.lit(0))
        )
        lead_cells = lead_cells.withColumn(name, F.explode(matching_codes))
    segment = sum(map(F.col, _EQUALITY_FILTERS))
    cell = tree.first_cell + F.col("cell")
    lead_cells = lead_cells.filter(segment.isin(requested_segments)).select(
        segment.alias("segment"), cell.alias("cell"), "rank"
    )
    return _SearchIndex(requests, tree.spans_covering(ranges), lead_cells, tree)


def _encode_segments(
    requests: DataFrame,
) -> tuple[Column, dict[str, Column], list[int]]:
    """Return a search's segment id, the four components of a lead's segment id, and the requested segment ids.

    The id is mixed-radix, one digit per filter: 0 for a wildcard, else the 1-based index among the requested values.
    """
    combinations = collect_bounded(
        requests.select(*_EQUALITY_FILTERS).distinct(),
        _MAX_SEGMENTS,
        "combinations of request tags",
    )
    segment = F.lit(0)
    lead_codes = {}
    requested_segments = np.zeros(combinations.num_rows, int)
    place_value = 1
    for name, lead_column in _EQUALITY_FILTERS.items():
        values = combinations[name].drop_null().unique()
        values_array = array_literal(
            values.to_pylist(), requests.schema[name].dataType.simpleString()
        )
        segment += (
            coalesce_zero(F.array_position(values_array, F.col(name))) * place_value
        )
        lead_codes[name] = (
            coalesce_zero(F.array_position(values_array, F.col(lead_column)))
            * place_value
        )
        requested_segments += (
            pc.index_in(combinations[name], values).fill_null(-1).to_numpy().astype(int)
            + 1
        ) * place_value
        place_value *= len(values) + 1
    return segment, lead_codes, requested_segments.tolist()


def _get_income_bounds(searches: DataFrame) -> DataFrame:
    """Unpivot each search's lower bound, and its upper bound if it has one, into (`income`, `kind`) rows."""
    endpoints = F.array(
        F.struct(F.col("min_income").alias("income"), F.lit(_MINIMUM).alias("kind")),
        F.struct(F.col("max_income").alias("income"), F.lit(_MAXIMUM).alias("kind")),
    )
    bounds = searches.select(*_SEARCH_KEY, "segment", F.inline(endpoints))
    return bounds.filter((F.col("kind") == _MINIMUM) | F.col("income").isNotNull())


def _bucketize_by_search(
    searches: DataFrame, incomes: DataFrame, splits: pa.Table
) -> tuple[DataFrame, DataFrame]:
    """Binary-search the splits for each distinct search's `start` and `end` and each lead's `cell`, with no lead shuffle."""
    splits = splits.sort_by([("income", "ascending"), ("kind", "ascending")])
    split_incomes, split_kinds = (
        array_literal(column.to_pylist(), "double") for column in splits.columns
    )
    steps = array_literal(
        [1 << bit for bit in reversed(range(splits.num_rows.bit_length()))], "int"
    )

    def count_splits_up_to(income_column: str, kind: int) -> Column:
        def bisect_step(count: Column, step: Column) -> Column:
            split = F.get(split_incomes, count + step - 1)
            split_kind = F.get(split_kinds, count + step - 1)
            is_at_or_before = (split < F.col(income_column)) | (
                (split == F.col(income_column)) & (split_kind <= kind)
            )
            return F.when(is_at_or_before, count + step).otherwise(count)

        return F.aggregate(steps, F.lit(0), bisect_step).cast("long")

    start = count_splits_up_to("min_income", _MINIMUM).alias("start")
    end = F.when(
        F.col("max_income").isNotNull(), count_splits_up_to("max_income", _MAXIMUM)
    ).alias("end")
    ranges = searches.distinct().select(*_SEARCH_KEY, "segment", start, end)
    return ranges, incomes.withColumn(
        "cell", prevent_filter_pushdown(count_splits_up_to("income", _LEAD))
    )


def _bucketize_by_sort(
    searches: DataFrame, incomes: DataFrame, splits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Bucketize with any number of splits: sort splits, bounds and leads together and keep a running count of splits."""
    points = splits.withColumn("is_cut", F.lit(1))
    for df in (
        _get_income_bounds(searches.distinct()),
        incomes.withColumn("kind", F.lit(_LEAD)),
    ):
        points = points.unionByName(
            df.withColumn("is_cut", F.lit(0)), allowMissingColumns=True
        )
    order = ["income", "kind", F.desc("is_cut"), "search", "rank"]
    bucketed = materialize(
        with_running_total(points, "is_cut", order).withColumnRenamed(
            "running_total", "cell"
        )
    )
    start, end = (
        F.max(F.when(F.col("kind") == kind, F.col("cell")))
        for kind in (_MINIMUM, _MAXIMUM)
    )
    ranges = (
        bucketed.dropna(subset="search")
        .groupBy(*_SEARCH_KEY, "segment")
        .agg(start.alias("start"), end.alias("end"))
    )
    return ranges, bucketed.filter(F.col("kind") == _LEAD).select(
        "cell", "rank", *_EQUALITY_FILTERS
    )
