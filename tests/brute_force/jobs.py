"""Sequential reference implementations of the crawl, extract and parcel history jobs."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import numpy as np

from tests.brute_force import documents, shapes

TOO_LARGE_PATTERN = re.compile(
    r'\s*\{"message":"Surface\s+(.*?)\s+du\s+GeoJSON\s+trop\s+grande"\}'
)


def crawl(files, responses):
    searchable_regions = [
        region for region in documents.regions(files) if region["has_geometry"]
    ]
    return _crawl_from(
        [
            (row["region_id"], "", shapes.outer_ring(row["geometry"]))
            for row in searchable_regions
        ],
        responses,
    )


def _crawl_from(tiles, responses):
    newest_first = sorted(responses, key=lambda response: -response["response_id"])
    response_by_request = {
        (response["region_id"], response["tile_path"], response["attempt"]): response
        for response in newest_first
    }

    def crawl_tile(region, path, ring):
        attempts = (
            2
            if response_by_request.get((region, path, 1), {}).get("status")
            in (402, 501)
            else 1
        )
        response = response_by_request.get((region, path, attempts), {})
        too_large = response.get("status") == 403 and TOO_LARGE_PATTERN.match(
            response["body"] or ""
        )
        bisection = too_large and shapes.bisect_ring(ring)
        outcome = "split" if bisection else "unsplittable" if too_large else "dropped"
        yield {
            "region_id": region,
            "tile_path": path,
            "outcome": "accepted" if response.get("status") == 200 else outcome,
            "attempts": attempts,
            "response_id": response.get("response_id"),
            "ring_points": len(ring) if path else None,
            "ring": ring,
            "reply": response,
            "replies": [
                response_by_request.get((region, path, attempt + 1), {})
                for attempt in range(attempts)
            ],
        }
        for side, half in zip("01", bisection[2] if bisection else []):
            yield from crawl_tile(region, path + side, half)

    return [result for tile in tiles for result in crawl_tile(*tile)]


def requests(files, responses):
    return [
        (
            tile["region_id"],
            tile["tile_path"],
            attempt,
            response.get("response_id"),
            response.get("status"),
        )
        for tile in crawl(files, responses)
        for attempt, response in enumerate(tile["replies"], start=1)
    ]


def repair(files, responses, later):
    tiles_by_region = defaultdict(list)
    for tile in crawl(files, responses):
        tiles_by_region[tile["region_id"]].append(tile)

    def filter_by_outcome(outcome, tiles):
        return [tile for tile in tiles if tile["outcome"] == outcome]

    def summarize_region(region, initial_tiles):
        dropped_tiles = filter_by_outcome("dropped", initial_tiles)
        retried_tiles = _crawl_from(
            [
                (region, dropped["tile_path"], dropped["ring"])
                for dropped in dropped_tiles
            ],
            later,
        )
        initial_responses, merged_responses = (
            [
                tile["reply"] | {"response_id": response_id}
                for response_id, tile in enumerate(filter_by_outcome("accepted", tiles))
            ]
            for tiles in (initial_tiles, initial_tiles + retried_tiles)
        )
        recovered_count = len(merged_responses) - len(initial_responses)
        restaged_rows = documents.mutations(merged_responses)
        outcome = (
            "bad_date"
            if documents.lost_regions(merged_responses)
            else "restaged" if restaged_rows else "empty"
        )
        rows = restaged_rows or documents.mutations(initial_responses)
        is_complete = not filter_by_outcome(
            "dropped", retried_tiles
        ) and not filter_by_outcome("unsplittable", initial_tiles + retried_tiles)
        counts = (
            len(rows),
            sum(row["class_rows"] for row in rows),
            len({row["idmutation"] for row in rows}),
        )
        return (
            region,
            outcome if recovered_count else "untouched",
            len(dropped_tiles),
            len(retried_tiles),
            recovered_count,
            is_complete,
            *counts,
        )

    return [summarize_region(*item) for item in tiles_by_region.items()]


def recrawl(files, responses, later):
    """Yield (region, replaced, complete, added, removed, changed, unchanged, retries) from diffing two crawls' sales."""

    def group_sales_by_region(crawl_responses):
        sales = defaultdict(lambda: defaultdict(set))
        for row in documents.mutations(_get_accepted_responses(files, crawl_responses)):
            sales[row["region_id"]][row["idmutation"]].add(
                (row["idpar"], row["datemut"], row["valeur_fonciere"])
            )
        return sales

    old_sales = group_sales_by_region(responses)
    new_sales = group_sales_by_region(later)
    recrawled_tiles = crawl(files, later)
    retries = Counter(
        tile["region_id"]
        for tile in crawl(files, responses) + recrawled_tiles
        if tile["attempts"] == 2
    )
    incomplete_regions = {
        tile["region_id"]
        for tile in recrawled_tiles
        if tile["outcome"] in ("dropped", "unsplittable")
    }
    for region in {tile["region_id"] for tile in recrawled_tiles}:
        before, after = old_sales[region], new_sales.get(region, old_sales[region])
        match_counts = Counter(
            before[sale] == after[sale] for sale in before.keys() & after.keys()
        )
        added_and_removed = len(after.keys() - before.keys()), len(
            before.keys() - after.keys()
        )
        yield region, region in new_sales, region not in incomplete_regions, *added_and_removed, match_counts[
            False
        ], match_counts[
            True
        ], retries[
            region
        ]


def _get_accepted_responses(files, responses):
    return [
        tile["reply"]
        for tile in crawl(files, responses)
        if tile["outcome"] == "accepted"
    ]


def extract(files, responses):
    accepted = _get_accepted_responses(files, responses)
    lost_region_ids = documents.lost_regions(accepted)
    tile_counts, mutation_counts, class_counts = (
        Counter(row["region_id"] for row in rows)
        for rows in (
            accepted,
            documents.mutations(accepted),
            documents.classes(accepted),
        )
    )
    return [
        (
            region_id,
            (
                "bad_date"
                if region_id in lost_region_ids
                else "staged" if mutation_counts[region_id] else "empty"
            ),
            tile_counts[region_id],
            mutation_counts[region_id],
            class_counts[region_id],
        )
        for region_id in (
            region["region_id"]
            for region in documents.regions(files)
            if region["has_geometry"]
        )
    ]


def round_to_cents(amount):
    return Decimal(amount * 100).to_integral_value(ROUND_HALF_UP) / 100


def refresh(files, responses):
    rows = documents.mutations(_get_accepted_responses(files, responses))
    prices = [round_to_cents(row["valeur_fonciere"]) for row in rows]
    surfaces = [
        [round_to_cents(land_use["surface"]) for land_use in row["classes"]]
        for row in rows
    ]
    if any(abs(price) >= 10**13 for price in prices) or any(
        area >= 10**10 for areas in surfaces for area in areas
    ):
        return []
    return [
        row | {"valeur_fonciere": price, "surface_total": sum(areas)}
        for row, price, areas in zip(rows, prices, surfaces)
    ]


def components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def parcel_groups(mutations):
    parcels_by_sale = defaultdict(list)
    for row in mutations:
        if row["idpar"] is not None and row["idmutation"] is not None:
            parcels_by_sale[row["idmutation"]].append(row["idpar"])
    labels = components(
        (parcels[0], parcel)
        for parcels in parcels_by_sale.values()
        for parcel in parcels
    )
    parcel_counts = Counter(labels.values())
    sale_counts = Counter(labels[parcels[0]] for parcels in parcels_by_sale.values())
    return [
        (parcel, label, parcel_counts[label], sale_counts[label])
        for parcel, label in labels.items()
    ]


def repeat_sales_index(mutations):
    sales = defaultdict(set)
    histories = defaultdict(list)
    for row in mutations:
        record = (row["idpar"], row["datemut"], row["valeur_fonciere"])
        if (
            row["vendu"]
            and None not in (row["idmutation"], *record)
            and row["valeur_fonciere"] > 1
        ):
            sales[row["idmutation"]].add(record)
    for sale_id, records in sales.items():
        if len(records) == 1:
            parcel, sale_date, price = next(iter(records))
            histories[parcel].append(
                (
                    sale_date,
                    sale_id,
                    date(
                        sale_date.year, sale_date.month - (sale_date.month - 1) % 3, 1
                    ),
                    float(price),
                )
            )
    resales = (
        pair for history in histories.values() for pair in pairwise(sorted(history))
    )
    pairs = [
        (bought[2], sold[2], math.log(sold[3] / bought[3]))
        for bought, sold in resales
        if bought[2] != sold[2]
    ]
    if not pairs:
        return []
    labels = components(pair[:2] for pair in pairs)
    quarters = sorted(labels)
    design_matrix = np.array(
        [
            [(quarter == sold) - (quarter == bought) for quarter in quarters]
            for bought, sold, _ in pairs
        ]
    )
    log_levels = [
        0,
        *np.linalg.lstsq(
            design_matrix[:, 1:], [log_return for _, _, log_return in pairs]
        )[0],
    ]
    return [
        (
            quarter,
            int(count),
            100 * math.exp(log_level) if labels[quarter] == quarters[0] else None,
        )
        for quarter, count, log_level in zip(
            quarters, np.abs(design_matrix).sum(axis=0), log_levels
        )
    ]
