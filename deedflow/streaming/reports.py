"""Streaming reports with one row per group, where each row depends on the distinct values within the group.

These are chained aggregations, which Spark cannot maintain as a single streaming aggregation. Instead, the state store
keeps running counts per item, and each micro-batch stores the delta implied by the changes to its items' counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from deedflow.functions import replies
from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.operators.checks import text_length
from deedflow.operators.search import TILE_KEY
from deedflow.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from deedflow.scaling.joins import join_skewed, materialize_lookup, union_all
from deedflow.schemas import PRICE_DIGITS
from deedflow.sources.revisions import Revision
from deedflow.streaming.job import (
    DeltaTotalsJob,
    aggregate_batch_totals,
    with_running_totals,
)

_COUNTED_TILES_SCHEMA = "region_id string, tile_path string, tiles bigint"
# Counted tiles are bucketed by region hash, so a late-arriving parent tile scans only a small part of the history.
_REGION_BUCKET_EXPR = "pmod(xxhash64(region_id), 32)"


class FolderQuality(DeltaTotalsJob):
    """Data quality counts per staging folder, computed from a stream of staged mutations."""

    key = ("folder",)
    combined = {
        name: f"sum({name})"
        for name in ("rows_seen", "repeated_ids", "bad_postcodes", "oversize_prices")
    }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Spark orders NaN above every number, so it counts as oversize.
        flags = aliased_columns(
            bad=text_length("codepostal", 5).fails,
            dear=f"abs(valeur_fonciere) >= 1e{PRICE_DIGITS - 2}d",
        )
        counts_df = with_running_totals(
            stream.select("folder", "idg", *flags), ["folder", "idg"], uses="true"
        )
        return self._commit_batches(
            counts_df, self._update, mode="update", compacts=True
        )

    def result(self) -> DataFrame:
        return with_columns(
            self._totals(), passed="repeated_ids + bad_postcodes + oversize_prices = 0"
        )

    def _update(self, batch: DataFrame, revision: Revision) -> None:
        id_totals = aggregate_batch_totals(
            batch,
            ["folder", "idg"],
            bad_postcodes="count_if(bad)",
            oversize_prices="count_if(dear)",
        )
        is_new_duplicate = "bigint(uses_before <= 1 AND uses_total > 1)"
        self._add(
            with_columns(
                id_totals,
                rows_seen="uses_total - uses_before",
                repeated_ids=is_new_duplicate,
            ),
            revision,
        )


class RegionProgress(DeltaTotalsJob):
    """Crawl coverage per region, computed from a stream of responses.

    A served tile is counted unless one of its ancestors was also served, and has half its parent's weight. Each
    successful response is therefore exploded to its tile's ancestors, which brings their state into the batch. A batch
    only looks up previously counted tiles when a tile is served after one of its descendants.
    """

    key = ("region_id", "depth")
    combined = {
        "replies": "sum(replies)",
        "tiles": "sum(tiles)",
        "last_reply": "max(last_reply)",
    }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        flagged_df = with_columns(
            stream,
            serves=f"{replies.IS_SUCCESS} AND {replies.is_tile_path('tile_path')}",
        )
        lineage_df = flagged_df.selectExpr(
            "region_id",
            "fetched_at",
            "serves",
            "tile_path AS own",
            f"explode(if(serves, {replies.tile_lineage('tile_path')}, array(tile_path))) AS tile_path",
        )
        counts_df = with_running_totals(
            lineage_df,
            TILE_KEY,
            served="serves AND tile_path = own",
            below="tile_path != own",
        )
        return self._commit_batches(
            counts_df, self._update, mode="update", compacts=True
        )

    def result(self) -> DataFrame:
        return _summarize_progress(self._totals(), "region_id")

    def changes(self) -> DataFrame:
        """Return each region's progress as of every ``revision`` that updated it since the last compaction."""
        increments = self.store.read("increments")
        region_revisions = increments.selectExpr(
            "region_id", "revision AS moment"
        ).distinct()
        cumulative_df = self._combine(
            increments.join(region_revisions, "region_id").filter("revision <= moment"),
            "moment",
        )
        return _summarize_progress(
            cumulative_df.withColumnRenamed("moment", "revision"),
            "region_id",
            "revision",
        )

    def _update(self, batch: DataFrame, revision: Revision) -> None:
        tiles, metrics = checkpoint_with_metrics(
            aggregate_batch_totals(
                batch,
                TILE_KEY,
                replies="count_if(tile_path = own)",
                last_reply="max(fetched_at)",
            ),
            covering="count_if(served_total > 0 AND below_total > 0)",
            overtaking=f"collect_set(if(served_total > 0 AND served_before = 0 AND below_before > 0, {_REGION_BUCKET_EXPR}, NULL))",
        )
        deltas = tiles.filter("served_total > 0 AND served_before = 0").selectExpr(
            *TILE_KEY, "1L AS tiles"
        )
        if metrics["covering"]:
            covering_tiles = materialize_lookup(
                tiles.filter("served_total > 0 AND below_total > 0").select(*TILE_KEY)
            )
            candidates = deltas
            if metrics["overtaking"]:
                previous_deltas = self._recall(
                    "counted", _COUNTED_TILES_SCHEMA, metrics["overtaking"]
                )
                candidates = deltas.unionByName(
                    join_skewed(
                        previous_deltas, covering_tiles, ["region_id"], "left_semi"
                    )
                )
            deltas = checkpoint(
                deltas.unionByName(
                    with_columns(
                        _find_counted_descendants(candidates, covering_tiles),
                        tiles="-1L",
                    )
                )
            )
        self._remember(
            "counted",
            with_columns(deltas, period=_REGION_BUCKET_EXPR).hint(
                "rebalance", "period"
            ),
            revision,
        )
        self._add(
            with_columns(
                union_all([with_columns(tiles, tiles="0L"), deltas]),
                depth="length(tile_path)",
            ),
            revision,
        )


def _find_counted_descendants(
    deltas: DataFrame, covering_tiles: DataFrame
) -> DataFrame:
    """Return the tiles with a positive net count in ``deltas`` that are strict descendants of a covering tile."""
    net_counts = (
        deltas.groupBy(*TILE_KEY)
        .agg(*aliased_columns(tiles="sum(tiles)"))
        .filter("tiles > 0")
    )
    ancestors = net_counts.selectExpr(
        "*", f"explode({replies.tile_lineage('tile_path')}) AS above"
    ).filter("above != tile_path")
    matched_df = join_skewed(
        ancestors,
        covering_tiles.withColumnRenamed("tile_path", "above"),
        ["region_id", "above"],
        "left_semi",
    )
    return matched_df.drop("above").distinct()


def _summarize_progress(depth_totals: DataFrame, *group_cols: str) -> DataFrame:
    totals = depth_totals.groupBy(*group_cols).agg(
        *aliased_columns(
            replies="sum(replies)",
            tiles_served="sum(tiles)",
            coverage="least(sum(tiles * pow(0.5d, depth)), 1)",
            last_reply="max(last_reply)",
            # The map has one entry per depth, regardless of the number of tiles.
            by_depth="map_from_entries(collect_list(struct(depth, tiles)))",
        )
    )
    # Doubles lack the precision for the deepest tiles, so completeness uses integer arithmetic: each missing tile
    # leaves two missing children at the next depth. The cap exceeds any tile count and only prevents overflow.
    missing_tiles = f"""aggregate(sequence(0, array_max(map_keys(by_depth))), 1L,
        (places, depth) -> least(2 * (places - coalesce(try_element_at(by_depth, depth), 0)), {2**61}))"""
    is_complete = f"{missing_tiles} = 0 AS is_complete"
    return totals.selectExpr(
        *group_cols, "replies", "tiles_served", "coverage", is_complete, "last_reply"
    )
