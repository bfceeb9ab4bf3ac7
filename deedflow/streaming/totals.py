"""Persisted aggregates that are incrementally updated from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from deedflow.functions import replies
from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.functions.values import total
from deedflow.scaling.checkpoints import checkpoint
from deedflow.scaling.joins import join_skewed
from deedflow.sources.revisions import Revision
from deedflow.spatial.containment import AreaIndex, parse_shapes
from deedflow.spatial.copies import expand_to_duplicates, deduplicate_areas
from deedflow.streaming.job import DeltaTotalsJob, RunningTotalsJob


class FetchHealth(RunningTotalsJob):
    """Response counts over one-hour windows that slide every 15 minutes, computed from a stream of responses.

    ``alert`` is true when more than 25% of a window's responses were throttled.
    """

    key = ("window_start",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        windows = stream.groupBy(
            F.window("fetched_at", "60 minutes", "15 minutes")
        ).agg(
            *aliased_columns(
                replies="count(*)",
                succeeded=f"count_if({replies.IS_SUCCESS})",
                throttled=f"count_if({replies.IS_THROTTLED})",
                refused=f"count_if({replies.IS_FORBIDDEN})",
            )
        )
        return windows.selectExpr(
            "window.start AS window_start",
            "replies",
            "succeeded",
            "throttled",
            "refused",
            "replies - succeeded - throttled - refused AS failed",
            "4 * throttled > replies AS alert",
        )


class FetchSessions(RunningTotalsJob):
    """Fetch sessions per region, where an inactivity gap of more than ``gap_seconds`` starts a new session.

    ``session_window`` requires a watermark, which would drop late responses. The stream instead aggregates by
    tile and time slot, each slot being ``gap_seconds`` long. A session boundary cannot fall within a slot, so
    sessions are sequences of slots, and a late response that merges two sessions only adds a slot.
    """

    key = ("region_id", "slot", "tile_path")
    gap_seconds = 300

    def aggregate(self, stream: DataFrame) -> DataFrame:
        slotted_df = with_columns(
            stream, slot=f"floor(unix_seconds(fetched_at) / {self.gap_seconds})"
        )
        return slotted_df.groupBy(*self.key).agg(
            *aliased_columns(
                first_at="min(fetched_at)",
                last_at="max(fetched_at)",
                replies="count(*)",
                retries="count_if(attempt > 1)",
            )
        )

    def result(self) -> DataFrame:
        tiles = checkpoint(super().result())
        window_spec = "PARTITION BY region_id ORDER BY slot"
        slots = tiles.groupBy("region_id", "slot").agg(
            *aliased_columns(first_at="min(first_at)", last_at="max(last_at)")
        )
        slots = with_columns(
            slots,
            opens=f"first_at > lag(last_at) OVER ({window_spec}) + INTERVAL {self.gap_seconds} SECONDS",
        )
        slots = slots.selectExpr(
            "region_id", "slot", f"count_if(opens) OVER ({window_spec}) AS session"
        )
        sessions = join_skewed(tiles, slots, ["region_id", "slot"]).groupBy(
            "region_id", "session"
        )
        return sessions.agg(
            *aliased_columns(
                session_start="min(first_at)",
                session_end="max(last_at)",
                replies="sum(replies)",
                tiles="count(DISTINCT tile_path)",
                retries="sum(retries)",
            )
        ).drop("session")


class LatestSales(RunningTotalsJob):
    """The most recently staged version of each parcel sale, computed from a stream of staged mutations.

    Versions are ordered by column values rather than arrival order, so a stale row never overwrites a newer one.
    """

    key = ("idmutation", "idpar")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        latest_df = stream.groupBy(*self.key).agg(
            *aliased_columns(
                latest="max(struct(staged_at, idg, valeur_fonciere, datemut))",
                rows_seen="count(*)",
            )
        )
        return latest_df.select(
            *self.key,
            "latest.idg",
            "latest.datemut",
            "latest.valeur_fonciere",
            "latest.staged_at",
            "rows_seen",
        )


class AreaTotals(DeltaTotalsJob):
    """Yearly totals for a fixed set of search areas, computed from a stream of geolocated sales.

    Each micro-batch is joined as a static DataFrame, so adaptive query execution can split the skewed cells of dense
    towns. Areas with identical polygons are deduplicated and share one stored total.
    """

    key = ("area_id", "sale_year")
    combined = {
        "sales": "sum(sales)",
        "price_total": total("price_total"),
        "highest_price": "max(highest_price)",
    }

    def __init__(self, spark: SparkSession, root: str, areas: DataFrame):
        super().__init__(spark, root)
        self._areas = areas
        self._index = AreaIndex(parse_shapes(deduplicate_areas(areas)))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        dated_sales = stream.filter("datemut IS NOT NULL").selectExpr(
            "x", "y", "valeurfonc", "year(datemut) AS sale_year"
        )
        return self._commit_batches(dated_sales, self._update, compacts=True)

    def result(self) -> DataFrame:
        return expand_to_duplicates(self._totals(), self._areas)

    def _update(self, batch: DataFrame, revision: Revision) -> None:
        matched_df = self._index.locate(batch, few=True)
        self._add(
            with_columns(
                matched_df,
                sales="1L",
                price_total="valeurfonc",
                highest_price="valeurfonc",
            ),
            revision,
        )
