"""Append-only streaming jobs that flatten responses, deduplicate sales and join classes to their parent mutations."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.operators.conform import STAGED_ROW_KEY
from deedflow.operators.dedup import NATURAL_KEY
from deedflow.operators.flatten import (
    DOCUMENT_ORDER,
    assign_ids,
    build_tables,
    rejects,
    filter_valid_parcels,
)
from deedflow.operators.unnest import read_records
from deedflow.scaling.checkpoints import checkpoint_with_metrics
from deedflow.scaling.joins import join_skewed, repartition_if_small, union_all
from deedflow.scaling.ordering import materialize_row_positions
from deedflow.schemas import Tables
from deedflow.sources.revisions import Revision
from deedflow.streaming.job import (
    StreamJob,
    aggregate_batch_totals,
    with_running_totals,
)

_ARRIVALS_SCHEMA = (
    "folder string, shard string, idg bigint, staged_at timestamp, slot bigint, is_parent boolean, "
    "idmutation bigint, idpar string, libelle string, surface double"
)


class FlattenResponses(StreamJob):
    """Flatten a stream of responses into both staged tables and a rejects table, committed atomically.

    A response is processed up to its first error. An invalid date rejects only that sale, since the rest of its
    region may already have been written. Mutation rows also include their response and their position in it.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._commit_batches(stream, self._append)

    def tables(self) -> Tables:
        """Return the staged tables as of the last committed batch."""
        return Tables(*map(self.store.read, Tables._fields))

    def result(self) -> DataFrame:
        """Return the mutation rows, each with its ``class_rows`` count."""
        mutations, classes = self.tables()
        with_counts = mutations.join(
            classes.groupBy("idg").agg(*aliased_columns(class_rows="count(*)")),
            "idg",
            "left",
        )
        return with_columns(with_counts, class_rows="coalesce(class_rows, 0)")

    def _append(self, batch: DataFrame, revision: Revision) -> None:
        records = materialize_row_positions(
            read_records(repartition_if_small(batch, "response_id"))
        )
        counter = self.store.read(
            "counter", "next_idg bigint", self.store.current()[-1:]
        ).first()
        start_id = counter["next_idg"] if counter else 0
        parcels = assign_ids(
            filter_valid_parcels(records).filter("reached"),
            start_id,
            reproducible=False,
        )
        revision.write_all(
            {
                "mutations": build_tables(
                    parcels, keep=["region_id", *DOCUMENT_ORDER]
                ).mutations,
                "classes": build_tables(parcels, keep=["region_id"]).classes,
                "rejects": rejects(records),
                "counter": parcels.selectExpr(
                    f"coalesce(max(idg) + 1, {start_id}) AS next_idg"
                ),
            }
        )


class DeduplicateSales(StreamJob):
    """Deduplicate a stream of staged mutations, appending each parcel sale once however late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a sale to one task, whereas an aggregation combines them
    map-side first. A sale is new if its running count was zero before the batch.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        with_counts = with_running_totals(
            stream.select(*NATURAL_KEY, "idg"), NATURAL_KEY, copies="true"
        )
        return self._commit_batches(with_counts, self._append, mode="update")

    def result(self) -> DataFrame:
        return self.store.read("sales")

    def _append(self, batch: DataFrame, revision: Revision) -> None:
        new_sales = aggregate_batch_totals(batch, NATURAL_KEY, idg="min(idg)").filter(
            "copies_before = 0"
        )
        revision.write("sales", new_sales.select(*NATURAL_KEY, "idg"))


class JoinClasses(StreamJob):
    """Join streams of staged mutations and classes, matching classes staged up to ``patience_minutes`` later.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, input rows are stored
    in time buckets (slots) as long as the join window. Each batch is joined to itself and to the stored rows in the
    same and adjacent slots, and new matches are appended; nothing is ever rewritten. A row is reported as unmatched
    only until a match for it is stored.
    """

    patience_minutes = 60
    slots_per_folder = 24

    def writer(self, mutations: DataFrame, classes: DataFrame) -> DataStreamWriter:
        arrivals = union_all(
            [
                mutations.selectExpr(
                    *STAGED_ROW_KEY,
                    "staged_at",
                    "true AS is_parent",
                    "idmutation",
                    "idpar",
                ),
                classes.selectExpr(
                    *STAGED_ROW_KEY,
                    "staged_at",
                    "false AS is_parent",
                    "libelle",
                    "surface",
                ),
            ]
        )
        slot = f"floor(unix_seconds(staged_at) / {60 * self.patience_minutes})"
        return self._commit_batches(with_columns(arrivals, slot=slot), self._append)

    def result(self) -> DataFrame:
        """Return the joined pairs (``matched``) and the rows that are still unmatched (``no_class``, ``no_parent``)."""
        matches = self.store.read("matches")
        matched_keys = matches.selectExpr(
            *STAGED_ROW_KEY,
            "explode(map(true, parent_at, false, class_at)) AS (is_parent, staged_at)",
        ).distinct()
        unmatched = join_skewed(
            self._recall("arrivals", _ARRIVALS_SCHEMA),
            matched_keys,
            matched_keys.columns,
            "left_anti",
        )
        rows = union_all(
            [
                with_columns(matches, verdict="'matched'"),
                with_columns(
                    unmatched, verdict="if(is_parent, 'no_class', 'no_parent')"
                ),
            ]
        )
        return rows.select(
            *STAGED_ROW_KEY, "verdict", "idmutation", "idpar", "libelle", "surface"
        )

    def arrivals_near(self, slots: Iterable[int]) -> DataFrame:
        """Return the stored rows in the given and adjacent slots, which are the only possible matches."""
        candidate_slots = sorted(
            {slot + offset for slot in slots for offset in (-1, 0, 1)}
        )
        stored_rows = self._recall(
            "arrivals",
            _ARRIVALS_SCHEMA,
            {slot // self.slots_per_folder for slot in candidate_slots},
        )
        return stored_rows.filter(
            f"slot IN ({', '.join(map(str, candidate_slots)) or 'NULL'})"
        )

    def _append(self, batch: DataFrame, revision: Revision) -> None:
        new_rows, metrics = checkpoint_with_metrics(batch, slots="collect_set(slot)")
        stored_rows = self.arrivals_near(metrics["slots"])
        revision.write(
            "matches",
            self._match(new_rows, new_rows.unionByName(stored_rows)).unionByName(
                self._match(stored_rows, new_rows)
            ),
        )
        partitioned = with_columns(
            new_rows, period=f"floor(slot / {self.slots_per_folder})"
        ).hint("rebalance", "period")
        self._remember(
            "arrivals", partitioned.sortWithinPartitions("period", "slot"), revision
        )

    def _match(self, parent_side: DataFrame, class_side: DataFrame) -> DataFrame:
        parents = parent_side.filter("is_parent").selectExpr(
            *STAGED_ROW_KEY, "slot", "staged_at AS parent_at", "idmutation", "idpar"
        )
        classes = class_side.filter("NOT is_parent").selectExpr(
            *STAGED_ROW_KEY,
            "explode(array(slot - 1, slot)) AS slot",
            "staged_at AS class_at",
            "libelle",
            "surface",
        )
        within_window = f"class_at BETWEEN parent_at AND parent_at + INTERVAL {self.patience_minutes} MINUTES"
        return (
            parents.join(classes, [*STAGED_ROW_KEY, "slot"])
            .filter(within_window)
            .drop("slot")
        )
