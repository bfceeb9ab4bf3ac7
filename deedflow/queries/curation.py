"""Queries for staging, curation, deduplication, merging and export."""

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession

from deedflow.analytics.sales import with_class_totals
from deedflow.functions.sql import with_columns, aliased_columns, text
from deedflow.functions.values import total
from deedflow.operators import conform, dedup, merge
from deedflow.operators.checks import load_bundled_suite
from deedflow.operators.search import DEFAULT_FILTERS, filter_sales
from deedflow.plans import curate
from deedflow.plans.publish import publish_to_catalog
from deedflow.plans.recover import stage_folders
from deedflow.queries.views import stack_tables
from deedflow.scaling.checkpoints import checkpoint, create_scratch_dir
from deedflow.scaling.joins import join_skewed, materialize_lookup, union_all
from deedflow.schemas import MUTATION_COLUMNS, Tables
from deedflow.sources.compaction import Packing
from deedflow.sources.dataset import read_published, read_staged, read_table
from deedflow.sources.export import Export
from deedflow.sources.files import pair_files
from deedflow.sources.revisions import RevisionStore
from deedflow.sources.stage import Stage


def pair_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the listed staging files as part of a loadable pair, unpaired or ignored."""
    return pair_files(read_table(spark, data_dir, "stage_files"))


def filter_price_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows within the default price cap and before the default cutoff date."""
    return filter_sales(read_table(spark, data_dir, "staged_mutations")).select(
        *MUTATION_COLUMNS
    )


def conform_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged ids to 32-bit integers and amounts to cent precision; ``fits`` flags rows where all casts succeed."""
    staged = read_staged(spark, data_dir).map(
        lambda table: with_columns(table, staged_idg="idg")
    )
    return stack_tables(conform.conform_types(staged, id_type="int")).selectExpr(
        "table_name",
        "staged_idg AS idg",
        "idg AS idg_int",
        "idmutation AS idmutation_int",
        "amount",
        "idg IS NOT NULL AND amount IS NOT NULL AND (idmutation IS NOT NULL OR table_name = 'classes') AS fits",
    )


def reload_region_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each shard's first version, reload the shards that have a later one, and summarize the result."""
    staged = read_staged(spark, data_dir)
    versions = materialize_lookup(
        staged.mutations.groupBy("shard").agg(
            *aliased_columns(first="min(folder)", last="max(folder)")
        )
    )
    stage = Stage(
        spark,
        create_scratch_dir(spark, "stage"),
        extra_columns="folder string, staged_at timestamp",
    )

    def load_shards(shard_keys: DataFrame) -> int:
        return stage.write(
            staged.map(
                lambda table: join_skewed(
                    table, shard_keys, conform.SHARD_KEY, "left_semi"
                )
            )
        )

    load_shards(versions.selectExpr("shard", "first AS folder"))
    reload_revision = load_shards(
        versions.filter("last != first").selectExpr("shard", "last AS folder")
    )
    by_shard = stack_tables(stage.read()).groupBy(
        "shard", "folder", *aliased_columns(reloaded=f"revision = {reload_revision}")
    )
    return by_shard.agg(
        *aliased_columns(
            mutation_rows="count_if(table_name = 'mutations')",
            class_rows="count_if(table_name = 'classes')",
            sales="count(DISTINCT idmutation)",
        )
    )


def compact_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all folders in ten loads, compact them into 10,000-row files, and report shard and file statistics."""
    stage = Stage(
        spark,
        create_scratch_dir(spark, "stage"),
        extra_columns="folder string, staged_at timestamp",
    )
    stage_folders(read_staged(spark, data_dir), stage, loads=10)
    stats_before = stage.file_figures().selectExpr(
        "table_name", "files AS files_before"
    )
    stage.compact(Packing(file_rows=10_000))
    stats_after = stage.file_figures().selectExpr(
        "table_name", "files AS files_after", "stored_rows", "largest_file_rows"
    )

    compacted = stage.read()
    shards = compacted.mutations.selectExpr(
        "'classes' AS table_name", "shard", "folder"
    ).distinct()
    by_shard = union_all([stack_tables(compacted), shards]).groupBy(
        "table_name", "shard", "folder"
    )
    shard_counts = by_shard.agg(
        *aliased_columns(
            row_count="count(revision)", distinct_idg="count(DISTINCT idg)"
        )
    )
    return shard_counts.join(
        stats_before.join(stats_after, "table_name").hint("broadcast"), "table_name"
    )


def reassign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged tables with consecutive ids starting after the published ones, and return the id mapping."""
    staged = read_staged(spark, data_dir)
    mapping = merge.build_row_id_mapping(
        staged, merge.get_next_id(read_table(spark, data_dir, "published_mutations"))
    )
    with RevisionStore(spark, create_scratch_dir(spark, "renumbered")).begin(
        full=True
    ) as revision:
        revision.write_all(
            staged.map(
                lambda table: merge.apply_row_id_mapping(table, mapping)
            )._asdict()
        )
    return mapping.select(
        *conform.STAGED_ROW_KEY, "new_idg", "mutation_rows", "class_rows"
    )


def curate_staged_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each staging folder as one load, and report its outcome and exported totals."""
    export = _create_scratch_export(spark, "folder string")
    outcomes = curate.curate_folders(
        read_staged(spark, data_dir), read_table(spark, data_dir, "stage_files"), export
    )
    return (
        union_all([outcomes, stack_tables(export.read())])
        .groupBy("folder")
        .agg(
            *aliased_columns(
                outcome="max(outcome)",
                mutation_rows="count_if(table_name = 'mutations')",
                class_rows="count_if(table_name = 'classes')",
                price_total=total("valeur_fonciere"),
                surface_total=total("surface"),
            )
        )
    )


def curate_with_custom_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each folder with a step that deduplicates refetched sales, and return the exported rows."""
    export = _create_scratch_export(spark, "folder string")
    stage_files = read_table(spark, data_dir, "stage_files")
    curate.curate_folders(
        read_staged(spark, data_dir), stage_files, export, step=curate.remove_refetched
    )
    exported = with_class_totals(export.read(), by=["folder"])
    return exported.select(
        "folder", "idg", *dedup.NATURAL_KEY, "class_rows", "surface_total"
    )


def curate_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all staged data, quarantining invalid rows, and label each row as exported or with its reject reason."""
    export = _create_scratch_export(spark, "folder string, shard string")
    curate.curate_and_quarantine(read_staged(spark, data_dir), export)
    all_rows = union_all(
        [
            stack_tables(export.read()),
            stack_tables(conform.conform_types(curate.read_quarantine(export))),
        ]
    )
    return all_rows.selectExpr(
        "table_name",
        *conform.STAGED_ROW_KEY,
        "amount",
        "coalesce(reason, 'exported') AS outcome",
    )


def merge_staged_into_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged sales into a copy of the published tables, and return the merge action for each row."""
    target = _create_scratch_export(spark)
    target.overwrite(read_published(spark, data_dir))
    curate.merge_into(target, read_staged(spark, data_dir))
    merged = join_skewed(
        target.read().mutations,
        target.log("merge_actions", "idg bigint, action string"),
        ["idg"],
        "left",
    )
    return merged.selectExpr(*dedup.NATURAL_KEY, "coalesce(action, 'kept') AS action")


def diff_staged_against_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per sale, what a merge would insert or update."""
    return merge.diff_sales(
        read_table(spark, data_dir, "staged_mutations"),
        read_table(spark, data_dir, "published_mutations"),
    )


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redundant published rows under the default deduplication key."""
    duplicates = dedup.find_duplicate_rows(
        read_table(spark, data_dir, "published_mutations")
    )
    return with_columns(duplicates, copy_number="int(copy_number)")


def cascade_delete_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the published tables on the default key, cascading to classes, then export and return the result."""
    export = _create_scratch_export(spark)
    export.overwrite(dedup.remove_duplicates(read_published(spark, data_dir)))
    return stack_tables(export.read()).select("table_name", "idg", "label", "amount")


def deduplicate_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the published sales on the natural key, export them, and report each retained row's copy count."""
    published = read_published(spark, data_dir)
    deduplicated = checkpoint(dedup.keep_first(published.mutations))
    export = _create_scratch_export(spark)
    export.overwrite(
        Tables(
            deduplicated.drop("copies"),
            dedup.drop_newly_orphaned_classes(
                published.classes, published.mutations, deduplicated
            ),
        )
    )
    return with_class_totals(Tables(deduplicated, export.read().classes)).select(
        *dedup.NATURAL_KEY, "idg", "copies", "class_rows"
    )


def export_tables_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published tables partitioned by sale year, overwrite that export, and return the final totals."""
    published = read_published(spark, data_dir)
    export = _create_scratch_export(spark)
    export.overwrite(published, by_year=True)
    export.overwrite(published, by_year=True)
    mutations, classes = export.read()
    yearly_totals = _totals(
        "mutations", mutations.groupBy(*aliased_columns(sale_year="year(datemut)"))
    )
    return union_all([yearly_totals, _totals("classes", classes.groupBy())])


def republish_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads against one export, and report totals after each via its existing views and fixed paths.

    The first load writes the published tables without validation, the second overwrites them with the staged data
    minus quarantined rows, and the third reloads the published tables only if they satisfy the constraints.
    """
    published = read_published(spark, data_dir)
    export = _create_scratch_export(spark)
    database = "republished"

    def snapshot_totals(phase: int) -> DataFrame:
        totals = (
            _totals(name, table.groupBy()).selectExpr(
                f"{phase} AS phase", f"'{reader}' AS reader", "*"
            )
            for name in Tables._fields
            for reader, table in (
                ("view", spark.table(f"{database}.{name}")),
                ("path", spark.read.parquet(export.location(name).path)),
            )
        )
        return checkpoint(union_all(totals))

    export.overwrite(published)
    _publish_to_scratch_catalog(export, database)
    unvalidated_totals = snapshot_totals(1)
    curate.curate_and_quarantine(read_staged(spark, data_dir), export, keep=())
    curated_totals = snapshot_totals(2)
    curate.load_if_valid(published, load_bundled_suite("constraints"), export)
    return union_all([unvalidated_totals, curated_totals, snapshot_totals(3)])


def backfill_sale_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the published sales from July 2024 to the search cutoff with the staged ones, and report per year.

    The metrics are read through views created before the backfill; ``rewritten`` is derived from the stored files.
    """
    export = _create_scratch_export(spark)
    database = "backfilled"
    export.overwrite(read_published(spark, data_dir), by_year=True)
    _publish_to_scratch_catalog(export, database)
    versions_before = checkpoint(
        export.year_versions().withColumnRenamed("version", "earlier")
    )
    change_counts = curate.backfill(
        export, read_staged(spark, data_dir), date(2024, 7, 1), DEFAULT_FILTERS.before
    )

    mutations, classes = (spark.table(f"{database}.{name}") for name in Tables._fields)
    parent_keys = (
        mutations.filter("idg IS NOT NULL").select("sale_year", "idg").distinct()
    )
    class_counts = join_skewed(
        parent_keys,
        classes.groupBy("idg").agg(*aliased_columns(children="count(*)")),
        ["idg"],
    )
    prices = mutations.selectExpr("sale_year", "valeur_fonciere", "true AS is_row")
    by_year = union_all(
        [change_counts, prices, class_counts, versions_before, export.year_versions()]
    ).groupBy("sale_year")
    return by_year.agg(
        *aliased_columns(
            deleted="coalesce(sum(deleted), 0)",
            inserted="coalesce(sum(inserted), 0)",
            mutation_rows="count(is_row)",
            price_total=total("valeur_fonciere"),
            class_rows="coalesce(sum(children), 0)",
            all_classes=f"(SELECT count(*) FROM {database}.classes)",
            rewritten="NOT max(earlier) <=> max(version)",
        )
    )


def _publish_to_scratch_catalog(export: Export, database: str) -> None:
    spark = export.revisions.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {text(create_scratch_dir(spark, 'database'))}"
    )
    publish_to_catalog(spark, export.revisions.root.path, database)


def _totals(table_name: str, rows: GroupedData) -> DataFrame:
    amount_column = "valeur_fonciere" if table_name == "mutations" else "surface"
    aggregates = aliased_columns(
        row_count="count(*)",
        distinct_idg="count(DISTINCT idg)",
        amount_total=total(amount_column),
    )
    return rows.agg(*aggregates).selectExpr(f"'{table_name}' AS table_name", "*")


def _create_scratch_export(spark: SparkSession, extra_columns: str = "") -> Export:
    return Export(spark, create_scratch_dir(spark, "export"), extra_columns)
