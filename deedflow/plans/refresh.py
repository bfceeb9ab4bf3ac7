"""End-to-end refresh pipeline: extract, curate and publish, in that order."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.flatten import ErrorPolicy
from deedflow.operators.search import (
    DEFAULT_FILTERS,
    RETRY_DELAY_SECONDS,
    SearchFilters,
)
from deedflow.plans.curate import Step, curate
from deedflow.plans.extract import extract
from deedflow.plans.publish import Validation, publish
from deedflow.sources.export import Export
from deedflow.sources.files import read_boundary_files
from deedflow.sources.folders import Folder
from deedflow.sources.revisions import RevisionStore
from deedflow.sources.stage import Stage
from deedflow.sources.transport import Transport

logger = logging.getLogger(__name__)


class StepFailed(Exception):
    """Raised when a refresh step fails. Later steps are skipped, and the original exception is chained."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"The {step} step failed: {cause}")
        self.step = step


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the outcome per region, the export and the data quality check results."""

    regions: DataFrame
    export: Export
    validation: Validation


def refresh(
    spark: SparkSession,
    boundaries: str | DataFrame,
    transport: Transport,
    output_dir: str,
    filters: SearchFilters = DEFAULT_FILTERS,
    retry_delay: float = RETRY_DELAY_SECONDS,
    on_error: ErrorPolicy = "truncate",
    curation_step: Step | None = None,
) -> RefreshResult:
    """Run the pipeline from boundary files, given as a folder path or a DataFrame, to validated views.

    Writes ``stage``, ``export`` and ``reports`` under ``output_dir``; each step reads the previous step's stored
    output. A failing step raises ``StepFailed``. Failed data quality checks do not raise and are reported in
    the result's ``validation``.
    """
    output = Folder(spark, output_dir)
    stage = Stage(spark, output.child("stage").path)
    export = Export(spark, output.child("export").path)
    step = "extract"
    try:
        files = (
            read_boundary_files(spark, boundaries)
            if isinstance(boundaries, str)
            else boundaries
        )
        regions = extract(files, transport, stage, filters, retry_delay, on_error)
        logger.info("Extracted into %s", stage.revisions.root.path)

        step = "curate"
        curate(stage.read(), export, curation_step)
        logger.info("Curated into %s", export.revisions.root.path)

        step = "publish"
        validation = publish(export.read())
        with RevisionStore(spark, output.child("reports").path).begin(
            full=True
        ) as reports:
            reports.write("checks", validation.report)
        logger.info(
            "Published; the data checks %s", "passed" if validation.passed else "failed"
        )
    except Exception as error:
        raise StepFailed(step, error) from error
    return RefreshResult(regions, export, validation)
