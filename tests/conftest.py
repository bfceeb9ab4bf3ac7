import os

import pytest

from deedflow import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable broadcast joins and partition coalescing so small inputs use the same code paths as large ones."""
    configure(
        {
            "spark.deedflow.broadcastBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plans_of(spark, configure, monkeypatch):
    """Return a function that captures a query's physical plans: one per checkpoint or write, then the result's."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans, df_class = [], type(spark.range(0))

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df, original=df_class.checkpoint: original(record_plan(df)),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df, original=df_class.write: original.fget(record_plan(df))),
    )

    def capture_plans(query, folder):
        record_plan(query(spark, folder))
        return plans

    return capture_plans


@pytest.fixture(scope="session")
def data_folders(spark, tmp_path_factory):
    root = os.environ["TEST_DATA_DIR"]
    return {
        "sample": f"{root}/sf0.01",
        "large": f"{root}/sf0.1",
        "awkward": awkward.write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.make_tables(seed=1)
        ),
        "empty": awkward.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_folders):
    """Parametrize over sample data, edge-case data (with small-data optimizations disabled) and empty tables."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return data_folders[request.param]
