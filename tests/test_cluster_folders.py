"""Jobs on a cluster whose warehouse folder was never set: their tables go to the folder that all executors share."""

import os
from pathlib import Path

import pytest

from tandem.plans import cleanroom, feed, governance, identity, linkage, modeling, privacy, provisioning, publication, simulation, use_cases
from tandem.session import work_dir
from tandem.streaming import jobs

JOBS = [
    privacy.budgeted_releases,
    provisioning.derive_provider_transactions,
    modeling.evaluate_tier_model,
    provisioning.derive_provider_users,
    feed.feed_quarantine,
    provisioning.generate_hashed_datasets,
    feed.jsonl_bulk_load,
    cleanroom.export_result,
    provisioning.merchant_snapshot,
    linkage.linked_identities,
    use_cases.partnership_refresh,
    cleanroom.overlap_for_any_days,
    modeling.predict_tier,
    publication.protected_publication,
    identity.rotate_email_salt,
    feed.provider_feed_load,
    identity.pseudonymize_tables,
    governance.scan_and_restrict_columns,
    jobs.stream_customer_segmentation,
    simulation.simulated_use_cases,
    jobs.stream_deidentified_users,
    jobs.stream_feed_load,
    jobs.stream_masked_users,
    jobs.stream_feed_quarantine,
]


@pytest.fixture()
def cluster_root(spark, sf0001, monkeypatch):
    """Root of the tables, with the session as on a cluster: its warehouse is Spark's default in the working folder."""
    root = os.path.abspath(sf0001)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    monkeypatch.chdir(Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")).parent)
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tables_go_to_shared_storage(spark, cluster_root, job):
    before = set(Path("spark-warehouse").rglob("*"))
    job(spark, cluster_root).collect()
    assert set(Path("spark-warehouse").rglob("*")) == before
    assert os.listdir(work_dir(spark)) and work_dir(spark) == f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/tandem"
