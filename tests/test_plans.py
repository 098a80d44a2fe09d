"""Physical plans: no cartesian products or Python UDFs, filters and columns pushed to scans."""

import io
from contextlib import redirect_stdout

import pytest

from tandem.plans import cleanroom, governance, privacy, provisioning, quality

from .test_reference_sql import JOBS

LAZY = {name: fn for name, fn in JOBS.items()
        if name not in {"merchant_snapshot", "derive_provider_users", "derive_provider_transactions",
                        "train_inference_datasets", "rotate_email_salt", "export_result", "train_tier_model",
                        "scan_and_restrict_columns"} and not name.startswith("stream_")}
LAZY.update({
    "pii_scan_tables": governance.pii_scan_tables,
    "pii_scan_documents": governance.pii_scan_documents,
    "redact_text_pii": governance.redact_text_pii,
    "deterministic_encrypt": governance.deterministic_encrypt,
    "dp_aggregate": privacy.dp_aggregate,
    "dp_customer_segmentation": privacy.dp_customer_segmentation,
    "dp_verified_user_counts": privacy.dp_verified_user_counts,
    "preview_shared_view": cleanroom.preview_shared_view,
})
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_cartesian_product_or_python(spark, sf001, name):
    text = plan(LAZY[name](spark, sf001))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_snapshot_filters_reach_the_scan(spark, sf001):
    text = plan(cleanroom.customer_segmentation(spark, sf001))
    assert "GreaterThanOrEqual(created_at,2025-09-23 00:00:00.0)" in text
    assert "LessThan(created_at,2025-09-24 00:00:00.0)" in text


def test_segmentation_reads_only_needed_columns(spark, sf001):
    text = plan(cleanroom.customer_segmentation(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for s in schemas:
        for col in ("street_address", "first_name", "latitude", "returned_at", "num_of_item"):
            assert col not in s


def test_hot_customer_is_aggregated_before_joining(spark, sf001):
    text = plan(cleanroom.customer_segmentation(spark, sf001))
    # Payments are summed per customer (partial, then final) before the customer join.
    assert text.count("HashAggregate") >= 4


def test_dedupe_uses_window_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan(quality.dedupe_users(spark, sf001))


def test_sampling_broadcasts_only_bucket_offsets(spark, sf001):
    text = plan(provisioning.exact_half_sample(spark, sf001))
    assert "BroadcastExchange" in text
    assert "_offset" in text
