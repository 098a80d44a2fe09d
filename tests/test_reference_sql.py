"""Every job with a stated exact result equals its reference SQL run by DuckDB."""

import pytest

from tandem.plans import cleanroom, governance, identity, linkage, modeling, provisioning, quality
from tandem.plans.reference_sql import all_reference_sql, reference_sql
from tandem.streaming import jobs as streaming

from .reference import duck, duck_rows, rows

JOBS = {
    "merchant_snapshot": provisioning.merchant_snapshot,
    "base_order_totals": provisioning.base_order_totals,
    "orders_as_placed": provisioning.orders_as_placed,
    "exact_half_sample": provisioning.exact_half_sample,
    "dense_provider_ids": provisioning.dense_provider_ids,
    "derive_provider_users": provisioning.derive_provider_users,
    "derive_provider_transactions": provisioning.derive_provider_transactions,
    "train_inference_datasets": provisioning.train_inference_datasets,
    "dedupe_users": quality.dedupe_users,
    "duplicate_user_records": quality.duplicate_user_records,
    "shared_email_report": quality.shared_email_report,
    "orphan_report": quality.orphan_report,
    "repeat_customers_across_snapshots": quality.repeat_customers_across_snapshots,
    "payment_reconciliation": quality.payment_reconciliation,
    "rotate_email_salt": identity.rotate_email_salt,
    "hash_tvf": identity.hash_tvf,
    "hash_tvf_join_back": identity.hash_tvf_join_back,
    "normalized_email_hash": identity.normalized_email_hash,
    "deidentified_view": identity.deidentified_view,
    "hash_coverage_audit": identity.hash_coverage_audit,
    "share_provider_users": cleanroom.share_provider_users_view,
    "share_transactions": cleanroom.share_transactions_view,
    "share_merchant_users": cleanroom.share_merchant_users_view,
    "export_result": cleanroom.export_result,
    "overlap_size": cleanroom.overlap_size,
    "customer_overlap_list": cleanroom.customer_overlap_list,
    "linked_identities": linkage.linked_identities,
    "account_shopping_profile": cleanroom.account_shopping_profile,
    "transaction_verification": cleanroom.transaction_verification,
    "customer_segmentation": cleanroom.customer_segmentation,
    "verified_user_counts": cleanroom.verified_user_counts,
    "verified_user_counts_tvf": cleanroom.verified_user_counts_tvf,
    "user_enrichment": cleanroom.user_enrichment,
    "segmentation_by_tier_and_verified": cleanroom.segmentation_by_tier_and_verified,
    "tier_spend_by_traffic_source": cleanroom.tier_spend_by_traffic_source,
    "tier_spend_by_country": cleanroom.tier_spend_by_country,
    "tier_spend_by_day": cleanroom.tier_spend_by_day,
    "overlap_demographics": cleanroom.overlap_demographics,
    "tier_training_rows": modeling.tier_training_rows,
    "train_tier_model": modeling.train_tier_model,
    "row_security": governance.row_security,
    "column_security": governance.column_security,
    "scan_and_restrict_columns": governance.scan_and_restrict_columns,
    "mask_columns_by_role": governance.mask_columns_by_role,
    "decrypt_tokens": governance.decrypt_tokens,
    "encrypted_key_join": governance.encrypted_key_join,
    "stream_deidentified_users": streaming.stream_deidentified_users,
    "stream_masked_users": streaming.stream_masked_users,
    "stream_order_overlap": streaming.stream_order_overlap,
    "stream_customer_segmentation": streaming.stream_customer_segmentation,
}

SLOW = {"train_tier_model", "train_inference_datasets"}


def test_every_sql_file_has_a_job():
    assert set(all_reference_sql()) <= set(JOBS)


def _check(spark, root, name):
    df = JOBS[name](spark, root)
    got_cols, got = df.columns, rows(df.collect())
    cols, expected = duck_rows(duck(root), reference_sql(name))
    assert got_cols == cols
    assert got == expected


# At sf0.01 no group reaches the threshold; at sf0.1 these groups do.
THRESHOLDED = ["customer_segmentation", "tier_spend_by_day", "tier_spend_by_traffic_source",
               "verified_user_counts", "verified_user_counts_tvf", "overlap_demographics",
               "segmentation_by_tier_and_verified", "tier_spend_by_country"]
