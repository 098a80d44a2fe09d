"""Tier model: learns a planted signal, scores unseen categories, reloads identically."""

import shutil

import pytest
from pyspark.sql import functions as F

from tandem.operators import tier_model
from tandem.operators.policy import PolicyError
from tandem.operators.sharing import share_provider_users
from tandem.plans import modeling
from tandem.sources.tables import Tables


def _planted(spark, n=1500):
    rows = []
    for i in range(n):
        age = 18 + (i * 7) % 60
        tier = "Free" if age < 35 else ("Premium" if age < 55 else "Business")
        rows.append((age if i % 50 else None, "F" if i % 2 else "M", f"s{i % 5}", "C" if i % 3 else None,
                     "Search" if i % 4 else "Email", tier))
    return spark.createDataFrame(rows, "age long, gender string, state string, country string, "
                                       "traffic_source string, account_tier string")


def test_planted_signal_is_learned_and_reloads(spark, scratch):
    rows = _planted(spark)
    model = tier_model.train(rows)
    assert tier_model.labels(model) == ["Business", "Free", "Premium"]
    scored = tier_model.score(model, rows, ["account_tier"])
    acc = scored.select(F.avg((F.col("account_tier") == F.col("predicted_account_tier")).cast("double"))).first()[0]
    assert acc > 0.8
    tier_model.save(model, f"{scratch}/m")
    again = tier_model.score(tier_model.load(f"{scratch}/m"), rows, ["account_tier"])
    assert sorted(map(tuple, scored.select("predicted_account_tier").collect())) == sorted(
        map(tuple, again.select("predicted_account_tier").collect()))


def test_unseen_categories_are_scored(spark):
    model = tier_model.train(_planted(spark))
    unseen = spark.createDataFrame([(30, "X", "new-state", "Mars", "Carrier pigeon", None)],
                                   "age long, gender string, state string, country string, traffic_source string, "
                                   "account_tier string")
    r = tier_model.score(model, unseen, []).collect()[0]
    probs = [p.prob for p in r.predicted_account_tier_probs]
    assert [p.label for p in r.predicted_account_tier_probs] == ["Business", "Free", "Premium"]
    assert abs(sum(probs) - 1.0) < 1e-9 and all(0 <= p <= 1 for p in probs)
    best = max(range(3), key=lambda i: (probs[i], -i))
    assert r.predicted_account_tier == ["Business", "Free", "Premium"][best]


def test_training_needs_egress(spark, sf001):
    t = Tables(spark, sf001)
    clean_room = share_provider_users(t.wallet_users, "test-salt")
    with pytest.raises(PolicyError):
        modeling.train_tier_model(spark, sf001, accounts=clean_room)
    with pytest.raises(PolicyError):
        modeling._training_rows(spark, sf001, None, None, clean_room)


def test_prediction_shape(spark, sf001):
    out = modeling.predict_tier(spark, sf001)
    assert out.columns == ["provider_user_id", "email", "predicted_account_tier", "predicted_account_tier_probs"]
    rows = out.collect()
    assert rows
    for r in rows:
        assert abs(sum(p.prob for p in r.predicted_account_tier_probs) - 1) < 1e-9


def test_unfinished_training_leaves_the_saved_model(spark, sf001, monkeypatch):
    """A training that is still saving, or has failed, takes nothing from jobs that use the model."""
    model = tier_model.train(_planted(spark, 300))
    monkeypatch.setattr(tier_model, "train", lambda rows: model)
    modeling.train_tier_model(spark, sf001, name="kept")
    want = sorted(modeling.evaluate_tier_model(spark, sf001, name="kept").collect())
    save = tier_model.save

    def half_saved(model, path):
        save(model, path)
        shutil.rmtree(f"{path.removeprefix('file:')}/stages")
        raise OSError("the training was stopped")

    monkeypatch.setattr(tier_model, "save", half_saved)
    with pytest.raises(OSError, match="stopped"):
        modeling.train_tier_model(spark, sf001, name="kept")
    assert want and sorted(modeling.evaluate_tier_model(spark, sf001, name="kept").collect()) == want


def test_evaluation_counts_each_scored_pair(spark, sf001):
    got = {r.account_tier: r for r in modeling.evaluate_tier_model(spark, sf001).collect()}
    tiers = Tables(spark, sf001).wallet_users.select("provider_user_id", "account_tier")
    pairs = modeling.predict_tier(spark, sf001).join(tiers, "provider_user_id").where("account_tier IS NOT NULL").collect()
    assert pairs and set(got) == {p.account_tier for p in pairs}
    for tier, r in got.items():
        actual = [p for p in pairs if p.account_tier == tier]
        assert (r.scored_rows, r.predicted_rows, r.correct_rows) == (
            len(actual), sum(p.predicted_account_tier == tier for p in pairs),
            sum(p.predicted_account_tier == tier for p in actual))


def test_upgrade_candidates_are_the_free_accounts(spark, sf001):
    got = modeling.upgrade_candidates(spark, sf001).collect()
    best = {}
    free = Tables(spark, sf001).wallet_users.where("account_tier = 'Free'").select("provider_user_id")
    for r in modeling.predict_tier(spark, sf001).join(free, "provider_user_id").collect():
        paid = sum(p.prob for p in r.predicted_account_tier_probs if p.label in ("Premium", "Business"))
        best[r.provider_user_id] = max(paid, best.get(r.provider_user_id, 0))
    assert best and {r.provider_user_id: round(r.upgrade_probability, 9) for r in got} == {
        k: round(v, 9) for k, v in best.items()}
    ranks = [r.upgrade_probability for r in got]
    assert ranks == sorted(ranks, reverse=True)


def test_model_beats_chance_on_later_customers(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    modeling.train_tier_model(spark, root, range=("2025-09-01", "2025-09-24"), name="month")
    rows = modeling.evaluate_tier_model(spark, root, range=("2025-09-24", "2025-10-01"), name="month").collect()
    scored = sum(r.scored_rows for r in rows)
    assert scored >= 1000 and sum(r.correct_rows for r in rows) >= 0.45 * scored
