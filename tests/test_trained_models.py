"""The training jobs, with both classifiers fitted once for all tests here."""
import os

import pytest

from gridcast.plans import model


@pytest.fixture(scope="module")
def trained(spark):
    root, train, jobs = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), model._train, {}

    def once(spark, root, leak_free, which=("primary", "secondary")):
        if leak_free not in jobs:
            jobs[leak_free] = train(spark, root, leak_free)
        return jobs[leak_free]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model, "_train", once)
        yield root


def test_the_restated_label_is_learned(spark, trained):
    m = model.train_and_evaluate(spark, trained).first()
    assert m.accuracy > 0.9 and m.volatility_capture > 0.9 and m.extreme_accuracy > 0.9 and m.mae < 0.2 and m.rmse >= m.mae
    rows = {r.start: r for r in model.predict_price_movement(spark, trained).collect()}
    assert sum(r.prediction == r.price_movement for r in rows.values()) / len(rows) == pytest.approx(m.accuracy)
    for job, column in ((model.train_primary_gbt, "prediction_a"), (model.train_secondary_gbt, "prediction_b")):
        alone = {r.start: r for r in job(spark, trained).collect()}
        assert alone.keys() == rows.keys() and all(r.prediction == rows[k][column] for k, r in alone.items())
        assert sum(r.prediction == r.price_movement for r in alone.values()) / len(alone) > 0.9


def test_saved_models_score_as_the_fitted_ones(spark, trained):
    fitted = {r.start: tuple(r)[2:] for r in model.predict_price_movement(spark, trained).collect()}
    scored = {r.start: tuple(r)[1:] for r in model.score_with_saved_models(spark, trained).collect()}
    assert len(scored) == model.model_training_table(spark, trained).count() and all(scored[k] == v for k, v in fitted.items())


def test_without_the_leak_the_model_is_tested_on_later_hours(spark, trained, monkeypatch):
    for name in ("primary_classifier", "secondary_classifier"):
        make = getattr(model, name)

        def short(make=make):
            found = make()
            found.getClassifier().setMaxIter(3)
            return found
        monkeypatch.setattr(model, name, short)
    m = model.train_and_evaluate_leak_free(spark, trained).first()
    job = model._train(spark, trained, True)
    last = job.rows.where("not is_test").agg({"start": "max"}).first()[0]
    assert job.test.agg({"start": "min"}).first()[0] > last and 0 <= m.accuracy < 0.9 and m.rmse >= m.mae >= 0
