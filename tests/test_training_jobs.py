"""Training runs over a folder of tables: their data sets, their metrics and the place of the model."""

from __future__ import annotations

import glob
import os
from cartlytics.plans import ml_jobs
from cartlytics.session import local_path


def test_training_again_replaces_the_model_and_keeps_earlier_days(spark, tables):
    first = ml_jobs.run_train_abandonment_model(spark, tables).collect()[0]
    root = ml_jobs._model_root(spark, tables)
    again = ml_jobs.run_train_abandonment_model(spark, tables, "2024-06-06T00:20:00+00:00").collect()[0]
    assert first["auc"] > 0.5 and ml_jobs._model_root(spark, tables) == root
    # The second run also has the day that the first one exported.
    assert again["n_train"] + again["n_eval"] > first["n_train"] + first["n_eval"]
    assert sorted(os.listdir(local_path(f"{root}/ml/2024/06"))) == ["04", "05"]
    scores = ml_jobs.run_score_open_carts(spark, tables).collect()
    assert scores and all(0 <= r["p_abandon"] <= 1 for r in scores)
