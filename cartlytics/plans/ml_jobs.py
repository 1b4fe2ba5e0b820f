"""ML jobs over a tables folder: training, evaluation, scoring and monitoring.

The model lives under the shared folder, in a location tied to the tables
folder, so training and the scoring jobs of the same data meet there. A
scoring job finds no model only before the first training; it then trains
once with the default run time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.functions.columns import day_key
from cartlytics.functions.slices import hour_start, previous_day_key
from cartlytics.ml import dataset, drift, model, scoring
from cartlytics.operators.aggregates import cart_features
from cartlytics.plans.common import folder_tag
from cartlytics.plans.loads import DEFAULT_DAY, DEFAULT_RUN_TIME
from cartlytics.schemas import FEATURE_COLUMNS
from cartlytics.session import new_run_folder, path_exists, shared_folder
from cartlytics.sources.csv_files import read_features_by_day, write_features_csv
from cartlytics.tables import cart_events, read_table


def arrival_day(events: DataFrame, day: str) -> DataFrame:
    """Events that arrived on UTC day 'yyyy/MM/dd' (a range filter the scan can use)."""
    start = hour_start(f"{day}/00")
    end = start + timedelta(days=1)
    return events.where((F.col("arrival_ts") >= F.lit(start)) & (F.col("arrival_ts") < F.lit(end)))


def _in_files(history: DataFrame, exported: DataFrame) -> DataFrame:
    """Rows of the feature history (part 0) and of exported days (part 1), both with their ``day``."""
    return (history.select(F.lit(0).alias("part"), "day", "source_file", "line_no", *FEATURE_COLUMNS)
            .unionByName(exported.select(F.lit(1).alias("part"), "day", *FEATURE_COLUMNS), allowMissingColumns=True))


def train_abandonment_model(spark: SparkSession, history: DataFrame, events: DataFrame,
                            features_root: str, model_path: str, metrics_path: str,
                            run_time: str) -> DataFrame:
    """Add the newest day's feature rows, retrain on all rows, evaluate, replace the model.

    The data set is the feature history in file order followed by the days
    exported so far, the new one last, each in cart order; the first 70% train
    and the rest evaluate. The previous model is replaced only after the new one fitted and saved.
    """
    day = previous_day_key(run_time)
    write_features_csv(cart_features(arrival_day(events, day)), f"{features_root}/{day}")
    exported = read_features_by_day(spark, features_root).where(F.col("day") <= day)
    rows = _in_files(history.withColumn("day", F.lit("")), exported)
    order = ["part", "day", "source_file", "line_no", F.col("cart").asc_nulls_last()]
    positioned, n = dataset.with_positions(rows, order)
    _, n_train = dataset.split_bounds(n)
    labelled = positioned.withColumn("label", F.col("buy").cast("double"))
    fitted = model.fit(labelled.where(F.col("position") < n_train))
    scored = model.abandon_probability(fitted, labelled.where(F.col("position") >= n_train)).select("label", "p_abandon").persist()
    metrics = model.evaluation_metrics(scored).collect()[0]
    scored.unpersist()
    model.save_replacing(fitted, spark, model_path)
    result = spark.createDataFrame(
        [(int(n_train), int(metrics["n_eval"]), metrics["auc"], metrics["accuracy"],
          metrics["precision"], metrics["recall"])],
        "n_train bigint, n_eval bigint, auc double, accuracy double, precision double, recall double")
    (result.withColumn("run_time", F.lit(run_time)).withColumn("day", F.lit(day))
     .write.mode("append").parquet(metrics_path))
    return result


DAILY_METRICS = "day string, n_train bigint, n_test bigint, auc double, accuracy double, precision double, recall double"


def replay_daily_training(spark: SparkSession, history: DataFrame, events: DataFrame,
                          features_root: str, work: str) -> DataFrame:
    """Repeat the training run of every arrival day and test its model on that day's new carts.

    Each day's features are exported as headerless CSV, and the model of a day
    learns from the first 70% of all rows in files of earlier days. Files only
    grow at their end, so one numbering of all rows serves every day: a day's
    training set is a range of positions. Rows are encoded once, by encoders
    fitted on the first day's training rows; only the solver runs again.
    Returns, and records under ``work``, one row of metrics per day.
    """
    features = cart_features(events.withColumn("day", day_key()), keys=["day"])
    features.write.partitionBy("day").parquet(f"{work}/by-day")
    by_day = spark.read.schema(features.schema).parquet(f"{work}/by-day")
    days = sorted(r["day"] for r in by_day.select("day").distinct().collect())
    for day in days:
        write_features_csv(by_day.where(F.col("day") == day), f"{features_root}/{day}")
    rows = _in_files(history.withColumn("day", dataset.day_of_feature_file()), read_features_by_day(spark, features_root))
    positioned, n = dataset.with_positions(rows, ["day", "part", "source_file", "line_no", F.col("cart").asc_nulls_last()])
    begins = {r["day"]: r["first"] for r in positioned.groupBy("day").agg(F.min("position").alias("first")).collect()}
    trained = {day: dataset.split_bounds(begins[day])[1] for day in days}

    labelled = positioned.withColumn("label", F.col("buy").cast("double"))
    least = min((k for k in trained.values() if k), default=n)
    encoders = model.fit_encoders(labelled.where(F.col("position") < least))
    encoders.transform(labelled).select("day", "part", "position", "label", "features").write.parquet(f"{work}/encoded")
    encoded = spark.read.parquet(f"{work}/encoded")
    found = []
    for day in days:
        tests = encoded.where((F.col("day") == day) & (F.col("part") == 1))
        if not trained[day]:
            found.append((day, 0, tests.count(), None, None, None, None))
            continue
        solver = model.fit_solver(encoded.where(F.col("position") < trained[day]))
        scored = model.abandon_probability(solver, tests).select("label", "p_abandon").persist()
        m = model.evaluation_metrics(scored).collect()[0]
        scored.unpersist()
        both = m["tp"] + m["fn"] and m["fp"] + m["tn"]
        found.append((day, trained[day], m["n_eval"], m["auc"] if both else None, m["accuracy"], m["precision"], m["recall"]))
    spark.createDataFrame(found, DAILY_METRICS).coalesce(1).write.parquet(f"{work}/metrics")
    return spark.read.schema(DAILY_METRICS).parquet(f"{work}/metrics")


def evaluation_rows(features: DataFrame) -> DataFrame:
    """Feature rows at file-order positions floor(0.7 n) .. n-1, labelled."""
    split = dataset.sequential_split(features)
    return split.where(F.col("split") == "eval").withColumn("label", F.col("buy").cast("double"))


# ---- jobs over a tables folder ---------------------------------------------

def _model_root(spark: SparkSession, tables_dir: str) -> str:
    return f"{shared_folder(spark)}/models-{folder_tag(spark, tables_dir.rstrip('/'))}"


def run_train_abandonment_model(spark: SparkSession, tables_dir: str,
                                run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    root = _model_root(spark, tables_dir)
    return train_abandonment_model(
        spark, read_table(spark, tables_dir, "feature_history"), cart_events(spark, tables_dir),
        f"{root}/ml", f"{root}/cart-abandonment", f"{root}/metrics", run_time)


def run_replay_daily_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "training-replay")
    return replay_daily_training(spark, read_table(spark, tables_dir, "feature_history"),
                                 cart_events(spark, tables_dir), f"{folder}/ml", folder)


def model_for(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved model of this tables folder, trained first if none was saved yet."""
    path = f"{_model_root(spark, tables_dir)}/cart-abandonment"
    if not path_exists(spark, path):
        run_train_abandonment_model(spark, tables_dir)
    return model.load(path)


def run_model_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the tables as they are and return the metrics of every run so far, by run time."""
    run_train_abandonment_model(spark, tables_dir)
    metrics = spark.read.parquet(f"{_model_root(spark, tables_dir)}/metrics")
    return metrics.select("run_time", "day", "n_train", "n_eval", "auc", "accuracy",
                          "precision", "recall")


def run_ml_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = model_for(spark, tables_dir)
    rows = evaluation_rows(read_table(spark, tables_dir, "feature_history"))
    return model.evaluation_metrics(model.abandon_probability(fitted, rows))


def run_ml_calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = model_for(spark, tables_dir)
    rows = evaluation_rows(read_table(spark, tables_dir, "feature_history"))
    return model.calibration_table(spark, model.abandon_probability(fitted, rows))


def run_score_cart_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_requests(model_for(spark, tables_dir),
                                  read_table(spark, tables_dir, "score_requests"))


def run_score_open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_open_carts(model_for(spark, tables_dir), cart_events(spark, tables_dir))


def run_ml_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset.training_table(read_table(spark, tables_dir, "feature_history"))


def run_ml_sequential_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = dataset.sequential_split(read_table(spark, tables_dir, "feature_history"))
    return split.select("source_file", "line_no", "cart", "position", "split")


def run_ml_column_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset.column_statistics(
        dataset.sequential_split(read_table(spark, tables_dir, "feature_history")))


def run_ml_featurize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every feature row, with the encoders fitted on the training rows only."""
    split = dataset.sequential_split(read_table(spark, tables_dir, "feature_history"))
    encoded = model.featurize(split.where(F.col("split") == "train"), split)
    return encoded.select("source_file", "line_no", "cart", "split",
                          F.col("buy").cast("double").alias("label"), "features")


def run_training_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset.training_label_balance(read_table(spark, tables_dir, "feature_history"))


def run_feature_drift_report(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return drift.feature_drift_report(read_table(spark, tables_dir, "feature_history"),
                                      arrival_day(cart_events(spark, tables_dir), day))
