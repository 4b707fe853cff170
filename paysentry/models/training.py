"""Training, out-of-fold scoring, threshold tuning and saved artifacts of the fraud models.

A training run writes everything it produces into one run folder and commits it with
a one-row record written last; readers only see committed runs, so a run that stops
half-way is invisible and a re-run starts a new folder::

    <models>/runs/run=<version>/encoder            StringIndexerModel
    <models>/runs/run=<version>/fold=<k>/from=<r>  tree nodes of the rounds after r
    <models>/runs/run=<version>/folds              per fold: best round, sizes, AUCs
    <models>/runs/run=<version>/oof                per train user: fold and score
    <models>/runs/run=<version>/threshold          tuned threshold and its F1
    <models>/runs/run=<version>/test_scores        per test user: mean probability
    <models>/commits/run=<version>                 commit record with the settings

The driver only loops over the five folds (and over runs of rounds); every run of rounds,
scoring pass and metric is a distributed job.  Only tree nodes, per-round AUCs, class
counts and the 40-row threshold sweep reach the driver.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysentry.models import boosting as gb
from paysentry.models import encoding as enc
from paysentry.models.treeshap import Tree
from paysentry.operators import evaluation
from paysentry.scratch import Scratch
from paysentry.sources.store import new_version
from paysentry.workspace import ensure_checkpoint_dir, nothing_there, parallelism

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("run", T.StringType()), T.StructField("settings", T.StringType())]
)
FOLD_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType()),
        T.StructField("best_round", T.IntegerType()),
        T.StructField("rounds_trained", T.IntegerType()),
        T.StructField("rounds_fitted", T.IntegerType()),
        T.StructField("valid_auc", T.DoubleType()),
        T.StructField("train_auc", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("pos_valid", T.LongType()),
    ]
)


@dataclass
class FraudModels:
    """Loaded artifacts of one committed training run."""

    run_dir: str
    encoder: StringIndexerModel
    models: list[list[Tree]]
    """Per fold the trees up to its best round."""
    threshold: float
    folds: DataFrame
    settings: dict = field(default_factory=dict)


def model_inputs(encoder: StringIndexerModel, features: DataFrame) -> DataFrame:
    """Adds the models' inputs as the array column ``x``, in ``MODEL_FEATURES`` order."""
    return enc.assemble(enc.encode(encoder, features)).withColumn("x", vector_to_array("features")).drop("features")


def _scored(trees: list[Tree], df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep, gb.probability(gb.margin(trees)(F.col("x"))).alias("score"))


def _fit_fold(
    spark: SparkSession, data: DataFrame, fold: int, tasks: int, bins: gb.Bins, params: gb.BoostingParams, path: str
) -> tuple[list[Tree], int, int, int, float, float]:
    """The trees up to the best round, that round, the rounds trained and fitted, and the ROC-AUC on
    the fold and on the other rows."""
    held = F.col("fold") == fold
    if tasks == 1:
        gb.boost_to_best(data.withColumn("held", held), bins, params).write.parquet(f"{path}/from=0")
        nodes = spark.read.parquet(path)
        rounds = nodes.where("node = 0").orderBy("tree").select("valid_auc", "train_auc").collect()
        aucs = [r["valid_auc"] for r in rounds]
        best, trained = gb.early_stop(aucs, params.patience, params.max_rounds)
        return gb.read_trees(nodes.where(F.col("tree") < best)), best, trained, trained, aucs[best - 1], rounds[-1]["train_auc"]
    train, valid = data.where(~held), data.where(held)
    trees: list[Tree] = []
    aucs: list[float] = []
    goal = min(params.first_rounds, params.max_rounds)
    while True:
        done = len(trees)
        gb.boost(train, tasks, bins, params, trees, goal - done).write.parquet(f"{path}/from={done}")
        trees = gb.read_trees(spark.read.parquet(path))
        margins = valid.select("label", gb.cumulative_margins(trees, done)(F.col("x")).alias("m"))
        aucs += gb.auc_per_round(margins) or [float("nan")] * (goal - done)
        decided = gb.early_stop(aucs, params.patience, params.max_rounds)
        if decided is not None:
            best, trained = decided
            train_auc = gb.exact_auc(_scored(trees[:best], train, ["label"]), "label", "score")
            return trees[:best], best, trained, goal, aucs[best - 1], train_auc
        goal = min(goal * 2, params.max_rounds)


def _task_slots(spark: SparkSession) -> int:
    """How many tasks can run at the same time."""
    cores = spark.conf.get("spark.executor.cores", None)
    if spark.conf.get("spark.default.parallelism", None) is None or cores is None:
        return parallelism(spark)
    return min(parallelism(spark), int(cores) * int(spark.conf.get("spark.executor.instances", "1")))


def train_fraud_models(
    spark: SparkSession,
    train_features: DataFrame,
    test_features: DataFrame,
    models_dir: str,
    params: gb.BoostingParams = gb.BoostingParams(),
    settings: dict | None = None,
    fold_parallelism: int = 5,
    rows_per_task: int = 4_000_000,
) -> str:
    """Train the fold models, tune the threshold out of fold, score test users, save
    and commit everything; returns the run folder."""
    ensure_checkpoint_dir(spark)
    run = new_version()
    run_dir = f"{models_dir}/runs/run={run}"
    # Encoding, class counts, folds and training each read the features.
    train_features = Scratch(spark).save(train_features)
    encoder = enc.fit_encoder(train_features)
    encoder.write().overwrite().save(f"{run_dir}/encoder")

    counts = {r["is_fraud"]: r["n"] for r in train_features.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n")).collect()}
    pos_weight = counts.get(0, 0) / counts[1] if counts.get(1) else 1.0
    folds = evaluation.stratified_folds(train_features.select("id_user", "is_fraud"), k=params.folds, seed=params.seed)
    data = model_inputs(encoder, train_features.join(folds.select("id_user", "fold"), "id_user")).select(
        "id_user",
        "fold",
        F.col("is_fraud").cast("double").alias("label"),
        F.when(F.col("is_fraud") == 1, F.lit(pos_weight)).otherwise(F.lit(1.0)).alias("weight"),
        "x",
    )
    n_all = sum(counts.values())
    # A row takes about 100 bytes of a task.  The tasks of a fold wait for each other at every
    # level of every tree, about a second each time, so there are no more than memory asks for,
    # and all of them must run at once.
    slots = _task_slots(spark)
    tasks = max(1, min(slots, -(-n_all // rows_per_task)))
    # Sums of floating-point numbers depend on their order: the same rows give the same trees.
    data = data.repartition(tasks, "id_user").sortWithinPartitions("id_user").persist(StorageLevel.MEMORY_AND_DISK)
    sizes = enc.category_sizes(encoder)
    categories = {i: sizes[c] for i, c in enumerate(enc.MODEL_FEATURES) if c in sizes}
    bins = gb.fit_bins(data, categories, len(enc.MODEL_FEATURES), params)

    def one_fold(k: int) -> tuple:
        va = data.where(F.col("fold") == k)
        path = f"{run_dir}/fold={k}"
        trees, best, trained, fitted, valid_auc, train_auc = _fit_fold(spark, data, k, tasks, bins, params, path)
        oof = _scored(trees, va, ["id_user", "fold", "label"])
        oof.select("id_user", "label", "score").write.mode("errorifexists").parquet(f"{run_dir}/oof/fold={k}")
        sizes = va.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("p")).first()
        return (k, best, trained, fitted, valid_auc, train_auc, n_all - sizes["n"], sizes["n"], sizes["p"])

    # Folds are independent: their Spark jobs are submitted from parallel threads and
    # share the cluster, as cross-validation does with its parallelism setting.
    with ThreadPoolExecutor(max_workers=max(1, min(params.folds, fold_parallelism, slots // tasks))) as pool:
        fold_rows = sorted(pool.map(one_fold, range(params.folds)))
    spark.createDataFrame(fold_rows, FOLD_SCHEMA).coalesce(1).write.parquet(f"{run_dir}/folds")

    oof_all = spark.read.parquet(f"{run_dir}/oof").select(
        "id_user", F.col("fold").cast("int").alias("fold"), F.col("label").cast("int").alias("is_fraud"), "score"
    )
    best_t = evaluation.best_threshold(evaluation.threshold_sweep(oof_all)).first()
    spark.createDataFrame([(float(best_t["threshold"]), float(best_t["f1"]))], "threshold double, f1 double").coalesce(
        1
    ).write.parquet(f"{run_dir}/threshold")
    data.unpersist()

    loaded = load_run(spark, run_dir)
    ensemble_scores(loaded, test_features).write.parquet(f"{run_dir}/test_scores")
    record = json.dumps({"params": params.as_dict(), **(settings or {})}, sort_keys=True)
    spark.createDataFrame([(run, record)], _COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{models_dir}/commits/run={run}"
    )
    return run_dir


def committed_runs(spark: SparkSession, models_dir: str) -> list[tuple[str, dict]]:
    from pyspark.errors import AnalysisException

    try:
        rows = spark.read.schema(_COMMIT_SCHEMA).json(f"{models_dir}/commits/run=*").collect()
    except AnalysisException as error:
        if not nothing_there(error):
            raise
        return []
    return sorted((r["run"], json.loads(r["settings"])) for r in rows)


def load_run(spark: SparkSession, run_dir: str) -> FraudModels:
    """Load a run's artifacts (encoder, fold models, best rounds, threshold)."""
    encoder = StringIndexerModel.load(f"{run_dir}/encoder")
    folds = spark.read.parquet(f"{run_dir}/folds")
    best = sorted(folds.select("fold", "best_round").collect())
    models = [gb.read_trees(spark.read.parquet(f"{run_dir}/fold={k}").where(F.col("tree") < rounds)) for k, rounds in best]
    threshold = float(spark.read.parquet(f"{run_dir}/threshold").first()["threshold"])
    return FraudModels(run_dir, encoder, models, threshold, folds)


def latest_models(spark: SparkSession, models_dir: str, settings: dict | None = None) -> FraudModels | None:
    """The newest committed run whose settings match, or None."""
    want = json.dumps(settings, sort_keys=True) if settings is not None else None
    for run, recorded in reversed(committed_runs(spark, models_dir)):
        if want is None or json.dumps(recorded, sort_keys=True) == want:
            fm = load_run(spark, f"{models_dir}/runs/run={run}")
            fm.settings = recorded
            return fm
    return None


def ensemble_scores(models: FraudModels, features: DataFrame) -> DataFrame:
    """Mean fraud probability of all fold models, each at its best round."""
    df = model_inputs(models.encoder, features)
    total = sum(gb.probability(gb.margin(trees)(F.col("x"))) for trees in models.models)
    return df.select("id_user", (total / F.lit(float(len(models.models)))).alias("score"))


def single_model_scores(models: FraudModels, features: DataFrame, k: int) -> DataFrame:
    return _scored(models.models[k], model_inputs(models.encoder, features), ["id_user"])


def oof_scores(spark: SparkSession, models: FraudModels) -> DataFrame:
    return spark.read.parquet(f"{models.run_dir}/oof").select(
        "id_user", F.col("fold").cast("int").alias("fold"), F.col("label").cast("int").alias("is_fraud"), "score"
    )
