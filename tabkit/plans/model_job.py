"""The batch job of the cover model and the queries that read its outputs.

``run_cover_model_job(spark, source, output, seed)`` is the job: clean cells,
hash split, three feature sets, three unpenalised multinomial logistic fits,
evaluation, and the result tables written as single CSV files with header:

* ``scorecard``          feature_set, measure (train_f1, test_f1, fit_minutes), value
* ``confusion``          feature_set, side, actual, predicted, rows (zero cells kept)
* ``coefficients``       feature_set, cover_type, term, coefficient
* ``explained_variance`` pc, pct_var
* ``loadings``           feature, pc, loading (canonical signs)
* ``fits``               feature_set, fit_minutes, iterations, reached_max_iter

Fitted models are saved under ``models/`` (preprocessing pipeline, label
index, one logistic model per feature set) plus ``scoring_model``, the
scaled-feature model with its preprocessing, used to score new cells. A
``_status`` table says 'running' while the job writes and 'committed' once
everything is written; outputs of a stopped run are replaced when the job is
run again with the same arguments.

Queries that only consume the job's results (scoring, coefficient tables,
comparisons, timings) look for a committed run of the same source and seed
in the session's work area and run the job only when there is none.
"""

from __future__ import annotations

import hashlib
import os
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators import clean
from tabkit.operators import features as FT
from tabkit.operators import models as M
from tabkit.plans import modeling as MD
from tabkit.plans.common import code_list, current
from tabkit.session import fresh_dir, work_dir
from tabkit.sources.csv import read_cover_csv, read_with_header, write_single_csv
from tabkit.sources.tables import table_path, table_state

SCORECARD_SCHEMA = "feature_set string, measure string, value double"
CONFUSION_SCHEMA = "feature_set string, side string, actual int, predicted int, rows bigint"
COEFFICIENT_SCHEMA = "feature_set string, cover_type int, term string, coefficient double"
VARIANCE_SCHEMA = "pc int, pct_var double"
LOADING_SCHEMA = "feature string, pc int, loading double"
FITS_SCHEMA = "feature_set string, fit_minutes double, iterations int, reached_max_iter boolean"
TABLES = {
    "scorecard": SCORECARD_SCHEMA,
    "confusion": CONFUSION_SCHEMA,
    "coefficients": COEFFICIENT_SCHEMA,
    "explained_variance": VARIANCE_SCHEMA,
    "loadings": LOADING_SCHEMA,
    "fits": FITS_SCHEMA,
}


def _p(base: str, *names: str) -> str:
    return "/".join([base.rstrip("/")] + list(names))


# ------------------------------------------------------------ the job

def confusion_table(counts: DataFrame, feature_sets: list[str]) -> DataFrame:
    """The counts per feature set and side (a few hundred at most) with all zero cells, as a table without a history."""
    found = {(r["feature_set"], r["side"], r["actual"], r["predicted"]): r["rows"] for r in counts.collect()}
    return counts.sparkSession.createDataFrame(
        [(*cell, found.get(cell, 0)) for cell in product(feature_sets, ("train", "test"), M.CLASSES, M.CLASSES)],
        CONFUSION_SCHEMA).coalesce(1)


def result_tables(spark: SparkSession, run: MD.ModelRun, max_iter: int = MD.MAX_ITER) -> dict[str, DataFrame]:
    """All result tables of a fitted run (small: per class, feature, component)."""
    confusion = confusion_table(MD.evaluation_counts(run), list(run.fits))
    f1 = MD.f1_table(confusion.where("rows > 0")).collect()
    score_rows = []
    for r in f1:
        score_rows.append((r["feature_set"], f"{r['side']}_f1", float(r["weighted_f1"])))
    for fs, fit in run.fits.items():
        score_rows.append((fs, "fit_minutes", float(fit.minutes)))
    scorecard = spark.createDataFrame(score_rows, SCORECARD_SCHEMA)
    fits = spark.createDataFrame(
        [(fs, float(fit.minutes), fit.iterations, fit.iterations >= max_iter) for fs, fit in run.fits.items()],
        FITS_SCHEMA)

    coefficients = None
    for fs in run.fits:
        c = run.coefficients(spark, fs).select(F.lit(fs).alias("feature_set"), "*")
        coefficients = c if coefficients is None else coefficients.unionByName(c)

    pca = FT.pca_stage(run.prep)
    variance = spark.createDataFrame(
        [(j + 1, float(v)) for j, v in enumerate(pca.explainedVariance.toArray())], VARIANCE_SCHEMA)
    loadings = loading_rows(spark, pca)
    return {"scorecard": scorecard, "confusion": confusion, "coefficients": coefficients,
            "explained_variance": variance, "loadings": loadings, "fits": fits}


def loading_rows(spark: SparkSession, pca_model, features=FT.MODEL_FEATURES) -> DataFrame:
    """Long (feature, pc, loading) rows of a fitted PCA with canonical signs."""
    pc = pca_model.pc.toArray()
    signs = FT.component_signs(pca_model)
    rows = [(features[i], j + 1, float(pc[i, j] * signs[j]))
            for i in range(pc.shape[0]) for j in range(pc.shape[1])]
    return spark.createDataFrame(rows, LOADING_SCHEMA)


def save_models(run: MD.ModelRun, output: str) -> None:
    run.prep.write().overwrite().save(_p(output, "models", "preprocessing"))
    run.indexer.write().overwrite().save(_p(output, "models", "label_index"))
    for fs, fit in run.fits.items():
        fit.model.write().overwrite().save(_p(output, "models", fs))
    if FT.SCALED in run.fits:
        scoring = PipelineModel(stages=list(run.prep.stages) + [run.fits[FT.SCALED].model])
        scoring.write().overwrite().save(_p(output, "scoring_model"))


def run_cover_model_job(spark: SparkSession, source: str, output: str, seed: int = MD.SEED,
                        max_iter: int = MD.MAX_ITER, prepared: MD.Prepared | None = None) -> DataFrame:
    """Run the whole batch job from the tables in ``source`` into ``output``; returns the scorecard.

    ``prepared`` replaces the feature table built from ``source`` (see
    :func:`run_cover_model_job_csv`).
    """
    _set_status(spark, output, "running", seed, source)
    run = MD.fit_run(spark, source, seed=seed, max_iter=max_iter, prepared=prepared)
    tables = result_tables(spark, run, max_iter)
    for name, df in tables.items():
        write_single_csv(df, _p(output, name), mode="overwrite")
    save_models(run, output)
    _set_status(spark, output, "committed", seed, source)
    return read_table(spark, output, "scorecard")


def run_cover_model_job_csv(spark: SparkSession, csv_path: str, output: str, seed: int = MD.SEED,
                            max_iter: int = MD.MAX_ITER) -> DataFrame:
    """The batch job on headerless 55-integer cover file(s) instead of a table folder.

    Every valid labelled line is one training or test row (lines are not
    de-duplicated, as each is its own cell); the split, features, fits and
    result tables are those of :func:`run_cover_model_job`. Lines that can't be
    read as 55 integers are written to ``rejected_lines`` in ``output``.
    """
    raw, rejected = read_cover_csv(spark, csv_path)
    rejected.write.mode("overwrite").parquet(_p(output, "rejected_lines"))
    cells = clean.labelled(clean.to_clean_columns(clean.valid_rows(raw)))
    prepared = MD.prepare(spark, csv_path, seed=seed, cells=cells)
    return run_cover_model_job(spark, csv_path, output, seed=seed, max_iter=max_iter, prepared=prepared)


def _set_status(spark: SparkSession, output: str, state: str, seed: int, source: str) -> None:
    spark.createDataFrame([(state, seed, source)], "state string, seed int, source string") \
        .coalesce(1).write.mode("overwrite").parquet(_p(output, "_status"))


def read_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    schema = spark.createDataFrame([], TABLES[name]).schema
    return read_with_header(spark, _p(output, name), schema)


def is_committed(spark: SparkSession, output: str) -> bool:
    """True when a run into ``output`` finished writing all of its tables and models."""
    try:
        row = spark.read.parquet(_p(output, "_status")).first()
    except AnalysisException:
        return False
    return row is not None and row["state"] == "committed"


def job_output(spark: SparkSession, source: str, seed: int = MD.SEED) -> str:
    """Output folder of the job in the work area for the cells of ``source`` as they are now, and the seed."""
    state = table_state(spark, table_path(source, "cover_cells"))
    key = hashlib.sha1(f"{os.path.abspath(source) if '://' not in source else source}|{state}|{seed}"
                       .encode()).hexdigest()[:16]
    return _p(work_dir(spark), "cover-model", key)


def ensure_model_job(spark: SparkSession, source: str, seed: int = MD.SEED) -> str:
    """Output folder of a committed job run for (source, seed), running the job if needed."""
    output = job_output(spark, source, seed)
    if not is_committed(spark, output):
        run_cover_model_job(spark, source, output, seed)
    return output


# ------------------------------------------------------------ queries

def cover_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job (seed 200); returns its scorecard."""
    return read_table(spark, ensure_model_job(spark, folder), "scorecard")


def cover_model_job_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job, leave it as a stopped run would, re-run it, compare every non-timing table.

    The stopped state is a 'running' status with a truncated scorecard in the
    output folder. One row per result table: rows of the complete first run,
    rows after the re-run, and whether the tables are identical.
    """
    output = fresh_dir(spark, "cover-model-restart")
    run_cover_model_job(spark, folder, output)
    first = {n: read_table(spark, output, n).collect() for n in TABLES}
    _set_status(spark, output, "running", MD.SEED, folder)
    partial = spark.createDataFrame(first["scorecard"][:1], SCORECARD_SCHEMA)
    write_single_csv(partial, _p(output, "scorecard"), mode="overwrite")
    run_cover_model_job(spark, folder, output)
    rows = []
    for n in TABLES:
        a = first[n]
        b = read_table(spark, output, n).collect()
        if n == "scorecard":
            a = [r for r in a if r["measure"] != "fit_minutes"]
            b = [r for r in b if r["measure"] != "fit_minutes"]
        if n == "fits":
            a = [(r["feature_set"], r["iterations"], r["reached_max_iter"]) for r in a]
            b = [(r["feature_set"], r["iterations"], r["reached_max_iter"]) for r in b]
        same = sorted(map(tuple, a)) == sorted(map(tuple, b))
        rows.append((n, len(a), len(b), same))
    return spark.createDataFrame(rows, "result_table string, first_rows int, second_rows int, identical boolean")


def _coefficients(spark, folder, feature_set):
    out = ensure_model_job(spark, folder)
    return read_table(spark, out, "coefficients").where(F.col("feature_set") == feature_set) \
        .select("cover_type", "term", "coefficient")


def lr_unscaled_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient table of the unscaled-feature model (saved with the job's models)."""
    return _coefficients(spark, folder, FT.UNSCALED)


def lr_scaled_fit(spark: SparkSession, folder: str) -> DataFrame:
    return _coefficients(spark, folder, FT.SCALED)


def lr_pca_fit(spark: SparkSession, folder: str) -> DataFrame:
    return _coefficients(spark, folder, FT.PCA_SET)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """F1 loss through PCA, scaled-unscaled F1 gap and PCA fit-time ratio from the scorecard."""
    card = read_table(spark, ensure_model_job(spark, folder), "scorecard")

    def pick(fs, measure):
        hit = (F.col("feature_set") == fs) & (F.col("measure") == measure)
        return F.max(F.when(hit, F.col("value")))

    v = card.agg(pick("unscaled", "test_f1").alias("u"), pick("scaled", "test_f1").alias("s"),
                 pick("pca", "test_f1").alias("p"), pick("unscaled", "fit_minutes").alias("ut"),
                 pick("pca", "fit_minutes").alias("pt"))
    items = [
        F.struct(F.lit("f1_loss_pca").alias("measure"),
                 F.when(F.col("u") != 0, (F.col("u") - F.col("p")) / F.col("u")).otherwise(0.0).alias("value")),
        F.struct(F.lit("f1_gap_scaled").alias("measure"), (F.col("s") - F.col("u")).alias("value")),
        F.struct(F.lit("fit_time_ratio_pca").alias("measure"),
                 F.when(F.col("ut") != 0, F.col("pt") / F.col("ut")).alias("value")),
    ]
    return v.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def fit_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock minutes of each model fit of the job, with iterations and whether the cap was hit."""
    return read_table(spark, ensure_model_job(spark, folder), "fits")


def load_run(spark: SparkSession, output: str) -> tuple[PipelineModel, StringIndexerModel, dict]:
    prep = PipelineModel.load(_p(output, "models", "preprocessing"))
    indexer = StringIndexerModel.load(_p(output, "models", "label_index"))
    models = {fs: LogisticRegressionModel.load(_p(output, "models", fs)) for fs in FT.FEATURE_SETS}
    return prep, indexer, models


def cell_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Class and class probabilities of every labelled current cell under each saved model."""
    output = ensure_model_job(spark, folder)
    prep, indexer, models = load_run(spark, output)
    prepared = MD.prepare(spark, folder)
    run = MD.ModelRun(prepared, indexer, prep, {fs: M.TimedFit(m, 0.0) for fs, m in models.items()})
    scored = run.scored(prepared.features)
    return scored.select("cell_id", "feature_set", MD.side_of().alias("side"), "predicted_type",
                         "probabilities")


def coefficient_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratio per unit and effect per train standard deviation of each numeric coefficient."""
    from tabkit.plans.preprocessing import scaler_parameters
    coef = _coefficients(spark, folder, FT.UNSCALED).where(F.col("term").isin(FT.NUMERIC_FEATURES))
    sd = scaler_parameters(spark, folder).select(F.col("feature").alias("term"), "stddev")
    return coef.join(F.broadcast(sd), "term").select(
        "cover_type", F.col("term").alias("feature"), "coefficient",
        F.exp("coefficient").alias("odds_ratio"), (F.col("coefficient") * F.col("stddev")).alias("per_sd"))


def score_cells(cells: DataFrame, scoring: PipelineModel, labels: list[int],
                classes: DataFrame) -> DataFrame:
    """Predicted class (ties to the smaller class), its probability and class name."""
    scored = scoring.transform(FT.feature_table(cells, keep=("cell_id",)))
    with_probs = M.with_class_probabilities(scored, labels)
    out = with_probs.select("cell_id", "predicted_type",
                            F.element_at("probabilities", F.col("predicted_type")).alias("probability"))
    names = classes.select(F.col("cover_code").alias("predicted_type"), "cover_name")
    return out.join(names, "predicted_type", "left").select(
        "cell_id", "predicted_type", "probability", "cover_name")


def load_scoring(spark: SparkSession, output: str) -> tuple[PipelineModel, list[int]]:
    scoring = PipelineModel.load(_p(output, "scoring_model"))
    labels = M.class_labels(StringIndexerModel.load(_p(output, "models", "label_index")))
    return scoring, labels


def score_new_cells(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Score unlabelled current cells with the job's saved scaled-feature model; write predictions."""
    output = ensure_model_job(spark, folder)
    scoring, labels = load_scoring(spark, output)
    cells = current(spark, folder).where(F.col("cover_type").isNull())
    preds = score_cells(cells, scoring, labels, code_list(spark, folder, "cover_classes"))
    target = target or fresh_dir(spark, "predictions")
    preds.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def result_tables_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each result table of the job as one CSV file with header into a new folder.

    Writing fails when a table's folder already exists. Returns one row per
    table with its row count read back.
    """
    output = ensure_model_job(spark, folder)
    target = target or fresh_dir(spark, "export")
    rows = []
    for name in TABLES:
        df = read_table(spark, output, name)
        write_single_csv(df, _p(target, name), mode="errorifexists")
        back = read_table(spark, target, name)
        rows.append((name, _p(target, name), back.count()))
    return spark.createDataFrame(rows, "result_table string, path string, rows bigint")


def model_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of each fitted model on each side of the split (zero cells kept)."""
    return read_table(spark, ensure_model_job(spark, folder), "confusion")


def lr_optimality_check(spark: SparkSession, folder: str) -> DataFrame:
    """First-order conditions of each saved unpenalised fit over its training rows.

    One row per feature set, class and term with the model side and the data
    side of the condition; at the optimum both are equal.
    """
    output = ensure_model_job(spark, folder)
    prep, indexer, models = load_run(spark, output)
    prepared = MD.prepare(spark, folder)
    labels = M.class_labels(indexer)
    vectors = prep.transform(indexer.transform(prepared.train)).cache()
    parts = []
    pca_k = len(FT.pca_stage(prep).explainedVariance)
    for fs, model in models.items():
        check = M.first_order_check_vector(vectors, model, labels, fs, MD.terms_of(fs, pca_k))
        parts.append(check.select(F.lit(fs).alias("feature_set"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
