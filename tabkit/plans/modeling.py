"""The cover model: features, split, preprocessing, three logistic fits, evaluation.

``prepare`` writes the labelled current cells with their hash bucket as a
Parquet table in the session's shared work folder and derives the 59-column
feature table from it, so every later stage (scaler, PCA, the iterative
fits, scoring) reads materialised rows instead of re-running cleaning, and
a lost executor costs a re-read rather than a recompute.

``ModelRun`` fits the preprocessing pipeline on the training part only and
one unpenalised multinomial logistic model per feature set (unscaled, scaled,
PCA), each on the same cached training rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import expressions as X
from tabkit.operators import evaluate as E
from tabkit.operators import features as FT
from tabkit.operators import models as M
from tabkit.plans.common import labelled_current
from tabkit.session import checkpoint_dir, fresh_dir

SEED = 200
PCA_K = 10
MAX_ITER = 500
# Vectors per partition when one fit runs at a time: enough work to outweigh the cost of a task.
SINGLE_FIT_BYTES = 8 * 1024 * 1024


@dataclass
class Prepared:
    features: DataFrame
    train: DataFrame
    test: DataFrame


def ml_partitions(spark: SparkSession) -> int:
    """Partitions of the materialised feature table: at least one per core."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def prepare(spark: SparkSession, folder: str, seed: int = SEED, cells: DataFrame | None = None,
            train_pct: int = 80) -> Prepared:
    """Feature table of labelled current cells with bucket, materialised, and its split.

    The clean rows (17 columns plus bucket, dummies kept as two levels) are
    written once as Parquet under the shared work folder, which cuts the
    lineage back to the raw table and stays compact; the 59 features are a
    projection of those rows. Hash partitioning by cell and a sort inside
    each partition fix the row order, so fits over the table are
    reproducible run to run and spread over at least one partition per core.
    """
    cells = cells if cells is not None else labelled_current(spark, folder)
    target = fresh_dir(spark, "model-cells")
    cells.withColumn("bucket", X.hash_bucket("cell_id", seed)).write.parquet(target)
    base = (spark.read.parquet(target).repartition(ml_partitions(spark), "cell_id")
            .sortWithinPartitions("soil_type", "wilderness_area", "cell_id"))
    feats = FT.feature_table(base, keep=("cell_id", "cover_type", "bucket"))
    return Prepared(feats, feats.where(F.col("bucket") < train_pct),
                    feats.where(F.col("bucket") >= train_pct))


def fit_preprocessing(train: DataFrame, pca_k: int = PCA_K) -> PipelineModel:
    return FT.preprocessing(pca_k).fit(train)


def terms_of(feature_set: str, pca_k: int = PCA_K) -> list[str]:
    return [f"pc{j}" for j in range(1, pca_k + 1)] if feature_set == FT.PCA_SET else FT.MODEL_FEATURES


@dataclass
class ModelRun:
    """Fitted preprocessing, label index and one logistic model per feature set."""

    prepared: Prepared
    indexer: StringIndexerModel
    prep: PipelineModel
    fits: dict[str, M.TimedFit] = field(default_factory=dict)

    @property
    def labels(self) -> list[int]:
        return M.class_labels(self.indexer)

    def vectors(self, rows: DataFrame) -> DataFrame:
        """Rows with label index and the three feature vectors."""
        out = self.prep.transform(self.indexer.transform(rows))
        return out.select("cell_id", "cover_type", "bucket", M.LABEL, *FT.FEATURE_SETS)

    def pca_signs(self) -> list[float]:
        return FT.component_signs(FT.pca_stage(self.prep))

    def coefficients(self, spark: SparkSession, feature_set: str) -> DataFrame:
        signs = self.pca_signs() if feature_set == FT.PCA_SET else None
        return M.coefficient_table(spark, self.fits[feature_set].model, self.labels,
                                   terms_of(feature_set, len(self.pca_signs())), signs)

    def scored(self, rows: DataFrame) -> DataFrame:
        """Long rows (cell_id, cover_type, bucket, feature_set, predicted_type, probabilities).

        All fitted models score the same projected rows in one pass; their
        probability vectors are then exploded into one row per cell and
        feature set, so the upstream plan runs once.
        """
        df = self.vectors(rows)
        names = list(self.fits)
        for fs in names:
            m = self.fits[fs].model.copy()
            m.setFeaturesCol(fs).setProbabilityCol(f"prob_{fs}") \
                .setRawPredictionCol(f"raw_{fs}").setPredictionCol(f"pred_{fs}")
            df = m.transform(df)
        per_set = F.array(*[F.struct(F.lit(fs).alias("feature_set"),
                                     vector_to_array(F.col(f"prob_{fs}")).alias("p")) for fs in names])
        long = df.select("cell_id", "cover_type", "bucket", F.explode(per_set).alias("s")).select(
            "cell_id", "cover_type", "bucket", "s.feature_set", F.col("s.p").alias("p"))
        return M.with_class_probability_array(long, "p", self.labels).drop("p")


def fit_run(spark: SparkSession, folder: str, feature_sets=tuple(FT.FEATURE_SETS), seed: int = SEED,
            max_iter: int = MAX_ITER, prepared: Prepared | None = None) -> ModelRun:
    """Fit preprocessing and the requested models on the training part.

    The training vectors are checkpointed once and shared by all fits, so that
    the many small jobs of a fit don't carry the plan that made the vectors;
    each fit is timed alone.
    """
    prepared = prepared or prepare(spark, folder, seed)
    indexer = M.label_indexer().fit(prepared.train)
    prep = fit_preprocessing(prepared.train)
    run = ModelRun(prepared, indexer, prep)
    checkpoint_dir(spark)
    train_x = run.vectors(prepared.train).checkpoint()
    train_x = M.sized_for_fits(train_x, train_x.count(), len(FT.MODEL_FEATURES), SINGLE_FIT_BYTES)
    for fs in feature_sets:
        run.fits[fs] = M.fit_unpenalised(train_x, fs, max_iter)
    return run


def side_of(bucket_col: str = "bucket", train_pct: int = 80):
    return F.when(F.col(bucket_col) < train_pct, F.lit("train")).otherwise(F.lit("test"))


def evaluation_counts(run: ModelRun) -> DataFrame:
    """Confusion counts per (feature_set, side) from one scoring pass over all rows."""
    scored = run.scored(run.prepared.features).withColumn("side", side_of())
    return E.confusion_counts(scored, "cover_type", "predicted_type", by=["feature_set", "side"])


def f1_table(counts: DataFrame) -> DataFrame:
    """Weighted F1 per (feature_set, side)."""
    metrics = E.per_class_metrics(counts, by=["feature_set", "side"])
    return E.weighted_f1(metrics, by=["feature_set", "side"])
