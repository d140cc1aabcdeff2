"""Model features: the 59-column feature table and its fitted preprocessing.

Feature set of the cover model, in model order:

* 17 numeric: elevation, slope, elevation:slope, cos_aspect, sin_aspect,
  slope:cos_aspect, slope:sin_aspect, the four distances, the three
  hillshades and their three pairwise products;
* 42 dummies: wilderness areas 2-4 and soil types 2-40 (area 1 and soil
  type 1 are the reference levels left out to keep the design full rank).

Interaction names join the two input names with ``:``. Preprocessing is a
``pyspark.ml`` pipeline fitted on the training part only (no leakage):
assemble, standardise the numeric block with train mean and sample
deviation, re-assemble with the dummies, and project onto principal
components. Moments and covariance are computed on the executors; only the
d x d covariance (d = 59) is decomposed on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabkit.functions import expressions as X

NUMERIC_FEATURES = [
    "elevation",
    "slope",
    "elevation:slope",
    "cos_aspect",
    "sin_aspect",
    "slope:cos_aspect",
    "slope:sin_aspect",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "horizontal_distance_to_fire_points",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "hillshade_9am:hillshade_noon",
    "hillshade_9am:hillshade_3pm",
    "hillshade_noon:hillshade_3pm",
]
DUMMY_FEATURES = [f"wilderness_area_{k}" for k in range(2, 5)] + [f"soil_type_{k}" for k in range(2, 41)]
MODEL_FEATURES = NUMERIC_FEATURES + DUMMY_FEATURES

# Vector columns made by the preprocessing pipeline.
NUMERIC_VEC, SCALED_NUMERIC_VEC = "numeric_raw", "numeric_scaled"
UNSCALED, SCALED, PCA_SET = "unscaled", "scaled", "pca"
FEATURE_SETS = [UNSCALED, SCALED, PCA_SET]


def feature_table(cells: DataFrame, keep: tuple[str, ...] = ("cell_id", "cover_type")) -> DataFrame:
    """The 59 model features (doubles) of clean cells, plus the ``keep`` columns."""
    cos_a, sin_a = X.cyclic("aspect", 360.0)

    def d(c):
        return F.col(c).cast("double")

    numeric = {
        "elevation": d("elevation"),
        "slope": d("slope"),
        "elevation:slope": X.product("elevation", "slope"),
        "cos_aspect": cos_a,
        "sin_aspect": sin_a,
        "slope:cos_aspect": d("slope") * cos_a,
        "slope:sin_aspect": d("slope") * sin_a,
        "horizontal_distance_to_hydrology": d("horizontal_distance_to_hydrology"),
        "vertical_distance_to_hydrology": d("vertical_distance_to_hydrology"),
        "horizontal_distance_to_roadways": d("horizontal_distance_to_roadways"),
        "horizontal_distance_to_fire_points": d("horizontal_distance_to_fire_points"),
        "hillshade_9am": d("hillshade_9am"),
        "hillshade_noon": d("hillshade_noon"),
        "hillshade_3pm": d("hillshade_3pm"),
        "hillshade_9am:hillshade_noon": X.product("hillshade_9am", "hillshade_noon"),
        "hillshade_9am:hillshade_3pm": X.product("hillshade_9am", "hillshade_3pm"),
        "hillshade_noon:hillshade_3pm": X.product("hillshade_noon", "hillshade_3pm"),
    }
    dummies = {f"wilderness_area_{k}": X.dummy("wilderness_area", k).cast("double") for k in range(2, 5)}
    dummies.update({f"soil_type_{k}": X.dummy("soil_type", k).cast("double") for k in range(2, 41)})
    cols = [numeric[n].alias(n) for n in NUMERIC_FEATURES] + [dummies[n].alias(n) for n in DUMMY_FEATURES]
    return cells.select(*keep, *cols)


def preprocessing(pca_k: int = 10) -> Pipeline:
    """Unfitted pipeline producing the unscaled, scaled and PCA feature vectors."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol=NUMERIC_VEC),
        StandardScaler(inputCol=NUMERIC_VEC, outputCol=SCALED_NUMERIC_VEC, withMean=True, withStd=True),
        VectorAssembler(inputCols=[NUMERIC_VEC] + DUMMY_FEATURES, outputCol=UNSCALED),
        VectorAssembler(inputCols=[SCALED_NUMERIC_VEC] + DUMMY_FEATURES, outputCol=SCALED),
        PCA(k=pca_k, inputCol=SCALED, outputCol=PCA_SET),
    ])


def scaler_stage(model: PipelineModel):
    return model.stages[1]


def pca_stage(model: PipelineModel):
    return model.stages[-1]


def scaler_parameters(train: DataFrame, columns=NUMERIC_FEATURES) -> DataFrame:
    """n, mean and sample stddev of each numeric feature over the training rows (one pass)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        aggs += [F.avg(F.col(c)).alias(f"_m{i}"), F.stddev_samp(F.col(c)).alias(f"_s{i}")]
    wide = train.agg(*aggs)
    items = [F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").alias("mean"),
                      F.col(f"_s{i}").alias("stddev")) for i, c in enumerate(columns)]
    return wide.select(F.col("_n").cast("bigint").alias("n"), F.explode(F.array(*items)).alias("r")) \
        .select("r.feature", "n", "r.mean", "r.stddev")


def feature_covariance(train: DataFrame, columns=NUMERIC_FEATURES) -> DataFrame:
    """Sample covariance (divisor n-1) of each feature pair a <= b in the given order.

    Two passes: means first, then sums of centred products, which keeps
    the result accurate for features with large means.
    """
    means = train.agg(*[F.avg(F.col(c)).alias(f"_m{i}") for i, c in enumerate(columns)]).first()
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    centred = [F.col(c) - F.lit(means[f"_m{i}"]) for i, c in enumerate(columns)]
    wide = train.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.sum(centred[i] * centred[j]).alias(f"_c{i}_{j}") for i, j in pairs])
    div = F.col("_n") - F.lit(1)
    items = [F.struct(F.lit(columns[i]).alias("feature_a"), F.lit(columns[j]).alias("feature_b"),
                      F.when(div > 0, F.col(f"_c{i}_{j}") / div).alias("covariance")) for i, j in pairs]
    return wide.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def component_signs(pca_model) -> list[float]:
    """+1/-1 per component so that its largest-magnitude loading is positive."""
    pc = pca_model.pc.toArray()
    signs = []
    for j in range(pc.shape[1]):
        col = pc[:, j]
        idx = int(abs(col).argmax())
        signs.append(1.0 if col[idx] >= 0 else -1.0)
    return signs


def canonical_scores(df: DataFrame, pca_model, column: str = PCA_SET) -> DataFrame:
    """Replace the PCA vector by an array of scores with canonical component signs."""
    signs = component_signs(pca_model)
    arr = vector_to_array(F.col(column))
    return df.withColumn(column, F.array(*[F.element_at(arr, j + 1) * F.lit(s)
                                            for j, s in enumerate(signs)]))
