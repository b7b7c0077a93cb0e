"""Feature encodings: the card preprocessing pipeline and the compact preprocessing.

Both are MLlib pipelines, so they fit with distributed aggregates, save and load as one
model, and transform batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    ElementwiseProduct, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.functions.numbers import finite
from txnguard.operators.card_features import CARD_CATEGORICAL_FEATURES, CARD_NUMERIC_FEATURES
from txnguard.operators.compact_features import COMPACT_CATEGORICAL_FEATURES, COMPACT_NUMERIC_FEATURES

FEATURES = "features"
SCALED_FEATURES = "scaled_features"

# Category values are indexed with this prefix, so an empty string is a value like any
# other (MLlib attribute names may not be empty). The prefix keeps the value order.
VALUE_PREFIX = "="


def category_keys(cols: list[str]) -> SQLTransformer:
    """A pipeline stage adding ``<col>_key`` = prefix + value for each categorical column."""
    keys = ", ".join(f"concat('{VALUE_PREFIX}', `{c}`) AS `{c}_key`" for c in cols)
    return SQLTransformer(statement=f"SELECT *, {keys} FROM __THIS__")


def one_hot_stages(cols: list[str], order: str, unseen_slot: bool) -> tuple[list, list[str]]:
    """Stages that turn all ``cols`` into one-hot vectors in one fitting pass, and the vectors' names.

    ``order`` ranks each column's values (an MLlib string order). Values not seen in fitting
    share a last slot of their own if ``unseen_slot``, else they are all zero.
    """
    keys, ranks, hot = ([f"{c}_{part}" for c in cols] for part in ("key", "rank", "hot"))
    ranking = StringIndexer(inputCols=keys, outputCols=ranks, stringOrderType=order, handleInvalid="keep")
    slots = OneHotEncoder(inputCols=ranks, outputCols=hot, handleInvalid="keep" if unseen_slot else "error")
    return [category_keys(cols), ranking, slots], hot


def _slot_values(model: PipelineModel) -> list[list[str]]:
    """The fitted values of each one-hot column, in slot order."""
    ranking = next(stage for stage in model.stages if isinstance(stage, StringIndexerModel))
    return [[value.removeprefix(VALUE_PREFIX) for value in values] for values in ranking.labelsArray]


def all_finite(cols: list[str]) -> Column:
    """True when every listed numeric column is finite."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(F.col(c))
    return cond


def vector_finite(vec: str) -> Column:
    """True when every slot of a vector column is finite."""
    return F.forall(vector_to_array(F.col(vec)), lambda x: finite(x))


# ---------------------------------------------------------------- card preprocessing

def fit_card_preprocessor(train: DataFrame) -> PipelineModel:
    """Fit the card preprocessing on feature rows (see ``add_card_features``).

    The vector holds the numerics, nulls as NaN, then each category's slots, the most frequent
    value first and one slot for unseen values last.
    The scaler centres each slot and divides by its sample deviation (0.0 for a constant
    slot); its moments come only from rows whose 15 numerics are finite.
    """
    categories, hot = one_hot_stages(CARD_CATEGORICAL_FEATURES, "frequencyDesc", unseen_slot=True)
    vector = VectorAssembler(inputCols=[*CARD_NUMERIC_FEATURES, *hot], outputCol=FEATURES, handleInvalid="keep")
    assembled = Pipeline(stages=[*categories, vector]).fit(train)
    complete = assembled.transform(train.filter(all_finite(CARD_NUMERIC_FEATURES)))
    scaler = StandardScaler(inputCol=FEATURES, outputCol=SCALED_FEATURES, withMean=True, withStd=True)
    return PipelineModel(stages=[*assembled.stages, scaler.fit(complete)])


def card_feature_names(model: PipelineModel) -> list[str]:
    """Slot names of the card vector: numerics, then category/gender/state one-hot slots."""
    names = list(CARD_NUMERIC_FEATURES)
    for col, values in zip(CARD_CATEGORICAL_FEATURES, _slot_values(model)):
        names += [f"{col}_{value}" for value in values] + [f"{col}__unseen"]
    return names


# ---------------------------------------------------------------- compact preprocessing

def fit_compact_preprocessor(train: DataFrame, out: str = FEATURES) -> PipelineModel:
    """Standardise the six compact numerics and one-hot the two categories into ``out``.

    Numerics are centred and divided by their population deviation: MLlib's scaler
    divides by the sample deviation, and a fixed element-wise factor sqrt(n/(n-1))
    turns that into the population one. A constant slot gives 0.0.
    """
    n = train.count()
    factor = (n / (n - 1)) ** 0.5 if n > 1 else 1.0
    cat_stages, cat_outputs = one_hot_stages(COMPACT_CATEGORICAL_FEATURES, "alphabetAsc", unseen_slot=False)
    numeric = VectorAssembler(inputCols=COMPACT_NUMERIC_FEATURES, outputCol="_num", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_num", outputCol="_num_std", withMean=True, withStd=True)
    to_population = ElementwiseProduct(inputCol="_num_std", outputCol="_num_pop",
                                       scalingVec=Vectors.dense([factor] * len(COMPACT_NUMERIC_FEATURES)))
    assembler = VectorAssembler(inputCols=["_num_pop", *cat_outputs], outputCol=out, handleInvalid="keep")
    return Pipeline(stages=[numeric, scaler, to_population, *cat_stages, assembler]).fit(train)


def compact_feature_names(model: PipelineModel) -> list[str]:
    """Expanded slot names: numerics, then ``<column>_<value>`` for each one-hot slot."""
    names = list(COMPACT_NUMERIC_FEATURES)
    for col, values in zip(COMPACT_CATEGORICAL_FEATURES, _slot_values(model)):
        names += [f"{col}_{value}" for value in values]
    return names


def as_arrays(df: DataFrame, cols: list[str]) -> DataFrame:
    """Vector columns as array<double> for export."""
    return df.withColumns({c: vector_to_array(F.col(c)) for c in cols})
