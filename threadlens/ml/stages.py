"""The text path as Spark ML stages, saved and loaded with the pipeline they belong to."""

from __future__ import annotations

import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import clean_text


class TextCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Drops mentions, tags, links and punctuation tokens (see :func:`threadlens.functions.text.clean_text`)."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), clean_text(self.getInputCol()))


class WordStemmer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Lower-cases every word and replaces it by its stem; words without one stay.

    ``stems`` maps words to stems and is saved with the stage. It goes to every
    task, so it must fit into memory. A null text becomes empty.
    """

    stems = Param(Params._dummy(), "stems", "stem of each lower-case word")

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, stems: dict[str, str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stems = self.getOrDefault(self.stems)

        @F.pandas_udf("string")
        def stemmed(texts: pd.Series) -> pd.Series:
            return texts.fillna("").map(lambda text: " ".join(stems.get(w, w) for w in text.lower().split()))

        return dataset.withColumn(self.getOutputCol(), stemmed(self.getInputCol()))
