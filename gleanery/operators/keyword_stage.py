"""Keyword extraction as a stage of a ``pyspark.ml`` pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from gleanery.operators.keywords import KeywordSettings, score_keywords
from gleanery.operators.segments import assemble_documents


class KeywordExtractor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Stateless transformer that outputs one row per document and key phrase. It requires no fitting.

    The output has the id column, followed by ``keywords``, ``n_occurrences``, ``score``, ``rank`` and ``first_begin``.
    If several texts share an id, the longest is used.
    """

    idCol = Param(
        Params._dummy(),
        "idCol",
        "the column that tells the texts apart",
        TypeConverters.toString,
    )
    textCol = Param(
        Params._dummy(),
        "textCol",
        "the column that holds the texts",
        TypeConverters.toString,
    )
    minWords = Param(
        Params._dummy(), "minWords", "fewest words in a phrase", TypeConverters.toInt
    )
    maxWords = Param(
        Params._dummy(), "maxWords", "most words in a phrase", TypeConverters.toInt
    )
    topK = Param(Params._dummy(), "topK", "phrases kept per text", TypeConverters.toInt)
    window = Param(
        Params._dummy(),
        "window",
        "words of context on either side of a word",
        TypeConverters.toInt,
    )
    stopWords = Param(
        Params._dummy(),
        "stopWords",
        "in lower case; Spark's English list if unset",
        TypeConverters.toListString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        idCol: str = "doc_id",
        textCol: str = "text",
        minWords: int = 1,
        maxWords: int = 3,
        topK: int = 30,
        window: int = 1,
        stopWords: Sequence[str] | None = None,
    ):
        super().__init__()
        self._setDefault(
            idCol="doc_id",
            textCol="text",
            minWords=1,
            maxWords=3,
            topK=30,
            window=1,
            stopWords=None,
        )
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        get_param = self.getOrDefault
        stop_words = get_param(self.stopWords)
        settings = KeywordSettings(
            stop_words=(
                StopWordsRemover.loadDefaultStopWords("english")
                if stop_words is None
                else stop_words
            ),
            min_words=get_param(self.minWords),
            max_words=get_param(self.maxWords),
            top_k=get_param(self.topK),
            window=get_param(self.window),
        )
        docs = assemble_documents(
            dataset, get_param(self.idCol), get_param(self.textCol)
        )
        return score_keywords(docs, settings, with_first_begin=True).withColumnRenamed(
            "doc_id", get_param(self.idCol)
        )
