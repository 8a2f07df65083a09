"""Trained text models on ``pyspark.ml``: word vectors, embeddings, classifier, tagger.

Training data are Silver comments and supplied labels; all fitting and scoring is
done by MLlib estimators on DataFrames. Models are seeded, so a rerun on the same
data gives the same output.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import tokens
from threadlens.operators.sentiment import lexicon_label
from threadlens.operators.text import keyword_array
from threadlens.sources.tables import stored_step


# -- word vectors -----------------------------------------------------------------
def learn_word_vectors(sequences: DataFrame, column: str = "keywords", size: int = 100,
                       min_count: int = 5, seed: int = 42, max_iter: int = 1, window: int = 2,
                       partitions: int | None = None,
                       sequences_per_partition: int = 1_000_000) -> DataFrame:
    """Fit Word2Vec on word sequences; one row per word seen ``min_count`` times.

    ``window`` is the context on each side of a word; neighbours matter most here.
    Training runs in ``partitions`` parallel tasks whose updates are summed; by
    default one task per ``sequences_per_partition`` sequences. With one task the
    same seed gives bit-identical vectors; with several, the merge order of the
    partial updates varies, so reruns agree only up to float rounding.

    The sequences are stored before training, which reads them several times, so that
    words are extracted from each text only once.
    """
    sequences = stored_step(sequences.select(column), "word-sequences")
    if partitions is None:
        n = sequences.count()
        partitions = max(1, -(-n // sequences_per_partition))
    model = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, windowSize=window,
                     inputCol=column,
                     outputCol="_vec", maxIter=max_iter, numPartitions=partitions).fit(sequences)
    return model.getVectors().select(
        "word", vector_to_array("vector", "float32").alias("vector"))


# -- comment embeddings and the sentiment classifier ---------------------------------
def _token_stages(features: str, num_features: int):
    return [HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol=features)]


def with_words(df: DataFrame, text: str = "text_clean") -> DataFrame:
    """Lower-cased tokens of ``text`` as ``_words``."""
    return df.withColumn("_words", F.transform(tokens(F.col(text)), F.lower))


def embed_comments(comments: DataFrame, num_features: int = 1 << 14) -> DataFrame:
    """One TF-IDF vector (fixed length ``num_features``) per comment."""
    model = Pipeline(stages=_token_stages("features", num_features)).fit(
        with_words(comments))
    return model.transform(with_words(comments)).select("id", "features")


def train_sentiment_classifier(labelled: DataFrame, num_features: int = 1 << 16,
                               reg: float = 0.01, max_iter: int = 30, seed: int = 42
                               ) -> PipelineModel:
    """Fit TF-IDF plus multinomial logistic regression on ``text_clean``/``label`` rows."""
    indexer = StringIndexer(inputCol="label", outputCol="_y", stringOrderType="alphabetAsc")
    stages = _token_stages("_x", num_features) + [
        indexer,
        LogisticRegression(featuresCol="_x", labelCol="_y", predictionCol="_p",
                           probabilityCol="_prob", rawPredictionCol="_raw", regParam=reg,
                           elasticNetParam=0.0, maxIter=max_iter, family="multinomial")]
    fitted = Pipeline(stages=stages).fit(with_words(labelled))
    labels = fitted.stages[2].labels
    return PipelineModel(stages=[fitted, _Labeller(labels)])


class _Labeller(Transformer):
    """Turns predicted class indexes back into label strings."""

    def __init__(self, labels):
        super().__init__()
        self._labels = list(labels)

    def _transform(self, df: DataFrame) -> DataFrame:
        back = IndexToString(inputCol="_p", outputCol="prediction_label", labels=self._labels)
        return back.transform(df)


def classify_sentiment(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """``id, sentiment_result`` for every comment."""
    return model.transform(with_words(comments)).select(
        "id", F.col("prediction_label").alias("sentiment_result"))


# -- token tagger -----------------------------------------------------------------------
def token_neighbours(sentence_rows: DataFrame, gazetteer=None) -> DataFrame:
    """Each token with the one before it (``prev``) and after it (``next``) in its sentence.

    Neighbours come from shifted copies of the sentence's own token array, zipped
    before exploding, so no window or shuffle is needed and each output row holds
    only its own token. With a gazetteer, the gazetteer tag of each token is added
    as ``tag``. A sentence without tokens gives no row.
    """
    from threadlens.operators.entities import let, tags

    def zipped(tk: Column) -> Column:
        none = F.array(F.lit(None).cast("string"))
        prev = F.slice(F.concat(none, tk), 1, F.size(tk))
        nxt = F.slice(F.concat(tk, none), 2, F.size(tk))
        parts = [tk.alias("token"), prev.alias("prev"), nxt.alias("next")]
        if gazetteer is not None:
            parts.append(tags(tk, gazetteer).alias("tag"))
        return F.arrays_zip(*parts)

    rows = sentence_rows.select("id", "sentence_pos", F.posexplode(
        let(tokens("sentence"), zipped)).alias("token_pos", "_z"))
    return rows.select("id", "sentence_pos", "token_pos", "_z.*")


def token_features(rows: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """Identity, neighbours and shape of each row of :func:`token_neighbours` as feature strings.

    With ``vectors`` each token's word vector is attached (a small dictionary joined by
    broadcast).
    """
    from threadlens.operators.text import embed_tokens

    def shape(c):
        return F.when(c.isNull(), F.lit("none")).when(c.rlike(r"^\p{Lu}"), F.lit("cap")) \
            .when(c.rlike(r"^\p{Ll}"), F.lit("low")).otherwise(F.lit("other"))
    tok, prev, nxt = F.col("token"), F.col("prev"), F.col("next")
    feats = F.array(
        F.concat(F.lit("w="), tok), F.concat(F.lit("p="), F.coalesce(prev, F.lit("^"))),
        F.concat(F.lit("n="), F.coalesce(nxt, F.lit("$"))),
        F.concat(F.lit("pw="), F.coalesce(prev, F.lit("^")), F.lit("|"), tok),
        F.concat(F.lit("wn="), tok, F.lit("|"), F.coalesce(nxt, F.lit("$"))),
        F.concat(F.lit("s="), shape(tok)), F.concat(F.lit("ps="), shape(prev)),
        F.concat(F.lit("ns="), shape(nxt)))
    rows = rows.withColumn("_feats", feats).drop("prev", "next")
    return embed_tokens(rows, vectors) if vectors is not None else rows


def train_entity_tagger(train_rows: DataFrame, num_features: int = 1 << 18,
                        smoothing: float = 0.1) -> PipelineModel:
    """Fit a multinomial Naive Bayes token tagger on rows of :func:`token_features`.

    Features are binary hashed indicators of the token's identity, its
    neighbours and their shapes (case kept, so a lower-case phrase is not an
    entity). Naive Bayes needs one aggregation pass over the training tokens, so
    its cost grows linearly with them.
    """
    stages = [HashingTF(inputCol="_feats", outputCol="_x", numFeatures=num_features, binary=True),
              StringIndexer(inputCol="tag", outputCol="_y", stringOrderType="alphabetAsc"),
              NaiveBayes(featuresCol="_x", labelCol="_y", predictionCol="_p",
                         probabilityCol="_prob", rawPredictionCol="_raw", smoothing=smoothing)]
    fitted = Pipeline(stages=stages).fit(train_rows)
    return PipelineModel(stages=[fitted, _Labeller(fitted.stages[1].labels)])


def apply_tagger(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("id", "sentence_pos", "token_pos",
                                        F.col("prediction_label").alias("tag"))


# -- fit once, apply to batches and streams ------------------------------------------
class KeywordExtractor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Ordered keywords of a text column: normalised, stop words removed, lemmatised."""

    inputCol = Param(Params._dummy(), "inputCol", "text column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "keyword array column",
                      TypeConverters.toString)
    stopWords = Param(Params._dummy(), "stopWords", "stop words", TypeConverters.toListString)
    lemmaForms = Param(Params._dummy(), "lemmaForms", "inflected forms", TypeConverters.toListString)
    lemmaBases = Param(Params._dummy(), "lemmaBases", "base forms", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol="text_clean", outputCol="keywords", stopWords=None,
                 lemmaForms=None, lemmaBases=None):
        super().__init__()
        self._setDefault(inputCol="text_clean", outputCol="keywords", stopWords=[],
                         lemmaForms=[], lemmaBases=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        lemmas = dict(zip(self.getOrDefault("lemmaForms"), self.getOrDefault("lemmaBases")))
        expr = keyword_array(F.col(self.getOrDefault("inputCol")),
                             self.getOrDefault("stopWords"), lemmas)
        return df.withColumn(self.getOrDefault("outputCol"), expr)


class LexiconSentiment(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Lexicon label (pos, neg, neutral) of a text column."""

    inputCol = Param(Params._dummy(), "inputCol", "text column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "label column", TypeConverters.toString)
    words = Param(Params._dummy(), "words", "lexicon words", TypeConverters.toListString)
    polarities = Param(Params._dummy(), "polarities", "word polarities", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, inputCol="text_clean", outputCol="sentiment_result", words=None,
                 polarities=None):
        super().__init__()
        self._setDefault(inputCol="text_clean", outputCol="sentiment_result", words=[],
                         polarities=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        polarity = dict(zip(self.getOrDefault("words"), self.getOrDefault("polarities")))
        return df.withColumn(self.getOrDefault("outputCol"),
                             lexicon_label(F.col(self.getOrDefault("inputCol")), polarity))


def keyword_weights(num_features: int = 1 << 14) -> Pipeline:
    """TF-IDF of comments whose keywords have been extracted before."""
    return Pipeline(stages=[HashingTF(inputCol="keywords", outputCol="_tf", numFeatures=num_features),
                            IDF(inputCol="_tf", outputCol="features")])


def text_pipeline(stop_words: list[str], lemmas: dict[str, str], polarity: dict[str, int],
                  num_features: int = 1 << 14) -> Pipeline:
    """Keywords, lexicon label and keyword TF-IDF as one pipeline.

    The IDF weights are the fitted part; every stage is row-local at transform
    time, so the fitted model applies to streaming frames too.
    """
    forms = sorted(lemmas)
    words = sorted(polarity)
    return Pipeline(stages=[
        KeywordExtractor(stopWords=list(stop_words), lemmaForms=forms,
                         lemmaBases=[lemmas[f] for f in forms]),
        LexiconSentiment(words=words, polarities=[polarity[w] for w in words]),
        HashingTF(inputCol="keywords", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="features")])


def apply_text_model(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """``id, keywords, sentiment_result, features`` of a batch or streaming frame."""
    return model.transform(comments).select("id", "keywords", "sentiment_result", "features")
