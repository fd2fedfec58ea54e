"""Document rates with which a corpus's token totals meet target weights.

A document belongs to several domains, each to a part. A classifier, fitted on
a table of labelled documents, says how likely the text is sound, of low
quality, or toxic; the sound part belongs to the text's language. A rate for
each document, how often it should be in the mix, is then fitted by projected
gradient descent on the squared gap between each domain's expected share of
tokens and its target, relative to the share it has. All documents start at
one; a step moves each by the gaps of its own domains, and no rate goes below
zero. So a rate follows from the document's domains and the gaps of the steps,
of which the driver sees one row a step.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from review_analytics.workdir import stored

#: Languages of the mix and their weights; toxic text and text of low quality have none.
WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
#: Labelled documents that the classifier learns from, about, and words that it knows.
LABELLED_DOCS, VOCABULARY = 20_000, 2_000
#: The steps end when one moves no domain by more than this part of all tokens, or after so many.
SETTLED, MOST_STEPS = 1e-4, 40

#: Words and runs of signs, which are parted from the word before.
PARTS = r"\s+|(?<=\p{L})(?=[^\p{L}\s])"
STEM_LETTERS = 5
SOUND, LOW, TOXIC = 0, 1, 2


def _words(text: Column) -> Column:
    """The text's words in lower case, cut to their stems: inflected forms then count together."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), PARTS)
    return F.transform(words, lambda word: F.substring(word, 1, STEM_LETTERS))


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PipelineModel | None:
    """A model of the classes ``SOUND``, ``LOW`` and ``TOXIC`` from labelled documents; None if all have one class.

    It learns from all labelled documents, or from about ``LABELLED_DOCS`` of
    them, chosen by a hash of their id.
    """
    known = labels.where("quality IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col(id_col).alias("__id")).agg(
        F.max(F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, LOW).otherwise(SOUND)).cast("double").alias("label")
    )
    every = ceil(max(known.count(), 1) / LABELLED_DOCS)
    chosen = known.where(F.pmod(F.xxhash64("__id"), F.lit(every)) == 0)
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text")).where(F.pmod(F.xxhash64("__id"), F.lit(every)) == 0)
    sample = stored(texts.join(chosen, "__id").select("label", F.array_distinct(_words(F.col("text"))).alias("words")), "labelled-texts")
    classes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(classes) < 2:
        return None
    total = sum(classes.values())
    seen = sample.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.when(F.col("label") == c, 1)).alias(f"n{int(c)}") for c in classes]
    )
    # How far each class's share of the documents with the word is from its share of all, in standard deviations.
    surprise = F.greatest(F.lit(0.0), *[
        F.abs(F.col(f"n{int(c)}") - F.col("n") * (n / total)) / F.sqrt(F.col("n") * (n / total) + 1) for c, n in classes.items()
    ])
    words = [r["word"] for r in seen.orderBy(F.desc(surprise), "word").limit(VOCABULARY).collect()]
    vectors = CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="features", minTF=1.0).setBinary(True)
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60).fit(vectors.transform(sample))
    return PipelineModel([vectors, model])


def with_domains(docs: DataFrame, classifier: PipelineModel | None, domains: list[str], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with the number of its words, ``__tokens``, and its part in each domain, ``__domains``."""
    language = F.coalesce(F.col(lang_col), F.lit(""))
    if classifier is None:
        placed = docs.select(*docs.columns, F.array(F.lit(1.0)).alias("__classes"), _words(F.col(text_col)).alias("__words"))
    else:
        # The model's columns must not meet those of the documents.
        packed = docs.select(F.struct(*docs.columns).alias("__row"), _words(F.col(text_col)).alias("words"))
        placed = classifier.transform(packed).select("__row.*", vector_to_array("probability").alias("__classes"), F.col("words").alias("__words"))
    def part(k: int) -> Column:
        return F.coalesce(F.get("__classes", F.lit(k)), F.lit(0.0))

    named = [F.when(language == d, part(SOUND)).otherwise(0.0) for d in domains]
    other = F.when(language.isin(domains), 0.0).otherwise(part(SOUND))
    return placed.select(
        *docs.columns, F.size("__words").cast("double").alias("__tokens"), F.array(*named, other, part(LOW), part(TOXIC)).alias("__domains")
    )


def rate(steps: list[list[float]]) -> Column:
    """A document's rate after the given steps."""
    if not steps:
        return F.lit(1.0)

    def move(value: Column, step: Column) -> Column:
        pushed = F.zip_with("__domains", step, lambda part, gap: part * gap)
        return F.greatest(F.lit(0.0), value - F.aggregate(pushed, F.lit(0.0), lambda total, x: total + x))

    return F.aggregate(F.array(*[F.array(*map(F.lit, step)) for step in steps]), F.lit(1.0), move)


def fit_steps(placed: DataFrame, weights: dict[str, float]) -> list[list[float]]:
    """Gradient steps after which the expected token totals of ``placed`` meet the weights.

    Sound text in other languages keeps its share of the tokens; the languages
    with a weight divide the rest. A domain without any tokens is left out.
    """
    size = len(weights) + 3

    def shares(rates: Column) -> list[float]:
        sums = [F.sum(F.col("__tokens") * F.col("__domains")[d] * rates) for d in range(size)]
        row = placed.agg(F.sum("__tokens"), *sums).first()
        return [(x or 0.0) / (row[0] or 1.0) for x in row[1:]]

    start = shares(F.lit(1.0))
    there = {d: w for (d, w), s in zip(weights.items(), start) if s > 0}
    left = (1 - start[len(weights)]) / (sum(there.values()) or 1.0)
    targets = [there.get(d, 0.0) * left for d in weights] + [start[len(weights)], 0.0, 0.0]
    steps: list[list[float]] = []
    before, now = targets, start
    while len(steps) < MOST_STEPS and max(abs(a - b) for a, b in zip(now, before)) > SETTLED:
        steps.append([(a - b) / s if s > 0 else 0.0 for a, b, s in zip(now, targets, start)])
        before, now = now, shares(rate(steps))
    return steps


def fit_mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float], id_col: str, text_col: str, lang_col: str, keep: list[str]) -> tuple[Column, DataFrame]:
    """The rate's expression, and the columns ``keep`` of ``docs`` with the domains that it needs.

    The classified documents are written once: every step reads them, and so
    does the result.
    """
    classifier = fit_classifier(docs, labels, id_col, text_col)
    placed = with_domains(docs, classifier, list(weights), text_col, lang_col)
    placed = stored(placed.select(*keep, "__tokens", "__domains"), "document-domains")
    return rate(fit_steps(placed, weights)), placed


def document_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``<id_col>, n_tokens, domains, rate`` of every document.

    ``domains`` maps each language with a weight, ``other``, ``low_quality``
    and ``toxic`` to the document's part in it. A null text counts as empty
    and a null language as another one; labels with a null are ignored, and of
    several for one document the worst counts.
    """
    weights = weights or WEIGHTS
    fitted, placed = fit_mix(docs.select(id_col, text_col, lang_col), labels, weights, id_col, text_col, lang_col, [id_col])
    names = F.array(*map(F.lit, [*weights, "other", "low_quality", "toxic"]))
    return placed.select(
        id_col, F.col("__tokens").cast("bigint").alias("n_tokens"), F.map_from_arrays(names, "__domains").alias("domains"), fitted.alias("rate")
    )


def mixed(docs: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most_unwanted: float = 0.5) -> DataFrame:
    """``docs`` with a column ``rate``, without those of which more than the part ``most_unwanted`` is toxic or of low quality.

    All others stay, however low the rate that their language's weight gives them.
    """
    rest = docs.drop("rate")
    fitted, placed = fit_mix(rest, labels, weights or WEIGHTS, id_col, text_col, lang_col, rest.columns)
    unwanted = F.element_at("__domains", -1) + F.element_at("__domains", -2)
    return placed.where(unwanted <= most_unwanted).select(*rest.columns, fitted.alias("rate"))
