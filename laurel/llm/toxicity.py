"""Toxicity scoring with a string-kernel support vector machine (see `string_kernel`), trained on labelled sentences.

Each sentence is a bag of words, as in Andrews et al., "Support vector machines for multiple-instance learning" (2002):
every word of a clean sentence must be classified as clean, and at least one word of a toxic sentence as toxic. A text
is scored by its highest-margin words (see `pooling`). Scores depend only on the text; there is no built-in word list.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.arrays import RaggedArray, chunks, slice_texts
from laurel.llm.pooling import (
    PRIOR_WEIGHTS,
    build_pooling_features,
    fit_weights,
    predict_scores,
)
from laurel.llm.rows import text_or_empty
from laurel.llm.sentences import split_sentences
from laurel.llm.string_kernel import (
    KernelMachine,
    Landmarks,
    SubsequenceKernel,
    WordScorer,
)
from laurel.scratch import drop_staged, stage
from laurel.session import task_count

# A cue is a word, or a stem of this length, that occurs almost only in toxic documents (clean count smoothed by +1).
_STEM_LETTERS = 5
_CUE_STRENGTH = 0.8
_CUES_PER_DOCUMENT = 6


class ToxicityModel(NamedTuple):
    """A kernel ``machine`` that computes word margins, and ``pooling`` weights that combine them into a text score."""

    machine: KernelMachine
    pooling: tuple[float, ...] = PRIOR_WEIGHTS


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, **fit_kwargs
) -> ToxicityModel:
    """Train on a hash-based sample of up to ``max_documents``, using ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    Null ids and labels are ignored, and documents with conflicting labels count as toxic. ``fit_kwargs`` is passed
    to `fit_sentences`. The pooling weights are then fitted on the sample's distinct texts.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    labelled_docs = stage(
        _deduplicate_texts(
            docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        )
    )
    sentences = label_sentences(labelled_docs)
    machine = fit_sentences(sentences, **fit_kwargs).machine
    model = ToxicityModel(machine, _fit_pooling(labelled_docs, machine))
    drop_staged(labelled_docs, sentences)
    return model


def label_sentences(labelled_docs: DataFrame) -> DataFrame:
    """Split documents with ``text`` and ``toxic`` into distinct labelled sentences with the same columns.

    Every sentence of a clean document is labelled clean. In a toxic document, only sentences containing a cue are
    labelled toxic, and the rest are dropped. A cue must rank among the strongest in at least one document;
    otherwise every rare word in a heavily duplicated toxic document would qualify.
    """
    sentences = stage(
        _explode_sentences(
            _deduplicate_texts(labelled_docs).withColumn("doc", F.xxhash64("text"))
        )
    )

    def build_cue_candidates(word: Column, index: Column) -> Column:
        stem = F.concat(F.left(word, F.lit(_STEM_LETTERS)), F.lit("-"))
        previous_word = F.get("words", index - 1)
        return F.array(
            *[
                F.struct(cue.alias("cue"), previous_word.alias("after"))
                for cue in (word, stem)
            ]
        )

    occurrences = sentences.select(
        "doc",
        "toxic",
        "words",
        F.inline(F.flatten(F.transform("words", build_cue_candidates))),
    )
    # Near-duplicates repeat a word in the same context, so they count as a single toxic occurrence.
    contexts = occurrences.groupBy("cue", "doc", "toxic").agg(
        F.min(F.xxhash64("after")).alias("setting")
    )
    cue_stats = contexts.groupBy("cue").agg(
        F.count_distinct(F.when(F.col("toxic") == 1, F.col("setting"))).alias("toxic"),
        F.sum(1 - F.col("toxic")).alias("clean"),
    )
    strength = (F.col("toxic") / (F.col("toxic") + F.col("clean") + 1)).alias(
        "strength"
    )
    cue_stats = stage(
        cue_stats.select("cue", strength).where(F.col("strength") >= _CUE_STRENGTH)
    )
    cue_matches = occurrences.where(F.col("toxic") == 1).join(cue_stats, "cue")
    top_cues = F.slice(
        F.sort_array(F.collect_set(F.struct("strength", "cue")), asc=False)["cue"],
        1,
        _CUES_PER_DOCUMENT,
    )
    selected_cues = cue_matches.groupBy("doc").agg(F.explode(top_cues).alias("cue"))
    toxic_sentences = cue_matches.join(
        selected_cues.select("cue").distinct(), "cue", "semi"
    )
    labelled_sentences = toxic_sentences.select("words", "toxic").union(
        sentences.where(F.col("toxic") == 0).select("words", "toxic")
    )
    result = stage(
        labelled_sentences.groupBy(F.array_join("words", " ").alias("text")).agg(
            F.min("toxic").alias("toxic")
        )
    )
    drop_staged(sentences, cue_stats)
    return result


def fit_sentences(
    sentences: DataFrame,
    max_sentences: int = 10_000,
    n_landmarks: int = 384,
    cost: float = 10.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Fit a model on sentences with ``text`` and ``toxic``, using at most ``max_sentences`` per label in each pass.

    The first pass uses a hash-based sample. The second applies hard negative mining: it replaces half of the clean
    sample with the highest-scoring of all clean sentences. Without toxic sentences, the model predicts every text
    as clean. The returned model scores a text by its highest-margin word.
    """
    sentences = sentences.select(
        F.make_valid_utf8(text_or_empty()).alias("text"), "toxic"
    )
    toxic_sentences, clean_sentences = (
        sentences.where(F.col("toxic").cast("int") == label).select("text")
        for label in (1, 0)
    )

    def collect_top_sentences(
        df: DataFrame, sort_key: Column, limit: int
    ) -> list[list[str]]:
        top_texts = df.orderBy(sort_key, "text").limit(limit).select("text")
        return _explode_sentences(top_texts).limit(limit).toArrow()["words"].to_pylist()

    positives, negatives = (
        collect_top_sentences(df, F.xxhash64("text"), max_sentences)
        for df in (toxic_sentences, clean_sentences)
    )
    if not positives:
        return ToxicityModel(KernelMachine(kernel, (), np.zeros(0), -1.0))
    model = ToxicityModel(
        _fit_kernel_machine(positives, negatives, n_landmarks, cost, kernel)
    )
    scored = score_toxicity(
        clean_sentences.repartition(task_count(sentences.sparkSession), "text"), model
    )
    hard_negatives = collect_top_sentences(scored, F.desc("score"), max_sentences // 2)
    negatives = hard_negatives + negatives[: max_sentences - len(hard_negatives)]
    return ToxicityModel(
        _fit_kernel_machine(positives, negatives, n_landmarks, cost, kernel)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, computed over all sentences of the text) and ``predicted`` (1 if ``score >= 0.5``).

    Texts that are null or have no letters get the lowest score, the same as words with no similarity to any landmark.
    """
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(
        WordScorer(model.machine)
    )

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                predict_scores(
                    _extract_features(texts, broadcast_scorer.value), model.pooling
                )
            )

    scored = docs.withColumn("score", score(F.make_valid_utf8(text_or_empty())))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _deduplicate_texts(labelled_docs: DataFrame) -> DataFrame:
    return labelled_docs.groupBy(F.make_valid_utf8(text_or_empty()).alias("text")).agg(
        F.max("toxic").alias("toxic")
    )


def _extract_features(texts: pa.Array, scorer: WordScorer) -> np.ndarray:
    features = np.empty((len(texts), len(PRIOR_WEIGHTS)))
    for text_slice in slice_texts(texts):
        rows, word_ids, words = split_sentences(texts[text_slice])
        margins = scorer.margins(words)[word_ids.values]
        text_indices = np.repeat(rows, word_ids.lengths)
        features[text_slice] = build_pooling_features(
            margins,
            text_indices,
            text_slice.stop - text_slice.start,
            scorer.machine.bias,
        )
    return features


def _fit_pooling(labelled_docs: DataFrame, machine: KernelMachine) -> tuple[float, ...]:
    broadcast_scorer = labelled_docs.sparkSession.sparkContext.broadcast(
        WordScorer(machine)
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.record_batch(
                {
                    "row": _extract_features(
                        batch["text"], broadcast_scorer.value
                    ).tolist(),
                    "toxic": batch["toxic"],
                }
            )

    training_data = labelled_docs.mapInArrow(
        featurize_batches, "row array<double>, toxic int"
    ).toArrow()
    broadcast_scorer.destroy()
    return fit_weights(
        np.array(training_data["row"].to_pylist()), training_data["toxic"].to_numpy()
    )


def _explode_sentences(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per sentence, replacing it with a ``words`` array."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows, word_ids, words = split_sentences(batch["text"])
            words_by_sentence = RaggedArray(
                pa.array(words, pa.string()).take(word_ids.values), word_ids.offsets
            )
            passthrough_columns = {
                name: batch[name].take(rows)
                for name in batch.column_names
                if name != "text"
            }
            yield pa.record_batch(
                {**passthrough_columns, "words": words_by_sentence.to_arrow()}
            )

    return texts.mapInArrow(
        split_batches,
        texts.withColumn("words", F.split("text", " "))
        .drop("text")
        .schema.toNullable(),
    )


def _fit_kernel_machine(
    positives: list[list[str]],
    negatives: list[list[str]],
    n_landmarks: int,
    cost: float,
    kernel: SubsequenceKernel,
) -> KernelMachine:
    """Fit the SVM, representing each toxic sentence by its most discriminative word (its witness).

    The landmarks are the most frequent witnesses and the clean words most similar to them.
    """
    toxic_counts, clean_counts = (
        Counter(word for sentence in sentences for word in dict.fromkeys(sentence))
        for sentences in (positives, negatives)
    )
    toxic_stem_counts, clean_stem_counts = (
        Counter(word[:_STEM_LETTERS] for word in counts.elements())
        for counts in (toxic_counts, clean_counts)
    )

    def score_word(word: str) -> float:
        stem = word[:_STEM_LETTERS]
        return toxic_counts[word] / (clean_counts[word] + 1) + toxic_stem_counts[
            stem
        ] / (clean_stem_counts[stem] + 1)

    witnesses = Counter(max(sentence, key=score_word) for sentence in positives)
    landmarks = [word for word, _ in witnesses.most_common(n_landmarks // 2)]
    clean_candidates = sorted(clean_counts.keys() - landmarks)
    similarity = Landmarks(kernel, landmarks).project(
        clean_candidates, np.ones(len(landmarks))
    )
    landmarks += [
        clean_candidates[index]
        for index in np.argsort(-similarity, kind="stable")[
            : n_landmarks - len(landmarks)
        ]
    ]

    costs = [
        {word: cost * count for word, count in counts.items()}
        for counts in (witnesses + _generate_obfuscated_words(witnesses), clean_counts)
    ]
    return KernelMachine.fit(kernel, landmarks, *costs)


def _generate_obfuscated_words(word_counts: Counter) -> Counter:
    """Insert a random letter into each repeat occurrence of a word, to make the model robust to such obfuscation."""
    rng = random.Random(0)
    alphabet = sorted(set("".join(word_counts)))
    insertion_points = [
        (word, rng.randint(1, max(len(word) - 1, 1)))
        for word in (word_counts - Counter(word_counts.keys())).elements()
    ]
    return Counter(
        word[:index] + rng.choice(alphabet) + word[index:]
        for word, index in insertion_points
    )
