"""Toxicity scoring with non-negative positive-unlabelled learning (nnPU; Kiryo et al., 2017).

Reports provide confirmed toxic documents (positives), but there are no confirmed negatives, and unlabelled
text contains both classes. Given the toxic class ``prior``, the negative risk is estimated as the loss on the
unlabelled text minus ``prior`` times the loss on the positives. A flexible model drives this estimate below
zero by overfitting the positives, so training switches to gradient ascent whenever that happens.

The model is linear in binary term and stem features, with non-negative weights. A toxic passage therefore
contributes the same regardless of how much clean text surrounds it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    to_lists,
)
from starmart.llm.rows import (
    pack_passthrough,
    column,
    store,
    sanitize_text,
    unpack_passthrough,
)
from starmart.llm.tasks import Columns, map_column, map_partitions, slice_batches
from starmart.llm.words import TokenizedTexts
from starmart.operators.joins import lookup
from starmart.scratch import short_lived_scratch

# A stem is a term prefix followed by "*". It lets the model generalise to other forms of the term.
STEM_LENGTHS = (4, 5)
# Minimum log-likelihood ratio for a feature over-represented among the positives to become a candidate.
MIN_EVIDENCE = 6.0
# Fallback log-odds for every text when there are no features to train on.
UNTRAINED_BIAS = -4.0

_LABEL_COLUMNS = ("is_confirmed", "is_unlabelled")
_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first three bound driver memory usage."""

    # Maximum sample sizes. Distinct texts are sampled uniformly from all rows.
    max_confirmed: int = 5_000
    max_unlabelled: int = 20_000
    max_features: int = 4_096
    # L1 penalty per unit of weight, relative to the loss of one confirmed example.
    sparsity: float = 0.02
    steps: int = 400
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with one weight per term or stem. ``bias`` is the log-odds of a text with no matches."""

    weights: dict[str, float]
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        confirmed: DataFrame,
        prior: float,
        training: TrainingConfig = TrainingConfig(),
        *,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> Self:
        """Train with the ``docs`` whose id is in ``confirmed`` as positives and all ``docs`` as unlabelled data.

        Texts are deduplicated, so ``prior`` is the toxic fraction of distinct texts; see :func:`estimate_toxic_prior`.
        Null ids in ``confirmed`` are ignored. If there are no positives, the model scores all texts as clean.
        """
        if not 0 <= prior <= 1:
            raise ValueError(f"The prior is a share from 0 to 1, not {prior}.")
        with short_lived_scratch(docs.sparkSession):
            texts = docs.select(column(doc_id), sanitize_text(text))
            sample = store(
                _sample_training_texts(
                    texts, confirmed.select(column(doc_id)), training
                )
            )
            names = _select_features(sample, training.max_features)
            dataset = map_column(
                sample, "text", partial(_encode_features, names), "features array<int>"
            ).toArrow()
        dataset = dataset.sort_by("lot").combine_chunks()
        weights, bias = (
            _minimize_risk(dataset, len(names), prior, training)
            if names
            else ([], UNTRAINED_BIAS)
        )
        return cls(
            {name: float(weight) for name, weight in zip(names, weights) if weight > 0},
            bias,
        )

    def score(
        self,
        docs: DataFrame,
        *,
        text: str = "text",
        carry: tuple[str, ...] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``carry`` columns, a ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5) for every row.

        Duplicates are kept. The score depends only on the full text; null or empty texts get the lowest score.
        """
        return unpack_passthrough(self._scored(docs, text, carry), "score", "predicted")

    def clean(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Filter out rows predicted to be toxic, leaving all columns unchanged."""
        return unpack_passthrough(
            self._scored(docs, text, tuple(docs.columns)).filter(col("predicted") == 0)
        )

    def scores_of(self, texts: pa.Array) -> np.ndarray:
        rows, features, _ = _extract_features(texts, list(self.weights))
        weights = np.array(list(self.weights.values()), float)
        return _sigmoid(self.bias + np.bincount(rows, weights[features], len(texts)))

    def _scored(self, docs: DataFrame, text: str, carry: tuple[str, ...]) -> DataFrame:
        inputs = docs.select(pack_passthrough(carry), sanitize_text(text))
        scored = map_column(
            inputs, "text", lambda texts: [self.scores_of(texts)], "score double"
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def estimate_toxic_prior(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
) -> float:
    """Estimate the prior for :meth:`ToxicityModel.fit` as the toxic fraction of distinct labelled texts in ``docs``.

    Labels are 0 or 1. As in training, texts are deduplicated, and a text is toxic if any of its rows is labelled
    toxic. Labels with a null or unmatched id are ignored. Returns 0 if no text is labelled.
    """
    digests = docs.select(
        column(doc_id).alias("id"), xxhash64(sanitize_text(text)).alias("digest")
    )
    doc_labels = labels.groupBy(column(doc_id).alias("id")).agg(
        F.max(column(toxic)).alias("toxic")
    )
    text_labels = (
        lookup(digests, doc_labels, ["id"], "inner")
        .groupBy("digest")
        .agg(F.max("toxic").alias("toxic"))
    )
    return text_labels.agg(zeroifnull(avg("toxic"))).first()[0]


def _sample_training_texts(
    docs: DataFrame, confirmed: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample the distinct texts with the lowest hash (``lot``), flagged ``is_confirmed``, ``is_unlabelled`` or both."""
    docs = docs.toDF("id", "text").withColumn("lot", xxhash64(lit(config.seed), "text"))
    hashes = store(docs.drop("text"))

    def sample_bottom_k(df: DataFrame, k: int, label_col: str) -> DataFrame:
        # Hashes are uniform over the 64-bit range, so prefilter to about 2k candidates before sorting.
        n_texts = max(df.agg(approx_count_distinct("lot")).first()[0], 2 * k)
        candidates = df.filter(col("lot") <= (2**64 - 1) * 2 * k // n_texts - 2**63)
        return (
            candidates.select("lot")
            .distinct()
            .orderBy("lot")
            .limit(k)
            .withColumn(label_col, lit(True))
        )

    confirmed_hashes = lookup(hashes, confirmed.toDF("id").distinct(), ["id"], "semi")
    positives = sample_bottom_k(confirmed_hashes, config.max_confirmed, "is_confirmed")
    sample = positives.join(
        sample_bottom_k(hashes, config.max_unlabelled, "is_unlabelled"), "lot", "full"
    ).fillna(False)
    return docs.drop("id").join(broadcast(sample), "lot").dropDuplicates(["lot"])


def _select_features(sample: DataFrame, max_features: int) -> list[str]:
    """Select features significantly over-represented in confirmed texts, by descending log-likelihood ratio."""
    n_confirmed, n_texts = sample.agg(count_if("is_confirmed"), count("*")).first()
    if n_confirmed in (0, n_texts):
        return []
    counts = map_partitions(
        sample, _count_features, "name string, hits long, texts long"
    )
    counts = counts.groupBy("name").sum().toDF(*counts.columns)

    def llr_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    hits = col("hits")
    doc_freq = col("texts")
    positive_rate = n_confirmed / n_texts
    llr = llr_term(hits, doc_freq * positive_rate) + llr_term(
        doc_freq - hits, doc_freq * (1 - positive_rate)
    )
    candidates = counts.filter(
        (hits > 1) & (hits > doc_freq * positive_rate) & (llr >= MIN_EVIDENCE)
    )
    return [
        row.name
        for row in candidates.orderBy(llr.desc(), "name").limit(max_features).collect()
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        rows, features, names = _extract_features(batch["text"])
        hits = features[batch["is_confirmed"].to_numpy(zero_copy_only=False)[rows]]
        yield [
            names,
            *(
                np.bincount(indices, minlength=len(names))
                for indices in (hits, features)
            ),
        ]


def _encode_features(names: list[str], texts: pa.Array) -> Columns:
    rows, features, _ = _extract_features(texts, names)
    return [
        to_lists(
            features.astype(np.int32),
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
        )
    ]


def _extract_features(
    texts: pa.Array, vocabulary: list[str] | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row and feature indices of each distinct (text, feature) pair, plus the feature names."""
    words = TokenizedTexts.of(texts)
    term_lists = pc.split_pattern_regex(
        pc.utf8_lower(words.distinct), _TERM_SEPARATOR_PATTERN
    )
    terms = term_lists.flatten()
    term_word_ids = pc.list_parent_indices(term_lists).to_numpy()
    lengths = pc.utf8_length(terms).to_numpy()
    candidates = [terms.filter(lengths > 0)]
    word_ids = [term_word_ids[lengths > 0]]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terms.filter(lengths >= length), 0, length)
        candidates.append(pc.binary_join_element_wise(stems, "*", ""))
        word_ids.append(term_word_ids[lengths >= length])
    candidates = pa.concat_arrays(candidates)
    word_ids = np.concatenate(word_ids)

    names = (
        candidates.unique() if vocabulary is None else pa.array(vocabulary, pa.string())
    )
    feature_ids = pc.index_in(candidates, value_set=names).fill_null(-1).to_numpy()
    matched = np.flatnonzero(feature_ids >= 0)
    feature_ids = feature_ids[matched[np.argsort(word_ids[matched], kind="stable")]]
    feature_counts = np.bincount(word_ids[matched], minlength=len(words.distinct))

    rows, codes = np.divmod(
        _deduplicate_sorted(words.rows * len(words.distinct) + words.codes),
        max(len(words.distinct), 1),
    )
    features = feature_ids[
        concat_ranges(lengths_to_offsets(feature_counts)[codes], feature_counts[codes])
    ]
    return (
        *np.divmod(
            _deduplicate_sorted(
                np.repeat(rows, feature_counts[codes]) * len(names) + features
            ),
            max(len(names), 1),
        ),
        names,
    )


def _minimize_risk(
    dataset: pa.Table, n_features: int, prior: float, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with projected Adam and return the weights and bias.

    Uses the squared error of the score because it is bounded. With logistic loss, a single memorised example
    could offset the loss on many clean texts.
    """
    rows = get_parent_indices(get_lengths(dataset["features"]))
    features = pc.list_flatten(dataset["features"]).to_numpy()
    is_confirmed, is_unlabelled = (
        dataset[label_col].to_numpy() for label_col in _LABEL_COLUMNS
    )
    # Sample weights for the positive risk (false negatives) and the negative risk (false positives).
    pos_weights = prior * is_confirmed / is_confirmed.sum()
    neg_weights = is_unlabelled / is_unlabelled.sum() - pos_weights
    l1_penalty = np.append(np.full(n_features, config.sparsity * pos_weights.max()), 0)

    params = np.append(
        np.zeros(n_features), np.log(prior + 1e-6) - np.log(1 - prior + 1e-6)
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        scores = _sigmoid(
            params[-1] + np.bincount(rows, params[features], len(dataset))
        )
        neg_risk = neg_weights @ scores**2
        errors = (
            pos_weights * (scores - 1) + neg_weights * scores
            if neg_risk >= 0
            else -neg_weights * scores
        )
        logit_grads = 2 * errors * scores * (1 - scores)
        gradient = (
            np.append(
                np.bincount(features, logit_grads[rows], n_features), logit_grads.sum()
            )
            + l1_penalty
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        step_size = (
            config.learning_rate
            * (1 - step / config.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
