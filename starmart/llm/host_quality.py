"""Document-level and host-level quality filtering.

Documents that are too short or too repetitive are rejected individually. The other rules are too noisy
for single documents but useful in aggregate: if most of a host's documents fail a rule, the rest are
suspect too. Each host's failure rate is first shrunk towards the mean across hosts using a fitted beta
prior, so that a small host is not rejected for a few bad documents.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_samp,
)

from starmart.llm.arrays import from_binary
from starmart.llm.rows import (
    pack_passthrough,
    column,
    store,
    sanitize_text,
    unpack_passthrough,
)
from starmart.llm.tasks import Columns, map_column
from starmart.llm.words import TokenizedTexts
from starmart.operators.joins import lookup

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"

# Keep the prior at least as strong as a uniform prior, and finite when all hosts have similar rates.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 10_000.0

_BYTES = np.arange(256)
_IS_SYMBOL = np.isin(_BYTES, list(SYMBOLS))
_IS_SPACE_OR_CONTINUATION_BYTE = np.isin(_BYTES, list(WHITE_SPACE)) | (
    _BYTES & 0xC0 == 0x80
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. A value equal to a threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # The next three thresholds only affect the host's failure rate.
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 5
    mean_word_length: tuple[int, int] = (3, 10)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words = col("n_words")
        return (
            self.base_failed()
            | (100 * col("n_symbols") > self.max_symbols_per_100_words * n_words)
            | (100 * col("n_dup_lines") > self.max_dup_lines_per_100_words * n_words)
            | ~col("word_chars").between(
                *(length * n_words for length in self.mean_word_length)
            )
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, defined by its mean and its strength (a pseudo-count of documents)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts_df: DataFrame) -> Self:
        """Fit the prior to host failure rates by the method of moments, correcting for sampling variance by host size.

        Hosts are weighted equally, so that one very large host cannot dominate the prior.
        """
        failure_rate = col("n_failed") / col("n_docs")
        mean, variance, mean_inverse_size = hosts_df.agg(
            avg(failure_rate), var_samp(failure_rate), avg(1 / col("n_docs"))
        ).first()
        if not variance or mean_inverse_size == 1:
            return cls(mean or 0.0, MAX_PRIOR_STRENGTH)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
        return cls(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))

    def shrunk_rate(self) -> Column:
        return (col("n_failed") + self.mean * self.strength) / (
            col("n_docs") + self.strength
        )


@dataclass(frozen=True)
class QualityResults:
    """Quality filtering results for the documents and hosts of a corpus."""

    rules: QualityThresholds
    prior: BetaPrior
    _hosts: DataFrame
    # The input with all its columns, and the materialized metrics with only the passthrough columns.
    _rows: DataFrame
    _measured: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        rules: QualityThresholds = QualityThresholds(),
        *,
        host: Column | str = "source",
        text: str = "text",
        carry: tuple[str, ...] = ("doc_id",),
    ) -> Self:
        """Compute metrics on each full text, then evaluate each document and its ``host`` against ``rules``.

        A host is rejected if its shrunk rate exceeds both the threshold and the prior mean, so a corpus with a
        single host, or equally bad hosts, loses only the documents that fail individually. Null or empty
        texts have all-zero metrics and fail as too short. Rows without a host get only the document-level
        checks. Duplicate rows are counted and evaluated separately, and empty input gives empty results.
        """
        host = column(host) if isinstance(host, str) else host
        input_columns = (host.cast("string").alias("host"), sanitize_text(text))
        metrics_df = store(
            _with_quality_metrics(docs.select(pack_passthrough(carry), *input_columns))
        )

        aggregations = (
            count("*").alias("n_docs"),
            count_if(rules.any_failed()).alias("n_failed"),
        )
        hosts_df = store(
            metrics_df.filter(isnotnull("host")).groupBy("host").agg(*aggregations)
        )
        prior = BetaPrior.fit(hosts_df)
        # The tolerance prevents floating-point error from rejecting a host whose rate equals the mean.
        is_kept = (
            prior.shrunk_rate() <= max(rules.max_host_failure_rate, prior.mean) + 1e-12
        )
        hosts_df = hosts_df.withColumns(
            {"host_rate": prior.shrunk_rate(), "host_kept": is_kept}
        )
        return cls(
            rules,
            prior,
            hosts_df,
            docs.select(pack_passthrough(docs.columns), *input_columns),
            metrics_df,
        )

    def hosts(self) -> DataFrame:
        """Return one row per ``host`` with ``n_docs``, ``n_failed``, the shrunk ``host_rate`` and ``host_kept``."""
        return self._hosts

    def documents(self) -> DataFrame:
        """Return each row's passthrough columns, metrics, ``base_failed``, ``kept``, ``host_rate`` and ``host_kept``."""
        return unpack_passthrough(
            self._judged(self._measured),
            *QUALITY_METRICS,
            "base_failed",
            "kept",
            "host_rate",
            "host_kept",
        )

    def kept(self) -> DataFrame:
        """Return the passing rows with all columns unchanged. Recomputes metrics to avoid materializing full rows."""
        return unpack_passthrough(
            self._judged(_with_quality_metrics(self._rows)).filter("kept")
        )

    def _judged(self, metrics_df: DataFrame) -> DataFrame:
        joined_df = lookup(
            metrics_df, self._hosts.select("host", "host_rate", "host_kept"), ["host"]
        )
        base_failed = self.rules.base_failed()
        return joined_df.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & coalesce("host_kept", lit(True)),
            }
        )


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase hostname without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def measure(texts: pa.Array) -> Columns:
    """Compute the ``QUALITY_METRICS`` for each text.

    In order, these count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an
    earlier line, and words covered by a trigram that occurs more than once in the text.
    """
    words, (data, offsets) = TokenizedTexts.of(texts), from_binary(texts)

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))

    word_chars = np.diff(offsets) - count_bytes(_IS_SPACE_OR_CONTINUATION_BYTE)
    return [
        words.counts,
        word_chars,
        count_bytes(_IS_SYMBOL),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    return map_column(
        df, "text", measure, ", ".join(f"{name} long" for name in QUALITY_METRICS)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    row_indices = pc.list_parent_indices(lines_per_text).filter(is_non_blank).to_numpy()
    keys = np.sort(
        row_indices * len(lines)
        + lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(row_indices[1:][keys[1:] == keys[:-1]], minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.rows[2:] == words.rows[:-2])
    vocab_size = len(words.distinct)
    # Assign trigram ids in two steps, since a key combining the row index and three word codes could overflow 64 bits.
    bigram_ids = _factorize(
        (words.rows[starts] * vocab_size + words.codes[starts]) * vocab_size
        + words.codes[starts + 1]
    )
    trigram_ids = _factorize(bigram_ids * vocab_size + words.codes[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(words.rows[is_covered], minlength=len(words.counts))


def _factorize(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]
