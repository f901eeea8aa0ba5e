"""Corpus token statistics, computed from an exact histogram of document token lengths.

Documents are tokenized once and aggregated to a count per length. A corpus of n tokens has fewer than
sqrt(2n) + 1 distinct lengths, so the histogram is small. Its suffix sums give totals, quantiles and token
counts under any context limit without rescanning the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starmart.llm.prefix_sums import with_exclusive_prefix_sums
from starmart.llm.rows import store, sanitize_text
from starmart.llm.tasks import Columns, map_column
from starmart.llm.tokenizer import TokenizerFile

LENGTHS_PER_BAND = 64


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document token lengths.

    ``bins`` has one row per length (``n_tokens``), with its document count (``n_docs``) and the count and
    total tokens of all longer documents (``docs_longer``, ``tokens_longer``).
    """

    bins: DataFrame
    total_docs: int
    total_tokens: int

    @classmethod
    def of(
        cls, docs: DataFrame, tokenizer: TokenizerFile, *, text: str = "text"
    ) -> Self:
        """Build the histogram from untruncated texts. Null counts as empty, and duplicate rows count separately.

        Only the text column is read. Empty input gives no bins and totals of 0.
        """
        lengths = map_column(
            docs.select(sanitize_text(text)),
            "text",
            partial(_lengths, tokenizer),
            "n_tokens long",
        )
        counts = store(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
        length = col("n_tokens")
        n_docs = col("n_docs")
        band = -floor(length / LENGTHS_PER_BAND)
        bins = with_exclusive_prefix_sums(
            counts,
            [],
            [length.desc()],
            band,
            docs_longer=n_docs,
            tokens_longer=length * n_docs,
        )
        return cls(
            bins,
            *counts.agg(
                zeroifnull(F.sum(n_docs)), zeroifnull(F.sum(length * n_docs))
            ).first()
        )

    def report(self) -> DataFrame:
        """Return one row per observed length, treating that length as the context limit.

        ``quantile`` is the fraction of documents that fit, and ``truncated_tokens`` is the total after truncation.
        Up to the next observed length, each extra token of context adds ``docs_longer`` to that total.
        """
        length = col("n_tokens")
        docs_longer = col("docs_longer")
        total_docs, total_tokens = (
            lit(total).cast("long") for total in (self.total_docs, self.total_tokens)
        )
        return self.bins.withColumns(
            {
                "quantile": try_divide(total_docs - docs_longer, total_docs),
                "truncated_tokens": total_tokens
                - col("tokens_longer")
                + length * docs_longer,
                "total_docs": total_docs,
                "total_tokens": total_tokens,
            }
        )

    def quantiles(self, probabilities: Sequence[float]) -> list[int | None]:
        """Return the smallest length covering each given fraction of documents, or None if there are no documents."""
        max_docs_longer = [
            self.total_docs - ceil(Fraction(str(p)) * self.total_docs)
            for p in probabilities
        ]
        quantile_exprs = [
            F.min(when(col("docs_longer") <= limit, col("n_tokens")))
            for limit in max_docs_longer
        ]
        return list(self.bins.agg(*quantile_exprs).first()) if quantile_exprs else []

    def truncated_totals(self, limits: Sequence[int]) -> list[int]:
        """Return the total token count after truncating all documents to each context limit."""
        bin_struct = struct("n_tokens", "docs_longer", "tokens_longer")
        floor_bin_exprs = [
            F.max(when(col("n_tokens") <= limit, bin_struct)) for limit in limits
        ]
        floor_bins = self.bins.agg(*floor_bin_exprs).first() if limits else []
        suffix_sums = [
            row[1:] if row else (self.total_docs, self.total_tokens)
            for row in floor_bins
        ]
        return [
            self.total_tokens - n_tokens + limit * n_docs
            for limit, (n_docs, n_tokens) in zip(limits, suffix_sums)
        ]


def _lengths(tokenizer: TokenizerFile, texts: pa.Array) -> Columns:
    _, offsets = tokenizer.encoder().encode(texts)
    return [np.diff(offsets)]
