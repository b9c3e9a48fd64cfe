"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1999) over byte n-grams.

Byte-level models need no vocabulary or out-of-vocabulary handling, and work the same way for every script.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from claimloom.functions.columns import alias_columns
from claimloom.llm.byte_ngrams import (
    count_ngrams,
    compute_log_probabilities,
    build_lookup_entries,
)
from claimloom.llm.hash_arrays import MAX_BROADCAST_ENTRIES, HashTable, Lookup
from claimloom.operators.joins import join_dimension
from claimloom.operators.staging import temporary_stage


@dataclass(frozen=True)
class KneserNeyModel:
    table: HashTable
    order: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace `log_probability`, the natural log of the text's probability under the model for its `lang`.

        The end of a text counts as one extra byte, and null text is treated as empty. Languages not seen in
        training use a uniform distribution over bytes. No rows are dropped.
        """
        order = self.order

        def score_texts(texts: pa.Array, model_id: int, lookup: Lookup) -> pa.Array:
            return pa.array(
                compute_log_probabilities(
                    texts, model_id, lookup, order, interpolate=True
                )
            )

        return self.table.score(
            documents, "log_probability", score_texts, "double", xxhash64("lang")
        )


def train_kneser_ney(
    documents: DataFrame,
    order: int = 5,
    min_count: int = 2,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> KneserNeyModel:
    """Train one model per `lang` from the counts of n-grams of up to `order` bytes.

    N-grams seen fewer than `min_count` times are pruned, and their probability mass goes to the lower-order model.
    With the default, n-grams that occur only once cannot inflate a document's score when scoring the training corpus.
    A null `lang` is a separate language, null text is treated as empty, and duplicate rows are each counted.
    """
    ngram_counts = count_ngrams(documents, order, xxhash64("lang")).drop("shorter")
    with temporary_stage(ngram_counts) as ngrams, temporary_stage(
        _estimate_discounts(ngrams)
    ) as discounts:
        discount = element_at("discounts", least("count", lit(3)).cast("int"))
        discounted_count = when(col("seen") >= min_count, col("count") - discount)
        context_total = F.sum("count").over(Window.partitionBy("model", "context"))
        estimates = join_dimension(ngrams, discounts, ["model", "length"]).withColumn(
            "probability", discounted_count / context_total
        )
        retained_ngrams = estimates.select(
            "model", "gram", "context", "probability"
        ).filter("probability IS NOT NULL")
        with temporary_stage(retained_ngrams) as retained_ngrams:
            backoff_weights = retained_ngrams.groupBy("model", "context").agg(
                (1 - F.sum("probability")).alias("weight")
            )
            return KneserNeyModel(
                HashTable.store(
                    build_lookup_entries(retained_ngrams, backoff_weights),
                    max_broadcast_entries,
                ),
                order,
            )


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate discounts for counts of 1, 2 and 3+ per model and length, falling back to count / 2 on sparse data."""
    count_of_counts = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    base_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = []
    for count in (1, 2, 3):
        estimate = count - (count + 1) * base_discount * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        discounts.append(
            when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)
        )
    return ngrams.groupBy("model", "length").agg(
        *alias_columns(discounts=array(*discounts))
    )
