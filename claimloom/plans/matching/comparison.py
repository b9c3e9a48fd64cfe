"""Weighted field-by-field comparison of standardised organisation records.

In a record pair, left-side columns keep their names and right-side columns are prefixed with `other_`.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    greatest,
    lit,
    struct,
    substring,
    transform,
)

from claimloom.functions import similarity
from claimloom.functions.columns import alias_columns
from claimloom.functions.signatures import EditSignatures, TokenSetSignatures
from claimloom.operators.pairs import CandidateSearch, build_probes
from claimloom.operators.signature_join import SignatureFilter

SEGMENT_WIDTHS = (2, 3, 5)
SIGNATURE_TILE_ROWS = 4096


def alias_right_side(df: DataFrame, *exclude: str) -> DataFrame:
    """Prefix all columns except those in `exclude` with `other_`, for use as the right side of a pair."""
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in exclude}
    )


@dataclass(frozen=True)
class EditComparison:
    """Compares fields by edit similarity, from 0 to 1."""

    weights: Mapping[str, float]

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select("*", *map(similarity.character_profile, self.weights))

    @staticmethod
    def field_score(field: str) -> Column:
        return similarity.edit_similarity(field, f"other_{field}")

    @staticmethod
    def field_bound(field: str) -> Column:
        return similarity.edit_similarity_at_most(field, f"other_{field}")

    def score(self) -> Column:
        return _weighted_sum(self.weights, self.field_score)

    def search(self, min_score: Column) -> CandidateSearch:
        """Build a candidate search for pairs that score at least `min_score`.

        One edit changes at most two bigrams, so missing all of a field's bigrams costs at least half its weight.
        One edit changes at most one segment and may lengthen the string, but only as far as the budget allows.
        Wider segments are more selective, but are only sufficient when the budget is small.
        """
        budget = sum(self.weights.values()) - min_score

        def build_bigram_probes(field: str, weight: float) -> Column:
            return _build_tagged_probes(
                similarity.grams(field, 2), field, weight / 2 / (F.length(field) + 1)
            )

        def build_segment_probes(field: str, weight: float, width: int) -> Column:
            length = greatest(F.length(field), lit(1))
            loss = greatest(
                (weight - budget) / length, weight / (length + ceil(length / width))
            )
            return _build_tagged_probes(similarity.segments(field, width), field, loss)

        probe_builders = build_bigram_probes, *(
            partial(build_segment_probes, width=width) for width in SEGMENT_WIDTHS
        )
        tokens = [
            _prefix_tokens(similarity.grams(f"other_{field}", width), field)
            for field in self.weights
            for width in SEGMENT_WIDTHS
        ]
        return CandidateSearch(
            probes=[
                concat(*starmap(builder, self.weights.items()))
                for builder in probe_builders
            ],
            tokens=concat(*tokens),
            budget=budget,
            keep=self._reaches(min_score - similarity.TOLERANCE),
            signature=SignatureFilter(
                EditSignatures, self.weights, min_score, SIGNATURE_TILE_ROWS
            ),
        )

    def _reaches(self, min_score: Column) -> Column:
        """Build a predicate that checks whether a pair scores at least `min_score`.

        Upper bounds are replaced with exact scores one field at a time, in reverse order, so evaluation
        short-circuits as soon as the weighted sum falls below `min_score`.
        """
        upper_bounds = {field: self.field_bound(field) for field in self.weights}
        predicate = _weighted_sum(self.weights, upper_bounds.get) >= min_score
        for field in reversed(list(self.weights)):
            upper_bounds[field] = self.field_score(field)
            predicate &= _weighted_sum(self.weights, upper_bounds.get) >= min_score
        return predicate


@dataclass(frozen=True)
class TokenSetComparison:
    """Compares fields by token-set score, from 0 to 100."""

    weights: Mapping[str, float]

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select("*", *map(similarity.word_profile, self.weights))

    @staticmethod
    def field_score(field: str) -> Column:
        return similarity.token_set_score(field, f"other_{field}")

    def score(self) -> Column:
        return _weighted_sum(self.weights, self.field_score)

    def may_reach(self, min_score: Column) -> Column:
        """Check whether the score's upper bounds meet `min_score`, evaluating the cheaper bound first."""

        def bound_meets_threshold(compare_words: bool) -> Column:
            def upper_bound(field: str) -> Column:
                return similarity.token_set_score_at_most(
                    field, f"other_{field}", compare_words
                )

            return (
                _weighted_sum(self.weights, upper_bound)
                >= min_score - similarity.TOLERANCE
            )

        return bound_meets_threshold(compare_words=False) & bound_meets_threshold(
            compare_words=True
        )

    def search(self, min_score: Column, floor: float) -> CandidateSearch:
        """Build a candidate search for pairs that may reach `min_score`, which must be at least `floor`.

        Per-word bigrams and trigrams do not depend on word order. Each character appears in two bigrams and three
        trigrams, so missing all of a field's bigrams or trigrams costs at least 1/4 or 1/6 of its score,
        respectively. The exception is a right string contained in the left one. In that case only a small fraction
        of the right words can be missing from the left, so they serve as anchors and every left word is probed.
        """
        max_score = 100 * sum(self.weights.values())
        probes_by_width = {2: [], 3: []}
        tokens = []
        anchors = []
        for field, weight in self.weights.items():
            min_similarity = max(1 - (max_score - floor) / (100 * weight), 0)
            anchors.append(
                _word_anchors(
                    f"other_{field}",
                    f"{field}=",
                    share=1 - min_similarity / (2 - min_similarity),
                )
            )
            for width, probes in probes_by_width.items():
                loss = 50 * weight / width / (col(f"{field}_length") + 1)
                probes.append(
                    _build_tagged_probes(col(f"{field}_words"), f"{field}=", lit(0.0))
                )
                probes.append(
                    _build_tagged_probes(_word_ngrams(field, width), field, loss)
                )
                tokens.append(
                    _prefix_tokens(_word_ngrams(f"other_{field}", width), field)
                )
        return CandidateSearch(
            probes=[concat(*probes) for probes in probes_by_width.values()],
            tokens=concat(*tokens),
            budget=max_score - min_score,
            keep=self.may_reach(min_score),
            anchors=anchors,
            signature=SignatureFilter(
                TokenSetSignatures, self.weights, min_score, SIGNATURE_TILE_ROWS
            ),
        )


def _word_ngrams(field: str, width: int) -> Column:
    """Return a profiled field's character n-grams that lie within one word and at most one space on each side."""
    ngrams = similarity.grams(array_join(f"{field}_words", " "), width)
    return F.filter(ngrams, lambda ngram: ~substring(ngram, 2, width - 2).contains(" "))


def _word_anchors(field: str, tag: str, share: float) -> Column:
    """Return a (token, loss) anchor for each word of a profiled field.

    The losses of a set of words sum to more than 1 when those words exceed `share` of the field's length.
    """
    length_budget = share * col(f"{field}_length") + 1

    def build_anchor(word: Column) -> Column:
        return struct(
            alias_columns(
                token=concat(lit(tag), word), loss=(F.length(word) + 1) / length_budget
            )
        )

    return transform(f"{field}_words", build_anchor)


def _weighted_sum(
    weights: Mapping[str, float], score_fn: Callable[[str], Column]
) -> Column:
    first, *rest = (weight * score_fn(field) for field, weight in weights.items())
    return sum(rest, first)


def _prefix_tokens(tokens: Column, tag: str) -> Column:
    return transform(tokens, lambda token: concat(lit(tag), token))


def _build_tagged_probes(tokens: Column, tag: str, loss: Column) -> Column:
    return build_probes(_prefix_tokens(tokens, tag), loss)
