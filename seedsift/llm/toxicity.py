"""Score documents for toxicity by matching clauses against a weighted finite-state grammar.

"You are an idiot" and "I will hurt you" get high weights; "you are not an idiot" and "she said he
was an idiot" get low ones. The grammar works without labels. With labels, the model also learns
corpus-specific insults and pattern weights.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsift.llm import tokens
from seedsift.llm.corpus import sample_labels
from seedsift.llm.insult_lexicon import STEM_MARKER, learn_cues
from seedsift.llm.logistic import fit_logistic
from seedsift.llm.toxicity_grammar import SEED_LEXICON, TRIGGERS, Role, grammar
from seedsift.runtime import materialize

THRESHOLD = 0.3
MAX_LABELLED = 20_000
# L2 strength: a weight can move about two log-odds units from its prior before the penalty matters.
_RIDGE = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier defined by word roles, stem roles and a log-odds weight per pattern.

    ``bias`` is the log odds of a document with no matching clauses.
    """

    lexicon: Mapping[str, Role] = field(default_factory=SEED_LEXICON.copy)
    stems: Mapping[str, Role] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=lambda: grammar().weights)
    bias: float = -5.0

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
    ) -> Self:
        """Fit on the full text of up to ``max_labelled`` documents with a ``toxic`` label.

        Examples are deduplicated by text and label. Without usable labels, the model falls back
        to the default grammar.
        """
        sample_df = F.broadcast(sample_labels(labels, "toxic", max_labelled))
        examples_df = documents.select("doc_id", "text").join(sample_df, "doc_id")
        examples_df = materialize(examples_df.select("text", "label").distinct())
        words_df = examples_df.select(
            F.xxhash64("text", "label").alias("document"),
            "label",
            tokens.map_texts(examples_df, _distinct_words, "array<string>").alias(
                "words"
            ),
        )
        seed_insults = [
            word
            for word, role in SEED_LEXICON.items()
            if role in (Role.INSULT, Role.HARSH)
        ]
        cues = learn_cues(materialize(words_df), seed_insults)
        word_cues = {
            cue: role for cue, role in cues.items() if not cue.endswith(STEM_MARKER)
        }
        stem_cues = {
            cue.removesuffix(STEM_MARKER): cues[cue]
            for cue in cues
            if cue not in word_cues
        }
        return cls(SEED_LEXICON | word_cues, stem_cues)._reweighted(examples_df)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 and a ``clauses`` map of clause counts per pattern.

        Log odds are summed over all clauses, so a single threat is not diluted by a long text.
        Scores depend only on the text, not the id; a null or empty text has no clauses. Existing
        ``score`` and ``clauses`` columns are overwritten, and all others are preserved.
        """
        matched_df = documents.withColumn("clauses", self._clauses(documents))
        return matched_df.withColumn("score", self._chance(F.col("clauses")))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
        return documents.filter(self._chance(self._clauses(documents)) < threshold)

    def _clauses(self, documents: DataFrame) -> Column:
        return tokens.map_texts(documents, self._match, "map<string, int>")

    def _chance(self, clauses: Column) -> Column:
        weight_map = F.create_map(
            *(F.lit(item) for entry in self.weights.items() for item in entry)
        )
        log_odds = F.aggregate(
            F.map_entries(clauses),
            F.lit(self.bias),
            lambda acc, entry: acc + weight_map[entry["key"]] * entry["value"],
        )
        return 1 / (1 + F.exp(-log_odds))

    def _roles(self, vocabulary: pa.Array) -> np.ndarray:
        """Look up each word's role, falling back to its longest known stem."""
        words = pc.utf8_lower(vocabulary)
        roles = _look_up(words, self.lexicon)
        word_lengths = pc.utf8_length(words).to_numpy()
        for stem_length in sorted(set(map(len, self.stems)), reverse=True):
            stem_roles = _look_up(
                pc.utf8_slice_codeunits(words, 0, stem_length), self.stems
            )
            roles = np.where(
                (roles == Role.PLAIN) & (word_lengths > stem_length), stem_roles, roles
            )
        return roles

    def _match(self, texts: pa.Array) -> pa.Array:
        """Count pattern matches per text, skipping lines with no trigger as they cannot match."""
        tokenized = tokens.split_words(texts, with_signs=True)
        roles = self._roles(tokenized.vocabulary)[tokenized.ids]
        line_offsets = np.union1d(
            tokenized.offsets, np.flatnonzero(roles == Role.LINE_END)
        )
        trigger_indices = np.flatnonzero(np.isin(roles, TRIGGERS))
        candidate_lines = np.unique(
            np.searchsorted(line_offsets, trigger_indices, "right")
        )
        row_indices = (
            np.searchsorted(
                tokenized.offsets, line_offsets[candidate_lines - 1], "right"
            )
            - 1
        )
        pattern_counts = [{} for _ in range(len(texts))]
        for row_index, start, end in zip(
            row_indices,
            line_offsets[candidate_lines - 1],
            line_offsets[candidate_lines],
        ):
            line_roles = roles[start:end]
            for pattern in grammar().clauses(
                line_roles[line_roles != Role.SILENT].tolist()
            ):
                pattern_counts[row_index][pattern] = (
                    pattern_counts[row_index].get(pattern, 0) + 1
                )
        return pa.array(pattern_counts, pa.map_(pa.string(), pa.int32()))

    def _reweighted(self, examples_df: DataFrame) -> Self:
        """Fit the bias and weights to the labels, regularized towards their current values."""
        rows = examples_df.select("label", self._clauses(examples_df)).collect()
        if not rows:
            return self
        labels = np.array([label for label, _ in rows])
        design_matrix = np.array(
            [
                [1, *(counts.get(pattern, 0) for pattern in self.weights)]
                for _, counts in rows
            ]
        )
        prior = np.array([self.bias, *self.weights.values()])
        bias, *fitted_weights = fit_logistic(
            design_matrix, labels, _RIDGE, prior
        ).tolist()
        return replace(self, weights=dict(zip(self.weights, fitted_weights)), bias=bias)


def _look_up(words: pa.Array, lexicon: Mapping[str, Role]) -> np.ndarray:
    indices = pc.index_in(words, pa.array(list(lexicon), pa.string())).fill_null(-1)
    return np.array([*lexicon.values(), Role.PLAIN], np.int8)[indices.to_numpy()]


def _distinct_words(texts: pa.Array) -> pa.Array:
    tokenized = tokens.split_words(pc.utf8_lower(texts))
    vocab_size = max(len(tokenized.vocabulary), 1)
    row_indices, token_ids = np.divmod(
        tokens.sorted_distinct(tokenized.rows * vocab_size + tokenized.ids), vocab_size
    )
    return tokens.to_list_array(
        tokenized.vocabulary.take(token_ids),
        np.bincount(row_indices, minlength=len(texts)),
    )
