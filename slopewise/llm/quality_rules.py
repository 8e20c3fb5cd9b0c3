"""Quality filtering by weak supervision: rules vote or abstain, and a label model combines the votes into a posterior.

No single rule can reject a document. Vote weights are estimated from the corpus itself, without labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, get, lit, when

from slopewise.llm.batches import Batches, rebatch_by_text_size
from slopewise.llm.corpus import Corpus
from slopewise.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from slopewise.llm.words import SHAPES, Words
from slopewise.storage.folders import checkpoint

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_ended_lines",
    "n_stutters",
    "n_top_word",
    *(f"n_{shape}" for shape in SHAPES),
)
MAX_RULES = 12
_SYMBOL = r"[#*$%&|<>]"
_WORD = r"[^\x20\x09-\x0D]"
_SENTENCE_END = r"""[^!?][.!?。！？][)"'»”’]?\s*$"""
_PHRASE_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by two SQL predicates on `SIGNALS`. It abstains when neither is true."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote as a column expression. All rules abstain on texts without words."""
        return (
            when(col("n_words") == 0, ABSTAIN)
            .when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols / n_words > 0.1", "n_symbols / n_words < 0.02"),
    Rule("plain_words", "n_plain / n_words < 0.7", "n_plain / n_words > 0.85"),
    Rule(
        "function_words",
        "n_short / n_words < 0.15",
        "n_short / n_words BETWEEN 0.25 AND 0.6",
    ),
    Rule("shouting", "n_shouted / n_words > 0.25"),
    Rule("letterless_words", "n_letterless / n_words > 0.2"),
    Rule("decorated_words", "n_decorated / n_words > 0.1"),
    Rule("word_length", "word_chars / n_words NOT BETWEEN 3 AND 10"),
    Rule(
        "sentence_ends",
        "n_ended_lines / n_lines < 0.5",
        "n_ended_lines / n_lines > 0.8",
    ),
    Rule("repeated_lines", "n_dup_lines / n_lines > 0.3"),
    Rule(
        "repeated_phrases",
        "n_repeat_words / n_words > 0.3",
        "n_repeat_words / n_words < 0.15",
    ),
    Rule("stuttering", "n_stutters / n_words > 0.15"),
    Rule("dominant_word", "n_top_word > 5 AND n_top_word / n_words > 0.2"),
)


@dataclass(frozen=True)
class QualityVerdicts:
    """Results of evaluating the quality rules on a corpus."""

    corpus: Corpus
    by_key: DataFrame
    accuracies: dict[str, float]
    """Estimated accuracy of each rule when it does not abstain."""

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, `SIGNALS`, ``votes``, ``posterior``, ``base_failed`` and ``kept``."""
        return self.corpus.report(self.by_key)

    def kept_documents(self) -> DataFrame:
        """Return the input rows that pass the quality filter."""
        return self.corpus.without(self.by_key.where("NOT kept"))


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_posterior: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> QualityVerdicts:
    """Compute quality signals, apply the rules, estimate their accuracies and decide which documents to keep.

    A text fails the base check if it has fewer than `min_words` words (including null and empty texts), or if more than
    `max_repeat_percent` of its words are in repeated word trigrams. Any other text is kept if its posterior probability
    of being good is at least `min_posterior`. Duplicate rows get the same result, and each counts toward the estimate.
    Long texts are not truncated, ids may be null, other columns are passed through, and empty input returns no rows.

    The texts are scanned once. Fitting the label model requires only the count of each vote pattern, and `MAX_RULES`
    bounds the number of patterns regardless of corpus size.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )
    corpus = Corpus(documents)
    schema = ", ".join(f"{name} bigint" for name in ("key", "copies", *SIGNALS))
    votes = array(*(rule.vote() for rule in rules))
    votes_df = checkpoint(
        corpus.texts.mapInArrow(_compute_signals, schema).withColumn("votes", votes)
    )

    pattern_counts = sorted(votes_df.groupBy("votes").agg(F.sum("copies")).collect())
    model = LabelModel.fit(
        np.array([pattern for pattern, _ in pattern_counts], int).reshape(
            -1, len(rules)
        ),
        np.array([count for _, count in pattern_counts], float),
    )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored_df = votes_df.drop("copies").withColumns(
        {"posterior": _posterior(model), "base_failed": base_failed}
    )
    scored_df = scored_df.withColumn(
        "kept", ~col("base_failed") & (col("posterior") >= min_posterior)
    )
    return QualityVerdicts(
        corpus,
        scored_df,
        dict(zip((rule.name for rule in rules), model.accuracies.tolist())),
    )


def _posterior(model: LabelModel) -> Column:
    log_odds = lit(model.prior_log_odds)
    for index, weights in enumerate(model.vote_weights.tolist()):
        log_odds += get(lit(weights), get("votes", index) - BAD)
    return 1 / (1 + exp(-log_odds))


def _compute_signals(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        signals = _word_signals(Words.of(batch["text"])) | _line_signals(batch["text"])
        columns = [batch["key"], batch["copies"], *(signals[name] for name in SIGNALS)]
        yield pa.record_batch(columns, ["key", "copies", *SIGNALS])


def _word_signals(words: Words) -> dict[str, np.ndarray]:
    text_word_ids = pd.factorize(words.owners * len(words.vocabulary) + words.ids)[0]
    top_word_counts = np.zeros_like(words.counts)
    np.maximum.at(
        top_word_counts, words.owners, np.bincount(text_word_ids)[text_word_ids]
    )
    return {
        "n_words": words.counts,
        "word_chars": words.totals(words.lengths()),
        "n_symbols": words.totals(
            words.each(pc.count_substring_regex(words.vocabulary, _SYMBOL))
        ),
        "n_repeat_words": words.totals(words.in_repeated_phrase(_PHRASE_WORDS)),
        "n_stutters": words.totals(words.stutters()),
        "n_top_word": top_word_counts,
        **{f"n_{shape}": words.totals(words.has_shape(shape)) for shape in SHAPES},
    }


def _line_signals(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Count the total, duplicate and sentence-ending lines in each text, ignoring blank lines."""
    split = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(split.flatten(), _WORD)
    lines = split.flatten().filter(has_word)
    row_indices = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())[
        has_word.to_numpy(False)
    ]
    is_duplicate = pd.Index(
        row_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    ends_sentence = pc.match_substring_regex(lines, _SENTENCE_END).to_numpy(False)
    return {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in dict(
            n_lines=row_indices,
            n_dup_lines=row_indices[is_duplicate],
            n_ended_lines=row_indices[ends_sentence],
        ).items()
    }
