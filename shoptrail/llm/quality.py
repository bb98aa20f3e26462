"""Text quality classifier: a sparse ensemble of interpretable rules over document-level statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    crc32,
    expr,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    size,
    split,
    struct,
    xxhash64,
)

from shoptrail.llm.columns import select_id_and_text, let, sanitize_text
from shoptrail.llm.rule_ensemble import L1_PENALTY, RuleEnsemble, fit_rule_ensemble

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.3
NUM_FOLDS = 5
SHORT_WORD_BYTES = 3


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _character_ratio(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: _ratio(regexp_count(text, lit(pattern)), length(text))


def _distinct_ratio(items: Column) -> Column:
    return _ratio(size(array_distinct(items)), size(items))


def _word_ratio(words: Column, predicate: Callable[[Column, Column], Column]) -> Column:
    return _ratio(size(F.filter(words, predicate)), size(words))


def _non_empty_lines(text: Column) -> Column:
    return array_remove(split(text, "\n"), "")


# Language-independent features. Each function takes the text and its array of words.
STATISTICS: dict[str, Callable[[Column, Column], Column]] = {
    "words": lambda text, words: size(words),
    "characters_per_word": lambda text, words: _ratio(length(text), size(words)),
    "words_per_line": lambda text, words: _ratio(
        size(words), size(_non_empty_lines(text))
    ),
    "distinct_word_share": lambda text, words: _distinct_ratio(words),
    "distinct_line_share": lambda text, words: let(
        _non_empty_lines(text), _distinct_ratio
    ),
    "short_word_share": lambda text, words: _word_ratio(
        words, lambda w, _: octet_length(w) <= SHORT_WORD_BYTES
    ),
    "stutter_share": lambda text, words: _word_ratio(
        words, lambda word, i: word == get(words, i - 1)
    ),
    "capital_share": _character_ratio(r"\p{Lu}"),
    "digit_share": _character_ratio("[0-9]"),
    "punctuation_share": _character_ratio("[.,;:]"),
    "symbol_share": _character_ratio(r"[!#$%&*<=>?@^_|~{}]"),
}


def compute_text_statistics(
    text: Column | str = "text", names: Sequence[str] = tuple(STATISTICS)
) -> Column:
    """Return a struct of the named `STATISTICS` as doubles. All are 0 for a null or empty text."""

    def build_struct(clean_text: Column, words: Column) -> Column:
        return struct(
            *(
                STATISTICS[name](clean_text, words).cast("double").alias(name)
                for name in names
            )
        )

    def extract_features(clean_text: Column) -> Column:
        return let(
            array_remove(split(clean_text, r"\s+"), ""),
            lambda words: build_struct(clean_text, words),
        )

    return let(sanitize_text(text), extract_features)


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the evaluation fold, one of `NUM_FOLDS`. Null for a null id."""
    return crc32(col(id_col).cast("string").cast("binary")) % NUM_FOLDS == 0


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    penalty: float = L1_PENALTY,
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` on at most ``max_training_rows`` documents that are not held out.

    Rows are sampled by a hash of the id, so the model does not depend on row order. Labels that are null,
    not 0 or 1, conflicting or without a matching document are ignored, and examples are deduplicated by id.
    If no labels remain, every text scores 0.5.
    """
    texts = select_id_and_text(documents)
    sampled_labels = (
        labels.where(~is_held_out() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(expr("double(avg(quality)) AS label"))
        .where("label IN (0, 1)")
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", compute_text_statistics().alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, examples["label"].to_numpy(), penalty)


def quality_score(model: RuleEnsemble, text: Column | str = "text") -> Column:
    """Return the model's score in [0, 1] as a non-null expression. Only statistics used by its rules are computed."""
    return let(compute_text_statistics(text, model.statistics), model.probability)


def score_documents(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return (doc_id, score) per row. The score depends only on the text, and null text is treated as empty."""
    return documents.select("doc_id", quality_score(model).alias("score"))


def filter_by_min_score(
    documents: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, unchanged. Duplicate rows are all kept or all dropped."""
    return documents.where(quality_score(model) >= min_score)
