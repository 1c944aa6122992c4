"""Quality filtering by weak supervision, in built-in functions only.

Each rule votes good or bad, or abstains. Nobody labels anything: expectation-maximisation
estimates from the rules' agreement how often each is right about good and about bad documents
(Dawid and Skene, 1979), and a document is judged by its posterior probability of being good.

The corpus enters the estimate as the number of documents per pattern of votes. There are at
most 3 ** rules patterns, whatever the size of the corpus.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.llm.documents import row_struct
from txgate.llm.quality_signals import measure
from txgate.sources.workspace import Stage, materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

# What is believed before any document is seen, and how many documents that belief is worth.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.35
_PRIOR_DOCUMENTS = 20


@dataclass(frozen=True)
class QualityRule:
    """Votes by `signal`, an SQL expression over the counts of `quality_signals.measure`.

    It abstains between the two bounds and where the signal is null.
    """

    name: str
    signal: str
    good_up_to: float
    bad_from: float

    def vote(self) -> Column:
        signal = F.expr(self.signal)
        decided = F.when(signal >= self.bad_from, BAD).when(
            signal <= self.good_up_to, GOOD
        )
        return decided.otherwise(ABSTAIN)


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.1),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.1, 0.2),
    QualityRule("odd_words", "try_divide(n_odd_words, n_words)", 0.08, 0.2),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.12, 0.4),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.05, 0.2),
    QualityRule(
        "punctuation_runs", "try_divide(n_punctuation_runs, n_words)", 0.01, 0.1
    ),
    QualityRule("repeated_windows", "try_divide(n_repeat_words, n_words)", 0.2, 0.5),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.15, 0.5),
    # The vocabulary of prose grows at least with the square root of its length.
    QualityRule(
        "poor_vocabulary", "try_divide(sqrt(n_words), n_distinct_words)", 0.25, 0.5
    ),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 10, 15),
)


@dataclass(frozen=True)
class QualityConfig:
    """The rules, the posterior that a document needs, and two floors that no vote overrides."""

    rules: Sequence[QualityRule] = QUALITY_RULES
    min_quality: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def __post_init__(self) -> None:
        if not 1 <= len(self.rules) <= MAX_RULES:
            raise ValueError(f"there must be 1 to {MAX_RULES} rules")


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and each rule's accuracy on good and on bad ones."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Per rule, what each of its votes adds to the log odds of being good."""
        return [
            {
                GOOD: math.log(good / (1 - bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good) / bad),
            }
            for good, bad in zip(self.on_good, self.on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        log_odds = F.lit(self.prior_log_odds())
        for index, weights in enumerate(self.evidence()):
            by_vote = F.array(*(F.lit(weights[vote]) for vote in (BAD, ABSTAIN, GOOD)))
            log_odds += by_vote[votes[index] - BAD]
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int], rules: int, *, max_steps: int = 200
) -> LabelModel:
    """Estimate the model from the number of documents per pattern of votes."""
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * rules, (_PRIOR_ON_BAD,) * rules
    )
    ordered = sorted(patterns.items())
    for _ in range(max_steps):
        before = model
        model = _maximisation_step(_expectation_step(model, ordered), rules)
        if (
            math.dist(before.on_good + before.on_bad, model.on_good + model.on_bad)
            < 1e-7
        ):
            break
    return model


# A pattern of votes, and how many of its documents are expected to be good and bad.
_PatternSoftCounts = tuple[tuple[int, ...], float, float]


def _expectation_step(
    model: LabelModel, patterns: list[tuple[tuple[int, ...], int]]
) -> list[_PatternSoftCounts]:
    evidence = model.evidence()
    prior = model.prior_log_odds()
    splits = []
    for votes, count in patterns:
        log_odds = prior + sum(weights[vote] for weights, vote in zip(evidence, votes))
        good = count / (1 + math.exp(-log_odds))
        splits.append((votes, good, count - good))
    return splits


def _maximisation_step(splits: list[_PatternSoftCounts], rules: int) -> LabelModel:
    def rate(hits: float, misses: float, prior: float) -> float:
        return (hits + prior * _PRIOR_DOCUMENTS) / (hits + misses + _PRIOR_DOCUMENTS)

    on_good, on_bad = [], []
    for rule in range(rules):
        goods = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
        bads = dict(goods)
        for votes, good, bad in splits:
            goods[votes[rule]] += good
            bads[votes[rule]] += bad
        on_good.append(rate(goods[GOOD], goods[BAD], _PRIOR_ON_GOOD))
        # A rule may turn out worthless, but its votes never count the other way.
        on_bad.append(max(rate(bads[BAD], bads[GOOD], _PRIOR_ON_BAD), 1 - on_good[-1]))
    all_good, all_bad = (sum(split[side] for split in splits) for side in (1, 2))
    return LabelModel(
        rate(all_good, all_bad, _PRIOR_GOOD_SHARE), tuple(on_good), tuple(on_bad)
    )


def score_quality(
    docs: DataFrame, standard: QualityConfig = QualityConfig()
) -> DataFrame:
    """One row per row: `doc_id`, its counts, `votes`, `quality`, `base_failed` and `kept`.

    A document is kept if it clears the floors and its posterior `quality` reaches the standard;
    a tie is kept. Long texts count whole. A null or empty text has no words, gets no votes and
    fails the floor. Ids play no part, so they may be null or repeated, and repeated rows are
    counted and judged alike. Other columns are ignored, and an empty corpus gives no rows.
    """
    measured = materialize(measure(docs, F.col("doc_id")))
    return _apply_quality_rules(measured, standard).withColumnRenamed("row", "doc_id")


def drop_low_quality(
    docs: DataFrame,
    standard: QualityConfig = QualityConfig(),
    stage: Stage = materialize,
) -> DataFrame:
    """The rows that `score_quality` keeps, with all their columns.

    The corpus is read once and never shuffled: `stage` stores each row beside its counts, and the
    result is a filter on that table.
    """
    return (
        _apply_quality_rules(stage(measure(docs, row_struct())), standard)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(measured: DataFrame, standard: QualityConfig) -> DataFrame:
    voted = measured.withColumn(
        "votes", F.array(*(rule.vote() for rule in standard.rules))
    )
    patterns = {
        tuple(votes): count for votes, count in voted.groupBy("votes").count().collect()
    }
    model = fit_label_model(patterns, len(standard.rules))
    too_short = F.col("n_words") < standard.min_words
    repetitive = 100 * F.col("n_repeat_words") > standard.max_repeat_percent * F.col(
        "n_words"
    )
    return voted.withColumns(
        {
            "quality": model.posterior(F.col("votes")),
            "base_failed": too_short | repetitive,
        }
    ).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= standard.min_quality)
    )
