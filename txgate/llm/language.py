"""Language identification with support for multilingual documents.

Per-language word likelihoods are computed from character n-grams. Each document is modelled as a
mixture of languages, with proportions estimated by expectation-maximisation.
Languages are added greedily while they improve the likelihood by more than a penalty (Lui,
Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents",
2014).

N-grams are hashed into a fixed number of buckets, so the model does not grow with the corpus.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txgate.llm.batches import map_columns_in_arrow, slice_batch
from txgate.llm.documents import sanitised_text

UNDETERMINED = "und"

# The broadcast model uses four bytes per language and bucket, so this caps it at 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_MAX_NGRAM_LENGTH = 3
# Text in scripts without spaces is split into words of this length.
_MAX_WORD_LENGTH = 16
_CHARS_PER_CHUNK = 2**15
_SPACE = ord(" ")
# The prime nearest to 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(2654435761)

_PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang STRING, share DOUBLE>>"
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sorted language names and a log-probability matrix of shape (buckets, languages)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame, *, smoothing: float = 0.01) -> LanguageModel:
    """Train a character n-gram model on the full `text` of every row with a `lang` label.

    Counts are pre-aggregated in each task, so only partial counts are shuffled. Rows with a null
    language or no letters are skipped, and duplicate rows are counted each time. `smoothing` is
    the probability mass spread uniformly over the buckets. Raises ValueError if there are more
    than `MAX_LANGUAGES` distinct labels.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), sanitised_text().alias("text")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    counts_table = (
        labelled_df.mapInArrow(
            _count_ngrams, "lang STRING, bucket BIGINT, count BIGINT"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(counts_table["lang"].unique().to_pylist())
    counts = np.zeros((2**_BUCKET_BITS, len(languages)))
    lang_indices = pc.index_in(
        counts_table["lang"], pa.array(languages, counts_table["lang"].type)
    )
    counts[counts_table["bucket"].to_numpy(), lang_indices.to_numpy()] = counts_table[
        "count"
    ].to_numpy()
    probabilities = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / len(
        counts
    )
    return LanguageModel(tuple(languages), np.log(probabilities).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 2.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `languages` with their shares for each input row.

    `lang_pred` is the language with the largest share of words, with ties broken by name. `score`
    is that share times the confidence that those words belong to this language rather than
    another. Each additional language must improve the log likelihood by more than `penalty` times
    the log of the word count.

    Long texts are not truncated. If the text is null or has no letters, or the model is empty, the
    result is `und`, a score of 0 and no languages. Predictions depend only on the text, so ids may
    be null or duplicated and other columns are ignored. Empty input returns no rows.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict(text: str) -> tuple[str, float, list[tuple[str, float]]]:
        if not text or not languages:
            return UNDETERMINED, 0.0, []
        word_scores = _score_words(text, broadcast_log_probs.value)
        selected, shares = select_languages(word_scores, penalty)
        mixture = sorted(
            zip(selected, shares.tolist()), key=lambda pair: (-pair[1], pair[0])
        )
        top_index, top_share = mixture[0]
        top_word_mask = word_scores[selected].max(axis=0) == word_scores[top_index]
        total_scores = word_scores.sum(axis=1, where=top_word_mask, dtype=np.float64)
        odds = np.exp(total_scores - total_scores.max())
        score = min(1.0, top_share * float(odds[top_index] / odds.sum()))
        return (
            languages[top_index],
            score,
            [(languages[index], share) for index, share in mixture],
        )

    def predict_batch(texts: pa.Array) -> Iterable:
        return zip(*map(predict, _normalise_texts(texts)))

    return map_columns_in_arrow(
        docs.select("doc_id", sanitised_text().alias("text")),
        ["text"],
        predict_batch,
        _PREDICTION_SCHEMA,
    )


def select_languages(
    word_scores: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray]:
    """Return a text's language indices and shares, given language-by-word log likelihoods."""
    likelihoods = np.exp(word_scores - word_scores.max(axis=0), dtype=np.float64)
    # Names and loanwords fit no language well, so add a floor to limit any single word's influence.
    likelihoods += 1e-3
    min_gain = penalty * np.log(word_scores.shape[1] + 1)
    log_likelihoods = np.log(likelihoods)
    selected = [int(log_likelihoods.sum(axis=1).argmax())]
    shares = np.ones(1)
    current_scores = log_likelihoods[selected[0]]
    while True:
        # Upper bound on each language's gain: assign it every word that it fits better.
        gain_bounds = np.maximum(log_likelihoods - current_scores, 0).sum(axis=1)
        gain_bounds[selected] = 0
        if gain_bounds.max() <= min_gain:
            return selected, shares
        candidates = [*selected, int(gain_bounds.argmax())]
        candidate_shares = estimate_shares(likelihoods[candidates])
        candidate_scores = np.log(candidate_shares @ likelihoods[candidates])
        if candidate_scores.sum() - current_scores.sum() <= min_gain:
            return selected, shares
        selected = candidates
        shares = candidate_shares
        current_scores = candidate_scores


def estimate_shares(likelihoods: np.ndarray, tolerance: float = 2e-3) -> np.ndarray:
    """Estimate maximum-likelihood mixture proportions using expectation-maximisation."""
    num_languages, num_words = likelihoods.shape
    best_fit_counts = np.bincount(likelihoods.argmax(axis=0), minlength=num_languages)
    shares = (best_fit_counts + 1) / (num_words + num_languages)
    for _ in range(100):
        prev_shares = shares
        shares = shares * (likelihoods @ (1 / (shares @ likelihoods))) / num_words
        if np.abs(shares - prev_shares).max() < tolerance:
            break
    return shares


def _normalise_texts(texts: pa.Array) -> list[str]:
    """Reduce each text to lowercase, space-prefixed words; texts with no letters become empty."""
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")
    normalised = pc.utf8_trim(pc.utf8_lower(cleaned), " ").to_pylist()
    letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
    return [
        f" {text}" if has_letter else ""
        for text, has_letter in zip(normalised, letter_mask)
    ]


def _hash_ngrams(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's code points and its hash buckets, indexed by n-gram length and position."""
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        chunk_size = min(_CHARS_PER_CHUNK, len(text) - start)
        chunk = (
            text[start : start + chunk_size + _MAX_NGRAM_LENGTH]
            + " " * _MAX_NGRAM_LENGTH
        )
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        buckets = np.empty((_MAX_NGRAM_LENGTH, chunk_size), np.intp)
        hashes = np.uint32(0)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes + code_points[offset : offset + chunk_size]
            ) * _HASH_MULTIPLIER
            buckets[offset] = hashes >> (32 - _BUCKET_BITS)
        yield code_points[:chunk_size], buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for batch in batches:
        for sub_batch in slice_batch(batch, pc.binary_length(batch["text"])):
            for language, text in zip(
                sub_batch["lang"].to_pylist(), _normalise_texts(sub_batch["text"])
            ):
                for _, buckets in _hash_ngrams(text):
                    np.add.at(counts_by_language[language], buckets.ravel(), 1)
    for language, counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets],
        ]
        yield pa.record_batch(columns, ["lang", "bucket", "count"])


def _score_words(text: str, log_probs: np.ndarray) -> np.ndarray:
    """Return language-by-word log likelihoods, summed per n-gram length and averaged over lengths."""
    scores = []
    for code_points, buckets in _hash_ngrams(text):
        positions = np.arange(len(code_points))
        offsets_in_word = positions - np.maximum.accumulate(
            positions * (code_points == _SPACE)
        )
        word_starts = np.flatnonzero(offsets_in_word & (_MAX_WORD_LENGTH - 1) == 0)
        scores.append(
            np.add.reduceat(log_probs.take(buckets, axis=0).sum(axis=0), word_starts)
        )
    return np.ascontiguousarray(np.concatenate(scores).T) / _MAX_NGRAM_LENGTH
