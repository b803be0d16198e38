"""Language identification using a linear softmax classifier over mean-pooled hashed subword embeddings.

The model is trained by stochastic gradient descent on a bounded sample. Part of the sample is held out to calibrate the
probabilities, so that rejection thresholds reflect the actual probability of error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    floor,
    greatest,
    lit,
    substring,
)

from blocklag.llm.arrays import (
    to_binary_array,
    build_byte_table,
    flatten_bytes,
    positions_within_rows,
    row_sums,
    sliced_udf,
    translate_bytes,
)
from blocklag.llm.frames import uniform, with_struct_fields
from blocklag.llm.words import sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER_PATTERN = r"\p{L}"
_MAX_SUBWORD_BYTES = 4
_BUCKET_BITS = 18
_SPACE = 0x20
_LETTERS_ONLY_TABLE = build_byte_table(
    lambda byte: byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE
)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_BATCH_SIZE = 32
_MAX_SNIPPET_WORDS = 64
_CALIBRATION_SNIPPETS = 4000
_CALIBRATION_STRIDE = 5
_PASSAGE_WORDS = 16


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    A mean over few subwords is noisy, so the logits of a text with n subwords are scaled by
    `sharpness` * n / (n + `half_evidence`).
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0

    def averages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean subword embedding and subword count. Each distinct word is embedded only once."""
        return self._averages(*_tokenize_words(texts))

    def probabilities(
        self, mean_embeddings: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            mean_embeddings
            @ self.output
            * (self.sharpness * counts / (counts + self.half_evidence))[:, None]
        )

    def passage_scores(self, texts: pa.Array) -> np.ndarray:
        """Split each text into short passages and return their mean top probability, weighted by subword count.

        The score is high for a text that switches between known languages, and low for one in an unknown language.
        """
        words, text_offsets = _tokenize_words(texts)
        passage_starts = np.flatnonzero(
            positions_within_rows(np.diff(text_offsets)) % _PASSAGE_WORDS == 0
        )
        mean_embeddings, counts = self._averages(
            words, np.append(passage_starts, len(words))
        )
        weighted_scores = (
            self.probabilities(mean_embeddings, counts).max(axis=1) * counts
        )
        offsets = np.searchsorted(passage_starts, text_offsets)
        return row_sums(weighted_scores, offsets) / np.maximum(
            row_sums(counts, offsets), 1
        )

    def _averages(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = words.dictionary_encode()
        buckets, word_offsets = _hash_subwords(words.dictionary)
        word_ids = words.indices.to_numpy()
        counts = row_sums(np.diff(word_offsets)[word_ids], offsets)
        sums = [
            row_sums(row_sums(axis[buckets], word_offsets)[word_ids], offsets)
            for axis in self.embeddings.T
        ]
        return np.stack(sums, axis=1) / np.maximum(counts, 1)[:, None], counts


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = 8000,
    sample_chars: int = 1000,
    steps_per_language: int = 250,
    dimensions: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns of `labelled`.

    Samples at most `sample_rows` distinct texts, stratified evenly across at most `MAX_LANGUAGES` languages, and takes
    a passage of at most `sample_chars` from a random offset in each. Sampling is based on a hash of the text, so
    duplicates and partitioning do not affect the model. A fifth of the sample is held out, and the logits are scaled
    to minimize log loss on it.

    Rows with a null language or no letters are dropped. If no rows remain, the model only predicts `und`.
    """
    sample = _sample_passages(labelled, sample_rows, sample_chars, seed)
    languages = tuple(sorted({lang for lang, _ in sample})) or (UNDETERMINED,)
    rng = np.random.default_rng(seed)
    # Zero-initialize the embeddings so that unseen subwords do not favour any language.
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(
        0, 1 / math.sqrt(dimensions), (dimensions, len(languages))
    ).astype(np.float32)
    if len(languages) == 1:
        return LanguageModel(languages, embeddings[:, :1], output[:1])

    passages = [
        [text.split() for lang, text in sample if lang == language]
        for language in languages
    ]
    holdout = [
        texts[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE] or texts
        for texts in passages
    ]
    training = [
        [words for i, words in enumerate(texts, 1) if i % _CALIBRATION_STRIDE]
        for texts in passages
    ]
    steps = steps_per_language * len(languages)
    for step in range(steps):
        _apply_sgd_step(
            embeddings,
            output,
            *_sample_snippets(training, _BATCH_SIZE, rng),
            rate=1 - step / steps,
        )
    if len(languages) < dimensions:
        # Both layers are linear, so multiplying them gives the same predictions with fewer embedding dimensions.
        embeddings = embeddings @ output
        output = np.eye(len(languages), dtype=np.float32)
    model = LanguageModel(languages, np.asfortranarray(embeddings), output)
    return _calibrate_model(
        model, *_sample_snippets(holdout, _CALIBRATION_SNIPPETS, rng)
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_passage_score: float = 0.8,
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and a `rejected` flag, based only on the full `text`.

    Texts that are null or have no letters are labelled `und` with score 0 and rejected. All others get the most likely
    language, with ties broken alphabetically, and are rejected if the score is below `min_score` (by default, if the
    prediction is more likely wrong than right). An even mix of known languages also scores low, so a text is still
    accepted if its `passage_scores` value is at least both `min_score` and `min_passage_score`.

    Rows are processed independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the same names are replaced.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        classifier = LanguageModel(**broadcast_params.value)
        probabilities = classifier.probabilities(*classifier.averages(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        score = np.where(has_letter, probabilities.max(axis=1), 0.0)
        lang_index = np.where(
            has_letter, probabilities.argmax(axis=1), len(classifier.languages)
        )
        rejected = ~has_letter
        low_confidence = has_letter & (score < min_score)
        if low_confidence.any():
            rejected[low_confidence] = classifier.passage_scores(
                texts.filter(low_confidence)
            ) < max(min_score, min_passage_score)
        return pa.StructArray.from_arrays(
            [
                pa.array([*classifier.languages, UNDETERMINED]).take(lang_index),
                score,
                rejected,
            ],
            ["lang_pred", "score", "rejected"],
        )

    predict_udf = sliced_udf(
        predict, "struct<lang_pred string, score double, rejected boolean>"
    )
    return with_struct_fields(docs, predict_udf(sanitize_text("text")))


def _sample_passages(
    labelled: DataFrame, max_rows: int, max_chars: int, seed: int
) -> list[tuple[str, str]]:
    valid_docs = labelled.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    valid_docs = valid_docs.filter(col("text").rlike(_LETTER_PATTERN))
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return []
    # Approximate each text's random rank within its language. Filtering on it drops nearly all rows before the shuffle.
    count_by_lang = create_map(*(lit(value) for row in lang_counts for value in row))
    approx_rank = uniform(seed, "text") * count_by_lang[col("lang")]
    start = (
        floor(
            uniform(seed + 1, "text")
            * greatest(F.length("text") - max_chars + 1, lit(1))
        ).cast("int")
        + 1
    )
    sampled = (
        valid_docs.filter(approx_rank <= 2 * max_rows / len(lang_counts))
        .select(
            approx_rank.alias("place"),
            "lang",
            substring(sanitize_text("text"), start, max_chars).alias("passage"),
        )
        .distinct()
        .orderBy("place", "lang", "passage")
        .limit(max_rows)
    )
    return [(row.lang, row.passage) for row in sampled.collect()]


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase words and return them with per-text offsets.

    Each word keeps its trailing whitespace and other ASCII non-letters, converted to spaces.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = translate_bytes(data, _LETTERS_ONLY_TABLE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1] == _SPACE) & (data[1:] != _SPACE)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all 2- to 4-byte n-grams in each space-padded word, with per-word offsets."""
    space = pa.scalar(b" ")
    empty_separator = pa.scalar(b"")
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, words, space, empty_separator)
    )
    padded = np.append(data, np.full(_MAX_SUBWORD_BYTES, _SPACE, np.uint8))
    hashes = np.empty((len(data), _MAX_SUBWORD_BYTES - 1), np.uint32)
    within_word = np.empty(hashes.shape, bool)
    ngrams = data.astype(np.uint32)
    is_valid = (data != _SPACE) | (padded[1 : len(data) + 1] != _SPACE)
    for shift in range(1, _MAX_SUBWORD_BYTES):
        next_bytes = padded[shift : len(data) + shift]
        ngrams = ngrams << 8 | next_bytes
        hashes[:, shift - 1], within_word[:, shift - 1] = (
            ngrams * _GOLDEN_RATIO,
            is_valid,
        )
        is_valid = is_valid & (next_bytes != _SPACE)
    valid_indices = np.flatnonzero(within_word)
    buckets = (hashes.ravel()[valid_indices] >> (32 - _BUCKET_BITS)).astype(np.intp)
    return buckets, np.searchsorted(valid_indices, offsets * (_MAX_SUBWORD_BYTES - 1))


def _sample_snippets(
    passages: list[list[list[str]]], count: int, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Sample `count` snippets and their labels, uniformly across languages.

    Snippets can be as short as one word, so that the model also learns to classify short texts.
    """
    labels = rng.integers(len(passages), size=count)
    snippets = []
    for label, (passage_rand, length_rand, start_rand) in zip(
        labels, rng.random((count, 3))
    ):
        words = passages[label][int(passage_rand * len(passages[label]))]
        length = min(int(_MAX_SNIPPET_WORDS**length_rand), len(words))
        start = int(start_rand * (len(words) - length + 1))
        snippets.append(" ".join(words[start : start + length]))
    return pa.array(snippets), labels


def _apply_sgd_step(
    embeddings: np.ndarray,
    output: np.ndarray,
    texts: pa.Array,
    labels: np.ndarray,
    rate: float,
) -> None:
    """Update the weights in place with one SGD step on the cross-entropy loss of a mini-batch."""
    words, text_offsets = _tokenize_words(texts)
    buckets, word_offsets = _hash_subwords(words)
    counts = np.diff(word_offsets[text_offsets])
    active_buckets, column_indices = np.unique(buckets, return_inverse=True)
    flat_indices = (
        np.repeat(np.arange(len(texts)), counts) * len(active_buckets) + column_indices
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(active_buckets)
    ).reshape(len(texts), -1)
    frequencies = (bucket_counts / np.maximum(counts, 1)[:, None]).astype(np.float32)

    mean_embeddings = frequencies @ embeddings[active_buckets]
    logit_grads = _softmax(mean_embeddings @ output)
    logit_grads[np.arange(len(labels)), labels] -= 1
    # Each embedding contributes little to the mean, so it gets a much higher learning rate than the shared output layer.
    embeddings[active_buckets] -= (
        rate * _BATCH_SIZE / 4 * frequencies.T @ (logit_grads @ output.T)
    )
    output -= rate / _BATCH_SIZE / 4 * mean_embeddings.T @ logit_grads


def _calibrate_model(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    features = model.averages(texts)

    def log_loss(candidate: LanguageModel) -> float:
        # Slight label smoothing keeps `sharpness` finite when every holdout snippet is classified correctly.
        log_probs = np.log(candidate.probabilities(*features) + 1e-300)
        return -(log_probs[np.arange(len(labels)), labels].sum() + log_probs.mean())

    param_grid = product(np.geomspace(0.25, 64, 17), np.geomspace(1, 4096, 13))
    return min(
        (
            replace(model, sharpness=sharpness, half_evidence=half_evidence)
            for sharpness, half_evidence in param_grid
        ),
        key=log_loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
