"""Python reference implementation of the toxicity model.

Assumes space-separated text with words of typical length.
"""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from padron.llm.examples import min_hashes


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def word_ngrams(text: str) -> list[tuple]:
    words = tokenize(text)
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def char_ngrams(word: str) -> set[str]:
    return {
        word[i : i + size] for size in range(4, 9) for i in range(len(word) - size + 1)
    }


def build_examples(labelled: set[tuple]):
    """Yield (text, label, weight, non-copied words, calibration holdout flag) for each text."""
    clusters = defaultdict(lambda: defaultdict(list))
    signatures = min_hashes(pa.array([text for text, _ in labelled])).to_pylist()
    hash_counts = Counter(value for signature in signatures for value in signature)
    for (text, is_toxic), signature in zip(labelled, signatures):
        clusters[max((hash_counts[value], value) for value in signature)][
            is_toxic
        ].append(text)
    for cluster in clusters.values():
        representatives = {
            is_toxic: min(texts, key=lambda t: (len(t), t))
            for is_toxic, texts in cluster.items()
        }
        for is_toxic, texts in cluster.items():
            representative_ngrams = set(word_ngrams(representatives[is_toxic]))
            for text in texts:
                distinctive_ngrams = set(word_ngrams(text)) - set(
                    word_ngrams(representatives.get(not is_toxic, ""))
                )
                is_near_duplicate = (
                    text != representatives[is_toxic]
                    and len(distinctive_ngrams & representative_ngrams)
                    > len(distinctive_ngrams) / 2
                )
                starts = [
                    i
                    for i, ngram in enumerate(word_ngrams(text))
                    if is_near_duplicate and ngram in representative_ngrams
                ]
                copied_positions = {i + offset for i in starts for offset in range(5)}
                original_words = {
                    word
                    for i, word in enumerate(tokenize(text))
                    if i not in copied_positions
                }
                is_holdout = (
                    zlib.crc32(
                        (
                            representatives[is_toxic] if is_near_duplicate else text
                        ).encode()
                    )
                    % 5
                    == 0
                )
                yield text, is_toxic, (
                    1 / len(texts) if is_near_duplicate else 1
                ), original_words, is_holdout


def build_lexicon(examples: list[tuple]):
    word_counts, term_counts = (defaultdict(lambda: np.zeros(2)) for _ in range(2))
    for text, toxic, weight, original_words, _ in examples:
        for word in set(tokenize(text)):
            word_counts[word][int(toxic)] += 1 if word in original_words else weight
    for word, counts in word_counts.items():
        for term in char_ngrams(word) | {f"{word}$"}:
            term_counts[term] += counts
    totals = sum(word_counts.values())
    toxic_rates = {}
    min_rate = 3 * totals[1] / (3 * totals[1] + totals[0])
    for term, (clean, toxic) in term_counts.items():
        counts_and_shares = zip((clean, toxic), (1 - min_rate, min_rate))
        log_likelihood_ratio = sum(
            n * math.log(n / (clean + toxic) / share)
            for n, share in counts_and_shares
            if n
        )
        if toxic / (clean + toxic) > min_rate and log_likelihood_ratio > 5:
            toxic_rates[term] = (toxic + totals[1] / totals.sum()) / (clean + toxic + 1)

    def prior(word: str) -> float:
        return max(
            toxic_rates.get(term, 0) for term in char_ngrams(word) | {f"{word}$"}
        )

    background_shares = 1 - sum(
        counts for word, counts in word_counts.items() if prior(word)
    ) / (totals + 1)

    def log_odds(word: str) -> float:
        if not prior(word):
            return math.log(background_shares[1] / background_shares[0])
        clean, toxic = word_counts.get(word, (0, 0))
        rate = (toxic + 4 * prior(word)) / (clean + toxic + 4)
        return math.log(rate / (1 - rate) * totals[0] / totals[1])

    return log_odds


def find_segment_scores(scores: np.ndarray) -> list[float]:
    """Return segment scores above 3 by finding the maximum subarray and recursing on both sides."""
    prefix_sums = np.append(0, np.cumsum(scores))
    end = (prefix_sums - np.minimum.accumulate(prefix_sums)).argmax()
    start = prefix_sums[: end + 1].argmin()
    max_sum = prefix_sums[end] - prefix_sums[start]
    return (
        [
            *find_segment_scores(scores[:start]),
            max_sum,
            *find_segment_scores(scores[end:]),
        ]
        if max_sum > 3
        else []
    )


def score_texts(texts: list[str], labelled: set[tuple]) -> list[float]:
    def score_segments(text: str, lexicon) -> tuple[list[float], int]:
        word_scores = np.array([lexicon(word) for word in tokenize(text)])
        return find_segment_scores(word_scores), len(word_scores)

    examples = list(build_examples(labelled))
    full_lexicon = build_lexicon(examples)
    train_lexicon = build_lexicon([example for example in examples if not example[-1]])
    holdout = [
        (*score_segments(text, train_lexicon), is_toxic, weight)
        for text, is_toxic, weight, _, is_holdout in examples
        if is_holdout
    ]
    n_segments, excess_score, total_words = sum(
        weight
        * np.array(
            [
                len(segment_scores),
                sum(segment_scores) - 3 * len(segment_scores),
                n_words,
            ]
        )
        for segment_scores, n_words, is_toxic, weight in holdout
        if not is_toxic
    )
    rate = (n_segments + 1) / (total_words + 1_000)
    decay = (n_segments + 1) / (excess_score + 1)

    def combine_scores(segment_scores: list[float], n_words: int) -> float:
        surprisals = [
            decay * (score - 3) - math.log(rate * n_words) for score in segment_scores
        ]
        surprisals = [surprisal for surprisal in surprisals if surprisal > 0]
        return math.log1p(sum(surprisals) + math.lgamma(len(surprisals) + 1))

    features = np.array(
        [
            (round(combine_scores(segment_scores, n_words), 2), 1)
            for segment_scores, n_words, *_ in holdout
        ]
    )
    labels, weights = np.array([example[2:] for example in holdout], float).T
    coefs = prior = np.array([3, -3 * math.log1p(math.log(1_000))])
    for _ in range(20_000):
        residuals = weights * (labels - 1 / (1 + np.exp(-features @ coefs)))
        coefs = coefs + (features.T @ residuals + prior - coefs) / (
            1 + (features**2).sum() / 4
        )
    return [
        1
        / (
            1
            + math.exp(
                -coefs @ (combine_scores(*score_segments(text, full_lexicon)), 1)
            )
        )
        for text in texts
    ]
