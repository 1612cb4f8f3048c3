"""Detect license texts and notices in documents.

Word trigrams from the templates are selected by winnowing (Schleimer et al., "Winnowing: Local
Algorithms for Document Fingerprinting", 2003) and stored in an inverted index. A document that
shares enough fingerprints with a template is matched to it by banded seed-and-extend alignment.
The scan needs no shuffle, so very common licenses cannot cause skew.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.arrays import run_starts, splitmix64
from opsflow.llm.documents import build_output_schema
from opsflow.llm.license_templates import TEMPLATES, LicenseTemplate
from opsflow.llm.words import TokenizedTexts, compute_rolling_hashes, split_batches

GRAM_WORDS = 3
WINNOW_WINDOW = 4
MIN_FINGERPRINT_SHARE = 0.2
BAND_WORDS = 16
MIN_COVERAGE = 0.8
MAX_TEMPLATE_CHARACTERS = 20_000_000
MATCH_SCORE, EDIT_PENALTY = 2, 1
MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "n_matched": pa.int64(),
        "coverage": pa.float64(),
    }
)


class _Match(NamedTuple):
    license: str
    start: int
    end: int
    n_matched: int
    coverage: float


class _CompiledTemplate(NamedTuple):
    """A template's word hashes, required word positions and fingerprints.

    `extents` holds the prefix lengths, in words, that can count as a match: the full template and
    its grant clause, if it has one.
    """

    license: str
    words: list[int]
    required: list[int]
    fingerprints: dict[int, int]
    extents: list[int]
    min_seeds: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    band: int = BAND_WORDS,
) -> DataFrame:
    """Find the document spans that match at least `min_coverage` of a template's words.

    Returns one row per match with `doc_id`, `license`, `start` and `end` (zero-based code point
    offsets, end exclusive), `n_matched` and `coverage`. Matching ignores case, punctuation and line
    breaks, and allows up to `band` inserted or deleted words. When matches overlap, the one with
    the most matched words is kept. A template's grant clause can also match on its own, in which
    case `coverage` is still relative to the full template.

    Documents without a match, including null or empty ones, produce no rows. Duplicate input rows
    produce duplicate matches. Every task holds the index in memory, so the total template length
    is limited to `MAX_TEMPLATE_CHARACTERS`.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "The templates are too long for one index. Scan for them in several parts."
        )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = [_compile_template(template) for template in templates]
    return texts.mapInArrow(
        partial(_scan_batches, patterns=patterns, min_coverage=min_coverage, band=band),
        build_output_schema(
            texts,
            "doc_id",
            "license string, start long, end long, n_matched long, coverage double",
        ),
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    if len(hashes) < window_size:
        return np.arange(len(hashes))
    windows = sliding_window_view(hashes, window_size)
    return np.unique(
        np.arange(len(windows)) + window_size - 1 - windows[:, ::-1].argmin(axis=1)
    )


def extend(
    template: Sequence[int], text: Sequence[int], band: int
) -> tuple[int, list[int]]:
    """Find the best-scoring prefix alignment of two sequences within `band` of the diagonal.

    Returns the number of words consumed from `text` and the matched positions in `template`.
    """
    # Each DP cell stores its score and a bitmask of the template positions matched along its path.
    prev_row = {j: (-j * EDIT_PENALTY, 0) for j in range(min(band, len(text)) + 1)}
    best_score, n_consumed, best_mask = 0, 0, 0
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, i + 1 - band), min(len(text), i + 1 + band) + 1):
            diagonal = prev_row.get(j - 1)
            if diagonal and text[j - 1] == word:
                score, mask = row[j] = diagonal[0] + MATCH_SCORE, diagonal[1] | 1 << i
                if score > best_score:
                    best_score, n_consumed, best_mask = score, j, mask
            else:
                score, mask = max(
                    filter(None, (diagonal, prev_row.get(j), row.get(j - 1)))
                )
                row[j] = score - EDIT_PENALTY, mask
        prev_row = row
    return n_consumed, [i for i in range(best_mask.bit_length()) if best_mask >> i & 1]


def _compile_template(template: LicenseTemplate) -> _CompiledTemplate:
    segments = TokenizedTexts(pa.array(re.split("[{}]", template.text)), folded=True)
    in_braces = np.repeat(np.arange(len(segments.counts)) % 2, segments.counts)
    word_hashes = segments.hashes()
    ngrams = splitmix64(compute_rolling_hashes(word_hashes, GRAM_WORDS))
    # Keep every trigram of a short notice so that a single changed word cannot prevent a match.
    selected = winnow(ngrams, min(WINNOW_WINDOW, 1 + len(ngrams) // 16))
    fingerprints = dict(zip(selected.tolist(), ngrams[selected].tolist(), strict=True))
    required = np.flatnonzero(in_braces).tolist()
    n_grant_words = int(
        TokenizedTexts(pa.array([template.grant or template.text]), folded=True).counts[
            0
        ]
    )
    min_seeds = MIN_FINGERPRINT_SHARE * sum(
        pos + GRAM_WORDS <= n_grant_words for pos in fingerprints
    )
    return _CompiledTemplate(
        template.license,
        word_hashes.tolist(),
        required,
        fingerprints,
        sorted({n_grant_words, len(word_hashes)}),
        min_seeds - 1e-9,
    )


def _scan_batches(
    batches: Iterable[pa.RecordBatch],
    patterns: Sequence[_CompiledTemplate],
    min_coverage: float,
    band: int,
) -> Iterator[pa.RecordBatch]:
    inverted_index = defaultdict(list)
    for pattern_id, pattern in enumerate(patterns):
        for template_pos, fingerprint in pattern.fingerprints.items():
            inverted_index[fingerprint].append((pattern_id, template_pos))
    fingerprints = pd.Index(np.fromiter(inverted_index, np.uint64))

    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], folded=True)
        hashes = words.hashes()
        ngram_rows, ngram_starts = words.windows(GRAM_WORDS)
        ngrams = splitmix64(compute_rolling_hashes(hashes, GRAM_WORDS)[ngram_starts])
        hits = np.flatnonzero(fingerprints.get_indexer(ngrams) >= 0)
        row_indices, batch_matches = [], []
        for doc_hits in np.split(hits, run_starts(ngram_rows[hits]))[1:]:
            row_idx = ngram_rows[doc_hits[0]]
            offset, end = words.offsets[row_idx : row_idx + 2]
            seeds = defaultdict(list)
            for ngram, text_pos in zip(
                ngrams[doc_hits].tolist(),
                (ngram_starts[doc_hits] - offset).tolist(),
                strict=True,
            ):
                for pattern_id, template_pos in inverted_index[ngram]:
                    seeds[pattern_id].append((text_pos, template_pos))
            candidates = [
                (patterns[pattern_id], positions)
                for pattern_id, positions in seeds.items()
            ]
            matches = _align_candidates(
                hashes[offset:end].tolist(), candidates, min_coverage, band
            )
            starts, ends = words.character_spans(row_idx)
            for match in _drop_overlapping_matches(matches):
                row_indices.append(row_idx)
                batch_matches.append(
                    match._replace(start=starts[match.start], end=ends[match.end - 1])
                )
        result = pa.RecordBatch.from_struct_array(
            pa.array(map(tuple, batch_matches), MATCH_TYPE)
        )
        yield result.add_column(
            0, "doc_id", batch["doc_id"].take(pa.array(row_indices, pa.int64()))
        )


def _align_candidates(
    text: list[int],
    candidates: Iterable[tuple[_CompiledTemplate, list[tuple[int, int]]]],
    min_coverage: float,
    band: int,
) -> Iterator[_Match]:
    """Extend each viable template's seeds into matches, skipping seeds that are already aligned."""
    vocabulary = set(text)
    for (name, words, required, _, extents, min_seeds), seeds in candidates:
        n_fingerprints = len({template_pos for _, template_pos in seeds})
        if n_fingerprints < min_seeds or any(
            words[i] not in vocabulary for i in required
        ):
            continue
        offsets = sorted(text_pos - template_pos for text_pos, template_pos in seeds)
        offset_counts, max_span = Counter(offsets), len(words) + band
        # `gap_bounds` holds the start and end of each text range not yet matched by this template.
        visited, gap_bounds = set(), [0, len(text)]
        # Repeated phrases in a license create spurious seeds, so try the most common offsets first.
        for text_pos, template_pos in sorted(
            seeds, key=lambda seed: -offset_counts[seed[0] - seed[1]]
        ):
            low = text_pos - template_pos - band
            high = text_pos - template_pos + band
            if (
                text_pos in visited
                or bisect_right(offsets, high) - bisect_left(offsets, low) < min_seeds
            ):
                continue
            gap = bisect_right(gap_bounds, text_pos)
            left = max(gap_bounds[gap - 1], text_pos - max_span)
            right = min(gap_bounds[gap], text_pos + max_span)
            n_left, left_matches = extend(
                words[:template_pos][::-1], text[left:text_pos][::-1], band
            )
            n_right, right_matches = extend(
                words[template_pos:], text[text_pos:right], band
            )
            matched = {template_pos - 1 - i for i in left_matches} | {
                template_pos + i for i in right_matches
            }
            start, end = text_pos - n_left, text_pos + n_right
            visited.update(range(start, end))
            meets_coverage = any(
                sum(i < n for i in matched) / n >= min_coverage for n in extents
            )
            if meets_coverage and matched.issuperset(required):
                gap_bounds[gap:gap] = start, end
                yield _Match(name, start, end, len(matched), len(matched) / len(words))


def _drop_overlapping_matches(matches: Iterable[_Match]) -> Iterator[_Match]:
    covered_positions: set[int] = set()
    for match in sorted(
        matches, key=lambda m: (-m.n_matched, m.end - m.start, -m.coverage, m)
    ):
        if covered_positions.isdisjoint(span := range(match.start, match.end)):
            covered_positions.update(span)
            yield match
