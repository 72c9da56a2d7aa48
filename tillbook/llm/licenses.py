"""Detect license statements using conditional compression.

A text block that contains a template compresses much better when that template is used as the zstandard
dictionary. Each template that saves bytes is then verified with a word-level diff, because a single
"not" or a different version number barely affects the compressed size.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_sort,
    col,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.batches import slice_text_batches
from tillbook.llm.license_templates import (
    CUES,
    NEGATIONS,
    QUALIFIERS,
    TEMPLATES,
    LicenseTemplate,
)

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_LOOKBEHIND_WORDS = 3
_BLOCK_CACHE_SIZE = 4096

_STATEMENT_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int32(),
        "similarity": pa.float64(),
        "missing": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
    }
)
_SCHEMA = pa.schema({"doc_id": pa.int64(), "statements": pa.list_(_STATEMENT_TYPE)})


class _LicenseStatement(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = CUES,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return each row's `doc_id`, `statements` in text order, distinct `licenses` and primary `license`.

    Each statement records its span in code points, the bytes saved by its template, and the words
    `missing` or `added` relative to the template. Case, punctuation and line breaks are ignored. A match
    requires a word similarity of at least `min_similarity`, no differing negation, qualifier or version,
    and no negation immediately before it. The primary license comes from the longest statement.

    Only text around `cues` is compressed, but every cue is checked regardless of text length. Null or
    empty text yields no statements and a null license. Ties go to the earlier statement and the earlier
    template. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    cue_pattern = "(?i)" + "|".join(
        re.escape(cue).replace(r"\ ", r"\s+") for cue in cues
    )
    if licenses_without_cue := [
        template.license
        for template in templates
        if not re.search(cue_pattern, template.wording)
    ]:
        raise ValueError(f"no cue occurs in a template of {licenses_without_cue}")

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _LicenseScanner(templates, re.compile(cue_pattern), min_similarity)
        for batch in slice_text_batches(batches):
            statements = [
                list(scanner.statements(text or ""))
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch([batch["doc_id"], statements], schema=_SCHEMA)

    text = col("text")
    candidates = docs.select(
        col("doc_id").cast("long"), when(text.rlike(cue_pattern), text).alias("text")
    )
    longest_first = transform(
        "statements",
        lambda stmt: struct(
            stmt["start"] - stmt["end"], stmt["start"], stmt.alias("one")
        ),
    )
    return candidates.mapInArrow(scan_partition, from_arrow_schema(_SCHEMA)).select(
        "doc_id",
        array_min(longest_first)["one"]["license"].alias("license"),
        array_sort(array_distinct("statements.license")).alias("licenses"),
        "statements",
    )


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    # Allow short matches, since an entire notice may be only twenty bytes.
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=4096, min_match=4
    )
    dict_data = (
        zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        if dictionary
        else None
    )
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)


def _encode_words(words: Sequence[str]) -> bytes:
    # Append padding because the compressor doesn't search for matches in the last bytes of its input.
    return f" {' '.join(words)} ".encode() + b"\1\2\3\4\5\6\7\10"


def _normalize_word(word: str) -> str:
    return word.lower().replace("licence", "license")


class _LicenseScanner:
    """Per-task scanner with one compressor per template, each using that template as its dictionary."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cue_pattern: re.Pattern,
        min_similarity: float,
    ):
        self._cue = cue_pattern
        self._min_similarity = min_similarity
        self._licenses = [template.license for template in templates]
        self._wordings = [
            tuple(map(_normalize_word, _WORD.findall(template.wording)))
            for template in templates
        ]
        self._alone = _build_compressor(None)
        self._given = [
            _build_compressor(f" {' '.join(words)} ".encode())
            for words in self._wordings
        ]
        self._longest = max(map(len, self._wordings))
        # Double the longest cue-free segment to allow for comment markers and indentation.
        self._reach = (
            2
            * max(
                len(segment)
                for template in templates
                for segment in cue_pattern.split(template.wording)
            )
            + 32
        )
        self._in_block = lru_cache(_BLOCK_CACHE_SIZE)(self._confirmed)

    def statements(self, text: str) -> Iterator[_LicenseStatement]:
        for start, end in self._surroundings(text):
            spans = list(_WORD.finditer(text, start, end))
            words = tuple(_normalize_word(span[0]) for span in spans)
            # Scan long windows in blocks that overlap by more than the maximum statement length.
            offset, step = 0, 2 * self._longest
            while offset < len(words):
                is_last = offset + 2 * step >= len(words)
                consumed = step
                for statement in self._in_block(words[offset : offset + 2 * step]):
                    if is_last or statement.start < step + _LOOKBEHIND_WORDS:
                        first_span = spans[offset + statement.start]
                        last_span = spans[offset + statement.end - 1]
                        yield statement._replace(
                            start=first_span.start(), end=last_span.end()
                        )
                        consumed = max(consumed, statement.end)
                offset = len(words) if is_last else offset + consumed

    def _surroundings(self, text: str) -> list[list[int]]:
        windows: list[list[int]] = []
        for match in self._cue.finditer(text):
            if windows and match.start() - self._reach <= windows[-1][1]:
                windows[-1][1] = match.end() + self._reach
            else:
                windows.append(
                    [max(match.start() - self._reach, 0), match.end() + self._reach]
                )
        return windows

    def _savings(self, words: Sequence[str]) -> list[int]:
        data = _encode_words(words)
        baseline_size = len(self._alone.compress(data))
        return [
            baseline_size - len(compressor.compress(data)) for compressor in self._given
        ]

    def _confirmed(self, block: tuple[str, ...]) -> list[_LicenseStatement]:
        """Find the block's best statement, then recurse on both sides of it. Spans are word offsets."""
        savings = self._savings(block)
        block_words = frozenset(block)
        candidates = (
            i
            for i, saved_bytes in enumerate(savings)
            if saved_bytes > 0 and self._may_agree(i, block_words)
        )
        verified = [
            stmt for i in candidates if (stmt := self._searched(i, block, savings[i]))
        ]
        if not verified:
            return []
        best = max(
            verified,
            key=lambda stmt: stmt.end
            - stmt.start
            - 2 * len(stmt.added)
            - len(stmt.missing),
        )
        following = (
            stmt._replace(start=stmt.start + best.end, end=stmt.end + best.end)
            for stmt in self._in_block(block[best.end :])
        )
        return [*self._in_block(block[: best.start]), best, *following]

    def _may_agree(self, template_idx: int, block_words: frozenset[str]) -> bool:
        """Prefilter on an upper bound for similarity: the fraction of template words present in the block."""
        template_words = self._wordings[template_idx]
        return (
            sum(word in block_words for word in template_words) / len(template_words)
            >= self._min_similarity
        )

    def _searched(
        self, template_idx: int, block: tuple[str, ...], saved_bytes: int
    ) -> _LicenseStatement | None:
        """Try to match around the longest run of shared words. If that fails, search before and after the run."""
        matcher = SequenceMatcher(
            None, self._wordings[template_idx], block, autojunk=False
        )
        search_ranges = [(0, len(block))]
        while search_ranges:
            low, high = search_ranges.pop()
            longest_match = matcher.find_longest_match(blo=low, bhi=high)
            if not longest_match.size:
                continue
            if statement := self._compared(
                template_idx, block, saved_bytes, longest_match
            ):
                return statement
            subranges = (longest_match.b + longest_match.size, high), (
                low,
                longest_match.b,
            )
            search_ranges += [
                bounds
                for bounds in subranges
                if self._may_agree(template_idx, frozenset(block[slice(*bounds)]))
            ]
        return None

    def _compared(
        self,
        template_idx: int,
        block: tuple[str, ...],
        saved_bytes: int,
        longest_match: Match,
    ) -> _LicenseStatement | None:
        template_words = self._wordings[template_idx]
        margin = round(len(template_words) * (1 - self._min_similarity))
        offset = max(longest_match.b - longest_match.a - margin, 0)
        window = block[
            offset : longest_match.b - longest_match.a + len(template_words) + margin
        ]
        runs = SequenceMatcher(
            None, template_words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        if not runs:
            return None
        start = offset + runs[0].b
        end = offset + runs[-1].b + runs[-1].size
        matched_in_template = {run.a + i for run in runs for i in range(run.size)}
        matched_in_block = {offset + run.b + i for run in runs for i in range(run.size)}
        missing = [
            i for i in range(len(template_words)) if i not in matched_in_template
        ]
        added = [i for i in range(start, end) if i not in matched_in_block]
        similarity = len(matched_in_template) / (len(template_words) + len(added))
        if (
            similarity < self._min_similarity
            or any(_affects_license_terms(template_words, i) for i in missing)
            or any(_affects_license_terms(block, i) for i in added)
            or NEGATIONS.intersection(block[max(start - _LOOKBEHIND_WORDS, 0) : start])
            and template_words[0] == "under"
        ):
            return None
        differences = [template_words[i] for i in missing], [block[i] for i in added]
        return _LicenseStatement(
            self._licenses[template_idx],
            start,
            end,
            saved_bytes,
            similarity,
            *differences,
        )


def _affects_license_terms(words: Sequence[str], position: int) -> bool:
    """Return whether a word is a negation, qualifier or version number. Clause numbers don't count."""
    word = words[position]
    is_version = word[0].isdigit() and (
        "." in word or words[position - 1] in ("version", "v")
    )
    return is_version or word in NEGATIONS or word in QUALIFIERS
