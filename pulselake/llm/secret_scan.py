"""Detect and redact credentials in text.

Three fixed patterns are always reported: a long value assigned to a credential keyword, an access key id,
and a long hex string. These miss short passwords and those with punctuation, but reporting everything that
follows "password" would flag every placeholder. Other values in a credential context are therefore reported
only if they are hard to guess, as estimated by ``guess_cost``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.columns import apply_batch_udf, encode_utf8, with_struct_fields
from pulselake.llm.guess_cost import COMMON_WORDS, GuessModel

MIN_GUESS_BITS = 32.0
PLACEHOLDER = "[REDACTED]"

# Fixed pattern and minimum secret length for each kind. The last group of each pattern captures the secret.
_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
FIXED_KINDS = tuple(_SECRET_PATTERNS)
KINDS = (*FIXED_KINDS, "guess")

_SECRET_NAME_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[_ -]?key"
_VALUE_PATTERN = (
    r"""(?:"(?P<double>[^"\n]++)"|'(?P<single>[^'\n]++)'|(?P<bare>[^\s"']++))"""
)
_CONTEXT_PATTERNS = (
    re.compile(
        rf"""(?ai)(?:{_SECRET_NAME_PATTERN})["']?(?:[ \t]*+(?:=>|:=|[:=])[ \t]*+| is:? ){_VALUE_PATTERN}"""
    ),
    re.compile(
        rf"(?ai)(?:--(?:{_SECRET_NAME_PATTERN})|\bbearer|authorization: basic) {_VALUE_PATTERN}"
    ),
    re.compile(r"://[^\s:/@]*+:(?P<userinfo>[^\s/@]++)@"),
)

# Matches every text that could have a finding. Running this in Arrow is much faster than running the full patterns.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_NAME_PATTERN}|bearer|authorization)|://|AKIA|[0-9a-f]{{16}}"
)

# False positives to skip: references to a secret, such as ${NAME} or <your key>, and unquoted prose or code.
_REFERENCE_PATTERN = re.compile(r"\$?\{.*\}|<.*>|\[.*\]|\$[A-Z_]+|%\w+%")
_PROSE_OR_CODE_PATTERN = re.compile(
    r"[^\W\d_][^\W\dA-Z]*(?:[-.][^\W\dA-Z]+)*|[A-Z_]+|[A-Za-z_.]+[(\[](?:[\w.]*[)\]])?"
)

_FINDINGS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, guess_bits: double>>, redacted string"

Finding = tuple[str, int, int, float | None]


def scan_secrets(
    documents: DataFrame,
    min_bits: float = MIN_GUESS_BITS,
    wordlist: Sequence[str] = COMMON_WORDS,
) -> DataFrame:
    """Scan the full ``text`` and add ``secrets`` and ``redacted`` (the text with secrets replaced by ``PLACEHOLDER``).

    Each finding has a ``kind`` from ``KINDS``, ``start`` and ``end`` (code points, end exclusive) and, for values
    in a credential context, ``guess_bits``. Findings are sorted by start, then kind. A ``guess`` finding must
    score at least ``min_bits`` against ``wordlist`` and not be fully covered by fixed-pattern findings.

    Rows are scanned independently without a shuffle, so ids and duplicates do not affect the result. Null or
    empty texts have no findings and are returned unchanged.
    """
    scan_fn = partial(_scan_batch, GuessModel(wordlist), min_bits)
    scanned = with_struct_fields(
        documents, apply_batch_udf(scan_fn, _FINDINGS_SCHEMA, encode_utf8("text"))
    )
    return scanned.withColumn("redacted", F.coalesce("redacted", "text"))


def format_findings(findings: Column) -> Column:
    """Format findings as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        ),
        ",",
    )


def _scan_batch(
    model: GuessModel, min_bits: float, texts: pa.Array
) -> list[tuple[list[Finding], str | None]]:
    results = [([], None)] * len(texts)
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_idx].as_py().decode(errors="replace")
        if findings := _find_secrets(text, model, min_bits):
            results[row_idx] = findings, _redact(text, findings)
    return results


def _find_secrets(text: str, model: GuessModel, min_bits: float) -> list[Finding]:
    findings, matched_mask = [], bytearray(len(text))
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                findings.append(
                    (
                        kind,
                        start,
                        end,
                        model.bits(text[start:end]) if kind == "assign" else None,
                    )
                )
                matched_mask[start:end] = b"\1" * (end - start)
    for start, end in set(_find_credential_spans(text)):
        if (
            0 in matched_mask[start:end]
            and (bits := model.bits(text[start:end])) >= min_bits
        ):
            findings.append(("guess", start, end, bits))
    return sorted(
        findings, key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2])
    )


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for pattern in _CONTEXT_PATTERNS:
        for match in pattern.finditer(text):
            group = match.lastgroup
            value = match[group].rstrip(".,;") if group == "bare" else match[group]
            if not (
                _REFERENCE_PATTERN.fullmatch(value)
                or group == "bare"
                and _PROSE_OR_CODE_PATTERN.fullmatch(value)
            ):
                yield match.start(group), match.start(group) + len(value)


def _redact(text: str, findings: list[Finding]) -> str:
    """Replace findings with ``PLACEHOLDER``, using a single placeholder for overlapping findings."""
    parts, cursor = [], 0
    for _, start, end, _ in findings:
        if start >= cursor:
            parts += text[cursor:start], PLACEHOLDER
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
