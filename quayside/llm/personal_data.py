"""Finding and removing personal data, with built-in functions only.

Regular expressions propose spans, validators such as the Luhn and mod-97 checksums confirm them,
and words nearby raise or lower their score. The patterns use possessive repeats and start only
where a run of their characters starts, so that time is linear and no stack grows with a text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.checksums import (
    is_card_number,
    is_iban,
    is_ip_address,
    is_phone_number,
    is_routing_number,
    is_social_security_number,
)
from quayside.llm.columns import let, prefix_scan, text_or_empty, unique_column_name

MIN_SCORE = 0.5

_SUPPORT, _DOUBT = 0.3, 0.25
_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_BLOCK_CHARS = 1024
_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"

# Words that announce a number which is not about a person.
_NON_PII_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
    "version",
    "release",
)
# Words that announce a payment card or a telephone number, in English, German, French and Spanish.
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``pattern`` proposes spans, leftmost and without overlap. Those that ``validator`` rejects are
    dropped and not tried again. The others start with ``score``, which gains 0.3 near a word of
    ``context`` and loses 0.25 near a word that announces something impersonal.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    validator: Callable[[Column], Column] | None = None


# Kinds that are reported wherever they are valid: no context takes them below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        ("ip", "address", "host", "server", "client"),
        is_ip_address,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.75, _CARD_CONTEXT_WORDS, is_card_number
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.75, _PHONE_CONTEXT_WORDS, is_phone_number
    ),
)

# Kinds that count only outside the spans above; those below MIN_SCORE need their context.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}"
        r"(?: (?![A-Z]{4}(?! [0-9]))[A-Z0-9]{4}){0,5}(?: (?![A-Z]+\b)[A-Z0-9]{1,3})?)\b",
        0.9,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        is_iban,
    ),
    # A card number next to other figures, such as its expiry date, which hide it from "card".
    Recognizer(
        "embedded_card",
        r"[2-6](?<!\w\w)(?:[0-9]{14,15}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        0.6,
        _CARD_CONTEXT_WORDS,
        is_card_number,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ ./-]?[0-9]){7,10})\b",
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-]\w)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        ("ssn", "social security"),
        is_social_security_number,
    ),
    Recognizer(
        "routing_number",
        r"[0-3](?<!\w\w)[0-9]{8}\b",
        0.3,
        ("routing", "aba"),
        is_routing_number,
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{24})[A-Za-z_+/-]*+[0-9][\w+/-]*+={0,2}",
        0.3,
        ("token", "secret", "password", "key", "apikey", "bearer"),
        lambda match: match.rlike("[A-Za-z]"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    further: Sequence[Recognizer] = EXTENDED_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``, in place of a column of that name: the personal data in the whole ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score``.
    They are ordered by kind, as the recognizers are, and then by start; those of different kinds
    may overlap. A null or empty text has none. Each row is answered on its own, repeated or not.
    """
    return docs.withColumn(
        "spans", _detect_spans(text_or_empty("text"), further, min_score)
    )


def redact_personal_data(
    docs: DataFrame,
    further: Sequence[Recognizer] = EXTENDED_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span of :func:`find_personal_data` in ``text`` by a mark such as ``[EMAIL]``.

    Spans that overlap share the mark of the first, and at equal starts of the longest. Texts
    without personal data, null ones included, and all other columns stay as they are.
    """
    name = unique_column_name(docs, "spans")
    text = text_or_empty("text")
    redacted = F.when(F.size(name) > 0, _replace_spans(text, F.col(name))).otherwise(
        F.col("text")
    )
    return (
        docs.withColumn(name, _detect_spans(text, further, min_score))
        .withColumn("text", redacted)
        .drop(name)
    )


def _detect_spans(
    text: Column, further: Sequence[Recognizer], min_score: float
) -> Column:
    def found_by(recognizers: Sequence[Recognizer], text: Column) -> Column:
        spans = F.concat(
            F.array().cast(_SPANS_TYPE),
            *(_apply_recognizer(text, one) for one in recognizers),
        )
        return F.filter(spans, lambda span: span.score >= min_score)

    def found_in(text: Column) -> Column:
        return let(
            found_by(BASE_RECOGNIZERS, text),
            lambda base: F.concat(
                base, _drop_contained_spans(found_by(further, text), base)
            ),
        )

    return let(text, found_in)


def _apply_recognizer(text: Column, recognizer: Recognizer) -> Column:
    """The valid spans of one kind. Their places are sums of the lengths of gaps and matches."""

    def locate(matches: Column, gaps: Column) -> Column:
        def span(end: Column, index: Column) -> Column:
            match = matches[index]
            nearby = F.concat_ws(
                " ",
                F.right(gaps[index], F.lit(_CHARS_BEFORE)),
                F.left(gaps[index + 1], F.lit(_CHARS_AFTER)),
            )
            found = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                _score(recognizer, nearby).alias("score"),
            )
            return (
                F.when(recognizer.validator(match), found)
                if recognizer.validator
                else found
            )

        strides = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(F.transform(prefix_scan(strides, operator.add), span))

    def locate_any(matches: Column) -> Column:
        located = let(
            F.split(text, recognizer.pattern), lambda gaps: locate(matches, gaps)
        )
        return F.when(F.size(matches) > 0, located).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_any)


def _score(recognizer: Recognizer, nearby: Column) -> Column:
    def mentions(words: Sequence[str]) -> Column:
        any_word = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return nearby.rlike(rf"(?iu)(?<!\p{{L}})(?:{any_word})(?!\p{{L}})").cast("int")

    change = (
        mentions(recognizer.context) * _SUPPORT
        - mentions(_NON_PII_CONTEXT_WORDS) * _DOUBT
    )
    return F.round(F.least(change + recognizer.score, F.lit(1.0)), 2)


def _sweep_spans(spans: Column, visit: Callable[[Column, Column], Column]) -> Column:
    """Visit spans by start, the longest first, each with the furthest end of those before it.

    ``visit`` gets the span as ``item.span`` and its place in ``spans`` as ``item.place``.
    """

    def visit_all(items: Column) -> Column:
        reach = F.array_prepend(
            prefix_scan(items.span.end, F.greatest), F.lit(0).cast("long")
        )
        return F.zip_with(items, F.slice(reach, 1, F.size(items)), visit)

    def sortable(span: Column, place: Column) -> Column:
        order = F.array(span.start, -span.end).alias("order")
        return F.struct(order, place.alias("place"), span.alias("span"))

    return let(F.sort_array(F.transform(spans, sortable)), visit_all)


def _drop_contained_spans(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that lie neither within one of ``others`` nor within each other."""

    def if_new(item: Column, reach: Column) -> Column:
        is_new = (item.place >= F.size(others)) & (item.span.end > reach)
        return F.when(is_new, item.dropFields("order"))

    return F.sort_array(
        F.array_compact(_sweep_spans(F.concat(others, spans), if_new))
    ).span


def _replace_spans(text: Column, spans: Column) -> Column:
    def replace_in(blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _BLOCK_CHARS)
            last = F.floor(end / _BLOCK_CHARS)
            around = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return F.substring(around, start % _BLOCK_CHARS + 1, end - start)

        def up_to_mark(item: Column, reach: Column) -> Column:
            mark = F.concat(F.lit("["), F.upper(item.span.kind), F.lit("]"))
            return F.when(
                item.span.start >= reach,
                F.concat(between(reach, item.span.start), mark),
            )

        rest = between(F.array_max(spans.end), F.length(text))
        return F.concat(F.array_join(_sweep_spans(spans, up_to_mark), ""), rest)

    # Taking a substring walks from the start of the text, so the text is first cut into blocks.
    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0), replace_in
    )
