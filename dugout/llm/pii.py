"""PII detection and masking, using only built-in Spark functions and no shuffle.

For each PII kind, a regex finds the leftmost non-overlapping matches, a validator accepts or rejects each match,
and context words raise or lower its score. Spans of different kinds may overlap. Offsets are zero-based code point
positions, and end offsets are exclusive.

Each row is scanned independently and in full, so ids may be null or duplicated. A null or empty text has no spans
and is left unchanged. Runtime is roughly linear in text length, even for texts made up entirely of matches or
near matches. An empty corpus produces an empty result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_sort,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    explode,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from dugout.functions.core import let
from dugout.llm.corpus import select_id_and_text, null_to_empty

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.3, 0.2
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _always_valid(match: Column) -> Column:
    return lit(True)


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_card(match: Column) -> Column:
    return when(
        F.length(_extract_digits(match)).between(14, 19),
        _passes_luhn(_extract_digits(match)),
    ).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    """Validate the ISO 7064 mod 97-10 checksum, moving the first four characters to the end and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(translate(match, " ", ""), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


# Country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII."""

    kind: str
    # Java regex. Must not match the empty string.
    pattern: str
    # Cheaper prefilter regex. Must match every text that `pattern` matches.
    hint: str
    confirm: Callable[[Column], Column]
    # Base score of a validated match, before adjusting for context words.
    score: float
    supporting: Sequence[str]
    doubting: Sequence[str] = ()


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
    "telephone",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_NEGATIVE_CONTEXT_WORDS = ("order", "invoice", "tracking", "serial", "isbn")

# Context words never push these kinds below MIN_SCORE. Lookbehinds prevent retrying a failed match from each of its
# characters, and possessive quantifiers avoid stack overflows on long matches. Neither affects the results.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        confirm=_always_valid,
        score=0.8,
        supporting=("email", "mail", "mailto", "contact", "correo", "courriel"),
        doubting=("git", "ssh", "scp"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=r"\.[0-9]",
        confirm=_is_ip_address,
        score=0.7,
        supporting=("ip", "address", "host", "server", "client", "adresse"),
        doubting=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        hint="[0-9]",
        confirm=_is_card,
        score=0.7,
        supporting=_CARD_CONTEXT_WORDS,
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        confirm=_is_phone,
        score=0.7,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    # When numbers are adjacent, as in a list, the base patterns match across them and then fail validation.
    Recognizer(
        "listed_card",
        r"(?<![0-9])(?:(?<=[0-9][ -])[0-9]{14,19}(?![0-9])|[0-9]{14,19}(?=[ -][0-9]))",
        hint="[0-9]{14}",
        confirm=_is_card,
        score=0.6,
        supporting=_CARD_CONTEXT_WORDS,
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "listed_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{4}(?=[ ().-]+[0-9])",
        hint=r"\+[0-9]",
        confirm=_is_phone,
        score=0.6,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        hint="[A-Z][0-9]{2}",
        confirm=_is_iban,
        score=0.8,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    # These have no checksum and resemble many other numbers, so they need a supporting context word.
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        hint="-[0-9]{2}-",
        confirm=_is_ssn,
        score=0.3,
        supporting=("ssn", "social security", "taxpayer"),
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])",
        hint="[0-9]{4}",
        confirm=_always_valid,
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative numbers in ``log2(n)`` passes, doubling the stride each time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr)).cast("int")), arr, scan_step
        ),
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", F.right(before, lit(_CONTEXT_CHARS)), F.left(after, lit(_CONTEXT_CHARS))
    )
    score = lit(recognizer.score)
    for words, delta in (
        (recognizer.supporting, _SUPPORT),
        (recognizer.doubting, -_DOUBT),
    ):
        if words:
            score += when(
                context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b"), delta
            ).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 2)


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, min_score: float
) -> Column:
    """Find one recognizer's spans. Spark returns no match offsets, so they are summed from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                when(
                    recognizer.confirm(matches[i]),
                    _score_match(recognizer, gaps[i], gaps[i + 1]),
                ).alias("score"),
            )

        ends = _prefix_scan(
            transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match)),
            add,
        )
        return F.filter(
            transform(ends, build_span), lambda span: span["score"] >= min_score
        )

    def to_spans(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    return when(
        text.rlike(recognizer.hint),
        let(regexp_extract_all(text, lit(recognizer.pattern), 0), to_spans),
    )


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans as structs of ``kind``, ``start``, ``end`` and ``score``, sorted by start, then recognizer."""
    kinds = lit([recognizer.kind for recognizer in recognizers])

    def compare(left: Column, right: Column) -> Column:
        by_kind = array_position(kinds, left["kind"]) - array_position(
            kinds, right["kind"]
        )
        return when(left["start"] == right["start"], by_kind.cast("int")).otherwise(
            left["start"] - right["start"]
        )

    spans_by_kind = array(
        *[
            _find_recognizer_spans(text, recognizer, min_score)
            for recognizer in recognizers
        ]
    )
    all_spans = flatten(F.filter(spans_by_kind, lambda spans: spans.isNotNull()))
    return array_sort(all_spans, compare).cast(_SPANS_SCHEMA)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span from ``find_spans`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, which takes the kind of the first span.
    """

    def replace_spans(pii_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(unhex(lit("0000FEFF")), segment), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), mask),
            )

        return concat(
            array_join(transform(pii_spans, mask_segment), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    def apply_masks(pii_spans: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be sliced by byte offset without scanning from the start.
        utf32 = encode(text, "UTF-32")
        max_ends = _prefix_scan(pii_spans["end"], greatest)
        masked_text = let(
            utf32,
            lambda utf32: let(
                max_ends, lambda max_ends: replace_spans(pii_spans, utf32, max_ends)
            ),
        )
        return when(size(pii_spans) > 0, masked_text).otherwise(text)

    return let(spans, apply_masks)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and its array of PII ``spans``."""
    # Wrap in a generator so the optimiser does not re-evaluate the search for each downstream reference to the spans.
    spans = explode(array(find_spans(col("text"), recognizers, min_score)))
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in the ``text`` column, preserving all rows and other columns."""
    return docs.withColumn(
        "text",
        mask_spans(
            col("text"), find_spans(null_to_empty("text"), recognizers, min_score)
        ),
    )
